"""Cluster near-duplicate documents with DartMinHash LSH and exact similarity verification.

1. Identical texts are deduplicated into one *node*, so exact copies cost as much as a single text.
2. Nodes with a matching signature band share a *bucket*. Only these nodes remain candidates.
3. Candidates are packed into size-bounded *blocks*, co-locating nodes that share buckets. Each
   block is compared with itself and with the *pivot* of each of its nodes, the most central node
   in that node's buckets. This clusters even a huge set of variants of one original in linear time.
4. Some buckets still span several clusters and several blocks. An exact upper bound prunes texts
   with too many unique shingles from them, such as texts that only share boilerplate.
5. The remaining *outliers*, nodes outside a bucket's largest cluster, must be compared with every
   node in the bucket. They are prefiltered with small bitmaps, many blocks per *block group*, which
   reject nearly all pairs below the threshold and none above it. The cost is the number of outliers
   times the number of candidates, at a few machine words per pair.
6. A text is shuffled only to the blocks that contain a candidate that passed the bitmap filter.

Pairs are never materialized as rows: each task compares a bounded *tile* of texts and returns a
spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, exp, factorial, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.llm.bitmap_filter import BitmapFilter, build_bitmaps
from clipyard.llm.texts import (
    NON_SPACE_BYTE_CLASS,
    TextBatch,
    iter_chunk_slices,
    derive_hashes,
    mix64,
    counts_to_offsets,
    repartition_if_small,
    counts_to_row_indices,
    concat_ranges,
    release_memory,
    rolling_hashes,
    row_sums,
    text_udf,
)
from clipyard.operators.joins import broadcast_if_small, salted_join, prefilter
from clipyard.operators.ranking import with_running_totals
from clipyard.runtime import checkpoint, new_scratch_path

BLOCK_BYTES = 8 << 20
EDGE_SCHEMA = "node long, root long"
SHINGLE_FREQUENCY_SCHEMA = "shingle long, n_holders long, node long, n_shingles long"
PROBE_SCHEMA = "node long, root long, block long, other long"
# A text's role in a tile (the ``part`` column). GUEST-GUEST and HOST-HOST pairs are not compared.
GUEST, BOTH, HOST = range(3)

# Added to the size of every text, so the byte limit also bounds the number of texts per block.
_TEXT_OVERHEAD_BYTES = 4096
_TEXTS_PER_BATCH = 8
# A bitmap takes at most one byte per word, so a group's bitmaps are about the size of two blocks.
_BLOCKS_PER_GROUP = 16
_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(10)])


@dataclass(frozen=True)
class Bags:
    """The distinct shingles of each text, as sorted hashes with weights. No bag is empty."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, shingle_words: int, repeat_weight: float) -> "Bags":
        """Build shingles from lower-cased words. Short or empty texts yield a single shingle.

        A shingle that occurs n times has weight ``1 + repeat_weight * ln(n)``.
        """
        words = TextBatch(pc.utf8_lower(strings)).runs(NON_SPACE_BYTE_CLASS)
        padded_counts = np.maximum(words.counts, shingle_words)
        starts = counts_to_offsets(padded_counts)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()

        counts = padded_counts - shingle_words + 1
        shingles = mix64(
            rolling_hashes(padded, shingle_words)[concat_ranges(starts[:-1], counts)]
        )
        offsets = counts_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = 1 + repeat_weight * np.log(np.diff(run_starts))
        return cls(
            shingles[run_starts[:-1]], weights, np.searchsorted(run_starts, offsets)
        )

    def masses(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def elements(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle indices of the given texts and the shingle count of each text."""
        counts = self.offsets[text_indices + 1] - self.offsets[text_indices]
        return concat_ranges(self.offsets[text_indices], counts), counts


def _first_dart_times(
    bags: Bags,
    text_indices: np.ndarray,
    time_limits: np.ndarray,
    n_coordinates: int,
    poisson_table: np.ndarray,
) -> np.ndarray:
    """Return the earliest dart time per text and coordinate, or infinity if none is in the limit."""
    elements, counts = bags.elements(text_indices)
    weights = bags.weights[elements]

    # Region r covers the weights from 2**r - 1 to 2**(r + 1) - 1.
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = counts_to_row_indices(n_regions)
    level = concat_ranges(0, n_regions)
    text_idx = counts_to_row_indices(counts)[element_idx]
    width = np.exp2(level)
    covered_fraction = (weights[element_idx] + 1) / width - 1
    cell_limits = time_limits[text_idx] * width

    # Split each region along the time axis into unit-area cells with Poisson dart counts.
    n_cells = np.ceil(cell_limits).astype(np.int64)
    region_idx = counts_to_row_indices(n_cells)
    step = concat_ranges(0, n_cells)
    cell_hashes = derive_hashes(
        derive_hashes(bags.shingles[elements][element_idx], level)[region_idx], step
    )
    n_darts = poisson_table[(cell_hashes >> 48).view(np.int64)]
    cell_idx = counts_to_row_indices(n_darts)
    darts = derive_hashes(cell_hashes[cell_idx], concat_ranges(0, n_darts))

    # Dart hash layout: 32 bits for the time within the cell, 16 for weight and 16 for coordinate.
    region_idx = region_idx[cell_idx]
    time = step[cell_idx] + (darts >> 32) * 2.0**-32
    is_miss = time >= cell_limits[region_idx]
    is_miss |= ((darts >> 16) & 0xFFFF) * 2.0**-16 >= covered_fraction[region_idx]
    time[is_miss] = np.inf
    coordinate = ((darts & 0xFFFF).view(np.int64) * n_coordinates) >> 16

    min_times = np.full(len(text_indices) * n_coordinates, np.inf)
    np.minimum.at(
        min_times,
        (text_idx * n_coordinates)[region_idx] + coordinate,
        time / width[region_idx],
    )
    return min_times.reshape(len(text_indices), n_coordinates)


def compute_minhash_signatures(bags: Bags, n_coordinates: int) -> np.ndarray:
    """Compute DartMinHash signatures (Christiani, 2020), with one byte per text and coordinate.

    Each shingle's hash seeds a set of random points (darts) in a weight-time plane. A dart hits a
    text if it lies below the text's weight for that shingle. Each dart is also assigned to a
    coordinate, and the signature stores a hash of the earliest hit per coordinate. Two texts match
    in a coordinate with probability equal to their weighted Jaccard similarity.

    Darts are only generated up to a time limit, about ``k ln k`` of them for ``k`` coordinates, so
    the cost per text is that plus its shingle count rather than the product of the two.
    """
    poisson_table = np.searchsorted(
        _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
    )
    time_limits = n_coordinates * (log(n_coordinates) + 2) / bags.masses()
    min_times = np.full((len(time_limits), n_coordinates), np.inf)
    pending = np.arange(len(time_limits))
    while len(pending):
        for start in range(0, len(pending), _TEXTS_PER_BATCH):
            indices = pending[start : start + _TEXTS_PER_BATCH]
            min_times[indices] = _first_dart_times(
                bags, indices, time_limits[indices], n_coordinates, poisson_table
            )
        pending = pending[np.isinf(min_times[pending]).any(axis=1)]
        time_limits = 2 * time_limits
    return (mix64(min_times.view(np.uint64)) >> 56).astype(np.uint8)


@dataclass(frozen=True)
class SimilarityMatcher:
    """Match texts whose shingles have a Jaccard similarity of at least ``threshold``.

    Both the weighted and the unweighted similarity must reach the threshold, so that one heavily
    repeated line cannot outweigh the differences between two texts. The default bands detect a
    pair with probability 0.997 at similarity 0.8, and 0.99996 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_weight: float = 1.0
    n_bands: int = 32
    band_size: int = 8

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_size

    def bags(self, strings: pa.Array) -> Bags:
        return Bags.of(strings, self.shingle_words, self.repeat_weight)

    def sign(self, strings: pa.Array) -> pa.Array:
        """Return each text's MinHash signature, with one byte per coordinate."""
        buffer = pa.py_buffer(
            compute_minhash_signatures(self.bags(strings), self.n_coordinates)
        )
        signatures = pa.Array.from_buffers(
            pa.binary(self.n_coordinates), len(strings), [None, buffer]
        )
        return signatures.cast(pa.binary())

    def bitmaps(self, strings: pa.Array) -> pa.Array:
        bags = self.bags(strings)
        return build_bitmaps(bags.shingles, np.diff(bags.offsets))

    def holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shingle's document frequency per chunk, with one node that has it and its size."""
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                bags = self.bags(batch["text"][chunk])
                sizes = np.diff(bags.offsets)
                unique = np.unique_all(bags.shingles.view(np.int64))
                text_indices = counts_to_row_indices(sizes)[unique.indices]
                yield pa.record_batch(
                    {
                        "shingle": unique.values,
                        "n_holders": unique.counts,
                        "node": batch["node"][chunk].take(text_indices),
                        "n_shingles": sizes[text_indices],
                    }
                )
        release_memory()

    def _classes(self, tile: pa.Table) -> np.ndarray:
        """Return each text's ``root`` after merging matches. The tile must be sorted by ``part``."""
        roots = tile["root"].to_numpy().copy()
        roles = tile["part"].to_numpy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(len(tile), self.n_coordinates)
        _, bands = np.unique(signatures.view(f"V{self.band_size}"), return_inverse=True)
        bands = np.ascontiguousarray(bands.reshape(len(tile), self.n_bands).T)
        # Four standard deviations below the expected coordinate matches of a pair at the threshold.
        expected_matches = self.threshold * self.n_coordinates
        min_matches = expected_matches - 4 * sqrt(
            expected_matches * (1 - self.threshold)
        )

        bags = self.bags(tile["text"].combine_chunks())
        total_weights = bags.masses()
        vocabulary, shingle_ids = np.unique(bags.shingles, return_inverse=True)
        probe_weights = np.zeros(len(vocabulary))

        n_probe_only, n_probes = np.searchsorted(roles, [BOTH, HOST])
        for probe in range(n_probes):
            start = max(probe + 1, n_probe_only)
            shares_band = (bands[:, start:] == bands[:, probe, None]).any(axis=0)
            candidates = start + np.flatnonzero(
                shares_band & (roots[start:] != roots[probe])
            )
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
            ]
            if not len(candidates):
                continue
            probe_slice = slice(bags.offsets[probe], bags.offsets[probe + 1])
            candidate_elements, counts = bags.elements(candidates)
            probe_weights[shingle_ids[probe_slice]] = bags.weights[probe_slice]
            min_weights = np.minimum(
                probe_weights[shingle_ids[candidate_elements]],
                bags.weights[candidate_elements],
            )
            probe_weights[shingle_ids[probe_slice]] = 0
            intersection = np.add.reduceat(min_weights, counts_to_offsets(counts)[:-1])
            n_common = row_sums(min_weights > 0, counts_to_offsets(counts))
            weighted_jaccard = intersection / (
                total_weights[probe] + total_weights[candidates] - intersection
            )
            jaccard = n_common / (
                probe_slice.stop - probe_slice.start + counts - n_common
            )
            is_match = np.minimum(weighted_jaccard, jaccard) >= self.threshold - 1e-9
            if is_match.any():
                merged_roots = np.append(roots[candidates[is_match]], roots[probe])
                roots[np.isin(roots, merged_roots, kind="sort")] = merged_roots.min()
        return roots

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter tiles by bitmap, pairing each node with every ``other`` block that may add an edge."""
        for tile in _group_batches_by_tile(batches):
            roots = tile["root"].to_numpy()
            blocks, block_idx = np.unique(tile["block"].to_numpy(), return_inverse=True)
            bitmap_filter = BitmapFilter(
                tile["bitmap"].to_pylist(), self.threshold - 1e-9
            )
            has_candidate = np.zeros((len(tile), len(blocks)), bool)
            n_probe_only, n_probes = np.searchsorted(
                tile["part"].to_numpy(), [BOTH, HOST]
            )
            for text_idx in range(n_probes):
                start = max(text_idx + 1, n_probe_only)
                candidates = start + np.flatnonzero(roots[start:] != roots[text_idx])
                candidates = bitmap_filter.candidates(text_idx, candidates)
                has_candidate[text_idx, block_idx[candidates]] = has_candidate[
                    candidates, block_idx[text_idx]
                ] = True
            text_idx, other_idx = np.nonzero(has_candidate)
            probes = tile.select(["node", "root", "block"]).take(text_idx)
            yield from probes.append_column(
                "other", pa.array(blocks[other_idx])
            ).to_batches()
        release_memory()

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the texts in each tile and yield a spanning forest of edges between their roots.

        A pair is compared exactly only if it shares a band, its signatures are similar enough, and
        it is not already known to be in the same cluster.
        """
        for tile in _group_batches_by_tile(batches):
            old_roots, first_indices = np.unique(
                tile["root"].to_numpy(), return_index=True
            )
            new_roots = self._classes(tile)[first_indices]
            yield pa.record_batch(
                [old_roots[old_roots != new_roots], new_roots[old_roots != new_roots]],
                ["node", "root"],
            )
        release_memory()


def _group_batches_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` into one table per tile."""

    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(tile_ids)) + 1, len(tile_ids)]
            ):
                yield tile_ids[start], batch[start:end]

    for _, slices in groupby(iter_tile_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to one from each node to the minimum node of its component."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[parent] != nodes
    yield pa.record_batch([nodes[is_child], nodes[parent][is_child]], ["node", "root"])


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roots = forest.select("root").distinct()
    node_counts = forest.select("node").union(roots).groupBy("node").count()
    return node_counts.filter(F.col("count") > 1).isEmpty()


def connected_components(
    edges: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` follows ``EDGE_SCHEMA`` and is treated as undirected. Roots have no row of their own.
    Each task first contracts its local edges, leaving at most one edge per node and task regardless
    of degree. With several tasks, edges are then redirected to their root's root (pointer jumping),
    repartitioned by node and contracted again until the trees are flat.
    """
    edges = checkpoint(edges)
    n_tasks = max(ceil(edges.count() / links_per_task), 1)
    forest = checkpoint(
        edges.repartition(n_tasks).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
    while n_tasks > 1 and not _is_star_forest(forest):
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        redirected = salted_join(forest, parents, ["root"], "node")
        redirected = redirected.select(
            "node", F.coalesce("above", "root").alias("root")
        )
        forest = checkpoint(
            redirected.repartition(n_tasks, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
    return forest


def _find_candidate_buckets(nodes: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    """Return ``(bucket, node, n)`` for the LSH buckets whose node count ``n`` is at least two."""
    band_size = matcher.band_size
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_size + 1, band_size)
        )
        for band in range(matcher.n_bands)
    ]
    entries = nodes.select(F.explode(F.array(*bucket_keys)).alias("bucket"), "node")
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n"))
    candidate_buckets = checkpoint(bucket_sizes.filter(F.col("n") > 1))
    return salted_join(
        entries, candidate_buckets, ["bucket"], "node", "inner", counted_in="n"
    )


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return ``(node, home)``, where ``home`` is the pivot: the most central node in its buckets.

    Independently edited copies are more similar to their original than to each other, and may be
    connected only through it. The original is identified as the node with the largest total bucket
    size. A node can be its own pivot.
    """
    centrality = F.sum("n").over(Window.partitionBy("node"))
    bucket_pivots = checkpoint(
        candidates.withColumn("reach", centrality)
        .groupBy("bucket", "n")
        .agg(F.max(F.struct("reach", "node")).alias("hub"))
    )
    with_pivots = salted_join(
        candidates.drop("n"), bucket_pivots, ["bucket"], "node", "inner", counted_in="n"
    )
    return with_pivots.groupBy("node").agg(F.max("hub")["node"].alias("home"))


def _assign_blocks(
    texts: DataFrame, nodes: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Return ``(node, home, cost, block, signature, text)`` for every node that shares a bucket."""
    pivots = checkpoint(_assign_pivots(candidates))
    components = connected_components(pivots.withColumnRenamed("home", "root"))
    cost = (F.col("n_bytes") + _TEXT_OVERHEAD_BYTES).alias("cost")
    with_costs = checkpoint(
        pivots.join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(nodes.select("node", "digest", cost, "signature"), "node")
    )
    with_offsets = with_running_totals(
        with_costs, ["root", "home", "node"], {"end": F.col("cost")}
    )
    blocks = with_offsets.withColumn(
        "block", F.floor((F.col("end") - F.col("cost")) / block_bytes)
    )

    candidate_texts = prefilter(
        texts.select("digest", "text"), with_costs, "digest"
    ).dropDuplicates(["digest"])
    with_texts = blocks.join(candidate_texts, "digest")
    return with_texts.select("node", "home", "cost", "block", "signature", "text")


def _partition_by_tile(tile_rows: DataFrame, *columns: str) -> DataFrame:
    # Tiles vary in size. Unlike hash partitioning, range partitioning balances the texts per task.
    partitioned = tile_rows.select("tile", "part", "root", *columns).repartitionByRange(
        "tile"
    )
    return partitioned.sortWithinPartitions("tile", "part")


def _find_edges_in_tiles(tile_rows: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    return _partition_by_tile(tile_rows, "signature", "text").mapInArrow(
        matcher.link, EDGE_SCHEMA
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block from its nodes, adding pivots from other blocks as ``GUEST`` rows."""
    block_rows = members.select(
        F.col("block").alias("tile"), "node", "signature", "text"
    )
    pivots = members.select(F.col("block").alias("tile"), F.col("home").alias("node"))
    external_pivots = checkpoint(
        pivots.distinct().join(block_rows, ["tile", "node"], "left_anti")
    )
    pivot_rows = salted_join(
        external_pivots, block_rows.drop("tile"), ["node"], "tile", "inner"
    )
    tile_rows = block_rows.withColumn("part", F.lit(BOTH)).unionByName(
        pivot_rows.withColumn("part", F.lit(GUEST))
    )
    return tile_rows.withColumn("root", F.col("node"))


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that span multiple clusters and multiple blocks.

    ``is_stray`` flags outliers: nodes outside the largest cluster of their bucket.
    """
    entries = checkpoint(entries.select("bucket", "node", "cost", "block", "root"))
    cluster_stats = entries.groupBy("bucket", "root").agg(
        F.count("*").alias("size"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("size").alias("n"),
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        ((F.count("*") > 1) & (F.min("first") < F.max("last"))).alias("is_open"),
    )
    unresolved_buckets = checkpoint(
        bucket_stats.filter(F.col("is_open")).drop("is_open")
    )
    unresolved = salted_join(
        entries, unresolved_buckets, ["bucket"], "node", "inner", counted_in="n"
    )
    is_outlier = F.col("root") != F.col("largest")
    return checkpoint(unresolved.withColumn("is_stray", is_outlier).drop("largest"))


def _prune_candidates(
    entries: DataFrame, members: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Keep the entries whose node could reach the threshold with another node in the bucket.

    A shingle is private if it occurs in only one of these nodes. The intersection of two texts is
    at most the non-private shingles of either, and their union includes all shingles of one plus
    the private shingles of the other. This gives an upper bound on their Jaccard similarity.
    """
    texts = prefilter(
        members.select("node", "text"), entries.select("node").distinct(), "node"
    )
    private_counts = (
        texts.mapInArrow(matcher.holders, SHINGLE_FREQUENCY_SCHEMA)
        .groupBy("shingle")
        .agg(
            F.sum("n_holders").alias("n_holders"),
            F.first("node").alias("node"),
            F.first("n_shingles").alias("n_shingles"),
        )
        .filter(F.col("n_holders") == 1)
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("n_private"))
    )
    with_counts = checkpoint(
        entries.join(private_counts, "node", "left").fillna(
            0, ["n_shingles", "n_private"]
        )
    )
    min_private = with_counts.groupBy("bucket", "n").agg(
        F.min("n_private").alias("least_private")
    )
    with_bounds = salted_join(
        with_counts.drop("n"), min_private, ["bucket"], "node", "inner", counted_in="n"
    )
    max_intersection = F.col("n_shingles") - F.col("n_private")
    min_union = F.col("n_shingles") + F.col("least_private")
    return with_bounds.filter(
        max_intersection >= (matcher.threshold - 1e-9) * min_union
    )


def _assign_tile(current: Column, other: Column) -> tuple[Column, Column]:
    """Return the ``tile`` for a pair of blocks or block groups, and the first one's role (``part``)."""
    tile = F.shiftleft(F.least(current, other), 32) + F.greatest(current, other)
    role = F.when(current < other, GUEST).when(current > other, HOST).otherwise(BOTH)
    return tile.alias("tile"), role.alias("part")


def _visits(unresolved: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(tile, part, node, root, block)``, with one tile per candidate pair of block groups.

    Blocks are reassigned to co-locate the outliers. Otherwise, one outlier in each block of a large
    cluster would replicate all of the cluster's nodes to all of its blocks.
    """
    cost = F.col("cost")
    is_outlier = F.col("is_stray")
    nodes = unresolved.groupBy("block", "node", "cost").agg(
        F.max(is_outlier).alias("is_stray")
    )
    with_offsets = with_running_totals(
        nodes, ["is_stray", "block", "node"], {"end": cost}
    )
    blocks = with_offsets.select(
        "node", F.floor((F.col("end") - cost) / block_bytes).alias("block")
    )
    entries = checkpoint(unresolved.drop("block", "cost").join(blocks, "node"))

    # Outliers are compared with every node in the bucket; other nodes only with the outliers.
    matching_flags = F.when(is_outlier, F.lit([False, True])).otherwise(F.lit([True]))
    block_group = F.floor(F.col("block") / _BLOCKS_PER_GROUP)
    targets = entries.select(
        "bucket",
        F.explode(matching_flags).alias("is_stray"),
        block_group.alias("other"),
        "n",
    )
    probes = salted_join(
        entries.drop("n"),
        targets.distinct(),
        ["bucket", "is_stray"],
        "node",
        "inner",
        counted_in="n",
    )
    return probes.select(
        *_assign_tile(block_group, F.col("other")), "node", "root", "block"
    ).distinct()


def _text_visits(
    assignments: DataFrame, members: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Filter ``assignments`` by bitmap and return ``(tile, part, node, root)`` for exact comparison."""
    texts = prefilter(
        members.select("node", "text"), assignments.select("node").distinct(), "node"
    )
    bitmap = text_udf(matcher.bitmaps, "binary")("text").alias("bitmap")
    tile_rows = salted_join(
        assignments, checkpoint(texts.select("node", bitmap)), ["node"], "tile", "inner"
    )
    probes = _partition_by_tile(tile_rows, "node", "block", "bitmap").mapInArrow(
        matcher.screen, PROBE_SCHEMA
    )
    return probes.select(*_assign_tile(F.col("block"), F.col("other")), "node", "root")


def _cluster_documents(
    docs: DataFrame, matcher: SimilarityMatcher, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``class_size`` and ``leader``.

    ``leader`` is a struct with the ``doc_id`` and ``digest`` of the cluster's representative.
    """
    spark = docs.sparkSession
    work_dir = new_scratch_path(spark, "near-duplicates")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id",
        F.unhex(F.md5(text)).alias("digest"),
        F.make_valid_utf8(text).alias("text"),
    )

    texts.select(
        "doc_id",
        "digest",
        F.octet_length("text").cast("long").alias("n_bytes"),
        text_udf(matcher.sign, "binary")("text").alias("signature"),
    ).write.parquet(f"{work_dir}/signatures")
    signatures = spark.read.parquet(f"{work_dir}/signatures")
    nodes = checkpoint(
        signatures.groupBy("digest", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    candidates = checkpoint(_find_candidate_buckets(nodes, matcher))
    _assign_blocks(texts, nodes, candidates, block_bytes).write.parquet(
        f"{work_dir}/members"
    )
    members = spark.read.parquet(f"{work_dir}/members")

    forest = connected_components(
        _find_edges_in_tiles(_build_intra_block_tiles(members), matcher)
    )
    member_roots = members.join(forest, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved = _filter_unresolved_buckets(candidates.join(member_roots, "node"))
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_buckets(
            _prune_candidates(unresolved, members, matcher)
        )
    if not unresolved.isEmpty():
        assignments = checkpoint(_visits(unresolved, block_bytes))
        assignments = checkpoint(_text_visits(assignments, members, matcher))
        node_texts = members.select("node", "signature", "text")
        tile_rows = salted_join(assignments, node_texts, ["node"], "tile", "inner")
        forest = connected_components(
            forest.union(_find_edges_in_tiles(tile_rows, matcher))
        )

    node_roots = checkpoint(
        nodes.join(forest, "node", "left").select(
            "digest", "doc_id", "n_rows", F.coalesce("root", "node").alias("root")
        )
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "digest")
    )
    clusters = checkpoint(
        node_roots.groupBy("root").agg(
            representative.dropFields("is_last").alias("leader"),
            F.sum("n_rows").alias("class_size"),
        )
    )
    digest_clusters = salted_join(
        node_roots, clusters, ["root"], "digest", "inner", counted_in="class_size"
    )
    digest_clusters = checkpoint(
        digest_clusters.select("digest", "n_rows", "leader", "class_size")
    )
    doc_keys = signatures.select("doc_id", "digest")
    return salted_join(
        doc_keys, digest_clusters, ["digest"], "doc_id", "inner", counted_in="n_rows"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    matcher: SimilarityMatcher = SimilarityMatcher(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, class_size)`` for every row.

    A cluster is a connected component of similar texts, compared in full by lower-cased words.
    ``class_id`` is the cluster's minimum ``doc_id``, or null if all its ids are null. Clustering
    depends only on the text, so duplicate rows share a cluster but rows with the same id may not.
    Null texts and texts without words form one cluster. No other column is read, empty input gives
    empty output, and ``block_bytes`` does not affect the result.
    """
    clustered = _cluster_documents(docs, matcher, block_bytes)
    return clustered.select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    matcher: SimilarityMatcher = SimilarityMatcher(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the minimum ``doc_id`` is kept, nulls last. Ties on both id and text are broken
    arbitrarily. Documents are not shuffled if the keys to drop are small enough to broadcast.
    """
    duplicate_keys = checkpoint(
        _cluster_documents(docs, matcher, block_bytes)
        .filter(F.col("class_size") > 1)
        .groupBy(F.struct("doc_id", "digest").alias("key"), "leader")
        .count()
        .filter((F.col("key") != F.col("leader")) | (F.col("count") > 1))
    )
    repeated_leaders = duplicate_keys.filter(F.col("key") == F.col("leader"))

    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    keyed_docs = docs.select(
        F.struct("doc_id", digest).alias("key"), F.struct("*").alias("row")
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_docs = keyed_docs.join(
        broadcast_if_small(repeated_leaders.select("key")), "key", "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["key"])).select(
        "row.*"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row of ``documents`` with the minimum id of its near-duplicate cluster."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_near_duplicates(repartition_if_small(docs))
