"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

1. The trees are built on a bounded sample, and every row is indexed in one leaf of each tree.
2. A query traverses all trees best-first through a shared priority queue, always expanding the
   closest unexplored branch, until the visited leaves contain its *budget* of candidates.
3. Queries are shuffled to their leaves. Adjacent leaves form a *cell*, and a cell with too many
   rows or queries is split into size-bounded tiles, in which all candidates are scored exactly.

The budget needed to find the true neighbours depends on the data: a few leaves for clustered
vectors, but much of the table for unstructured ones. It is therefore calibrated by answering a
sample of queries by brute force and choosing the smallest budget that reaches the target recall.
"""

import heapq
import io
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, takewhile
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.llm.texts import make_list_array, cache_per_worker
from clipyard.llm.vectors import is_finite, to_padded_matrix
from clipyard.operators.expand import flat_map_rows
from clipyard.runtime import get_parallelism, stage_to_parquet

log = logging.getLogger(__name__)

TILE_ROWS = 8192

_MATCH_SCHEMA = "query_id long, vec_id long, digest long, score double"
_MIN_LEAF_SAMPLE_SIZE = 16
_MAX_SPLIT_ATTEMPTS = 5
_SCORES_PER_BATCH = 1 << 21
# BLAS may sum in any order, so scores this close to the top-k cutoff are recomputed before ranking.
_ROUNDING_TOLERANCE = 1e-12


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosines and keeps squares finite."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    rows = _rescale_rows(to_padded_matrix(vectors, width))
    return rows / _l2_norms(rows)[:, None]


@dataclass(frozen=True)
class Forest:
    """A forest of random projection trees.

    Node ``n`` routes a unit vector to one of ``children[n]``, depending on which side of the node's
    hyperplane it lies on. A negative node ``n`` encodes leaf ``~n``. Leaves are numbered from left
    to right across all trees.
    """

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    @property
    def n_leaves(self) -> int:
        return len(self.offsets) + len(self.roots)

    @classmethod
    def grow(cls, sample: np.ndarray, n_trees: int, leaf_rows: float) -> "Forest":
        """Build trees by recursive median splits along the direction between two random rows."""
        rng, planes, children, n_leaves = np.random.default_rng(0), [], [], 0

        def build_node(rows: np.ndarray) -> int:
            nonlocal n_leaves
            for _ in range(_MAX_SPLIT_ATTEMPTS if len(rows) > leaf_rows else 0):
                normal = np.subtract(*rows[rng.choice(len(rows), 2, replace=False)])
                normal /= np.linalg.norm(normal) or 1
                projections = rows @ normal
                offset = np.median(projections)
                is_right = projections > offset
                if 4 * is_right.sum() >= len(rows):
                    children.append(
                        (build_node(rows[~is_right]), build_node(rows[is_right]))
                    )
                    planes.append(np.append(normal, offset))
                    return len(planes) - 1
            n_leaves += 1
            return -n_leaves

        roots = [build_node(sample) for _ in range(n_trees)]
        plane_matrix = np.reshape(planes, (len(planes), sample.shape[1] + 1))
        return cls(
            roots,
            plane_matrix[:, :-1],
            plane_matrix[:, -1],
            np.array(children, int).reshape(-1, 2),
        )

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf of each vector in each tree, with shape ``(n_vectors, n_trees)``."""
        nodes = np.tile(np.array(self.roots)[:, None], len(unit_vectors))
        for tree_nodes in nodes:
            while len(active := np.flatnonzero(tree_nodes >= 0)):
                current = tree_nodes[active]
                is_right = (
                    np.einsum("ij,ij->i", unit_vectors[active], self.normals[current])
                    > self.offsets[current]
                )
                tree_nodes[active] = self.children[current, is_right.astype(int)]
        return ~nodes.T

    def walk(
        self, unit_vector: np.ndarray, leaf_sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield all leaves in best-first order, each with the total row count of the earlier leaves.

        A branch's priority is the sum of squared distances from the query to the hyperplanes that
        separate it from the branch, which estimates the distance to the branch's rows.
        """
        queue = sorted((0.0, root) for root in self.roots)
        n_candidates = 0
        while queue:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node].dot(unit_vector) - self.offsets[node])
                left, right = self.children[node].tolist()
                node, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (distance + margin * margin, far_child))
            yield ~node, n_candidates
            n_candidates += int(leaf_sizes[~node])


def _rerank(
    rows: pa.Table,
    queries: pa.Table,
    candidate_groups: Iterator[tuple],
    width: int,
    k: int,
) -> pa.Table:
    """Score candidates exactly and return the top ``k`` rows for each query.

    Each candidate group is a ``(query indices, row indices)`` tuple whose cross product is scored.
    """
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    query_vecs, row_vecs = (
        _rescale_rows(to_padded_matrix(table["embedding"], width))
        for table in (queries, rows)
    )
    query_norms = _l2_norms(query_vecs)
    row_norms = _l2_norms(row_vecs)

    cutoffs = np.full(len(queries), -2.0)
    shortlist = [(np.empty(0, int),) * 2]
    for group_queries, group_rows in candidate_groups:
        unit_vecs = row_vecs[group_rows] / row_norms[group_rows, None]
        batch_size = _SCORES_PER_BATCH // len(group_rows)
        for batch in np.split(
            group_queries, range(batch_size, len(group_queries), batch_size)
        ):
            scores = (query_vecs[batch] / query_norms[batch, None]) @ unit_vecs.T
            scores[query_ids[batch, None] == row_ids[group_rows]] = -np.inf
            if len(group_rows) >= k:
                cutoffs[batch] = np.maximum(
                    cutoffs[batch], np.partition(scores, -k)[:, -k]
                )
            query_idx, row_idx = np.nonzero(
                scores >= cutoffs[batch, None] - _ROUNDING_TOLERANCE
            )
            shortlist.append((batch[query_idx], group_rows[row_idx]))
    query_idx, row_idx = map(np.concatenate, zip(*shortlist))

    split_points = range(
        _SCORES_PER_BATCH // width, len(row_idx), _SCORES_PER_BATCH // width
    )
    pair_batches = zip(
        np.split(query_idx, split_points), np.split(row_idx, split_points)
    )
    dot_products = np.concatenate(
        [(query_vecs[q] * row_vecs[r]).sum(axis=1) for q, r in pair_batches]
    )
    scores = dot_products / (query_norms[query_idx] * row_norms[row_idx])
    keys = np.stack(
        [query_ids[query_idx], row_ids[row_idx], rows["digest"].to_numpy()[row_idx]]
    )
    order = np.lexsort((keys[2], keys[1], -scores, keys[0]))
    # Deduplicate candidates returned by more than one tree.
    order = order[np.sort(np.unique(keys[:, order], axis=1, return_index=True)[1])]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(keys[0, order], keys[0, order]) < k
    ]
    return pa.table(
        [*keys[:, top_k], scores[top_k]], ["query_id", "vec_id", "digest", "score"]
    )


def _group_by_leaf(leaves: np.ndarray, indices: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(unique_leaves.tolist(), np.split(indices[order], starts[1:])))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    pairs = matches.repartition("query_id").groupBy("query_id", "vec_id", "digest")
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "vec_id", "digest"
    )
    scored = pairs.agg(F.max("score").alias("score"))
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    embedding = F.col("embedding")
    is_nonzero = (F.array_min(embedding) != 0) | (F.array_max(embedding) != 0)
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite(embedding) & is_nonzero
    )
    return valid.select(F.col("vec_id").cast("long").alias(id_alias), embedding)


@dataclass(frozen=True)
class ForestIndex:
    """A nearest neighbour index of ``rows`` with their ``leaves``, and the row count of each leaf.

    Queries also have ``vec_id`` and ``embedding`` columns, with at most ``width`` dimensions.
    """

    rows: DataFrame
    forest: Callable[[], Forest]
    leaf_sizes: np.ndarray
    n_trees: int
    width: int
    k: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 5,
        n_trees: int = 4,
        leaf_rows: int = 128,
        sample_bytes: int = 64 << 20,
    ) -> "ForestIndex":
        """Index all rows for top-``k`` search, building the trees on a sample of ``sample_bytes``.

        The forest is sent to every task and is at most ``n_trees / 4`` times the sample size. For
        identical vectors only the ``k + 1`` smallest ids are kept, as no search can return others.
        """
        spark = embeddings.sparkSession
        valid = _select_valid_vectors(embeddings, "vec_id")
        n_rows, width = (
            valid.agg(F.count("*"), F.max(F.size("embedding"))).fillna(1).first()
        )
        duplicate_window = Window.partitionBy("digest", F.hash("embedding")).orderBy(
            "vec_id"
        )
        deduplicated = (
            valid.withColumn("digest", F.xxhash64("embedding"))
            .withColumn("copy", F.dense_rank().over(duplicate_window))
            .filter(F.col("copy") <= k + 1)
            .withColumn(
                "is_new",
                ~F.lag("vec_id").over(duplicate_window).eqNullSafe(F.col("vec_id")),
            )
            .filter(F.col("is_new"))
            .select("vec_id", "digest", "embedding")
        )

        sample_rows = ceil(sample_bytes / (8 * width))
        fraction = min(sample_rows / max(n_rows, 1), 1)
        row_hash = F.xxhash64("vec_id", "embedding")
        sampled = (
            valid.filter(row_hash / 2.0**64 + 0.5 <= fraction)
            .orderBy(row_hash)
            .limit(sample_rows)
        )
        sample = np.unique(
            _to_unit_vectors(sampled.toArrow()["embedding"], width), axis=0
        )
        local_forest = Forest.grow(
            sample, n_trees, max(leaf_rows * fraction, _MIN_LEAF_SAMPLE_SIZE)
        )
        get_forest = cache_per_worker(spark, Forest, *vars(local_forest).values())

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = get_forest().leaves_of(
                    _to_unit_vectors(batch["embedding"], width)
                )
                offsets = np.arange(0, leaves.size + 1, n_trees)
                yield batch.append_column(
                    "leaves", make_list_array(leaves.ravel(), offsets)
                )

        rows = stage_to_parquet(
            deduplicated.mapInArrow(
                assign_leaves, f"{deduplicated.schema.toDDL()}, leaves array<long>"
            )
        )
        counts = (
            rows.select(F.explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        leaf_sizes = np.zeros(local_forest.n_leaves, np.int64)
        leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(rows, get_forest, leaf_sizes, n_trees, width, k)

    def save(self, folder: str) -> None:
        """Save the index to a new folder. The forest is written last so partial writes cannot load."""
        self.rows.write.parquet(f"{folder}/rows")
        buffer = io.BytesIO()
        np.savez(buffer, leaf_sizes=self.leaf_sizes, **vars(self.forest()))
        forest_table = pa.table(
            {"k": [self.k], "width": [self.width], "arrays": [buffer.getvalue()]}
        )
        self.rows.sparkSession.createDataFrame(forest_table).write.parquet(
            f"{folder}/forest"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestIndex":
        """Load a saved index, which can serve new queries without rereading the source embeddings."""
        k, width, serialized = spark.read.parquet(f"{folder}/forest").first()
        arrays = np.load(io.BytesIO(serialized))
        roots = arrays["roots"].tolist()
        rows = spark.read.parquet(f"{folder}/rows")
        node_arrays = arrays["normals"], arrays["offsets"], arrays["children"]
        get_forest = cache_per_worker(spark, Forest, roots, *node_arrays)
        return cls(rows, get_forest, arrays["leaf_sizes"], len(roots), width, k)

    def _walker(self) -> Callable[[list[float]], Iterator[tuple[int, int]]]:
        get_forest = self.forest
        leaf_sizes = self.leaf_sizes
        width = self.width
        return lambda vector: get_forest().walk(
            _to_unit_vectors(pa.array([vector]), width)[0], leaf_sizes
        )

    def budget_for(
        self, queries: DataFrame, recall: float = 0.97, n_samples: int = 200
    ) -> int:
        """Return the smallest budget that reaches ``recall`` on a sample of ``n_samples`` queries.

        The ground truth comes from a single brute-force scan of all rows.
        """
        width = self.width
        k = self.k
        walk = self._walker()
        hash_ordered = _select_valid_vectors(queries, "query_id").orderBy(
            F.xxhash64("query_id", "embedding")
        )
        sample = hash_ordered.limit(n_samples).toArrow()

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in pa.table(batch).to_batches(TILE_ROWS):
                    all_pairs = [(np.arange(len(sample)), np.arange(len(tile)))]
                    yield from _rerank(tile, sample, all_pairs, width, k).to_batches()

        def compute_min_budget(vector: list[float], leaves: list[int]) -> list[tuple]:
            return [
                (
                    next(
                        n_candidates
                        for leaf, n_candidates in walk(vector)
                        if leaf in leaves
                    )
                    + 1,
                )
            ]

        # Both broadcasts are small, with at most ``k`` rows per sampled query.
        ground_truth = F.broadcast(
            _rank_top_k(self.rows.drop("leaves").mapInArrow(scan, _MATCH_SCHEMA), k)
        )
        query_vectors = F.broadcast(queries.sparkSession.createDataFrame(sample))
        neighbour_leaves = self.rows.drop("embedding").join(
            ground_truth, ["vec_id", "digest"]
        )
        inputs = [F.col("embedding"), F.col("leaves")]
        budgets_df = flat_map_rows(
            neighbour_leaves.join(query_vectors, "query_id"),
            [],
            inputs,
            compute_min_budget,
            "budget long",
        )
        min_budgets = np.sort(budgets_df.toArrow()["budget"].to_numpy())

        # Use at least n_trees * (k + 1): all trees may return the same rows, including the query.
        budget = int(
            min_budgets[: ceil(recall * len(min_budgets))].max(
                initial=self.n_trees * (k + 1)
            )
        )
        n_found = np.count_nonzero(min_budgets <= budget)
        log.info(
            "a budget of %d finds %d of %d true neighbours",
            budget,
            n_found,
            len(min_budgets),
        )
        return budget

    def _visits(
        self, queries: DataFrame, budget: int, leaves_per_cell: int
    ) -> DataFrame:
        """Return one row per query and ``cell`` to probe, with the ``leaves`` to search in that cell."""
        walk = self._walker()

        def route_query(vector: list[float]) -> Iterator[tuple[int, list[int]]]:
            probed_leaves = sorted(
                leaf
                for leaf, _ in takewhile(lambda item: item[1] < budget, walk(vector))
            )
            for cell, leaves in groupby(
                probed_leaves, lambda leaf: leaf // leaves_per_cell
            ):
                yield cell, list(leaves)

        partitioned = _select_valid_vectors(queries, "query_id").repartition(
            get_parallelism(queries.sparkSession)
        )
        output_schema = "cell long, leaves array<long>"
        return stage_to_parquet(
            flat_map_rows(
                partitioned,
                partitioned.columns,
                [F.col("embedding")],
                route_query,
                output_schema,
            )
        )

    def search(
        self, queries: DataFrame, budget: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` candidates of each query.

        Leaves are always scanned in full, and ``tile_rows`` does not affect the result.
        """
        width, k = self.width, self.k
        leaves_per_cell = max(int(0.8 * tile_rows / max(self.leaf_sizes.mean(), 1)), 1)
        probes = self._visits(queries, budget, leaves_per_cell)
        index_rows = self.rows.withColumn("leaf", F.explode("leaves")).drop("leaves")
        index_rows = index_rows.withColumn(
            "cell", F.floor(F.col("leaf") / leaves_per_cell)
        )

        def count_tiles(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(alias))

        def hash_to_tile(count_col: str, id_col: str) -> Column:
            return F.pmod(F.xxhash64(id_col, "embedding"), F.col(count_col))

        def explode_tiles(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        # Safe to broadcast: there are no more cells than leaves, which the sample size bounds.
        grid = F.broadcast(
            count_tiles(index_rows, "across").join(count_tiles(probes, "down"), "cell")
        )

        def group_by_tile(df: DataFrame, x: Column, y: Column):
            with_tiles = df.join(grid, "cell").select(
                *df.columns, x.alias("x"), y.alias("y")
            )
            partitioned = with_tiles.repartition(
                get_parallelism(df.sparkSession), "cell", "x", "y"
            )
            return partitioned.groupBy("cell", "x", "y")

        def rerank_tile(rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
            probed_leaves = tile_queries["leaves"].combine_chunks()
            queries_by_leaf = _group_by_leaf(
                probed_leaves.flatten().to_numpy(),
                probed_leaves.value_parent_indices().to_numpy(),
            )
            rows_by_leaf = _group_by_leaf(rows["leaf"].to_numpy(), np.arange(len(rows)))
            candidate_groups = (
                (queries_by_leaf[leaf], rows_by_leaf[leaf])
                for leaf in queries_by_leaf
                if leaf in rows_by_leaf
            )
            return _rerank(rows, tile_queries, candidate_groups, width, k)

        row_tiles = group_by_tile(
            index_rows, hash_to_tile("across", "vec_id"), explode_tiles("down")
        )
        query_tiles = group_by_tile(
            probes, explode_tiles("across"), hash_to_tile("down", "query_id")
        )
        matches = row_tiles.cogroup(query_tiles).applyInArrow(
            rerank_tile, _MATCH_SCHEMA
        )
        return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate neighbours.

    Both inputs need ``vec_id`` and ``embedding`` columns; no other column is read. ``score`` is the
    cosine similarity of the input vectors in double precision, with ties broken by the smaller id.
    A query never matches its own id, and returns all other rows if there are at most ``k``.

    Rows are ignored if the id is null, or if the vector is null, empty, all zeros, or contains a
    null, NaN or infinity. Shorter vectors are zero-padded. Duplicate rows count once, and queries
    with the same id share one result list. If either input is empty, the result is empty.
    """
    index = ForestIndex.build(embeddings, k)
    return index.search(queries, index.budget_for(queries, recall))


def neighbour_report(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest ``embeddings`` for each row whose id is a multiple of ``query_every``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0)
    )
