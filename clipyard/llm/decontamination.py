"""Detect documents that overlap with benchmark items, to keep evaluation data out of training.

The n-grams of all items are matched at once with the Wu-Manber (1994) multi-pattern algorithm,
using words as symbols. The benchmark is broadcast, so the documents are never shuffled.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from math import ceil
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.texts import (
    Runs,
    TextBatch,
    byte_class,
    interval_mask,
    derive_hashes,
    make_list_array,
    counts_to_offsets,
    repartition_if_small,
    counts_to_row_indices,
    cache_per_worker,
    concat_ranges,
    rolling_hashes,
    make_struct_array,
    text_udf,
)
from clipyard.operators.joins import anti_join, broadcast_if_small
from clipyard.runtime import checkpoint

_WORD_BYTE_CLASS = byte_class(
    [*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)]
)
_OVERLAP_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"

BLOCK_BYTES = 16 << 20

_MAX_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_MAX_TABLE_BITS = 26
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


class WuManber:
    """Matcher for distinct patterns of ``length`` words, located at ``starts`` in ``words``.

    A cursor points at the last block of words in a candidate match. The shift table maps that block
    to the distance the cursor can advance without missing a match. When the shift is zero, the
    suffix block's hash selects a bucket of patterns, the prefix block's hash filters it, and the
    words are compared exactly. The scan is vectorized over thousands of cursors, each covering its
    own segment of the text.
    """

    def __init__(
        self, words: Runs, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.words = words
        self.starts = starts
        self.length = length
        self.block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self.last_block = length - self.block
        block_hashes = rolling_hashes(hashes, self.block)

        table_bits = min((16 * len(starts) * length).bit_length(), _MAX_TABLE_BITS)
        self.unused_bits = 64 - table_bits
        self.shifts = np.full(
            1 << table_bits, self.last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self.last_block + 1):
            self.shifts[block_hashes[starts + offset] >> self.unused_bits] = (
                self.last_block - offset
            )

        keys = self._bucket_keys(block_hashes, starts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _bucket_keys(self, block_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block's hash into the high 32 bits and the prefix block's into the low."""
        return (block_hashes[starts + self.last_block] & _HIGH_32_BITS_MASK) | (
            block_hashes[starts] >> 32
        )

    def _stops(self, block_hashes: np.ndarray) -> np.ndarray:
        """Return the start indices of candidate matches that the shift table cannot rule out."""
        cursors = np.arange(self.last_block, len(block_hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(block_hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[block_hashes[cursors] >> self.unused_bits]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates) - self.last_block

    def search(self, words: Runs, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and pattern index of every match that lies within a single text."""
        block_hashes = rolling_hashes(hashes, self.block)
        starts = self._stops(block_hashes)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + self.length <= text_ends]

        keys = self._bucket_keys(block_hashes, starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = starts[counts_to_row_indices(bucket_sizes)]
        pattern_idx = self.by_key[concat_ranges(bucket_starts, bucket_sizes)]

        for offset in range(self.length):
            is_match = words.same_as(
                starts + offset, self.words, self.starts[pattern_idx] + offset
            )
            starts = starts[is_match]
            pattern_idx = pattern_idx[is_match]
        return starts, pattern_idx


def _tokenize_words(strings: pa.Array) -> Runs:
    return TextBatch(pc.ascii_lower(strings)).runs(_WORD_BYTE_CLASS)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 1 << 32)


class _NgramIndex:
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    def __init__(
        self, words: Runs, hashes: np.ndarray, n_ngrams: np.ndarray, length: int
    ):
        starts = concat_ranges(words.offsets[:-1], n_ngrams)
        digest_halves = [
            rolling_hashes(word_hashes, length)[starts]
            for word_hashes in (hashes, derive_hashes(hashes, 0))
        ]
        digests = np.column_stack(digest_halves).view("V16").ravel()
        _, first_idx, ngram_idx = np.unique(
            digests, return_index=True, return_inverse=True
        )
        self.searcher = WuManber(words, hashes, starts[first_idx], length)
        ngram_idx, self.items = _distinct_pairs(
            ngram_idx, counts_to_row_indices(n_ngrams)
        )
        self.n_items = np.bincount(ngram_idx)
        self.first_item = counts_to_offsets(self.n_items)

    def items_of(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text_idx, ngram_idx = _distinct_pairs(text_idx, ngram_idx)
        n_items = self.n_items[ngram_idx]
        return (
            text_idx[counts_to_row_indices(n_items)],
            self.items[concat_ranges(self.first_item[ngram_idx], n_items)],
        )


class _BenchmarkBlock:
    """N-gram indexes for a block of items. Short items are indexed separately to keep shifts large."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = _tokenize_words(items["text"].combine_chunks())
        hashes = words.hashes()
        lengths = np.minimum(words.counts, ngram_size)
        self.groups = [
            _NgramIndex(
                words, hashes, (words.counts - length + 1) * (lengths == length), length
            )
            for length in np.unique(lengths[lengths > 0]).tolist()
        ]

    def overlap(self, strings: pa.Array) -> pa.StructArray:
        words = _tokenize_words(strings)
        hashes = words.hashes()
        word_to_text = counts_to_row_indices(words.counts)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [(word_to_text[:0], word_to_text[:0])]
        for ngram_index in self.groups:
            starts, matched_ngrams = ngram_index.searcher.search(words, hashes)
            is_hit |= interval_mask(
                starts, starts + ngram_index.searcher.length, len(words)
            )
            text_item_pairs.append(
                ngram_index.items_of(word_to_text[starts], matched_ngrams)
            )

        text_idx, item_idx = _distinct_pairs(
            *map(np.concatenate, zip(*text_item_pairs))
        )
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[word_to_text[hits]]).astype(np.int32)
        n_items = np.bincount(text_idx, minlength=len(strings))
        return make_struct_array(
            n_words=words.counts,
            hit_words=make_list_array(positions, np.searchsorted(hits, words.offsets)),
            item_ids=make_list_array(
                self.item_ids.take(item_idx), counts_to_offsets(n_items)
            ),
        )


def _make_overlap_udf(items_df: DataFrame, ngram_size: int) -> Callable[..., Column]:
    get_block = cache_per_worker(
        items_df.sparkSession, _BenchmarkBlock, items_df.toArrow(), ngram_size
    )
    return text_udf(lambda strings: get_block().overlap(strings), _OVERLAP_SCHEMA)


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge an array of per-block overlaps for the same text into a single overlap."""

    def union_field(field: str) -> Column:
        distinct = F.array_distinct(F.flatten(F.array_compact(overlaps[field])))
        return F.sort_array(F.array_compact(distinct)).alias(field)

    n_words = F.array_max(overlaps["n_words"]).alias("n_words")
    return F.struct(n_words, union_field("hit_words"), union_field("item_ids"))


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    item_id = F.col("item_id").cast("string").alias("item_id")
    items_df = benchmark_df.select(item_id, F.col("text").cast("string")).distinct()
    n_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    n_blocks = ceil((n_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items_df.filter(block_id == i) for i in range(n_blocks)]


def _find_overlapping_texts(
    docs_df: DataFrame, blocks: Iterable[DataFrame], ngram_size: int
) -> DataFrame:
    """Return the ``digest`` and ``overlap`` of each distinct text that matches any block."""
    hit_dfs = []
    for items_df in blocks:
        overlap_df = docs_df.select(
            _digest(), _make_overlap_udf(items_df, ngram_size)("text")
        ).toDF("digest", "overlap")
        hit_dfs.append(checkpoint(overlap_df.filter(F.size("overlap.hit_words") > 0)))
    by_digest = reduce(DataFrame.union, hit_dfs).groupBy("digest")
    return by_digest.agg(_merge_overlaps(F.collect_set("overlap")).alias("overlap"))


def find_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct with the full ``text``'s ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. ``hit_words``
    holds the zero-based positions of words covered by a matching n-gram, and ``item_ids`` lists the
    items with a match, sorted as strings.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text. Each block uses roughly
    20 times that in worker memory and takes one pass over the documents. Only the hits are kept
    between passes, keyed by the digest of their text.

    A null or empty document or item has no words. Items that share an id count as one item. An item
    with a null id still matches words but is not listed. All rows of ``docs_df`` are preserved,
    including duplicates, and an existing ``overlap`` column is replaced. An empty benchmark matches
    nothing.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark_df, block_bytes)
    last_overlap = _make_overlap_udf(last_block, ngram_size)("text")
    if not earlier_blocks:
        return docs_df.withColumn("overlap", _merge_overlaps(F.array(last_overlap)))
    hits_df = broadcast_if_small(
        checkpoint(_find_overlapping_texts(docs_df, earlier_blocks, ngram_size))
    )
    # Run the last pass before the join, so the text column is pruned unless the caller selects it.
    scanned_df = docs_df.withColumn(
        "overlap", F.struct(_digest().alias("digest"), last_overlap.alias("last"))
    )
    doc_overlap = F.col("docs.overlap")
    other_cols = [name for name in docs_df.columns if name != "overlap"]
    joined_df = scanned_df.alias("docs").join(
        hits_df.alias("hits"), doc_overlap.digest == hits_df.digest, "left"
    )
    overlap = _merge_overlaps(
        F.array(doc_overlap["last"], F.col("hits.overlap"))
    ).alias("overlap")
    return joined_df.select(*[scanned_df[name] for name in other_cols], overlap)


def is_contaminated(overlap: Column, min_hit_percent: int = 5) -> Column:
    """Return whether at least one word, and at least ``min_hit_percent`` of all words, matched."""
    n_hit = F.size(overlap["hit_words"]).cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_hit_percent * overlap["n_words"])


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out contaminated rows, leaving all columns unchanged."""
    blocks = _split_benchmark(benchmark_df, block_bytes)
    if len(blocks) == 1:
        return docs_df.filter(
            ~is_contaminated(_make_overlap_udf(blocks[0], ngram_size)("text"))
        )
    contaminated_df = checkpoint(
        _find_overlapping_texts(docs_df, blocks, ngram_size).filter(
            is_contaminated(F.col("overlap"))
        )
    )
    keyed_df = docs_df.select(_digest().alias("digest"), F.struct("*").alias("row"))
    return anti_join(keyed_df, contaminated_df, ["digest"]).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each row in ``documents`` overlaps ``benchmark``, and with which items."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_overlap(repartition_if_small(docs_df), benchmark_df).select(
        "doc_id",
        "overlap.n_words",
        F.size("overlap.hit_words").cast("long").alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
    )


# DuckDB SQL equivalent of the report, using a brute-force join on every document n-gram.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND words <> []),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[n + 1 : n + width], ' ')
                   FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""
