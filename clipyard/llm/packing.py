"""Tokenize documents and pack them into training sequences with bulk-synchronous best-fit packing.

Each step range-sorts the pending pieces together with the gaps (remaining capacity) of the open
sequences, in descending order of size. Each piece is matched to the smallest free gap that fits
it; pieces competing for the same gap get the next ones by rank. Matching needs no stack: a running
count of gaps minus pieces assigns each entry a level, and a piece's gap is the preceding entry on
its level. The gaps are then updated, and the steps repeat until no pieces are pending.

Only counts by size are collected to the driver. They determine how many sequences to open.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from clipyard.llm.texts import (
    TextBatch,
    byte_class,
    iter_chunk_slices,
    counts_to_offsets,
    repartition_if_small,
    counts_to_row_indices,
    cache_per_worker,
    concat_ranges,
    release_memory,
)
from clipyard.operators.ranking import with_running_totals
from clipyard.runtime import checkpoint, new_scratch_path, stage_to_parquet
from clipyard.sources.chunks import locate, flat_map_files

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_BYTES = 4

_MOST_KNOWN_BYTES = 24 << 20
_WORDS_PER_CALL = 2_000
_CHUNK_BYTES = 4 << 20
_PIECE_FIELDS = "piece int, start long, length long, ids binary"

_LETTER_BYTE_CLASS = byte_class(ascii_letters.encode())
_PUNCTUATION_BYTE_CLASS = byte_class(punctuation.encode())
# UTF-8 lead bytes that never start whitespace. Non-ASCII whitespace starts with C2 or E1-E3.
_VISIBLE_CHAR_START_BYTE_CLASS = byte_class(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class CachedWordEncoder:
    """Encode whole texts with a tokenizer, caching the token ids of each distinct word.

    Byte-level BPE never merges across the boundaries of its pre-tokenizer regex, so texts are
    split at positions where that regex always splits and the ids of each part are cached. Any
    other kind of tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode() for token in added_tokens]
        self.can_cut = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self.known = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return split offsets: before a space or newline that precedes a word, after that newline,
        and between a letter and punctuation, but never at or inside an added token."""
        if not self.can_cut:
            return np.unique(texts.offsets)
        before_visible = texts.marks(_VISIBLE_CHAR_START_BYTE_CLASS)[1:]
        ends_line = (texts.bytes[:-1] == ord("\n")) & before_visible
        ends_word = (
            texts.marks(_LETTER_BYTE_CLASS)[:-1]
            & texts.marks(_PUNCTUATION_BYTE_CLASS)[1:]
        )

        is_split = np.zeros(len(texts.bytes) + 1, bool)
        is_split[:-2] = ends_line | ((texts.bytes[:-1] == ord(" ")) & before_visible)
        # Ignore the lookahead from a text's last byte, since it reads into the next text.
        is_split[texts.offsets[1:] - 1] = False
        is_split[1:-1] |= ends_line | ends_word
        for token in self.added:
            pos = texts.raw.find(token)
            while pos >= 0:
                is_split[max(pos - 1, 0) : pos + len(token)] = False
                pos = texts.raw.find(token, pos + 1)
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self.known_ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.large_string())
            strings = batch.to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self.known_ids.type)
            )
        self.known = pa.concat_arrays([self.known, words])
        self.known_ids = pa.concat_arrays(id_arrays)

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        while self.known.nbytes + self.known_ids.nbytes > _MOST_KNOWN_BYTES:
            # Common words are cached early, so evict the newest entries.
            n_retained = len(self.known) * 3 // 4
            self.known, self.known_ids = (
                self.known[:n_retained],
                self.known_ids[:n_retained],
            )
        texts = TextBatch(strings)
        split_offsets = self._cuts(texts)
        words = texts.between(split_offsets).dictionary_encode()

        # Probe the chunk's small dictionary with the cache to avoid building a large hash table.
        dict_indices = pc.fill_null(
            pc.index_in(self.known, words.dictionary), -1
        ).to_numpy()
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        self._learn(words.dictionary.take(misses))

        ids = self.known_ids.take(cache_indices).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, texts.offsets)],
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // max_tokens)
    doc_idx = counts_to_row_indices(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    end = lengths[doc_idx] - max_tokens * (n_pieces[doc_idx] - 1 - piece_idx)
    start = np.maximum(end - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(TOKEN_ID_BYTES * counts_to_offsets(end - start)),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_pieces(
    docs: DataFrame, max_tokens: int, tokenizer_path: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and return one row per piece.

    Only documents longer than ``max_tokens`` are split, into pieces of that length; the first
    piece may be shorter. The output columns are ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). Only
    ``doc_id`` and ``text`` are read.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that is only needed on the driver. By default
    it is loaded from ``TOKENIZER_DIR``. A null or empty text produces just ``eos_id``. Duplicate
    rows and rows with a null id are processed like any other document.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    get_encoder = cache_per_worker(
        docs.sparkSession, CachedWordEncoder, path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                release_memory()

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return texts.mapInArrow(tokenize_batches, schema)


@dataclass(frozen=True)
class _PackingStep:
    shortest: int
    longest: int
    n_opened: int
    offers_per_gap: int


def _plan_step(piece_counts: np.ndarray, gap_counts: np.ndarray) -> _PackingStep:
    """Plan a packing step from the size histograms of pending pieces and gaps.

    The number of sequences opened is a lower bound for any packing: for every size, the pieces
    at least that large must fit both by volume and by count. A gap that fits several of the
    longest pieces is offered multiple times, as often as needed to cover all pending pieces.
    """
    capacity = len(gap_counts) - 1
    all_sizes = np.arange(capacity + 1)
    sizes = np.flatnonzero(piece_counts)

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1][sizes]

    volume_bounds = suffix_sums((piece_counts - gap_counts) * all_sizes) / capacity
    n_fitting = np.array([(all_sizes // size) @ gap_counts for size in sizes])
    count_bounds = (suffix_sums(piece_counts) - n_fitting) / (capacity // sizes)
    n_opened = ceil(max(volume_bounds.max(), count_bounds.max(), 0))

    max_offers = all_sizes // sizes[-1]
    n_pending = piece_counts.sum()
    n_offers = 1
    while (
        n_offers < max_offers[-1]
        and np.minimum(max_offers, n_offers) @ gap_counts + n_offers * n_opened
        < n_pending
    ):
        n_offers += 1
    return _PackingStep(int(sizes[0]), int(sizes[-1]), n_opened, n_offers)


def _build_packing_queue(state: DataFrame) -> DataFrame:
    """Return the pending pieces and the gap of each open sequence as ``(id, size, is_gap)``."""
    is_gap = F.col("sequence_id").isNotNull()
    return state.filter(F.col("is_last")).select(
        F.coalesce("sequence_id", "id").alias("id"),
        F.when(is_gap, F.col("room")).otherwise(F.col("size")).alias("size"),
        is_gap.alias("is_gap"),
    )


def _match_pieces_to_gaps(queue: DataFrame, step: _PackingStep) -> DataFrame:
    """Add the ``sequence_id`` of each gap and each matched piece. Unmatched pieces get null."""
    size, is_gap = F.col("size"), F.col("is_gap")
    # An offer is the capacity guaranteed to remain after the gap's earlier offers are filled.
    n_offers = F.least(F.floor(size / step.longest), F.lit(step.offers_per_gap))
    last_offer = size - F.greatest(n_offers - 1, F.lit(0)) * step.longest
    offer = F.explode(F.sequence(size, last_offer, F.lit(-step.longest)))
    rank = -2 * F.col("offer") - is_gap.cast("long")
    entries = queue.withColumn("offer", offer).withColumn("rank", rank)

    with_depth = with_running_totals(
        entries, ["rank", "id"], {"depth": F.when(is_gap, 1).otherwise(-1)}
    )
    # Each level has at most one gap and one piece per size, regardless of the total row count.
    level_window = Window.partitionBy(F.col("depth") - is_gap.cast("long")).orderBy(
        "rank"
    )
    sequence_id = F.when(is_gap, F.col("id")).otherwise(F.lag("id").over(level_window))
    matched = with_depth.withColumn("sequence_id", sequence_id).filter(
        F.col("offer") == size
    )
    return matched.select("id", "size", "is_gap", "sequence_id")


def _add_remaining_capacity(matched: DataFrame) -> DataFrame:
    """Add ``room``, the capacity left after each entry, and ``is_last`` within its sequence."""
    sequence_window = Window.partitionBy(F.coalesce("sequence_id", "id")).orderBy(
        F.desc("is_gap"), F.desc("size"), "id"
    )
    delta = F.when(F.col("is_gap"), F.col("size")).otherwise(-F.col("size"))
    return matched.withColumns(
        {
            "room": F.sum(delta).over(sequence_window),
            "is_last": F.lead("id").over(sequence_window).isNull(),
        }
    )


def _compute_placements(sizes: DataFrame, capacity: int) -> DataFrame:
    """Map ``(id, size)`` to ``(id, sequence_id, offset)``. Odd ids are reserved for new sequences."""
    spark, size = sizes.sparkSession, F.col("size")
    # Pieces larger than half the capacity cannot share a sequence, so each starts its own.
    initial_columns = {
        "is_gap": F.lit(False),
        "sequence_id": F.when(2 * size > capacity, F.col("id")),
        "room": capacity - size,
        "is_last": F.lit(True),
    }
    states = [sizes.withColumns(initial_columns)]
    n_opened = 0
    while True:
        queue = _build_packing_queue(states[-1])
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, length, count in queue.groupBy("is_gap", "size").count().collect():
            counts[int(is_gap), length] = count
        if not counts[0].any():
            break
        step = _plan_step(*counts)
        new_gaps = spark.range(n_opened, n_opened + step.n_opened).select(
            (2 * F.col("id") + 1).alias("id"),
            F.lit(capacity).alias("size"),
            F.lit(True).alias("is_gap"),
        )
        n_opened += step.n_opened
        matched = _match_pieces_to_gaps(
            queue.filter(size >= step.shortest).unionByName(new_gaps), step
        )
        states.append(checkpoint(_add_remaining_capacity(matched)))

    entries = reduce(DataFrame.unionByName, states)
    assigned = entries.filter(~F.col("is_gap") & F.col("sequence_id").isNotNull())
    return assigned.select(
        "id", "sequence_id", (capacity - F.col("room") - size).alias("offset")
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and a contiguous, zero-based ``offset``.

    No sequence exceeds ``capacity``. Sequence ids are arbitrary, as is the placement of pieces of
    equal length. Duplicate rows are packed independently. Both columns are null for a row whose
    length is null, below 1 or above ``capacity``. Other columns are preserved, except that
    existing ``sequence_id`` or ``offset`` columns are replaced.
    """
    spark, size = pieces.sparkSession, F.col("size")
    indexed = pieces.drop("sequence_id", "offset").select(
        (2 * F.monotonically_increasing_id()).alias("id"),
        F.col("length").cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    # Materialize so that the ids are stable and the packing steps can read sizes without the payload.
    path = new_scratch_path(spark, "pieces")
    indexed.write.parquet(path)
    indexed = spark.read.schema(indexed.schema).parquet(path)

    sizes = indexed.filter(size.between(1, capacity)).select("id", "size")
    # With one row per piece, the placements are too large to broadcast. A shuffle hash join at
    # least avoids sorting the wide rows that carry token ids.
    placements = _compute_placements(sizes, capacity).hint("shuffle_hash")
    return indexed.join(placements, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start ``offsets``."""

    def concat_binary(arrays: Column) -> Column:
        return F.aggregate(arrays, F.lit(b""), lambda acc, x: F.concat(acc, x))

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        concat_binary(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run ``pack_best_fit`` and ``assemble_sequences``, shuffling the token ids only once.

    The ``ids`` are staged to shared storage, and only references to them go through packing. Tasks
    then read them in storage order and shuffle them directly to their sequence. Pieces without
    ``ids`` or a valid ``length`` are dropped. No other column is read.
    """
    staged = stage_to_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("piece_id"),
            "length",
            F.col("ids").alias("content"),
            F.length("ids").cast("long").alias("size_bytes"),
        )
    )
    packed = pack_best_fit(
        locate(staged, ["piece_id"]).select("length", "content"), capacity
    )
    assigned = packed.dropna(subset="sequence_id")
    fetched = flat_map_files(
        assigned, ["sequence_id", "offset"], lambda ids: [(ids[:],)], "ids binary"
    )
    return assemble_sequences(fetched)


def packing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` and return each piece's placement, with a checksum instead of its ids.

    Duplicate rows are packed too, and a null text is treated as empty. Empty input returns no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_pieces(repartition_if_small(docs), SEQUENCE_TOKENS)
    with_checksum = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(with_checksum, SEQUENCE_TOKENS)


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Pack all ``documents`` and write the token ids of each sequence to ``output_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_pieces(repartition_if_small(docs), SEQUENCE_TOKENS)
    pack_sequences(pieces, SEQUENCE_TOKENS).write.parquet(output_dir)
