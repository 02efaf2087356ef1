"""Test token ids against the reference tokenizer, and packing against sequential best-fit decreasing."""

import os
from bisect import bisect_left, insort
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clipyard.llm import packing
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA, read_sample_rows, write_table
from tests.model.basics import group_rows
from tests.support import (
    LARGE_TABLE_PLANS,
    assert_same_rows,
    get_exchanged_columns,
    session_settings,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r\n",
    "\t",
    "a",
    "The",
    "'s",
    "'ll",
    "'",
    ".",
    "!?",
    "12",
    "é",
    "日",
]
TEXT_FRAGMENTS += [
    "😀",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\u3000",
    "\x1c",
    "\0",
    "e\u0301",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|"]
RANDOM = Random(8)


def read_tokenizer_file(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(packed: list, capacity: int) -> None:
    sequences = group_rows(sorted(packed, key=lambda row: row.offset), "sequence_id")
    for pieces in sequences.values():
        ends = np.cumsum([piece.length for piece in pieces]).tolist()
        assert [piece.offset for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    n_reference_bins = best_fit_decreasing([row.length for row in packed], capacity)
    assert len(sequences) <= 1.005 * n_reference_bins + 1


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(packing, "_MOST_KNOWN_BYTES", 200_000)
    rng = Random(7)
    encoder = packing.CachedWordEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    for _ in range(20):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(1_000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_index_lists_each_piece_once_in_tightly_packed_sequences(
    spark, sample_dir, tmp_path
):
    rows = [(-n, " a" * n) for n in (2046, 2047, 2048, 4095)]
    rows += EDGE_CASE_ROWS + read_sample_rows(sample_dir, "documents", "doc_id", "text")
    index = packing.packing_index(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, rows)
    ).collect()
    expected = [(*metadata, crc32(ids)) for *metadata, ids in expected_pieces(rows)]
    assert_same_rows([row[:5] for row in index], expected)
    assert_well_packed(index, 2048)


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 700,
        [51] * 60 + [50] * 61 + [49] * 30 + [100],
        [RANDOM.randint(1, 100) if n % 3 else 17 for n in range(3_000)],
        [RANDOM.randint(20, 45) for _ in range(2_000)],
    ],
    ids=["tiny", "about half", "a third alike", "middling"],
)
def test_distributed_packing_is_as_tight_as_sequential_best_fit(spark, lengths):
    invalid_rows = [(None, "old"), (0, "old"), (101, "old")]
    rows = [(length, "old") for length in lengths] + invalid_rows
    pieces = spark.createDataFrame(rows, "length long, offset string")
    with session_settings(spark, LARGE_TABLE_PLANS):
        packed = packing.pack_best_fit(pieces, 100).collect()
    assigned = [row for row in packed if row.sequence_id is not None]
    assert sorted(row.length for row in assigned) == sorted(lengths) and len(
        packed
    ) == len(rows)
    assert_well_packed(assigned, 100)


def test_piece_is_assigned_to_best_fitting_sequence(spark):
    pieces = spark.createDataFrame(
        [(60,), (70,), (80,), (29,), (28,), (19,)], "length long"
    )
    sequences = group_rows(
        packing.pack_best_fit(pieces, 100).collect(), "sequence_id"
    ).values()
    lengths_per_sequence = sorted(
        sorted(row.length for row in rows) for rows in sequences
    )
    assert lengths_per_sequence == [[19, 80], [28, 60], [29, 70]]


def test_written_sequences_split_back_into_original_pieces(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", TEXTS_SCHEMA, EDGE_CASE_ROWS)
    packing.write_sequences(spark, data_dir, str(tmp_path / "out"))
    actual = [
        piece.tobytes()
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
        for piece in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(actual) == sorted(
        piece[-1] for piece in expected_pieces(EDGE_CASE_ROWS)
    )


def test_token_ids_are_not_shuffled_before_sequence_assembly(spark, monkeypatch):
    rows = [(n % 7 + 1, bytes([n]) * 4 * (n % 7 + 1)) for n in [*range(40), 3, 3]]
    pieces = spark.createDataFrame(
        [*rows, (None, b""), (2, None)], "length long, ids binary"
    )
    monkeypatch.setattr(packing, "assemble_sequences", lambda df: df)
    unassembled = packing.pack_sequences(pieces, 10)
    assert not any("binary" in column for column in get_exchanged_columns(unassembled))
    assert sorted(row.ids for row in unassembled.collect()) == sorted(
        ids for _, ids in rows
    )
    assert packing.pack_sequences(pieces.limit(0), 10).isEmpty()


def test_empty_table_produces_no_sequences(spark, tmp_path):
    assert packing.packing_index(
        spark, write_table(tmp_path, "documents", TEXTS_SCHEMA, [])
    ).isEmpty()
