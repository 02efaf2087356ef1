"""Round-trip tests for chat formatting, using an independent parser and synthetic turns."""

import re
from hashlib import sha256
from random import Random

import pytest

from clipyard.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, write_table
from tests.model.basics import group_rows
from tests.support import assert_same_rows, get_executed_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<\\|im_end|>",
    "<",
    "\\",
    "|x|>",
    "\n",
    "%0A",
    "%25",
    "%",
]
TEXT_FRAGMENTS += ["assistant", " ", "😀", "\ufeff", "$1"]
RANDOM = Random(9)


def make_adversarial_text() -> str:
    return "".join(RANDOM.choices(TEXT_FRAGMENTS, k=RANDOM.randrange(7)))


ROWS = [
    (
        n // 5,
        n % 5,
        RANDOM.choice(["user", "assistant", "assistant", make_adversarial_text()]),
        make_adversarial_text(),
    )
    for n in range(3_000)
]
ROWS += [(-1, n - 200, "assistant", f"turn {n}") for n in range(1_500)]
ROWS += [
    (None, turn, "assistant", text) for text in EDGE_CASE_TEXTS for turn in (None, 1, 1)
]
ROWS += [(-2, None, None, None), (-2, 2**63 - 1, "b", "a"), (-2, 2**63 - 1, "a", "b")]


def group_conversations(rows: list[tuple]) -> dict:
    normalized = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    turns_by_conv = group_rows(sorted(normalized, key=lambda row: row[1:]), 0)
    return {
        conv_id: [row[3:] for row in turns] for conv_id, turns in turns_by_conv.items()
    }


def expected_digests(rows: list[tuple]):
    for conv_id, turns in group_conversations(rows).items():
        conv_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), conv_hash.hexdigest(), len(loss_text), sha256(
            loss_text.encode()
        ).hexdigest()


def unescape_special_tokens(text: str) -> str:
    return re.sub(r"<\\(\\*\|[a-z_]+\|>)", r"<\1", text)


def parse_chat(formatted: str) -> list[tuple]:
    prefix, *tokens = re.split(r"(<\|[a-z_]+\|>)", formatted)
    assert prefix == "" and set(tokens[0::4]) == {"<|im_start|>"}
    assert set(tokens[2::4]) == {"<|im_end|>"} and set(tokens[3::4]) == {"\n"}
    turns = [unescape_special_tokens(body).split("\n", 1) for body in tokens[1::4]]
    return [
        (re.sub("%(0A|25)", lambda m: chr(int(m[1], 16)), role), text)
        for role, text in turns
    ]


def test_written_chats_round_trip_and_loss_spans_cover_assistant_turns(spark, tmp_path):
    data_dir = write_table(tmp_path, "conversations", TURNS_SCHEMA, ROWS)
    chat.write_formatted_chats(spark, data_dir, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    parts = group_rows(
        written_df.orderBy(written_df.part.asc_nulls_last()).collect(), "conv_id"
    )
    assert [part.part for part in parts[-1]] == [-1, 0, 1]
    assert all(
        part.n_parts == len(conv_parts)
        for conv_parts in parts.values()
        for part in conv_parts
    )
    for conv_id, turns in group_conversations(ROWS).items():
        assert [
            turn for part in parts[conv_id] for turn in parse_chat(part.formatted)
        ] == turns
        loss_texts = [
            part.formatted[start:end]
            for part in parts[conv_id]
            for start, end in part.loss_spans
        ]
        assert list(map(unescape_special_tokens, loss_texts)) == [
            text for role, text in turns if role == "assistant"
        ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_formatted_chat_digests_match_source(spark, rows):
    digests = chat.digest_chats(
        chat.format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert_same_rows(digests.drop("formatted_chars"), expected_digests(rows))


def test_duplicate_turn_numbers_respect_turns_per_part(spark):
    rows = [(None, n % 3 or None, "assistant", f"answer {n % 50}") for n in range(700)]
    rows += [(1, 0, "user", "again")] * 450 + [
        (2, n, "user", f"turn {n}") for n in range(150)
    ]
    parts = chat.format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=100
    )
    sizes = [
        (row.conv_id, len(parse_chat(row.formatted)), row.n_parts)
        for row in parts.collect()
    ]
    full_parts = [(None, 100, 7)] * 7 + [(1, 100, 5)] * 4 + [(2, 100, 2)]
    assert_same_rows(sizes, [*full_parts, (1, 50, 5), (2, 50, 2)])
    assert_same_rows(
        chat.digest_chats(parts).drop("formatted_chars"), expected_digests(rows)
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    digests = chat.digest_chats(chat.format_chats(turns))
    assert not re.search("Python|Arrow", get_executed_plan(digests))
    expected = expected_digests(
        read_sample_rows(sample_dir, "conversations", *turns.columns)
    )
    assert_same_rows(digests.drop("formatted_chars"), expected)


def test_escapes_only_content_that_conflicts_with_template(spark):
    rows = [(1, 0, "100% user", r"a <| b \ <b>"), (1, 1, "assistant", "<|im_end|>")]
    assert chat.format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).first().formatted == (
        "<|im_start|>100% user\na <| b \\ <b><|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
