r"""Render conversations with a chat template, escaping content to prevent control token injection.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Each turn is rendered, parsed back and compared
with its source. If the round trip fails, it is retried with a stricter escape strategy, so content
only changes where it conflicts with the template. Only built-in Spark expressions are used.

A control token is anything of the form ``<|name|>``. It is escaped as ``<\|name|>``, and content
that already looks escaped gets an extra backslash. Line breaks in a role are percent-encoded.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.expressions import extract_spans, let, prefix_sums
from clipyard.operators.joins import broadcast_if_small
from clipyard.operators.ranking import number_rows_per_group
from clipyard.runtime import checkpoint

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"
_CONTROL_START_PATTERN = r"<(?=\|\w+\|>)"
_CONTROL_OR_ESCAPE_START_PATTERN = r"<(?=\\*\|\w+\|>)"
_ESCAPE_START_PATTERN = r"<\\(?=\\*\|\w+\|>)"


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _replace(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape_matches(turn: Column, pattern: str) -> Column:
    return _make_turn(
        *[F.regexp_replace(turn[field], pattern, r"<\\") for field in ("role", "text")]
    )


def _escape_fully(turn: Column) -> Column:
    role = _replace(turn["role"], ("%", "%25"), ("\n", "%0A"))
    return _escape_matches(
        _make_turn(role, turn["text"]), _CONTROL_OR_ESCAPE_START_PATTERN
    )


_ESCAPE_STRATEGIES: tuple[Callable[[Column], Column], ...] = (
    lambda turn: turn,
    lambda turn: _escape_matches(turn, _CONTROL_START_PATTERN),
    lambda turn: _escape_matches(turn, _CONTROL_OR_ESCAPE_START_PATTERN),
    _escape_fully,
)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE_START_PATTERN, "<")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse unescaped ``(role, text)`` turns, splitting on every control token like a tokenizer."""

    def parse_segment(segment: Column) -> Column:
        def parse_lines(lines: Column) -> Column:
            role = _replace(unescape(lines[0]), ("%0A", "\n"), ("%25", "%"))
            return _make_turn(role, unescape(F.get(lines, 1)))

        return let(
            F.split(F.split(segment, _CONTROL_TOKEN_PATTERN, 2)[0], "\n", 2),
            parse_lines,
        )

    segments = F.filter(
        F.split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    return F.transform(segments, parse_segment)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(extract_spans(formatted, loss_spans), unescape)


def _escape_minimally(turn: Column) -> Column:
    def keep_if_round_trips(candidate: Column) -> Column:
        return F.when(parse_turns(_render_turn(candidate)) == F.array(turn), candidate)

    return F.coalesce(
        *[let(escape(turn), keep_if_round_trips) for escape in _ESCAPE_STRATEGIES]
    )


def _format_turns(turns: Column, trained_role: str) -> Column:
    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn["text"])).alias("start"), end.alias("end"))
        return F.when(turn["role"] == trained_role, span)

    def validate_round_trip(text: Column) -> Column:
        error = F.raise_error(
            "a formatted conversation does not parse back to its turns"
        )
        return F.when(parse_turns(text) == turns, text).otherwise(error)

    def format_escaped(escaped: Column) -> Column:
        rendered = F.transform(escaped, _render_turn)
        end_offsets = prefix_sums(F.transform(rendered, lambda text: F.length(text)))
        return F.struct(
            let(F.array_join(rendered, ""), validate_round_trip).alias("formatted"),
            F.array_compact(F.zip_with(escaped, end_offsets, get_loss_span)).alias(
                "loss_spans"
            ),
        )

    return let(F.transform(turns, _escape_minimally), format_escaped)


def format_chats(
    turns_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)``.

    Each conversation is split into ``n_parts`` parts, to be concatenated in order. A part covers
    ``turns_per_part`` turn numbers, which distributes very long conversations across tasks. If
    duplicate turn numbers would put more than that many rows in a part, the conversation is
    renumbered. ``loss_spans`` holds the ``start`` and ``end`` offsets of the ``trained_role``'s
    texts, in code points of ``formatted``.

    A null role or text is treated as empty. Rows are ordered by turn, with ties broken by role and
    text. Null turns sort last and go in a null part. Duplicate rows are kept as separate turns.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, texts are never
    truncated, and empty input produces empty output.
    """
    # Wrap the id in a struct to make joins and ranking null-safe.
    turns_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        "turn",
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ],
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")

    is_oversized = F.max("count") > turns_per_part
    n_parts = F.when(is_oversized, F.ceil(F.sum("count") / turns_per_part)).otherwise(
        F.count("*")
    )
    multipart_df = checkpoint(
        turns_df.groupBy("chat", part)
        .count()
        .groupBy("chat")
        .agg(n_parts.alias("n_parts"), is_oversized.alias("is_crowded"))
        .filter(F.col("n_parts") > 1)
    )

    oversized_keys_df = multipart_df.filter(F.col("is_crowded")).select("chat")
    if not oversized_keys_df.isEmpty():
        oversized_keys_df = broadcast_if_small(oversized_keys_df)
        oversized_turns_df = turns_df.join(oversized_keys_df, "chat", "left_semi")
        # A unique tiebreaker lets the range sort split identical rows across partitions.
        with_id_df = checkpoint(
            oversized_turns_df.withColumn("id", F.monotonically_increasing_id())
        )
        sort_cols = [F.asc_nulls_last("turn"), "role", "text", "id"]
        renumbered_df = number_rows_per_group(
            with_id_df, ["chat"], sort_cols, "rank"
        ).select("chat", (F.col("rank") - 1).alias("turn"), "role", "text")
        turns_df = turns_df.join(oversized_keys_df, "chat", "left_anti").unionByName(
            renumbered_df
        )

    content = F.struct("role", "text").alias("content")
    sortable_turn = F.struct(F.isnull("turn").alias("is_last"), "turn", content)
    parts_df = turns_df.groupBy("chat", part).agg(
        F.sort_array(F.collect_list(sortable_turn))["content"].alias("turns")
    )
    result = let(F.col("turns"), lambda turns: _format_turns(turns, trained_role))
    return parts_df.join(broadcast_if_small(multipart_df), "chat", "left").select(
        "chat.conv_id",
        "part",
        F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        F.inline(F.array(result)),
    )


def digest_chats(parts_df: DataFrame) -> DataFrame:
    """Parse formatted parts and hash each conversation's turns and the text in its loss spans.

    Matching digests from the source rows prove that nothing was lost or injected. Single-part
    conversations are hashed before the shuffle. Only multi-part conversations have their plain
    text shuffled into one row, because SHA-256 cannot be combined from partial hashes.
    """
    parsed_df = parts_df.select(
        "conv_id",
        "part",
        (F.col("n_parts") == 1).alias("is_whole"),
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("n_chars"),
    )

    def aggregate_digest(text: Column) -> Column:
        payload = (
            F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text).alias("sent")
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(F.isnull("part"), "part", payload))
        )
        joined = F.array_join(sorted_parts["sent"], "")
        return F.when(F.col("is_whole"), joined).otherwise(F.sha2(joined, 256))

    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    digests_df = parsed_df.groupBy("conv_id", "is_whole").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        aggregate_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        aggregate_digest(F.col("loss")).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return digests_df.drop("is_whole")


def write_formatted_chats(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Format all ``conversations`` and write them, with their loss masks, to ``output_dir``."""
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    format_chats(turns_df).write.parquet(output_dir)
