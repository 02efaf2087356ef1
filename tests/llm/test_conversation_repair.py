"""Test conversation repair on synthetic data against an exhaustive search over edit sequences."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pytest

from clipyard.llm import conversation_repair as repair
from clipyard.llm.conversation_repair import EditCosts
from clipyard.runtime import get_shared_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, write_table
from tests.model.basics import group_rows
from tests.support import assert_same_rows, get_executed_plan, session_settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPEAKERS = ("user", "assistant")
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for position, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            faults.append("blank")
        elif (role, text) in turns[:position]:
            faults.append("duplicate")
        else:
            faults.append(None if last_char in ".!?" else "truncated")
    return faults


def find_min_cost_edits(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, list[tuple]]:
    """Find the cheapest valid edit sequence by uniform-cost search, breaking ties lexicographically."""
    faults = find_turn_faults(turns)
    queue = [(0, "", 0, [])]
    while True:
        cost, ops, n_used, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if n_used == len(turns) and VALID_ROLES_PATTERN.fullmatch(role_initials):
            return cost, ops, repaired
        if not VALID_PREFIX_PATTERN.fullmatch(role_initials):
            continue
        edits = [("I", costs.insert, 0, [(role, "")]) for role in SPEAKERS]
        for (role, text), fault in zip(turns[n_used : n_used + 1], faults[n_used:]):
            edits.append(("D", costs.delete, 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated if fault else 0
                edits.append(("K", penalty, 1, [(role, text)]))
                edits += [
                    ("R", costs.rerole + penalty, 1, [(new_role, text)])
                    for new_role in SPEAKERS
                ]
        for op, op_cost, n_consumed, added in edits:
            next_state = cost + op_cost, ops + op, n_used + n_consumed, repaired + added
            heapq.heappush(queue, next_state)


def sort_turns(rows: list[tuple]) -> list[tuple]:
    filled = [
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    ]
    return [row[2:] for row in sorted(filled)]


def expected_audit(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the expected ``audit_repairs`` row for one conversation, excluding its id."""
    turns = sort_turns(rows)
    turn_numbers = {row[1] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    n_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, ops, repaired = find_min_cost_edits(turns, costs)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return n_gaps, *fault_counts, n_illegal, cost, ops, digest


def expected_audits(rows: list[tuple], costs: EditCosts = EditCosts()) -> list[tuple]:
    return [
        (key, *expected_audit(group, costs))
        for key, group in group_rows(rows, lambda row: row[0]).items()
    ]


def make_short_chats() -> list[tuple]:
    """Generate every chat of up to three turns over all roles and faults, plus random longer ones."""
    turn_types = list(
        product(
            ("system", "user", "assistant", "tool"), ("Turn {}.", "Turn {} is", " ")
        )
    )
    chats = [
        chat for length in (1, 2, 3) for chat in product(turn_types, repeat=length)
    ]
    rng = Random(0)
    chats += [rng.choices([*turn_types, ("user", "Again!")], k=6) for _ in range(150)]
    return [
        (conv_id, turn, role, text.format(turn))
        for conv_id, chat in enumerate(chats)
        for turn, (role, text) in enumerate(chat)
    ]


EDGE_CASE_TURNS = [
    (n // 3, n, SPEAKERS[n % 2], text) for n, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_TURNS += [
    (None, 1, "user", "Whose chat is this?"),
    (None, 9, None, "Nobody's. \n"),
    (2**62 + 1, None, "assistant", "No number!"),
    (2**62 + 1, 2**62 + 3, "admin", "Tied. "),
    (2**62 + 1, 2**62 + 3, "user", "Tied."),
    (2**62 + 1, 2**62 + 3, "user", "Tied."),
    (2**62 + 1, 2**62 + 6, "", "Done."),
    (-1, None, None, None),
    (-2, 0, "user", "Very long. " * 300_000),
    (-2, 2, "User", "Capital."),
]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=1)]
)
def test_repair_minimizes_cost_and_breaks_ties_lexicographically(spark, costs):
    rows = make_short_chats()
    audits = repair.audit_repairs(spark.createDataFrame(rows, TURNS_SCHEMA), costs)
    expected = expected_audits(rows, costs)
    assert_same_rows(audits, expected)
    assert any("I" in row[-2] for row in expected) == (costs != EditCosts())


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_audit_and_written_output_match_reference_on_edge_cases(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "conversations", TURNS_SCHEMA, rows)
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    assert_same_rows(repair.audit_repairs(turns), expected_audits(rows))

    repair.write_repaired_conversations(spark, data_dir, str(tmp_path / "out"))
    expected = [
        (conv_id, turn, *content)
        for conv_id, group in group_rows(rows, lambda row: row[0]).items()
        for turn, content in enumerate(
            find_min_cost_edits(sort_turns(group), EditCosts())[2]
        )
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_repair_plan_lists_source_and_output_turn_for_each_edit(spark):
    rows = [
        (1, 0, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Anyone"),
    ]
    edits = repair.plan_repairs(
        spark.createDataFrame(rows, TURNS_SCHEMA), EditCosts(9, 9, 1, 2)
    )
    assert [row[1:] for row in edits.collect()] == [
        (0, "K", 0, 0, "user", "Hello?", None, 0, "user"),
        (1, "D", 9, 1, "user", "Hello?", "duplicate", None, None),
        (2, "I", 1, None, None, "", None, 1, "assistant"),
        (3, "K", 2, 4, "user", "Anyone", "truncated", 2, "user"),
        (4, "I", 1, None, None, "", None, 3, "assistant"),
    ]


def test_large_conversation_repair_is_consistent_across_batches_and_spills(spark):
    rng = Random(1)
    roles = ("user", "assistant", "system")
    endings = (".", ".", ".", "")
    rows = [
        (
            turn % 3 and turn,
            turn,
            rng.choice(roles),
            f"{turn % 997}{rng.choice(endings)}",
        )
        for turn in range(6_000)
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    baseline = repair.audit_repairs(turns).collect()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        assert_same_rows(repair.audit_repairs(turns, block_turns=100), baseline)
    spills = list(
        Path(get_shared_folder(spark).removeprefix("file:")).glob(
            "backpointers-*/[!.]*"
        )
    )
    assert [spill.stat().st_size for spill in spills] == [200] * 20

    repaired = (
        repair.repair_conversations(turns)
        .where("conv_id = 0")
        .orderBy("turn")
        .collect()
    )
    assert len(repaired) > 1_000 and VALID_ROLES_PATTERN.fullmatch(
        "".join(row.role[0] for row in repaired)
    )


def test_audit_uses_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        repair.audit_repairs(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert plan.count("Exchange") == plan.count("MapInPandas") == 1
