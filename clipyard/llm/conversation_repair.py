"""Repair conversations with the minimum-cost edits that make user and assistant turns alternate.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
This is a four-state automaton, so the minimum-cost edits form a shortest path, which the Viterbi
algorithm finds using one byte of backpointers per turn.

The best edit for the first turn can depend on the last turn, so each conversation takes two passes.
After a single shuffle, a secondary sort emits its turns first without text, to find the path, and
then with text, to apply it. A worker therefore never holds more than one Arrow batch of text.
Search state carries across batches, and very long conversations spill their backpointers in blocks.
"""

import hashlib
import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, product
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard.runtime import new_scratch_path
from clipyard.sources.mounts import Mount

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
BLOCK_TURNS = 1 << 20

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_TURNS_TO_COMPLETE = (0, 2, 1, 0)
# Maps (current state, first letter of the role) to the next state.
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
# The search only needs each turn's role initial (None if unrecognized) and fault.
_TURN_KINDS = list(product(("s", "u", "a", None), (None, BLANK, DUPLICATE, TRUNCATED)))

_MAX_BATCH_CHARS = 8 << 20
_ROW_OVERHEAD_CHARS = 512

_EDIT_SCHEMA = (
    "conv_id string, step long, edit string, cost long, turn long, role string, text string, "
    "fault string, new_turn long, new_role string"
)
_SUMMARY_SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit (keeping a turn is free), plus a penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert <= 0:
            raise ValueError(
                "an insertion must cost something, or there is no end to them"
            )


class Edit(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    cost: int
    turn: int | None
    role: str | None
    text: str
    fault: str | None
    new_turn: int | None
    new_role: str | None


class _Transition(NamedTuple):
    """Optional insertions followed by one turn's edit, as (edit code, cost, expected role) steps."""

    cost: int
    steps: tuple[tuple[str, int, str], ...]


def _plan_insertions(state: int, count: int, costs: EditCosts) -> tuple[int, tuple]:
    steps = ()
    for _ in range(count):
        steps += ((INSERT, costs.insert, _EXPECTED_ROLE[state]),)
        state = _TRANSITIONS[state, _EXPECTED_ROLE[state][0]]
    return state, steps


def _moves(
    prev_state: int, role_initial: str | None, fault: str | None, costs: EditCosts
) -> dict[int, _Transition]:
    """Return the minimum-cost transition to each state for one turn, sorted by edit codes."""
    best = {}
    penalty = costs.truncated * (fault == TRUNCATED)
    for n_insertions in range(3):
        state, insertions = _plan_insertions(prev_state, n_insertions, costs)
        expected_role = _EXPECTED_ROLE[state]
        candidates = [(DELETE, costs.delete, state)]
        if fault not in (BLANK, DUPLICATE):
            candidates += [(KEEP, penalty, _TRANSITIONS.get((state, role_initial)))]
            candidates += [
                (REROLE, costs.rerole + penalty, _TRANSITIONS[state, expected_role[0]])
            ]
        for edit_code, cost, next_state in candidates:
            transition = _Transition(
                n_insertions * costs.insert + cost,
                (*insertions, (edit_code, cost, expected_role)),
            )
            if next_state is not None:
                best[next_state] = min(transition, best.get(next_state, transition))
    return dict(sorted(best.items(), key=lambda item: item[1].steps))


class _ViterbiSearch:
    """Track the minimum-cost path to each state over the turns of one conversation.

    Paths are stored, and transitions tried, in lexicographic order of their edit codes. Ties in
    cost therefore resolve to the lexicographically smallest path without building any strings.
    """

    def __init__(
        self, transitions: list, costs: EditCosts, spill_mount: Mount, block_turns: int
    ):
        self._moves = transitions
        self._costs = costs
        self._spill = spill_mount
        self._block_turns = block_turns
        self._ways = {_START: (0, _START)}
        self._block, self._spilled = bytearray(), []

    def advance(self, kind: int) -> None:
        paths = {}
        for prev_state, (path_cost, _) in self._ways.items():
            for next_state, transition in self._moves[kind][prev_state].items():
                if (
                    next_state not in paths
                    or path_cost + transition.cost < paths[next_state][0]
                ):
                    paths.pop(next_state, None)
                    paths[next_state] = path_cost + transition.cost, prev_state
        self._ways = paths
        self._block += bytes(
            [kind, sum(path[1] << 2 * next_state for next_state, path in paths.items())]
        )
        if len(self._block) == 2 * self._block_turns:
            self._spilled.append(f"/{uuid.uuid4().hex}")
            self._spill.write_new(self._spilled[-1], [self._block])
            self._block = bytearray()

    def _trace(self, block: bytes, state: int) -> tuple[int, list[_Transition]]:
        """Backtrack from ``state`` and return the block's entry state and its transitions."""
        transitions = []
        for kind, backpointers in zip(block[-2::-2], block[::-2]):
            prev_state = backpointers >> 2 * state & 3
            transitions.append(self._moves[kind][prev_state][state])
            state = prev_state
        return state, transitions[::-1]

    def _load(self, name: str) -> bytes:
        return b"".join(self._spill.pieces(name))

    def best_steps(self) -> Iterator[tuple]:
        """Yield the steps for each turn in order, then any insertions that end the conversation."""
        insert_cost = self._costs.insert
        total_costs = {
            end_state: cost + insert_cost * _TURNS_TO_COMPLETE[end_state]
            for end_state, (cost, _) in self._ways.items()
        }
        final_state = min(total_costs, key=total_costs.get)
        state, final_transitions = self._trace(self._block, final_state)
        exit_states = []
        for name in reversed(self._spilled):
            exit_states.append(state)
            state, _ = self._trace(self._load(name), state)
        for name in self._spilled:
            yield from (
                transition.steps
                for transition in self._trace(self._load(name), exit_states.pop())[1]
            )
        yield from (transition.steps for transition in final_transitions)
        yield _plan_insertions(
            final_state, _TURNS_TO_COMPLETE[final_state], self._costs
        )[1]


def _iter_edits(
    rows: Iterable, search_factory: Callable[[], _ViterbiSearch]
) -> Iterator[Edit]:
    """Run the search on each conversation's first pass and yield its edits on the second."""
    kind_to_index = {kind: index for index, kind in enumerate(_TURN_KINDS)}

    def pair_with_steps(conv_rows: Iterator) -> Iterator[tuple]:
        search = search_factory()
        steps = search.best_steps()
        for row in conv_rows:
            if row.text is None:
                search.advance(kind_to_index[row.initial, row.fault])
            else:
                yield from ((row, *step) for step in next(steps))
        yield from ((None, *step) for step in next(steps))

    for conv_id, conv_rows in groupby(rows, lambda row: row.conv_id):
        n_output_turns = 0
        for step, (row, edit_code, cost, expected_role) in enumerate(
            pair_with_steps(conv_rows)
        ):
            if edit_code == INSERT:
                source = None, None, "", None
            else:
                source = row.turn and int(row.turn), row.role, row.text, row.fault
            new_role = row.role if edit_code == KEEP else expected_role
            target = (None, None) if edit_code == DELETE else (n_output_turns, new_role)
            n_output_turns += edit_code != DELETE
            yield Edit(conv_id, step, edit_code, cost, *source, *target)


def _summarize_edits(edits: Iterator[Edit]) -> Iterator[tuple]:
    for conv_id, conv_edits in groupby(edits, lambda edit: edit.conv_id):
        fault_counts = Counter()
        audit = io.StringIO()
        repaired_hash = hashlib.sha256()
        n_gaps = n_illegal = cost = 0
        previous = None
        for edit in conv_edits:
            cost += edit.cost
            audit.write(edit.edit)
            if edit.edit != DELETE:
                repaired_hash.update(b"\n" if edit.new_turn else b"")
                repaired_hash.update(f"{edit.new_role}:{edit.text}".encode())
            if edit.edit != INSERT:
                fault_counts[edit.fault] += 1
                if previous:
                    n_illegal += (
                        previous.role[:1],
                        edit.role[:1],
                    ) not in _VALID_ROLE_PAIRS
                    n_gaps += (
                        0
                        if previous.turn is None
                        else max(edit.turn - previous.turn - 1, 0)
                    )
                previous = edit
        counts = (
            fault_counts[BLANK],
            fault_counts[DUPLICATE],
            fault_counts[TRUNCATED],
            n_illegal,
            cost,
        )
        n_gaps = n_gaps if n_gaps < 2**63 else None
        yield conv_id, n_gaps, *counts, audit.getvalue(), repaired_hash.hexdigest()


def _to_pandas_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pd.DataFrame]:
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += _ROW_OVERHEAD_CHARS + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if n_chars >= _MAX_BATCH_CHARS:
            yield pd.DataFrame(buffer, columns=column_names, dtype=object)
            buffer, n_chars = [], 0
    if buffer:
        yield pd.DataFrame(buffer, columns=column_names, dtype=object)


def _build_two_pass_input(turns_df: DataFrame) -> DataFrame:
    """Emit each conversation's sorted turns and their ``fault`` twice: without text, then with it."""
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    last_char = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    text_fault = F.when(last_char == "", BLANK).when(
        ~last_char.isin(".", "!", "?"), TRUNCATED
    )
    partitioned_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        text_fault.alias("fault"),
    ).repartition("conv_id")

    duplicate_rank = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    is_duplicate = (F.col("copy") > 1) & ~F.col("fault").eqNullSafe(BLANK)
    role_initial = F.left("role", F.lit(1))
    return (
        partitioned_df.withColumn("copy", duplicate_rank)
        .withColumn("position", F.row_number().over(turn_window))
        .withColumn("has_text", F.explode(F.lit([False, True])))
        .withColumn("text", F.when(F.col("has_text"), F.col("text")))
        .sortWithinPartitions("conv_id", "has_text", "position")
        .select(
            # Cast to string, since pandas converts integers to lossy floats in batches with nulls.
            F.col("conv_id").cast("string"),
            F.col("turn").cast("string"),
            "role",
            "text",
            F.when(role_initial.isin("s", "u", "a"), role_initial).alias("initial"),
            F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault")).alias("fault"),
        )
    )


def _run_repair(
    turns_df: DataFrame,
    costs: EditCosts,
    block_turns: int,
    postprocess: Callable[..., Iterator],
    schema: str,
) -> DataFrame:
    transitions = [
        [_moves(state, *kind, costs) for state in _STATES] for kind in _TURN_KINDS
    ]
    spill_mount = Mount(new_scratch_path(turns_df.sparkSession, "backpointers"))
    column_names = StructType.fromDDL(schema).names

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        edits = _iter_edits(
            rows, lambda: _ViterbiSearch(transitions, costs, spill_mount, block_turns)
        )
        return _to_pandas_batches(postprocess(edits), column_names)

    result_df = _build_two_pass_input(turns_df).mapInPandas(repair_partition, schema)
    return result_df.withColumn(
        "conv_id", F.col("conv_id").cast(turns_df.schema["conv_id"].dataType)
    )


def plan_repairs(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return the minimum-cost edits for each conversation in ``(conv_id, turn, role, text)``.

    Each row is one edit: its ``step``, ``edit`` code (Keep, Rerole, Delete or Insert) and ``cost``,
    the source turn and its ``fault``, and ``new_turn`` and ``new_role`` unless the turn is deleted.
    ``fault`` is the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier
    turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are
    always deleted. Roles are matched by first letter. Cost ties are broken alphabetically by code.

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text
    is treated as empty, repeated rows count as duplicates, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output. Backpointers spill to the shared scratch directory every ``block_turns`` turns,
    which does not affect the result.
    """
    return _run_repair(turns_df, costs, block_turns, iter, _EDIT_SCHEMA)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Apply ``plan_repairs`` and return ``(conv_id, turn, role, text)``, renumbered from 0."""
    retained_df = plan_repairs(turns_df, costs).where(F.col("edit") != DELETE)
    return retained_df.select("conv_id", "new_turn", "new_role", "text").toDF(
        "conv_id", "turn", "role", "text"
    )


def audit_repairs(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Summarize the edits from ``plan_repairs`` per conversation, without materializing them.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts
    adjacent turns with an invalid role transition. ``audit`` is the sequence of edit codes, and
    ``repaired_sha256`` is the digest of the repaired turns serialized as ``role:text`` lines.
    """
    return _run_repair(turns_df, costs, block_turns, _summarize_edits, _SUMMARY_SCHEMA)


def write_repaired_conversations(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Repair all ``conversations`` and write them, with the same columns, to ``output_dir``."""
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    repair_conversations(turns_df).write.parquet(output_dir)
