"""Repair chat logs into an optional system turn followed by complete user-assistant exchanges.

Rows are shuffled once by conversation id, then Spark flags duplicates and sorts the turns. Each
task streams its rows through the dynamic programming algorithm in ``turn_order``, carrying state
across Arrow batches. Edits are not final until a conversation ends, so its rows and backpointers
are buffered in memory up to a limit and then spilled to disk. A task therefore holds one batch and
one buffer block in memory, regardless of conversation length.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from tempfile import TemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    right,
    row_number,
    rtrim,
    when,
)

from arealens.functions.sql import quote
from arealens.llm import turn_order
from arealens.llm.texts import WHITESPACE, sanitize_text
from arealens.llm.turn_order import (
    DELETE,
    FAULTS,
    INSERT,
    REROLE,
    EditCosts,
    Transition,
)

# Spill threshold for a conversation's buffered rows, and the target size of output batches.
BLOCK_BYTES = 4 << 20
SENTENCE_TERMINATORS = (".", "!", "?")

_ROW_BYTES = 256
_STEP_CACHE_SIZE = 1 << 16
_EDIT_SCHEMA = """
    step long, edit string, cost long, fault string, turn long, given_role string, role string,
    text string
"""
_AUDIT_SCHEMA = """
    gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    repaired_sha256 string
"""


class TurnColumns(NamedTuple):
    """The columns of a table of chat turns. Ids are whole numbers or text."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


class Edit(NamedTuple):
    """A single edit operation. ``turn`` and ``given_role`` are None for inserted turns."""

    edit: str
    cost: int
    fault: str | None
    turn: int | None
    given_role: str | None
    role: str | None
    text: str


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    layout: TurnColumns = TurnColumns(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each conversation's minimum-cost edit sequence, one row per zero-based ``step``.

    ``edit`` is K (keep), R (reassign to the expected ``role``), D (delete; ``role`` is null) or
    I (insert an empty turn). Rows with a non-null ``role`` form the repaired conversation. Cost
    ties go to the lexicographically smallest sequence of edit codes. Roles are matched by their
    first letter. ``fault`` is the first match among ``blank``, ``duplicate`` (an earlier row has
    the same role and text) and ``truncated`` (no trailing sentence terminator). Blank and duplicate
    rows are always deleted.

    Rows are ordered by turn (nulls first), role and text, so a repeated row is a duplicate.
    A null role or text is treated as empty, and rows with a null id form one conversation. Text
    length is unlimited. Other columns are ignored, and empty input produces empty output.
    """

    def enumerate_edits(edits: Iterable[Edit]) -> Iterator[tuple]:
        return ((step, *edit) for step, edit in enumerate(edits))

    return _map_conversations(
        turns, enumerate_edits, _EDIT_SCHEMA, costs, layout, block_bytes
    )


def audit_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    layout: TurnColumns = TurnColumns(),
    block_bytes: int = BLOCK_BYTES,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one summary row per conversation, using the rules of :func:`repair_conversations`.

    Counts missing turn numbers (``gaps``), rows per fault type, and ``illegal`` role transitions in
    the input. ``cost`` is the total edit cost and ``audit`` is the concatenated edit codes.
    ``repaired_sha256`` is a streaming hash of the repaired ``role:text`` lines. Conversations that
    appear only in ``expected`` get zero counts and the hash of the empty string.
    """
    audits = _map_conversations(
        turns, _summarize_edits, _AUDIT_SCHEMA, costs, layout, block_bytes
    )
    if expected is None:
        return audits
    expected_ids = expected.select(
        col(quote(layout.conversation)).alias("_expected")
    ).distinct()
    key_col, *metric_cols = audits.columns
    actual = audits.toDF("_found", *metric_cols)
    return (
        actual.join(expected_ids, expr("_found <=> _expected"), "full")
        .fillna(dict(zip(metric_cols, *_summarize_edits([]))))
        .select(coalesce("_found", "_expected").alias(key_col), *metric_cols)
    )


def _map_conversations(
    turns: DataFrame,
    build_rows: Callable[[Iterable[Edit]], Iterator[tuple]],
    schema: str,
    costs: EditCosts,
    layout: TurnColumns,
    block_bytes: int,
) -> DataFrame:
    """Apply ``build_rows`` to each conversation's edits and prepend its id to every output row."""

    def repair_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        advance = lru_cache(_STEP_CACHE_SIZE)(partial(turn_order.advance, costs))
        rows = (row for batch in batches for row in batch.to_numpy().tolist())
        results, batch_bytes = [], 0
        for key, group in groupby(rows, itemgetter(0)):
            for result in build_rows(
                _repair_conversation(group, advance, costs, block_bytes)
            ):
                results.append((key, *result))
                batch_bytes += _ROW_BYTES + sum(
                    len(x) for x in result if isinstance(x, str)
                )
                if batch_bytes >= block_bytes:
                    yield pd.DataFrame(results, dtype=object)
                    results, batch_bytes = [], 0
        if results:
            yield pd.DataFrame(results, dtype=object)

    sorted_turns = _flag_and_sort_turns(turns, layout)
    # Cast to string so pandas does not convert nullable integers to floats and lose precision.
    string_turns = sorted_turns.selectExpr(
        "string(key)", "string(turn)", "role", "text", "fault"
    )
    results = string_turns.mapInPandas(repair_batches, f"key string, {schema}")
    key = (
        col("key").cast(sorted_turns.schema["key"].dataType).alias(layout.conversation)
    )
    return results.select(key, *results.columns[1:])


def _flag_and_sort_turns(turns: DataFrame, layout: TurnColumns) -> DataFrame:
    """Add the ``fault`` column and sort the turns. The window and the sort share one shuffle."""
    normalized = turns.select(
        col(quote(layout.conversation)).alias("key"),
        col(quote(layout.turn)).cast("long").alias("turn"),
        sanitize_text(layout.role).alias("role"),
        sanitize_text(layout.text).alias("text"),
    )
    last_char = right(rtrim("text", lit(WHITESPACE.decode())), lit(1))
    occurrence = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    fault = (
        when(col("last") == "", turn_order.BLANK)
        .when(col("copy_no") > 1, turn_order.DUPLICATE)
        .when(~col("last").isin(*SENTENCE_TERMINATORS), turn_order.TRUNCATED)
    )
    return (
        normalized.repartition("key")
        .withColumns({"last": last_char, "copy_no": occurrence})
        .withColumn("fault", fault)
        .sortWithinPartitions("key", "turn", "role", "text", "copy_no")
    )


def _repair_conversation(
    rows: Iterable[list], advance: Callable, costs: EditCosts, block_bytes: int
) -> Iterator[Edit]:
    def make_insertion(role: str) -> Edit:
        return Edit(INSERT, costs.insert, None, None, None, role, "")

    frontier = turn_order.INITIAL_FRONTIER
    with _BackpointerBuffer(block_bytes) as buffer:
        for _, turn, role, text, fault in rows:
            frontier, pointers = advance(frontier, role[:1], fault)
            buffer.append(
                (turn and int(turn), role, text, fault), len(role) + len(text), pointers
            )
        final_state = turn_order.best_final_state(costs, frontier)
        for (turn, given_role, text, fault), transition in buffer.leading_to(
            final_state
        ):
            if missing_role := transition.inserted:
                yield make_insertion(missing_role)
            role = {
                DELETE: None,
                REROLE: turn_order.ROLE_BY_STATE.get(transition.target),
            }.get(transition.edit, given_role)
            yield Edit(
                transition.edit,
                costs.of(transition.edit, fault),
                fault,
                turn,
                given_role,
                role,
                text,
            )
    yield from map(make_insertion, turn_order.REQUIRED_CLOSING_ROLES[final_state])


class _BackpointerBuffer(ExitStack):
    """Buffer for one conversation's rows and backpointers that keeps a single block in memory.

    Earlier blocks are spilled to two anonymous temporary files in Spark's local directory. The
    files do not outlive the task, and a retried task recreates them.
    """

    def __init__(self, block_bytes: int):
        super().__init__()
        self._block_bytes, self._spilt = block_bytes, []
        self._start_block()

    def append(self, row: tuple, size: int, pointers: int) -> None:
        """Append a row and its backpointers, spilling the current block first if it is full."""
        if self._size >= self._block_bytes:
            self._spill()
        self._rows.append(row)
        self._pointers.append(pointers)
        self._size += size + _ROW_BYTES

    def leading_to(self, final_state: int) -> Iterator[tuple[tuple, Transition]]:
        """Yield each row with its transition on the path to ``final_state``.

        The backward pass reads only backpointers. Rows are then read sequentially.
        """
        tail_transitions = turn_order.trace_back(self._pointers, final_state)
        end_states = [tail_transitions[0].source]
        for block in reversed(self._spilt[1:]):
            end_states.append(self._trace(block, end_states[-1])[0].source)
        if self._spilt:
            self._row_file.seek(0)
        for block in self._spilt:
            yield from zip(
                pickle.load(self._row_file), self._trace(block, end_states.pop())
            )
        yield from zip(self._rows, tail_transitions)

    def _start_block(self) -> None:
        self._rows, self._pointers, self._size = [], array("H"), 0

    def _spill(self) -> None:
        if not self._spilt:
            spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            self._row_file = self.enter_context(TemporaryFile(dir=spill_dir))
            self._pointer_file = self.enter_context(TemporaryFile(dir=spill_dir))
        pickle.dump(self._rows, self._row_file)
        self._spilt.append(
            (self._pointer_file.tell(), self._pointer_file.write(self._pointers))
        )
        self._start_block()

    def _trace(self, block: tuple[int, int], state: int) -> list[Transition]:
        offset, size = block
        self._pointer_file.seek(offset)
        return turn_order.trace_back(array("H", self._pointer_file.read(size)), state)


def _summarize_edits(edits: Iterable[Edit]) -> Iterator[tuple]:
    fault_counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    separator = ""
    gap_count = illegal_count = cost = 0
    prev_turn = prev_role = None
    for edit in edits:
        fault_counts[edit.fault] += 1
        edit_codes += edit.edit.encode()
        cost += edit.cost
        if edit.role is not None:
            digest.update(f"{separator}{edit.role}:{edit.text}".encode())
            separator = "\n"
        if edit.edit == INSERT:
            continue
        if prev_turn is not None:
            gap_count += max(edit.turn - prev_turn - 1, 0)
        if prev_role is not None:
            illegal_count += prev_role[:1] + edit.given_role[:1] not in (
                "su",
                "ua",
                "au",
            )
        prev_turn, prev_role = edit.turn, edit.given_role
    counts = (
        min(gap_count, 2**63 - 1),
        *(fault_counts[fault] for fault in FAULTS),
        illegal_count,
    )
    yield *counts, cost, edit_codes.decode(), digest.hexdigest()
