"""Test conversation repair against an exhaustive edit script search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import defaultdict
from functools import cache, partial
from itertools import pairwise

import pytest

from arealens.llm import conversations, turn_order
from arealens.llm.conversations import (
    TurnColumns,
    audit_conversations,
    repair_conversations,
)
from arealens.llm.turn_order import EditCosts
from tests.comparing import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "User", "", None]
TEXTS = [
    "One.",
    "Two?",
    "Três!\n",
    "Four. \t",
    "Five.",
    "Six.",
    "cut",
    "end.\xa0",
    " \r",
    "",
    None,
]
COSTS = [
    EditCosts(),
    EditCosts(1, 1, 1, 0),
    EditCosts(4, 9, 1, 2),
    EditCosts(0, 3, 2, 1),
]
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


@cache
def best_script(rows, faults, costs, initials="", inserted=0):
    """Return the minimum (cost, opcodes, lines) over scripts that yield a valid conversation."""
    scripts = [(math.inf, "", [])]
    if not re.fullmatch("s?(ua)*u?", initials):
        return scripts[0]
    if not rows and re.fullmatch("(s?(ua)+)?", initials):
        scripts.append((0, "", []))
    edits = [
        ("I", costs.insert, role, "") for role in ("user", "assistant") if inserted < 3
    ]
    if rows:
        (role, text), penalty = rows[0], costs.truncated * (faults[0] == "truncated")
        edits.append(("D", costs.delete, None, text))
        if faults[0] not in ("blank", "duplicate"):
            edits.append(("K", penalty, role, text))
            edits += [
                ("R", costs.rerole + penalty, new_role, text)
                for new_role in ("user", "assistant")
            ]
    for opcode, cost, role, text in edits:
        consumed, lines = opcode != "I", [] if role is None else [f"{role}:{text}"]
        next_initials = initials + "".join(line[0] for line in lines)
        suffix = best_script(
            rows[consumed:],
            faults[consumed:],
            costs,
            next_initials,
            0 if consumed else inserted + 1,
        )
        scripts.append((cost + suffix[0], opcode + suffix[1], lines + suffix[2]))
    return min(scripts)


def reference_audit(rows, costs):
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in rows]
    turns = {row[0] for row in rows} - {None}
    faults = []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = {
            "blank": not last_char,
            "duplicate": (role, text) in messages[:i],
        }
        fault_flags["truncated"] = last_char not in ".!?"
        faults.append(
            next((name for name, flagged in fault_flags.items() if flagged), None)
        )
    cost, opcodes, lines = best_script(tuple(messages), tuple(faults), costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        opcodes,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_turns(n_conversations, max_turns):
    rng = random.Random(5)
    return [
        (
            conv_id,
            rng.choice([None, *range(max_turns + 2)]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id in range(n_conversations)
        for _ in range(rng.randint(1, max_turns))
    ]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("costs", COSTS)
def test_audits_match_brute_force_across_batches_and_spills(spark, tiny_batches, costs):
    rows = random_turns(300, 6)
    turns_by_id = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_id[conv_id].append(row)
    expected = [
        (conv_id, *reference_audit(turns, costs))
        for conv_id, turns in turns_by_id.items()
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_rows(audit_conversations(df, costs)) == expected
    assert (
        collect_sorted_rows(audit_conversations(df, costs, block_bytes=400)) == expected
    )


def test_edit_steps_contain_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", ""),
    ]
    rows += [(1, 4, "tool", "And"), (1, 4, "tool", "And")]
    steps_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), EditCosts(3, 9, 1, 2)
    )
    assert collect_sorted_rows(steps_df) == [
        (1, 0, "K", 0, None, 0, "system", "system", "Be brief."),
        (1, 1, "I", 1, None, None, None, "user", ""),
        (1, 2, "K", 0, None, 2, "assistant", "assistant", "Hello."),
        (1, 3, "D", 9, "blank", 3, "user", None, ""),
        (1, 4, "I", 1, None, None, None, "user", ""),
        (1, 5, "R", 5, "truncated", 4, "tool", "assistant", "And"),
        (1, 6, "D", 9, "duplicate", 4, "tool", None, "And"),
    ]


def test_first_edit_depends_on_end_of_long_conversation(spark):
    df = spark.range(30_001).selectExpr(
        "7L", "id", "'user'", "concat('Turn ', id, '.')"
    )
    (audit,) = audit_conversations(
        df.toDF(*TurnColumns()), block_bytes=1 << 18
    ).collect()
    lines = (
        f"{'user' if turn % 2 else 'assistant'}:Turn {turn}."
        for turn in range(1, 30_001)
    )
    assert (audit.audit, audit.cost, audit.illegal) == (
        "D" + "KR" * 15_000,
        15_002,
        30_000,
    )
    assert (
        audit.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    )


def test_memory_is_bounded_for_long_conversation():
    costs = EditCosts()
    rows = (("1", str(turn), "user", f"{turn:>2000}.", None) for turn in range(20_000))
    edits = conversations._repair_conversation(
        rows, cache(partial(turn_order.advance, costs)), costs, 1 << 20
    )
    tracemalloc.start()
    assert sum(len(edit.text) for edit in edits) > 40_000_000
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 5_000_000


def test_handles_edge_case_rows(spark, clashing):
    large_id = 2**62 + 1
    long_text = "word " * 600_000 + "end."
    rows = [
        (None, None, None, None),
        (None, large_id, "user", "A."),
        (None, large_id + 2, "assistant", "B."),
    ]
    rows += [
        (large_id, 0, "user", long_text),
        (large_id, 0, "user", long_text),
        (large_id, 1, "assistant", "Yes."),
    ]
    df = clashing(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS key", "2 AS fault"
    )
    expected_ids_df = spark.createDataFrame([(None,), (3,), (3,)], "conv_id long")
    audits = collect_sorted_rows(audit_conversations(df, expected=expected_ids_df))
    assert [audit[:-1] for audit in audits] == [
        (None, 1, 1, 0, 0, 1, 2, "DKK"),
        (3, 0, 0, 0, 0, 0, 0, ""),
        (large_id, 0, 0, 1, 0, 1, 2, "KDK"),
    ]
    assert audits[1][-1] == EMPTY_DIGEST
    assert (
        audits[2][-1]
        == hashlib.sha256(f"user:{long_text}\nassistant:Yes.".encode()).hexdigest()
    )
    assert {step.turn for step in repair_conversations(df).collect()} == {
        row[1] for row in rows
    }


def test_handles_empty_input_and_custom_column_names(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        repair_conversations(empty_df).isEmpty()
        and audit_conversations(empty_df).isEmpty()
    )
    columns = TurnColumns("chat.id", "text", "who", "turn")
    df = spark.createDataFrame(
        [("x", 1, "user", "Hi."), ("x", 0, "user", "So.")], list(columns)
    )
    (audit,) = audit_conversations(df, layout=columns).collect()
    assert (audit["chat.id"], audit.audit) == ("x", "KR")


def test_repair_uses_single_shuffle(spark):
    steps_df = repair_conversations(spark.createDataFrame(random_turns(3, 4), SCHEMA))
    assert (
        steps_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
