"""Conversation repair against a search over every sequence of edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trackwise.llm.conversations import repair_conversations, repair_report

BLANKS = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def repaired(rows: list[tuple]) -> tuple:
    """Faults and the cheapest repair of one conversation, its turns given in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        ending = (text or "").rstrip(BLANKS)[-1:]
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else None if ending in ".!?" else "truncated")
        seen.add((role, text))
    ways = {"": (0, "", [])}

    def inserted(ways):
        for _ in range(3):
            for last, (cost, audit, turns) in list(ways.items()):
                new = FOLLOWS[last][-1]
                way = (cost + 2, audit + "I", turns + [{"u": "user:", "a": "assistant:"}[new]])
                ways[new] = min(ways.get(new, way), way)
        return ways

    for (_, role, text), fault in zip(rows, faults):
        after: dict = {}
        for last, (cost, audit, turns) in inserted(ways).items():
            new, extra = FOLLOWS[last][-1], fault == "truncated"
            found = [(last, (cost + 3, audit + "D", turns))]
            if fault not in ("blank", "duplicate"):
                found.append((new, (cost + 2 + extra, audit + "R", turns + [{"u": "user:", "a": "assistant:"}[new] + text])))
                if (role or " ")[:1] in FOLLOWS[last]:
                    found.append((role[:1], (cost + extra, audit + "K", turns + [f"{role}:{text}"])))
            for state, way in found:
                after[state] = min(after.get(state, way), way)
        ways = after
    cost, audit, turns = min(way for state, way in inserted(ways).items() if state in ("", "a"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def _report(spark, rows):
    report = repair_report(repair_conversations(spark.createDataFrame(rows, TURNS).coalesce(1)))
    return {r[0]: tuple(r)[1:] for r in report.collect()}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_cheapest_and_least_repairs(spark, batch):
    dice = random.Random(5)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(dice.choice([1, 2, 5, 9, 40])):
            role = dice.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = dice.choice([f"Made up {dice.random()}.", f"made up {dice.random()}", "Yes.", "Yes.", " \t", "", None, "No! \n"])
            rows.append((conversation, dice.choice([turn * 2, turn * 2, None, 3]), role, text))
    want: dict = {}
    for conversation, *turn in rows:
        want.setdefault(conversation, []).append(tuple(turn))
    order = lambda turn: (turn[0] is not None, turn[0] or 0)
    want = {c: repaired([(n, r, t or "") for n, r, t in sorted(turns, key=order)]) for c, turns in want.items()}
    # Small batches cut conversations into many stretches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert _report(spark, rows) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_edits_are_the_repaired_conversation(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye"), (2, 0, "user", "")]
    edits = repair_conversations(spark.createDataFrame(rows, TURNS).withColumn("place", F.lit(7)).withColumn("id", F.lit("x")))
    got = [(r.conversation, r.edit, r.role, r.text, r.fault) for r in edits.orderBy("conversation", "place").collect()]
    assert got == [
        (1, "K", "system", "Be kind.", None), (1, "I", "user", "", None), (1, "K", "assistant", "Hello.", None), (1, "D", "user", "Bye", "truncated"),
        (2, "D", "user", "", "blank"),
    ]


def test_an_empty_table_and_one_long_conversation(spark):
    assert _report(spark, []) == {}
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(25_000)]
    found = _report(spark, rows)[1]
    assert found[:6] == (0, 0, 0, 0, 0, 0) and found[6] == "K" * 25_000
