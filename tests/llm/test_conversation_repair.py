"""Conversation repair against a search over all cheap edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from flowrank.llm.conversation_repair import repair_conversations, repair_report

BLANKS = " \t\n\x0b\x0c\r"


def _cheapest(turns):
    """All repairs in order of cost, then of edits: the first that is sound."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(BLANKS)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            return faults, cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
        steps = [(2, "I", at, ("user", "")), (2, "I", at, ("assistant", ""))]
        if at < len(turns):
            role, text = turns[at]
            steps.append((3, "D", at + 1, None))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                steps += [(more, "K", at + 1, (role, text)), (2 + more, "R", at + 1, ("user", text)),
                          (2 + more, "R", at + 1, ("assistant", text))]
        for price, edit, now, turn in steps:
            after = (*kept, turn) if turn else kept
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in after)):
                heapq.heappush(queue, (cost + price, audit + edit, now, after))


def _expected(rows):
    """``rows`` are (turn, role, text) in order."""
    turns = [(r or "", t or "") for _, r, t in rows]
    numbers = {n for n, _, _ in rows if n is not None}
    faults, cost, audit, text = _cheapest(turns)
    illegal = sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def _order(row):
    turn, role, text = row
    return turn is not None, turn or 0, role or "", text or ""


def _conversations():
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why? \n", "and then", "Well.", "", " \t", None, "Ça va.", " "]
    yield 10 ** 17 + 1, [(None, None, None)]
    yield -1, [(1, "system", "Be kind."), (1, "system", "Be brief.")]
    for i in range(250):
        size = rng.randint(1, 6)
        yield i, [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(size)]


def test_repairs_are_the_cheapest(spark):
    conversations = {i: sorted(rows, key=_order) for i, rows in _conversations()}
    rows = [(i, *row, 0) for i, turns in conversations.items() for row in turns] + [(None, 1, "user", "Lost.", 0)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    found = {r[0]: tuple(r)[1:] for r in repair_report(repair_conversations(turns)).collect()}
    assert found == {i: _expected(turns) for i, turns in conversations.items()}


def test_a_long_conversation_goes_over_many_batches(spark):
    rows = [(5, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(5000) if n != 2500]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        edits = [(r.edit, r.role, r.text) for r in repair_conversations(turns).collect()]
        report = repair_report(repair_conversations(turns)).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert edits[2499:2502] == [("keep", "assistant", "Turn 2499."), ("insert", "user", ""), ("keep", "assistant", "Turn 2501.")]
    assert (report.gaps, report.illegal, report.cost, report.audit) == (1, 1, 2, "K" * 2500 + "I" + "K" * 2499)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_report(repair_conversations(none)).collect() == []
