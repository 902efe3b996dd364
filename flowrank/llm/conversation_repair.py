"""Repairing conversations whose turns are missing, empty, repeated or out of turn.

A sound conversation has an optional system turn, then pairs of user and
assistant turns, or nothing at all. The cheapest edits that make a conversation
sound are found by dynamic programming over its turns.

Conversations are streamed: each lies in one task, sorted by turn, and only four
numbers go from one turn to the one before it, across Arrow batches as well.
They tell what the rest of the conversation costs, for each place in the pattern.
The best edits for each place are packed into one small number per turn. These
numbers leave the task beside their turns, so a conversation may be longer than
memory. A second pass from the first turn on picks the edits and applies them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Places in the pattern: nothing yet, after the system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# What may happen to a turn, in the order that decides between equal costs; I puts a turn before it.
EDITS = ("D", "IK", "IR", "K", "R")
# Turns to add after the last one.
AT_END = ("", "II", "I", "")
NAMES = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}
ROLES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

REPAIRED = ["conv_id", "edit", "role", "text", "fault", "cost", "missing_turns", "out_of_turn"]
REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def following(place: int) -> int:
    """The place after the speaker who is expected at ``place``."""
    return ASSISTANT if place == USER else USER


def _edited(place: int, initial: str, edit: str) -> tuple[int, int] | None:
    """Cost and next place of an edit, or nothing if it breaks the pattern."""
    cost = 0
    if edit == "D":
        return DELETE_COST, place
    if edit[0] == "I":
        cost, place = INSERT_COST, following(place)
    if edit[-1] == "R":
        return cost + REROLE_COST, following(place)
    if initial == "s" and place == NOTHING:
        return cost, SYSTEM
    return (cost, following(place)) if initial == ("a" if place == USER else "u") else None


@lru_cache(1 << 12)
def look_back(ahead: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """What a turn and all after it cost from each place, less the smallest, and its best edits as one number.

    ``ahead`` is the same for the turns after it. Only differences between
    places are carried, so there are few combinations, each worked out once.
    """
    costs, packed = [], 0
    for place in range(4):
        options = []
        for number, edit in enumerate(EDITS):
            if edit != "D" and fault in (BLANK, DUPLICATE):
                continue
            step = _edited(place, initial, edit)
            if step:
                extra = TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0
                options.append((step[0] + extra + ahead[step[1]], number))
        cost, number = min(options)
        costs.append(cost)
        packed |= number << 3 * place
    return tuple(c - min(costs) for c in costs), packed


def with_faults(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, role, text, fault, missing_turns, out_of_turn, place), each conversation in one partition.

    ``fault`` is the turn's first one, or empty; ``missing_turns`` counts the
    numbers between this turn and the one before it; ``place`` numbers the turns.
    """
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text", "copy")
    initials = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    # One shuffle: all windows find their rows together already.
    return said.repartition("conv_id").withColumn("copy", copy).select(
        "conv_id", "role", "text", fault.alias("fault"),
        F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)).alias("missing_turns"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("out_of_turn"),
        F.row_number().over(order).alias("place"))


def _with_choices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the best edits of each turn, and whether it is the last; every conversation comes last turn first."""
    current, ahead = None, ()
    for frame in frames:
        choices, last = [], []
        for conversation, role, fault in zip(frame["conv_id"], frame["role"], frame["fault"], strict=True):
            last.append(conversation != current)
            if conversation != current:
                current, ahead = conversation, tuple(INSERT_COST * len(edits) for edits in AT_END)
            ahead, packed = look_back(ahead, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
            choices.append(packed)
        yield frame.assign(choices=choices, last=last)


def _apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the best edits; every conversation comes first turn first."""
    place = NOTHING
    for frame in frames:
        rows = []
        for conversation, role, text, fault, missing, out, choices, last in zip(
                *(frame[c] for c in ("conv_id", "role", "text", "fault", "missing_turns", "out_of_turn", "choices", "last")),
                strict=True):
            edit = EDITS[choices >> 3 * place & 7]
            if edit[0] == "I":
                place = following(place)
                rows.append((conversation, "insert", ROLES[place], "", "", INSERT_COST, 0, False))
            cost, place = _edited(place, role[:1], edit[-1])
            if fault == TRUNCATED and edit != "D":
                cost += TRUNCATED_COST
            rows.append((conversation, NAMES[edit[-1]], ROLES[place] if edit[-1] == "R" else role, text, fault, cost,
                         missing, out))
            if last:
                for _ in AT_END[place]:
                    place = following(place)
                    rows.append((conversation, "insert", ROLES[place], "", "", INSERT_COST, 0, False))
                place = NOTHING
        yield pd.DataFrame(rows, columns=REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, edit, role, text, fault, cost, missing_turns, out_of_turn): the cheapest edits, in order.

    ``turns`` has columns conv_id, turn, role and text. Without the rows whose
    ``edit`` is "delete", the result is the repaired conversation. Keeping a turn
    costs nothing, giving it to the other speaker 2, deleting it 3 and adding an
    empty one 2; a truncated turn that stays costs 1 more. Turns that are blank
    or say again what the same role said before are always deleted. Of equally
    cheap repairs, the one is taken whose first different edit comes first in
    the alphabet: delete, insert, keep, rerole.

    A conversation's rows lie in one partition, in order. Rows without a
    conversation are left out; null roles and texts are empty; turns without a
    number come first, and equal numbers are ordered by role and text; other
    columns are ignored.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    chosen = with_faults(turns).sortWithinPartitions("conv_id", F.desc("place")).mapInPandas(
        _with_choices, f"{key}, role string, text string, fault string, missing_turns bigint, out_of_turn boolean, "
                       "place int, choices int, last boolean")
    return chosen.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(
        _apply, f"{key}, edit string, role string, text string, fault string, cost bigint, missing_turns bigint, "
                "out_of_turn boolean")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).

    ``repaired`` is the result of :func:`repair_conversations` as it came, or any
    rows of it in order with whole conversations in one partition. ``audit`` has
    the initial of each edit; the hash is that of the repaired turns, written as
    ``role:text`` and joined by newlines.
    """
    def sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest, audit, counts = None, None, [], Counter()

        def report() -> tuple:
            return (current, counts["missing"], counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], counts["illegal"],
                    counts["cost"], "".join(audit), digest.hexdigest())

        for frame in frames:
            rows = []
            for conversation, edit, role, text, fault, cost, missing, out in zip(
                    *(frame[c] for c in REPAIRED), strict=True):
                if conversation != current:
                    if current is not None:
                        rows.append(report())
                    current, digest, audit, counts, kept = conversation, hashlib.sha256(), [], Counter(), False
                counts[fault] += 1
                counts["missing"] += missing
                counts["illegal"] += out
                counts["cost"] += cost
                audit.append(edit[0].upper())
                if edit != "delete":
                    digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                    kept = True
            yield pd.DataFrame(rows, columns=REPORT)
        if current is not None:
            yield pd.DataFrame([report()], columns=REPORT)

    key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInPandas(sum_up, f"conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                        "illegal bigint, cost bigint, audit string, repaired_sha256 string")
