"""Repair of damaged conversations by the cheapest edits that restore alternating turns.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn.  A turn is blank without any visible character, a
duplicate if role and text occurred before, and truncated if its last visible
character is not one of ``.!?``; the first of these faults counts.

Edits, with their letters in an audit: keep a turn (K, free), give it the role
user or assistant (R, 2), delete it (D, 3; the only edit for blank turns and
duplicates), insert an empty user or assistant turn (I, 2).  A truncated turn
that stays costs 1 more.  Of the cheapest audits, the least in ASCII order wins.

The edits come from a Wagner-Fischer alignment with the alternating sequence
of roles of every feasible length.  Lengths share one table, because all these
sequences end alike: a cell holds the cost of aligning the last turns with the
last roles.  A first repair, which inserts a role wherever one is missing, gives
the cost to beat, and only cells within Ukkonen's band for this cost are filled.
Each length that reaches the least cost is traced back, and the audits are compared.

Turns are ordered by turn (null first), role and text; null roles and texts
count as empty.  Turns without conv_id form one conversation.  A conversation is
aligned in one task, in time and memory that grow with its number of turns
times the cost of its role faults; 400 turns take milliseconds.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmend.llm.tables import with_texts

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 29


def _first_cost(codes: str) -> int:
    """Cost, beyond what no repair avoids, of inserting a role wherever one is missing."""
    cost, expected = 0, "u"
    for code in codes.lower():
        if code in "ua":
            cost += INSERT * (code != expected)
            expected = "a" if code == "u" else "u"
        elif code != "x":
            cost += DELETE
    return cost + INSERT * (expected == "a")


class _Table:
    """Costs of aligning the last turns with the last roles, within a band around equal numbers."""

    def __init__(self, codes: str):
        self.codes = codes
        excess = _first_cost(codes)
        self.below = excess // (DELETE - TRUNCATED) + 1
        width = self.below + excess // INSERT + 2
        steps = INSERT * np.arange(width)
        self.usable = [0]
        costs = np.full(width, _FAR)
        costs[self.below :] = steps[: width - self.below]
        self.rows = [costs]
        for code in reversed(codes):
            usable = self.usable[-1] + (code != "x")
            if code == "x":
                costs = costs + DELETE
            else:
                left = usable - self.below + np.arange(width)
                kept = np.where(left % 2 == (code.lower() == "a"), KEEP if code.lower() in "ua" else REROLE, REROLE)
                deleted = np.append(costs[1:], _FAR) + DELETE
                costs = np.minimum(np.where(left > 0, costs + kept + TRUNCATED * code.isupper(), _FAR), deleted)
                costs[left < 0] = _FAR
            costs = np.minimum.accumulate(costs - steps) + steps
            self.usable.append(usable)
            self.rows.append(costs.astype(np.int32))

    def cost(self, turns: int, roles: int) -> int:
        """Least cost of aligning the last `turns` turns with the last `roles` roles."""
        place = roles - self.usable[turns] + self.below
        return int(self.rows[turns][place]) if 0 <= place < len(self.rows[turns]) and roles >= 0 else _FAR

    def trace(self, turns: int, roles: int) -> str:
        """The least of the audits with this cost."""
        audit = []
        while turns or roles:
            here = self.cost(turns, roles)
            code = self.codes[len(self.codes) - turns] if turns else "x"
            stays = TRUNCATED * code.isupper()
            if turns and here == DELETE + self.cost(turns - 1, roles):
                letter, turns = "D", turns - 1
            elif here == INSERT + self.cost(turns, roles - 1):
                letter, roles = "I", roles - 1
            else:
                kept = code.lower() == "ua"[roles % 2] and here == KEEP + stays + self.cost(turns - 1, roles - 1)
                letter, turns, roles = "K" if kept else "R", turns - 1, roles - 1
            audit.append(letter)
        return "".join(audit)


@lru_cache(maxsize=100_000)
def align(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given by code.

    A code is ``x`` for a turn that must go, else the first letter of its role
    (``o`` for one that fits nowhere), in upper case if the turn is truncated.
    """
    table, n = _Table(codes), len(codes)
    lengths = range(0, table.usable[n] + len(table.rows[0]), 2)
    found = [(table.cost(n, roles), "", n, roles) for roles in lengths]
    # A system turn can only stay as the first one that does.
    for k, code in enumerate(codes):
        if code.lower() == "s":
            lead = DELETE * k + TRUNCATED * code.isupper()
            found += [(lead + table.cost(n - k - 1, roles), "D" * k + "K", n - k - 1, roles) for roles in lengths[1:]]
    least = min(cost for cost, *_ in found)
    return least, min(lead + table.trace(turns, roles) for cost, lead, turns, roles in found if cost == least)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits of an audit."""
    edits = [letter for letter in audit if letter != "D"]
    kept, at = [], 0
    for letter in audit:
        role, text = turns[at] if letter != "I" else ("", "")
        at += letter != "I"
        if letter != "D":
            kept.append((role if letter == "K" else ROLES["ua"[(len(edits) - len(kept)) % 2]], text))
    return kept


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation."""
    seen, codes = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        visible = text.rstrip(SPACE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    starts = [role[:1] for role, _ in turns]
    cost, audit = align("".join(codes))
    return {
        **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in repaired_turns(turns, audit)],
    }


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns and of illegal neighbours, cost and audit of
    the repair, and the repaired turns.  Conversations of `conversations`
    (conv_id) that have no turns are returned too.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionAll(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    numbers = F.max("said.turn") - F.min("said.turn") + 1 - F.count_distinct("said.turn")
    gathered = rows.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), F.array_sort(F.collect_list("said")).alias("said")
    )

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def mend(batches):
        for batch in batches:
            found = [repair([(t["role"], t["text"]) for t in row]) for row in batch.column(2).to_pylist()]
            columns = [pa.array([row[name] for row in found], pa.int64()) for name in counts]
            columns += [pa.array([row["audit"] for row in found], pa.string()), pa.array([row["repaired"] for row in found], said)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["conv_id", "gaps", *counts, "audit", "repaired"])

    schema = f"conv_id long, gaps long, {' long, '.join(counts)} long, audit string, repaired array<struct<role:string,text:string>>"
    return with_texts(gathered).select(F.col("conv_id").cast("long"), "gaps", "said").mapInArrow(mend, schema)


def repair_report(found: DataFrame) -> DataFrame:
    """`found`, with a digest instead of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
