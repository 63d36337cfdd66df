"""Repairs against a plain search over all edits.  All conversations are made up for the tests."""

import hashlib
import random
import time
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from partmend.llm.conversation_repair import align, repair, repair_report, repaired

# Where a conversation stands, and what may come next: role -> next place.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "answer"}, "answer": {"u": "user"}}


def cheapest(codes):
    """Least (cost, audit) over all edits that end after an answer or with nothing."""

    @lru_cache(None)
    def best(at, place, inserts):
        options = []
        if at == len(codes):
            if place in ("start", "answer"):
                options.append((0, ""))
        else:
            code = codes[at]
            options.append((3, "D", at + 1, place, 0))
            if code != "x":
                late = code.isupper()
                for role, then in NEXT[place].items():
                    if code.lower() == role:
                        options.append((late, "K", at + 1, then, 0))
                    if role != "s":
                        options.append((2 + late, "R", at + 1, then, 0))
        if inserts < 3:
            options += [(2, "I", at, then, inserts + 1) for role, then in NEXT[place].items() if role != "s"]
        ends = []
        for option in options:
            if len(option) == 2:
                ends.append(option)
            else:
                cost, audit = best(*option[2:])
                ends.append((option[0] + cost, option[1] + audit))
        return min(ends, default=(10**6, ""))

    return best(0, "start", 0)


@settings(max_examples=1500, deadline=None)
@given(st.text("xuasoUASO", max_size=11))
def test_alignment_matches_search(codes):
    assert align(codes) == cheapest(codes)


def test_long_conversations():
    rng = random.Random(4)
    codes = "".join(rng.choice("ua"[k % 2] * 12 + "xuaUA") for k in range(300))
    assert align(codes) == cheapest(codes)
    began = time.time()
    cost, audit = align("".join(rng.choice("ua"[k % 2] * 12 + "xuaUA") for k in range(4000)))
    assert len(audit) - audit.count("I") == 4000 and cost > 0
    assert time.time() - began < 60


def test_repaired_text():
    turns = [("system", "Be kind."), ("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "Hello there"), ("tool", "7."), ("x", "!")]
    found = repair(turns)
    assert (found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (1, 1, 1, 4)
    assert found["audit"] == "KKDDKRR" and found["cost"] == 11
    assert [(t["role"], t["text"]) for t in found["repaired"]] == [
        ("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello there"), ("user", "7."), ("assistant", "!"),
    ]


def test_report(spark):
    rows = [(1, 5, "assistant", "Yes."), (1, 1, "user", "Really?"), (1, None, None, None), (None, None, "user", "Alone."), (2, 3, "user", "Twice."), (2, 3, "user", "Twice.")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    known = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {row.conv_id: row for row in repair_report(repaired(turns, known)).collect()}
    digest = {k: hashlib.sha256(text.encode()).hexdigest() for k, text in {1: "user:Really?\nassistant:Yes.", None: "user:Alone.\nassistant:", 3: ""}.items()}
    assert tuple(found[1])[1:] == (3, 1, 0, 0, 1, 3, "DKK", digest[1])
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "KI", digest[None])
    assert tuple(found[2])[1:8] == (0, 0, 1, 0, 1, 5, "KDI")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", digest[3])
    assert len(found) == 4 and repaired(turns.limit(0)).collect() == []
