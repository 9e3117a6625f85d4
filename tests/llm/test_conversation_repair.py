import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pytest

from marketlake.llm import conversation_repair
from marketlake.llm.conversation_repair import repair_report

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_brute_force(turns):
    """The report of one conversation, its turns in order as (turn, role, text)."""
    faults, seen = [], set()
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, last):
        """Least (cost, audit) from turn i on, and the lines it gives."""
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        role = FOLLOWS[last]
        if last != "a" or i < len(turns):
            # No cheapest repair inserts more than two turns in a row.
            for n in (1, 2) if i == len(turns) else (1,):
                names, state = [], last
                for _ in range(n):
                    state = FOLLOWS[state]
                    names.append(f"{NAMES[state]}:")
                if i == len(turns):
                    if state == "a":
                        ways.append((3 * n, "I" * n, tuple(names)))
                else:
                    ways += [(3 + c, "I" + a, (*names, *t)) for c, a, t in edits(i, state)]
        if i < len(turns):
            ways += edits(i, last)
        return min(ways)

    def edits(i, last):
        c, a, t = best(i + 1, last)
        ways = [(4 + c, "D" + a, t)]
        if faults[i] in ("", "truncated"):
            more, (_, role, text) = 3 * (faults[i] == "truncated"), turns[i]
            initial = (role or "")[:1]
            if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                c, a, t = best(i + 1, initial)
                ways.append((more + c, "K" + a, (f"{role}:{text}", *t)))
            c, a, t = best(i + 1, FOLLOWS[last])
            ways.append((3 + more + c, "R" + a, (f"{NAMES[FOLLOWS[last]]}:{text}", *t)))
        return ways

    cost, audit, lines = best(0, "")
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [(r or "")[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, conv_id, length):
    """Chat turns made up for the test, many of them faulty."""
    return [(conv_id, 2 * i if rng.random() < 0.9 else 2 * i + 1, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(["Yes.", "No!", "Why?", "and then", " ", None, "", f"Answer {i}.", f"Answer {i}. ", f"cut {i}"])) for i in range(length)]


@pytest.mark.parametrize("log_block", [2, 16])
def test_report_equals_brute_force(spark, monkeypatch, log_block):
    monkeypatch.setattr(conversation_repair, "LOG_BLOCK", log_block)
    rng = random.Random(log_block)
    rows = [turn for conv_id in range(150) for turn in made_up_turns(rng, conv_id or None, rng.choice([1, 2, 3, 5, 8, 30, 90]))]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS state")
    expected = {}
    for conv_id, own in groupby(rows, key=lambda r: r[0]):
        expected[conv_id] = by_brute_force([r[1:] for r in own])
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    assert found == expected


def test_turns_without_number_and_repeated_rows(spark):
    rows = [("x", None, "user", "Hello."), ("x", None, "user", "Hello."), ("y", 1, "user", "One."), ("y", 1, "user", "One."), ("y", 2, "assistant", "Two.")]
    found = {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in repair_report(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()}
    assert found == {"x": (0, 1, "KDI"), "y": (0, 1, "KDK")}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_costs_do_not_depend_on_stretch_length():
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 4, (2, 50))
    turns = conversation_repair.TURN_COSTS[kinds[0], kinds[1]]
    whole = turns[0]
    for turn in turns[1:]:
        whole = conversation_repair._product(whole, turn)
    assert whole[0].min() <= 4 * 50
