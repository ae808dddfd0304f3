"""Conversation repair against a plain search that keeps whole audits, on small made-up conversations."""

import random
import re

import pytest

from ledgerframe.llm.conversation_repair import AT_END, before_turn, rerun, repair_conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(paths):
    """The best (cost, audit, turns) for each role that a conversation can end in, inserts included."""
    for _ in range(3):
        for role, (cost, audit, turns) in list(paths.items()):
            then = FOLLOWS[role]
            more = (cost + 5, audit + "I", [*turns, (NAMES[then], "")])
            paths[then] = min(paths.get(then, more), more, key=lambda p: p[:2])
    return paths


def plain_repair(rows):
    rows = sorted(((n is not None, n or 0), " " if role is None else role, " " if text is None else text) for n, role, text in rows)
    numbers = [n for (known, n), *_ in rows if known]
    rows = [r[1:] for r in rows]
    faults = []
    for i, (role, text) in enumerate(rows):
        bare = text.strip(" \t\n\r\v\f")
        faults.append("blank" if not bare else "duplicate" if (role, text) in rows[:i] else "" if bare[-1] in ".!?" else "truncated")
    illegal = sum(not re.fullmatch("su|ua|au", a[:1] + b[:1]) for (a, _), (b, _) in zip(rows, rows[1:]))
    paths = cheapest({"": (0, "", [])})
    for (role, text), fault in zip(rows, faults):
        options, extra = {}, 5 * (fault == "truncated")
        for at, (cost, audit, turns) in paths.items():
            found = [(at, cost + 2, "D", turns)]
            if fault not in ("blank", "duplicate"):
                found.append((FOLLOWS[at], cost + extra + 1, "R", [*turns, (NAMES[FOLLOWS[at]], text)]))
                if role[:1] == FOLLOWS[at] or (at, role[:1]) == ("", "s"):
                    found.append((role[:1], cost + extra, "K", [*turns, (role, text)]))
            for then, price, edit, kept in found:
                path = (price, audit + edit, kept)
                options[then] = min(options.get(then, path), path, key=lambda p: p[:2])
        paths = cheapest(options)
    cost, audit, turns = min((paths[r] for r in ("", "a") if r in paths), key=lambda p: p[:2])
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), turns


@pytest.mark.parametrize("rows_per_chunk", [2, 5, 4096])
def test_repairs_equal_a_plain_search(spark, rows_per_chunk):
    # Made-up turns with every fault, odd roles and missing values.
    rng = random.Random(rows_per_chunk)
    roles, texts = ["system", "user", "assistant", "assistant", "user", "tool", "", None], ["Yes.", "No", "Why? ", "a\n", " \t", "", None]
    rows = [
        (c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
        for c in range(60) for _ in range(rng.randint(1, 9))
    ]
    rows += [(100, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(300)] + [(101, None, "user", "same.")] * 200
    table = spark.createDataFrame([(*r, 1) for r in rows + [(None, 0, "user", "lost.")]], "conv_id long, turn long, role string, text string, at int")
    repair = repair_conversations(table, rows_per_chunk=rows_per_chunk)
    report = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    turns = {}
    for r in repair.turns.orderBy("conv_id", "at", "step").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(report) == {r[0] for r in rows}
    for c in report:
        counts, repaired = plain_repair([r[1:] for r in rows if r[0] == c])
        assert (report[c], turns.get(c, [])) == (counts, repaired), c


def test_an_empty_table_gives_empty_results(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == 0 and repair.turns.count() == 0


def test_a_rerun_that_stops_early_equals_a_full_one():
    rng = random.Random(1)
    for _ in range(300):
        turns = [rng.randrange(12) for _ in range(rng.randrange(12))]
        old, new = AT_END, [rng.randrange(12) for _ in range(4)]
        full = new
        for turn in reversed(turns):
            full = before_turn(turn, full)
        assert rerun(turns, new, old, rerun(turns, old, None, None)) == [c - min(full) for c in full]
