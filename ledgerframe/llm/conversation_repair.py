"""Repair the turn structure of logged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept, given another role, deleted or
inserted, each at a cost. The cheapest way through is found from the end to the
beginning (Viterbi's algorithm): the least cost of everything still to come, for
each of the four places that a conversation can be in.

Long conversations are cut into chunks that run side by side. Every chunk but
the last starts from made-up costs. Then the costs that the next chunk arrived
at replace them, and the chunk runs again, but only until its costs differ from
those of its earlier run by a constant: from there on the choices are the same.
That is repeated until no chunk's costs change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLANK, CLOSED = r"^[\x20\x09-\x0D]*$", r"[.!?][\x20\x09-\x0D]*$"
REROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
# A conversation is at its start, after the system turn, after a user turn or after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Where a kept turn of each role leads, from the places that allow it.
KEPT = (((START, SYSTEM),), ((START, USER), (SYSTEM, USER), (ASSISTANT, USER)), ((USER, ASSISTANT),), ())
EDITS = "cost long, audit string, turns array<struct<at: long, step: int, role: string, added: boolean>>"


def with_inserts(costs: Sequence[int]) -> list[int]:
    """Least costs if turns may be inserted before what ``costs`` are the costs of."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


# What is left to pay after the last turn: only a whole pair, or nothing at all, may end a conversation.
AT_END = [0, 2 * INSERT, INSERT, 0]


def before_turn(turn: int, after: Sequence[int]) -> list[int]:
    """Least costs before a turn, from those after it. ``turn`` is 3 * role + fault."""
    role, fault = divmod(turn, 3)
    costs = [DELETE + c for c in after]
    if fault < 2:
        extra = TRUNCATED * fault
        for place in range(4):
            costs[place] = min(costs[place], REROLE + extra + after[EXPECTED[place]])
        for place, then in KEPT[role]:
            costs[place] = min(costs[place], extra + after[then])
    return with_inserts(costs)


def levelled(costs: Sequence[int]) -> list[int]:
    """Costs without what they have in common."""
    least = min(costs)
    return [int(c - least) for c in costs]


def rerun(turns: Sequence[int], end: Sequence[int], old_end: Sequence[int] | None, old_start: Sequence[int] | None) -> list[int]:
    """Levelled costs before a chunk, given those after it and, if there was one, its earlier run."""
    now, old = levelled(end), old_end is not None and levelled(old_end)
    for turn in reversed(turns):
        if old == now:
            return levelled(old_start)
        now = levelled(before_turn(turn, now))
        old = old and levelled(before_turn(turn, old))
    return now


def trace(turns: Sequence[int], end: Sequence[int], place: int, last: bool) -> tuple[int, int, list[tuple[str, int, int]]]:
    """The cheapest edits from ``place`` on, the first in ASCII order of their initials.

    Returns the place after them, their cost, and (initial, turn number, place
    after it) of each.
    """
    costs = [list(end)]
    for turn in reversed(turns):
        costs.append(before_turn(turn, costs[-1]))
    costs.reverse()
    edits, paid, at = [], 0, 0
    while at < len(turns) or (last and place in (SYSTEM, USER)):
        due = costs[at][place]
        if at < len(turns):
            role, fault = divmod(turns[at], 3)
            extra, after = TRUNCATED * fault, costs[at + 1]
            kept = dict(KEPT[role]).get(place) if fault < 2 else None
            if DELETE + after[place] == due:
                edit, then, price = "D", place, DELETE
            elif INSERT + costs[at][EXPECTED[place]] == due:
                edit, then, price = "I", EXPECTED[place], INSERT
            elif kept is not None and extra + after[kept] == due:
                edit, then, price = "K", kept, extra
            else:
                edit, then, price = "R", EXPECTED[place], REROLE + extra
        else:
            edit, then, price = "I", EXPECTED[place], INSERT
        edits.append((edit, at, then))
        place, paid, at = then, paid + price, at + (edit != "I")
    return place, paid, edits


def _reruns(turns: pd.Series, end: pd.Series, old_end: pd.Series, old_start: pd.Series) -> pd.Series:
    return pd.Series([rerun(t.tolist(), e, oe, os) for t, e, oe, os in zip(turns, end, old_end, old_start)], dtype=object)


def _exits(turns: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """Where a chunk leads from each place; not asked of the last one."""
    return pd.Series([
        [0] * 4 if done else [trace(t.tolist(), e.tolist(), place, False)[0] for place in range(4)]
        for t, e, done in zip(turns, end, last)
    ], dtype=object)


def _edits(turns: pd.Series, ats: pd.Series, end: pd.Series, place: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = []
    for t, at, e, start, done in zip(turns, ats, end, place, last):
        _, cost, edits = trace(t.tolist(), e.tolist(), start, done)
        kept = [
            {"at": int(at[min(i, len(at) - 1)]), "step": step, "role": None if edit == "K" else ROLES[then], "added": edit == "I"}
            for step, (edit, i, then) in enumerate(edits) if edit != "D"
        ]
        rows.append((cost, "".join(edit for edit, *_ in edits), kept))
    return pd.DataFrame(rows, columns=["cost", "audit", "turns"])


@dataclass(frozen=True)
class Repair:
    """``report``: a row per conversation; ``turns``: the repaired turns, in the order of ``at`` and ``step``."""

    report: DataFrame
    turns: DataFrame


def _settle(chunks: DataFrame) -> DataFrame:
    """Add ``end``, the costs after each chunk, and ``place``, where the conversation is before it."""
    inside = Window.partitionBy("id").orderBy("chunk")
    following = F.lead("start").over(inside)
    costs = "array<long>"
    again, exits = F.pandas_udf(_reruns, costs), F.pandas_udf(_exits, "array<int>")
    at_end = F.array(*map(F.lit, AT_END)).cast(costs)
    run = chunks.withColumn("last", F.lead("chunk").over(inside).isNull()).withColumn("end", at_end)
    none = F.lit(None).cast(costs)
    run = run.withColumn("start", again("turns", "end", none, none)).checkpoint()
    while True:
        # The costs that the next chunk arrived at, instead of those assumed before.
        met = run.withColumn("met", F.when(F.col("last"), F.col("end")).otherwise(following))
        if met.where("met != end").isEmpty():
            break
        run = met.withColumn("start", again("turns", "met", "end", "start")).withColumn("end", F.col("met")).drop("met").checkpoint()

    run = run.withColumn("exits", exits("turns", "end", "last")).withColumn("place", F.lit(START)).drop("start").checkpoint()
    while True:
        come = F.lag(F.element_at("exits", F.col("place") + 1)).over(inside)
        met = run.withColumn("met", F.coalesce(come, F.lit(START)))
        if met.where("met != place").isEmpty():
            return run
        run = met.withColumn("place", F.col("met")).drop("met").checkpoint()


def repair_conversations(
    conversations: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    rows_per_chunk: int = 4096,
) -> Repair:
    """Find the faults of logged conversations and the cheapest edits that give them a sound structure.

    Turns are taken by number, null first, then by role and text; null roles
    and texts count as one space. A turn is blank if its text holds nothing but
    white space, else a duplicate if its role and text came up earlier in the
    conversation, else truncated if its text doesn't end in ``.``, ``!`` or
    ``?``. Keeping a turn is free, another role (user or assistant) costs 1,
    deleting 2, inserting an empty user or assistant turn 5, and a truncated turn
    that isn't deleted 5 more. Blank turns and duplicates must be deleted.

    ``report`` has the id, ``gaps`` (turn numbers missing between the lowest and
    the highest), the counts ``blank``, ``duplicate`` and ``truncated``,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost``, and
    ``audit``: the initials of the edits (Keep, Rerole, Delete, Insert) in order;
    of equally cheap ones the first in ASCII order. ``turns`` has the id, at,
    step, role and text. Rows without an id belong to no conversation and are
    left out; other columns are ignored. An empty table gives empty results.
    """
    space = F.lit(" ")
    rows = conversations.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
        F.coalesce(role_column, space).alias("role"), F.coalesce(text_column, space).alias("text"),
        F.monotonically_increasing_id().alias("nth"),
    ).where("id IS NOT NULL")
    # One sort over the whole table, written once. The row number splits even a run of equal rows.
    order = ["id", "turn", "role", "text", "nth"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("nth")
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).checkpoint()

    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    lean = ordered.select(
        "id", "turn", "at", F.md5(F.concat_ws("\0", "role", "text")).alias("said"),
        role.alias("role"),
        F.rlike("text", F.lit(BLANK)).alias("blank"), (~F.rlike("text", F.lit(CLOSED))).alias("open"),
    )
    first = lean.groupBy("id", "said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    judged = lean.join(first, ["id", "said"], "left").withColumn(
        "fault",
        F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("open"), "truncated"),
    )
    must_go = F.col("fault").isin("blank", "duplicate")
    turn = (3 * F.col("role") + F.when(must_go, 2).when(F.col("fault") == "truncated", 1).otherwise(0)).cast("int")
    chunks = (
        judged.groupBy("id", F.expr(f"at div {rows_per_chunk}").alias("chunk"))
        .agg(
            F.sort_array(F.collect_list(F.struct("at", turn.alias("turn")))).alias("held"),
            F.min("turn").alias("low"), F.max("turn").alias("high"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        )
        .select("*", F.col("held.at").alias("ats"), F.col("held.turn").alias("turns")).drop("held")
    )
    edits = F.pandas_udf(_edits, EDITS)
    settled = _settle(chunks).withColumn("edits", edits("turns", "ats", "end", "place", "last")).checkpoint()

    roles = F.transform("turns", lambda t: F.floor(t / 3).cast("int"))
    before = F.lag(F.element_at(roles, -1)).over(Window.partitionBy("id").orderBy("chunk"))
    linked = F.when(before.isNull(), roles).otherwise(F.concat(F.array(before), roles))
    pairs = F.zip_with(linked, F.slice(linked, 2, F.size(linked)), lambda a, b: 4 * a + b)
    # System, user and assistant are 0, 1 and 2: system-user, user-assistant and assistant-user may follow each other.
    illegal = F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin(1, 6, 9)))
    distinct = lean.groupBy("id").agg(F.count_distinct("turn").alias("numbers"))
    report = (
        settled.withColumn("illegal", illegal)
        .groupBy("id")
        .agg(
            F.min("low").alias("low"), F.max("high").alias("high"),
            *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
            F.sum("edits.cost").alias("cost"),
            F.array_join(F.sort_array(F.collect_list(F.struct("chunk", "edits.audit")))["audit"], "").alias("audit"),
        )
        .join(distinct, "id")
        .select(
            F.col("id").alias(id_column), F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
            "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        )
    )
    turns = (
        settled.select(F.explode("edits.turns").alias("edit")).select("edit.*").withColumnRenamed("role", "given")
        .join(ordered.drop("turn"), "at")
        .select(
            F.col("id").alias(id_column), "at", "step", F.coalesce("given", "role").alias("role"),
            F.when(F.col("added"), "").otherwise(F.col("text")).alias("text"),
        )
    )
    return Repair(report, turns)
