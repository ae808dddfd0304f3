import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.constraints import (
    ensure_none,
    failing_references,
    primary_key_violations,
)
from ledgerframe.operators.dedupe import distinct_by_key
from ledgerframe.operators.extremes import first_last_pairs, rows_at_extreme, with_group_bounds
from ledgerframe.operators.guards import GuardRejected, delete_audit, guard, tag_rows
from ledgerframe.operators.hierarchy import ancestor_closure
from ledgerframe.operators.mutations import (
    add_column,
    delete_where,
    insert_rows,
    insert_select,
    update_from_join,
    update_where,
)
from ledgerframe.operators.pivot import parent_rollup, pivot_sum
from ledgerframe.operators.ranking import matches_everything, top_k


def _null_safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=_null_safe)


def test_update_where_reads_old_values_and_skips_unknown(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (3, 30, "c")], "id int, v int, s string")
    out = update_where(df, {"v": F.col("v") + 1, "s": F.concat(F.col("s"), F.col("v").cast("string"))}, F.col("v") > 15)
    assert rows(out) == [(1, 10, "a"), (2, None, "b"), (3, 31, "c30")]
    everything = update_where(df, {"v": F.lit(0)})
    assert [r.v for r in everything.collect()] == [0, 0, 0]


def test_delete_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, v int")
    assert rows(delete_where(df, F.col("v") > 10)) == [(1, 5), (2, None)]


def test_update_from_join_matched_null_overwrites_and_duplicates_raise(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "k int, v double")
    source = spark.createDataFrame([(1, 10.0), (2, None)], "k int, w double")
    out = update_from_join(target, source, ["k"], {"v": F.col("w")})
    assert rows(out) == [(1, 10.0), (2, None), (3, 3.0)]
    dup = spark.createDataFrame([(1, 10.0), (1, 11.0)], "k int, w double")
    with pytest.raises(ValueError):
        update_from_join(target, dup, ["k"], {"v": F.col("w")})


def test_add_column_insert_rows_and_insert_select(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    widened = add_column(df, "x", "double")
    assert widened.schema["x"].dataType.typeName() == "double"
    assert rows(widened) == [(1, "a", None)]
    more = insert_rows(spark, df, [{"id": 2}])
    assert rows(more) == [(1, "a"), (2, None)]
    typed = insert_select(df.schema, spark.createDataFrame([("7", 5)], "a string, b int"))
    assert typed.dtypes == [("id", "int"), ("s", "string")]
    assert rows(typed) == [(7, "5")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (2, None), (None, 12)], "k int, ref int")
    assert rows(primary_key_violations(df, ["k"])) == [(1, 2), (None, 1)]
    parent = spark.createDataFrame([(10,)], "ref int")
    fk = rows(failing_references(df, {"ref": parent, "k": parent}))
    assert fk == [(1, 10, ["k"]), (1, 11, ["ref", "k"]), (2, None, ["k"]), (None, 12, ["ref"])]
    with pytest.raises(ValueError):
        ensure_none(primary_key_violations(df, ["k"]), "pk")
    ensure_none(primary_key_violations(parent, ["ref"]), "pk")


def test_rows_at_extreme_keeps_ties_and_ignores_null_times(spark):
    df = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2020, 1, 1)),
            (1, 2, dt.datetime(2020, 1, 3)),
            (1, 3, dt.datetime(2020, 1, 3)),
            (2, 4, None),
            (2, 5, dt.datetime(2019, 5, 5)),
            (3, 6, None),
        ],
        "k int, id int, t timestamp_ntz",
    )
    latest = rows(rows_at_extreme(df, "k", "t"), "k", "id")
    assert latest == [(1, 2), (1, 3), (2, 5)]
    earliest = rows(rows_at_extreme(df, "k", "t", latest=False), "k", "id")
    assert earliest == [(1, 1), (2, 5)]


def test_first_last_pairs_multiply_ties(spark):
    t1, t2, t3 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [("c", t1, 1.0), ("c", t1, 2.0), ("c", t2, 9.0), ("c", t3, 3.0), ("c", t3, 4.0), ("c", t3, None),
         ("d", t2, 5.0)],
        "k string, t timestamp_ntz, v double",
    )
    names = {"first_time": "ft", "last_time": "lt", "first_value": "fv", "last_value": "lv"}
    out = first_last_pairs(df, "k", "t", "v", names)
    assert out.filter("k = 'c'").count() == 6
    assert rows(out.filter("k = 'd'")) == [("d", t2, t2, 5.0, 5.0)]


def test_pivot_sum_and_parent_rollup(spark):
    df = spark.createDataFrame(
        [(1, 6, 1, 10.0), (1, 2, None, 5.0), (1, 2, None, None), (2, 11, 10, 7.0), (2, 3, None, None)],
        "g int, type int, parent int, amt double",
    )
    bucketed = df.withColumn("b", parent_rollup("type", "parent"))
    assert [r.b for r in bucketed.orderBy("g", "type").collect()] == [2, 2, 1, 3, None]
    out = pivot_sum(bucketed.filter(F.col("b").isNotNull()), ["g"], "b", "amt", [1, 2, 3])
    assert rows(out) == [(1, 10.0, 5.0, None), (2, None, None, None)]


def test_guard_tags_first_failing_rule_and_nulls_pass(spark):
    df = spark.createDataFrame([(1, 17), (2, 18), (3, None), (4, 5)], "id int, age int")
    rules = [(F.col("age") < 10, "child"), (F.col("age") < 18, "minor")]
    tagged = rows(tag_rows(df, rules))
    assert tagged == [(1, 17, False, "minor"), (2, 18, True, None), (3, None, True, None), (4, 5, False, "child")]
    accepted, rejected = guard(df, rules)
    assert rows(accepted) == [(2, 18), (3, None)]
    with pytest.raises(GuardRejected):
        guard(df, rules, mode="abort")
    ok, none = guard(df.filter("id in (2, 3)"), rules, mode="abort")
    assert none.count() == 0 and ok.count() == 2


def test_delete_audit_logs_only_existing_rows_once(spark):
    table = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "a long, b long")
    requests = spark.createDataFrame([(1, 2), (1, 2), (9, 9)], "a long, b long")
    kept, deleted = delete_audit(table, requests, ["a", "b"])
    assert rows(kept) == [(1, 3), (4, 5)]
    assert rows(deleted) == [(1, 2)]


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(i, 10) for i in (6, 2, 5, 1, 4, 3)] + [(7, 1)], "id int, v int")
    out = top_k(df, 5, [F.col("v").desc(), F.col("id").asc()])
    assert [r.id for r in out.collect()] == [1, 2, 3, 4, 5]


def test_matches_everything_counts_rows(spark):
    counts = spark.createDataFrame([(1, 2), (2, 1)], "u int, n long")
    photos = spark.createDataFrame([(10,), (11,)], "id int")
    assert [r.u for r in matches_everything(counts, "n", photos).collect()] == [1]


def test_distinct_by_key_keeps_one_copy(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "a")], "id int, s string")
    assert rows(distinct_by_key(df, "id")) == [(1, "a"), (2, None), (3, "a")]


def brute_force_closure(edges):
    parents = {}
    for child, parent in edges:
        parents.setdefault(child, set()).add(parent)
    out = {}
    for start in parents:
        seen = {}
        frontier = {start}
        depth = 0
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for p in parents.get(node, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for anc, d in seen.items():
            out[(start, anc)] = d
    return out


def test_ancestor_closure_matches_brute_force_with_loops_and_dangling(spark):
    random.seed(7)
    names = [f"U{i:03d}" for i in range(60)]
    data = []
    for i, n in enumerate(names):
        r = random.random()
        if r < 0.1:
            sup = None
        elif r < 0.15:
            sup = "NOBODY"
        elif r < 0.2:
            sup = n  # supervises itself
        else:
            sup = random.choice(names)
        if sup and random.random() < 0.3:
            sup = sup.lower() + " "
        data.append((n, sup))
    staff = spark.createDataFrame(data, "user_name string, supervisor string")
    got = {(r.user_name, r.ancestor): r.depth for r in ancestor_closure(staff, "user_name", "supervisor").collect()}
    edges = [(n, s.strip().upper()) for n, s in data if s and s.strip().upper() in names]
    assert got == brute_force_closure(edges)


def test_with_group_bounds_equals_window(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame(
        [("a", 3), ("a", 1), ("a", None), ("b", 7), (None, 5), (None, 6)], "k string, v int"
    )
    got = rows(with_group_bounds(df, "k", "v", ("lo", "hi")), "k", "v", "lo", "hi")
    w = Window.partitionBy("k")
    windowed = df.select("k", "v", F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"))
    assert got == rows(windowed)
    assert (None, 5, 5, 6) in got
