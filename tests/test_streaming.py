"""Streaming jobs equal their batch counterparts however input splits into micro-batches,
and a restart neither loses nor repeats output."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ledgerframe.operators.guards import tag_rows
from ledgerframe.plans import insurance
from ledgerframe.plans.social import adult_rules
from ledgerframe.sources.tables import SCHEMAS
from ledgerframe.streaming.claims import (
    quarantine_outcome,
    stream_current_examiner,
    stream_publish_bounds,
    stream_reserve_quarantine,
    stream_reserve_totals,
)
from ledgerframe.streaming.guards import stream_delete_audit, stream_guard
from ledgerframe.streaming.runner import parquet_stream
from tables import rows, table


def write_files(df_chunks, folder):
    for chunk in df_chunks:
        chunk.coalesce(1).write.mode("append").parquet(folder)


def T(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def reserve_chunks(spark):
    def r(i, c, amount, when, by="U1"):
        return {"reserve_id": i, "claimant_id": c, "reserve_type_id": 1, "reserve_amount": amount,
                "entered_by": by, "entered_date": when}

    first = [r(1, 10, 5.0, T(5)), r(2, 10, None, T(6)), r(3, 20, 1.0, T(7))]
    second = [r(1, 10, 5.0, T(5)), r(4, 10, -5.0, T(1)), r(5, 30, None, T(2), by=None)]
    third = [r(2, 10, None, T(6)), r(6, 20, 2.0, T(3)), r(7, 99, 3.0, T(9), by="nobody")]
    return [table(spark, "reserve", c) for c in (first, second, third)]


def batch_totals(chunks):
    all_rows = chunks[0]
    for c in chunks[1:]:
        all_rows = all_rows.unionByName(c)
    return (
        all_rows.dropDuplicates(["reserve_id"])
        .groupBy("claimant_id")
        .agg(F.sum("reserve_amount"), F.count(F.lit(1)), F.max("entered_date"))
    )


@pytest.mark.parametrize("per_batch", [1, 3])
def test_reserve_totals_match_batch(spark, scratch_dir, per_batch):
    chunks = reserve_chunks(spark)
    write_files(chunks, f"{scratch_dir}/in")
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["reserve"], max_files_per_trigger=per_batch)
    out = stream_reserve_totals(spark, stream, f"{scratch_dir}/job")
    assert rows(out) == rows(batch_totals(chunks))


def test_reserve_totals_restart_neither_loses_nor_repeats(spark, scratch_dir):
    chunks = reserve_chunks(spark)
    src = f"{scratch_dir}/in"
    write_files(chunks[:2], src)

    def run():
        stream = parquet_stream(spark, src, SCHEMAS["reserve"], max_files_per_trigger=1)
        return stream_reserve_totals(spark, stream, f"{scratch_dir}/job")

    assert rows(run()) == rows(batch_totals(chunks[:2]))
    write_files(chunks[2:], src)
    assert rows(run()) == rows(batch_totals(chunks))
    assert rows(run()) == rows(batch_totals(chunks))


def test_current_examiner_late_entries_ties_and_repeats(spark, scratch_dir):
    def e(i, pk, value, when, field="ExaminerCode"):
        return {"claim_log_id": i, "pk": pk, "field_name": field, "new_value": value, "entry_date": when}

    chunks = [
        table(spark, "claim_log", [e(1, 1, "A", T(5)), e(2, 2, "B", T(5)), e(3, 3, "N", T(1), "Notes")]),
        table(spark, "claim_log", [e(4, 1, "OLD", T(2)), e(5, 1, "TIE", T(5)), e(1, 1, "A", T(5))]),
        table(spark, "claim_log", [e(6, 2, "NEW", T(8), "examinercode "), e(7, 3, None, None)]),
    ]
    write_files(chunks, f"{scratch_dir}/in")
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["claim_log"], max_files_per_trigger=1)
    out = stream_current_examiner(spark, stream, f"{scratch_dir}/job")
    everything = chunks[0].unionByName(chunks[1]).unionByName(chunks[2])
    assert rows(out) == rows(insurance.current_examiner(everything))
    assert rows(out) == [(1, "A", T(5)), (1, "TIE", T(5)), (2, "NEW", T(8))]


def test_publish_bounds_match_batch(spark, scratch_dir):
    def w(i, claim, when, published):
        return {"reserving_tool_id": i, "claim_number": claim, "entered_on": when, "is_published": published}

    chunks = [
        table(spark, "reserving_tool", [w(1, "K", T(5), 1), w(2, "K", T(1), 0)]),
        table(spark, "reserving_tool", [w(3, "K", T(2), 1), w(4, "L", T(3), None)]),
        table(spark, "reserving_tool", [w(5, "K", T(9), 1), w(6, "L", T(4), 1)]),
    ]
    write_files(chunks, f"{scratch_dir}/in")
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["reserving_tool"], max_files_per_trigger=1)
    out = stream_publish_bounds(spark, stream, f"{scratch_dir}/job")
    assert rows(out) == [("K", T(2), T(9), 3), ("L", T(4), T(4), 1)]


def test_reserve_quarantine_judges_each_change_once(spark, scratch_dir):
    chunks = reserve_chunks(spark)
    write_files(chunks, f"{scratch_dir}/in")
    claimant = table(spark, "claimant", [{"claimant_id": c, "claim_id": 1, "claimant_type_id": 1} for c in (10, 20, 30)])
    reserve_type = table(spark, "reserve_type", [{"reserve_type_id": 1, "is_active": 1, "code": "M", "description": "m"}])
    staff = table(spark, "staff", [{"user_name": "u1"}])
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["reserve"], max_files_per_trigger=1)
    out = stream_reserve_quarantine(spark, stream, claimant, reserve_type, staff, f"{scratch_dir}/job")
    assert rows(out) == [
        (1, "accepted"), (2, "missing_amount"), (3, "accepted"), (4, "accepted"),
        (5, "missing_amount"), (6, "accepted"), (7, "unknown_claimant"),
    ]
    everything = chunks[0].unionByName(chunks[1]).unionByName(chunks[2]).dropDuplicates(["reserve_id"])
    batch = quarantine_outcome(everything, claimant, reserve_type, staff).select("reserve_id", "outcome")
    assert rows(out) == rows(batch)


def test_stream_guard_equals_batch_tags(spark, scratch_dir):
    users = [table(spark, "users", [{"id": i, "username": f"u{i}", "age": a} for i, a in part])
             for part in ([(1, 17), (2, 18)], [(3, None)], [(4, 5), (5, 60)])]
    write_files(users, f"{scratch_dir}/in")
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["users"], max_files_per_trigger=1)
    out = stream_guard(spark, stream, adult_rules(), f"{scratch_dir}/job")
    everything = users[0].unionByName(users[1]).unionByName(users[2])
    assert rows(out) == rows(tag_rows(everything, adult_rules()))
    again = stream_guard(spark, parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["users"]), adult_rules(),
                         f"{scratch_dir}/job")
    assert again.count() == 5


def test_stream_delete_audit_logs_each_deleted_pair_once(spark, scratch_dir):
    follows = table(spark, "follows", [
        {"follower_id": a, "followee_id": b} for a, b in [(10, 1), (10, 2), (20, 1), (3, 4)]
    ])
    requests = table(spark, "follows", [
        {"follower_id": a, "followee_id": b} for a, b in [(10, 1), (20, 1), (10, 2), (20, 9)]
    ])
    write_files([requests.filter("followee_id = 1"), requests, requests.filter("followee_id <> 1")], f"{scratch_dir}/in")
    stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["follows"], max_files_per_trigger=1)
    final, log = stream_delete_audit(spark, stream, follows, ["follower_id", "followee_id"], f"{scratch_dir}/job")
    assert rows(log) == [(10, 1), (10, 2), (20, 1)]
    assert rows(final) == [(3, 4)]


class Crash(RuntimeError):
    """Stands in for a process dying in the middle of a micro-batch."""


def test_reserve_totals_replay_after_a_crash_mid_batch(spark, scratch_dir, monkeypatch):
    from ledgerframe.streaming import claims as stream_claims

    chunks = reserve_chunks(spark)
    write_files(chunks, f"{scratch_dir}/in")
    real_write = stream_claims.BatchLog.write
    calls = {"n": 0}

    def write_then_die(self, df, batch_id):
        real_write(self, df, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            # The batch's rows are written, but the batch is not committed.
            raise Crash("stopped mid-batch")

    monkeypatch.setattr(stream_claims.BatchLog, "write", write_then_die)

    def run():
        stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["reserve"], max_files_per_trigger=1)
        return stream_reserve_totals(spark, stream, f"{scratch_dir}/job")

    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(stream_claims.BatchLog, "write", real_write)
    assert rows(run()) == rows(batch_totals(chunks))


def test_delete_audit_replay_after_a_crash_mid_batch(spark, scratch_dir, monkeypatch):
    from ledgerframe.streaming import guards as stream_guards

    follows = table(spark, "follows", [
        {"follower_id": a, "followee_id": b} for a, b in [(10, 1), (10, 2), (20, 1), (3, 4)]
    ])
    requests = table(spark, "follows", [{"follower_id": a, "followee_id": b} for a, b in [(10, 1), (20, 1), (10, 2)]])
    write_files([requests.filter("follower_id = 10"), requests], f"{scratch_dir}/in")
    real_commit = stream_guards.VersionedTable.commit
    calls = {"n": 0}

    def commit_then_die(self, df, version):
        calls["n"] += 1
        if calls["n"] == 2:
            # The batch's log rows are written, its table version is not.
            raise Crash("stopped mid-batch")
        return real_commit(self, df, version)

    monkeypatch.setattr(stream_guards.VersionedTable, "commit", commit_then_die)

    def run():
        stream = parquet_stream(spark, f"{scratch_dir}/in", SCHEMAS["follows"], max_files_per_trigger=1)
        return stream_delete_audit(spark, stream, follows, ["follower_id", "followee_id"], f"{scratch_dir}/job")

    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(stream_guards.VersionedTable, "commit", real_commit)
    final, log = run()
    assert rows(log) == [(10, 1), (10, 2), (20, 1)]
    assert rows(final) == [(3, 4)]


def test_jobs_stream_tables_of_many_files_and_go_on_where_they_stopped(spark, tables_root, scratch_dir):
    from ledgerframe.sources.tables import TableSet
    from ledgerframe.streaming import claims as stream_claims

    t = TableSet(spark, str(tables_root / "sf0.001"))
    for name in ("reserve", "reserving_tool", "claim_log", "claimant", "reserve_type", "staff"):
        getattr(t, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in ("reserve_totals", "publish_bounds", "current_examiner", "reserve_quarantine"):
        run = getattr(stream_claims, f"stream_{job}_job")
        whole = rows(run(spark, t.base))
        folder = f"{scratch_dir}/out/{job}"
        assert whole
        assert_same_rows(rows(run(spark, scratch_dir, folder, max_files_per_trigger=1)), whole)
        batches = len(list(Path(folder, "_checkpoint/commits").glob("[0-9]*")))
        assert_same_rows(rows(run(spark, scratch_dir, folder)), whole)
        assert len(list(Path(folder, "_checkpoint/commits").glob("[0-9]*"))) == batches


def test_upserts_write_only_the_keys_of_their_batch(spark, scratch_dir):
    from ledgerframe.streaming.claims import TOTALS_SCHEMA, KeyedTable

    def totals(*values):
        return spark.createDataFrame([(c, amount, 1, None) for c, amount in values], TOTALS_SCHEMA)

    kept = KeyedTable(spark, f"{scratch_dir}/totals", ["claimant_id"], TOTALS_SCHEMA)
    kept.upsert(totals((1, 1.0), (2, 2.0)), 0)
    kept.upsert(totals((2, 5.0)), 1)
    assert [r[:2] for r in rows(kept.current())] == [(1, 1.0), (2, 5.0)]
    assert spark.read.parquet(f"{scratch_dir}/totals/batch_id=1").count() == 1
