"""Approximate aggregates checked against exact brute-force answers."""

import duckdb
import pytest

from ledgerframe.plans import insurance
from ledgerframe.sources.tables import TableSet


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_meet_rank_bounds(spark, tables_root, folder):
    base = tables_root / folder
    got = {r.bucket: r for r in insurance.reserve_amount_quantiles_job(spark, str(base)).collect()}
    con = duckdb.connect()
    amounts = con.execute(f"""
        WITH r AS (SELECT DISTINCT reserve_id, reserve_type_id, reserve_amount
                   FROM read_parquet('{base}/reserve.parquet'))
        SELECT CASE WHEN t.parent_id IN (1,2,3,4,5) THEN t.parent_id ELSE t.reserve_type_id END AS b,
               r.reserve_amount
        FROM r JOIN read_parquet('{base}/reserve_type.parquet') t USING (reserve_type_id)
        WHERE r.reserve_amount IS NOT NULL
          AND (t.parent_id IN (1,2,3,4,5) OR t.reserve_type_id IN (1,2,3,4,5))
    """).fetchall()
    by_bucket = {}
    for b, a in amounts:
        by_bucket.setdefault(b, []).append(a)
    assert set(got) == set(by_bucket)
    for b, values in by_bucket.items():
        n = len(values)
        assert got[b].change_count == n
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_five_percent(spark, tables_root, folder):
    base = tables_root / folder
    t = TableSet(spark, str(base))
    got = {r.office_id: r.distinct_patients for r in insurance.distinct_patients_per_office_job(spark, str(base)).collect()}
    from pyspark.sql import functions as F
    from ledgerframe.functions.text import name_key
    exact = (
        t.claimant.join(t.claim, "claim_id")
        .join(t.staff.select(name_key("user_name").alias("k"), "office_id"), name_key("examiner_code") == F.col("k"))
        .join(t.office.select("office_id"), "office_id")
        .groupBy("office_id")
        .agg(F.countDistinct("patient_id").alias("n"))
    )
    want = {r.office_id: r.n for r in exact.collect()}
    assert set(got) == set(want)
    for office, n in want.items():
        assert abs(got[office] - n) <= 0.05 * n
