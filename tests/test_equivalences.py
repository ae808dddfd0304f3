"""Equivalent formulations agree on the full sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.guards import delete_audit, guard
from ledgerframe.plans import insurance
from ledgerframe.sources.tables import TableSet
from tables import rows


@pytest.fixture(scope="module")
def t(spark, tables_root):
    return TableSet(spark, str(tables_root / "sf0.01"))


def test_first_last_formulations_agree(t):
    a = insurance.first_last_publish(t.reserving_tool)
    b = insurance.first_last_publish_window(t.reserving_tool)
    assert rows(a) == rows(b)
    ordered = [r.claim_number for r in b.collect()]
    assert ordered == sorted(ordered)


def test_bucket_totals_roll_up_consistently(t):
    claimant = insurance.claimant_bucket_totals(t.reserve, t.reserve_type)
    claim = insurance.claim_bucket_totals(t.reserve, t.reserve_type, t.claimant, t.claim)
    # Claimants whose claim is missing drop out of the per-claim totals.
    joined = claimant.join(t.claimant.select("claimant_id", "claim_id"), "claimant_id").join(
        t.claim.select("claim_id"), "claim_id"
    )
    total_a = joined.agg(F.sum("bucket_1")).first()[0]
    total_b = claim.agg(F.sum("bucket_1")).first()[0]
    assert total_a == pytest.approx(total_b, rel=1e-12)


def test_delete_audit_partitions_the_table(t):
    table = insurance.dedupe_reserve_changes(t.reserve).select("reserve_id", "claimant_id", "reserve_amount")
    requests = t.reserve.filter(F.col("reserve_type_id").isNull()).select("reserve_id")
    kept, deleted = delete_audit(table, requests, ["reserve_id"])
    assert kept.count() + deleted.count() == table.count()
    assert kept.join(deleted, "reserve_id", "inner").count() == 0
    assert deleted.count() == requests.distinct().join(table, "reserve_id", "left_semi").count()


def test_guard_partitions_incoming_rows(t):
    rules = [(F.col("reserve_amount") < 0, "negative change")]
    accepted, rejected = guard(t.reserve, rules)
    assert accepted.count() + rejected.count() == t.reserve.count()
    assert rejected.filter(F.col("reserve_amount") >= 0).count() == 0
    assert accepted.filter(F.col("reserve_amount") < 0).count() == 0


def test_as_of_balances_reach_totals_at_the_end(t):
    at_end = insurance.reserve_balance_as_of(t.reserve, t.claimant, t.claim, as_of="12/31/2099")
    totals = insurance.total_incurred(t.reserve, t.claimant, t.claim)
    assert rows(at_end) == rows(totals)
