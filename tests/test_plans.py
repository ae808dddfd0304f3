"""Physical plans stay JVM-side, avoid cartesian products and push filters to the scan."""

import pytest

from ledgerframe.plans import admissions, insurance
from ledgerframe.sources.tables import TableSet
from plans_text import plan_text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def t(spark, tables_root):
    return TableSet(spark, str(tables_root / "sf0.01"))


def plans(t):
    yield "reserve_bucket_report", insurance.reserve_bucket_report(
        t.claimant, t.claim, t.staff, t.office, t.claimant_type, t.reserve, t.claim_status, t.reserve_type, t.patient
    )
    yield "office_bucket_totals", insurance.office_bucket_totals(
        t.reserve, t.reserve_type, t.claimant, t.claim, t.staff, t.office
    )
    yield "current_examiner", insurance.current_examiner(t.claim_log)
    yield "first_last_publish", insurance.first_last_publish(t.reserving_tool)
    yield "claim_integrity_report", insurance.claim_integrity_report(
        t.claim, t.claimant, t.patient, t.reserve, t.reserve_type, t.staff, t.claim_log, t.reserving_tool
    )
    yield "admissions_results_cleanup", admissions.admissions_results_cleanup(t.gt_results)


def test_no_python_udfs_or_cartesian_products(t):
    for name, df in plans(t):
        text = plan_text(df, "formatted")
        for word in FORBIDDEN:
            assert word not in text, f"{name} plans {word}"


def test_as_of_filter_reaches_the_scan(t):
    text = plan_text(insurance.examiner_assigned_as_of(t.claim_log), "formatted")
    assert "PushedFilters: [IsNotNull(entry_date), LessThan(entry_date," in text
    # Only the columns the job needs are read.
    assert "ReadSchema: struct<pk:bigint,field_name:string,entry_date:timestamp_ntz>" in text


def test_top_k_does_not_sort_everything(t):
    text = plan_text(insurance.largest_publishes(t.reserving_tool), "formatted")
    assert "TakeOrderedAndProject" in text


def test_latest_rows_limit_before_shuffle(t):
    text = plan_text(insurance.current_examiner(t.claim_log), "formatted")
    assert "WindowGroupLimit" in text


def test_cleanup_is_one_scan_without_shuffle(t):
    text = plan_text(admissions.admissions_results_cleanup(t.gt_results), "simple")
    assert text.count("FileScan parquet") == 1 and "Exchange" not in text


def test_aggregations_stay_hash_based(t):
    for name, df in plans(t):
        assert "SortAggregate" not in plan_text(df, "formatted"), f"{name} falls back to a sort-based aggregate"
