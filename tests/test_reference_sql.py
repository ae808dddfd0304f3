"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import assert_same_rows, duckdb_rows
from ledgerframe import streaming
from ledgerframe.plans import admissions, insurance, reference_sql, reference_sql_names
from ledgerframe.streaming import claims as stream_claims

JOBS = {**{n[:-4]: getattr(insurance, n) for n in dir(insurance) if n.endswith("_job")},
        **{n[:-4]: getattr(admissions, n) for n in dir(admissions) if n.endswith("_job")}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables_root, folder, name):
    base = tables_root / folder
    if not base.exists():
        pytest.skip(f"{base} is missing")
    df = JOBS[name](spark, str(base))
    cols, expected = duckdb_rows(reference_sql(name), base)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


STREAM_JOBS = {n[:-4]: getattr(stream_claims, n) for n in dir(stream_claims) if n.endswith("_job")}


@pytest.mark.parametrize("name", streaming.reference_sql_names())
def test_stream_job_matches_reference_sql(spark, tables_root, name):
    base = tables_root / "sf0.01"
    df = STREAM_JOBS[name](spark, str(base))
    cols, expected = duckdb_rows(streaming.reference_sql(name), base)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
