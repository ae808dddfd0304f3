"""Loading claims tables with their references enforced, against a plain check of every row."""

import pytest

from ledgerframe.plans import claims_load, insurance
from ledgerframe.sources.tables import OUTPUT_SCHEMAS
from raw_rows import raw
from tables import rows, table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rejections_equal_a_plain_check(spark, tables_root, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(claims_load, "run_folder", lambda *_: f"{scratch_dir}/out")
    base, accepted, want = str(tables_root / folder), {}, set()
    for name, references in claims_load.REFERENCES.items():
        accepted[name] = []
        parents = {c: {getattr(p, key) for p in accepted[parent]} for c, (parent, key) in references.items()}
        for row in raw(base, name, once=True):
            bad = [c for c, known in parents.items() if getattr(row, c) is not None and getattr(row, c) not in known]
            want |= {(name, next(iter(vars(row).values())), c, str(getattr(row, c))) for c in bad}
            if not bad:
                accepted[name].append(row)
    got = claims_load.claims_load_job(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert want
    for name, held in accepted.items():
        loaded = spark.read.parquet(f"{scratch_dir}/out/{name}/failing=none")
        assert loaded.count() == len(held) and loaded.columns == list(vars(held[0]))


def test_medical_cases_keep_only_rows_that_refer_to_a_worksheet(spark, scratch_dir):
    tool = table(spark, "reserving_tool", [{"reserving_tool_id": i, "claim_number": "K"} for i in (1, 2)])
    cases = spark.createDataFrame(
        [(1, "K", 2.0), (2, "K" * 31, 2.0), (3, "K", 2.0), (None, "K", None)], OUTPUT_SCHEMAS["medical_cases"]
    )
    loaded = insurance.load_medical_cases(cases, tool, f"{scratch_dir}/cases")
    assert rows(loaded) == rows(spark.read.parquet(f"{scratch_dir}/cases/v=1")) == [(1, "K", 2.0)]
    assert [r[0] for r in rows(spark.read.parquet(f"{scratch_dir}/cases/rejected"))] == [2, 3, None]
