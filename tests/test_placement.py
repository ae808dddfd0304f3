"""School placement against placing one student after another."""

import re
from collections import defaultdict

import pytest

from ledgerframe.plans import placement
from ledgerframe.sources.exports import quoted
from raw_rows import raw
from tables import table


def one_after_another(results):
    """(year, student) -> (score, school, choice) for rows with the columns of the admissions export."""
    kept = [r for r in results if None not in (r.student_id, r.submitted_at, r.overall_score)]
    placed, latest = set(), {}
    for r in kept:
        key, school = (r.school_year, r.student_id), (r.school_assigned or "").strip(" ")
        if school and school.lower() != "none":
            placed.add(key)
        rank = (r.submitted_at, r.overall_score, r.school_preferences is not None, r.school_preferences or "")
        latest[key] = max(latest.get(key, rank), rank)
    found = {}
    for year in {y for y, _ in latest}:
        queue = [(-s, t, i, p) for (y, i), (t, s, _, p) in latest.items() if y == year and (y, i) not in placed]
        wishes = {i: [w for w in (part.strip(" ") for part in re.split("[,/]", p)) if w] for *_, i, p in queue}
        schools = {w for list_ in wishes.values() for w in list_}
        left = defaultdict(lambda: -(-len(queue) // (2 * len(schools))))
        for minus, _, i, _ in sorted(queue):
            school = next((w for w in wishes[i] if left[w]), None)
            found[year, i] = (-minus, school, wishes[i].index(school) + 1 if school else None)
            left[school] -= school is not None
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_placement_equals_one_after_another(spark, tables_root, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(placement, "run_folder", lambda *_: f"{scratch_dir}/out")
    base = str(tables_root / folder)
    got = placement.school_placement_job(spark, base).collect()
    want = one_after_another(raw(base, "gt_results"))
    assert {(r.school_year, r.student_id): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    for year in {y for y, _ in want}:
        name = quoted(f"G&T Results {year}")
        scores = spark.sql(f"SELECT `Overall Score`, `School Assigned` FROM {name}").collect()
        assert sorted(scores, key=str) == sorted(((s, school) for (y, _), (s, school, _) in want.items() if y == year), key=str)


def test_students_without_choices_and_an_empty_table(spark):
    row = {"student_id": 1, "school_year": "2017-18", "submitted_at": placement_time(1), "overall_score": 90, "school_preferences": " / ,"}
    rows = [row, row | {"student_id": 2, "school_preferences": "A,A/B"}, row | {"student_id": 3, "school_assigned": " B "}]
    got = placement.school_placement(table(spark, "gt_results", rows)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(1, 90, None, None), (2, 90, "A", 1)]
    assert placement.school_placement(table(spark, "gt_results", [])).count() == 0


def placement_time(day):
    from datetime import datetime

    return datetime(2017, 1, day)
