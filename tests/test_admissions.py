import datetime as dt

from ledgerframe.plans import admissions as adm
from tables import rows, table

T = dt.datetime(2017, 9, 1, 8, 0)


def results(spark):
    def r(sid, year, score, prefs, assigned, grade=None, submitted=T):
        return {"student_id": sid, "school_year": year, "submitted_at": submitted, "entering_grade_level": grade,
                "overall_score": score, "school_preferences": prefs, "school_assigned": assigned}

    return table(spark, "gt_results", [
        r(1, "2017-18", 100, "A/B", None),
        r(2, "2017-18", 99, " A /B, C,", " NONE "),
        r(2, "2017-18", 99, " A /B, C,", " NONE "),
        r(3, "2017-18", 99, "Solo", None, grade=3),
        r(4, "2017-18", 99, ",Lead", "none"),
        r(5, "2017-18", None, "X/Y", None),
        r(6, "2017-18", 99, None, None),
        r(7, "2018-19", 99, "P/Q", None),
        r(8, "2018-19", None, None, None, submitted=None),
        r(9, "2017-18", 50, None, None, submitted=None),
    ])


def by_student(df):
    return {r.student_id: r for r in df.collect()}


def test_fill_missing_grade_only_in_year(spark):
    out = by_student(adm.fill_missing_grade(results(spark)))
    assert out[1].entering_grade_level == 1 and out[3].entering_grade_level == 3
    assert out[7].entering_grade_level is None


def test_single_preference_and_first_choice_are_independent(spark):
    single = by_student(adm.assign_single_preference(results(spark)))
    assert single[1].school_assigned == "A/B"
    assert single[2].school_assigned == " NONE "
    assert single[6].school_assigned is None and single[5].school_assigned is None
    assert single[7].school_assigned is None
    first = adm.assign_first_choice(results(spark))
    got = by_student(first)
    assert got[1].school_assigned is None
    assert got[2].school_assigned == " A " and got[2].school_preferences == " A ,B, C,"
    assert got[3].school_assigned == "Solo"
    assert got[4].school_assigned == ""
    assert got[6].school_assigned is None
    assert got[7].school_preferences == "P/Q" and got[7].school_assigned is None
    assert first.count() == 10


def test_preferred_school(spark):
    out = rows(adm.preferred_school(results(spark)))
    assert (" A ,B, C,", 4, " A ") in out
    assert (",Lead", 1, "") in out and ("Solo", 0, "Solo") in out and (None, None, None) in out
    assert len(out) == 8


def test_delete_blank_results_and_whole_cleanup(spark):
    kept = adm.delete_blank_results(results(spark))
    assert sorted(r.student_id for r in kept.collect()) == [1, 2, 2, 3, 4, 5, 6, 7, 9]
    clean = by_student(adm.admissions_results_cleanup(results(spark)))
    assert 8 not in clean and 9 in clean
    # Single-preference assignment runs first, so a 100-scorer keeps the whole (normalised) text.
    assert clean[1].school_assigned == "A/B" and clean[1].school_preferences == "A,B"
    assert clean[2].school_assigned == " A " and clean[1].entering_grade_level == 1
    assert clean[6].school_assigned is None
