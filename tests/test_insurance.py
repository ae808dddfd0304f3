import datetime as dt
from pathlib import Path

import pytest

from ledgerframe.plans import insurance as ins
from tables import rows, table

T0 = dt.datetime(2020, 1, 1, 9, 0)


@pytest.fixture(scope="module")
def review(spark):
    office = table(spark, "office", [
        {"office_id": 1, "office_desc": "San Francisco", "state": "CA"},
        {"office_id": 2, "office_desc": "SAN DIEGO ", "state": "CA"},
        {"office_id": 3, "office_desc": "Sacramento", "state": "CA"},
        {"office_id": 4, "office_desc": "Fresno", "state": "CA"},
    ])
    staff = table(spark, "staff", [
        {"user_name": "MGR1", "supervisor": None, "office_id": 1, "title": "Manager", "last_first_name": "M, M"},
        {"user_name": "SUP1", "supervisor": "mgr1", "office_id": 1, "title": "Supervisor", "last_first_name": "S, S"},
        {"user_name": "EX1", "supervisor": "SUP1", "office_id": 2, "title": "Examiner", "last_first_name": "A, A",
         "reserve_limit": 1000.0},
        {"user_name": "EX2", "supervisor": "SUP1 ", "office_id": 3, "title": "Examiner", "last_first_name": "B, B",
         "reserve_limit": 500.0},
        {"user_name": "EX3", "supervisor": "MGR1", "office_id": 1, "title": "Examiner", "last_first_name": "C, C"},
        {"user_name": "EX4", "supervisor": "SUP1", "office_id": 1, "title": "Examiner", "last_first_name": "D, D",
         "reserve_limit": 100.0},
    ])
    claim = table(spark, "claim", [
        {"claim_id": 1, "claim_number": "C1", "examiner_code": "ex1 "},
        {"claim_id": 2, "claim_number": "C2", "examiner_code": "EX2"},
        {"claim_id": 3, "claim_number": "C3", "examiner_code": "EX2"},
        {"claim_id": 4, "claim_number": "C4", "examiner_code": "Ex2"},
        {"claim_id": 5, "claim_number": "C5", "examiner_code": "EX4"},
        {"claim_id": 6, "claim_number": "C6", "examiner_code": "EX4"},
        {"claim_id": 7, "claim_number": "C7", "examiner_code": "EX3"},
    ])

    def cl(cid, claim_id, ctype, status, reason=None, patient=100):
        return {"claimant_id": cid, "claim_id": claim_id, "patient_id": patient, "claimant_type_id": ctype,
                "claim_status_id": status, "reopened_reason_id": reason}

    claimant = table(spark, "claimant", [
        cl(11, 1, 3, 1), cl(21, 2, 3, 1), cl(31, 3, 3, 1), cl(41, 4, 3, 1),
        cl(51, 5, 1, 1), cl(52, 5, 3, 3),
        cl(61, 6, 1, 2, None), cl(62, 6, 1, 2, 3), cl(63, 6, 1, 2, 1, patient=999),
        cl(71, 7, 1, 1),
    ])
    claimant_type = table(spark, "claimant_type", [
        {"claimant_type_id": 1, "claimant_type_desc": "First Aid"},
        {"claimant_type_id": 3, "claimant_type_desc": "Indemnity"},
    ])
    claim_status = table(spark, "claim_status", [
        {"claim_status_id": 1, "claim_status_desc": "Open"},
        {"claim_status_id": 2, "claim_status_desc": "Reopened"},
        {"claim_status_id": 3, "claim_status_desc": "Closed"},
    ])
    reserve_type = table(spark, "reserve_type", [
        *[{"reserve_type_id": i, "is_active": 1, "code": f"B{i}", "description": f"bucket {i}"} for i in range(1, 6)],
        {"reserve_type_id": 6, "is_active": 1, "code": "MEDPH", "description": "pharmacy", "parent_id": 1},
        {"reserve_type_id": 10, "is_active": 1, "code": "FAT", "description": "fatality"},
        {"reserve_type_id": 11, "is_active": 1, "code": "FATBN", "description": "burial", "parent_id": 10},
    ])
    # Patient and staff names are made up for the test.
    patient = table(spark, "patient", [
        {"patient_id": 100, "last_name": "Doe", "first_name": " John ", "middle_name": "Q"},
    ])
    rid = iter(range(1000, 2000))

    def r(claimant_id, type_id, amount, reserve_id=None):
        return {"reserve_id": reserve_id or next(rid), "claimant_id": claimant_id, "reserve_type_id": type_id,
                "reserve_amount": amount, "entered_by": "EX1", "entered_date": T0}

    reserve = table(spark, "reserve", [
        r(11, 1, 600.0, 1), r(11, 1, 600.0, 1), r(11, 2, 400.0), r(11, 11, 5000.0),
        r(21, 2, 50.0), r(21, 3, -50.0),
        r(31, 6, 800.0), r(31, 5, 100.0),
        r(41, 6, 801.0),
        r(51, 1, 10.0), r(52, 1, 10.0),
        r(61, 1, 10.0), r(62, 1, 10.0), r(63, 1, 10.0),
        r(71, 1, 10.0),
    ])
    return dict(claimant=claimant, claim=claim, staff=staff, office=office, claimant_type=claimant_type,
                reserve=reserve, claim_status=claim_status, reserve_type=reserve_type, patient=patient)


def test_reserve_bucket_report_review_rules(review):
    out = ins.reserve_bucket_report(**review)
    got = sorted(r.claim_number for r in out.collect())
    # C1: San Diego total reaches the limit; C4: Sacramento medical above 800; C5: First Aid, two claimants;
    # C6: only the reopened claimant with reason 1, three claimants on the claim.
    assert got == ["C1", "C4", "C5", "C5", "C6", "C6", "C6"]
    c1 = out.filter("claim_number = 'C1'").collect()[0]
    assert (c1.bucket_1, c1.bucket_2, c1.bucket_3, c1.bucket_4, c1.bucket_5) == (600.0, 400.0, None, None, None)
    assert c1.office_desc == "SAN DIEGO " and c1.examiner_code == "EX1"
    assert (c1.supervisor_code, c1.manager_code) == ("SUP1", "MGR1")
    assert c1.claimant_name == "Doe, John  Q"
    c6 = out.filter("claim_number = 'C6'").collect()[0]
    assert c6.claimant_name is None and c6.claim_status_desc == "Reopened"
    once = ins.reserve_bucket_report(**review, dedupe=True)
    assert sorted(r.claim_number for r in once.collect()) == ["C1", "C4", "C5", "C6"]
    assert len(out.columns) == 22


def test_sacramento_thresholds_are_strict(review, spark):
    out = ins.reserve_bucket_report(**review, medical_limit=799.0)
    assert "C3" in [r.claim_number for r in out.collect()]


def test_bucket_totals_and_office_totals(review):
    totals = {r.claimant_id: r for r in ins.claimant_bucket_totals(review["reserve"], review["reserve_type"]).collect()}
    assert totals[11].bucket_1 == 600.0 and totals[11].bucket_2 == 400.0 and totals[11].bucket_5 is None
    assert totals[31].bucket_1 == 800.0 and totals[31].bucket_5 == 100.0
    offices = ins.office_bucket_totals(
        review["reserve"], review["reserve_type"], review["claimant"], review["claim"], review["staff"], review["office"]
    )
    by_office = {r.office_id: r for r in offices.collect()}
    assert by_office[2].bucket_1 == 600.0 and by_office[2].office_desc == "SAN DIEGO "
    assert by_office[3].bucket_1 == 1601.0
    claims = {r.claim_number: r for r in ins.claim_bucket_totals(
        review["reserve"], review["reserve_type"], review["claimant"], review["claim"]).collect()}
    assert claims["C5"].bucket_1 == 20.0 and claims["C6"].bucket_1 == 30.0
    assert claims["C1"].bucket_2 == 400.0 and set(claims) == {"C1", "C2", "C3", "C4", "C5", "C6", "C7"}


def test_reserve_proportion_zero_total_and_per_claimant_totals(spark):
    claim = table(spark, "claim", [{"claim_id": 1, "claim_number": "X-1"}, {"claim_id": 2, "claim_number": "Y-1"}])
    claimant = table(spark, "claimant", [
        {"claimant_id": 10, "claim_id": 1, "claimant_type_id": 1},
        {"claimant_id": 11, "claim_id": 1, "claimant_type_id": 1},
        {"claimant_id": 20, "claim_id": 2, "claimant_type_id": 1},
    ])
    reserve = table(spark, "reserve", [
        {"reserve_id": 1, "claimant_id": 10, "reserve_amount": 100.0, "entered_date": T0},
        {"reserve_id": 2, "claimant_id": 10, "reserve_amount": -100.0, "entered_date": T0},
        {"reserve_id": 2, "claimant_id": 10, "reserve_amount": -100.0, "entered_date": T0},
        {"reserve_id": 3, "claimant_id": 11, "reserve_amount": 30.0, "entered_date": T0},
        {"reserve_id": 4, "claimant_id": 11, "reserve_amount": 10.0, "entered_date": T0},
        {"reserve_id": 5, "claimant_id": 11, "reserve_amount": None, "entered_date": T0},
        {"reserve_id": 6, "claimant_id": 20, "reserve_amount": 7.0, "entered_date": T0},
    ])
    out = rows(ins.reserve_proportion(reserve, claimant, claim, "X-1"))
    assert out == [
        (1, "X-1", 100.0, 0.0, None),
        (2, "X-1", -100.0, 0.0, None),
        (3, "X-1", 30.0, 40.0, 0.75),
        (4, "X-1", 10.0, 40.0, 0.25),
        (5, "X-1", None, 40.0, None),
    ]
    with pytest.raises(ValueError):
        ins.reserve_with_total(reserve, claimant, claim, "X-1")
    single = rows(ins.reserve_with_total(reserve, claimant, claim, "Y-1"))
    assert single == [(6, "Y-1", 7.0, 7.0)]
    assert ins.reserve_with_total(reserve, claimant, claim, "missing").count() == 0


def test_current_examiner_ties_spellings_and_repeats(spark):
    def e(i, pk, field, value, when):
        return {"claim_log_id": i, "pk": pk, "field_name": field, "new_value": value, "entry_date": when}

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    log = table(spark, "claim_log", [
        e(1, 1, "ExaminerCode", "AAA", t1),
        e(2, 1, "examinercode", "BBB", t2),
        e(3, 1, "EXAMINERCODE ", "ccc", t2),
        e(3, 1, "EXAMINERCODE ", "ccc", t2),
        e(4, 1, "Notes", "later note", dt.datetime(2021, 1, 1)),
        e(5, 2, "ExaminerCode", None, t1),
        e(6, 2, "ExaminerCode", "ZZZ", None),
        e(7, 3, "SupervisorCode", "S", t1),
    ])
    out = [tuple(r) for r in ins.current_examiner(log).collect()]
    assert sorted(out, key=str) == sorted([(1, "BBB", t2), (1, "ccc", t2), (2, None, t1)], key=str)
    as_of = rows(ins.examiner_assigned_as_of(log, "1/15/2020"))
    assert as_of == [(1, t1), (2, t1)]


def test_publish_pairs_span_and_as_of(spark):
    def w(i, claim, when, published, medical):
        return {"reserving_tool_id": i, "claim_number": claim, "entered_on": when, "is_published": published,
                "medical_amount": medical, "td_amount": 1.0, "pd_amount": 1.0, "expense_amount": 1.0}

    a, b, c = dt.datetime(2019, 1, 1, 23, 59), dt.datetime(2019, 1, 2, 0, 1), dt.datetime(2019, 6, 1)
    tool = table(spark, "reserving_tool", [
        w(1, "K", a, 1, 1.0), w(2, "K", a, 1, 2.0), w(3, "K", c, 1, 3.0), w(4, "K", c, 1, None), w(5, "K", c, 1, 5.0),
        w(6, "K", dt.datetime(2018, 1, 1), 0, 9.0), w(7, "K", dt.datetime(2018, 1, 1), None, 9.0),
        w(8, "L", a, 1, 8.0), w(9, "L", b, 1, 9.0),
    ])
    pairs = ins.first_last_publish(tool)
    assert pairs.filter("claim_number = 'K'").count() == 6
    assert rows(pairs.filter("claim_number = 'L'")) == [("L", a, b, 8.0, 9.0)]
    assert rows(ins.first_last_publish_window(tool)) == rows(pairs)
    spans = {r.claim_number: r.difference for r in ins.publish_span_days(tool).collect()}
    assert spans == {"K": 151, "L": 1}
    assert rows(ins.last_publish_as_of(tool, "1/1/2019")) == [("K", a), ("L", a)]


def test_largest_publishes_nulls_last_and_ties_by_id(spark):
    def w(i, med):
        return {"reserving_tool_id": i, "claim_number": "K", "entered_on": T0, "is_published": 1,
                "medical_amount": med, "td_amount": 0.0, "pd_amount": 0.0, "expense_amount": 0.0}

    tool = table(spark, "reserving_tool", [w(i, 10.0) for i in (16, 12, 15, 11, 14, 13)] + [w(1, None), w(2, 1.0)])
    assert [r.reserving_tool_id for r in ins.largest_publishes(tool).collect()] == [11, 12, 13, 14, 15]
    few = table(spark, "reserving_tool", [w(1, None), w(2, 1.0)])
    assert [r.reserving_tool_id for r in ins.largest_publishes(few).collect()] == [2, 1]


def test_largest_publishes_keeps_long_claim_numbers(spark, scratch_dir):
    table(spark, "reserving_tool", [
        {"reserving_tool_id": i, "claim_number": "K" * (31 if i == 1 else 5), "entered_on": T0, "is_published": 1,
         "medical_amount": 10.0 - i, "td_amount": 0.0, "pd_amount": 0.0, "expense_amount": 0.0}
        for i in range(1, 8)
    ]).write.parquet(f"{scratch_dir}/reserving_tool.parquet")
    out = ins.largest_publishes_job(spark, scratch_dir)
    assert [r.reserving_tool_id for r in out.collect()] == [1, 2, 3, 4, 5]


def test_total_incurred_checks_the_key_before_it_writes(spark, scratch_dir, monkeypatch):
    table(spark, "claim", [{"claim_id": 1, "claim_number": "C1"}]).write.parquet(f"{scratch_dir}/claim.parquet")
    twice = [{"claimant_id": 1, "claim_id": 1, "claimant_type_id": 1}] * 2
    table(spark, "claimant", twice).write.parquet(f"{scratch_dir}/claimant.parquet")
    change = {"reserve_id": 1, "claimant_id": 1, "reserve_amount": 5.0, "entered_date": T0}
    table(spark, "reserve", [change]).write.parquet(f"{scratch_dir}/reserve.parquet")
    monkeypatch.setattr(ins, "run_folder", lambda *_: f"{scratch_dir}/out")
    with pytest.raises(ValueError, match="primary key"):
        ins.total_incurred_job(spark, scratch_dir)
    assert not Path(scratch_dir, "out").exists()


def test_medical_cases(spark):
    tool = table(spark, "reserving_tool", [
        {"reserving_tool_id": 1, "claim_number": "K", "entered_on": T0, "medical_amount": 100.0},
        {"reserving_tool_id": 2, "claim_number": "K", "entered_on": T0, "medical_amount": 0.0},
        {"reserving_tool_id": 3, "claim_number": "K", "entered_on": T0, "medical_amount": None},
        {"reserving_tool_id": 4, "claim_number": "K" * 31, "entered_on": T0, "medical_amount": 1.0},
    ])
    cases = ins.worst_case_reserve(ins.medical_case_rows(tool), tool)
    accepted, rejected = cases.filter("accepted").drop("accepted"), cases.filter("NOT accepted")
    assert rows(accepted) == [(1, "K", 200.0), (2, "K", 0.0), (3, "K", None)]
    assert [r.reserving_tool_id for r in rejected.collect()] == [4]
    projected = rows(ins.best_case_projected(accepted))
    assert projected == [(1, "K", 200.0, 100.0), (2, "K", 0.0, 0.0), (3, "K", None, None)]
    stored = rows(ins.best_case_backfill(accepted, tool))
    assert stored == [(1, "K", 200.0, 50.0), (2, "K", 0.0, 0.0), (3, "K", None, None)]
    doubled = tool.unionByName(tool.filter("reserving_tool_id = 1"))
    with pytest.raises(ValueError):
        ins.best_case_backfill(accepted, doubled).collect()


def test_add_reserve_type(spark):
    types = table(spark, "reserve_type", [
        {"reserve_type_id": i, "is_active": 1, "code": f"T{i}", "description": f"type {i}"} for i in range(1, 13)
    ])
    out = ins.add_reserve_type(types)
    assert out.count() == 13
    new = out.filter("reserve_type_id = 13").collect()[0]
    assert (new.is_active, new.code, new.description, new.parent_id) == (1, "", "fatality misc", 10)


def test_patient_totals_names_and_lengths(spark):
    claim = table(spark, "claim", [{"claim_id": 1, "claim_number": "C1"}])
    claimant = table(spark, "claimant", [
        {"claimant_id": 1, "claim_id": 1, "patient_id": 1, "claimant_type_id": 1},
        {"claimant_id": 2, "claim_id": 1, "patient_id": 2, "claimant_type_id": 1},
        {"claimant_id": 3, "claim_id": 1, "patient_id": 3, "claimant_type_id": 1},
        {"claimant_id": 4, "claim_id": 1, "patient_id": 4, "claimant_type_id": 1},
    ])
    patient = table(spark, "patient", [
        {"patient_id": 1, "last_name": " Roe", "first_name": "Ann", "middle_name": ""},
        {"patient_id": 2, "last_name": "Poe", "first_name": "Ed", "middle_name": None},
        {"patient_id": 3, "last_name": "X" * 300, "first_name": "Y", "middle_name": "Z"},
        {"patient_id": 4, "last_name": "Lo", "first_name": None, "middle_name": "Q"},
    ])
    reserve = table(spark, "reserve", [
        {"reserve_id": i, "claimant_id": c, "reserve_amount": a, "entered_date": T0}
        for i, c, a in [(1, 1, 5.0), (2, 2, None), (3, 3, 1.0), (4, 4, 2.0), (4, 4, 2.0)]
    ])
    totals = ins.patient_reserve_totals(claim, claimant, reserve, patient)
    assert rows(totals.filter("fits").drop("fits")) == [("C1", 2.0, None), ("C1", 5.0, "Roe Ann")]
    assert totals.filter("NOT fits").count() == 1


def test_staff_chains_and_closure(spark):
    staff = table(spark, "staff", [
        {"user_name": "A", "supervisor": None},
        {"user_name": "B", "supervisor": "a "},
        {"user_name": "C", "supervisor": "B"},
        {"user_name": "D", "supervisor": "nobody"},
        {"user_name": "S", "supervisor": "S"},
    ])
    assert rows(ins.staff_reporting_chain(staff)) == [("C", "B", "A"), ("S", "S", "S")]
    assert rows(ins.staff_hierarchy_closure(staff)) == [("B", "A", 1), ("C", "A", 2), ("C", "B", 1), ("S", "S", 1)]


def test_users_per_office_and_caseload(spark):
    office = table(spark, "office", [
        {"office_id": 1, "office_desc": "A"}, {"office_id": 2, "office_desc": "A"},
        {"office_id": 3, "office_desc": None}, {"office_id": 4, "office_desc": "Empty"},
    ])
    staff = table(spark, "staff", [
        {"user_name": "U1", "office_id": 1}, {"user_name": "U2", "office_id": 2},
        {"user_name": "U3", "office_id": 3}, {"user_name": "U4", "office_id": None},
        {"user_name": "U5", "office_id": 99},
    ])
    assert rows(ins.users_per_office(office, staff)) == [("A", 2), ("Empty", 0), (None, 1)]
    claim = table(spark, "claim", [
        {"claim_id": 1, "claim_number": "1", "examiner_code": "u1 "},
        {"claim_id": 2, "claim_number": "2", "examiner_code": "U1"},
        {"claim_id": 3, "claim_number": "3", "examiner_code": None},
    ])
    claimant = table(spark, "claimant", [
        {"claimant_id": 1, "claim_id": 1, "claimant_type_id": 1, "claim_status_id": 1},
        {"claimant_id": 2, "claim_id": 1, "claimant_type_id": 1, "claim_status_id": 2},
        {"claimant_id": 3, "claim_id": 2, "claimant_type_id": 1, "claim_status_id": 3},
        {"claimant_id": 4, "claim_id": 2, "claimant_type_id": 1, "claim_status_id": None},
    ])
    load = {r.user_name: (r.claims, r.open_claimants) for r in ins.examiner_open_claims(staff, claim, claimant).collect()}
    assert load["U1"] == (2, 2) and load["U2"] == (0, 0) and len(load) == 5


def test_integrity_report_checks(spark):
    claim = table(spark, "claim", [
        {"claim_id": 1, "claim_number": "C1", "examiner_code": "ghost"},
        {"claim_id": 2, "claim_number": "C" * 31, "examiner_code": "u1"},
    ])
    claimant = table(spark, "claimant", [
        {"claimant_id": 1, "claim_id": 1, "patient_id": 5, "claimant_type_id": 1},
        {"claimant_id": 1, "claim_id": 9, "patient_id": None, "claimant_type_id": 1},
    ])
    patient = table(spark, "patient", [{"patient_id": 6, "last_name": "P"}])
    reserve = table(spark, "reserve", [
        {"reserve_id": 1, "claimant_id": 7, "reserve_type_id": 99, "entered_by": "nobody", "entered_date": T0},
        {"reserve_id": 1, "claimant_id": 7, "reserve_type_id": 99, "entered_by": "nobody", "entered_date": T0},
        {"reserve_id": 2, "claimant_id": 1, "reserve_type_id": None, "entered_by": "U1 ", "entered_date": T0},
    ])
    reserve_type = table(spark, "reserve_type", [{"reserve_type_id": 1, "is_active": 1, "code": "M", "description": "m"}])
    staff = table(spark, "staff", [{"user_name": "U1"}])
    claim_log = table(spark, "claim_log", [
        {"claim_log_id": 1, "pk": 3, "field_name": "Notes"}, {"claim_log_id": 1, "pk": 3, "field_name": "Notes"},
    ])
    tool = table(spark, "reserving_tool", [
        {"reserving_tool_id": 1, "claim_number": "C" * 31, "entered_on": T0},
        {"reserving_tool_id": 2, "claim_number": "NOPE", "entered_on": T0},
    ])
    out = rows(ins.claim_integrity_report(claim, claimant, patient, reserve, reserve_type, staff, claim_log, tool))
    assert out == sorted([
        ("claimant_pk", "1", 2),
        ("claimant_claim", "9", 1),
        ("claimant_patient", "5", 1),
        ("reserve_claimant", "7", 1),
        ("reserve_type", "99", 1),
        ("reserve_user", "nobody", 1),
        ("claim_examiner", "ghost", 1),
        ("log_claim", "3", 1),
        ("tool_claim", "NOPE", 1),
        ("claim_number_length", "C" * 31, 2),
    ])


def test_as_of_balances_include_the_whole_day(spark):
    claim = table(spark, "claim", [{"claim_id": 1, "claim_number": "C1"}])
    claimant = table(spark, "claimant", [{"claimant_id": 1, "claim_id": 1, "claimant_type_id": 1}])
    reserve = table(spark, "reserve", [
        {"reserve_id": 1, "claimant_id": 1, "reserve_amount": 1.0, "entered_date": dt.datetime(2019, 1, 1, 23, 59, 59)},
        {"reserve_id": 2, "claimant_id": 1, "reserve_amount": 2.0, "entered_date": dt.datetime(2019, 1, 2)},
        {"reserve_id": 3, "claimant_id": 1, "reserve_amount": 4.0, "entered_date": dt.datetime(2018, 5, 1)},
        {"reserve_id": 3, "claimant_id": 1, "reserve_amount": 4.0, "entered_date": dt.datetime(2018, 5, 1)},
        {"reserve_id": 4, "claimant_id": 9, "reserve_amount": 8.0, "entered_date": dt.datetime(2018, 5, 1)},
    ])
    assert rows(ins.reserve_balance_as_of(reserve, claimant, claim)) == [(1, "C1", 5.0)]
    assert rows(ins.total_incurred(reserve, claimant, claim)) == [(1, "C1", 7.0)]
