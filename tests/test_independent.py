"""Claim reports against plain Python over whole tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from ledgerframe.plans import insurance
from raw_rows import raw, same


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, tables_root):
    return str(tables_root / request.param)


def users(base):
    """Staff by compared name; of several, the lowest."""
    found = {}
    for s in sorted(raw(base, "staff"), key=lambda s: s.user_name):
        found.setdefault(same(s.user_name), s)
    return found


def test_claimant_bucket_report(spark, base):
    staff, offices = users(base), {o.office_id: o for o in raw(base, "office")}
    claims = {c.claim_id: c for c in raw(base, "claim")}
    types = {t.claimant_type_id: t.claimant_type_desc for t in raw(base, "claimant_type")}
    statuses = {s.claim_status_id: s.claim_status_desc for s in raw(base, "claim_status")}
    patients = {p.patient_id: p for p in raw(base, "patient")}
    bucket = {
        t.reserve_type_id: t.parent_id if t.parent_id in range(1, 6) else t.reserve_type_id
        for t in raw(base, "reserve_type") if t.parent_id in range(1, 6) or t.reserve_type_id in range(1, 6)
    }
    sums = defaultdict(dict)
    for r in raw(base, "reserve", once=True):
        if r.reserve_type_id in bucket:
            held, b = sums[r.claimant_id], bucket[r.reserve_type_id]
            held[b] = held.get(b) if r.reserve_amount is None else (held.get(b) or 0) + round(r.reserve_amount * 100)
    want = {}
    for c in raw(base, "claimant"):
        claim = claims.get(c.claim_id)
        ex = staff.get(same(claim.examiner_code)) if claim else None
        sup = staff.get(same(ex.supervisor)) if ex else None
        mgr = staff.get(same(sup.supervisor)) if sup else None
        office = offices.get(ex.office_id) if ex else None
        fine = c.claim_status_id == 1 or (c.claim_status_id == 2 and c.reopened_reason_id not in (None, 3))
        place = same(office.office_desc) if office else None
        if not (mgr and fine and c.claimant_id in sums and place in ("san francisco", "san diego", "sacramento")):
            continue
        if c.claim_status_id not in statuses or c.claimant_type_id not in types:
            continue
        held = [None if sums[c.claimant_id].get(b) is None else sums[c.claimant_id][b] / 100 for b in range(1, 6)]
        full = [x or 0 for x in held]
        if same(types[c.claimant_type_id]) in ("first aid", "medical only"):
            keep = True
        elif place == "san diego":
            keep = ex.reserve_limit is not None and round(sum(full), 2) >= ex.reserve_limit
        else:
            keep = full[0] > 800 or full[4] > 100 or round(sum(full[1:4]), 2) > 0
        if keep:
            p = patients.get(c.patient_id)
            known = p and None not in (p.last_name, p.first_name, p.middle_name)
            name = f"{p.last_name}, {f'{p.first_name} {p.middle_name}'.strip(' ')}" if known else None
            want[c.claimant_id] = (
                claim.claim_number, office.office_desc, ex.user_name, sup.user_name, mgr.user_name, ex.title, sup.title, mgr.title,
                ex.last_first_name, sup.last_first_name, mgr.last_first_name, statuses[c.claim_status_id], name, c.reopened_date,
                types[c.claimant_type_id], office.state, ex.reserve_limit, *held,
            )
    got = insurance.claimant_bucket_report_job(spark, base).collect()
    assert {r.claimant_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert want


def test_reserve_changes_by_user_and_office(spark, base):
    staff = {}
    for s in raw(base, "staff"):
        staff.setdefault(same(s.user_name), []).append(s)
    changes = raw(base, "reserve", once=True)
    want = Counter(s.user_name for r in changes for s in staff.get(same(r.entered_by), ()) if s.office_id == 1)
    assert {r.entered_by: r.reserve_changes for r in insurance.reserve_changes_by_user_job(spark, base).collect()} == want
    named = {o.office_id: o.office_desc for o in raw(base, "office") if same(o.office_desc) == "san francisco"}
    want = {r.reserve_id: named[s.office_id] for r in changes for s in staff.get(same(r.entered_by), ()) if s.office_id in named}
    got = insurance.reserve_changes_for_office_job(spark, base).collect()
    assert {r.reserve_id: r.office_desc for r in got} == want and len(got) == len(want)


def test_limit_breaches(spark, base):
    of, totals = {c.claimant_id: c.claim_id for c in raw(base, "claimant")}, Counter()
    for r in raw(base, "reserve", once=True):
        totals[of.get(r.claimant_id)] += round((r.reserve_amount or 0) * 100)
    staff, want = users(base), {}
    for c in raw(base, "claim"):
        s = staff.get(same(c.examiner_code))
        if s and s.reserve_limit is not None and c.claim_id in totals and totals[c.claim_id] / 100 >= s.reserve_limit:
            want[c.claim_number] = (s.user_name, s.reserve_limit, totals[c.claim_id] / 100)
    got = insurance.reserve_limit_breaches_job(spark, base).collect()
    assert {r.claim_number: (r.examiner_code, r.reserve_limit, round(r.total_reserve_amount, 2)) for r in got} == want


def test_assignments_and_caseloads(spark, base):
    entries = defaultdict(list)
    for e in raw(base, "claim_log", once=True):
        if e.entry_date and same(e.field_name) == "examinercode":
            entries[e.pk].append(e)
    want, held = {}, defaultdict(set)
    last = max(e.entry_date for es in entries.values() for e in es).date().replace(day=1)
    for claim, es in entries.items():
        for e in es:
            end = min((o.entry_date for o in es if o.entry_date > e.entry_date), default=None)
            want[e.claim_log_id] = (claim, e.new_value, e.entry_date, end)
            month = e.entry_date.date().replace(day=1)
            while e.new_value is not None and month <= last and (end is None or month < end.date().replace(day=1)):
                held[e.new_value.rstrip(" ").upper(), month].add(claim)
                month = (month + dt.timedelta(days=31)).replace(day=1)
    got = insurance.examiner_assignment_history_job(spark, base).collect()
    assert {r.claim_log_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    got = insurance.examiner_caseload_by_month_job(spark, base).collect()
    assert {(r.examiner, r.month): r.claims for r in got} == {key: len(claims) for key, claims in held.items()}
