"""Limit breaches, reopenings and possible duplicates against plain Python over whole tables."""

import datetime as dt
from collections import defaultdict

import pytest

from ledgerframe.operators.components import connected_components
from ledgerframe.plans import claim_patterns as patterns
from raw_rows import raw, same
from tables import table


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, tables_root):
    return str(tables_root / request.param)


def cents(amount):
    return round((amount or 0) * 100)


def test_breach_periods(spark, base):
    claims = {c.claim_id for c in raw(base, "claim")}
    of = {c.claimant_id: c.claim_id for c in raw(base, "claimant") if c.claim_id in claims}
    limits = {}
    for s in sorted(raw(base, "staff"), key=lambda s: s.user_name):
        limits.setdefault(same(s.user_name), s.reserve_limit)
    changes, entries = defaultdict(list), defaultdict(list)
    for r in raw(base, "reserve", once=True):
        if r.claimant_id in of:
            changes[of[r.claimant_id]].append((r.entered_date, cents(r.reserve_amount)))
    for e in raw(base, "claim_log", once=True):
        if e.pk in claims and e.entry_date and same(e.field_name) == "examinercode":
            entries[e.pk].append((e.entry_date, e.claim_log_id, limits.get(same(e.new_value))))
    want = []
    for claim in claims:
        start = peak = None
        for now in sorted({t for t, _ in changes[claim]} | {t for t, *_ in entries[claim]}):
            balance = sum(c for t, c in changes[claim] if t <= now) / 100
            held = [e for e in entries[claim] if e[0] <= now]
            limit = max(held, key=lambda e: e[:2])[2] if held else None
            if limit is not None and balance >= limit:
                start, peak = start or now, max(peak or 0, balance - limit)
            elif start:
                want.append((claim, start, now, round(peak, 6)))
                start = peak = None
        if start:
            want.append((claim, start, None, round(peak, 6)))
    got = patterns.limit_breach_periods_job(spark, base).collect()
    assert sorted(((*tuple(r)[:3], round(r.peak_excess, 6)) for r in got), key=str) == sorted(want, key=str)
    assert want


def test_reopenings(spark, base):
    entries, reasons, changes = defaultdict(list), {}, defaultdict(list)
    for e in sorted(raw(base, "claimant_log", once=True), key=lambda e: e.claimant_log_id):
        if e.entry_date and same(e.field_name) == "claimstatusid" and e.new_value is not None:
            entries[e.claimant_id].append((e.entry_date, e.claimant_log_id, e.new_value))
        if e.entry_date and same(e.field_name) == "reopenedreasonid":
            reasons[e.claimant_id, e.entry_date] = e.new_value
    for r in raw(base, "reserve", once=True):
        changes[r.claimant_id].append((r.entered_date, cents(r.reserve_amount)))
    want = {}
    for claimant, held in entries.items():
        held.sort()
        held = [e for i, e in enumerate(held) if not i or held[i - 1][2] != e[2]]
        for i, (time, log_id, value) in enumerate(held):
            if value == "2":
                closed = next((t for t, _, v in reversed(held[:i]) if v == "3"), None)
                again = next((t for t, _, v in held[i:] if v == "3"), None)
                added = sum(c for t, c in changes[claimant] if time <= t and (again is None or t < again)) / 100
                days = (time.date() - closed.date()).days if closed else None
                want[log_id] = (claimant, time, closed, days, again, reasons.get((claimant, time)), added)
    got = patterns.claimant_reopen_history_job(spark, base).collect()
    assert {r.claimant_log_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert want


def plain_groups(claims, claimants, days):
    """Groups by comparing every pair of claims of a patient."""
    reported = {c.claim_id: c.reported_date for c in claims if c.reported_date}
    patients = defaultdict(set)
    for c in claimants:
        if c.patient_id is not None and c.claim_id in reported:
            patients[c.patient_id].add(c.claim_id)
    links = {
        (a, b) for held in patients.values() for a in held for b in held
        if a != b and abs(reported[a] - reported[b]) <= dt.timedelta(days=days)
    }
    group = {a: a for a, _ in links}
    while any(group[a] > group[b] for a, b in links):
        for a, b in links:
            group[a] = min(group[a], group[b])
    return {c: (g, sum(other == g for other in group.values())) for c, g in group.items()}


def test_duplicate_claims(spark, base):
    got = patterns.duplicate_claims_job(spark, base).collect()
    want = plain_groups(raw(base, "claim"), raw(base, "claimant"), 90)
    assert {r.claim_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_duplicates_of_one_patient_form_chains(spark):
    start = dt.datetime(2020, 1, 1)
    days = [0, 90, 181, 200, 270, 500, 590, 680, 771]
    claims = [{"claim_id": 50 - i, "reported_date": start + dt.timedelta(days=d)} for i, d in enumerate(days)]
    claimants = [{"claimant_id": i, "claim_id": c["claim_id"], "patient_id": 1} for i, c in enumerate(claims + claims[:2])]
    got = patterns.duplicate_claims(table(spark, "claim", claims), table(spark, "claimant", claimants)).collect()
    assert {r.claim_id: (r.group_id, r.claims) for r in got} == {50: (49, 2), 49: (49, 2), **dict.fromkeys((48, 47, 46), (46, 3)), **dict.fromkeys((45, 44, 43), (43, 3))}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(101, 130), 100)}
