"""Planning and review jobs on small made-up tables with results worked out by hand."""

import math
import tempfile

import pytest

from servicelens import jobs
from servicelens.operators import history, period
from servicelens.sources.tables import SCHEMAS
from tests.tiny import D, T, deal, entry, service, write_tables


def by_key(df, *keys):
    rows = df.collect()
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def test_bookings_spread_over_their_days(spark):
    root = write_tables(
        spark,
        bookings=[
            (1, 7, 1, None, D(2030, 1, 31), D(2030, 2, 1), None, 600),
            (2, 7, 1, None, None, D(2030, 2, 1), None, 180),
            (3, 7, 1, None, D(2030, 2, 2), D(2030, 2, 1), None, -60),
        ],
        time_entries=[entry(1, D(2030, 1, 5), 7, 1, 90, 0, None, None), entry(2, None, None, 1, 60, 0, None, None)],
        people=[(7, "Ann", "One")],
    )
    got = by_key(jobs.booking_outlook(spark, root), "person_id", "month")
    assert {k: (r["bookings"], r["planned_hours"], r["logged_hours"]) for k, r in got.items()} == {
        (7, "2030-01"): (1, 5.0, 1.5), (7, "2030-02"): (1, 5.0, 0.0), (7, None): (2, 2.0, 0.0), (None, None): (0, 0.0, 1.0),
    }
    assert got[7, "2030-01"]["logged_pct"] == 30.0 and got[None, None]["logged_pct"] is None


def test_budget_runway_counts_only_days_after_the_report(spark):
    root = write_tables(
        spark,
        deals=[deal(1, "open", 10, budgeted_min=6000, worked_min=5400), deal(2, "idle", 10, budgeted_min=60), deal(3, "over", 10, budgeted_min=60, worked_min=90)],
        services=[service(11, 1, 1, "a", 2, 0), service(12, 1, 1, "b", 2, 0), service(21, 2, 1, "c", 2, 0)],
        time_entries=[
            entry(1, D(2030, 6, 1), 7, 11, 120, 0, None, None), entry(2, D(2030, 8, 31), 7, 12, 60, 0, None, None),
            entry(3, D(2030, 9, 1), 7, 11, 600, 0, None, None), entry(4, D(2030, 5, 31), 7, 11, 600, 0, None, None),
        ],
        bookings=[(1, 7, 11, None, D(2030, 9, 30), D(2030, 10, 1), None, 1440), (2, 7, 11, None, None, D(2030, 10, 1), None, 6000)],
    )
    got = by_key(jobs.budget_runway(spark, root), "deal_id")
    assert got[1,][3:] == (10.0, 1.0, 10.0, 12.0, True)
    assert got[2,][3:] == (1.0, 0.0, None, 0.0, False)
    assert got[3,]["months_left"] == 0.0 and got[3,]["will_overrun"]


def test_history_extended_equals_history_rebuilt(spark):
    days = [D(2030, 9, d) for d in (1, 2, 3, 4)]
    rows = [
        deal(1, "a", 10, snapshot=days[0]), deal(1, "a", 10, snapshot=days[1]), deal(1, "b", None, snapshot=days[2]), deal(1, "a", 10, snapshot=days[3]),
        deal(1, "shadowed", 10, pos=9, snapshot=days[1]), deal(2, "gone", 10, snapshot=days[0]), deal(2, "gone", 10, snapshot=days[2]),
    ]
    table = spark.createDataFrame(rows, SCHEMAS["deals"])
    whole = history.deal_history(table)
    got = by_key(whole, "deal_id", "version")
    assert {k: (r["valid_from"], r["valid_to"], r["last_seen"], r["is_current"], r["changed"]) for k, r in got.items()} == {
        (1, 1): (days[0], days[2], days[1], False, ""), (1, 2): (days[2], days[3], days[2], False, "name, company_id"),
        (1, 3): (days[3], None, days[3], True, "name, company_id"), (2, 1): (days[0], None, days[2], False, ""),
    }
    for cut in days[1:]:
        grown = history.extend_history(history.deal_history(table.where(table.snapshot_date < cut)), table.where(table.snapshot_date >= cut))
        assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))


def test_intake_keeps_good_entries_once_and_sets_others_aside(spark):
    good = entry(1, D(2030, 1, 5), 7, 11, 60, 60, 100, "x")
    root = write_tables(
        spark, people=[(7, "Ann", "One")], services=[service(11, 1, 1, "a", 2, 0)],
        time_entries=[
            good, good, entry(2, D(2030, 1, 5), 7, 11, 60, 60, 100, "x"), entry(2, D(2030, 1, 5), 7, 11, 60, 60, 100, None),
            entry(3, None, None, 99, -1, None, None, ""), entry(4, D(2028, 12, 31), 7, 11, 0, 0, None, None),
        ],
    )
    out = tempfile.mkdtemp(prefix="intake-") + "/run"
    got = by_key(jobs.entry_intake(spark, root, out), "entry_id")
    assert {k[0]: tuple(r[1:]) for k, r in got.items()} == {
        1: (2, 1, "", True), 2: (2, 2, "conflicting_versions", False),
        3: (1, 1, "bad_date, unknown_person, unknown_service, bad_time, no_billable_time", False), 4: (1, 1, "bad_date", False),
    }
    assert [r["entry_id"] for r in spark.read.parquet(f"{out}/accepted").collect()] == [1]
    assert sorted(r["entry_id"] for r in spark.read.parquet(f"{out}/set_aside").collect()) == [2, 2, 3, 4]


def test_intake_of_repeats_with_nulls_reads_each_list_by_itself(spark, caplog):
    bare = entry(None, D(2030, 1, 5), 7, 11, 60, 60, None, None)
    later = (*entry(5, D(2030, 1, 5), 7, 11, 60, 60, 100, "x")[:-1], None)
    root = write_tables(
        spark, people=[(7, "Ann", "One"), (7, "Ann", "One")], services=[service(11, 1, 1, "a", 2, 0)],
        time_entries=[
            bare, bare, later, entry(5, D(2030, 1, 5), 7, 11, 60, 60, 100, "x"), later, entry(6, D(2030, 1, 5), 7, 11, 60, 60, 100, ""),
            entry(6, D(2030, 1, 5), 7, 11, 60, 60, 100, None), entry(8, D(2030, 1, 5), None, 11, 60, 60, 100, "x"),
        ],
    )
    out = tempfile.mkdtemp(prefix="intake-") + "/run"
    got = by_key(jobs.entry_intake(spark, root, out), "entry_id")
    assert {k[0]: tuple(r[1:]) for k, r in got.items()} == {
        None: (2, 1, "", True), 5: (3, 2, "conflicting_versions", False), 6: (2, 2, "conflicting_versions", False),
        8: (1, 1, "unknown_person", False),
    }
    assert [m for m in caplog.messages if "set aside" in m] == [
        "time entries set aside: conflicting_versions has 2", "time entries set aside: unknown_person has 1",
    ]
    aside = spark.read.parquet(f"{out}/set_aside")
    assert aside.columns == [*spark.read.parquet(f"{root}/time_entries.parquet").columns, "fetched_rows", "problems"]
    assert sorted((r["entry_id"], r["fetched_rows"]) for r in aside.collect()) == [(5, 1), (5, 2), (6, 1), (6, 1), (8, 1)]
    assert [r["entry_id"] for r in spark.read.parquet(f"{out}/versions/accepted=true").collect()] == [None]


def test_intake_of_no_entries(spark):
    out = tempfile.mkdtemp(prefix="intake-") + "/run"
    assert jobs.entry_intake(spark, write_tables(spark), out).collect() == []
    assert spark.read.parquet(f"{out}/accepted").count() == spark.read.parquet(f"{out}/set_aside").count() == 0


def ledger(budget, period, revenue, invoiced):
    return (f"x-budget-{budget}", "by_budget", period, None, revenue, invoiced, None, None, T(2030, 9, 30))


def test_backlog_starts_afresh_once_settled(spark):
    root = write_tables(
        spark, deals=[deal(1, "a", 10), deal(2, "b", 10)], companies=[(10, "Client")], services=[service(11, 1, 1, "a", 2, 6000)],
        revenue_reports=[
            ledger(1, "2030/M01", 1000, 0), ledger(1, "2030/M02", 0, 1000), ledger(1, "2030/M03", 500, 0), ledger(1, "2030/M04", 10, 20),
            ledger(2, "2030/M01", 100, 300), ledger("none", "2030/M01", 700, 0),
        ],
        time_entries=[entry(1, D(2030, 1, 5), 7, 11, 60, 30, None, None)[:-2] + (None, T(2030, 1, 6))],
    )
    got = by_key(jobs.invoice_backlog(spark, root), "budget_id")
    assert tuple(got[1,]) == (1, "a", 10, "Client", 15.1, 10.2, 4.9, "2030-03", 0.5)
    assert got[2,]["backlog"] == -2.0 and got[2,]["open_since"] is None
    month = by_key(jobs.revenue_reconciliation(spark, root), "month")["2030-01",]
    assert tuple(month)[1:7] == (0.0, 11.0, 0.0, 30.0, 7.0, 0.0) and not month["is_reconciled"]


def test_density_matches_the_formula(spark):
    points = [("2030-01", 40.0, 50.0, 10.0), ("2030-02", 60.0, 80.0, 20.0), ("2030-03", 95.0, 5.0, 40.0)]
    df = spark.createDataFrame([(1, *p, 3) for p in points], "person_id bigint, month string, util double, eff double, hours double, points bigint")
    util, eff = [30.0 + 70.0 * i / 40 for i in range(41)], [95.0 * i / 40 for i in range(41)]
    weights = [(0.3 + 0.7 * i / 2) * (0.5 + 0.5 * h / 40.0) for i, (_, _, _, h) in enumerate(points)]
    bu, be = 0.12 * 70.0, 0.12 * 95.0
    want = {
        (x, y): sum(w * math.exp(-((u - pu) ** 2) / (2 * bu**2) - (e - pe) ** 2 / (2 * be**2)) for w, (_, pu, pe, _) in zip(weights, points))
        for x, u in enumerate(util) for y, e in enumerate(eff)
    }
    peak = max(want.values())
    got = {k: r["density"] for k, r in by_key(period.trajectory_density(df), "ix", "iy").items()}
    assert got == pytest.approx({k: d for k, d in want.items() if d > 0.05 * peak})


def test_revenue_is_recognized_by_work_caps_and_delivery(spark):
    unapproved = entry(9, D(2030, 1, 9), 7, 11, 6000, 6000, None, None)
    root = write_tables(
        spark,
        people=[(7, "Ann", "One")],
        deals=[deal(1, "mix", 10, budgeted_min=6000, delivered=D(2030, 4, 10)), deal(2, "idle", 10)],
        services=[
            service(11, 1, 1, "capped", 2, 10_000, cap=True, quantity=3.0), service(12, 1, 1, "fixed", 1, 100_000),
            service(13, 1, 1, "deleted", 2, 10_000, deleted=T(2030, 5, 1)), service(21, 2, 1, "fixed", 1, 5_000), service(31, None, 1, "loose", 2, 100),
        ],
        time_entries=[
            entry(1, D(2030, 1, 5), 7, 11, 120, 120, None, None), entry(1, D(2030, 1, 5), 7, 11, 120, 120, None, None),
            entry(2, D(2030, 1, 6), 7, 13, 60, 60, None, None), entry(3, D(2030, 2, 5), 7, 11, 120, 120, None, None),
            entry(4, D(2030, 2, 6), 7, 12, 600, 0, None, None), entry(5, D(2030, 2, 6), 7, 31, 600, 600, None, None),
            entry(6, D(2030, 3, 6), 7, 21, 600, 0, None, None), (*unapproved[:10], False, unapproved[11]),
        ],
        revenue_reports=[("x-budget-1", "by_budget", "2030/M02", None, 12_300, 0, 0, 0, T(2030, 3, 1))],
    )
    got = by_key(jobs.recognized_revenue(spark, root), "deal_id", "month")
    assert {k: tuple(None if v is None else round(v, 6) for v in r[3:]) for k, r in got.items()} == {
        (1, "2030-01"): (200, 30, 230, 230, None),
        (1, "2030-02"): (100, 120, 220, 450, 123),
        (1, "2030-04"): (0, 850, 850, 1300, None),
        (2, "2030-03"): (0, 0, 0, 0, None),
    }
