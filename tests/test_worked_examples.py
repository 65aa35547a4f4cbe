"""Hand-computed examples for the money rules: flat costs, margins, allocation, hygiene, bridges.

Services: s1 is T&M at 100 an hour (type Build, deal d1), s2 fixed price (Advice, d1),
s3 non-billable without a type (d2). Person p2 is paid a flat 1,000 a month.
"""

import pytest

from servicelens.model import Model
from tests.tiny import D, deal, entry, service, write_tables

P1, P2, P3 = 1, 2, 3
D1, D2 = 10, 20
S1, S2, S3 = 100, 200, 300


@pytest.fixture(scope="module")
def model(spark):
    root = write_tables(
        spark,
        time_entries=[
            entry(1, D(2030, 1, 10), P1, S1, 600, 600, 30000, "x"),
            entry(2, D(2030, 1, 11), P2, S2, 300, 300, 99900, None),
            entry(3, D(2030, 1, 12), P2, S3, 900, 0, 99900, "\t"),
            entry(4, D(2030, 1, 13), P3, S1, 0, 0, 0, None),
            entry(5, D(2030, 2, 3), P1, S1, 1200, 1200, 60000, "y"),
        ],
        services=[
            service(S1, D1, 1, "Build work", 2, 10000),
            service(S2, D1, 2, "Advice", 1, 0),
            service(S3, D2, None, "Overspend", 3, 0),
        ],
        service_types=[(1, "Build"), (2, "Advice")],
        deals=[deal(D1, "Project One", 500), deal(D2, "Project Two", 500)],
        companies=[(500, "Client A")],
        people=[(P1, "Ann", "One"), (P2, "Bob", "Two"), (P3, "Cy", "Three")],
        teams=[(7, 0, "Team", [P1, P2, P3])],
        flat_costs=[(P2, 100000)],
        revenue_reports=[
            ("m1", "by_month", "2030/M01", None, 210000, 0, 0, 0, None),
            ("m2", "by_month", "2030/M02", None, 300000, 0, 0, 0, None),
            ("m3", "by_month", "2030/M03", None, 50000, 0, 0, 0, None),
            ("fir-budget-10", "by_budget", "2030/M01", None, 180000, 0, 0, 0, None),
            ("fir-budget-10", "by_budget", "2030/M02", None, 300000, 0, 0, 0, None),
        ],
    )
    return Model(spark, root)


def rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_flat_cost_is_split_by_hours(model):
    te = rows(model.te, "entry_id")
    assert te[2]["work_cost"] == pytest.approx(250.0)
    assert te[3]["work_cost"] == pytest.approx(750.0)
    assert te[2]["cost"] == pytest.approx(250.0)
    assert te[1]["work_cost"] == pytest.approx(240.0)


def test_enrichment_keeps_every_row(model):
    assert model.te.count() == 5


def test_financial_monthly(model):
    fm = rows(model.financial_monthly, "month")
    assert set(fm) == {"2030-01", "2030-02"}
    jan, feb = fm["2030-01"], fm["2030-02"]
    assert jan["cost"] == pytest.approx(240 + 250 + 750)
    assert jan["revenue"] == pytest.approx(2100)
    assert jan["util"] == pytest.approx(50.0)
    assert feb["cost"] == pytest.approx(480)
    assert feb["gm_pct"] == pytest.approx(84.0)
    assert feb["util"] == pytest.approx(100.0)


def test_deals_summary_splits_by_billable_share(model):
    ds = rows(model.deals_summary, "service_type")
    assert set(ds) == {"Build", "Advice"}
    assert ds["Build"]["revenue_share"] == pytest.approx(4114.29)
    assert ds["Advice"]["revenue_share"] == pytest.approx(685.71)


def test_person_revenue_allocates_and_reconciles(model):
    pr = {(r.person_id, r.month): r for r in model.person_revenue.collect()}
    assert pr[(P1, "2030-01")]["allocated"] == pytest.approx(1200)
    assert pr[(P2, "2030-01")]["allocated"] == pytest.approx(600)
    assert pr[(P3, "2030-01")]["allocated"] == pytest.approx(0)
    assert pr[(P1, "2030-01")]["revenue"] == pytest.approx(1300)
    assert pr[(P2, "2030-01")]["revenue"] == pytest.approx(800)
    assert pr[(P3, "2030-01")]["revenue"] == pytest.approx(0)
    jan_total = sum(r["revenue"] for k, r in pr.items() if k[1] == "2030-01")
    assert jan_total == pytest.approx(2100, abs=1)


def test_hygiene_monthly_counts_zero_hour_entries_only_in_the_first_rate(model):
    jan = rows(model.hygiene_monthly, "month")["2030-01"]
    assert jan["note_pct"] == pytest.approx(25.0)
    assert jan["note_pct_nonzero"] == pytest.approx(33.3)


def test_margin_bridge_february(model):
    feb = rows(model.margin_bridge, "month")["2030-02"]
    assert feb["delta_gm"] == pytest.approx(2520 - 860)
    assert feb["volume"] == pytest.approx(700)
    assert feb["rate"] == pytest.approx(150)
    assert feb["cost_effect"] == pytest.approx(1240 - 480)
    total = feb["volume"] + feb["rate"] + feb["cost_effect"] + feb["residual"]
    assert total == pytest.approx(feb["delta_gm"])


def test_team_and_names(model):
    te = rows(model.te, "entry_id")
    assert te[1]["person_name"] == "Ann One"
    assert te[1]["team"] == "Team"
    assert te[3]["service_type"] is None
    assert te[3]["has_note"] is False
