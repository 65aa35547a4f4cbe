"""Run-rate forecast, seasonal forecast edges and P&L completion on small made-up monthly tables."""

import datetime as dt

import pytest

from servicelens.config import Settings
from servicelens.operators import forecast
from servicelens.plans import pnl

FM = "month string, revenue double, cost double, hours double, billable_hours double"


def fm(spark, values, year=2030):
    rows = [(f"{year}-{i + 1:02d}", float(v), float(v) / 2, 100.0, 50.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FM)


def test_run_rate_forecast(spark):
    s = Settings(as_of=dt.date(2030, 7, 15))
    r = forecast.run_rate_forecast(fm(spark, [100, 100, 100, 110, 120, 130]), s).collect()[0]
    assert r["year"] == 2030 and r["months_left"] == 6
    assert r["year_end"] == pytest.approx(1380)
    assert r["high"] == pytest.approx(1428.99, abs=0.01)
    assert r["low"] == pytest.approx(1331.01, abs=0.01)
    assert r["trend_pct"] == pytest.approx(20.0)
    assert r["trend"] == "improving"


def test_run_rate_needs_three_complete_months(spark):
    s = Settings(as_of=dt.date(2030, 3, 15))
    assert forecast.run_rate_forecast(fm(spark, [100, 100, 100]), s).count() == 0


def test_run_rate_in_december_and_january(spark):
    dec = Settings(as_of=dt.date(2030, 12, 20))
    r = forecast.run_rate_forecast(fm(spark, [10] * 12), dec).collect()[0]
    assert r["months_left"] == 1 and r["year_end"] == pytest.approx(120)
    jan = Settings(as_of=dt.date(2031, 1, 5))
    r = forecast.run_rate_forecast(fm(spark, [10] * 12), jan).collect()[0]
    assert r["months_left"] == 0 and r["year"] == 2030


def test_seasonal_forecast_fills_remaining_months(spark):
    prior = [(f"2029-{m:02d}", 0.0, float(c), 1.0, 1.0) for m, c in zip(range(7, 13), [10, 10, 10, 20, 20, 30])]
    cur = [(f"2030-{m:02d}", 50.0, 40.0, 1.0, 1.0) for m in range(1, 10)]
    df = spark.createDataFrame(prior + cur, FM)
    out = {r["month"]: r for r in forecast.seasonal_forecast(df, Settings()).collect()}
    assert sorted(out) == [f"2030-{m:02d}" for m in range(1, 13)]
    assert out["2030-10"]["factor"] == pytest.approx(20 / (100 / 6))
    assert out["2030-12"]["cost"] == pytest.approx(40 * 30 / (100 / 6))
    assert out["2030-05"]["factor"] is None


PNL = "scenario string, year int, line string, month_no int, amount double"


def test_pnl_forecast_scales_open_months(spark):
    rows = [("budget", 2030, "turnover", m, 100.0) for m in range(1, 13)]
    rows += [("actual", 2030, "turnover", 1, 90.0), ("actual", 2030, "turnover", 2, 100.0)]
    rows += [("actual", 2030, "turnover", m, None) for m in range(3, 13)]
    df = spark.createDataFrame(rows, PNL)
    out = pnl.pnl_forecast(df, Settings()).where("line = 'turnover'").collect()
    assert {r["n_closed"] for r in out} == {2}
    assert out[0]["scale"] == pytest.approx(0.95)
    assert sum(r["amount"] for r in out) == pytest.approx(1140)


def test_pnl_gap_in_actuals_stops_the_closed_run(spark):
    rows = [("budget", 2030, "turnover", m, 100.0) for m in range(1, 13)]
    rows += [("actual", 2030, "turnover", 1, 90.0), ("actual", 2030, "turnover", 3, 110.0)]
    df = spark.createDataFrame(rows, PNL)
    out = pnl.pnl_forecast(df, Settings()).collect()
    assert {r["n_closed"] for r in out} == {1}


def test_pnl_statement_neutral_band_and_sign(spark):
    rows = []
    for m in range(1, 13):
        rows += [("budget", 2030, "turnover", m, 100.0), ("budget", 2030, "people_cost", m, -50.0)]
    rows += [("actual", 2030, "turnover", 1, 101.0), ("actual", 2030, "people_cost", 1, -60.0)]
    df = spark.createDataFrame(rows, PNL)
    st = {r["line"]: r for r in pnl.pnl_statement(df, Settings()).collect()}
    assert st["turnover"]["ytd_status"] == "neutral"
    assert st["people_cost"]["ytd_status"] == "unfavourable"
    assert st["people_cost"]["ytd_variance"] == pytest.approx(-20.0)
