"""Year-over-year views and year-end forecasts from the monthly finance mart.

"Complete" months are those before the reporting month; "last three" counts
rows present, not calendar months. The monthly mart has one row per month, so
the ordered windows here run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import fsum, month_no, month_year, ratio, round_half_up, units


def _year_sum(df: DataFrame, year: int, upto_month: int, col: str) -> Column:
    cond = (month_year("month") == year) & (month_no("month") <= upto_month)
    return F.coalesce(fsum(F.when(cond, F.col(col))), F.lit(0.0))


def yoy_to_date(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cost and hours of the current year to date against the same months of the prior year."""
    y, m = settings.current_year, settings.as_of.month
    g = units.group(fm).agg(
        _year_sum(fm, y, m, "cost").alias("cost_ytd"),
        _year_sum(fm, y, m, "hours").alias("hours_ytd"),
        _year_sum(fm, y - 1, m, "cost").alias("prior_cost_ytd"),
        _year_sum(fm, y - 1, m, "hours").alias("prior_hours_ytd"),
    )

    def change(cur, prev):
        return ratio(F.col(cur) - F.col(prev), F.col(prev)) * F.lit(100.0)

    return g.select(
        "*",
        change("cost_ytd", "prior_cost_ytd").alias("cost_change_pct"),
        change("hours_ytd", "prior_hours_ytd").alias("hours_change_pct"),
    )


def yoy_monthly(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue and cost of the current and prior year side by side per month number."""
    y = settings.current_year
    rows = fm.where(month_year("month").isin(y, y - 1)).withColumns(
        {"_y": month_year("month"), "month_no": month_no("month")}
    )
    return units.group(rows, "month_no").agg(
        F.max(F.when(F.col("_y") == y, F.col("revenue"))).alias("revenue_cur"),
        F.max(F.when(F.col("_y") == y, F.col("cost"))).alias("cost_cur"),
        F.max(F.when(F.col("_y") == y - 1, F.col("revenue"))).alias("revenue_prev"),
        F.max(F.when(F.col("_y") == y - 1, F.col("cost"))).alias("cost_prev"),
    )


def _micro_sum(c: Column, w: WindowSpec) -> Column:
    """Order-independent windowed sum (fixed point), null when all inputs are null."""
    return F.sum(c.cast("decimal(38,6)")).over(w).cast("double")


# The monthly mart holds one row per month, so windows over a unit's whole table
# move a few dozen rows into one task; they replace chains of scalar subqueries.

def _with_run_rate_stats(fm: DataFrame, settings: Settings) -> DataFrame:
    """Monthly rows with rn (1 = latest complete row) and the run-rate statistics on every row."""
    f = fm.withColumn("_complete", F.col("month") < settings.current_month)
    by_recency = units.window(f, "_complete").orderBy(F.col("month").desc())
    f = f.withColumn("_rn", F.row_number().over(by_recency))
    whole = units.window(fm)
    in_l = F.col("_complete") & (F.col("_rn") <= 3)
    in_p = F.col("_complete") & F.col("_rn").between(4, 6)
    f = f.withColumns(
        {
            "_n": F.sum(F.col("_complete").cast("int")).over(whole),
            "mean_value": _micro_sum(F.when(in_l, F.col("revenue")), whole) / 3,
            "mean_cost": _micro_sum(F.when(in_l, F.col("cost")), whole) / 3,
            "_lh": _micro_sum(F.when(in_l, F.col("hours")), whole),
            "_lb": _micro_sum(F.when(in_l, F.col("billable_hours")), whole),
            "_lr": _micro_sum(F.when(in_l, F.col("revenue")), whole),
            "_lc": _micro_sum(F.when(in_l, F.col("cost")), whole),
            "_pn": F.sum(in_p.cast("int")).over(whole),
            "_pmean": _micro_sum(F.when(in_p, F.col("revenue")), whole) / 3,
            "_last_month": F.max(F.when(F.col("_complete"), F.col("month"))).over(whole),
        }
    )
    f = f.withColumns(
        {
            "sd_value": F.sqrt(_micro_sum(F.when(in_l, F.pow(F.col("revenue") - F.col("mean_value"), 2)), whole) / 3),
            "_year": month_year("_last_month"),
        }
    )
    ytd = F.col("_complete") & (month_year("month") == F.col("_year"))
    return f.withColumns(
        {
            "_ytd": F.coalesce(_micro_sum(F.when(ytd, F.col("revenue")), whole), F.lit(0.0)),
            "_ytd_cost": F.coalesce(_micro_sum(F.when(ytd, F.col("cost")), whole), F.lit(0.0)),
        }
    )


def seasonal_forecast(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Actual months of the year, then the remaining months as the trailing three-row mean
    scaled by the prior year's second-half cost seasonality."""
    y = settings.current_year
    cur_no = settings.as_of.month
    in_ref = (month_year("month") == y - 1) & month_no("month").between(7, 12)
    f = _with_run_rate_stats(fm, settings).withColumns(
        {
            "_ref_mean": _micro_sum(F.when(in_ref, F.col("cost")), units.window(fm))
            / F.sum(in_ref.cast("int")).over(units.window(fm)),
        }
    )
    f = f.where(F.col("_n") >= 3)
    actual = units.pick(
        f.where(month_year("month") == y),
        "month", F.lit(False).alias("is_forecast"), "cost", "revenue", F.lit(None).cast("double").alias("factor")
    )
    factors = units.pick(
        f.where(in_ref),
        month_no("month").alias("_m"),
        F.when(F.col("_ref_mean") > 0, F.col("cost") / F.col("_ref_mean")).alias("_f"),
    )
    one = f.where(F.col("_complete") & (F.col("_rn") == 1))
    fc = units.pick(
        one,
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m"),
        (F.col("mean_cost")).alias("_bc"),
        (F.col("mean_value")).alias("_br"),
    ).where(F.col("_m") > cur_no)
    fc = units.join(fc, factors, "_m", "left").withColumn("factor", F.coalesce("_f", F.lit(1.0)))
    fc = units.pick(
        fc,
        F.format_string("%04d-%02d", F.lit(y), F.col("_m")).alias("month"),
        F.lit(True).alias("is_forecast"),
        (F.col("_bc") * F.col("factor")).alias("cost"),
        (F.col("_br") * F.col("factor")).alias("revenue"),
        "factor",
    )
    out = actual.unionByName(fc)
    return out.withColumn("year_end_cost", _micro_sum(F.col("cost"), units.window(fm)))


def run_rate_forecast(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Year-end value and cost from the last three complete rows' run rate, with high, low and trend."""
    f = _with_run_rate_stats(fm, settings)
    row = f.where(F.col("_complete") & (F.col("_rn") == 1) & (F.col("_n") >= 3))
    k = (F.lit(12) - month_no("month"))
    trend_pct = F.when(
        (F.col("_pn") == 3) & (F.col("_pmean") != 0),
        (F.col("mean_value") - F.col("_pmean")) / F.col("_pmean") * F.lit(100.0),
    )
    row = row.withColumns({"months_left": k, "trend_pct": trend_pct})
    k = F.col("months_left")
    return units.pick(
        row,
        F.col("_year").cast("int").alias("year"),
        k.cast("int").alias("months_left"),
        "mean_value",
        "sd_value",
        (F.col("_ytd") + k * F.col("mean_value")).alias("year_end"),
        (F.col("_ytd") + k * (F.col("mean_value") + F.col("sd_value"))).alias("high"),
        (F.col("_ytd") + k * F.greatest(F.lit(0.0), F.col("mean_value") - F.col("sd_value"))).alias("low"),
        "mean_cost",
        (F.col("_ytd_cost") + k * F.col("mean_cost")).alias("year_end_cost"),
        (ratio("_lb", "_lh") * F.lit(100.0)).alias("util"),
        ratio("_lr", "_lb").alias("arph"),
        ratio("_lc", "_lh").alias("acph"),
        "trend_pct",
        F.when(F.col("trend_pct") > 3, F.lit("improving"))
        .when(F.col("trend_pct") < -3, F.lit("declining"))
        .otherwise(F.lit("stable"))
        .alias("trend"),
    )


def forecast_path(fm: DataFrame, rr: DataFrame, plan_bm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve months of actual-then-forecast revenue with cumulative value, plan and year-end gap."""
    months = units.pick(
        rr,
        F.col("year").alias("_y"),
        F.col("mean_value").alias("_mean"),
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"),
    )
    comp = units.pick(
        fm.where(F.col("month") < settings.current_month), month_year("month").alias("_y"), month_no("month").alias("m"), F.col("revenue").alias("_actual")
    )
    plan = units.pick(plan_bm, month_year("month").alias("_y"), month_no("month").alias("m"), F.col("revenue").alias("plan"))
    rows = units.join(units.join(months, comp, ["_y", "m"], "left"), plan, ["_y", "m"], "left")
    last_no = F.max(F.when(F.col("_actual").isNotNull(), F.col("m"))).over(units.window(rows))
    rows = rows.withColumn("_last", F.coalesce(last_no, F.lit(0)))
    is_fc = F.col("_actual").isNull() & (F.col("m") > F.col("_last"))
    value = F.when(F.col("_actual").isNotNull(), F.col("_actual")).when(is_fc, F.col("_mean")).otherwise(F.lit(0.0))
    rows = rows.withColumns({"is_forecast": is_fc, "value": value})
    upto = units.window(rows).orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns(
        {
            "cum_value": _micro_sum(F.col("value"), upto),
            "cum_plan": _micro_sum(F.col("plan"), upto),
            "_plan_total": _micro_sum(F.col("plan"), units.window(rows)),
            "_year_end": _micro_sum(F.col("value"), units.window(rows)),
        }
    )
    gap = F.when(F.coalesce(F.col("_plan_total"), F.lit(0.0)) == 0, F.lit(None)).otherwise(
        (F.col("_year_end") - F.col("_plan_total")) / F.col("_plan_total") * F.lit(100.0)
    )
    return units.pick(
        rows,
        F.format_string("%04d-%02d", F.col("_y"), F.col("m")).alias("month"),
        "is_forecast",
        "value",
        "cum_value",
        "plan",
        "cum_plan",
        gap.alias("gap_pct"),
    )


def scenario_grid(settings: Settings = DEFAULT) -> Column:
    """The hours × util × rate scenario grid as an array literal to explode."""
    return F.array(
        *[
            F.struct(
                F.lit(f"h{int(h)}_u{int(u)}_r{int(r)}").alias("scenario_id"),
                F.lit(float(h)).alias("s_hours"),
                F.lit(float(u)).alias("s_util"),
                F.lit(float(r)).alias("s_rate"),
            )
            for h in settings.scenario_hours
            for u in settings.scenario_util
            for r in settings.scenario_rate
        ]
    )


def driver_scenarios(rr: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Year-end revenue, cost and margin under hours × util × rate scenarios."""
    k = F.col("months_left")
    base = units.pick(
        rr,
        k,
        (F.col("year_end") - k * F.col("mean_value")).alias("_ytd_rev"),
        (F.col("year_end_cost") - k * F.col("mean_cost")).alias("_ytd_cost"),
        "mean_cost",
        F.explode(scenario_grid(settings)).alias("s"),
    )
    monthly = F.col("s.s_hours") * F.col("s.s_util") / F.lit(100.0) * F.col("s.s_rate")
    rev = F.col("_ytd_rev") + k * monthly
    cost = F.col("_ytd_cost") + k * F.col("mean_cost")
    return units.pick(
        base,
        F.col("s.scenario_id").alias("scenario_id"),
        monthly.alias("monthly_revenue"),
        rev.alias("year_end_revenue"),
        cost.alias("year_end_cost"),
        (rev - cost).alias("gm"),
        (ratio(rev - cost, rev) * F.lit(100.0)).alias("gm_pct"),
        (F.col("s.s_hours") * F.col("s.s_rate") * k / F.lit(100.0)).alias("util_point_value"),
    )


def scenario_defaults(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Pooled util, arph and mean monthly hours over complete months since the plan start (r0)."""
    rows = fm.where((F.col("month") >= settings.plan_start) & (F.col("month") < settings.current_month))
    g = units.group(rows).agg(
        F.coalesce(fsum("hours"), F.lit(0.0)).alias("_h"),
        F.coalesce(fsum("billable_hours"), F.lit(0.0)).alias("_b"),
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("_r"),
        F.count("*").alias("_n"),
    )
    return units.pick(
        g,
        round_half_up(F.when(F.col("_h") == 0, F.lit(settings.fallback_util)).otherwise(
            F.col("_b") / F.col("_h") * F.lit(100.0)), 0).alias("util"),
        round_half_up(F.when(F.col("_b") == 0, F.lit(settings.target_rate)).otherwise(
            F.col("_r") / F.col("_b")), 0).alias("arph"),
        round_half_up(F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.col("_h") / F.col("_n")), 0).alias("hours"),
    )
