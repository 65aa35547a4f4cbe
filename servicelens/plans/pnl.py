"""P&L: completing the current year, statements, headline KPIs, scenarios and corrections.

The P&L arrives long: (scenario, year, line, month_no, amount), costs negative,
actuals null for months not yet closed. Every operator keeps that long shape
and groups by line, so several business units or years run side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import parse_amount, ratio, round_half_up, units
from servicelens.operators.forecast import scenario_grid

KPI_LINES = ("turnover", "service_rev", "commission", "gross_profit", "reported_ebitda", "delivery_margin")
DELIVERY_PARTS = ("service_rev", "people_cost", "direct_costs")


def clean_pnl(pnl: DataFrame) -> DataFrame:
    """One amount per (scenario, year, line, month): repeated cells are copies."""
    return units.group(pnl, "scenario", "year", "line", "month_no").agg(F.max("amount").alias("amount"))


def closed_months(pnl: DataFrame, year: int) -> DataFrame:
    """``n_closed`` of each unit: leading months from January with a non-null actual turnover."""
    closed = pnl.where(
        (F.col("scenario") == "actual") & (F.col("year") == year) & (F.col("line") == "turnover")
        & F.col("amount").isNotNull()
    )
    open_months = F.array_except(F.sequence(F.lit(1), F.lit(13)), F.collect_set(F.col("month_no").cast("int")))
    return units.group(closed).agg((F.array_min(open_months) - 1).alias("n_closed"))


def pnl_forecast(pnl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per line and month of the current year: closed months keep actuals, open months take
    budget × the line's actual-to-budget ratio over the closed months."""
    year = settings.current_year
    p = clean_pnl(pnl).where(F.col("year") == year)
    n = F.coalesce("n_closed", F.lit(0))
    wide = units.group(p, "line", "month_no").agg(
        F.max(F.when(F.col("scenario") == "actual", F.col("amount"))).alias("_a"),
        F.max(F.when(F.col("scenario") == "budget", F.col("amount"))).alias("_b"),
    )
    both = (F.col("month_no") <= n) & F.col("_a").isNotNull() & F.col("_b").isNotNull()
    wide = units.beside(wide, closed_months(p, year))
    sums = units.group(wide, "line").agg(
        F.sum(F.when(both, F.col("_a"))).alias("_sa"), F.sum(F.when(both, F.col("_b"))).alias("_sb")
    )
    scale = units.pick(
        sums,
        "line",
        F.when(F.col("_sb").isNull() | (F.col("_sb") == 0), F.lit(1.0)).otherwise(F.col("_sa") / F.col("_sb")).alias(
            "scale"
        ),
    )
    spine = units.pick(scale, "line", "scale", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))
    j = units.join(spine, wide.drop("n_closed"), ["line", "month_no"], "left")
    j = units.beside(j, closed_months(p, year))
    keep = (F.col("month_no") <= n) & F.col("_a").isNotNull()
    amount = F.when(keep, F.col("_a")).otherwise(F.coalesce(F.col("_b") * F.col("scale"), F.lit(0.0)))
    return units.pick(
        j,
        "line",
        F.col("month_no").cast("int").alias("month_no"),
        amount.alias("amount"),
        keep.alias("is_actual"),
        "scale",
        n.alias("n_closed"),
    )


def _status(v: Column) -> Column:
    return F.when(v.isNull() | (F.abs(v) <= 2), F.lit("neutral")).when(v > 2, F.lit("favourable")).otherwise(
        F.lit("unfavourable")
    )


def pnl_statement(pnl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per line: year to date and full year against budget, with delivery margin and a neutral band.

    Amount lines are summed with variance in % of |budget|; '_pct' lines are
    averaged over non-null months with variance in points. A higher signed
    amount is favourable, costs included.
    """
    year = settings.current_year
    fc = units.pick(pnl_forecast(pnl, settings), "line", "month_no", F.col("amount").alias("_fc"), "n_closed")
    budget = units.pick(
        clean_pnl(pnl).where((F.col("year") == year) & (F.col("scenario") == "budget")), "line", "month_no", F.col("amount").alias("_bud")
    )
    wide = units.join(fc, budget, ["line", "month_no"], "left")
    part = F.col("line").isin(*DELIVERY_PARTS)
    dm = units.group(wide, "month_no").agg(
        F.max("n_closed").alias("n_closed"),
        F.sum(F.when(part, F.coalesce("_fc", F.lit(0.0)))).alias("_dm_fc"),
        F.sum(F.when(part, F.coalesce("_bud", F.lit(0.0)))).alias("_dm_bud"),
        F.count(F.when(part, F.col("_bud"))).alias("_dm_nb"),
        F.max(F.when(F.col("line") == "service_rev", F.col("_fc"))).alias("_sr_fc"),
        F.max(F.when(F.col("line") == "service_rev", F.col("_bud"))).alias("_sr_bud"),
    )
    dm_bud = F.when(F.col("_dm_nb") > 0, F.col("_dm_bud"))
    extra = units.pick(
        dm,
        "month_no",
        "n_closed",
        F.explode(
            F.array(
                F.struct(F.lit("delivery_margin").alias("line"), F.col("_dm_fc").alias("_fc"), dm_bud.alias("_bud")),
                F.struct(
                    F.lit("delivery_margin_pct").alias("line"),
                    (ratio("_dm_fc", "_sr_fc") * F.lit(100.0)).alias("_fc"),
                    (ratio(dm_bud, F.col("_sr_bud")) * F.lit(100.0)).alias("_bud"),
                ),
            )
        ).alias("x"),
    )
    extra = units.pick(extra, "x.line", "month_no", "x._fc", "n_closed", "x._bud")
    long = wide.unionByName(extra)
    is_pct = F.col("line").endswith("_pct")
    ytd = F.col("month_no") <= F.col("n_closed")

    def total(c, cond=None):
        v = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.when(is_pct, F.avg(v)).otherwise(F.sum(v))

    g = units.group(long, "line").agg(
        total("_fc", ytd).alias("ytd_actual"),
        total("_bud", ytd).alias("ytd_budget"),
        total("_fc").alias("fy_forecast"),
        total("_bud").alias("fy_budget"),
        (F.count("_bud") > 0).alias("_has_budget"),
    )
    g = g.withColumns(
        {
            "ytd_budget": F.when(F.col("_has_budget"), F.col("ytd_budget")),
            "fy_budget": F.when(F.col("_has_budget"), F.col("fy_budget")),
        }
    )

    def variance(act, bud):
        amount_var = F.when(F.col(bud) == 0, F.lit(None)).otherwise(
            (F.col(act) - F.col(bud)) / F.abs(F.col(bud)) * F.lit(100.0)
        )
        return F.when(~F.col("_has_budget"), F.lit(None)).when(is_pct, F.col(act) - F.col(bud)).otherwise(amount_var)

    g = g.withColumns(
        {"ytd_variance": variance("ytd_actual", "ytd_budget"), "fy_variance": variance("fy_forecast", "fy_budget")}
    )
    return units.pick(
        g,
        "line",
        "ytd_actual",
        "ytd_budget",
        "ytd_variance",
        _status(F.col("ytd_variance")).alias("ytd_status"),
        "fy_forecast",
        "fy_budget",
        "fy_variance",
        _status(F.col("fy_variance")).alias("fy_status"),
    )


def pnl_kpis(statement: DataFrame) -> DataFrame:
    """Headline P&L indicators, year to date and full year, against budget.

    The statement is pivoted into one row (a few lines × a few figures) and the
    KPI rows are built from that row, so each figure is read once.
    """
    lines = ("turnover", "service_rev", "other_rev", "commission", "gross_profit", "reported_ebitda", "delivery_margin")
    cols = ("ytd_actual", "ytd_budget", "fy_forecast", "fy_budget")
    one = units.group(statement).agg(
        *[F.max(F.when(F.col("line") == ln, F.col(c))).alias(f"{ln}__{c}") for ln in lines for c in cols],
        F.max(F.when(F.col("line") == "commission", F.col("ytd_budget").isNotNull())).alias("_has_commission"),
    )

    def v(line, col):
        return F.col(f"{line}__{col}")

    nul = F.lit(None).cast("double")
    rows = []
    for kpi in KPI_LINES:
        if kpi == "commission":
            ytd_a = v("other_rev", "ytd_actual")
            ytd_b = F.when(F.coalesce("_has_commission", F.lit(False)), v("commission", "ytd_budget")).otherwise(
                v("other_rev", "ytd_budget")
            )
            fy_f = fy_b = nul
        elif kpi == "gross_profit":
            ytd_a, ytd_b = v(kpi, "ytd_actual"), v(kpi, "ytd_budget")
            fy_f = fy_b = nul
        else:
            ytd_a, ytd_b = v(kpi, "ytd_actual"), v(kpi, "ytd_budget")
            fy_f, fy_b = v(kpi, "fy_forecast"), v(kpi, "fy_budget")
        if kpi == "delivery_margin":
            def var(a, b):
                return F.when(b == 0, F.lit(None)).otherwise((a - b) / F.abs(b) * F.lit(100.0))
        else:
            def var(a, b):
                return F.when(b > 0, (a - b) / b * F.lit(100.0))
        gap = (
            (ratio(ytd_a, v("turnover", "ytd_actual")) - ratio(ytd_b, v("turnover", "ytd_budget"))) * F.lit(100.0)
            if kpi in ("gross_profit", "reported_ebitda", "delivery_margin")
            else nul
        )
        rows.append(
            F.struct(
                F.lit(kpi).alias("kpi"),
                ytd_a.cast("double").alias("ytd_actual"),
                ytd_b.cast("double").alias("ytd_budget"),
                var(ytd_a, ytd_b).cast("double").alias("ytd_variance"),
                fy_f.cast("double").alias("fy_forecast"),
                fy_b.cast("double").alias("fy_budget"),
                var(fy_f, fy_b).cast("double").alias("fy_variance"),
                gap.cast("double").alias("margin_gap_points"),
            )
        )
    return units.pick(one, F.inline(F.array(*rows)))


def pnl_scenarios(pnl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open months' service revenue from hours × util × rate scenarios, EBITDA path and full-year gap."""
    year = settings.current_year
    fc = pnl_forecast(pnl, settings)
    lines = ("service_rev", "turnover", "reported_ebitda", "other_rev", "people_cost", "total_opex")
    m = units.group(fc, "month_no").agg(
        F.max("n_closed").alias("n_closed"),
        *[F.max(F.when(F.col("line") == ln, F.col("amount"))).alias(ln) for ln in lines],
    )
    planned = clean_pnl(pnl).where(
        (F.col("year") == year) & (F.col("scenario") == "budget") & (F.col("line") == "reported_ebitda")
    )
    budget = units.group(planned, "month_no").agg(F.max("amount").alias("_bud_ebitda"))
    m = units.join(m, budget, "month_no", "left")
    s = m.select("*", F.explode(scenario_grid(settings)).alias("s"))
    closed = F.col("month_no") <= F.col("n_closed")
    sr = F.when(closed, F.col("service_rev")).otherwise(
        F.col("s.s_hours") * F.col("s.s_util") / F.lit(100.0) * F.col("s.s_rate")
    )
    turnover = F.when(closed, F.col("turnover")).otherwise(sr + F.coalesce("other_rev", F.lit(0.0)))
    ebitda = F.when(closed, F.col("reported_ebitda")).otherwise(
        turnover + F.coalesce("people_cost", F.lit(0.0)) + F.coalesce("total_opex", F.lit(0.0))
    )
    out = units.pick(
        s,
        F.col("s.scenario_id").alias("scenario_id"),
        F.col("month_no").cast("int"),
        sr.alias("service_rev"),
        turnover.alias("turnover"),
        ebitda.alias("ebitda"),
        "_bud_ebitda",
    )
    per = units.window(out, "scenario_id")
    gap = F.sum("ebitda").over(per) - F.coalesce(F.sum("_bud_ebitda").over(per), F.lit(0.0))
    return units.pick(out, "scenario_id", "month_no", "service_rev", "turnover", "ebitda", gap.alias("fy_ebitda_gap"))


def overlay_actuals(pnl: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply saved corrections to actual P&L cells.

    ``edits`` is the log of changes (year, line, month_no, amount_text, edited_at), as typed
    by users; the text is cleaned to digits, dot and minus, non-percentage amounts are
    rounded to units, and empty edits are ignored. Of several edits of a cell the latest
    counts (of those made at once the largest). It replaces the base cell, and edits on
    lines the base lacks add those lines.
    """
    base = units.pick(
        clean_pnl(pnl).where(F.col("scenario") == "actual"),
        "year", "line", "month_no", F.col("amount").alias("_base")
    )
    cleaned = units.pick(
        edits,
        "year", "line", "month_no", "edited_at", parse_amount(F.col("amount_text")).alias("_raw")
    ).where(F.col("_raw").isNotNull())
    cleaned = cleaned.withColumn(
        "_edit", F.when(F.col("line").endswith("_pct"), F.col("_raw")).otherwise(round_half_up("_raw", 0))
    )
    cleaned = units.group(cleaned, "year", "line", "month_no").agg(F.max_by("_edit", F.struct("edited_at", "_edit")).alias("_edit"))
    j = units.join(base, cleaned, ["year", "line", "month_no"], "full_outer")
    return units.pick(
        j,
        F.lit("actual").alias("scenario"),
        F.col("year").cast("int"),
        "line",
        F.col("month_no").cast("int"),
        F.coalesce("_edit", "_base").alias("amount"),
        F.col("_edit").isNotNull().alias("is_edited"),
    )
