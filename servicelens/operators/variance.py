"""Plan variance and month-over-month bridges.

Month pairs are each month of the finance mart with the row before it (rows,
not calendar months). Entity-level bridges full-outer-join an entity's two
months so an entity present in only one month counts 0 in the other; the top
few per month are taken with a ranked window over the aggregated pairs, which
Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import fsum, month_year, ratio, round_half_up, units


def month_pairs(fm: DataFrame) -> DataFrame:
    """(month, prev_month) for each month with a preceding row."""
    w = units.window(fm).orderBy("month")
    return units.pick(fm, "month", F.lag("month").over(w).alias("prev_month")).where(F.col("prev_month").isNotNull())


def _paired(pairs: DataFrame, monthly: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Full outer pairing of an entity's current and previous month; absent counts 0."""
    cur = units.pick(
        units.join(monthly, pairs, "month"), "month", "prev_month", *keys, *[F.col(m).alias(f"{m}_1") for m in measures]
    )
    prev = units.pick(
        units.join(monthly.withColumnRenamed("month", "prev_month"), pairs, "prev_month"),
        "month", "prev_month", *keys, *[F.col(m).alias(f"{m}_0") for m in measures]
    )
    j = units.join(cur, prev, ["month", "prev_month", *keys], "full_outer")
    fill = {f"{m}_{i}": 0.0 for m in measures for i in (0, 1)}
    return j.fillna(fill)


def _rank_top(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    w = units.window(df, *part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def margin_bridge(fm: DataFrame) -> DataFrame:
    """Δ gross margin split into volume, rate, cost and residual effects against the previous row."""
    w = units.window(fm).orderBy("month")
    arph = F.when(F.col("billable_hours") == 0, F.lit(0.0)).otherwise(F.col("revenue") / F.col("billable_hours"))
    rows = units.pick(
        fm,
        "month",
        (F.col("revenue") - F.col("cost")).alias("gm"),
        F.col("billable_hours").alias("b"),
        F.col("cost").alias("c"),
        arph.alias("arph"),
    )
    for c in ("gm", "b", "c", "arph"):
        rows = rows.withColumn(f"{c}0", F.lag(c).over(w))
    rows = rows.withColumn("prev_month", F.lag("month").over(w)).where(F.col("prev_month").isNotNull())
    delta = F.col("gm") - F.col("gm0")
    volume = (F.col("b") - F.col("b0")) * F.col("arph0")
    rate = F.col("b0") * (F.col("arph") - F.col("arph0"))
    cost = F.col("c0") - F.col("c")
    return units.pick(
        rows,
        "month",
        "prev_month",
        delta.alias("delta_gm"),
        volume.alias("volume"),
        rate.alias("rate"),
        cost.alias("cost_effect"),
        (delta - volume - rate - cost).alias("residual"),
    )


def bridge_by_service(fm: DataFrame, stm: DataFrame, k: int = 3) -> DataFrame:
    """Per month pair: the ``k`` types with the largest billable-hour and revenue changes."""
    p = _paired(month_pairs(fm), units.pick(stm, "month", "service_type", "billable_hours", "revenue"),
                ["service_type"], ["billable_hours", "revenue"])
    b = units.pick(p, "month", "service_type", F.lit("billable_hours").alias("measure"),
                 (F.col("billable_hours_1") - F.col("billable_hours_0")).alias("change")).where(F.abs("change") > 0.5)
    r = units.pick(p, "month", "service_type", F.lit("revenue").alias("measure"),
                 (F.col("revenue_1") - F.col("revenue_0")).alias("change")).where(F.abs("change") > 50)
    top = _rank_top(b.unionByName(r), ["month", "measure"], [F.abs("change").desc(), F.col("service_type")], k)
    return units.pick(top, "month", "measure", "rank", "service_type", "change")


def _per_person_month(df: DataFrame, measures: list[str]) -> DataFrame:
    return units.group(df, "person_id", "month").agg(*[F.coalesce(fsum(m), F.lit(0.0)).alias(m) for m in measures])


def bridge_by_person(fm: DataFrame, people_monthly: DataFrame, k: int = 3) -> DataFrame:
    """Per month pair: people with the largest billable-hour and cost changes, with explanations."""
    pm = _per_person_month(people_monthly, ["hours", "billable_hours", "cost"])
    p = _paired(month_pairs(fm), pm, ["person_id"], ["hours", "billable_hours", "cost"])
    dh = F.col("hours_1") - F.col("hours_0")
    db = F.col("billable_hours_1") - F.col("billable_hours_0")
    dc = F.col("cost_1") - F.col("cost_0")
    dnb = (F.col("hours_1") - F.col("billable_hours_1")) - (F.col("hours_0") - F.col("billable_hours_0"))
    nulb = F.lit(None).cast("boolean")
    b = units.pick(
        p,
        "month", "person_id", F.lit("billable_hours").alias("measure"), db.alias("change"), dh.alias("delta_hours"),
        (F.abs(dh) > 5).alias("hours_moved"), (F.abs(dnb) > 3).alias("nonbillable_moved"), nulb.alias("pay_change"),
    ).where(F.abs("change") > 0.5)
    c = units.pick(
        p,
        "month", "person_id", F.lit("cost").alias("measure"), dc.alias("change"), dh.alias("delta_hours"),
        nulb.alias("hours_moved"), nulb.alias("nonbillable_moved"),
        ((F.abs(dc) > 1000) & (F.abs(dh) < 5)).alias("pay_change"),
    ).where(F.abs("change") > 50)
    top = _rank_top(b.unionByName(c), ["month", "measure"], [F.abs("change").desc(), F.col("person_id")], k)
    return units.pick(top, "month", "measure", "rank", "person_id", "change", "delta_hours", "hours_moved",
                      "nonbillable_moved", "pay_change")


def bridge_rate_by_person(fm: DataFrame, person_revenue: DataFrame, k: int = 3) -> DataFrame:
    """Per month pair: the ``k`` people whose change in revenue per billable hour moved revenue most."""
    pm = _per_person_month(person_revenue, ["billable_hours", "revenue"])
    pairs = month_pairs(fm)
    cur = units.pick(
        units.join(pm, pairs, "month"), "month", "person_id", F.col("billable_hours").alias("b1"), F.col("revenue").alias("r1")
    )
    prev = units.pick(
        units.join(pm.withColumnRenamed("month", "prev_month"), pairs, "prev_month"),
        "month", "person_id", F.col("billable_hours").alias("b0"), F.col("revenue").alias("r0"),
    )
    j = units.join(cur, prev, ["month", "person_id"], "inner").where((F.col("b1") > 10) & (F.col("b0") > 10))
    d_arph = F.col("r1") / F.col("b1") - F.col("r0") / F.col("b0")
    j = j.withColumn("delta_arph", d_arph).where(F.abs("delta_arph") > 2)
    j = j.withColumn("impact", F.col("b1") * F.col("delta_arph"))
    top = _rank_top(j, ["month"], [F.abs("impact").desc(), F.col("person_id")], k)
    return units.pick(top, "month", "rank", "person_id", "delta_arph", "impact")


def bridge_mix_shifts(fm: DataFrame, psm: DataFrame, k_billable: int = 4, k_nonbillable: int = 3) -> DataFrame:
    """Per person and month pair: the types where billable or non-billable hours shifted most."""
    p = _paired(month_pairs(fm), units.pick(psm, "month", "person_id", "service_type", "billable_hours", "nonbillable_hours"),
                ["person_id", "service_type"], ["billable_hours", "nonbillable_hours"])
    b = units.pick(p, "month", "person_id", "service_type", F.lit("billable").alias("measure"),
                 (F.col("billable_hours_1") - F.col("billable_hours_0")).alias("change")).where(F.abs("change") > 3)
    n = units.pick(p, "month", "person_id", "service_type", F.lit("nonbillable").alias("measure"),
                 (F.col("nonbillable_hours_1") - F.col("nonbillable_hours_0")).alias("change")).where(F.abs("change") > 2)
    order = [F.abs("change").desc(), F.col("service_type")]
    tb = _rank_top(b, ["month", "person_id", "measure"], order, k_billable)
    tn = _rank_top(n, ["month", "person_id", "measure"], order, k_nonbillable)
    return units.pick(tb.unionByName(tn), "month", "person_id", "measure", "rank", "service_type", "change")


# ---- plan variance -------------------------------------------------------------------

def financial_vs_plan_monthly(fm: DataFrame, plan_bm: DataFrame) -> DataFrame:
    """Plan revenue and margin % beside each month's recognized and invoiced actuals."""
    p = units.pick(plan_bm, "month", F.col("revenue").alias("plan_revenue"), F.col("margin_pct").alias("plan_margin_pct"))
    j = units.join(units.pick(fm, "month", "revenue", "invoiced", "gm_pct"), p, "month", "left")
    return units.pick(
        j,
        "month",
        "revenue",
        "invoiced",
        "gm_pct",
        "plan_revenue",
        "plan_margin_pct",
        (F.col("revenue") - F.col("plan_revenue")).alias("revenue_gap"),
        (F.col("invoiced") - F.col("plan_revenue")).alias("invoiced_gap"),
    )


def plan_vs_actual(fm: DataFrame, plan_bm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Period revenue and margin against the plan for the same months, last (partial) month left out."""
    rows = fm.where(F.col("month").between(settings.period_start, settings.period_end))
    whole = units.group(rows).agg(F.count("*").alias("_n"), F.max("month").alias("_last"))
    kept = units.beside(rows, whole).where((F.col("_n") <= 1) | (F.col("month") != F.col("_last")))
    plan = units.join(plan_bm, units.pick(kept, "month"), "month", "left_semi")
    a = units.group(kept).agg(
        F.count("*").cast("int").alias("months"),
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(fsum("cost"), F.lit(0.0)).alias("_cost"),
    )
    a = a.withColumn("gm", F.col("revenue") - F.col("_cost"))
    a = units.beside(a, units.group(plan).agg(fsum("revenue").alias("plan_revenue"), fsum("margin").alias("plan_gm")))
    gm_pct = ratio(F.col("gm"), F.col("revenue")) * F.lit(100.0)
    plan_gm_pct = ratio(F.col("plan_gm"), F.col("plan_revenue")) * F.lit(100.0)
    return units.pick(
        a,
        "months",
        "revenue",
        "gm",
        gm_pct.alias("gm_pct"),
        "plan_revenue",
        "plan_gm",
        plan_gm_pct.alias("plan_gm_pct"),
        (ratio(F.col("revenue") - F.col("plan_revenue"), F.col("plan_revenue")) * F.lit(100.0)).alias("revenue_var_pct"),
        (ratio(F.col("gm") - F.col("plan_gm"), F.abs(F.col("plan_gm"))) * F.lit(100.0)).alias("gm_var_pct"),
        (gm_pct - plan_gm_pct).alias("gm_pct_points"),
    )


def variance_service_mix(stm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per type with ≥ 10 billable hours since the plan start: (arph − target rate) × billable hours."""
    g = units.group(stm.where(F.col("month") >= settings.plan_start), "service_type").agg(
        F.coalesce(fsum("billable_hours"), F.lit(0.0)).alias("billable_hours"),
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("revenue"),
    ).where(F.col("billable_hours") >= 10)
    arph = round_half_up(F.col("revenue") / F.col("billable_hours"), 2)
    return units.pick(
        g,
        "service_type",
        "billable_hours",
        "revenue",
        arph.alias("arph"),
        round_half_up((arph - F.lit(settings.target_rate)) * F.col("billable_hours"), 0).alias("impact"),
    )


def variance_utilisation(person_revenue: DataFrame, budget_people: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per planned person: (actual − target util) × hours × target rate since the plan start."""
    planned = budget_people.where((F.col("year") == settings.plan_year) & F.col("person_id").isNotNull())
    plan = units.group(planned, "person_id").agg(F.max_by(F.struct("billability_target", "rate_target"), "row").alias("_p"))
    act = units.group(person_revenue.where(F.col("month") >= settings.plan_start), "person_id").agg(
        F.coalesce(fsum("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(fsum("billable_hours"), F.lit(0.0)).alias("billable_hours"),
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("_r"),
    )
    j = units.join(act, plan, "person_id", "inner")
    actual_util = ratio("billable_hours", "hours")
    target_util = F.col("_p.billability_target")
    target_rate = F.col("_p.rate_target")
    return units.pick(
        j,
        "person_id",
        "hours",
        "billable_hours",
        actual_util.alias("actual_util"),
        target_util.alias("target_util"),
        ratio("_r", "billable_hours").alias("actual_arph"),
        target_rate.alias("target_rate"),
        round_half_up((actual_util - target_util) * F.col("hours") * target_rate, 0).alias("impact"),
    )


def waterfall(steps: DataFrame) -> DataFrame:
    """Start and end of each waterfall step (step_no, step, kind, amount).

    'absolute' steps start at 0 and set the running value; 'relative' steps add to
    it; 'total' steps show the running value from 0. A waterfall has a handful of
    steps, so one ordered window over them is enough.
    """
    w = units.window(steps).orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = F.sum(F.when(F.col("kind") == "absolute", 1).otherwise(0)).over(w)
    s = steps.withColumn("_seg", seg)
    ws = units.window(steps, "_seg").orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    contrib = F.when(F.col("kind").isin("absolute", "relative"), F.col("amount")).otherwise(F.lit(0.0))
    s = s.withColumn("_run", F.sum(contrib).over(ws))
    amount = F.when(F.col("kind") == "total", F.col("_run")).otherwise(F.col("amount"))
    start = F.when(F.col("kind") == "relative", F.col("_run") - F.col("amount")).otherwise(F.lit(0.0))
    end = F.when(F.col("kind") == "absolute", F.col("amount")).otherwise(F.col("_run"))
    return units.pick(
        s,
        F.col("step_no").cast("int"), "step", "kind", amount.alias("amount"), start.alias("start_value"), end.alias("end_value")
    )


def variance_bridge(plan_bm: DataFrame, stm: DataFrame, mix: DataFrame, util: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Plan revenue → service-mix impact → utilisation impact → implied actual revenue."""
    of_year = stm.where(month_year("month") == settings.plan_year)
    plan = units.beside(plan_bm, units.group(of_year).agg(F.max("month").alias("_latest"))).where(
        (F.col("month") >= settings.plan_start) & (F.col("month") <= F.col("_latest"))
    )
    sums = units.group(plan).agg(fsum("revenue").alias("_plan"))
    if units.keys(plan_bm):  # a unit without a plan so far still has its effects
        sums = units.join(units.pick(stm).distinct(), sums, [], "left")
    for name, effect in (("_mix", mix), ("_util", util)):
        sums = units.beside(sums, units.group(effect).agg(fsum("impact").alias(name)))
    steps = [("plan", "absolute", "_plan"), ("service_mix", "relative", "_mix"), ("utilisation", "relative", "_util")]
    rows = [
        F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.lit(kind).alias("kind"),
                 F.coalesce(F.col(amount), F.lit(0.0)).cast("double").alias("amount"))
        for i, (step, kind, amount) in enumerate(steps, 1)
    ]
    rows.append(F.struct(F.lit(4).alias("step_no"), F.lit("implied_actual").alias("step"), F.lit("total").alias("kind"),
                         F.lit(None).cast("double").alias("amount")))
    return waterfall(units.pick(sums, F.inline(F.array(*rows))))
