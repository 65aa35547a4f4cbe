"""Base marts over the labelled effort: monthly finance, people, teams, types, clients, deals.

``te`` is the monthly effort per person and service, or the enriched entries themselves:
the sums are the same. Every mart is a grouped aggregate, so Spark combines map-side before the
shuffle and a hot key (one internal service, one busy person) costs one
partial row per task instead of one giant group. Hours are summed in integer
minutes and fractional money in fixed point, so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import contains_any, fsum, prefer, ratio, round_half_up, units


def effort(include_revenue: bool = True) -> list[Column]:
    """H, B, C (staff cost, nulls skipped, 0 when none) and E as aggregate columns."""
    cols = [
        (F.sum("minutes") / F.lit(60.0)).alias("hours"),
        (F.sum("billable_minutes") / F.lit(60.0)).alias("billable_hours"),
        F.coalesce(fsum("work_cost"), F.lit(0.0)).alias("cost"),
    ]
    if include_revenue:
        cols.append(F.coalesce(fsum("entry_revenue"), F.lit(0.0)).alias("entry_revenue"))
    return cols


def totals(te: DataFrame, *by: str) -> DataFrame:
    """The sums that marts are made of, per distinct values of ``by``.

    The greatest name of a group takes a sort of its rows. Marts that show names therefore add up
    by key and name first, which only hashes the many entries, and sort the few sums.
    """
    entries = F.sum("entries") if "entries" in te.columns else F.count("*")
    money = [F.sum(F.col(c).cast("decimal(38,18)")).alias(c) for c in ("work_cost", "entry_revenue")]
    return units.group(te, *by).agg(
        F.sum("minutes").alias("minutes"), F.sum("billable_minutes").alias("billable_minutes"), *money, entries.alias("entries")
    )


def pct(n, d, on_zero=None) -> Column:
    """n / d × 100; ``on_zero`` when d is 0 (None keeps null)."""
    base = ratio(n, d) * F.lit(100.0)
    if on_zero is None:
        return base
    dcol = F.col(d) if isinstance(d, str) else d
    return F.when(dcol == 0, F.lit(float(on_zero))).otherwise(base)


def financial_monthly(te: DataFrame, ledger_month: DataFrame) -> DataFrame:
    """Per month with entries: H, B, C, ledger revenue and invoiced, margins and utilisation."""
    m = units.group(te.where(F.col("month").isNotNull()), "month").agg(*effort(False))
    led = units.pick(
        ledger_month, "month", F.col("revenue").alias("_rev"), F.col("invoiced").alias("_inv")
    )
    m = units.join(m, led, "month", "left").withColumns(
        {
            "revenue": F.coalesce("_rev", F.lit(0.0)),
            "invoiced": F.coalesce("_inv", F.lit(0.0)),
        }
    )
    gm = F.col("revenue") - F.col("cost")
    im = F.col("invoiced") - F.col("cost")
    return units.pick(
        m,
        "month",
        "hours",
        "billable_hours",
        "cost",
        "revenue",
        "invoiced",
        gm.alias("gross_margin"),
        round_half_up(pct(gm, "revenue", 0), 1).alias("gm_pct"),
        im.alias("invoiced_margin"),
        round_half_up(pct(im, "invoiced", 0), 1).alias("invoiced_margin_pct"),
        round_half_up(pct("billable_hours", "hours", 0), 1).alias("util"),
    )


def financial_totals(fm: DataFrame, current: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row: all-time and current-year revenue, cost and margin; budget counts."""
    in_year = F.substring("month", 1, 4).cast("int") == settings.current_year

    def ysum(c):
        return F.coalesce(fsum(F.when(in_year, F.col(c))), F.lit(0.0))

    t = units.group(fm).agg(
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("all_revenue"),
        F.coalesce(fsum("cost"), F.lit(0.0)).alias("all_cost"),
        ysum("revenue").alias("year_revenue"),
        ysum("cost").alias("year_cost"),
        ysum("hours").alias("year_hours"),
        ysum("billable_hours").alias("year_billable_hours"),
    )
    budgets = units.group(current.where("is_client_budget")).agg(
        F.count("*").alias("budgets"), F.count_if(F.col("delivered_on").isNotNull()).alias("budgets_delivered")
    )
    am = F.col("all_revenue") - F.col("all_cost")
    ym = F.col("year_revenue") - F.col("year_cost")
    t = units.beside(t, budgets).fillna(0, ["budgets", "budgets_delivered"])
    return units.pick(
        t,
        "all_revenue",
        "all_cost",
        am.alias("all_margin"),
        round_half_up(pct(am, "all_revenue", 0), 1).alias("all_margin_pct"),
        "year_revenue",
        "year_cost",
        ym.alias("year_margin"),
        "year_hours",
        "year_billable_hours",
        round_half_up(pct("year_billable_hours", "year_hours", 0), 1).alias("year_util"),
        "budgets",
        "budgets_delivered",
        (F.col("budgets") - F.col("budgets_delivered")).alias("budgets_undelivered"),
    )


def people_summary(te: DataFrame) -> DataFrame:
    """Per person and team: H, B, C, entries, util, cost per hour, non-billable hours."""
    rows = totals(te.where(F.col("person_id").isNotNull()), "person_id", "team", "person_name")
    g = units.group(rows, "person_id", "team").agg(
        F.max("person_name").alias("person_name"), *effort(False), F.sum("entries").alias("entries")
    )
    return units.pick(
        g,
        "person_id",
        "person_name",
        "team",
        "hours",
        "billable_hours",
        "cost",
        "entries",
        round_half_up(pct("billable_hours", "hours"), 1).alias("util"),
        round_half_up(ratio("cost", "hours"), 2).alias("acph"),
        (F.col("hours") - F.col("billable_hours")).alias("nonbillable_hours"),
    )


def team_summary(te: DataFrame) -> DataFrame:
    """Per team: exact distinct people, H, B, C, util and cost per hour."""
    g = units.group(te, "team").agg(F.count_distinct("person_id").alias("people"), *effort(False))
    return units.pick(
        g,
        "team",
        "people",
        "hours",
        "billable_hours",
        "cost",
        round_half_up(pct("billable_hours", "hours"), 1).alias("util"),
        round_half_up(ratio("cost", "hours"), 2).alias("acph"),
    )


def people_monthly(te: DataFrame) -> DataFrame:
    """Per person, team and month: H, B, C, entry revenue and utilisation."""
    rows = te.where(F.col("person_id").isNotNull() & F.col("month").isNotNull())
    rows = totals(rows, "person_id", "team", "month", "person_name")
    g = units.group(rows, "person_id", "team", "month").agg(F.max("person_name").alias("person_name"), *effort())
    return units.pick(
        g,
        "person_id",
        "person_name",
        "team",
        "month",
        "hours",
        "billable_hours",
        "cost",
        "entry_revenue",
        round_half_up(pct("billable_hours", "hours", 0), 1).alias("util"),
    )


def service_type_rates(te: DataFrame) -> DataFrame:
    """Per named service type: H, B, C, revenue = E, cost and revenue rates, margin per hour."""
    g = units.group(te.where(F.col("service_type").isNotNull()), "service_type").agg(*effort())
    acph = round_half_up(ratio("cost", "hours"), 2)
    arph = round_half_up(ratio("entry_revenue", "billable_hours"), 2)
    return units.pick(
        g,
        "service_type",
        "hours",
        "billable_hours",
        "cost",
        F.col("entry_revenue").alias("revenue"),
        acph.alias("acph"),
        arph.alias("arph"),
        (arph - acph).alias("margin_per_hour"),
    )


def service_type_monthly(
    te: DataFrame,
    ledger_type: DataFrame,
    ledger_budget: DataFrame,
    dominant: DataFrame,
) -> DataFrame:
    """Per type and month: effort, entry revenue and revenue preferring the type ledger.

    The ledger source is chosen per feed: the by-type feed when it has any row,
    else the by-budget feed mapped to each deal's dominant type.
    """
    rows = te.where(F.col("service_type").isNotNull() & F.col("month").isNotNull())
    g = units.group(rows, "service_type", "month").agg(*effort())
    by_type = units.pick(ledger_type, "service_type", "month", F.col("revenue").alias("_lt"))
    type_of_budget = units.pick(dominant, F.col("deal_id").alias("budget_id"), "service_type")
    by_budget = units.group(units.join(ledger_budget, type_of_budget, "budget_id"), "service_type", "month").agg(
        fsum("revenue").alias("_lb")
    )
    g = units.beside(g, units.group(ledger_type).agg((F.count("*") > 0).alias("_type_feed")))
    g = units.join(g, by_type, ["service_type", "month"], "left")
    g = units.join(g, by_budget, ["service_type", "month"], "left")
    ledger = F.when(F.col("_type_feed"), F.col("_lt")).otherwise(F.col("_lb"))
    return units.pick(
        g,
        "service_type",
        "month",
        "hours",
        "billable_hours",
        "cost",
        "entry_revenue",
        ledger.alias("ledger_revenue"),
        prefer(ledger, F.col("entry_revenue")).alias("revenue"),
    )


def burning(worked, budgeted, cost, total) -> Column:
    """Either burn ratio above 0.7; zero or null denominators never burn."""
    hb = ratio(worked, budgeted)
    cb = ratio(cost, total)
    return F.coalesce(hb > 0.7, F.lit(False)) | F.coalesce(cb > 0.7, F.lit(False))


def client_report(te: DataFrame, current: DataFrame) -> DataFrame:
    """Per client with time: effort, people, deal-basis revenue and cost, margins, burning budgets."""
    rows = totals(te.where(F.col("client_id").isNotNull()), "client_id", "client_name", "person_id")
    eff = units.group(rows, "client_id").agg(
        F.max("client_name").alias("client_name"),
        *effort(False),
        F.count_distinct("person_id").alias("people"),
    )
    budgets = units.group(current.where("is_client_budget"), F.col("company_id").alias("client_id")).agg(
        fsum("revenue").alias("_rev"),
        fsum("cost").alias("_dcost"),
        F.count("*").alias("_deals"),
        fsum("budgeted_hours").alias("_bh"),
        fsum("worked_hours").alias("_wh"),
        F.count_if(burning("worked_hours", "budgeted_hours", "cost", "budget_total")).alias("_burn"),
    )
    r = units.join(eff, budgets, "client_id", "left")
    rev = F.coalesce("_rev", F.lit(0.0))
    gm = rev - F.col("cost")
    return units.pick(
        r,
        "client_id",
        "client_name",
        "hours",
        "billable_hours",
        "cost",
        "people",
        rev.alias("revenue"),
        F.coalesce("_dcost", F.lit(0.0)).alias("deal_cost"),
        F.coalesce("_deals", F.lit(0)).alias("deals"),
        F.coalesce("_bh", F.lit(0.0)).alias("budgeted_hours"),
        F.coalesce("_wh", F.lit(0.0)).alias("worked_hours"),
        gm.alias("gross_margin"),
        round_half_up(ratio(gm, rev) * F.lit(100.0), 1).alias("gm_pct"),
        round_half_up(ratio("cost", "hours"), 2).alias("acph"),
        round_half_up(ratio(rev, F.col("billable_hours")), 2).alias("arph"),
        F.coalesce("_burn", F.lit(0)).alias("burning"),
    )


def client_monthly(te: DataFrame, ledger_budget: DataFrame) -> DataFrame:
    """Per client and month: effort, entry revenue and revenue preferring the recognized ledger."""
    rows = te.where(F.col("client_id").isNotNull() & F.col("month").isNotNull())
    rows = totals(rows, "client_id", "month", "client_name")
    g = units.group(rows, "client_id", "month").agg(F.max("client_name").alias("client_name"), *effort())
    rec = units.group(ledger_budget.where(F.col("client_id").isNotNull()), "client_id", "month").agg(
        fsum("revenue").alias("recognized")
    )
    g = units.join(g, rec, ["client_id", "month"], "left")
    return units.pick(
        g,
        "client_id",
        "client_name",
        "month",
        "hours",
        "billable_hours",
        "cost",
        "entry_revenue",
        "recognized",
        prefer("recognized", "entry_revenue").alias("revenue"),
    )


def deal_monthly(te: DataFrame) -> DataFrame:
    """Hours per named deal and month, with the deal's first and last active month."""
    rows = te.where(F.col("deal_id").isNotNull() & F.col("month").isNotNull() & F.col("deal_name").isNotNull())
    rows = totals(rows, "deal_id", "month", "deal_name")
    g = units.group(rows, "deal_id", "month").agg(
        F.max("deal_name").alias("deal_name"), (F.sum("minutes") / F.lit(60.0)).alias("hours")
    )
    span = units.group(g, "deal_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    return units.pick(
        units.join(g, span, "deal_id"), "deal_id", "deal_name", "month", "hours", "first_month", "last_month"
    )


def person_service_monthly(te: DataFrame) -> DataFrame:
    """Per person, named type and month: H, B and non-billable hours."""
    rows = te.where(
        F.col("person_id").isNotNull()
        & F.col("service_type").isNotNull()
        & (F.col("service_type") != "")
        & F.col("month").isNotNull()
    )
    g = units.group(rows, "person_id", "service_type", "month").agg(
        (F.sum("minutes") / F.lit(60.0)).alias("hours"),
        (F.sum("billable_minutes") / F.lit(60.0)).alias("billable_hours"),
    )
    return g.withColumn(
        "nonbillable_hours", round_half_up(F.col("hours") - F.col("billable_hours"), 2)
    )


def billability_entries(te: DataFrame) -> DataFrame:
    """Entries with hours but no billable time, labels filled for the review list."""
    rows = te.where((F.col("billable_minutes") == 0) & (F.col("hours") > 0))
    return units.pick(
        rows,
        "entry_id",
        "person_id",
        "person_name",
        "team",
        "entry_date",
        "month",
        round_half_up("hours", 2).alias("hours"),
        F.coalesce("deal_name", F.lit("(no deal)")).alias("deal_name"),
        F.coalesce("client_name", F.lit("(no client)")).alias("client_name"),
        F.coalesce("service_type", F.lit("(no type)")).alias("service_type"),
        F.coalesce("note", F.lit("")).alias("note"),
    )


def rate_card_actions(service_dim: DataFrame, target: float = 125.0) -> DataFrame:
    """Billable non-PSO T&M services priced under ``target`` per hour: uplift per price point."""
    price = F.col("price_cents") / F.lit(100.0)
    rows = service_dim.where(
        F.coalesce(F.col("billable"), F.lit(False))
        & (F.col("billing_type_id") == 2)
        & ~contains_any("deal_name", ["pso"])
        & (F.col("worked_minutes") > 0)
        & (price > 0)
        & (price < target)
    ).withColumn("price", price)
    g = units.group(rows, "price").agg(
        F.count("*").alias("services"), (F.sum("worked_minutes") / F.lit(60.0)).alias("_hours")
    )
    return units.pick(
        g,
        round_half_up("price", 0).alias("price"),
        "services",
        round_half_up("_hours", 0).alias("hours"),
        round_half_up((F.lit(target) - F.col("price")) * F.col("_hours"), 0).alias("uplift"),
    )
