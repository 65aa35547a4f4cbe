"""Revenue allocation: from deal and company ledgers down to types, people and clients.

Shares are computed on aggregated tables (deal × type, deal × month × person),
never with windows over the entry table, so a deal or person holding a large
share of all entries is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import fsum, prefer, ratio, round_half_up, units
from servicelens.operators.marts import effort, totals


def deals_summary(te: DataFrame, ledger_budget: DataFrame) -> DataFrame:
    """Per deal and type: effort, with the deal's recognized revenue and invoiced split by billable share.

    A deal without billable hours splits equally over its types.
    """
    rows = te.where(F.col("deal_name").isNotNull() & F.col("service_type").isNotNull())
    rows = totals(rows, "deal_id", "service_type", "deal_name")
    g = units.group(rows, "deal_id", "service_type").agg(
        F.max("deal_name").alias("deal_name"),
        *effort(),
        F.sum("billable_minutes").alias("_bm"),
    )
    per_deal = units.group(g, "deal_id").agg(
        F.sum("_bm").alias("_deal_bm"), F.count("*").alias("_types")
    )
    led = units.group(ledger_budget, F.col("budget_id").alias("deal_id")).agg(
        fsum("revenue").alias("_drev"), fsum("invoiced").alias("_dinv")
    )
    g = units.join(units.join(g, per_deal, "deal_id"), led, "deal_id", "left")
    share = F.when(F.col("_deal_bm") == 0, F.lit(1.0) / F.col("_types")).otherwise(
        F.col("_bm") / F.col("_deal_bm")
    )
    rev_share = round_half_up(F.coalesce("_drev", F.lit(0.0)) * share, 2)
    inv_share = round_half_up(F.coalesce("_dinv", F.lit(0.0)) * share, 2)
    return units.pick(
        g,
        "deal_id",
        "deal_name",
        "service_type",
        "hours",
        "billable_hours",
        "cost",
        "entry_revenue",
        rev_share.alias("revenue_share"),
        inv_share.alias("invoiced_share"),
        prefer(rev_share, F.col("entry_revenue")).alias("revenue"),
    )


def allocate_person_revenue(te: DataFrame, ledger_budget: DataFrame) -> DataFrame:
    """(person_id, month, allocated): deal-month revenue split by each person's billable share.

    Deal-months without billable hours allocate nothing; entries without a deal
    or a person take no part. The ledger is hashed and joined first, so that only
    entries with revenue to split are added up, and none are sorted for the join.
    """
    rows = te.where(
        F.col("deal_id").isNotNull() & F.col("person_id").isNotNull() & F.col("month").isNotNull() & (F.col("billable_minutes") != 0)
    )
    led = units.pick(ledger_budget, F.col("budget_id").alias("deal_id"), "month", F.col("revenue").alias("_rev"))
    paid = units.join(rows, led.hint("shuffle_hash"), ["deal_id", "month"])
    pdm = units.group(paid, "deal_id", "month", "person_id", "_rev").agg(F.sum("billable_minutes").alias("_bm"))
    shares = pdm.withColumn("_dbm", F.sum("_bm").over(units.window(pdm, "deal_id", "month"))).where(F.col("_dbm") != 0)
    alloc = shares.withColumn("_a", F.col("_rev") * (F.col("_bm") / F.col("_dbm")))
    return units.group(alloc, "person_id", "month").agg(fsum("_a").alias("allocated"))


def person_revenue(people_monthly: DataFrame, allocated: DataFrame, financial_monthly: DataFrame) -> DataFrame:
    """People-month revenue: allocated ledger revenue (else entry revenue), then the monthly gap
    to company revenue spread by share of hours when it exceeds 1 in absolute value."""
    pm = units.join(people_monthly, allocated, ["person_id", "month"], "left").withColumn(
        "allocated", F.coalesce("allocated", F.lit(0.0))
    )
    pm = pm.withColumn("revenue_allocated", prefer("allocated", "entry_revenue"))
    month_tot = units.group(pm, "month").agg(
        fsum("revenue_allocated").alias("_alloc_total"), fsum("hours").alias("_month_hours")
    )
    fm = units.pick(financial_monthly, "month", F.col("revenue").alias("_company_rev"))
    pm = units.join(units.join(pm, month_tot, "month"), fm, "month", "left")
    gap = F.coalesce("_company_rev", F.lit(0.0)) - F.col("_alloc_total")
    spread = (F.abs(gap) > 1) & (F.col("_month_hours") > 0)
    revenue = F.when(
        spread, F.col("revenue_allocated") + gap * F.col("hours") / F.col("_month_hours")
    ).otherwise(F.col("revenue_allocated"))
    return units.pick(
        pm,
        "person_id",
        "team",
        "month",
        "hours",
        "billable_hours",
        "entry_revenue",
        "allocated",
        "revenue_allocated",
        revenue.alias("revenue"),
        "cost",
    )


def client_totals(client_report: DataFrame, ledger_budget: DataFrame, prepaid: DataFrame) -> DataFrame:
    """Client table: recognized (else deal) revenue, margin and rates, prepaid excess taken off revenue."""
    rec = units.group(ledger_budget.where(F.col("client_id").isNotNull()), "client_id").agg(
        fsum("revenue").alias("recognized")
    )
    pp = units.pick(
        prepaid,
        F.col("company_id").alias("client_id"),
        F.col("remaining").alias("_remaining"),
        F.lit(True).alias("_has_pp"),
    )
    c = units.pick(
        client_report, "client_id", "client_name", "hours", "billable_hours", "cost", F.col("revenue").alias("_deal_rev")
    )
    c = units.join(units.join(c, rec, "client_id", "left"), pp, "client_id", "left")
    revenue = prefer("recognized", "_deal_rev")
    gm = revenue - F.col("cost")

    def zero_ratio(n, d, scale=1.0):
        return F.when(d == 0, F.lit(0.0)).otherwise(ratio(n, d) * F.lit(scale))

    excess = F.coalesce(F.greatest(F.col("_remaining"), F.lit(0.0)), F.lit(0.0))
    is_prepaid = F.coalesce("_has_pp", F.lit(False))
    adj_rev = F.greatest(revenue - excess, F.lit(0.0))
    adj_margin = adj_rev - F.col("cost")
    adj_pct = round_half_up(zero_ratio(adj_margin, adj_rev, 100.0), 1)
    return units.pick(
        c,
        "client_id",
        "client_name",
        "hours",
        "billable_hours",
        "cost",
        "recognized",
        revenue.alias("revenue"),
        gm.alias("gross_margin"),
        round_half_up(zero_ratio(gm, revenue, 100.0), 1).alias("gm_pct"),
        round_half_up(zero_ratio(F.col("cost"), F.col("hours")), 2).alias("acph"),
        round_half_up(zero_ratio(revenue, F.col("billable_hours")), 2).alias("arph"),
        is_prepaid.alias("is_prepaid"),
        excess.alias("excess"),
        adj_rev.alias("adj_revenue"),
        adj_margin.alias("adj_margin"),
        F.when(is_prepaid & (adj_margin < 0), F.lit(0.0)).otherwise(adj_pct).alias("adj_gm_pct"),
    )
