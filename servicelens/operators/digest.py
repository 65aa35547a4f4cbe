"""Executive recap inputs and dashboard filter domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import fsum, ratio
from servicelens.operators.ranking import top_k

DIGEST_COLUMNS = ["section", "rank", "entity", "metric", "value"]


def _long(df: DataFrame, section: str, entity: str, metrics: list[str], rank: str | None = None) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into (section, rank, entity, metric, value)."""
    base = df.select(
        F.lit(section).alias("section"),
        (F.col(rank).cast("int") if rank else F.lit(None).cast("int")).alias("rank"),
        F.col(entity).cast("string").alias("entity"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot(["section", "rank", "entity"], metrics, "metric", "value")


def executive_digest(
    pnl_kpis: DataFrame,
    n_closed: DataFrame,
    fm: DataFrame,
    people_monthly: DataFrame,
    service_period: DataFrame,
    ob: DataFrame,
    client_period: DataFrame,
    settings: Settings = DEFAULT,
    k_people: int = 5,
    k_clients: int = 10,
) -> DataFrame:
    """The recap's inputs as one long table; empty when no P&L month is closed.

    Sections: P&L year to date against budget, delivery totals over complete
    months, the best and worst people by utilisation (months over 20 hours,
    entry revenue), rates per service type, budget risk with the three worst
    overruns, and the top clients by period revenue.
    """
    complete = (F.col("month") >= settings.period_start) & (F.col("month") < settings.current_month)
    pnl = _long(pnl_kpis.withColumn("_e", F.col("kpi")), "pnl", "_e", ["ytd_actual", "ytd_budget", "ytd_variance"])
    d = fm.where(complete).agg(
        F.lit("company").alias("_e"),
        fsum("revenue").alias("revenue"),
        fsum("cost").alias("cost"),
        fsum("hours").alias("hours"),
        fsum("billable_hours").alias("billable_hours"),
    ).withColumns(
        {
            "util": ratio("billable_hours", "hours") * F.lit(100.0),
            "gm_pct": ratio(F.col("revenue") - F.col("cost"), F.col("revenue")) * F.lit(100.0),
        }
    )
    delivery = _long(d, "delivery", "_e", ["revenue", "cost", "hours", "billable_hours", "util", "gm_pct"])
    pm = people_monthly.where(complete & (F.col("hours") > 20)).groupBy("person_id").agg(
        fsum("hours").alias("hours"), fsum("billable_hours").alias("b"), fsum("entry_revenue").alias("revenue")
    ).withColumn("util", ratio("b", "hours") * F.lit(100.0))
    best = _long(top_k(pm, k_people, F.col("util").desc(), F.col("person_id")), "people_best", "person_id",
                 ["util", "hours", "revenue"], "rank")
    worst = _long(top_k(pm, k_people, F.col("util").asc(), F.col("person_id")), "people_worst", "person_id",
                  ["util", "hours", "revenue"], "rank")
    rates = _long(service_period, "service_rates", "service_type", ["eff", "acph", "arph", "hours"])
    risk = ob.agg(
        F.lit("budgets").alias("_e"),
        F.count_if(F.col("flag") == "RED").alias("red"),
        F.count_if(F.col("flag") == "AMBER").alias("amber"),
        F.coalesce(fsum(F.when(F.col("flag") == "RED", F.col("overspend_cost"))), F.lit(0.0)).alias("red_overspend"),
    )
    risk = _long(risk, "budget_risk", "_e", ["red", "amber", "red_overspend"])
    red = ob.where(F.col("flag") == "RED")
    worst3 = _long(top_k(red, 3, F.col("overspend_cost").desc_nulls_last(), F.col("deal_id")), "worst_overspend",
                   "deal_name", ["overspend_cost", "hours_burn"], "rank")
    clients = _long(top_k(client_period, k_clients, F.col("revenue").desc(), F.col("client_id")), "top_clients",
                    "client_name", ["revenue", "gm_pct"], "rank")
    out = pnl
    for part in (delivery, best, worst, rates, risk, worst3, clients):
        out = out.unionByName(part)
    closed = n_closed.select(F.max("n_closed") > 0).scalar()
    return out.where(closed).select(*DIGEST_COLUMNS)


def filter_domains(te: DataFrame) -> DataFrame:
    """Values the dashboard filters offer: each team, and the latest month with data."""
    teams = te.select(F.lit("team").alias("kind"), F.col("team").alias("value")).distinct()
    latest = te.agg(F.max("month").alias("value")).select(F.lit("latest_month").alias("kind"), "value").where(
        F.col("value").isNotNull()
    )
    return teams.unionByName(latest)
