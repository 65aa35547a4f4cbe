"""Budget burn: flags per client budget and the lists and tallies built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import fsum, ratio, round_half_up, units
from servicelens.operators.ranking import top_k

FLAGS = ("GREEN", "AMBER", "RED")

OVERBUDGET_COLUMNS = [
    "deal_id",
    "deal_name",
    "company_id",
    "budgeted_hours",
    "worked_hours",
    "budget_total",
    "cost",
    "revenue",
    "hours_burn",
    "cost_burn",
    "flag",
    "overspend_cost",
    "overspend_hours",
    "service_type",
    "is_contingent",
    "is_open",
    "is_pso",
]


def _floored_over(a, b):
    diff = F.col(a) - F.col(b)
    return F.when(diff.isNull(), F.lit(None)).otherwise(F.greatest(diff, F.lit(0.0)))


def overbudget(current: DataFrame, dominant: DataFrame, prepaid: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Client budgets with hours or amount: burns, RED/AMBER/GREEN flag, overspend, type, prepaid flag.

    Carries ``hours_burn_raw`` (unrounded) and ``delivered_on`` for the ranked lists.
    """
    b = current.where(
        F.col("is_client_budget") & ((F.col("budgeted_hours") > 0) | (F.col("budget_total") > 0))
    )
    dom = units.pick(dominant, "deal_id", F.col("service_type").alias("_dom"))
    pp = units.pick(prepaid, F.col("company_id"), F.lit(True).alias("_pp")).distinct()
    b = units.join(units.join(b, dom, "deal_id", "left"), pp, "company_id", "left")
    hb = ratio("worked_hours", "budgeted_hours") * F.lit(100.0)
    cb = ratio("cost", "budget_total") * F.lit(100.0)

    def over(x, t):
        return F.coalesce(x > t, F.lit(False))

    flag = (
        F.when(over(hb, settings.red_burn) | over(cb, settings.red_burn), F.lit("RED"))
        .when(over(hb, settings.amber_burn) | over(cb, settings.amber_burn), F.lit("AMBER"))
        .otherwise(F.lit("GREEN"))
    )
    return units.pick(
        b,
        "deal_id",
        F.col("name").alias("deal_name"),
        "company_id",
        "budgeted_hours",
        "worked_hours",
        "budget_total",
        "cost",
        "revenue",
        round_half_up(hb, 1).alias("hours_burn"),
        round_half_up(cb, 1).alias("cost_burn"),
        flag.alias("flag"),
        round_half_up(_floored_over("cost", "budget_total"), 0).alias("overspend_cost"),
        round_half_up(_floored_over("worked_hours", "budgeted_hours"), 1).alias("overspend_hours"),
        F.coalesce("_dom", F.lit("(no type)")).alias("service_type"),
        F.coalesce("_pp", F.lit(False)).alias("is_contingent"),
        "is_open",
        "is_pso",
        hb.alias("hours_burn_raw"),
        "delivered_on",
    )


def flag_distribution(ob: DataFrame) -> DataFrame:
    """Exactly one row per flag with its budget count (0 when none)."""
    counts = units.group(ob).agg(*[F.count_if(F.col("flag") == f).alias(f) for f in FLAGS])
    return counts.unpivot(units.keys(ob), list(FLAGS), "flag", "budgets")


def service_type_overbudget(ob: DataFrame) -> DataFrame:
    """Per dominant type, excluding prepaid clients and budgets of 2 hours or less."""
    rows = ob.where(~F.col("is_contingent") & (F.col("budgeted_hours") > 2))
    g = units.group(rows, "service_type").agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("flag") == "RED").alias("red"),
        F.count_if(F.col("flag") == "AMBER").alias("amber"),
        F.coalesce(fsum("overspend_cost"), F.lit(0.0)).alias("overspend_cost"),
        F.coalesce(fsum("overspend_hours"), F.lit(0.0)).alias("overspend_hours"),
        (fsum("hours_burn") / F.count("hours_burn")).alias("mean_hours_burn"),
        F.coalesce(fsum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return units.pick(
        g,
        "service_type",
        "deals",
        "red",
        "amber",
        "overspend_cost",
        "overspend_hours",
        "mean_hours_burn",
        "revenue",
        round_half_up(F.col("red") / F.col("deals") * F.lit(100.0), 1).alias("pct_red"),
        round_half_up((F.col("red") + F.col("amber")) / F.col("deals") * F.lit(100.0), 1).alias("pct_red_amber"),
    )


def worst_overruns(ob: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` RED budgets with the highest hours burn (nulls last)."""
    top = top_k(ob.where(F.col("flag") == "RED"), k, F.col("hours_burn_raw").desc_nulls_last(), F.col("deal_id").asc())
    return units.pick(
        top,
        F.col("rank").cast("int"), "deal_id", "deal_name", "hours_burn", "cost_burn", "overspend_hours", "overspend_cost"
    )


def near_budget_alerts(ob: DataFrame, k: int = 15) -> DataFrame:
    """Undelivered non-PSO budgets at 85 to 95 % hours burn: the ``k`` highest and a count of the rest."""
    rows = ob.where(
        F.col("delivered_on").isNull()
        & ~F.col("is_pso")
        & (F.col("budgeted_hours") > 2)
        & (F.col("worked_hours") > 0)
        & (F.col("hours_burn_raw") >= 85)
        & (F.col("hours_burn_raw") < 95)
    )
    rest = units.group(rows).agg(F.greatest(F.count("*") - k, F.lit(0)).cast("bigint").alias("rest"))
    top = units.beside(top_k(rows, k, F.col("hours_burn_raw").desc(), F.col("deal_id").asc()), rest)
    return units.pick(
        top,
        F.col("rank").cast("int"),
        "deal_id",
        "deal_name",
        "hours_burn",
        "budgeted_hours",
        "worked_hours",
        "rest",
    )


def scope_creep(ob: DataFrame, deal_monthly: DataFrame, start: str, end: str) -> DataFrame:
    """Budgets over 2 hours with worked hours that were active in the period; burn stays all-time."""
    active = units.pick(deal_monthly.where(F.col("month").between(start, end)), "deal_id")
    rows = units.join(ob.where((F.col("budgeted_hours") > 2) & (F.col("worked_hours") > 0)), active, "deal_id", "left_semi")
    return units.pick(rows, "deal_id", "deal_name", "budgeted_hours", "worked_hours", "hours_burn", "flag")
