"""Recognized-revenue ledger feeds.

The upstream ledger arrives as one table with three pre-aggregated feeds
(``report`` = by_month, by_budget, by_service_type). Several records may share a
period and they add up; every fetched row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import parse_period, units


def _amount(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def ledger_by_month(reports: DataFrame) -> DataFrame:
    """Revenue, invoiced, cost and profit per calendar month (periods without /M dropped)."""
    rows = reports.where((F.col("report") == "by_month") & F.col("date_period").contains("/M"))
    return units.group(rows, parse_period("date_period").alias("month")).agg(
        (F.sum(_amount("total_recognized_revenue")) / F.lit(100.0)).alias("revenue"),
        (F.sum(_amount("total_invoiced")) / F.lit(100.0)).alias("invoiced"),
        (F.sum(_amount("total_cost")) / F.lit(100.0)).alias("cost"),
        (F.sum(_amount("total_recognized_profit")) / F.lit(100.0)).alias("profit"),
    )


def budget_id_of(record_id) -> F.Column:
    """Digits right after 'budget-' in a ledger record id; null when there are none."""
    digits = F.regexp_extract(record_id, r"budget-(\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def ledger_by_budget_raw(reports: DataFrame) -> DataFrame:
    """Recognized revenue and invoiced per budget id and month, unlabelled."""
    rows = units.pick(
        reports.where(F.col("report") == "by_budget"),
        budget_id_of(F.col("record_id")).alias("budget_id"),
        parse_period("date_period").alias("month"),
        "total_recognized_revenue",
        "total_invoiced",
    )
    rows = rows.where(F.col("budget_id").isNotNull() & F.col("month").isNotNull())
    return units.group(rows, "budget_id", "month").agg(
        (F.sum(_amount("total_recognized_revenue")) / F.lit(100.0)).alias("revenue"),
        (F.sum(_amount("total_invoiced")) / F.lit(100.0)).alias("invoiced"),
    )


def ledger_by_budget(reports: DataFrame, deal_client: DataFrame) -> DataFrame:
    """Per budget and month, labelled with the current deal's name and client.

    ``deal_client`` holds deal_id, deal_name, client_id (null when the company
    is unknown) and client_name for the newest deal snapshot.
    """
    labels = units.pick(deal_client, F.col("deal_id").alias("budget_id"), "deal_name", "client_id", "client_name")
    return units.pick(
        units.join(ledger_by_budget_raw(reports), labels, "budget_id", "left"),
        "budget_id", "month", "revenue", "invoiced", "deal_name", "client_id", "client_name"
    )


def ledger_by_service_type(reports: DataFrame, service_types: DataFrame) -> DataFrame:
    """Revenue and cost per service-type name and month.

    An id with no named type becomes 'id:<id>'; a row without a type '(no type)'.
    """
    rows = reports.where(
        (F.col("report") == "by_service_type") & F.col("date_period").contains("/M")
    )
    types = units.pick(service_types, F.col("service_type_id").alias("_tid"), F.col("name").alias("_tname"))
    rows = units.join(rows, types, F.col("service_type_id") == F.col("_tid"), "left")
    label = (
        F.when(F.col("service_type_id").isNull(), F.lit("(no type)"))
        .when(F.col("_tname").isNull(), F.concat(F.lit("id:"), F.col("service_type_id").cast("string")))
        .otherwise(F.col("_tname"))
    )
    return units.group(rows, label.alias("service_type"), parse_period("date_period").alias("month")).agg(
        (F.sum(_amount("total_recognized_revenue")) / F.lit(100.0)).alias("revenue"),
        (F.sum(_amount("total_cost")) / F.lit(100.0)).alias("cost"),
    )
