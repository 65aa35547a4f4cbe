"""Dimension operators: current deals, the service dimension, dominant types, bookings.

Deals, services and bookings grow with the business, so none of these joins is
hinted as a broadcast; adaptive execution turns a join into a broadcast only
when the runtime size of a side is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import contains_any, minutes_to_hours, norm_name, to_currency, units

OWN_COMPANY = "our own agency"

SERVICE_COLUMNS = [
    "service_id",
    "pos",
    "name",
    "deal_id",
    "deal_name",
    "client_id",
    "client_name",
    "service_type",
    "billing_type_id",
    "unit_id",
    "billable",
    "budget_cap_enabled",
    "price_cents",
    "revenue_cents",
    "billable_minutes",
    "worked_minutes",
    "quantity",
    "is_live",
    "is_overspend_line",
]


def latest_snapshot(deals: DataFrame) -> DataFrame:
    """Rows of the newest snapshot date, one per deal: the lowest ``pos`` wins.

    The newest date is a scalar subquery, so on a store partitioned by snapshot
    date only the newest partition is read. Each business unit has a newest date of its own.
    """
    newest = units.group(deals).agg(F.max("snapshot_date").alias("_newest"))
    rows = units.beside(deals, newest).where("snapshot_date = _newest").drop("_newest")
    # Repeated rows within a snapshot may differ in nulls: keep the lowest pos,
    # and among equal pos the row that sorts first, so reruns pick the same row.
    w = units.window(deals, "deal_id").orderBy(
        F.col("pos").asc(), F.col("revenue").asc_nulls_last(), F.col("name").asc_nulls_last()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_deals(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Newest deal snapshot with money in currency, hours, and the budget predicates."""
    d = latest_snapshot(deals)
    own = units.pick(
        companies, "company_id", (norm_name("name") == F.lit(OWN_COMPANY)).alias("_own")
    )
    d = units.join(d, own, "company_id", "left")
    name_low = F.lower(F.col("name"))
    return units.pick(
        d,
        "deal_id",
        "snapshot_date",
        "name",
        "company_id",
        "project_id",
        "budget",
        "deal_type_id",
        to_currency("budget_total").alias("budget_total"),
        to_currency("revenue").alias("revenue"),
        to_currency("cost").alias("cost"),
        to_currency("invoiced").alias("invoiced"),
        minutes_to_hours("budgeted_time").alias("budgeted_hours"),
        minutes_to_hours("worked_time").alias("worked_hours"),
        "days_since_last_activity",
        "delivered_on",
        F.to_date("closed_at").alias("closed_date"),
        F.coalesce(F.col("budget") & (F.col("deal_type_id") == 2), F.lit(False)).alias(
            "is_client_budget"
        ),
        (F.col("closed_at").isNull() & F.col("delivered_on").isNull()).alias("is_open"),
        F.coalesce(name_low.contains("ongoing") | name_low.contains("contingent"), F.lit(False)).alias(
            "is_retainer"
        ),
        F.coalesce(name_low.contains("pso"), F.lit(False)).alias("is_pso"),
        F.coalesce(F.col("_own"), F.lit(False)).alias("is_own"),
    )


def deal_client(current: DataFrame, companies: DataFrame) -> DataFrame:
    comp = units.pick(
        companies,
        F.col("company_id").alias("_company_id"),
        F.col("name").alias("client_name"),
        F.lit(True).alias("_found"),
    )
    closed_on = F.when(F.col("is_client_budget"), F.col("closed_date")).alias("budget_closed_on")
    deals = units.pick(current, "deal_id", F.col("name").alias("deal_name"), "company_id", closed_on)
    return units.pick(
        units.join(deals, comp, F.col("company_id") == F.col("_company_id"), "left"),
        "deal_id",
        "deal_name",
        F.when(F.col("_found"), F.col("company_id")).alias("client_id"),
        "client_name",
        "budget_closed_on",
    )


def service_dim(
    services: DataFrame, service_types: DataFrame, current: DataFrame, companies: DataFrame
) -> DataFrame:
    """One row per service: type name, current deal and client, billing codes and flags.

    Beside the published columns it has the closing day of the client budget it belongs to.
    """
    types = units.pick(service_types, "service_type_id", F.col("name").alias("service_type"))
    deals = deal_client(current, companies).withColumnRenamed("deal_id", "_deal_id")
    s = units.join(services, types, "service_type_id", "left")
    s = units.join(s, deals, F.col("deal_id") == F.col("_deal_id"), "left")
    return units.pick(
        s,
        "service_id",
        "pos",
        "name",
        F.col("_deal_id").alias("deal_id"),
        "deal_name",
        "client_id",
        "client_name",
        "service_type",
        "billing_type_id",
        "unit_id",
        "billable",
        "budget_cap_enabled",
        F.coalesce("price", F.lit(0)).alias("price_cents"),
        F.coalesce("revenue", F.lit(0)).alias("revenue_cents"),
        F.coalesce("billable_time", F.lit(0)).alias("billable_minutes"),
        F.col("worked_time").alias("worked_minutes"),
        "quantity",
        F.col("deleted_at").isNull().alias("is_live"),
        contains_any("name", ["overspend", "overspent"]).alias("is_overspend_line"),
        "budget_closed_on",
    )


def dominant_service_type(services: DataFrame, service_types: DataFrame) -> DataFrame:
    """Most frequent non-empty type name among a deal's services; ties go to the type seen first.

    Counting is a partial aggregate per (deal, type), so a deal with very many
    services never lands whole in one task; the ranking window then sees only
    one row per type of a deal.
    """
    named = service_types.where(F.col("name").isNotNull() & (F.col("name") != ""))
    types = units.pick(named, "service_type_id", F.col("name").alias("service_type"))
    rows = units.join(services.where(F.col("deal_id").isNotNull()), types, "service_type_id")
    counts = units.group(rows, "deal_id", "service_type").agg(
        F.count("*").alias("n_services"), F.min("pos").alias("first_pos")
    )
    w = units.window(counts, "deal_id").orderBy(
        F.col("n_services").desc(), F.col("first_pos").asc(), F.col("service_type").asc()
    )
    first = counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return units.pick(first, "deal_id", "service_type", "n_services")


def clean_bookings(bookings: DataFrame, deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Bookings with hours and the client reached through the booking's project.

    A project maps to the lowest-pos deal of the newest snapshot that carries it.
    """
    w = units.window(deals, "project_id").orderBy(F.col("pos").asc(), F.col("deal_id").asc())
    proj = (
        latest_snapshot(deals)
        .where(F.col("project_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
    )
    comp = units.pick(companies, F.col("company_id").alias("client_id"), F.col("name").alias("client_name"))
    b = units.join(bookings, units.pick(proj, "project_id", F.col("company_id").alias("_company_id")), "project_id", "left")
    b = units.join(b, comp, F.col("_company_id") == F.col("client_id"), "left")
    return units.pick(
        b,
        "booking_id",
        "person_id",
        "service_id",
        "project_id",
        "started_on",
        "ended_on",
        (F.coalesce("time", F.lit(0)) / F.lit(60.0)).alias("booking_hours"),
        (F.coalesce("total_time", F.lit(0)) / F.lit(60.0)).alias("total_hours"),
        "client_id",
        "client_name",
    )
