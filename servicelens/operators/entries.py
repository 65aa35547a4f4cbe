"""Time-entry cleaning and enrichment: the fact table every report starts from.

Order of the steps: clean minutes and money, attach the service dimension
(deal, client, type, price), name the person and their team, price T&M work,
then replace the cost of flat-paid people with their share of a monthly amount.

All of this is linear in the time and money of entries that share a person, service and
month. The monthly reports therefore start from ``monthly_effort``, which adds up such
entries first and labels the far fewer sums in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions import display_name, has_text, month_key, to_currency, units

ENRICHED_COLUMNS = [
    "entry_id",
    "person_id",
    "person_name",
    "team",
    "service_id",
    "deal_id",
    "deal_name",
    "client_id",
    "client_name",
    "service_type",
    "billing_type_id",
    "price_cents",
    "entry_date",
    "month",
    "minutes",
    "billable_minutes",
    "hours",
    "billable_hours",
    "is_billable",
    "has_note",
    "approved",
    "cost",
    "work_cost",
    "overhead_cost",
    "entry_revenue",
]

EFFORT_COLUMNS = [
    "person_id",
    "person_name",
    "team",
    "service_id",
    "deal_id",
    "deal_name",
    "client_id",
    "client_name",
    "service_type",
    "billing_type_id",
    "month",
    "entries",
    "minutes",
    "billable_minutes",
    "hours",
    "billable_hours",
    "cost",
    "work_cost",
    "entry_revenue",
]


def clean_time_entries(raw: DataFrame) -> DataFrame:
    """Minutes (null as 0), hours, billability, month, note flag and money in currency."""
    minutes = F.coalesce(F.col("time"), F.lit(0))
    billable = F.coalesce(F.col("billable_time"), F.lit(0))
    return units.pick(
        raw,
        "entry_id",
        "person_id",
        "service_id",
        "entry_date",
        month_key("entry_date").alias("month"),
        minutes.alias("minutes"),
        billable.alias("billable_minutes"),
        (minutes / F.lit(60.0)).alias("hours"),
        (billable / F.lit(60.0)).alias("billable_hours"),
        (billable > 0).alias("is_billable"),
        has_text("note").alias("has_note"),
        "note",
        "approved",
        "created_at",
        to_currency("cost").alias("cost"),
        to_currency("work_cost").alias("work_cost"),
        to_currency("overhead_cost").alias("overhead_cost"),
    )


def team_of_person(teams: DataFrame) -> DataFrame:
    """person_id → team: the greatest-pos team listing the person; a nameless team is 'Unknown'."""
    members = units.pick(
        teams,
        "pos",
        "team_id",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("team"),
        F.explode("members").alias("person_id"),
    ).where(F.col("person_id").isNotNull())
    return units.group(members, "person_id").agg(
        F.max(F.struct("pos", "team_id", "team")).getField("team").alias("team")
    )


def entry_revenue(billing_type_id, billable_minutes, price_cents):
    """T&M entries earn billable minutes × hourly price in cents / 6000; all others 0."""
    return F.when(
        F.col(billing_type_id) == 2,
        (F.col(billable_minutes) * F.col(price_cents)) / F.lit(6000.0),
    ).otherwise(F.lit(0.0))


def flat_month_hours(clean: DataFrame, flat_costs: DataFrame) -> DataFrame:
    """(person, month) hours and monthly amount of flat-paid people, from the cleaned entries.

    A grouped aggregate over just those people: it combines map-side, so a
    person with a very large share of entries never lands whole in one task.
    """
    flat = units.pick(flat_costs.where(F.col("monthly_cents").isNotNull()), "person_id", "monthly_cents")
    sums = units.group(units.join(clean, flat, "person_id", "left_semi"), "person_id", "month").agg(
        F.sum("minutes").alias("_month_minutes")
    )
    return units.pick(
        units.join(sums, flat, "person_id"),
        F.col("person_id").alias("_fp"),
        F.col("month").alias("_fm"),
        "monthly_cents",
        (F.col("_month_minutes") / F.lit(60.0)).alias("_month_hours"),
    )


def flat_cost_override(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Flat-paid people: cost = work_cost = monthly amount × entry hours / their hours that month.

    ``totals`` comes from :func:`flat_month_hours`; it is joined back on
    (person, month) instead of using a window over the fact table. A month
    total of 0 counts as 1.
    """
    joined = units.join(
        entries,
        totals,
        (F.col("person_id") == F.col("_fp")) & F.col("month").eqNullSafe(F.col("_fm")),
        "left",
    )
    denom = F.when(F.col("_month_hours") == 0, F.lit(1.0)).otherwise(F.col("_month_hours"))
    flat_cost = (F.col("monthly_cents") / F.lit(100.0)) * F.col("hours") / denom
    is_flat = F.col("_fp").isNotNull()
    return joined.withColumns(
        {
            "work_cost": F.when(is_flat, flat_cost).otherwise(F.col("work_cost")),
            "cost": F.when(is_flat, flat_cost).otherwise(F.col("cost")),
        }
    ).drop("_fp", "_fm", "monthly_cents", "_month_hours")


def enrich_entries(
    raw: DataFrame,
    service_dim: DataFrame,
    people: DataFrame,
    teams: DataFrame,
    flat_costs: DataFrame,
) -> DataFrame:
    """The enriched entry table: one row per input row, repeats kept.

    Keeps ``note``, ``created_at``, ``service_name`` and ``budget_closed_on`` beside the
    published columns for the review lists and audits that use them.
    """
    e = label_effort(clean_time_entries(raw), service_dim, people, teams, flat_costs)
    return units.pick(e, *ENRICHED_COLUMNS, "note", "created_at", "service_name", "budget_closed_on")


def monthly_effort(raw: DataFrame, *by: str) -> DataFrame:
    """Entries, minutes and costs per person, service and month, and per value of the columns ``by``."""
    return units.group(raw, "person_id", "service_id", month_key("entry_date").alias("month"), *by).agg(
        F.count("*").alias("entries"),
        F.sum(F.coalesce("time", F.lit(0))).alias("minutes"),
        F.sum(F.coalesce("billable_time", F.lit(0))).alias("billable_minutes"),
        to_currency(F.sum("cost")).alias("cost"),
        to_currency(F.sum("work_cost")).alias("work_cost"),
        F.max("created_at").alias("last_created_at"),
    ).withColumns({"hours": F.col("minutes") / F.lit(60.0), "billable_hours": F.col("billable_minutes") / F.lit(60.0)})


def label_effort(
    e: DataFrame, service_dim: DataFrame, people: DataFrame, teams: DataFrame, flat_costs: DataFrame
) -> DataFrame:
    """Adds deal, client, type, person, team, revenue and flat costs to cleaned entries or to their monthly sums."""
    return label_people(label_services(e, service_dim), people, teams, flat_month_hours(e, flat_costs))


def label_services(e: DataFrame, service_dim: DataFrame) -> DataFrame:
    """Adds deal, client, type, price and revenue."""
    svc = units.pick(
        service_dim,
        F.col("service_id").alias("_sid"),
        "deal_id",
        "deal_name",
        "client_id",
        "client_name",
        "service_type",
        "billing_type_id",
        F.col("price_cents").alias("_price"),
        F.col("name").alias("service_name"),
        "budget_closed_on",
    )
    # Hashing the services spares sorting the entries, which are many more.
    e = units.join(e, svc.hint("shuffle_hash"), F.col("service_id") == F.col("_sid"), "left")
    e = e.withColumn("price_cents", F.coalesce(F.col("_price"), F.lit(0).cast("bigint")))
    return e.withColumn("entry_revenue", entry_revenue("billing_type_id", "billable_minutes", "price_cents"))


def label_people(e: DataFrame, people: DataFrame, teams: DataFrame, flat_hours: DataFrame) -> DataFrame:
    """Adds person and team, and the costs of flat-paid people, whose hours come from :func:`flat_month_hours`."""
    names = units.pick(
        people,
        F.col("person_id").alias("_pid"),
        display_name("first_name", "last_name").alias("person_name"),
    )
    # Names and teams meet first, so that the entries are joined by person only once.
    team = team_of_person(teams).withColumnRenamed("person_id", "_tid")
    who = units.pick(
        units.join(names, team, F.col("_pid") == F.col("_tid"), "full"),
        F.coalesce("_pid", "_tid").alias("_pid"), "person_name", "team",
    )
    e = units.join(e, who, F.col("person_id") == F.col("_pid"), "left")
    e = e.withColumn("team", F.coalesce(F.col("team"), F.lit("Unassigned")))
    return flat_cost_override(e, flat_hours)


def people_effort(raw: DataFrame, service_dim: DataFrame) -> DataFrame:
    """Effort per person and month, for reports that ask for no more; :func:`label_people` labels it.

    Money is added up in whole cents, and revenue in minutes times price, which is exact and
    spares a decimal for each entry.
    """
    e = units.pick(
        raw,
        "person_id",
        "service_id",
        month_key("entry_date").alias("month"),
        F.coalesce("time", F.lit(0)).alias("minutes"),
        F.coalesce("billable_time", F.lit(0)).alias("billable_minutes"),
        "work_cost",
    )
    earned = F.when(F.col("billing_type_id") == 2, F.col("billable_minutes") * F.col("price_cents")).otherwise(F.lit(0))
    return units.group(label_services(e, service_dim), "person_id", "month").agg(
        F.count("*").alias("entries"),
        F.sum("minutes").alias("minutes"),
        F.sum("billable_minutes").alias("billable_minutes"),
        to_currency(F.sum("work_cost")).alias("work_cost"),
        (F.sum(earned) / F.lit(6000.0)).alias("entry_revenue"),
    ).withColumns({"hours": F.col("minutes") / F.lit(60.0), "cost": F.col("work_cost")})
