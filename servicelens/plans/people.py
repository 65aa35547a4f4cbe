"""Plan staff → people with logged time, and the company's blended targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import units
from servicelens.operators.matching import occurrences


def budget_people(plan_people: DataFrame, te: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Match informal plan names to people who logged time.

    Tiers: 1 exact name; 2 the person's name starts with the plan name's first
    word; 3 either name contains the other (tiers 2 and 3 ignore case). The
    lowest tier wins, then the alphabetically first name, then the smallest id.

    ``aliases`` (plan_name, person_name), when given, is consulted first: an
    alias naming a person with time matches as tier 0, and an alias whose
    person_name is null means the plan name is never matched.
    """
    plan = units.pick(
        plan_people.where(~F.col("is_new_hire")),
        "year",
        "row",
        F.col("name").alias("plan_name"),
        F.lower("name").alias("_plow"),
        F.lower(F.split(F.trim("name"), r"\s+").getItem(0)).alias("_first"),
        "billability_target",
        "rate_target",
    )
    known = te.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull())
    people = units.pick(known, "person_id", "person_name").distinct().withColumn("_low", F.lower("person_name"))

    def pairs(found: DataFrame, tier: int) -> DataFrame:
        return units.pick(found, "year", "row", F.lit(tier).alias("tier"), "person_name", "person_id")

    names = units.pick(plan, "year", "row", "plan_name", "_plow", "_first")
    found = pairs(units.join(names, people, F.col("plan_name") == F.col("person_name")), 1)
    found = found.unionByName(pairs(occurrences(people, "_low", names, "_first").where("at = 0"), 2))
    found = found.unionByName(pairs(occurrences(people, "_low", names, "_plow"), 3))
    found = found.unionByName(pairs(occurrences(names, "_plow", people, "_low"), 3))
    if aliases is not None:
        alias = units.pick(aliases, F.col("plan_name").alias("_alias_plan"), F.col("person_name").alias("_alias_person"))
        same = F.col("plan_name") == F.col("_alias_plan")
        blocked = units.join(names, alias.where(F.col("_alias_person").isNull()), same)
        named = units.join(names, alias.where(F.col("_alias_person").isNotNull()), same)
        found = found.unionByName(pairs(units.join(named, people, F.col("_alias_person") == F.col("person_name")), 0))
        found = units.join(found, blocked, ["year", "row"], "left_anti")
    best = units.group(found, "year", "row").agg(F.min(F.struct("tier", "person_name", "person_id")).alias("_b"))
    return units.pick(
        units.join(plan, best, ["year", "row"], "left"),
        "year",
        "row",
        "plan_name",
        F.col("_b.person_id").alias("person_id"),
        F.col("_b.person_name").alias("person_name"),
        F.col("_b.tier").alias("tier"),
        "billability_target",
        "rate_target",
    )


def blended_targets(budget_people_df: DataFrame, plan_people: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per plan year: rate-weighted target utilisation, target rate and target effective rate."""
    fallback_rate = settings.target_rate
    matched = budget_people_df.where(
        F.col("person_id").isNotNull() & F.col("billability_target").isNotNull()
    ).withColumn("_w", F.coalesce("rate_target", F.lit(fallback_rate)))
    util = units.group(matched, "year").agg(
        (F.try_divide(F.sum(F.col("_w") * F.col("billability_target")), F.sum("_w")) * F.lit(100.0)).alias(
            "_util"
        )
    )
    years = units.group(plan_people, "year").agg(F.max("budget_target_rate").alias("_rate"))
    out = units.join(years, util, "year", "left")
    target_util = F.coalesce("_util", F.lit(settings.fallback_util))
    target_rate = F.coalesce("_rate", F.lit(fallback_rate))
    return units.pick(
        out,
        F.col("year").cast("int").alias("year"),
        target_util.alias("target_util"),
        target_rate.alias("target_rate"),
        (target_util / F.lit(100.0) * target_rate).alias("target_eff"),
    )
