"""Data-quality audits: entry hygiene, budget set-up, PSO health and lifecycle problems.

Per-deal checks are grouped aggregates over the service dimension (``bool_or``,
``count_if``, ``min`` of a struct), so they never gather a deal's services into
one list; entry-level audits are grouped aggregates over the enriched entries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions import contains_any, fsum, ratio, round_half_up, units
from servicelens.operators.ranking import top_k

log = logging.getLogger(__name__)

OVERSPEND_ENTRY_WORDS = ("overspend", "overrun", "over budget", "extra")
WRONG_BILLING_WORDS = ("overspend", "overspent", "over spend", "out of scope", "out-of-scope", "oos")


def _pct1(n, d) -> F.Column:
    return round_half_up(F.when(d == 0, F.lit(0.0)).otherwise(ratio(n, d) * F.lit(100.0)), 1)


def _not_type3(c="billing_type_id") -> F.Column:
    return ~F.coalesce(F.col(c) == 3, F.lit(False))


# ---- table checks -----------------------------------------------------------

DURATION_COLUMNS = {
    "time_entries": ("time", "billable_time"),
    "services": ("billable_time", "worked_time"),
    "deals": ("budgeted_time", "worked_time"),
    "bookings": ("time", "total_time"),
}


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """One row: row count, repeated first-column values, negative durations, emptiness."""
    first = df.columns[0]
    neg = F.lit(False)
    for c in DURATION_COLUMNS.get(name, ()):
        neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(F.col(first))).alias("duplicate_ids"),
        F.count_if(neg).alias("negative_times"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "duplicate_ids",
        "negative_times",
        (F.col("row_count") == 0).alias("is_empty"),
    )


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        v = validate_table(df, name)
        out = v if out is None else out.unionByName(v)
    return out


def report_validation(spark: SparkSession, findings: DataFrame) -> DataFrame:
    """Log every finding as a warning and hand back the (one row per table) result.

    The result holds one row per checked table, so it is small by construction.
    """
    rows = findings.collect()
    for r in rows:
        if r.is_empty:
            log.warning("%s: table is empty", r.table_name)
        if r.duplicate_ids:
            log.warning("%s: %d repeated ids", r.table_name, r.duplicate_ids)
        if r.negative_times:
            log.warning("%s: %d rows with negative durations", r.table_name, r.negative_times)
    return spark.createDataFrame(rows, findings.schema)


# ---- entry hygiene -------------------------------------------------------------

def entry_hygiene(te: DataFrame) -> DataFrame:
    """One row: entries, and count and % with no note, zero hours, no approval, no type."""
    n = F.count("*")
    g = units.group(te).agg(
        n.alias("entries"),
        F.count_if(~F.col("has_note")).alias("no_note"),
        F.count_if(F.col("hours") == 0).alias("zero_hours"),
        F.count_if(~F.coalesce(F.col("approved"), F.lit(False))).alias("unapproved"),
        F.count_if(F.col("service_type").isNull()).alias("no_type"),
    )
    e = F.col("entries")
    return units.pick(
        g,
        "entries",
        "no_note",
        _pct1(F.col("no_note"), e).alias("no_note_pct"),
        "zero_hours",
        _pct1(F.col("zero_hours"), e).alias("zero_hours_pct"),
        "unapproved",
        _pct1(F.col("unapproved"), e).alias("unapproved_pct"),
        "no_type",
        _pct1(F.col("no_type"), e).alias("no_type_pct"),
    )


def hygiene_monthly(te: DataFrame) -> DataFrame:
    """Per month: note compliance over all entries and over entries with hours."""
    nz = F.col("hours") > 0
    g = units.group(te.where(F.col("month").isNotNull()), "month").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("has_note")).alias("with_note"),
        F.count_if(nz).alias("entries_nonzero"),
        F.count_if(nz & F.col("has_note")).alias("with_note_nonzero"),
    )
    return units.pick(
        g,
        "month",
        "entries",
        "with_note",
        _pct1(F.col("with_note"), F.col("entries")).alias("note_pct"),
        "entries_nonzero",
        "with_note_nonzero",
        _pct1(F.col("with_note_nonzero"), F.col("entries_nonzero")).alias("note_pct_nonzero"),
    )


def hygiene_person(te: DataFrame) -> DataFrame:
    """Per person and team: entries, missing notes, note %, zero-hour and unapproved entries."""
    counts = {
        "entries": F.count("*"),
        "missing_notes": F.count_if(~F.col("has_note")),
        "zero_hours": F.count_if(F.col("hours") == 0),
        "unapproved": F.count_if(~F.coalesce(F.col("approved"), F.lit(False))),
    }
    # Counted per name first: the greatest name takes a sort, which then has few rows.
    named = units.group(te.where(F.col("person_id").isNotNull()), "person_id", "team", "person_name").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    g = units.group(named, "person_id", "team").agg(
        F.max("person_name").alias("person_name"), *(F.sum(name).alias(name) for name in counts)
    )
    return units.pick(
        g,
        "person_id",
        "person_name",
        "team",
        "entries",
        "missing_notes",
        _pct1(F.col("entries") - F.col("missing_notes"), F.col("entries")).alias("note_pct"),
        "zero_hours",
        "unapproved",
    )


def person_scorecard(te: DataFrame) -> DataFrame:
    """Per person, team and month: note compliance on entries with hours, H, B, util, mean note %."""
    nz = F.col("hours") > 0
    g = (
        units.group(te.where(F.col("person_id").isNotNull() & F.col("month").isNotNull()), "person_id", "team", "month")
        .agg(
            F.count_if(nz).alias("entries_nonzero"),
            F.count_if(nz & F.col("has_note")).alias("with_note"),
            (F.sum("minutes") / F.lit(60.0)).alias("hours"),
            (F.sum("billable_minutes") / F.lit(60.0)).alias("billable_hours"),
        )
        .withColumns(
            {
                "note_pct": _pct1(F.col("with_note"), F.col("entries_nonzero")),
                "util": _pct1(F.col("billable_hours"), F.col("hours")),
            }
        )
    )
    mean = units.group(g, "person_id").agg((fsum("note_pct") / F.count("*")).alias("mean_note_pct"))
    return units.pick(
        units.join(g, mean, "person_id"),
        "person_id",
        "team",
        "month",
        "entries_nonzero",
        "with_note",
        "note_pct",
        "hours",
        "billable_hours",
        "util",
        "mean_note_pct",
    )


def overspend_entries(te: DataFrame, k: int = 10) -> DataFrame:
    """Time on non-billable overspend services: a total row and the ``k`` deals with most hours."""
    rows = te.where(
        (F.col("billing_type_id") == 3) & contains_any("service_name", OVERSPEND_ENTRY_WORDS)
    )
    measures = [
        F.count("*").alias("entries"),
        (F.sum("minutes") / F.lit(60.0)).alias("hours"),
        F.coalesce(fsum("work_cost"), F.lit(0.0)).alias("cost"),
    ]
    total = units.pick(
        units.group(rows).agg(*measures),
        F.lit("total").alias("scope"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("deal_id"),
        F.lit(None).cast("string").alias("deal_name"),
        "entries",
        "hours",
        "cost",
    )
    per_deal = units.group(rows.where(F.col("deal_id").isNotNull()), "deal_id").agg(
        F.max("deal_name").alias("deal_name"), *measures
    )
    order = [F.col("hours").desc(), F.col("deal_id").asc()]
    top = units.pick(
        top_k(per_deal, k, *order),
        F.lit("deal").alias("scope"),
        F.col("rank").cast("int"),
        "deal_id",
        "deal_name",
        "entries",
        "hours",
        "cost",
    )
    return total.unionByName(top)


def missing_service_type(te: DataFrame) -> DataFrame:
    """Per deal: entries on services with no type, and their hours (r1)."""
    rows = te.where(F.col("service_type").isNull() & F.col("deal_id").isNotNull())
    return units.group(rows, "deal_id").agg(
        F.max("deal_name").alias("deal_name"),
        F.count("*").alias("entries"),
        round_half_up(F.sum("minutes") / F.lit(60.0), 1).alias("hours"),
    )


# ---- budget audits -----------------------------------------------------------------

def _open_client_budgets(current: DataFrame) -> DataFrame:
    return current.where(F.col("is_client_budget") & F.col("is_open"))


def budget_audit(current: DataFrame) -> DataFrame:
    """Open client budgets with no budget set, or a placeholder of ≤ 2 h already past 10 worked hours."""
    bh = F.coalesce("budgeted_hours", F.lit(0.0))
    bt = F.coalesce("budget_total", F.lit(0.0))
    wh = F.coalesce("worked_hours", F.lit(0.0))
    issue = (
        F.when((bh == 0) & (bt == 0) & ~F.col("is_retainer"), F.lit("no_budget"))
        .when((bh > 0) & (bh <= 2) & (wh > 10), F.lit("placeholder"))
    )
    return units.pick(
        _open_client_budgets(current),
        "deal_id",
        F.col("name").alias("deal_name"),
        "company_id",
        issue.alias("issue"),
        bh.alias("budgeted_hours"),
        wh.alias("worked_hours"),
    ).where(F.col("issue").isNotNull())


def service_flags(service_dim: DataFrame) -> DataFrame:
    """Per deal: service counts and overspend-line flags used by the PSO and overspend audits."""
    ovs = F.col("is_overspend_line")
    cap_value = F.col("quantity") * F.col("price_cents")
    capped = (
        F.coalesce(F.col("budget_cap_enabled"), F.lit(False))
        & (cap_value > 0)
        & (F.col("revenue_cents") >= F.lit(0.9) * cap_value)
    )
    cap_pct = round_half_up(F.col("revenue_cents") / cap_value * F.lit(100.0), 1)
    return units.group(service_dim.where(F.col("deal_id").isNotNull()), "deal_id").agg(
        F.count_if(F.col("is_live")).alias("live_services"),
        F.bool_or(ovs).alias("has_overspend"),
        F.bool_or(ovs & (F.col("billing_type_id") == 3)).alias("has_nonbillable_overspend"),
        F.bool_or(ovs & _not_type3()).alias("overspend_billable"),
        F.bool_or(
            F.coalesce(F.col("billable"), F.lit(False)) & (F.col("billing_type_id") == 2)
        ).alias("has_billable_tm"),
        F.min(F.when(capped, F.struct(F.col("pos"), cap_pct.alias("pct")))).alias("_cap"),
    )


def pso_health(current: DataFrame, service_dim: DataFrame, deal_monthly: DataFrame) -> DataFrame:
    """PSO budgets: burn, ordered issue list, severity, close date and active span."""
    pso = current.where(F.col("is_client_budget") & F.col("is_pso"))
    flags = service_flags(service_dim)
    span = units.pick(deal_monthly, "deal_id", "first_month", "last_month")
    span = span.dropDuplicates([*units.keys(span), "deal_id"])
    d = units.join(units.join(pso, flags, "deal_id", "left"), span, "deal_id", "left")
    bh = F.coalesce("budgeted_hours", F.lit(0.0))
    wh = F.coalesce("worked_hours", F.lit(0.0))
    burn = (
        F.when((bh == 0) & (wh > 0), F.lit(999.9))
        .when(bh == 0, F.lit(0.0))
        .otherwise(round_half_up(wh / bh * F.lit(100.0), 1))
    )
    live = F.coalesce("live_services", F.lit(0))
    issues = F.array_compact(
        F.array(
            F.when((bh == 0) & (wh > 0), F.lit("no_budget_set")),
            F.when(~F.coalesce("has_overspend", F.lit(False)), F.lit("missing_overspend")),
            F.when(live != 2, F.format_string("wrong_svc_count (%d)", live)),
            F.when(F.coalesce("overspend_billable", F.lit(False)), F.lit("overspend_billable")),
            F.when(burn > 100, F.lit("overbudget")),
            F.when(
                F.col("_cap").isNotNull(),
                F.format_string("cap_hit (%.1f%%)", F.col("_cap.pct")),
            ),
        )
    )
    d = d.withColumns({"_issues": issues, "burn": burn})
    n = F.size("_issues")
    severity = (
        F.when(F.array_contains("_issues", "overspend_billable"), F.lit("critical"))
        .when(n > 0, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return units.pick(
        d,
        "deal_id",
        F.col("name").alias("deal_name"),
        "burn",
        F.array_join("_issues", ", ").alias("issues"),
        n.cast("int").alias("issue_count"),
        severity.alias("severity"),
        "closed_date",
        "first_month",
        "last_month",
    )


def missing_overspend(current: DataFrame, service_dim: DataFrame) -> DataFrame:
    """Open non-PSO, non-retainer, external client budgets with billable T&M work and no
    non-billable overspend line."""
    deals = _open_client_budgets(current).where(~F.col("is_pso") & ~F.col("is_retainer") & ~F.col("is_own"))
    flags = service_flags(service_dim).where(
        F.col("has_billable_tm") & ~F.col("has_nonbillable_overspend")
    )
    d = units.join(deals, flags, "deal_id", "inner")
    return units.pick(
        d,
        "deal_id",
        F.col("name").alias("deal_name"),
        "company_id",
        F.when(F.col("has_overspend"), F.lit("overspend_billable")).otherwise(F.lit("missing")).alias("issue"),
        F.col("live_services").cast("bigint").alias("live_services"),
    )


def closed_with_activity(te: DataFrame) -> DataFrame:
    """Client budgets with entries dated after their closing day.

    Entries carry that day, so the late ones are picked out before anything is joined or added up.
    """
    late = te.where(F.col("entry_date") > F.col("budget_closed_on"))
    return units.group(late, "deal_id", "deal_name", F.col("budget_closed_on").alias("closed_date")).agg(
        round_half_up(F.sum("minutes") / F.lit(60.0), 1).alias("hours"),
        F.count("*").alias("entries"),
        round_half_up(F.coalesce(fsum("entry_revenue"), F.lit(0.0)), 0).alias("revenue"),
        F.max("entry_date").alias("last_date"),
    )


def stale_budgets(current: DataFrame) -> DataFrame:
    """Open external client budgets with worked time and over 30 idle days, graded."""
    rows = _open_client_budgets(current).where(
        ~F.col("is_retainer")
        & ~F.col("is_own")
        & (F.col("worked_hours") > 0)
        & (F.col("days_since_last_activity") > 30)
    )
    burn = F.when(
        F.coalesce(F.col("budgeted_hours"), F.lit(0.0)) == 0, F.lit(0.0)
    ).otherwise(round_half_up(F.col("worked_hours") / F.col("budgeted_hours") * F.lit(100.0), 1))
    days = F.col("days_since_last_activity")
    rows = rows.withColumn("burn", burn)
    severity = (
        F.when((F.col("burn") > 90) & (days > 60), F.lit("critical"))
        .when((F.col("burn") > 70) | (days > 90), F.lit("warning"))
        .otherwise(F.lit("info"))
    )
    return units.pick(
        rows,
        "deal_id",
        F.col("name").alias("deal_name"),
        "company_id",
        days.alias("days_inactive"),
        "worked_hours",
        "burn",
        severity.alias("severity"),
    )


def _live_services_of_open_budgets(current: DataFrame, service_dim: DataFrame) -> DataFrame:
    open_ids = units.pick(_open_client_budgets(current), "deal_id")
    return units.join(service_dim.where(F.col("is_live")), open_ids, "deal_id", "left_semi")


def wrong_unit_services(current: DataFrame, service_dim: DataFrame) -> DataFrame:
    """Live T&M services of open client budgets measured in pieces."""
    s = _live_services_of_open_budgets(current, service_dim).where(
        (F.col("billing_type_id") == 2) & (F.col("unit_id") == 2)
    )
    return units.pick(s, "service_id", F.col("name").alias("service_name"), "deal_id", "deal_name", "price_cents")


def wrong_billing_services(current: DataFrame, service_dim: DataFrame) -> DataFrame:
    """Live services of open client budgets named as overspend or out-of-scope work but billable."""
    s = _live_services_of_open_budgets(current, service_dim).where(
        _not_type3() & contains_any("name", WRONG_BILLING_WORDS)
    )
    billing = (
        F.when(F.col("billing_type_id") == 1, F.lit("fixed"))
        .when(F.col("billing_type_id") == 2, F.lit("T&M"))
        .otherwise(F.lit("unknown"))
    )
    return units.pick(s, "service_id", F.col("name").alias("service_name"), "deal_id", "deal_name", billing.alias("billing"))


def lifecycle_issues(closed: DataFrame, stale: DataFrame, missing: DataFrame) -> DataFrame:
    """Tagged union of closed-with-activity, stale and missing-overspend rows."""
    a = units.pick(
        closed,
        F.lit("closed_with_activity").alias("issue_type"), "deal_id", "deal_name", "hours", "entries", "last_date"
    )
    b = units.pick(stale, F.lit("stale").alias("issue_type"), "deal_id", "deal_name", "days_inactive", "burn", "severity")
    c = units.pick(
        missing,
        F.lit("missing_overspend").alias("issue_type"), "deal_id", "deal_name", "issue", "live_services"
    )
    u = a.unionByName(b, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    return units.pick(
        u,
        "issue_type",
        "deal_id",
        "deal_name",
        F.col("hours").cast("double"),
        F.col("entries").cast("bigint"),
        F.col("last_date").cast("date"),
        F.col("days_inactive").cast("bigint"),
        F.col("burn").cast("double"),
        F.col("severity").cast("string"),
        F.col("issue").cast("string"),
        F.col("live_services").cast("bigint"),
    )


def pso_economics(pso: DataFrame, current: DataFrame) -> DataFrame:
    """PSO programme: active and closed counts with overruns, revenue over cost, free hours, lost revenue."""
    budgets = units.pick(current, "deal_id", "is_open", "revenue", "cost", "worked_hours", "budgeted_hours")
    d = units.join(units.pick(pso, "deal_id", "issues"), budgets, "deal_id")
    over = F.coalesce(F.col("issues").contains("overbudget"), F.lit(False))
    wh = F.coalesce("worked_hours", F.lit(0.0))
    bh = F.coalesce("budgeted_hours", F.lit(0.0))
    g = units.group(d).agg(
        F.count_if(F.col("is_open")).alias("active"),
        F.count_if(F.col("is_open") & over).alias("active_over"),
        F.count_if(~F.col("is_open")).alias("closed"),
        F.count_if(~F.col("is_open") & over).alias("closed_over"),
        F.coalesce(fsum(F.coalesce("revenue", F.lit(0.0))), F.lit(0.0)).alias("_rev"),
        F.coalesce(fsum(F.coalesce("cost", F.lit(0.0))), F.lit(0.0)).alias("_cost"),
        F.coalesce(fsum(F.when(over, F.greatest(wh - bh, F.lit(0.0)))), F.lit(0.0)).alias("free_hours"),
        F.coalesce(fsum(wh), F.lit(0.0)).alias("_worked"),
    )
    return units.pick(
        g,
        "active",
        "active_over",
        "closed",
        "closed_over",
        ratio("_rev", "_cost").alias("revenue_cost_ratio"),
        "free_hours",
        ratio(F.col("free_hours") * F.col("_rev"), F.col("_worked")).alias("lost_revenue"),
    )



def data_health_summary(
    hygiene: DataFrame,
    budget_issues: DataFrame,
    pso: DataFrame,
    missing: DataFrame,
    closed: DataFrame,
    stale: DataFrame,
    ob: DataFrame,
) -> DataFrame:
    """One row of headline data-quality figures; each audit is read once, for one subquery of several counts."""
    out = units.pick(hygiene, "entries", "no_note_pct", "zero_hours", "unapproved", "no_type")

    every, severity, flag = F.lit(True), F.col("severity"), F.col("flag")
    parts = [
        (budget_issues, {"no_budget": F.col("issue") == "no_budget", "placeholder": F.col("issue") == "placeholder"}),
        (pso, {"pso_total": every, "pso_critical": severity == "critical", "pso_warning": severity == "warning"}),
        (missing, {"missing_overspend": every}),
        (closed, {"closed_with_activity": every}),
        (stale, {"stale_total": every, "stale_critical": severity == "critical"}),
        (ob, {"red": flag == "RED", "real_red": (flag == "RED") & (F.col("budgeted_hours") > 2),
              "amber": flag == "AMBER", "green": flag == "GREEN"}),
    ]
    for df, conditions in parts:
        counts = F.struct(*[F.count_if(c).alias(name) for name, c in conditions.items()])
        out = units.beside(out, units.group(df).agg(counts.alias("_counts")))
        # A business unit without rows in an audit has no counts there.
        out = out.withColumns({name: F.coalesce(f"_counts.{name}", F.lit(0)) for name in conditions}).drop("_counts")
    return out
