"""Named jobs: each takes a Spark session and the folder holding the input tables.

Every job builds a :class:`~servicelens.model.Model` over the tables under
``root`` and returns one lazy DataFrame (jobs that land or publish data write
first and return what they wrote). The functions are the public entry points of
the library; see the README for what each one answers.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.model import Model
from servicelens.functions import display_name, norm_name, units
from servicelens.operators import audits, boards, digest, history, intake, pages, period, planning, recognition, refresh
from servicelens.operators.entries import ENRICHED_COLUMNS, clean_time_entries, label_effort, monthly_effort
from servicelens.plans import pnl
from servicelens.plans import workbook
from servicelens.session import run_dir, shared_dir
from servicelens.sources import entry_store, store
from servicelens.sources.jsonapi import filter_extract
from servicelens.sql import views


def _model(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> Model:
    return Model(spark, root, settings)


def _report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> Model:
    """For reports that combine several marts: the effort behind them is stored, so the entries are read once."""
    return Model(spark, root, settings, store_effort=True)


# Reports made of people's monthly figures, company months and plans alone.
PEOPLE_REPORTS = ("financial_monthly", "people_monthly", "person_revenue", "person_period", "people_trend", "people_matrix",
                  "trajectory", "efficiency_frontier")


def _people_report(spark: SparkSession, root: str | dict[str, DataFrame], settings: Settings = DEFAULT) -> Model:
    """For ``PEOPLE_REPORTS``: stores sums per person and month, which are far fewer than those per service."""
    return Model(spark, root, settings, store_marts=True)


# ---- sources and dimensions ---------------------------------------------------

def enriched_entries(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every time entry cleaned, costed and labelled with deal, client, type and team."""
    return _model(spark, root, settings).te.select(*ENRICHED_COLUMNS)


def current_deals(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The newest deal snapshot, one row per deal, with money, hours and budget predicates."""
    return _model(spark, root, settings).current_deals


def service_dimension(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each service with its type, current deal and client, billing codes and flags."""
    return _model(spark, root, settings).service_dim


def dominant_service_type(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each deal's most frequent service type."""
    return _model(spark, root, settings).dominant_service_type


def ledger_by_month(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recognized revenue, invoiced, cost and profit per month from the ledger feed."""
    return _model(spark, root, settings).ledger_by_month


def ledger_by_budget(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recognized revenue and invoiced per budget and month, labelled with deal and client."""
    return _model(spark, root, settings).ledger_by_budget


def ledger_by_service_type(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recognized revenue and cost per service-type name and month."""
    return _model(spark, root, settings).ledger_by_service_type


def clean_bookings(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Planned bookings with hours and the client reached through the project."""
    return _model(spark, root, settings).clean_bookings


def table_validation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Emptiness, repeated ids and negative durations per fetched table, logged as warnings."""
    return audits.report_validation(spark, _model(spark, root, settings).table_validation())


SNAPSHOT_ENDPOINTS = ("time_entries", "services", "deals", "bookings", "revenue_reports")


def snapshot_store(spark: SparkSession, root: str, store_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Land the fetched tables in the dated store and list its partitions.

    Deals keep their own snapshot dates; the other endpoints are stored under
    the fetch day. Rerunning replaces only the partitions it writes.
    """
    m = _model(spark, root, settings)
    # One store for each input folder, so that no folder replaces another's days.
    target = store_dir or f"{shared_dir(spark)}/snapshot_store/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    t = m.tables
    fetch_day = m.settings.as_of
    for ep in SNAPSHOT_ENDPOINTS:
        df = t.read(ep)
        store.write_snapshot(df, target, ep, None if ep == "deals" else fetch_day)
    return store.store_inventory(spark, target, list(SNAPSHOT_ENDPOINTS))


# ---- base marts -----------------------------------------------------------------

def financial_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly hours, staff cost, ledger revenue and invoiced, margins and utilisation."""
    return _model(spark, root, settings).financial_monthly


def financial_totals(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """All-time and current-year revenue, cost and margin, and budget counts."""
    return _model(spark, root, settings).financial_totals


def people_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person and team: effort, cost, utilisation and cost per hour."""
    return _model(spark, root, settings).people_summary


def team_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per team: people, effort, cost, utilisation and cost per hour."""
    return _model(spark, root, settings).team_summary


def people_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person, team and month: effort, cost, entry revenue and utilisation."""
    return _model(spark, root, settings).people_monthly


def person_revenue(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recognized revenue allocated to people, reconciled to company revenue per month."""
    return _report(spark, root, settings).person_revenue.drop("cost")


def service_type_rates(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per service type: effort, cost, entry revenue and hourly rates."""
    return _model(spark, root, settings).service_type_rates


def service_type_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per service type and month: effort, cost and revenue preferring the type ledger."""
    return _model(spark, root, settings).service_type_monthly


def client_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per client: effort, people, deal revenue and cost, margins, rates and burning budgets."""
    return _model(spark, root, settings).client_report


def client_totals(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per client: recognized or deal revenue, margin, rates and the prepaid adjustment."""
    return _model(spark, root, settings).client_totals


def client_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per client and month: effort, cost and revenue preferring the recognized ledger."""
    return _model(spark, root, settings).client_monthly


def deal_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hours per deal and month with each deal's active span."""
    return _model(spark, root, settings).deal_monthly


def person_service_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person, service type and month: billable and non-billable hours."""
    return _model(spark, root, settings).person_service_monthly


def deals_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per deal and type: effort, with recognized revenue and invoiced split by billable share."""
    return _model(spark, root, settings).deals_summary


def overbudget(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Burn, flag, overspend, dominant type and prepaid flag per client budget."""
    return _model(spark, root, settings).overbudget


def flag_distribution(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Budgets per burn flag."""
    return _model(spark, root, settings).flag_distribution


def service_type_overbudget(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Budget burn per dominant service type."""
    return _model(spark, root, settings).service_type_overbudget


def rate_card_actions(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Uplift per price point of billable T&M services priced under the target rate."""
    return _model(spark, root, settings).rate_card_actions


def billability_entries(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Entries with hours but no billable time, for the billability review."""
    return _model(spark, root, settings).billability_entries


# ---- audits ----------------------------------------------------------------------

def entry_hygiene(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of entries with no note, zero hours, no approval or no service type."""
    return _model(spark, root, settings).entry_hygiene


def hygiene_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly note compliance over all entries and over entries with hours."""
    return _model(spark, root, settings).hygiene_monthly


def hygiene_person(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person and team: entries, missing notes, note percentage, zero-hour and unapproved entries."""
    return _model(spark, root, settings).hygiene_person


def person_scorecard(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person, team and month: note compliance on entries with hours, effort and utilisation."""
    return _model(spark, root, settings).person_scorecard


def overspend_entries(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Time booked on non-billable overspend services: totals and the ten deals with most hours."""
    return _model(spark, root, settings).overspend_entries


def budget_audit(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Open client budgets with no budget set, or a placeholder budget already past ten worked hours."""
    return _model(spark, root, settings).budget_audit


def missing_service_type(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per deal: entries logged on services with no service type."""
    return _model(spark, root, settings).missing_service_type


def pso_health(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Packaged onboarding budgets: burn, ordered issue list, severity and active span."""
    return _model(spark, root, settings).pso_health


def missing_overspend(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Open external budgets with billable T&M work but no non-billable overspend line."""
    return _model(spark, root, settings).missing_overspend


def closed_with_activity(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Time logged on client budgets after the day they were closed."""
    return _model(spark, root, settings).closed_with_activity


def stale_budgets(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Open budgets with worked time and no activity for over thirty days, graded."""
    return _model(spark, root, settings).stale_budgets


def wrong_unit_services(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live T&M services of open budgets measured in pieces instead of hours."""
    return _model(spark, root, settings).wrong_unit_services


def wrong_billing_services(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Live services of open budgets named as overspend or out-of-scope work but billable."""
    return _model(spark, root, settings).wrong_billing_services


def data_health_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row of headline data-quality figures across all audits and burn flags."""
    return _model(spark, root, settings).data_health_summary


def pso_economics(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Packaged onboarding programme: counts, overruns, revenue over cost, free hours, lost revenue."""
    return _model(spark, root, settings).pso_economics


def lifecycle_issues(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One list of closed-with-activity, stale and missing-overspend budgets."""
    return _model(spark, root, settings).lifecycle_issues


# ---- ranked lists -------------------------------------------------------------------

def worst_overruns(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The fifteen red budgets with the highest hours burn."""
    return _model(spark, root, settings).worst_overruns


def loss_making_clients(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """External clients with real effort that lose money, largest loss first."""
    return _model(spark, root, settings).loss_making_clients


def near_budget_alerts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Undelivered budgets burning 85 to 95 percent of their hours, and a count of the rest."""
    return _model(spark, root, settings).near_budget_alerts


def revenue_leaks(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clients whose effective rate is below their cost per hour or the target effective rate."""
    return _report(spark, root, settings).revenue_leaks


def executive_digest(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Inputs of the executive recap as (section, rank, entity, metric, value)."""
    m = _report(spark, root, settings)
    return digest.executive_digest(
        m.pnl_kpis, m.pnl_forecast, m.financial_monthly, m.people_monthly, m.service_period,
        m.overbudget_full, m.client_period, m.settings,
    )


# ---- period analytics -------------------------------------------------------------------

def scope_creep(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Budgets active in the period with real budgets and worked hours, with their all-time burn."""
    return _model(spark, root, settings).scope_creep


def person_period(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person over the period: utilisation, effective rate, margin and gaps to benchmarks."""
    return _people_report(spark, root, settings).person_period


def people_trend(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly and period utilisation, headcount and rates for all people against plan targets."""
    return _report(spark, root, settings).people_trend


def service_period(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per service type over the period: rates, margin and pooled benchmarks, internal types excluded."""
    return _model(spark, root, settings).service_period


def client_period(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per external client over the period: rates, margin, billable share and flags."""
    return _model(spark, root, settings).client_period


def people_matrix(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Person-by-month utilisation grid with a pooled row per month."""
    return _report(spark, root, settings).people_matrix


def service_trend(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Service-type-by-month effective rate with a pooled series."""
    return _model(spark, root, settings).service_trend


def service_matrix(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Service-type-by-month revenue grid with a total row, scaled within each month."""
    return _model(spark, root, settings).service_matrix


def billability_vs_target(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person with non-billable entries: share, billable percentage and gap to target."""
    return _model(spark, root, settings).billability_vs_target


def nonbillable_drilldown(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Non-billable hours from person to client and type to deal, with shares."""
    return _model(spark, root, settings).nonbillable_drilldown


def quadrants(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clients and service types in revenue-by-margin quadrants cut at the upper median."""
    return _model(spark, root, settings).quadrants


def time_sinks(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clients whose effective rate is below the company's pooled effective rate."""
    return _model(spark, root, settings).time_sinks


def client_deal_health(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each client's budgets flagged amber or red, beside period revenue."""
    return _model(spark, root, settings).client_deal_health


def overspend_impact(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per service type: overspend on active budgets priced at the type's effective rate."""
    return _model(spark, root, settings).overspend_impact


def trajectory(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person: first-to-last move of monthly utilisation and effective rate, with a verdict."""
    return _report(spark, root, settings).trajectory


def trajectory_density(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person: weighted density of monthly utilisation and rate points on a 41 by 41 grid."""
    return _report(spark, root, settings).trajectory_density


def margin_drivers(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Month-over-month change of utilisation, rate, cost and revenue, marked better or worse."""
    return _model(spark, root, settings).margin_drivers


def top_contributors(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per month: the service type and client with the highest revenue and their share."""
    return _model(spark, root, settings).top_contributors


def driver_scores(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each month's drivers scored against the period mean."""
    return _model(spark, root, settings).driver_scores


def revenue_pareto(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clients by period revenue with cumulative share and the 80 percent rank."""
    return _model(spark, root, settings).revenue_pareto


def efficiency_frontier(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """People on the utilisation-efficiency envelope."""
    return _report(spark, root, settings).efficiency_frontier


def filter_domains(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Values the dashboard filters offer: teams and the latest month with data."""
    return digest.filter_domains(_model(spark, root, settings).te)


# ---- plans, P&L, forecasts and variance ------------------------------------------------------

def plan_budget_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly plan figures per plan year; unexpected row labels are logged."""
    m = _model(spark, root, settings)
    workbook.warn_plan_labels(m.tables.plan_cells, m.settings)
    return m.plan_budget_monthly


def plan_people_targets(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staff sheet of each plan workbook: billability and rate targets, new-hire flags."""
    return _model(spark, root, settings).plan_people_targets


def budget_people(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Plan staff names matched to people who logged time."""
    return _model(spark, root, settings).budget_people


def prepaid_balances(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Remaining prepaid balance per client; headers naming no company are logged."""
    m = _model(spark, root, settings)
    workbook.warn_unmatched_headers(m.tables.plan_cells, m.tables.companies)
    return m.prepaid_balances


def plan_scenarios(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each plan month as read and with planned new hires added."""
    return _model(spark, root, settings).plan_scenarios


def blended_targets(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rate-weighted target utilisation and effective rate per plan year."""
    return _model(spark, root, settings).blended_targets


def pnl_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current-year P&L: closed months keep actuals, open months take scaled budget."""
    return _model(spark, root, settings).pnl_forecast


def pnl_statement(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """P&L statement per line, year to date and full year against budget."""
    return _model(spark, root, settings).pnl_statement


def pnl_kpis(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Headline P&L indicators against budget."""
    return _model(spark, root, settings).pnl_kpis


def pnl_scenarios(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """EBITDA paths and full-year gaps under hours, utilisation and rate scenarios."""
    return _model(spark, root, settings).pnl_scenarios


def overlay_actuals(spark: SparkSession, root: str, edits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """P&L actuals with saved corrections applied (``edits``: see ``pnl.overlay_actuals``)."""
    return pnl.overlay_actuals(_model(spark, root, settings).tables.pnl_entries, edits)


def yoy_to_date(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Staff cost and hours to date against the same months of the prior year."""
    return _model(spark, root, settings).yoy_to_date


def yoy_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue and cost of the current and prior year per month number."""
    return _model(spark, root, settings).yoy_monthly


def seasonal_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Year-end cost and revenue from the trailing run rate scaled by seasonality."""
    return _model(spark, root, settings).seasonal_forecast


def run_rate_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Year-end revenue and cost from the last three complete months, with high, low and trend."""
    return _model(spark, root, settings).run_rate_forecast


def forecast_path(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly actual-then-forecast revenue with cumulative value, plan and year-end gap."""
    return _model(spark, root, settings).forecast_path


def driver_scenarios(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Year-end revenue, cost and margin under hours, utilisation and rate scenarios."""
    return _model(spark, root, settings).driver_scenarios


def scenario_defaults(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Starting values for scenario sliders over complete months since plan start."""
    return _model(spark, root, settings).scenario_defaults


def financial_vs_plan_monthly(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Plan revenue and margin percent beside each month's actuals."""
    return _model(spark, root, settings).financial_vs_plan_monthly


def plan_vs_actual(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Period revenue and margin against the plan, the last partial month left out."""
    return _model(spark, root, settings).plan_vs_actual


def variance_service_mix(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue impact per service type of its rate against the target rate."""
    return _model(spark, root, settings).variance_service_mix


def variance_utilisation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue impact per planned person of actual against target utilisation."""
    return _report(spark, root, settings).variance_utilisation


def variance_bridge(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Plan revenue to implied actual through service-mix and utilisation impacts."""
    return _report(spark, root, settings).variance_bridge


def margin_bridge(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each month's change in gross margin split into volume, rate, cost and residual."""
    return _model(spark, root, settings).margin_bridge


def bridge_by_service(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per month pair: service types with the largest billable-hour and revenue changes."""
    return _model(spark, root, settings).bridge_by_service


def bridge_by_person(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per month pair: people with the largest billable-hour and cost changes."""
    return _model(spark, root, settings).bridge_by_person


def bridge_rate_by_person(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per month pair: people whose rate change moved revenue most."""
    return _report(spark, root, settings).bridge_rate_by_person


def bridge_mix_shifts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per person and month pair: service types where hours shifted most."""
    return _model(spark, root, settings).bridge_mix_shifts


# ---- planning, reviews and reconciliation --------------------------------------------------------

def booking_outlook(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Booked hours per person and month beside the hours they logged, months ahead included."""
    m = _model(spark, root, settings)
    names = m.tables.people.select("person_id", display_name("first_name", "last_name").alias("person_name"))
    return planning.booking_outlook(m.clean_bookings, clean_time_entries(m.tables.time_entries), names)


def budget_runway(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """How long each open client budget lasts at its recent pace, and whether booked work exceeds it."""
    m = _model(spark, root, settings)
    return planning.budget_runway(
        m.current_deals, m.service_dim, clean_time_entries(m.tables.time_entries), m.clean_bookings, m.settings.as_of
    )


def deal_history(spark: SparkSession, root: str, history_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Writes every version of every deal to ``history_dir`` (default: a fresh folder) and returns it."""
    target = history_dir or run_dir(spark, "deal_history")
    found = history.deal_history(_model(spark, root, settings).tables.deals)
    found.write.parquet(target)
    return spark.read.schema(found.schema).parquet(target)


def entry_intake(
    spark: SparkSession, root: str, out_dir: str | None = None, first_day: dt.date = dt.date(2029, 1, 1), settings: Settings = DEFAULT
) -> DataFrame:
    """Judges every fetched time entry, from ``first_day`` to the reporting date.

    Writes ``accepted`` (one row per good entry), ``set_aside`` (all versions of the
    others, with their problems) and ``verdicts``, which it returns, and logs the problems.
    """
    t = _model(spark, root, settings).tables
    target = out_dir or run_dir(spark, "entry_intake")
    unknown = []
    for known, column in ((t.people, "person_id"), (t.services, "service_id")):  # stored, so that a few ids are known to be few
        ids = intake.unknown_ids(t.time_entries, known, column)
        ids.write.parquet(f"{target}/unknown/{column}")
        unknown.append(spark.read.schema(ids.schema).parquet(f"{target}/unknown/{column}"))
    judged = intake.judge_versions(t.time_entries, *unknown, first_day, settings.as_of, t.time_entries.count())
    judged = judged.withColumn("accepted", F.col("problems") == "")
    judged.write.partitionBy("accepted").parquet(f"{target}/versions")  # apart, so that each list below reads its own rows
    versions = spark.read.schema(judged.schema).parquet(f"{target}/versions")
    each = versions.where("version = 1").select("entry_id", F.col("all_fetched").alias("fetched_rows"), "versions", "problems", "accepted")
    each.write.parquet(f"{target}/verdicts")
    columns = t.time_entries.columns
    versions.where("accepted").select(*columns).write.parquet(f"{target}/accepted")
    versions.where("NOT accepted").select(*columns, "fetched_rows", "problems").write.parquet(f"{target}/set_aside")
    intake.warn_problems(each)
    return spark.read.schema(each.schema).parquet(f"{target}/verdicts")


def earned_client_margin(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Client profitability over the period with unearned prepaid balances taken off revenue."""
    m = _model(spark, root, settings)
    return boards.earned_client_margin(m.client_period, m.prepaid_balances)


def invoice_backlog(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue earned but not yet invoiced per budget, since when, and the unapproved hours."""
    m = _model(spark, root, settings)
    return boards.invoice_backlog(m.ledger_by_budget, m.service_dim, clean_time_entries(m.tables.time_entries))


def people_billable_target_gap(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly utilisation per person against their plan target, with a status band."""
    m = _model(spark, root, settings)
    return boards.people_billable_target_gap(m.people_monthly, m.budget_people)


def revenue_reconciliation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The three revenue ledgers and the revenue of time entries per month, with what explains the gaps."""
    m = _model(spark, root, settings)
    t = m.tables
    return boards.revenue_reconciliation(
        t.revenue_reports, m.ledger_by_month, m.ledger_by_service_type, m.current_deals, m.service_dim,
        clean_time_entries(t.time_entries),
    )


def status_board(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """People, clients and service types ranked on their key figures, with status lights and pages."""
    m = _report(spark, root, settings)
    return boards.status_board(m.person_period, m.client_period, m.service_period, m.blended_targets, m.settings)


def team_period_report(
    spark: SparkSession, root: str, settings: Settings = DEFAULT, months: tuple[str, str] | None = None, teams: list[str] | None = None
) -> DataFrame:
    """Teams compared over every preset period and month, or over one range of months."""
    m = _report(spark, root, settings)
    return boards.team_period_report(m.person_revenue, m.settings, months, teams)


def recognized_revenue(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue earned per budget and month by approved work and the services' prices, beside the ledger's."""
    m = _model(spark, root, settings)
    checked = run_dir(spark, "entry_intake")
    entry_intake(spark, root, checked, settings=settings)
    work = spark.read.parquet(f"{checked}/accepted").where("approved")
    return recognition.recognized_revenue(work, m.service_dim, m.current_deals, m.ledger_by_budget)


def refresh_people(
    spark: SparkSession, root: str, arrivals: DataFrame, batch: str, store_dir: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Brings the monthly figures of people in ``store_dir`` up to date with newly arrived time entries.

    ``arrivals`` are rows of ``time_entries``, ``batch`` a name of their own; the other tables come from
    ``root``. Only months with arrivals are worked out again. Returns every figure and what changed.
    """
    m = _model(spark, root, settings)
    t = m.tables
    return refresh.add_arrivals(
        arrivals, batch, store_dir, run_dir(spark, "refresh"),
        lambda sums: label_effort(sums, m.service_dim_full, t.people, t.teams, t.flat_costs),
    )


def multi_unit_report(
    tables: dict[str, DataFrame], keys: list[str], report: str = "person_period", settings: Settings = DEFAULT
) -> DataFrame:
    """A report for several business units at once, which share their tables.

    ``report`` names a report of :class:`~servicelens.model.Model`; its rows get the columns
    ``keys`` in front. ``tables`` holds all input tables by name. The columns ``keys`` tell the units apart, and
    ids mean something only within a unit. Each unit has its own newest deals, targets and
    benchmarks; rows without a key belong to none and are left out. Where a report has one
    row of totals, a unit without anything to add up has no row.
    """
    inside = {k: units.PREFIX + k for k in keys}
    kept = {n: t.dropna(subset=keys).withColumnsRenamed(inside) for n, t in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    model = _people_report if report in PEOPLE_REPORTS else _report
    rows = getattr(model(spark, kept, settings), report)
    return rows.withColumnsRenamed({inner: k for k, inner in inside.items()})


def people_quadrants(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """People by workload and utilisation, and by revenue and margin, in named quadrants."""
    m = _report(spark, root, settings)
    return period.people_quadrants(m.person_period, m.blended_targets, m.settings)


def metric_grids(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """All rates and margins of every person, team and service type, month by month."""
    m = _report(spark, root, settings)
    return period.metric_grids(m.person_revenue, m.service_type_monthly)


def late_time_impact(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """How far time logged after a month's end moved its hours, utilisation and revenue, per team."""
    m = _model(spark, root, settings)
    t = m.tables
    late = F.to_date("created_at") > F.last_day("entry_date")
    sums = monthly_effort(t.time_entries.withColumn("late", F.coalesce(late, F.lit(False))), "late")
    return period.late_time_impact(label_effort(sums, m.service_dim_full, t.people, t.teams, t.flat_costs))


def audit_pages(spark: SparkSession, root: str, store_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Stores all audit lists in order (in ``store_dir`` or a fresh folder) and returns them with their pages.

    ``operators.pages.read_page`` reads a single page from that folder.
    """
    m = _report(spark, root, settings)
    target = store_dir or run_dir(spark, "audit_pages")
    pages.store_pages(pages.ordered_lists({name: getattr(m, name) for name in pages.AUDIT_LISTS}), target)
    return spark.read.parquet(target)


def filtered_extract(
    spark: SparkSession, root: str, out_dir: str | None = None, after: str = "2030-04-01", before: str = "2030-06-30",
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The time entries of the client with the most entries between two days, written as an extract.

    Stores the entries for extracts first (``entry_store.store_entries``);
    ``entry_store.extract`` takes other filters on the same store. The agency itself is no client.
    """
    t = _model(spark, root, settings).tables
    store = run_dir(spark, "entry_store")
    entry_store.store_entries(entry_store.with_project(t.time_entries, t.services, t.deals), store, t.time_entries.count())
    days = filter_extract(spark.read.parquet(store), after, before, date_col="entry_date")
    clients = t.companies.where(~norm_name("name").eqNullSafe(F.lit(settings.own_company))).select("company_id")
    busiest = days.join(clients, "company_id").groupBy("company_id").count().orderBy(F.desc("count"), "company_id").first()
    company = busiest["company_id"] if busiest else -1
    rows = entry_store.extract(spark, store, out_dir or run_dir(spark, "extract"), after=after, before=before, company_id=company)
    return rows.select(
        "entry_id", "person_id", "service_id", "project_id", "company_id", "entry_date", "time", "billable_time", "cost",
        "work_cost", "overhead_cost", "note", "approved", "created_at",
    )


# ---- SQL views ------------------------------------------------------------------------------------

def _views(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> Model:
    m = _model(spark, root, settings)
    views.register_views(spark, m.te.select(*ENRICHED_COLUMNS), m.current_deals, m.tables.companies)
    return m


def v_monthly_financial(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: hours, staff cost and utilisation per month."""
    _views(spark, root, settings)
    return spark.table("v_monthly_financial")


def v_person_utilisation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: per person name, team and month, hours, utilisation and cost per hour."""
    _views(spark, root, settings)
    return spark.table("v_person_utilisation")


def v_service_type_metrics(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: per service type, hours, cost, entry revenue and hourly rates."""
    _views(spark, root, settings)
    return spark.table("v_service_type_metrics")


def v_deal_budget(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: client budgets with burns and flags."""
    _views(spark, root, settings)
    return spark.table("v_deal_budget")


def v_client_profitability(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: per client name, hours, cost, revenue, margin and rates."""
    _views(spark, root, settings)
    return spark.table("v_client_profitability")


def v_hygiene(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """SQL view: per person name, team and month, note compliance counts."""
    _views(spark, root, settings)
    return spark.table("v_hygiene")


# An example question for the ad-hoc SQL entry point: staff hours and
# utilisation per team this year, busiest team first.
ADHOC_EXAMPLE = """
    SELECT team, sum(total_hours) AS hours, sum(billable_hours) AS billable_hours,
           round(try_divide(sum(billable_hours), sum(total_hours)) * 100, 1) AS util_pct
    FROM v_person_utilisation
    WHERE month >= '2030-01'
    GROUP BY team
    ORDER BY hours DESC, team
"""


def adhoc_sql(spark: SparkSession, root: str, sql: str = ADHOC_EXAMPLE, limit: int = 100, settings: Settings = DEFAULT) -> DataFrame:
    """Run one read-only question over entries, deals and the metric views (at most ``limit`` rows)."""
    _views(spark, root, settings)
    return views.run_readonly_sql(spark, sql, limit)


# ---- publishing -------------------------------------------------------------------------------------

REPORTS = ("financial_monthly", "people_summary", "overbudget", "service_type_rates", "client_report",
           "hygiene_person", "hygiene_monthly")

# Dashboard section exports: (mart, fixed column list, month-range filter, team filter).
SECTION_EXPORTS = {
    "export_financial": ("financial_monthly", ["month", "hours", "billable_hours", "cost", "revenue", "invoiced",
                                               "gross_margin", "gm_pct", "util"], True, False),
    "export_financial_plan": ("financial_vs_plan_monthly", ["month", "revenue", "invoiced", "gm_pct", "plan_revenue",
                                                            "plan_margin_pct", "revenue_gap"], True, False),
    "export_financial_invoiced": ("financial_monthly", ["month", "invoiced", "cost", "invoiced_margin",
                                                        "invoiced_margin_pct", "hours", "billable_hours",
                                                        "util"], True, False),
    "export_people": ("people_monthly", ["month", "person_name", "team", "hours", "billable_hours", "util", "cost",
                                         "entry_revenue"], True, True),
    "export_scorecard": ("person_scorecard", ["person_name", "team", "month", "entries_nonzero", "with_note",
                                              "missing_notes", "note_pct", "hours", "billable_hours", "util"], False, False),
    "export_budget_audit": ("budget_audit", ["deal_id", "deal_name", "company_name", "issue", "worked_hours",
                                             "budgeted_hours", "budget_total", "revenue", "cost"], False, False),
    "export_pso_health": ("pso_health", ["deal_id", "deal_name", "company_name", "worked_hours", "budgeted_hours", "burn",
                                         "revenue", "cost", "issues", "issue_count", "severity"], False, False),
    "export_services": ("service_type_rates", ["service_type", "hours", "billable_hours", "cost", "revenue", "acph",
                                               "arph", "margin_per_hour"], False, False),
    "export_service_monthly": ("service_type_monthly", ["service_type", "month", "hours", "billable_hours", "cost",
                                                        "revenue"], False, False),
    "export_clients": ("client_totals", ["client_name", "hours", "revenue", "cost", "gross_margin", "gm_pct",
                                         "billable_hours", "acph", "arph", "is_prepaid", "adj_revenue", "adj_gm_pct"], False, False),
    "export_deals": ("deals_summary", ["deal_name", "service_type", "hours", "billable_hours", "cost",
                                       "revenue"], False, False),
    "export_budgets": ("overbudget", ["deal_name", "budgeted_hours", "worked_hours", "hours_burn", "cost_burn", "flag",
                                      "overspend_hours", "service_type"], False, False),
    "export_lifecycle": ("lifecycle_issues", ["issue_type", "deal_id", "deal_name", "company_name", "worked_hours",
                                              "budgeted_hours", "hours", "days_inactive", "burn", "severity", "issue"], False, False),
    "export_hygiene": ("hygiene_person", ["person_name", "team", "entries", "missing_notes", "note_pct", "zero_hours",
                                          "unapproved"], False, False),
    "export_billability": ("billability_entries", ["entry_date", "month", "person_name", "team", "hours", "deal_name",
                                                   "client_name", "service_type", "note"], True, True),
}


def _with_details(m: Model, df: DataFrame) -> DataFrame:
    """Adds what a review list lacks of its person's name, its missing notes and its deal's company and figures."""
    t = m.tables
    if "person_id" in df.columns and "person_name" not in df.columns:
        df = df.join(t.people.select("person_id", display_name("first_name", "last_name").alias("person_name")), "person_id", "left")
    if "with_note" in df.columns:
        df = df.withColumn("missing_notes", F.col("entries_nonzero") - F.col("with_note"))
    if "deal_id" in df.columns:
        deals = m.current_deals.join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id", "left")
        figures = ("company_name", "worked_hours", "budgeted_hours", "budget_total", "revenue", "cost")
        df = df.join(deals.select("deal_id", *(c for c in figures if c not in df.columns)), "deal_id", "left")
    return df


def export_section(m: Model, section: str, start: str | None = None, end: str | None = None,
                   teams: list[str] | None = None) -> DataFrame:
    """One dashboard section export: its fixed columns, filtered by month range and teams where it applies.

    ``teams`` None keeps every team; an empty list keeps none.
    """
    mart, cols, by_month, by_team = SECTION_EXPORTS[section]
    df = getattr(m, mart)
    if by_month and start is not None and end is not None:
        df = df.where(F.col("month").between(start, end))
    if by_team and teams is not None:
        df = df.where(F.col("team").isin(list(teams))) if teams else df.where(F.lit(False))
    return _with_details(m, df).select(*cols)


def report_csv_exports(spark: SparkSession, root: str, out_dir: str | None = None,
                       teams: list[str] | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Write the command-line reports and the section exports (over the analysis period) as headed CSV."""
    m = Model(spark, root, settings, store_entries=True)
    target = out_dir or run_dir(spark, "reports")
    reports = {name: getattr(m, name) for name in REPORTS}
    s = m.settings
    for name in SECTION_EXPORTS:
        reports[name] = export_section(m, name, s.period_start, s.period_end, teams)
    return store.write_csv_reports(reports, target, parallel=8)


DASHBOARD_MARTS = (
    "financial_monthly", "people_summary", "team_summary", "people_monthly", "person_revenue",
    "service_type_rates", "service_type_monthly", "client_report", "client_totals", "client_monthly",
    "deal_monthly", "person_service_monthly", "deals_summary", "overbudget", "flag_distribution",
    "service_type_overbudget", "rate_card_actions", "billability_entries", "hygiene_monthly",
    "hygiene_person", "person_scorecard", "budget_audit", "missing_service_type", "pso_health",
    "missing_overspend", "closed_with_activity", "stale_budgets", "wrong_unit_services",
    "wrong_billing_services", "data_health_summary", "plan_budget_monthly", "variance_service_mix",
    "variance_utilisation", "budget_people", "blended_targets", "plan_people_targets", "plan_scenarios",
)


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Daily refresh: build the enriched entries once, then store every dashboard dataset from it.

    A model of its own rebuilds the enriched entries and the monthly marts that
    several datasets reuse once (stored under the shared folder); every dataset,
    the enriched entries included, is then written, several at a time, to a
    folder of its own run (``out_dir`` or a fresh folder under the shared folder).
    """
    m = Model(spark, root, settings, store_entries=True)
    target = out_dir or run_dir(spark, "dashboard")
    marts = {"enriched_entries": m.enriched_entries}
    marts.update({name: getattr(m, name) for name in DASHBOARD_MARTS})
    return store.publish_marts(marts, target, parallel=8)


def streaming_monthly_effort(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Run the monthly-effort stream over entry files in ``source_dir`` until caught up; return the result."""
    from servicelens.streaming import effort

    base = work_dir or run_dir(spark, "monthly_effort")
    q = effort.start_monthly_effort(
        spark, source_dir, f"{base}/checkpoint", f"{base}/output", files_per_batch=files_per_batch
    )
    q.awaitTermination()
    return effort.latest_result(spark, f"{base}/output")
