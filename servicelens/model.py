"""One business unit's analytics model: every derived table, built lazily once.

``Model`` wires the operators together in the order the reports need them
(clean → enrich → marts → period analytics). Each property returns a lazy
DataFrame over the tables as they are, and each plan is built only once per
model. With ``store_entries`` the enriched entries and the monthly marts are
written when a property first needs them, for jobs that use them many times.
Use :meth:`Model.materialize_entries` to cut the lineage of the enriched entry
table when many marts are computed in one job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import units
from servicelens.operators import allocation, audits, budgets, dims, entries, forecast, marts, period, variance
from servicelens.plans import pnl
from servicelens.plans import people as plan_people_ops
from servicelens.plans import workbook
from servicelens.sources import ledgers
from servicelens.session import run_dir
from servicelens.sources.tables import Tables

SHARED_STEPS = ("monthly_effort", "labelled_effort", "person_revenue", "budget_people")


class Model:
    def __init__(
        self,
        spark: SparkSession,
        root: str | dict[str, DataFrame],
        settings: Settings = DEFAULT,
        store_entries: bool = False,
        store_marts: bool | None = None,
        store_effort: bool = False,
    ):
        """``root``: the folder of the input tables, or the tables by name.

        ``store_effort``: write the monthly effort and what reports on people share once, for
        reports that combine several marts; the entries are then read once. ``store_entries``: write the enriched entries once (to a fresh folder under the
        shared folder) on first use and read every mart from that table, instead of
        re-deriving them in each branch of each plan. ``store_marts`` (default: same as
        ``store_entries``) does the same for the monthly marts that many reports reuse. Alone, it
        suits reports on people and months: these then start from stored sums per person and month."""
        self.spark = spark
        self.tables = Tables(spark, root)
        self.settings = settings
        self.store_entries = store_entries
        self.store_marts = store_entries if store_marts is None else store_marts
        self.store_effort = store_effort
        self._te_override: DataFrame | None = None

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def current_deals(self) -> DataFrame:
        t = self.tables
        return self._stored("current_deals", dims.current_deals(t.deals, t.companies))

    @cached_property
    def deal_client(self) -> DataFrame:
        return dims.deal_client(self.current_deals, self.tables.companies)

    @cached_property
    def service_dim_full(self) -> DataFrame:
        """The service dimension plus the closing day of each service's client budget."""
        t = self.tables
        return dims.service_dim(t.services, t.service_types, self.current_deals, t.companies)

    @cached_property
    def service_dim(self) -> DataFrame:
        return units.pick(self.service_dim_full, *dims.SERVICE_COLUMNS)

    @cached_property
    def dominant_service_type(self) -> DataFrame:
        t = self.tables
        return dims.dominant_service_type(t.services, t.service_types)

    @cached_property
    def clean_bookings(self) -> DataFrame:
        t = self.tables
        return dims.clean_bookings(t.bookings, t.deals, t.companies)

    # ---- ledgers ----------------------------------------------------------
    @cached_property
    def ledger_by_month(self) -> DataFrame:
        return ledgers.ledger_by_month(self.tables.revenue_reports)

    @cached_property
    def ledger_by_budget(self) -> DataFrame:
        return ledgers.ledger_by_budget(self.tables.revenue_reports, self.deal_client)

    @cached_property
    def ledger_by_service_type(self) -> DataFrame:
        t = self.tables
        return ledgers.ledger_by_service_type(t.revenue_reports, t.service_types)

    # ---- facts ------------------------------------------------------------
    @cached_property
    def te_full(self) -> DataFrame:
        """Enriched entries plus note and created_at."""
        if self._te_override is not None:
            return self._te_override
        t = self.tables
        te = entries.enrich_entries(t.time_entries, self.service_dim_full, t.people, t.teams, t.flat_costs)
        if not self.store_entries:
            return te
        return self._write_once("enriched_entries", te)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """With stored marts on, or for a shared step with stored effort, write ``df`` once and read it back."""
        if not self.store_marts and not (self.store_effort and name in SHARED_STEPS):
            return df
        return self._write_once(name, df)

    def _write_once(self, name: str, df: DataFrame) -> DataFrame:
        path = run_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @property
    def te(self) -> DataFrame:
        return self.te_full

    @cached_property
    def effort(self) -> DataFrame:
        """What the monthly marts add up: the enriched entries, or with stored effort their sums per person, service and month.

        Such sums take a hash table of nearly all entries where people change services often, so a
        single mart does without. With stored effort the sums are written first and then, with their
        labels, again: a report then reads the entries once, however many marts it combines.
        """
        if not self.store_effort:
            return self.te_full
        t = self.tables
        sums = self._stored("monthly_effort", entries.monthly_effort(t.time_entries))
        labelled = entries.label_effort(sums, self.service_dim_full, t.people, t.teams, t.flat_costs)
        return self._stored("labelled_effort", units.pick(labelled, *entries.EFFORT_COLUMNS))

    @property
    def _people_alone(self) -> bool:
        return self.store_marts and not self.store_entries and not self.store_effort

    @cached_property
    def people_effort(self) -> DataFrame:
        """What the marts of people and months add up: like ``effort``, but without services, deals and clients."""
        if not self._people_alone:
            return self.effort
        t = self.tables
        sums = self._stored("people_effort", entries.people_effort(t.time_entries, self.service_dim_full))
        return entries.label_people(sums, t.people, t.teams, entries.flat_month_hours(sums, t.flat_costs))

    @cached_property
    def deal_effort(self) -> DataFrame:
        """What is split among the people of a deal: like ``effort``, but people need no names or teams."""
        if not self._people_alone:
            return self.effort
        return entries.label_services(entries.clean_time_entries(self.tables.time_entries), self.service_dim_full)

    @cached_property
    def enriched_entries(self) -> DataFrame:
        return units.pick(self.te_full, *entries.ENRICHED_COLUMNS)

    def materialize_entries(self, path: str) -> DataFrame:
        """Write the enriched entries once to ``path`` and read them back for all later marts.

        A written table survives executor loss and cuts the lineage, unlike a
        cache; the caller chooses a folder on shared storage.
        """
        self.te_full.write.mode("errorifexists").parquet(path)
        self._te_override = self.spark.read.parquet(path)
        self.__dict__.pop("te_full", None)
        self.__dict__.pop("enriched_entries", None)
        return self._te_override

    # ---- base marts -------------------------------------------------------
    @cached_property
    def financial_monthly(self) -> DataFrame:
        return self._stored("financial_monthly", marts.financial_monthly(self.people_effort, self.ledger_by_month))

    @cached_property
    def financial_totals(self) -> DataFrame:
        return marts.financial_totals(self.financial_monthly, self.current_deals, self.settings)

    @cached_property
    def people_summary(self) -> DataFrame:
        return marts.people_summary(self.people_effort)

    @cached_property
    def team_summary(self) -> DataFrame:
        return marts.team_summary(self.people_effort)

    @cached_property
    def people_monthly(self) -> DataFrame:
        return self._stored("people_monthly", marts.people_monthly(self.people_effort))

    @cached_property
    def service_type_rates(self) -> DataFrame:
        return marts.service_type_rates(self.effort)

    @cached_property
    def service_type_monthly(self) -> DataFrame:
        return self._stored("service_type_monthly", marts.service_type_monthly(
            self.effort, self.ledger_by_service_type, self.ledger_by_budget, self.dominant_service_type
        ))

    @cached_property
    def client_report(self) -> DataFrame:
        return marts.client_report(self.effort, self.current_deals)

    @cached_property
    def client_monthly(self) -> DataFrame:
        return self._stored("client_monthly", marts.client_monthly(self.effort, self.ledger_by_budget))

    @cached_property
    def deal_monthly(self) -> DataFrame:
        return self._stored("deal_monthly", marts.deal_monthly(self.effort))

    @cached_property
    def person_service_monthly(self) -> DataFrame:
        return self._stored("person_service_monthly", marts.person_service_monthly(self.effort))

    @cached_property
    def billability_entries(self) -> DataFrame:
        return marts.billability_entries(self.te)

    @cached_property
    def rate_card_actions(self) -> DataFrame:
        return marts.rate_card_actions(self.service_dim, self.settings.rate_card_target)

    # ---- plans ------------------------------------------------------------
    @cached_property
    def plan_budget_monthly(self) -> DataFrame:
        return self._stored("plan_budget_monthly", workbook.plan_budget_monthly(self.tables.plan_cells, self.settings))

    @cached_property
    def plan_people_targets(self) -> DataFrame:
        return self._stored("plan_people_targets", workbook.plan_people_targets(self.tables.plan_cells, self.settings))

    @cached_property
    def plan_scenarios(self) -> DataFrame:
        return workbook.plan_scenarios(self.tables.plan_cells, self.settings)

    @cached_property
    def prepaid_balances(self) -> DataFrame:
        return self._stored("prepaid_balances", workbook.prepaid_balances(self.tables.plan_cells, self.tables.companies))

    @cached_property
    def budget_people(self) -> DataFrame:
        return self._stored("budget_people", plan_people_ops.budget_people(self.plan_people_targets, self.people_effort))

    @cached_property
    def blended_targets(self) -> DataFrame:
        return self._stored("blended_targets", plan_people_ops.blended_targets(self.budget_people, self.plan_people_targets, self.settings))

    # ---- allocation -------------------------------------------------------
    @cached_property
    def deals_summary(self) -> DataFrame:
        return allocation.deals_summary(self.effort, self.ledger_by_budget)

    @cached_property
    def person_revenue(self) -> DataFrame:
        alloc = allocation.allocate_person_revenue(self.deal_effort, self.ledger_by_budget)
        return self._stored(
            "person_revenue", allocation.person_revenue(self.people_monthly, alloc, self.financial_monthly)
        )

    @cached_property
    def client_totals(self) -> DataFrame:
        return self._stored(
            "client_totals", allocation.client_totals(self.client_report, self.ledger_by_budget, self.prepaid_balances)
        )

    # ---- budgets ----------------------------------------------------------
    @cached_property
    def overbudget_full(self) -> DataFrame:
        return self._stored("overbudget", budgets.overbudget(
            self.current_deals, self.dominant_service_type, self.prepaid_balances, self.settings
        ))

    @cached_property
    def overbudget(self) -> DataFrame:
        return units.pick(self.overbudget_full, *budgets.OVERBUDGET_COLUMNS)

    @cached_property
    def flag_distribution(self) -> DataFrame:
        return budgets.flag_distribution(self.overbudget_full)

    @cached_property
    def service_type_overbudget(self) -> DataFrame:
        return budgets.service_type_overbudget(self.overbudget_full)

    @cached_property
    def worst_overruns(self) -> DataFrame:
        return budgets.worst_overruns(self.overbudget_full)

    @cached_property
    def near_budget_alerts(self) -> DataFrame:
        return budgets.near_budget_alerts(self.overbudget_full)

    @cached_property
    def scope_creep(self) -> DataFrame:
        s = self.settings
        return budgets.scope_creep(self.overbudget_full, self.deal_monthly, s.period_start, s.period_end)

    # ---- audits -----------------------------------------------------------
    def table_validation(self) -> DataFrame:
        t = self.tables
        newest = t.deals.where(F.col("snapshot_date") == t.deals.select(F.max("snapshot_date")).scalar())
        checks = {
            "time_entries": t.time_entries,
            "services": t.services,
            "deals": newest,
            "bookings": t.bookings,
            "people": t.people,
            "teams": t.teams,
            "companies": t.companies,
            "revenue_reports": t.revenue_reports,
        }
        return audits.validate_tables(checks)

    @cached_property
    def entry_hygiene(self) -> DataFrame:
        return audits.entry_hygiene(self.te)

    @cached_property
    def hygiene_monthly(self) -> DataFrame:
        return audits.hygiene_monthly(self.te)

    @cached_property
    def hygiene_person(self) -> DataFrame:
        return audits.hygiene_person(self.te)

    @cached_property
    def person_scorecard(self) -> DataFrame:
        return audits.person_scorecard(self.te)

    @cached_property
    def overspend_entries(self) -> DataFrame:
        return audits.overspend_entries(self.te)

    @cached_property
    def missing_service_type(self) -> DataFrame:
        return audits.missing_service_type(self.te)

    @cached_property
    def budget_audit(self) -> DataFrame:
        return audits.budget_audit(self.current_deals)

    @cached_property
    def pso_health(self) -> DataFrame:
        return audits.pso_health(self.current_deals, self.service_dim, self.deal_monthly)

    @cached_property
    def missing_overspend(self) -> DataFrame:
        return audits.missing_overspend(self.current_deals, self.service_dim)

    @cached_property
    def closed_with_activity(self) -> DataFrame:
        return audits.closed_with_activity(self.te)

    @cached_property
    def stale_budgets(self) -> DataFrame:
        return audits.stale_budgets(self.current_deals)

    @cached_property
    def wrong_unit_services(self) -> DataFrame:
        return audits.wrong_unit_services(self.current_deals, self.service_dim)

    @cached_property
    def wrong_billing_services(self) -> DataFrame:
        return audits.wrong_billing_services(self.current_deals, self.service_dim)

    @cached_property
    def lifecycle_issues(self) -> DataFrame:
        return audits.lifecycle_issues(self.closed_with_activity, self.stale_budgets, self.missing_overspend)

    @cached_property
    def pso_economics(self) -> DataFrame:
        return audits.pso_economics(self.pso_health, self.current_deals)

    @cached_property
    def data_health_summary(self) -> DataFrame:
        return audits.data_health_summary(
            self.entry_hygiene,
            self.budget_audit,
            self.pso_health,
            self.missing_overspend,
            self.closed_with_activity,
            self.stale_budgets,
            self.overbudget_full,
        )

    # ---- period analytics -------------------------------------------------
    @cached_property
    def person_period(self) -> DataFrame:
        return period.person_period(self.person_revenue, self.budget_people, self.blended_targets, self.settings)

    @cached_property
    def people_trend(self) -> DataFrame:
        return period.people_trend(self.person_revenue, self.blended_targets, self.plan_people_targets, self.settings)

    @cached_property
    def people_matrix(self) -> DataFrame:
        return period.people_matrix(self.person_revenue, self.settings)

    @cached_property
    def trajectory_points(self) -> DataFrame:
        return period.trajectory_points(self.person_revenue, self.settings)

    @cached_property
    def trajectory(self) -> DataFrame:
        return period.trajectory(self.trajectory_points)

    @cached_property
    def trajectory_density(self) -> DataFrame:
        return period.trajectory_density(self.trajectory_points)

    @cached_property
    def efficiency_frontier(self) -> DataFrame:
        return period.efficiency_frontier(self.person_period)

    @cached_property
    def service_period(self) -> DataFrame:
        return period.service_period(self.service_type_monthly, self.settings)

    @cached_property
    def service_trend(self) -> DataFrame:
        return period.service_trend(self.service_type_monthly, self.settings)

    @cached_property
    def service_matrix(self) -> DataFrame:
        return period.service_matrix(self.service_type_monthly, self.settings)

    @cached_property
    def overspend_impact(self) -> DataFrame:
        return period.overspend_impact(self.overbudget_full, self.deal_monthly, self.service_period, self.settings)

    @cached_property
    def client_period(self) -> DataFrame:
        return period.client_period(self.client_monthly, self.settings)

    @cached_property
    def time_sinks(self) -> DataFrame:
        return period.time_sinks(self.client_period)

    @cached_property
    def client_deal_health(self) -> DataFrame:
        return period.client_deal_health(self.client_period, self.overbudget_full)

    @cached_property
    def revenue_pareto(self) -> DataFrame:
        return period.revenue_pareto(self.client_period)

    @cached_property
    def revenue_leaks(self) -> DataFrame:
        return period.revenue_leaks(self.client_period, self.blended_targets, self.settings)

    @cached_property
    def loss_making_clients(self) -> DataFrame:
        return period.loss_making_clients(self.client_totals, self.settings)

    @cached_property
    def quadrants(self) -> DataFrame:
        return period.quadrants(self.client_period, self.service_period)

    @cached_property
    def billability_vs_target(self) -> DataFrame:
        return period.billability_vs_target(self.billability_entries, self.effort, self.budget_people)

    @cached_property
    def nonbillable_drilldown(self) -> DataFrame:
        return period.nonbillable_drilldown(self.billability_entries)

    @cached_property
    def margin_drivers(self) -> DataFrame:
        return period.margin_drivers(self.financial_monthly, self.settings)

    @cached_property
    def driver_scores(self) -> DataFrame:
        return period.driver_scores(self.financial_monthly, self.settings)

    @cached_property
    def top_contributors(self) -> DataFrame:
        return period.top_contributors(self.service_type_monthly, self.client_monthly, self.settings)

    # ---- forecasts --------------------------------------------------------
    @cached_property
    def yoy_to_date(self) -> DataFrame:
        return forecast.yoy_to_date(self.financial_monthly, self.settings)

    @cached_property
    def yoy_monthly(self) -> DataFrame:
        return forecast.yoy_monthly(self.financial_monthly, self.settings)

    @cached_property
    def seasonal_forecast(self) -> DataFrame:
        return forecast.seasonal_forecast(self.financial_monthly, self.settings)

    @cached_property
    def run_rate_forecast(self) -> DataFrame:
        return forecast.run_rate_forecast(self.financial_monthly, self.settings)

    @cached_property
    def forecast_path(self) -> DataFrame:
        return forecast.forecast_path(self.financial_monthly, self.run_rate_forecast, self.plan_budget_monthly, self.settings)

    @cached_property
    def driver_scenarios(self) -> DataFrame:
        return forecast.driver_scenarios(self.run_rate_forecast, self.settings)

    @cached_property
    def scenario_defaults(self) -> DataFrame:
        return forecast.scenario_defaults(self.financial_monthly, self.settings)

    # ---- variance and bridges ---------------------------------------------
    @cached_property
    def financial_vs_plan_monthly(self) -> DataFrame:
        return variance.financial_vs_plan_monthly(self.financial_monthly, self.plan_budget_monthly)

    @cached_property
    def plan_vs_actual(self) -> DataFrame:
        return variance.plan_vs_actual(self.financial_monthly, self.plan_budget_monthly, self.settings)

    @cached_property
    def variance_service_mix(self) -> DataFrame:
        return variance.variance_service_mix(self.service_type_monthly, self.settings)

    @cached_property
    def variance_utilisation(self) -> DataFrame:
        return variance.variance_utilisation(self.person_revenue, self.budget_people, self.settings)

    @cached_property
    def variance_bridge(self) -> DataFrame:
        return variance.variance_bridge(
            self.plan_budget_monthly, self.service_type_monthly, self.variance_service_mix,
            self.variance_utilisation, self.settings,
        )

    @cached_property
    def margin_bridge(self) -> DataFrame:
        return variance.margin_bridge(self.financial_monthly)

    @cached_property
    def bridge_by_service(self) -> DataFrame:
        return variance.bridge_by_service(self.financial_monthly, self.service_type_monthly)

    @cached_property
    def bridge_by_person(self) -> DataFrame:
        return variance.bridge_by_person(self.financial_monthly, self.people_monthly)

    @cached_property
    def bridge_rate_by_person(self) -> DataFrame:
        return variance.bridge_rate_by_person(self.financial_monthly, self.person_revenue)

    @cached_property
    def bridge_mix_shifts(self) -> DataFrame:
        return variance.bridge_mix_shifts(self.financial_monthly, self.person_service_monthly)

    # ---- P&L ----------------------------------------------------------------
    @cached_property
    def pnl_forecast(self) -> DataFrame:
        return pnl.pnl_forecast(self.tables.pnl_entries, self.settings)

    @cached_property
    def pnl_statement(self) -> DataFrame:
        return pnl.pnl_statement(self.tables.pnl_entries, self.settings)

    @cached_property
    def pnl_kpis(self) -> DataFrame:
        return pnl.pnl_kpis(self.pnl_statement)

    @cached_property
    def pnl_scenarios(self) -> DataFrame:
        return pnl.pnl_scenarios(self.tables.pnl_entries, self.settings)
