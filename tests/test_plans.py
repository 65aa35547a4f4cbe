"""Physical-plan checks: filters reach the scan, no Cartesian products, no Python evaluation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicelens import jobs
from servicelens.model import Model
from servicelens.operators import audits, intake, marts
from servicelens.sources.tables import SCHEMAS


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["enriched_entries", "financial_monthly", "people_monthly", "person_revenue", "client_totals", "overbudget",
     "pso_health", "client_period", "revenue_pareto", "efficiency_frontier", "pnl_statement"],
)
def test_core_plans_have_no_cartesian_product_or_python(spark, data_dir, name):
    m = Model(spark, f"{data_dir}/sf0.01")
    plan = _executed(getattr(m, name))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    m = Model(spark, f"{data_dir}/sf0.01")
    plan = _executed(m.ledger_by_month)
    assert "ReadSchema: struct<report:string,date_period:string,total_recognized_revenue:bigint" in plan
    assert "record_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_enriched_entries_are_stored_without_a_sort(spark, data_dir, monkeypatch):
    written = {}
    monkeypatch.setattr(Model, "_write_once", lambda self, name, df: written.setdefault(name, df))
    m = Model(spark, f"{data_dir}/sf0.001", store_entries=True)
    assert m.te_full.count() == m.tables.time_entries.count()
    plan = written["enriched_entries"]._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort [month" not in plan
    assert m.effort is m.te_full


def _first_step(df, name: str) -> str:
    """The aggregate that reads the entries themselves: the lowest in the plan that has the column."""
    return [line for line in _executed(df).splitlines() if "Aggregate(" in line and name in line][-1]


@pytest.fixture(scope="module")
def named_entries(spark):
    """Two entries of one person and client, whose names are spelled in two ways (invented)."""
    return spark.sql("""
        SELECT 1L person_id, person_name, 'Ops' team, '2030-01' month, 7L client_id, person_name client_name,
               60L minutes, 30L billable_minutes, 1.0D hours, 2.5D work_cost, 4.0D entry_revenue, true has_note, true approved
        FROM VALUES ('Ann'), ('Anna') AS t(person_name)""")


def test_hygiene_per_person_does_not_sort_the_entries(named_entries):
    found = audits.hygiene_person(named_entries)
    assert "HashAggregate" in _first_step(found, "person_name")
    assert [tuple(r) for r in found.collect()] == [(1, "Anna", "Ops", 2, 0, 100.0, 0, 0)]


def test_people_per_month_do_not_sort_the_entries(named_entries):
    found = marts.people_monthly(named_entries)
    assert "HashAggregate" in _first_step(found, "person_name")
    assert [tuple(r) for r in found.collect()] == [(1, "Anna", "Ops", "2030-01", 2.0, 1.0, 5.0, 8.0, 50.0)]


def test_clients_and_deals_do_not_sort_the_entries(spark, named_entries):
    ledger = spark.createDataFrame([], "client_id long, budget_id long, month string, revenue double, invoiced double")
    found = marts.client_monthly(named_entries, ledger)
    assert "HashAggregate" in _first_step(found, "client_name")
    assert [tuple(r) for r in found.collect()] == [(7, "Anna", "2030-01", 2.0, 1.0, 5.0, 8.0, None, 8.0)]
    deals = named_entries.withColumnsRenamed({"client_id": "deal_id", "client_name": "deal_name"})
    assert "HashAggregate" in _first_step(marts.deal_monthly(deals), "deal_name")


def test_people_do_not_sort_the_entries(named_entries):
    found = marts.people_summary(named_entries)
    assert "HashAggregate" in _first_step(found, "person_name")
    assert [tuple(r) for r in found.collect()] == [(1, "Anna", "Ops", 2.0, 1.0, 5.0, 2, 50.0, 2.5, 1.0)]


def test_intake_shuffles_whole_entries_once(spark):
    entries = spark.createDataFrame([], SCHEMAS["time_entries"])
    nobody = spark.createDataFrame([], "person_id bigint")
    nothing = spark.createDataFrame([], "service_id bigint")
    judged = intake.judge_versions(entries, F.broadcast(nobody), F.broadcast(nothing), dt.date(2029, 1, 1), dt.date(2030, 1, 1), 1_000_000)
    assert _executed(judged).count("Exchange hashpartitioning") == 1
    assert _executed(judged).count("Sort [") == 1 and "Aggregate" not in _executed(judged)


def test_late_work_is_found_without_joining_or_sorting_the_entries(spark, data_dir):
    m = Model(spark, f"{data_dir}/sf0.001", store_entries=True)
    plan = _executed(m.closed_with_activity)
    assert "Join" not in plan and "Sort" not in plan
    assert "Window" not in _executed(m.lifecycle_issues)  # the newest deals are looked up once, not in each report


def test_people_reports_store_sums_per_person_and_month_alone(spark, data_dir, monkeypatch):
    written, write = {}, Model._write_once
    monkeypatch.setattr(Model, "_write_once", lambda self, name, df: written.setdefault(name, write(self, name, df)))
    root = f"{data_dir}/sf0.001"
    assert jobs.person_period(spark, root).count() > 0
    assert all("service_id" not in df.columns for df in written.values())
    months = Model(spark, root).te_full.select("person_id", "month").distinct().count()
    assert written["people_effort"].count() == months
