"""Several business units in one set of tables, stored lists and extracts, and the searches behind them."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from servicelens import jobs
from servicelens.model import Model
from servicelens.operators import entries
from servicelens.operators.matching import occurrences
from servicelens.operators.ranking import upper_medians
from servicelens.plans import pnl, workbook
from servicelens.sources import entry_store
from servicelens.sources.tables import Tables
from tests.compare import assert_same_rows

NAMES = ("time_entries", "services", "service_types", "deals", "companies", "people", "teams", "flat_costs", "revenue_reports", "plan_cells")


def test_units_get_the_rows_of_separate_runs(spark, data_dir):
    whole = {n: Tables(spark, f"{data_dir}/sf0.001").read(n) for n in NAMES}
    newest = whole["deals"].agg(F.max("snapshot_date")).first()[0]
    part = whole | {
        "deals": whole["deals"].where(F.col("snapshot_date") < newest),
        "time_entries": whole["time_entries"].where("entry_id % 3 > 0"),
        "plan_cells": whole["plan_cells"].where("number IS NULL OR row % 2 = 0"),
    }
    separate = {("a", 1): whole, ("b", 1): part, ("b", 2): whole}
    together = {}
    for n in NAMES:
        for (org, region), tables in separate.items():
            rows = tables[n].withColumns({"org": F.lit(org), "region": F.lit(region)})
            together[n] = together[n].unionByName(rows) if n in together else rows
        together[n] = together[n].unionByName(whole[n].withColumns({"org": F.lit(None).cast("string"), "region": F.lit(1)}))
    got = jobs.multi_unit_report(together, ["org", "region"]).toPandas()
    assert len(got) and set(zip(got["org"], got["region"])) == set(separate)
    for (org, region), tables in separate.items():
        own = got[(got["org"] == org) & (got["region"] == region)].drop(columns=["org", "region"])
        assert_same_rows(own, Model(spark, tables).person_period.toPandas())


def test_base_marts_keep_units_apart(spark, data_dir):
    whole = {n: Tables(spark, f"{data_dir}/sf0.001").read(n) for n in NAMES}
    part = whole | {"time_entries": whole["time_entries"].where("entry_id % 2 = 0"), "revenue_reports": whole["revenue_reports"].limit(0)}
    both = {n: whole[n].withColumn("in_org", F.lit("a")).unionByName(part[n].withColumn("in_org", F.lit("b"))) for n in NAMES}
    for mart in ("financial_monthly", "financial_totals", "client_report", "client_monthly", "service_type_monthly", "deals_summary", "client_totals"):
        got = getattr(Model(spark, both), mart).toPandas()
        for org, tables in (("a", whole), ("b", part)):
            assert_same_rows(got[got["in_org"] == org].drop(columns="in_org"), getattr(Model(spark, tables), mart).toPandas())


REPORTS = {
    "audits": [
        "entry_hygiene", "hygiene_monthly", "hygiene_person", "person_scorecard", "overspend_entries", "missing_service_type",
        "budget_audit", "pso_health", "missing_overspend", "closed_with_activity", "stale_budgets", "wrong_unit_services",
        "wrong_billing_services", "lifecycle_issues", "pso_economics", "data_health_summary",
    ],
    "budgets": [
        "overbudget", "flag_distribution", "service_type_overbudget", "worst_overruns", "near_budget_alerts", "scope_creep",
        "overspend_impact", "client_deal_health",
    ],
    "people": [
        "people_trend", "people_matrix", "trajectory", "trajectory_density", "efficiency_frontier", "billability_vs_target", "nonbillable_drilldown",
    ],
    "services_and_clients": [
        "service_period", "service_trend", "service_matrix", "client_period", "time_sinks", "revenue_pareto", "revenue_leaks",
        "loss_making_clients", "quadrants", "top_contributors",
    ],
    "months": [
        "margin_drivers", "driver_scores", "financial_vs_plan_monthly", "plan_vs_actual", "variance_service_mix",
        "variance_utilisation", "variance_bridge", "margin_bridge", "bridge_by_service", "bridge_by_person",
        "bridge_rate_by_person", "bridge_mix_shifts",
    ],
    "forecasts": [
        "yoy_to_date", "yoy_monthly", "seasonal_forecast", "run_rate_forecast", "forecast_path", "driver_scenarios",
        "scenario_defaults", "pnl_forecast", "pnl_statement", "pnl_kpis", "pnl_scenarios",
    ],
}


@pytest.fixture(scope="module")
def unit_models(spark, data_dir):
    """A model of two units in shared tables, and each unit's own model. One unit has half of the entries and ledgers."""
    whole = {n: Tables(spark, f"{data_dir}/sf0.001").read(n) for n in (*NAMES, "pnl_entries")}
    part = whole | {
        "time_entries": whole["time_entries"].where("entry_id % 2 = 0"),
        "revenue_reports": whole["revenue_reports"].where("crc32(record_id) % 2 = 0"),
        "deals": whole["deals"].where("deal_id % 3 > 0"),
        "pnl_entries": whole["pnl_entries"].where("scenario <> 'actual' OR month_no < 4"),
    }
    both = {n: whole[n].withColumn("in_org", F.lit("a")).unionByName(part[n].withColumn("in_org", F.lit("b"))) for n in whole}
    return [Model(spark, t, store_entries=True) for t in (both, whole, part)]


@pytest.mark.parametrize("area", REPORTS)
def test_reports_keep_units_apart(unit_models, area):
    both, *separate = unit_models
    for name in REPORTS[area]:
        got = getattr(both, name).toPandas()
        for org, model in zip("ab", separate):
            assert_same_rows(got[got["in_org"] == org].drop(columns="in_org"), getattr(model, name).toPandas())


@pytest.mark.parametrize("job", ["person_period", "team_period_report"])
def test_reports_read_the_entries_once(spark, data_dir, job):
    left = getattr(jobs, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "entry_date" not in left  # nothing of the entries is left to read once the effort is stored
    sums = entries.monthly_effort(Tables(spark, f"{data_dir}/sf0.001").time_entries)
    assert sums._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_the_latest_correction_of_a_cell_counts(spark):
    base = spark.createDataFrame([("actual", 2030, "turnover", 1, 100.0)], "scenario string, year int, line string, month_no int, amount double")
    early, late = dt.datetime(2030, 2, 1), dt.datetime(2030, 3, 1)
    edits = [(2030, "turnover", 1, "900", early), (2030, "turnover", 1, "EUR 250", late), (2030, "turnover", 1, " ", dt.datetime(2030, 4, 1))]
    for order in (edits, edits[::-1]):
        log = spark.createDataFrame(order, "year int, line string, month_no int, amount_text string, edited_at timestamp")
        assert [r["amount"] for r in pnl.overlay_actuals(base, log).collect()] == [250.0]


def test_a_busy_day_is_stored_in_several_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(entry_store, "ROWS_PER_FILE", 100)
    ids = F.col("id")
    entries = spark.range(1000).select(
        ids.alias("entry_id"), F.lit("2030-01-02").cast("date").alias("entry_date"), *[(ids % 3).alias(c) for c in entry_store.IDS]
    )
    entry_store.store_entries(entries, f"{tmp_path}/store")
    sizes = spark.read.parquet(f"{tmp_path}/store").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in sizes) == 1000 and max(r["count"] for r in sizes) < 300


def test_extracts_by_any_filters(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    labelled = entry_store.with_project(t.time_entries, t.services, t.deals)
    folder = tempfile.mkdtemp(prefix="extracts-")
    entry_store.store_entries(labelled, f"{folder}/store")
    rows = labelled.toPandas()
    one = rows.dropna(subset=["person_id", "project_id", "company_id", "entry_date"]).iloc[0]
    everyone = {"after": one["entry_date"], "before": one["entry_date"]} | {c: int(one[c]) for c in entry_store.IDS}
    for i, names in enumerate([[], ["after"], ["before"], ["person_id"], ["project_id"], ["company_id"], list(everyone)]):
        filters = {n: everyone[n] for n in names}
        want = rows
        for n, v in filters.items():
            column = rows["entry_date"] if n in ("after", "before") else rows[n]
            want = want[column.reindex(want.index).map(lambda x, n=n, v=v: x == x and x is not None and (x >= v if n == "after" else x <= v if n == "before" else x == v))]
        got = entry_store.extract(spark, f"{folder}/store", f"{folder}/{i}", **filters)
        assert sorted(r["entry_id"] for r in got.collect()) == sorted(want["entry_id"])
        about = spark.read.json(f"{folder}/{i}/about").first()
        assert about["record_count"] == len(want) and all(n in about["filters"] for n in names)


def test_occurrences_match_a_plain_search(spark):
    made = random.Random(1)
    texts = ["".join(made.choices("abé ", k=made.choice([0, 3, 30]))) for _ in range(60)] + [None]
    patterns = ["".join(made.choices("abé ", k=made.choice([1, 2, 9, 12]))) for _ in range(40)] + [None, "", texts[2]]
    found = occurrences(
        spark.createDataFrame(list(enumerate(texts)), "t int, text string"), "text",
        spark.createDataFrame(list(enumerate(patterns)), "p int, pattern string"), "pattern",
    )
    want = {(t, p, i) for t, a in enumerate(texts) for p, b in enumerate(patterns) if a and b for i in range(len(a)) if a.startswith(b, i)}
    assert {(r["t"], r["p"], r["at"]) for r in found.collect()} == want


def test_a_very_long_header_finds_its_company(spark):
    header = "Prepaid " * 4000 + "Northwind Traders hours"
    headers = spark.createDataFrame([(3, header, 5.0)], "col int, header string, remaining double")
    companies = spark.createDataFrame([(i, f"Prepaid Partner {i}") for i in range(500)] + [(900, " Northwind Traders ")], "company_id bigint, name string")
    assert workbook.match_headers_to_companies(headers, companies).first()["company_id"] == 900


def test_upper_medians(spark):
    made = random.Random(2)
    rows = [(g, float(made.randrange(9))) for g, n in (("a", 1), ("b", 2), ("c", 501)) for _ in range(n)]
    got = {r["g"]: r["v"] for r in upper_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {g: sorted(v for k, v in rows if k == g)[n // 2] for g, n in (("a", 1), ("b", 2), ("c", 501))}


def test_arrivals_in_any_batches_give_the_figures_of_the_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    whole = Tables(spark, root).time_entries
    days = F.to_date("created_at")
    batches = [whole.where(days <= "2030-03-31"), whole.where((days > "2030-03-31") & (days <= "2030-08-31")), whole.where(days > "2030-08-31")]
    folder, want = tempfile.mkdtemp(prefix="refresh-"), Model(spark, root).people_monthly.toPandas()
    for i, part in enumerate(batches):
        changes = jobs.refresh_people(spark, root, part, f"b{i}", f"{folder}/three")
    again = jobs.refresh_people(spark, root, batches[2], "b2", f"{folder}/three")
    for got in (changes, again, spark.read.schema(changes.schema).parquet(f"{folder}/three/people")):
        assert_same_rows(got.select(*want.columns).toPandas(), want)
    rows = changes.toPandas()
    late = batches[2].where("person_id IS NOT NULL AND entry_date IS NOT NULL")
    assert rows["entries_added"].sum() == late.count()
    assert set(rows["status"]) == {"new", "changed", "unchanged"}
    assert (rows.loc[rows["status"] == "unchanged", "hours"] == rows.loc[rows["status"] == "unchanged", "hours_before"]).all()
    assert set(again.where("entries_added > 0").toPandas()["status"]) == {"changed"}
