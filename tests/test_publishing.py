"""What the publishing jobs write can be read back as it was."""

import tempfile

from servicelens import jobs
from servicelens.model import Model
from servicelens.sources.store import CSV_READ_OPTIONS, write_csv_reports
from tests.compare import assert_same_rows


def test_csv_reports_keep_every_text(spark):
    texts = ["", None, " lead and trail ", 'say "hi"', "a,b", "two\nlines", '""', "é"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    folder = tempfile.mkdtemp(prefix="reports-")
    listing = {r["report"]: r["rows"] for r in write_csv_reports({"texts": table, "none": table.where("i < 0")}, folder).collect()}
    assert listing == {"texts": len(texts), "none": 0}
    back = spark.read.options(**CSV_READ_OPTIONS).csv(f"{folder}/texts").collect()
    assert {int(r["i"]): r["t"] for r in back} == dict(enumerate(texts))


def test_report_exports_hold_their_marts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    m, listing = Model(spark, root), jobs.report_csv_exports(spark, root, teams=["no such team"]).collect()
    rows = {r["report"]: r["rows"] for r in listing}
    assert set(rows) == {*jobs.REPORTS, *jobs.SECTION_EXPORTS}
    for name in ("financial_monthly", "overbudget", "client_report"):
        assert rows[name] == getattr(m, name).count()
    assert rows["export_scorecard"] == m.person_scorecard.count() and rows["export_pso_health"] == m.pso_health.count()
    assert rows["export_people"] == 0
    path = next(r["path"] for r in listing if r["report"] == "export_scorecard")
    first = spark.read.options(**CSV_READ_OPTIONS).csv(path).where("person_name IS NOT NULL").first()
    assert int(first["missing_notes"]) == int(first["entries_nonzero"]) - int(first["with_note"])


def test_the_dashboard_holds_every_dataset(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    m, listing = Model(spark, root), {r["mart"]: r for r in jobs.dashboard_refresh(spark, root).collect()}
    assert set(listing) == {"enriched_entries", *jobs.DASHBOARD_MARTS}
    assert listing["enriched_entries"]["rows"] == m.tables.time_entries.count()
    for name in ("person_revenue", "client_totals", "deals_summary"):
        assert_same_rows(spark.read.parquet(listing[name]["path"]).toPandas(), getattr(m, name).toPandas())
