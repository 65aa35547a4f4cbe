"""Thresholds, tie rules and matching rules on small made-up tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from servicelens import jobs
from servicelens.model import Model
from servicelens.operators import dims, period
from servicelens.operators.ranking import ordered_scan
from servicelens.plans import people, workbook
from servicelens.sources.tables import SCHEMAS
from tests.tiny import D, deal, service, write_tables


def test_burn_flags_at_the_boundaries(spark):
    root = write_tables(
        spark,
        deals=[
            deal(1, "exactly seventy", 10, budgeted_min=6000, worked_min=4200),
            deal(2, "exactly hundred", 10, budgeted_min=6000, worked_min=6000),
            deal(3, "over", 10, budgeted_min=6000, worked_min=6001),
            deal(4, "cost only", 10, budget_cents=1000, cost_cents=800),
            deal(5, "no budget", 10),
            deal(6, "not client", 10, budgeted_min=60, worked_min=600, deal_type=1),
        ],
        companies=[(10, "Client")],
    )
    ob = {r["deal_id"]: r for r in Model(spark, root).overbudget.collect()}
    assert set(ob) == {1, 2, 3, 4}
    assert ob[1]["flag"] == "GREEN"
    assert ob[2]["flag"] == "AMBER"
    assert ob[3]["flag"] == "RED"
    assert ob[4]["flag"] == "AMBER" and ob[4]["hours_burn"] is None
    assert ob[3]["overspend_hours"] == pytest.approx(0.0)
    assert ob[4]["service_type"] == "(no type)"


def test_newest_snapshot_and_lowest_pos(spark):
    rows = [
        deal(1, "old name", 10, snapshot=D(2030, 9, 1)),
        deal(1, "second", 10, pos=5),
        deal(1, "first", 10, pos=2),
        deal(2, "only old", 10, snapshot=D(2030, 9, 1)),
    ]
    cur = dims.current_deals(spark.createDataFrame(rows, _ddl("deals")), spark.createDataFrame([], _ddl("companies")))
    got = {r["deal_id"]: r["name"] for r in cur.collect()}
    assert got == {1: "first"}


def _ddl(name):
    from servicelens.sources.tables import SCHEMAS

    return SCHEMAS[name]


def test_dominant_type_ties_go_to_the_type_seen_first(spark):
    svc = spark.createDataFrame(
        [
            service(1, 9, 2, "b", 2, 0, pos=5),
            service(2, 9, 1, "a", 2, 0, pos=7),
            service(3, 9, 2, "b", 2, 0, pos=8, deleted=None),
            service(4, 9, 1, "a", 2, 0, pos=9),
        ],
        _ddl("services"),
    )
    types = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], _ddl("service_types"))
    out = dims.dominant_service_type(svc, types).collect()
    assert [(r["deal_id"], r["service_type"], r["n_services"]) for r in out] == [(9, "Beta", 2)]


def test_upper_median_cut(spark):
    cp = spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate([(1, 10), (2, 20), (3, 30), (4, 40)])],
        "client_id bigint, revenue double, gm_pct double",
    )
    sp = spark.createDataFrame([], "service_type string, revenue double, gm_pct double")
    q = {r["entity"]: r for r in period.quadrants(cp, sp).collect()}
    assert q["0"]["x_cut"] == 3.0 and q["0"]["y_cut"] == 30.0
    assert q["2"]["quadrant"] == "high_high" and q["1"]["quadrant"] == "low_low"


def test_ordered_scan_matches_a_plain_running_total(spark):
    data = [(i, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(data, "k bigint, v double")
    got = ordered_scan(df, [F.col("v").desc(), F.col("k").asc()], sum_col="v", max_col="k", partitions=7).collect()
    order = sorted(data, key=lambda r: (-r[1], r[0]))
    running, best = 0.0, None
    expect = {}
    for rank, (k, v) in enumerate(order, 1):
        running += v
        expect[k] = (rank, running, best)
        best = k if best is None else max(best, k)
    for r in got:
        rank, run, prior = expect[r["k"]]
        assert r["rank"] == rank
        assert r["running_sum"] == pytest.approx(run)
        assert r["prior_max"] == prior


def test_budget_people_tiers(spark):
    plan = spark.createDataFrame(
        [
            (2030, 9, "Ann One", 0.8, 100.0, False, 112.0),
            (2030, 10, "bob", 0.7, 110.0, False, 112.0),
            (2030, 11, "C. Three", 0.6, None, False, 112.0),
            (2030, 12, "Nobody", 0.5, 90.0, False, 112.0),
            (2030, 33, "New hire 1", 0.7, 110.0, True, 112.0),
        ],
        "year int, row int, name string, billability_target double, rate_target double, is_new_hire boolean, "
        "budget_target_rate double",
    )
    te = spark.createDataFrame(
        [(1, "Ann One"), (2, "Bob Two"), (3, "Bobby Four"), (4, "Cy Three"), (5, "Three")],
        "person_id bigint, person_name string",
    )
    bp = {r["row"]: r for r in people.budget_people(plan, te).collect()}
    assert (bp[9]["person_id"], bp[9]["tier"]) == (1, 1)
    assert (bp[10]["person_id"], bp[10]["tier"]) == (2, 2)
    assert (bp[11]["person_id"], bp[11]["tier"]) == (5, 3)
    assert bp[12]["person_id"] is None
    assert 33 not in bp


def test_prepaid_headers_pick_the_longest_company_name(spark):
    cells = spark.createDataFrame(
        [
            ("prepaid_balances.xlsx", "2030", 2, 2, "2030", None),
            ("prepaid_balances.xlsx", "2030", 2, 3, "ACME LABS hours", None),
            ("prepaid_balances.xlsx", "2030", 2, 4, "Unknown prepaid", None),
            ("prepaid_balances.xlsx", "2030", 2, 5, "acme prepaid", None),
            ("prepaid_balances.xlsx", "2030", 4, 2, "Remaining", None),
            ("prepaid_balances.xlsx", "2030", 4, 3, None, 40.0),
            ("prepaid_balances.xlsx", "2030", 4, 4, None, 7.0),
            ("prepaid_balances.xlsx", "2030", 4, 5, "tbd", None),
            ("prepaid_balances.xlsx", "2030", 5, 2, "Remaining", None),
            ("prepaid_balances.xlsx", "2030", 5, 3, None, 999.0),
        ],
        _ddl("plan_cells"),
    )
    companies = spark.createDataFrame([(1, "Acme"), (2, " Acme Labs "), (3, "")], _ddl("companies"))
    got = {r["company_id"]: r["remaining"] for r in workbook.prepaid_balances(cells, companies).collect()}
    assert got == {2: 40.0, 1: 0.0}


def test_budget_people_aliases_come_first_and_can_block(spark):
    plan = spark.createDataFrame(
        [(2030, 9, "Ann", 0.8, 100.0, False, 112.0), (2030, 10, "bob", 0.7, 110.0, False, 112.0)],
        "year int, row int, name string, billability_target double, rate_target double, is_new_hire boolean, "
        "budget_target_rate double",
    )
    te = spark.createDataFrame([(1, "Ann One"), (2, "Bob Two"), (3, "Zed Alias")], "person_id bigint, person_name string")
    aliases = spark.createDataFrame([("Ann", "Zed Alias"), ("bob", None)], "plan_name string, person_name string")
    bp = {r["row"]: r for r in people.budget_people(plan, te, aliases).collect()}
    assert (bp[9]["person_id"], bp[9]["tier"]) == (3, 0)
    assert bp[10]["person_id"] is None


def test_ranks_are_distinct_beyond_the_samplers_reach(spark):
    n = 60_000
    rows = spark.range(n).select(F.col("id").alias("k"), (F.hash("id") % 50).cast("double").alias("v"), F.lit("wide").alias("extra"))
    got = ordered_scan(rows, [F.col("v").asc(), F.col("k").asc()], sum_col="v", partitions=8)
    assert got.select("rank").distinct().count() == n
    last = got.orderBy(F.col("rank").desc()).first()
    assert last["rank"] == n and last["running_sum"] == rows.agg(F.sum("v")).first()[0]


def test_answers_follow_the_tables(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in SCHEMAS:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    before = jobs.people_summary(spark, root).agg(F.sum("hours")).first()[0]
    more = spark.read.parquet(f"{root}/time_entries.parquet").withColumn("entry_id", F.col("entry_id") + 10**9)
    more.write.mode("append").parquet(f"{root}/time_entries.parquet")
    assert abs(jobs.people_summary(spark, root).agg(F.sum("hours")).first()[0] - 2 * before) < 1e-3 * before


def test_adhoc_sql_reads_comments_and_refuses_changes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.adhoc_sql(spark, root, "SELECT count(*) AS n, ';' AS s FROM time_entries -- all").first()["s"] == ";"
    assert jobs.adhoc_sql(spark, root, "SELECT deal_id FROM deals").count() > 0
    for text in ("DROP VIEW deals", "SELECT 1; SELECT 2", "INSERT INTO deals VALUES (1)"):
        with pytest.raises(Exception):
            jobs.adhoc_sql(spark, root, text)


def test_two_folders_keep_their_own_snapshots(spark, data_dir):
    first = sorted(map(tuple, jobs.snapshot_store(spark, f"{data_dir}/sf0.01").collect()))
    jobs.snapshot_store(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, jobs.snapshot_store(spark, f"{data_dir}/sf0.01").collect())) == first
