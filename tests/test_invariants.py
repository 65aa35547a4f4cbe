"""Invariants on the sf0.01 tables: row counts, money conservation, partition independence."""

import pytest
from pyspark.sql import functions as F

from servicelens.model import Model


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return Model(spark, f"{data_dir}/sf0.01")


def test_enrichment_keeps_every_row(model):
    assert model.te.count() == model.tables.time_entries.count()


def test_flat_cost_adds_up_to_the_monthly_amount(model):
    flat = model.tables.flat_costs.where("monthly_cents IS NOT NULL")
    per_month = (
        model.te.join(flat, "person_id")
        .groupBy("person_id", "month", "monthly_cents")
        .agg(F.sum("work_cost").alias("c"), F.sum("minutes").alias("m"))
        .where(F.col("m") > 0)
        .collect()
    )
    assert per_month
    for r in per_month:
        assert r["c"] == pytest.approx(r["monthly_cents"] / 100.0)


def test_reconciled_person_revenue_matches_company_revenue(model):
    pr = model.person_revenue.groupBy("month").agg(F.sum("revenue").alias("people"), F.sum("hours").alias("h"))
    fm = model.financial_monthly.select("month", "revenue")
    rows = pr.join(fm, "month").where(F.col("h") > 0).collect()
    assert rows
    for r in rows:
        assert abs(r["people"] - r["revenue"]) <= 1.0 + 1e-6


def test_margin_bridge_adds_up(model):
    for r in model.margin_bridge.collect():
        assert r["volume"] + r["rate"] + r["cost_effect"] + r["residual"] == pytest.approx(r["delta_gm"])


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    outs = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        m = Model(spark, root)
        outs.append(sorted(map(tuple, m.financial_monthly.collect())))
        outs.append(sorted(map(tuple, m.client_totals.collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[2]
    assert outs[1] == outs[3]
