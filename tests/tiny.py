"""Builds a tiny set of input tables in a fresh folder (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from servicelens.sources.tables import SCHEMAS


def write_tables(spark: SparkSession, **tables: list[tuple]) -> str:
    """Write each given table (rows as tuples in schema order); absent tables are written empty."""
    root = tempfile.mkdtemp(prefix="tiny-tables-")
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


D = dt.date
T = dt.datetime


def entry(eid, day, person, service, minutes, billable, cost, note):
    """A time entry row; costs are split 80/20 into work and overhead."""
    work = None if cost is None else cost * 4 // 5
    over = None if cost is None else cost - work
    return (eid, person, service, day, minutes, billable, cost, work, over, note, True, T(2030, 3, 1))


def deal(deal_id, name, company, budgeted_min=0, worked_min=0, budget_cents=0, cost_cents=0, revenue_cents=0,
         pos=0, snapshot=D(2030, 9, 30), closed=None, delivered=None, days_idle=None, budget=True, deal_type=2):
    return (deal_id, snapshot, pos, name, company, None, budget, deal_type, days_idle, budget_cents, revenue_cents,
            cost_cents, None, None, None, None, None, None, None, budgeted_min, worked_min, delivered, closed, None)


def service(sid, deal_id, type_id, name, billing, price_cents, pos=None, unit=1, billable=None, cap=False,
            revenue_cents=0, worked_min=0, quantity=None, deleted=None):
    billable = billing != 3 if billable is None else billable
    return (sid, sid if pos is None else pos, deal_id, type_id, name, billing, unit, billable, cap, price_cents,
            revenue_cents, 0, worked_min, quantity, deleted)
