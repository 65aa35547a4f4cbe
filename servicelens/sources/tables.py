"""Typed access to the landed input tables.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Reads are lazy; column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "time_entries",
    "services",
    "deals",
    "revenue_reports",
    "bookings",
    "people",
    "teams",
    "companies",
    "service_types",
    "flat_costs",
    "plan_cells",
    "pnl_entries",
)


# Column types of each input table. Reading with a declared schema skips
# footer-based inference, which matters when a table is many thousands of files.
SCHEMAS = {
    "time_entries": "entry_id bigint, person_id bigint, service_id bigint, entry_date date, time bigint, "
    "billable_time bigint, cost bigint, work_cost bigint, overhead_cost bigint, note string, approved boolean, "
    "created_at timestamp_ntz",
    "services": "service_id bigint, pos bigint, deal_id bigint, service_type_id bigint, name string, "
    "billing_type_id int, unit_id int, billable boolean, budget_cap_enabled boolean, price bigint, revenue bigint, "
    "billable_time bigint, worked_time bigint, quantity double, deleted_at timestamp_ntz",
    "deals": "deal_id bigint, snapshot_date date, pos bigint, name string, company_id bigint, project_id bigint, "
    "budget boolean, deal_type_id int, days_since_last_activity bigint, budget_total bigint, revenue bigint, "
    "cost bigint, profit bigint, invoiced bigint, pending_invoicing bigint, services_revenue bigint, "
    "budget_used bigint, projected_revenue bigint, expense bigint, budgeted_time bigint, worked_time bigint, "
    "delivered_on date, closed_at timestamp_ntz, last_activity_at timestamp_ntz",
    "revenue_reports": "record_id string, report string, date_period string, service_type_id bigint, "
    "total_recognized_revenue bigint, total_invoiced bigint, total_cost bigint, total_recognized_profit bigint, "
    "fetched_at timestamp_ntz",
    "bookings": "booking_id bigint, person_id bigint, service_id bigint, project_id bigint, started_on date, "
    "ended_on date, time bigint, total_time bigint",
    "people": "person_id bigint, first_name string, last_name string",
    "teams": "team_id bigint, pos bigint, name string, members array<bigint>",
    "companies": "company_id bigint, name string",
    "service_types": "service_type_id bigint, name string",
    "flat_costs": "person_id bigint, monthly_cents bigint",
    "plan_cells": "file string, sheet string, row int, col int, text string, number double",
    "pnl_entries": "scenario string, year int, line string, month_no int, amount double",
}


class Tables:
    """Lazy handles on the input tables: those of a folder, or the given ones."""

    def __init__(self, spark: SparkSession, root: str | dict[str, DataFrame]):
        self.spark = spark
        self.given = root if isinstance(root, dict) else {}
        self.root = "" if isinstance(root, dict) else root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if self.given:
            return self.given[name]
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    @cached_property
    def time_entries(self) -> DataFrame:
        return self.read("time_entries")

    @cached_property
    def services(self) -> DataFrame:
        return self.read("services")

    @cached_property
    def deals(self) -> DataFrame:
        return self.read("deals")

    @cached_property
    def revenue_reports(self) -> DataFrame:
        return self.read("revenue_reports")

    @cached_property
    def bookings(self) -> DataFrame:
        return self.read("bookings")

    @cached_property
    def people(self) -> DataFrame:
        return self.read("people")

    @cached_property
    def teams(self) -> DataFrame:
        return self.read("teams")

    @cached_property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @cached_property
    def service_types(self) -> DataFrame:
        return self.read("service_types")

    @cached_property
    def flat_costs(self) -> DataFrame:
        return self.read("flat_costs")

    @cached_property
    def plan_cells(self) -> DataFrame:
        return self.read("plan_cells")

    @cached_property
    def pnl_entries(self) -> DataFrame:
        return self.read("pnl_entries")
