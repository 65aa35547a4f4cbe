"""Plan workbooks read from their cell table ``(file, sheet, row, col, text, number)``.

A plan year has a finance sheet ``PLAN <year>`` and a staff sheet ``Staff <year>``
whose items sit at fixed coordinates; the coordinates changed between years, so
each year names a layout. Layouts are expanded into a small coordinate table
(item, row, col, month) that is joined to the cells, so every year goes through
the same code path. Among the files named ``plan_<year>...`` the greatest name
wins for that year.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.config import DEFAULT, Settings
from servicelens.functions import has_text, norm_name, round_half_up, to_percent, units
from servicelens.operators.matching import occurrences

log = logging.getLogger(__name__)

# Cell coordinates of each workbook layout, numbered from 1.
LAYOUTS = {
    "older": {
        "first_month_col": 14,
        "revenue_row": 3,
        "people_cost_rows": (),
        "total_cost_row": None,
        "margin_row": 39,
        "margin_pct_row": 40,
        "people_margin_row": None,
        "people_margin_pct_row": None,
        "staff_rows": (9, 28),
        "hire_rows": None,
        "name_col": 2,
        "billability_col": 12,
        "rate_col": 27,
        "hire_revenue_first_col": None,
        "hire_cost_first_col": None,
        "zero_rate_becomes": None,
        "budget_target_rate": None,
    },
    "newer": {
        "first_month_col": 2,
        "revenue_row": 3,
        "people_cost_rows": (12, 13, 14, 16, 17),
        "total_cost_row": 21,
        "margin_row": 23,
        "margin_pct_row": 24,
        "people_margin_row": 25,
        "people_margin_pct_row": 26,
        "staff_rows": (9, 26),
        "hire_rows": (33, 35),
        "name_col": 2,
        "billability_col": 13,
        "rate_col": 28,
        "hire_revenue_first_col": 30,
        "hire_cost_first_col": 44,
        "zero_rate_becomes": 112.0,
        "budget_target_rate": 112.0,
    },
}

# Words expected in the row label (column 1) of each finance item.
ROW_LABEL_WORDS = {
    "revenue": "revenue",
    "total_cost": "cost",
    "margin": "margin",
    "margin_pct": "%",
}

_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("month_no", T.IntegerType()),
    ]
)


def _year_layouts(settings: Settings) -> dict[int, dict]:
    return {int(y): LAYOUTS[name] for y, name in settings.layouts.items()}


def finance_spec(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """(year, item, row, col, month_no) of every finance cell the layouts read."""
    rows = []
    for year, lay in _year_layouts(settings).items():
        margin_row = lay["people_margin_row"] or lay["margin_row"]
        margin_pct_row = lay["people_margin_pct_row"] or lay["margin_pct_row"]
        items = [("revenue", lay["revenue_row"]), ("margin", margin_row), ("margin_pct", margin_pct_row)]
        items += [("people_cost", r) for r in lay["people_cost_rows"]]
        if lay["total_cost_row"]:
            items.append(("total_cost", lay["total_cost_row"]))
        for m in range(1, 13):
            col = lay["first_month_col"] + m - 1
            rows += [(year, item, r, col, m) for item, r in items]
    return spark.createDataFrame(rows, _SPEC_SCHEMA)


def staff_spec(spark: SparkSession, settings: Settings = DEFAULT) -> DataFrame:
    """(year, item, row, col, month_no) of the staff sheet: names, targets and hire months."""
    rows = []
    for year, lay in _year_layouts(settings).items():
        lo, hi = lay["staff_rows"]
        staff = list(range(lo, hi + 1))
        hires = list(range(lay["hire_rows"][0], lay["hire_rows"][1] + 1)) if lay["hire_rows"] else []
        for r in staff + hires:
            rows += [
                (year, "name", r, lay["name_col"], None),
                (year, "billability", r, lay["billability_col"], None),
                (year, "rate", r, lay["rate_col"], None),
            ]
        for r in hires:
            for m in range(1, 13):
                rows.append((year, "hire_revenue", r, lay["hire_revenue_first_col"] + m - 1, m))
                rows.append((year, "hire_cost", r, lay["hire_cost_first_col"] + m - 1, m))
    return spark.createDataFrame(rows, _SPEC_SCHEMA)


def latest_plan_cells(cells: DataFrame) -> DataFrame:
    """Cells of the plan workbook chosen per year (greatest file name), with ``year``.

    Repeated cells are copies, so one per coordinate is kept.
    """
    named = cells.withColumn(
        "year", F.regexp_extract("file", r"^plan_(\d{4})", 1).try_cast("int")
    ).where(F.col("year").isNotNull())
    latest = units.group(named, "year").agg(F.max("file").alias("file"))
    return units.join(named, latest, ["year", "file"], "left_semi").dropDuplicates(
        [*units.keys(named), "file", "sheet", "row", "col"]
    )


def _sheet_cells(cells: DataFrame, prefix: str) -> DataFrame:
    plan = latest_plan_cells(cells)
    return plan.where(F.col("sheet") == F.concat(F.lit(prefix + " "), F.col("year").cast("string")))


def _month_spine(years: DataFrame) -> DataFrame:
    return units.pick(years, "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))


def plan_budget_monthly(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve rows per plan year: revenue, people cost, total cost, margin and margin %."""
    spark = cells.sparkSession
    spec = F.broadcast(finance_spec(spark, settings))
    fin = units.pick(_sheet_cells(cells, "PLAN"), "year", "row", "col", "number")
    vals = fin.join(spec, ["year", "row", "col"])
    agg = units.group(vals, "year", "month_no").agg(
        F.max(F.when(F.col("item") == "revenue", F.col("number"))).alias("revenue"),
        F.sum(F.when(F.col("item") == "people_cost", F.coalesce(F.col("number"), F.lit(0.0)))).alias(
            "_people_cost"
        ),
        F.max(F.when(F.col("item") == "total_cost", F.col("number"))).alias("total_cost"),
        F.max(F.when(F.col("item") == "margin", F.col("number"))).alias("margin"),
        F.max(F.when(F.col("item") == "margin_pct", F.col("number"))).alias("_margin_pct"),
    )
    years = units.pick(fin, "year").distinct()
    out = units.join(_month_spine(years), agg, ["year", "month_no"], "left")
    return units.pick(
        out,
        F.col("year").cast("int").alias("year"),
        F.format_string("%04d-%02d", F.col("year"), F.col("month_no")).alias("month"),
        "revenue",
        F.coalesce("_people_cost", F.lit(0.0)).alias("people_cost"),
        "total_cost",
        "margin",
        to_percent("_margin_pct").alias("margin_pct"),
    )


def plan_label_warnings(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Finance rows whose column-1 label lacks the expected word; the plan is still read."""
    spark = cells.sparkSession
    spec = finance_spec(spark, settings).select("year", "item", "row").distinct()
    spec = spec.where(F.col("item").isin(list(ROW_LABEL_WORDS)))
    words = F.create_map(*[F.lit(x) for kv in ROW_LABEL_WORDS.items() for x in kv])
    labels = _sheet_cells(cells, "PLAN").where(F.col("col") == 1).select(
        "year", "row", F.col("text").alias("label")
    )
    j = F.broadcast(spec).join(labels, ["year", "row"], "left")
    ok = F.coalesce(F.lower("label").contains(words[F.col("item")]), F.lit(False))
    return j.where(~ok).select("year", "item", "row", "label")


def warn_plan_labels(cells: DataFrame, settings: Settings = DEFAULT) -> int:
    """Log each unexpected finance row label; returns how many there were."""
    bad = plan_label_warnings(cells, settings).collect()
    for r in bad:
        log.warning("plan %s: row %s (%s) has label %r", r.year, r.row, r.item, r.label)
    return len(bad)


def _staff_values(cells: DataFrame, settings: Settings) -> DataFrame:
    spark = cells.sparkSession
    spec = F.broadcast(staff_spec(spark, settings))
    staff = units.pick(_sheet_cells(cells, "Staff"), "year", "row", "col", "text", "number")
    return staff.join(spec, ["year", "row", "col"])


def plan_people_targets(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per staff or new-hire row with a name: billability and rate targets, new-hire flag."""
    lay_rows = [
        (int(y), lay["hire_rows"][0] if lay["hire_rows"] else None, lay["zero_rate_becomes"], lay["budget_target_rate"])
        for y, lay in _year_layouts(settings).items()
    ]
    lay_df = cells.sparkSession.createDataFrame(
        lay_rows, "year int, first_hire_row int, zero_rate_becomes double, budget_target_rate double"
    )
    v = _staff_values(cells, settings).where(F.col("item").isin("name", "billability", "rate"))
    g = units.group(v, "year", "row").agg(
        F.max(F.when(F.col("item") == "name", F.col("text"))).alias("_name"),
        F.max(F.when(F.col("item") == "billability", F.col("number"))).alias("billability_target"),
        F.max(F.when(F.col("item") == "rate", F.col("number"))).alias("_rate"),
    )
    g = g.where(has_text("_name")).join(F.broadcast(lay_df), "year", "left")
    rate = F.when(
        (F.col("_rate") == 0) & F.col("zero_rate_becomes").isNotNull(), F.col("zero_rate_becomes")
    ).otherwise(F.col("_rate"))
    return units.pick(
        g,
        F.col("year").cast("int").alias("year"),
        F.col("row").cast("int").alias("row"),
        F.trim(F.regexp_replace("_name", r"^\s+|\s+$", "")).alias("name"),
        "billability_target",
        rate.alias("rate_target"),
        F.coalesce(F.col("row") >= F.col("first_hire_row"), F.lit(False)).alias("is_new_hire"),
        "budget_target_rate",
    )


def new_hire_monthly(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Σ planned new hires' revenue and cost per plan year and month (missing cells 0)."""
    v = _staff_values(cells, settings).where(F.col("item").isin("hire_revenue", "hire_cost"))
    return units.group(v, "year", "month_no").agg(
        F.sum(F.when(F.col("item") == "hire_revenue", F.coalesce("number", F.lit(0.0)))).alias("hire_revenue"),
        F.sum(F.when(F.col("item") == "hire_cost", F.coalesce("number", F.lit(0.0)))).alias("hire_cost"),
    )


def plan_scenarios(cells: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each plan month twice: as read, and with planned new hires added (margin recomputed)."""
    bm = plan_budget_monthly(cells, settings)
    cur = units.pick(
        bm,
        F.lit("budget_current").alias("scenario"), "month", "revenue", "people_cost", "margin", "margin_pct"
    )
    hires = units.pick(
        new_hire_monthly(cells, settings),
        F.format_string("%04d-%02d", F.col("year"), F.col("month_no")).alias("month"),
        "hire_revenue",
        "hire_cost",
    )
    w = units.join(bm, hires, "month", "left")
    rev = F.col("revenue") + F.coalesce("hire_revenue", F.lit(0.0))
    cost = F.col("people_cost") + F.coalesce("hire_cost", F.lit(0.0))
    margin = rev - cost
    with_hires = units.pick(
        w,
        F.lit("budget_with_new_hires").alias("scenario"),
        "month",
        rev.alias("revenue"),
        cost.alias("people_cost"),
        margin.alias("margin"),
        round_half_up(F.when(rev == 0, F.lit(0.0)).otherwise(F.try_divide(margin, rev) * F.lit(100.0)), 1).alias(
            "margin_pct"
        ),
    )
    return cur.unionByName(with_hires)


def prepaid_headers(cells: DataFrame, workbook: str = "prepaid_balances.xlsx", sheet: str = "2030") -> DataFrame:
    """(col, header, remaining) of the prepaid sheet: row-2 headers and their 'Remaining' cell."""
    s = cells.where((F.col("file") == workbook) & (F.col("sheet") == sheet)).dropDuplicates(
        [*units.keys(cells), "file", "sheet", "row", "col"]
    )
    headers = s.where(
        (F.col("row") == 2)
        & (F.col("col") >= 3)
        & has_text("text")
        & ~F.trim("text").rlike(r"^\d{4}$")
    )
    remaining = s.where((F.col("col") == 2) & F.col("row").between(3, 6) & (F.trim("text") == "Remaining"))
    balance = units.join(s, units.group(remaining).agg(F.min("row").alias("row")), "row", "left_semi")
    balance = units.pick(balance, "col", F.col("number").alias("_bal"))
    return units.pick(
        units.join(units.pick(headers, "col", F.col("text").alias("header")), balance, "col", "left"),
        "col", "header", F.coalesce("_bal", F.lit(0.0)).alias("remaining")
    )


def match_headers_to_companies(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """Header → company whose trimmed lower-cased name is inside the lower-cased header.

    The longest name wins, then the smallest id. The names are looked up at each place
    of a header, so neither a long header nor many companies make it slow.
    """
    texts = units.pick(headers, "col", F.lower("header").alias("_low"))
    comp = units.pick(companies, "company_id", F.col("name").alias("company_name"), norm_name("name").alias("_norm"))
    best = units.group(occurrences(texts, "_low", comp, "_norm"), "col").agg(
        F.min(
            F.struct(
                (-F.length("_norm")).alias("_neg_len"),
                F.col("company_id"),
                F.col("company_name"),
            )
        ).alias("_best")
    )
    return units.pick(
        units.join(headers, best, "col", "left"),
        "col",
        "header",
        "remaining",
        F.col("_best.company_id").alias("company_id"),
        F.col("_best.company_name").alias("company_name"),
    )


def prepaid_balances(cells: DataFrame, companies: DataFrame) -> DataFrame:
    """Remaining prepaid balance per client company (headers matching no company dropped)."""
    m = match_headers_to_companies(prepaid_headers(cells), companies)
    return units.group(m.where(F.col("company_id").isNotNull()), "company_id").agg(
        F.max("company_name").alias("company_name"), F.sum("remaining").alias("remaining")
    )


def warn_unmatched_headers(cells: DataFrame, companies: DataFrame) -> int:
    """Log prepaid headers that name no known company; returns how many there were."""
    m = match_headers_to_companies(prepaid_headers(cells), companies)
    bad = m.where(F.col("company_id").isNull()).select("col", "header").collect()
    for r in bad:
        log.warning("prepaid header in column %s matches no company: %r", r.col, r.header)
    return len(bad)
