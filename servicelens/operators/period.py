"""Period analytics: questions asked of the monthly marts over a month range.

Every operator here starts from an additive monthly mart (people, service
types, clients, finance), slices it to the period, re-aggregates and derives
ratios, benchmarks, grids, rankings and quadrants. The marts are already small
(one row per entity and month), so the windows used here run over aggregated
rows only.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.config import DEFAULT, Settings
from servicelens.functions import clamp, fsum, norm_name, ratio, round_half_up, units
from servicelens.operators.ranking import ordered_scan, top_k, upper_medians


# ---- slicing -----------------------------------------------------------------

def slice_period(df: DataFrame, start: str, end: str, teams: list[str] | None = None) -> DataFrame:
    """Rows whose month lies in [start, end]; ``teams`` None keeps all, an empty list keeps none."""
    out = df.where(F.col("month").between(start, end))
    if teams is not None:
        out = out.where(F.col("team").isin(list(teams))) if teams else out.where(F.lit(False))
    return out


def is_internal_type(c="service_type") -> Column:
    """Internal service types: the name contains 'intern' (plain substring) or is R&D."""
    low = F.lower(F.col(c))
    return F.coalesce(low.contains("intern") | (low == "r&d"), F.lit(False))


def is_house_client(c="client_name", house=DEFAULT.house_accounts) -> Column:
    """Unnamed clients and the house accounts, compared trimmed and lower-cased."""
    n = norm_name(c)
    return n.isNull() | (n == "") | n.isin(list(house))


def gm_pct_loss_form(r: Column, c: Column) -> Column:
    """gm / R × 100 when R > 0; −100 when R ≤ 0 and C > 0; else null."""
    return F.when(r > 0, (r - c) / r * F.lit(100.0)).when(c > 0, F.lit(-100.0))


def _sum(c: str) -> Column:
    return F.coalesce(fsum(c), F.lit(0.0)).alias(c)


# ---- people ------------------------------------------------------------------

def _target_of_person(budget_people: DataFrame, year: int) -> DataFrame:
    """person_id → billability target (fraction) of the greatest matching plan row of ``year``."""
    rows = budget_people.where((F.col("year") == year) & F.col("person_id").isNotNull())
    return units.group(rows, "person_id").agg(
        F.max_by("billability_target", "row").alias("_target"), F.max_by("rate_target", "row").alias("_rate")
    )


def _blended(blended: DataFrame, year: int, col: str) -> DataFrame:
    """The greatest blended target of ``year``, as ``_blended``, for each business unit."""
    return units.group(blended.where(F.col("year") == year)).agg(F.max(col).alias("_blended"))


def person_period(
    person_revenue: DataFrame,
    budget_people: DataFrame,
    blended: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Per person over the period: util, eff, margin, cost per billable hour and gaps to benchmarks."""
    rows = slice_period(person_revenue, settings.period_start, settings.period_end)
    g = units.group(rows, "person_id").agg(
        _sum("hours"), _sum("billable_hours"), _sum("cost"), _sum("revenue")
    ).where(F.col("hours") > 0)
    g = units.join(g, _target_of_person(budget_people, settings.plan_year), "person_id", "left")
    g = units.beside(g, _blended(blended, settings.plan_year, "target_util"))
    H, B, C, R = (F.col(c) for c in ("hours", "billable_hours", "cost", "revenue"))
    target_util = F.coalesce(F.col("_target") * F.lit(100.0), F.col("_blended"))
    g = units.pick(
        g,
        "person_id",
        "hours",
        "billable_hours",
        "cost",
        "revenue",
        (ratio(B, H) * F.lit(100.0)).alias("util"),
        ratio(R, H).alias("eff"),
        (R - C).alias("gm"),
        (ratio(R - C, R) * F.lit(100.0)).alias("gm_pct"),
        ratio(C, B).alias("cost_per_billable"),
        target_util.alias("target_util"),
    )
    margin = fsum("revenue") - fsum("cost")
    everyone = units.group(g).agg(
        (fsum("eff") / F.count("eff")).alias("_eff"), (ratio(margin, fsum("revenue")) * F.lit(100.0)).alias("_gm_pct")
    )
    return units.beside(g, everyone).select(
        *g.columns,
        (F.col("util") - F.col("target_util")).alias("util_gap"),
        (F.col("eff") - F.col("_eff")).alias("eff_gap"),
        (F.col("gm_pct") - F.col("_gm_pct")).alias("gm_gap"),
    )


def people_trend(
    person_revenue: DataFrame,
    blended: DataFrame,
    plan_people: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Per month and for the whole period: headcount, hours, revenue, util, eff, arph vs targets."""
    rows = slice_period(person_revenue, settings.period_start, settings.period_end)
    g = units.rollup(rows, "month").agg(
        F.count_distinct(F.when(F.col("hours") > 0, F.col("person_id"))).alias("headcount"),
        _sum("hours"),
        _sum("billable_hours"),
        _sum("revenue"),
        F.grouping("month").alias("_total"),
    )
    planned = units.group(plan_people.where(F.col("year") == settings.plan_year)).agg(
        (F.avg("billability_target") * F.lit(100.0)).alias("_planned")
    )
    g = units.beside(units.beside(g, _blended(blended, settings.plan_year, "target_util")), planned)
    H, B, R = F.col("hours"), F.col("billable_hours"), F.col("revenue")
    is_total = F.col("_total") == 1
    return units.pick(
        g,
        F.when(is_total, F.lit("PERIOD")).otherwise(F.col("month")).alias("month"),
        "headcount",
        "hours",
        "billable_hours",
        "revenue",
        (ratio(B, H) * F.lit(100.0)).alias("util"),
        ratio(R, H).alias("eff"),
        ratio(R, B).alias("arph"),
        F.when(is_total, F.col("_planned")).otherwise(F.col("_blended")).alias("target_util"),
    )


def people_matrix(person_revenue: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Person × month utilisation cells, a pooled row per month, and each person's mean cell."""
    rows = slice_period(person_revenue, settings.period_start, settings.period_end)
    g = units.rollup(rows, "month", "person_id").agg(
        _sum("hours"), _sum("billable_hours"), F.grouping_id().alias("_gid")
    ).where(F.col("month").isNotNull() & F.col("_gid").isin(0, 1))
    value = F.when(F.col("hours") > 0, F.col("billable_hours") / F.col("hours") * F.lit(100.0))
    g = units.pick(
        g,
        F.when(F.col("_gid") == 0, F.lit("person")).otherwise(F.lit("pooled")).alias("entity"),
        F.when(F.col("_gid") == 0, F.col("person_id")).alias("person_id"),
        "month",
        "hours",
        value.alias("value"),
    )
    means = units.group(g.where(F.col("entity") == "person"), "person_id").agg(
        (fsum("value") / F.count("value")).alias("mean_value")
    )
    return units.pick(units.join(g, means, "person_id", "left"), "entity", "person_id", "month", "hours", "value", "mean_value")


def trajectory_points(person_revenue: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Busy months (hours > 5) of people with period hours > 10 and at least two such months."""
    rows = slice_period(person_revenue, settings.period_start, settings.period_end)
    pm = units.group(rows, "person_id", "month").agg(_sum("hours"), _sum("billable_hours"), _sum("revenue"))
    per = units.group(pm, "person_id").agg(
        fsum("hours").alias("_period_hours"), F.count_if(F.col("hours") > 5).alias("points")
    ).where((F.col("_period_hours") > 10) & (F.col("points") >= 2))
    pts = units.join(pm.where(F.col("hours") > 5), units.pick(per, "person_id", "points"), "person_id")
    return units.pick(
        pts,
        "person_id",
        "month",
        "hours",
        (F.col("billable_hours") / F.col("hours") * F.lit(100.0)).alias("util"),
        (F.col("revenue") / F.col("hours")).alias("eff"),
        "points",
    )


def trajectory(points: DataFrame) -> DataFrame:
    """First-to-last move of util and eff per person, with a verdict."""
    g = units.group(points, "person_id").agg(
        F.count("*").alias("points"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min_by(F.struct("util", "eff"), "month").alias("_first"),
        F.max_by(F.struct("util", "eff"), "month").alias("_last"),
    )
    du = F.col("_last.util") - F.col("_first.util")
    de = F.col("_last.eff") - F.col("_first.eff")
    verdict = (
        F.when((du >= 0) & (de >= 0), F.lit("improving"))
        .when((du < 0) & (de < 0), F.lit("declining"))
        .otherwise(F.lit("mixed"))
    )
    return units.pick(g, "person_id", "points", "first_month", "last_month", du.alias("util_change"),
                    de.alias("eff_change"), verdict.alias("verdict"))


def trajectory_density(points: DataFrame, grid: int = 41, keep_above: float = 0.05) -> DataFrame:
    """Weighted Gaussian density of each person's monthly (util, eff) points on a grid.

    A person's points are at most the months of the period, so they are gathered
    into one small array per person; the density of a cell is an array fold, with
    no join between grid and points.
    """
    per = units.group(points, "person_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "util", "eff", "hours"))).alias("pts"),
        F.min("util").alias("_umin"),
        F.max("util").alias("_umax"),
        F.min("eff").alias("_emin"),
        F.max("eff").alias("_emax"),
        F.max("hours").alias("_hmax"),
        F.count("*").alias("_n"),
    )
    steps = grid - 1
    per = per.withColumns(
        {
            "_ulo": F.greatest(F.lit(0.0), F.col("_umin") - 10),
            "_uhi": F.least(F.lit(100.0), F.col("_umax") + 10),
            "_elo": F.greatest(F.lit(0.0), F.col("_emin") - 15),
            "_ehi": F.col("_emax") + 15,
        }
    ).withColumns(
        {
            "_bu": F.greatest(F.lit(0.12) * (F.col("_uhi") - F.col("_ulo")), F.lit(3.0)),
            "_be": F.greatest(F.lit(0.12) * (F.col("_ehi") - F.col("_elo")), F.lit(3.0)),
            "_w": F.transform(
                "pts",
                lambda p, i: (F.lit(0.3) + F.lit(0.7) * i / (F.col("_n") - 1))
                * (F.lit(0.5) + F.lit(0.5) * p["hours"] / F.col("_hmax")),
            ),
        }
    )

    def place(cell: Column) -> tuple[Column, Column, Column, Column]:
        """A cell's steps on both axes and its utilisation and rate."""
        ix, iy = F.floor(cell / grid).cast("int"), (cell % grid).cast("int")
        util = F.col("_ulo") + ix * (F.col("_uhi") - F.col("_ulo")) / F.lit(float(steps))
        return ix, iy, util, F.col("_elo") + iy * (F.col("_ehi") - F.col("_elo")) / F.lit(float(steps))

    def density(cell: Column) -> Column:
        _, _, util, eff = place(cell)
        return F.aggregate(
            F.arrays_zip(F.col("pts"), F.col("_w")),
            F.lit(0.0),
            lambda acc, z: acc
            + z["_w"]
            * F.exp(
                -F.pow(util - z["pts"]["util"], 2) / (2 * F.pow(F.col("_bu"), 2))
                - F.pow(eff - z["pts"]["eff"], 2) / (2 * F.pow(F.col("_be"), 2))
            ),
        )

    # A person's grid is one array of fixed length; only the cells that stay become rows.
    per = per.withColumn("_grid", F.transform(F.sequence(F.lit(0), F.lit(grid * grid - 1)), density))
    cells = units.pick(
        per.withColumn("_peak", F.array_max("_grid")),
        "person_id", "_ulo", "_uhi", "_elo", "_ehi", "_peak", F.posexplode("_grid").alias("_cell", "density")
    )
    ix, iy, util, eff = place(F.col("_cell"))
    return units.pick(
        cells.where(F.col("density") > F.lit(keep_above) * F.col("_peak")),
        "person_id", ix.alias("ix"), iy.alias("iy"), util.alias("util"), eff.alias("eff"), "density"
    )


def efficiency_frontier(person_period_df: DataFrame) -> DataFrame:
    """People whose eff reaches a new running maximum when scanning util upward."""
    rows = units.pick(
        person_period_df.where(F.col("util").isNotNull() & F.col("eff").isNotNull()), "person_id", "util", "eff"
    )
    scanned = ordered_scan(rows, [F.col("util").asc(), F.col("person_id").asc()], max_col="eff")
    return units.pick(
        scanned.where(F.col("prior_max").isNull() | (F.col("eff") >= F.col("prior_max"))), "person_id", "util", "eff"
    )


# ---- service types -------------------------------------------------------------

def service_period(stm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per non-internal type with more than 10 hours in the period: rates, margin and pooled benchmarks."""
    rows = slice_period(stm, settings.period_start, settings.period_end).where(~is_internal_type())
    g = units.group(rows, "service_type").agg(
        _sum("hours"), _sum("billable_hours"), _sum("cost"), _sum("revenue")
    ).where(F.col("hours") > 10)
    H, B, C, R = (F.col(c) for c in ("hours", "billable_hours", "cost", "revenue"))
    tot = units.group(g).agg(
        fsum("hours").alias("h"), fsum("billable_hours").alias("b"), fsum("cost").alias("c"), fsum("revenue").alias("r")
    )
    g = units.beside(g, units.pick(
        tot,
        ratio("c", "h").alias("bench_acph"),
        ratio("r", "b").alias("bench_arph"),
        ratio("r", "h").alias("bench_eff"),
        gm_pct_loss_form(F.col("r"), F.col("c")).alias("bench_gm_pct"),
    ))
    return units.pick(
        g,
        "service_type",
        "hours",
        "billable_hours",
        "cost",
        "revenue",
        ratio(C, H).alias("acph"),
        ratio(R, B).alias("arph"),
        (ratio(B, H) * F.lit(100.0)).alias("util"),
        ratio(R, H).alias("eff"),
        (R - C).alias("gm"),
        gm_pct_loss_form(R, C).alias("gm_pct"),
        ratio(R, C).alias("r_over_c"),
        (ratio(R, H) - ratio(C, H)).alias("pricing_power"),
        "bench_acph",
        "bench_arph",
        "bench_eff",
        "bench_gm_pct",
    )


def service_trend(stm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Type × month effective rate (null unless hours > 1) plus a pooled 'ALL' series."""
    rows = slice_period(stm, settings.period_start, settings.period_end)
    g = units.rollup(rows, "month", "service_type").agg(
        _sum("hours"), _sum("revenue"), F.grouping_id().alias("_gid")
    ).where(F.col("month").isNotNull() & F.col("_gid").isin(0, 1))
    eff = F.when(F.col("hours") > 1, F.col("revenue") / F.col("hours"))
    return units.pick(
        g,
        F.when(F.col("_gid") == 0, F.col("service_type")).otherwise(F.lit("ALL")).alias("service_type"),
        "month",
        eff.alias("eff"),
    )


def service_matrix(stm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Type × month revenue with a TOTAL row; each type cell min-max scaled within its month,
    TOTAL cells scaled across months."""
    rows = slice_period(stm, settings.period_start, settings.period_end)
    types = units.group(rows, "service_type", "month").agg(fsum("revenue").alias("value"))
    by_month = units.window(rows, "month")
    types = types.withColumns(
        {
            "_lo": F.greatest(F.lit(0.0), F.min("value").over(by_month)),
            "_hi": F.max("value").over(by_month),
        }
    )
    total = units.group(types, "month").agg(fsum("value").alias("value")).withColumn(
        "service_type", F.lit("TOTAL")
    )
    total = units.beside(total, units.group(total).agg(
        F.greatest(F.lit(0.0), F.min("value")).alias("_lo"), F.max("value").alias("_hi")
    ))

    def scaled():
        return F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise(
            (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
        )

    u = units.pick(types, "service_type", "month", "value", scaled().alias("scaled")).unionByName(
        units.pick(total, "service_type", "month", "value", scaled().alias("scaled"))
    )
    tt = units.group(u, "service_type").agg(fsum("value").alias("type_total"))
    return units.join(u, tt, "service_type")


def overspend_impact(
    ob: DataFrame, deal_monthly: DataFrame, service_period_df: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Per type with at least two active overrun-prone budgets: overspend priced at the type's eff."""
    active = units.pick(deal_monthly.where(F.col("month").between(settings.period_start, settings.period_end)), "deal_id")
    rows = units.join(ob.where(~F.col("is_contingent") & (F.col("budgeted_hours") > 2)), active, "deal_id", "left_semi")
    g = units.group(rows, "service_type").agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("flag") == "RED").alias("red"),
        F.count_if(F.col("flag") == "AMBER").alias("amber"),
        F.coalesce(fsum("overspend_hours"), F.lit(0.0)).alias("overspend_hours"),
        fsum("revenue").alias("_r"),
        fsum("budgeted_hours").alias("_bh"),
        fsum("worked_hours").alias("_wh"),
    ).where(F.col("deals") >= 2)
    eff = units.pick(service_period_df, "service_type", F.col("eff").alias("_eff"))
    g = units.join(g, eff, "service_type", "left")
    return units.pick(
        g,
        "service_type",
        "deals",
        "red",
        "amber",
        "overspend_hours",
        round_half_up(F.col("overspend_hours") * F.col("_eff"), 0).alias("lost_revenue"),
        (ratio("_r", "_bh") - ratio("_r", "_wh")).alias("rate_dilution"),
    )


# ---- clients ---------------------------------------------------------------------

def client_period(client_monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per external client over the period: rates, util, eff, margin, billable share and flags."""
    rows = slice_period(client_monthly, settings.period_start, settings.period_end).where(
        ~is_house_client("client_name", settings.house_accounts)
    )
    g = units.group(rows, "client_id").agg(
        F.max("client_name").alias("client_name"),
        _sum("hours"),
        _sum("billable_hours"),
        _sum("cost"),
        _sum("revenue"),
    )
    H, B, C, R = (F.col(c) for c in ("hours", "billable_hours", "cost", "revenue"))
    gm_pct = gm_pct_loss_form(R, C)
    return units.pick(
        g,
        "client_id",
        "client_name",
        "hours",
        "billable_hours",
        "cost",
        "revenue",
        ratio(C, H).alias("acph"),
        ratio(R, B).alias("arph"),
        (ratio(B, H) * F.lit(100.0)).alias("util"),
        ratio(R, H).alias("eff"),
        (R - C).alias("gm"),
        gm_pct.alias("gm_pct"),
        (ratio(B, H) * F.lit(100.0)).alias("billable_share"),
        F.coalesce(gm_pct < 0, F.lit(False)).alias("is_losing"),
        F.coalesce((gm_pct >= 0) & (gm_pct < 40), F.lit(False)).alias("is_below_target"),
    )


def time_sinks(cp: DataFrame) -> DataFrame:
    """Clients whose effective rate is below the pooled ΣR / ΣH of clients with hours."""
    rows = cp.where(F.col("hours") > 0)
    rows = units.beside(rows, units.group(rows).agg(ratio(fsum("revenue"), fsum("hours")).alias("pooled_eff")))
    return units.pick(rows, "client_id", "client_name", "hours", "eff", "pooled_eff").where(
        F.col("eff") < F.col("pooled_eff")
    )


def client_deal_health(cp: DataFrame, ob: DataFrame) -> DataFrame:
    """Share of a client's budgets flagged AMBER or RED, beside its period revenue."""
    per = units.group(ob, F.col("company_id").alias("client_id")).agg(
        F.count("*").alias("deals"), F.count_if(F.col("flag").isin("AMBER", "RED")).alias("at_risk")
    )
    return units.pick(
        units.join(cp, per, "client_id"),
        "client_id",
        "deals",
        "at_risk",
        (F.col("at_risk") / F.col("deals") * F.lit(100.0)).alias("health"),
        "revenue",
    )


def revenue_pareto(cp: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Clients by period revenue with cumulative share and the rank reaching ``threshold``."""
    rows = units.pick(cp, "client_id", "revenue")
    scanned = ordered_scan(rows, [F.col("revenue").desc(), F.col("client_id").asc()], sum_col="revenue")
    scanned = units.beside(scanned, units.group(rows).agg(fsum("revenue").alias("_total"), F.count("*").alias("_n")))
    positive = F.col("_total") > 0
    scanned = scanned.withColumn(
        "cum_share", F.when(positive, F.col("running_sum") / F.col("_total"))
    )
    reached = units.group(scanned.where(F.col("cum_share") >= threshold)).agg(F.min("rank").alias("_first"))
    scanned = units.beside(scanned, reached)
    return units.pick(
        scanned,
        "rank",
        "client_id",
        "revenue",
        "cum_share",
        F.when(positive, F.col("_first")).cast("int").alias("pareto_rank"),
        F.when(positive, round_half_up(F.col("_first") / F.col("_n") * F.lit(100.0), 0)).alias("pareto_pct"),
    )


def revenue_leaks(cp: DataFrame, blended: DataFrame, settings: Settings = DEFAULT, below_target_top: int = 10) -> DataFrame:
    """Clients over 15 hours that lose money per hour, or earn under the target effective rate."""
    target = _blended(blended, settings.plan_year, "target_eff").withColumnRenamed("_blended", "target_eff")
    rows = units.beside(cp.where(F.col("hours") > 15), target)
    losing_cond = (F.col("revenue") > 0) & (F.col("eff") < F.col("acph"))
    losing = rows.where(F.coalesce(losing_cond, F.lit(False)))
    below = rows.where(
        ~F.coalesce(losing_cond, F.lit(False)) & (F.col("eff") > 0) & (F.col("eff") < F.col("target_eff"))
    )
    order = [F.col("eff").asc(), F.col("client_id").asc()]
    losing = ordered_scan(losing, order).withColumn("category", F.lit("losing"))
    below = top_k(below, below_target_top, *order).withColumn("category", F.lit("below_target"))
    cols = ["category", F.col("rank").cast("int").alias("rank"), "client_id", "eff", "acph", "target_eff"]
    return units.pick(losing, *cols).unionByName(units.pick(below, *cols))


def loss_making_clients(ct: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """External clients over 15 hours with negative margin or cost without revenue, largest loss first."""
    loss_form = (F.col("revenue") <= 0) & (F.col("cost") > 0)
    rows = ct.where(
        ~is_house_client("client_name", settings.house_accounts)
        & (F.col("hours") > 15)
        & ((F.col("gross_margin") < 0) | loss_form)
    )
    ranked = ordered_scan(rows, [F.col("gross_margin").asc(), F.col("client_id").asc()])
    return units.pick(
        ranked,
        "rank",
        "client_id",
        "client_name",
        "hours",
        "revenue",
        "cost",
        "gross_margin",
        F.when(loss_form, F.lit(-100.0)).otherwise(F.col("gm_pct")).alias("gm_pct_shown"),
    )


def quadrants(cp: DataFrame, sp: DataFrame) -> DataFrame:
    """Clients and service types in revenue × margin quadrants, cut at the upper median."""
    pop = units.pick(
        cp,
        F.lit("client").alias("population"),
        F.col("client_id").cast("string").alias("entity"),
        F.col("revenue").alias("x"),
        F.col("gm_pct").alias("y"),
    ).unionByName(
        units.pick(
            sp.where(F.col("revenue") > 0),
            F.lit("service_type").alias("population"),
            F.col("service_type").alias("entity"),
            F.col("revenue").alias("x"),
            F.col("gm_pct").alias("y"),
        )
    ).where(F.col("y").isNotNull())
    by = [*units.keys(pop), "population"]
    axes = pop.unpivot([*by, "entity"], ["x", "y"], "axis", "value")
    cuts = upper_medians(axes, [*by, "axis"], "value").groupBy(*by).agg(
        F.max(F.when(F.col("axis") == "x", F.col("value"))).alias("x_cut"),
        F.max(F.when(F.col("axis") == "y", F.col("value"))).alias("y_cut"),
    )
    side = [F.when(F.col(a) >= F.col(f"{a}_cut"), "high").otherwise("low") for a in ("x", "y")]
    return units.pick(
        pop.join(cuts, by), "population", "entity", "x", "y", "x_cut", "y_cut", F.concat_ws("_", *side).alias("quadrant")
    )


# By view, then whether a person is high on the first and second axis.
PEOPLE_QUADRANTS = {
    "workload": ("workhorse", "spare_capacity", "efficient", "underused"),
    "profitability": ("star", "revenue_leak", "niche", "weak"),
}


def people_quadrants(people: DataFrame, blended: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """People by hours and utilisation, and by revenue and margin.

    The first axis is cut at its upper median, the second at the plan's target utilisation
    and at the margin of all these people together.
    """
    rows = people.where((F.col("revenue") > 0) & F.col("gm_pct").isNotNull())
    target = units.group(blended.where(F.col("year") == settings.plan_year)).agg(F.max("target_util").alias("_util_cut"))
    margin = ratio(fsum("revenue") - fsum("cost"), fsum("revenue")) * F.lit(100.0)
    rows = units.beside(units.beside(rows, target), units.group(rows).agg(margin.alias("_margin_cut")))
    views = F.array(
        F.struct(F.lit("workload").alias("view"), F.col("hours").alias("x"), F.col("util").alias("y"),
                 F.coalesce("_util_cut", F.lit(settings.fallback_util)).alias("y_cut")),
        F.struct(F.lit("profitability").alias("view"), F.col("revenue").alias("x"), F.col("gm_pct").alias("y"),
                 F.col("_margin_cut").alias("y_cut")),
    )
    placed = units.pick(rows, "person_id", F.inline(views))
    by = [*units.keys(placed), "view"]
    placed = placed.join(upper_medians(placed, by, "x").withColumnRenamed("x", "x_cut"), by)
    low = (F.col("x") < F.col("x_cut")).cast("int") * 2 + F.coalesce(F.col("y") < F.col("y_cut"), F.lit(True)).cast("int")
    names = F.create_map(*(x for view, n in PEOPLE_QUADRANTS.items() for x in (F.lit(view), F.array(*map(F.lit, n)))))
    return units.pick(placed, "view", "person_id", "x", "y", "x_cut", "y_cut", F.get(names[F.col("view")], low).alias("quadrant"))


def metric_grids(person_revenue: DataFrame, stm: DataFrame) -> DataFrame:
    """Month grids of every person, team and service type, and of each population as a whole.

    Every entity has a row for each month in which its population has any; without effort
    of its own that month, the figures are null.
    """
    def entity(population: str, name: Column) -> Column:
        return F.struct(F.lit(population).alias("population"), name.cast("string").alias("entity"))

    figures = ["month", "hours", "billable_hours", "cost", "revenue"]
    people = [("person", "person_id"), ("team", "team")]
    of_people = F.array(*(entity(p, c) for p, name in people for c in (F.col(name), F.lit(None))))
    of_types = F.array(*(entity("service_type", c) for c in (F.col("service_type"), F.lit(None))))
    rows = units.pick(person_revenue, F.inline(of_people), *figures).unionByName(units.pick(stm, F.inline(of_types), *figures))
    by = [*units.keys(rows), "population"]
    sums = rows.groupBy(*by, "entity", "month").agg(*map(_sum, figures[1:]))
    # Months are few: a population's months form one short array.
    months = sums.groupBy(*by).agg(F.collect_set("month").alias("_months"))
    entities = sums.select(*by, "entity").distinct().join(F.broadcast(months), by)
    grid = entities.select(*by, "entity", F.explode("_months").alias("month"))
    own = sums.withColumnsRenamed({c: f"_{c}" for c in (*by, "entity", "month")})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*by, "entity", "month")]
    g = grid.join(own, reduce(and_, same), "left")
    H, B, C, R = (F.col(c) for c in ("hours", "billable_hours", "cost", "revenue"))
    of_type = F.col("population") == "service_type"

    def rate(value: Column, base: Column, least: float, otherwise=None) -> Column:
        """For people and teams null without hours; for types null unless the base exceeds ``least``."""
        return F.when(of_type, F.when(base > least, value)).when(H > 0, F.when(base > 0, value).otherwise(F.lit(otherwise)))

    pct = F.when(R > 0, (R - C) / R * 100.0).when(C > 0, -100.0)
    return g.select(
        *by, "entity", "month", *figures[1:],
        F.when(of_type | (H > 0), R - C).alias("margin"),
        rate(ratio(B, H) * 100.0, H, 0).alias("util"),
        rate(ratio(R, H), H, 1).alias("eff"),
        rate(ratio(C, H), H, 1).alias("acph"),
        rate(ratio(R, B), B, 1, 0.0).alias("arph"),
        F.when(of_type, pct).when(H > 0, F.coalesce(pct, F.lit(0.0))).alias("margin_pct"),
    )


def late_time_impact(labelled: DataFrame) -> DataFrame:
    """Each month's figures with and without the time that was logged after it ended, per team and over all teams.

    ``labelled`` is the effort with a column ``late``.
    """
    on_time = ~F.col("late")
    g = labelled.where(F.col("month").isNotNull()).withColumn("_team", F.explode(F.array(F.col("team"), F.lit(None))))

    def hours(minutes: str, rows: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(minutes))), F.lit(0)) / F.lit(60.0)

    def revenue(rows: Column = F.lit(True)) -> Column:
        return F.coalesce(fsum(F.when(rows, F.col("entry_revenue"))), F.lit(0.0))

    def util(rows: Column = F.lit(True)) -> Column:
        worked = hours("minutes", rows)
        return F.when(worked > 0, hours("billable_minutes", rows) / worked * 100.0)

    return units.group(g, "month", F.col("_team").alias("team")).agg(
        F.sum("entries").alias("entries"),
        F.sum(F.when(F.col("late"), F.col("entries")).otherwise(0)).alias("late_entries"),
        hours("minutes").alias("hours"), hours("minutes", on_time).alias("hours_at_close"),
        util().alias("util"), util(on_time).alias("util_at_close"),
        revenue().alias("entry_revenue"), revenue(on_time).alias("revenue_at_close"),
        F.to_date(F.max("last_created_at")).alias("settled_on"),
    )


# ---- billability --------------------------------------------------------------------

def billability_vs_target(be: DataFrame, te: DataFrame, budget_people: DataFrame) -> DataFrame:
    """Per person with non-billable entries: hours and share, billable %, gap to latest target."""
    nb = units.group(be.where(F.col("person_id").isNotNull()), "person_id").agg(
        F.max("person_name").alias("person_name"),
        F.coalesce(fsum("hours"), F.lit(0.0)).alias("nonbillable_hours"),
        F.count("*").alias("entries"),
    )
    of_these = units.join(te.where(F.col("person_id").isNotNull()), units.pick(nb, "person_id"), "person_id", "left_semi")
    tot = units.group(of_these, "person_id").agg(
        (F.sum("minutes") / F.lit(60.0)).alias("_h"), (F.sum("billable_minutes") / F.lit(60.0)).alias("_b")
    )
    matched = budget_people.where(F.col("person_id").isNotNull())
    target = units.group(matched, "person_id").agg(
        F.max_by("billability_target", F.struct("year", "row")).alias("_t")
    )
    g = units.join(units.join(nb, tot, "person_id", "left"), target, "person_id", "left")
    share = ratio("nonbillable_hours", "_h") * F.lit(100.0)
    billable_pct = ratio("_b", "_h") * F.lit(100.0)
    tgt = F.col("_t") * F.lit(100.0)
    return units.pick(
        g,
        "person_id",
        "person_name",
        "nonbillable_hours",
        "entries",
        round_half_up(share, 1).alias("share"),
        round_half_up(billable_pct, 1).alias("billable_pct"),
        round_half_up(tgt, 1).alias("target"),
        round_half_up(billable_pct - tgt, 1).alias("gap"),
    )


def nonbillable_drilldown(be: DataFrame) -> DataFrame:
    """Non-billable hours by person, then client and type, then deal, with shares of the person's total."""
    rows = be.where(F.col("person_id").isNotNull())
    g = units.rollup(rows, "person_id", "client_name", "service_type", "deal_name").agg(
        F.coalesce(fsum("hours"), F.lit(0.0)).alias("hours"),
        F.count("*").alias("entries"),
        F.grouping_id().alias("_gid"),
    )
    # grouping ids: 7 = person, 1 = person/client/type, 0 = person/client/type/deal
    g = g.where(F.col("person_id").isNotNull() & F.col("_gid").isin(0, 1, 7))
    totals = units.pick(g.where(F.col("_gid") == 7), "person_id", F.col("hours").alias("_ph"))
    level = F.when(F.col("_gid") == 7, F.lit("person")).when(F.col("_gid") == 1, F.lit("client_type")).otherwise(
        F.lit("deal")
    )
    return units.pick(
        units.join(g, totals, "person_id"),
        level.alias("level"),
        "person_id",
        "client_name",
        "service_type",
        "deal_name",
        "hours",
        "entries",
        round_half_up(ratio("hours", "_ph") * F.lit(100.0), 1).alias("share"),
    )


# ---- monthly finance ------------------------------------------------------------------

def _finance_drivers(fm: DataFrame, settings: Settings) -> DataFrame:
    return slice_period(fm, settings.period_start, settings.period_end)


def margin_drivers(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Month-over-previous-row change of util, arph, cost and revenue, marked better or worse."""
    rows = units.pick(
        _finance_drivers(fm, settings),
        "month",
        F.col("util").alias("util"),
        ratio("revenue", "billable_hours").alias("arph"),
        F.col("cost").alias("cost"),
        F.col("revenue").alias("revenue"),
    )
    long = rows.unpivot([*units.keys(fm), "month"], ["util", "arph", "cost", "revenue"], "driver", "value")
    w = units.window(long, "driver").orderBy("month")
    long = long.withColumns(
        {"prev_value": F.lag("value").over(w), "_rn": F.row_number().over(w)}
    ).where(F.col("_rn") > 1)
    change = F.col("value") - F.col("prev_value")
    better = F.when(F.col("driver") == "cost", change < 0).otherwise(change > 0)
    verdict = F.when(change.isNull() | (F.abs(change) < 0.05), F.lit(None)).when(better, F.lit("better")).otherwise(
        F.lit("worse")
    )
    return units.pick(long, "month", "driver", "value", "prev_value", change.alias("change"), verdict.alias("verdict"))


def driver_scores(fm: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each month's driver against the period mean: a 0-1 score and the deviation."""
    rows = _finance_drivers(fm, settings)
    enough = units.beside(rows, units.group(rows).agg((F.count("*") >= 2).alias("_enough"))).where("_enough")
    vals = units.pick(
        enough,
        "month",
        F.col("util").alias("util"),
        (F.col("hours") - F.col("billable_hours")).alias("nonbillable_hours"),
        ratio("revenue", "billable_hours").alias("arph"),
        ratio("cost", "hours").alias("acph"),
    ).unpivot([*units.keys(fm), "month"], ["util", "nonbillable_hours", "arph", "acph"], "driver", "value").where(
        F.col("value").isNotNull()
    )
    stats = units.group(vals, "driver").agg((fsum("value") / F.count("*")).alias("_mean"))
    vals = units.join(vals, stats, "driver", "inner")
    sd = units.group(vals, "driver").agg(F.sqrt(fsum(F.pow(F.col("value") - F.col("_mean"), 2)) / F.count("*")).alias("_sd"))
    vals = units.join(vals, sd, "driver", "inner")
    s = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    raw = clamp(((F.col("value") - F.col("_mean")) / (F.lit(1.5) * s) + 1) / 2, 0.0, 1.0)
    score = F.when(F.col("driver").isin("nonbillable_hours", "acph"), F.lit(1.0) - raw).otherwise(raw)
    return units.pick(vals, "month", "driver", "value", score.alias("score"), (F.col("value") - F.col("_mean")).alias("delta"))


def top_contributors(stm: DataFrame, client_monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month, the type and the client with the highest revenue and their share of positive revenue."""
    s = units.pick(
        slice_period(stm, settings.period_start, settings.period_end),
        F.lit("service_type").alias("kind"), "month", F.col("service_type").alias("name"), "revenue"
    )
    c = units.pick(
        slice_period(client_monthly, settings.period_start, settings.period_end),
        F.lit("client").alias("kind"), "month", F.col("client_id").cast("string").alias("name"), "revenue"
    )
    u = s.unionByName(c)
    g = units.group(u, "month", "kind").agg(
        F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("name").alias("name"))).alias("_top"),
        fsum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("_pos"),
    )
    rev = -F.col("_top.neg")
    share = F.when(F.coalesce(F.col("_pos"), F.lit(0.0)) == 0, F.lit(None)).otherwise(
        round_half_up(rev / F.col("_pos") * F.lit(100.0), 0)
    )
    return units.pick(g, "month", "kind", F.col("_top.name").alias("name"), rev.alias("revenue"), share.alias("share"))
