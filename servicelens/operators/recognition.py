"""Revenue recognition from approved work and the services' prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recognized_revenue(work: DataFrame, service_dim: DataFrame, current: DataFrame, ledger_budget: DataFrame) -> DataFrame:
    """What each deal earned per month, beside the ledger's figure.

    Hourly services earn their billable hours times the price, up to the budgeted quantity
    where that is a cap. Fixed-price services earn with the share of the deal's budgeted hours
    that was worked, and in full from the month of delivery. Deleted services earn nothing, but
    their work counts towards that share. ``work`` holds each approved entry once.
    """
    services = service_dim.where(F.col("deal_id").isNotNull())
    price = F.col("price_cents") / F.lit(100.0)
    sums = work.groupBy("service_id", F.date_format("entry_date", "yyyy-MM").alias("month")).agg(
        F.sum(F.coalesce("time", F.lit(0))).alias("minutes"), F.sum(F.coalesce("billable_time", F.lit(0))).alias("billable")
    )
    rows = sums.join(services.select("service_id", "deal_id", "billing_type_id", "is_live", "budget_cap_enabled", "quantity", price.alias("price")), "service_id")
    # A service's months are few, so a window over them is small however many entries it has.
    by_service = Window.partitionBy("service_id").orderBy("month")
    earned = F.sum("billable").over(by_service) / F.lit(60.0) * F.col("price")
    capped = F.coalesce(F.col("budget_cap_enabled") & (F.col("quantity") > 0), F.lit(False))
    earned = F.when(capped, F.least(earned, F.col("quantity") * F.col("price"))).otherwise(earned)
    rows = rows.withColumn("_earned", F.when((F.col("billing_type_id") == 2) & F.col("is_live"), earned).otherwise(0.0))
    rows = rows.withColumn("_growth", F.col("_earned") - F.lag("_earned", 1, 0.0).over(by_service))
    worked = rows.groupBy("deal_id", "month").agg(F.sum("minutes").alias("minutes"), F.sum("_growth").alias("hourly_revenue"))
    fixed = services.groupBy("deal_id").agg(
        F.coalesce(F.sum(F.when((F.col("billing_type_id") == 1) & F.col("is_live"), price)), F.lit(0.0)).alias("_fixed")
    )
    deals = fixed.join(current.select("deal_id", F.col("name").alias("deal_name"), "budgeted_hours", F.date_format("delivered_on", "yyyy-MM").alias("_delivered")), "deal_id")
    delivery = deals.where(F.col("_delivered").isNotNull()).select("deal_id", F.col("_delivered").alias("month"))
    months = worked.unionByName(delivery.select("*", F.lit(0).alias("minutes"), F.lit(0.0).alias("hourly_revenue")))
    months = months.groupBy("deal_id", "month").agg(F.sum("minutes").alias("minutes"), F.sum("hourly_revenue").alias("hourly_revenue"))
    months = months.join(deals, "deal_id")
    by_deal = Window.partitionBy("deal_id").orderBy("month")
    hours = F.sum("minutes").over(by_deal) / F.lit(60.0)
    share = F.when(F.col("month") >= F.col("_delivered"), 1.0).when(F.col("budgeted_hours") > 0, F.least(hours / F.col("budgeted_hours"), F.lit(1.0)))
    months = months.withColumn("_share", F.coalesce(share, F.lit(0.0)))
    grown = (F.col("_share") - F.lag("_share", 1, 0.0).over(by_deal)) * F.col("_fixed")
    months = months.withColumn("fixed_revenue", grown).withColumn("revenue", F.col("hourly_revenue") + F.col("fixed_revenue"))
    ledger = ledger_budget.select(F.col("budget_id").alias("deal_id"), "month", F.col("revenue").alias("ledger_revenue"))
    return months.withColumn("to_date", F.sum("revenue").over(by_deal)).join(ledger, ["deal_id", "month"], "left").select(
        "deal_id", "deal_name", "month", "hourly_revenue", "fixed_revenue", "revenue", "to_date", "ledger_revenue"
    )
