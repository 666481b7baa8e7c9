"""Planning deliveries: expected units per product, and ranges for weekly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import sale_date
from tillroll.operators.forecast import SERIES
from tillroll.operators.quality import dedupe_lines


def supply_plan(lines: DataFrame, products: DataFrame, stores: DataFrame, as_of: str, horizon: int = 7,
                volatility: float = 0.07) -> DataFrame:
    """Units that each store will probably need of each product in the days after ``as_of``.

    The mean over the store's trading days counts days without the product as zero. Repeated lines count
    once; lines of unknown stores or products don't count.
    """
    sold = (dedupe_lines(lines).where(sale_date("timestamp") < F.to_date(F.lit(as_of)))
            .join(stores.select("store_id"), "store_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi"))
    # One row per store, product and date serves both totals.
    daily = sold.groupBy("store_id", "product_id", sale_date("timestamp").alias("sale_date")).agg(
        F.sum("quantity").alias("units"))
    days = daily.groupBy("store_id").agg(F.countDistinct("sale_date").alias("trading_days"))
    units = (daily.groupBy("store_id", "product_id").agg(F.sum("units").alias("units_sold"))
             .where("units_sold > 0"))
    expected = F.lit(float(horizon)) * F.col("units_sold") / F.col("trading_days")
    low, high = round(1 - volatility, 9), round(1 + volatility, 9)
    plan = units.join(days, "store_id").withColumn("expected_units", expected)
    return plan.join(products.select("product_id", "cost_price"), "product_id").select(
        "store_id", "product_id", "trading_days", "units_sold", "expected_units",
        (F.col("expected_units") * low).alias("low_units"),
        (F.col("expected_units") * high).alias("high_units"),
        (F.col("expected_units") * F.col("cost_price").cast("double")).alias("purchase_cost"))


def weekly_revenue_ranges(mart: DataFrame, first_week: str, from_week: str, last_week: str,
                          share: float = 0.8) -> DataFrame:
    """For each series and week, the range that held the middle ``share`` of its earlier weeks.

    Weeks start on Mondays and count from ``first_week``; a week without sales counts as zero. Rows are for
    the weeks from ``from_week`` to ``last_week`` of series that had revenue before. A window holds one row for
    each week of a series.
    """
    first, last = F.to_date(F.lit(first_week)), F.to_date(F.lit(last_week))
    week = F.date_trunc("week", "transaction_date").cast("date").alias("week_start")
    weekly = (mart.dropna(subset=[*SERIES, "total_revenue"])
              .where(F.col("transaction_date").between(first, F.date_add(last, 6)))
              .groupBy(*SERIES, week).agg(F.sum("total_revenue").alias("revenue")))
    every = weekly.groupBy(*SERIES).agg(F.min("week_start").alias("since")).withColumn(
        "week_start", F.explode(F.sequence(first, last, F.expr("interval 7 days"))))
    order = Window.partitionBy(*SERIES).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    exact = F.coalesce("revenue", F.lit(0))
    revenue = exact.cast("double")
    edge = (1 - share) / 2
    return (every.join(weekly, [*SERIES, "week_start"], "left").select(
        "week_start", *SERIES, "since", F.percentile(revenue, F.lit(edge)).over(order).alias("low"),
        F.percentile(revenue, F.lit(1 - edge)).over(order).alias("high"),
        (F.sum(exact).over(order).cast("double") / F.count(exact).over(order)).alias("mean_weekly"),
        revenue.alias("actual"))
        .where((F.col("week_start") >= F.to_date(F.lit(from_week))) & (F.col("since") < F.col("week_start")))
        .drop("since"))


def range_quality(ranges: DataFrame, volatility: float = 0.07, miss: float = 10.0) -> DataFrame:
    """How well the learnt ranges did, next to a band of ``volatility`` around the weekly mean.

    ``coverage`` is the share of weeks within the range. ``penalty`` adds up the ranges' widths, and
    ``miss`` times how far actual revenue lay outside.
    """
    def judged(kind: str, low, high) -> DataFrame:
        outside = F.greatest(low - F.col("actual"), F.col("actual") - high, F.lit(0.0))
        return ranges.agg(F.lit(kind).alias("kind"), F.avg((outside == 0).cast("double")).alias("coverage"),
                          F.sum(high - low + miss * outside).alias("penalty"))

    mean = F.col("mean_weekly")
    return judged("learnt", F.col("low"), F.col("high")).unionByName(
        judged("band", mean * (1 - volatility), mean * (1 + volatility)))
