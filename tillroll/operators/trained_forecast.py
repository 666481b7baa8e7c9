"""A revenue model that is trained on the mart's history.

Most series don't sell every day, so their mean over trading days overstates an
ordinary day. The model looks at every calendar day instead, days without sales as 0. From what
was known a horizon earlier, a linear regression learns how a series' long-run
level, its last weeks and the weekend make up a day's revenue.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_weekend, offset_date
from tillroll.operators.forecast import SERIES, base_trend

FEATURES = ["level", "recent", "weekend_level"]
RECENT_DAYS = 28
WARM_UP_DAYS = 56


def daily_features(history: DataFrame, run_date: str, horizon: int) -> DataFrame:
    """Every series on every day up to the horizon's end, with its revenue and features.

    A day's features use only days more than ``horizon`` days before it, and ``revenue`` is 0 on days
    without sales. One window partition holds the days of one series.
    """
    sales = (history.where("total_revenue is not null and store_id is not null "
                           "and product_category is not null and transaction_date is not null")
             .groupBy(*SERIES, F.col("transaction_date").alias("day"))
             .agg(F.sum("total_revenue").cast("double").alias("revenue")))
    start = sales.agg(F.min("day")).scalar()
    days = F.explode(F.sequence(start, offset_date(run_date, horizon))).alias("day")
    grid = sales.select(*SERIES).distinct().select(*SERIES, days)
    order = Window.partitionBy(*SERIES).orderBy(F.unix_date("day"))
    before = order.rangeBetween(Window.unboundedPreceding, -horizon - 1)
    recent = order.rangeBetween(-horizon - RECENT_DAYS, -horizon - 1)
    filled = grid.join(sales, [*SERIES, "day"], "left").fillna(0.0, ["revenue"])
    return filled.select(
        *SERIES, "day", "revenue", F.count(F.lit(1)).over(before).alias("known_days"),
        F.coalesce(F.avg("revenue").over(before), F.lit(0.0)).alias("level"),
        F.coalesce(F.avg("revenue").over(recent), F.lit(0.0)).alias("recent"),
    ).withColumn("weekend_level", F.when(is_weekend("day"), F.col("level")).otherwise(0.0))


def trained_forecast(mart: DataFrame, run_date: str, horizon: int = 7) -> DataFrame:
    """Revenue per series for the ``horizon`` days after ``run_date``, with the plain mean beside it.

    Only days before ``run_date`` are learnt from. ``baseline`` is the series' mean revenue per
    trading day. Predictions are never negative. Without enough history to learn from there are none.
    """
    run = F.to_date(F.lit(run_date))
    history = mart.where(F.col("transaction_date") < run)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        daily_features(history, run_date, horizon))
    lessons = rows.where((F.col("day") < run) & (F.col("known_days") >= WARM_UP_DAYS))
    if lessons.isEmpty():
        return mart.sparkSession.createDataFrame([], "forecast_date date, store_id string, product_category string, "
                                                     "predicted_revenue double, baseline double")
    model = LinearRegression(labelCol="revenue", regParam=0.01).fit(lessons)
    baseline = base_trend(history).select(*SERIES, F.col("baseline_day").alias("baseline"))
    return (model.transform(rows.where(F.col("day") > run)).join(baseline, SERIES)
            .select(F.col("day").alias("forecast_date"), *SERIES,
                    F.greatest("prediction", F.lit(0.0)).alias("predicted_revenue"), "baseline"))


def forecast_errors(forecast: DataFrame, mart: DataFrame) -> DataFrame:
    """The summed absolute errors of a forecast and its baseline, and both totals, in one row."""
    actual = mart.groupBy(F.col("transaction_date").alias("forecast_date"), *SERIES).agg(
        F.sum("total_revenue").cast("double").alias("actual"))
    scored = forecast.join(actual, ["forecast_date", *SERIES], "left").fillna(0.0, ["actual"])
    return scored.agg(
        F.sum(F.abs(F.col("predicted_revenue") - F.col("actual"))).alias("model_error"),
        F.sum(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
        F.sum("predicted_revenue").alias("predicted_total"), F.sum("actual").alias("actual_total"))
