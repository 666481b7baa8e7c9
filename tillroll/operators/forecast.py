"""The revenue forecast and the series views around it.

A series is a (store_id, product_category) pair of the mart; NULLs form
their own series. The forecast is the series' mean revenue, by default per
mart row (so per payment method, as the original model averages it), or per
trading day with ``basis="day"``; each future day gets independent noise of
up to +-7%, hashed from a seed so reruns are repeatable.

Work is two hash aggregates over the mart (per series and day, then per
series) followed by a narrow explode; nothing is collected to the driver.
Windows are partitioned by series over daily rows, so a partition holds at
most one row per calendar day of the series.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MILLION, offset_date, scaled_mean, volatility_factor

SERIES = ["store_id", "product_category"]
BASES = ("mart_row", "day")


def series_days(mart: DataFrame) -> DataFrame:
    """Per series and date: mart rows, rows with revenue, and revenue sum."""
    return mart.groupBy(*SERIES, "transaction_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("total_revenue").alias("_rev_rows"),
        F.sum("total_revenue").alias("_rev"))


def trend_sums(mart: DataFrame) -> DataFrame:
    """Exact inputs of both baselines per series.

    ``revenue_sum`` is an exact decimal; ``revenue_rows`` counts mart rows
    with revenue, ``trading_days`` counts dates with revenue (a NULL date
    counting as one).
    """
    return series_days(mart).groupBy(*SERIES).agg(
        F.sum("_rows").alias("mart_rows"), F.sum("_rev_rows").alias("revenue_rows"),
        F.count(F.when(F.col("_rev_rows") > 0, 1)).alias("trading_days"),
        F.sum("_rev").alias("revenue_sum"))


def added_sums(*parts: DataFrame) -> DataFrame:
    """The :func:`trend_sums` of a mart from those of parts that share no date."""
    together = reduce(DataFrame.unionByName, parts)
    return together.groupBy(*SERIES).agg(
        *[F.sum(name).alias(name) for name in ("mart_rows", "revenue_rows", "trading_days", "revenue_sum")])


def _mean(total, count):
    """total / count in double precision; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def base_trend(mart: DataFrame) -> DataFrame:
    """Baseline per series, per mart row (the forecast's default) and per day."""
    t = trend_sums(mart)
    return t.select(*SERIES, "mart_rows", "revenue_rows", "trading_days",
                    F.col("revenue_sum").cast("double").alias("revenue_sum"),
                    _mean(F.col("revenue_sum"), F.col("revenue_rows")).alias("baseline_row"),
                    _mean(F.col("revenue_sum"), F.col("trading_days")).alias("baseline_day"))


def _divisor(basis: str):
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, got {basis!r}")
    return F.col("revenue_rows") if basis == "mart_row" else F.col("trading_days")


def expand_horizon(trend: DataFrame, as_of: str, horizon: int = 7) -> DataFrame:
    """Each series crossed with day offsets 1..horizon and their dates."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    expanded = trend.withColumn("day_offset", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return expanded.withColumn("forecast_date", offset_date(as_of, F.col("day_offset")))


def forecast_horizon(mart: DataFrame, as_of: str, horizon: int = 7) -> DataFrame:
    """Series x future dates with the per-row baseline, without noise."""
    t = expand_horizon(trend_sums(mart), as_of, horizon)
    return t.select(*SERIES, F.col("day_offset").cast("int").alias("day_offset"), "forecast_date",
                    _mean(F.col("revenue_sum"), F.col("revenue_rows")).alias("baseline"))


def forecast_revenue(mart: DataFrame, as_of: str, horizon: int = 7, volatility: float = 0.07,
                     seed: int = 42, basis: str = "mart_row",
                     created_at: str | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Predicted revenue per series for the ``horizon`` days after ``as_of``.

    ``predicted_revenue`` (decimal(18,2)) is the baseline times a factor in
    ``[1 - volatility, 1 + volatility]`` rounded half away from zero to cents,
    computed exactly; NULL when the baseline is NULL. ``created_at`` is the
    given stamp, or the local time of the run. ``sums`` stands for the mart's
    :func:`trend_sums` where they are known already.
    """
    v = int(round(volatility * MILLION))
    t = expand_horizon(trend_sums(mart) if sums is None else sums, as_of, horizon)
    factor = volatility_factor([F.col("store_id"), F.col("product_category"),
                                F.col("day_offset")], v, seed, as_of)
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at else F.localtimestamp()
    return t.select(
        "forecast_date", *SERIES,
        scaled_mean(F.col("revenue_sum"), _divisor(basis), factor).alias("predicted_revenue"),
        stamp.alias("created_at"))


def forecast_backfill(mart: DataFrame, first_run: str, last_run: str, horizon: int = 7) -> DataFrame:
    """The forecasts, without noise, of every run date from ``first_run`` to ``last_run``.

    Each run knows only the days before it. Running sums per series stand for all runs up to the
    series' next sale, so the history is read once. ``run_date`` tells the runs apart;
    ``created_at`` is six o'clock on that date.
    """
    first, last = F.to_date(F.lit(first_run)), F.to_date(F.lit(last_run))
    order = Window.partitionBy(*SERIES).orderBy("transaction_date")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    known = series_days(mart.where(F.col("transaction_date") < last)).select(
        *SERIES, F.sum("_rev").over(upto).alias("_sum"), F.sum("_rev_rows").over(upto).alias("_n"),
        F.greatest(first, F.date_add("transaction_date", 1)).alias("_from"),
        F.least(last, F.coalesce(F.lead("transaction_date").over(order), last)).alias("_to"))
    runs = known.where("_from <= _to").withColumn("run_date", F.explode(F.sequence("_from", "_to")))
    days = runs.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return days.select(
        F.date_add("run_date", F.col("_ahead")).alias("forecast_date"), *SERIES,
        scaled_mean(F.col("_sum"), F.col("_n"), F.lit(MILLION)).alias("predicted_revenue"),
        (F.col("run_date").cast("timestamp_ntz") + F.expr("interval 6 hours")).alias("created_at"),
        "run_date")


def forecast_band(mart: DataFrame, volatility: float = 0.07, basis: str = "mart_row") -> DataFrame:
    """Per series: the baseline and its low and high planning bounds."""
    v = int(round(volatility * MILLION))
    t = trend_sums(mart)
    n = _divisor(basis)
    return t.select(*SERIES, _mean(F.col("revenue_sum"), n).alias("baseline"),
                    scaled_mean(F.col("revenue_sum"), n, F.lit(MILLION - v)).alias("low"),
                    scaled_mean(F.col("revenue_sum"), n, F.lit(MILLION + v)).alias("high"))


def moving_average(mart: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per series and sale date: the trailing-window and expanding mean revenue.

    Means are per mart row (the forecast's basis). The daily sums and counts
    are windowed, so each window partition holds one row per sale day.
    """
    daily = series_days(mart.where(F.col("transaction_date").isNotNull()))
    order = F.unix_date("transaction_date")
    w = Window.partitionBy(*SERIES).orderBy(order)
    trailing = w.rangeBetween(-(lookback_days - 1), 0)
    expanding = w.rangeBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *SERIES, "transaction_date",
        _mean(F.sum("_rev").over(trailing), F.sum("_rev_rows").over(trailing)).alias("ma_7"),
        _mean(F.sum("_rev").over(expanding), F.sum("_rev_rows").over(expanding)).alias("expanding"))


def history_and_forecast(mart: DataFrame, as_of: str, history_days: int = 30,
                         horizon: int = 7) -> DataFrame:
    """Daily actual revenue for the last ``history_days`` days, then the forecast.

    Both parts are per day with payment methods summed together; the forecast
    part is the per-day baseline without noise.
    """
    start = offset_date(as_of, -history_days)
    end = offset_date(as_of, -1)
    actual = (mart.where(F.col("transaction_date").between(start, end))
              .groupBy("transaction_date", *SERIES).agg(F.sum("total_revenue").alias("_rev"))
              .select(F.lit("actual").alias("kind"), F.col("transaction_date").alias("day"),
                      *SERIES, F.col("_rev").cast("double").alias("revenue")))
    future = (expand_horizon(trend_sums(mart), as_of, horizon)
              .select(F.lit("forecast").alias("kind"), F.col("forecast_date").alias("day"),
                      *SERIES, _mean(F.col("revenue_sum"), F.col("trading_days")).alias("revenue")))
    return actual.unionByName(future)


def forecast_backtest(mart: DataFrame, run_date: str, horizon: int = 7) -> DataFrame:
    """Score a no-noise per-day forecast made at ``run_date`` against actuals."""
    d = F.col("transaction_date")
    run = F.to_date(F.lit(run_date))
    history = trend_sums(mart.where(d < run)).where(F.col("revenue_rows") > 0)
    window = (mart.where((d > run) & (d <= offset_date(run_date, horizon)))
              .groupBy(*SERIES).agg(F.sum("total_revenue").alias("_actual")))
    j = history.join(window, [history[c].eqNullSafe(window[c]) for c in SERIES], "left")
    baseline = F.col("revenue_sum").cast("double") / F.col("trading_days")
    forecast_total = baseline * F.lit(horizon)
    actual = F.coalesce(F.col("_actual"), F.lit(0).cast("decimal(20,2)")).cast("double")
    abs_error = F.abs(forecast_total - actual)
    return j.select(history.store_id, history.product_category,
                    baseline.alias("baseline"), forecast_total.alias("forecast_total"),
                    actual.alias("actual_total"), abs_error.alias("abs_error"),
                    F.when(actual != 0, abs_error / F.abs(actual)).alias("ape"))


def _run_schedule(first_run: str, last_run: str, step_days: int) -> tuple[int, int]:
    """(unix day of the first run date, number of run dates)."""
    if step_days < 1:
        raise ValueError("step_days must be at least 1")
    first, last = dt.date.fromisoformat(first_run), dt.date.fromisoformat(last_run)
    if last < first:
        raise ValueError("last_run is before first_run")
    return (first - dt.date(1970, 1, 1)).days, (last - first).days // step_days + 1


def forecast_accuracy(mart: DataFrame, first_run: str, last_run: str, step_days: int = 7,
                      horizon: int = 7) -> DataFrame:
    """Backtest both forecast bases at a run date every ``step_days`` days.

    At each run date the no-noise forecast of each series with revenue before
    that date (baseline times ``horizon``) is scored against the revenue of
    the ``horizon`` days after it, for the per-mart-row and the per-day
    baseline. One row per run date and basis: series scored, forecast and
    actual totals, mean absolute error, weighted absolute percentage error
    and bias (both relative to the actual total).

    All run dates come from one pass over the daily sums: each day is sent
    to the first run date after it (its history bucket) and to the at most
    ``ceil(horizon / step_days)`` run dates whose horizon it falls in, and
    one aggregate per series and run date collects both. History is then
    summed cumulatively in a window per series (one row per run date that
    received data) and carried forward to the run dates in between. There is
    no range join and no loop over run dates.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    first_day, runs = _run_schedule(first_run, last_run, step_days)
    daily = series_days(mart.where(F.col("transaction_date").isNotNull()))
    since = (F.unix_date("transaction_date") - F.lit(first_day)).cast("double")
    step = float(step_days)
    no_runs = F.array().cast("array<bigint>")
    # The first run date strictly after the sale day, if it is scheduled.
    bucket = F.greatest(F.lit(0), F.floor(since / step) + 1)
    bucket_arr = F.when(bucket < runs, F.array(bucket)).otherwise(no_runs)
    # Run dates r with r < day <= r + horizon.
    lo = F.greatest(F.lit(0), F.ceil((since - horizon) / step))
    hi = F.least(F.lit(runs - 1), F.floor((since - 1) / step))
    credited = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(no_runs)
    sent = (daily.withColumn("_bucket", bucket)
            .select(*SERIES, "_bucket", "_rev", "_rev_rows",
                    F.explode(F.concat(credited, bucket_arr)).alias("run")))
    hist = F.col("run") == F.col("_bucket")
    per_run = sent.groupBy(*SERIES, "run").agg(
        F.sum(F.when(hist, F.col("_rev"))).alias("_rev"),
        F.sum(F.when(hist, F.col("_rev_rows"))).alias("_rev_rows"),
        F.count(F.when(hist & (F.col("_rev_rows") > 0), 1)).alias("_days"),
        F.sum(F.when(~hist, F.col("_rev"))).alias("_actual"))
    # Cumulative history per series; a row also stands for the run dates up
    # to the series' next row, which received nothing new.
    order = Window.partitionBy(*SERIES).orderBy("run")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    cum = per_run.select(
        *SERIES, "run", "_actual", F.sum("_rev").over(upto).alias("revenue_sum"),
        F.coalesce(F.sum("_rev_rows").over(upto), F.lit(0)).alias("revenue_rows"),
        F.sum("_days").over(upto).alias("trading_days"),
        F.coalesce(F.lead("run").over(order), F.lit(runs)).alias("_next"))
    history = (cum.where(F.col("revenue_rows") > 0)
               .withColumn("_at", F.explode(F.sequence("run", F.col("_next") - 1))))
    actual = F.when(F.col("_at") == F.col("run"), F.col("_actual"))
    scored = history.select(
        F.col("_at").alias("run"), *SERIES,
        _mean(F.col("revenue_sum"), F.col("revenue_rows")).alias("mart_row"),
        _mean(F.col("revenue_sum"), F.col("trading_days")).alias("day"),
        F.coalesce(actual, F.lit(0).cast("decimal(20,2)")).cast("double").alias("_a"))
    by_basis = scored.unpivot(["run", "store_id", "product_category", "_a"], ["mart_row", "day"],
                              "basis", "baseline")
    f = F.col("baseline") * F.lit(horizon)
    err = F.abs(f - F.col("_a"))
    totals = by_basis.groupBy("run", "basis").agg(
        F.count(F.lit(1)).alias("series"), F.sum(f).alias("forecast_total"),
        F.sum("_a").alias("actual_total"), F.avg(err).alias("mae"), F.sum(err).alias("_err"))
    nonzero = F.col("actual_total") != 0
    return totals.select(
        F.date_add(F.to_date(F.lit(first_run)), (F.col("run") * step_days).cast("int"))
        .alias("run_date"), "basis", "series", "forecast_total", "actual_total", "mae",
        F.when(nonzero, F.col("_err") / F.col("actual_total")).alias("wape"),
        F.when(nonzero, (F.col("forecast_total") - F.col("actual_total")) / F.col("actual_total"))
        .alias("bias"))


def series_catalog(mart: DataFrame) -> DataFrame:
    """Every series with its date range, rows, trading days and payment labels."""
    return mart.groupBy(*SERIES).agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_distinct("transaction_date").alias("trading_days"),
        F.count_distinct("payment_method").alias("payment_methods"))


def sales_gaps(mart: DataFrame) -> DataFrame:
    """Per series: calendar days without a mart row between first and last sale."""
    days = (mart.where(F.col("transaction_date").isNotNull())
            .select(*SERIES, "transaction_date").distinct())
    w = Window.partitionBy(*SERIES).orderBy("transaction_date")
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(w)) - 1
    gaps = days.withColumn("_gap", F.coalesce(gap, F.lit(0)))
    return gaps.groupBy(*SERIES).agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("sale_days"), F.sum("_gap").cast("bigint").alias("gap_days"),
        F.max("_gap").cast("bigint").alias("longest_gap"))
