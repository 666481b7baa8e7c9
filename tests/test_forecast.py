"""Forecast arithmetic on a small made-up mart: noise range, rounding, bases."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillroll.functions.columns import scaled_mean, volatility_factor
from tillroll.operators.forecast import forecast_accuracy, forecast_band, forecast_revenue

D = decimal.Decimal
MART = ("transaction_date date, store_id string, product_category string, payment_method string, "
        "total_qty_sold bigint, total_revenue decimal(20,2), total_cost decimal(31,2), "
        "net_profit decimal(32,2)")


def _mart(spark):
    d = dt.date
    rows = [
        (d(2025, 12, 30), "S1", "dairy", "card", 3, D("10.00"), D("6.00"), D("4.00")),
        (d(2025, 12, 30), "S1", "dairy", "cash", 1, D("5.00"), D("3.00"), D("2.00")),
        (d(2025, 12, 31), "S1", "dairy", "card", 2, D("15.00"), D("9.00"), D("6.00")),
        (d(2025, 12, 31), None, "dairy", "card", 2, D("-3.00"), None, None),
        (d(2025, 12, 31), "S2", None, "card", 1, None, None, None),
    ]
    return spark.createDataFrame(rows, MART)


def test_scaled_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("0.05"), 2, 1_000_000), (D("-0.05"), 2, 1_000_000), (D("10.00"), 3, 1_000_000),
         (D("1.00"), 0, 1_000_000), (None, 1, 1_000_000), (D("100.00"), 1, 930_000)],
        "t decimal(20,2), n bigint, f bigint")
    got = [r.v for r in df.select(scaled_mean(F.col("t"), F.col("n"), F.col("f")).alias("v"))
           .collect()]
    assert got == [D("0.03"), D("-0.03"), D("3.33"), None, None, D("93.00")]


def test_noise_factor_is_in_range_and_repeatable(spark):
    keys = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    f = keys.select(volatility_factor([F.col("k")], 70_000, 42, "2026-01-01").alias("f"))
    stats = f.agg(F.min("f"), F.max("f"), F.avg("f")).first()
    assert 930_000 <= stats[0] and stats[1] <= 1_070_000
    assert abs(stats[2] - 1_000_000) < 5_000
    again = keys.repartition(7).select(
        "k", volatility_factor([F.col("k")], 70_000, 42, "2026-01-01").alias("f"))
    once = keys.select("k", volatility_factor([F.col("k")], 70_000, 42, "2026-01-01").alias("f"))
    assert sorted(again.collect()) == sorted(once.collect())


def test_forecast_rows_per_series_and_bounds(spark):
    f = forecast_revenue(_mart(spark), "2026-01-01", created_at="2026-01-01 06:00:00")
    rows = f.collect()
    assert len(rows) == 3 * 7   # three series, NULL keys included
    dates = sorted({r.forecast_date for r in rows})
    assert dates[0] == dt.date(2026, 1, 2) and dates[-1] == dt.date(2026, 1, 8)
    s1 = [r.predicted_revenue for r in rows if r.store_id == "S1"]
    # Per mart row: (10 + 5 + 15) / 3 = 10.00, times a factor in [0.93, 1.07].
    assert all(D("9.30") <= v <= D("10.70") for v in s1)
    assert [r.predicted_revenue for r in rows if r.product_category is None] == [None] * 7


def test_day_basis_divides_by_trading_days(spark):
    band = {r.store_id: r for r in forecast_band(_mart(spark), basis="day").collect()}
    assert band["S1"].baseline == 15.0   # 30.00 over two trading days
    assert band["S1"].low == D("13.95") and band["S1"].high == D("16.05")
    row_band = {r.store_id: r for r in forecast_band(_mart(spark)).collect()}
    assert row_band["S1"].baseline == 10.0


def _brute_accuracy(rows, first, last, step, horizon):
    """Score both bases at each run date by direct filtering of the rows."""
    out = {}
    run = first
    while run <= last:
        series = {}
        for r in rows:
            if r[0] is not None and r[0] < run:
                s = series.setdefault((r[1], r[2]), {"sum": D(0), "rows": 0, "days": set()})
                if r[5] is not None:
                    s["sum"] += r[5]
                    s["rows"] += 1
                    s["days"].add(r[0])
        for basis in ("mart_row", "day"):
            scored = []
            for key, s in series.items():
                if s["rows"] == 0:
                    continue
                n = s["rows"] if basis == "mart_row" else len(s["days"])
                actual = sum((r[5] for r in rows if (r[1], r[2]) == key and r[0] is not None
                              and run < r[0] <= run + dt.timedelta(days=horizon)
                              and r[5] is not None), D(0))
                scored.append((float(s["sum"]) / n * horizon, float(actual)))
            if scored:
                out[(run, basis)] = (len(scored), sum(f for f, _ in scored),
                                     sum(a for _, a in scored))
        run += dt.timedelta(days=step)
    return out


def test_accuracy_matches_direct_scoring_for_any_schedule(spark):
    d = dt.date
    rows = [
        (d(2025, 1, 1), "S1", "dairy", "card", 1, D("10.00"), D("1.00"), D("9.00")),
        (d(2025, 1, 1), "S1", "dairy", "cash", 1, D("4.00"), D("1.00"), D("3.00")),
        (d(2025, 1, 4), "S1", "dairy", "card", 1, D("8.00"), D("1.00"), D("7.00")),
        (d(2025, 1, 9), "S1", "dairy", "card", 1, D("20.00"), D("1.00"), D("19.00")),
        (d(2025, 1, 20), "S1", "dairy", "card", 1, D("-5.00"), D("1.00"), D("-6.00")),
        (d(2025, 1, 5), None, "dairy", "card", 1, D("7.00"), None, None),
        (d(2025, 1, 12), None, "dairy", "card", 1, D("1.00"), None, None),
        (d(2025, 1, 2), "S2", None, "card", 1, None, None, None),
        (d(2025, 1, 13), "S2", None, "card", 1, D("3.00"), D("1.00"), D("2.00")),
        (None, "S1", "dairy", "card", 1, D("99.00"), D("1.00"), D("98.00")),
    ]
    mart = spark.createDataFrame(rows, MART)
    for first, last, step, horizon in [(d(2025, 1, 2), d(2025, 1, 21), 3, 7),
                                       (d(2024, 12, 30), d(2025, 1, 25), 10, 4),
                                       (d(2025, 1, 4), d(2025, 1, 4), 1, 7)]:
        got = {(r.run_date, r.basis): (r.series, r.forecast_total, r.actual_total)
               for r in forecast_accuracy(mart, str(first), str(last), step, horizon).collect()}
        want = _brute_accuracy(rows, first, last, step, horizon)
        assert set(got) == set(want)
        for k, (n, f, a) in want.items():
            assert got[k][0] == n
            assert abs(got[k][1] - f) < 1e-9 and abs(got[k][2] - a) < 1e-9


def test_trained_forecast_beats_the_mean_and_ignores_later_sales(spark, data_root):
    from tillroll.operators.trained_forecast import forecast_errors, trained_forecast
    from tillroll.plans.jobs import daily_sales_view

    mart = daily_sales_view(spark, f"{data_root}/sf0.01")
    forecast = trained_forecast(mart, "2025-12-24").persist()
    errors = forecast_errors(forecast, mart).first()
    assert errors.model_error < 0.9 * errors.baseline_error
    assert 0.5 < errors.predicted_total / errors.actual_total < 2
    assert forecast.where("predicted_revenue is null or isnan(predicted_revenue)").count() == 0
    known = trained_forecast(mart.where("transaction_date < '2025-12-24'"), "2025-12-24")
    change = F.max(F.abs(F.col("k.predicted_revenue") - F.col("f.predicted_revenue")))
    same = known.alias("k").join(forecast.alias("f"), ["forecast_date", "store_id", "product_category"])
    assert same.count() == forecast.count() and same.agg(change).first()[0] < 1e-6


def test_nothing_is_forecast_without_history(spark):
    from tillroll.operators.trained_forecast import trained_forecast
    from tillroll.schemas import MART_DAILY_SALES

    assert trained_forecast(spark.createDataFrame([], MART_DAILY_SALES), "2025-12-24").count() == 0
