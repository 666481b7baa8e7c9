"""Catalog offers applied to products, their history, and the mart after corrections. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.operators.catalog import product_history
from tillroll.operators.supply import range_quality, weekly_revenue_ranges

PRODUCTS = [("P1", "milk", "dairy", D("1.20")), ("P2", "bread", "bakery", None), ("P3", "tea", None, D(2))]


def offer(number: int, day: int, product: str, name=None, category=None, cost=None):
    return (number, dt.datetime(2025, 7, day, 12), product, name, category, cost and D(cost))


OFFERS = [
    offer(4, 1, "P1", cost="1.30"), offer(5, 1, "P1", name="Milk"), offer(1, 2, "P1", cost="1.30"),
    offer(2, 3, "P1", cost="1.50"), offer(3, 3, "P1", cost="1.30"), offer(6, 4, "P9", name="new"),
    offer(7, 5, "P9", category="toys", cost="3.00"), offer(8, 5, "P3", name="Tea"),
]


def rows(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def line(day: int | None, product: str | None, amount: str):
    return ("T", day and dt.datetime(2025, 6, day, 9), "S", product, 1, None, D(amount), "card", None)


def test_learnt_ranges_hold_most_weeks_at_a_lower_penalty(spark):
    days = spark.range(364).select(
        F.date_add(F.lit(dt.date(2025, 1, 1)), F.col("id").cast("int")).alias("transaction_date"),
        F.explode(F.array(F.lit("S1"), F.lit("S2"))).alias("store_id"), F.lit("c").alias("product_category"))
    # Revenue that swings by a hash of the week, up to threefold.
    swing = F.pmod(F.xxhash64(F.weekofyear("transaction_date"), "store_id"), F.lit(200)) + 100
    ranges = weekly_revenue_ranges(days.withColumn("total_revenue", swing.cast("decimal(20,2)")),
                                   "2025-01-06", "2025-07-07", "2025-12-22")
    assert ranges.count() == 50
    learnt, band = (row for row in range_quality(ranges).orderBy(F.desc("kind")).collect())
    assert learnt["coverage"] >= 0.7 > band["coverage"]
    assert learnt["penalty"] < 0.75 * band["penalty"]
