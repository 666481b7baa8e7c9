"""Insert-if-absent and the forecast upsert on a scratch warehouse.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tillroll.session import new_run_dir
from tillroll.sources.warehouse import Warehouse

D = decimal.Decimal
FORECAST = "forecast_date date, store_id string, product_category string, " \
           "predicted_revenue decimal(18,2), created_at timestamp_ntz"


def _wh(spark, label):
    return Warehouse.fresh(spark, new_run_dir(spark, label)).create_tables()


def forecast_rows(spark, *rows):
    return spark.createDataFrame(
        list(rows), "store_id string, product_category string, forecast_date string, "
        "predicted_revenue string, created_at string, turn int").selectExpr(
        "store_id", "product_category", "cast(forecast_date as date) forecast_date",
        "cast(predicted_revenue as decimal(12,2)) predicted_revenue",
        "cast(created_at as timestamp_ntz) created_at", "turn")


def mart_rows(spark, wh, *dates):
    return spark.createDataFrame([(d, "S", "c", "card", 1, D(1), D(1), D(0)) for d in dates],
                                 wh.read("mart_daily_sales").schema)


def product_rows(spark, wh, *ids):
    return spark.createDataFrame([(i, "n", "c", None) for i in ids], wh.read("dim_products").schema)


@pytest.mark.parametrize("table, rows, old, new", [
    ("mart_daily_sales", mart_rows, [dt.date(2025, 1, 1), None], [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]),
    ("dim_products", product_rows, ["P1", "P2"], ["P2", "P3"])])
def test_readers_see_the_old_table_or_the_new_one(spark, monkeypatch, table, rows, old, new):
    wh = _wh(spark, "replace")

    def stored():
        return sorted((row[0] for row in wh.read(table).collect()), key=str)

    assert wh.replace(table, rows(spark, wh, *old)) == 2
    assert stored() == sorted(old, key=str)
    # The first task to write fails, or a later one does, after others have written their rows.
    new_rows = rows(spark, wh, *new)
    for stop in (F.lit(True), F.col(new_rows.columns[0]) == F.lit(new[-1])):
        stopped = F.when(stop, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.lit("x"))
        with pytest.raises(PySparkException):
            wh.replace(table, new_rows.withColumn(new_rows.columns[1], stopped))
        assert stored() == sorted(old, key=str)
    with monkeypatch.context() as patch:  # everything is written, but the switch doesn't happen
        patch.setattr(Warehouse, "_switch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            wh.replace(table, new_rows)
    assert stored() == sorted(old, key=str)
    reader = wh.read(table)  # planned before the switch
    assert wh.replace(table, new_rows) == 2
    assert stored() == sorted(new, key=str)
    assert sorted((row[0] for row in reader.collect()), key=str) == sorted(old, key=str)
    # A table can be built from itself, take more rows after a switch, and be emptied.
    assert wh.replace(table, wh.read(table).limit(1)) == 1
    assert wh.append(table, new_rows) == 2
    assert wh.read(table).count() == 3
    assert wh.replace(table, new_rows.limit(0)) == 0
    assert stored() == []
