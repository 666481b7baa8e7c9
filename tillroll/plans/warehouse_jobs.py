"""Jobs that write: each runs in a fresh warehouse under the shared scratch root.

Every job creates its own uniquely named layers under
:func:`tillroll.session.new_run_dir`, performs the writes the operation is
about, and returns the stored table read back, so the result is what a
reader of the warehouse would see.

Some texts of the chain's feeds are longer than the tables declare. Jobs that have to load every row
say so with ``refuse_violations=False``.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, marts, quality, refunds, supply
from tillroll.operators.forecast import forecast_backfill as backfilled_forecasts
from tillroll.operators.merge import insert_batches, upsert_forecast
from tillroll.operators.trained_forecast import forecast_errors, trained_forecast as model_forecast
from tillroll.plans import pipeline
from tillroll.schemas import CLEAN, DIM_PRODUCTS, FLAGGED, QUARANTINE, REFUNDS
from tillroll.session import new_run_dir
from tillroll.sources import jdbc
from tillroll.sources.tables import read_input, read_inputs
from tillroll.sources.warehouse import Warehouse

FEED_AS_OF = "2025-12-31"
FORECAST_AS_OF = "2026-01-01"


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new warehouse with all tables created, isolated from other runs."""
    return Warehouse.fresh(spark, new_run_dir(spark, label)).create_tables()


def mart_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales mart and store it, replacing earlier rows."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "mart")
    wh.replace("mart_daily_sales", marts.daily_sales(lines, products))
    return wh.read("mart_daily_sales")


def materialize_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from a staging view and store it twice; the second build replaces the first."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "materialize")
    tag = uuid.uuid4().hex[:8]
    staged = wh.view(f"stg_lines_{tag}", marts.stage_lines(lines))
    for _ in range(2):
        wh.replace("mart_daily_sales", marts.mart_of_staged(spark.table(staged), products))
    return wh.read("mart_daily_sales")


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both dimensions twice; the second run inserts nothing."""
    stores, products = read_inputs(spark, data_dir, "store_dim", "product_dim")
    wh = Warehouse.fresh(spark, new_run_dir(spark, "dims"))
    for _ in range(2):
        pipeline.load_dimensions(wh, stores, products, refuse_violations=False)
    null = F.lit(None).cast("string")
    s = wh.read("dim_stores").select(
        F.lit("store").alias("dimension"), F.col("store_id").alias("id"),
        F.col("store_name").alias("name"), null.alias("category"),
        F.lit(None).cast("decimal(10,2)").alias("cost_price"), "city", "store_type")
    p = wh.read("dim_products").select(
        F.lit("product").alias("dimension"), F.col("product_id").alias("id"),
        F.col("product_name").alias("name"), "category", "cost_price",
        null.alias("city"), null.alias("store_type"))
    return s.unionByName(p)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "receipt_lines")


def ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's lines into an empty staging table."""
    wh = fresh_warehouse(spark, "ingest")
    pipeline.ingest_sales(wh, _feed(spark, data_dir), FEED_AS_OF, 1, "2025-12-31 02:00:00",
                          refuse_violations=False)
    return wh.read("raw_transactions")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thirty-day backfill, then a rerun of the last day, both appended."""
    wh = fresh_warehouse(spark, "backfill")
    feed = _feed(spark, data_dir)
    for days, stamp in [(30, "2025-12-31 02:00:00"), (1, "2025-12-31 03:00:00")]:
        pipeline.ingest_sales(wh, feed, FEED_AS_OF, days, stamp, refuse_violations=False)
    return wh.read("raw_transactions")


def _forecast_with_stamps(spark: SparkSession, data_dir: str,
                          runs: list[tuple[str, str]]) -> DataFrame:
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "forecast")
    wh.replace("mart_daily_sales", marts.daily_sales(lines, products))
    for as_of, stamp in runs:
        pipeline.forecast_stage(wh, as_of, stamp)
    out = wh.read("fact_sales_forecast")
    return out.withColumn("predicted_revenue", F.col("predicted_revenue").cast("double"))


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two consecutive daily forecasts merged into the stored forecast."""
    return _forecast_with_stamps(spark, data_dir, [("2026-01-01", "2026-01-01 06:00:00"),
                                                   ("2026-01-02", "2026-01-02 06:00:00")])


def forecast_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same day's forecast merged twice: updates only, first stamps kept."""
    return _forecast_with_stamps(spark, data_dir, [("2026-01-01", "2026-01-01 06:00:00"),
                                                   ("2026-01-01", "2026-01-01 07:00:00")])


def insert_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog offers into the product dimension, inserting only new ids.

    The run log tells how many offers were inserted and how many were ignored.
    """
    products, offers = read_inputs(spark, data_dir, "product_dim", "product_offers")
    wh = fresh_warehouse(spark, "offers")
    wh.replace("dim_products", products)
    pipeline.insert_offers(wh, offers, FEED_AS_OF, refuse_violations=False)
    return wh.read("dim_products")


def load_offer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer batches merged into the product dimension, with a report on each."""
    products, offers = read_inputs(spark, data_dir, "product_dim", "product_offers")
    wh = fresh_warehouse(spark, "offer-batches")
    wh.replace("dim_products", products)
    return insert_batches(wh, offers)


def forecast_backfill(spark: SparkSession, data_dir: str, first_run: str = "2025-01-02",
                      last_run: str = FORECAST_AS_OF) -> DataFrame:
    """A year of daily forecasts merged into the stored forecast at once."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "forecast-backfill")
    batch = backfilled_forecasts(marts.daily_sales(lines, products), first_run, last_run)
    upsert_forecast(wh, batch, order_by="run_date")
    return wh.read("fact_sales_forecast")


def trained_forecast(spark: SparkSession, data_dir: str, run_date: str = "2025-12-24") -> DataFrame:
    """The trained model's forecast of a past week; its errors go to the table ``forecast_errors``."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "trained-forecast")
    wh.replace("mart_daily_sales", marts.daily_sales(lines, products))
    mart = wh.read("mart_daily_sales")
    forecast, _ = wh.stage(model_forecast(mart, run_date), "forecast")
    errors = forecast_errors(forecast, mart)
    wh.create_table("forecast_errors", errors.schema)
    wh.append("forecast_errors", errors)
    return forecast


def net_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart net of refunds; those without a sale are set aside in the table ``unmatched_refunds``."""
    lines, given_back, products = read_inputs(spark, data_dir, "receipt_lines", "refunds", "product_dim")
    wh = fresh_warehouse(spark, "net-sales")
    dated, _ = wh.stage(refunds.dated_refunds(lines, given_back), "refunds")
    wh.create_table("unmatched_refunds", REFUNDS)
    wh.append("unmatched_refunds", dated.where("not matched"))
    return refunds.net_daily_sales(lines, dated, products)


def landing_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files cleaned, landed once and published as the curated mart, twice over."""
    drops, products, stores = read_inputs(spark, data_dir, "line_drops", "product_dim", "store_dim")
    wh = fresh_warehouse(spark, "landing-mart")
    for _ in range(2):
        pipeline.publish_landed(wh, drops, products, stores)
    return wh.read("curated_daily_sales")


def load_new_lines(spark: SparkSession, data_dir: str, loaded_before: str = "2025-12-01") -> DataFrame:
    """Lines stored once each: those loaded before a date, then the rest as one load that arrives twice."""
    lines = read_input(spark, data_dir, "receipt_lines")
    wh = fresh_warehouse(spark, "new-lines")
    later = F.coalesce(F.col("ingested_at") >= F.lit(loaded_before).cast("timestamp_ntz"), F.lit(False))
    for load in (lines.where(~later), lines.where(later), lines.where(later)):
        for name, rows in pipeline.load_new_lines(wh, load).items():
            pipeline.log_stage(wh, FORECAST_AS_OF, name, rows)
    return wh.read("unique_lines")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated versions of every product, after loading all catalog offers twice."""
    products, offers = read_inputs(spark, data_dir, "product_dim", "product_offers")
    wh = fresh_warehouse(spark, "history")
    wh.replace("product_history", catalog.product_history(products, offers.limit(0)))
    for _ in range(2):
        pipeline.record_offers(wh, offers)
    return wh.read("product_history")


def weekly_revenue_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges for the second half-year's weekly revenue; the table ``range_quality`` says how they did."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    wh = fresh_warehouse(spark, "weekly-ranges")
    ranges, _ = wh.stage(supply.weekly_revenue_ranges(
        marts.daily_sales(lines, products), "2025-01-06", "2025-07-07", "2025-12-22"), "ranges")
    quality_of_ranges = supply.range_quality(ranges)
    wh.create_table("range_quality", quality_of_ranges.schema)
    wh.append("range_quality", quality_of_ranges)
    return ranges


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables by their declared rules, and report the rows that break each rule.

    A table with any such row takes nothing of its batch.
    """
    names = {"receipt_lines": "raw_transactions", "product_dim": "dim_products", "store_dim": "dim_stores"}
    tables = dict(zip(names, read_inputs(spark, data_dir, *names)))
    wh = fresh_warehouse(spark, "contract")
    report, _ = wh.stage(quality.check_contract(*tables.values()), "violations")
    for name, rows in tables.items():
        with contextlib.suppress(quality.ContractViolation):
            quality.assert_no_violations(report.where(F.col("table_name") == name))
            wh.append(names[name], rows)
    return report


def clean_delivered_lines(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str, str]:
    """Type delivered rows, store passing rows and quarantine the rest."""
    wh = fresh_warehouse(spark, "clean")
    wh.create_table("clean_lines", CLEAN)
    wh.create_table("line_quarantine", QUARANTINE)
    clean, rejects = quality.clean_lines(read_input(spark, data_dir, "line_drops"))
    wh.append("clean_lines", clean)
    wh.append("line_quarantine", rejects)
    return wh, "clean_lines", "line_quarantine"


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivered rows that pass the cleaning rules."""
    wh, clean, _ = clean_delivered_lines(spark, data_dir)
    return wh.read(clean)


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that fail the cleaning rules, with the first reason."""
    wh, _, rejects = clean_delivered_lines(spark, data_dir)
    return wh.read(rejects)


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging lines that break feed rules, written to a quarantine table."""
    lines, stores, products = read_inputs(spark, data_dir, "receipt_lines", "store_dim",
                                          "product_dim")
    wh = fresh_warehouse(spark, "validate")
    wh.create_table("flagged_lines", FLAGGED)
    wh.append("flagged_lines", quality.validate_lines(lines, stores, products))
    return wh.read("flagged_lines")


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Write the product dimension over JDBC and read it back in parallel.

    Without ``url`` the target is an embedded in-memory database of this
    process. The table is replaced on every run.
    """
    products = read_input(spark, data_dir, "product_dim")
    target = url or jdbc.embedded_url()
    jdbc.write_jdbc(products, target, "DIM_PRODUCTS", key="product_id")
    return jdbc.read_jdbc(spark, target, "DIM_PRODUCTS", schema=DIM_PRODUCTS)
