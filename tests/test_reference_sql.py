"""Every read-only and warehouse job against its reference SQL on DuckDB.

Runs on the small table copies: ``odd`` (nulls, repeated rows and keys) and
``sf0.001``.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tillroll.plans import jobs, warehouse_jobs
from tillroll.plans.sql import reference_sql

CASES = [
    (warehouse_jobs.mart_daily_sales, "daily_sales"),
    (warehouse_jobs.materialize_mart, "daily_sales"),
    (jobs.staged_lines, "staged_lines"),
    (jobs.lines_with_products, "lines_with_products"),
    (warehouse_jobs.load_dimensions, "stored_dimensions"),
    (warehouse_jobs.ingest_daily, "yesterdays_lines"),
    (warehouse_jobs.ingest_backfill, "backfill_lines"),
    (jobs.base_trend, "series_baselines"),
    (jobs.forecast_horizon, "horizon_baselines"),
    (jobs.forecast_band, "baseline_bands"),
    (jobs.moving_average, "revenue_moving_averages"),
    (jobs.history_and_forecast, "actuals_then_forecast"),
    (jobs.forecast_backtest, "backtest_scores"),
    (jobs.series_catalog, "series_coverage"),
    (jobs.sales_gaps, "series_gaps"),
    (jobs.store_daily_revenue, "store_day_totals"),
    (jobs.category_margin, "category_profit"),
    (jobs.sales_kpis, "grouping_totals"),
    (jobs.sales_by_city, "city_month_sales"),
    (jobs.monthly_store_sales, "store_month_sales"),
    (jobs.weekly_store_sales, "store_week_sales"),
    (jobs.store_category_share, "category_revenue_shares"),
    (jobs.forecast_accuracy_by_basis, "basis_accuracy"),
    (jobs.payment_mix, "payment_shares"),
    (jobs.top_products, "category_top_ten"),
    (jobs.sales_with_stores, "mart_with_stores"),
    (jobs.curated_daily_sales, "curated_mart"),
    (jobs.cost_change_impact, "restated_costs"),
    (jobs.revenue_reconciliation, "revenue_by_sale_date"),
    (jobs.mart_as_loaded, "mart_loaded_before_cutoff"),
    (jobs.mart_restatements, "late_revenue_changes"),
    (jobs.receipts, "receipt_rollup"),
    (jobs.trading_days, "sale_date_calendar"),
    (jobs.weekend_uplift, "weekend_receipt_ratio"),
    (jobs.basket_sizes, "lines_per_receipt"),
    (jobs.hourly_sales, "hour_type_sales"),
    (jobs.receipt_id_collisions, "shared_receipt_ids"),
    (jobs.late_line_report, "load_lateness"),
    (jobs.price_lines, "listed_prices"),
    (jobs.price_deviations, "price_departures"),
    (jobs.drop_file_arrivals, "file_deliveries"),
    (jobs.dedupe_lines, "distinct_lines"),
    (jobs.repeated_loads, "repeats_per_load_date"),
    (jobs.orphan_products, "unknown_products"),
    (jobs.orphan_stores, "unknown_stores"),
    (jobs.offer_conflicts, "conflicting_offers"),
    (warehouse_jobs.check_contract, "contract_violations"),
    (warehouse_jobs.insert_missing_products, "merged_catalog"),
    (warehouse_jobs.jdbc_roundtrip, "products"),
    (warehouse_jobs.validate_lines, "feed_rule_breaks"),
    (jobs.mart_at_sale_date, "mart_with_past_costs"),
    (warehouse_jobs.net_daily_sales, "mart_less_refunds"),
    (jobs.refund_exceptions, "refunds_beyond_sales"),
    (jobs.bought_together, "product_pairs"),
    (warehouse_jobs.forecast_backfill, "year_of_forecasts"),
    (warehouse_jobs.load_offer_batches, "offer_batch_report"),
    (warehouse_jobs.product_history, "product_versions_by_date"),
    (warehouse_jobs.load_new_lines, "lines_stored_once"),
    (warehouse_jobs.weekly_revenue_range, "ranges_of_past_weeks"),
    (jobs.supply_plan, "week_of_deliveries"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_landed_files_become_the_curated_mart(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    con.register("cleaned", warehouse_jobs.clean_lines(spark, data_dir).toArrow())
    con.execute("""CREATE OR REPLACE VIEW receipt_lines AS
                   SELECT * EXCLUDE (drop_file, row_no, arrived_at), arrived_at AS ingested_at FROM cleaned
                   WHERE (drop_file, arrived_at) IN (SELECT (drop_file, MIN(arrived_at)) FROM line_drops
                                                     GROUP BY drop_file)""")
    assert assert_same_rows(warehouse_jobs.landing_to_mart(spark, data_dir), con,
                            reference_sql("curated_mart"))
