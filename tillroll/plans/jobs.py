"""Read-only jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their declared schemas, builds one
logical plan from the operators and returns it unexecuted; the caller
decides where the result goes. Parameters default to the values the
published reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, marts, quality, refunds, reports, supply
from tillroll.sources.tables import read_input, read_inputs

FORECAST_AS_OF = "2026-01-01"
BACKTEST_RUN_DATE = "2025-12-24"
# Weekly run dates for the accuracy backtest: a week into the history up to
# the last date whose following week is still covered.
ACCURACY_FIRST_RUN = "2025-01-08"
ACCURACY_LAST_RUN = "2025-12-24"
LOAD_CUTOFF = "2025-07-01 00:00:00"


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return marts.daily_sales(lines, products)


def _as_double(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in names else F.col(c)
                       for c in df.columns])


# ---------------------------------------------------------------- mart
def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines in the mart's staging shape."""
    return marts.stage_lines(read_input(spark, data_dir, "receipt_lines"))


def lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines with category and unit cost of their known product."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return marts.with_products(lines, products)


def daily_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales mart, computed but not stored."""
    return _mart(spark, data_dir)


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with store name, city and type."""
    stores = read_input(spark, data_dir, "store_dim")
    return marts.with_stores(_mart(spark, data_dir), stores)


def curated_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated mart with store attributes and margin."""
    lines, products, stores = read_inputs(spark, data_dir, "receipt_lines", "product_dim",
                                          "store_dim")
    return marts.curated_daily_sales(lines, products, stores)


def mart_at_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with product category and cost as of each sale date."""
    return marts.mart_at_sale_date(*read_inputs(spark, data_dir, "receipt_lines", "product_versions"))


# ---------------------------------------------------------------- forecast views
def base_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series baselines on both bases."""
    return forecast.base_trend(_mart(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Series x the seven dates after the run date, baseline without noise."""
    return forecast.forecast_horizon(_mart(spark, data_dir), as_of)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high planning bounds per series."""
    return forecast.forecast_band(_mart(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str, as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Seven-day noisy forecast on the per-row basis."""
    f = forecast.forecast_revenue(_mart(spark, data_dir), as_of)
    return _as_double(f, "predicted_revenue")


def sales_forecast_by_day(spark: SparkSession, data_dir: str,
                          as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Seven-day noisy forecast on the per-day basis."""
    f = forecast.forecast_revenue(_mart(spark, data_dir), as_of, basis="day")
    return _as_double(f, "predicted_revenue")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day and expanding mean revenue per series and date."""
    return forecast.moving_average(_mart(spark, data_dir))


def history_and_forecast(spark: SparkSession, data_dir: str,
                         as_of: str = FORECAST_AS_OF) -> DataFrame:
    """Last 30 days of actuals and the next 7 forecast days per series."""
    return forecast.history_and_forecast(_mart(spark, data_dir), as_of)


def forecast_backtest(spark: SparkSession, data_dir: str,
                      run_date: str = BACKTEST_RUN_DATE) -> DataFrame:
    """Forecast from history before a past date against the following week."""
    return forecast.forecast_backtest(_mart(spark, data_dir), run_date)


def forecast_accuracy_by_basis(spark: SparkSession, data_dir: str,
                               first_run: str = ACCURACY_FIRST_RUN,
                               last_run: str = ACCURACY_LAST_RUN) -> DataFrame:
    """Weekly backtests of the per-row and per-day baselines against the following week."""
    return forecast.forecast_accuracy(_mart(spark, data_dir), first_run, last_run)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast series with its coverage."""
    return forecast.series_catalog(_mart(spark, data_dir))


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without sales inside each series' active range."""
    return forecast.sales_gaps(_mart(spark, data_dir))


# ---------------------------------------------------------------- mart reports
def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per store."""
    return reports.store_daily_revenue(_mart(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and margin per category."""
    return reports.category_margin(_mart(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals per grouping column and overall."""
    return reports.sales_kpis(_mart(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and profit per city and store type."""
    return reports.sales_by_city(_mart(spark, data_dir), read_input(spark, data_dir, "store_dim"))


def monthly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and trading days per store."""
    return reports.monthly_store_sales(_mart(spark, data_dir))


def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-week totals and trading days per store."""
    return reports.weekly_store_sales(_mart(spark, data_dir))


def store_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories' shares of store-month revenue."""
    return reports.store_category_share(_mart(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods' shares of store-month revenue."""
    return reports.payment_mix(_mart(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-selling products per category."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return reports.top_products(lines, products)


def cost_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart cost and profit per category under the latest offered costs."""
    lines, products, offers = read_inputs(spark, data_dir, "receipt_lines", "product_dim",
                                          "product_offers")
    return reports.cost_change_impact(lines, products, offers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed revenue against mart revenue per sale date."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return reports.revenue_reconciliation(lines, products)


def mart_as_loaded(spark: SparkSession, data_dir: str, cutoff: str = LOAD_CUTOFF) -> DataFrame:
    """The mart from lines loaded before a past cutoff."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return reports.mart_as_loaded(lines, products, cutoff)


def mart_restatements(spark: SparkSession, data_dir: str, cutoff: str = LOAD_CUTOFF) -> DataFrame:
    """Revenue changes per sale date from lines loaded after the cutoff."""
    lines, products = read_inputs(spark, data_dir, "receipt_lines", "product_dim")
    return reports.mart_restatements(lines, products, cutoff)


# ---------------------------------------------------------------- line reports
def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per receipt."""
    return reports.receipts(read_input(spark, data_dir, "receipt_lines"))


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: weekday, weekend flag, receipts, lines and revenue."""
    return reports.trading_days(read_input(spark, data_dir, "receipt_lines"))


def weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per trading day, weekend against weekday."""
    return reports.weekend_uplift(trading_days(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts by number of lines."""
    return reports.basket_sizes(receipts(spark, data_dir))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, receipts and revenue by hour and store type."""
    lines, stores = read_inputs(spark, data_dir, "receipt_lines", "store_dim")
    return reports.hourly_sales(lines, stores)


def receipt_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt ids shared by several stores on one date."""
    return reports.receipt_id_collisions(read_input(spark, data_dir, "receipt_lines"))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue by load date and lateness."""
    return reports.late_line_report(read_input(spark, data_dir, "receipt_lines"))


def approx_receipt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated receipts per store and month."""
    return reports.approx_receipt_counts(read_input(spark, data_dir, "receipt_lines"))


def receipt_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 receipt value per store type and month."""
    stores = read_input(spark, data_dir, "store_dim")
    return reports.receipt_value_quantiles(receipts(spark, data_dir), stores)


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 2% of a store type's lines."""
    lines, stores = read_inputs(spark, data_dir, "receipt_lines", "store_dim")
    return reports.frequent_products(lines, stores)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are often on the same receipt."""
    return reports.bought_together(read_input(spark, data_dir, "receipt_lines"))


def refund_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds that the sales don't cover."""
    return refunds.refund_exceptions(*read_inputs(spark, data_dir, "receipt_lines", "refunds"))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines priced from the current price list."""
    lines, prices = read_inputs(spark, data_dir, "receipt_lines", "price_list")
    return reports.price_lines(lines, prices)


def price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How charged prices depart from list prices."""
    lines, prices = read_inputs(spark, data_dir, "receipt_lines", "price_list")
    return reports.price_deviations(lines, prices)


def drop_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, rows and lateness per landing file."""
    return reports.drop_file_arrivals(read_input(spark, data_dir, "line_drops"))


# ---------------------------------------------------------------- quality
def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receipt lines with their earliest load time."""
    return quality.dedupe_lines(read_input(spark, data_dir, "receipt_lines"))


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and repeated lines per load date."""
    return quality.repeated_loads(read_input(spark, data_dir, "receipt_lines"))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold product ids missing from the product dimension."""
    lines, products, offers = read_inputs(spark, data_dir, "receipt_lines", "product_dim",
                                          "product_offers")
    return quality.orphan_products(lines, products, offers)


def orphan_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids missing from the store dimension."""
    lines, stores = read_inputs(spark, data_dir, "receipt_lines", "store_dim")
    return quality.orphan_stores(lines, stores)


def offer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that insert-if-absent ignores because they would change a product."""
    products, offers = read_inputs(spark, data_dir, "product_dim", "product_offers")
    return quality.offer_conflicts(products, offers)


def supply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units and purchase cost per store and product for the week after the run date."""
    lines, products, stores = read_inputs(spark, data_dir, "receipt_lines", "product_dim", "store_dim")
    return supply.supply_plan(lines, products, stores, FORECAST_AS_OF)
