"""Reports over lines and the mart: receipts, calendars, prices, dashboards.

Each report is one or two hash aggregates. Where a report needs a distinct
count (receipts per day, stores per city), it first aggregates to the
distinct grain and then counts rows, so hot stores and products are combined
map-side instead of being collected into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (is_weekend, iso_week, iso_week_year, iso_weekday, month_start,
                                        sale_date, week_start)
from tillroll.operators.marts import daily_sales, with_stores
from tillroll.schemas import MART_KEYS

RECEIPT_KEYS = ["sale_date", "store_id", "transaction_id"]


def _ratio(num, den):
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- receipts
def receipts(lines: DataFrame) -> DataFrame:
    """One row per receipt: (sale date, store, receipt id), NULLs as values."""
    return (lines.withColumn("sale_date", sale_date("timestamp"))
            .groupBy(*RECEIPT_KEYS).agg(
                F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                F.sum("total_amount").alias("amount"),
                F.min("timestamp").alias("first_sold_at"), F.max("timestamp").alias("last_sold_at"),
                F.count_distinct("payment_method").alias("payment_methods")))


def trading_days(lines: DataFrame) -> DataFrame:
    """Per sale date: weekday, weekend flag, receipts, lines and revenue."""
    per_receipt = (lines.where(F.col("timestamp").isNotNull())
                   .groupBy(sale_date("timestamp").alias("sale_date"), "store_id", "transaction_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_revenue")))
    per_day = per_receipt.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("_lines").alias("lines"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"))
    return per_day.select("sale_date", iso_weekday("sale_date").alias("weekday"),
                          is_weekend("sale_date").alias("is_weekend"), "receipts", "lines",
                          "revenue")


def weekend_uplift(days: DataFrame) -> DataFrame:
    """Mean receipts per trading day, weekend against weekday, and the uplift."""
    wk = F.col("is_weekend")
    one = days.agg(
        F.count(F.when(~wk, 1)).alias("wd_days"), F.sum(F.when(~wk, F.col("receipts"))).alias("wd_r"),
        F.count(F.when(wk, 1)).alias("we_days"), F.sum(F.when(wk, F.col("receipts"))).alias("we_r"))
    wd_rate = _ratio(F.col("wd_r"), F.col("wd_days"))
    we_rate = _ratio(F.col("we_r"), F.col("we_days"))
    uplift = F.when(wd_rate != 0, we_rate / wd_rate - 1)
    rows = F.array(
        F.struct(F.lit("weekday").alias("day_type"), F.col("wd_days").alias("days"),
                 F.coalesce(F.col("wd_r"), F.lit(0)).cast("bigint").alias("receipts"),
                 wd_rate.alias("receipts_per_day")),
        F.struct(F.lit("weekend").alias("day_type"), F.col("we_days").alias("days"),
                 F.coalesce(F.col("we_r"), F.lit(0)).cast("bigint").alias("receipts"),
                 we_rate.alias("receipts_per_day")))
    return one.select(F.inline(rows), uplift.alias("uplift"))


def basket_sizes(receipt_rows: DataFrame) -> DataFrame:
    """Receipts by number of lines, with their share and total amount."""
    per_size = receipt_rows.groupBy("lines").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("amount").cast("double").alias("amount"))
    # The output has one row per distinct line count: a handful of rows.
    total = F.sum("receipts").over(Window.partitionBy())
    return per_size.select("lines", "receipts", (F.col("receipts") / total).alias("share"),
                           "amount")


def hourly_sales(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines, receipts and revenue by store type and hour of the sale time."""
    typed = with_stores(lines.where(F.col("timestamp").isNotNull()), stores)
    per_receipt = typed.groupBy(
        "store_type", F.hour("timestamp").alias("hour"), sale_date("timestamp").alias("_d"),
        "store_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_revenue"))
    return per_receipt.groupBy("store_type", "hour").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("receipts"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"))


def receipt_id_collisions(lines: DataFrame) -> DataFrame:
    """Receipt ids that more than one store used on the same sale date."""
    per_id = (lines.where(F.col("timestamp").isNotNull() & F.col("transaction_id").isNotNull())
              .groupBy(sale_date("timestamp").alias("sale_date"), "transaction_id")
              .agg(F.count_distinct("store_id").alias("stores"), F.count(F.lit(1)).alias("lines")))
    return per_id.where(F.col("stores") > 1)


def late_line_report(lines: DataFrame) -> DataFrame:
    """Lines and revenue per load date and days between sale and load."""
    ingest_date = F.col("ingested_at").cast("date")
    days_late = F.datediff(ingest_date, sale_date("timestamp"))
    return (lines.where(F.col("timestamp").isNotNull())
            .groupBy(ingest_date.alias("ingest_date"), days_late.cast("int").alias("days_late"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue")))


def approx_receipt_counts(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated receipts per store and month from mergeable HLL sketches.

    With ``lg_config_k=16`` the relative standard error is about 0.4%; small
    groups are counted exactly by the sketch's list mode.
    """
    d = sale_date("timestamp")
    receipt_key = F.concat_ws("|", d.cast("string"), F.col("transaction_id"))
    return (lines.where(F.col("timestamp").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy(month_start(d).alias("month"), "store_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(receipt_key, lg_config_k))
                 .cast("double").alias("receipts_est")))


def receipt_value_quantiles(receipt_rows: DataFrame, stores: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile receipt value per type and month."""
    r = with_stores(receipt_rows.where(F.col("amount").isNotNull() & F.col("sale_date").isNotNull()),
                    stores)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    out = r.groupBy(month_start("sale_date").alias("month"), "store_type").agg(
        F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
    return out.select("month", "store_type", "receipts", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


def frequent_products(lines: DataFrame, stores: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products on at least ``min_share`` of a store type's lines.

    Counts are exact (a partial hash aggregate per store type and product),
    so the listed shares carry no estimation error.
    """
    typed = with_stores(lines.select("store_id", "product_id"), stores)
    per_product = typed.groupBy("store_type", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    per_type = per_product.groupBy(F.col("store_type").alias("_type")).agg(
        F.sum("_n").alias("_total"))
    j = per_product.join(per_type, F.col("store_type").eqNullSafe(F.col("_type")))
    share = (F.col("_n") / F.col("_total")).cast("double")
    return (j.where(F.col("product_id").isNotNull() & (share >= min_share))
            .select("store_type", "product_id", share.alias("line_share_est")))


def bought_together(lines: DataFrame, min_support: str = "0.001") -> DataFrame:
    """Pairs of products on at least ``min_support`` of all receipts, with their lift.

    A pair is no more frequent than either product, so products below the limit go
    first. That bounds how many products of a receipt can form pairs, however long it is.
    """
    receipt = [sale_date("timestamp").alias("sale_date"), "store_id", "transaction_id"]
    items = (lines.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
             .select(*receipt, "product_id").distinct())
    total = items.select(*RECEIPT_KEYS).distinct().agg(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    enough = total * F.lit(Decimal(min_support))
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts"))
                .where(F.col("receipts") >= enough))
    baskets = (items.join(frequent.select("product_id"), "product_id", "left_semi")
               .groupBy(*RECEIPT_KEYS).agg(F.array_sort(F.collect_list("product_id")).alias("_all")))
    pairs = (baskets.select("_all", F.posexplode("_all").alias("_at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(_all, _at + 2, size(_all))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts_both"))
             .where(F.col("receipts_both") >= enough))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("receipts").alias("receipts_a"))
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("receipts").alias("receipts_b"))
    n = total.cast("double")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "receipts_both", "receipts_a", "receipts_b",
        (F.col("receipts_both") / n).alias("support"),
        (F.col("receipts_both") * n / (F.col("receipts_a").cast("double") * F.col("receipts_b")))
        .alias("lift"))


# ---------------------------------------------------------------- prices
def price_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Each line with its list price and list amount (quantity times price)."""
    listed = prices.select("product_id", F.col("price_per_item").alias("list_price"))
    j = lines.join(listed, "product_id", "left")
    return j.select("transaction_id", "timestamp", "store_id", "product_id", "quantity",
                    "list_price", (F.col("quantity") * F.col("list_price")).alias("list_amount"))


def price_deviations(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Per listed product: lines, off-price lines and the charged price range."""
    listed = prices.select("product_id", F.col("price_per_item").alias("list_price"))
    j = lines.select("product_id", "price_per_item").join(listed, "product_id", "inner")
    off = F.col("price_per_item").isNotNull() & (F.col("price_per_item") != F.col("list_price"))
    return j.groupBy("product_id", "list_price").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(off, 1)).alias("off_price_lines"),
        F.min("price_per_item").alias("min_charged"), F.max("price_per_item").alias("max_charged"))


# ---------------------------------------------------------------- landing files
DROP_NAME = r"^landing/([^/]+)/([^/]+)/[^/]+\.csv$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def drop_file_arrivals(drops: DataFrame) -> DataFrame:
    """Per landing file: deliveries, first and last arrival, rows and lateness."""
    per_delivery = drops.groupBy("drop_file", "arrived_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_delivery.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min_by("_rows", "arrived_at").alias("rows_first"), F.sum("_rows").alias("rows_total"))
    shaped = F.col("drop_file").rlike(DROP_NAME)
    date_text = F.regexp_extract("drop_file", DROP_NAME, 1)
    sale = F.when(shaped & date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd"))
    return per_file.select(
        "drop_file", "deliveries", "first_arrival", "last_arrival", "rows_first", "rows_total",
        sale.alias("sale_date"),
        F.when(shaped, F.regexp_extract("drop_file", DROP_NAME, 2)).alias("name_store"),
        F.datediff(F.col("first_arrival").cast("date"), sale).cast("int").alias("days_late"),
        (F.col("deliveries") > 1).alias("redelivered"))


# ---------------------------------------------------------------- mart reports
def store_daily_revenue(mart: DataFrame) -> DataFrame:
    """Daily totals per store across categories and payment methods."""
    return mart.groupBy("transaction_date", "store_id").agg(
        F.sum("total_qty_sold").alias("units"), F.sum("total_revenue").cast("double").alias("revenue"),
        F.sum("total_cost").cast("double").alias("cost"),
        F.sum("net_profit").cast("double").alias("profit"))


def category_margin(mart: DataFrame) -> DataFrame:
    """Revenue, profit (summed mart profit) and margin per category."""
    per = mart.groupBy("product_category").agg(F.sum("total_revenue").alias("_rev"),
                                               F.sum("net_profit").alias("_profit"))
    return per.select("product_category", F.col("_rev").cast("double").alias("revenue"),
                      F.col("_profit").cast("double").alias("profit"),
                      _ratio(F.col("_profit"), F.col("_rev")).alias("margin"))


def sales_kpis(mart: DataFrame) -> DataFrame:
    """Dashboard totals for each mart key alone plus the grand total.

    One pass with grouping sets; ``grouping_id`` tells a NULL group value
    from a rolled-up column.
    """
    keys = MART_KEYS
    sets = [[F.col(k)] for k in keys] + [[]]
    agg = mart.groupingSets(sets, *keys).agg(
        F.grouping_id(*keys).alias("_gid"), F.count(F.lit(1)).alias("rows"),
        F.sum("total_qty_sold").alias("units"), F.sum("total_revenue").cast("double").alias("revenue"),
        F.sum("total_cost").cast("double").alias("cost"),
        F.sum("net_profit").cast("double").alias("profit"))
    n = len(keys)
    grouping = F.lit("total")
    value = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))  # every key rolled up except k
        grouping = F.when(F.col("_gid") == gid, F.lit(k)).otherwise(grouping)
        value = F.when(F.col("_gid") == gid, F.col(k).cast("string")).otherwise(value)
    return agg.select(grouping.alias("grouping"), value.alias("value"), "rows", "units",
                      "revenue", "cost", "profit")


def monthly_store_sales(mart: DataFrame) -> DataFrame:
    """Monthly units, revenue, cost, profit and trading days per store."""
    per_day = mart.groupBy(month_start("transaction_date").alias("month"), "store_id",
                           "transaction_date").agg(
        F.sum("total_qty_sold").alias("_u"), F.sum("total_revenue").alias("_r"),
        F.sum("total_cost").alias("_c"), F.sum("net_profit").alias("_p"))
    return per_day.groupBy("month", "store_id").agg(
        F.sum("_u").alias("units"), F.sum("_r").cast("double").alias("revenue"),
        F.sum("_c").cast("double").alias("cost"), F.sum("_p").cast("double").alias("profit"),
        F.count("transaction_date").alias("trading_days"))


def weekly_store_sales(mart: DataFrame) -> DataFrame:
    """ISO-week units, revenue, cost, profit and trading days per store.

    Weeks run Monday to Sunday and carry their ISO year and number, so the
    weeks around New Year fall into the year their Thursday is in.
    """
    per_day = mart.groupBy(week_start("transaction_date").alias("week_start"), "store_id",
                           "transaction_date").agg(
        F.sum("total_qty_sold").alias("_u"), F.sum("total_revenue").alias("_r"),
        F.sum("total_cost").alias("_c"), F.sum("net_profit").alias("_p"))
    per_week = per_day.groupBy("week_start", "store_id").agg(
        F.sum("_u").alias("units"), F.sum("_r").cast("double").alias("revenue"),
        F.sum("_c").cast("double").alias("cost"), F.sum("_p").cast("double").alias("profit"),
        F.count("transaction_date").alias("trading_days"))
    return per_week.select(iso_week_year("week_start").alias("iso_year"),
                           iso_week("week_start").alias("iso_week"), "week_start", "store_id",
                           "units", "revenue", "cost", "profit", "trading_days")


def store_category_share(mart: DataFrame) -> DataFrame:
    """Each category's share of its store's monthly revenue."""
    per = mart.groupBy(month_start("transaction_date").alias("month"), "store_id",
                       "product_category").agg(F.sum("total_revenue").alias("_r"))
    # One window partition per store-month, holding one row per category.
    store_month = F.sum("_r").over(Window.partitionBy("month", "store_id"))
    return per.select("month", "store_id", "product_category",
                      F.col("_r").cast("double").alias("revenue"),
                      store_month.cast("double").alias("store_revenue"),
                      _ratio(F.col("_r"), store_month).alias("share"))


def sales_by_city(mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue and profit per city and store type, with selling stores."""
    m = with_stores(mart, stores)
    per_store = m.groupBy(month_start("transaction_date").alias("month"), "city", "store_type",
                          "store_id").agg(F.sum("total_revenue").alias("_r"),
                                          F.sum("net_profit").alias("_p"))
    return per_store.groupBy("month", "city", "store_type").agg(
        F.count("store_id").alias("stores"), F.sum("_r").cast("double").alias("revenue"),
        F.sum("_p").cast("double").alias("profit"))


def payment_mix(mart: DataFrame) -> DataFrame:
    """Each payment method's share of its store's monthly revenue."""
    per = mart.groupBy(month_start("transaction_date").alias("month"), "store_id",
                       "payment_method").agg(F.sum("total_revenue").alias("_r"))
    # One window partition per store-month: a handful of payment labels each.
    store_month = F.sum("_r").over(Window.partitionBy("month", "store_id"))
    return per.select("month", "store_id", "payment_method",
                      F.col("_r").cast("double").alias("revenue"),
                      _ratio(F.col("_r"), store_month).alias("share"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category.

    The rank filter becomes a window group limit, so each map task keeps only
    its top ``k`` per category before the shuffle.
    """
    attrs = products.select("product_id", "product_name", F.col("category").alias("product_category"))
    per = (lines.select("product_id", "quantity", "total_amount").join(attrs, "product_id")
           .groupBy("product_category", "product_id", "product_name")
           .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc_nulls_last(),
                                                       F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("product_category", "rank", "product_id", "product_name", "units",
                         "revenue")


def revenue_reconciliation(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Feed revenue against mart revenue per sale date, and what the join drops.

    One pass: each line is flagged as known or dropped by a left join on the
    product keys, then summed per date.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    j = lines.select("timestamp", "product_id", "total_amount").join(known, "product_id", "left")
    amount = F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(10,2)"))
    dropped = F.col("_known").isNull()
    zero = F.lit(0).cast("decimal(20,2)")
    return j.groupBy(sale_date("timestamp").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.sum(amount).alias("input_revenue"),
        F.coalesce(F.sum(F.when(~dropped, amount)), zero).cast("decimal(30,2)").alias("mart_revenue"),
        F.count(F.when(dropped, 1)).alias("dropped_lines"),
        F.coalesce(F.sum(F.when(dropped, amount)), zero).alias("dropped_revenue"))


def latest_offered_costs(products: DataFrame, offers: DataFrame) -> DataFrame:
    """The dimension with each product's cost replaced by its latest offer's."""
    latest = (offers.where(F.col("cost_price").isNotNull()).groupBy("product_id")
              .agg(F.max_by("cost_price", "offer_id").alias("_offered_cost")))
    j = products.join(latest, "product_id", "left")
    return j.select("product_id", "product_name", "category",
                    F.coalesce("_offered_cost", "cost_price").alias("cost_price"))


def cost_change_impact(lines: DataFrame, products: DataFrame, offers: DataFrame) -> DataFrame:
    """Per category: mart cost and profit now and under the latest offered costs.

    Both marts come from one join: the dimension carries the current and the
    offered cost side by side, and both are summed in the same aggregate.
    """
    restated = latest_offered_costs(products, offers).select(
        "product_id", F.col("cost_price").alias("_cost_after"))
    dim = (products.select("product_id", F.col("category").alias("product_category"),
                           F.col("cost_price").alias("_cost_before"))
           .join(restated, "product_id", "left"))
    staged = lines.select(sale_date("timestamp").alias("transaction_date"), "store_id",
                          "product_id", "quantity", "total_amount", "payment_method")
    q = F.col("quantity")
    mart = staged.join(dim, "product_id").groupBy(*MART_KEYS).agg(
        F.sum("total_amount").alias("_rev"), F.sum(q * F.col("_cost_before")).alias("_cb"),
        F.sum(q * F.col("_cost_after")).alias("_ca"))
    per = mart.groupBy("product_category").agg(
        F.sum("_rev").alias("_r"), F.sum("_cb").alias("_cb"), F.sum("_ca").alias("_ca"),
        F.sum(F.col("_rev") - F.col("_cb")).alias("_pb"),
        F.sum(F.col("_rev") - F.col("_ca")).alias("_pa"))
    return per.select("product_category", F.col("_r").cast("double").alias("revenue"),
                      F.col("_cb").cast("double").alias("cost_before"),
                      F.col("_ca").cast("double").alias("cost_after"),
                      F.col("_pb").cast("double").alias("profit_before"),
                      F.col("_pa").cast("double").alias("profit_after"),
                      (F.col("_ca") - F.col("_cb")).cast("double").alias("cost_change"))


# ---------------------------------------------------------------- load history
def lines_loaded_before(lines: DataFrame, cutoff: str) -> DataFrame:
    """Lines whose load stamp is before ``cutoff``; unstamped lines never count."""
    return lines.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))


def mart_as_loaded(lines: DataFrame, products: DataFrame, cutoff: str) -> DataFrame:
    """The mart as it stood at a past load cutoff."""
    return daily_sales(lines_loaded_before(lines, cutoff), products)


def mart_restatements(lines: DataFrame, products: DataFrame, cutoff: str) -> DataFrame:
    """Per sale date before the cutoff: revenue as loaded, final, and the change."""
    cutoff_date = F.lit(cutoff).cast("timestamp_ntz").cast("date")

    def per_date(mart: DataFrame, suffix: str) -> DataFrame:
        return (mart.where(F.col("transaction_date").isNotNull()
                           & (F.col("transaction_date") < cutoff_date))
                .groupBy("transaction_date").agg(
                    F.sum("total_revenue").alias(f"_rev_{suffix}"),
                    F.count(F.lit(1)).alias(f"_rows_{suffix}")))

    before = per_date(mart_as_loaded(lines, products, cutoff), "a")
    final = per_date(daily_sales(lines, products), "f")
    j = before.join(final, "transaction_date", "full_outer")
    zero = F.lit(0).cast("decimal(20,2)")
    ra = F.coalesce("_rev_a", zero)
    rf = F.coalesce("_rev_f", zero)
    rows_a = F.coalesce("_rows_a", F.lit(0)).cast("bigint")
    rows_f = F.coalesce("_rows_f", F.lit(0)).cast("bigint")
    return j.select("transaction_date", ra.cast("double").alias("revenue_as_loaded"),
                    rf.cast("double").alias("revenue_final"), rows_a.alias("rows_as_loaded"),
                    rows_f.alias("rows_final"), (rf - ra).cast("double").alias("restated"),
                    ((rf != ra) | (rows_a != rows_f)).alias("changed"))
