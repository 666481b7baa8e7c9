"""Refunds against the sales that they belong to.

A refund names a receipt, a store and a product. Sales are looked up by these
three, and only the sales of refunded items take part, so the lines are first cut down to
those by a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.marts import MART_COLUMNS, STAGED_COLUMNS, sales_totals, stage_lines, with_products
from tillroll.operators.quality import dedupe_lines

ITEM = ["transaction_id", "store_id", "product_id"]


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """One row per ``refund_id``; rows that share it are copies."""
    return refunds.dropDuplicates(["refund_id"])


def dated_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each refund once, with ``matched`` and the ``transaction_date`` of its original sale.

    A refund is matched if a line has the same receipt, store and product. The earliest such line
    gives the date.
    """
    refunds = distinct_refunds(refunds)
    sales = (lines.join(refunds.select(*ITEM).distinct(), ITEM, "left_semi").groupBy(*ITEM)
             .agg(F.min("timestamp").cast("date").alias("transaction_date"), F.lit(True).alias("_sold")))
    return refunds.join(sales, ITEM, "left").select(
        *refunds.columns, "transaction_date", F.coalesce("_sold", F.lit(False)).alias("matched"))


def net_daily_sales(lines: DataFrame, dated: DataFrame, products: DataFrame) -> DataFrame:
    """The daily mart with refunds taken off the day of the original sale.

    ``dated`` comes from :func:`dated_refunds`; its unmatched rows change nothing. ``refunded_amount``
    is the part of a row's revenue that comes from refunds.
    """
    no_price = F.lit(None).cast("decimal(10,2)")
    given_back = dated.where("matched").select(
        *[no_price.alias(c) if c == "price_per_item" else F.col(c) for c in STAGED_COLUMNS],
        F.col("total_amount").alias("refund"))
    both = stage_lines(lines).withColumn("refund", no_price).unionByName(given_back)
    totals = sales_totals(with_products(both, products), more=[F.sum("refund").alias("refunded_amount")])
    return totals.select(*MART_COLUMNS, "refunded_amount")


def refund_exceptions(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunded items without a sale, or with more units or money given back than were sold.

    Repeated lines count once. ``reason`` is the first that holds: ``no_sale``, ``over_units`` or
    ``over_amount``.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    items = distinct_refunds(refunds).groupBy(*ITEM).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.coalesce(-F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_refunded"),
        F.coalesce(-F.sum("total_amount"), zero).cast("decimal(20,2)").alias("amount_refunded"))
    sales = dedupe_lines(lines.join(items.select(*ITEM), ITEM, "left_semi")).groupBy(*ITEM).agg(
        F.sum("quantity").alias("_units"), F.sum("total_amount").alias("_amount"),
        F.lit(True).alias("_sold"))
    compared = items.join(sales, ITEM, "left").select(
        *ITEM, "refunds", F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"), "units_refunded",
        F.coalesce("_amount", zero).alias("amount_sold"), "amount_refunded", "_sold")
    reason = (F.when(F.col("_sold").isNull(), "no_sale")
              .when(F.col("units_refunded") > F.col("units_sold"), "over_units")
              .when(F.col("amount_refunded") > F.col("amount_sold"), "over_amount"))
    return compared.withColumn("reason", reason).where("reason is not null").drop("_sold")
