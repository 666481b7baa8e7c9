"""Catalog offers applied to products: the current values, and their history.

An offer puts its non-null name, category and cost in place of its product's. Offers apply in the
order of ``offered_at``, then ``offer_id``. Of each product's offers only the last value of each
column is needed, so they are aggregated before any join, however many a product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["product_name", "category", "cost_price"]


def last_values(offers: DataFrame, *by: str) -> DataFrame:
    """The last non-null value of each attribute per group of offers."""
    turn = F.struct("offered_at", "offer_id")
    return offers.groupBy(*by).agg(*[F.max_by(name, F.when(F.col(name).isNotNull(), turn)).alias(name)
                                     for name in ATTRIBUTES])


def same(left: str, right: str) -> Column:
    """Whether all attributes of two structs are equal, nulls included."""
    return F.col(left).eqNullSafe(F.col(right))


def corrected_products(products: DataFrame, offers: DataFrame) -> DataFrame:
    """The product dimension after all offers; unknown products are added."""
    offered = last_values(offers, "product_id").alias("offered")
    stored = products.select("product_id", *ATTRIBUTES).alias("stored")
    return stored.join(offered, F.expr("stored.product_id <=> offered.product_id"), "full_outer").select(
        *[F.coalesce(f"offered.{name}", f"stored.{name}").alias(name) for name in ["product_id", *ATTRIBUTES]])


def repriced_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of products that are new or whose category or unit cost differs."""
    values = ["product_id", "category", "cost_price"]
    return after.select(values).exceptAll(before.select(values)).select("product_id").distinct()


def product_history(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Every product's versions: the dates between which its three attributes stay equal.

    A version from ``products`` has no first date, the latest one no last date (``valid_to`` is the
    first day after). What holds after a date's last offer holds from that date on. A window has at most one
    row for each product and date.
    """
    start = products.select("product_id", F.lit(None).cast("date").alias("valid_from"), *ATTRIBUTES)
    daily = last_values(offers.withColumn("valid_from", F.col("offered_at").cast("date")),
                        "product_id", "valid_from")
    order = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    state = start.unionByName(daily).select("product_id", "valid_from", F.struct(
        *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in ATTRIBUTES]).alias("values"))
    changes = state.withColumn("before", F.lag("values").over(order)).where(~same("values", "before"))
    return changes.select("product_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "values.*")
