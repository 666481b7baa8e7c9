"""Data quality: cleaning delivered text, rule checks, duplicates and orphans.

Every check is a distributed aggregate or a join against a dimension; rows
that fail are kept with a reason rather than dropped, so nothing is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, sale_date
from tillroll.functions.text import is_blank, parse_int, parse_money, parse_sale_time, strip_text
from tillroll.schemas import (BUSINESS_COLUMNS, DECIMAL_COLUMNS, DROP_TEXT_FIELDS,
                              LENGTH_LIMITS, PAYMENT_METHODS, PRIMARY_KEYS,
                              RAW_TRANSACTIONS)

LINE_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]
DROP_KEYS = ["drop_file", "arrived_at", "row_no"]
CLEAN_COLUMNS = DROP_KEYS + ["transaction_id", "timestamp", "store_id", "product_id",
                             "quantity", "price_per_item", "total_amount", "payment_method"]
REJECT_COLUMNS = DROP_KEYS + DROP_TEXT_FIELDS + ["reason"]


# ---------------------------------------------------------------- cleaning
def typed_drops(drops: DataFrame) -> DataFrame:
    """Delivered rows with every field stripped, normalised and parsed.

    Adds the typed fields and ``reason``: the first field that breaks the
    cleaning rules, or NULL when the row passes.
    """
    typed = drops.select(
        *DROP_KEYS, *DROP_TEXT_FIELDS,
        strip_text(F.col("transaction_id")).alias("_transaction_id"),
        parse_sale_time(F.col("sold_at")).alias("_timestamp"),
        F.upper(strip_text(F.col("store_id"))).alias("_store_id"),
        F.upper(strip_text(F.col("product_id"))).alias("_product_id"),
        parse_int(F.col("quantity")).alias("_quantity"),
        parse_money(F.col("price_per_item")).alias("_price_per_item"),
        parse_money(F.col("total_amount")).alias("_total_amount"),
        F.lower(strip_text(F.col("payment_method"))).alias("_payment_method"),
    )
    reason = (F.when(is_blank(F.col("transaction_id")), "transaction_id")
              .when(F.col("_timestamp").isNull(), "sold_at")
              .when(is_blank(F.col("product_id")), "product_id")
              .when(F.col("_quantity").isNull(), "quantity")
              .when(~is_blank(F.col("price_per_item")) & F.col("_price_per_item").isNull(), "price_per_item")
              .when(~is_blank(F.col("total_amount")) & F.col("_total_amount").isNull(), "total_amount"))
    return typed.withColumn("reason", reason)


def clean_typed(typed: DataFrame) -> DataFrame:
    """The passing rows of :func:`typed_drops`, with typed business fields."""
    return typed.where(F.col("reason").isNull()).select(
        *DROP_KEYS,
        F.col("_transaction_id").alias("transaction_id"), F.col("_timestamp").alias("timestamp"),
        F.col("_store_id").alias("store_id"), F.col("_product_id").alias("product_id"),
        F.col("_quantity").alias("quantity"), F.col("_price_per_item").alias("price_per_item"),
        F.col("_total_amount").alias("total_amount"),
        F.col("_payment_method").alias("payment_method"))


def rejected_typed(typed: DataFrame) -> DataFrame:
    """The failing rows of :func:`typed_drops`: raw text plus the reason."""
    return typed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def clean_lines(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into typed lines and rejects with a reason."""
    typed = typed_drops(drops)
    return clean_typed(typed), rejected_typed(typed)


# ---------------------------------------------------------------- rules
def validate_lines(lines: DataFrame, stores: DataFrame, products: DataFrame,
                   min_quantity: int = 1, max_quantity: int = 5, first_hour: int = 8,
                   last_hour: int = 22, payments: list[str] | None = None) -> DataFrame:
    """One row per line and broken feed rule, with the rule's name.

    Store and product checks are left joins against the (small) key sets of
    the dimensions; every comparison is exact.
    """
    known_stores = stores.select("store_id", F.lit(True).alias("_store_known"))
    known_products = products.select("product_id", F.lit(True).alias("_product_known"))
    labels = payments or PAYMENT_METHODS
    flagged = (lines.join(known_stores, "store_id", "left")
               .join(known_products, "product_id", "left"))
    q, ts = F.col("quantity"), F.col("timestamp")
    hour = F.hour(ts)
    rules = [
        ("quantity", q.isNull() | (q < min_quantity) | (q > max_quantity)),
        ("hour", ts.isNull() | (hour < first_hour) | (hour > last_hour)),
        ("amount", q.isNull() | F.col("price_per_item").isNull() | F.col("total_amount").isNull()
         | (F.col("total_amount") != line_amount(q, F.col("price_per_item")))),
        ("store", F.col("_store_known").isNull()),
        ("product", F.col("_product_known").isNull()),
        ("payment", F.col("payment_method").isNull() | ~F.col("payment_method").isin(*labels)),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return flagged.select(*LINE_COLUMNS, F.explode(broken).alias("rule"))


def rule_violations(table: str, rows: DataFrame) -> DataFrame:
    """Rows breaking each key, length and numeric-range rule that ``table`` declares.

    One single-pass aggregate; the key check adds one aggregate on the key. Zero
    counts are reported too.
    """
    measures: list[Column] = []
    for column, limit in LENGTH_LIMITS[table].items():
        measures.append(F.count(F.when(F.length(column) > limit, 1)).alias(f"{column}|too_long"))
    for column in DECIMAL_COLUMNS.get(table, []):
        # Values beyond decimal(10,2): at least 10^8 in magnitude.
        measures.append(F.count(F.when(F.abs(F.col(column)) >= 10 ** 8, 1))
                        .alias(f"{column}|overflow"))
    key = PRIMARY_KEYS.get(table)
    if key:
        measures.append(F.count(F.when(F.col(key).isNull(), 1)).alias(f"{key}|null_key"))
    counts = [rows.agg(*measures)]
    if key:
        counts.append(rows.where(F.col(key).isNotNull()).groupBy(key).count()
                      .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))),
                                      F.lit(0)).alias(f"{key}|repeated_key")))
    parts = []
    for wide in counts:
        long_form = wide.unpivot([], [F.col(c).cast("bigint").alias(c) for c in wide.columns],
                                 "check", "violations")
        parts.append(long_form.select(
            F.lit(table).alias("table_name"),
            F.split("check", r"\|")[0].alias("column_name"),
            F.split("check", r"\|")[1].alias("rule"),
            F.col("violations")))
    return reduce(DataFrame.unionByName, parts)


def check_contract(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of the three tables."""
    tables = {"receipt_lines": lines, "product_dim": products, "store_dim": stores}
    return reduce(DataFrame.unionByName, (rule_violations(*table) for table in tables.items()))


class ContractViolation(ValueError):
    """Raised by sinks that refuse a batch breaking a declared rule."""


def assert_no_violations(violations: DataFrame) -> None:
    """Refuse the batch when any rule count is non-zero."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ContractViolation(detail)


# ---------------------------------------------------------------- duplicates
def dedupe_lines(lines: DataFrame, keys: list[str] | None = None,
                 known: DataFrame | None = None) -> DataFrame:
    """One row per distinct business value, keeping the earliest load time.

    With ``known``, lines equal to one of its lines are left out.

    Lines are dealt out by value before they are grouped. Nearly all values differ, so grouping
    them where they are read would shrink nothing, and would hold a whole input split in memory.
    """
    by = keys or BUSINESS_COLUMNS
    if known is None:
        return (lines.repartition(*by).groupBy(*by).agg(F.min("ingested_at").alias("ingested_at"))
                .select(*LINE_COLUMNS))
    both = lines.select(*by, "ingested_at", F.lit(False).alias("_known")).unionByName(
        known.select(*by, F.lit(None).alias("ingested_at"), F.lit(True).alias("_known")))
    return (both.repartition(*by).groupBy(*by)
            .agg(F.min("ingested_at").alias("ingested_at"), F.max("_known").alias("_known"))
            .where(~F.col("_known")).select(*LINE_COLUMNS))


def repeated_loads(lines: DataFrame) -> DataFrame:
    """Per load date: lines, and lines repeating a copy loaded before them.

    The first copy of each business value is the one with the least load
    stamp, a NULL stamp counting as earliest. Instead of numbering copies in
    a window (one task per value, unbounded for a hot value), each value's
    first load date is found by aggregation and subtracted from the per-date
    line counts.
    """
    ingest_date = F.col("ingested_at").cast("date")
    per_value = lines.groupBy(*BUSINESS_COLUMNS).agg(
        F.max(F.col("ingested_at").isNull().cast("int")).alias("_has_null"),
        F.min("ingested_at").alias("_first"))
    originals = (per_value.select(
        F.when(F.col("_has_null") == 1, F.lit(None).cast("date"))
        .otherwise(F.col("_first").cast("date")).alias("ingest_date"))
        .groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_originals")))
    per_date = lines.groupBy(ingest_date.alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("lines"))
    joined = per_date.join(originals, per_date.ingest_date.eqNullSafe(originals.ingest_date), "left")
    return joined.select(
        per_date.ingest_date, "lines",
        (F.col("lines") - F.coalesce(F.col("_originals"), F.lit(0))).cast("bigint")
        .alias("repeated_lines"))


# ---------------------------------------------------------------- orphans
def orphan_products(lines: DataFrame, products: DataFrame, offers: DataFrame) -> DataFrame:
    """Product ids sold but absent from the dimension (NULL included)."""
    orphans = lines.join(products.select("product_id"), "product_id", "left_anti")
    per_id = orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"),
        F.min("timestamp").alias("first_sold"), F.max("timestamp").alias("last_sold"))
    offered = offers.select("product_id").distinct().withColumn("_offered", F.lit(True))
    return per_id.join(offered, "product_id", "left").select(
        "product_id", "lines", "revenue", "first_sold", "last_sold",
        F.coalesce(F.col("_offered"), F.lit(False)).alias("offered"))


def orphan_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Store ids on lines that the store dimension lacks (NULL included)."""
    orphans = lines.join(stores.select("store_id"), "store_id", "left_anti")
    return orphans.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"),
        F.min("timestamp").alias("first_sold"), F.max("timestamp").alias("last_sold"))


def offer_conflicts(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers that would change a stored product, so insert-if-absent skips them."""
    stored = products.select("product_id", F.col("product_name").alias("_name"),
                             F.col("category").alias("_category"),
                             F.col("cost_price").alias("stored_cost"))
    j = offers.join(stored, "product_id", "inner")
    diffs = [("product_name", ~F.col("product_name").eqNullSafe(F.col("_name"))),
             ("category", ~F.col("category").eqNullSafe(F.col("_category"))),
             ("cost_price", ~F.col("cost_price").eqNullSafe(F.col("stored_cost")))]
    changed = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in diffs])
    return (j.select("offer_id", "product_id", changed.alias("changed"), "stored_cost",
                     F.col("cost_price").alias("offered_cost"))
            .where(F.length("changed") > 0))
