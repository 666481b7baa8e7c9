"""Declared schemas of every table the warehouse reads or writes.

Inputs are always read with these schemas, never inferred, so a feed that
drifts fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
MONEY = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_TRANSACTIONS = _struct(
    ("transaction_id", STRING), ("timestamp", NTZ), ("store_id", STRING),
    ("product_id", STRING), ("quantity", T.IntegerType()),
    ("price_per_item", MONEY), ("total_amount", MONEY),
    ("payment_method", STRING), ("ingested_at", NTZ),
)

# The feed as delivered: the staging columns without the load stamp.
FEED_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields if f.name != "ingested_at"]
BUSINESS_COLUMNS = FEED_COLUMNS

DIM_PRODUCTS = _struct(
    ("product_id", STRING), ("product_name", STRING), ("category", STRING),
    ("cost_price", MONEY),
)

DIM_STORES = _struct(
    ("store_id", STRING), ("store_name", STRING), ("city", STRING),
    ("store_type", STRING),
)

# On which dates each product sold; a pair may repeat.
PRODUCT_DATES = _struct(("product_id", STRING), ("sale_date", T.DateType()))

PRICE_LIST = _struct(("product_id", STRING), ("price_per_item", MONEY))

PRODUCT_OFFERS = _struct(
    ("offer_id", T.LongType()), ("offered_at", NTZ), ("product_id", STRING),
    ("product_name", STRING), ("category", STRING), ("cost_price", MONEY),
)

REFUNDS = _struct(
    ("refund_id", T.LongType()), ("refunded_at", NTZ), ("transaction_id", STRING),
    ("store_id", STRING), ("product_id", STRING), ("quantity", T.IntegerType()),
    ("total_amount", MONEY), ("payment_method", STRING),
)

# Each product's category and cost over time; valid_to is the first day after.
PRODUCT_VERSIONS = _struct(
    ("product_id", STRING), ("valid_from", T.DateType()), ("valid_to", T.DateType()),
    ("product_name", STRING), ("category", STRING), ("cost_price", MONEY),
)

LINE_DROPS = _struct(
    ("drop_file", STRING), ("arrived_at", NTZ), ("row_no", T.IntegerType()),
    ("transaction_id", STRING), ("sold_at", STRING), ("store_id", STRING),
    ("product_id", STRING), ("quantity", STRING), ("price_per_item", STRING),
    ("total_amount", STRING), ("payment_method", STRING),
)
DROP_TEXT_FIELDS = [f.name for f in LINE_DROPS.fields][3:]

# Cleaned delivered rows: delivery keys plus the typed business fields.
CLEAN = T.StructType(LINE_DROPS.fields[:4] + [
    T.StructField("timestamp", NTZ), *RAW_TRANSACTIONS.fields[2:8]])
# Rejected delivered rows: the raw text plus the first failing field.
QUARANTINE = T.StructType(LINE_DROPS.fields + [T.StructField("reason", STRING)])
# Staging lines that break a feed rule, one row per rule.
FLAGGED = T.StructType(RAW_TRANSACTIONS.fields + [T.StructField("rule", STRING)])

MART_DAILY_SALES = _struct(
    ("transaction_date", T.DateType()), ("store_id", STRING),
    ("product_category", STRING), ("payment_method", STRING),
    ("total_qty_sold", T.LongType()), ("total_revenue", T.DecimalType(20, 2)),
    ("total_cost", T.DecimalType(31, 2)), ("net_profit", T.DecimalType(32, 2)),
)
MART_KEYS = ["transaction_date", "store_id", "product_category", "payment_method"]

CURATED_DAILY_SALES = T.StructType(MART_DAILY_SALES.fields + [
    T.StructField("store_name", STRING), T.StructField("city", STRING),
    T.StructField("store_type", STRING), T.StructField("margin", T.DoubleType())])

# predicted_revenue is wider than decimal(10,2) so large series cannot overflow.
FACT_SALES_FORECAST = _struct(
    ("forecast_date", T.DateType()), ("store_id", STRING),
    ("product_category", STRING), ("predicted_revenue", T.DecimalType(18, 2)),
    ("created_at", NTZ),
)
FORECAST_KEYS = ["forecast_date", "store_id", "product_category"]

# What each series sold up to a settled date, so that a forecast reads only the days after it.
SERIES_SUMS = _struct(
    ("settled", T.DateType()), ("store_id", STRING), ("product_category", STRING), ("mart_rows", T.LongType()),
    ("revenue_rows", T.LongType()), ("trading_days", T.LongType()), ("revenue_sum", T.DecimalType(38, 2)))

# Declared string length limits (characters) and primary keys per table.
LENGTH_LIMITS = {
    "receipt_lines": {"transaction_id": 50, "store_id": 20, "product_id": 20,
                      "payment_method": 20},
    "product_dim": {"product_id": 20, "product_name": 100, "category": 50},
    "store_dim": {"store_id": 20, "store_name": 100, "city": 50, "store_type": 20},
}
PRIMARY_KEYS = {"product_dim": "product_id", "store_dim": "store_id"}
# The input table that declares the rules of a warehouse table.
DECLARED_AS = {"dim_products": "product_dim", "dim_stores": "store_dim",
               "raw_transactions": "receipt_lines"}
DECIMAL_COLUMNS = {
    "receipt_lines": ["price_per_item", "total_amount"],
    "product_dim": ["cost_price"],
}

INPUT_SCHEMAS = {
    "receipt_lines": RAW_TRANSACTIONS,
    "line_drops": LINE_DROPS,
    "product_dim": DIM_PRODUCTS,
    "store_dim": DIM_STORES,
    "price_list": PRICE_LIST,
    "product_offers": PRODUCT_OFFERS,
    "product_versions": PRODUCT_VERSIONS,
    "refunds": REFUNDS,
}

PAYMENT_METHODS = ["card", "cash", "transfer"]
