"""The daily sales mart kept current from the staging feed read as a stream.

Each micro-batch adds what its own lines change: their totals per mart group, appended as one small
table. The mart is the sum of all such changes, so a line counts in its sale day however late it
arrives, no running totals are kept in a state store, and a batch writes in proportion to its own
lines, not to the dates that they touch. Now and then, the changes so far are folded into one table, so
that readers add up few of them.

A micro-batch replayed after a crash finds its changes complete and adds nothing. Incomplete ones, which a
stopped attempt leaves behind, are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.marts import MART_COLUMNS, daily_sales
from tillroll.schemas import MART_DAILY_SALES, MART_KEYS, RAW_TRANSACTIONS
from tillroll.sources.files import complete_folders

FOLD_AFTER = 20  # changes that readers add up at most


def read_lines_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None):
    """Staging lines as a stream over the Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def current_parts(spark: SparkSession, mart: str) -> tuple[list[str], int]:
    """The folders whose totals add up to the mart, and how many of them are not folded yet."""
    folded = complete_folders(spark, f"{mart}/folded")
    through = max(folded, default=-1)
    changes = [path for batch, path in complete_folders(spark, f"{mart}/changes").items() if batch > through]
    return changes + [folded[through] for _ in folded][:1], len(changes)


def read_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The mart as of the last finished micro-batch."""
    parts, _ = current_parts(spark, mart)
    if not parts:
        return spark.createDataFrame([], MART_DAILY_SALES)
    # A sum of sums is null only where all values are, as in a full rebuild.
    totals = spark.read.schema(MART_DAILY_SALES).parquet(*parts).groupBy(*MART_KEYS).agg(
        *[F.sum(name).cast(MART_DAILY_SALES[name].dataType).alias(name)
          for name in ("total_qty_sold", "total_revenue", "total_cost")])
    return totals.withColumn("net_profit", (F.col("total_revenue") - F.col("total_cost")).cast(
        MART_DAILY_SALES["net_profit"].dataType)).select(*MART_COLUMNS)


def add_batch(lines: DataFrame, batch: int, products: DataFrame, mart: str, fold_after: int = FOLD_AFTER) -> None:
    """Append the changes that a micro-batch of lines makes to the mart."""
    spark = lines.sparkSession
    if batch not in complete_folders(spark, f"{mart}/changes"):
        daily_sales(lines, products).write.parquet(f"{mart}/changes/{batch}/{uuid.uuid4().hex}")
    if current_parts(spark, mart)[1] >= fold_after:
        read_mart(spark, mart).write.parquet(f"{mart}/folded/{batch}/{uuid.uuid4().hex}")


def start_daily_sales(spark: SparkSession, source: str, products: DataFrame, mart: str, checkpoint: str,
                      files_per_trigger: int | None = None, fold_after: int = FOLD_AFTER):
    """Run the mart stream over every line file that has arrived, then stop.

    ``mart`` is a folder for this checkpoint alone; :func:`read_mart` reads it.
    """
    return (read_lines_stream(spark, source, files_per_trigger).writeStream
            .foreachBatch(lambda lines, batch: add_batch(lines, batch, products, mart, fold_after))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
