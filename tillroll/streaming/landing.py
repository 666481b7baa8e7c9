"""Landing delivered receipt-line files exactly once, as a stream.

A delivery is the set of rows sharing ``drop_file`` and ``arrived_at``; a
file can be delivered again later under the same name. Only each file's
first delivery lands.

A ledger has one row for each landed delivery. A micro-batch looks its files up there, among those
of the sale dates that it delivers, so the check costs as much as there are files, not rows. The ledger
is written before the rows. A delivery that is already in it comes again in full, in part or after a
crash in between; only then are its landed rows read, and the missing ones added.

Landed rows and ledger are stored by the sale date in the file's name. The batch itself is scanned once
and kept meanwhile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.quality import clean_typed, rejected_typed, typed_drops
from tillroll.schemas import CLEAN, LINE_DROPS, QUARANTINE
from tillroll.session import scratch_root
from tillroll.sources.files import read_or_empty

DELIVERY_KEYS = ["drop_file", "arrived_at", "row_no"]
LEDGER = T.StructType([field for field in LINE_DROPS if field.name in DELIVERY_KEYS[:2]])
UNDATED_SHELVES = 256
SHELF = "shelf"


def file_shelf() -> F.Column:
    """Where a file's rows are stored: under the date in its name, else under a hash of the name."""
    date = F.regexp_extract("drop_file", r"\d{4}-\d{2}-\d{2}", 0)
    undated = F.concat(F.lit("undated-"), F.pmod(F.xxhash64("drop_file"), F.lit(UNDATED_SHELVES)))
    return F.when(date != "", date).otherwise(undated)


def _with_shelf(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(SHELF, T.StringType())])


def read_landed(spark: SparkSession, path: str, schema: T.StructType = LINE_DROPS) -> DataFrame:
    """A landing folder with its declared columns."""
    return read_or_empty(spark, path, _with_shelf(schema)).select(*schema.fieldNames())


def _landed_keys(spark: SparkSession, path: str, schema: T.StructType,
                 shelves: list[str]) -> DataFrame:
    """Delivery keys stored under ``path`` on the given shelves (pruned at the scan)."""
    df = read_or_empty(spark, path, _with_shelf(schema))
    return df.where(F.col(SHELF).isin(shelves)).select(*DELIVERY_KEYS)


def _shelves(batch: DataFrame) -> list[str]:
    """The batch's shelves: sale dates, so bounded by the calendar, and undated ones."""
    return [r[0] for r in batch.select(file_shelf()).distinct().collect()]


def _append(df: DataFrame, path: str) -> None:
    # Small dates are written together by one task, large ones are split over several.
    (df.withColumn(SHELF, file_shelf()).hint("rebalance", SHELF)
     .write.partitionBy(SHELF).mode("append").parquet(path))


def landing_deliveries(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """The delivery of each of the batch's files that counts, and whether the ledger has it (``known``)."""
    known = ledger.groupBy("drop_file").agg(F.min("arrived_at").alias("_known_at"))
    first = batch.groupBy("drop_file").agg(F.min("arrived_at").alias("_first"))
    return first.join(known, "drop_file", "left").select(
        "drop_file", F.coalesce("_known_at", "_first").alias("arrived_at"), F.col("_known_at").isNotNull().alias("known"))


def unlanded_rows(batch: DataFrame, ledger: str, *landed: tuple[str, T.StructType]) -> DataFrame:
    """Rows of ``batch`` from each file's first delivery that are in none of the ``landed`` folders.

    New deliveries are entered in the ``ledger`` folder.
    """
    spark, shelves = batch.sparkSession, _shelves(batch)
    entered = read_or_empty(spark, ledger, _with_shelf(LEDGER)).where(F.col(SHELF).isin(shelves))
    scratch_root(spark)  # names the checkpoint folder where none is set
    # Fixed here: once the ledger has them, new deliveries would look known.
    deliveries = landing_deliveries(batch, entered).checkpoint()
    _append(deliveries.where("not known").select(*LEDGER.fieldNames()), ledger)
    rows = batch.join(deliveries, ["drop_file", "arrived_at"])
    again = rows.where("known")
    new = rows.where("not known").select(*batch.columns)
    if again.isEmpty():
        return new
    keys = reduce(DataFrame.unionByName, [_landed_keys(spark, path, schema, shelves) for path, schema in landed])
    return new.unionByName(again.select(*batch.columns).join(keys, DELIVERY_KEYS, "left_anti"))


def read_drops_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None):
    """Delivered rows as a stream over the Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(LINE_DROPS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def land_batch(batch: DataFrame, landed: str) -> None:
    """Append the batch's not yet landed first-delivery rows to ``landed``."""
    batch = batch.persist()
    try:
        rows = unlanded_rows(batch, f"{landed}-ledger", (landed, LINE_DROPS))
        _append(rows.select(*LINE_DROPS.fieldNames()), landed)
    finally:
        batch.unpersist()


def clean_batch(batch: DataFrame, clean: str, quarantine: str) -> None:
    """Type the batch's new first-delivery rows; append passes and rejects.

    Rows already in either table are skipped, so a replay after a crash
    between the two appends completes the missing one only.
    """
    batch = batch.persist()
    typed = typed_drops(unlanded_rows(batch, f"{clean}-ledger", (clean, CLEAN), (quarantine, QUARANTINE))).persist()
    try:
        _append(clean_typed(typed), clean)
        _append(rejected_typed(typed), quarantine)
    finally:
        typed.unpersist()
        batch.unpersist()


def start_landing(spark: SparkSession, source: str, landed: str, checkpoint: str,
                  files_per_trigger: int | None = None):
    """Run the landing stream over everything that has arrived, then stop."""
    stream = read_drops_stream(spark, source, files_per_trigger)
    return (stream.writeStream.foreachBatch(lambda df, _: land_batch(df, landed))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_cleaning(spark: SparkSession, source: str, clean: str, quarantine: str,
                   checkpoint: str, files_per_trigger: int | None = None):
    """Run the cleaning stream over everything that has arrived, then stop."""
    stream = read_drops_stream(spark, source, files_per_trigger)
    return (stream.writeStream.foreachBatch(lambda df, _: clean_batch(df, clean, quarantine))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
