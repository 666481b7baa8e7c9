"""The warehouse: two catalog databases of Parquet tables under one root.

``staging`` holds the append-only receipt lines; ``analytics`` holds the
dimensions, the daily mart, the stored forecast and a run log. Tables are
created idempotently. Staging and the mart are partitioned by sale date and
the forecast by forecast date, so a refresh reads and rewrites only the
dates it touches, and a merge only the dates it changes.

Writes go through Spark's file commit protocol: files of a failed job stay
in hidden temporary folders and never become visible to readers. A table that is
replaced as a whole is built in a folder of its own, and one change of the table's
location in the catalog then switches readers to it: they see the old rows or the new
ones, never a mix. Merges that replace only some dates of the table that they read are
first written to a scratch folder.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import (CURATED_DAILY_SALES, DIM_PRODUCTS, DIM_STORES, FACT_SALES_FORECAST,
                              MART_DAILY_SALES, PRODUCT_DATES, PRODUCT_OFFERS, PRODUCT_VERSIONS,
                              RAW_TRANSACTIONS, SERIES_SUMS)

RUN_LOG = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("stage", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("finished_at", T.TimestampNTZType()),
])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# table name -> (layer, schema, partition column)
TABLES = {
    "raw_transactions": ("staging", RAW_TRANSACTIONS, "sale_date"),
    "product_dates": ("staging", PRODUCT_DATES, None),
    "unique_lines": ("staging", RAW_TRANSACTIONS, "sale_date"),
    "dim_products": ("analytics", DIM_PRODUCTS, None),
    "catalog_offers": ("analytics", PRODUCT_OFFERS, None),
    "product_history": ("analytics", PRODUCT_VERSIONS, None),
    "dim_stores": ("analytics", DIM_STORES, None),
    "mart_daily_sales": ("analytics", MART_DAILY_SALES, "transaction_date"),
    "curated_daily_sales": ("analytics", CURATED_DAILY_SALES, "transaction_date"),
    "fact_sales_forecast": ("analytics", FACT_SALES_FORECAST, "forecast_date"),
    "series_sums": ("analytics", SERIES_SUMS, None),
    "run_log": ("analytics", RUN_LOG, None),
}

# Partition columns outside a table's declared schema, derived from its rows
# when they are written and left out when it is read. Staging is stored by
# calendar date of the sale, so recomputing some sale dates reads only theirs.
DERIVED_PARTITIONS = {
    table: (T.StructField("sale_date", T.DateType()), lambda: F.col("timestamp").cast("date"))
    for table in ("raw_transactions", "unique_lines")
}


def values_filter(column: str, values: list) -> Column:
    """``column`` is one of ``values``; a None among them matches NULL.

    As a literal list it prunes partitions at planning time. Callers pass
    values bounded by the calendar (sale dates), never one per row.
    """
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if len(known) < len(values) else cond


@dataclass
class Warehouse:
    """A session, a root folder and the names of the two layers."""

    spark: SparkSession
    root: str
    staging_db: str = "staging"
    analytics_db: str = "analytics"
    builds: dict[str, list[str]] = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse with uniquely named layers, for isolated runs."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, root.rstrip("/"), f"staging_{tag}", f"analytics_{tag}")

    # ------------------------------------------------------------ naming
    def layer(self, name: str) -> str:
        return self.staging_db if name == "staging" else self.analytics_db

    def name(self, table: str) -> str:
        """Qualified catalog name of a warehouse table."""
        layer = TABLES[table][0] if table in TABLES else "analytics"
        return f"`{self.layer(layer)}`.`{table}`"

    def scratch(self, label: str) -> str:
        """A new folder for job-owned intermediate files."""
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------ DDL
    def create_tables(self, *tables: str) -> "Warehouse":
        """Create both layers and the named tables (all by default) if absent."""
        for db in (self.staging_db, self.analytics_db):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        for table in tables or tuple(TABLES):
            schema = TABLES[table][1]
            if table in DERIVED_PARTITIONS:
                schema = T.StructType(schema.fields + [DERIVED_PARTITIONS[table][0]])
            self.create_table(table, schema, TABLES[table][2])
        return self

    def create_table(self, table: str, schema: T.StructType, partition: str | None = None) -> None:
        part = f" PARTITIONED BY (`{partition}`)" if partition else ""
        # Partitions are found by their folders. If the catalog listed each one with a location of
        # its own, a new location of the table would not switch them.
        with self._setting("spark.sql.hive.manageFilesourcePartitions", "false"):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) "
                           f"USING parquet{part}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table).replace("`", ""))

    # ------------------------------------------------------------ reads
    def read(self, table: str) -> DataFrame:
        """The table with its columns in declared order (partition column included)."""
        df = self.spark.table(self.name(table))
        declared = TABLES[table][1].fieldNames() if table in TABLES else df.columns
        return df.select(*declared)

    def read_partitions(self, table: str, values: list) -> DataFrame:
        """The table's rows in the named partitions only (pruned at the scan)."""
        partition = TABLES[table][2]
        df = self.spark.table(self.name(table)).where(values_filter(partition, values))
        return df.select(*TABLES[table][1].fieldNames())

    # ------------------------------------------------------------ writes
    @contextlib.contextmanager
    def _setting(self, key: str, value: str):
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, value)
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """Columns in the stored table's order (partition column last) and types."""
        partition = TABLES.get(table, (None, None, None))[2]
        stored = self.spark.table(self.name(table)).schema
        if table in DERIVED_PARTITIONS and partition not in df.columns:
            df = df.withColumn(partition, DERIVED_PARTITIONS[table][1]())
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored])
        if not partition:
            return aligned
        if table in DERIVED_PARTITIONS:
            # One day of lines can be too much for one task: large dates are
            # split over several and small ones written together.
            return aligned.hint("rebalance", partition)
        # Aggregated tables are small per date: one task per date keeps one
        # file per date partition.
        return aligned.repartition(partition)

    @staticmethod
    def _counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
        """Write ``df`` and return its number of rows, counted during the write.

        The counter sits above all other steps: adaptive execution removes steps below a
        shuffle that proves empty.
        """
        written = Observation()
        write(df.observe(written, F.count(F.lit(1)).alias("rows")))
        return int(written.get["rows"])

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows unchanged, duplicates included; return how many."""
        return self._counted(self._aligned(table, df),
                             lambda rows: rows.write.insertInto(self.name(table), overwrite=False))

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace the whole table with ``df``, which may read the table itself; return its rows.

        The new build is written in full to a new folder. A failure before the switch leaves the
        table as it was, and readers that started earlier go on with the build before it. Of
        the builds that this warehouse object made, those before the last two are removed.
        """
        partition = TABLES.get(table, (None, None, None))[2]
        build = f"{self.root}/_builds/{table}-{uuid.uuid4().hex[:12]}"
        rows = self._counted(self._aligned(table, df), lambda new: (
            new.write.partitionBy(partition) if partition else new.write).parquet(build))
        self._switch(table, build)
        own = self.builds.setdefault(table, [])
        own.append(build)
        while len(own) > 2:
            self.drop_scratch(own.pop(0))
        return rows

    def _switch(self, table: str, build: str) -> None:
        """Let the table's name stand for the files in ``build``: one change in the catalog."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{build}'")

    def replace_partitions(self, table: str, df: DataFrame) -> int:
        """Replace only the partitions (dates) present in ``df``; return its rows."""
        with self._setting("spark.sql.sources.partitionOverwriteMode", "dynamic"):
            return self._counted(self._aligned(table, df),
                                 lambda rows: rows.write.insertInto(self.name(table), overwrite=True))

    def stage(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write ``df`` to a new scratch folder and read it back.

        Used before replacing a table that ``df`` itself reads, and to cut
        lineage; the caller removes the folder with :meth:`drop_scratch`.
        """
        path = self.scratch(label)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop_scratch(self, path: str) -> None:
        """Remove a scratch folder this run created."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)

    def view(self, name: str, df: DataFrame) -> str:
        """Expose ``df`` as a temporary view (a staging model) and return its name."""
        df.createOrReplaceTempView(name)
        return name
