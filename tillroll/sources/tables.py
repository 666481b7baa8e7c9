"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so a job that
    needs two columns reads two columns.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several inputs at once, in the order named."""
    return [read_input(spark, data_dir, n) for n in names]
