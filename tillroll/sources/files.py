"""Small file-system helpers over Hadoop's FileSystem API (works for any URI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet folder at ``path``, or an empty frame when nothing is there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def complete_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The finished output folders ``<path>/<number>/<attempt>`` by number, one for each.

    Spark marks an output as finished once all of its files are in place.
    """
    fs, pattern = _fs_path(spark, f"{path}/*/*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    folders = sorted(status.getPath().getParent().toString() for status in found)
    return {int(folder.split("/")[-2]): folder for folder in folders}
