"""Readers for the landed tables.

Each landed table is a Parquet dataset ``<root>/<name>.parquet``. Readers take the folder as an
argument. Where stored row order decides ties, :func:`read_ordered` adds ``_ord``, a struct of
the file path and the row index inside that file, which Spark reads from the Parquet metadata,
so the order is fixed at the scan and never depends on how later shuffles interleave rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORD = "_ord"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table with ``_ord = struct(file_path, row_index)``, its stored row order."""
    df = read_table(spark, root, name)
    return df.withColumn(
        ORD, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


class Tables:
    """Lazy access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def sheet_rows(self) -> DataFrame:
        return read_table(self.spark, self.root, "sheet_rows")

    def release_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "release_files")

    def index_pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "index_pages")

    def school_links(self) -> DataFrame:
        return read_ordered(self.spark, self.root, "school_links")

    def school_register(self) -> DataFrame:
        return read_ordered(self.spark, self.root, "school_register")

    def published_labels(self) -> DataFrame:
        return read_table(self.spark, self.root, "published_labels")
