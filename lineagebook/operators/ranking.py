"""Numbering rows within groups without sending a whole group to one task.

``row_number().over(Window.partitionBy(k).orderBy(o))`` hashes every row of a key to one task;
when one key holds a large share of the rows (a multi-site provider listed under one
identifier), that task holds the share. :func:`sequence_within` gives the same numbers with a
global range sort instead: range partitioning splits a hot key across many tasks, each task
numbers its slice locally, and a small per-(key, partition) table supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineagebook.session import cut_lineage


def sequence_within(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1..n within each group of ``keys`` in ``order``.

    The sorted rows with their partition and position are written once to the checkpoint
    folder before the offsets are derived, so both uses see the same partitioning: a range
    partitioner recomputed for a second use may draw different boundaries. ``order`` should
    make rows unique within a group, or ties are numbered in an arbitrary order."""
    key_cols = [F.col(k) for k in keys]
    sorted_df = cut_lineage(df.orderBy(*key_cols, *order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_idx")))
    span_keys = [f"_sk{i}" for i in range(len(keys))]
    spans = sorted_df.groupBy(*[F.col(k).alias(s) for k, s in zip(keys, span_keys)],
                              F.col("_pid").alias("_spid")).agg(
        F.min("_idx").alias("_base"), F.count("*").alias("_n"))
    w = Window.partitionBy(*span_keys).orderBy("_spid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*span_keys, "_spid", "_base",
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    cond = [F.col(k).eqNullSafe(F.col(s)) for k, s in zip(keys, span_keys)] + [F.col("_pid") == F.col("_spid")]
    joined = sorted_df.join(spans, cond)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_idx") - F.col("_base") + 1).cast("int").alias(name))
