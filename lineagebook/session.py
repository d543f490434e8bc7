"""Spark session helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_written: ContextVar[list[str] | None] = ContextVar("tables written in the current block", default=None)


def build_session(master: str | None = None, app_name: str = "lineagebook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: AQE (skew splitting, partition
    coalescing), UTC time, and no web UI. On a cluster leave ``master`` unset.

    Reading two dozen drifting columns per row fuses into one very large generated method,
    which the JVM's JIT does not compile; capping generated methods at the JIT's own 8000-byte
    limit makes Spark run such a subtree with split, compiled projections instead (about 2.5x
    faster here) while every other operator keeps whole-stage code generation."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    Only a local-mode session without one gets a fresh private folder, since there every
    executor shares the one machine's disk; a cluster session must name a shared folder."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="lineagebook-checkpoints-")
    if d:
        sc.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the session's shared checkpoint folder and
    read it back, so later stages neither recompute it nor carry its plan, and a lost executor
    costs only a re-read. The table is computed in a single job (a reliable RDD checkpoint
    would compute it twice) and its file sizes give adaptive execution exact statistics."""
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "multi-stage jobs write their intermediate tables there")
    path = f"{base.rstrip('/')}/lineagebook-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`cut_lineage` writes within the block when the block ends, also
    when it fails. Write or collect what has to outlast it before then."""
    paths: list[str] = []
    before = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(before)
        for path in paths:
            table = spark._jvm.org.apache.hadoop.fs.Path(path)
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)
