"""Tables that are kept current by replacing all rows of some keys.

A change writes only the new rows and the keys they replace, so its size follows the change and not the
table. Readers put the versions together: of each key they take the rows of its latest version. A change
counts once its line is in ``commits``, written last and as one file, so a job that stops on the way
leaves the tables as they were. After :data:`MOST_CHANGES` changes a table is written anew as a whole. A NULL key is a key like any other.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.sources.tables import read_if_written

MOST_CHANGES = 16
_COMMITS = "version long, name string, key string, rows_path string, keys_path string"


@dataclass
class Change:
    """New ``rows`` in place of all present rows of ``keys`` (a table with the column ``key``); without
    ``keys`` they replace the whole table."""
    rows: DataFrame
    key: str
    keys: DataFrame | None = None


class TableStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _commits(self) -> list:
        """All commits in order: a line for each change of a table, so few that they are sorted here."""
        commits = read_if_written(self.spark, f"{self.path}/commits", _COMMITS)
        return [] if commits is None else sorted(commits.collect(), key=lambda r: r["version"])

    def _versions(self, name: str) -> list:
        """The commits that make up a table: the last whole version and the changes after it."""
        rows = [r for r in self._commits() if r["name"] == name]
        whole = [i for i, r in enumerate(rows) if r["keys_path"] is None]
        return rows[whole[-1]:] if whole else []

    def has(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame:
        """The table as it is now. Later changes don't alter a DataFrame read before."""
        versions = self._versions(name)
        if not versions:
            raise LookupError(f"no table {name} under {self.path}")
        first, *changes = versions
        rows = self.spark.read.parquet(first["rows_path"])
        if not changes:
            return rows
        key, rows = first["key"], rows.withColumn("_version", F.lit(first["version"]))
        replaced = None
        for c in changes:
            rows = rows.unionByName(self.spark.read.parquet(c["rows_path"]).withColumn("_version", F.lit(c["version"])))
            keys = self.spark.read.parquet(c["keys_path"]).select(F.col(key).alias("_replaced"), F.lit(c["version"]).alias("_latest"))
            replaced = keys if replaced is None else replaced.unionByName(keys)
        latest = replaced.groupBy("_replaced").agg(F.max("_latest").alias("_latest"))
        return rows.join(latest, F.col(key).eqNullSafe(F.col("_replaced")), "left").where(
            F.col("_latest").isNull() | (F.col("_version") >= F.col("_latest"))).drop("_version", "_replaced", "_latest")

    def commit(self, **changes: Change) -> None:
        """Apply changes to several tables at once."""
        version = max([r["version"] for r in self._commits()], default=0) + 1
        lines = []
        for name, change in changes.items():
            folder = f"{self.path}/{name}/{version}-{uuid.uuid4().hex}"
            rows_path, keys_path = f"{folder}/rows", f"{folder}/keys" if change.keys is not None else None
            change.rows.write.parquet(rows_path)
            if keys_path:
                change.keys.select(change.key).distinct().write.parquet(keys_path)
            lines.append((version, name, change.key, rows_path, keys_path))
        self.spark.createDataFrame(lines, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        for name, change in changes.items():
            if change.keys is not None and len(self._versions(name)) > MOST_CHANGES:
                self.commit(**{name: Change(self.read(name), change.key)})
