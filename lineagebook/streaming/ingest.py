"""Streaming ingestion of landed workbooks with an upserted clean-inspection table.

Landings arrive as manifest rows on a Structured Streaming source (one row per landing of a
workbook). Each micro-batch joins its new files' worksheet rows, harmonises them, and merges
them into a *state* table holding the best row per (urn, inspection_id). The merge is a
``min`` over the union of state and new rows under a total order (score, then file name and
row), so it is associative, idempotent and independent of landing order: replaying a batch
after a stop changes nothing, and a late or revised file simply competes with what is there.
The published clean table (unique on (urn, inspection_id) and on (urn, inspection_date)) is
derived from the state, as are the grade counts, the release label events and the history.

The state and the history are kept in a :class:`~lineagebook.sources.store.TableStore`: a batch writes only the
keys and schools it changes. They, the batch's number and, through it, all its small tables count from one
commit on, so a stop at any point loses nothing and a replay repeats nothing. A changed links extract is applied
between batches (:meth:`CleanInspectionStore.apply_links`), again to the affected schools only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lineagebook.operators import dedup as D
from lineagebook.operators import history as A
from lineagebook.operators.schema import ReleaseLayouts
from lineagebook.plans.history import histories_of, history_from
from lineagebook.plans.inspections import RELEASE_NAMES, cleaned_rows
from lineagebook import config
from lineagebook.functions.columns import month_label
from lineagebook.plans.refresh import refresh_from_links
from lineagebook.plans.releases import label_is_new
from lineagebook.session import cut_lineage, intermediate_tables
from lineagebook.sources.store import Change, TableStore
from lineagebook.sources.tables import ORD, read_if_written

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("area_code", T.IntegerType()),
    T.StructField("release_month", T.DateType()),
    T.StructField("attachment_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
])

@dataclass
class StoreOutputs:
    clean: DataFrame
    counts: DataFrame
    labels: DataFrame
    rejected: DataFrame
    history: DataFrame | None


class CleanInspectionStore:
    """Folder-backed tables kept current by :meth:`process_batch`.

    Layout under ``path``: ``tables`` (the store of ``state``, the best row per key; ``batches``, those applied; and, when
    ``history_inputs`` is given, ``pairs`` and ``history``), and one folder per batch each in ``files`` (ingested file ids),
    ``rejected`` (files with unmapped headers) and ``labels`` (release labels with first sighting)."""

    def __init__(self, spark: SparkSession, path: str, sheet_rows: DataFrame,
                 published_labels: DataFrame | None = None,
                 history_inputs: tuple[DataFrame, DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = TableStore(spark, f"{self.path}/tables")
        self.sheet_rows = sheet_rows
        self.published = published_labels
        self.history_inputs = history_inputs  # (closure pairs to start with, conformed register)

    # small tables --------------------------------------------------------------------------
    def _read(self, name: str) -> DataFrame | None:
        return self.tables.read(name) if self.tables.has(name) else None

    def _committed(self, name: str) -> DataFrame | None:
        """Rows of a small table that committed batches have written. What a stopped batch left
        behind is not seen, and its replay writes over it."""
        rows, done = read_if_written(self.spark, f"{self.path}/{name}"), self._read("batches")
        if rows is None:
            return None
        return rows.limit(0).drop("batch_id") if done is None else rows.join(done, "batch_id", "left_semi").drop("batch_id")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/batch_id={batch_id}")

    def _is_applied(self, batch_id: int) -> bool:
        done = self._read("batches")
        return done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty()

    # derived tables ------------------------------------------------------------------------
    @staticmethod
    def clean_from(state: DataFrame) -> DataFrame:
        best = D.best_per_date(state)
        return best.withColumnsRenamed(dict(config.AT_TIME_RENAMES))

    def outputs(self) -> StoreOutputs:
        state, history = self._read("state"), self._read("history")
        empty = self.spark.createDataFrame([], "label string, first_seen_at timestamp, is_new boolean")
        if state is None:
            raise RuntimeError(f"no batch has been applied under {self.path}")
        clean = self.clean_from(state.drop("_key"))
        counts = clean.groupBy(F.trunc("publication_date", "month").alias("publication_month"),
                               "overall_effectiveness").agg(F.count("*").alias("n_inspections"))
        labels = self._committed("labels") or empty
        rejected = self._committed("rejected") or self.spark.createDataFrame([], "file_id bigint, file_name string")
        return StoreOutputs(clean, counts, labels, rejected, history)

    # one micro-batch -----------------------------------------------------------------------
    def process_batch(self, landings: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of landings. Safe to call again with the same batch."""
        if not self._is_applied(batch_id):
            with intermediate_tables(self.spark):
                self._apply(landings, batch_id)

    def _apply(self, landings: DataFrame, batch_id: int) -> None:
        old_state = self._read("state")
        landings = landings.select(*[f.name for f in MANIFEST_SCHEMA.fields])
        ingested = self._committed("files")
        new_landings = landings if ingested is None else landings.join(ingested, "file_id", "left_anti")
        manifest = new_landings.select("file_id", "url", "file_name", "area_code", "release_month",
                                       "sheet_names", "landed_at")
        # The span of the batch's file ids as a plain filter, so that the scan skips most other files' rows; the layouts drop the rest.
        ids = manifest.agg(F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
        sheet_rows = self.sheet_rows.where(F.col("file_id").between(ids["first"], ids["last"]))
        lay = ReleaseLayouts(sheet_rows, manifest, files=manifest, keep_rule="known")
        bad = lay.unmapped().select("file_id", "file_name").distinct().collect()
        if bad:
            rejected = self.spark.createDataFrame(bad, "file_id bigint, file_name string")
            self._write(rejected, "rejected", batch_id)
            manifest = manifest.join(rejected.select("file_id"), "file_id", "left_anti")
            lay = ReleaseLayouts(sheet_rows, manifest, files=manifest, keep_rule="known")
        order = Window.orderBy("landed_at", "file_id")
        indexed = landings.select("file_id", "landed_at", F.row_number().over(order).alias("_li"))
        file_li = indexed.groupBy("file_id").agg(F.min("_li").alias("_li"))
        rows = cleaned_rows(lay).select("file_id", *RELEASE_NAMES, "rating_sum", ORD)
        rows = cut_lineage(rows.join(file_li, "file_id").drop("file_id").withColumn("_key", F.struct("urn", "inspection_id")))
        keys = cut_lineage(rows.select("_key").distinct())
        same = F.col("_key").eqNullSafe(F.col("_of"))
        merged = rows.drop("_li")
        if old_state is not None:
            merged = merged.unionByName(old_state.join(keys.withColumnRenamed("_key", "_of"), same, "left_semi"))
        merged = cut_lineage(D.best_per_inspection(merged))
        changes = {"state": Change(merged, "_key", None if old_state is None else keys)}
        if self.history_inputs is not None:
            rest = None if old_state is None else old_state.join(keys.withColumnRenamed("_key", "_of"), same, "left_anti")
            changes |= self._history_changes(old_state, merged if rest is None else rest.unionByName(merged), merged)
        if self.published is not None:
            self._record_labels(None if old_state is None else old_state.drop("_key"), rows.drop("_key"), indexed, batch_id)
        # A rejected file is not ingested: when it lands again, corrected, it is tried again.
        self._write(manifest.select("file_id").distinct(), "files", batch_id)
        number = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        self.tables.commit(**changes, batches=Change(number, "batch_id", number if self.tables.has("batches") else None))

    def _record_labels(self, old_state: DataFrame | None, rows: DataFrame, indexed: DataFrame,
                       batch_id: int) -> None:
        """Record each release label the data reaches after each landing of the batch.

        The label follows the latest inspection date of the clean table, which equals the latest
        date among best rows per (urn, inspection_id). After landing j only keys with new rows
        can differ from the state before the batch; all other keys contribute one constant maximum.
        A key's date stands from one landing to the next that changes it. Dates that stand to the end of
        the batch make a running maximum; of the others only those above it are followed landing by landing."""
        key = ["urn", "inspection_id"]
        touched = rows.select(*key).distinct()
        columns = [*key, "inspection_date", D.score_order().alias("_s"), "_li"]
        listed, base_max = rows.select(*columns), None
        if old_state is not None:
            base_max = old_state.join(touched, key, "left_anti").agg(F.max("inspection_date")).first()[0]
            listed = listed.unionByName(old_state.join(touched, key, "left_semi").withColumn("_li", F.lit(1)).select(*columns))
        by_landing = Window.partitionBy(*key).orderBy("_li")
        best = listed.groupBy(*key, "_li").agg(F.min(F.struct("_s", "inspection_date")).alias("_b")).select(
            *key, "_li", F.min("_b").over(by_landing)["inspection_date"].alias("_d"))
        turns = best.withColumn("_was", F.lag("_d").over(by_landing)).where(~F.col("_d").eqNullSafe(F.col("_was")))
        spans = cut_lineage(turns.withColumn("_end", F.lead("_li").over(by_landing)).groupBy("_li", "_end").agg(F.max("_d").alias("_d")))
        lasting = spans.where("_end is null").select(F.col("_li").alias("_j"), "_d")
        steps = cut_lineage(indexed.select(F.col("_li").alias("_j"), "landed_at").join(lasting, "_j", "left").select(
            "_j", "landed_at", F.greatest(F.max("_d").over(Window.orderBy("_j")), F.lit(base_max).cast("date")).alias("_lasting")))
        brief = spans.where("_end is not null").join(steps.select(F.col("_j").alias("_li"), "_lasting"), "_li").where(
            F.col("_lasting").isNull() | (F.col("_d") > F.col("_lasting")))
        brief = brief.select("_d", F.explode(F.sequence("_li", F.col("_end") - 1)).alias("_j")).groupBy("_j").agg(F.max("_d").alias("_d"))
        steps = steps.join(brief, "_j", "left").select("_j", "landed_at", F.greatest("_lasting", "_d").alias("_max"))
        labelled = steps.where(F.col("_max").isNotNull()).select(
            "_j", "landed_at", month_label(F.col("_max")).alias("label"))
        first = labelled.groupBy("label").agg(F.min_by("landed_at", "_j").alias("first_seen_at"))
        seen = self._committed("labels")
        fresh = first if seen is None else first.join(seen.select("label"), "label", "left_anti")
        self._write(label_is_new(fresh.select("label"), self.published).join(fresh, "label")
                    .select("label", "first_seen_at", "is_new"), "labels", batch_id)

    def _history_changes(self, old_state: DataFrame | None, state: DataFrame, merged: DataFrame) -> dict[str, Change]:
        """The history of the schools whose attribution or inheritance can change: those listing a
        changed inspection, and their descendants. Only schools with ``merged`` rows can have one."""
        closure, register = self.history_inputs
        clean = self.clean_from(state.drop("_key"))
        if old_state is None or not self.tables.has("history"):
            return {"pairs": Change(closure, "URN"), "history": Change(A.history_projection(history_from(clean, closure, register)), "urn")}
        closure, clean = self.tables.read("pairs"), cut_lineage(clean)
        touched = merged.select(F.col("urn").alias("_of")).distinct()
        some = lambda df: df.join(touched, F.col("urn").eqNullSafe(F.col("_of")), "left_semi")
        new, old = some(clean), self.clean_from(some(old_state.drop("_key")))
        changed = cut_lineage(new.exceptAll(old.select(*new.columns)).unionByName(old.select(*new.columns).exceptAll(new)))
        ids = changed.select("inspection_id").distinct()
        listing = clean.join(ids, "inspection_id", "left_semi").select("urn").unionByName(changed.select("urn")).distinct()
        descendants = closure.join(listing.select(F.col("urn").alias("LinkURN")), "LinkURN", "left_semi").select(F.col("URN").alias("urn"))
        affected = cut_lineage(listing.unionByName(descendants).distinct())
        redone = A.history_projection(histories_of(affected, clean, closure, register))
        return {"history": Change(redone, "urn", affected)}

    def apply_links(self, edges: DataFrame) -> DataFrame:
        """Bring the history to the successor ``edges`` of a new links extract; returns what each affected
        school gains and loses."""
        _, register = self.history_inputs
        clean = cut_lineage(self.clean_from(self.tables.read("state").drop("_key")))
        return refresh_from_links(self.tables, clean, register, edges)


def start_ingest(manifest_stream: DataFrame, store: CleanInspectionStore, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query: each micro-batch of landings is applied to ``store``. The
    source's offsets live in ``checkpoint``, so a restarted query resumes where it stopped."""
    writer = (manifest_stream.writeStream.foreachBatch(store.process_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_stream(spark: SparkSession, landing_dir: str, per_batch: int = 1) -> DataFrame:
    """Manifest rows landing as Parquet files in ``landing_dir``, read with the declared schema,
    oldest file first, ``per_batch`` files per micro-batch."""
    return (spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", per_batch)
            .parquet(landing_dir))
