"""Release discovery and profiling jobs: which workbooks to ingest, what their sheets and
headers look like, how column names drift, and which release label the data reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.functions.columns import month_label
from lineagebook.operators import schema as H
from lineagebook.plans.inspections import clean_inspections, layouts_for
from lineagebook.sources import pages as P
from lineagebook.sources import releases as S
from lineagebook.session import checkpoint_dir, cut_lineage
from lineagebook.sources.tables import Tables, read_if_written


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor target on the index pages, in document order."""
    return P.extract_links(Tables(spark, root).index_pages())


def discover_release_files(spark: SparkSession, root: str) -> DataFrame:
    """Release workbook URLs to ingest, found on the index pages."""
    return P.select_release_files(P.extract_links(Tables(spark, root).index_pages()), "href")


def select_release_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest URLs that the release file rule accepts."""
    return P.select_release_files(Tables(spark, root).release_files())


def list_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of every landed workbook."""
    return S.list_sheets(Tables(spark, root).release_files())


def select_data_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sheets holding monthly school-level data."""
    return S.select_data_sheets(S.list_sheets(Tables(spark, root).release_files())).select(
        "file_id", "file_name", "sheet_name")


def read_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Data rows as header-value cells with null tokens resolved."""
    return S.read_sheets(Tables(spark, root).sheet_rows())


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw header cell of the data sheets with its clean snake_case name."""
    rows = Tables(spark, root).sheet_rows()
    return H.clean_names(H.header_cells(rows, H.data_sheet_names())).select(
        "file_id", "sheet_name", "column_position", "raw_header", "column_name")


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Clean column names carried by each monthly data sheet."""
    return H.column_inventory(Tables(spark, root).sheet_rows()).select("file_id", "sheet_name", "column_name")


def exclude_columns(spark: SparkSession, root: str) -> DataFrame:
    """The inventory without descriptive and obsolete columns."""
    inv = H.column_inventory(Tables(spark, root).sheet_rows())
    return H.exclude_columns(inv).select("file_id", "sheet_name", "column_name")


def column_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of monthly data sheets carrying each kept column name."""
    inv = H.column_inventory(Tables(spark, root).sheet_rows())
    return H.column_frequency(H.exclude_columns(inv))


def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Each kept column name with its canonical name, NULL when unmapped."""
    return layouts_for(spark, root).resolved()


def unmapped_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """Release columns no alias or keep rule maps, by file and sheet; empty when all map."""
    return layouts_for(spark, root).unmapped()


def schema_drift_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each clean column name first and last appeared, and what it maps to."""
    lay = layouts_for(spark, root)
    inv = lay.inventory()
    months = lay.manifest.select("file_id", "release_month")
    seen = inv.join(months, "file_id", "left").groupBy("column_name").agg(
        F.min("release_month").alias("first_month"), F.max("release_month").alias("last_month"),
        F.count_distinct("file_id", "sheet_name").alias("n_sheets"))
    canon = lay.resolved().select("column_name", "canonical")
    return seen.join(canon, "column_name", "left").select(
        "column_name", "canonical", "first_month", "last_month", "n_sheets")


def release_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed workbook: its data sheets, data rows, and rows repeating an earlier row exactly.

    Rows are grouped by the SHA-256 of their sheet and cells, which is a fraction of the row itself."""
    t = Tables(spark, root)
    names = H.data_sheet_names()
    sheets = S.list_sheets(t.release_files())
    n_sheets = sheets.groupBy("file_id").agg(
        F.count_if(F.col("sheet_name").isin(*names)).cast("int").alias("data_sheets"))
    rows = t.sheet_rows().where((F.col("row_number") >= config.FIRST_DATA_ROW)
                                & F.col("sheet_name").isin(*names))
    digest = F.unhex(F.sha2(F.to_json(F.struct("sheet_name", "cells")), 256))
    per_cells = rows.groupBy("file_id", digest.alias("_row")).agg(F.count("*").alias("_n"))
    per_file = per_cells.groupBy("file_id").agg(
        F.sum("_n").alias("n_data_rows"), F.sum(F.col("_n") - 1).alias("n_repeated_rows"))
    files = t.release_files().select("file_id").distinct()
    return (files.join(n_sheets, "file_id", "left").join(per_file, "file_id", "left")
            .select("file_id", F.coalesce("data_sheets", F.lit(0)).cast("int").alias("data_sheets"),
                    F.coalesce("n_data_rows", F.lit(0)).cast("bigint").alias("n_data_rows"),
                    F.coalesce("n_repeated_rows", F.lit(0)).cast("bigint").alias("n_repeated_rows")))


def late_release_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly workbooks that first landed after a later month's workbook of the same area."""
    files = H.manifest_latest(Tables(spark, root).release_files()).where(F.col("release_month").isNotNull())
    per_month = files.groupBy("area_code", "release_month").agg(F.min("first_landed_at").alias("_first"))
    later = (Window.partitionBy("area_code").orderBy(F.col("release_month").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    per_month = per_month.select("area_code", "release_month",
                                 F.min("_first").over(later).alias("_later_first"))
    return (files.join(per_month, ["area_code", "release_month"])
            .where(F.col("_later_first") < F.col("first_landed_at"))
            .select("file_id", "file_name", "area_code", "release_month", "first_landed_at"))


def release_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """URLs the index pages select but that never landed, and landed monthly files not listed."""
    t = Tables(spark, root)
    listed = P.select_release_files(P.extract_links(t.index_pages()), "href").select(
        "url", F.lit(True).alias("_listed"))
    landed = (t.release_files().where(F.col("release_month").isNotNull()).select("url").distinct()
              .select("url", F.lit(True).alias("_landed")))
    both = listed.join(landed, "url", "full")
    return both.where(F.col("_listed").isNull() | F.col("_landed").isNull()).select(
        "url", F.when(F.col("_landed").isNull(), "listed_not_landed").otherwise("landed_not_listed").alias("status"))


def release_label_of(clean: DataFrame) -> DataFrame:
    """One row: the label of the month of the latest non-NULL inspection date."""
    return clean.agg(F.max("inspection_date").alias("_d")).select(month_label(F.col("_d")).alias("label"))


def label_is_new(label: DataFrame, published: DataFrame) -> DataFrame:
    """Each label with ``is_new``: no published row has exactly that label."""
    seen = published.select(F.col("label").alias("_seen")).distinct()
    return label.join(seen, label["label"] == seen["_seen"], "left").select(
        "label", F.col("_seen").isNull().alias("is_new"))


def release_label(spark: SparkSession, root: str) -> DataFrame:
    """The release named by the month of the latest inspection in the clean data."""
    return release_label_of(clean_inspections(layouts_for(spark, root)))


def detect_new_release(spark: SparkSession, root: str) -> DataFrame:
    """The release label the data reaches, and whether it was published before."""
    label = release_label_of(clean_inspections(layouts_for(spark, root)))
    return label_is_new(label, Tables(spark, root).published_labels())


def record_label(label: DataFrame, published: DataFrame, record_path: str) -> None:
    """Append ``label`` to the record at ``record_path`` unless ``published`` or the record has it; a NULL label is
    never recorded. The entry is one file, so a run that stops leaves all of it or nothing, and the next run
    sees what is there."""
    seen = published.select("label")
    if (own := read_if_written(label.sparkSession, record_path)) is not None:
        seen = seen.unionByName(own.select("label"))
    new = cut_lineage(label_is_new(label.where("label is not null"), seen).where("is_new"))
    if not new.isEmpty():
        new.select("label", F.current_timestamp().alias("published_at")).coalesce(1).write.mode("append").parquet(record_path)


def record_release_label(spark: SparkSession, root: str, record_path: str | None = None) -> DataFrame:
    """Record the label of the data, as two daily runs in a row would, and return the record: each label with its number
    of entries, and whether these runs added it. The record is a new folder beside the session's checkpoints unless
    ``record_path`` names one; published labels are only read."""
    published = Tables(spark, root).published_labels()
    record_path = record_path or f"{checkpoint_dir(spark).rstrip('/')}/published-labels-{uuid.uuid4().hex}"
    before = read_if_written(spark, record_path)
    earlier = published.select("label") if before is None else published.select("label").unionByName(before.select("label"))
    earlier = cut_lineage(earlier)
    label = cut_lineage(release_label_of(clean_inspections(layouts_for(spark, root))))
    for _ in range(2):
        record_label(label, published, record_path)
    now = read_if_written(spark, record_path)
    entries = published.select("label") if now is None else published.select("label").unionByName(now.select("label"))
    known = earlier.distinct().withColumn("_known", F.lit(True))
    return entries.groupBy("label").agg(F.count("*").alias("n_entries")).join(known, "label", "left").select(
        "label", "n_entries", F.col("_known").isNull().alias("is_added"))
