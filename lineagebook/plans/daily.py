"""The daily job: from the index pages to the three published tables and the release label.

Every run recomputes everything from the landed inputs, so a rerun on the same input writes
the same tables. The published tables are CSV folders ``history``, ``predecessors`` and
``current_urn`` under the output folder. Beside them, as Parquet: ``clean_inspections`` with
``quarantine`` (rows set aside, with reasons), ``successor_edges`` with ``link_rule_audit``, and
``published_labels``: a label is new if neither the landed labels nor this table has it, and a new
one is appended here, so the next run knows it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.operators import history as A
from lineagebook.operators import lineage as G
from lineagebook.plans.history import history_from
from lineagebook.plans.inspections import CLEAN_COLUMNS, clean_inspections, layouts_for
from lineagebook.plans.links import rule_audit, successor_edges
from lineagebook.plans.reports import quarantined_rows
from lineagebook.plans.releases import label_is_new, release_label_of
from lineagebook.operators.links import conform_register
from lineagebook.session import checkpoint_dir, cut_lineage, intermediate_tables
from lineagebook.sources import pages as P
from lineagebook.sources.csv import write_csv
from lineagebook.sources.tables import Tables, read_if_written


def files_to_ingest(index_pages: DataFrame, release_files: DataFrame) -> DataFrame:
    """File ids of landed workbooks the index pages select, plus every historical workbook."""
    listed = P.select_release_files(P.extract_links(index_pages), "href")
    chosen = release_files.join(listed, "url", "left_semi").select("file_id")
    historical = release_files.where(
        F.array_contains("sheet_names", config.HISTORICAL_SHEET_NAME)).select("file_id")
    return chosen.unionByName(historical).distinct()


def run_daily(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the whole job on the tables under ``root``, writing the outputs under ``out_dir``.
    Returns one row: the release label and whether it is new. Its intermediate tables are deleted."""
    with intermediate_tables(spark):
        label = _publish(spark, root, out_dir)
        return spark.createDataFrame(label.collect(), label.schema)


def _publish(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    t = Tables(spark, root)
    labels_path = f"{out_dir}/published_labels"
    files = cut_lineage(files_to_ingest(t.index_pages(), t.release_files()))
    layouts = layouts_for(spark, root, files)
    clean = cut_lineage(clean_inspections(layouts))
    register = conform_register(t.school_register())
    edges = cut_lineage(successor_edges(t.school_links(), t.school_register()))
    closure = G.predecessor_closure(edges)
    seen = t.published_labels().select("label")
    if (own := read_if_written(spark, labels_path)) is not None:
        seen = seen.unionByName(own.select("label"))
    label = cut_lineage(label_is_new(release_label_of(clean), seen))
    # Everything is computed before anything is published, so a run that fails (on a cycle of
    # successors, say) leaves the earlier outputs as they were.
    tables = {name: cut_lineage(df) for name, df in {
        "clean_inspections": clean.select(*CLEAN_COLUMNS), "quarantine": quarantined_rows(layouts),
        "successor_edges": edges, "link_rule_audit": rule_audit(t.school_links(), t.school_register())}.items()}
    extracts = {name: cut_lineage(df) for name, df in {
        "history": A.history_projection(history_from(clean, closure, register)),
        "predecessors": closure.select("URN", "LinkURN", "Level"),
        "current_urn": G.resolve_current_id(register, G.chain_ends(edges))}.items()}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    for name, df in extracts.items():
        write_csv(df, f"{out_dir}/{name}")
    new = label.where(F.col("is_new")).select("label", F.current_timestamp().alias("published_at"))
    new.write.mode("append").parquet(labels_path)
    return label


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily job with its outputs in a fresh folder under the session's checkpoint folder."""
    out_dir = f"{checkpoint_dir(spark).rstrip('/')}/daily-{uuid.uuid4().hex}"
    return run_daily(spark, root, out_dir)
