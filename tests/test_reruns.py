"""Runs that stop or repeat: nothing is lost, written twice or left half done."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lineagebook.operators.schema import ReleaseLayouts
from lineagebook.plans import daily, inspections
from lineagebook.session import checkpoint_dir, cut_lineage, intermediate_tables
from lineagebook.sources.csv import latest_snapshot, read_links_csv
from lineagebook.sources.tables import Tables
from lineagebook.streaming.ingest import CleanInspectionStore


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rows_of_files_without_a_manifest_entry_stay(spark, small):
    t = Tables(spark, small)
    one = t.release_files().where("release_month is not null").agg(F.min("file_id")).first()[0]
    listed = ReleaseLayouts(t.sheet_rows(), t.release_files()).data_rows().count()
    unlisted = ReleaseLayouts(t.sheet_rows(), t.release_files().where(F.col("file_id") != one)).data_rows()
    assert unlisted.count() == listed
    assert unlisted.where(F.col("file_id") == one).count() > 0


def test_a_batch_stopped_before_its_commit_is_replayed_whole(spark, small, tmp_path):
    t = Tables(spark, small)
    store = CleanInspectionStore(spark, str(tmp_path), t.sheet_rows(), t.published_labels())

    class Stopped(Exception):
        pass

    def stop(**_):
        raise Stopped

    store.tables.commit = stop
    with pytest.raises(Stopped):
        store.process_batch(t.release_files(), 0)
    store = CleanInspectionStore(spark, str(tmp_path), t.sheet_rows(), t.published_labels())
    store.process_batch(t.release_files(), 0)
    store.process_batch(t.release_files(), 0)
    out = store.outputs()
    batch = inspections.build_clean_inspections(spark, small)
    assert out.clean.count() == batch.count() > 0
    assert out.clean.select(batch.columns).exceptAll(batch).isEmpty()
    assert out.labels.count() == out.labels.select("label").distinct().count() > 0


def test_intermediate_tables_go_when_their_block_ends(spark):
    kept = cut_lineage(spark.range(3))
    with pytest.raises(ZeroDivisionError), intermediate_tables(spark):
        path = cut_lineage(spark.range(5)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
        1 / 0
    assert not os.path.exists(os.path.dirname(path)) and kept.count() == 3


def test_a_second_daily_run_finds_nothing_new(spark, small):
    out = f"{checkpoint_dir(spark)}/daily-test"
    first = daily.run_daily(spark, small, out).first()
    labels = spark.read.parquet(f"{out}/published_labels").count()
    second = daily.run_daily(spark, small, out).first()
    assert (first["label"], second["is_new"]) == (second["label"], False)
    assert labels == int(first["is_new"]) == spark.read.parquet(f"{out}/published_labels").count()


def test_links_are_read_by_header_name_from_the_newest_extract(spark, tmp_path):
    (tmp_path / "links20240101.csv").write_text("URN,LinkURN\n1,2\n")
    (tmp_path / "links20240301.csv").write_text(
        "LinkURN,Remark,LinkType,URN,LinkName,LinkEstablishedDate\n11,x,Successor,10,Hill School,01-09-2020\n")
    newest = latest_snapshot(spark, str(tmp_path / "links*.csv"))
    row = read_links_csv(spark, newest).first()
    assert newest.endswith("links20240301.csv")
    assert (row["urn"], row["link_urn"], row["link_name"], row["link_type"]) == (10, 11, "Hill School", "Successor")
    with pytest.raises(ValueError, match="link_name"):
        read_links_csv(spark, str(tmp_path / "links20240101.csv"))


def test_header_letters_become_ascii(spark):
    from lineagebook.functions.columns import clean_name
    rows = spark.createDataFrame([("Šárka",), ("Œuvre",), ("Łódź Ørsted",), ("école",)], "h string")
    assert [r[0] for r in rows.select(clean_name(F.col("h"))).collect()] == ["sarka", "oeuvre", "lodz_orsted", "ecole"]


def test_callers_can_exclude_further_columns(spark):
    from lineagebook.operators.schema import exclude_columns
    rows = spark.createDataFrame([("urn",), ("survey_band",)], "column_name string")
    assert [r[0] for r in exclude_columns(rows, ("survey_band",)).collect()] == ["urn"]
