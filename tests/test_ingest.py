"""Release ingestion on small sheets built here: names, aliases, defaults, dates, best rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import HEAD_A, HEAD_C, HEAD_H, manifest, sheet, sheets
from lineagebook.functions.columns import clean_name
from lineagebook.operators import schema
from lineagebook.operators.schema import ReleaseLayouts, UnmappedColumnError
from lineagebook.plans.inspections import clean_inspections, clean_inspections_with_and_without, cleaned_rows, release_rows, typed_rows

@pytest.mark.parametrize("raw,clean", [
    ("LinkURN", "link_urn"), ("EstablishmentStatus (code)", "establishment_status_code"),
    ("16 to 19 study programmes", "x16_to_19_study_programmes"), ("Is safeguarding effective?",
                                                                   "is_safeguarding_effective"),
    ("URN ", "urn"), ("", "x"), (None, "x"), ("Élan École", "elan_ecole"), ("__a--b__", "a_b"),
])
def test_clean_name(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "h string").select(clean_name(F.col("h"))).first()[0]
    assert got == clean


def test_each_header_text_is_cleaned_once(spark, monkeypatch):
    # A name that differs at every call shows how often a text was cleaned.
    monkeypatch.setattr(schema, "clean_name", lambda c: F.concat(c, F.uuid()))
    rows = [r for i in range(5) for r in sheet(i, "School level data", ["URN", "Oak", None], [])]
    got = schema.clean_names(schema.header_cells(sheets(spark, rows), ("School level data",))).collect()
    assert len(got) == 15 and len({r["column_name"] for r in got}) == 3


def two_layouts(spark, extra_header=None):
    a_rows = [["100", "8001", "Oak", "10000001", "Section 5 inspection", "43000", "2", "", "0", "2", "2", "3", "2",
               "2"],
              ["100", "8001", "Oak", "10000001", "Section 5 inspection", "43000", "2", "", "0", "2", "2", "3", "2",
               "2"],
              ["101", "8002", "Ash", "NULL", "x", "43001", "1", "", "1", "1", "1", "1", "1", "1"]]
    c_rows = [["100 ", "8001", "ITS10000001", "Section 5 inspection", "2018-09-23 00:00:00", "2018-10-01", "Not judged",
               "NA", "2", "2", "2", "1", "1", "1", "Yes", "100", "8001"],
              ["102", "8003", "xITS7", "Exempt School Inspection following a request from provider for inspection",
               "2019-01-05", "", "3", "", "9", "9", "9", "2", "2", "2", "NULL", "", ""]]
    head_c = HEAD_C + ([extra_header] if extra_header else [])
    rows = (sheet(1, "School level data", HEAD_A, a_rows) + sheet(2, "Latest inspections", head_c, c_rows)
            + sheet(2, "Notes", ["Note"], [["decoy"]])
            + sheet(3, "2005-2015 Inspections", HEAD_H,
                    [["100", "8001", "9000001", "S5", "39000", "39010", "3", "", "0", "2", "3", "3", "2", "2"],
                     ["103", "8004", "", "S5", "39001", "", "2", "", "1", "1", "1", "1", "1", "1"]]))
    files = manifest(spark, [(1, "a_2016.xlsx", dt.date(2016, 1, 1), ["School level data"]),
                             (2, "c_2019.xlsx", dt.date(2019, 1, 1), ["Latest inspections", "Notes"]),
                             (3, "hist.xlsx", None, ["2005-2015 Inspections"])])
    return ReleaseLayouts(sheets(spark, rows), files)


def test_layouts_map_every_alias_and_default(spark):
    lay = two_layouts(spark)
    lay.check_mapped()
    got = {(r["file_id"], r["row_number"]): r for r in release_rows(lay).collect()}
    a = got[(1, 3)]
    assert a["urn"] == 100 and a["inspection_date"] == dt.date(2017, 9, 22)
    assert a["publication_date"] == a["inspection_date"]  # the layout has no publication column
    assert a["x16_to_19_study_programmes_where_applicable"] == 0 and a["quality_of_education"] == 9
    assert a["is_safeguarding_effective"] == "9" and a["urn_at_time_of_latest_full_inspection"] is None
    assert got[(1, 5)]["inspection_id"] is None  # a null token
    c = got[(2, 3)]
    assert c["urn"] == 100 and c["inspection_date"] == dt.date(2018, 9, 23)
    assert c["overall_effectiveness"] is None and c["category"] is None
    assert c["outcomes_for_children_and_learners"] == 9 and c["quality_of_education"] == 1
    assert c["is_safeguarding_effective"] == "Yes" and c["urn_at_time_of_latest_full_inspection"] == 100
    assert got[(2, 4)]["publication_date"] is None  # the column exists, so its blank stays NULL
    h = got[(3, 3)]
    assert h["inspection_id"] == "ITS9000001" and h["publication_date"] == dt.date(2006, 10, 20)
    assert h["quality_of_education"] == 9 and h["outcomes_for_children_and_learners"] == 3
    assert got[(3, 4)]["inspection_id"] == "ITSNA" and got[(3, 4)]["publication_date"] is None


def test_unmapped_header_fails_naming_file_and_column(spark):
    lay = two_layouts(spark, extra_header="Brand new measure")
    with pytest.raises(UnmappedColumnError, match="c_2019.xlsx.*brand_new_measure"):
        lay.check_mapped()


def test_clean_rows(spark):
    lay = two_layouts(spark)
    clean = {(r["urn"], r["inspection_id"]): r for r in clean_inspections(lay).collect()}
    # Monthly ids gain the prefix unless they contain it; the missing id is dropped.
    assert set(clean) == {(100, "ITS10000001"), (102, "xITS7"), (100, "ITS9000001"), (103, "ITSNA")}
    # Both files list ITS10000001 for urn 100; the later layout sums to 30 against 34, so it wins.
    assert clean[(100, "ITS10000001")]["inspection_date"] == dt.date(2018, 9, 23)
    assert clean[(102, "xITS7")]["inspection_type"].endswith("inspection.")
    assert clean[(100, "ITS9000001")]["x16_to_19_study_programmes_where_applicable"] == 9


def test_repeated_rows_collapse_to_the_first_before_typing(spark):
    # Made-up inspections: "late" lists row 4 of "early" again under other headers and in another place.
    row = ["100", "8001", "Oak", "10000001", "Section 5 inspection", "43000", "2", "", "0", "2", "2", "3", "2", "2"]
    other = ["101", *row[1:]]
    moved = [*HEAD_A[:2], *HEAD_A[3:], HEAD_A[2]]
    rows = (sheet(1, "School level data", moved, [[*row[:2], *row[3:], "Oak renamed"]])
            + sheet(2, "School level data", HEAD_A, [other, row, row]))
    files = manifest(spark, [(1, "late.xlsx", dt.date(2016, 2, 1), ["School level data"]),
                             (2, "early.xlsx", dt.date(2016, 1, 1), ["School level data"])])
    lay = ReleaseLayouts(sheets(spark, rows), files)
    for rows_first in (False, True):
        got = lay.distinct_data_rows(rows_first=rows_first)
        assert sorted((r["file_id"], r["row_number"]) for r in got.collect()) == [(2, 3), (2, 4)]
    assert lay.data_rows().count() == 4


def test_one_reading_gives_the_inspections_with_and_without_some_workbooks(spark):
    # Made-up inspections: "a_new" comes first by name, repeats one row of "b_old", betters another and adds a third.
    row = lambda urn, grade: [urn, "8001", "Oak", "1000" + urn, "S5", "43000", grade, "", "0", "2", "2", grade, "2", "2"]
    rows = (sheet(1, "School level data", HEAD_A, [row("100", "2"), row("101", "1"), row("102", "3")])
            + sheet(2, "School level data", HEAD_A, [row("100", "2"), row("101", "4"), row("100", "2")]))
    files = manifest(spark, [(1, "a_new.xlsx", dt.date(2016, 2, 1), ["School level data"]),
                             (2, "b_old.xlsx", dt.date(2016, 1, 1), ["School level data"])])
    lay, new = ReleaseLayouts(sheets(spark, rows), files), spark.createDataFrame([(1,)], "file_id long")
    every, rest = clean_inspections_with_and_without(lay, new)
    grades = lambda df: sorted((r["urn"], r["overall_effectiveness"]) for r in df.collect())
    assert grades(every) == [(100, 2), (101, 1), (102, 3)] and grades(rest) == [(100, 2), (101, 4)]
    for got, wanted in ((every, clean_inspections(lay)), (rest, clean_inspections(lay.without(new)))):
        assert sorted(map(str, got.select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))


def test_parts_for_comparing_rows_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(schema, "ROWS_PER_TASK", 5)
    row = ["8001", "Oak", "10000001", "S5", "43000", "2", "", "0", "2", "2", "3", "2", "2"]  # made up
    files = manifest(spark, [(1, "a.xlsx", dt.date(2016, 1, 1), ["School level data"])])
    lay = ReleaseLayouts(sheets(spark, sheet(1, "School level data", HEAD_A, [[str(i), *row] for i in range(100)])), files)
    parts = lay.distinct_data_rows().groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 10 and sum(r["count"] for r in parts) == 100


def test_reading_rows_makes_methods_that_the_jvm_compiles(spark):
    rows = cleaned_rows(two_layouts(spark))
    rows.collect()
    code = rows._jdf.queryExecution().debug().codegenToSeq()
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    assert sizes and max(sizes) < 8000


def test_absent_and_empty_cells_repeat_each_other(spark):
    # Made-up rows: the second ends early instead of with an empty cell. The last two have a separator inside a cell, so
    # that their cells read the same in one piece.
    row = ["100", "8001", "Oak", "10000001", "S5", "43000", "2", "", "0", "2", "2", "3", "2"]
    split = lambda kind, day: [*row[:4], kind, day, *row[6:]]
    rows = [[*row, ""], row, split("S5\x1f43000", "1"), split("S5", "43000\x1f1")]
    files = manifest(spark, [(1, "a.xlsx", dt.date(2016, 1, 1), ["School level data"])])
    lay = ReleaseLayouts(sheets(spark, sheet(1, "School level data", HEAD_A, rows)), files)
    got = {r["row_number"]: r for r in typed_rows(lay.distinct_data_rows()).collect()}
    assert sorted(got) == [3, 5, 6]
    assert got[5]["inspection_type"] == "S5\x1f43000" and got[6]["inspection_type"] == "S5"
    assert got[3]["inspection_date"] == dt.date(2017, 9, 22) and got[3]["category"] is None


def test_best_row_ties_follow_input_order(spark):
    from lineagebook.operators.dedup import best_per_inspection
    rows = spark.createDataFrame(
        [(1, "A", None, 0, dt.date(2020, 1, 1)), (1, "A", 33, 1, dt.date(2020, 1, 1)),
         (1, "A", 33, 2, dt.date(2021, 1, 1))],
        "urn bigint, inspection_id string, rating_sum int, o int, inspection_date date")
    rows = rows.withColumn("_ord", F.struct("o"))
    best = best_per_inspection(rows).first()
    assert best["o"] == 1
