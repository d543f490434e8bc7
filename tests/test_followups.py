"""Admission of workbooks, dated extracts, and questions to the history, on hand-worked rows. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import HEAD_C, manifest, sheet, sheets
from lineagebook.operators.schema import ReleaseLayouts
from lineagebook.plans import admission, followups, releases
from lineagebook.plans.inspections import clean_inspections
from lineagebook.sources.csv import dated_snapshot, read_csv_snapshot, read_register_csv

D = dt.date


def data(urn, number, date="2020-01-01", grade="2"):
    return [str(urn), "9", number, "Type", date, date, grade, "", "9", "9", "2", "2", "2", "2", "Yes", "", ""]


@pytest.fixture(scope="module")
def landed(spark):
    strange = [*HEAD_C[:4], "Colour of gate", *HEAD_C[4:]]
    rows = (sheet(1, "Latest inspections", HEAD_C, [data(1, "11"), data(2, "12"), data(2, "12")])
            + sheet(2, "Latest inspections", strange, [[*data(3, "13")[:4], "red", *data(3, "13")[4:]]])
            + sheet(2, "Most recent inspections", HEAD_C, [data(4, "14")]) + [(1, "Notes", 1, ["x"])])
    files = manifest(spark, [(1, "a.xlsx", D(2020, 1, 1), ["Latest inspections"]), (2, "b.xlsx", D(2020, 2, 1), ["Latest inspections"])])
    return sheets(spark, rows), files


def test_a_workbook_with_an_unknown_column_is_set_aside_whole(spark, landed, tmp_path):
    got = admission.admit(ReleaseLayouts(*landed), f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect())) == [
        (1, "Latest inspections", True, [], 3), (2, "Latest inspections", False, ["colour_of_gate"], 1), (2, "Most recent inspections", False, [], 1)]
    assert sorted(r.urn for r in spark.read.parquet(f"{tmp_path}/in").collect()) == [1, 2, 2]
    refused = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(str, refused.collect())) == sorted(map(str, landed[0].where("file_id = 2").collect()))


def test_naming_the_column_admits_the_workbook(spark, landed, tmp_path):
    layouts = ReleaseLayouts(*landed, also_excluded=("colour_of_gate",))
    assert all(r.admitted and not r.unmapped_columns for r in admission.admit(layouts, f"{tmp_path}/in", f"{tmp_path}/out").collect())
    assert sorted(r.urn for r in spark.read.parquet(f"{tmp_path}/in").collect()) == [1, 2, 2, 3, 4]
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_equal_scores_go_by_sheet_before_row(spark):
    first, second = "Most recent inspections", "Latest inspections"
    rows = sheet(1, first, HEAD_C, [data(9, "1"), data(5, "77", grade="3")]) + sheet(1, second, HEAD_C, [data(5, "77", grade="1")])
    files = manifest(spark, [(1, "a.xlsx", D(2020, 1, 1), [first, second])])
    clean = clean_inspections(ReleaseLayouts(sheets(spark, rows), files))
    assert [r.overall_effectiveness for r in clean.where("urn = 5").collect()] == [3]


def test_extracts_are_read_by_header_and_keep_their_text(spark, tmp_path):
    path = dated_snapshot(str(tmp_path), "register", D(2026, 1, 31))
    assert path.endswith("/register20260131.csv")
    wide = ("Extra,EstablishmentStatus (name),URN,EstablishmentName,OpenDate,CloseDate,ReasonEstablishmentClosed (code),ReasonEstablishmentOpened (code),"
            "EstablishmentTypeGroup (name),PhaseOfEducation (name),TypeOfEstablishment (name),EstablishmentStatus (code),StatutoryLowAge,StatutoryHighAge\n")
    with open(path, "w", encoding="utf-8") as f:
        f.write(wide + 'x,Open,7,"École ""A"",\r\nupper\nsite",01-02-2003,,1,,G,P,T,2,3,11\ny,,8,,,,,,,,,,,\n')
    a, b = read_register_csv(spark, path).orderBy("_ord").collect()
    assert (a.urn, a.establishment_name, a.establishment_status_name, a.statutory_high_age) == (7, 'École "A",\r\nupper\nsite', "Open", 11)
    assert (b.urn, b.establishment_name, b.establishment_status_name, b.statutory_high_age) == (8, None, "", None)
    with pytest.raises(ValueError, match="link_urn"):
        read_csv_snapshot(spark, path, ("urn", "link_urn"))


HISTORY = ("urn long, inspection_id string, publication_date date, overall_effectiveness int, history_order int, inspection_urn long")


def test_listed_inspections_are_compared_with_those_in_force(spark):
    history = spark.createDataFrame([
        (1, "c", D(2020, 3, 31), 2, 1, 1), (1, "b", D(2020, 1, 31), 2, 2, 1), (1, "a", D(2020, 1, 31), 2, 3, 1), (2, "x", None, 2, 1, 2)], HISTORY)
    listed = [(m, u, i) for m, u, i in [(1, 1, "b"), (1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (3, 2, "x"), (3, 5, "q")]]
    table = spark.createDataFrame([(D(2020, m, 1), u, i) for m, u, i in listed], "release_month date, urn long, inspection_id string")
    got = {r.release_month.month: tuple(r)[1:] for r in followups.agreement(table, history).collect()}
    assert got == {1: (2, 1, 1, 0), 2: (1, 1, 0, 0), 3: (3, 1, 0, 2)}


def test_changes_between_two_histories(spark):
    before = spark.createDataFrame([(1, "a", D(2020, 1, 1), 2, 1, 1), (1, "b", None, None, 2, 1), (None, "n", None, 1, 1, None), (2, "w", None, 3, 1, 2),
                                    (3, "o", None, 1, 1, 3)], HISTORY)
    after = spark.createDataFrame([(1, "a", D(2020, 1, 1), 3, 2, 1), (1, "b", None, None, 1, 1), (None, "n", None, 1, 1, None), (3, "new", None, 4, 1, 3),
                                   (3, "o", None, 1, 2, 3), (3, "o", None, 2, 3, 3)], HISTORY)
    assert sorted(map(tuple, followups.changed_inspections(before, after).collect())) == [
        (1, "a", "restated", 2, 3), (2, "w", "withdrawn", 3, None), (3, "new", "added", None, 4)]
    assert followups.changed_inspections(after, after).isEmpty()


def test_runs_below_good(spark):
    grades = {1: [3, None, 4, 2, 3], 2: [2, 4], 3: [4, 9, 3], 4: [None, 9], 5: [3]}
    history = spark.createDataFrame([(u, f"{u}{i}", None if u == 5 else D(2020 - i, 1, 1), g, i + 1, u)
                                     for u, gs in grades.items() for i, g in enumerate(gs)], HISTORY)
    assert sorted(map(tuple, followups.below_good(history).collect())) == [(1, 2, D(2018, 1, 1), 3, True), (3, 2, D(2018, 1, 1), 4, False)]


def test_stated_schools_are_compared_with_the_attributed_ones(spark):
    rows = [(1, "a", 1, 1), (2, "b", 1, 1), (2, "c", 1, 2), (3, "d", 1, 1), (3, "e", 9, None), (4, "f", None, 4)]
    attributed = spark.createDataFrame(rows, "urn long, inspection_id string, urn_at_time_of_inspection long, inspection_urn long")
    closure = spark.createDataFrame([(2, 1)], "URN long, LinkURN long")
    assert sorted(map(tuple, followups.origin_disagreements(attributed, closure).collect()), key=str) == [
        (2, "c", 1, 2, False, True), (3, "d", 1, 1, True, False), (3, "e", 9, None, False, False)]


def test_a_label_is_recorded_once(spark, tmp_path):
    published = spark.createDataFrame([("old",), ("old",)], "label string")
    path = f"{tmp_path}/record"
    for label in ("old", None, "new", "new", "old", "newer"):
        releases.record_label(spark.createDataFrame([(label,)], "label string"), published, path)
    assert sorted(r.label for r in spark.read.parquet(path).collect()) == ["new", "newer"]
