"""Jobs over a folder of small landed tables, with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import HEAD_A, link, links, manifest, register, school, sheet, sheets
from lineagebook.plans import history, releases, reports

JANUARY, FEBRUARY = dt.date(2016, 1, 1), dt.date(2016, 2, 1)


def row(urn, inspection, date, grade):
    return [urn, "8001", "Oak", inspection, "Section 5 inspection", date, grade, "", "2", "2", "2", "2", "2", "2"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two monthly releases: the second changes a grade, adds an inspection and has a bad row."""
    root = str(tmp_path_factory.mktemp("landed"))
    name = "School level data"
    tables = {
        "sheet_rows": sheets(spark, sheet(1, name, HEAD_A, [
            row("100", "10000001", "42000", "2"), row("101", "NULL", "soon", "1")]) + sheet(2, name, HEAD_A, [
                row("100", "10000001", "42000", "3"), row("x9", "10000003", "42001", "good"),
                row("100", "10000005", "42300", "1")]) + sheet(2, "Notes", ["Note"], [["see above"]])),
        "release_files": manifest(spark, [(1, "jan.xlsx", JANUARY, [name]), (2, "feb.xlsx", FEBRUARY, [name, "Notes"])]),
        "school_links": links(spark, [link(100, 300)]).drop("_ord"),
        "school_register": register(spark, [
            school(100, "Oak", "Closed", close_date="31-12-2015"), school(101, "Ash", "Open", "01-09-2001"),
            school(200, "Elm", "Open"), school(201, "Fir", "Closed"), school(300, "Oak Academy", "Open", "01-01-2016")]),
    }
    for table, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_data_sheets_are_read_cell_by_cell(spark, landed):
    assert rows(releases.select_data_sheets(spark, landed), "file_id", "sheet_name") == [
        (1, "School level data"), (2, "School level data")]
    cells = releases.read_sheets(spark, landed)
    assert cells.count() == 5 * len(HEAD_A)
    second = {r["header"]: r["value"] for r in cells.where("file_id = 1 and row_number = 4").collect()}
    assert second["URN"] == "101" and second["Inspection end date"] == "soon"
    assert second["Inspection number of latest full inspection"] is None and second["Category"] is None


def test_columns_are_counted_by_sheet(spark, landed):
    assert releases.column_inventory(spark, landed).count() == 2 * len(HEAD_A)
    assert dict(rows(releases.column_frequency(spark, landed)))["urn"] == 2
    assert releases.unmapped_columns_report(spark, landed).isEmpty()


def test_grades_by_release(spark, landed):
    assert rows(reports.grade_distribution_by_release(spark, landed)) == [
        (JANUARY, 1, 1), (JANUARY, 2, 1), (FEBRUARY, 1, 1), (FEBRUARY, 3, 1), (FEBRUARY, None, 0)]
    assert rows(reports.republished_grade_changes(spark, landed)) == [(100, "ITS10000001", 2, 2, 3)]


def test_bad_rows_are_set_aside_with_their_reasons(spark, landed):
    assert rows(reports.quarantine_bad_rows(spark, landed), "file_id", "row_number", "reasons") == [
        (1, 4, ["bad_date", "missing_inspection_id"]), (2, 4, ["bad_grade", "bad_urn"])]


def test_open_schools_without_inspections(spark, landed):
    # The academy inherits its predecessor's inspections; the row of school 101 has no inspection number.
    assert rows(reports.schools_never_inspected(spark, landed)) == [(101, "Ash", dt.date(2001, 9, 1)), (200, "Elm", None)]


def test_latest_inspection_is_the_first_row_of_the_history(spark, landed):
    latest = history.latest_inspection_per_school(spark, landed)
    got = {r["urn"]: (r["inspection_id"], r["overall_effectiveness"]) for r in latest.collect()}
    assert got[100] == got[300] == ("ITS10000005", 1)
    first = history.build_history(spark, landed).where("history_order = 1").select(latest.columns)
    assert latest.exceptAll(first).isEmpty() and first.exceptAll(latest).isEmpty()
