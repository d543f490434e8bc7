"""Panels for analysts and the provenance of history rows, on hand-worked rows. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import HEAD_C, link, links, manifest, register, school, sheet, sheets
from lineagebook.operators.links import conform_links, conform_register
from lineagebook.operators.schema import ReleaseLayouts
from lineagebook.plans import panels, provenance
from lineagebook.plans.inspections import clean_inspections
from lineagebook.plans.links import last_stage_reached

D = dt.date
HISTORY = ("urn long, inspection_id string, inspection_date date, publication_date date, overall_effectiveness int, history_order int, "
           "inspection_urn long")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_schools_are_in_the_panel_while_open(spark):
    reg = conform_register(register(spark, [
        school(1, status="Open"), school(2, status="Closed", open_date="02-09-2018", close_date="01-09-2020"),
        school(3, status="Closed"), school(4, status="Proposed to open"), school(5, status=None, close_date="02-09-2018")]))
    got = {(r.urn, r.academic_year) for r in panels.open_school_years(reg, 2018, 2020).collect()}
    assert got == {(1, 2018), (1, 2019), (1, 2020), (2, 2019), (5, 2018)}


def test_the_panel_takes_the_rating_in_force_and_counts_own_inspections(spark):
    history = spark.createDataFrame([
        (1, "c", D(2019, 8, 31), D(2019, 9, 2), 1, 1, 1), (1, "b", D(2018, 9, 1), D(2018, 9, 1), 2, 2, 1),
        (1, "a", D(2018, 9, 1), D(2018, 9, 1), 4, 3, 9), (1, "u", D(2019, 1, 1), None, 4, 4, 1)], HISTORY)
    reg = conform_register(register(spark, [school(1, status="Open"), school(2, status="Open")]))
    got = panels.year_panel(history, reg, 2017, 2019)
    assert rows(got) == rows(spark.createDataFrame([
        (1, 2017, None, None, None, None, 0), (1, 2018, "b", 1, D(2018, 9, 1), 2, 3), (1, 2019, "b", 1, D(2018, 9, 1), 2, 0),
        *[(2, y, None, None, None, None, 0) for y in (2017, 2018, 2019)]],
        "urn long, academic_year int, inspection_id string, inspection_urn long, publication_date date, overall_effectiveness int, n long"))
    wider = panels.year_panel(history, reg, 2010, 2024)
    assert set(rows(got)) <= set(rows(wider))


def test_spells_below_good_end_at_the_next_good_row(spark):
    day = lambda n: D(2020, 1, 1) + dt.timedelta(n)
    graded = {1: [(0, 3), (10, 4), (20, None), (30, 2), (40, 1), (50, 3)],  # 30 days, then open to the last day: 50
              2: [(0, 4), (30, 1)], 3: [(5, 3)], 4: [(7, 3)], 5: [(0, 2), (100, 9)]}
    history = spark.createDataFrame([
        (u, f"{u}-{n}", None, day(n), g, len(of) - i, u) for u, of in graded.items() for i, (n, g) in enumerate(of)], HISTORY)
    schools = spark.createDataFrame([(u, c, "Primary") for u, c in [(1, None), (2, None), (3, day(15)), (4, day(1)), (5, None)]],
                                    "urn long, close_date date, phase_of_education string")
    spells = panels.spells_below_good(history, schools, day(100))
    assert rows(spells) == rows(spark.createDataFrame(
        [("Primary", True, 30), ("Primary", True, 30), ("Primary", False, 50), ("Primary", False, 10), ("Primary", False, 93)], "p string, r boolean, d int"))
    assert rows(panels.survival(spells)) == [("Primary", 30, 4, 2, 0.5)]


def test_survival_multiplies_over_lengths(spark):
    spells = spark.createDataFrame([("P", d, r) for d, r in [(1, True), (2, True), (2, False), (3, False), (4, True)]] + [("Q", 1, False)],
                                   "phase_of_education string, days int, recovered boolean")
    got = panels.survival(spells).orderBy("days").collect()
    assert [(r.days, r.n_at_risk, r.n_recovered, round(r.share_below_good, 9)) for r in got] == [(1, 5, 1, 0.8), (2, 4, 1, 0.6), (4, 1, 1, 0.0)]


def test_grades_across_a_succession(spark):
    own = spark.createDataFrame([
        (1, 3, D(2010, 1, 1)), (1, 2, D(2012, 1, 1)), (1, 9, D(2013, 1, 1)), (2, 1, D(2015, 1, 1)), (2, 4, D(2016, 1, 1)), (3, 1, None), (4, 4, D(2001, 1, 1))],
        "urn long, overall_effectiveness int, inspection_date date")
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 1)], "urn long, link_urn long")
    assert rows(panels.grade_changes(edges, own)) == [
        (1, 2, 2, D(2012, 1, 1), 1, D(2015, 1, 1), "better"), (2, 3, 4, D(2016, 1, 1), None, None, None),
        (4, 1, 4, D(2001, 1, 1), 3, D(2010, 1, 1), "better")]


def test_versions_of_an_inspection(spark):
    stated = [("i", 1, 9, 1, 2, None), ("i", 1, 3, 2, 4, None), ("i", 2, 3, 1, 2, None), ("i", 4, 3, 1, 3, None), ("i", 5, 3, 1, 2, None), ("i", 5, 3, 2, 2, "SM"),
              ("j", 1, 1, 1, None, None), ("j", 2, 1, 1, None, None)]
    listed = spark.createDataFrame([(7, i, D(2020, m, 1), dt.datetime(2021, 1, p), o, None, g, c) for i, m, p, o, g, c in stated],
                                   "urn long, inspection_id string, release_month date, published_at timestamp, _ord int, publication_date date, "
                                   "overall_effectiveness int, category string")
    m = lambda n: D(2020, n, 1)
    assert sorted(map(tuple, provenance.versions(listed).collect()), key=lambda r: r[1:3]) == [
        (7, "i", 1, m(1), m(2), None, 2, None), (7, "i", 2, m(4), m(4), None, 3, None), (7, "i", 3, m(5), m(5), None, 2, "SM"),
        (7, "j", 1, m(1), m(2), None, None, None)]


def test_schools_that_closed_first_on_one_day_are_tied(spark):
    reg = conform_register(register(spark, [school(u, close_date=c) for u, c in [
        (1, "01-01-2010"), (2, "01-01-2010"), (3, "01-01-2011"), (4, "01-01-2011"), (5, None), (6, None)]]))
    listing = {"tie": [2, 1, 3, 5, 99, None], "later tie": [1, 3, 4], "open": [5, 6], "one": [1]}
    clean = spark.createDataFrame([(u, i) for i, us in listing.items() for u in us], "urn long, inspection_id string")
    assert rows(provenance.tied_origins(clean, reg)) == [("tie", D(2010, 1, 1), [1, 2], 5)]


def test_leftovers_are_explained_by_the_rule_that_dropped_the_link(spark):
    stated = links(spark, [link(1, 2), link(2, 1, "Predecessor"), link(1, 2), link(3, 4, "Successor - merged"), link(5, 6), link(5, 7),
                           link(8, 10, "Predecessor"), link(8, 9, "Successor"), link(11, 8, "Predecessor")])
    reg = register(spark, [school(u, status="Closed" if u in (1, 3, 5, 10) else "Open") for u in range(1, 12)])
    listed = [(2, "graded", 1, 3), (2, "ungraded", 1, None), (4, "merged", 3, 2), (6, "split", 5, 2), (11, "no longer open", 8, 2), (9, "apart", 1, 2), (9, "none", None, 2)]
    own = [(o, i, o, g) for _, i, o, g in listed if o]
    attributed = spark.createDataFrame([(u, i, o, g) for u, i, o, g in listed] + own, "urn long, inspection_id string, inspection_urn long, overall_effectiveness int")
    closure = spark.createDataFrame([(2, 1, 1)], "URN long, LinkURN long, Level int")
    got = provenance.explained(attributed, closure, conform_links(stated), last_stage_reached(stated, reg))
    assert rows(got.select("inspection_id", "urn", "reason", "dropped_by")) == [
        ("apart", 9, "no_direct_link", None), ("merged", 4, "link_dropped", "drop_link_types"), ("no longer open", 11, "link_dropped", "reconcile_links"),
        ("none", 9, "no_origin", None), ("split", 6, "link_dropped", "drop_splits"),
        ("ungraded", 1, "no_grade", None), ("ungraded", 2, "no_grade", None)]


def test_workbooks_missing_from_the_manifest_come_last(spark):
    row = lambda grade: [["5", "9", "77", "Type", "2020-01-01", "2020-01-01", grade, "", "9", "9", "2", "2", "2", "2", "Yes", "", ""]]
    landed = sheets(spark, sheet(1, "Latest inspections", HEAD_C, row("3")) + sheet(2, "Latest inspections", HEAD_C, row("1")))
    files = manifest(spark, [(2, "z.xlsx", D(2020, 1, 1), ["Latest inspections"])])
    assert clean_inspections(ReleaseLayouts(landed, files)).select(F.col("overall_effectiveness")).first()[0] == 1
