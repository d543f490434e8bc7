"""Changes between extracts, and ratings as periods."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import link, links, register, school
from lineagebook.plans import reports
from lineagebook.plans.links import changes_between, lineage_members


def test_a_new_link_adds_edges_pairs_and_a_current_school(spark):
    schools = register(spark, [school(1), school(2), school(3, status="Open")])
    before = lineage_members(links(spark, [link(1, 2)]), schools)
    after = lineage_members(links(spark, [link(1, 2), link(2, 3)]), schools)
    rows = {tuple(r) for r in changes_between(before, after).collect()}
    assert ("edge", 2, 3, "added", None) in rows and ("edge", 1, 2, "added", None) not in rows
    assert {r[1:3] for r in rows if r[0] == "pair"} == {(3, 2), (3, 1)}
    assert {r[1:4] for r in rows if r[0] == "current" and r[1] == 1} == {(1, 2, "removed"), (1, 3, "added")}
    assert changes_between(after, after).isEmpty()
    assert {(*r[:3], {"added": "removed", "removed": "added"}[r[3]], r[4]) for r in rows} == {
        tuple(r) for r in changes_between(after, before).collect()}


def test_periods_agree_with_the_rating_on_any_date(spark, data_dir):
    root, day = os.path.join(data_dir, "sf0.001"), dt.date(2019, 6, 30)
    periods = reports.rating_validity_intervals(spark, root)
    on = periods.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    want = reports.rating_as_of(spark, root, day)
    pick = lambda df: sorted(map(tuple, df.select("urn", "inspection_id", "overall_effectiveness").collect()), key=str)
    assert pick(on) == pick(want) != []
