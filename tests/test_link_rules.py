"""Hand-worked cases for each successor-link rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import link, links, register, school
from lineagebook.operators import links as L
from lineagebook.plans.links import successor_edges


def pairs(df):
    return sorted((r["urn"], r["link_urn"]) for r in df.select("urn", "link_urn").collect())


def enriched(spark, link_rows, schools):
    rec = L.reconcile_links(L.conform_links(links(spark, link_rows)))
    return L.enrich_links(rec, L.conform_register(register(spark, schools)))


def test_conform_links_dates(spark):
    rows = [link(1, 2, date=d) for d in ("01-09-2015", "1-9-2015", "31-02-2015", "", None, "01-09-2015x",
                                          "2015-09-01")]
    got = [r["link_established_date"] for r in L.conform_links(links(spark, rows)).collect()]
    assert got == [dt.date(2015, 9, 1), dt.date(2015, 9, 1), None, None, None, None, None]


def test_predecessor_statements_are_flipped_case_sensitively(spark):
    rows = [link(5, 4, "Predecessor"), link(6, 4, "predecessor"), link(7, 4, "Successor")]
    got = L.flip_predecessor_links(L.conform_links(links(spark, rows))).collect()
    assert [(r["predecessor_urn"], r["successor_urn"]) for r in got] == [(4, 5)]


def test_reconcile_joins_on_old_school_only(spark):
    # A=1 states Succ -> B=2; C=3 states Pred A: only A -> B survives, carrying C's type.
    rows = [link(1, 2, "Successor"), link(3, 1, "Predecessor")]
    got = L.reconcile_links(L.conform_links(links(spark, rows))).collect()
    assert [(r["urn"], r["link_urn"], r["link_type"], r["predecessor_link_type"]) for r in got] == [
        (1, 2, "Successor", "Predecessor")]


def test_reconcile_keeps_first_of_repeated_pairs(spark):
    rows = [link(1, 2, "Successor - x"), link(1, 2, "Successor - y"), link(2, 1, "Predecessor")]
    got = L.reconcile_links(L.conform_links(links(spark, rows))).collect()
    assert [(r["urn"], r["link_urn"], r["link_type"]) for r in got] == [(1, 2, "Successor - x")]


def test_reconcile_equals_the_full_join_of_all_statements(spark):
    rows = [link(*r) for r in [
        (1, 2, "Successor"), (1, None, "Successor"), (1, 3, "Successor"), (1, None, "Successor 2"), (2, 1, "Predecessor"),
        (4, 1, "Predecessor 2"), (None, 5, "Successor"), (6, None, "Predecessor"), (7, 8, "Predecessor"), (9, None, "Successor")]]
    typed = L.conform_links(links(spark, rows)).orderBy("_ord").collect()
    flipped = [(r["link_urn"], r["urn"], r["link_type"]) for r in typed if "Pred" in r["link_type"]]
    joined, used = [], set()
    for r in (r for r in typed if "Succ" in r["link_type"]):
        matches = [p for p in flipped if r["urn"] is not None and p[0] == r["urn"]]
        used.update(matches)
        for old, new, kind in matches or [(None, None, None)]:
            joined.append((r["urn"], new if r["link_urn"] is None else r["link_urn"], r["link_type"], kind))
    joined += [(old, new, None, kind) for old, new, kind in flipped if (old, new, kind) not in used]
    want = {}
    for row in joined:
        want.setdefault(row[:2], row)
    got = L.reconcile_links(L.conform_links(links(spark, rows))).select(*L.LINK_COLUMNS).collect()
    assert {tuple(r) for r in got} == set(want.values()) and len(got) == len(want)


def test_unmatched_predecessor_gives_pair(spark):
    rows = [link(9, 8, "Predecessor")]
    got = L.reconcile_links(L.conform_links(links(spark, rows))).collect()
    assert [(r["urn"], r["link_urn"], r["link_type"]) for r in got] == [(8, 9, None)]


def test_status_rule(spark):
    schools = [school(1, status="Open"), school(2, status="Open, but proposed to close"), school(3, status=""),
               school(10, status="Open"), school(11, status="Proposed to open")]
    rows = [link(1, 10), link(2, 10), link(3, 10), link(4, 10), link(2, 11)]
    got = pairs(L.filter_link_status(enriched(spark, rows, schools)))
    assert got == [(2, 10), (3, 10)]


def test_amalgamation_gap(spark):
    # 2020 is a leap year: 2020-12-31 is 365 days after 2020-01-01 and 2021-01-01 is 366.
    schools = [school(1, close_date="31-12-2020"), school(2, close_date="01-01-2021"), school(3),
               school(10, open_date="01-01-2020", status="Open")]
    rows = [link(1, 10), link(2, 10), link(3, 10)]
    got = pairs(L.drop_amalgamations(enriched(spark, rows, schools)))
    assert got == [(1, 10), (3, 10)]


def test_link_type_words(spark):
    schools = [school(1), school(2), school(3), school(10, status="Open")]
    rows = [link(1, 10, "Successor - Merged"), link(2, 10, "Successor - split school"), link(3, 10, "Successor")]
    assert pairs(L.drop_link_types(enriched(spark, rows, schools))) == [(3, 10)]


def test_reason_codes(spark):
    schools = [school(1, closed_reason=1), school(2, closed_reason=2), school(3),
               school(10, status="Open")]
    rows = [link(1, 10), link(2, 10), link(3, 10)]
    assert pairs(L.drop_reason_codes(enriched(spark, rows, schools))) == [(2, 10), (3, 10)]


def test_degree_rules_do_not_commute(spark):
    # A -> B, A -> C, D -> C: the split drops both edges of A, so D -> C survives.
    schools = [school(1), school(4), school(2, status="Open"), school(3, status="Open")]
    rows = [link(1, 2), link(1, 3), link(4, 3)]
    edges = successor_edges(links(spark, rows), register(spark, schools))
    assert pairs(edges) == [(4, 3)]


def test_self_link_counts_towards_degree(spark):
    schools = [school(1), school(2, status="Open")]
    rows = [link(1, 1), link(1, 2)]
    assert pairs(successor_edges(links(spark, rows), register(spark, schools))) == []


def test_age_range_rule(spark):
    schools = [school(1, phase="Primary", high=7), school(2, phase="Primary", high=None),
               school(10, status="Open", high=11), school(11, status="Open", high=11)]
    rows = [link(1, 10), link(2, 11)]
    assert pairs(L.drop_age_range_changes(enriched(spark, rows, schools))) == [(2, 11)]


def test_name_merge_rule(spark):
    schools = [school(1, "Oak Infant"), school(2, "Oak Infant and Junior"), school(3, "Oak Infant"),
               school(4, None), school(10, "Oak Primary", status="Open"), school(11, "Oak Primary", status="Open"),
               school(12, "Oak Primary First", status="Open"), school(13, "Oak Primary", status="Open")]
    rows = [link(1, 10), link(2, 11), link(3, 12), link(4, 13)]
    assert pairs(L.drop_name_merges(enriched(spark, rows, schools))) == [(2, 11), (3, 12), (4, 13)]


def test_edges_have_degree_at_most_one(spark, sf001):
    from lineagebook.plans.links import build_successor_links
    edges = build_successor_links(spark, sf001)
    assert edges.groupBy("urn").count().where(F.col("count") > 1).count() == 0
    assert edges.groupBy("link_urn").count().where(F.col("count") > 1).count() == 0
