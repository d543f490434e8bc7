"""Lineage and history: long chains, cycles, and a worked end-to-end case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import link, links, register, school
from lineagebook import config
from lineagebook.operators import lineage as G
from lineagebook.operators.links import conform_register
from lineagebook.plans.history import history_from
from lineagebook.plans.inspections import CLEAN_COLUMNS
from lineagebook.plans.links import successor_edges


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "urn bigint, link_urn bigint")


def test_chain_of_nine_levels(spark):
    chain = edges_df(spark, [(i, i + 1) for i in range(1, 9)])
    got = G.predecessor_closure(chain).collect()
    assert len(got) == 36
    by_hops = {}
    for r in got:
        assert r["hops"] == r["URN"] - r["LinkURN"]
        by_hops.setdefault(r["hops"], set()).add(r["Level"])
    assert {h: lv.pop() for h, lv in by_hops.items()} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 4, 6: 4, 7: 4, 8: 4}


def test_chain_pairs_are_quadratic(spark):
    n = 40
    chain = edges_df(spark, [(i, i + 1) for i in range(n - 1)])
    closure = G.predecessor_closure(chain)
    assert closure.count() == n * (n - 1) // 2
    assert closure.select("URN", "LinkURN").distinct().count() == n * (n - 1) // 2


def test_cycle_fails_with_school_named(spark):
    with pytest.raises(G.CycleError, match="cycle"):
        G.predecessor_closure(edges_df(spark, [(1, 2), (2, 1)]))
    with pytest.raises(G.CycleError):
        G.predecessor_closure(edges_df(spark, [(10, 11), (11, 12), (12, 13), (13, 10), (20, 21)]))


def test_chain_ends_agree_with_the_closure_and_find_cycles(spark):
    chains = edges_df(spark, [(i, i + 1) for i in range(1, 12)] + [(21, 20), (30, 25)])
    far = {}
    for r in G.predecessor_closure(chains).collect():
        far[r["LinkURN"]] = max(far.get(r["LinkURN"], (0, 0)), (r["hops"], r["URN"]))
    assert {r["urn"]: (r["hops"], r["end"]) for r in G.chain_ends(chains).collect()} == far
    for loop in ([(10, 11), (11, 12), (12, 10), (20, 21)], [(5, 5)]):
        with pytest.raises(G.CycleError, match="cycle"):
            G.chain_ends(edges_df(spark, loop))


def test_current_id_is_idempotent(spark):
    chain = edges_df(spark, [(1, 2), (2, 3), (3, 4), (7, 8)])
    reg = spark.createDataFrame([(i, "Closed") for i in (1, 2, 3, 4, 7, 8, 9)] + [(5, "Proposed to open")],
                                "urn bigint, establishment_status string")
    ends = G.chain_ends(chain)
    current = {r["urn"]: (r["current_urn"], r["number_of_links"]) for r in G.resolve_current_id(reg, ends).collect()}
    assert current == {1: (4, 3), 2: (4, 2), 3: (4, 1), 4: (4, 0), 7: (8, 1), 8: (8, 0), 9: (9, 0)}
    for urn, (cur, _) in current.items():
        assert current[cur] == (cur, 0)


def test_rounds_with_repeats(spark):
    chain = edges_df(spark, [(i, i + 1) for i in range(1, 9)])
    rows = G.closure_rounds_with_repeats(chain).collect()
    counts = {}
    for r in rows:
        counts[(r["URN"], r["LinkURN"], r["Level"])] = counts.get((r["URN"], r["LinkURN"], r["Level"]), 0) + 1
    assert {(u, a) for u, a, _ in counts} == {(u, a) for u in range(2, 10) for a in range(1, u)}
    assert all(c == 1 for (u, a, _), c in counts.items() if u - a <= 4)
    assert any(c > 1 for (u, a, _), c in counts.items() if u - a >= 5)


# The worked case: three schools in a chain, two that merged, one proposed. All made up.
SCHOOLS = [
    school(1, "Alder School", "Closed", "01-01-1990", "31-08-2010"),
    school(2, "Alder Academy", "Closed", "01-09-2010", "31-08-2015"),
    school(3, "Alder College", "Open", "01-09-2015", None),
    school(4, "Birch School", "Closed", "01-01-1990", "31-08-2012"),
    school(5, "Cedar School", "Closed", "01-01-1990", "31-08-2012"),
    school(6, "Dale Academy", "Open", "01-09-2012", None),
    school(7, "Elm School", "Proposed to open", None, None),
]
LINKS = [link(1, 2, "Successor"), link(3, 2, "Predecessor"), link(4, 6, "Successor"), link(5, 6, "Successor")]
INSPECTIONS = [  # urn, id, publication date, overall grade, in input order
    (1, "ITS1", dt.date(2009, 6, 1), 3), (2, "ITS1", dt.date(2009, 6, 1), 4),
    (2, "ITS2", dt.date(2014, 3, 1), 2), (3, "ITS3", dt.date(2019, 10, 1), None),
    (4, "ITS4", dt.date(2011, 5, 1), 1), (6, "ITS4", dt.date(2011, 5, 1), 1),
    (4, "ITS5", dt.date(2012, 2, 1), 2), (5, "ITS5", dt.date(2012, 2, 1), 2),
]


def clean_table(spark):
    types = dict(config.RELEASE_COLUMNS)
    renames = dict(config.AT_TIME_RENAMES)
    rows = spark.createDataFrame([r + (i,) for i, r in enumerate(INSPECTIONS)],
                                 "urn bigint, inspection_id string, publication_date date, "
                                 "overall_effectiveness int, _i long")
    cols = []
    for name, dtype in config.RELEASE_COLUMNS:
        out = renames.get(name, name)
        cols.append(F.col(out) if out in rows.columns else F.lit(None).cast(types[name]).alias(out))
    return rows.select(*cols, F.lit(None).cast("int").alias("rating_sum"),
                       F.struct(F.col("_i").alias("row")).alias("_ord")).select(*CLEAN_COLUMNS, "rating_sum", "_ord")


def test_worked_history(spark):
    reg_raw = register(spark, SCHOOLS)
    edges = successor_edges(links(spark, LINKS), reg_raw)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2), (2, 3)]
    closure = G.predecessor_closure(edges)
    assert sorted((r["URN"], r["LinkURN"], r["Level"]) for r in closure.collect()) == [(2, 1, 1), (3, 1, 2), (3, 2, 1)]
    reg = conform_register(reg_raw)
    current = sorted(tuple(r) for r in G.resolve_current_id(reg, G.chain_ends(edges)).collect())
    assert current == [(1, 3, 2), (2, 3, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)]
    hist = history_from(clean_table(spark), closure, reg)
    got = sorted((r["urn"], r["history_order"], r["inspection_urn"], r["inspection_id"], r["overall_effectiveness"])
                 for r in hist.collect())
    assert got == [
        (1, 1, 1, "ITS1", 3),
        (2, 1, 2, "ITS2", 2), (2, 2, 1, "ITS1", 3),
        (3, 1, 3, "ITS3", None), (3, 2, 3, "ITS3", None), (3, 3, 2, "ITS2", 2), (3, 4, 1, "ITS1", 3),
        (4, 1, None, "ITS5", 2), (4, 2, 4, "ITS4", 1),
        (5, 1, None, "ITS5", 2),
        (6, 1, 4, "ITS4", 1),
    ]


def test_all_null_close_dates_pick_first_row(spark):
    from lineagebook.operators.history import attach_origin
    reg = spark.createDataFrame([(1, None), (2, None)], "urn bigint, close_date date")
    clean = spark.createDataFrame([(2, "ITS9", (0,)), (1, "ITS9", (1,))],
                                  "urn bigint, inspection_id string, _ord struct<row:int>")
    got = {r["urn"]: r["inspection_urn"] for r in attach_origin(clean, reg).collect()}
    assert got == {1: 2, 2: 2}
