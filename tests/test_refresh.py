"""A stored history that follows the links extract."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lineagebook.operators import history as A
from lineagebook.operators import lineage as G
from lineagebook.plans import history, refresh
from lineagebook.plans.inspections import CLEAN_COLUMNS
from lineagebook.sources import store as stores
from lineagebook.sources.store import Change, TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def schools(spark):
    """Thirty schools with made-up inspections: some of their own, some that two schools list."""
    r = random.Random(12)
    listed = [(u, f"ITS{u}{i}", dt.date(2010 + i, 1 + u % 12, 1)) for u in range(1, 31) for i in range(r.randint(0, 3))]
    listed += [(u + 1, i, d) for u, i, d in listed if u % 5 == 0 and u < 30]
    clean = spark.createDataFrame([(*x, r.randint(1, 4), n) for n, x in enumerate(listed)],
                                  "urn long, inspection_id string, publication_date date, overall_effectiveness int, n long")
    missing = [F.lit(None).cast("int").alias(c) for c in CLEAN_COLUMNS if c not in clean.columns]
    clean = clean.select("*", *missing, F.struct("n").alias("_ord")).drop("n")
    register = spark.createDataFrame([(u, dt.date(2012, 1, 1) if u % 3 else None, 2) for u in range(1, 31)],
                                     "urn long, close_date date, establishment_status_code int")
    return clean, register


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "urn long, link_urn long")


def test_refreshed_history_equals_a_rebuild_and_touches_only_changed_schools(spark, schools, tmp_path):
    clean, register = schools
    before = edges(spark, [(1, 2), (2, 3), (3, 4), (5, 6), (10, 11), (11, 12), (20, 21)])
    after = edges(spark, [(1, 2), (3, 4), (4, 5), (5, 6), (10, 11), (11, 12), (21, 20), (25, 26)])
    built = {n: A.history_projection(history.history_from(clean, G.predecessor_closure(e), register)) for n, e in (("b", before), ("a", after))}
    store = TableStore(spark, str(tmp_path))
    refresh.start_history(store, clean, register, G.predecessor_closure(before))
    there = refresh.refresh_from_links(store, clean, register, after)
    assert rows(store.read("history")) == rows(built["a"])
    assert rows(store.read("pairs")) == rows(G.predecessor_closure(after))
    assert {r.urn for r in there.collect()} == {3, 4, 5, 6, 20, 21, 26}
    for r in there.collect():
        ids = [{x.inspection_id for x in built[n].where(F.col("urn") == r.urn).collect()} for n in "ba"]
        assert (r.n_gained, r.n_lost) == (len(ids[1] - ids[0]), len(ids[0] - ids[1]))
        assert (r.rows_before, r.rows_after) == tuple(built[n].where(F.col("urn") == r.urn).count() for n in "ba")
    assert refresh.refresh_from_links(store, clean, register, after).isEmpty()
    back = refresh.refresh_from_links(store, clean, register, before)
    assert rows(store.read("history")) == rows(built["b"])
    assert rows(back) == rows(there.select("urn", "rows_after", "rows_before", "n_lost", "n_gained"))


def test_a_cycle_leaves_the_stored_history_alone(spark, schools, tmp_path):
    clean, register = schools
    store = TableStore(spark, str(tmp_path))
    refresh.start_history(store, clean, register, G.predecessor_closure(edges(spark, [(1, 2), (2, 3)])))
    was = rows(store.read("history"))
    with pytest.raises(G.CycleError, match="[123]"):
        refresh.refresh_from_links(store, clean, register, edges(spark, [(1, 2), (2, 3), (3, 1)]))
    assert rows(store.read("history")) == was


def test_changes_replace_whole_keys_and_are_merged_in_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MOST_CHANGES", 3)
    table = lambda pairs: spark.createDataFrame(pairs, "k long, v string")
    store, want = TableStore(spark, str(tmp_path)), {1: ["a"], 2: ["b", "b"], None: ["n"]}
    assert not store.has("t")
    store.commit(t=Change(table([(k, v) for k, vs in want.items() for v in vs]), "k"))
    r = random.Random(13)
    for step in range(6):
        new = {r.randint(1, 5): [f"{step}{i}" for i in range(r.randint(0, 2))] for _ in range(2)}
        store.commit(t=Change(table([(k, v) for k, vs in new.items() for v in vs]), "k", table([(k, "") for k in new])))
        want |= new
        assert rows(store.read("t")) == sorted(((k, v) for k, vs in want.items() for v in vs), key=str)
    assert len(store._versions("t")) <= 4
