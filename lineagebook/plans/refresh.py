"""Keep a stored history current when the links extract changes, school by school.

The store holds two tables: ``pairs``, every school with each of its ancestors, and ``history``. A new extract is
compared with the stored one edge by edge. Only the chains that hold a changed edge are followed anew,
and only schools whose ancestors changed get new history rows; all others keep theirs untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.operators import history as A
from lineagebook.operators import lineage as G
from lineagebook.operators.links import conform_register
from lineagebook.plans.history import histories_of, history_from
from lineagebook.plans.inspections import clean_inspections, layouts_for
from lineagebook.plans.links import successor_edges
from lineagebook.session import checkpoint_dir, cut_lineage
from lineagebook.sources.store import Change, TableStore
from lineagebook.sources.tables import Tables, read_ordered


def start_history(store: TableStore, clean: DataFrame, register: DataFrame, pairs: DataFrame) -> None:
    """Write the whole history and the ancestor pairs it follows from."""
    store.commit(pairs=Change(pairs, "URN"),
                 history=Change(A.history_projection(history_from(clean, pairs, register)), "urn"))


def _either(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that only one of two tables without repeats has."""
    return left.unionByName(right).groupBy(*left.columns).count().where("count = 1").drop("count")


def changed_pairs(pairs: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The schools (urn) whose ancestors differ between the stored ``pairs`` and new successor ``edges``, and
    all pairs that the new edges give them.

    Chains are paths, so an end of a changed edge leads through the stored pairs to every school of its old
    chain; all edges that can matter start there."""
    before = pairs.where("hops = 1").select(F.col("LinkURN").alias("urn"), F.col("URN").alias("link_urn"))
    changed = cut_lineage(_either(before, edges.select("urn", "link_urn")))
    ends = changed.select("urn").unionByName(changed.select(F.col("link_urn").alias("urn"))).distinct()
    older = pairs.join(ends.withColumnRenamed("urn", "URN"), "URN", "left_semi").select(F.col("LinkURN").alias("urn"))
    newer = pairs.join(ends.withColumnRenamed("urn", "LinkURN"), "LinkURN", "left_semi").select(F.col("URN").alias("urn"))
    chains = cut_lineage(ends.unionByName(older).unionByName(newer).distinct())
    new = G.predecessor_closure(edges.join(chains, "urn", "left_semi"))
    old = pairs.join(chains.withColumnRenamed("urn", "URN"), "URN", "left_semi")
    schools = cut_lineage(_either(old, new.select(*old.columns)).select(F.col("URN").alias("urn")).distinct())
    return schools, cut_lineage(new.join(schools.withColumnRenamed("urn", "URN"), "URN", "left_semi"))


def refresh_from_links(store: TableStore, clean: DataFrame, register: DataFrame, edges: DataFrame) -> DataFrame:
    """Bring the stored history to new successor ``edges``. Returns a row per rewritten school: its history rows
    before and after, and how many inspections it gained and lost."""
    schools, pairs = changed_pairs(store.read("pairs"), edges)
    rows = cut_lineage(A.history_projection(histories_of(schools, clean, pairs, register)))
    side = lambda df, name: df.select("urn", "inspection_id", F.lit(name).alias("side"))
    listed = side(store.read("history").join(schools, "urn", "left_semi"), "before").unionByName(side(rows, "after"))
    each = listed.groupBy("urn", "inspection_id").agg(
        F.count_if(F.col("side") == "before").alias("before"), F.count_if(F.col("side") == "after").alias("after"))
    only = lambda a, b: F.count_if((F.col(a) > 0) & (F.col(b) == 0) & F.col("inspection_id").isNotNull())
    counts = each.groupBy("urn").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
                                     only("after", "before").alias("n_gained"), only("before", "after").alias("n_lost"))
    report = cut_lineage(schools.join(counts, "urn", "left").fillna(0))
    store.commit(pairs=Change(pairs, "URN", schools.withColumnRenamed("urn", "URN")), history=Change(rows, "urn", schools))
    return report


def refresh_history_from_links(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Bring the history stored for the previous links extract to the current one. The store is a new folder
    beside the session's checkpoints unless ``store_path`` names one."""
    t = Tables(spark, root)
    register = conform_register(t.school_register())
    clean = cut_lineage(clean_inspections(layouts_for(spark, root)))
    store = TableStore(spark, store_path or f"{checkpoint_dir(spark).rstrip('/')}/stored-history-{uuid.uuid4().hex}")
    before = successor_edges(read_ordered(spark, root, "school_links_previous"), t.school_register())
    start_history(store, clean, register, G.predecessor_closure(before))
    return refresh_from_links(store, clean, register, successor_edges(t.school_links(), t.school_register()))
