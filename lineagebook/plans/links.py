"""Successor-link and lineage jobs over the links and register extracts.

Each job takes a Spark session and the folder holding the landed tables and returns a
DataFrame; :func:`successor_edges` is the shared plan the lineage jobs build on.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.operators import lineage as G
from lineagebook.operators import links as L
from lineagebook.session import checkpoint_dir, cut_lineage
from lineagebook.sources.csv import dated_snapshot, read_links_csv, read_register_csv
from lineagebook.sources.tables import ORD, Tables, read_ordered

RULE_COLUMNS = list(L.LINK_COLUMNS)


def successor_edges(links: DataFrame, register: DataFrame, upto: str | None = None) -> DataFrame:
    """Links and register extracts -> successor edges (old ``urn`` -> new ``link_urn``), with
    at most one edge out of and into any school. ``upto`` stops after that rule."""
    reconciled = L.reconcile_links(L.conform_links(links))
    enriched = L.enrich_links(reconciled, L.conform_register(register))
    out = L.apply_edge_rules(enriched, upto)
    if upto is None:
        return out.select("urn", "link_urn")
    return out.select(*RULE_COLUMNS)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    reconciled = L.reconcile_links(L.conform_links(t.school_links()))
    return L.enrich_links(reconciled, L.conform_register(t.school_register()))


def conform_links(spark: SparkSession, root: str) -> DataFrame:
    """The typed links extract, one row per stated link."""
    return L.conform_links(_tables(spark, root).school_links()).drop(ORD)


def conform_register(spark: SparkSession, root: str) -> DataFrame:
    """The typed and renamed register."""
    return L.conform_register(_tables(spark, root).school_register())


def distinct_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first typed link row per (urn, link_urn) in stored order."""
    typed = L.conform_links(_tables(spark, root).school_links())
    return L.distinct_keep_first(typed, ["urn", "link_urn"]).drop(ORD)


def flip_predecessor_links(spark: SparkSession, root: str) -> DataFrame:
    """Predecessor statements as old -> new pairs."""
    return L.flip_predecessor_links(L.conform_links(_tables(spark, root).school_links())).drop(ORD)


def reconcile_links(spark: SparkSession, root: str) -> DataFrame:
    """Successor and predecessor statements reconciled to one row per (old, new) pair."""
    typed = L.conform_links(_tables(spark, root).school_links())
    return L.reconcile_links(typed).select(*RULE_COLUMNS)


def enrich_links(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links with the register facts of both schools."""
    cols = RULE_COLUMNS + [p + c for p in ("old_", "new_") for c in L.REGISTER_COLUMNS]
    return _enriched(spark, root).select(*cols)


def filter_link_status(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links from schools no longer open to schools not proposed to open."""
    return L.filter_link_status(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_amalgamations(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links without those where the old school closed over a year after the new opened."""
    return L.drop_amalgamations(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_link_types(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links without amalgamation, merger or split types."""
    return L.drop_link_types(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_reason_codes(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links without amalgamation closing or opening reasons."""
    return L.drop_reason_codes(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_age_range_changes(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links without infant or junior schools that became full primaries."""
    return L.drop_age_range_changes(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_name_merges(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled links without named infant or junior schools merged into a primary."""
    return L.drop_name_merges(_enriched(spark, root)).select(*RULE_COLUMNS)


def drop_splits(spark: SparkSession, root: str) -> DataFrame:
    """Links after the first four rules, without every link of an old school with several."""
    t = _tables(spark, root)
    return successor_edges(t.school_links(), t.school_register(), upto="drop_splits")


def drop_merges(spark: SparkSession, root: str) -> DataFrame:
    """Links after splits, without every link into a new school with several."""
    t = _tables(spark, root)
    return successor_edges(t.school_links(), t.school_register(), upto="drop_merges")


def drop_self_links(spark: SparkSession, root: str) -> DataFrame:
    """Links after the split and merge counts, without self-links."""
    t = _tables(spark, root)
    return successor_edges(t.school_links(), t.school_register(), upto="drop_self_links")


def build_successor_links(spark: SparkSession, root: str) -> DataFrame:
    """Successor edges, old school to new, at most one edge out of and into any school."""
    t = _tables(spark, root)
    return successor_edges(t.school_links(), t.school_register())


def edges_on(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """Successor edges by the CSV extracts of one day in ``folder``, ``links<yyyymmdd>.csv`` and
    ``register<yyyymmdd>.csv``."""
    return successor_edges(read_links_csv(spark, dated_snapshot(folder, "links", day)),
                           read_register_csv(spark, dated_snapshot(folder, "register", day)))


def link_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each successor-link stage, in the order the stages apply."""
    t = _tables(spark, root)
    return rule_audit(t.school_links(), t.school_register())


def rule_audit(links: DataFrame, register: DataFrame) -> DataFrame:
    """Rows left after each stage and dropped by it. The links with their schools' facts are written
    once; every stage counts from there, or from what the last degree rule read."""
    typed = L.conform_links(links)
    stage = cut_lineage(L.enrich_links(L.reconcile_links(typed), L.conform_register(register)))
    counts = [typed.agg(F.count("*").alias("n")).select(F.lit(0).alias("step_order"),
                                                         F.lit("conform_links").alias("stage"), "n")]
    counts.append(stage.agg(F.count("*").alias("n")).select(
        F.lit(1).alias("step_order"), F.lit("reconcile_links").alias("stage"), "n"))
    for i, (name, rule) in enumerate(L.EDGE_RULES, start=2):
        stage = rule(stage)
        counts.append(stage.agg(F.count("*").alias("n")).select(
            F.lit(i).alias("step_order"), F.lit(name).alias("stage"), "n"))
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    w = Window.orderBy("step_order")
    return (allc.select("step_order", "stage", F.col("n").alias("rows_after"),
                        (F.lag("n").over(w) - F.col("n")).alias("rows_dropped"))
            .where(F.col("step_order") >= 1)
            .select(F.col("step_order").cast("int"), "stage", F.col("rows_after").cast("bigint"),
                    F.col("rows_dropped").cast("bigint")))


STAGES = ("reconcile_links", *(name for name, _ in L.EDGE_RULES))


def last_stage_reached(links: DataFrame, register: DataFrame) -> DataFrame:
    """Each reconciled pair (urn, link_urn) with ``stage``, the place in :data:`STAGES` of the last one that kept it."""
    rows = cut_lineage(L.enrich_links(L.reconcile_links(L.conform_links(links)), L.conform_register(register)))
    kept = rows.select("urn", "link_urn", F.lit(0).alias("stage"))
    for i, (_, rule) in enumerate(L.EDGE_RULES, start=1):
        rows = rule(rows)
        kept = kept.unionByName(rows.select("urn", "link_urn", F.lit(i).alias("stage")))
    return kept.groupBy("urn", "link_urn").agg(F.max("stage").alias("stage"))


def next_stage(stage: Column) -> Column:
    """The name of the stage that dropped a pair last kept by ``stage``; NULL stands for a pair never reconciled."""
    return F.get(F.array(*map(F.lit, STAGES)), F.coalesce(stage + 1, F.lit(0)))


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Stated links naming a school missing from the register (NULL target counts as missing)."""
    t = _tables(spark, root)
    typed = L.conform_links(t.school_links())
    reg = L.conform_register(t.school_register()).select("urn")
    a = reg.select(F.col("urn").alias("_a"), F.lit(True).alias("_has_urn"))
    b = reg.select(F.col("urn").alias("_b"), F.lit(True).alias("_has_link"))
    j = typed.join(a, typed["urn"] == a["_a"], "left").join(b, typed["link_urn"] == b["_b"], "left")
    urn_missing = F.col("_has_urn").isNull()
    link_missing = F.col("_has_link").isNull()
    side = (F.when(urn_missing & link_missing, "both").when(urn_missing, "urn")
            .when(link_missing, "link_urn"))
    return j.where(urn_missing | link_missing).select("urn", "link_urn", "link_type",
                                                      side.alias("missing_side"))


# lineage ------------------------------------------------------------------------------------

def predecessor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Closure of the successor edges with hops and Level (internal form)."""
    t = _tables(spark, root)
    return G.predecessor_closure(successor_edges(t.school_links(), t.school_register()))


def build_predecessors(spark: SparkSession, root: str) -> DataFrame:
    """Every (school, ancestor) pair along successor edges with the doubling round that finds it."""
    return predecessor_pairs(spark, root).select("URN", "LinkURN", "Level")


def build_current_urn(spark: SparkSession, root: str) -> DataFrame:
    """Each registered school (not proposed to open) mapped to the end of its succession chain."""
    t = _tables(spark, root)
    reg = L.conform_register(t.school_register())
    return G.resolve_current_id(reg, G.chain_ends(successor_edges(t.school_links(), t.school_register())))


def predecessor_closure_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The frontier-against-everything rounds with their repeated pairs, as first published."""
    t = _tables(spark, root)
    return G.closure_rounds_with_repeats(successor_edges(t.school_links(), t.school_register()))


def chain_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Schools counted by the number of hops to their current school."""
    return (build_current_urn(spark, root).groupBy("number_of_links")
            .agg(F.count("*").alias("n_schools")))


def lineage_groups(spark: SparkSession, root: str) -> DataFrame:
    """Schools connected by successor edges (direction ignored), labelled by the smallest urn
    of their connected set, with the set's size.

    Succession edges form disjoint paths, so each set is one chain, named by its last school."""
    t = _tables(spark, root)
    ends = G.chain_ends(successor_edges(t.school_links(), t.school_register())).select("urn", F.col("end").alias("chain_end"))
    end_of = ends.unionByName(ends.select(F.col("chain_end").alias("urn"), "chain_end").distinct())
    groups = end_of.groupBy("chain_end").agg(F.min("urn").alias("group_urn"), F.count("*").alias("group_size"))
    return end_of.join(groups, "chain_end").select("urn", "group_urn", F.col("group_size").cast("bigint"))


def lineage_members(school_links: DataFrame, school_register: DataFrame) -> DataFrame:
    """What one links extract says about succession: each edge, ancestor pair and current school."""
    edges = cut_lineage(successor_edges(school_links, school_register))
    closure = G.predecessor_closure(edges)
    current = G.resolve_current_id(L.conform_register(school_register), G.chain_ends(edges))
    member = lambda df, item, urn, other, depth: df.select(
        F.lit(item).alias("item"), F.col(urn).cast("long").alias("urn"), F.col(other).cast("long").alias("other_urn"),
        depth.cast("int").alias("depth"))
    return (member(edges, "edge", "urn", "link_urn", F.lit(None)).unionByName(
        member(closure, "pair", "URN", "LinkURN", F.col("Level"))).unionByName(
        member(current, "current", "urn", "current_urn", F.col("number_of_links"))))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Members of only one of two extracts' :func:`lineage_members`, ``removed`` or ``added``."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    only = sides.groupBy("item", "urn", "other_urn", "depth").agg(F.min("side").alias("a"), F.max("side").alias("b")).where("a = b")
    return only.select("item", "urn", "other_urn", F.when(F.col("a") < 0, "removed").otherwise("added").alias("change"), "depth")


def lineage_changes(spark: SparkSession, root: str, refresh_path: str | None = None) -> DataFrame:
    """What changed in the schools' lineage since the previous links extract. The schools whose
    histories that touches are written to ``refresh_path``, by default a new folder beside the session's
    checkpoints, so that only those need refreshing."""
    t = _tables(spark, root)
    before = read_ordered(spark, root, "school_links_previous")
    changes = cut_lineage(changes_between(lineage_members(before, t.school_register()),
                                          lineage_members(t.school_links(), t.school_register())))
    path = refresh_path or f"{checkpoint_dir(spark).rstrip('/')}/schools-to-refresh-{uuid.uuid4().hex}"
    changes.where("item = 'pair'").select("urn").distinct().write.parquet(path)
    return changes
