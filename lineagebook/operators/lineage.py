"""Recursive lineage over successor edges (old -> new, in- and out-degree at most one).

The closure is built by path doubling: round ``r`` joins the pairs found at exactly
``2**(r-2)`` hops to every pair known so far, which finds each pair at ``2**(r-2) + 1`` to
``2**(r-1)`` hops exactly once (a school has at most one successor, so each pair has one
path). A chain of depth ``d`` needs ``1 + ceil(log2(d))`` rounds. Each round is checkpointed to
the session's shared checkpoint folder, which cuts the plan and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagebook.session import cut_lineage


class CycleError(ValueError):
    """The successor edges contain a cycle, so no chain ends."""


def _raise_on_cycle(pairs: DataFrame) -> None:
    loops = pairs.where(F.col("URN") == F.col("LinkURN")).select("URN").limit(5).collect()
    if loops:
        ids = ", ".join(str(r["URN"]) for r in loops)
        raise CycleError(f"successor edges contain a cycle through school(s) {ids}")


def predecessor_closure(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every (URN, LinkURN) pair where LinkURN reaches URN along one or more edges, with
    ``hops`` (the path length) and ``Level`` (the doubling round that finds it, which is
    ``1 + ceil(log2(hops))``). Each pair appears once. Raises :class:`CycleError` on a cycle.

    ``edges`` has ``urn`` (old school) and ``link_urn`` (new school)."""
    base = edges.where(F.col("urn") != F.col("link_urn")).select(
        F.col("link_urn").cast("bigint").alias("URN"),
        F.col("urn").cast("bigint").alias("LinkURN"),
        F.lit(1).alias("hops"),
        F.lit(1).alias("Level"),
    )
    self_links = edges.where(F.col("urn") == F.col("link_urn")).select(F.col("urn").alias("URN"))
    loops = self_links.limit(5).collect()
    if loops:
        raise CycleError("successor edges contain self-links: " + ", ".join(str(r["URN"]) for r in loops))
    known = cut_lineage(base)
    rounds = [known]
    exact = known
    step = 1
    level = 1
    while True:
        level += 1
        if level > max_rounds:
            raise CycleError(f"closure did not finish within {max_rounds} doubling rounds")
        first = exact.select(F.col("URN"), F.col("LinkURN").alias("_mid"))
        second = known.select(F.col("URN").alias("_mid"), F.col("LinkURN"), F.col("hops").alias("_h2"))
        new = first.join(second, "_mid").select(
            "URN", "LinkURN", (F.col("_h2") + step).alias("hops"), F.lit(level).alias("Level"))
        new = cut_lineage(new)
        if new.isEmpty():
            break
        _raise_on_cycle(new)
        rounds.append(new)
        step *= 2
        exact = new.where(F.col("hops") == step)
        known = rounds[0]
        for r in rounds[1:]:
            known = known.unionByName(r)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.select("URN", "LinkURN", F.col("hops").cast("int").alias("hops"),
                      F.col("Level").cast("int").alias("Level"))


def closure_edges(closure: DataFrame) -> DataFrame:
    """The edges (urn, link_urn) that :func:`predecessor_closure` was built from."""
    return closure.where("hops = 1").select(F.col("LinkURN").alias("urn"), F.col("URN").alias("link_urn"))


def chain_ends(edges: DataFrame) -> DataFrame:
    """Every school with a successor (``urn``), the last school of its chain (``end``) and the number of
    edges between them (``hops``). Raises :class:`CycleError` on a cycle, self-links included.

    Pointer jumping: each round a school takes over what its present end points to, so the distance
    doubles and no round holds more than one row per school."""
    ends = cut_lineage(edges.select(F.col("urn").cast("bigint").alias("urn"), F.col("link_urn").cast("bigint").alias("end"),
                                    F.lit(1).alias("hops")))
    schools, reach = ends.count(), 1
    while True:
        onward = ends.select(F.col("urn").alias("end"), F.col("end").alias("_end"), F.col("hops").alias("_hops"))
        jumped = cut_lineage(ends.join(onward, "end", "left").select(
            "urn", F.coalesce("_end", "end").alias("end"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.col("_end").isNotNull().alias("moved")))
        moving = jumped.where("moved")
        if moving.isEmpty():
            return jumped.select("urn", "end", "hops")
        if reach > schools:  # no chain is that long
            ids = ", ".join(str(r["urn"]) for r in moving.select("urn").limit(5).collect())
            raise CycleError(f"successor edges contain a cycle through school(s) {ids}")
        ends, reach = jumped.drop("moved"), 2 * reach


def resolve_current_id(register: DataFrame, ends: DataFrame,
                       status_col: str = "establishment_status",
                       exclude_status: str = "Proposed to open") -> DataFrame:
    """Map each school whose status is not exactly ``exclude_status`` to the last school of
    its chain (from :func:`chain_ends`), with the number of edges followed; a school with no
    successor maps to itself with 0."""
    schools = register.where(~F.col(status_col).eqNullSafe(exclude_status)).select("urn")
    return schools.join(ends, "urn", "left").select(
        "urn",
        F.coalesce("end", "urn").alias("current_urn"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("number_of_links"),
    )


def closure_rounds_with_repeats(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """The closure as a frontier loop that joins the newest round to *every* row found so far,
    repeats included, and keeps the minimum Level per pair with its ties. From five hops on a
    pair is found more than once in its first round, so it is repeated in the output.

    Repeats are carried as a multiplicity ``copies`` through the rounds (rows of a round that
    agree on URN, LinkURN and Level are summed), and expanded only at the end."""
    base = edges.where(F.col("urn") != F.col("link_urn")).select(
        F.col("link_urn").cast("bigint").alias("URN"),
        F.col("urn").cast("bigint").alias("LinkURN"),
        F.lit(1).alias("Level"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    frontier = cut_lineage(base)
    rounds = [frontier]
    level = 1
    while True:
        level += 1
        if level > max_rounds:
            raise CycleError(f"closure did not finish within {max_rounds} rounds")
        every = rounds[0]
        for r in rounds[1:]:
            every = every.unionByName(r)
        first = frontier.select("URN", F.col("LinkURN").alias("_mid"), F.col("copies").alias("_c1"))
        second = every.select(F.col("URN").alias("_mid"), F.col("LinkURN").alias("_anc"),
                              F.col("copies").alias("_c2"))
        new = (first.join(second, "_mid")
               .where(F.col("_mid") != F.col("_anc"))
               .groupBy("URN", F.col("_anc").alias("LinkURN"))
               .agg(F.sum(F.col("_c1") * F.col("_c2")).alias("copies"))
               .select("URN", "LinkURN", F.lit(level).alias("Level"), "copies"))
        new = cut_lineage(new)
        if new.isEmpty():
            break
        _raise_on_cycle(new)
        rounds.append(new)
        frontier = new
    every = rounds[0]
    for r in rounds[1:]:
        every = every.unionByName(r)
    best = every.groupBy("URN", "LinkURN").agg(F.min("Level").alias("_min"))
    kept = every.join(best, ["URN", "LinkURN"]).where(F.col("Level") == F.col("_min"))
    return kept.select("URN", "LinkURN", F.col("Level").cast("int").alias("Level"),
                       F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
                       ).select("URN", "LinkURN", "Level")
