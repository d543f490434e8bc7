"""Questions that the built history answers: does it agree with the releases, what changed since a date, which schools are
below good, and where do the releases and the attribution name different schools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.operators import cleaning as C
from lineagebook.operators.links import conform_register
from lineagebook.plans.history import HistoryInputs, attributed_rows, history_from, history_table
from lineagebook.plans.inspections import clean_inspections_with_and_without, layouts_for, release_rows
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import Tables

GOOD = 2  # the grades run from 1, outstanding, to 4


def in_force(history: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (urn, day) with ``found``, the history row in force on that day as a struct, or NULL: the latest
    published by then, of equal dates the first in the history.

    Both tables are merged in date order and each day takes the last row before it, so a school's days and
    rows are never paired. Give each day once."""
    rows = history.where("publication_date is not null").select(
        "urn", F.col("publication_date").alias("day"), (-F.col("history_order")).alias("turn"),
        F.struct("inspection_id", "inspection_urn", "publication_date", "overall_effectiveness").alias("row"))
    both = rows.unionByName(days.select("urn", "day", F.lit(1).alias("turn")), allowMissingColumns=True)
    last = F.last("row", ignorenulls=True).over(Window.partitionBy("urn").orderBy("day", "turn"))
    return both.withColumn("found", last).where("turn = 1").select("urn", "day", "found")


def agreement(listed: DataFrame, history: DataFrame) -> DataFrame:
    """Per release month, how many of the ``listed`` inspections (release_month, urn, inspection_id) are in force in ``history``
    at the month's end, and how many have another one, or none, in their place."""
    listed = listed.distinct().withColumn("day", F.last_day("release_month"))
    found = in_force(history, listed.select("urn", "day").distinct())
    same = F.col("found.inspection_id").eqNullSafe(F.col("inspection_id"))
    return listed.join(found, ["urn", "day"]).groupBy("release_month").agg(
        F.count("*").alias("n_listed"), F.count_if(F.col("found").isNotNull() & same).alias("n_same"),
        F.count_if(F.col("found").isNotNull() & ~same).alias("n_other"), F.count_if(F.col("found").isNull()).alias("n_none"))


def published_history_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the inspection in force by the built history is the one that each monthly release lists."""
    inp, lay = HistoryInputs(spark, root), layouts_for(spark, root)
    months = lay.manifest.where("release_month is not null").select("file_id", "release_month")
    rows = C.ensure_prefix(C.drop_missing_keys(release_rows(lay, historical=False))).where("urn is not null")
    return agreement(rows.join(months, "file_id").select("release_month", "urn", "inspection_id"), history_table(inp))


def changed_inspections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inspections that only one of two histories has, or that say something else: urn, inspection_id, change, grade_before
    and grade_after. One shuffle by key; a NULL key or value equals NULL."""
    stated = F.struct("inspection_urn", "publication_date", "overall_effectiveness")
    side = lambda df, n: df.select("urn", "inspection_id", "history_order", stated.alias("row"), F.lit(n).alias("side"))
    of = lambda n: F.min_by(F.when(F.col("side") == n, F.col("row")), F.when(F.col("side") == n, F.col("history_order")))
    both = side(before, 0).unionByName(side(after, 1)).groupBy("urn", "inspection_id").agg(of(0).alias("b"), of(1).alias("a"))
    change = (F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "withdrawn")
              .when(~F.col("a").eqNullSafe(F.col("b")), "restated"))
    return both.withColumn("change", change).where("change is not null").select(
        "urn", "inspection_id", "change", F.col("b.overall_effectiveness").alias("grade_before"),
        F.col("a.overall_effectiveness").alias("grade_after"))


def history_changes_since(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What the workbooks that first landed after ``day`` changed in the history."""
    layouts = layouts_for(spark, root)
    late = cut_lineage(layouts.manifest.where(F.to_date("first_landed_at") > F.lit(day)).select("file_id"))
    every, rest = clean_inspections_with_and_without(layouts, late)
    now = HistoryInputs(spark, root, clean=every)
    before = history_from(cut_lineage(rest), now.closure, now.register)
    return changed_inspections(before, history_table(now))


def below_good(history: DataFrame) -> DataFrame:
    """Schools whose newest graded inspections are below good: how many in a row, since when, the latest grade, and whether
    an older one was good. Ungraded rows break no run.

    The run ends at the newest good row, so it is found by one minimum per school and needs no window."""
    graded = history.where("publication_date is not null and overall_effectiveness between 1 and 4")
    good = graded.where(F.col("overall_effectiveness") <= GOOD).groupBy("urn").agg(F.min("history_order").alias("_good"))
    run = graded.join(good, "urn", "left").where(F.col("_good").isNull() | (F.col("history_order") < F.col("_good")))
    return run.groupBy("urn").agg(
        F.count_distinct("inspection_id").alias("n_inspections"), F.min("publication_date").alias("below_good_since"),
        F.min_by("overall_effectiveness", "history_order").alias("latest_grade"), F.max(F.col("_good").isNotNull()).alias("ever_good"))


def schools_below_good(spark: SparkSession, root: str) -> DataFrame:
    """Open schools below good, counting their predecessors' inspections."""
    inp = HistoryInputs(spark, root)
    is_open = conform_register(Tables(spark, root).school_register()).where("establishment_status = 'Open'").select("urn")
    return below_good(cut_lineage(history_table(inp).join(is_open, "urn", "left_semi")))


def origin_disagreements(attributed: DataFrame, closure: DataFrame) -> DataFrame:
    """Inspections whose stated school at the time (stated_urn) is not the attributed one, or is no known predecessor.

    Only distinct pairs of different schools are looked up among the ancestor pairs."""
    rows = attributed.where("urn is not null and urn_at_time_of_inspection is not null").select(
        "urn", "inspection_id", F.col("urn_at_time_of_inspection").alias("stated_urn"), "inspection_urn")
    asked = rows.where("urn <> stated_urn").select("urn", "stated_urn").distinct()
    known = asked.join(closure.select(F.col("URN").alias("urn"), F.col("LinkURN").alias("stated_urn")), ["urn", "stated_urn"], "left_semi")
    out = rows.join(known.withColumn("_known", F.lit(True)), ["urn", "stated_urn"], "left").select(
        "urn", "inspection_id", "stated_urn", "inspection_urn",
        F.coalesce(F.col("inspection_urn") == F.col("stated_urn"), F.lit(False)).alias("origin_agrees"),
        ((F.col("urn") == F.col("stated_urn")) | F.col("_known").isNotNull()).alias("link_known"))
    return out.where("not (origin_agrees and link_known)")


def stated_origin_check(spark: SparkSession, root: str) -> DataFrame:
    """Inspections for which the releases and the lineage name different schools as inspected."""
    inp = HistoryInputs(spark, root)
    return origin_disagreements(attributed_rows(inp), inp.closure)
