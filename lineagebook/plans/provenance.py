"""Where history rows come from: what the releases stated about an inspection over time, why an inspection has no
school of its own, and why a published listing was not reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.operators import cleaning as C
from lineagebook.operators import history as A
from lineagebook.operators.links import conform_links, conform_register, flip_predecessor_links
from lineagebook.operators.schema import ReleaseLayouts
from lineagebook.plans.history import HistoryInputs, attributed_rows
from lineagebook.plans.inspections import clean_inspections, layouts_for, release_rows
from lineagebook.plans.links import last_stage_reached, next_stage
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import ORD, Tables, read_table

STATED = ("publication_date", "overall_effectiveness", "category")


def versions(listed: DataFrame) -> DataFrame:
    """Each inspection's versions, oldest first, with the first and last month that stated them.

    ``listed`` has urn, inspection_id, release_month, published_at, the input order ``_ord`` and the stated values. Of a
    month's several statements the one published last counts, then the last in input order. Months that do not list
    the inspection break no version; values that return after a change make a new one.

    Statements shrink to one per month before any school's rows are put in order."""
    monthly = listed.groupBy("urn", "inspection_id", "release_month").agg(
        F.max_by(F.struct(*STATED), F.struct("published_at", ORD)).alias("row"))
    by_month = Window.partitionBy("urn", "inspection_id").orderBy("release_month")
    starts = F.when(F.row_number().over(by_month) == 1, 1).when(F.col("row").eqNullSafe(F.lag("row").over(by_month)), 0).otherwise(1)
    numbered = monthly.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_month).cast("int"))
    return numbered.groupBy("urn", "inspection_id", "version").agg(
        F.min("release_month").alias("first_month"), F.max("release_month").alias("last_month"), F.first("row").alias("row")).select(
        "urn", "inspection_id", "version", "first_month", "last_month", "row.*")


def inspection_versions(spark: SparkSession, root: str) -> DataFrame:
    """What the monthly releases stated about each inspection, and in which months, to repeat earlier analyses."""
    layouts = layouts_for(spark, root)
    layouts.check_mapped()
    months = Tables(spark, root).release_files().groupBy("file_id").agg(
        F.max_by(F.struct("release_month", "published_at"), "landed_at").alias("f")).select("file_id", "f.*").where("release_month is not null")
    rows = C.ensure_prefix(C.drop_missing_keys(release_rows(layouts, historical=False))).where("urn is not null")
    return versions(rows.join(months, "file_id"))


def tied_origins(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Inspections whose listing schools that closed first closed on the same day: that day, those schools, and the
    number of all schools that list the inspection. Only the tied schools are gathered."""
    rows = clean.where("urn is not null").select("urn", "inspection_id").distinct().join(
        register.select("urn", "close_date"), "urn", "left")
    by_date = rows.groupBy("inspection_id", "close_date").agg(F.count("*").alias("n"))
    tied = by_date.groupBy("inspection_id").agg(
        F.min("close_date").alias("close_date"), F.min_by("n", "close_date").alias("n_tied"), F.sum("n").alias("n_schools"))
    return rows.join(tied.where("close_date is not null and n_tied > 1"), ["inspection_id", "close_date"]).groupBy(
        "inspection_id", F.col("close_date").alias("tied_close_date"), "n_schools").agg(
        F.sort_array(F.collect_list("urn")).alias("tied_urns")).select("inspection_id", "tied_close_date", "tied_urns", "n_schools")


def attribution_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Inspections, joint ones among them, that no school can be named for, since several closed first on one day."""
    t = Tables(spark, root)
    landed = t.sheet_rows().unionByName(read_table(spark, root, "sheet_rows_joint"))
    clean = cut_lineage(clean_inspections(ReleaseLayouts(landed, t.release_files())).select("urn", "inspection_id"))
    return tied_origins(clean, conform_register(t.school_register()))


def explained(attributed: DataFrame, closure: DataFrame, links: DataFrame, reached: DataFrame) -> DataFrame:
    """The listings that attribution did not reproduce, each with the first ``reason`` that holds:

    * ``no_origin``: no school is named as inspected;
    * ``no_grade``: it was reproduced, but without a grade;
    * ``link_dropped``: a stated link joins the two schools, and the rule ``dropped_by`` removed it;
    * ``no_direct_link``: no stated link joins them.

    ``links`` are typed, and ``reached`` has the last stage that each pair of schools came through."""
    origins = A.origin_rows(attributed)
    calculated = cut_lineage(origins.select("urn", "inspection_id", "overall_effectiveness").unionByName(
        A.propagate_to_successors(origins, closure).select("urn", "inspection_id", "overall_effectiveness")))
    left = A.recover_leftovers(attributed, calculated).select("urn", "inspection_id", "inspection_urn")
    ungraded = calculated.select("urn", "inspection_id").distinct().withColumn("_ungraded", F.lit(True))
    successors = links.where(F.col("link_type").contains(config.SUCCESSOR_MARK)).select(F.col("urn").alias("inspection_urn"), F.col("link_urn").alias("urn"))
    stated = successors.unionByName(flip_predecessor_links(links).select(
        F.col("predecessor_urn").alias("inspection_urn"), F.col("successor_urn").alias("urn"))).distinct()
    dropped = stated.join(reached.select(F.col("urn").alias("inspection_urn"), F.col("link_urn").alias("urn"), "stage"),
                          ["inspection_urn", "urn"], "left").select("inspection_urn", "urn", next_stage(F.col("stage")).alias("_dropped_by"))
    reason = (F.when(F.col("inspection_urn").isNull(), "no_origin").when(F.col("_ungraded"), "no_grade")
              .when(F.col("_dropped_by").isNotNull(), "link_dropped").otherwise("no_direct_link"))
    return (left.join(ungraded, ["urn", "inspection_id"], "left").join(dropped, ["inspection_urn", "urn"], "left")
            .withColumn("reason", reason).select("urn", "inspection_id", "inspection_urn", "reason",
                                                 F.when(F.col("reason") == "link_dropped", F.col("_dropped_by")).alias("dropped_by")))


def explain_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Why each leftover listing was not reproduced, with the link rule behind it."""
    t, inp = Tables(spark, root), HistoryInputs(spark, root)
    return explained(attributed_rows(inp), inp.closure, conform_links(t.school_links()), last_stage_reached(t.school_links(), t.school_register()))
