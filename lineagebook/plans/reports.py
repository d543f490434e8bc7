"""Analytical reports over the clean inspections and the histories.

Per-school windows here run only over rows that are unique per (school, date): the clean table
keeps one row per school and inspection date, and history rows are first reduced to one per
school and publication date. So a window partition is bounded by the number of calendar days
in the data, even for a provider that lists a large share of all inspections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.functions.columns import day_first_date, release_date
from lineagebook.operators import links as L
from lineagebook.operators.cleaning import prefixed
from lineagebook.operators.schema import raw_release_cells, release_order
from lineagebook.operators.history import first_in_history, tie_order
from lineagebook.plans.history import HistoryInputs, history_table, unnumbered_history
from lineagebook.plans.inspections import clean_inspections, layouts_for, release_rows
from lineagebook.sources.tables import Tables

SNAPSHOT_FIRST_MONTH = dt.date(2015, 11, 1)
SNAPSHOT_LAST_MONTH = dt.date(2026, 12, 1)
DEFAULT_AS_OF = dt.date(2020, 3, 31)


def _monthly_rows_with_month(spark: SparkSession, root: str) -> DataFrame:
    lay = layouts_for(spark, root)
    lay.check_mapped()
    rows = release_rows(lay, historical=False)
    return rows.join(lay.manifest.select("file_id", "release_month"), "file_id")


def grade_distribution_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Distinct schools per published overall grade in each monthly release."""
    rows = _monthly_rows_with_month(spark, root)
    return rows.groupBy("release_month", "overall_effectiveness").agg(
        F.count_distinct("urn").alias("n_schools"))


def approx_distinct_schools_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct schools listed per release month (HyperLogLog++, 1% relative error)."""
    rows = _monthly_rows_with_month(spark, root).where(F.col("release_month").isNotNull())
    return rows.groupBy("release_month").agg(
        F.approx_count_distinct("urn", rsd=0.01).cast("double").alias("approx_schools"))


def grade_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (earlier grade, next grade) over each school's own dated inspections."""
    clean = clean_inspections(layouts_for(spark, root)).where(F.col("inspection_date").isNotNull())
    w = Window.partitionBy("urn").orderBy("inspection_date", "inspection_id")
    pairs = clean.select(F.col("overall_effectiveness").alias("from_grade"),
                         F.lead("overall_effectiveness").over(w).alias("to_grade"),
                         F.lead("inspection_date").over(w).alias("_next"))
    return (pairs.where(F.col("_next").isNotNull()).groupBy("from_grade", "to_grade")
            .agg(F.count("*").alias("n_pairs")))


def _gaps_by_phase(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_inspections(layouts_for(spark, root))
    dates = clean.where(F.col("inspection_date").isNotNull()).select("urn", "inspection_date").distinct()
    w = Window.partitionBy("urn").orderBy("inspection_date")
    gaps = dates.select("urn", F.datediff("inspection_date", F.lag("inspection_date").over(w)).alias("gap"))
    reg = L.conform_register(Tables(spark, root).school_register()).select("urn", "phase_of_education")
    return gaps.where(F.col("gap").isNotNull()).join(reg, "urn", "left")


def inspection_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Days between a school's successive inspection dates, summarised by phase of education."""
    return _gaps_by_phase(spark, root).groupBy("phase_of_education").agg(
        F.count("*").alias("n_gaps"), F.avg("gap").cast("double").alias("mean_days"),
        F.min("gap").cast("int").alias("min_days"), F.max("gap").cast("int").alias("max_days"))


def approx_inspection_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the gaps by phase (rank error well under 1%)."""
    q = F.percentile_approx("gap", [0.5, 0.9], 10000)
    return _gaps_by_phase(spark, root).groupBy("phase_of_education").agg(q.alias("_q")).select(
        "phase_of_education", F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p90_days"))


def republished_grade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inspections whose overall grade differs between the releases that list them."""
    lay = layouts_for(spark, root)
    rows = release_rows(lay)
    rows = rows.where(F.col("_hist") | F.col("inspection_id").isNotNull())
    rows = rows.withColumn("inspection_id", F.when(F.col("_hist"), F.col("inspection_id"))
                           .otherwise(prefixed(F.col("inspection_id"))))
    g = rows.where(F.col("overall_effectiveness").isNotNull()).groupBy("urn", "inspection_id").agg(
        F.count_distinct("overall_effectiveness").alias("n_grades"),
        F.min("overall_effectiveness").alias("min_grade"), F.max("overall_effectiveness").alias("max_grade"))
    return g.where(F.col("n_grades") >= 2)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Release data rows with an unusable key or typed cell, with sorted reasons."""
    return quarantined_rows(layouts_for(spark, root))


def quarantined_rows(lay) -> DataFrame:
    """Data rows of the layouts' sheets that have at least one reason to be set aside."""
    raw = lay.data_rows().select("file_id", "sheet_name", "row_number", "_hist",
                                 release_order().alias("_ord"), *raw_release_cells())

    def bad_number(name: str, dtype: str = "int"):
        c = F.col("_c_" + name)
        return c.isNotNull() & c.try_cast(dtype).isNull()

    def bad_date(name: str):
        c = F.col("_c_" + name)
        return c.isNotNull() & release_date(c).isNull()

    grade_cols = ("overall_effectiveness",) + config.SUB_GRADES
    bad_grade = F.lit(False)
    for g in grade_cols:
        bad_grade = bad_grade | bad_number(g)
    reasons = F.array_compact(F.array(
        F.when(F.col("_c_urn").try_cast("bigint").isNull(), F.lit("bad_urn")),
        F.when(~F.col("_hist") & F.col("_c_inspection_id").isNull(), F.lit("missing_inspection_id")),
        F.when(bad_date("inspection_date") | bad_date("publication_date"), F.lit("bad_date")),
        F.when(bad_grade, F.lit("bad_grade")),
    ))
    out = raw.select("file_id", "sheet_name", "row_number", F.array_sort(F.array_distinct(reasons)).alias("reasons"))
    return out.where(F.size("reasons") > 0)


# history reports -------------------------------------------------------------------------------

def _history(spark: SparkSession, root: str) -> DataFrame:
    return history_table(HistoryInputs(spark, root))


def _unnumbered(spark: SparkSession, root: str) -> DataFrame:
    inp = HistoryInputs(spark, root)
    return unnumbered_history(inp.clean, inp.closure, inp.register)


def history_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Schools with more than one history row for one publication date (NULL dates one group)."""
    return (_history(spark, root).groupBy("urn", "publication_date").agg(F.count("*").alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def inherited_rating_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of schools whose latest rating is their own, a predecessor's, or unattributed."""
    latest = first_in_history(_unnumbered(spark, root))
    source = (F.when(F.col("inspection_urn").isNull(), "unattributed")
              .when(F.col("inspection_urn") == F.col("urn"), "own").otherwise("inherited"))
    counts = latest.groupBy(source.alias("source")).agg(F.count("*").alias("n_schools"))
    total = F.sum("n_schools").over(Window.partitionBy(F.lit(1)))
    return counts.select("source", "n_schools", (F.col("n_schools") / total).cast("double").alias("share"))


def schools_never_inspected(spark: SparkSession, root: str) -> DataFrame:
    """Open schools with no history row, own or inherited."""
    reg = Tables(spark, root).school_register()
    open_schools = reg.where(F.col("establishment_status_name") == config.STATUS_OPEN).select(
        "urn", "establishment_name", day_first_date(F.col("open_date")).alias("open_date"))
    seen = _unnumbered(spark, root).select("urn").distinct()
    return open_schools.join(seen, "urn", "left_anti")


def _in_force_rows(history: DataFrame) -> DataFrame:
    """One row per (school, publication date): the one history_order puts first, found by a
    grouped ``min_by`` over the tie order rather than by numbering every row."""
    dated = history.where(F.col("publication_date").isNotNull())
    return dated.groupBy("urn", "publication_date").agg(
        F.min_by(F.struct("inspection_id", "inspection_urn", "overall_effectiveness"),
                 tie_order()).alias("_r"))


def rating_as_of(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each school's rating in force on ``as_of``: its latest history row published on or before."""
    rows = _in_force_rows(_unnumbered(spark, root)).where(F.col("publication_date") <= F.lit(as_of))
    best = rows.groupBy("urn").agg(F.max_by(F.struct("publication_date", "_r"), "publication_date").alias("_b"))
    return best.select("urn", F.lit(as_of).alias("as_of_date"), F.col("_b._r.inspection_id").alias("inspection_id"),
                       F.col("_b._r.inspection_urn").alias("inspection_urn"),
                       F.col("_b.publication_date").alias("publication_date"),
                       F.col("_b._r.overall_effectiveness").alias("overall_effectiveness"))


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def monthly_grade_snapshot(spark: SparkSession, root: str, first_month: dt.date = SNAPSHOT_FIRST_MONTH,
                           last_month: dt.date = SNAPSHOT_LAST_MONTH) -> DataFrame:
    """Schools by overall grade in force at each month end, inherited inspections counted.

    Each (school, publication date) row is in force from its date until the school's next
    publication date; it is expanded only over the month ends inside that interval, so the work
    is proportional to the result rather than to schools x months x rows."""
    rows = _in_force_rows(_unnumbered(spark, root))
    w = Window.partitionBy("urn").orderBy("publication_date")
    rows = rows.select("urn", "publication_date", F.col("_r.overall_effectiveness").alias("overall_effectiveness"),
                       F.lead("publication_date").over(w).alias("_next"))
    lo_all = first_month.year * 12 + first_month.month - 1
    hi_all = last_month.year * 12 + last_month.month - 1
    lo = F.greatest(_month_index(F.col("publication_date")), F.lit(lo_all))
    hi = F.least(F.coalesce(_month_index(F.col("_next")) - 1, F.lit(hi_all)), F.lit(hi_all))
    spans = rows.where(lo <= hi).select("overall_effectiveness", F.explode(F.sequence(lo, hi)).alias("_k"))
    month_end = F.last_day(F.make_date(F.floor(F.col("_k") / 12).cast("int"), (F.col("_k") % 12 + 1).cast("int"),
                                       F.lit(1)))
    return spans.groupBy(month_end.alias("month_end"), "overall_effectiveness").agg(
        F.count("*").alias("n_schools"))


def rating_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each school's ratings, own and inherited, with the dates from and to which they were in force, for
    point-in-time joins. ``valid_to`` is the first day of the next rating, null for the latest; a row
    without a grade ends the period before it."""
    rows = _in_force_rows(_unnumbered(spark, root)).where("urn is not null and publication_date is not null")
    later = Window.partitionBy("urn").orderBy("publication_date")
    return rows.select("urn", F.col("publication_date").alias("valid_from"), F.lead("publication_date").over(later).alias("valid_to"),
                       "_r.inspection_id", "_r.inspection_urn", "_r.overall_effectiveness")
