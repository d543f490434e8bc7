"""Tables for analysts, built from the history: a panel of schools by academic year, how long schools stay below good,
and how grades change when one school replaces another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.operators import lineage as G
from lineagebook.operators.history import origin_rows
from lineagebook.plans.followups import GOOD, in_force
from lineagebook.plans.history import HistoryInputs, attributed_rows, history_table
from lineagebook.session import cut_lineage

CLOSED = "Closed"
YEAR_STARTS = 9  # the month


def open_school_years(register: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row (urn, academic_year, day) per school and year on whose first day, 1 September, it was open. Schools that are
    only proposed, and closed ones without a date, have none."""
    status = F.col("establishment_status")
    known = register.where(~status.eqNullSafe(config.STATUS_PROPOSED) & ~(status.eqNullSafe(CLOSED) & F.col("close_date").isNull()))
    days = known.select("urn", "open_date", "close_date", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("academic_year")).withColumn(
        "day", F.make_date("academic_year", F.lit(YEAR_STARTS), F.lit(1)))
    return days.where("(open_date is null or open_date <= day) and (close_date is null or close_date > day)").select(
        "urn", "academic_year", "day").distinct()


def academic_year(day: Column) -> Column:
    return F.year(day) - (F.month(day) < YEAR_STARTS).cast("int")


def year_panel(history: DataFrame, register: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Open schools by academic year with the rating in force as the year starts and the number of their own inspections in it."""
    years = open_school_years(register, first_year, last_year)
    own = history.where("inspection_urn = urn and inspection_date is not null").groupBy(
        "urn", academic_year(F.col("inspection_date")).alias("academic_year")).agg(F.count_distinct("inspection_id").alias("n"))
    rated = in_force(history, years.select("urn", "day")).select("urn", F.year("day").alias("academic_year"), "found")
    return rated.join(own, ["urn", "academic_year"], "left").select(
        "urn", "academic_year", "found.inspection_id", "found.inspection_urn", "found.publication_date", "found.overall_effectiveness",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_inspections"))


def school_year_panel(spark: SparkSession, root: str, first_year: int = 2005, last_year: int = 2026) -> DataFrame:
    """The panel of open schools by academic year, to join to other school data."""
    inp = HistoryInputs(spark, root)
    return year_panel(cut_lineage(history_table(inp)), inp.register, first_year, last_year)


def spells_below_good(history: DataFrame, schools: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Each spell of ``schools`` (urn, close_date, phase_of_education) below good: its phase, its ``days``, and whether the school
    recovered. A spell that has not ended runs to the day the school closed, or to ``last_day``.

    Only the rows at which a school turns good or bad are kept; a spell ends at the next of them."""
    graded = history.where("publication_date is not null and overall_effectiveness between 1 and 4").select(
        "urn", "publication_date", "history_order", (F.col("overall_effectiveness") > GOOD).alias("below"))
    oldest_first = Window.partitionBy("urn").orderBy(F.desc("history_order"))
    turns = graded.withColumn("before", F.lag("below").over(oldest_first)).where("before is null or before <> below")
    spells = turns.withColumn("recovered_on", F.lead("publication_date").over(oldest_first)).where("below")
    closed = F.when(F.col("close_date") >= F.col("publication_date"), F.col("close_date"))
    return spells.join(schools.select("urn", "close_date", "phase_of_education"), "urn").select(
        "phase_of_education", F.col("recovered_on").isNotNull().alias("recovered"),
        F.datediff(F.coalesce("recovered_on", closed, F.lit(last_day)), "publication_date").alias("days"))


def survival(spells: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate by phase: the share of spells that last longer than so many days. Open spells count as at
    risk for as long as they have lasted. Windows run over a phase's distinct lengths, not its spells."""
    lengths = spells.groupBy("phase_of_education", "days").agg(F.count("*").alias("n"), F.count_if("recovered").alias("n_recovered"))
    phase = Window.partitionBy("phase_of_education")
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(phase.orderBy(F.desc("days")))).where("n_recovered > 0")
    stay = F.product(1 - F.col("n_recovered") / F.col("n_at_risk")).over(phase.orderBy("days"))
    return at_risk.select("phase_of_education", "days", "n_at_risk", "n_recovered", stay.alias("share_below_good"))


def below_good_recovery(spark: SparkSession, root: str) -> DataFrame:
    """How long today's schools stay below good before they recover, by phase."""
    inp = HistoryInputs(spark, root)
    history = cut_lineage(history_table(inp))
    replaced = inp.closure.select(F.col("LinkURN").alias("urn"))
    current = inp.register.where(~F.col("establishment_status").eqNullSafe(config.STATUS_PROPOSED)).join(replaced, "urn", "left_anti")
    last_day = history.agg(F.max("publication_date")).first()[0]
    return survival(spells_below_good(history, current, last_day))


def grade_changes(edges: DataFrame, own: DataFrame) -> DataFrame:
    """Each edge (urn, link_urn) with the old school's last grade and the new school's first, of the inspections ``own`` that
    took place at the school itself."""
    graded = own.where("inspection_date is not null and overall_effectiveness between 1 and 4")
    row = F.struct("overall_effectiveness", "inspection_date")
    ends = cut_lineage(graded.groupBy("urn").agg(F.max_by(row, "inspection_date").alias("last"), F.min_by(row, "inspection_date").alias("first")))
    both = edges.join(ends.select("urn", "last"), "urn", "left").join(ends.select(F.col("urn").alias("link_urn"), "first"), "link_urn", "left")
    old, new = F.col("last.overall_effectiveness"), F.col("first.overall_effectiveness")
    return both.select("urn", "link_urn", old.alias("old_grade"), F.col("last.inspection_date").alias("old_inspection_date"),
                       new.alias("new_grade"), F.col("first.inspection_date").alias("new_inspection_date"),
                       F.when(new < old, "better").when(new > old, "worse").when(new == old, "same").alias("outcome"))


def grade_change_across_succession(spark: SparkSession, root: str) -> DataFrame:
    """Each replaced school's last grade beside the first grade that its successor earned itself."""
    inp = HistoryInputs(spark, root)
    return grade_changes(G.closure_edges(inp.closure), origin_rows(attributed_rows(inp)))
