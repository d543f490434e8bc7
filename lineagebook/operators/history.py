"""Attribution of inspections to schools, and the per-school ordered history.

An inspection listed under several schools (after a school is replaced, the old and new
identifiers both list it) belongs to the school that closed first. Its row is then copied to
every descendant of that school, and published rows that attribution did not reproduce are
brought back. Every step is a join, a grouped aggregate or a range sort; no step sends one
inspection's or one school's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineagebook.operators.ranking import sequence_within
from lineagebook.sources.tables import ORD

# History columns in output order (before establishment_status_code and history_order).
HISTORY_BODY = (
    "urn", "inspection_urn", "inspection_id", "inspection_type", "inspection_date",
    "publication_date", "overall_effectiveness", "category",
    "x16_to_19_study_programmes_where_applicable", "early_years_provision_where_applicable",
    "outcomes_for_children_and_learners", "quality_of_teaching_learning_and_assessment",
    "personal_development_behaviour_and_welfare", "effectiveness_of_leadership_and_management",
    "is_safeguarding_effective", "quality_of_education", "personal_development",
    "behaviour_and_attitudes",
)
HISTORY_COLUMNS = HISTORY_BODY + ("establishment_status_code", "history_order")

BRANCH_ORIGIN, BRANCH_INHERITED, BRANCH_LEFTOVER = 0, 1, 2


def _with_close_date(clean: DataFrame, register: DataFrame) -> DataFrame:
    reg = register.select(F.col("urn").alias("_r_urn"), F.col("close_date"))
    return clean.join(reg, clean["urn"] == reg["_r_urn"], "left").drop("_r_urn")


def rank_origin_candidates(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Each clean row with ``close_date`` (its school's register close date) and
    ``origin_rank``: the rank of that date within the inspection, ascending, ties sharing the
    average of their positions, NULL dates after all dates and untied in input order.

    Ranks come from per-(inspection, date) counts (a small table) plus, for NULL dates, a
    sequence number within the inspection."""
    rows = _with_close_date(clean, register)
    groups = rows.groupBy("inspection_id", "close_date").agg(F.count("*").alias("_ties"))
    w = (Window.partitionBy("inspection_id").orderBy(F.col("close_date").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("inspection_id", "close_date", "_ties",
                           F.coalesce(F.sum("_ties").over(w), F.lit(0)).alias("_before"))
    dated = (rows.where(F.col("close_date").isNotNull())
             .join(groups.where(F.col("close_date").isNotNull()), ["inspection_id", "close_date"])
             .withColumn("origin_rank", (F.col("_before") + (F.col("_ties") + 1) / 2.0).cast("double")))
    undated = sequence_within(rows.where(F.col("close_date").isNull()), ["inspection_id"],
                              [F.col(ORD)], "_nth")
    undated = (undated.join(groups.where(F.col("close_date").isNull()).select("inspection_id", "_before"),
                            "inspection_id")
               .withColumn("origin_rank", (F.col("_before") + F.col("_nth")).cast("double")))
    cols = rows.columns + ["origin_rank"]
    return dated.select(*cols).unionByName(undated.select(*cols))


def attach_origin(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Each clean row with ``inspection_urn``, the school of the row ranked exactly 1 among the
    rows of its inspection (see :func:`rank_origin_candidates`), else NULL: two schools tied on
    the earliest close date give NULL; if every date is NULL the first row in input order wins.

    Computed as two grouped aggregates, which combine map-side, and one join back on the id."""
    rows = _with_close_date(clean, register)
    by_date = rows.groupBy("inspection_id", "close_date").agg(
        F.count("*").alias("_n"), F.min_by("urn", ORD).alias("_first"))
    best = by_date.groupBy("inspection_id").agg(
        F.min_by(F.struct("close_date", "_n", "_first"),
                 F.struct(F.col("close_date").isNull(), F.col("close_date"))).alias("_b"))
    origin = best.select(
        F.col("inspection_id").alias("_o_id"),
        F.when(F.col("_b.close_date").isNull(), F.col("_b._first"))
        .when(F.col("_b._n") == 1, F.col("_b._first")).alias("inspection_urn"))
    out = rows.join(origin, rows["inspection_id"] == origin["_o_id"], "left").drop("_o_id", "close_date")
    return out


def origin_rows(attributed: DataFrame) -> DataFrame:
    """Rows listed under the school that was inspected (``urn = inspection_urn``)."""
    return attributed.where(F.col("urn") == F.col("inspection_urn"))


def propagate_to_successors(origins: DataFrame, closure: DataFrame) -> DataFrame:
    """Copy each origin row to every descendant of its school, replacing ``urn`` and adding
    ``level``, the closure Level of the (descendant, origin) pair. No date condition applies."""
    pairs = closure.select(F.col("URN").alias("_desc"), F.col("LinkURN").alias("_anc"),
                           F.col("Level").alias("level"))
    joined = origins.join(pairs, origins["urn"] == pairs["_anc"])
    cols = [F.col("_desc").alias("urn") if c == "urn" else F.col(c) for c in origins.columns]
    return joined.select(*cols, "level")


def recover_leftovers(attributed: DataFrame, calculated: DataFrame, strict: bool = False) -> DataFrame:
    """Attributed rows whose (urn, inspection_id) has no calculated row with a non-NULL overall
    grade. So a calculated row with a NULL grade also brings its published row back, and both
    appear; ``strict=True`` makes it a pure anti join on the keys."""
    calc = calculated
    if not strict:
        calc = calc.where(F.col("overall_effectiveness").isNotNull())
    keys = calc.select("urn", "inspection_id").distinct()
    return attributed.join(keys, ["urn", "inspection_id"], "left_anti")


def assemble_history(origins: DataFrame, inherited: DataFrame, leftovers: DataFrame) -> DataFrame:
    """Bag union of the three branches, tagged with ``_branch`` and ``_level`` for ordering."""
    body = list(HISTORY_BODY) + [ORD]
    o = origins.select(*body, F.lit(BRANCH_ORIGIN).alias("_branch"), F.lit(0).alias("_level"))
    i = inherited.select(*body, F.lit(BRANCH_INHERITED).alias("_branch"), F.col("level").alias("_level"))
    left = leftovers.select(*body, F.lit(BRANCH_LEFTOVER).alias("_branch"), F.lit(0).alias("_level"))
    return o.unionByName(i).unionByName(left)


def attach_status(history: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``establishment_status_code`` of the row's own school (NULL if unregistered)."""
    reg = register.select(F.col("urn").alias("_s_urn"), "establishment_status_code")
    return history.join(reg, history["urn"] == reg["_s_urn"], "left").drop("_s_urn")


def history_order(history: DataFrame) -> DataFrame:
    """Number each school's rows 1..n: publication date descending with NULL last, then
    origins, inherited rows (lower level first), leftovers, each in input order.

    Clean inspections have one row per school and date, so no school's history is long and one
    window per school needs a single shuffle."""
    order = [F.col("publication_date").desc_nulls_last(), F.col("_branch"), F.col("_level"), F.col(ORD)]
    return history.withColumn("history_order", F.row_number().over(Window.partitionBy("urn").orderBy(*order)))


def tie_order() -> Column:
    """Among rows of one school with one publication date, the order history_order gives."""
    return F.struct(F.col("_branch"), F.col("_level"), F.col(ORD))


def first_in_history(history: DataFrame) -> DataFrame:
    """Each school's row numbered 1, without numbering the rest: a grouped ``min_by`` over the
    same order (latest publication date, NULL last, then the tie order)."""
    key = F.struct(F.col("publication_date").isNull(), F.datediff(F.lit("9999-12-31").cast("date"),
                                                                   F.col("publication_date")), tie_order())
    body = [c for c in history.columns if c != "urn"]
    best = history.groupBy("urn").agg(F.min_by(F.struct(*body), key).alias("_b"))
    return best.select("urn", *[F.col("_b." + c).alias(c) for c in body]).withColumn("history_order", F.lit(1))


def history_projection(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS)
