"""History jobs: attribute each inspection to the school inspected, carry it to successor
schools, and number every school's history newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.operators import history as A
from lineagebook.operators import lineage as G
from lineagebook.operators import links as L
from lineagebook.plans.inspections import clean_inspections, layouts_for
from lineagebook.plans.links import successor_edges
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import Tables


class HistoryInputs:
    """Clean inspections (with input order), register and closure for one set of tables. ``clean`` gives the
    inspections where they are already derived."""

    def __init__(self, spark: SparkSession, root: str, files: DataFrame | None = None, clean: DataFrame | None = None):
        t = Tables(spark, root)
        self.register = L.conform_register(t.school_register())
        self.clean = cut_lineage(clean_inspections(layouts_for(spark, root, files)) if clean is None else clean)
        self._links = t.school_links()
        self._raw_register = t.school_register()
        self._closure: DataFrame | None = None

    @property
    def closure(self) -> DataFrame:
        if self._closure is None:
            self._closure = G.predecessor_closure(successor_edges(self._links, self._raw_register))
        return self._closure


def attributed_rows(inp: HistoryInputs) -> DataFrame:
    return cut_lineage(A.attach_origin(inp.clean, inp.register))


def history_from(clean: DataFrame, closure: DataFrame, register: DataFrame) -> DataFrame:
    """Ordered history from clean inspections (with ``_ord``), closure pairs and the register."""
    return A.history_order(unnumbered_history(clean, closure, register))


def unnumbered_history(clean: DataFrame, closure: DataFrame, register: DataFrame) -> DataFrame:
    """History rows with their ordering columns (``_branch``, ``_level``, ``_ord``) but no
    ``history_order`` yet."""
    attributed = cut_lineage(A.attach_origin(clean, register))
    origins = A.origin_rows(attributed)
    inherited = A.propagate_to_successors(origins, closure)
    calculated = origins.select("urn", "inspection_id", "overall_effectiveness").unionByName(
        inherited.select("urn", "inspection_id", "overall_effectiveness"))
    leftovers = A.recover_leftovers(attributed, calculated)
    assembled = A.assemble_history(origins, inherited, leftovers)
    return A.attach_status(assembled, register)


def histories_of(schools: DataFrame, clean: DataFrame, closure: DataFrame, register: DataFrame) -> DataFrame:
    """The history rows of ``schools`` (urn) alone, as :func:`history_from` gives them. Reads the inspections that
    they or their ancestors list; whose an inspection is depends on every school that lists it."""
    of = lambda df, few, key: df.join(few.select(F.col(key).alias("_few")), F.col(key).eqNullSafe(F.col("_few")), "left_semi")
    own = cut_lineage(closure.join(schools.select(F.col("urn").alias("URN")), "URN", "left_semi"))
    listing = schools.select("urn").unionByName(own.select(F.col("LinkURN").alias("urn"))).distinct()
    rows = of(clean, of(clean, listing, "urn").select("inspection_id").distinct(), "inspection_id")
    return A.history_order(of(unnumbered_history(rows, own, register), schools, "urn"))


def history_table(inp: HistoryInputs) -> DataFrame:
    return history_from(inp.clean, inp.closure, inp.register)


def build_history(spark: SparkSession, root: str) -> DataFrame:
    """Each school's ordered inspection history, counting inspections inherited from predecessors."""
    return A.history_projection(history_table(HistoryInputs(spark, root)))


def latest_inspection_per_school(spark: SparkSession, root: str) -> DataFrame:
    """Each school's latest inspection, counting those of its predecessors (its history row 1)."""
    inp = HistoryInputs(spark, root)
    return A.history_projection(A.first_in_history(unnumbered_history(inp.clean, inp.closure, inp.register)))


def rank_origin_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with their school's close date and its average rank within the inspection."""
    inp = HistoryInputs(spark, root)
    return A.rank_origin_candidates(inp.clean, inp.register).select(
        "urn", "inspection_id", "close_date", "origin_rank")


def attach_origin(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with the school where the inspection actually took place."""
    inp = HistoryInputs(spark, root)
    return attributed_rows(inp).select("urn", "inspection_id", "inspection_urn")


def origin_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows listed under the school that was inspected."""
    inp = HistoryInputs(spark, root)
    return A.origin_rows(attributed_rows(inp)).select("urn", "inspection_id", "inspection_urn")


def propagate_to_successors(spark: SparkSession, root: str) -> DataFrame:
    """Each origin inspection copied to every descendant school, with the pair's Level."""
    inp = HistoryInputs(spark, root)
    origins = A.origin_rows(attributed_rows(inp))
    return A.propagate_to_successors(origins, inp.closure).select(
        "urn", "inspection_id", "inspection_urn", "level")


def recover_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Published rows that attribution did not reproduce with a non-NULL grade."""
    inp = HistoryInputs(spark, root)
    attributed = attributed_rows(inp)
    origins = A.origin_rows(attributed)
    inherited = A.propagate_to_successors(origins, inp.closure)
    calculated = origins.select("urn", "inspection_id", "overall_effectiveness").unionByName(
        inherited.select("urn", "inspection_id", "overall_effectiveness"))
    return A.recover_leftovers(attributed, calculated).select("urn", "inspection_id", "inspection_urn")


def current_school_history(spark: SparkSession, root: str) -> DataFrame:
    """Each school's history rows keyed by its current school, predecessors' rows included."""
    inp = HistoryInputs(spark, root)
    hist = history_table(inp)
    current = G.resolve_current_id(inp.register, G.chain_ends(G.closure_edges(inp.closure)))
    return hist.join(current.select("urn", "current_urn"), "urn").select(
        "current_urn", "urn", "inspection_id", "publication_date", "overall_effectiveness", "history_order")
