"""Set operations and best-record deduplication.

"Keep the best row per key" is written as a grouped ``min_by`` over a struct sort key rather
than a ``row_number()`` window: the aggregate combines map-side, so the many repeats of one
inspection (listed again in every monthly release) collapse before the shuffle, and no key's
rows are gathered whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagebook.sources.tables import ORD


def distinct_rows(df: DataFrame, payload: list[str], order: str = ORD) -> DataFrame:
    """One row per distinct ``payload`` combination (NULL equals NULL), keeping the other
    columns of its first occurrence by ``order``."""
    others = [c for c in df.columns if c not in payload]
    firsts = df.groupBy(*payload).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_first"))
    return firsts.select(*[F.col("_first." + c).alias(c) if c in others else F.col(c) for c in df.columns])


def score_order(score: str = "rating_sum", order: str = ORD) -> Column:
    """Lowest score first, NULL scores last, then input order."""
    return F.struct(F.col(score).isNull(), F.col(score), F.col(order))


def best_per_key(df: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """The row with the smallest ``rank`` per ``keys`` (NULL keys form one group)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), rank).alias("_best"))
    return best.select(*[F.col("_best." + c).alias(c) if c in others else F.col(c) for c in df.columns])


def best_per_inspection(df: DataFrame, keys: tuple[str, ...] = ("urn", "inspection_id")) -> DataFrame:
    """One row per school and inspection: lowest rating sum, NULL last, then input order."""
    return best_per_key(df, list(keys), score_order())


def best_per_date(df: DataFrame, keys: tuple[str, ...] = ("urn", "inspection_date")) -> DataFrame:
    """One row per school and inspection date (NULL dates one group), same ranking."""
    return best_per_key(df, list(keys), score_order())
