"""Value cleaning for harmonised release rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineagebook import config


def drop_missing_keys(df: DataFrame, col: str = "inspection_id", only_monthly: bool = True) -> DataFrame:
    """Drop monthly rows with no inspection number (historical rows are not filtered)."""
    keep = F.col(col).isNotNull()
    if only_monthly and "_hist" in df.columns:
        keep = keep | F.col("_hist")
    return df.where(keep)


def prefixed(c: Column, prefix: str = config.INSPECTION_ID_PREFIX) -> Column:
    """``prefix`` + text unless the text contains ``prefix`` anywhere (case-sensitive)."""
    return F.when(c.contains(prefix), c).otherwise(F.concat(F.lit(prefix), c))


def ensure_prefix(df: DataFrame, col: str = "inspection_id",
                  prefix: str = config.INSPECTION_ID_PREFIX) -> DataFrame:
    return df.withColumn(col, prefixed(F.col(col), prefix))


def canonical_label(c: Column, labels: tuple[str, ...] = config.LABELS_MISSING_FULL_STOP) -> Column:
    """Add the missing final full stop to the listed labels; other text is untouched."""
    return F.when(c.isin(*labels), F.concat(c, F.lit("."))).otherwise(c)


def canonicalise_labels(df: DataFrame, col: str = "inspection_type") -> DataFrame:
    return df.withColumn(col, canonical_label(F.col(col)))


def recoded(c: Column, old: int = 0, new: int = config.NOT_APPLICABLE_GRADE) -> Column:
    return F.when(c == old, F.lit(new)).otherwise(c)


def recode_sentinel(df: DataFrame, cols: tuple[str, ...] = config.SUB_GRADES,
                    old: int = 0, new: int = config.NOT_APPLICABLE_GRADE) -> DataFrame:
    """Recode ``old`` to ``new`` in ``cols``; NULL stays NULL."""
    return df.withColumns({c: recoded(F.col(c), old, new).cast("int") for c in cols})


def rating_sum_column(cols: tuple[str, ...] = config.SCORED_GRADES) -> Column:
    """Sum of the scored grades; NULL when any is NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total.cast("int")


def rating_sum(df: DataFrame, cols: tuple[str, ...] = config.SCORED_GRADES) -> DataFrame:
    return df.withColumn("rating_sum", rating_sum_column(cols))
