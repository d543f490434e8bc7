"""Release ingestion jobs: from landed sheet rows to the clean inspection table.

The clean table has one row per (school, inspection) and per (school, inspection date): the
row with the lowest sum of the six scored grades, NULL sums last, ties by input order (monthly
files by name, sheet, then row; the historical workbook last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.operators import cleaning as C
from lineagebook.operators import dedup as D
from lineagebook.operators.schema import ReleaseLayouts, raw_release_cells, release_columns, release_order, typed_cells
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import ORD, Tables

KEY = ["file_id", "sheet_name", "row_number"]
RELEASE_NAMES = [n for n, _ in config.RELEASE_COLUMNS]
CLEAN_COLUMNS = [dict(config.AT_TIME_RENAMES).get(n, n) for n in RELEASE_NAMES]


def layouts_for(spark: SparkSession, root: str, files: DataFrame | None = None) -> ReleaseLayouts:
    t = Tables(spark, root)
    return ReleaseLayouts(t.sheet_rows(), t.release_files(), files)


def release_rows(layouts: ReleaseLayouts, monthly: bool = True, historical: bool = True,
                 raw_ids: bool = False) -> DataFrame:
    """Data rows in canonical typed columns, with ``_hist`` and input order ``_ord``."""
    return typed_rows(layouts.data_rows(monthly, historical), raw_ids)


def typed_rows(rows: DataFrame, raw_ids: bool = False) -> DataFrame:
    raw = rows.select(*KEY, "_hist", release_order().alias(ORD), *raw_release_cells())
    return raw.select(*KEY, "_hist", ORD, *typed_cells()).select(*KEY, *release_columns(raw_ids), "_hist", ORD)


def cleaned_rows(layouts: ReleaseLayouts, distinct: bool = False, files_apart: DataFrame | None = None) -> DataFrame:
    """Monthly and historical rows after key, id, label, date and sentinel cleaning, scored. With ``distinct``,
    rows that repeat an earlier one are left out, those of ``files_apart`` (file_id) only if it is one of theirs."""
    rows = C.drop_missing_keys(typed_rows(layouts.distinct_data_rows(files_apart=files_apart) if distinct else layouts.data_rows()))
    monthly = ~F.col("_hist")
    rows = rows.withColumns({
        "inspection_id": F.when(monthly, C.prefixed(F.col("inspection_id"))).otherwise(F.col("inspection_id")),
        "inspection_type": F.when(monthly, C.canonical_label(F.col("inspection_type")))
        .otherwise(F.col("inspection_type")),
    })
    rows = C.recode_sentinel(rows)
    return C.rating_sum(rows)


def clean_inspections(layouts: ReleaseLayouts, check: bool = True) -> DataFrame:
    """The clean inspection table with its internal ``_ord`` and ``rating_sum`` columns.

    Exact repeats share a score, so the best-row choice would keep the first of them; they are
    left out before that, while they are still text."""
    if check:
        layouts.check_mapped()
    rows = cleaned_rows(layouts, distinct=True).select(*RELEASE_NAMES, "rating_sum", ORD)
    best = D.best_per_date(D.best_per_inspection(rows))
    return best.withColumnsRenamed(dict(config.AT_TIME_RENAMES))


def clean_inspections_with_and_without(layouts: ReleaseLayouts, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`clean_inspections` of all workbooks, and of all but ``files`` (file_id), from one reading of the rows.

    The best row of an inspection among all workbooks is the better of its best rows on both sides. All workbooks
    together pass the column check, so no smaller set of them gives a column another name."""
    layouts.check_mapped()
    late = files.select("file_id", F.lit(True).alias("_late")).distinct()
    rows = cleaned_rows(layouts, distinct=True, files_apart=files).join(late, "file_id", "left").select(
        *RELEASE_NAMES, "rating_sum", ORD, "_late")
    best = cut_lineage(D.best_per_inspection(rows, ("urn", "inspection_id", "_late")))
    every, rest = D.best_per_inspection(best.drop("_late")), best.where("_late is null").drop("_late")
    return tuple(D.best_per_date(b).withColumnsRenamed(dict(config.AT_TIME_RENAMES)) for b in (every, rest))


def build_clean_inspections(spark: SparkSession, root: str) -> DataFrame:
    """All monthly and historical release rows conformed to one typed inspection table."""
    return clean_inspections(layouts_for(spark, root)).select(*CLEAN_COLUMNS)


def harmonise_releases(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rows in the canonical typed columns, whatever the layout; fails on an unmapped header."""
    lay = layouts_for(spark, root)
    lay.check_mapped()
    return release_rows(lay, historical=False).select(*KEY, *RELEASE_NAMES)


def conform_historical(spark: SparkSession, root: str) -> DataFrame:
    """Historical 2005-2015 workbook rows mapped to the canonical columns."""
    return release_rows(layouts_for(spark, root), monthly=False).select(*KEY, *RELEASE_NAMES)


def fill_missing_from(spark: SparkSession, root: str) -> DataFrame:
    """Monthly publication dates, copied from the inspection date where the sheet has no such column."""
    return release_rows(layouts_for(spark, root), historical=False).select(*KEY, "publication_date")


def fill_missing_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Monthly grade, safeguarding and at-time columns with the defaults for absent columns."""
    cols = list(config.SCORED_GRADES) + ["is_safeguarding_effective",
                                         "urn_at_time_of_latest_full_inspection",
                                         "laestab_at_time_of_latest_full_inspection"]
    return release_rows(layouts_for(spark, root), historical=False).select(*KEY, *cols)


def drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of monthly rows that carry an inspection number."""
    rows = release_rows(layouts_for(spark, root), historical=False)
    return C.drop_missing_keys(rows).select(*KEY)


def ensure_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inspection ids with the ITS prefix."""
    rows = C.drop_missing_keys(release_rows(layouts_for(spark, root), historical=False))
    return C.ensure_prefix(rows).select(*KEY, "inspection_id")


def canonicalise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inspection types with the two request labels unified."""
    rows = release_rows(layouts_for(spark, root), historical=False)
    return C.canonicalise_labels(rows).select(*KEY, "inspection_type")


def normalise_dates(spark: SparkSession, root: str) -> DataFrame:
    """Inspection and publication dates of monthly and historical rows as plain dates."""
    return release_rows(layouts_for(spark, root)).select(*KEY, "inspection_date", "publication_date")


def recode_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """The nine sub-grades with 0 recoded to 9."""
    rows = C.recode_sentinel(release_rows(layouts_for(spark, root)))
    return rows.select(*KEY, *config.SUB_GRADES)


def rating_sum(spark: SparkSession, root: str) -> DataFrame:
    """The sum of the six scored grades per release row, after recoding."""
    rows = C.rating_sum(C.recode_sentinel(release_rows(layouts_for(spark, root))))
    return rows.select(*KEY, "rating_sum")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised monthly rows with exact repeats collapsed to their first position."""
    lay = layouts_for(spark, root)
    lay.check_mapped()
    # Here a file's rows come in order of their numbers, whatever the sheet.
    order = F.struct(F.col(ORD)["file"], "row_number", F.col(ORD)["sheet"]).alias(ORD)
    rows = typed_rows(lay.distinct_data_rows(historical=False, rows_first=True)).select(*KEY, *RELEASE_NAMES, order)
    return D.distinct_rows(rows, RELEASE_NAMES).select(*KEY, *RELEASE_NAMES)


def best_per_inspection(spark: SparkSession, root: str) -> DataFrame:
    """One best-scored row per school and inspection across all releases."""
    lay = layouts_for(spark, root)
    lay.check_mapped()
    rows = cleaned_rows(lay, distinct=True).select(*RELEASE_NAMES, "rating_sum", ORD)
    return D.best_per_inspection(rows).withColumnsRenamed(dict(config.AT_TIME_RENAMES)).select(*CLEAN_COLUMNS)


def best_per_date(spark: SparkSession, root: str) -> DataFrame:
    """One best-scored row per school and inspection date; equals the clean inspection table."""
    return build_clean_inspections(spark, root)
