"""Take in the workbooks whose columns are all known, and set the others aside.

A new column in one workbook must not stop the rest. Each workbook is judged as a whole: if one of its monthly
sheets has a column that no rule maps, all its rows are kept unchanged in a table of their own, until someone
extends the rules or excludes the column; then it can be admitted like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.operators.schema import SHEET_KEY, ReleaseLayouts
from lineagebook.plans.inspections import KEY, RELEASE_NAMES, release_rows
from lineagebook.session import checkpoint_dir, cut_lineage
from lineagebook.sources.tables import Tables, read_table


def judged_sheets(layouts: ReleaseLayouts) -> DataFrame:
    """One row per monthly data sheet: ``admitted`` (no sheet of its workbook has an unknown column), the sheet's
    ``unmapped_columns`` in order, and its number of ``data_rows``."""
    rows = layouts.sheet_rows.where(F.col("sheet_name").isin(*config.MONTHLY_SHEET_NAMES)).groupBy(*SHEET_KEY).agg(
        F.count_if(F.col("row_number") >= config.FIRST_DATA_ROW).alias("data_rows"))
    unknown = layouts.unmapped().groupBy(*SHEET_KEY).agg(F.sort_array(F.collect_set("column_name")).alias("unmapped_columns"))
    refused = unknown.select("file_id", F.lit(False).alias("_ok")).distinct()
    return rows.join(unknown, list(SHEET_KEY), "left").join(refused, "file_id", "left").select(
        *SHEET_KEY, F.coalesce("_ok", F.lit(True)).alias("admitted"),
        F.coalesce("unmapped_columns", F.array().cast("array<string>")).alias("unmapped_columns"), "data_rows")


def admit(layouts: ReleaseLayouts, admitted_path: str, refused_path: str) -> DataFrame:
    """Write the admitted workbooks' rows in the canonical typed columns to ``admitted_path`` and the others' rows as they
    are to ``refused_path``. Returns :func:`judged_sheets`."""
    sheets = cut_lineage(judged_sheets(layouts))
    refused = sheets.where(~F.col("admitted")).select("file_id").distinct()
    release_rows(layouts.without(refused)).select(*KEY, *RELEASE_NAMES).write.parquet(admitted_path)
    layouts.sheet_rows.join(refused, "file_id", "left_semi").write.parquet(refused_path)
    return sheets


def admit_release_workbooks(spark: SparkSession, root: str, extra_excluded: tuple[str, ...] = (), out_dir: str | None = None) -> DataFrame:
    """Judge all landed workbooks, those with unknown columns among them. The two tables are written to ``out_dir``, by
    default a new folder beside the session's checkpoints."""
    t = Tables(spark, root)
    landed = t.sheet_rows().unionByName(read_table(spark, root, "sheet_rows_unmapped"))
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/admission-{uuid.uuid4().hex}"
    layouts = ReleaseLayouts(landed, t.release_files(), also_excluded=extra_excluded)
    return admit(layouts, f"{out_dir}/admitted", f"{out_dir}/refused")
