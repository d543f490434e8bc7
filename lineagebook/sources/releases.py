"""Landed release workbooks: the file manifest and worksheet rows.

Workbooks land as rows of a manifest (``release_files``: one row per landing, with the
workbook's sheet names) and as worksheet rows of text cells (``sheet_rows``). These functions
list sheets, pick the data sheets and read data rows as header-value cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.functions.columns import null_if_token
from lineagebook.operators.schema import data_sheet_names, header_cells, manifest_latest


def list_sheets(release_files: DataFrame) -> DataFrame:
    """One row per file and sheet position (1-based); a file landed more than once lists the
    sheets of its latest landing. ``file_name`` is the URL's last path part."""
    latest = manifest_latest(release_files)
    return latest.select(
        "file_id",
        F.substring_index(F.col("url"), "/", -1).alias("file_name"),
        F.posexplode("sheet_names").alias("_p", "sheet_name"),
    ).select("file_id", "file_name", (F.col("_p") + 1).cast("int").alias("sheet_position"), "sheet_name")


def select_data_sheets(sheets: DataFrame, names: tuple[str, ...] = config.MONTHLY_SHEET_NAMES) -> DataFrame:
    """Sheets whose name is exactly one of ``names`` (case and spaces matter)."""
    return sheets.where(F.col("sheet_name").isin(*names))


def read_sheets(sheet_rows: DataFrame) -> DataFrame:
    """One row per data row (row 3 on) and header position of the data sheets: the raw header
    and the cell text, NULL when missing or empty or, in monthly sheets, exactly a null token.
    Cells beyond the header are ignored.

    Each sheet's header list is joined to its data rows (one small row per sheet), then the
    header positions are exploded; no cell-level shuffle is needed."""
    headers = (header_cells(sheet_rows, data_sheet_names())
               .groupBy("file_id", "sheet_name")
               .agg(F.sort_array(F.collect_list(F.struct("column_position", "raw_header"))).alias("_hdr")))
    rows = sheet_rows.where((F.col("row_number") >= config.FIRST_DATA_ROW)
                            & F.col("sheet_name").isin(*data_sheet_names()))
    joined = rows.join(headers, ["file_id", "sheet_name"])
    cells = joined.select("file_id", "sheet_name", "row_number", "cells",
                          F.explode("_hdr").alias("_h"))
    raw = F.try_element_at(F.col("cells"), F.col("_h.column_position"))
    historical = F.col("sheet_name") == config.HISTORICAL_SHEET_NAME
    value = F.when(historical, null_if_token(raw)).otherwise(null_if_token(raw, config.MONTHLY_NULL_TOKENS))
    return cells.select("file_id", "sheet_name", "row_number",
                        F.col("_h.column_position").alias("column_position"),
                        F.col("_h.raw_header").alias("header"), value.alias("value"))
