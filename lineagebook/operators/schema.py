"""Schema harmonisation for releases whose column names drift between files.

Sheets are stored as rows of text cells: ``(file_id, sheet_name, row_number, cells)``. Row 2
holds the headers. Headers are cleaned to snake_case names, profiled across all monthly data
sheets, and resolved to canonical names by alias rules. The result is one small *layout* per
sheet, a map from canonical name to cell position, that is joined to the data rows; a single
projection then reads every canonical column from its position, whatever the layout.

Only headers (one row per sheet) are ever aggregated; data rows flow through one join and one
projection, with no per-file branches in the plan.
"""

from __future__ import annotations

import copy
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineagebook import config
from lineagebook.functions.columns import clean_name, release_date
from lineagebook.operators.ranking import sequence_within
from lineagebook.session import cut_lineage

SHEET_KEY = ("file_id", "sheet_name")
RELEASE_NAMES = [n for n, _ in config.RELEASE_COLUMNS]
SEPARATOR = "\x1f"  # between the cells of a row that is one text
ROWS_PER_TASK = 250_000  # sheet rows that one task compares at a time


class UnmappedColumnError(ValueError):
    """A release column matches no alias or keep rule."""


def data_sheet_names(monthly: bool = True, historical: bool = True) -> tuple[str, ...]:
    names: tuple[str, ...] = ()
    if monthly:
        names += config.MONTHLY_SHEET_NAMES
    if historical:
        names += (config.HISTORICAL_SHEET_NAME,)
    return names


def header_cells(sheet_rows: DataFrame, sheet_names: tuple[str, ...]) -> DataFrame:
    """One row per header cell of the named sheets: ``column_position`` (1-based), ``raw_header``."""
    headers = sheet_rows.where((F.col("row_number") == config.HEADER_ROW)
                               & F.col("sheet_name").isin(*sheet_names))
    return headers.select(
        "file_id", "sheet_name",
        F.posexplode("cells").alias("_pos", "raw_header"),
    ).select("file_id", "sheet_name", (F.col("_pos") + 1).cast("int").alias("column_position"), "raw_header")


def clean_names(headers: DataFrame) -> DataFrame:
    """Add ``column_name``, the clean snake_case name; a name repeated within one header row gets
    ``_2``, ``_3`` ... in position order.

    Releases share their header texts, so each text is cleaned once and not once per sheet."""
    headers = cut_lineage(headers)
    text = F.coalesce("raw_header", F.lit(""))
    names = headers.select(text.alias("_text")).distinct().select("_text", clean_name(F.col("_text")).alias("_base"))
    base = headers.join(names, text == F.col("_text"))
    w = Window.partitionBy("file_id", "sheet_name", "_base").orderBy("column_position")
    n = F.row_number().over(w)
    return base.select(
        "file_id", "sheet_name", "column_position", "raw_header",
        F.when(n == 1, F.col("_base")).otherwise(F.concat_ws("_", F.col("_base"), n.cast("string")))
        .alias("column_name"),
    )


def column_inventory(sheet_rows: DataFrame) -> DataFrame:
    """One row per monthly data sheet and header cell, with its clean name."""
    cleaned = clean_names(header_cells(sheet_rows, config.MONTHLY_SHEET_NAMES))
    return cleaned.select("file_id", "sheet_name", "column_position", "column_name")


def is_excluded(name: Column, also: tuple[str, ...] = ()) -> Column:
    part = F.lit(False)
    for p in config.EXCLUDED_NAME_PARTS:
        part = part | name.contains(p)
    return part | name.isin(*config.EXCLUDED_NAMES, *also)


def exclude_columns(inventory: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Drop descriptive and obsolete columns, by substring or exact name. ``also`` names further
    clean column names to leave out, for releases that carry columns of their own."""
    return inventory.where(~is_excluded(F.col("column_name"), also))


def column_frequency(kept: DataFrame) -> DataFrame:
    """Number of distinct monthly data sheets carrying each kept column name."""
    return kept.groupBy("column_name").agg(
        F.count_distinct("file_id", "sheet_name").alias("n_sheets"))


def alias_target(name: Column) -> Column:
    """The canonical name an explicit alias or keep rule gives ``name``, else NULL."""
    expr = None
    for canonical, sources in config.COLUMN_ALIASES:
        cond = name.isin(*sources)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr


def resolve_aliases(frequency: DataFrame, n_sheets_total: int) -> DataFrame:
    """Canonical name per kept column: the first matching alias rule, else the name itself when
    every monthly data sheet carries it, else NULL (unmapped)."""
    return frequency.select(
        "column_name", "n_sheets",
        F.coalesce(alias_target(F.col("column_name")),
                   F.when(F.col("n_sheets") == F.lit(n_sheets_total), F.col("column_name"))
                   ).alias("canonical"),
    )


def manifest_latest(release_files: DataFrame) -> DataFrame:
    """One row per file: its latest landing's file name and sheet list, and its first landing time."""
    latest = release_files.groupBy("file_id").agg(
        F.max_by(F.struct("file_name", "url", "area_code", "release_month", "sheet_names"),
                 "landed_at").alias("_l"),
        F.min("landed_at").alias("first_landed_at"))
    return latest.select("file_id", "_l.*", "first_landed_at")


class ReleaseLayouts:
    """Header profile of a set of release files, and the per-sheet layouts derived from it.

    ``files`` restricts ingestion to those file ids. Without it every landed sheet row is read,
    also of files the manifest lacks: those have no file name, which only matters for ties.

    ``also_excluded`` names clean column names to leave out beside the usual ones. ``spread`` deals
    the data rows to that many partitions first, for landings of a few large row groups.

    ``keep_rule`` decides names no alias rule covers: ``"all_sheets"`` keeps a name that every
    monthly data sheet carries (the rule for a full rebuild); ``"known"`` keeps only canonical
    names, for ingesting files one at a time, when no single file shows what every file holds."""

    def __init__(self, sheet_rows: DataFrame, release_files: DataFrame, files: DataFrame | None = None,
                 keep_rule: str = "all_sheets", also_excluded: tuple[str, ...] = (), spread: int | None = None):
        if keep_rule not in ("all_sheets", "known"):
            raise ValueError(f"unknown keep rule {keep_rule!r}")
        self.keep_rule = keep_rule
        self.also_excluded = tuple(also_excluded)
        self.spread = spread
        self.manifest = manifest_latest(release_files)
        self.sheet_rows = sheet_rows
        if files is not None:
            wanted = files.select("file_id").distinct()
            self.manifest = self.manifest.join(wanted, "file_id", "left_semi")
            self.sheet_rows = sheet_rows.join(wanted, "file_id", "left_semi")
        self._n_monthly: int | None = None
        self._headers: DataFrame | None = None
        self._layouts: DataFrame | None = None

    def without(self, files: DataFrame) -> ReleaseLayouts:
        """The same layouts for the rows of all workbooks but ``files`` (file_id)."""
        rest = copy.copy(self)
        rest.sheet_rows = self.sheet_rows.join(files, "file_id", "left_anti")
        return rest

    # profile -------------------------------------------------------------------------------
    def headers(self) -> DataFrame:
        """Clean header cells of every data sheet (one row per sheet and column), materialised
        once in the checkpoint folder: every later profile step reads this small table."""
        if self._headers is None:
            cleaned = clean_names(header_cells(self.sheet_rows, data_sheet_names()))
            self._headers = cut_lineage(cleaned.withColumn(
                "_hist", F.col("sheet_name") == config.HISTORICAL_SHEET_NAME))
        return self._headers

    def inventory(self) -> DataFrame:
        return self.headers().where(~F.col("_hist")).select(
            "file_id", "sheet_name", "column_position", "column_name")

    def kept(self) -> DataFrame:
        return exclude_columns(self.inventory(), self.also_excluded)

    def n_monthly_sheets(self) -> int:
        if self._n_monthly is None:
            self._n_monthly = self.inventory().select(*SHEET_KEY).distinct().count()
        return self._n_monthly

    def resolved(self) -> DataFrame:
        freq = column_frequency(self.kept())
        if self.keep_rule == "known":
            return freq.select("column_name", "n_sheets", F.coalesce(
                alias_target(F.col("column_name")),
                F.when(F.col("column_name").isin(*RELEASE_NAMES), F.col("column_name"))).alias("canonical"))
        return resolve_aliases(freq, self.n_monthly_sheets())

    def unmapped(self) -> DataFrame:
        bad = self.resolved().where(F.col("canonical").isNull()).select("column_name")
        return (self.kept().join(bad, "column_name")
                .join(self.manifest.select("file_id", "file_name"), "file_id", "left")
                .select("file_id", "file_name", "sheet_name", "column_name"))

    def check_mapped(self) -> None:
        """Raise :class:`UnmappedColumnError` naming files and columns no rule maps."""
        rows = self.unmapped().orderBy("file_name", "sheet_name", "column_name").limit(10).collect()
        if rows:
            detail = "; ".join(f"{r['file_name']} [{r['sheet_name']}]: {r['column_name']}" for r in rows)
            raise UnmappedColumnError(f"release columns with no alias or keep rule: {detail}")

    # layouts -------------------------------------------------------------------------------
    def _monthly_positions(self) -> DataFrame:
        mapped = self.kept().join(self.resolved().where(F.col("canonical").isNotNull())
                                  .select("column_name", "canonical"), "column_name")
        return mapped.select(*SHEET_KEY, "canonical", "column_position")

    def _historical_positions(self) -> DataFrame:
        cleaned = self.headers().where(F.col("_hist"))
        target = None
        for src, canonical in config.HISTORICAL_COLUMNS:
            cond = F.col("column_name") == src
            target = F.when(cond, F.lit(canonical)) if target is None else target.when(cond, F.lit(canonical))
        return (cleaned.select(*SHEET_KEY, target.alias("canonical"), "column_position")
                .where(F.col("canonical").isNotNull()))

    def layouts(self, monthly: bool = True, historical: bool = True) -> DataFrame:
        """One row per data sheet: ``_layout``, the 1-based cell position of each canonical column
        in :data:`RELEASE_NAMES` order (NULL when the sheet lacks it; the first position wins if
        two headers map to one name), ``_hist``, and the sheet's input order
        keys ``_file_name`` and ``_sheet_pos``. Materialised once per selection."""
        if monthly and historical and self._layouts is not None:
            return self._layouts
        parts = []
        if monthly:
            parts.append(self._monthly_positions().withColumn("_hist", F.lit(False)))
        if historical:
            parts.append(self._historical_positions().withColumn("_hist", F.lit(True)))
        pos = parts[0]
        for p in parts[1:]:
            pos = pos.unionByName(p)
        first = pos.groupBy(*SHEET_KEY, "_hist", "canonical").agg(F.min("column_position").alias("p"))
        by_name = first.groupBy(*SHEET_KEY, "_hist").agg(
            F.map_from_entries(F.collect_list(F.struct("canonical", "p"))).alias("_names"))
        per_sheet = by_name.select(*SHEET_KEY, "_hist", F.array(*[
            F.try_element_at(F.col("_names"), F.lit(n)) for n in RELEASE_NAMES]).alias("_layout"))
        sheets = self.manifest.select(
            "file_id", F.col("file_name").alias("_file_name"), F.col("sheet_names").alias("_sheet_names"))
        out = cut_lineage(per_sheet.join(sheets, "file_id", "left").select(
            *SHEET_KEY, "_hist", "_layout", "_file_name",
            F.array_position(F.col("_sheet_names"), F.col("sheet_name")).cast("int").alias("_sheet_pos")))
        if monthly and historical:
            self._layouts = out
        return out

    def _listed_rows(self, monthly: bool, historical: bool) -> DataFrame:
        names = data_sheet_names(monthly, historical)
        rows = self.sheet_rows.where((F.col("row_number") >= config.FIRST_DATA_ROW)
                                     & F.col("sheet_name").isin(*names))
        if self.spread:
            rows = rows.repartition(self.spread, "file_id", "sheet_name", "row_number")
        return rows

    def data_rows(self, monthly: bool = True, historical: bool = True) -> DataFrame:
        """Data rows (row 3 on) of the data sheets, each with its sheet's layout columns."""
        # The layouts are read back from files, so Spark knows their size and picks the join by it.
        return self._listed_rows(monthly, historical).join(self.layouts(monthly, historical), list(SHEET_KEY))

    def distinct_data_rows(self, monthly: bool = True, historical: bool = True, rows_first: bool = False,
                           files_apart: DataFrame | None = None) -> DataFrame:
        """:meth:`data_rows` without repeats: of all rows with the same canonical cells only the first in input order
        (with ``rows_first``, a file's rows come in order of their numbers, whatever the sheet). ``cells`` holds the canonical
        cells alone. Rows of ``files_apart`` (file_id) are compared among themselves only, so that the rows of the other workbooks
        are what they are without those.

        Every month lists most inspections again, so few rows are left to be typed and compared. A row's place in the order
        is one number, which lets Spark collapse the repeats in a hash table instead of sorting all rows. To keep that table
        small, a row's cells are one text there (an absent cell is an empty one) and its layout is the number of a sheet that
        has it; only rows with the separator inside a cell keep their cells apart."""
        order = [F.col("_hist"), F.coalesce("_file_name", F.lit(chr(0x10FFFF))), F.col("_sheet_pos")]
        tied = Window.partitionBy(*order[:2 if rows_first else 3])
        layouts = self.layouts(monthly, historical).withColumn("_side", F.lit(False))
        if files_apart is not None:
            layouts = layouts.drop("_side").join(files_apart.select("file_id", F.lit(True).alias("_side")).distinct(), "file_id", "left")
        sheets = cut_lineage(sequence_within(layouts, [], order + [F.col(k) for k in SHEET_KEY], "_sheet").select(
            "*", F.min("_sheet").over(tied).alias("_group"),
            F.transform("_layout", lambda p, i: F.when(p.isNotNull(), i + 1)).alias("_canonical"),
        ).withColumn("_kind", F.min("_sheet").over(Window.partitionBy("_hist", "_canonical", "_side"))))
        within = F.shiftleft(F.col("row_number").cast("bigint"), 32) + F.col("_sheet")
        size = F.lit(Decimal(10) ** 19)  # more than any place within a group
        # Each cell is looked up by an expression of its own, as a loop over the layout is interpreted and takes twice the time. The
        # few rows that keep their cells apart have the loop: a second copy of the lookups makes a method too long to be compiled.
        cells = [F.coalesce(F.try_element_at("cells", F.col("_layout")[i]), F.lit("")) for i in range(len(RELEASE_NAMES))]
        loop = F.transform("_layout", lambda p: F.coalesce(F.try_element_at(F.col("cells"), p), F.lit("")))
        texts = self._listed_rows(monthly, historical).join(
            sheets.select(*SHEET_KEY, "_layout", "_kind", "_group", "_sheet"), list(SHEET_KEY)).select(
            "_kind", "cells", "_layout", F.concat_ws(SEPARATOR, *cells).alias("_text"),
            (F.col("_group").cast("decimal(10,0)") * size + within.cast("decimal(19,0)")).alias("_place"))
        apart = F.substring_index("_text", SEPARATOR, len(RELEASE_NAMES)) != F.col("_text")
        # Dealt out by their text, in as many parts as there are rows for: a task's hash table has the same size for any input.
        parts = max(1, -(-self.sheet_rows.count() // ROWS_PER_TASK))
        first = texts.select("_kind", "_text", F.when(apart, loop).alias("_apart"), "_place").repartition(
            parts, "_kind", "_text").groupBy("_kind", "_text", "_apart").agg((F.min("_place") % size).cast("bigint").alias("_place"))
        return first.select(
            F.coalesce("_apart", F.split("_text", SEPARATOR)).alias("cells"), F.shiftright("_place", 32).cast("int").alias("row_number"),
            F.col("_place").bitwiseAND(F.lit(2 ** 32 - 1)).cast("int").alias("_sheet"),
        ).join(sheets.select("_sheet", *SHEET_KEY, "_hist", F.col("_canonical").alias("_layout"), "_file_name", "_sheet_pos"), "_sheet").drop("_sheet")


def _position(name: str) -> Column:
    return F.col("_layout").getItem(RELEASE_NAMES.index(name))


def _cell(name: str) -> Column:
    raw = F.try_element_at(F.col("cells"), _position(name))
    # Empty cells are NULL everywhere; the null tokens only in monthly sheets.
    is_token = F.when(F.col("_hist"), raw == "").otherwise(raw.isin("", *config.MONTHLY_NULL_TOKENS))
    return F.when(~is_token, raw)


def _present(name: str) -> Column:
    return _position(name).isNotNull()


def raw_release_cells() -> list[Column]:
    """First step of reading a row: each canonical column's cell text (``_c_<name>``, NULL for
    missing, empty or null-token cells) and whether the sheet has the column (``_p_<name>``).
    Kept as its own projection so every cell is looked up once per row."""
    names = [n for n, _ in config.RELEASE_COLUMNS]
    return ([_cell(n).alias("_c_" + n) for n in names]
            + [_present(n).alias("_p_" + n) for n in names])


def typed_cells() -> list[Column]:
    """Second step: all whole-number cells as one array ``_numbers`` and all date cells as ``_dates``, each in the order
    of :data:`config.RELEASE_COLUMNS`, beside the text cells and the ``_p_`` columns.

    A loop over the cells keeps the generated code short. Converted column by column, they make one method that is too
    long for the JVM to compile, and every row is then interpreted."""
    of = lambda kinds: F.array(*[F.col("_c_" + n) for n in names_of(*kinds)])
    return ([F.transform(of(("int", "bigint")), lambda c: c.try_cast("bigint")).alias("_numbers"),
             F.transform(of(("date",)), release_date).alias("_dates")]
            + [F.col("_c_" + n) for n in names_of("string")] + [F.col("_p_" + n) for n in RELEASE_NAMES])


def names_of(*types: str) -> list[str]:
    return [n for n, t in config.RELEASE_COLUMNS if t in types]


def release_columns(raw_ids: bool = False) -> list[Column]:
    """Last step: the canonical typed columns from the :func:`typed_cells`.

    Absent ``publication_date`` copies ``inspection_date``; absent scored grades are 9, absent
    safeguarding ``'9'``, absent at-time identifiers NULL; a present column keeps its NULLs.
    Historical inspection numbers become ``ITS`` + digits (``ITSNA`` when missing) unless
    ``raw_ids``; monthly ids keep their text here."""
    types = dict(config.RELEASE_COLUMNS)
    out: dict[str, Column] = {}
    for i, name in enumerate(names_of("int", "bigint")):
        out[name] = F.col("_numbers").getItem(i).try_cast(types[name])
    for i, name in enumerate(names_of("date")):
        out[name] = F.col("_dates").getItem(i)
    for name in names_of("string"):
        out[name] = F.col("_c_" + name)
    hist_id = F.concat(F.lit(config.INSPECTION_ID_PREFIX),
                       F.coalesce(F.col("_c_inspection_id").try_cast("bigint").cast("string"),
                                  F.lit(config.MISSING_NUMBER_TEXT)))
    if not raw_ids:
        out["inspection_id"] = F.when(F.col("_hist"), hist_id).otherwise(out["inspection_id"])
    out["publication_date"] = F.when(F.col("_p_publication_date"), out["publication_date"]) \
        .otherwise(out["inspection_date"])
    for g in config.SCORED_GRADES:
        out[g] = F.when(F.col("_p_" + g), out[g]).otherwise(F.lit(config.NOT_APPLICABLE_GRADE))
    out["is_safeguarding_effective"] = F.when(F.col("_p_is_safeguarding_effective"),
                                              out["is_safeguarding_effective"]) \
        .otherwise(F.lit(config.NOT_APPLICABLE_TEXT))
    return [out[n].cast(types[n]).alias(n) for n, _ in config.RELEASE_COLUMNS]


def release_order() -> Column:
    """Input order of a release row: monthly before historical, then file name by code point, the
    sheet's position in its workbook, and row number. Workbooks that the manifest lacks follow the others."""
    return F.struct(F.col("_hist").alias("hist"), F.coalesce("_file_name", F.lit(chr(0x10FFFF))).alias("file"),
                    F.col("_sheet_pos").alias("sheet"), F.col("row_number").alias("row"))
