"""CSV extracts in, CSV tables out.

Extracts are read by header name as text (no inference). A CSV field cannot tell a blank text
from a missing one. A blank status stays an empty text, since the edge rules tell it from an unknown
one; every other blank field is read as NULL. Quoted text may hold commas, quotes and line breaks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.functions.columns import clean_name
from lineagebook.sources.tables import ORD

LINKS_CSV_COLUMNS = ("urn", "link_urn", "link_name", "link_type", "link_established_date")

REGISTER_CSV_COLUMNS = (
    "urn", "establishment_name", "open_date", "close_date", "reason_establishment_closed_code",
    "reason_establishment_opened_code", "establishment_status_name", "establishment_type_group_name",
    "phase_of_education_name", "type_of_establishment_name", "establishment_status_code",
    "statutory_low_age", "statutory_high_age",
)

# Numeric register and link columns, typed after reading.
_NUMERIC = {"urn": "bigint", "link_urn": "bigint", "reason_establishment_closed_code": "int",
            "reason_establishment_opened_code": "int", "establishment_status_code": "int",
            "statutory_low_age": "int", "statutory_high_age": "int"}

# Text columns in which a blank means something.
_KEPT_BLANK = ("establishment_status_name",)

# A null marker that cannot occur in the extracts, so that no text is taken for it.
_NO_NULL_MARKER = "\u0000"


def latest_snapshot(spark: SparkSession, pattern: str) -> str:
    """The path matching ``pattern`` whose name sorts last. Extracts carry their date in the name, year
    first, so that is the newest one."""
    path = spark.read.format("binaryFile").load(pattern).agg(F.max("path")).first()[0]
    if path is None:
        raise FileNotFoundError(f"no extract matches {pattern}")
    return path


def dated_snapshot(folder: str, name: str, day: dt.date) -> str:
    """The path of the extract ``name`` of one day, such as ``links20260131.csv``."""
    return f"{folder.rstrip('/')}/{name}{day:%Y%m%d}.csv"


def read_csv_snapshot(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read the declared columns of a headered CSV extract as text. Columns are found by their cleaned
    header names, whatever their order and whatever else the extract holds; a missing one is an error
    that names it. Numeric columns are then cast (text that is not a number becomes NULL) and ``_ord``
    records each row's file and position for order-sensitive steps.

    Since records may span lines, each file is read by one task; an extract may come as many files."""
    df = (spark.read.option("inferSchema", False).option("multiLine", True)
          .option("header", True).option("escape", '"')
          .option("nullValue", _NO_NULL_MARKER).option("mode", "FAILFAST")
          .csv(path))
    headers = spark.createDataFrame([(i, h) for i, h in enumerate(df.columns)], "i int, h string")
    names = [r[0] for r in headers.orderBy("i").select(clean_name(F.col("h"))).collect()]
    if missing := [c for c in columns if c not in names]:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    origin = F.col("_metadata")
    df = df.select(*[F.col(f"`{df.columns[names.index(c)]}`").alias(c) for c in columns],
                   origin["file_path"].alias("_file"), origin["file_block_start"].alias("_block"))
    typed = [F.col(c).try_cast(_NUMERIC[c]).alias(c) if c in _NUMERIC else
             F.coalesce(F.col(c), F.lit("")).alias(c) if c in _KEPT_BLANK else F.nullif(F.col(c), F.lit("")).alias(c)
             for c in columns]
    # Splits of one file are read in block order; ids increase along each split.
    ordered = df.select(*typed, F.struct(F.col("_file").alias("file"), F.col("_block").alias("block"),
                                         F.monotonically_increasing_id().alias("row")).alias(ORD))
    return ordered


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_snapshot(spark, path, LINKS_CSV_COLUMNS)


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_snapshot(spark, path, REGISTER_CSV_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV (a folder of part files); NULL is written as empty and
    text keeps its leading and trailing spaces."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
