"""Small input tables built by the tests. All names, dates and identifiers are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

REGISTER_DDL = (
    "urn bigint, establishment_name string, open_date string, close_date string, "
    "reason_establishment_closed_code int, reason_establishment_opened_code int, "
    "establishment_status_name string, establishment_type_group_name string, "
    "phase_of_education_name string, type_of_establishment_name string, "
    "establishment_status_code int, statutory_low_age int, statutory_high_age int")

LINKS_DDL = "urn bigint, link_urn bigint, link_name string, link_type string, link_established_date string"


def school(urn, name="School", status="Closed", open_date=None, close_date=None, closed_reason=None,
           opened_reason=None, phase="Secondary", low=None, high=None, code=2):
    return (urn, name, open_date, close_date, closed_reason, opened_reason, status, "Group", phase,
            "Type", code, low, high)


def register(spark, rows):
    return spark.createDataFrame(rows, REGISTER_DDL)


def links(spark, rows):
    """Links in the given order, with the stored-order column the readers add."""
    df = spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], LINKS_DDL + ", _i long")
    return df.withColumn("_ord", F.struct(F.lit("links").alias("file"), F.col("_i").alias("row"))).drop("_i")


def link(urn, link_urn, link_type="Successor", date=None):
    return (urn, link_urn, None, link_type, date)


SHEET_DDL = "file_id bigint, sheet_name string, row_number int, cells array<string>"
FILES_DDL = ("file_id bigint, url string, file_name string, area_code int, release_month date, "
             "landed_at timestamp, sheet_names array<string>")

HEAD_A = ["URN", "LAESTAB", "School name", "Inspection number of latest full inspection", "Inspection type",
          "Inspection end date", "Overall effectiveness", "Category", "Sixth form provision (where applicable)",
          "Early years provision (where applicable)", "Effectiveness of leadership and management",
          "Outcomes for children and learners", "Quality of teaching, learning and assessment",
          "Personal development, behaviour and welfare"]
HEAD_C = ["URN ", "LAESTAB", "Inspection number of latest full inspection", "Inspection type", "Inspection date",
          "Publication date", "Overall effectiveness", "Category of concern", "16 to 19 study programmes",
          "Early years provision (where applicable)", "Effectiveness of leadership and management",
          "Quality of education", "Behaviour and attitudes", "Personal development",
          "Safeguarding is effective?", "URN at time of latest full inspection",
          "LAESTAB at time of latest full inspection"]
HEAD_H = ["URN", "LAESTAB", "Inspection number", "Inspection type", "Inspection end date", "First published date",
          "Overall effectiveness", "Category", "Sixth form provision", "Early years provision",
          "How well do pupils achieve", "Quality of teaching", "Behaviour and safety of pupils",
          "Leadership and management"]


def sheets(spark, rows):
    return spark.createDataFrame(rows, SHEET_DDL)


def manifest(spark, files):
    return spark.createDataFrame(
        [(fid, f"https://x/{name}", name, 1, month, dt.datetime(2020, 1, 1), names)
         for fid, name, month, names in files], FILES_DDL)


def sheet(fid, name, header, data):
    out = [(fid, name, 1, ["Title"]), (fid, name, 2, header)]
    out += [(fid, name, 3 + i, row) for i, row in enumerate(data)]
    return out
