"""Each job against its reference SQL over the same tables, and properties of the outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import compare
from lineagebook.plans import history, history_sql, inspections, inspections_sql, links, links_sql, releases
from lineagebook.plans import releases_sql, reports

CASES = [
    (links.build_successor_links, links_sql.SUCCESSOR_EDGES_SQL),
    (links.link_rule_audit, links_sql.LINK_RULE_AUDIT_SQL),
    (links.build_predecessors, links_sql.PREDECESSORS_SQL),
    (links.build_current_urn, links_sql.CURRENT_URN_SQL),
    (links.distinct_keep_first, links_sql.DISTINCT_KEEP_FIRST_SQL),
    (links.orphan_links, links_sql.ORPHAN_LINKS_SQL),
    (links.lineage_groups, links_sql.LINEAGE_GROUPS_SQL),
    (inspections.build_clean_inspections, inspections_sql.CLEAN_INSPECTIONS_SQL),
    (inspections.distinct_rows, inspections_sql.DISTINCT_ROWS_SQL),
    (inspections.conform_historical, inspections_sql.CONFORM_HISTORICAL_SQL),
    (releases.resolve_aliases, inspections_sql.RESOLVE_ALIASES_SQL),
    (releases.schema_drift_timeline, releases_sql.SCHEMA_DRIFT_SQL),
    (releases.release_profile, releases_sql.RELEASE_PROFILE_SQL),
    (releases.late_release_files, releases_sql.LATE_RELEASE_FILES_SQL),
    (releases.list_sheets, releases_sql.LIST_SHEETS_SQL),
    (releases.detect_new_release, inspections_sql.DETECT_NEW_RELEASE_SQL),
    (history.build_history, history_sql.HISTORY_SQL),
    (history.rank_origin_candidates, history_sql.RANK_ORIGIN_SQL),
    (reports.grade_transitions, inspections_sql.GRADE_TRANSITIONS_SQL),
    (reports.inspection_interval_stats, inspections_sql.INTERVAL_STATS_SQL),
    (reports.monthly_grade_snapshot, history_sql.MONTHLY_SNAPSHOT_SQL),
    (reports.rating_as_of, history_sql.RATING_AS_OF_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert compare.diff(job(spark, sf001), con, sql) == ""


def test_odd_tables_history(spark, data_dir):
    root = compare.data_root("odd")
    assert compare.diff(history.build_history(spark, root), compare.duck(root), history_sql.HISTORY_SQL) == ""


def test_history_properties(spark, sf001):
    hist = history.build_history(spark, sf001)
    per = hist.groupBy("urn").agg(F.count("*").alias("n"), F.max("history_order").alias("m"),
                                  F.count_distinct("history_order").alias("d"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0
    clean = inspections.build_clean_inspections(spark, sf001).select("urn", "inspection_id")
    assert clean.join(hist, ["urn", "inspection_id"], "left_anti").count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = history.build_history(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = history.build_history(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare.rows_of(a) == compare.rows_of(b)


def test_approximations(spark, sf001):
    exact = {r[0]: r[1] for r in reports._monthly_rows_with_month(spark, sf001)
             .where(F.col("release_month").isNotNull()).groupBy("release_month")
             .agg(F.count_distinct("urn")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_schools_per_month(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    gaps = reports._gaps_by_phase(spark, sf001).collect()
    by_phase = {}
    for r in gaps:
        by_phase.setdefault(r["phase_of_education"], []).append(r["gap"])
    for r in reports.approx_inspection_interval_quantiles(spark, sf001).collect():
        values = sorted(by_phase[r["phase_of_education"]])
        n = len(values)
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
