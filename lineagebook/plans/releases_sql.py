"""Reference SQL (DuckDB dialect) for release discovery and profiling jobs."""

from __future__ import annotations

from lineagebook import config
from lineagebook.plans.inspections_sql import RELEASE_ROWS_CTE

_PREFIX = config.ATTACHMENT_PREFIX
_ALLOWED = ", ".join(str(i) for i in config.ALLOWED_ATTACHMENT_IDS)
_DENIED = ", ".join(str(i) for i in config.DENIED_ATTACHMENT_IDS)
_DATA_SHEETS = ", ".join("'" + n + "'" for n in config.MONTHLY_SHEET_NAMES + (config.HISTORICAL_SHEET_NAME,))
_MONTHLY = ", ".join("'" + n + "'" for n in config.MONTHLY_SHEET_NAMES)


def _accepted(col: str) -> str:
    aid = (f"TRY_CAST(regexp_extract({col}, '{_PREFIX.replace('.', '[.]')}([^/]*)', 1) AS BIGINT)")
    on_host = f"contains({col}, '{_PREFIX}')"
    return (f"coalesce(((({on_host} AND contains({col}, '.xlsx') AND {aid} >= {config.MIN_ATTACHMENT_ID}) "
            f"OR ({on_host} AND {aid} IN ({_ALLOWED}))) "
            f"AND NOT ({on_host} AND coalesce({aid} IN ({_DENIED}), false))), false)")


SELECT_RELEASE_FILES_SQL = f"SELECT DISTINCT url FROM release_files WHERE {_accepted('url')}"

LIST_SHEETS_SQL = """
WITH latest AS (SELECT file_id, arg_max(url, landed_at) AS url, arg_max(sheet_names, landed_at) AS sheet_names
                FROM release_files GROUP BY file_id)
SELECT file_id, regexp_extract(url, '[^/]*$') AS file_name,
       generate_subscripts(sheet_names, 1)::INT AS sheet_position, unnest(sheet_names) AS sheet_name
FROM latest"""

SELECT_DATA_SHEETS_SQL = f"""WITH s AS ({LIST_SHEETS_SQL})
SELECT file_id, file_name, sheet_name FROM s WHERE sheet_name IN ({_MONTHLY})"""

LATE_RELEASE_FILES_SQL = """
WITH f AS (
  SELECT file_id, arg_max(file_name, landed_at) AS file_name, arg_max(area_code, landed_at) AS area_code,
         arg_max(release_month, landed_at) AS release_month, min(landed_at) AS first_landed_at
  FROM release_files GROUP BY file_id
)
SELECT a.file_id, a.file_name, a.area_code, a.release_month, a.first_landed_at FROM f a
WHERE a.release_month IS NOT NULL AND EXISTS (
  SELECT 1 FROM f b WHERE b.area_code = a.area_code AND b.release_month > a.release_month
                      AND b.first_landed_at < a.first_landed_at)"""

RELEASE_PROFILE_SQL = f"""
WITH latest AS (SELECT file_id, arg_max(sheet_names, landed_at) AS sheet_names FROM release_files GROUP BY file_id),
counts AS (
  SELECT file_id, list_count(list_filter(sheet_names, lambda x: x IN ({_DATA_SHEETS})))::INT AS data_sheets FROM latest
),
rows AS (
  SELECT file_id, count(*) AS n_data_rows,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM sheet_rows b WHERE b.file_id = a.file_id AND b.sheet_name = a.sheet_name
             AND b.row_number >= 3 AND b.row_number < a.row_number AND b.cells IS NOT DISTINCT FROM a.cells))
           AS n_repeated_rows
  FROM sheet_rows a WHERE row_number >= 3 AND sheet_name IN ({_DATA_SHEETS}) GROUP BY file_id
)
SELECT c.file_id, c.data_sheets, coalesce(r.n_data_rows, 0)::BIGINT AS n_data_rows,
       coalesce(r.n_repeated_rows, 0)::BIGINT AS n_repeated_rows
FROM counts c LEFT JOIN rows r USING (file_id)"""

SCHEMA_DRIFT_SQL = f"""WITH {RELEASE_ROWS_CTE}
SELECT i.column_name, r.canonical, min(f.release_month) AS first_month, max(f.release_month) AS last_month,
       count(DISTINCT (i.file_id, i.sheet_name))::BIGINT AS n_sheets
FROM inventory i LEFT JOIN files f USING (file_id) LEFT JOIN resolved r USING (column_name)
GROUP BY i.column_name, r.canonical"""

UNMAPPED_COLUMNS_SQL = f"""WITH {RELEASE_ROWS_CTE}
SELECT k.file_id, f.file_name, k.sheet_name, k.column_name
FROM kept k JOIN resolved r USING (column_name) LEFT JOIN files f USING (file_id)
WHERE r.canonical IS NULL"""
