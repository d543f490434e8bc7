"""Reference SQL (DuckDB dialect) for the release ingestion jobs.

An independent statement of the same rules: headers are cleaned with regular expressions,
profiled and resolved by the alias list, turned into one position column per canonical name
per sheet, and read from the cell lists by index. Best rows are chosen with ``row_number()``.
"""

from __future__ import annotations

from lineagebook import config

_MONTHLY = ", ".join("'" + n + "'" for n in config.MONTHLY_SHEET_NAMES)
_HIST = "'" + config.HISTORICAL_SHEET_NAME + "'"
_EXCLUDED = ", ".join("'" + n + "'" for n in config.EXCLUDED_NAMES)


def _alias_case(col: str) -> str:
    parts = []
    for canonical, sources in config.COLUMN_ALIASES:
        names = ", ".join("'" + s + "'" for s in sources)
        parts.append(f"WHEN {col} IN ({names}) THEN '{canonical}'")
    return "CASE " + " ".join(parts) + " END"


def _hist_case(col: str) -> str:
    parts = [f"WHEN {col} = '{src}' THEN '{dst}'" for src, dst in config.HISTORICAL_COLUMNS]
    return "CASE " + " ".join(parts) + " END"


_NAMES = [n for n, _ in config.RELEASE_COLUMNS]
_TYPES = dict(config.RELEASE_COLUMNS)
_POS_COLS = ",\n    ".join(f"min(pos) FILTER (WHERE canonical = '{n}') AS p_{n}" for n in _NAMES)


def _typed(n: str) -> str:
    cell = f"raw_{n}"
    t = _TYPES[n]
    if t in ("int", "bigint"):
        return f"TRY_CAST({cell} AS {'BIGINT' if t == 'bigint' else 'INTEGER'})"
    if t == "date":
        return (f"CASE WHEN regexp_full_match(trim({cell}), '[0-9]+(\\.[0-9]+)?') "
                f"THEN DATE '1899-12-30' + CAST(floor(CAST(trim({cell}) AS DOUBLE)) AS INTEGER) "
                f"WHEN regexp_full_match(trim({cell}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?') "
                f"THEN TRY_CAST(try_strptime(substr(trim({cell}), 1, 10), '%Y-%m-%d') AS DATE) END")
    return cell


_RAW_CELLS = ",\n    ".join(
    f"CASE WHEN cells[p_{n}] IS NULL OR cells[p_{n}] = '' "
    f"OR (NOT hist AND cells[p_{n}] IN ('NULL', 'NA')) THEN NULL ELSE cells[p_{n}] END AS raw_{n}"
    for n in _NAMES)

_TYPED_COLS = ",\n    ".join(f"{_typed(n)} AS t_{n}" for n in _NAMES)


def _final(n: str) -> str:
    if n == "inspection_id":
        return ("CASE WHEN hist THEN 'ITS' || coalesce(CAST(TRY_CAST(raw_inspection_id AS BIGINT) AS VARCHAR), 'NA') "
                "ELSE t_inspection_id END")
    if n == "publication_date":
        return "CASE WHEN p_publication_date IS NULL THEN t_inspection_date ELSE t_publication_date END"
    if n in config.SCORED_GRADES:
        return f"CASE WHEN p_{n} IS NULL THEN 9 ELSE t_{n} END"
    if n == "is_safeguarding_effective":
        return f"CASE WHEN p_{n} IS NULL THEN '9' ELSE t_{n} END"
    return f"t_{n}"


_FINAL_COLS = ",\n    ".join(f"{_final(n)} AS {n}" for n in _NAMES)

RELEASE_ROWS_CTE = f"""
files AS (
  SELECT file_id, arg_max(file_name, landed_at) AS file_name, arg_max(sheet_names, landed_at) AS sheet_names,
         arg_max(release_month, landed_at) AS release_month
  FROM release_files GROUP BY file_id
),
hdr AS (
  SELECT file_id, sheet_name, sheet_name = {_HIST} AS hist,
         unnest(cells) AS raw_header, generate_subscripts(cells, 1) AS pos
  FROM sheet_rows WHERE row_number = 2 AND sheet_name IN ({_MONTHLY}, {_HIST})
),
hdr_base AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(
              strip_accents(coalesce(raw_header, '')), '([a-z])([A-Z])', '\\1_\\2', 'g')),
              '[^a-z0-9]+', '_', 'g'), '^_+', ''), '_+$', '') AS b0
  FROM hdr
),
hdr_clean AS (
  SELECT file_id, sheet_name, hist, raw_header, pos,
         CASE WHEN rn = 1 THEN base ELSE base || '_' || rn END AS column_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, sheet_name, base ORDER BY pos) AS rn
    FROM (SELECT *, CASE WHEN b0 = '' THEN 'x' WHEN regexp_matches(b0, '^[0-9]') THEN 'x' || b0 ELSE b0 END AS base
          FROM hdr_base))
),
inventory AS (
  SELECT file_id, sheet_name, pos, column_name FROM hdr_clean WHERE NOT hist
),
kept AS (
  SELECT * FROM inventory
  WHERE NOT (contains(column_name, 'previous') OR contains(column_name, 'short')
             OR contains(column_name, 'section_8') OR column_name IN ({_EXCLUDED}))
),
freq AS (
  SELECT column_name, count(DISTINCT (file_id, sheet_name)) AS n_sheets FROM kept GROUP BY column_name
),
resolved AS (
  SELECT column_name, n_sheets,
         coalesce({_alias_case('column_name')},
                  CASE WHEN n_sheets = (SELECT count(DISTINCT (file_id, sheet_name)) FROM inventory)
                       THEN column_name END) AS canonical
  FROM freq
),
mapping AS (
  SELECT k.file_id, k.sheet_name, false AS hist, r.canonical, k.pos
  FROM kept k JOIN resolved r USING (column_name) WHERE r.canonical IS NOT NULL
  UNION ALL
  SELECT file_id, sheet_name, true, {_hist_case('column_name')}, pos FROM hdr_clean WHERE hist
),
positions AS (
  SELECT file_id, sheet_name, hist,
    {_POS_COLS}
  FROM mapping WHERE canonical IS NOT NULL GROUP BY file_id, sheet_name, hist
),
raw_rows AS (
  SELECT s.file_id, s.sheet_name, s.row_number, p.*, f.file_name,
         list_position(f.sheet_names, s.sheet_name) AS sheet_pos,
    {_RAW_CELLS}
  FROM sheet_rows s
  JOIN positions p ON s.file_id = p.file_id AND s.sheet_name = p.sheet_name
  JOIN files f ON s.file_id = f.file_id
  WHERE s.row_number >= 3
),
typed_rows AS (
  SELECT *,
    {_TYPED_COLS}
  FROM raw_rows
),
release_rows AS (
  SELECT file_id, sheet_name, row_number, hist, file_name, sheet_pos,
    {_FINAL_COLS}
  FROM typed_rows
)"""

_SUBS = config.SUB_GRADES
_RECODED = ",\n    ".join(
    (f"CASE WHEN {n} = 0 THEN 9 ELSE {n} END AS {n}" if n in _SUBS else
     ("CASE WHEN NOT hist AND NOT contains(inspection_id, 'ITS') THEN 'ITS' || inspection_id ELSE inspection_id END AS inspection_id"
      if n == "inspection_id" else
      ("CASE WHEN NOT hist AND inspection_type IN ("
       + ", ".join("'" + s + "'" for s in config.LABELS_MISSING_FULL_STOP)
       + ") THEN inspection_type || '.' ELSE inspection_type END AS inspection_type"
       if n == "inspection_type" else n)))
    for n in _NAMES)
_SUM = " + ".join(config.SCORED_GRADES)
_CLEAN_OUT = ", ".join(
    {"urn_at_time_of_latest_full_inspection": "urn_at_time_of_latest_full_inspection AS urn_at_time_of_inspection",
     "laestab_at_time_of_latest_full_inspection":
         "laestab_at_time_of_latest_full_inspection AS laestab_at_time_of_inspection"}.get(n, n)
    for n in _NAMES)

CLEAN_CTE = f"""{RELEASE_ROWS_CTE},
cleaned AS (
  SELECT file_id, sheet_name, row_number, hist, file_name, sheet_pos,
    {_RECODED}
  FROM release_rows WHERE hist OR inspection_id IS NOT NULL
),
scored AS (SELECT *, {_SUM} AS rating_sum FROM cleaned),
best_inspection AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY urn, inspection_id
          ORDER BY rating_sum IS NULL, rating_sum, hist, file_name, sheet_pos, row_number) = 1
),
best_date AS (
  SELECT * FROM best_inspection
  QUALIFY row_number() OVER (PARTITION BY urn, inspection_date
          ORDER BY rating_sum IS NULL, rating_sum, hist, file_name, sheet_pos, row_number) = 1
),
clean AS (
  SELECT {_CLEAN_OUT}, hist, file_name, row_number, sheet_pos FROM best_date
)"""

CLEAN_INSPECTIONS_SQL = f"WITH {CLEAN_CTE}\nSELECT {', '.join(n for n in [dict(config.AT_TIME_RENAMES).get(x, x) for x in _NAMES])} FROM clean"

BEST_PER_INSPECTION_SQL = (
    f"WITH {CLEAN_CTE}\nSELECT {_CLEAN_OUT} FROM best_inspection")

HARMONISE_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, {', '.join(_NAMES)} FROM release_rows WHERE NOT hist"

CONFORM_HISTORICAL_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, {', '.join(_NAMES)} FROM release_rows WHERE hist"

RECODE_SENTINEL_SQL = (f"WITH {CLEAN_CTE}\nSELECT file_id, sheet_name, row_number, "
                       + ", ".join(f"CASE WHEN {n} = 0 THEN 9 ELSE {n} END AS {n}" for n in config.SUB_GRADES)
                       + " FROM release_rows")

RATING_SUM_SQL = (f"WITH {CLEAN_CTE}\nSELECT file_id, sheet_name, row_number, "
                  + " + ".join(f"(CASE WHEN {n} = 0 THEN 9 ELSE {n} END)" for n in config.SCORED_GRADES)
                  + " AS rating_sum FROM release_rows")

DISTINCT_ROWS_SQL = f"""WITH {RELEASE_ROWS_CTE}
SELECT file_id, sheet_name, row_number, {', '.join(_NAMES)} FROM release_rows WHERE NOT hist
QUALIFY row_number() OVER (PARTITION BY {', '.join(_NAMES)} ORDER BY file_name, row_number, sheet_pos) = 1"""

COLUMN_INVENTORY_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, column_name FROM inventory"

EXCLUDE_COLUMNS_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, column_name FROM kept"

COLUMN_FREQUENCY_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT column_name, n_sheets::BIGINT AS n_sheets FROM freq"

RESOLVE_ALIASES_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT column_name, n_sheets::BIGINT AS n_sheets, canonical FROM resolved"

CLEAN_NAMES_SQL = (f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, pos::INT AS column_position, "
                   "raw_header, column_name FROM hdr_clean")

RELEASE_LABEL_SQL = f"""WITH {CLEAN_CTE}
SELECT 'inspections_up_to_' || lower(strftime(max(inspection_date), '%B')) || '_' || strftime(max(inspection_date), '%Y') AS label
FROM clean"""

DETECT_NEW_RELEASE_SQL = f"""WITH {CLEAN_CTE},
lab AS (SELECT 'inspections_up_to_' || lower(strftime(max(inspection_date), '%B')) || '_' || strftime(max(inspection_date), '%Y') AS label FROM clean)
SELECT label, NOT EXISTS (SELECT 1 FROM published_labels p WHERE p.label = lab.label) AS is_new FROM lab"""

GRADE_TRANSITIONS_SQL = f"""WITH {CLEAN_CTE},
seq AS (
  SELECT urn, overall_effectiveness AS g,
         lead(overall_effectiveness) OVER (PARTITION BY urn ORDER BY inspection_date, inspection_id) AS nxt,
         row_number() OVER (PARTITION BY urn ORDER BY inspection_date DESC, inspection_id DESC) AS back
  FROM clean WHERE inspection_date IS NOT NULL
)
SELECT g AS from_grade, nxt AS to_grade, count(*)::BIGINT AS n_pairs FROM seq WHERE back > 1 GROUP BY 1, 2"""

GRADE_DISTRIBUTION_SQL = f"""WITH {RELEASE_ROWS_CTE}
SELECT f.release_month, r.overall_effectiveness, count(DISTINCT r.urn)::BIGINT AS n_schools
FROM release_rows r JOIN files f USING (file_id) WHERE NOT r.hist
GROUP BY 1, 2"""

INTERVAL_CTE = f"""{CLEAN_CTE},
dates AS (SELECT DISTINCT urn, inspection_date FROM clean WHERE inspection_date IS NOT NULL),
gaps AS (
  SELECT urn, inspection_date - lag(inspection_date) OVER (PARTITION BY urn ORDER BY inspection_date) AS gap
  FROM dates
),
phased AS (
  SELECT g.gap, r.phase_of_education_name AS phase_of_education
  FROM gaps g LEFT JOIN school_register r ON g.urn = r.urn WHERE g.gap IS NOT NULL
)"""

INTERVAL_STATS_SQL = f"""WITH {INTERVAL_CTE}
SELECT phase_of_education, count(*)::BIGINT AS n_gaps, avg(gap)::DOUBLE AS mean_days,
       min(gap)::INT AS min_days, max(gap)::INT AS max_days
FROM phased GROUP BY phase_of_education"""

REPUBLISHED_CHANGES_SQL = f"""WITH {RELEASE_ROWS_CTE},
ids AS (
  SELECT urn, CASE WHEN NOT hist AND NOT contains(inspection_id, 'ITS') THEN 'ITS' || inspection_id
                   ELSE inspection_id END AS inspection_id, overall_effectiveness
  FROM release_rows WHERE hist OR inspection_id IS NOT NULL
)
SELECT urn, inspection_id, count(DISTINCT overall_effectiveness)::BIGINT AS n_grades,
       min(overall_effectiveness)::INT AS min_grade, max(overall_effectiveness)::INT AS max_grade
FROM ids WHERE overall_effectiveness IS NOT NULL GROUP BY urn, inspection_id
HAVING count(DISTINCT overall_effectiveness) >= 2"""

CLEAN_MONTHLY_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT date_trunc('month', publication_date)::DATE AS publication_month, overall_effectiveness,
       count(*)::BIGINT AS n_inspections
FROM clean GROUP BY 1, 2"""

_MONTHLY_ROWS = "FROM release_rows WHERE NOT hist"

NORMALISE_DATES_SQL = (f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, inspection_date, "
                       "publication_date FROM release_rows")

FILL_MISSING_FROM_SQL = f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, publication_date {_MONTHLY_ROWS}"

FILL_MISSING_DEFAULTS_SQL = (
    f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, "
    + ", ".join(config.SCORED_GRADES)
    + ", is_safeguarding_effective, urn_at_time_of_latest_full_inspection, "
      f"laestab_at_time_of_latest_full_inspection {_MONTHLY_ROWS}")

DROP_MISSING_KEYS_SQL = (f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number {_MONTHLY_ROWS} "
                         "AND inspection_id IS NOT NULL")

ENSURE_PREFIX_SQL = (f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, "
                     "CASE WHEN contains(inspection_id, 'ITS') THEN inspection_id ELSE 'ITS' || inspection_id END "
                     f"AS inspection_id {_MONTHLY_ROWS} AND inspection_id IS NOT NULL")

CANONICALISE_LABELS_SQL = (
    f"WITH {RELEASE_ROWS_CTE}\nSELECT file_id, sheet_name, row_number, CASE WHEN inspection_type IN ("
    + ", ".join("'" + s + "'" for s in config.LABELS_MISSING_FULL_STOP)
    + f") THEN inspection_type || '.' ELSE inspection_type END AS inspection_type {_MONTHLY_ROWS}")
