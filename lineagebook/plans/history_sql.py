"""Reference SQL (DuckDB dialect) for the attribution and history jobs.

Stated step by step, independently of the Spark plans: the average rank of each school's close
date within the inspection, a self-join on ``rank = 1`` for the origin, a join of the closure
for successors, a left join and NULL test for leftovers, a union, and ``row_number()`` per
school.
"""

from __future__ import annotations

from lineagebook.plans.inspections_sql import CLEAN_CTE
from lineagebook.plans.links_sql import CLOSURE_CTE, LINKS_CTE

_BODY = (
    "urn, inspection_urn, inspection_id, inspection_type, inspection_date, publication_date, "
    "overall_effectiveness, category, x16_to_19_study_programmes_where_applicable, "
    "early_years_provision_where_applicable, outcomes_for_children_and_learners, "
    "quality_of_teaching_learning_and_assessment, personal_development_behaviour_and_welfare, "
    "effectiveness_of_leadership_and_management, is_safeguarding_effective, quality_of_education, "
    "personal_development, behaviour_and_attitudes"
)
_BODY_NO_URN = _BODY.replace("urn, inspection_urn, ", "inspection_urn, ", 1)

ATTRIBUTION_CTE = f"""{CLEAN_CTE},
{LINKS_CTE},
{CLOSURE_CTE},
pairs AS (SELECT URN, LinkURN, (1 + ceil(log2(hops)))::INT AS Level FROM closure),
candidates AS (
  SELECT c.*, r.close_date,
         row_number() OVER (ORDER BY hist, file_name, row_number, sheet_pos) AS ord
  FROM clean c LEFT JOIN reg r ON c.urn = r.urn
),
ranked AS (
  SELECT *,
    CASE WHEN close_date IS NOT NULL
         THEN rank() OVER (PARTITION BY inspection_id ORDER BY close_date)
              + (count(*) OVER (PARTITION BY inspection_id, close_date) - 1) / 2.0
         ELSE count(close_date) OVER (PARTITION BY inspection_id)
              + row_number() OVER (PARTITION BY inspection_id, close_date IS NULL ORDER BY ord)
    END::DOUBLE AS origin_rank
  FROM candidates
),
origin_of AS (
  SELECT inspection_id, urn AS inspection_urn FROM ranked WHERE origin_rank = 1
),
attributed AS (
  SELECT r.*, o.inspection_urn FROM ranked r LEFT JOIN origin_of o USING (inspection_id)
),
origins AS (SELECT * FROM attributed WHERE urn = inspection_urn),
inherited AS (
  SELECT p.URN AS new_urn, p.Level, o.* FROM origins o JOIN pairs p ON p.LinkURN = o.urn
),
calculated AS (
  SELECT urn, inspection_id, overall_effectiveness FROM origins
  UNION ALL SELECT new_urn, inspection_id, overall_effectiveness FROM inherited
),
leftovers AS (
  SELECT a.* FROM attributed a
  LEFT JOIN (SELECT DISTINCT urn, inspection_id FROM calculated WHERE overall_effectiveness IS NOT NULL) k
    ON a.urn = k.urn AND a.inspection_id = k.inspection_id
  WHERE k.urn IS NULL
),
assembled AS (
  SELECT {_BODY}, 0 AS branch, 0 AS lvl, ord FROM origins
  UNION ALL SELECT new_urn AS urn, {_BODY_NO_URN}, 1, Level, ord FROM inherited
  UNION ALL SELECT {_BODY}, 2, 0, ord FROM leftovers
),
history AS (
  SELECT a.*, r.establishment_status_code,
         row_number() OVER (PARTITION BY a.urn ORDER BY a.publication_date DESC NULLS LAST, branch, lvl, ord)::INT
           AS history_order
  FROM assembled a LEFT JOIN reg r ON a.urn = r.urn
)"""

HISTORY_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT {_BODY}, establishment_status_code, history_order FROM history"""

LATEST_INSPECTION_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT {_BODY}, establishment_status_code, history_order FROM history WHERE history_order = 1"""

RANK_ORIGIN_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, inspection_id, close_date, origin_rank FROM ranked"""

ATTACH_ORIGIN_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, inspection_id, inspection_urn FROM attributed"""

ORIGIN_ROWS_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, inspection_id, inspection_urn FROM origins"""

PROPAGATE_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT new_urn AS urn, inspection_id, inspection_urn, Level AS level FROM inherited"""

LEFTOVERS_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, inspection_id, inspection_urn FROM leftovers"""

CURRENT_SCHOOL_HISTORY_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE},
ends AS (SELECT LinkURN AS urn, arg_max(URN, hops) AS current_urn FROM closure GROUP BY LinkURN),
current AS (
  SELECT r.urn, coalesce(e.current_urn, r.urn) AS current_urn FROM reg r LEFT JOIN ends e ON r.urn = e.urn
  WHERE r.establishment_status IS DISTINCT FROM 'Proposed to open'
)
SELECT c.current_urn::BIGINT AS current_urn, h.urn, h.inspection_id, h.publication_date,
       h.overall_effectiveness, h.history_order
FROM history h JOIN current c ON h.urn = c.urn"""

HISTORY_KEY_VIOLATIONS_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, publication_date, count(*)::BIGINT AS n_rows FROM history
GROUP BY urn, publication_date HAVING count(*) >= 2"""

INHERITED_SHARE_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE},
latest AS (SELECT * FROM history WHERE history_order = 1),
tagged AS (
  SELECT CASE WHEN inspection_urn IS NULL THEN 'unattributed'
              WHEN inspection_urn = urn THEN 'own' ELSE 'inherited' END AS source
  FROM latest
)
SELECT source, count(*)::BIGINT AS n_schools, count(*) / (SELECT count(*) FROM latest)::DOUBLE AS share
FROM tagged GROUP BY source"""

NEVER_INSPECTED_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT s.urn, s.establishment_name, r.open_date
FROM school_register s JOIN reg r ON s.urn = r.urn
WHERE s.establishment_status_name = 'Open' AND s.urn NOT IN (SELECT urn FROM history)"""

RATING_AS_OF_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE}
SELECT urn, DATE '2020-03-31' AS as_of_date, inspection_id, inspection_urn, publication_date,
       overall_effectiveness
FROM history WHERE publication_date <= DATE '2020-03-31'
QUALIFY row_number() OVER (PARTITION BY urn ORDER BY publication_date DESC, history_order) = 1"""

MONTHLY_SNAPSHOT_SQL = f"""WITH RECURSIVE {ATTRIBUTION_CTE},
months AS (
  SELECT (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end
  FROM range(DATE '2015-11-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
),
inforce AS (
  SELECT m.month_end, h.urn, h.overall_effectiveness
  FROM months m JOIN history h ON h.publication_date <= m.month_end
  QUALIFY row_number() OVER (PARTITION BY m.month_end, h.urn ORDER BY h.publication_date DESC, h.history_order) = 1
)
SELECT month_end, overall_effectiveness, count(*)::BIGINT AS n_schools FROM inforce GROUP BY 1, 2"""
