"""Reference SQL (DuckDB dialect) for the successor-link and lineage jobs.

Written independently of the Spark plans, step by step: a full join of the two link
directions, left joins to the register, one filter per rule, and a hop-by-hop recursive
closure. Each constant is one SELECT over the landed tables registered as
views under their own names. Stored row order of ``school_links`` is taken as the scan order.
"""

from __future__ import annotations

_DAY_FIRST = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
    "THEN try_strptime({c}, '%d-%m-%Y')::DATE END"
)


def _day_first(c: str) -> str:
    return _DAY_FIRST.format(c=c)


LINKS_CTE = f"""
links AS (
  SELECT urn::BIGINT AS urn, link_urn::BIGINT AS link_urn, link_type,
         {_day_first('link_established_date')} AS link_established_date,
         row_number() OVER () AS ord
  FROM school_links
),
reg AS (
  SELECT urn::BIGINT AS urn, establishment_name,
         {_day_first('open_date')} AS open_date,
         {_day_first('close_date')} AS close_date,
         reason_establishment_closed_code::INT AS reason_establishment_closed,
         reason_establishment_opened_code::INT AS reason_establishment_opened,
         establishment_status_name AS establishment_status,
         establishment_type_group_name AS establishment_type_group,
         phase_of_education_name AS phase_of_education,
         type_of_establishment_name,
         establishment_status_code::INT AS establishment_status_code,
         statutory_low_age::INT AS statutory_low_age,
         statutory_high_age::INT AS statutory_high_age
  FROM school_register
),
pred AS (
  SELECT link_urn AS predecessor_urn, urn AS successor_urn, link_type AS predecessor_link_type, ord AS p_ord
  FROM links WHERE contains(link_type, 'Pred')
),
succ AS (
  SELECT urn, link_urn, link_type, ord AS s_ord FROM links WHERE contains(link_type, 'Succ')
),
joined AS (
  SELECT coalesce(s.urn, p.predecessor_urn) AS urn,
         coalesce(s.link_urn, p.successor_urn) AS link_urn,
         s.link_type, p.predecessor_link_type,
         s.s_ord IS NULL AS late, s.s_ord, p.p_ord
  FROM succ s FULL JOIN pred p ON s.urn = p.predecessor_urn
),
reconciled AS (
  SELECT urn, link_urn, link_type, predecessor_link_type FROM (
    SELECT *, row_number() OVER (PARTITION BY urn, link_urn
                                 ORDER BY late, s_ord NULLS FIRST, p_ord NULLS FIRST) AS rn
    FROM joined) WHERE rn = 1
),
enriched AS (
  SELECT r.*,
         o.establishment_name AS old_name, n.establishment_name AS new_name,
         o.open_date AS old_open, n.open_date AS new_open,
         o.close_date AS old_close, n.close_date AS new_close,
         o.reason_establishment_closed AS old_closed_reason,
         n.reason_establishment_opened AS new_opened_reason,
         o.establishment_status AS old_status, n.establishment_status AS new_status,
         o.phase_of_education AS old_phase, n.phase_of_education AS new_phase,
         o.statutory_low_age AS old_low, n.statutory_low_age AS new_low,
         o.statutory_high_age AS old_high, n.statutory_high_age AS new_high
  FROM reconciled r
  LEFT JOIN reg o ON r.urn = o.urn
  LEFT JOIN reg n ON r.link_urn = n.urn
),
s_status AS (
  SELECT * FROM enriched WHERE old_status <> 'Open' AND new_status <> 'Proposed to open'
),
s_amal AS (
  SELECT * FROM s_status WHERE NOT coalesce(old_close > new_open + 365, false)
),
s_types AS (
  SELECT * FROM s_amal
  WHERE NOT (coalesce(regexp_matches(link_type, '(?i)(amal|merg|split)'), false)
          OR coalesce(regexp_matches(predecessor_link_type, '(?i)(amal|merg|split)'), false))
),
s_reason AS (
  SELECT * FROM s_types
  WHERE NOT (coalesce(old_closed_reason = 1, false) OR coalesce(new_opened_reason = 1, false))
),
s_splits AS (
  SELECT * FROM s_reason WHERE urn IN (SELECT urn FROM s_reason GROUP BY urn HAVING count(*) = 1)
),
s_merges AS (
  SELECT * FROM s_splits WHERE link_urn IN (SELECT link_urn FROM s_splits GROUP BY link_urn HAVING count(*) = 1)
),
s_self AS (
  SELECT * FROM s_merges WHERE urn <> link_urn
),
s_age AS (
  SELECT * FROM s_self
  WHERE NOT coalesce(old_phase = 'Primary' AND old_high <= 9 AND new_high > 9, false)
    AND NOT coalesce(new_phase = 'Primary' AND old_low >= 7 AND new_low < 7, false)
),
s_names AS (
  SELECT * FROM s_age
  WHERE NOT (
    (regexp_matches(coalesce(old_name, ''), '(?i)(infant|first|lower)')
       <> (regexp_matches(coalesce(old_name, ''), '(?i)(junior|upper)')
           OR regexp_matches(coalesce(old_name, ''), '(?i)\\bmiddle\\b')))
    AND NOT regexp_matches(coalesce(old_name, ''), '(?i)\\bprimary\\b')
    AND regexp_matches(coalesce(new_name, ''), '(?i)\\bprimary\\b')
    AND NOT regexp_matches(coalesce(new_name, ''), '(?i)(infant|first|junior)'))
),
edges AS (
  SELECT urn, link_urn FROM s_names
)"""

CLOSURE_CTE = """
closure(URN, LinkURN, hops) AS (
  SELECT link_urn, urn, 1 FROM edges
  UNION ALL
  SELECT c.URN, e.urn, c.hops + 1
  FROM closure c JOIN edges e ON e.link_urn = c.LinkURN
  WHERE c.hops < 10000
)"""

SUCCESSOR_EDGES_SQL = f"WITH {LINKS_CTE}\nSELECT urn, link_urn FROM edges"

RULE_STAGE_SQL = {
    name: f"WITH {LINKS_CTE}\nSELECT urn, link_urn, link_type, predecessor_link_type FROM {cte}"
    for name, cte in (
        ("reconcile_links", "reconciled"),
        ("drop_splits", "s_splits"),
        ("drop_merges", "s_merges"),
        ("drop_self_links", "s_self"),
    )
}

LINK_RULE_AUDIT_SQL = f"""WITH {LINKS_CTE},
counts AS (
  SELECT 0 AS step_order, 'conform_links' AS stage, (SELECT count(*) FROM links) AS n
  UNION ALL SELECT 1, 'reconcile_links', (SELECT count(*) FROM reconciled)
  UNION ALL SELECT 2, 'filter_link_status', (SELECT count(*) FROM s_status)
  UNION ALL SELECT 3, 'drop_amalgamations', (SELECT count(*) FROM s_amal)
  UNION ALL SELECT 4, 'drop_link_types', (SELECT count(*) FROM s_types)
  UNION ALL SELECT 5, 'drop_reason_codes', (SELECT count(*) FROM s_reason)
  UNION ALL SELECT 6, 'drop_splits', (SELECT count(*) FROM s_splits)
  UNION ALL SELECT 7, 'drop_merges', (SELECT count(*) FROM s_merges)
  UNION ALL SELECT 8, 'drop_self_links', (SELECT count(*) FROM s_self)
  UNION ALL SELECT 9, 'drop_age_range_changes', (SELECT count(*) FROM s_age)
  UNION ALL SELECT 10, 'drop_name_merges', (SELECT count(*) FROM s_names)
)
SELECT step_order::INT AS step_order, stage, n::BIGINT AS rows_after,
       (lag(n) OVER (ORDER BY step_order) - n)::BIGINT AS rows_dropped
FROM counts QUALIFY step_order >= 1"""

PREDECESSORS_SQL = f"""WITH RECURSIVE {LINKS_CTE},
{CLOSURE_CTE}
SELECT URN::BIGINT AS URN, LinkURN::BIGINT AS LinkURN, (1 + ceil(log2(hops)))::INT AS Level
FROM closure"""

CURRENT_URN_SQL = f"""WITH RECURSIVE {LINKS_CTE},
{CLOSURE_CTE},
ends AS (
  SELECT LinkURN AS urn, arg_max(URN, hops) AS current_urn, max(hops) AS n FROM closure GROUP BY LinkURN
)
SELECT r.urn, coalesce(e.current_urn, r.urn)::BIGINT AS current_urn, coalesce(e.n, 0)::INT AS number_of_links
FROM reg r LEFT JOIN ends e ON r.urn = e.urn
WHERE r.establishment_status IS DISTINCT FROM 'Proposed to open'"""

CHAIN_LENGTH_SQL = f"""WITH current AS ({CURRENT_URN_SQL})
SELECT number_of_links, count(*)::BIGINT AS n_schools FROM current GROUP BY number_of_links"""

ORPHAN_LINKS_SQL = f"""WITH {LINKS_CTE}
SELECT l.urn, l.link_urn, l.link_type,
       CASE WHEN a.urn IS NULL AND b.urn IS NULL THEN 'both'
            WHEN a.urn IS NULL THEN 'urn' ELSE 'link_urn' END AS missing_side
FROM links l
LEFT JOIN reg a ON l.urn = a.urn
LEFT JOIN reg b ON l.link_urn = b.urn
WHERE a.urn IS NULL OR b.urn IS NULL"""

CONFORM_LINKS_SQL = f"WITH {LINKS_CTE}\nSELECT urn, link_urn, link_type, link_established_date FROM links"

CONFORM_REGISTER_SQL = f"WITH {LINKS_CTE}\nSELECT * FROM reg"

FLIP_PREDECESSOR_SQL = f"WITH {LINKS_CTE}\nSELECT predecessor_urn, successor_urn, predecessor_link_type FROM pred"

DISTINCT_KEEP_FIRST_SQL = f"""WITH {LINKS_CTE}
SELECT urn, link_urn, link_type, link_established_date FROM links
QUALIFY row_number() OVER (PARTITION BY urn, link_urn ORDER BY ord) = 1"""

LINEAGE_GROUPS_SQL = f"""WITH RECURSIVE {LINKS_CTE},
{CLOSURE_CTE},
members AS (SELECT urn FROM edges UNION SELECT link_urn FROM edges),
ends AS (SELECT LinkURN AS urn, arg_max(URN, hops) AS chain_end FROM closure GROUP BY LinkURN),
tagged AS (SELECT m.urn, coalesce(e.chain_end, m.urn) AS chain_end FROM members m LEFT JOIN ends e USING (urn))
SELECT urn, min(urn) OVER (PARTITION BY chain_end) AS group_urn,
       count(*) OVER (PARTITION BY chain_end)::BIGINT AS group_size
FROM tagged"""

# Each rule on its own, applied to every reconciled link with its register facts.
_RULE_PREDICATES = {
    "filter_link_status": "old_status <> 'Open' AND new_status <> 'Proposed to open'",
    "drop_amalgamations": "NOT coalesce(old_close > new_open + 365, false)",
    "drop_link_types": ("NOT (coalesce(regexp_matches(link_type, '(?i)(amal|merg|split)'), false) "
                        "OR coalesce(regexp_matches(predecessor_link_type, '(?i)(amal|merg|split)'), false))"),
    "drop_reason_codes": "NOT (coalesce(old_closed_reason = 1, false) OR coalesce(new_opened_reason = 1, false))",
    "drop_age_range_changes": ("NOT coalesce(old_phase = 'Primary' AND old_high <= 9 AND new_high > 9, false) "
                               "AND NOT coalesce(new_phase = 'Primary' AND old_low >= 7 AND new_low < 7, false)"),
    "drop_name_merges": ("NOT ((regexp_matches(coalesce(old_name, ''), '(?i)(infant|first|lower)') "
                         "<> (regexp_matches(coalesce(old_name, ''), '(?i)(junior|upper)') "
                         "OR regexp_matches(coalesce(old_name, ''), '(?i)\\bmiddle\\b'))) "
                         "AND NOT regexp_matches(coalesce(old_name, ''), '(?i)\\bprimary\\b') "
                         "AND regexp_matches(coalesce(new_name, ''), '(?i)\\bprimary\\b') "
                         "AND NOT regexp_matches(coalesce(new_name, ''), '(?i)(infant|first|junior)'))"),
}

SINGLE_RULE_SQL = {
    name: f"WITH {LINKS_CTE}\nSELECT urn, link_urn, link_type, predecessor_link_type FROM enriched WHERE {pred}"
    for name, pred in _RULE_PREDICATES.items()
}
