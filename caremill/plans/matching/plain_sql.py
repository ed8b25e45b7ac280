"""Brute-force DuckDB reference SQL for the matching results under the default parameters."""

from caremill.plans.claims.plain_sql import UPLOADED_CLAIMS
from caremill.plans.sql_parts import percent, similarity

_SAME_DAY_COLUMNS = """
claim_id, service_start_date AS claim_dos,
if(rendering_provider_npi IS NULL, NULL,
   coalesce(list_aggregate(rendering_provider_npi, 'string_agg', ','), '')) AS claim_npis,
encounter_dos, encounter_npi,
if(list_contains(rendering_provider_npi, encounter_npi), 'perfect_match', 'review_required')
    AS match_status,
match_status = 'review_required' AS review_required
"""

CLAIMS_SAME_DAY = f"""
SELECT {_SAME_DAY_COLUMNS}
FROM (SELECT *, DATE '2024-02-01' AS encounter_dos, '9000000001' AS encounter_npi FROM claims)
WHERE service_start_date = encounter_dos
"""

MEMBER_CLAIMS_SAME_DAY = f"""
SELECT encounter_id, {_SAME_DAY_COLUMNS}
FROM encounters JOIN claims USING (member_id) WHERE service_start_date = encounter_dos
"""

CLAIMS_SAME_DAY_COUNTS = """
SELECT encounter_id, count(*) FILTER (fits) AS perfect_matches,
       count(claim_id) FILTER (fits IS NOT TRUE) AS reviews_required,
       min(claim_id) FILTER (fits) AS first_perfect_claim_id
FROM (SELECT encounter_id, claim_id, list_contains(rendering_provider_npi, encounter_npi) AS fits
      FROM encounters LEFT JOIN claims ON service_start_date = encounter_dos)
GROUP BY 1
"""


def _candidate_pairs_sql(
    max_days: int, join_condition: str, claims: str = "claims"
) -> str:
    """Return SQL for the claims tied for each encounter's best tier and date difference."""
    return f"""
    SELECT encounter_id, e.provider_name AS typed, claim_id, c.member_id,
           service_start_date AS claim_dos, rendering_provider_npi[1] AS claim_npi,
           rendering_provider_name, member_state = encounter_state AS same_state,
           abs(service_start_date - encounter_dos) AS days_diff,
           if(days_diff = 0 AND claim_npi = encounter_npi, 1,
              if(days_diff BETWEEN 1 AND {max_days}, 2, 3)) AS tier
    FROM encounters e JOIN {claims} c ON {join_condition}
    WHERE encounter_dos IS NOT NULL AND service_start_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY encounter_id ORDER BY tier, days_diff) = 1
    """


_DATE_STATUS = "['PERFECT_MATCH', 'NEAREST_CLAIM_FOUND'][tier]"


def _best_match_by_claim_name_sql(max_days: int, join_condition: str) -> str:
    return f"""
    SELECT DISTINCT ON (encounter_id) encounter_id, claim_id, claim_dos, claim_npi,
           coalesce({_DATE_STATUS},
                    if(score >= 0.9, 'NPPES_MATCH_HIGH_CONFIDENCE', NULL),
                    if(score >= 0.8, 'FUZZY_PROVIDER_MATCH', NULL),
                    if(score >= 0.6 AND same_state, 'FUZZY_MATCH_STATE_VERIFIED', NULL),
                    'NO_RELATED_CLAIM') AS match_status,
           days_diff, score AS name_fuzzy_score, tier > 1 AS review_required
    FROM (SELECT *, {similarity("rendering_provider_name", "typed")} AS score
          FROM ({_candidate_pairs_sql(max_days, join_condition)}))
    ORDER BY score DESC NULLS LAST, claim_id, claim_dos, claim_npi NULLS LAST, match_status
    """


def _best_match_by_roster_name_sql(
    max_days: int, join_condition: str, claims: str = "claims"
) -> str:
    return f"""
    SELECT DISTINCT ON (encounter_id) encounter_id, claim_id, claim_dos, provider_name,
           coalesce({_DATE_STATUS},
                    if(score >= 0.9, 'NPPES_MATCH_HIGH_CONFIDENCE', NULL),
                    if(score >= 0.8, 'FUZZY_PROVIDER_MATCH_HIGH', NULL),
                    if(score >= 0.7, 'FUZZY_PROVIDER_MATCH_MED', NULL),
                    if(score >= 0.6, 'FUZZY_MATCH_STATE_VERIFIED', NULL),
                    'NO_RELATED_CLAIM') AS match_status,
           score AS name_fuzzy_score, tier > 1 AS review_required
    FROM (SELECT *, {similarity("lower(provider_name)", "lower(typed)")} AS score
          FROM ({_candidate_pairs_sql(max_days, join_condition, claims)})
          LEFT JOIN member_providers USING (member_id))
    ORDER BY score DESC NULLS LAST, claim_id, provider_name NULLS LAST, claim_dos
    """


CLAIMS_BEST_MATCH_STATE = _best_match_by_claim_name_sql(7, "true")

CLAIMS_BEST_MATCH_FUZZY = _best_match_by_roster_name_sql(0, "true")

MEMBER_BEST_MATCH_STATE = _best_match_by_claim_name_sql(7, "e.member_id = c.member_id")

MEMBER_BEST_MATCH_FUZZY = _best_match_by_roster_name_sql(7, "e.member_id = c.member_id")

MATCH_REVIEW_SUMMARY = f"""
SELECT encounter_npi, date_trunc('month', encounter_dos)::DATE AS service_month,
       count(*) AS encounter_count,
       count(*) FILTER (match_status = 'PERFECT_MATCH') AS perfect,
       count(*) FILTER (match_status = 'NEAREST_CLAIM_FOUND') AS nearest,
       count(*) FILTER (match_status SIMILAR TO '(NPPES|FUZZY).*') AS by_name,
       count(*) FILTER (match_status = 'NO_RELATED_CLAIM') AS unrelated,
       count(*) FILTER (match_status IS NULL) AS unmatched,
       {percent("(encounter_count - perfect)", "encounter_count")} AS review_pct
FROM encounters LEFT JOIN ({MEMBER_BEST_MATCH_FUZZY}) USING (encounter_id)
GROUP BY 1, 2
"""

PROVIDER_NAME_LOOKUP = f"""
WITH unknown AS (FROM encounters ANTI JOIN providers ON provider_npi = encounter_npi),
scored AS (
    SELECT encounter_id, provider_npi AS suggested_npi, p.provider_name AS directory_name,
           {similarity("lower(p.provider_name)", "lower(u.provider_name)")} AS name_fuzzy_score
    FROM unknown u JOIN providers p
      ON 5 * abs(length(p.provider_name) - length(u.provider_name)) <= length(p.provider_name)
)
SELECT DISTINCT ON (encounter_id) encounter_id, suggested_npi, directory_name, name_fuzzy_score
FROM unknown LEFT JOIN (FROM scored WHERE name_fuzzy_score >= 0.8) USING (encounter_id)
ORDER BY name_fuzzy_score DESC, suggested_npi NULLS LAST, directory_name
"""

CLAIMS_INTAKE_REMATCH = f"""
WITH all_claims AS (FROM claims UNION ALL BY NAME FROM ({UPLOADED_CLAIMS}))
SELECT encounter_id, a.claim_id AS old_claim_id, a.match_status AS old_status,
       b.claim_id, b.claim_dos, b.match_status,
       (a.claim_id, a.match_status) IS DISTINCT FROM (b.claim_id, b.match_status) AS changed
FROM encounters
LEFT JOIN ({MEMBER_BEST_MATCH_FUZZY}) a USING (encounter_id)
LEFT JOIN ({_best_match_by_roster_name_sql(7, "e.member_id = c.member_id", "all_claims")}) b USING (encounter_id)
"""
