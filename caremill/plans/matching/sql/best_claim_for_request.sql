-- The best claim for the encounter given by :encounter_dos, :encounter_npi and :provider_name.
-- Names only break ties, so the best tier and distance are found first, in one aggregate, and
-- rosters are looked up just for the claims that reach them.
WITH placed AS (
  SELECT claim_id, member_id, service_start_date AS claim_dos,
         abs(datediff(service_start_date, CAST(:encounter_dos AS DATE))) AS days_diff,
         days_diff = 0 AND (get(rendering_provider_npi, 0) = CAST(:encounter_npi AS STRING)) IS TRUE
           AS is_perfect,
         days_diff BETWEEN 1 AND CAST(:threshold_days AS INT) AS is_near
  FROM {claims}
  WHERE service_start_date IS NOT NULL AND CAST(:encounter_dos AS DATE) IS NOT NULL
),
finalists AS (
  SELECT member_id, claim_dos, is_perfect, days_diff, min(claim_id) AS claim_id
  FROM placed
  WHERE struct(NOT is_perfect, NOT is_near, days_diff)
      = (SELECT min(struct(NOT is_perfect, NOT is_near, days_diff)) FROM placed)
  GROUP BY ALL
),
rosters AS (
  SELECT DISTINCT member_id, provider_name
  FROM {member_providers}
  WHERE member_id IN (SELECT member_id FROM finalists)
)
SELECT claim_id, claim_dos, provider_name, is_perfect, days_diff,
       1 - levenshtein(lower(provider_name), lower(CAST(:provider_name AS STRING)))
         / greatest(length(lower(provider_name)), 1) AS score
FROM finalists LEFT JOIN rosters USING (member_id)
ORDER BY score DESC NULLS LAST, claim_id, provider_name NULLS LAST, claim_dos
LIMIT 1
