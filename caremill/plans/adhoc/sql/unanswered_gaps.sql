-- The gaps of :year that still await a provider's answer, by market, group and credited source.
SELECT market, tin, source_bucket,
       count(DISTINCT hcc_path) AS unanswered_gaps, count(DISTINCT member_id) AS members
FROM {gap_records_v2}
WHERE yos = CAST(:year AS STRING) AND decision_category IS NULL
GROUP BY ALL
