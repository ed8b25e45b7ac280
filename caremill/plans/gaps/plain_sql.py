"""DuckDB reference SQL for the care-gap results under the default configuration."""

from caremill.plans.sql_parts import distinct_list, normalize_code_sql, percent, segment

DX_SOURCE_BUCKETS = f"""
SELECT doc_path, {segment(1)} AS patient_key, {segment(3)} AS gap_key, {segment(5)} AS dx_key,
       {normalize_code_sql("icd_code")} AS normalized_code, source_name,
       coalesce(feeds.v1, 'OTHER') AS bucket_v1, coalesce(feeds.v2, 'OTHER') AS bucket_v2
FROM gap_diagnoses
LEFT JOIN (VALUES ('client ehr', 'CLIENT', 'CLIENT'), ('client list', 'CLIENT', 'CLIENT'),
                  ('vendor ai', 'VENDOR', 'VENDOR'), ('vendor review', 'VENDOR', 'VENDOR'),
                  ('regulator file', 'CLIENT', 'REGULATOR'), ('regulator', 'OTHER', 'REGULATOR'),
                  ('claim feed', 'OTHER', 'CLAIMS')) feeds(name, v1, v2)
  ON feeds.name = lower(source_name)
"""


def _latest_feedback_sql(feedback_table: str) -> str:
    return f"""
    SELECT DISTINCT ON (patient_key, gap_key)
           {segment(1)} AS patient_key, {segment(3)} AS gap_key, f.*,
           coalesce(reasons.v1, 'UNCATEGORIZED') AS category_v1,
           coalesce(reasons.v2, 'UNCATEGORIZED') AS category_v2
    FROM {feedback_table} f
    LEFT JOIN (VALUES ('ADD', 'ACCEPTED', 'ACCEPTED'), ('AUTO_RESOLVED', 'ACCEPTED', 'ACCEPTED'),
                      ('AGREE_WITHOUT_WRITEBACK', 'VALID', 'VALID'),
                      ('PENDING_ADDITIONAL_TESTING_OR_CONSULT', 'VALID', 'VALID'),
                      ('WILL_EVALUATE_NEXT_VISIT', 'VALID', 'VALID'),
                      ('OTHER_/_MISSING_INFORMATION', 'DISMISSED', 'VALID'),
                      ('CONDITION_RESOLVED_OR_NOT_PRESENT', 'DISMISSED', 'DISMISSED'),
                      ('PATIENT_UNQUALIFIED', 'DISMISSED', 'DISMISSED')) reasons(name, v1, v2)
      ON reasons.name = action_reason
    ORDER BY updated_at DESC NULLS LAST, doc_path DESC
    """


def _classified_gaps_sql(feedback_table: str = "gap_feedback") -> str:
    """Return SQL that collects each gap's diagnoses into a list and applies both rule sets."""
    return f"""
    WITH dx AS (
        SELECT b.gap_key, list({{'raw': d.icd_code, 'code': normalized_code,
                                 'source': b.source_name, 'v1': bucket_v1, 'v2': bucket_v2}}) AS dx
        FROM ({DX_SOURCE_BUCKETS}) b
        JOIN (SELECT DISTINCT doc_path, icd_code FROM gap_diagnoses) d USING (doc_path)
        GROUP BY 1
    ), listed AS (
        SELECT g.* EXCLUDE (doc_path), g.doc_path AS hcc_path,
               f.* EXCLUDE (patient_key, gap_key, doc_path, gap_type, source_name),
               f.doc_path IS NOT NULL AS has_feedback, f.gap_type AS feedback_gap_type,
               f.source_name AS feedback_source, coalesce(dx.dx, []) AS every,
               list_distinct([{normalize_code_sql("c")} FOR c IN coalesce(selected_medical_codes, [])])
                   AS selected
        FROM (SELECT *, {segment(1)} AS patient_key, {segment(3)} AS gap_key FROM care_gaps) g
        LEFT JOIN ({_latest_feedback_sql(feedback_table)}) f USING (patient_key, gap_key)
        LEFT JOIN dx USING (gap_key)
    ), compared AS (
        SELECT *, [d FOR d IN every IF list_contains(selected, d.code)] AS hits,
               [d.code FOR d IN every] AS codes,
               coalesce(gap_type ILIKE '%known%', false) AS is_known,
               coalesce(gap_type ILIKE '%suspect%', false) AS is_suspect
        FROM listed
    ), bucketed AS (
        SELECT *, [c FOR c IN selected IF NOT list_contains(codes, c)] AS unsupported,
               [d.v1 FOR d IN hits] AS hit_v1, [d.v1 FOR d IN every] AS any_v1,
               [d.v2 FOR d IN hits] AS hit_v2, [d.v2 FOR d IN every] AS any_v2,
               list_unique([d.source FOR d IN hits])::BIGINT AS hit_sources,
               ['REGULATOR', 'CLAIMS', 'VENDOR', 'CLIENT'] AS four, ['VENDOR', 'CLIENT'] AS two
        FROM compared
    )
    SELECT *,
        if(if(has_feedback,
              len(unsupported) > 0 OR (hit_sources > 1 AND list_contains(hit_v1, 'VENDOR')),
              list_contains(any_v1, 'VENDOR')), 'VENDOR', 'CLIENT') AS source_v1,
        coalesce(CASE
            WHEN has_feedback AND is_known THEN coalesce(
                ([b FOR b IN four IF list_contains(hit_v2, b)])[1],
                if(list_contains(any_v2, 'REGULATOR') AND feedback_gap_type ILIKE '%known%',
                   'REGULATOR', NULL))
            WHEN has_feedback AND is_suspect THEN
                ([b FOR b IN two IF list_contains(hit_v2, b) AND len(unsupported) = 0])[1]
            ELSE ([b FOR b IN if(is_suspect, two, four) IF list_contains(any_v2, b)])[1]
        END, 'VENDOR') AS source_v2
    FROM bucketed
    """


_GAPS = _classified_gaps_sql()

LATEST_FEEDBACK = f"""
SELECT patient_key, gap_key, doc_path, action_reason, updated_at, user_npi, category_v1, category_v2
FROM ({_latest_feedback_sql("gap_feedback")})
"""

PROVIDER_ATTRIBUTION = r"""
SELECT DISTINCT member_id, attributed_year, m.provider_npi, tin, provider_group_name,
       provider_name, tier
FROM (
    SELECT DISTINCT ON (member_id, attributed_year) member_id, provider_npi,
           try_cast(regexp_extract(effective_date, '[0-9]{4}$') AS BIGINT) AS attributed_year
    FROM member_providers
    ORDER BY if(regexp_full_match(end_date, '\d\d?-\d\d?-\d{4}'),
                try_strptime(end_date, '%m-%d-%Y'), NULL) DESC NULLS LAST,
             provider_npi NULLS LAST
) m
LEFT JOIN providers USING (provider_npi)
"""

_FLAGS = ", ".join(
    f"list_contains({buckets}, '{bucket.upper()}')::INT AS has_{bucket}_{scope}"
    for scope, buckets in (("in_match", "hit_v2"), ("any", "any_v2"))
    for bucket in ("client", "vendor", "regulator", "claims")
)

GAP_EVIDENCE = f"""
SELECT hcc_path, len(selected) AS total_feedback_codes_count,
       list_unique([d.code FOR d IN hits])::BIGINT AS matched_codes_count,
       hit_sources AS distinct_sources_matched,
       list_unique([d.source FOR d IN every])::BIGINT AS dx_source_count, {_FLAGS},
       if(len(every) = 0, 'No-Code (No-Source)', array_to_string(list_sort(list_distinct(
           [printf('%s (%s)', coalesce(d.raw, 'No-Code'), coalesce(d.source, 'No-Source'))
            FOR d IN every])), ' | ')) AS dx_source_verification
FROM ({_GAPS})
"""

GAP_ATTRIBUTION_V1 = (
    f"SELECT hcc_path, has_feedback, source_v1 AS hcc_level_source FROM ({_GAPS})"
)

GAP_ATTRIBUTION_V2 = (
    f"SELECT hcc_path, has_feedback, source_v2 AS hcc_level_source FROM ({_GAPS})"
)

GAP_RULE_SHIFT = f"""
SELECT source_v1, source_v2, category_v1, category_v2, count(*) AS gap_count
FROM ({_GAPS}) GROUP BY ALL
"""

_EARLIER_FEEDBACK = """
(FROM gap_feedback WHERE updated_at IS NULL OR updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
"""

GAP_ATTRIBUTION_MERGE = f"""
SELECT hcc_path, o.source_v2 AS old_source, n.source_v2 AS new_source,
       o.category_v2 AS old_category, n.category_v2 AS new_category
FROM ({_classified_gaps_sql(_EARLIER_FEEDBACK)}) o JOIN ({_GAPS}) n USING (hcc_path)
WHERE old_source <> new_source OR old_category IS DISTINCT FROM new_category
"""


def _records_sql(version: str, evidence_columns: str = "") -> str:
    return f"""
    SELECT hcc_path, p.member_id, first_name, last_name, date_of_birth, yos, hcc_code,
           hcc_description, hcc_model_version, gap_type AS hcc_gap_type,
           gap_status AS hcc_gap_status, source_{version} AS hcc_level_source,
           dx_source_verification, {evidence_columns} action_reason, g.updated_at, user_first_name,
           user_last_name, user_npi, feedback_gap_type, feedback_source,
           category_{version} AS decision_category, tin, market, source_{version} AS source_bucket
    FROM ({_GAPS}) g
    JOIN ({GAP_EVIDENCE}) USING (hcc_path)
    LEFT JOIN (SELECT *, {segment(1)} AS patient_key FROM patients
               WHERE NOT regexp_full_match(patient_key, 'test[1-5]')) p USING (patient_key)
    LEFT JOIN ({PROVIDER_ATTRIBUTION}) a
      ON a.member_id = p.member_id AND attributed_year::VARCHAR = yos
    LEFT JOIN member_years y ON y.member_id = p.member_id AND payment_year::VARCHAR = yos
    """


GAP_RECORDS_V1 = _records_sql("v1")

GAP_RECORDS_V2 = _records_sql(
    "v2",
    """dx_source_count, has_client_any, has_vendor_any, has_client_in_match, has_vendor_in_match,
       has_regulator_in_match, has_claims_in_match,""",
)

MEMBER_ENCOUNTERS = """
WITH visits AS (
    SELECT member_id, service_year, unnest(encounter) AS visit,
           list_concat([h FOR h IN hcc_details IF h.hcc_model_version = 'v28'],
                       [h FOR h IN hcc_details IF h.hcc_model_version = 'v24'],
                       [h FOR h IN hcc_details IF h.hcc_model_version = 'v08'],
                       hcc_details)[1] AS hcc
    FROM member_gaps WHERE service_year BETWEEN 2023 AND 2025
), billed AS (
    SELECT *, ([c FOR c IN visit.claim_details IF len(c.provider_details) > 0])[1] AS claim
    FROM visits
)
SELECT member_id, service_year, hcc.hcc_code, hcc.hcc_description, hcc.hcc_model_version,
       visit.data_source, visit.dos_details.service_end_date, claim.claim_number,
       claim.provider_details[1].rendering_npi AS rendering_npi,
       claim.provider_details[1].rendering_provider_name AS rendering_provider_name
FROM billed
"""


def _per_year_columns_sql(template: str) -> str:
    return ", ".join(template.replace("YEAR", str(year)) for year in (2023, 2024, 2025))


_IN_YEAR = "FILTER (service_year = YEAR)"

MEMBER_HISTORY = f"""
SELECT member_id, {normalize_code_sql("hcc_code")} AS hcc_code,
       {normalize_code_sql("replace(hcc_model_version, 'v', '')")} AS hcc_model_version,
       {_per_year_columns_sql(f"count(*) {_IN_YEAR} AS count_YEAR")},
       {_per_year_columns_sql(distinct_list("data_source", ", ") + f" {_IN_YEAR} AS sources_YEAR")},
       {_per_year_columns_sql(distinct_list("npi", " || ") + f" {_IN_YEAR} AS provider_npi_YEAR")},
       {distinct_list("data_source", ", ")} AS aggregated_sources,
       {distinct_list("npi", ", ")} AS aggregated_provider_npi
FROM (SELECT *, rendering_npi AS npi FROM ({MEMBER_ENCOUNTERS})) GROUP BY 1, 2, 3
"""

CONDITION_RECAPTURE_RATES = f"""
WITH history AS (FROM ({MEMBER_HISTORY}) WHERE member_id IS NOT NULL AND hcc_code IS NOT NULL)
SELECT hcc_code, hcc_model_version, base_year, count(*) AS members,
       count(*) FILTER (next_count > 0) AS recaptured,
       {percent("recaptured", "members")} AS recapture_pct
FROM (SELECT *, 2023::BIGINT AS base_year, count_2024 AS next_count
      FROM history WHERE count_2023 > 0
      UNION ALL SELECT *, 2024, count_2025 FROM history WHERE count_2024 > 0)
GROUP BY 1, 2, 3
"""

UNMATCHED_SELECTED_CODES = f"""
SELECT hcc_path, unnest(unsupported) AS selected_code, action_reason, user_npi FROM ({_GAPS})
"""

GAP_HIERARCHY_AUDIT = f"""
WITH documents AS (
    SELECT *, {segment(1)} AS patient_key, {segment(3)} AS gap_key
    FROM (SELECT 'care_gaps' AS table_name, doc_path FROM care_gaps
          UNION ALL SELECT 'gap_diagnoses', doc_path FROM gap_diagnoses
          UNION ALL SELECT 'gap_feedback', doc_path FROM gap_feedback)
), checked AS (
    SELECT table_name, doc_path, CASE
        WHEN gap_key IS NULL THEN 'short_path'
        WHEN NOT EXISTS (FROM care_gaps WHERE {segment(3)} = gap_key) THEN 'no_gap'
        WHEN NOT EXISTS (FROM patients WHERE {segment(1)} = patient_key) THEN 'no_patient'
    END AS problem
    FROM documents
)
SELECT *, count(*) AS copies FROM checked WHERE problem IS NOT NULL GROUP BY ALL
"""

GAP_CLAIM_SUPPORT = f"""
WITH codes AS (
    SELECT DISTINCT g.doc_path AS hcc_path, normalized_code AS icd_code, p.member_id, yos
    FROM (SELECT *, {segment(1)} AS patient_key, {segment(3)} AS gap_key FROM care_gaps) g
    JOIN ({DX_SOURCE_BUCKETS}) USING (gap_key)
    LEFT JOIN patients p ON p.doc_path = 'patients/' || g.patient_key
    WHERE normalized_code IS NOT NULL
), billed AS (
    SELECT member_id, service_year::VARCHAR AS yos, {normalize_code_sql("dx.icd_code")} AS icd_code,
           claim_id, service_start_date
    FROM (SELECT *, unnest(icd_details) AS dx FROM claims) WHERE dx.is_deleted IS NOT TRUE
)
SELECT hcc_path, icd_code, member_id, count(DISTINCT claim_id) AS claim_count,
       max(service_start_date) AS last_service_date
FROM codes LEFT JOIN billed USING (member_id, yos, icd_code) GROUP BY ALL
"""


def _conditional_counts_sql(column: str, **values: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({column} = '{v}') AS {name}" for name, v in values.items()
    )


_DECISION_COUNTS = _conditional_counts_sql(
    "decision_category",
    count_accepted="ACCEPTED",
    count_valid="VALID",
    count_dismissed="DISMISSED",
)
_SCORECARD = f"""
count(*) AS total_codes, {distinct_list("action_reason", ", ")} AS action_reasons_present,
{_conditional_counts_sql("decision_category", accept_count="ACCEPTED", valid_count="VALID")},
{_conditional_counts_sql("decision_category", dismissed_count="DISMISSED")}
"""

REPORT_DECISION_RATES = f"""
SELECT market, tin, hcc_gap_type, {_DECISION_COUNTS},
       {percent("count_accepted", "count(*)")} AS pct_accepted,
       {percent("count_valid", "count(*)")} AS pct_valid,
       {percent("count_dismissed", "count(*)")} AS pct_dismissed
FROM ({GAP_RECORDS_V1}) WHERE hcc_gap_type IN ('Known', 'Suspected') GROUP BY 1, 2, 3
"""

REPORT_REASONS_BY_SOURCE = f"""
SELECT source_bucket, hcc_gap_type,
    {_conditional_counts_sql("decision_category", total_dismissed="DISMISSED")},
    {_conditional_counts_sql("action_reason", dismissed_condition_resolved="CONDITION_RESOLVED_OR_NOT_PRESENT")},
    {_conditional_counts_sql("action_reason", dismissed_missing_info="OTHER_/_MISSING_INFORMATION")},
    {_conditional_counts_sql("action_reason", dismissed_patient_unqualified="PATIENT_UNQUALIFIED")},
    {_conditional_counts_sql("decision_category", total_valid="VALID")},
    {_conditional_counts_sql("action_reason", valid_agree_no_wb="AGREE_WITHOUT_WRITEBACK")},
    count(*) FILTER (action_reason = 'PENDING_ADDITIONAL_TESTING_OR_CONSULT')
        AS valid_pending_additional_testing_or_consult,
    {_conditional_counts_sql("action_reason", valid_will_evaluate_next_visit="WILL_EVALUATE_NEXT_VISIT")},
    {_conditional_counts_sql("decision_category", total_accepted="ACCEPTED")},
    {_conditional_counts_sql("action_reason", accept_add="ADD", accept_auto_resolved="AUTO_RESOLVED")}
FROM ({GAP_RECORDS_V1}) GROUP BY ALL
"""

REPORT_BY_CONDITION = f"""
SELECT hcc_code, hcc_description, {_SCORECARD} FROM ({GAP_RECORDS_V1}) GROUP BY ALL
"""

REPORT_GAP_MIX = f"""
SELECT market, tin, {_conditional_counts_sql("hcc_gap_type", total_suspects="Suspected")},
       {percent("total_suspects", "count(*)")} AS suspect_pct,
       {_conditional_counts_sql("hcc_gap_type", total_known="Known")},
       {percent("total_known", "count(*)")} AS known_pct,
       {_conditional_counts_sql("upper(hcc_gap_status)", total_closed="CLOSED")}
FROM ({GAP_RECORDS_V1}) GROUP BY 1, 2
"""

REPORT_SUSPECTS_BY_SOURCE = f"""
SELECT source_bucket, count(*) AS suspect_count
FROM ({GAP_RECORDS_V1}) WHERE hcc_gap_type = 'Suspected' GROUP BY ALL
"""

REPORT_SCOPED_DECISIONS = f"""
WITH decided AS (FROM ({GAP_RECORDS_V1}) WHERE decision_category <> 'UNCATEGORIZED')
SELECT market, tin, category_scope, {_DECISION_COUNTS}
FROM (SELECT *, 'TOTAL' AS category_scope FROM decided
      UNION ALL SELECT *, 'SUSPECTS' FROM decided WHERE hcc_gap_type = 'Suspected'
      UNION ALL SELECT *, 'KNOWN' FROM decided WHERE hcc_gap_type = 'Known')
GROUP BY ALL
"""

REPORT_PROVIDER_SCORECARD = f"""
SELECT user_first_name || ' ' || user_last_name AS provider_full_name, user_npi, {_SCORECARD}
FROM ({GAP_RECORDS_V1}) WHERE decision_category <> 'UNCATEGORIZED' GROUP BY ALL
"""

REPORT_DISMISSED_HISTORY = f"""
SELECT r.member_id, r.hcc_code, r.hcc_model_version, hcc_gap_type, hcc_gap_status,
       decision_category, action_reason, user_first_name || ' ' || user_last_name AS provider_name,
       user_npi AS provider_npi, {_per_year_columns_sql("coalesce(count_YEAR, 0) AS count_YEAR")},
       {_per_year_columns_sql("sources_YEAR")}, {_per_year_columns_sql("provider_npi_YEAR")}
FROM ({GAP_RECORDS_V2}) r
LEFT JOIN ({MEMBER_HISTORY}) h
  ON h.member_id = r.member_id AND h.hcc_code = {normalize_code_sql("r.hcc_code")}
 AND h.hcc_model_version = {normalize_code_sql("r.hcc_model_version")}
WHERE decision_category = 'DISMISSED' AND hcc_gap_type = 'Known'
"""

_COMPARABLE_CONDITION = f"""
{normalize_code_sql("h.hcc_code")} AS code, replace({normalize_code_sql("h.hcc_model_version")}, 'V', '') AS version
"""

CLAIM_GAP_CANDIDATES = f"""
WITH carried AS (
    SELECT member_id, claim_id, service_year, service_start_date, {_COMPARABLE_CONDITION}
    FROM (SELECT *, unnest(dx.hcc_details) AS h
          FROM (SELECT *, unnest(icd_details) AS dx FROM claims) WHERE dx.is_deleted IS NOT TRUE)
), covered AS (
    SELECT DISTINCT member_id, {_COMPARABLE_CONDITION}, true AS has_gap
    FROM (SELECT *, 'patients/' || {segment(1)} AS patient FROM care_gaps) h
    JOIN patients p ON p.doc_path = patient WHERE yos = '2025' AND is_deleted IS NOT TRUE
)
SELECT member_id, code AS hcc_code, version AS hcc_model_version,
       count(DISTINCT claim_id) AS claim_count, max(service_start_date) AS last_service_date,
       count(has_gap) > 0 AS has_gap
FROM carried ANTI JOIN (FROM carried WHERE service_year = 2025) USING (member_id, code, version)
LEFT JOIN covered USING (member_id, code, version)
WHERE service_year IN (2023, 2024) AND (member_id || code || version) IS NOT NULL GROUP BY 1, 2, 3
"""
