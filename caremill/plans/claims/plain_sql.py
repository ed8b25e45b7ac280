"""Reference DuckDB SQL that gives the exact claim job results for the default parameters."""

from caremill.plans.sql_parts import upload_lines

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
# Maps each SQL type to two regexes: the accepted JSON types and the required text format.
_JSON_TYPE_PATTERNS = {
    "VARCHAR": ("VARCHAR", "(?s).*"),
    "BOOLEAN": ("BOOLEAN", ".*"),
    "BIGINT": ("U?BIGINT", ".*"),
    "DOUBLE": ("U?BIGINT|DOUBLE", ".*"),
    "DATE": ("VARCHAR", _DATE_PATTERN),
    "TIMESTAMPTZ": ("VARCHAR", f"{_DATE_PATTERN}([T ].*)?"),
    "JSON[]": ("ARRAY", "(?s).*"),
    "JSON": ("OBJECT", "(?s).*"),
}
_ID_LIST_FIELDS = """
    visit_type procedure_codes rendering_provider_tin billing_provider_tin rendering_provider_npi
    billing_provider_npi
""".split()
_CLAIM_PATHS = {
    "VARCHAR": [
        *"""claim_id member_id form_type_code claim_number place_of_service_code claim_category
        allowed_disallowed_reason_code type_of_bill_code batch_id rendering_provider_name
        member_state icd_details[*].icd_model_version icd_details[*].icd_code
        icd_details[*].hcc_details[*].hcc_model_version icd_details[*].hcc_details[*].hcc_code
        icd_details[*].hcc_details[*].hcc_description""".split(),
        *(f"{name}[*]" for name in _ID_LIST_FIELDS),
    ],
    "BIGINT": ["service_year"],
    "BOOLEAN": ["allowable", "icd_details[*].is_deleted"],
    "DOUBLE": ["allowed_amount", "billed_amount", "paid_amount", "charged_amount"],
    "DATE": ["adjudication_date", "service_start_date", "service_end_date"],
    "TIMESTAMPTZ": ["loaded_at", "last_updated_at", "icd_details[*].last_deleted_at"],
    "JSON[]": [*_ID_LIST_FIELDS, "icd_details", "icd_details[*].hcc_details"],
    "JSON": ["icd_details[*]", "icd_details[*].hcc_details[*]"],
}
_BRIEF_CLAIM_PATHS = {
    "VARCHAR": ["claim_id", "remark", "icd_details[*].icd_code"],
    "BIGINT": ["service_year"],
    "BOOLEAN": ["allowable"],
    "DOUBLE": ["billed_amount"],
    "DATE": ["service_start_date"],
    "JSON[]": ["icd_details"],
    "JSON": ["icd_details[*]"],
}

_UPLOADED_LINES = f"""
SELECT file_id, try_cast(line AS JSON) AS claim
FROM ({upload_lines("starts_with(file_name, 'claims_jsonl/')")}) WHERE regexp_matches(line, '\\S')
"""
# Insert commas between concatenated objects (outside strings only) so every document is an array.
_CONVERTED_LINES = r"""
SELECT file_id, unnest(json_extract(try_cast(if(text[1] = '[', text, '[' || array_to_string(
           [if(part[1] = '"', part, regexp_replace(part, '}\s*{', '},{', 'g'))
            FOR part IN regexp_extract_all(text, '"(?:[^"\\]|\\.)*"?|[^"]+')], '') || ']') AS JSON),
       '$[*]')) AS claim
FROM (SELECT file_id, regexp_replace(content, '^\s+', '') AS text
      FROM inbox_files WHERE starts_with(file_name, 'claims_json/'))
"""
_ALL_LINES = f"{_UPLOADED_LINES} UNION ALL {_CONVERTED_LINES}"


def _valid_lines_sql(lines_sql: str, paths_by_type: dict[str, list[str]]) -> str:
    """Build SQL that keeps only lines from files whose values all match ``paths_by_type``."""
    mismatch_count_sql = " + ".join(
        f"""len([1 FOR v IN flatten([{", ".join(map(_json_values_sql, paths))}]) IF json_type(v) <> 'NULL'
            AND NOT (regexp_full_match(json_type(v), '{_JSON_TYPE_PATTERNS[sql_type][0]}')
                     AND regexp_full_match(v->>'$', '{_JSON_TYPE_PATTERNS[sql_type][1]}')
                     AND try_cast(v AS {sql_type}) IS NOT NULL)])"""
        for sql_type, paths in paths_by_type.items()
    )
    return f"""
    FROM ({lines_sql}) QUALIFY bool_and(coalesce(json_type(claim) = 'OBJECT' AND {mismatch_count_sql} = 0, false))
                           OVER (PARTITION BY file_id)
    """


def _json_values_sql(path: str) -> str:
    extract_sql = f"json_extract(claim, '$.{path}')"
    return extract_sql if "*" in path else f"[{extract_sql}]"


DECLARED_SCHEMA_LOAD = f"""
SELECT file_id, claim->>'claim_id' AS claim_id, (claim->>'service_year')::BIGINT AS service_year,
       (claim->>'allowable')::BOOLEAN AS allowable,
       (claim->>'billed_amount')::DOUBLE AS billed_amount,
       (claim->>'service_start_date')::DATE AS service_start_date, claim->>'remark' AS remark,
       claim->>'$.icd_details[0].icd_code' AS first_icd_code
FROM ({_valid_lines_sql(_ALL_LINES, _BRIEF_CLAIM_PATHS)})
"""

UPLOADED_CLAIMS = f"""
SELECT claim->>'claim_id' AS claim_id, claim->>'member_id' AS member_id,
       try_cast(claim->>'service_start_date' AS DATE) AS service_start_date,
       claim->>'$.rendering_provider_npi[*]' AS rendering_provider_npi
FROM ({_valid_lines_sql(_ALL_LINES, _CLAIM_PATHS)})
"""

CLAIMS_JSONL_LOAD = f"""
WITH lines AS ({_valid_lines_sql(_UPLOADED_LINES, _CLAIM_PATHS)})
SELECT file_id, claim->>'claim_id' AS claim_id, claim->>'member_id' AS member_id,
       (claim->>'service_start_date')::DATE AS service_start_date,
       (claim->>'paid_amount')::DOUBLE AS paid_amount,
       (claim->>'last_updated_at')::TIMESTAMPTZ AS last_updated_at,
       json_array_length(claim->>'icd_details')::INT AS icd_count,
       claim->>'$.rendering_provider_npi[0]' AS first_npi
FROM lines
"""

CLAIMS_DELETE_WHERE = """
SELECT claim_id, member_id, service_start_date, paid_amount, last_updated_at
FROM claims WHERE member_id IS DISTINCT FROM 'M000000000'
"""

MEMBER_CLAIM_TIMELINE = """
SELECT row_number() OVER (
           ORDER BY service_start_date DESC NULLS LAST, claim_id, paid_amount NULLS LAST
       ) AS position, claim_id, service_start_date, paid_amount
FROM claims WHERE member_id = 'M000000000'
"""

CLAIMS_WITH_PATIENT = """
SELECT claim_id, member_id, service_start_date, doc_path, first_name, last_name
FROM patients RIGHT JOIN claims USING (member_id)
"""

REGISTERED_MEMBER_CLAIMS = """
SELECT claim_id, member_id, service_start_date, paid_amount
FROM claims SEMI JOIN patients USING (member_id) WHERE service_start_date > DATE '2024-12-31'
"""

CLAIM_DIAGNOSIS_LINES = """
SELECT claim_id, member_id, service_year, icd_position, icd.icd_code, icd.is_deleted, hcc_position,
       hcc.hcc_model_version, hcc.hcc_code, hcc.hcc_description
FROM (SELECT *, unnest(icd.hcc_details) AS hcc,
             generate_subscripts(icd.hcc_details, 1)::INT AS hcc_position
      FROM (SELECT claim_id, member_id, service_year, unnest(icd_details) AS icd,
                   generate_subscripts(icd_details, 1)::INT AS icd_position FROM claims))
"""

CURRENT_CLAIMS = """
SELECT DISTINCT ON (claim_id)
       claim_id, member_id, service_start_date, paid_amount, last_updated_at, loaded_at
FROM claims
ORDER BY last_updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, paid_amount DESC NULLS LAST,
         service_start_date DESC NULLS LAST, member_id DESC NULLS LAST
"""

STORED_SQL_APPEND = f"""
SELECT date_trunc('year', service_start_date)::DATE AS period_start, member_id,
       date_trunc('month', service_start_date)::DATE AS service_month, count(*) AS claim_count,
       round(sum(paid_amount) FILTER (isfinite(paid_amount)), 2) AS paid_total
FROM ({CURRENT_CLAIMS}) WHERE year(service_start_date) BETWEEN 2023 AND 2025 GROUP BY ALL
"""
