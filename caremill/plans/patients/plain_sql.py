"""Reference DuckDB queries for the patient jobs, using their default parameters."""

from caremill.plans.sql_parts import typed


def _json_string_sql(name: str) -> str:
    return f"if(json_type(doc, '$.{name}') = 'VARCHAR', doc->>'{name}', NULL) AS {name}"


def _missing_fields_sql(*names: str, if_given: bool = False) -> str:
    exists_clause = " AND json_exists(doc, '$.{0}')" if if_given else ""
    return ", ".join(
        f"if({name} IS NULL{exists_clause.format(name)}, '{name}', NULL)"
        for name in names
    )


_STRING_FIELDS = (
    "member_id first_name last_name date_of_birth blood_group name report_link icd_code"
)
_PATCH_FIELDS = ("first_name", "last_name", "blood_group", "billed_amount")
_CREATE_FIELDS = (
    *_PATCH_FIELDS,
    "member_id",
    "date_of_birth",
    "icd_codes",
    "patient_details",
)

_REQUESTS_CTE = f"""
WITH bodies AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
    FROM patient_requests
), typed AS (
    SELECT *, {", ".join(map(_json_string_sql, _STRING_FIELDS.split()))},
           if(json_type(doc, '$.icd_codes') = 'ARRAY'
              AND len([t FOR t IN json_type(doc, '$.icd_codes[*]') IF t <> 'VARCHAR']) = 0,
              doc->'icd_codes', NULL) AS icd_codes,
           if(json_type(doc, '$.patient_details') = 'OBJECT', true, NULL) AS patient_details,
           CASE WHEN json_type(doc, '$.billed_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc->>'billed_amount' AS DOUBLE)
                ELSE {typed("(doc->>'billed_amount')", "DOUBLE")} END AS billed_amount
    FROM bodies
), requests AS (
    SELECT *, if(doc IS NULL, 'body', list_aggregate(list_sort(CASE op
        WHEN 'create' THEN [{_missing_fields_sql(*_CREATE_FIELDS)}]
        WHEN 'report' THEN [{_missing_fields_sql("name", "report_link", "member_id", "doc_path")}]
        WHEN 'patch' THEN [{_missing_fields_sql(*_PATCH_FIELDS, if_given=True)}, {_missing_fields_sql("doc_path")}]
    END), 'string_agg', ',')) AS errors
    FROM typed
)
"""
_PROFILE_COLUMNS = "member_id, first_name, last_name, blood_group, billed_amount"
_DELETED_PATHS_SQL = "(SELECT doc_path FROM patient_requests WHERE op = 'delete')"

PATIENT_REQUEST_VALIDATION = f"""
{_REQUESTS_CTE} SELECT request_id, op, errors IS NULL AS valid, errors
FROM requests WHERE op IN ('create', 'report', 'patch')
"""

CREATED_PATIENTS = f"""
{_REQUESTS_CTE}
SELECT 'request:' || request_id AS origin, {_PROFILE_COLUMNS}, received_at AS created_at,
       NULL::TIMESTAMPTZ AS updated_at, date_of_birth,
       json_array_length(icd_codes)::INT AS icd_count
FROM requests WHERE op = 'create' AND errors IS NULL
"""

PATIENTS_AFTER_CREATES = f"""
SELECT doc_path AS origin, {_PROFILE_COLUMNS}, created_at, updated_at, date_of_birth,
       len(icd_codes)::INT AS icd_count
FROM patients UNION ALL FROM ({CREATED_PATIENTS})
"""

_LATEST_PATCH_VALUES = [
    f"coalesce(arg_max(r.{f}, r.turn), any_value(p.{f})) AS {f}" for f in _PATCH_FIELDS
]

PATIENT_BULK_PATCH = f"""
{_REQUESTS_CTE}
SELECT p.doc_path, p.member_id, {", ".join(_LATEST_PATCH_VALUES)},
       created_at, coalesce(max(received_at), any_value(p.updated_at)) AS updated_at
FROM patients p
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn
           FROM requests WHERE op = 'patch' AND errors IS NULL) r USING (doc_path)
GROUP BY p.doc_path, p.member_id, created_at
"""

PATIENT_BULK_DELETE = f"""
SELECT doc_path, {_PROFILE_COLUMNS}, created_at, updated_at
FROM patients ANTI JOIN {_DELETED_PATHS_SQL} USING (doc_path)
"""

PATIENT_BULK_RESTAMP = f"""
SELECT doc_path, {_PROFILE_COLUMNS}, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at
FROM patients
"""

PATIENT_REPORT_UPSERT = f"""
{_REQUESTS_CTE}
SELECT DISTINCT ON (doc_path) doc_path AS parent_path, 'report1' AS doc_id, name, report_link,
       member_id, received_at AS updated_at
FROM requests WHERE op = 'report' AND errors IS NULL ORDER BY received_at DESC, request_id DESC
"""

PATIENTS_AFTER_ALL_CHANGES = f"""
SELECT doc_path AS origin, p.* EXCLUDE (doc_path), report_link
FROM (FROM ({PATIENT_BULK_PATCH}) ANTI JOIN {_DELETED_PATHS_SQL} USING (doc_path)) p
LEFT JOIN ({PATIENT_REPORT_UPSERT}) ON parent_path = doc_path
UNION ALL SELECT * EXCLUDE (date_of_birth, icd_count), NULL FROM ({CREATED_PATIENTS})
"""

PATIENT_SEARCH = f"""
SELECT doc_path, {_PROFILE_COLUMNS}, patient_details FROM patients
WHERE member_id = 'M000000007'
   OR (blood_group = 'O+' AND billed_amount >= 10000 AND list_contains(icd_codes, 'QZ10.1'))
"""

PATIENT_SEARCH_BATCH = f"""
{_REQUESTS_CTE}
SELECT request_id, count(p.doc_path) AS hits, min(p.doc_path) AS first_doc_path
FROM (FROM requests WHERE op = 'search') r
LEFT JOIN patients p
  ON p.member_id = r.member_id
  OR (p.blood_group = r.blood_group AND p.billed_amount >= 10000
      AND list_contains(p.icd_codes, r.icd_code))
GROUP BY 1
"""

_ORDERED_CTE = """
WITH ordered AS (
    SELECT doc_path, member_id, row_number() OVER (ORDER BY member_id DESC, doc_path DESC) AS n
    FROM patients WHERE member_id IS NOT NULL
)
"""
_CURSOR_COLUMNS = """
arg_max(o.doc_path, o.n) OVER page AS next_cursor, count(*) OVER page = 10 AS has_more
"""

PATIENT_NEXT_PAGE = f"""
{_ORDERED_CTE} SELECT n::INT AS position, p.*, {_CURSOR_COLUMNS}
FROM ordered o JOIN patients p ON p.doc_path = o.doc_path WHERE n <= 10 WINDOW page AS ()
"""

PATIENT_CURSOR_PAGES = f"""
{_ORDERED_CTE}
SELECT request_id, (o.n - skipped)::INT AS position, doc_path, member_id, {_CURSOR_COLUMNS}
FROM (SELECT request_id, coalesce(n, 0) AS skipped
      FROM patient_requests LEFT JOIN ordered USING (doc_path) WHERE op = 'list')
JOIN ordered o ON o.n > skipped AND o.n <= skipped + 10
WINDOW page AS (PARTITION BY request_id)
"""

PATIENT_PAGE_EXPORT = f"""
{_ORDERED_CTE}
SELECT doc_path, member_id, (n + 9) // 10 AS page_number, ((n - 1) % 10 + 1)::INT AS position,
       {_CURSOR_COLUMNS}
FROM ordered o WINDOW page AS (PARTITION BY (n + 9) // 10)
"""

PATIENT_SAME_MEMBER_PAIRS = """
SELECT a.doc_path, b.doc_path AS other_doc_path, member_id, a.last_name,
       b.last_name AS other_last_name
FROM patients a LEFT JOIN patients b USING (member_id)
"""

PATIENT_LOG_REPLAY = f"""
{_REQUESTS_CTE}, log AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS turn FROM requests
), reads AS (
    FROM log WHERE op IN ('search', 'list')
), edits AS (
    SELECT r.turn, c.doc_path, bool_or(c.op = 'delete') AS deleted,
           arg_max(c.blood_group, c.turn) AS blood_group, arg_max(c.billed_amount, c.turn) AS amount
    FROM reads r JOIN log c ON c.turn < r.turn
    WHERE c.op = 'delete' OR (c.op = 'patch' AND c.errors IS NULL) GROUP BY ALL
), seen AS MATERIALIZED (
    SELECT r.turn, p.doc_path, p.doc_path AS origin, p.member_id,
           list_contains(p.icd_codes, r.icd_code) AS has_code,
           coalesce(e.blood_group, p.blood_group) AS blood_group,
           coalesce(e.amount, p.billed_amount) AS amount
    FROM reads r CROSS JOIN patients p
    LEFT JOIN edits e ON e.turn = r.turn AND e.doc_path = p.doc_path
    WHERE deleted IS NOT TRUE
    UNION ALL
    SELECT r.turn, NULL, 'request:' || c.request_id, c.member_id, list_contains(codes, r.icd_code),
           c.blood_group, c.billed_amount
    FROM reads r JOIN (SELECT *, icd_codes::VARCHAR[] AS codes FROM log
                       WHERE op = 'create' AND errors IS NULL) c ON c.turn < r.turn
), answers AS (
    SELECT turn, list(origin ORDER BY origin) AS origins FROM reads r JOIN seen s USING (turn)
    WHERE op = 'search' AND (s.member_id = r.member_id
                             OR (s.blood_group = r.blood_group AND amount >= 10000 AND has_code))
    GROUP BY turn
    UNION ALL
    SELECT r.turn, list(s.origin ORDER BY s.member_id DESC, s.origin DESC)[:10]
    FROM reads r JOIN seen s USING (turn)
    LEFT JOIN seen c ON c.turn = r.turn AND c.doc_path = r.doc_path
    WHERE op = 'list' AND s.member_id IS NOT NULL
      AND (c.member_id IS NULL OR (s.member_id, s.origin) < (c.member_id, c.origin))
    GROUP BY r.turn
)
SELECT request_id, op, coalesce(len(origins), 0) AS found, origins[1] AS first_origin,
       if(op = 'list', array_to_string(origins, ','), NULL) AS page_origins
FROM reads LEFT JOIN answers USING (turn)
"""
