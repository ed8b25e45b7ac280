"""DuckDB reference queries for the rows each model scores and their labels."""

from caremill.plans.gaps.plain_sql import LATEST_FEEDBACK
from caremill.plans.sql_parts import segment
from caremill.plans.students.plain_sql import WELL_FORMED_STUDENTS

CURRENT_GAP_LABELS = f"""
SELECT g.doc_path AS hcc_path, (nullif(category_v2, 'UNCATEGORIZED') = 'DISMISSED')::INT AS label
FROM (SELECT *, {segment(1)} AS patient_key, {segment(3)} AS gap_key FROM care_gaps) g
LEFT JOIN ({LATEST_FEEDBACK}) USING (patient_key, gap_key)
WHERE yos = '2025'
"""

CURRENT_CLAIM_LABELS = """
SELECT claim_id, (NOT allowable)::INT AS label
FROM (SELECT DISTINCT ON (claim_id) * FROM claims
      ORDER BY last_updated_at DESC, loaded_at DESC, paid_amount DESC, service_start_date DESC,
               member_id DESC, allowable DESC)
WHERE service_start_date >= DATE '2025-01-01'
"""

CURRENT_STUDENT_LABELS = f"""
SELECT file_id, line_number, CASE passed WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label
FROM ({WELL_FORMED_STUDENTS}) WHERE arrived_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
"""
