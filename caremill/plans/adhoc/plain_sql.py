"""DuckDB reference query for the default SQL file."""

from caremill.plans.gaps.plain_sql import GAP_RECORDS_V2

SQL_FILE_JOB = f"""
SELECT market, tin, source_bucket, count(DISTINCT hcc_path) AS unanswered_gaps,
       count(DISTINCT member_id) AS members
FROM ({GAP_RECORDS_V2}) WHERE yos = '2025' AND decision_category IS NULL GROUP BY ALL
"""
