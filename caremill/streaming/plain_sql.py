"""DuckDB batch reference queries for each streaming job's output after all input is processed."""

from caremill.plans.claims import plain_sql as claims
from caremill.plans.gaps import plain_sql as gaps
from caremill.plans.matching import plain_sql as matching
from caremill.plans.organisation import plain_sql as organisation
from caremill.plans.patients import plain_sql as patients
from caremill.plans.students import plain_sql as students

STREAM_EMPLOYEE_DEDUPE_APPEND = organisation.LATEST_RECORD_PER_FILE
STREAM_LATEST_HIRE_APPEND = organisation.LATEST_HIRE_PER_FILE
STREAM_STUDENTS_REFRESH = students.PASSED_IN_NEWEST_FILE
STREAM_LATEST_FEEDBACK = gaps.LATEST_FEEDBACK
STREAM_PROVIDER_SCORECARD = gaps.REPORT_PROVIDER_SCORECARD
STREAM_CLAIMS_UPSERT = claims.CURRENT_CLAIMS
STREAM_ENCOUNTER_MATCHING = matching.MEMBER_BEST_MATCH_FUZZY
STREAM_PATIENT_CHANGES = patients.PATIENTS_AFTER_ALL_CHANGES
