"""Build the table and the text report of students who passed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit
from pyspark.sql.types import StructType

from caremill.plans.students.class_files import (
    get_field,
    parse_leniently,
    parse_strictly,
)
from caremill.sources.catalog import Dataset

PASSED_STUDENTS = "passed_students"
PASSED_SCHEMA = "student_age bigint, sex string, study_time bigint, grade_status string"

# Report line template and effort score weights.
REPORT_LINE_FORMAT = "Student (%s, %sy) | StudyTime: %s | Effort Score: %s"
POINTS_PER_STUDY_LEVEL = 10
POINTS_PER_FAILURE = -5


def passed_students(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid records of students who passed, with ``passthrough_cols`` first."""
    passed_df = parse_strictly(lines).where(col("passed") == "yes")
    return passed_df.select(
        *passthrough_cols,
        col("age").alias("student_age"),
        get_field("sex").alias("sex"),
        col("studytime").alias("study_time"),
        lit("PASS").alias("grade_status"),
    )


def format_effort_lines(lines: DataFrame) -> DataFrame:
    """Format a ``line`` for each passing student with a score. Invalid ages are printed as is."""
    # Cast to decimal because multiplying a 64-bit integer by ten can overflow.
    studytime, failures = (
        col(name).cast("decimal(19,0)") for name in ("studytime", "failures")
    )
    score = studytime * POINTS_PER_STUDY_LEVEL + failures * POINTS_PER_FAILURE
    age = coalesce(col("age").cast("string"), get_field("age"))
    scored_df = parse_leniently(lines).where(
        (col("passed") == "yes") & score.isNotNull()
    )
    line = format_string(
        REPORT_LINE_FORMAT, get_field("sex"), age, "studytime", score.cast("string")
    )
    return scored_df.select(line.alias("line"))


def load_passed_students(dataset: Dataset, lines: DataFrame) -> DataFrame:
    """Overwrite the table of passing students with those parsed from the class file ``lines``."""
    schema = StructType.fromDDL(PASSED_SCHEMA)
    return dataset.replace(PASSED_STUDENTS, passed_students(lines).to(schema))


def write_effort_report(lines: DataFrame, folder: str) -> DataFrame:
    """Write the effort report for the class file ``lines`` to a new ``folder`` of text files."""
    format_effort_lines(lines).write.text(folder)
    return lines.sparkSession.read.text(folder, lineSep="\n").toDF("line")
