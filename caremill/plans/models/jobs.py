"""Model jobs. Each saves its model to ``output``, a new folder, and scores with the saved model."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.gaps.rules import DEFAULT_CONFIG, GapConfig
from caremill.plans.models import examples
from caremill.plans.models.classifier import train_and_score
from caremill.scratch import new_folder_path
from caremill.sources.tables import read_table, read_tables
from caremill.sources.uploads import read_uploads


def gap_dismissal_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: GapConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict which current-year gaps providers will dismiss, so the rest can be prioritized."""
    tables = read_tables(spark, data_dir, "care_gaps", "gap_diagnoses", "gap_feedback")
    gaps = examples.build_gap_dismissal_examples(*tables, config.v2, config.years)
    return train_and_score(
        gaps, output or new_folder_path(spark, "model"), "dismissal_probability"
    )


def claim_denial_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict which recent claims will be denied, so they can be reviewed before filing."""
    claims = examples.build_claim_denial_examples(
        read_table(spark, data_dir, "claims"), current_from
    )
    return train_and_score(
        claims, output or new_folder_path(spark, "model"), "denial_probability"
    )


def student_pass_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_from: datetime = datetime(2026, 9, 1, tzinfo=UTC),
    inbox: str | None = None,
) -> DataFrame:
    """Predict the pass probability of each student in recent class files."""
    students = examples.build_student_pass_examples(
        read_uploads(spark, data_dir, inbox), current_from
    )
    return train_and_score(
        students, output or new_folder_path(spark, "model"), "pass_probability"
    )
