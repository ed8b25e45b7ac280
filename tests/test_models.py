from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, substring_index

from caremill.plans.models import classifier, jobs, plain_sql
from caremill.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows_equal, to_tuples


def compute_roc_auc(rows: list[tuple]) -> float:
    positive_scores, negative_scores = (
        np.array([row[-1] for row in rows if row[-2] == label]) for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


@pytest.mark.parametrize(
    "job, labels_sql, least_area",
    [
        (jobs.gap_dismissal_model, plain_sql.CURRENT_GAP_LABELS, 0.58),
        (jobs.claim_denial_model, plain_sql.CURRENT_CLAIM_LABELS, 0.70),
        (jobs.student_pass_model, plain_sql.CURRENT_STUDENT_LABELS, 0.70),
    ],
    ids=["gaps", "claims", "students"],
)
def test_models_score_all_current_examples_and_meet_minimum_auc(
    spark, sample_dir, odd_dir, job, labels_sql, least_area
):
    for data_dir in (odd_dir, sample_dir):
        predictions = job(spark, data_dir).toArrow()
        assert_matches_sql(
            predictions.drop(predictions.schema.names[-1]), data_dir, labels_sql
        )
        assert all(0 <= row[-1] <= 1 for row in to_tuples(predictions))
    assert compute_roc_auc(to_tuples(predictions)) >= least_area


def alter_current_labels(spark, data_dir: str, table: str):
    """Return a model's label source table with the labels of current examples changed."""
    df = read_table(spark, data_dir, table)
    if table == "claims":
        is_current = "bool_and(service_start_date >= DATE '2025-01-01') OVER (PARTITION BY claim_id)"
        is_unique = "count(*) OVER (PARTITION BY claim_id) = 1"
        return df.withColumn(
            "allowable", expr(f"allowable != ({is_current} AND {is_unique})")
        )
    if table == "inbox_files":
        relabeled_content = r"regexp_replace(content, r'(?m),no$', ',yes')"
        return df.withColumn(
            "content",
            expr(f"if(arrived_at >= '2026-09-01', {relabeled_content}, content)"),
        )
    current_gaps_df = read_table(spark, data_dir, "care_gaps").where("yos = '2025'")
    return df.join(
        current_gaps_df,
        substring_index(df.doc_path, "/", 4) == current_gaps_df.doc_path,
        "anti",
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.gap_dismissal_model, "gap_feedback"),
        (jobs.claim_denial_model, "claims"),
        (jobs.student_pass_model, "inbox_files"),
    ],
    ids=["gaps", "claims", "students"],
)
def test_current_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, table
):
    alter_current_labels(spark, sample_dir, table).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    for file_name in ("care_gaps.parquet", "gap_diagnoses.parquet"):
        (tmp_path / file_name).symlink_to(Path(sample_dir, file_name))
    before, after = (
        to_tuples(job(spark, str(data_dir))) for data_dir in (sample_dir, tmp_path)
    )
    assert {row[:-1] for row in before} != {row[:-1] for row in after}
    assert {r[:-2]: r[-1] for r in after} == pytest.approx(
        {r[:-2]: r[-1] for r in before}
    )


def make_labeled_examples(spark, past_label: str, current_label: str):
    return spark.range(200).select(
        "id",
        expr(f"int(if(id < 150, {past_label}, {current_label})) AS label"),
        classifier.categorical_feature("parity", col("id") % 2).alias("facts"),
        expr("id < 150 AS is_past"),
    )


def test_scoring_uses_saved_model_and_ignores_current_labels(spark, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = classifier.train_and_score(
        make_labeled_examples(spark, "id % 2", "1 - id % 2"), model_path, "p"
    )
    assert all((p > 0.5) == (n % 2 == 1) for n, _, p in to_tuples(scored_df))
    unlabeled_df = make_labeled_examples(spark, "id % 2", "NULL")
    expected_df = classifier.train_and_score(
        unlabeled_df, f"{model_path}2", "p"
    ).select("id", "p")
    assert_rows_equal(
        classifier.score(unlabeled_df.where("NOT is_past"), model_path, "p").select(
            "id", "p"
        ),
        expected_df,
    )


@pytest.mark.parametrize("past_label", ["1", "NULL"])
def test_probability_is_one_half_when_training_data_lacks_a_class(
    spark, tmp_path, past_label
):
    scored_df = classifier.train_and_score(
        make_labeled_examples(spark, past_label, "0"), str(tmp_path / "m"), "p"
    )
    assert {p for *_, p in to_tuples(scored_df)} == {0.5}
