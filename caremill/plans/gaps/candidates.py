"""Candidates for new gaps: conditions on a member's prior-year claims but not the current year's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lit,
    replace,
)

from caremill.functions.text import normalize_code, path_segment
from caremill.operators.joins import lookup_join
from caremill.plans.gaps.history import CONDITION_KEYS


def find_lapsed_conditions(
    claims: DataFrame,
    patients: DataFrame,
    care_gaps: DataFrame,
    current_year: int,
    earlier_years: Sequence[int],
) -> DataFrame:
    """Return each lapsed condition with its claim count and whether a current-year gap covers it.

    All claim versions are included, even denied ones. Deleted diagnoses and gaps are excluded.
    """
    claim_cols = ["member_id", "claim_id", "service_year", "service_start_date"]
    claim_conditions = (
        claims.where(col("service_year").isin(current_year, *earlier_years))
        .select(*claim_cols, explode("icd_details").alias("diagnosis"))
        .where("diagnosis.is_deleted IS NOT TRUE")
        .select(*claim_cols, inline("diagnosis.hcc_details"))
    )
    lapsed = (
        _normalize_conditions(claim_conditions)
        .dropna(subset=CONDITION_KEYS)
        .groupBy(*CONDITION_KEYS)
        .agg(
            count_distinct("claim_id").alias("claim_count"),
            F.max("service_start_date").alias("last_service_date"),
            bool_or(col("service_year") == current_year).alias("is_current"),
        )
        .where("NOT is_current")
        .drop("is_current")
    )
    patient_path = concat(lit("patients/"), path_segment("doc_path", 1))
    gaps = care_gaps.where(col("yos") == str(current_year)).where(
        "is_deleted IS NOT TRUE"
    )
    gaps_with_member = lookup_join(
        gaps.withColumn("doc_path", patient_path), patients, ["doc_path"], "inner"
    )
    gap_conditions = (
        _normalize_conditions(gaps_with_member)
        .select(*CONDITION_KEYS, lit(True).alias("has_gap"))
        .distinct()
    )
    return lapsed.join(gap_conditions, list(CONDITION_KEYS), "left").fillna(
        {"has_gap": False}
    )


def _normalize_conditions(conditions: DataFrame) -> DataFrame:
    version = replace(normalize_code("hcc_model_version"), lit("V"))
    normalized_cols = {
        "hcc_code": normalize_code("hcc_code"),
        "hcc_model_version": version,
    }
    return conditions.withColumns(normalized_cols)
