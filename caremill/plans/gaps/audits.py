"""Data quality checks on gap documents: orphaned documents and unsupported codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    when,
)

from caremill.functions.text import normalize_code
from caremill.operators.joins import lookup_join, union_all
from caremill.plans.gaps import documents


def _distinct_diagnosis_codes(gap_diagnoses: DataFrame) -> DataFrame:
    return (
        documents.with_diagnosis_keys(gap_diagnoses)
        .select("gap_key", "code")
        .dropna()
        .distinct()
    )


def find_unsupported_codes(
    care_gaps: DataFrame, gap_diagnoses: DataFrame, gap_feedback: DataFrame
) -> DataFrame:
    """Return the provider-selected codes that match none of the gap's diagnoses."""
    selected = documents.join_gaps_with_feedback(care_gaps, gap_feedback).withColumn(
        "code", explode(documents.selected_codes())
    )
    unmatched = lookup_join(
        selected,
        _distinct_diagnosis_codes(gap_diagnoses),
        ["gap_key", "code"],
        "left_anti",
    )
    return unmatched.selectExpr(
        "hcc_path", "code AS selected_code", "action_reason", "user_npi"
    )


def find_orphaned_documents(
    care_gaps: DataFrame,
    gap_diagnoses: DataFrame,
    gap_feedback: DataFrame,
    patients: DataFrame,
) -> DataFrame:
    """Return the documents whose path is too short, or whose parent gap or patient is missing."""

    def get_parent_keys(parents: DataFrame, key: str) -> DataFrame:
        keys = documents.with_keys(parents).select(key).distinct()
        return keys.withColumn(f"{key}_exists", lit(True))

    tables = {
        "care_gaps": care_gaps,
        "gap_diagnoses": gap_diagnoses,
        "gap_feedback": gap_feedback,
    }
    paths = union_all(
        table.select(lit(name).alias("table_name"), "doc_path")
        for name, table in tables.items()
    )
    paths = lookup_join(
        documents.with_keys(paths), get_parent_keys(care_gaps, "gap_key"), ["gap_key"]
    )
    paths = lookup_join(
        paths, get_parent_keys(patients, "patient_key"), ["patient_key"]
    )
    problem = (
        when(isnull("gap_key"), "short_path")
        .when(isnull("gap_key_exists"), "no_gap")
        .when(isnull("patient_key_exists"), "no_patient")
    )
    orphaned = paths.withColumn("problem", problem).dropna(subset="problem")
    return orphaned.groupBy("table_name", "doc_path", "problem").agg(
        count("*").alias("copies")
    )


def count_supporting_claims(
    care_gaps: DataFrame,
    gap_diagnoses: DataFrame,
    patients: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """For each gap diagnosis code, count the member's claims with that code in the year of service.

    Claims are pre-aggregated by member, year and code, so gaps never join to individual claim rows.
    """
    diagnosis = inline(
        arrays_zip(col("icd_details.icd_code"), col("icd_details.is_deleted"))
    )
    claim_counts = (
        claims.select(
            "member_id", "service_year", "claim_id", "service_start_date", diagnosis
        )
        .where("is_deleted IS NOT TRUE")
        .groupBy(
            "member_id",
            col("service_year").cast("string").alias("yos"),
            normalize_code("icd_code").alias("code"),
        )
        .agg(
            count_distinct("claim_id").alias("claim_count"),
            F.max("service_start_date").alias("last_service_date"),
        )
    )
    gaps = documents.with_gap_keys(care_gaps).withColumn(
        "doc_path", concat(lit("patients/"), "patient_key")
    )
    gaps_with_member = lookup_join(
        gaps, patients.select("doc_path", "member_id"), ["doc_path"]
    )
    gap_codes = lookup_join(
        gaps_with_member, _distinct_diagnosis_codes(gap_diagnoses), ["gap_key"], "inner"
    )
    return (
        lookup_join(gap_codes, claim_counts, ["member_id", "yos", "code"])
        .fillna({"claim_count": 0})
        .selectExpr(
            "hcc_path",
            "code AS icd_code",
            "member_id",
            "claim_count",
            "last_service_date",
        )
    )
