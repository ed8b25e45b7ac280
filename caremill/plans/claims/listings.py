"""Claim queries: member timelines, patient joins and exploded diagnoses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, posexplode

from caremill.operators.joins import many_to_many_join, lookup_join
from caremill.operators.ranking import with_row_number

# Sort columns that determine the latest version of a claim, in order of precedence.
CLAIM_VERSION_COLUMNS = (
    "last_updated_at",
    "loaded_at",
    "paid_amount",
    "service_start_date",
    "member_id",
)


def get_member_timeline(claims: DataFrame, member_id: str) -> DataFrame:
    """Return a member's claim rows, numbered newest first. One member may dominate the table."""
    member_claims = claims.where(col("member_id") == member_id)
    timeline = member_claims.select("claim_id", "service_start_date", "paid_amount")
    order_by = [
        desc_nulls_last("service_start_date"),
        "claim_id",
        asc_nulls_last("paid_amount"),
    ]
    return (
        with_row_number(timeline, order_by)
        .select("position", *timeline.columns)
        .orderBy("position")
    )


def with_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join claims to patients on ``member_id``, with one row per matching patient document."""
    return many_to_many_join(
        claims.select("claim_id", "member_id", "service_start_date"),
        patients.select("member_id", "doc_path", "first_name", "last_name"),
        ["member_id"],
        "left",
    ).select(
        "claim_id",
        "member_id",
        "service_start_date",
        "doc_path",
        "first_name",
        "last_name",
    )


def filter_registered_members(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Keep claims whose member has a patient document. Multiple matches do not duplicate rows."""
    return lookup_join(
        claims, patients.select("member_id").distinct(), ["member_id"], "left_semi"
    )


def explode_diagnoses(claims: DataFrame) -> DataFrame:
    """Explode claims to one row per diagnosis and condition (HCC), with their 1-based positions."""
    claim_cols = ["claim_id", "member_id", "service_year"]
    diagnoses = claims.select(
        *claim_cols, posexplode("icd_details").alias("icd_index", "icd")
    )
    return diagnoses.select(
        "*", posexplode("icd.hcc_details").alias("hcc_index", "hcc")
    ).select(
        *claim_cols,
        (col("icd_index") + 1).alias("icd_position"),
        "icd.icd_code",
        "icd.is_deleted",
        (col("hcc_index") + 1).alias("hcc_position"),
        "hcc.*",
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Apply SQL DELETE semantics: keep the rows for which ``predicate`` is false or null."""
    return df.where(~predicate.eqNullSafe(True))
