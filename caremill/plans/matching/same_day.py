"""Match encounters to claims with the same date of service and flag provider mismatches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    lit,
    when,
)

from caremill.functions.arrays import has_element
from caremill.operators.joins import many_to_many_join, lookup_join


def _add_review_flag(pairs: DataFrame, *leading_cols: str) -> DataFrame:
    has_provider = has_element("rendering_provider_npi", col("encounter_npi"))
    return pairs.select(
        *leading_cols,
        "claim_id",
        col("encounter_dos").alias("claim_dos"),
        array_join("rendering_provider_npi", ",").alias("claim_npis"),
        "encounter_dos",
        "encounter_npi",
        when(has_provider, "perfect_match")
        .otherwise("review_required")
        .alias("match_status"),
        (~has_provider).alias("review_required"),
    )


def claims_on_day(
    claims: DataFrame, encounter_dos: date, encounter_npi: str | None
) -> DataFrame:
    """Return all claims on a date, flagged for review unless they list ``encounter_npi``."""
    encounter_cols = {
        "encounter_dos": lit(encounter_dos),
        "encounter_npi": lit(encounter_npi).cast("string"),
    }
    same_day_claims = claims.where(col("service_start_date") == encounter_dos)
    return _add_review_flag(same_day_claims.withColumns(encounter_cols))


def member_claims_on_day(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Join encounters to claims on member and date of service, flagging provider mismatches."""
    join_keys = ["member_id", "encounter_dos"]
    keyed_claims = claims.withColumnRenamed("service_start_date", "encounter_dos")
    pairs = many_to_many_join(
        encounters.select(*join_keys, "encounter_id", "encounter_npi").dropna(
            subset=join_keys
        ),
        keyed_claims.select(*join_keys, "claim_id", "rendering_provider_npi").dropna(
            subset=join_keys
        ),
        join_keys,
    )
    return _add_review_flag(pairs, "encounter_id")


def count_claims_on_day(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Count each encounter's same-day claims, across all members, with and without its provider.

    Claims are pre-aggregated by date and by date and provider to avoid a row-level join.
    """
    keyed_claims = claims.withColumnRenamed("service_start_date", "encounter_dos")
    daily_counts = keyed_claims.groupBy("encounter_dos").agg(count("*").alias("claims"))
    provider_counts = (
        keyed_claims.withColumn(
            "encounter_npi", explode(array_distinct("rendering_provider_npi"))
        )
        .groupBy("encounter_dos", "encounter_npi")
        .agg(
            count("*").alias("perfect_matches"),
            F.min("claim_id").alias("first_perfect_claim_id"),
        )
    )
    joined = lookup_join(encounters, daily_counts, ["encounter_dos"])
    joined = lookup_join(joined, provider_counts, ["encounter_dos", "encounter_npi"])
    return joined.fillna(0, ["claims", "perfect_matches"]).select(
        "encounter_id",
        "perfect_matches",
        (col("claims") - col("perfect_matches")).alias("reviews_required"),
        "first_perfect_claim_id",
    )
