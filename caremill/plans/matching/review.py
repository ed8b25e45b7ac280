"""Manual review workload metrics for claim matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, trunc

from caremill.functions.aggregates import percent
from caremill.plans.matching.best_claim import NEAREST, PERFECT, UNRELATED


def summarize_review_workload(encounters: DataFrame, matches: DataFrame) -> DataFrame:
    """Return encounter counts by match status and the review rate per provider and service month."""
    status = col("match_status")
    total = col("encounter_count")
    return (
        encounters.join(
            matches.select("encounter_id", "match_status"), "encounter_id", "left"
        )
        .groupBy(
            "encounter_npi", trunc("encounter_dos", "month").alias("service_month")
        )
        .agg(
            count("*").alias("encounter_count"),
            count_if(status == PERFECT).alias("perfect"),
            count_if(status == NEAREST).alias("nearest"),
            count_if(~status.isin(PERFECT, NEAREST, UNRELATED)).alias("by_name"),
            count_if(status == UNRELATED).alias("unrelated"),
            count_if(status.isNull()).alias("unmatched"),
        )
        .withColumn("review_pct", percent(total - col("perfect"), total))
    )
