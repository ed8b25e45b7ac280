"""Approximate claim statistics from fixed-size, mergeable sketches, to avoid shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_panel_sizes(claims: DataFrame) -> DataFrame:
    """Estimate distinct members per provider, for each year and for all years (period 'ALL').

    The overall estimate is the union of the yearly sketches, so claims are scanned only once.
    """
    yearly_sketches_df = (
        claims.dropna(subset=["member_id", "service_year"])
        .withColumn("provider_npi", explode("rendering_provider_npi"))
        .dropna(subset="provider_npi")
        .groupBy("provider_npi", "service_year")
        .agg(hll_sketch_agg(xxhash64("member_id"), SKETCH_BITS).alias("members"))
    )
    periods = explode(array(col("service_year").cast("string"), lit("ALL")))
    estimate = hll_sketch_estimate(hll_union_agg("members")).alias("members_estimate")
    return (
        yearly_sketches_df.withColumn("period", periods)
        .groupBy("provider_npi", "period")
        .agg(estimate)
    )


def estimate_payment_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of allowable claim payments by category and year."""
    quantiles = percentile_approx(
        "paid_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        claims.where("allowable")
        .dropna(subset="paid_amount")
        .groupBy("claim_category", "service_year")
        .agg(
            count("*").alias("claim_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
