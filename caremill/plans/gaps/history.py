"""Member condition history: past encounters by year, data source and provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    replace,
    struct,
    when,
)

from caremill.functions.aggregates import concat_distinct, percent
from caremill.functions.arrays import first_with_children, select_preferred_element
from caremill.functions.text import normalize_code

# HCC model versions, in order of preference.
MODEL_VERSIONS = ("v28", "v24", "v08")

CONDITION_KEYS = ("member_id", "hcc_code", "hcc_model_version")


def flatten_encounters(member_gaps: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per encounter in ``years``, with its preferred HCC code and first provider.

    Reads all years in a single scan, with no shuffle.
    """
    condition = select_preferred_element(
        col("hcc_details"), "hcc_model_version", MODEL_VERSIONS
    )
    claim = first_with_children(col("visit.claim_details"), "provider_details")
    return (
        member_gaps.where(col("service_year").isin(*years))
        .withColumn("condition", condition)
        .select(
            "member_id",
            "service_year",
            "condition",
            explode("encounter").alias("visit"),
        )
        .withColumn("claim", claim)
        .withColumn("provider", get("claim.provider_details", 0))
        .select(
            "member_id",
            "service_year",
            "condition.hcc_code",
            "condition.hcc_description",
            "condition.hcc_model_version",
            "visit.data_source",
            "visit.dos_details.service_end_date",
            "claim.claim_number",
            "provider.rendering_npi",
            "provider.rendering_provider_name",
        )
    )


def build_yearly_history(encounters: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot encounter counts, sources and providers by year, per member, HCC and model version.

    Lowercase 'v' is stripped from model versions, so 'v28' matches the '28' that gaps use.
    """

    def value_for_year(year: int, column: str) -> Column:
        return when(col("service_year") == year, col(column))

    conditions = encounters.withColumns(
        {
            "hcc_code": normalize_code("hcc_code"),
            "hcc_model_version": normalize_code(replace("hcc_model_version", lit("v"))),
        }
    )
    return conditions.groupBy(*CONDITION_KEYS).agg(
        *(count(value_for_year(y, "service_year")).alias(f"count_{y}") for y in years),
        *(
            concat_distinct(value_for_year(y, "data_source"), ", ").alias(
                f"sources_{y}"
            )
            for y in years
        ),
        *(
            concat_distinct(value_for_year(y, "rendering_npi"), " || ").alias(
                f"provider_npi_{y}"
            )
            for y in years
        ),
        concat_distinct("data_source", ", ").alias("aggregated_sources"),
        concat_distinct("rendering_npi", ", ").alias("aggregated_provider_npi"),
    )


def compute_recapture_rates(history: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute, per condition and year, the percentage of members recaptured the following year."""
    year_pairs = [
        struct(
            lit(year).cast("bigint").alias("base_year"),
            (col(f"count_{year}") > 0).alias("seen"),
            (col(f"count_{year + 1}") > 0).alias("seen_again"),
        )
        for year in years
        if year + 1 in years
    ]
    if not year_pairs:
        raise ValueError(f"Recapture needs two consecutive years, not {list(years)}.")
    return (
        history.dropna(subset=["member_id", "hcc_code"])
        .select("hcc_code", "hcc_model_version", inline(array(*year_pairs)))
        .where("seen")
        .groupBy("hcc_code", "hcc_model_version", "base_year")
        .agg(count("*").alias("members"), count_if("seen_again").alias("recaptured"))
        .withColumn("recapture_pct", percent(col("recaptured"), col("members")))
    )
