"""Enrich gaps with the patient, and their provider group and market in the year of service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from caremill.functions.parsing import parse_month_day_year, trailing_year
from caremill.operators.joins import lookup_join
from caremill.operators.ranking import first_per_key
from caremill.plans.gaps.documents import with_keys


def get_responsible_providers(member_providers: DataFrame) -> DataFrame:
    """Return the provider with the latest assignment end date for each member and year.

    An assignment's year is parsed from the end of its ``effective_date`` string.
    """
    assignments = member_providers.select(
        "member_id",
        trailing_year(col("effective_date")).alias("attributed_year"),
        "provider_npi",
        parse_month_day_year(col("end_date")).alias("ends"),
    )
    order_by = [desc_nulls_last("ends"), asc_nulls_last("provider_npi")]
    return first_per_key(assignments, ["member_id", "attributed_year"], order_by).drop(
        "ends"
    )


def attribute_providers(member_providers: DataFrame, providers: DataFrame) -> DataFrame:
    """Join each responsible provider to all of its distinct rows in the provider directory."""
    responsible_providers = get_responsible_providers(member_providers)
    joined = lookup_join(responsible_providers, providers.distinct(), ["provider_npi"])
    return joined.select(
        *responsible_providers.columns, *providers.drop("provider_npi").columns
    )


def build_member_assignments(
    member_providers: DataFrame, providers: DataFrame, member_years: DataFrame
) -> DataFrame:
    """Return each combination of ``tin`` and ``market`` per member and year of service.

    A combination counts once per pair of distinct directory row and market row. It is emitted as a
    single row, with that multiplicity in ``copies``.
    """
    join_keys = ["member_id", "attributed_year"]
    tin_counts = (
        providers.distinct()
        .groupBy("provider_npi", "tin")
        .agg(count("*").alias("listings"))
    )
    responsible_providers = get_responsible_providers(member_providers).dropna(
        subset=join_keys
    )
    valid_member_years = member_years.withColumnRenamed(
        "payment_year", "attributed_year"
    ).dropna(subset=join_keys)
    market_counts = valid_member_years.groupBy(*join_keys, "market").agg(
        count("*").alias("repeats")
    )
    joined = lookup_join(responsible_providers, tin_counts, ["provider_npi"]).join(
        market_counts, join_keys, "full"
    )
    return joined.selectExpr(
        "member_id",
        "string(attributed_year) AS yos",
        "tin",
        "market",
        "nvl(listings, 1) * nvl(repeats, 1) AS copies",
    )


def with_membership(
    gaps: DataFrame,
    patients: DataFrame,
    assignments: DataFrame,
    excluded_patients: Sequence[str],
) -> DataFrame:
    """Join keyed gaps to patient details and member assignments.

    Gaps of excluded patients are kept, with null patient details.
    """
    patient_details = (
        with_keys(patients)
        .where(~col("patient_key").isin(*excluded_patients))
        .select("patient_key", "member_id", "first_name", "last_name", "date_of_birth")
    )
    gaps_with_member = lookup_join(gaps, patient_details, ["patient_key"])
    return lookup_join(gaps_with_member, assignments, ["member_id", "yos"]).fillna(
        {"copies": 1}
    )
