"""Search for high-cost patients by blood group and diagnosis, or any patient by member id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    lit,
    when,
)

from caremill.functions.json_text import json_fields, json_string
from caremill.operators.joins import lookup_join

# Minimum billed amount for a patient to match a search by blood group and diagnosis.
MIN_BILLED_AMOUNT = 10_000

SEARCH_TERMS = ("blood_group", "icd_code", "member_id")


def find_patients(
    patients: DataFrame,
    blood_group: str | None = None,
    icd_code: str | None = None,
    member_id: str | None = None,
) -> DataFrame:
    """Return the documents that match a single search. An omitted term matches nothing."""
    is_high_cost = col("billed_amount") >= MIN_BILLED_AMOUNT
    matches_group = is_high_cost & (col("blood_group") == blood_group)
    has_code = array_contains("icd_codes", lit(icd_code).cast("string"))
    matches_member = col("member_id") == member_id
    # Only the non-array predicate can be pushed down. Spark would recombine two plain OR filters.
    candidates = patients.where(matches_group | matches_member)
    return candidates.where(when(matches_member, True).otherwise(has_code))


def parse_search_terms(searches: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with one column per search term. Non-string terms become null."""
    parsed = searches.withColumn("given", json_fields(col("body"), SEARCH_TERMS))
    terms = {term: json_string(col(f"given.{term}")) for term in SEARCH_TERMS}
    return parsed.withColumns(terms).drop("body", "given")


def count_hits(
    patients: DataFrame, searches: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the hit count and first hit for each search from ``parse_search_terms``.

    Searches are never joined to individual documents. Documents are pre-aggregated by profile, by
    member and by both, and the counts are combined by inclusion-exclusion. ``within`` lists
    additional join keys on which a search and a document must match.
    """
    results = searches
    profiles = patients.where(col("billed_amount") >= MIN_BILLED_AMOUNT).withColumn(
        "icd_code", explode(array_distinct("icd_codes"))
    )
    for name, documents, terms in (
        ("profile", profiles, ["blood_group", "icd_code"]),
        ("member", patients, ["member_id"]),
        ("both", profiles, SEARCH_TERMS),
    ):
        counts = documents.groupBy(*within, *terms).agg(
            count("*").alias(f"by_{name}"), F.min("doc_path").alias(f"first_by_{name}")
        )
        results = lookup_join(results, counts, [*within, *terms]).fillna(
            {f"by_{name}": 0}
        )
    return results.selectExpr(
        "request_id",
        "by_profile + by_member - by_both AS hits",
        "least(first_by_profile, first_by_member) AS first_doc_path",
    )
