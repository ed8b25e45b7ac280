"""Micro-batch handlers for claim upserts and encounter-to-claim matching."""

from pyspark.sql import DataFrame

from caremill.operators.joins import lookup_join
from caremill.operators.versions import get_newer_records
from caremill.plans.claims.listings import CLAIM_VERSION_COLUMNS
from caremill.plans.matching.best_claim import match_by_roster_name
from caremill.sources.store import Transaction

CURRENT_CLAIMS = "current_claims"
MATCHES = "encounter_matches"


def upsert_claims(change: Transaction, claims: DataFrame) -> None:
    """Upsert the full row of each claim's latest version, unless the stored one is up to date."""
    existing_df = change.store.around(CURRENT_CLAIMS, claims)
    updates_df = get_newer_records(
        claims, existing_df, ["claim_id"], CLAIM_VERSION_COLUMNS
    )
    change.upsert(CURRENT_CLAIMS, updates_df, ["claim_id"])


def append_matches(
    change: Transaction,
    encounters: DataFrame,
    claims: DataFrame,
    member_providers: DataFrame,
    threshold_days: int,
) -> None:
    """Match a batch of encounters to their members' claims and append the results."""
    member_ids_df = encounters.select("member_id").distinct()
    # Filter to the batch's members first, so a small batch does not shuffle the full static tables.
    member_claims_df = lookup_join(claims, member_ids_df, ["member_id"], "left_semi")
    rosters_df = lookup_join(
        member_providers, member_ids_df, ["member_id"], "left_semi"
    )
    matches_df = match_by_roster_name(
        encounters, member_claims_df, rosters_df, threshold_days, own_member=True
    )
    change.append(MATCHES, matches_df)
