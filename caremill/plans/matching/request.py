"""Handle a single match request: parse a JSON payload and return the best claim as JSON."""

import json
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, to_json, when

from caremill.functions.json_text import ISO_JSON
from caremill.plans.matching.best_claim import ROSTER_NAME_BANDS, match_status
from caremill.sources.stored_sql import run_sql_file

BEST_CLAIM_SQL = files(__package__) / "sql" / "best_claim_for_request.sql"


class InvalidRequestError(ValueError):
    """Raised when the request payload is missing, empty or malformed."""


def parse_request(payload: str | bytes | None) -> dict[str, object]:
    """Parse a payload into typed query parameters. An omitted field matches nothing."""
    try:
        fields = json.loads(payload or "null")
    except ValueError as error:
        raise InvalidRequestError("The payload is not JSON.") from error
    if not fields or not isinstance(fields, dict):
        raise InvalidRequestError(
            "The payload must be a JSON object that describes an encounter."
        )

    dos, npi, name = map(
        fields.get, ("encounter_dos", "encounter_npi", "provider_name")
    )
    if type(npi) is int:
        npi = str(npi)
    if not all(value is None or isinstance(value, str) for value in (dos, npi, name)):
        raise InvalidRequestError(
            "encounter_dos, encounter_npi and provider_name must be strings."
        )
    try:
        dos = None if dos is None else date.fromisoformat(dos)
    except ValueError as error:
        raise InvalidRequestError("encounter_dos must be an ISO-8601 date.") from error
    return {"encounter_dos": dos, "encounter_npi": npi, "provider_name": name}


def match_request(
    payload: str | bytes | None,
    claims: DataFrame,
    member_providers: DataFrame,
    threshold_days: int = 0,
) -> DataFrame:
    """Return the best claim for the payload's encounter, if any, with a JSON ``response``."""
    parameters = {**parse_request(payload), "threshold_days": threshold_days}
    best_match = run_sql_file(
        claims.sparkSession,
        BEST_CLAIM_SQL,
        parameters,
        claims=_filter_to_nearest_days(claims, parameters["encounter_dos"]),
        member_providers=member_providers,
    ).select(
        "claim_id",
        "claim_dos",
        "provider_name",
        match_status(threshold_days, ROSTER_NAME_BANDS).alias("match_status"),
        col("score").alias("name_fuzzy_score"),
        (~col("is_perfect")).alias("review_required"),
    )
    envelope = struct(lit("success").alias("status"), array(struct("*")).alias("data"))
    return best_match.withColumn("response", to_json(envelope, ISO_JSON))


def build_response(
    payload: str | bytes | None,
    claims: DataFrame,
    member_providers: DataFrame,
    threshold_days: int = 0,
) -> str:
    """Return the JSON response body. Its ``data`` array is empty if no claim matches."""
    row = match_request(payload, claims, member_providers, threshold_days).first()
    return row["response"] if row else json.dumps({"status": "success", "data": []})


def _filter_to_nearest_days(claims: DataFrame, dos: date | None) -> DataFrame:
    """Filter claims to the date of service and the nearest claim dates before and after it.

    The best claim always falls on one of these dates. They are computed from the date column
    alone, then used to filter the scan of the remaining columns.
    """
    claim_dos = col("service_start_date")
    nearest = claims.agg(
        F.max(when(claim_dos < dos, claim_dos)), F.min(when(claim_dos > dos, claim_dos))
    )
    return claims.where(claim_dos.isin([day for day in (dos, *nearest.first()) if day]))
