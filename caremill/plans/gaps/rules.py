"""Care-gap business rules: source buckets, decision categories and source attribution.

Two rule sets are in use side by side. To change a mapping, derive a new one with
``dataclasses.replace`` or load overrides from a file with ``load_config``.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, when

from caremill.functions.text import map_to_category

CLIENT, VENDOR, REGULATOR, CLAIMS = BUCKETS = (
    "CLIENT",
    "VENDOR",
    "REGULATOR",
    "CLAIMS",
)
ACCEPTED, VALID, DISMISSED = DECISIONS = ("ACCEPTED", "VALID", "DISMISSED")

# Bucket flag scopes: only diagnoses whose code the provider selected, or all of a gap's diagnoses.
MATCHED, ANY = "in_match", "any"


@dataclass(frozen=True)
class RuleSet:
    """The mappings and attribution rule used to classify a gap from its evidence."""

    name: str
    source_buckets: Mapping[str, Sequence[str]]
    decisions: Mapping[str, Sequence[str]]
    credit_rule: Callable[[], Column]
    record_evidence: Sequence[str] = ()

    def bucket(self, source_name: Column | str) -> Column:
        """Map a source name to its bucket, ignoring case."""
        buckets = {
            b: [name.lower() for name in names]
            for b, names in self.source_buckets.items()
        }
        return map_to_category(lower(source_name), buckets, "OTHER")

    def category(self) -> Column:
        """Map ``action_reason`` to its decision category by exact match."""
        return map_to_category(col("action_reason"), self.decisions, "UNCATEGORIZED")

    def decision(self) -> Column:
        """Return a gap's decision category, or null if it has no feedback."""
        return when(col("has_feedback"), self.category())


def flag_column_name(bucket: str, scope: str) -> str:
    """Return the name of the evidence flag that is 1 if a ``scope`` diagnosis is in ``bucket``."""
    return f"has_{bucket.lower()}_{scope}"


def _first_flagged_bucket(scope: str, *buckets: str) -> Column:
    """Return the first of ``buckets`` that has a diagnosis in ``scope``, or null if none does."""
    return coalesce(
        *(when(col(flag_column_name(bucket, scope)) == 1, bucket) for bucket in buckets)
    )


def _has_unsupported_code() -> Column:
    return col("matched_codes_count") < col("total_feedback_codes_count")


def _attribute_to_client_or_vendor() -> Column:
    """Attribute a gap to the client unless the vendor contributed to it.

    Without feedback, any vendor diagnosis counts as a contribution. With feedback, it requires a
    selected code without a diagnosis, or a vendor diagnosis among several matched sources; being
    the only matched source does not qualify the vendor.
    """
    vendor_attribution = (
        when(~col("has_feedback"), _first_flagged_bucket(ANY, VENDOR))
        .when(_has_unsupported_code(), VENDOR)
        .when(
            col("distinct_sources_matched") > 1, _first_flagged_bucket(MATCHED, VENDOR)
        )
    )
    return coalesce(vendor_attribution, lit(CLIENT))


def _attribute_by_precedence() -> Column:
    """Attribute a gap to the highest-precedence source, defaulting to the vendor.

    Suspected gaps can only be attributed to the vendor or the client. Gap types are matched by
    substring, so 'Unknown' counts as known.
    """
    all_sources = (REGULATOR, CLAIMS, VENDOR, CLIENT)
    suspect_sources = (VENDOR, CLIENT)
    has_feedback = col("has_feedback")
    gap_type = col("gap_type")
    is_known = gap_type.ilike("%known%")
    is_suspect = gap_type.ilike("%suspect%")
    known_gap_source = coalesce(
        _first_flagged_bucket(MATCHED, *all_sources),
        when(
            col("feedback_gap_type").ilike("%known%"),
            _first_flagged_bucket(ANY, REGULATOR),
        ),
    )
    source = (
        when(has_feedback & is_known, known_gap_source)
        .when(has_feedback & is_suspect & _has_unsupported_code(), VENDOR)
        .when(
            has_feedback & is_suspect, _first_flagged_bucket(MATCHED, *suspect_sources)
        )
        .when(is_suspect, _first_flagged_bucket(ANY, *suspect_sources))
        .otherwise(_first_flagged_bucket(ANY, *all_sources))
    )
    return coalesce(source, lit(VENDOR))


# The feeds that deliver diagnoses, and the action reasons that providers can choose from.
V1 = RuleSet(
    name="v1",
    source_buckets={
        CLIENT: ("Client EHR", "Client List", "Regulator File"),
        VENDOR: ("Vendor AI", "Vendor Review"),
    },
    decisions={
        ACCEPTED: ("ADD", "AUTO_RESOLVED"),
        VALID: (
            "AGREE_WITHOUT_WRITEBACK",
            "PENDING_ADDITIONAL_TESTING_OR_CONSULT",
            "WILL_EVALUATE_NEXT_VISIT",
        ),
        DISMISSED: (
            "CONDITION_RESOLVED_OR_NOT_PRESENT",
            "OTHER_/_MISSING_INFORMATION",
            "PATIENT_UNQUALIFIED",
        ),
    },
    credit_rule=_attribute_to_client_or_vendor,
)

V2 = RuleSet(
    name="v2",
    source_buckets={
        CLIENT: ("Client EHR", "Client List"),
        VENDOR: ("Vendor AI", "Vendor Review"),
        REGULATOR: ("Regulator File", "Regulator"),
        CLAIMS: ("Claim Feed",),
    },
    decisions={
        ACCEPTED: V1.decisions[ACCEPTED],
        VALID: (*V1.decisions[VALID], "OTHER_/_MISSING_INFORMATION"),
        DISMISSED: ("CONDITION_RESOLVED_OR_NOT_PRESENT", "PATIENT_UNQUALIFIED"),
    },
    credit_rule=_attribute_by_precedence,
    record_evidence=(
        "dx_source_count",
        "has_client_any",
        "has_vendor_any",
        "has_client_in_match",
        "has_vendor_in_match",
        "has_regulator_in_match",
        "has_claims_in_match",
    ),
)


@dataclass(frozen=True)
class GapConfig:
    """Deployment-specific configuration for the care-gap jobs."""

    v1: RuleSet = V1
    v2: RuleSet = V2
    excluded_patients: Sequence[str] = ("test1", "test2", "test3", "test4", "test5")
    years: Sequence[int] = (2023, 2024, 2025)


DEFAULT_CONFIG = GapConfig()


def load_config(path: str) -> GapConfig:
    """Load a JSON file that overrides ``GapConfig`` fields or the mappings of a rule set."""
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    rule_sets = {
        rules.name: replace(rules, **overrides.get(rules.name, {}))
        for rules in (V1, V2)
    }
    return GapConfig(**{**overrides, **rule_sets})
