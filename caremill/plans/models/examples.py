"""Feature engineering for the classifier.

Each example has an id, a ``label``, the features known at prediction time (``facts``), and an
``is_past`` flag that separates training rows from scoring rows.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    datediff,
    sort_array,
    when,
)

from caremill.functions.parsing import parse_integer
from caremill.functions.text import normalize_code, normalize_name, strip
from caremill.operators.joins import lookup_join
from caremill.operators.versions import get_latest_versions
from caremill.plans.claims.listings import CLAIM_VERSION_COLUMNS
from caremill.plans.gaps import documents
from caremill.plans.gaps.rules import DECISIONS, DISMISSED, RuleSet
from caremill.plans.models.classifier import (
    categorical_feature,
    multi_hot_features,
    threshold_features,
)
from caremill.plans.students import class_files

COUNT_THRESHOLDS = (1, 2, 3, 4, 5, 7, 10, 15, 25)
AMOUNT_THRESHOLDS = tuple(2**power for power in range(4, 18))

CLAIM_CODE_COLUMNS = (
    "form_type_code",
    "place_of_service_code",
    "claim_category",
    "type_of_bill_code",
)
CLAIM_ARRAY_COLUMNS = (
    "icd_details",
    "procedure_codes",
    "rendering_provider_npi",
    "billing_provider_npi",
)
STUDENT_NUMERIC_FIELDS = """
    Medu Fedu traveltime studytime failures famrel freetime goout Dalc Walc health absences
""".split()


def build_gap_dismissal_examples(
    care_gaps: DataFrame,
    gap_diagnoses: DataFrame,
    gap_feedback: DataFrame,
    rules: RuleSet,
    years: Sequence[int],
) -> DataFrame:
    """Build examples from gap type, condition and diagnoses, labelled 1 if the gap was dismissed.

    The latest of ``years`` is used for scoring and the earlier ones for training.
    """
    *past_years, current_year = (str(year) for year in sorted(years))
    source = normalize_name("source_name")
    known_sources = [
        name.lower() for names in rules.source_buckets.values() for name in names
    ]
    diagnosis_stats = (
        documents.with_keys(gap_diagnoses)
        .groupBy("gap_key")
        .agg(
            count_distinct("doc_path").alias("diagnoses"),
            collect_set(
                when(source.isin(known_sources), source).otherwise("other")
            ).alias("feeds"),
        )
    )
    gaps = lookup_join(
        documents.join_gaps_with_feedback(care_gaps, gap_feedback),
        diagnosis_stats,
        ["gap_key"],
    )
    features = concat(
        categorical_feature("type", normalize_name("gap_type")),
        categorical_feature(
            "suspected", normalize_name("gap_type").startswith("suspect")
        ),
        categorical_feature("code", normalize_code("hcc_code")),
        categorical_feature("condition", normalize_name("hcc_description")),
        categorical_feature("version", normalize_code("hcc_model_version")),
        multi_hot_features("feed", sort_array("feeds")),
        threshold_features("diagnoses", COUNT_THRESHOLDS),
    )
    decision, year = rules.decision(), col("yos")
    return gaps.select(
        "hcc_path",
        when(decision.isin(*DECISIONS), decision == DISMISSED)
        .cast("int")
        .alias("label"),
        features.alias("facts"),
        when(year.isin(past_years), True)
        .when(year == current_year, False)
        .alias("is_past"),
    )


def build_claim_denial_examples(claims: DataFrame, current_from: date) -> DataFrame:
    """Build an example from each claim's latest version, labelled 1 if it was denied.

    Features use only fields that are known at filing time.
    """
    numeric_cols = {
        **{name: array_size(name) for name in CLAIM_ARRAY_COLUMNS},
        "days": datediff("service_end_date", "service_start_date"),
        "billed": coalesce("billed_amount", "charged_amount"),
    }
    features = concat(
        *(categorical_feature(name, col(name)) for name in CLAIM_CODE_COLUMNS),
        *(
            threshold_features(name, COUNT_THRESHOLDS)
            for name in (*CLAIM_ARRAY_COLUMNS, "days")
        ),
        multi_hot_features("visit", col("visit_type")),
        threshold_features("billed", AMOUNT_THRESHOLDS),
    )
    # Use the features as the final tiebreaker so that the training set is deterministic.
    version_cols = [*CLAIM_VERSION_COLUMNS, "allowable", "facts"]
    featurized = claims.withColumns(numeric_cols).withColumn("facts", features)
    return get_latest_versions(featurized, ["claim_id"], version_cols).select(
        "claim_id",
        (~col("allowable")).cast("int").alias("label"),
        "facts",
        (col("service_start_date") < current_from).alias("is_past"),
    )


def build_student_pass_examples(
    uploads: DataFrame, current_from: datetime
) -> DataFrame:
    """Build an example from each well-formed student line, labelled 1 if the student passed.

    Every field except the last is used as a feature.
    """
    lines = class_files.split_data_lines(class_files.filter_class_uploads(uploads))
    field_values = {
        name: strip(class_files.get_field(name)) for name in class_files.FIELDS[:-1]
    }
    numeric_cols = {
        name: parse_integer(field_values[name]) for name in STUDENT_NUMERIC_FIELDS
    }
    features = [
        (
            threshold_features(name, COUNT_THRESHOLDS)
            if name in numeric_cols
            else categorical_feature(name, value)
        )
        for name, value in field_values.items()
    ]
    passed = col("passed")
    return (
        class_files.parse_strictly(lines)
        .withColumns(numeric_cols)
        .select(
            "file_id",
            "line_number",
            when(passed == "yes", 1).when(passed == "no", 0).alias("label"),
            concat(*features).alias("facts"),
            (col("arrived_at") < current_from).alias("is_past"),
        )
    )
