"""Validate the JSON bodies of change requests and parse them into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    forall,
    isnotnull,
    isnull,
    lit,
    nullif,
    schema_of_variant,
    transform,
    when,
)

from caremill.functions.json_text import json_fields, json_object_text, json_string
from caremill.functions.parsing import parse_decimal


def _parse_amount(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.cast("double")).otherwise(
        parse_decimal(json_string(value))
    )


def _parse_string_array(value: Column) -> Column:
    strings = transform(value.try_cast("array<variant>"), json_string)
    return when(forall(strings, isnotnull), strings)


# Maps each body field to its parser, which returns null for a value of the wrong type.
FIELD_PARSERS = {
    "member_id": json_string,
    "first_name": json_string,
    "last_name": json_string,
    "date_of_birth": json_string,
    "blood_group": json_string,
    "icd_codes": _parse_string_array,
    "billed_amount": _parse_amount,
    "name": json_string,
    "report_link": json_string,
}
# A free-form JSON object, stored verbatim.
DETAILS_FIELD = "patient_details"
REPORT_FIELDS = ("name", "report_link", "member_id")
PATCH_FIELDS = ("first_name", "last_name", "blood_group", "billed_amount")
CREATE_FIELDS = (
    "member_id",
    *PATCH_FIELDS,
    "date_of_birth",
    "icd_codes",
    DETAILS_FIELD,
)
REQUIRED_FIELDS = {"create": CREATE_FIELDS, "report": REPORT_FIELDS}
OPS_WITH_BODY = ("create", "report", "patch")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the typed fields for each request's op and an ``errors`` column, null when valid.

    Creates and reports require all their fields. Patch fields are optional but must have the right
    type. Reports and patches also require a ``doc_path``. Other ops have no body to validate.
    """
    op = col("op")
    typed_columns = {}
    error_conditions = {"doc_path": op.isin("report", "patch") & isnull("doc_path")}
    values = {
        name: parse(col(f"given.{name}")) for name, parse in FIELD_PARSERS.items()
    }
    values[DETAILS_FIELD] = when(
        isnotnull("given"), json_object_text(col("body"), DETAILS_FIELD)
    )
    for name, value in values.items():
        is_expected = op.isin(
            [op_name for op_name, fields in REQUIRED_FIELDS.items() if name in fields]
        )
        if name in PATCH_FIELDS:
            is_expected |= (op == "patch") & isnotnull(f"given.{name}")
        typed_columns[name] = when(is_expected, value)
        error_conditions[name] = is_expected & isnull(name)

    invalid_fields = concat_ws(
        ",", *(when(error_conditions[name], name) for name in sorted(error_conditions))
    )
    has_body = op.isin(*OPS_WITH_BODY)
    errors = when(has_body & isnull("given"), "body").otherwise(invalid_fields)
    return (
        requests.withColumn(
            "given", when(has_body, json_fields(col("body"), FIELD_PARSERS))
        )
        .withColumns(typed_columns)
        .withColumn("errors", errors)
        .withColumn("errors", nullif("errors", lit("")))
        .drop("given")
    )


def valid_requests(validated: DataFrame, *ops: str) -> DataFrame:
    return validated.where(isnull("errors") & col("op").isin(*ops)).drop("errors")


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw columns and validation errors."""
    rejected = validated.where(isnotnull("errors"))
    return rejected.select(
        "request_id", "received_at", "op", "doc_path", "body", "errors"
    )
