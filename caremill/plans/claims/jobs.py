"""Claim jobs. Jobs that write data take an ``output`` location, by default a new shared folder."""

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from caremill.plans.claims import estimates, files, listings
from caremill.scratch import new_folder_path
from caremill.sources.catalog import Dataset
from caremill.sources.json_files import load_json_lines
from caremill.sources.schemas import CLAIMS
from caremill.sources.store import TableStore
from caremill.sources.stored_sql import append_sql_file
from caremill.sources.tables import read_table, read_tables
from caremill.sources.uploads import is_kind, read_inbox, read_uploads

SUMMARY_COLUMNS = ("claim_id", "member_id", "service_start_date", "paid_amount")
BRIEF_CLAIMS = """
    claim_id string, service_year bigint, allowable boolean, billed_amount double,
    service_start_date date, remark string, icd_details array<struct<icd_code string>>
"""
MONTHLY_TOTALS_SQL = resources.files(__package__) / "sql" / "monthly_claim_totals.sql"


def claims_json_to_jsonl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Convert uploaded JSON claim files of any layout to JSON Lines, which is splittable."""
    uploads_df = read_uploads(spark, data_dir, inbox).where(is_kind("claims_json"))
    return files.convert_to_json_lines(
        uploads_df, output or new_folder_path(spark, "claims_jsonl")
    )


def claims_jsonl_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load uploaded JSON Lines claims into a typed, nested table, and summarise each loaded row."""
    uploads_df = read_uploads(spark, data_dir, inbox).where(is_kind("claims_jsonl"))
    with Dataset(spark, output).transaction() as txn:
        load_json_lines(txn, "claims", uploads_df, CLAIMS)
    return txn.read("claims").select(
        "file_id",
        *SUMMARY_COLUMNS,
        "last_updated_at",
        array_size("icd_details").alias("icd_count"),
        get("rendering_provider_npi", 0).alias("first_npi"),
    )


def declared_schema_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    jsonl_path: str | None = None,
    schema: str = BRIEF_CLAIMS,
    table: str = "brief_claims",
) -> DataFrame:
    """Load JSON Lines files, by default the claim uploads, into a table with the given schema.

    Rejected files are recorded in a separate table with the suffix _rejected_files. With the
    default schema, the result includes only each claim's first diagnosis; the table keeps them all.
    """
    if jsonl_path:
        uploads_df = read_inbox(spark, jsonl_path)
    else:
        uploads_df = files.claim_lines(read_uploads(spark, data_dir))
    with Dataset(spark, output).transaction() as txn:
        load_json_lines(txn, table, uploads_df, schema, f"{table}_rejected_files")
    loaded_df = txn.read(table)
    if schema != BRIEF_CLAIMS:
        return loaded_df
    scalar_columns = loaded_df.drop("file_id", "icd_details").columns
    first_icd_code = get("icd_details.icd_code", 0).alias("first_icd_code")
    return loaded_df.select("file_id", *scalar_columns, first_icd_code)


def stored_sql_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: tuple[int, ...] = (2023, 2024, 2025),
    table: str = "monthly_claim_totals",
) -> DataFrame:
    """Append each member's monthly claim totals to a table, running the stored SQL once per year.

    To append the result of any other SQL file, use sql_file_job with a target.
    """
    dataset = Dataset(spark, output)
    claims_df = read_table(spark, data_dir, "claims")
    for year in years:
        bind_params = {
            "period_start": date(year, 1, 1),
            "period_end": date(year, 12, 31),
        }
        append_sql_file(
            dataset, table, MONTHLY_TOTALS_SQL, bind_params, claims=claims_df
        )
    return dataset.read(table)


def claims_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the claims table losslessly as JSON Lines for downstream systems."""
    claims_df = read_table(spark, data_dir, "claims")
    return files.export_json_lines(
        claims_df, output or new_folder_path(spark, "claims_export")
    )


def claims_delete_where(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    member_id: str = "M000000000",
) -> DataFrame:
    """Delete one member's rows from the stored claims, seeded from the source table if missing."""
    store = TableStore(spark, output)
    claims_df = (
        store.read("claims")
        if "claims" in store
        else read_table(spark, data_dir, "claims")
    )
    remaining_df = store.replace(
        "claims", listings.delete_where(claims_df, col("member_id") == member_id)
    )
    return remaining_df.select(*SUMMARY_COLUMNS, "last_updated_at")


def claims_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview a few claims, scanning only as much of the table as needed."""
    return read_table(spark, data_dir, "claims").select(*SUMMARY_COLUMNS).limit(rows)


def member_claim_timeline(
    spark: SparkSession, data_dir: str, member_id: str = "M000000000"
) -> DataFrame:
    """Return one member's claim history, most recent service first."""
    return listings.get_member_timeline(
        read_table(spark, data_dir, "claims"), member_id
    )


def claims_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich claims with patient names, keeping claims whose member is not registered."""
    return listings.with_patients(*read_tables(spark, data_dir, "claims", "patients"))


def registered_member_claims(
    spark: SparkSession, data_dir: str, after: date = date(2024, 12, 31)
) -> DataFrame:
    """Return registered patients' claims with a service start date after the given date."""
    claims_df, patients_df = read_tables(spark, data_dir, "claims", "patients")
    recent_df = claims_df.where(col("service_start_date") > after)
    return listings.filter_registered_members(recent_df, patients_df).select(
        *SUMMARY_COLUMNS
    )


def claim_diagnosis_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode claim diagnoses and their conditions for tools that need flat rows."""
    return listings.explode_diagnoses(read_table(spark, data_dir, "claims"))


def provider_panel_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's panel size, the number of distinct members treated."""
    return estimates.estimate_panel_sizes(read_table(spark, data_dir, "claims"))


def claim_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper payment quantiles for each claim category and year."""
    return estimates.estimate_payment_quantiles(read_table(spark, data_dir, "claims"))
