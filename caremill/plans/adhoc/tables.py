"""Table name resolution for ad hoc SQL files."""

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.gaps import jobs as gaps
from caremill.plans.gaps import records
from caremill.plans.gaps.rules import DEFAULT_CONFIG
from caremill.plans.organisation import loading
from caremill.sources.schemas import TABLES
from caremill.sources.tables import read_table
from caremill.sources.uploads import read_uploads

GAP_TABLES = {
    "latest_feedback": gaps.latest_feedback,
    "provider_attribution": gaps.provider_attribution,
    "gap_evidence": gaps.gap_evidence,
    "member_encounters": gaps.member_encounters,
    "member_history": gaps.member_history,
}
RECORD_TABLES = {
    "gap_records_v1": DEFAULT_CONFIG.v1,
    "gap_records_v2": DEFAULT_CONFIG.v2,
}


def resolve_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the source, organisation or derived care-gap table with the given name.

    Nothing is materialised or written here, so query filters are pushed down to the source tables.
    """
    if name in TABLES:
        return read_table(spark, data_dir, name)
    if name in loading.TABLE_SCHEMAS:
        return loading.get_accepted_rows(read_uploads(spark, data_dir), name)
    if name in GAP_TABLES:
        return GAP_TABLES[name](spark, data_dir)
    if name in RECORD_TABLES:
        sources = records.RecordSources.read(spark, data_dir)
        evidence_df = records.build_enriched_evidence(
            sources, DEFAULT_CONFIG.excluded_patients, spelled_out=True
        )
        return records.build_record_table(evidence_df, RECORD_TABLES[name])
    known_tables = ", ".join(
        [*TABLES, *loading.TABLE_SCHEMAS, *GAP_TABLES, *RECORD_TABLES]
    )
    raise ValueError(f"There is no table {name!r}. The tables are: {known_tables}.")
