"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
Nulls, duplicate rows and empty tables are handled as documented for each stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from caremill.llm import language, packing, quality, secret_scan, simhash
from caremill.llm.batches import filter_by_computed_columns
from caremill.llm.tables import read_documents
from caremill.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_computed_columns(docs, quality.apply_quality_rules, col("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear match in compression-based language identification.

    Dictionaries are trained on the input's own ``lang`` labels. Documents with a null label are
    excluded from training but are still classified.
    """
    dictionaries = language.train_dictionaries(docs)
    return filter_by_computed_columns(
        docs, lambda df: language.identify_language(df, dictionaries), ~col("rejected")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping one row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` of changed rows. No rows are dropped."""
    vocabulary = secret_scan.build_vocabulary(docs)
    return secret_scan.redact_secrets(docs, vocabulary, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign each a training sequence and offset."""
    pieces_df = packing.split_into_pieces(docs.select("doc_id", "text"))
    return packing.pack(pieces_df).placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage reads its input from a Parquet table."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, read_documents(spark, sf_dir), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs
