"""Jobs that run each corpus operator on a data directory and return a compact, auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from caremill.llm import (
    bpe,
    language,
    packing,
    quality,
    secret_scan,
    simhash,
    token_store,
    toxicity,
)
from caremill.llm.neighbours import nearest_neighbours
from caremill.llm.tables import read_corpus_table, read_texts
from caremill.llm.tokens import ID_BYTES
from caremill.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, weak_spam_label
from caremill.scratch import new_folder_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document and report the result with its key metrics."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.apply_quality_rules(
        read_texts(spark, data_dir), measures=metrics
    )
    # The metrics are now DataFrame columns, and the same rule predicates work on those too.
    base_failed = quality.TOO_SHORT.rejects(
        quality_df
    ) | quality.REPEATED_PHRASES.rejects(quality_df)
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def document_toxicity(
    spark: SparkSession,
    data_dir: str,
    documents_per_label: int = toxicity.DOCUMENTS_PER_LABEL,
) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~_is_holdout())
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        docs_df, labels_df, documents_per_label=documents_per_label
    )
    scored_df = toxicity.score_toxicity(read_texts(spark, data_dir), model)
    spans = transform("sentences", lambda s: concat_ws(":", s.start, s.end))
    offending_spans = array_join(spans, ",").alias("offending_spans")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", offending_spans
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    texts_df = read_texts(spark, data_dir)
    pattern_kinds = secret_scan.PATTERN_KINDS

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return secret_scan.scan_secrets(
        texts_df, secret_scan.build_vocabulary(texts_df)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.bits").alias("guess_bits"),
    )


def token_store_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back to report each document's offset."""
    output_path = output or new_folder_path(spark, "token_store")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(docs_df, output_path, tokenizer)
    stored_df = token_store.read_documents(spark, output_path)
    return stored_df.select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose ID is a multiple of ``query_every``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.where(col("vec_id") % query_every == 0), embeddings_df, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and flag undetermined or mixed-language documents."""
    train_df = read_corpus_table(spark, data_dir, "documents").where(~_is_holdout())
    dictionaries = language.train_dictionaries(train_df)
    predictions_df = language.identify_language(
        read_texts(spark, data_dir), dictionaries
    )
    return predictions_df.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "mixed",
    )


def document_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash Hamming distance."""
    groups_df = simhash.near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words, radius
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes for comparison with other tokenizers."""
    encoded_df = bpe.encode(read_texts(spark, data_dir), tokenizer)
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        _token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a training sequence."""
    chunks_df = packing.split_into_pieces(
        read_texts(spark, data_dir), capacity, tokenizer
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    ).placed


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template's spam score."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    labelled_df = pages_df.select("page_id", "url", weak_spam_label().alias("is_bad"))
    return filter_urls(labelled_df, URL_RULES, "is_bad").drop("url", "is_bad")


def _is_holdout() -> Column:
    """Flag a deterministic 25% of documents as a holdout set for measuring model accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _token_count() -> Column:
    return (length("ids") / ID_BYTES).cast("long").alias("n_tokens")
