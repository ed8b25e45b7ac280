"""Toxicity detection by multiple-instance learning: a document is toxic if any sentence in it is.

Labels are only available per document. Spark counts the terms in a labelled sample and selects
those associated with toxic documents. A sentence-level model is then fitted on those terms so that
the noisy-OR of a document's sentences predicts its label. The same model scores documents and
locates their toxic sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    greatest,
    lit,
    log,
    pmod,
    size,
    split,
    transform,
    xxhash64,
)

from caremill.functions.columns import column
from caremill.llm.batches import slices, sanitize_text, with_computed_columns
from caremill.llm.noisy_or import Bags, hazard_to_probability, fit, hazard
from caremill.llm.sentences import Sentences
from caremill.operators.ranking import first_per_key
from caremill.scratch import materialize
from caremill.session import get_parallelism

DOCUMENTS_PER_LABEL = 20_000
MAX_TERMS = 4_000
THRESHOLD = 0.3

MIN_TOXIC_DOCUMENTS = 2
# A term must be this many times more common in toxic documents than in clean ones.
MIN_LIFT = 4.0
# Minimum log-likelihood ratio of a term's toxic rate against the base rate.
MIN_EVIDENCE = 3.5

_SCORES_SCHEMA = (
    "score double, sentences array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the noisy-OR toxicity model.

    A sentence's logit is ``bias`` plus its terms' ``weights``. ``leak`` is an empty text's logit.
    """

    weights: dict[str, float]
    bias: float
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    max_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a toxicity model with at most ``max_terms`` terms on a stratified sample.

    Up to roughly ``documents_per_label`` documents are sampled per label. Null ids and labels other
    than 0 and 1 are ignored, and conflicting labels for an id resolve to 1. Exact duplicates and
    most near-duplicates are counted once. Without toxic examples, the model scores nothing as toxic.
    """
    sample = materialize(
        _stratified_sample(
            docs.select(
                column(id_column).alias("id"), sanitize_text(text_column).alias("text")
            ),
            labels.select(
                column(id_column).alias("id"),
                column(label_column).cast("int").alias("label"),
            ),
            documents_per_label,
        )
    )
    llr_by_term = _select_significant_terms(sample, max_terms)
    false_discovery_probs = _false_discovery_probabilities(
        np.fromiter(llr_by_term.values(), float)
    )
    weights, bias, leak = fit(
        _build_bags(sample, pa.array(llr_by_term, pa.string())), false_discovery_probs
    )
    term_weights = {
        term: w for term, w in zip(llr_by_term, weights.tolist(), strict=True) if w > 0
    }
    return ToxicityModel(term_weights, bias, leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's ``score`` from 0 to 1, ``predicted`` label and flagged ``sentences``.

    ``predicted`` is 1 if the score is at least ``threshold``. For those texts, ``sentences`` holds
    the code point spans of the sentences that reach the threshold individually or, if none do, of
    the highest-scoring one. A null or empty text scores the leak probability. Rows are scored
    independently, including duplicates, and empty input gives an empty result.
    """
    vocabulary = pa.array(model.weights, pa.string())
    weights = np.fromiter(model.weights.values(), float)

    def score_batch(texts: pa.Array) -> list:
        sentences = Sentences(texts)
        text_indices, (sentence_indices, term_indices) = (
            sentences.text_of,
            sentences.occurrences(vocabulary),
        )
        hazards = hazard(
            model.bias
            + np.bincount(sentence_indices, weights[term_indices], len(text_indices))
        )
        scores = hazard_to_probability(
            np.bincount(text_indices, hazards, len(texts)) + hazard(model.leak)
        )

        sentence_scores = hazard_to_probability(hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores,
            text_indices[sentence_indices],
            sentence_scores[sentence_indices],
        )
        cutoffs = np.where(
            (scores >= threshold) & (max_scores > 0),
            np.minimum(max_scores, threshold),
            np.inf,
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[text_indices])
        fields = [*sentences.spans(flagged), sentence_scores[flagged]]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return [scores, _group_into_lists(spans, text_indices[flagged], len(texts))]

    scored = with_computed_columns(
        docs, sanitize_text(text_column), _SCORES_SCHEMA, score_batch
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, documents_per_label: int
) -> DataFrame:
    """Sample and deduplicate texts by ``label``, with ``importance`` as the inverse sampling rate."""
    labels = labels.where("id IS NOT NULL AND label IN (0, 1)")
    labels = labels.groupBy("id").agg(F.max("label").alias("label"))
    label_counts = dict(labels.groupBy("label").count().collect())
    importance = lit(
        [max(1.0, label_counts.get(label, 0) / documents_per_label) for label in (0, 1)]
    )[col("label")]
    sampled_labels = labels.withColumn("importance", importance).where(
        pmod(xxhash64("id"), lit(2**40)) * col("importance") < 2**40
    )
    # Safe to broadcast: hash sampling caps each label at about ``documents_per_label`` ids.
    texts = docs.join(broadcast(sampled_labels), "id").withColumn(
        "family", _minhash("text")
    )
    deduplicated = first_per_key(texts, ["family", "label"], [xxhash64("text")])
    return deduplicated.drop("id").repartition(
        get_parallelism(docs.sparkSession), "family"
    )


def _minhash(text_column: str) -> Column:
    """Return the MinHash of a text's four-word shingles, which near-duplicates tend to share."""
    word_hashes = transform(split(text_column, r"\s+"), lambda word: xxhash64(word))

    def min_shingle_hash(hashes: Column) -> Column:
        shingles = transform(hashes, lambda _, n: xxhash64(F.slice(hashes, n + 1, 4)))
        return array_min(F.slice(shingles, 1, greatest(size(hashes) - 3, lit(1))))

    return transform(array(word_hashes), min_shingle_hash)[0]


def _select_significant_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms most associated with toxicity, mapped to their log-likelihood ratio (LLR)."""
    label_counts = dict(sample.groupBy("label").count().collect())
    base_rate = (label_counts.get(1, 0) + 0.5) / (sum(label_counts.values()) + 1)
    n_toxic, n_clean = col("toxic"), col("clean")
    toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    llr = n_toxic * log(toxic_rate / base_rate) + n_clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    ranked_terms = (
        sample.select("text", "label")
        .mapInArrow(_count_document_frequencies, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
        .where((n_toxic >= MIN_TOXIC_DOCUMENTS) & (llr >= MIN_EVIDENCE))
        .where(n_toxic / base_rate >= MIN_LIFT * n_clean / (1 - base_rate))
        .orderBy(llr.desc(), "term")
    )
    return dict(ranked_terms.select("term", llr).head(max_terms))


def _false_discovery_probabilities(llrs: np.ndarray) -> np.ndarray:
    """Estimate the probability that each term's LLR arose by chance, given the number of terms."""
    odds = len(llrs) * np.exp(-llrs)
    return odds / (1 + odds)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies for each slice of texts."""
    for batch in batches:
        remaining_labels = batch["label"].to_numpy()
        for texts in slices(batch["text"]):
            labels = remaining_labels[: len(texts)]
            remaining_labels = remaining_labels[len(texts) :]
            sentences = Sentences(texts)
            word_text_indices = sentences.text_of[sentences.sentence_of]
            for terms in map(pc.dictionary_encode, sentences.terms()):
                codes = (
                    terms.indices.fill_null(-1)
                    .to_numpy()[sentences.word_code]
                    .astype(np.int64)
                )
                term_text_pairs = pc.unique(
                    (codes * len(texts) + word_text_indices)[codes >= 0]
                ).to_numpy()
                term_indices, text_indices = np.divmod(term_text_pairs, len(texts))
                counts = np.bincount(
                    2 * term_indices + labels[text_indices],
                    minlength=2 * len(terms.dictionary),
                )
                counts_by_label = {"toxic": counts[1::2], "clean": counts[::2]}
                yield pa.record_batch({"term": terms.dictionary, **counts_by_label})


def _build_bags(sample: DataFrame, vocabulary: pa.Array) -> Bags:
    """Collect the sample to the driver as ``Bags``, replacing texts with their term occurrences."""

    def find_occurrences(texts: pa.Array) -> list:
        sentences = Sentences(texts)
        sentence_indices, term_indices = sentences.occurrences(vocabulary)
        order = np.lexsort((term_indices, sentence_indices))
        sentence_indices = sentence_indices[order]
        term_indices = term_indices[order]
        is_first_in_sentence = np.diff(sentence_indices, prepend=-1) > 0
        occurrences = pa.StructArray.from_arrays(
            [term_indices.astype(np.int32), is_first_in_sentence], ["term", "begins"]
        )
        sentence_counts = np.bincount(sentences.text_of, minlength=len(texts))
        return [
            sentence_counts,
            _group_into_lists(
                occurrences, sentences.text_of[sentence_indices], len(texts)
            ),
        ]

    schema = "sentences long, found array<struct<term: int, begins: boolean>>"
    table = (
        with_computed_columns(sample, col("text"), schema, find_occurrences)
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([("family", "ascending"), ("label", "ascending")])
    occurrences = table["found"].combine_chunks()
    term_indices, is_first_in_sentence = map(
        np.asarray, occurrences.flatten().flatten()
    )
    bag_indices = pc.list_parent_indices(occurrences).to_numpy()[is_first_in_sentence]
    n_unmatched_sentences = table["sentences"].to_numpy() - np.bincount(
        bag_indices, minlength=len(table)
    )
    labels = table["label"].to_numpy()
    importance = table["importance"].to_numpy()
    return Bags(
        labels,
        importance,
        n_unmatched_sentences,
        bag_indices,
        np.cumsum(is_first_in_sentence) - 1,
        term_indices,
    )


def _group_into_lists(
    values: pa.Array, sorted_group_indices: np.ndarray, n_groups: int
) -> pa.ListArray:
    offsets = np.searchsorted(sorted_group_indices, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
