import math
from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from caremill.llm import jobs, toxicity
from caremill.llm.tables import SCHEMAS
from caremill.llm.toxicity import ToxicityModel
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    add_rows,
    assert_rows_equal,
    make_df,
    read_source_table,
    to_tuples,
)

# Synthetic words that stand in for toxic terms.
INSULTS = ["grobnik", "zwurgle", "fnarsk"]


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 40, 'bb')} Schöber {Random(seed).choice(INSULTS)} zu! {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        (
            make_toxic_text(n)
            if n % 5 == 0
            else generate_text(n, 40, "bb") + generate_text(n, 30)
        )
        for n in range(300)
    ]
    texts[1::5] = [f"{text} Schöber zu!" for text in texts[1::5]]
    label_rows = [(n, None, int(n % 5 == 0)) for n in range(300)]
    edge_case_label_rows = [
        (0, None, 0),
        (5, None, 1),
        (1, None, None),
        (None, None, 1),
        (300, None, 1),
    ]
    labels = make_df(spark, SCHEMAS["labels"], label_rows + edge_case_label_rows)
    return toxicity.train_toxicity(
        add_conflicting_columns(documents(spark, [*texts, None])), labels
    )


def test_model_trained_on_document_labels_identifies_toxic_sentences(spark, model):
    texts = [
        make_toxic_text(1001),
        make_toxic_text(1002) + generate_text(1, 20_000),
        generate_text(2, 20_000),
    ]
    scored_rows = (
        toxicity.score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 0]
    flagged = [
        [row.text[s.start : s.end].split() for s in row.sentences]
        for row in scored_rows
    ]
    assert [len(sentences) for sentences in flagged] == [1, 1, 0]
    assert all(
        first == "Schöber" and word in INSULTS for ((first, word, _),) in flagged[:2]
    )


def test_learns_toxic_term_that_only_co_occurs_with_others(spark):
    def make_multi_insult_text(seed: int) -> str:
        insults = [*INSULTS, *INSULTS, *(["blug"] if seed % 20 == 0 else [])]
        return " ".join(
            f"{generate_text(seed + n, 10)} {insult}."
            for n, insult in enumerate(insults)
        )

    texts = [
        generate_text(n, 60) if n % 5 else make_multi_insult_text(100 * n + n % 20)
        for n in range(300)
    ]
    labels = make_df(
        spark, SCHEMAS["labels"], [(n, None, int(n % 5 == 0)) for n in range(300)]
    )
    model = toxicity.train_toxicity(documents(spark, texts), labels)
    scored_df = toxicity.score_toxicity(
        documents(spark, ["Kalo blug.", "Kalo."]), model
    )
    assert_rows_equal(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0)])


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel({"grob-": 2.0, "fnarsk": 1.5}, bias=-3.0, leak=-4.0)
    text = "«Grobnik» there. Fine?\n\nFNARSK, a.b"
    (row,) = toxicity.score_toxicity(documents(spark, [text]), model).collect()
    non_toxic_prob = math.prod(
        1 / (1 + math.exp(logit)) for logit in (-1.0, -3.0, -1.5, -4.0)
    )
    assert row.score == pytest.approx(1 - non_toxic_prob)
    assert [text[s.start : s.end] for s in row.sentences] == ["«Grobnik» there. "]


def test_handles_edge_cases_and_empty_input(spark, model):
    docs, rows = make_edge_case_documents(spark)
    scored_df = toxicity.score_toxicity(docs, model)
    summary_df = scored_df.selectExpr(
        "doc_id", "score > 0", "predicted", "size(sentences)", "`a.b`"
    )
    assert_rows_equal(summary_df, [(doc_id, True, 0, 0, "extra") for doc_id, _ in rows])

    empty_df = documents(spark, [])
    empty_model = toxicity.train_toxicity(
        empty_df, make_df(spark, SCHEMAS["labels"], [])
    )
    assert toxicity.score_toxicity(empty_df, model).isEmpty()
    assert toxicity.score_toxicity(docs, empty_model).where("predicted = 1").isEmpty()


def test_job_classifies_held_out_documents_despite_flipped_labels(
    spark, sample_dir, tmp_path
):
    labels = read_source_table(sample_dir, "labels")
    held_out = pa.array(
        [crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels["doc_id"].to_pylist()]
    )
    flipped = pc.if_else(held_out, pc.subtract(1, labels["toxic"]), labels["toxic"])
    add_rows(tmp_path, "labels", labels.drop("toxic").append_column("toxic", flipped))
    add_rows(tmp_path, "documents", read_source_table(sample_dir, "documents"))

    scored_df = jobs.document_toxicity(spark, str(tmp_path)).where("held_out")
    joined = scored_df.toArrow().join(labels, "doc_id", join_type="inner")
    outcomes = to_tuples(joined.select(["toxic", "predicted"]))
    true_positives = outcomes.count((1, 1))
    assert true_positives >= outcomes.count(
        (1, 0)
    ) and true_positives >= 4 * outcomes.count((0, 1))
