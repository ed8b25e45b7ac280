import pytest

from caremill.llm import jobs, language
from caremill.llm.tables import SCHEMAS
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, read_source_table, to_tuples

KNOWN = [
    (i, generate_text(i, language=lang), lang) for lang in SYLLABLES for i in range(60)
]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    return language.train_dictionaries(make_df(spark, SCHEMAS["documents"], KNOWN))


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, dictionaries):
    invalid_rows = [(1, None, "aa"), (2, "123 ...", "digits"), (3, "unlabelled", None)]
    docs_df = make_df(
        spark, SCHEMAS["documents"], [*invalid_rows, *KNOWN[::-1], *KNOWN[:1] * 100]
    )
    assert (
        language.train_dictionaries(add_conflicting_columns(docs_df).repartition(3))
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2"):
        language.train_dictionaries(docs_df, max_languages=2)


def test_classifies_on_full_text_and_rejects_unknown_languages(spark, dictionaries):
    texts = [
        generate_text(100, 30),
        generate_text(101, 30, "bb").upper().replace(" ", "!! "),
        generate_text(102, 2000) + generate_text(103, 20_000, "cc"),
        "Αυτό είναι ένα κείμενο σε μια γλώσσα που δεν υπάρχει σε κανένα από τα λεξικά.",
    ]
    result_df = language.identify_language(
        documents(spark, texts), dictionaries
    ).orderBy("doc_id")
    *known_rows, unknown_row = to_tuples(result_df.select("lang_pred", "rejected"))
    assert known_rows == [("aa", False), ("bb", False), ("cc", False)]
    assert unknown_row[0] in dictionaries and unknown_row[1]


def test_foreign_quotes_in_training_data_do_not_cause_misclassification(spark):
    passage = generate_text(200, 90)
    quoting_rows = [
        (100 + i, f"{passage} {generate_text(i, 10, 'bb')}", "bb") for i in range(3)
    ]
    trained_dictionaries = language.train_dictionaries(
        make_df(spark, SCHEMAS["documents"], KNOWN + quoting_rows)
    )
    result_df = language.identify_language(
        documents(spark, [f"{generate_text(201, 40)} {passage}"]), trained_dictionaries
    )
    assert_rows_equal(result_df.select("lang_pred", "rejected"), [("aa", False)])


def test_bilingual_text_is_flagged_as_mixed_but_not_rejected(spark, dictionaries):
    texts = [
        f"{generate_text(300, 200)} {generate_text(301, num_words, 'bb')}"
        for num_words in range(40, 400, 5)
    ]
    result_df = language.identify_language(
        documents(spark, texts), dictionaries
    ).orderBy("doc_id")
    rows = result_df.select("lang_pred", "score", "mixed", "rejected").collect()
    assert (rows[0].lang_pred, rows[-1].lang_pred) == ("aa", "bb")
    assert any(row.mixed for row in rows) and not any(row.rejected for row in rows)
    assert all(row.mixed == (row.score < language.MIN_MARGIN) for row in rows)


def test_distinguishes_languages_written_without_spaces(spark):
    def generate_cjk_text(seed: int, lang: str) -> str:
        return "".join(
            chr(0x4E00 + ord(c))
            for c in generate_text(seed, language=lang)
            if c.isalpha()
        )

    rows = [
        (i, generate_cjk_text(i, lang), lang)
        for lang in ("aa", "bb")
        for i in range(30)
    ]
    trained_dictionaries = language.train_dictionaries(
        make_df(spark, SCHEMAS["documents"], rows)
    )
    docs_df = documents(
        spark, [generate_cjk_text(100, "aa"), generate_cjk_text(101, "bb")]
    )
    result_df = language.identify_language(docs_df, trained_dictionaries).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert_rows_equal(result_df, [(0, "aa", False), (1, "bb", False)])


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    result_df = language.identify_language(
        documents(spark, [generate_text(100)]), identical_dictionaries
    )
    assert_rows_equal(
        result_df.select("lang_pred", "score", "mixed", "rejected"),
        [("x", 0.0, False, True)],
    )


def test_handles_edge_case_rows_missing_dictionaries_and_empty_input(
    spark, dictionaries
):
    docs_df, rows = make_edge_case_documents(spark)
    result_df = language.identify_language(docs_df, dictionaries)
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1", "`a.b`"
        ),
        [(doc_id, not (text or "").strip(), True, "extra") for doc_id, text in rows],
    )
    empty_df = documents(spark, [])
    untrained_result_df = language.identify_language(
        docs_df, language.train_dictionaries(empty_df)
    )
    assert set(
        to_tuples(untrained_result_df.select("lang_pred", "score", "rejected"))
    ) == {("und", 0.0, True)}
    assert language.identify_language(empty_df, dictionaries).isEmpty()


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).where("held_out").toArrow()
    joined = predictions.join(read_source_table(sample_dir, "documents"), "doc_id")
    rows = to_tuples(joined.select(["lang_pred", "lang", "rejected", "n_chars"]))
    assert (
        sum(predicted == label for predicted, label, *_ in rows)
        >= 0.98 * len(rows)
        > 200
    )
    assert sum(
        rejected and n_chars > 300 for *_, rejected, n_chars in rows
    ) <= 0.02 * len(rows)
