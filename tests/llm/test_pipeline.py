import pytest

import corpus_pipeline
from caremill.llm.tables import SCHEMAS
from caremill.scratch import materialize
from tests.llm.texts import (
    library_tokenizer,
    generate_text,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import add_rows, make_df, to_tuples

# Fake credential used only for testing.
SECRET = "password=k7Qz9Xv2Lm4w"
CLEAN_DOCUMENTS = [
    (i, generate_text(i, 200, lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)
]
GREEK_TEXT = generate_text(70, 200).translate(
    str.maketrans("kalominesutrp", "καλομινεσυτρπ")
)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark):
    retained_rows = [
        *CLEAN_DOCUMENTS,
        (60, f"{generate_text(60)} {SECRET}", None),
        (61, generate_text(61, 20_000), "aa"),
    ]
    dropped_by_stage = [
        [(100, None, None), (101, "", "aa"), (102, "buy now " * 99, "aa")],
        [(103, GREEK_TEXT, None)],
        [
            CLEAN_DOCUMENTS[0],
            (104, CLEAN_DOCUMENTS[1][1].capitalize(), "bb"),
            (None, CLEAN_DOCUMENTS[2][1], "aa"),
        ],
        [],
    ]
    docs_df = add_conflicting_columns(
        make_df(
            spark, SCHEMAS["documents"], sum(dropped_by_stage, retained_rows)
        ).coalesce(2)
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for stage_number, (stage_name, stage) in enumerate(cleaning_stages, 1):
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes, stage_name
        expected = [
            row[:1] for row in sum(dropped_by_stage[stage_number:], retained_rows)
        ]
        assert sorted(to_tuples(result_df.select("doc_id")), key=str) == sorted(
            expected, key=str
        ), stage_name
        docs_df = result_df

    token_ids_by_doc = {}
    for doc_id, _, packed_ids in sorted(
        to_tuples(packing_stage(spark, docs_df, "").select("doc_id", "piece", "ids"))
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(packed_ids))
    decoded_texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == {
        doc_id: text.replace(SECRET, "password=[REDACTED]")
        for doc_id, text, _ in retained_rows
    }


@pytest.mark.parametrize("rows", [[], CLEAN_DOCUMENTS[:4]], ids=["empty", "small"])
def test_end_to_end_run_packs_all_clean_documents(spark, tmp_path, rows):
    add_rows(
        tmp_path, "documents", make_df(spark, SCHEMAS["documents"], rows).toArrow()
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(to_tuples(result_df.select("doc_id"))) == [row[:1] for row in rows]
