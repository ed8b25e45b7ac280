import os
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from caremill.llm import batches, bpe, jobs, tokens
from caremill.llm.tokens import pack_ids
from caremill.llm.word_trie import MergeTable, WordTrie
from tests.llm.texts import (
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_documents,
)
from tests.support import assert_rows_equal, make_df, read_source_table, to_tuples


def reference_bpe(word: bytes, merges: list[tuple]) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    token_ids = list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(token_ids)) if pair in ranks
    ]:
        rank, i = min(candidates)
        token_ids[i : i + 2] = [merges[rank][2]]
    return token_ids


@pytest.mark.parametrize("seed", range(12))
def test_trie_encoding_matches_reference_bpe(seed):
    rng, merges = Random(seed), {}
    while len(merges) < 14:
        pair = (rng.randrange(2 + len(merges) * 2 // 3) for _ in range(2))
        merges.setdefault(tuple(pair), 2 + len(merges))
    merges = [(*pair, merged_id) for pair, merged_id in merges.items()]
    words = {
        bytes(word)
        for length in (1, 2, 5, 9)
        for word in product(range(2), repeat=length)
    }
    assert dict(MergeTable([0, 1], merges).encode(words)) == {
        word: reference_bpe(word, merges) for word in words
    }


def test_trie_visits_each_shared_prefix_once():
    words = [b"tokens", b"token", b"tokenise", b"to", b"tone", b"a", b"token"]
    nodes = WordTrie(words).depth_first()
    visited = [
        prefix[: end + 1]
        for depth, prefix in nodes
        for end in range(depth, len(prefix))
    ]
    assert sorted(visited) == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_both_encoders_match_reference_tokenizer_on_edge_case_text(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5000)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 1000)
    rng = Random(3)
    fragments = [*"ab1.,'\")#  \n\t\r\x1c\x85\xa0é漢😀\u2003\u3000\u088f\ua7ce"]
    fragments += ["the", "'s", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    docs_df = documents(spark, texts)
    expected = [(text, pack_ids(reference_token_ids(text))) for text in texts]
    assert_rows_equal(bpe.encode(docs_df).select("text", "ids"), expected)
    assert_rows_equal(tokens.tokenize(docs_df).select("text", "ids"), expected)


def test_round_trip_handles_edge_case_rows_and_empty_input(spark):
    docs_df, rows = make_edge_case_documents(spark)
    expected = [
        (doc_id, pack_ids(reference_token_ids(text)), text or "", "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        bpe.decode(bpe.encode(docs_df)).select("doc_id", "ids", "decoded", "`a.b`"),
        expected,
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).isEmpty()


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark):
    rng = Random(4)
    id_pool = [*range(90, 256), 50256, 50257, 99_999]
    id_lists = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(500)]
    ids_df = make_df(
        spark, "ids binary", [(None,), *((pack_ids(ids),) for ids in id_lists)]
    ).coalesce(1)
    expected = [
        (library_tokenizer().decode(ids, skip_special_tokens=False),)
        for ids in id_lists
    ]
    assert_rows_equal(bpe.decode(ids_df).select("decoded"), [("",), *expected])


def test_unsupported_tokenizers_raise():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="earlier"):
        MergeTable([0, 1], [(0, 3, 2), (0, 1, 3)])


def test_round_trip_job_matches_reference_tokenizer(spark, sample_dir):
    rows = to_tuples(
        read_source_table(sample_dir, "documents").select(["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in rows
        for ids in [reference_token_ids(text)]
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)
