"""Tests for byte-level BPE using tiktoken, a naive reference implementation and encode/decode round trips."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from editscreen.llm import queries
from editscreen.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_documents,
    encode_documents,
)
from editscreen.llm.merge_tree import PairMerger
from editscreen.llm.texts import ID_LIST_TYPE, CachedWordTokenizer, split_words
from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def reference_bpe_encode(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("pieces_at_once", [3, 400])
@pytest.mark.parametrize("seed", range(3))
def test_merges_leftmost_lowest_rank_pair_first(seed, pieces_at_once):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    pieces = [
        bytes(rng.choices(b"aab", k=rng.randint(0, 70))) for _ in range(pieces_at_once)
    ]
    assert PairMerger(ranks).merge(pa.array(pieces)).to_pylist() == [
        reference_bpe_encode(piece, ranks) for piece in pieces
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\u00a0\u2003\u3000\x1c\x85'stredAé漢1²!.🙂", max_size=30),
        max_size=5,
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(
    vocabulary, expected_ids, texts
):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_unicode_splitting_matches_tiktoken(vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x1_0000),
        *range(0x1_0000, 0x4_0000, 7),
    ]
    texts = [f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != expected_ids(text)
    ] == []


def test_in_vocabulary_piece_encodes_as_one_token_without_merge_path():
    encoded = ByteVocabulary(SINGLE_BYTE_RANKS | {b"abc": 256}).encode(
        pa.array(["abc", "abcd"])
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()] == [
        [256],
        list(b"abcd"),
    ]


def test_split_words_splits_each_text_independently():
    words = split_words(pa.array(["a b\n\n", "", "c  d ", "e"])).to_pylist()
    assert words == [[b"a", b" b\n\n"], [], [b"c ", b" d "], [b"e"]]


def test_cache_eviction_does_not_change_results():
    tokenizer = CachedWordTokenizer(
        lambda words: pa.array([list(word.encode()) for word in words], ID_LIST_TYPE),
        capacity=5,
    )
    for seed in range(4):
        texts = [corpus.generate_text(seed, 30), "", corpus.generate_text(seed + 1, 3)]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_edge_case_documents_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids
):
    rows = [
        *corpus.make_edge_case_rows(),
        (30, "ab" * 10_000),
        (31, " " * 3_000 + "!" * 3_000),
    ]
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    encoded_df = encode_documents(documents_df, vocabulary)
    assert_same_rows(
        encoded_df,
        [(i, len(expected_ids(text)) // 4, expected_ids(text)) for i, text in rows],
    )
    assert_same_rows(
        decode_documents(encoded_df, vocabulary),
        [(i, (text or "").encode()) for i, text in rows],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_empty_input_round_trips_to_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(corpus.make_documents_df(spark, []), vocabulary),
            vocabulary,
        ).collect()
        == []
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_invalid_ids(vocabulary):
    assert vocabulary.decode(pa.array([None], pa.binary())).to_pylist() == [b""]
    for invalid_ids in (np.array([2**31], "<u4").tobytes(), b"\x01\x00"):
        with pytest.raises(ValueError, match="token id"):
            vocabulary.decode(pa.array([invalid_ids]))


def test_round_trip_query_digests_match_tiktoken(spark, small_tables, expected_ids):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        make_expected_row(row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert_same_rows(queries.token_round_trip(spark, small_tables), expected)
