"""Tests for sequence packing: plan completeness, validity and efficiency, and lossless sequence assembly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from editscreen.llm import queries
from editscreen.llm.packing import (
    DocumentTokenizer,
    assemble_sequences,
    chunk_documents,
    pack_sequences,
)
from editscreen.llm.packing_plan import (
    pack_best_fit_decreasing,
    plan_sequences,
    apply_linear_grouping,
)
from tests.llm import corpus
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, tokenize, capacity):
    return [
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        for doc_id, text in rows
        for chunk_index, ids in enumerate(batched([*tokenize(text), 0], capacity))
    ]


def collect_validated_sequences(packed_rows, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return sequences


def sequence_count(runs):
    return sum(run.count for run in runs)


def test_linear_grouping_rounds_equal_sized_groups_up_to_max_length():
    assert apply_linear_grouping({9: 1, 8: 3, 7: 1, 6: 2, 5: 2}, groups=3) == {
        9: 3,
        8: 3,
        6: 3,
    }


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_assigns_each_chunk_once_within_capacity(histogram, groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 60, groups, small_share=0.2):
        assert (
            run.count > 0
            and 60 - sum(length * copies for length, copies in run.slots)
            == run.free
            >= 0
        )
        for length, copies in run.slots:
            assigned_counts[length] += copies * run.count
    assert assigned_counts == histogram


def brute_force_min_sequences(lengths, capacity):
    """Return the minimum number of sequences by trying next-fit packing in every chunk order."""

    @cache
    def min_new_sequences(remaining, free):
        candidates = (
            (length > free)
            + min_new_sequences(
                remaining[:i] + remaining[i + 1 :],
                (capacity if length > free else free) - length,
            )
            for i, length in enumerate(remaining)
        )
        return min(candidates, default=0)

    return min_new_sequences(tuple(sorted(lengths)), 0)


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng, optimality_gaps = random.Random(4), Counter()
    for _ in range(200):
        lengths = [rng.randint(4, 40) for _ in range(9)]
        optimality_gaps[
            sequence_count(plan_sequences(Counter(lengths), 60, 128, 0.25))
            - brute_force_min_sequences(lengths, 60)
        ] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[0] >= 180


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sequence_count(pack_best_fit_decreasing([], histogram, 1000)) == 1100
    assert (
        sequence_count(plan_sequences(histogram, 1000, groups=10, small_share=0.2))
        == 900
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_lower_bound():
    rng = random.Random(1)
    lengths = Counter(int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(50_000))
    runs = plan_sequences(
        {length: count * 10**5 for length, count in lengths.items()}, 2048, 128, 0.25
    )
    assert (
        len(runs) < 5000
        and sequence_count(runs) < 1.001 * sum(lengths.elements()) * 10**5 / 2048
    )


@pytest.mark.parametrize("by_words", [True, False])
def test_per_word_tokenization_does_not_change_token_ids(
    tokenizer_file, ids_of, by_words
):
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS] + [
        corpus.generate_text(1, 200, lang) for lang in corpus.SYLLABLES
    ]
    encoded = DocumentTokenizer(tokenizer_file, by_words=by_words).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(map(ids_of, texts))


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(
    spark, tokenizer_file, ids_of
):
    rows = [
        *corpus.make_edge_case_rows(),
        (30, "a " * 63),
        (31, "a " * 64),
        *((40 + n, corpus.generate_text(n, n)) for n in range(40)),
    ]
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows), "length", "piece", "token_ids"
    )
    chunks_df = chunk_documents(
        documents_df, DocumentTokenizer(tokenizer_file), capacity=64
    )
    packed_df = pack_sequences(
        corpus.with_clashing_columns(chunks_df, "rank", "copies", "offset"), capacity=64
    )
    assert_same_rows(
        packed_df.select(*chunks_df.columns), reference_chunks(rows, ids_of, 64)
    )

    expected = [
        (
            sequence_id,
            b"".join(c.token_ids for c in chunks),
            [c.doc_id for c in chunks],
            [c.offset for c in chunks],
        )
        for sequence_id, chunks in collect_validated_sequences(
            packed_df.collect(), 64
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    chunks_df = chunk_documents(
        corpus.make_documents_df(spark, []), DocumentTokenizer(tokenizer_file)
    )
    assert assemble_sequences(pack_sequences(chunks_df)).collect() == []


def test_duplicate_chunks_are_assigned_distinct_slots(spark):
    chunks_df = spark.range(20_000).selectExpr(
        "7L AS doc_id", "0 AS piece", "if(id % 2 = 0, 3L, 7L) AS length"
    )
    assert sorted(
        collect_validated_sequences(
            pack_sequences(chunks_df, capacity=10).collect(), 10
        )
    ) == list(range(10_000))
    with pytest.raises(ValueError, match="length"):
        pack_sequences(chunks_df, capacity=6)


def test_packing_query_packs_corpus_near_optimally(spark, small_tables, ids_of):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(rows, ids_of, 2048)
    ]
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    assert sorted(chunk[:5] for chunk in packed_rows) == expected
    assert (
        len(collect_validated_sequences(packed_rows, 2048))
        <= sum(chunk.length for chunk in packed_rows) / 2048 + 2
    )
