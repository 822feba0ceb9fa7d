"""Compare substring deduplication with a brute-force reference that counts every sliding window."""

import random
import re
from collections import Counter
from itertools import groupby

import duckdb
import pytest

from editscreen.llm import queries, queries_sql, substrings
from editscreen.llm.substrings import remove_repeated_passages, strip_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_removals(rows, window):
    words_by_doc = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text, [
            span[0] for span in spans
        ], [len(span) for span in spans]


def assert_removes_like_brute_force(documents_df, rows, window, **size_options):
    cleaned_df = remove_repeated_passages(documents_df, window, **size_options)
    flattened_df = cleaned_df.selectExpr(
        "* EXCEPT (removed_spans)", "removed_spans.first_word", "removed_spans.n_words"
    )
    assert_same_rows(flattened_df, reference_removals(rows, window))


def make_overlapping_texts(count):
    """Generate rows that mix unique text with overlapping excerpts of one source, each near the window length."""
    rng = random.Random(5)
    source_words = generate_text(0, 3000).split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t "]).join(
            source_words[start : start + rng.randint(30, 90)]
        )

    return [
        (
            n,
            f"{generate_text(n, n % 50)} {sample_excerpt()} {generate_text(-n, 9, 'dd')} {sample_excerpt()}",
        )
        for n in range(1, count)
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "automaton_bytes": 500}])
def test_removes_overlapping_passages_regardless_of_shard_size(spark, sizes):
    rows = make_overlapping_texts(60)
    assert_removes_like_brute_force(make_documents_df(spark, rows), rows, 35, **sizes)


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_removes_repeats_within_small_vocabulary_documents(spark, window):
    rng = random.Random(window)
    similar_words = [f"same-head-{n}-same-tail" for n in range(2)]
    rows = [
        (n, " ".join(rng.choices(similar_words + ["a"] * (n % 2), k=rng.randrange(40))))
        for n in range(100)
    ]
    rows += [
        (100, "once " * (window + 1)),
        (101, "alone " * window),
        (102, "x y z " * 30),
        (103, "just this"),
    ]
    assert_removes_like_brute_force(
        make_documents_df(spark, rows), rows, window, shard_bytes=4000
    )


def test_matches_respect_word_and_document_boundaries(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "xa b c"), (4, "a b cx"), (5, "A b c")]
    rows += [(n, ["a b", "c"][n % 2]) for n in range(6, 30)]
    assert_removes_like_brute_force(
        make_documents_df(spark, rows, partitions=1), rows, 3
    )


@pytest.mark.parametrize("crowd", [3, 50_000])
def test_handles_frequent_passage_and_large_duplicate_group(spark, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "_CROWD_AT_MOST", crowd)
    rows = [
        (
            n,
            f"{generate_text(n // 2, 25 + n % 3)} {generate_text(-1, 20 + 30 * (n % 5 > 0))} {generate_text(n, 40)}",
        )
        for n in range(300)
    ]
    rows += [(n, generate_text(-2, 80, "bb")) for n in range(300, 600)]
    assert_removes_like_brute_force(
        make_documents_df(spark, rows), rows, 35, shard_bytes=20_000
    )


def test_handles_edge_cases_column_name_collisions_and_empty_input(spark):
    documents_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "shard",
        "words",
        "copies",
        "anchor",
        "kept_text",
    )
    assert_removes_like_brute_force(documents_df, make_edge_case_rows(), 35)
    assert_removes_like_brute_force(
        documents_df.filter("text IS NULL"), make_edge_case_rows()[:1], 35
    )
    assert remove_repeated_passages(documents_df.limit(0)).isEmpty()


def reference_stripped_texts(rows, window):
    for (doc_id, text), (*_, span_starts, span_lengths) in zip(
        rows, reference_removals(rows, window)
    ):
        char_offsets = [
            *(word.start() for word in re.finditer("[^\x20\x09-\x0d]+", text or "")),
            len(text or ""),
        ]
        for start, length in zip(span_starts[::-1], span_lengths[::-1]):
            text = text[: char_offsets[start]] + text[char_offsets[start + length] :]
        yield doc_id, text


def test_stripping_preserves_line_breaks_and_indentation(spark):
    rows = [
        (1, "  def f():\n\tall rights  reserved\n\treturn é\n"),
        (2, "all rights reserved"),
        (3, " as\r\nis "),
    ]
    stripped_df = strip_repeated_passages(
        make_documents_df(spark, rows), window=3
    ).select("doc_id", "text")
    assert_same_rows(stripped_df, [(1, "  def f():\n\treturn é\n"), (2, ""), rows[2]])


def test_stripping_preserves_rows_and_schema(spark, either_scale):
    rows = [
        *make_overlapping_texts(30),
        *make_edge_case_rows(),
        *[(None, generate_text(-3, 50))] * 20,
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, rows), "row", "words", "removed_spans", "_slice"
    )
    stripped_df = strip_repeated_passages(documents_df)
    assert stripped_df.dtypes == documents_df.dtypes
    assert_same_rows(
        stripped_df.select("doc_id", "text"), reference_stripped_texts(rows, 35)
    )
    assert strip_repeated_passages(documents_df.limit(0)).isEmpty()


def test_plan_shuffles_text_once_without_broadcast(spark):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, make_overlapping_texts(20))
    )
    cleaned_df.collect()
    final_plan = get_physical_plan(cleaned_df).split("== Initial Plan ==")[0]
    assert final_plan.count("ReusedExchange") == 2 and "Broadcast" not in final_plan


def test_passage_removal_query_matches_reference_sql(spark, small_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{small_tables}/documents.parquet')"
        )
        expected = conn.sql(queries_sql.SUBSTRING_DEDUP_SQL).fetchall()
    assert_same_rows(queries.repeated_passage_removal(spark, small_tables), expected)
    assert any(removed_count for _, _, removed_count, _ in expected)
