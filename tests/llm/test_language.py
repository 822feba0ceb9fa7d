"""Tests for language identification: error-correcting codewords, decoding and held-out accuracy."""

import random
import string
import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from editscreen.llm import queries
from editscreen.llm.language import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpus
from tests.support import assert_same_rows, get_physical_plan, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 60, "bb": 5, "cc": 5, "dd": 5}
    rows = [
        (n, corpus.generate_text(n, 80, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return train_language_model(
        corpus.make_documents_df(
            spark, [*rows, (1, "unlabelled", None), (2, None, "ee")]
        )
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_bit_errors_up_to_code_limit(languages):
    codewords = generate_codewords(languages)
    assert codewords.any(axis=0).all() and not codewords.all(axis=0).any()
    correctable_bits = (
        min((a != b).sum() for a, b in combinations(codewords, 2)) - 1
    ) // 2
    margins = np.where(codewords, 3.0, -3.0)
    margins[:, :correctable_bits] *= -1
    decoded = LanguageModel(
        [], codewords, np.empty(0), np.ones(codewords.shape)
    ).decode(margins)
    assert correctable_bits > 0 and decoded.argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[True, True], [False, False]])
    margins = np.array([[2.0, -3.0]])
    predictions = [
        LanguageModel([], codewords, np.empty(0), np.array(w)).decode(margins).argmax()
        for w in ([1, 1], [1.8, 0.2])
    ]
    assert predictions == [1, 0]


def test_each_text_is_scored_independently_without_truncation(model):
    texts = [
        corpus.generate_text(1, 9),
        "",
        corpus.generate_text(2, 30_000) + corpus.generate_text(3, 90_000, "bb"),
        "?",
        corpus.generate_text(4, 5),
    ]
    unbatched_margins = np.vstack([model.margins(pa.array([text])) for text in texts])
    assert model.margins(pa.array(texts)) == pytest.approx(unbatched_margins)
    assert model.predict(pa.array(texts), 0.2).field("lang_pred").to_pylist() == [
        "aa",
        "und",
        "bb",
        "und",
        "aa",
    ]


def test_edge_case_documents_are_undetermined_ambiguous_or_identified(spark, model):
    unambiguous_rows = [
        (doc_id, corpus.generate_text(99, 8, lang).upper(), "aa")
        for doc_id, lang in ((1, "bb"), (1, "bb"), (None, "dd"))
    ]
    rows = [
        *unambiguous_rows,
        (2, None, "aa"),
        (3, "", None),
        (4, "12 !? 🙂", "aa"),
        (5, "漢字", "aa"),
    ]
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows), "prediction", "score", "lang_pred"
    )
    predictions_df = identify_languages(documents_df, model)
    undetermined = [(doc_id, "und", 0.0, True) for doc_id in (2, 3, 4)]
    expected = [
        *[(1, "bb", 1.0, False)] * 2,
        (None, "dd", 1.0, False),
        *undetermined,
        (5, "aa", 0.25, True),
    ]
    assert_same_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred", "round(score, 2)", "ambiguous"
        ),
        expected,
    )
    assert_same_rows(
        filter_by_language(documents_df, model), documents_df.limit(3).collect()
    )
    assert model.languages == [
        "aa",
        "bb",
        "cc",
        "dd",
    ] and "Exchange" not in get_physical_plan(predictions_df)


@pytest.mark.parametrize(
    ("lang", "predicted", "score"), [(None, "und", 0.0), ("aa", "aa", 1.0)]
)
def test_handles_zero_or_one_training_language(spark, lang, predicted, score):
    documents_df = corpus.make_documents_df(
        spark, [(1, "some words", lang), (2, "123", lang)], partitions=1
    )
    model = train_language_model(documents_df)
    assert_same_rows(
        identify_languages(documents_df, model).drop("ambiguous"),
        [(1, predicted, score), (2, "und", 0.0)],
    )
    assert_same_rows(filter_by_language(documents_df, model).select("doc_id"), [(1,)])


def test_distinguishes_twelve_languages_with_shared_syllables(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(30)]
    syllables = {f"l{n:02}": rng.sample(pool, 10) for n in range(12)}
    rows = [
        (n, corpus.generate_text(n, 200, syllables=lang_syllables), lang)
        for lang, lang_syllables in syllables.items()
        for n in range(10)
    ]
    model = train_language_model(corpus.make_documents_df(spark, rows))
    for lang, lang_syllables in syllables.items():
        test_texts = pa.array(
            [
                corpus.generate_text(100 + n, 30, syllables=lang_syllables)
                for n in range(10)
            ]
        )
        assert (
            model.predict(test_texts, 0.2).field("lang_pred").to_pylist() == [lang] * 10
        )


def test_unseen_language_is_flagged_as_ambiguous(spark, medium_tables):
    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    predictions_df = identify_languages(
        documents_df, train_language_model(documents_df.filter("lang != 'fr'"))
    )
    ambiguous_rates = dict(
        predictions_df.join(documents_df, "doc_id")
        .groupBy("lang")
        .agg(expr("avg(int(ambiguous))"))
        .collect()
    )
    assert ambiguous_rates.pop("fr") > 0.9 and max(ambiguous_rates.values()) < 0.01


def test_held_out_labels_do_not_leak_into_predictions(spark, small_tables, tmp_path):
    masked_lang = expr("if(crc32(binary(string(doc_id))) % 3 = 1, 'xx', lang)")
    documents_df = queries.read_corpus_table(spark, small_tables, "documents")
    documents_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = queries.language_predictions(spark, small_tables).collect()
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), expected)


def test_prediction_query_is_accurate_on_held_out_documents(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_tables, "documents")
    }
    rows = queries.language_predictions(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )
