"""End-to-end test of language identification against a pure-Python reference implementation."""

import math
import re
from collections import Counter
from itertools import product
from statistics import mean

import pytest

from editscreen.llm.language import identify_languages, train_language_model
from tests.llm import corpus

# Multiplier for each n-gram length, used to hash n-grams into 2^17 buckets.
HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}


def hash_ngrams(text):
    """Hash the n-grams ending at each byte of each null-terminated word. N-grams never cross word boundaries."""
    words = [
        word + b"\0" for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ]
    return [
        int.from_bytes(word[max(end - length, 0) : end]) * multiplier % 2**32 >> 15
        for word in words
        for end in range(1, len(word) + 1)
        for length, multiplier in HASH_MULTIPLIERS.items()
    ]


def train_reference_classifier(examples):
    """Return a function mapping text to language probabilities. Each code bit is the set of its positive languages."""
    ngram_counts = {
        lang: Counter(hash_ngrams(" ".join(texts))) for lang, texts in examples.items()
    }
    totals = {lang: counts.total() for lang, counts in ngram_counts.items()}
    languages = sorted(examples)
    smoothing = 0.5 * len(languages) / sum(totals.values())
    masks = product([False, True], repeat=len(languages) - 1)
    bits = [
        {lang for lang, is_set in zip(languages, mask) if is_set}
        for mask in masks
        if any(mask)
    ]

    def compute_margin(text, positives):
        def log_frequency(bucket, langs):
            return math.log(
                sum(ngram_counts[lang][bucket] / totals[lang] for lang in langs)
                / len(langs)
                + smoothing
            )

        log_ratios = [
            log_frequency(b, positives) - log_frequency(b, examples.keys() - positives)
            for b in hash_ngrams(text)
        ]
        return sum(log_ratios) / math.sqrt(len(log_ratios))

    def compute_accuracy(lang, positives):
        num_correct = sum(
            (compute_margin(text, positives) > 0) == (lang in positives)
            for text in examples[lang]
        )
        return (num_correct + 1) / (len(examples[lang]) + 2)

    accuracies = {
        lang: [compute_accuracy(lang, positives) for positives in bits]
        for lang in languages
    }

    def predict_proba(text):
        def compute_loss(lang):
            losses = (
                math.log1p(
                    math.exp(
                        compute_margin(text, positives)
                        * (-1 if lang in positives else 1)
                    )
                )
                for positives in bits
            )
            return math.sumprod(accuracies[lang], losses) / mean(accuracies[lang])

        likelihoods = {lang: math.exp(-compute_loss(lang)) for lang in languages}
        return {
            lang: likelihood / sum(likelihoods.values())
            for lang, likelihood in likelihoods.items()
        }

    return predict_proba


def test_predictions_and_scores_match_reference(spark):
    # The languages overlap, and a few texts are mislabelled on purpose, so that scores and bit weights differ.
    pool = "ka ri to mu se ña lo жи ver".split()
    syllables = {
        lang: pool[i : i + 6] for i, lang in enumerate(["aa", "bb", "cc", "dd"])
    }
    examples = {
        lang: [corpus.generate_text(n, 30, syllables=lang_syllables) for n in range(12)]
        for lang, lang_syllables in syllables.items()
    }
    examples["aa"] += [
        corpus.generate_text(n, 6, syllables=syllables["dd"]) for n in range(50, 54)
    ]
    train_rows = [
        (n, text, lang)
        for lang, texts in examples.items()
        for n, text in enumerate(texts)
    ]
    test_rows = [
        (n, corpus.generate_text(100 + n, 1 + n % 4, syllables=pool))
        for n in range(120)
    ]

    model = train_language_model(corpus.make_documents_df(spark, train_rows))
    predict_proba = train_reference_classifier(examples)
    predictions = sorted(
        identify_languages(corpus.make_documents_df(spark, test_rows), model).collect()
    )
    for row, (_, text) in zip(predictions, test_rows, strict=True):
        expected = predict_proba(text)
        assert (row.score, expected[row.lang_pred]) == pytest.approx(
            [max(expected.values())] * 2, abs=1e-4
        )
    assert {row.lang_pred for row in predictions} == examples.keys() and sum(
        row.score < 0.9 for row in predictions
    ) > 10
