"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a naive Bayes classifier over hashed byte n-grams separates the
languages with a 1 from those with a 0. The predicted language is the one whose codeword minimizes the loss, with each
bit weighted by its measured reliability for that language (loss-weighted decoding: Escalera et al., 2008).

The classifiers only distinguish known languages, so each text is also checked against its predicted language: if it
has far fewer of that language's frequent n-grams than the training texts do, it is flagged as out-of-distribution.

Training is a single aggregation over all labelled texts. The model has a fixed number of buckets per bit regardless
of corpus size, and prediction is map-only, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    log,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
)

from editscreen.defaults import SEED
from editscreen.llm.tasks import (
    Batches,
    make_arrow_udf,
    to_list_column,
    create_local_dataframe,
    map_batches,
    get_bytes_and_offsets,
    iter_row_slices,
)
from editscreen.llm.texts import text_or_empty
from editscreen.sources.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_TEXT_COUNT_BUCKET = _BUCKETS
_SLICE_BYTES = 2**18
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# A text is out-of-distribution if its rate of frequent n-grams is below this fraction of the language's training rate.
_MIN_FIT = 0.5

# One odd hash multiplier per n-gram length: 2, 3 and 4 bytes.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

# Lowercase ASCII letters and non-ASCII bytes map to themselves. All other bytes map to 0, the word separator.
_LETTER_LOOKUP = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0 for byte in range(256)],
    np.uint8,
)


def generate_codewords(num_languages: int, seed: int = SEED) -> np.ndarray:
    """Return a code matrix with one codeword per language.

    Small language sets use the exhaustive code (every binary split). Larger ones use the randomly sampled code with
    the largest minimum Hamming distance.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return (
            np.arange(1, 2 ** max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
            & 1
            == 1
        )
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_splits = np.tile(np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return (
        min(
            candidates,
            key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
        )
        > 0
    )


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams at every letter and word end. Returns a bucket array per n-gram length and the text offsets."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = get_bytes_and_offsets(terminated)
    letters = _LETTER_LOOKUP[data]
    positions = np.flatnonzero(letters | np.roll(letters, 1))
    letters = window = letters[positions].astype(np.uint32)
    buckets = []
    for multiplier in _HASH_MULTIPLIERS:
        window = np.roll(window * (letters > 0), 1) << 8 | letters
        buckets.append(window * multiplier >> (32 - _BUCKET_BITS))
    return buckets, np.searchsorted(positions, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` holds each language's codeword, ``evidence`` each bucket's log-likelihood ratio per bit, and
    ``reliability`` each bit's weight per language.

    ``usual`` marks each language's frequent buckets (relative to a uniform distribution), and ``usual_share`` is the
    fraction of its training n-grams in those buckets. Without them, no text is flagged as out-of-distribution.
    """

    languages: list[str]
    code: np.ndarray
    evidence: np.ndarray
    reliability: np.ndarray
    usual: np.ndarray | None = None
    usual_share: np.ndarray | None = None

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit's log-likelihood ratio, divided by sqrt(n-gram count) to normalize its variance."""
        margins = np.zeros((len(texts), self.code.shape[1]))
        for rows in iter_row_slices(texts, _SLICE_BYTES):
            buckets, offsets = _hash_ngrams(texts[rows])
            for start in range(0, offsets[-1], _SLICE_BYTES):
                evidence = sum(
                    self.evidence.take(bucket_ids[start : start + _SLICE_BYTES], axis=0)
                    for bucket_ids in buckets
                )
                chunk_offsets = np.clip(offsets - start, 0, len(evidence))
                chunk_rows = np.flatnonzero(np.diff(chunk_offsets))
                margins[rows.start + chunk_rows] += np.add.reduceat(
                    evidence, chunk_offsets[chunk_rows]
                )
            margins[rows] /= np.sqrt(np.maximum(np.diff(offsets), 1) * len(buckets))[
                :, None
            ]
        return margins

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as the softmax of each codeword's negative weighted logistic loss."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        losses = (
            loss_if_set @ (self.reliability * self.code).T
            + loss_if_clear @ (self.reliability * ~self.code).T
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def is_foreign(self, texts: pa.Array, language_ids: np.ndarray) -> np.ndarray:
        """Flag texts where too few of the longest n-grams are frequent in the given language, allowing for noise."""
        out_of_distribution = np.zeros(len(texts), bool)
        for rows in (
            iter_row_slices(texts, _SLICE_BYTES) if self.usual is not None else ()
        ):
            buckets, offsets = _hash_ngrams(texts[rows])
            ngram_counts = np.diff(offsets)
            row_languages = language_ids[rows]
            frequent_counts = np.diff(
                np.append(
                    0,
                    np.cumsum(
                        self.usual[np.repeat(row_languages, ngram_counts), buckets[-1]]
                    ),
                )[offsets]
            )
            out_of_distribution[rows] = (
                frequent_counts + np.sqrt(ngram_counts)
                < _MIN_FIT * self.usual_share[row_languages] * ngram_counts
            )
        return out_of_distribution

    def predict(self, texts: pa.Array, min_probability_gap: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``ambiguous`` for each text."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero columns: one for "undetermined", and one as the runner-up for a single-language model.
        probabilities = np.pad(
            self.decode(self.margins(texts)) * has_letter[:, None], [(0, 0), (2, 0)]
        )
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        predicted = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        ambiguous = (best - second_best < min_probability_gap) | (best == 0)
        ambiguous |= self.is_foreign(
            texts, np.maximum(probabilities.argmax(axis=1) - 2, 0)
        )
        return pa.StructArray.from_arrays(
            [predicted, best, ambiguous], ["lang_pred", "score", "ambiguous"]
        )


def train_language_model(
    labelled_df: DataFrame, samples_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the full ``text`` of every labelled row. Rows with a null ``lang`` or no words are ignored.

    Args:
        samples_per_language: Approximate number of texts per language, sampled by hash, used to measure each bit's
            accuracy for decoding. N-grams are counted over all texts.
    """
    spark = labelled_df.sparkSession
    texts = labelled_df.select(col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        texts, _count_ngrams, "lang STRING, bucket BIGINT, uses BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("uses").alias("uses"))
    )
    is_ngram = col("bucket") != _TEXT_COUNT_BUCKET
    lang_totals = counts.groupBy("lang").agg(
        *(F.sum(when(condition, col("uses"))) for condition in (is_ngram, ~is_ngram))
    )
    lang_totals = sorted(lang_totals.dropna().collect())
    code = generate_codewords(len(lang_totals))
    bits = range(code.shape[1])
    evidence = np.zeros((_BUCKETS, len(bits)), np.float32)
    model = LanguageModel(
        [row.lang for row in lang_totals], code, evidence, np.ones(code.shape)
    )
    if lang_totals:
        model = _with_frequent_buckets(
            model,
            counts.filter(is_ngram),
            [num_ngrams for _, num_ngrams, _ in lang_totals],
        )
    if not bits:
        return model

    codebook_rows = (
        (*row, codeword.tolist()) for row, codeword in zip(lang_totals, code)
    )
    codebook = broadcast(
        create_local_dataframe(
            spark,
            codebook_rows,
            "lang STRING, ngrams BIGINT, texts BIGINT, word ARRAY<BOOLEAN>",
        )
    )
    smoothing = (
        0.5 * len(lang_totals) / sum(num_ngrams for _, num_ngrams, _ in lang_totals)
    )

    def log_frequency(bit: int, bit_value: bool) -> Column:
        """Return the smoothed log frequency for one class, weighting languages equally so large ones don't dominate."""
        frequency = F.sum(
            when(col("word")[bit] == bit_value, col("uses") / col("ngrams")).otherwise(
                0.0
            )
        )
        return log(frequency / int((code[:, bit] == bit_value).sum()) + smoothing)

    log_ratios = (
        (log_frequency(bit, True) - log_frequency(bit, False))
        .cast("float")
        .alias(f"bit{bit}")
        for bit in bits
    )
    buckets, *evidence_columns = (
        counts.filter(is_ngram)
        .join(codebook, "lang")
        .groupBy("bucket")
        .agg(*log_ratios)
        .toArrow()
        .columns
    )
    evidence[buckets.to_numpy()] = np.column_stack(evidence_columns)
    sample_df = texts.join(codebook, "lang").filter(
        pmod(xxhash64("text"), "texts") < samples_per_language
    )
    return replace(model, reliability=_estimate_bit_reliability(model, sample_df))


def _with_frequent_buckets(
    model: LanguageModel, counts: DataFrame, ngram_totals: list[int]
) -> LanguageModel:
    """Add each language's frequent buckets to the model. Buckets seen only once don't generalize and are excluded."""
    lang_totals = zip(model.languages, count(), ngram_totals)
    with_totals = counts.join(
        create_local_dataframe(
            counts.sparkSession, lang_totals, "lang STRING, row INT, ngrams BIGINT"
        ),
        "lang",
    )
    frequent = with_totals.filter(
        f"uses > 1 AND uses / ngrams >= 1 / {_BUCKETS}"
    ).selectExpr("row", "bucket", "uses / ngrams")
    language_ids, buckets, frequencies = (
        column.to_numpy() for column in frequent.toArrow().columns
    )
    is_frequent = np.zeros((len(ngram_totals), _BUCKETS), bool)
    is_frequent[language_ids, buckets] = True
    return replace(
        model,
        usual=is_frequent,
        usual_share=np.bincount(language_ids, frequencies, len(ngram_totals)),
    )


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(_BUCKETS + 1, np.int64)
            counts[_TEXT_COUNT_BUCKET] = len(texts)
            for rows in iter_row_slices(texts, _SLICE_BYTES):
                counts += np.bincount(
                    np.concatenate(_hash_ngrams(texts[rows])[0]), minlength=len(counts)
                )
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "uses": counts[nonzero_buckets],
                }
            )


def _estimate_bit_reliability(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Return each bit's smoothed accuracy on each language's texts, normalized to a mean of 1 per language."""
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    def predict_bits(texts: pa.Array) -> pa.Array:
        return to_list_column(broadcast_model.value.margins(texts) > 0)

    predicted_bits = make_arrow_udf(
        sample_df.sparkSession, predict_bits, "ARRAY<BOOLEAN>"
    )("text")
    predictions = sample_df.select(
        "lang", "word", posexplode_outer(predicted_bits).alias("bit", "value")
    )
    accuracy_df = predictions.groupBy("lang", "bit").agg(
        expr("(count_if(value = word[bit]) + 1) / (count(*) + 2)")
    )
    accuracy = np.full(model.code.shape, 0.5)
    lang_to_id = {lang: i for i, lang in enumerate(model.languages)}
    for lang, bit, bit_accuracy in accuracy_df.collect():
        accuracy[lang_to_id[lang], bit] = bit_accuracy
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def _prediction_column(
    spark: SparkSession, model: LanguageModel, min_probability_gap: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts, min_probability_gap)

    return make_arrow_udf(
        spark, predict, "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    )(text_or_empty())


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_probability_gap: float = 0.2
) -> DataFrame:
    """Predict each row's language. Returns ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``ambiguous``.

    Prediction uses only the text, without truncation. It is ambiguous if the top two probabilities differ by less
    than ``min_probability_gap``, or if the text fits even the predicted language poorly, as happens with unknown
    languages. Ties are broken by language sort order.

    A text that is null or has no letters is labelled ``und`` with score 0 and marked ambiguous, as is every text if
    the model has no languages. Each input row produces one output row, including duplicates and rows with a null id.
    Empty input returns no rows. Other columns are ignored.
    """
    predictions = documents.select(
        "doc_id",
        _prediction_column(documents.sparkSession, model, min_probability_gap).alias(
            "prediction"
        ),
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_probability_gap: float = 0.2
) -> DataFrame:
    """Keep the rows whose language is neither undetermined nor ambiguous, preserving all columns.

    If the model has no languages, it cannot classify anything and only texts without letters are dropped. Duplicate
    rows get the same result, and empty input returns no rows.
    """
    if not model.languages:
        return documents.filter(text_or_empty().rlike(r"\p{L}"))
    return documents.filter(
        ~_prediction_column(documents.sparkSession, model, min_probability_gap)[
            "ambiguous"
        ]
    )
