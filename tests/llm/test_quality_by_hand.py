"""Compare Spark co-training with an in-memory reference. Features and logistic regression are tested separately."""

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from editscreen.llm.quality import (
    CoTrainingSettings,
    LogisticModel,
    co_train,
    score_quality,
)
from editscreen.llm.quality_views import VIEWS, extract_features, hash_metadata_fields
from editscreen.llm.tasks import create_local_dataframe
from tests.llm import corpus

SETTINGS = CoTrainingSettings(rounds=2, picks_per_round=12, min_confidence=0.8)
PENALTIES = {"content": 0.02, "metadata": 1.0}


class Document(NamedTuple):
    text_hash: int
    features: dict
    good: bool | None


def reference_scores(documents):
    """Return each document's combined score and the total number of pseudo-labels used in training."""
    labelled = [doc for doc in documents if doc.good is not None]
    train_docs, holdout_docs = (
        [doc for doc in labelled if (doc.text_hash % 4 == 0) == is_holdout]
        for is_holdout in (False, True)
    )
    positive_rate = sum(doc.good for doc in train_docs) / len(train_docs)
    pseudo_labelled = {view: [] for view in VIEWS}

    def get_features_and_labels(docs, view):
        return np.vstack([doc.features[view] for doc in docs]), np.array(
            [doc.good for doc in docs]
        )

    def fit(view):
        weights = np.array(
            [1.0] * len(train_docs)
            + [SETTINGS.pseudo_label_weight] * len(pseudo_labelled[view])
        )
        model = LogisticModel.fit(
            *get_features_and_labels(train_docs + pseudo_labelled[view], view),
            PENALTIES[view],
            weights=weights
        )
        return model.calibrated(*get_features_and_labels(holdout_docs, view))

    def predict_log_odds(doc, view):
        return models[view].log_odds(doc.features[view])[0]

    models = {view: fit(view) for view in VIEWS}
    for _ in range(SETTINGS.rounds):
        for teacher, student in (VIEWS, VIEWS[::-1]):
            seen_hashes = {
                doc.text_hash for doc in train_docs + pseudo_labelled[student]
            }
            buckets = defaultdict(list)
            for doc in documents:
                log_odds = predict_log_odds(doc, teacher)
                is_confident = (
                    1 / (1 + math.exp(-abs(log_odds))) >= SETTINGS.min_confidence
                )
                if (
                    is_confident
                    and doc.good is None
                    and doc.text_hash not in seen_hashes
                ):
                    quota = round(
                        SETTINGS.picks_per_round
                        * (positive_rate if log_odds > 0 else 1 - positive_rate)
                    )
                    buckets[log_odds > 0, doc.text_hash % quota].append(
                        doc._replace(good=log_odds > 0)
                    )
            for candidates in buckets.values():
                pseudo_labelled[student].append(
                    max(
                        candidates,
                        key=lambda doc: (
                            abs(predict_log_odds(doc, teacher)),
                            doc.text_hash,
                        ),
                    )
                )
        models = {view: fit(view) for view in VIEWS}

    def stack_log_odds(docs):
        return np.array(
            [[predict_log_odds(doc, view) for view in VIEWS] for doc in docs]
        )

    prior = np.array([1.0, 0.5, 0.5 * math.log((1 - positive_rate) / positive_rate)])
    ensemble = LogisticModel.fit(
        stack_log_odds(holdout_docs),
        np.array([doc.good for doc in holdout_docs]),
        2.0,
        prior,
    )
    return 1 / (1 + np.exp(-ensemble.log_odds(stack_log_odds(documents)))), sum(
        map(len, pseudo_labelled.values())
    )


def test_pseudo_label_count_and_scores_match_reference(spark):
    # Uppercase text simulates low quality. Every eleventh document gets the source of the opposite class.
    def make_row(n):
        text = corpus.generate_text(n % 180, 40 + n % 30)
        is_good = n % 3 > 0
        return (
            n,
            text if is_good else text.upper(),
            "aa",
            "library" if is_good == (n % 11 > 0) else "forum",
        )

    documents_df = corpus.make_documents_df(spark, map(make_row, range(240)))
    labels = {n: n % 3 > 0 for n in range(90)}
    rows = sorted(
        documents_df.select(
            "doc_id",
            "text",
            xxhash64("text"),
            hash_metadata_fields(documents_df, SETTINGS.fields),
        ).collect()
    )
    documents = [
        Document(
            text_hash,
            extract_features(pa.array([text]), pa.array([fields])),
            labels.get(doc_id),
        )
        for doc_id, text, text_hash, fields in rows
    ]
    expected_scores, pseudo_label_count = reference_scores(documents)

    labels_df = create_local_dataframe(
        spark,
        [(n, int(is_good)) for n, is_good in labels.items()],
        "doc_id BIGINT, quality INT",
    )
    model = co_train(documents_df, labels_df, SETTINGS)
    assert model.pseudo_labels == pseudo_label_count > 2 * SETTINGS.picks_per_round
    assert [
        row.score for row in sorted(score_quality(documents_df, model).collect())
    ] == pytest.approx(expected_scores, abs=1e-6)
