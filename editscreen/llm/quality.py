"""Document quality classifier, trained on a small labelled set with co-training (Blum and Mitchell, 1998).

One logistic regression model uses only content features and another only metadata features. In each round, Spark
scores all unlabelled documents with both, and each model's most confident predictions become pseudo-labels for the
other. Both models are calibrated, and finally combined, on a labelled holdout set.

Texts are read once for training and once for scoring, and are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from editscreen.llm.quality_views import (
    FEATURE_DTYPE,
    VIEWS,
    FEATURE_DIMS,
    extract_features,
    hash_metadata_fields,
)
from editscreen.llm.tasks import (
    Batches,
    to_binary_column,
    bounded_sample,
    make_arrow_udf,
    column_ddl,
    map_batches,
    get_bytes_and_offsets,
    split_batches,
    iter_row_slices,
)
from editscreen.llm.texts import text_or_empty
from editscreen.operators.skew import join_lookup_table
from editscreen.sources.scratch import materialize

log = logging.getLogger(__name__)

_SLICE_BYTES = 2**20
_HOLDOUT_INTERVAL = 4
_SCORE_COLUMNS = ["content_score", "metadata_score", "score"]
_FEATURES_SCHEMA = "text_hash BIGINT, content BINARY, metadata BINARY"

# L2 regularization strength for each view's classifier, and for the models fitted on the holdout set.
_PENALTIES = {"content": 0.02, "metadata": 1.0}
_CALIBRATION_PENALTY = 2.0


@dataclass(frozen=True)
class CoTrainingSettings:
    """Configuration for co-training.

    Attributes:
        fields: Metadata columns to use as features. Columns missing from the input are skipped.
        max_labelled: Maximum number of labelled documents used for training and calibration. Together with
            ``rounds`` times ``picks_per_round``, it bounds the data collected to the driver.
        picks_per_round: Maximum number of pseudo-labels each view produces per round, split between the classes in
            proportion to the labels. Capped at half the number of labels.
        min_confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        pseudo_label_weight: Sample weight of a pseudo-label relative to a true label, to allow for label noise.
    """

    fields: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 12_000
    rounds: int = 3
    picks_per_round: int = 1000
    min_confidence: float = 0.95
    pseudo_label_weight: float = 0.2


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model. The last coefficient is the intercept."""

    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        prior: ArrayLike = 0.0,
        weights: ArrayLike = 1.0,
    ) -> LogisticModel:
        """Fit by Newton's method with sample weights and an L2 penalty that shrinks coefficients towards ``prior``."""
        design = np.column_stack([features, np.ones(len(features))])
        prior_mean = np.zeros(design.shape[1]) + prior

        def compute_loss(candidate: np.ndarray) -> float:
            losses = weights * np.logaddexp(
                0, np.where(labels, -1, 1) * (design @ candidate)
            )
            return losses.sum() + penalty / 2 * ((candidate - prior_mean) ** 2).sum()

        coefficients, improvement = prior_mean, np.inf
        while improvement > 1e-6:
            probs = _sigmoid(design @ coefficients)
            gradient = design.T @ (weights * (probs - labels)) + penalty * (
                coefficients - prior_mean
            )
            weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + penalty * np.eye(len(prior_mean)),
                gradient,
            )
            while (
                improvement := compute_loss(coefficients)
                - compute_loss(coefficients - step)
            ) < 0:
                step = step / 2
            coefficients = coefficients - step
        return cls(coefficients)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. Results are bitwise identical however the rows are batched."""
        return (
            np.einsum("ij,j->i", features.astype(float), self.coefficients[:-1])
            + self.coefficients[-1]
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return a copy calibrated by Platt scaling on holdout rows. A small holdout set has little effect."""
        scaling = LogisticModel.fit(
            self.log_odds(features), labels, _CALIBRATION_PENALTY, np.array([1.0, 0.0])
        )
        slope, intercept = scaling.coefficients
        return LogisticModel(
            np.append(
                slope * self.coefficients[:-1],
                slope * self.coefficients[-1] + intercept,
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view and a model that combines them. Empty ``views`` means it is untrained."""

    fields: tuple[str, ...]
    views: Mapping[str, LogisticModel]
    combination: LogisticModel | None = None
    pseudo_labels: int = 0

    def scores(self, texts: pa.Array, fields: pa.Array) -> np.ndarray:
        """Return the probability of high quality in three columns: content, metadata and combined."""
        log_odds = np.zeros((len(texts), len(_SCORE_COLUMNS)))
        for row_slice in iter_row_slices(texts, _SLICE_BYTES) if self.views else ():
            features = extract_features(texts[row_slice], fields[row_slice])
            view_log_odds = np.column_stack(
                [self.views[view].log_odds(features[view]) for view in VIEWS]
            )
            log_odds[row_slice] = np.column_stack(
                [view_log_odds, self.combination.log_odds(view_log_odds)]
            )
        return (
            _sigmoid(log_odds)
            * pc.match_substring_regex(texts, r"\S").to_numpy(zero_copy_only=False)[
                :, None
            ]
        )


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a quality model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and all unlabelled documents.

    Null and unmatched labels are ignored, and conflicting labels resolve to 0. Duplicate texts are pseudo-labelled
    only once. Returns an untrained model unless the training set contains both classes.
    """
    fields = tuple(name for name in settings.fields if name in documents.columns)
    doc_labels = materialize(
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    )
    features = materialize(
        join_lookup_table(
            _build_feature_table(documents, fields), doc_labels, "doc_id", "text_hash"
        )
    )
    labelled = features.filter("good IS NOT NULL")
    examples = (
        bounded_sample(labelled, ["doc_id"], settings.max_labelled)
        .select("text_hash", "good", *VIEWS)
        .toArrow()
    )
    is_holdout = examples["text_hash"].to_numpy() % _HOLDOUT_INTERVAL == 0
    train = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)
    if len(pc.unique(train["good"])) < 2:
        log.warning(
            "the labels lack good or bad documents, so the classifier will reject only blank ones"
        )
        return QualityModel(fields, {})

    positive_rate = _label_vector(train).mean()
    budget = min(settings.picks_per_round, len(examples) // 2)
    quotas = {
        True: max(1, round(budget * positive_rate)),
        False: max(1, round(budget * (1 - positive_rate))),
    }
    train_sets = dict.fromkeys(VIEWS, train)
    models = _fit_views(train_sets, len(train), holdout, settings)
    for _ in range(settings.rounds):
        seen_hashes = {
            view: table["text_hash"].to_numpy() for view, table in train_sets.items()
        }
        selected = _select_pseudo_labels(
            features.filter("good IS NULL"),
            models,
            seen_hashes,
            quotas,
            settings.min_confidence,
        )
        if not len(selected):
            break
        for view in VIEWS:
            new_examples = selected.filter(
                pc.equal(selected["pupil"], view)
            ).drop_columns("pupil")
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_examples], promote_options="default"
            )
        models = _fit_views(train_sets, len(train), holdout, settings)

    # Metadata is only an indirect signal, so it gets a prior weight of 0.5, which the holdout fit then adjusts.
    view_log_odds = np.column_stack(
        [models[view].log_odds(_feature_matrix(holdout, view)) for view in VIEWS]
    )
    prior = np.array([1.0, 0.5, 0.5 * np.log((1 - positive_rate) / positive_rate)])
    combination = LogisticModel.fit(
        view_log_odds, _label_vector(holdout), _CALIBRATION_PENALTY, prior
    )
    return QualityModel(
        fields,
        models,
        combination,
        sum(len(table) - len(train) for table in train_sets.values()),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``content_score``, ``metadata_score``, combined ``score`` and ``keep`` flag.

    Scores are probabilities of high quality, and ``keep`` is ``score >= threshold``. An untrained model scores 0.5.

    Null or blank texts score 0, and long texts are not truncated. Null metadata is treated as its own category.
    There is one output row per input row, including duplicates and rows with a null id. Empty input gives an empty
    result. Other columns are ignored.
    """
    scored = documents.select(
        "doc_id", _scores_column(documents, model).alias("scores")
    ).select("doc_id", "scores.*")
    return scored.withColumn("keep", col("score") >= threshold)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, with all their columns."""
    return documents.filter(_scores_column(documents, model)["score"] >= threshold)


def _scores_column(documents: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, fields: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(model.scores(texts, fields).T), _SCORE_COLUMNS
        )

    score_udf = make_arrow_udf(
        documents.sparkSession,
        score_batch,
        ", ".join(f"{name} DOUBLE" for name in _SCORE_COLUMNS),
    )
    return score_udf(text_or_empty(), hash_metadata_fields(documents, model.fields))


def _build_feature_table(documents: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Materialize a table of ``doc_id``, ``text_hash`` and the features of each view."""

    def featurize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            result = batch.select(["doc_id", "text_hash"])
            for view, matrix in extract_features(
                batch["text"], batch["fields"]
            ).items():
                offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
                result = result.append_column(
                    view, to_binary_column(matrix.ravel(), offsets)
                )
            yield result

    inputs = [
        xxhash64("text").alias("text_hash"),
        text_or_empty(),
        hash_metadata_fields(documents, fields).alias("fields"),
    ]
    schema = f"{column_ddl(documents, 'doc_id')}, {_FEATURES_SCHEMA}"
    return materialize(
        map_batches(documents.select("doc_id", *inputs), featurize_batches, schema)
    )


def _fit_views(
    train_sets: Mapping[str, pa.Table],
    n_labelled: int,
    holdout: pa.Table,
    settings: CoTrainingSettings,
) -> dict[str, LogisticModel]:
    """Fit and calibrate a model per view. Training rows after the first ``n_labelled`` are pseudo-labelled."""

    def fit_view(view: str, table: pa.Table) -> LogisticModel:
        weights = np.where(
            np.arange(len(table)) < n_labelled, 1.0, settings.pseudo_label_weight
        )
        model = LogisticModel.fit(
            _feature_matrix(table, view),
            _label_vector(table),
            _PENALTIES[view],
            weights=weights,
        )
        return model.calibrated(_feature_matrix(holdout, view), _label_vector(holdout))

    return {view: fit_view(view, table) for view, table in train_sets.items()}


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, LogisticModel],
    seen_hashes: Mapping[str, np.ndarray],
    quotas: Mapping[bool, int],
    min_confidence: float,
) -> pa.Table:
    """For each student view (``pupil``) and class, select unseen texts that the other view labels most confidently.

    Texts are hashed into as many buckets as the class quota, and the most confident text per bucket is selected.
    """

    def select_candidates(batches: Batches) -> Batches:
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            for teacher, student in (VIEWS, VIEWS[::-1]):
                log_odds = models[teacher].log_odds(_feature_matrix(batch, teacher))
                is_new = ~np.isin(hashes, seen_hashes[student])
                for label, quota in quotas.items():
                    margins = log_odds if label else -log_odds
                    indices = np.flatnonzero(
                        is_new & (_sigmoid(margins) >= min_confidence)
                    )
                    indices = indices[
                        np.lexsort((hashes[indices], margins[indices]))[::-1]
                    ]
                    buckets, best = np.unique(
                        hashes[indices] % quota, return_index=True
                    )
                    columns = [
                        pa.repeat(student, len(buckets)),
                        pa.repeat(label, len(buckets)),
                        buckets,
                        margins[indices[best]],
                    ]
                    names = ["pupil", "good", "pool", "sureness", *batch.column_names]
                    yield pa.record_batch(
                        [*columns, *batch.take(indices[best]).columns], names
                    )

    schema = (
        f"pupil STRING, good BOOLEAN, pool BIGINT, sureness DOUBLE, {_FEATURES_SCHEMA}"
    )
    return (
        map_batches(unlabelled.select("text_hash", *VIEWS), select_candidates, schema)
        .groupBy("pupil", "good", "pool")
        .agg(F.max(struct("sureness", "text_hash", *VIEWS)).alias("surest"))
        .select(
            "pupil", "surest.text_hash", "good", *(f"surest.{view}" for view in VIEWS)
        )
        .toArrow()
        .sort_by("text_hash")
    )


def _feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    values = pa.chunked_array(table[view]).combine_chunks()
    return (
        get_bytes_and_offsets(values)[0]
        .view(FEATURE_DTYPE)
        .reshape(len(table), FEATURE_DIMS[view])
    )


def _label_vector(table: pa.Table) -> np.ndarray:
    return table["good"].to_numpy().astype(bool)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
