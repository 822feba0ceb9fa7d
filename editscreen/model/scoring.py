"""Model scoring. Only the numeric features are sent to Python workers, in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit

from editscreen.functions.decisions import MIN_PROBABILITY
from editscreen.model.leaf_index import LeafIndex, all_leaf_values, build_leaf_indexes
from editscreen.model.trees import Model
from editscreen.operators.features import with_edit_features
from editscreen.session import broadcast_bytes


def build_broadcast_indexes(model: Model) -> list[LeafIndex]:
    """Build the model's leaf indexes, grouping trees so that each index fits the broadcast size limit."""
    return list(build_leaf_indexes(model, broadcast_bytes(SparkSession.active())))


def bot_probability(model: Model, unless: str | None = None) -> Column:
    """Return the predicted bot probability as a column. Feature columns must be present and are matched by name.

    Rows where the boolean column ``unless`` is true skip scoring and get null.
    """
    should_score = ~col(unless) if unless else lit(True)

    def compute_margin(index: LeafIndex) -> Column:
        @arrow_udf("double")
        def leaf_sum(*columns: pa.Array) -> pa.Array:
            row_mask, *features = columns
            values, cell_ids = index.leaf_values(
                [feature.filter(row_mask) for feature in features]
            )
            return pc.replace_with_mask(
                pa.nulls(len(row_mask), pa.float64()),
                row_mask,
                values.sum(axis=1)[cell_ids],
            )

        return leaf_sum(should_score, *index.features)

    return 1 / (
        1 + exp(-reduce(add, map(compute_margin, build_broadcast_indexes(model))))
    )


def with_score(edits: DataFrame, model: Model, unless: str | None = None) -> DataFrame:
    """Add ``score`` to edits with precomputed intervals, leaving other columns unchanged. Supports streaming."""
    features_df = with_edit_features(edits.withColumn("_size", col("edit_size")))
    scored_df = features_df.withColumn("score", bot_probability(model, unless))
    return scored_df.withColumn("edit_size", col("_size")).select(
        *edits.columns, "score"
    )


def loss_by_tree_count(features_df: DataFrame, model: Model) -> DataFrame:
    """Compute the log loss against the ``bot`` label per ``split``, using the first N ``trees`` for every N.

    All tree counts are evaluated in a single pass, and each task emits only one partial sum per split and tree count.
    """
    indexes = build_broadcast_indexes(model)
    features = sorted({feature for index in indexes for feature in index.features})
    max_loss = -np.log(MIN_PROBABILITY)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edit_counts: dict[str, int] = {}
        losses: dict[str, np.ndarray] = {}
        for batch in batches:
            values, cell_ids = all_leaf_values(indexes, batch)
            margins = values.cumsum(axis=1).clip(-2 * max_loss, 2 * max_loss)
            human_loss = np.log1p(np.exp(margins))
            loss_by_cell_label = np.minimum(
                np.concatenate([human_loss, human_loss - margins]), max_loss
            )
            cell_label_ids = cell_ids + len(values) * batch["bot"].to_numpy(
                zero_copy_only=False
            )
            splits = batch["split"].dictionary_encode()
            for code, split in enumerate(splits.dictionary.to_pylist()):
                unique_ids, counts = np.unique(
                    cell_label_ids[splits.indices.to_numpy() == code],
                    return_counts=True,
                )
                edit_counts[split] = edit_counts.get(split, 0) + int(counts.sum())
                losses[split] = losses.get(split, 0) + (
                    counts[:, None] * loss_by_cell_label[unique_ids]
                ).sum(axis=0)
        if edit_counts:
            yield pa.record_batch(
                {
                    "split": [*edit_counts],
                    "edits": [*edit_counts.values()],
                    "losses": [*losses.values()],
                }
            )

    partial_sums = features_df.select("split", "bot", *features).mapInArrow(
        compute_partial_sums, "split STRING, edits BIGINT, losses ARRAY<DOUBLE>"
    )
    exploded_losses = partial_sums.selectExpr(
        "split", "edits", "posexplode(losses) AS (last_tree, loss)"
    )
    return exploded_losses.groupBy("split", expr("last_tree + 1 AS trees")).agg(
        expr("sum(edits) AS edits"), expr("sum(loss) / sum(edits) AS log_loss")
    )
