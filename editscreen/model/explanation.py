"""Explain an edit's score with exact Shapley values of the model inputs, relative to a baseline edit."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp

from editscreen.model.leaf_index import LeafIndex
from editscreen.model.scoring import build_broadcast_indexes
from editscreen.model.trees import Model
from editscreen.operators.features import KEYWORD_FEATURES, with_edit_features

# Baseline feature values by effect column. The baseline edit has a new title, no size change and no keyword.
BASELINE_INPUTS = {
    "interval_effect": {"time_interval": None},
    "size_effect": {"edit_size": 0},
    "keyword_effect": {
        feature: int(feature == "kw_generic_edit") for feature in KEYWORD_FEATURES
    },
}


def with_feature_effects(edits: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` and the Shapley values of interval, size and keywords to edits with precomputed intervals.

    An input's effect is its marginal contribution to the log-odds, starting from the baseline and averaged over all
    input orderings. Positive values indicate a bot. The effects sum to the edit's log-odds minus the baseline's, and an
    input equal to its baseline has zero effect. This is a row-wise transformation, so it also supports streaming.
    """
    output_fields = ["log_odds", *BASELINE_INPUTS]

    def compute_partial_effects(index: LeafIndex) -> Column:
        @arrow_udf(", ".join(f"{name} DOUBLE" for name in output_fields))
        def explain(*columns: pa.Array) -> pa.Array:
            num_rows = len(columns[0])
            num_inputs = len(BASELINE_INPUTS)
            log_odds = {}
            for masked in (
                frozenset(subset)
                for size in range(num_inputs + 1)
                for subset in combinations(BASELINE_INPUTS, size)
            ):
                features = dict(zip(index.features, columns))
                for feature, value in (
                    item for name in masked for item in BASELINE_INPUTS[name].items()
                ):
                    features[feature] = pa.repeat(
                        pa.scalar(value, pa.float64()), num_rows
                    )
                values, cell_ids = index.leaf_values(
                    [features[name] for name in index.features]
                )
                log_odds[masked] = values.sum(axis=1)[cell_ids]

            effects = {name: np.zeros(num_rows) for name in BASELINE_INPUTS}
            for masked, masked_log_odds in log_odds.items():
                for name in masked:
                    shapley_weight = 1 / (
                        num_inputs * comb(num_inputs - 1, len(masked) - 1)
                    )
                    effects[name] += shapley_weight * (
                        log_odds[masked - {name}] - masked_log_odds
                    )
            return pa.StructArray.from_arrays(
                [log_odds[frozenset()], *effects.values()], output_fields
            )

        return explain(*index.features)

    partial_effects = [
        compute_partial_effects(index) for index in build_broadcast_indexes(model)
    ]
    log_odds, *effects = (
        reduce(add, (part[name] for part in partial_effects)).alias(name)
        for name in output_fields
    )
    features_df = with_edit_features(edits.withColumn("_size", col("edit_size")))
    original_columns = (
        col("_size" if name == "edit_size" else name).alias(name)
        for name in edits.columns
    )
    return features_df.select(
        *original_columns, (1 / (1 + exp(-log_odds))).alias("score"), *effects
    )
