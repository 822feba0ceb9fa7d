"""Exact train, validation and test splits of a capture.

Only the boundary key of each split is computed. Rows are assigned by comparison with those keys, so the
capture itself is neither sorted nor shuffled. Each row's assignment is stored in the ``split`` column and in
the boolean columns ``in_train``, ``in_validation`` and ``in_test``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from editscreen.defaults import SEED
from editscreen.functions.sampling import seeded_random_int
from editscreen.operators.ordering import Ranking, at_or_before

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Fractions keep the split sizes exact for any row count.
TRAIN_FRACTION = Fraction(8, 10)
VALIDATION_FRACTION = Fraction(1, 10)
TEST_FRACTION = Fraction(1, 10)

_TIME_ORDER = ("timestamp", "row_id")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split. Filtering on its flag rather than its name allows predicate pushdown."""
    return df.filter(f"in_{split}")


def _split_end_ranks(
    row_count: int, train_fraction: Fraction, validation_fraction: Fraction
) -> tuple[int, int]:
    return math.floor(row_count * train_fraction), math.floor(
        row_count * (train_fraction + validation_fraction)
    )


def _with_split(
    df: DataFrame, in_train: Column, in_train_or_validation: Column
) -> DataFrame:
    return df.withColumns(
        {
            "split": when(in_train, TRAIN)
            .when(in_train_or_validation, VALIDATION)
            .otherwise(TEST),
            f"in_{TRAIN}": in_train,
            f"in_{VALIDATION}": ~in_train & in_train_or_validation,
            f"in_{TEST}": ~in_train_or_validation,
        }
    )


def with_chronological_split(
    capture: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    validation_fraction: Fraction = VALIDATION_FRACTION,
    order: Sequence[str] = _TIME_ORDER,
) -> DataFrame:
    """Add ``split``, assigning rows to train, then validation, then test in timestamp and row ID order."""
    ranking = Ranking(capture, order)
    end_ranks = _split_end_ranks(ranking.row_count, train_fraction, validation_fraction)
    boundary_keys = ranking.keys_at(end_ranks)
    return _with_split(
        capture, *(at_or_before(order, boundary_keys.get(rank)) for rank in end_ranks)
    )


def with_time_rank(
    capture: DataFrame,
    train_fraction: Fraction = TRAIN_FRACTION,
    validation_fraction: Fraction = VALIDATION_FRACTION,
) -> DataFrame:
    """Add ``time_rank``, each row's 1-based chronological rank, and the ``split`` derived from it."""
    ranking = Ranking(capture, _TIME_ORDER)
    end_ranks = _split_end_ranks(ranking.row_count, train_fraction, validation_fraction)
    return _with_split(
        ranking.ranked("time_rank"), *(col("time_rank") <= rank for rank in end_ranks)
    )


def with_stratified_split(
    capture: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` using a reproducible random train/test split, stratified by the bot label."""
    class_counts = dict(capture.groupBy("bot_ground_truth").count().collect())
    human_count = class_counts.get(False, 0)
    bot_count = class_counts.get(True, 0)
    test_count = math.ceil((human_count + bot_count) * test_fraction)
    test_bot_count = round(
        Fraction(test_count * bot_count, max(human_count + bot_count, 1))
    )

    # Humans get negative sort keys and bots non-negative ones, so the test rows are the two ends of one ordering.
    random_key = seeded_random_int("row_id", seed=seed)
    keyed = capture.withColumn(
        "_draw", when(col("bot_ground_truth"), random_key).otherwise(-1 - random_key)
    )
    order = ("_draw", "row_id")
    lower_rank = test_count - test_bot_count
    upper_rank = human_count + bot_count - test_bot_count
    keys = Ranking(keyed, order, human_count + bot_count).keys_at(
        [lower_rank, upper_rank]
    )
    in_train = ~at_or_before(order, keys.get(lower_rank)) & at_or_before(
        order, keys.get(upper_rank)
    )
    return _with_split(keyed, in_train, in_train).drop("_draw")
