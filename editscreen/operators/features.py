"""The classifier's ten input features. The editor's identity is deliberately excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from editscreen.functions.keywords import (
    TOKENS,
    flag_column_name,
    keyword_flags,
    keyword_text,
)
from editscreen.functions.numbers import parse_number_or_zero
from editscreen.operators.edits import with_keywords
from editscreen.operators.splits import SPLITS, TRAIN

NUMERIC_FEATURES = ("time_interval", "edit_size")
KEYWORD_FEATURES = tuple(flag_column_name(token) for token in TOKENS)
FEATURES = NUMERIC_FEATURES + KEYWORD_FEATURES


def with_edit_features(edits: DataFrame) -> DataFrame:
    """Add the remaining features to edits that already have ``time_interval``. A null size defaults to 0."""
    return edits.withColumns(
        {"edit_size": expr("coalesce(edit_size, 0)"), **keyword_flags()}
    )


def with_capture_features(capture: DataFrame) -> DataFrame:
    """Add the same features to captured rows, and copy the label to ``bot`` to match the edit schema."""
    return with_keywords(capture).withColumns(
        {
            "bot": col("bot_ground_truth"),
            "edit_size": parse_number_or_zero("edit_size"),
            **keyword_flags(),
        }
    )


def build_vocabulary(split_capture: DataFrame) -> DataFrame:
    """Return the tokens seen in training, indexed alphabetically, with their edit counts per split."""
    keyword_counts = (
        with_keywords(split_capture).groupBy("split", "keyword_bits").count()
    )
    tokens = keyword_counts.withColumn("token", explode(F.split(keyword_text(), " ")))
    count_exprs = [
        expr(f"sum(if(split = '{split}', count, 0)) AS {split}_edits")
        for split in SPLITS
    ]
    train_tokens = (
        tokens.groupBy("token").agg(*count_exprs).filter(f"{TRAIN}_edits > 0")
    )
    # The row count is bounded by len(TOKENS), so collecting into one array is safe.
    indexed_tokens = train_tokens.agg(
        expr("sort_array(collect_list(struct(*))) AS tokens")
    ).selectExpr("posexplode(tokens) AS (token_index, entry)")
    return indexed_tokens.select(
        "entry.token", "token_index", *(f"entry.{split}_edits" for split in SPLITS)
    )


def with_token_counts(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``token_counts``, a multi-hot array in vocabulary order. Out-of-vocabulary tokens are ignored."""
    flags = keyword_flags()
    token_counts = array(*(flags[flag_column_name(token)] for token in vocabulary))
    return with_keywords(rows).withColumn(
        "token_counts", token_counts.cast("ARRAY<INT>")
    )
