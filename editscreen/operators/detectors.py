"""Bot detectors that match edits against a Bloom filter of known bot usernames or signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen.defaults import FP_RATE
from editscreen.functions.signatures import signature_text
from editscreen.operators.bloom import XXHASH64, build_sized_filter
from editscreen.operators.edits import with_keywords


def detect_by_name(
    train_df: DataFrame, test_df: DataFrame, fp_rate: float = FP_RATE
) -> DataFrame:
    """Add ``hit`` to the test rows: whether the username matches a filter of bot usernames from the training set."""
    bloom_filter, _ = build_sized_filter(
        train_df.filter("bot_ground_truth"), "username", fp_rate
    )
    return bloom_filter.probe(test_df, "username", "row_id")


def detect_by_signature(
    train_df: DataFrame, test_df: DataFrame, fp_rate: float = FP_RATE
) -> DataFrame:
    """Like ``detect_by_name``, but keyed on edit signatures. Uses a 64-bit hash, as there can be billions of them."""
    train_df, test_df = (
        with_keywords(df).withColumn("signature", signature_text())
        for df in (train_df, test_df)
    )
    bloom_filter, _ = build_sized_filter(
        train_df.filter("bot_ground_truth"), "signature", fp_rate, XXHASH64
    )
    return bloom_filter.probe(test_df, "signature", "row_id").drop(
        "keyword_bits", "signature"
    )
