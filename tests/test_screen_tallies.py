"""Tests for the screen's per-batch (5-second) counts and the join strategy used to compute them."""

import pytest

from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.feedback import GrowingFilter
from editscreen.session import BROADCAST_BYTES
from editscreen.streaming.screen import _aggregate_batch_counts
from tests.support import assert_same_rows, get_physical_plan, settings


@pytest.mark.parametrize(
    ("room", "join"),
    [(2**20, "BroadcastHash"), (48, "BroadcastHash"), (47, "SortMerge")],
)
def test_batch_counts_use_shuffle_join_only_when_new_bits_exceed_broadcast_threshold(
    spark, room, join
):
    # Synthetic verdicts, including a duplicate edit_id, a null edit_id and a null batch_start.
    rows = [
        (1, 0, True, "flagged"),
        (1, 5, False, "passed"),
        (None, 5, True, "blocked"),
        (2, None, True, "flagged"),
    ]
    verdicts = spark.createDataFrame(
        rows, "edit_id BIGINT, batch_start BIGINT, bot BOOLEAN, verdict STRING"
    )
    new_bits = spark.createDataFrame(
        [(7, 1), (8, 1), (9, 2)], "position BIGINT, set_by BIGINT"
    )
    growing_filter = GrowingFilter(
        BloomFilter.empty(spark, FilterShape.sized_for(10)), new_bits
    )
    with settings(spark, {BROADCAST_BYTES: str(room)}):
        batch_counts = _aggregate_batch_counts(
            verdicts, growing_filter, "edit_id"
        ).select("batch_start", "flagged", "true_positives", "new_bits")
        assert f"{join}Join" in get_physical_plan(batch_counts)
        assert_same_rows(batch_counts, [(0, 1, 0, 2), (5, 0, 1, 2), (None, 1, 0, 1)])
        assert _aggregate_batch_counts(
            verdicts.limit(0), growing_filter, "edit_id"
        ).isEmpty()
