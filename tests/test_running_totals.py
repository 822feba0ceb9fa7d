"""Tests for running totals over counts that are not yet aggregated per period."""

from editscreen.operators.ordering import with_running_totals
from editscreen.streaming.monitors import read_batch_counts
from editscreen.streaming.runs import Run
from tests.support import assert_same_rows, get_physical_plan


def test_running_totals_scan_input_once_and_count_null_period_first(
    spark, tmp_path, either_scale
):
    run = Run(spark, str(tmp_path / "run"))
    rows = [(None, 100), (-5, 1), (0, 2), (0, 3), (5, None), (86_400, 4)]
    run.append(
        "batches", 0, spark.createDataFrame(rows, "batch_start BIGINT, edits BIGINT")
    )
    periods = read_batch_counts(run, ["edits"])
    running_totals = with_running_totals(periods, "batch_start", {"so_far": "edits"})
    assert_same_rows(
        running_totals, [(-5, 1, 101), (0, 5, 106), (5, 0, 106), (86_400, 4, 110)]
    )
    assert with_running_totals(
        periods.limit(0), "batch_start", {"so_far": "edits"}
    ).isEmpty()
    assert (
        get_physical_plan(running_totals)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
