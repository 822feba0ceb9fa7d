"""Bloom filters updated online from the feed's bot flags: each edit is probed, then inserted if it is a bot edit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from editscreen.defaults import FP_RATE
from editscreen.functions.signatures import edit_signature
from editscreen.functions.times import batch_start
from editscreen.operators.bloom import XXHASH64, BloomFilter, FilterShape
from editscreen.operators.edits import extract_valid_edits
from editscreen.operators.tallies import counts, sum_aggregates
from editscreen.sources.filter_files import save_filter
from editscreen.sources.streams import Stream
from editscreen.streaming.memory import BloomFilterState
from editscreen.streaming.monitors import read_batch_counts
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import Step, run_in_order
from editscreen.streaming.timed_steps import TimedEditStep
from editscreen.streaming.titles import StreamingTitleStore

GROWTH_COUNT_CONDITIONS = {
    "edits": "true",
    "true_positives": "bot AND hit",
    "missed_bots": "bot AND NOT hit",
    "false_positives": "NOT bot AND hit",
}


def grow_blocklist(events: Stream, run: Run, blocklist: BloomFilter) -> DataFrame:
    """Add every flagged bot's username to a blocklist, and save it to the run's ``blocklist`` folder.

    Returns the filter's pre-insertion detection counts and the number of newly set bits, per 5-second arrival batch.
    """
    filter_state = BloomFilterState(run, blocklist)
    count_columns = [*GROWTH_COUNT_CONDITIONS, "new_bits"]

    def update_filter_and_count(step: Step) -> dict[str, int]:
        previous_filter = filter_state.before(step.number)
        edits = step.keep(
            previous_filter.with_clear_positions(step.edits, "username", "edit_id")
        )
        growing_filter = filter_state.learn(
            step, previous_filter, edits.filter("bot"), "username", "edit_id"
        )
        new_bit_counts = growing_filter.new_bits.groupBy(
            col("set_by").alias("edit_id")
        ).agg(expr("count(*) AS new_bits"))
        probed_edits = (
            growing_filter.probe(edits, "username", "edit_id")
            .drop("username")
            .join(new_bit_counts, "edit_id", "left")
        )
        batch_counts = probed_edits.groupBy("batch_start").agg(
            *counts(GROWTH_COUNT_CONDITIONS), *sum_aggregates(["new_bits"])
        )
        return run.append_counts("batches", step.number, batch_counts, count_columns)

    def process_step(step: Step) -> None:
        run.record(
            step.number,
            (
                update_filter_and_count(step)
                if step.size
                else dict.fromkeys(count_columns, 0)
            ),
            last_key=step.last,
        )

    columns = ("edit_id", "username", "bot", batch_start().alias("batch_start"))
    run_in_order(
        events.transform(lambda df: extract_valid_edits(df).select(*columns)),
        run,
        ["edit_id"],
        process_step,
    )
    save_filter(
        filter_state.latest(run.total("true_positives") + run.total("missed_bots")),
        run.path("blocklist"),
    )
    return read_batch_counts(run, count_columns)


def screen_signatures(
    events: Stream, run: Run, capacity: int, fp_rate: float = FP_RATE
) -> DataFrame:
    """Flag each edit whose signature matches an earlier bot edit, ignoring usernames.

    The filter starts empty and is sized once, for ``capacity`` signatures.
    """
    filter_state = BloomFilterState(
        run,
        BloomFilter.empty(
            run.spark, FilterShape.sized_for(capacity, fp_rate, XXHASH64)
        ),
    )

    def flag_edits(step: Step, timed_edits: DataFrame) -> None:
        signatures = timed_edits.select(
            "edit_id", edit_signature().alias("signature"), "bot"
        )
        previous_filter = filter_state.before(step.number)
        # Key the filter on a hash of the signature, which shuffles an eighth as many bytes.
        keyed_edits = step.keep(signatures.withColumn("key", xxhash64("signature")))
        growing_filter = filter_state.learn(
            step, previous_filter, keyed_edits.filter("bot"), "key", "edit_id"
        )
        run.append(
            "marks",
            step.number,
            growing_filter.probe(keyed_edits, "key", "edit_id").select(
                *signatures.columns, "hit"
            ),
        )

    columns = ("edit_id", "title", "timestamp", "bot", "keyword_bits", "edit_size")
    edits = events.transform(lambda df: extract_valid_edits(df).select(*columns))
    with StreamingTitleStore(run, ["edit_id"]) as title_store:
        run_in_order(
            edits, run, ["edit_id"], TimedEditStep(run, title_store, flag_edits)
        )
    return run.read(
        "marks", "edit_id BIGINT, signature STRING, bot BOOLEAN, hit BOOLEAN"
    )
