"""Micro-batch readers that pass source batches through, assign line ids on arrival, or read by sort key range."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from editscreen.defaults import BATCH_SECONDS
from editscreen.operators.ordering import (
    RangeBoundaries,
    SortKey,
    Ranking,
    numeric_order,
    at_or_before,
)
from editscreen.session import batch_bytes, clone_session, step_rows
from editscreen.sources import folders
from editscreen.sources.streams import Stream, assign_line_ids
from editscreen.streaming.runs import Run

# By default, a query without a trigger polls for new files every 10 ms.
POLLING_SETTINGS = {"spark.sql.streaming.pollingDelay": "100ms"}

_RANGES, _PLAN_FILE = "ranges", "_plan.json"
# If the first range does not exhaust the budget, each further range multiplies the rows covered by this factor.
_RANGE_GROWTH = 2
# Read ranges directly from the source files unless that would cost more than this many full scans of the file group.
_MAX_SCANS = 4

BatchHandler = Callable[[DataFrame, int], None]
Trigger = dict[str, object]


def get_trigger(stream: Stream) -> Trigger:
    """Return a processing-time trigger for a live stream, or an available-now trigger otherwise."""
    return (
        {"processingTime": f"{BATCH_SECONDS} seconds"}
        if stream.live
        else {"availableNow": True}
    )


def create_batch_reader(
    stream: Stream, run: Run, order: Sequence[str] = ()
) -> BatchReader:
    """Create the reader that suits a stream. ``order`` lists the sort columns the job depends on, if any."""
    if order and stream.backlog:
        return RangeBatchReader(stream, run, order)
    if stream.is_bare_text:
        return TextBatchReader(stream, run)
    # A job with a budget needs the raw rows, since any of them may signal that its final batch is complete.
    return BatchReader(stream.prepared() if stream.rows_needed is None else stream, run)


class BatchReader:
    """Reads a stream in the micro-batches that its source produces."""

    def __init__(self, stream: Stream, run: Run) -> None:
        self.stream, self._run = stream, run

    def start(self, handler: BatchHandler) -> list[StreamingQuery]:
        """Start the query that calls ``handler`` per micro-batch. Return it first, followed by any upstream queries."""
        return [
            self._start(
                self.stream.rows, handler, "checkpoint", get_trigger(self.stream)
            )
        ]

    def read(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the raw rows for a micro-batch."""
        return batch_df

    def prepare(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply the stream's transformations to a micro-batch's raw rows."""
        return self.stream.prepare(raw_df)

    def close(self) -> None:
        """Release temporary resources used by the queries."""

    def _start(
        self,
        df: DataFrame,
        handler: BatchHandler,
        checkpoint_name: str,
        trigger: Trigger,
    ) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(handler).trigger(**trigger)
        return writer.start(checkpointLocation=self._run.path(checkpoint_name))


class TextBatchReader(BatchReader):
    """Reads plain text and assigns sequential line ids across the whole run."""

    def read(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the lines with ids that continue from the previous micro-batch."""
        lines, next_id = assign_line_ids(
            batch_df, self._run.pin("first_line_ids", batch_id, lambda: 0)
        )
        self._run.pin("first_line_ids", batch_id + 1, lambda: next_id)
        return lines


@dataclass(frozen=True)
class _FileGroup:
    """A group of files, split into sort key ranges at the boundaries in ``cuts``.

    Each file is a tuple of path, size in bytes, minimum key and maximum key. The ranges map to consecutive
    micro-batches starting at ``first_batch``. The first ``leading`` ranges are shortened to suit a budget.
    """

    first_batch: int
    files: Sequence[tuple[str, int, SortKey, SortKey]]
    cuts: Sequence[SortKey]
    leading: int

    @property
    def batches(self) -> range:
        return range(self.first_batch, self.first_batch + len(self.cuts) + 1)

    def bounds(self, batch_id: int) -> tuple[SortKey | None, SortKey | None]:
        """Return a range's exclusive lower bound and inclusive upper bound. ``None`` means unbounded."""
        index = batch_id - self.first_batch
        return self.cuts[index - 1] if index else None, (
            self.cuts[index] if index < len(self.cuts) else None
        )

    def files_of(self, batch_id: int) -> dict[str, int]:
        """Map the path of each file that overlaps a range to its size in bytes."""
        lower, upper = self.bounds(batch_id)
        return {
            path: size
            for path, size, min_key, max_key in self.files
            if (lower is None or max_key > lower)
            and (upper is None or min_key <= upper)
        }


class RangeBatchReader(BatchReader):
    """Reads unordered files as one bounded micro-batch per sort key range.

    A planning query watches the source files. It reads only their sort columns, splits each group of new files into
    ranges and writes a manifest of them to the run's folder. The job's query consumes one manifest entry per
    micro-batch, so Spark's offsets track which ranges are complete. Each range is read only from the files that overlap
    it, with its bounds pushed down to the scan. Rows beyond the last range the job consumes are never decoded.

    If most files overlap most ranges, this would scan the same data repeatedly. Such a file group is instead
    transformed once and staged on disk, partitioned by range.
    """

    def __init__(self, stream: Stream, run: Run, order: Sequence[str]) -> None:
        super().__init__(stream, run)
        self._order = order
        self._delivery = None
        self._is_scattered = False
        self._own_lists = folders.OwnedFolders(run.spark)
        self._own_layouts = folders.OwnedFolders(run.spark)

    def start(self, handler: BatchHandler) -> list[StreamingQuery]:
        """Start both queries. On a live stream, each file group is processed before the next one is planned."""
        source_df = self.stream.backlog.deliveries
        trigger = get_trigger(self.stream)
        key_exprs = (
            f"{expr} AS {name}"
            for expr, name in zip(numeric_order(source_df, self._order), self._order)
        )
        keys_df = source_df.selectExpr(
            "_metadata.file_path", "_metadata.file_size", *key_exprs
        )
        folders.make_folder(self._run.spark, self._run.path(_RANGES))
        reader = clone_session(self._run.spark, POLLING_SETTINGS).readStream.option(
            "maxFilesPerTrigger", 1
        )
        manifest_df = reader.text(self._run.path(_RANGES), recursiveFileLookup=True)
        if not self.stream.live:
            self._start(
                keys_df, self._list_ranges, "deliveries", trigger
            ).awaitTermination()
            return [self._start(manifest_df, handler, "checkpoint", trigger)]

        job_query = self._start(
            manifest_df, handler, "checkpoint", {"processingTime": "0 seconds"}
        )

        def plan_ranges_and_wait(batch_df: DataFrame, group_id: int) -> None:
            self._list_ranges(batch_df, group_id)
            job_query.processAllAvailable()

        return [
            job_query,
            self._start(keys_df, plan_ranges_and_wait, "deliveries", trigger),
        ]

    def read(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read a range by batch id, since Spark may deliver manifest entries with equal timestamps in any order."""
        if self._delivery is None or batch_id not in self._delivery.batches:
            self._turn_to(batch_id)
        return self._scan(
            batch_df.sparkSession,
            self._delivery.files_of(batch_id),
            *self._delivery.bounds(batch_id),
        )

    def prepare(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a range's transformed rows.

        If the group's files overlap heavily, its first full-size range triggers staging of all remaining ranges.
        """
        file_group = self._delivery
        prepared_df = self.stream.prepare(raw_df)
        spark = raw_df.sparkSession
        range_index = batch_id - file_group.first_batch
        if not self._is_scattered or range_index < file_group.leading:
            return prepared_df

        def stage_remaining_ranges(temp_path: str) -> None:
            paths, (lower, _) = (
                path for path, *_ in file_group.files
            ), file_group.bounds(batch_id)
            remaining_df = self.stream.prepare(self._scan(spark, paths, lower, None))
            boundaries = RangeBoundaries(file_group.cuts, ["BIGINT"] * len(self._order))
            numbered_df = boundaries.with_range_number(
                remaining_df, "part", numeric_order(remaining_df, self._order)
            )
            numbered_df.hint("rebalance", "part").write.parquet(
                temp_path, partitionBy="part"
            )

        staging_path = self._run.path("laid_out", file_group.first_batch)
        self._own_layouts.write_once(staging_path, stage_remaining_ranges)
        if not folders.exists(spark, f"{staging_path}/part={range_index}"):
            return prepared_df.limit(0)
        return spark.read.schema(prepared_df.schema).parquet(
            f"{staging_path}/part={range_index}"
        )

    def close(self) -> None:
        """Delete any staged data."""
        self._own_layouts.keep_only(set())

    def _scan(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        lower: SortKey | None,
        upper: SortKey | None,
    ) -> DataFrame:
        options = (
            {"basePath": self.stream.backlog.folder}
            if self.stream.backlog.folder
            else {}
        )
        df = (
            spark.read.schema(self.stream.rows.schema)
            .options(**options)
            .parquet(*map(folders.literal_path, paths))
        )
        df = df if lower is None else df.filter(~self._up_to(lower))
        return df if upper is None else df.filter(self._up_to(upper))

    def _up_to(self, key: SortKey) -> Column:
        dtypes = dict(self.stream.rows.dtypes)
        typed_key = (
            timestamp_micros(lit(n)) if dtypes[name] == "timestamp" else n
            for name, n in zip(self._order, key)
        )
        return at_or_before(self._order, tuple(typed_key))

    def _plan_of(self, group_id: int) -> _FileGroup:
        return _FileGroup(
            **folders.read_json_record(
                self._run.spark, f"{self._run.path(_RANGES, group_id)}/{_PLAN_FILE}"
            )
        )

    def _turn_to(self, batch_id: int) -> None:
        """Advance to the file group containing a micro-batch, and clean up earlier manifests and staged data."""
        retained_paths = set()
        for group_id in reversed(self._run.steps_of(_RANGES)):
            self._delivery = file_group = self._plan_of(group_id)
            retained_paths.add(self._run.path(_RANGES, group_id))
            if batch_id in file_group.batches:
                break
        self._own_lists.keep_only(retained_paths)
        self._own_layouts.keep_only(set())
        full_scan_bytes = max(
            batch_bytes(self._run.spark), sum(size for _, size, *_ in file_group.files)
        )
        bytes_per_range = (
            sum(file_group.files_of(i).values())
            for i in file_group.batches[file_group.leading :]
        )
        self._is_scattered = any(
            total > _MAX_SCANS * full_scan_bytes
            for total in accumulate(bytes_per_range)
        )

    def _list_ranges(self, keys_df: DataFrame, group_id: int) -> None:
        spark = self._run.spark
        planned_ids = self._run.steps_of(_RANGES)
        if group_id in planned_ids:
            return
        file_group = self._cut(
            keys_df, self._plan_of(planned_ids[-1]).batches.stop if planned_ids else 0
        )

        def write_manifest(temp_path: str) -> None:
            folders.write_bytes(
                spark,
                f"{temp_path}/{_PLAN_FILE}",
                json.dumps(asdict(file_group)).encode(),
            )
            for batch_id in file_group.batches:
                folders.write_bytes(
                    spark,
                    f"{temp_path}/{batch_id}.json",
                    json.dumps(file_group.bounds(batch_id)).encode(),
                )

        if file_group.files:
            self._own_lists.write_once(
                self._run.path(_RANGES, group_id), write_manifest
            )

    def _cut(self, keys_df: DataFrame, first_batch: int) -> _FileGroup:
        """Plan the ranges of a file group. Like Spark's file source log, the plan has one entry per file."""
        key = array(*self._order)
        spark = self._run.spark
        # Aggregating arrays falls back from codegen, so a single key column is wrapped in an array after aggregation.
        min_max = [
            array(agg(self._order[0])) if len(self._order) == 1 else agg(key)
            for agg in (F.min, F.max)
        ]
        files = (
            keys_df.groupBy("file_path", "file_size")
            .agg(*min_max, F.count("*").alias("rows"))
            .collect()
        )
        num_rows = sum(f.rows for f in files)
        size = sum(f.file_size for f in files)
        keys_df = keys_df.select(*self._order)
        num_ranges = max(
            self.stream.backlog.min_ranges,
            math.ceil(num_rows / step_rows(spark)),
            -(-size // batch_bytes(spark)),
        )
        boundaries, leading_boundaries = (
            RangeBoundaries.even(keys_df, num_rows, num_ranges).keys
            if num_ranges > 1
            else []
        ), []
        if self.stream.rows_needed is not None:
            row_limits = (
                self.stream.rows_needed * _RANGE_GROWTH**power for power in count()
            )
            if ranks := [
                math.ceil(limit)
                for limit in takewhile(
                    lambda limit: limit < num_rows / num_ranges, row_limits
                )
            ]:
                leading_boundaries = sorted(
                    Ranking(keys_df, self._order, num_rows).keys_at(ranks).values()
                )
                boundaries = [
                    *leading_boundaries,
                    *(bound for bound in boundaries if bound > leading_boundaries[-1]),
                ]
        group_max_key = max((tuple(max_key) for *_, max_key, _ in files), default=None)
        boundaries = [bound for bound in boundaries if bound != group_max_key]
        return _FileGroup(
            first_batch,
            [tuple(file[:-1]) for file in files],
            boundaries,
            len(leading_boundaries),
        )
