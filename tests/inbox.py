"""Helpers for feeding test input to streaming jobs."""

import json
import os
from datetime import timedelta
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from editscreen import schemas
from editscreen.sources.streams import folder_stream
from editscreen.streaming.runs import Run
from tests import invented
from tests.support import inject_failure


class Inbox:
    """A streaming source directory where each file written by a test becomes one micro-batch."""

    def __init__(self, spark, base_dir, table_name):
        self.spark, self.table = spark, table_name
        self.folder = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.folder.mkdir()
        self.delivered = 0

    def deliver(self, *batches):
        for rows in batches:
            invented.write_table(
                self.folder / f"{self.delivered}.parquet", self.table, reversed(rows)
            )
            self.date(f"{self.delivered}.parquet")
        return folder_stream(
            self.spark,
            str(self.folder),
            schemas.TABLES[self.table],
            live=False,
            files_per_batch=1,
        )

    def date(self, filename):
        """Give a file a later modification time than all previously delivered files."""
        self.delivered += 1
        os.utime(
            self.folder / filename, (invented.START.timestamp() + self.delivered,) * 2
        )

    def run(self, **options):
        return Run(self.spark, self.output, **options)

    def play_with_crashes(self, job, rows, failure_points=("append", "record")):
        """Run a job over four batches of rows, restarting it after each injected failure and after one clean stop."""
        *initial_batches, last_batch = batched(rows, len(rows) // 4 + 1)
        stream = self.deliver(*initial_batches)
        for method in failure_points:
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job(stream, inject_failure(self.run(), method, call=2))
        job(stream, self.run())
        return job(self.deliver([], last_batch), self.run())


def count_committed_batches(run):
    """Return the number of micro-batches Spark has committed for a run."""
    return len(
        [
            name
            for name in os.listdir(f"{run.path('checkpoint')}/commits")
            if name.isdigit()
        ]
    )


def make_edit_line(line_id, offset_seconds):
    value = json.dumps(
        {"title": "A", "bot": line_id % 2 == 0, "timestamp": line_id * line_id}
    )
    return {
        "line_id": line_id,
        "received_at": invented.START + timedelta(seconds=offset_seconds),
        "value": value,
    }
