"""Read and write web pages as Zstandard-compressed WARC archives (``.warc.zst``).

Executors write through Spark's file committer, so a failed or retried task leaves no partial archive.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from editscreen.llm import warc_format
from editscreen.llm.tasks import Batches, bounded_sample, map_batches, split_batches
from editscreen.llm.texts import text_or_empty
from editscreen.operators.skew import join_lookup_table, salted_join
from editscreen.sources import folders
from editscreen.sources.scratch import materialize

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SLICE_BYTES = 4 * 2**20
_DICTIONARY_PAGES = 500
_DICTIONARY_PAGE_CHARS = 8192
_FEWEST_DICTIONARY_PAGES = 32

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Attributes:
        min_revisit_bytes: The minimum payload size at which duplicates are written as revisit records.
        captured_at: The ``WARC-Date`` of every record.
        level: The Zstandard compression level.
        dictionary_bytes: The size of the compression dictionary. It is trained on the first 8,192 characters of
            500 pages. This sampling affects archive size but not content.
        archive_bytes: The rollover threshold. An archive is closed after the record that brings it to this size.
    """

    min_revisit_bytes: int = 0
    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))
    level: int = 3
    dictionary_bytes: int = 2**16
    archive_bytes: int = 32 * 2**20


def write_archives(
    pages: DataFrame, location: str, settings: ArchiveSettings | None = None
) -> str:
    """Publish one WARC record per row of ``page_id``, ``url`` and ``html``, and return the output directory.

    Payloads are deduplicated: the page with the smallest id becomes a ``response`` record and its duplicates become
    ``revisit`` records. The id is stored in the ``WARC-Page-ID`` extension header.

    Null html becomes an empty payload, and long payloads are never truncated. A null or empty url becomes
    ``about:blank``; spaces and control characters in a url are percent-encoded. Null ids sort last. Every row gets a
    unique record id, and a duplicate row is a revisit of its first occurrence. Empty input produces an archive with
    no records. Other columns are ignored.
    """
    spark, settings = pages.sparkSession, settings or ArchiveSettings()
    pages = pages.select("page_id", text_or_empty("url"), text_or_empty("html"))
    dictionary = _train_dictionary(pages, settings)
    keyed = _with_row_key(pages).withColumn("payload_key", sha2("html", 256))
    originals = materialize(
        keyed.where(octet_length("html") >= settings.min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.min("row_key").alias("original_key"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    pages_with_original_key = join_lookup_table(
        keyed, originals, "payload_key", "row_key"
    )

    def compress(batches: Batches) -> Batches:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, compression_dict, write_checksum=True
        )
        rows = (
            page
            for batch in split_batches(batches, "html", _SLICE_BYTES)
            for page in batch.to_pylist()
        )
        compressed = (
            compressor.compress(_serialize_page(settings, **page)) for page in rows
        )
        for frames in _batch_by_size(compressed, len, settings.archive_bytes):
            archive = b"".join(
                [
                    warc_format.build_dictionary_frame(dictionary),
                    *frames,
                    warc_format.LINE_FEED_FRAME,
                ]
            )
            yield pa.record_batch({"archive": [archive]})

    def write(staging_dir: str) -> None:
        archives = map_batches(pages_with_original_key, compress, "archive BINARY")
        archives.select(col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(staging_dir, "none", "\n")
        folders.change_suffixes(spark, staging_dir, ".txt", SUFFIX)

    return folders.publish(spark, location, write)


def _with_row_key(pages: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` that sorts by page id. If there are duplicate ids, materialize a tiebreaker column."""
    if pages.groupBy("page_id").count().where("count > 1").isEmpty():
        numbered = pages.withColumn("number", lit(0))
    else:
        numbered = materialize(
            pages.withColumn("number", monotonically_increasing_id())
        )
    return numbered.selectExpr(
        "* EXCEPT (number)",
        "struct(page_id IS NULL AS no_id, page_id, number) AS row_key",
    )


def _serialize_page(
    settings: ArchiveSettings,
    page_id: Any,
    url: str,
    html: str,
    payload_key: str = "",
    row_key: Any = None,
    original_key: Any = None,
) -> bytes:
    def make_record_id(key: Any) -> str:
        digest = hashlib.sha256(
            f"{settings.captured_at} {key} {payload_key}".encode()
        ).digest()
        return f"<{uuid.UUID(bytes=digest[:16], version=4).urn}>"

    payload = html.encode()
    is_revisit = original_key not in (None, row_key)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(row_key or page_id),
        "WARC-Date": f"{settings.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_key) if is_revisit else None,
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        headers, http.encode() + (b"" if is_revisit else payload)
    )


def _train_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    truncated_pages = pages.withColumn(
        "html", substring("html", 1, _DICTIONARY_PAGE_CHARS)
    )
    sample = bounded_sample(
        truncated_pages, ["page_id", "url"], _DICTIONARY_PAGES
    ).collect()
    # Training fails with too few samples. Pad with empty pages, which still contribute their headers.
    sample += [
        (page_id, "", "") for page_id in range(len(sample), _FEWEST_DICTIONARY_PAGES)
    ]
    records = [_serialize_page(settings, *page) for page in sample]
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8
    ).as_bytes()


def read_archives(
    spark: SparkSession, location: str, stream_threshold_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files at ``location``: a file, a directory or a versioned output.

    Returns ``archive``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``page_id``, ``url``,
    ``payload_digest``, ``headers`` (all headers, keyed by lowercase name), ``http_headers``, ``payload`` and
    ``problem``. Missing headers are null. An empty archive produces no rows.

    Corrupt data never fails the job. It produces a row whose ``problem`` is ``corrupt_frame``, ``too_large`` (a record
    over 1 GiB), ``bad_version``, ``bad_header``, ``bad_length`` or ``bad_digest``. If the rest of the archive is also
    unreadable, ``problem`` is ``not_a_frame``, ``truncated`` or ``bad_dictionary``.

    Args:
        stream_threshold_bytes: Archives above this size are streamed through Arrow's file systems, using the
            executors' credentials. Set it for third-party archives that are too large for a task. Otherwise, Spark's
            reader loads each archive whole, on any file system and up to its 2 GB limit. The output is the same.
    """
    files = spark.read.load(
        folders.resolve_version(spark, location),
        "binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
    )
    is_streamed = (
        lit(False)
        if stream_threshold_bytes is None
        else col("length") > stream_threshold_bytes
    )
    in_memory = files.where(~is_streamed).select("path", "content")
    streamed = files.where(is_streamed).select("path", lit(None).cast("binary"))
    return map_batches(
        in_memory.union(streamed), _read_files, from_arrow_schema(_RECORD_SCHEMA)
    ).selectExpr(
        "archive",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to",
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-payload-digest'] AS payload_digest",
        "headers",
        "http_headers",
        "payload",
        "problem",
    )


def _read_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as stream:
                for records in _batch_by_size(
                    warc_format.read_records(stream), _estimate_row_bytes, _SLICE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive": path, **vars(record)} for record in records],
                        _RECORD_SCHEMA,
                    )


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))
    )
    return io.BufferedReader(file_system.open_input_file(file_path), _SLICE_BYTES)


def _estimate_row_bytes(record: warc_format.Record) -> int:
    return len(record.payload or b"") + 1024


def _batch_by_size(
    items: Iterable[Any], size_of: Callable[[Any], int], target_size: int
) -> Iterator[list[Any]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the response a revisit refers to, or null for other records.

    Include ``payload`` to restore deduplicated pages. The input is scanned more than once, so materialize it first.
    All rows and columns are preserved, except that an existing ``original`` column is replaced. A revisit gets null if
    its response is missing or corrupt. Responses with the same record id are deduplicated arbitrarily. Empty input
    produces empty output.
    """
    is_revisit = col("record_type").eqNullSafe("revisit") & col("refers_to").isNotNull()
    responses = records.where("record_type = 'response' AND problem IS NULL").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    records = records.drop("original")
    resolved = salted_join(
        records.where(is_revisit),
        responses.dropDuplicates(["refers_to"]),
        "refers_to",
        "record_id",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
