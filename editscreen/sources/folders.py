"""Atomic, versioned writes to a shared file system.

Nothing is overwritten. Output is written to a hidden staging path and renamed when complete, so readers never
see partial output. A location that gets replaced, such as a model or an export, holds numbered versions
(``v000001``, ``v000002``, ...) of which the highest is current. Like Spark's own streaming checkpoints,
this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

Writer = Callable[[str], object]

_VERSION_PREFIX = "v"


class CorruptFileError(ValueError):
    """Raised when a file is accessible but its contents differ from what was written."""


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(address: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters, so that readers match only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(address))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the entries named ``<prefix><number>``."""
    pattern = re.compile(f"{re.escape(prefix)}(-?[0-9]+)")
    return sorted(
        int(match[1])
        for match in map(pattern.fullmatch, list_entry_names(spark, folder))
        if match
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, if any. Other matches are not fetched from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def write_once(spark: SparkSession, target: str, writer: Writer) -> bool:
    """Atomically create ``target`` using ``writer``, unless it exists. Return whether this call created it."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path):
        return False
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_path = f"{hadoop_path.getParent().toString()}/{staging_name}"
    writer(staging_path)
    renamed = fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path)
    # If the target folder was created concurrently, the rename moves the staged output inside it.
    if not renamed or exists(spark, f"{target}/{staging_name}"):
        raise OSError(f"could not commit {target}; is another job writing to it?")
    return True


def _version_path(root: str, version: int) -> str:
    return f"{root}/{_VERSION_PREFIX}{version:06d}"


def latest_version_number(spark: SparkSession, root: str) -> int:
    """Return the current version number, or 0 if there are no versions."""
    return max(list_entry_numbers(spark, root, _VERSION_PREFIX), default=0)


def resolve_version(spark: SparkSession, root: str, version: int | None = None) -> str:
    """Return the folder of a version (the current one by default), or ``root`` itself if it is unversioned."""
    if version is None:
        version = latest_version_number(spark, root)
    return _version_path(root, version) if version else root


def get_or_create_version(spark: SparkSession, root: str, force_new: bool) -> str:
    """Return a folder for incremental output: the current version, or a new one if none exists or ``force_new``."""
    latest_version = latest_version_number(spark, root)
    folder = _version_path(
        root, latest_version + 1 if force_new or not latest_version else latest_version
    )
    make_folder(spark, folder)
    return folder


def publish(spark: SparkSession, root: str, writer: Writer) -> str:
    """Publish a new version under ``root``. If ``writer`` fails, the previous version stays current."""
    folder = _version_path(root, latest_version_number(spark, root) + 1)
    if not write_once(spark, folder, writer):
        raise OSError(f"another job published {folder} first")
    return folder


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish a DataFrame as Parquet and return a DataFrame backed by the published files."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish(spark, root, df.write.parquet))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file without launching a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json_record(spark: SparkSession, path: str, record: Any) -> None:
    """Atomically write a small JSON record unless the file exists. Does not launch a Spark job."""
    write_once(
        spark,
        path,
        lambda staging_path: write_bytes(
            spark, staging_path, json.dumps(record).encode() + b"\n"
        ),
    )


def read_json_record(spark: SparkSession, path: str) -> Any:
    """Read a record written by ``write_json_record``. Corruption raises ``ValueError``; a storage outage does not."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with _translate_checksum_errors(path), closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def table_checksum(spark: SparkSession, folder: str) -> int:
    """Checksum the raw bytes of a folder's Parquet files on the executors, without parsing them."""
    with _translate_checksum_errors(folder):
        files_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.parquet")
        return files_df.selectExpr("coalesce(sum(crc32(content) + length), 0)").first()[
            0
        ]


@contextmanager
def _translate_checksum_errors(path: str) -> Iterator[None]:
    """Raise ``CorruptFileError`` for corruption that a checksummed file system reports as an I/O error."""
    try:
        yield
    except Py4JJavaError as error:
        if "org.apache.hadoop.fs.ChecksumException" in str(error):
            raise CorruptFileError(f"{path} fails its checksum") from error
        raise


def change_suffixes(
    spark: SparkSession, staging_path: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files Spark just wrote to a staging folder so that their suffix matches their actual format."""
    fs, _ = _get_fs_and_path(spark, staging_path)
    for name in list_entry_names(spark, staging_path):
        if name.endswith(old_suffix):
            source, target = (
                _get_fs_and_path(spark, f"{staging_path}/{file_name}")[1]
                for file_name in (name, name.removesuffix(old_suffix) + new_suffix)
            )
            if not fs.rename(source, target):
                raise OSError(f"could not rename {name} in {staging_path}")


def concat_part_files(spark: SparkSession, folder: str, target: str) -> None:
    """Stream a folder's part files, in partition order, into a single new file."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    part_names = [
        name for name in list_entry_names(spark, folder) if name.startswith("part-")
    ]
    with closing(fs.create(hadoop_path, False)) as output:
        for name in sorted(part_names, key=lambda name: (len(name), name)):
            part_fs, part_path = _get_fs_and_path(spark, f"{folder}/{name}")
            with closing(part_fs.open(part_path)) as stream:
                stream.transferTo(output)


class OwnedFolders:
    """Track the folders that this instance wrote in the current process, and restrict deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: set[str] = set()

    def write_once(self, target: str, writer: Writer) -> bool:
        """Call the module-level ``write_once`` and track the folder if this call created it."""
        if created := write_once(self._spark, target, writer):
            self._written.add(target)
        return created

    def keep_only(self, retained_folders: set[str]) -> None:
        """Delete all tracked folders except those in ``retained_folders``."""
        for folder in self._written - retained_folders:
            fs, hadoop_path = _get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
        self._written &= retained_folders


def temporary_subfolder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def borrowed_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named subfolder that is deleted when the ``with`` block exits."""
    folder = temporary_subfolder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)
