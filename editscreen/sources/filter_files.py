"""Save and load Bloom filters as JSON documents with ``size``, ``hash_count``, ``fp_rate`` and a 0/1 ``bit_array``.

A filter of any size is saved as a single document, ``filter.json``, with a fifth field, ``hash_family``, only when that
is not MurmurHash3. Executors serialize it in ordered chunks, which are concatenated as a byte stream. Stored alongside
it are the word table as Parquet, from which the library reloads the filter in parallel, and a summary with the
insertion count. No task has to hold a whole filter in memory.

A filter is valid (``sound``) if its size and hash count are positive and it has exactly one entry, 0 or 1, per bit.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from editscreen import schemas
from editscreen.defaults import DEPLOYED_FILTER
from editscreen.operators.bloom import (
    HASH_FAMILIES,
    MURMUR3,
    WORD_BITS,
    WORDS_SCHEMA,
    BloomFilter,
    FilterShape,
    merge_words,
    pack_words,
)
from editscreen.operators.filter_bank import FilterBank
from editscreen.sources import folders
from editscreen.sources.scratch import scoped_temporary_folder

WORDS_PER_PIECE = 2**18
WORD_TABLE = "_table/words"

_DOCUMENT_FILE = "filter.json"
_SUMMARY_FILE = "_table/summary.json"
_DOCUMENT_SCHEMA = f"{schemas.FILTER_FILE}, hash_family STRING"
_SHAPE_COLUMNS = ("size", "hash_count", "fp_rate", "hash_family")


class InvalidFilterError(ValueError):
    """Raised when a filter is missing or corrupt. Screening with it would block the wrong accounts."""


def filter_writer(bloom: BloomFilter) -> folders.Writer:
    """Return a function that writes a filter's JSON document, word table and summary to a new folder."""
    spark = bloom.words.sparkSession
    shape = bloom.shape

    def write(folder: str) -> None:
        bloom.words.write.parquet(f"{folder}/{WORD_TABLE}")
        observation = Observation()
        document_path = f"{folder}/{_DOCUMENT_FILE}"
        words = _dense_words(load_filter_unchecked(spark, folder, shape)).observe(
            observation, expr("sum(bit_count(bits)) AS n")
        )
        with scoped_temporary_folder(spark) as parts_folder:
            _to_json_fragments(words, shape).write.mode("append").option(
                "maxRecordsPerFile", 0
            ).text(parts_folder, "none", " ")
            folders.concat_part_files(spark, parts_folder, document_path)
        summary = {
            "shape": asdict(shape),
            "set_bits": observation.get["n"],
            "bytes": folders.size(spark, document_path),
        }
        folders.write_json_record(
            spark,
            f"{folder}/{_SUMMARY_FILE}",
            {**summary, "insertions": bloom.count_insertions()},
        )

    return write


def load_filter_unchecked(
    spark: SparkSession, folder: str, shape: FilterShape
) -> BloomFilter:
    """Load a filter of known shape written by ``filter_writer``, skipping validation."""
    return BloomFilter(
        shape, spark.read.schema(WORDS_SCHEMA).parquet(f"{folder}/{WORD_TABLE}")
    )


def save_filter(bloom: BloomFilter, root: str) -> BloomFilter:
    """Publish a filter as the new version at ``root`` and return it backed by the saved files."""
    spark = bloom.words.sparkSession
    saved_filter = load_filter_unchecked(
        spark, folders.publish(spark, root, filter_writer(bloom)), bloom.shape
    )
    return saved_filter.with_insertions(bloom.count_insertions())


def load_filter(spark: SparkSession, path: str) -> BloomFilter:
    """Load a published filter or a standalone, possibly pretty-printed, filter file. Raise if it is invalid."""
    folder = folders.resolve_version(spark, path)
    if not folders.exists(spark, f"{folder}/{_SUMMARY_FILE}"):
        documents = spark.read.schema(_DOCUMENT_SCHEMA).json(folder, multiLine=True)
        return _parse_valid_filter(documents.fillna({"hash_family": MURMUR3}), path)
    summary = folders.read_json_record(spark, f"{folder}/{_SUMMARY_FILE}")
    if not folders.exists(spark, f"{folder}/{WORD_TABLE}"):
        raise InvalidFilterError(f"the filter {path!r} has lost its words")
    bloom = load_filter_unchecked(spark, folder, FilterShape(**summary["shape"]))
    actual_stats = (
        folders.size(spark, f"{folder}/{_DOCUMENT_FILE}"),
        bloom.count_set_bits(),
    )
    if (
        actual_stats != (summary["bytes"], summary["set_bits"])
        or min(bloom.shape.size, bloom.shape.hash_count) < 1
    ):
        raise InvalidFilterError(f"the filter {path!r} is damaged")
    return bloom.with_insertions(summary.get("insertions"))


def describe_saved_filter(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with a saved filter's shape, insertion count, set bits and expected false positive rate.

    Only the saved files are used. A standalone filter file has no insertion count, so its count and rate are null.
    """
    bloom = load_filter(spark, path)
    return bloom.words.select(
        lit(bloom.shape.size).cast("bigint").alias("size"),
        lit(bloom.shape.hash_count).alias("hash_count"),
        lit(bloom.count_insertions()).cast("bigint").alias("insertions"),
        expr("coalesce(sum(bit_count(bits)), 0) AS set_bits"),
        lit(bloom.expected_fp_rate()).cast("double").alias("expected_fp_rate"),
    )


def get_stored_filter(
    filters_df: DataFrame, name: str = DEPLOYED_FILTER
) -> BloomFilter:
    """Look up a filter by name in a table of stored filters. Raise if it is missing or invalid."""
    return _parse_valid_filter(
        _as_documents(filters_df.filter(col("filter_name") == name)), name
    )


def sound_filters(filters_df: DataFrame) -> FilterBank:
    """Return all valid filters in a table of stored filters. Only names and shapes are collected to the driver."""
    documents = _as_documents(filters_df)
    valid_rows = _validate_documents(documents, "filter_name").filter("sound").collect()
    shapes = {row.filter_name: _shape_from_row(row) for row in sorted(valid_rows)}
    return FilterBank(
        shapes,
        _documents_to_words(
            documents.filter(col("filter_name").isin(list(shapes))), "filter_name"
        ),
    )


def export_filter_table(filters_df: DataFrame, root: str) -> None:
    """Publish a table of stored filters as one JSON file per filter, including invalid ones."""
    folders.publish(
        filters_df.sparkSession,
        root,
        filters_df.write.option("maxRecordsPerFile", 1).json,
    )


def import_filter_table(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of filter files. Unnamed filters and malformed JSON files use the file name as ``filter_name``."""
    filters_df = spark.read.schema(schemas.STORED_FILTERS).json(
        folders.resolve_version(spark, root), multiLine=True
    )
    return filters_df.withColumn(
        "filter_name", coalesce("filter_name", "_metadata.file_name")
    )


def filter_health(filters_df: DataFrame) -> DataFrame:
    """Report whether each stored filter is valid and, if so, its set bit count and current false positive rate."""
    return _validate_documents(_as_documents(filters_df), "filter_name").selectExpr(
        "filter_name",
        "size",
        "hash_count",
        "fp_rate",
        "sound",
        "if(sound, set_bits, NULL) AS set_bits",
        "if(sound, pow(set_bits / size, hash_count), NULL) AS current_fp_rate",
    )


def _as_documents(filters_df: DataFrame) -> DataFrame:
    return filters_df.selectExpr("*", f"'{MURMUR3}' AS hash_family")


def _dense_words(bloom: BloomFilter) -> DataFrame:
    """Return all words in order, including all-zero words, with one chunk of the document per partition."""
    word_count = bloom.shape.word_count
    num_chunks = -(-word_count // WORDS_PER_PIECE)
    zeros_df = bloom.words.sparkSession.range(0, word_count, 1, num_chunks).selectExpr(
        "id AS word_index", "0L AS bits"
    )
    chunked_df = bloom.words.unionByName(zeros_df).withColumn(
        "piece", expr(f"int(word_index DIV {WORDS_PER_PIECE})")
    )
    return (
        merge_words(chunked_df, "piece")
        .repartitionById(num_chunks, "piece")
        .sortWithinPartitions("word_index")
    )


def _to_json_fragments(words: DataFrame, shape: FilterShape) -> DataFrame:
    """Serialize each word as a JSON fragment. The first fragment also opens the document and the last closes it."""
    fields = {name: value for name, value in asdict(shape).items() if value != MURMUR3}
    json_header = lit(json.dumps({**fields, "bit_array": []}).removesuffix("]}"))
    bit_count = f"int(least({WORD_BITS}, {shape.size}L - word_index * {WORD_BITS}))"
    digits = f"left(reverse(lpad(bin(bits), {WORD_BITS}, '0')), {bit_count})"
    entries = expr(f"substr(replace(replace({digits}, '0', ',0'), '1', ',1'), 2)")
    prefix = when(col("word_index") == 0, json_header).otherwise(",")
    return words.select(
        concat_ws(
            "", prefix, entries, when(col("word_index") == shape.word_count - 1, "]}")
        )
    )


def _validate_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each document's shape, validity flag (``sound``) and ``set_bits`` count."""
    nonzero_count, non_one_count = (
        f"array_size(array_remove(bit_array, {bit}))" for bit in (0, 1)
    )
    is_known_family = f"hash_family IN ({', '.join(map(repr, HASH_FAMILIES))})"
    is_valid = (
        f"size > 0 AND hash_count > 0 AND fp_rate IS NOT NULL AND {is_known_family}"
        f" AND array_size(bit_array) = size AND bigint({nonzero_count}) + {non_one_count} = size"
    )
    validation_exprs = (
        f"coalesce({is_valid}, false) AS sound",
        f"bigint({nonzero_count}) AS set_bits",
    )
    return documents.selectExpr(*passthrough_cols, *_SHAPE_COLUMNS, *validation_exprs)


def _parse_valid_filter(documents: DataFrame, name: str) -> BloomFilter:
    rows = _validate_documents(documents).take(2)
    if len(rows) != 1 or not rows[0].sound:
        raise InvalidFilterError(
            f"the filter {name!r} is {'damaged' if rows else 'missing'}"
        )
    return BloomFilter(_shape_from_row(rows[0]), _documents_to_words(documents))


def _shape_from_row(row: Row) -> FilterShape:
    return FilterShape(*(row[column] for column in _SHAPE_COLUMNS))


def _documents_to_words(documents: DataFrame, *group_cols: str) -> DataFrame:
    bits_df = documents.selectExpr(
        *group_cols, "posexplode(bit_array) AS (offset, entry)"
    )
    return pack_words(
        bits_df.filter("entry = 1").selectExpr(
            *group_cols, "bigint(offset) AS position"
        ),
        *group_cols,
    )
