"""Near-duplicate detection with SimHash, using Golay-code blocking keys to generate candidate pairs.

Texts are read once and never shuffled. Identical fingerprints are deduplicated before any comparison.
Fingerprints are then joined on their blocking keys and verified by exact Hamming distance. Each task emits only a
spanning forest of its verified edges, so a large cluster does not produce a quadratic number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from editscreen.llm import golay
from editscreen.llm.components import connected_components
from editscreen.llm.tasks import (
    Batches,
    column_ddl,
    map_batches,
    concat_ranges,
    split_batches,
)
from editscreen.llm.texts import text_or_empty
from editscreen.operators.skew import salted_join
from editscreen.session import fits_broadcast
from editscreen.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_SIZE = 4096

_HASH_SEED = 42
_SLICE_BYTES = 4 * 2**20
_PAIR_BATCH_SIZE = 2**19
_BROADCAST_ROW_BYTES = 64
_FEWEST_PER_TASK, _MOST_PER_TASK = 5_000, 250_000


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return the 8-byte big-endian SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED)), 2**16 - 1
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return np.packbits(bit_votes > 0).tobytes()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance`` (0 to 8), and every match is found.
    ``component_id`` is the smallest id in the row's connected component, including its own.

    Null texts and texts without words have fingerprint 0 and match like any other. Texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are matched too, but ``component_id`` is null only if every
    id in the component is null. Empty input gives an empty result. Other columns are ignored.
    """
    fingerprints = _build_fingerprint_table(documents, shingle_words)
    clustered = _with_cluster_id(fingerprints, max_distance, tile_size)
    component_ids = clustered.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(clustered, component_ids, "family", "serial").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` cluster, with all its columns.

    The row with the smallest id is kept, nulls last. Ties between rows with the same id and text break arbitrarily.
    """
    clustered = _with_cluster_id(
        _build_fingerprint_table(documents, shingle_words), max_distance, TILE_SIZE
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    representatives = clustered.groupBy("family").agg(F.min(sort_key).alias("first"))
    duplicate_keys = materialize(
        salted_join(clustered, representatives, "family", "serial")
        .groupBy("doc_id", "text_hash", (sort_key == col("first")).alias("one_stays"))
        .count()
        .filter("count > 1 OR NOT one_stays")
    )
    can_broadcast = fits_broadcast(
        documents.sparkSession, _BROADCAST_ROW_BYTES * duplicate_keys.count()
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
            xxhash64(documents["text"]) == keys["text_hash"]
        )
        return documents.join(
            broadcast(keys) if can_broadcast else keys, condition, how
        )

    unique_docs = join_documents(duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("one_stays")
    if tied_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(tied_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _build_fingerprint_table(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize a table of ``doc_id``, ``text_hash``, ``fingerprint`` and a unique row id, ``serial``."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, got {shingle_words}")

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            digests = b"".join(
                compute_simhash(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            )
            signed = pa.array(np.frombuffer(digests, ">i8").astype(np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", signed)

    texts = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), text_or_empty()
    )
    fingerprints = map_batches(
        texts,
        compute_fingerprints,
        f"{column_ddl(documents, 'doc_id')}, text_hash BIGINT, fingerprint BIGINT",
    )
    return materialize(fingerprints.withColumn("serial", monotonically_increasing_id()))


def _with_cluster_id(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add the cluster id ``family``, the smallest fingerprint in the connected component, and materialize."""
    roots = connected_components(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, tile_size
        )
    )
    with_roots = salted_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "serial",
    )
    return materialize(
        with_roots.withColumn("family", coalesce("root", "fingerprint")).drop("root")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    A key with more than ``tile_size`` fingerprints is hash-partitioned into tiles of about that size. Each pair of
    tiles is compared in its own group, so no match is missed and no task has to hold an entire skewed bucket.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the distance lies between 0 and {golay.MAX_DISTANCE} bits, got {max_distance}"
        )

    def add_blocking_keys(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, keys = golay.fuzzy_keys(
                batch["fingerprint"].to_numpy(), max_distance
            )
            yield pa.record_batch(
                {"key": keys, "fingerprint": batch["fingerprint"].take(row_indices)}
            )

    # Repartition explicitly: each fingerprint expands to many rows, which Spark cannot account for when sizing tasks.
    n_rows = fingerprints.count()
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1 + n_rows // _MOST_PER_TASK, min(n_cores, n_rows // _FEWEST_PER_TASK)
    )
    deduplicated = fingerprints.repartition(n_partitions, "fingerprint").distinct()
    keyed = materialize(
        map_batches(deduplicated, add_blocking_keys, "key BIGINT, fingerprint BIGINT")
    )
    tile_counts = (
        keyed.groupBy("key")
        .count()
        .filter("count > 1")
        .selectExpr("key", f"ceil(count / {tile_size}) AS tiles")
    )
    tile_pairs = (
        salted_join(keyed, tile_counts, "key", "fingerprint")
        .filter("tiles IS NOT NULL")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS met",
        )
        .groupBy("key", least("own", "met"), greatest("own", "met"))
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    return map_batches(
        tile_pairs.select("members"),
        partial(_spanning_forest, max_distance),
        "a BIGINT, b BIGINT",
    )


def _spanning_forest(max_distance: int, batches: Batches) -> Batches:
    """Compare fingerprints within each group and emit an edge from each to the smallest in its per-batch component."""
    for batch in batches:
        members = pc.list_flatten(batch["members"]).to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _generate_candidate_pairs(sizes):
            is_match = (
                np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
                <= max_distance
            )
            roots = _union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _generate_candidate_pairs(
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all within-group pairs as indices into the flattened groups, in batches of bounded size."""
    indices = np.arange(sizes.sum())
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - indices - 1
    for left in np.split(
        indices, np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    ):
        yield np.repeat(left, pair_counts[left]), concat_ranges(
            left + 1, pair_counts[left]
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair with vectorized union-find and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
