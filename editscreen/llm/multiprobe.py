"""Approximate maximum inner product search with multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

An extra component maps all vectors onto a sphere, where maximizing the inner product is equivalent to minimizing
the distance. Each hash table quantizes a few Gaussian projections into fixed-width buckets. A query probes its own
bucket and the adjacent buckets across its nearest boundaries, most promising first. Candidates from all tables are
merged and ranked by their exact inner product.

Each row belongs to one shard, along with rows of similar direction. Probes are joined to a bucket-to-shard lookup
table, so a query is routed only to shards that have candidates, and a large bucket is searched by many tasks.

Every row is indexed. Only the bucket width is tuned, using the true neighbours of a bounded sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
)

from editscreen.defaults import SEED
from editscreen.llm.tasks import (
    Batches,
    to_matrix,
    bounded_sample,
    to_list_column,
    map_batches,
    concat_ranges,
)
from editscreen.llm.vectors import (
    CELL_BYTES,
    Matches,
    VectorTable,
    merge_top_k,
    search_routed,
)
from editscreen.operators.ordering import MAX_RANGES, RangeBoundaries
from editscreen.operators.skew import salted_join
from editscreen.sources.scratch import materialize
from editscreen.sources.tables import repartition_if_needed

_log = logging.getLogger(__name__)

_NARROWEST, _WIDEST = 2.0**-8, 2.0**8
_VECTOR_BATCH_SIZE = 256
_ORIENTATION_BITS = 62


@dataclass(frozen=True)
class ProbeSettings:
    """Settings that control index size and search cost.

    Attributes:
        tables: The number of hash tables.
        projections: The number of projections combined into each table's bucket key.
        probes: The number of buckets that a query probes in each table.
        target_recall: The recall on the sampled queries that the bucket width is tuned to reach.
        sample_queries: The number of queries whose true neighbours are computed by brute force for tuning.
    """

    tables: int = 32
    projections: int = 12
    probes: int = 32
    target_recall: float = 0.97
    sample_queries: int = 100
    cell_bytes: int = CELL_BYTES
    seed: int = SEED


@dataclass(frozen=True)
class HashTables:
    """The hash functions of all tables, for vectors with a norm of at most ``radius``."""

    directions: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    radius: float
    width: float = 1.0

    @classmethod
    def draw(cls, dimension: int, radius: float, settings: ProbeSettings) -> HashTables:
        """Sample hash functions. A bucket key sums the quantized projections, weighted by random 64-bit ``mixers``."""
        rng = np.random.default_rng(settings.seed)
        shape = (settings.tables, settings.projections)
        directions = rng.standard_normal((dimension + 1, *shape))
        # The integer part of a shift only prevents buckets near the origin from colliding across tables.
        shifts = rng.uniform(0, 1024, shape)
        return cls(directions, shifts, rng.integers(-(2**63), 2**63, shape), radius)

    def buckets(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        extra_component = np.sqrt(np.maximum(0, 1 - (norms / self.radius) ** 2))
        return self._keys(self._positions(vectors / self.radius, extra_component))

    def orientations(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Pack the signs of each vector's first projections into an integer. Similar vectors share leading bits."""
        planes = self.directions[:-1].reshape(vectors.shape[1], -1)[
            :, :_ORIENTATION_BITS
        ]
        return (vectors / norms[:, None] @ planes > 0) @ (
            1 << np.arange(planes.shape[1])
        )

    def probe_sequences(
        self, queries: np.ndarray, norms: np.ndarray, probes: int
    ) -> np.ndarray:
        """Return the ``probes`` buckets most likely to contain a neighbour for each query and table, best first.

        The cost of probing an adjacent bucket is the squared distance to its boundary, and a lower total cost means
        a higher hit probability. Costs are additive, so pruning to the lowest-cost combinations after each
        projection is exact.
        """
        positions = self._positions(queries / norms[:, None], np.zeros(len(queries)))
        keys = self._keys(positions)[..., None]
        costs = np.zeros(keys.shape)
        for fraction, multiplier in zip(
            np.moveaxis(positions % 1, 2, 0)[..., None], self.mixers.T[..., None]
        ):
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=2)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=2
            )
            top_indices = np.argsort(costs, axis=2, kind="stable")[..., :probes]
            keys = np.take_along_axis(keys, top_indices, 2)
            costs = np.take_along_axis(costs, top_indices, 2)
        return keys

    def _positions(self, scaled: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(np.column_stack([scaled, extra_component]), self.directions, 1)
            / self.width
            + self.shifts
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.mixers).sum(axis=2)


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ProbeSettings = ProbeSettings(),
    *,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` matches by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id`` and the exact
    ``score``. Ties go to the smaller id. A query with fewer than ``k`` candidates is retried with wider buckets, so
    it returns fewer matches only if no more rows are available.

    Null ids and null, zero or empty vectors are excluded, as are vectors with a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id. If either input is empty, so is the result.
    Other columns are ignored.
    """
    table, pending = (
        VectorTable.of(df, "DOUBLE", keep_zero=False) for df in (vectors, queries)
    )
    rows = table.padded(table.dimension)
    query_df = pending.padded(table.dimension)
    lsh = HashTables.draw(table.dimension, table.longest or 1.0, settings)
    sample = bounded_sample(
        query_df, ["vec_id"], settings.sample_queries, pending.count
    ).toArrow()
    lsh = tune_bucket_width(
        lsh, sample, compute_ground_truth(rows, sample, k, skip_own_id), settings
    )

    self_rows = table.rows.select("vec_id", lit(int(skip_own_id)).alias("skipped"))
    expected = least(lit(k), table.count - coalesce("skipped", lit(0)))
    query_df = materialize(
        query_df.join(self_rows, "vec_id", "left").select(
            *query_df.columns, expected.alias("due")
        )
    )
    pending = replace(pending, rows=query_df)
    result = None
    sharded = _assign_shards(table, lsh, settings)
    while True:
        matches = materialize(
            merge_top_k(
                _search_shards(sharded, pending.rows, lsh, k, skip_own_id, settings), k
            )
        )
        counts = matches.groupBy(col("query_id").alias("vec_id")).count()
        retry_df = materialize(
            pending.rows.join(counts, "vec_id", "left")
            .where("coalesce(count, 0) < due")
            .drop("count")
        )
        pending = replace(pending, rows=retry_df, count=retry_df.count())
        if pending.count:
            matches = matches.join(
                retry_df.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
            )
        result = matches if result is None else result.union(matches)
        if not pending.count:
            return result
        lsh = replace(lsh, width=4 * lsh.width)


def compute_ground_truth(
    rows: DataFrame, sample: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Find each sampled query's exact top ``k`` rows by brute force. The ``query`` column indexes into ``sample``."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            ids = batch["vec_id"].to_numpy()
            matrix = to_matrix(batch["embedding"])
            for query_index, query in enumerate(sample.to_pylist()):
                candidates = np.flatnonzero(
                    (ids != query["vec_id"]) | (not skip_own_id)
                )
                scores = np.einsum("ij,j->i", matrix, query["embedding"])[candidates]
                top_indices = _highest(scores, k)
                columns = [
                    np.full(len(top_indices), query_index),
                    ids[candidates[top_indices]],
                    scores[top_indices],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    matches = merge_top_k(
        map_batches(
            rows, score_batches, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        ),
        k,
    )
    return rows.join(
        broadcast(matches.selectExpr("query_id AS query", "vec_id")), "vec_id"
    ).toArrow()


def tune_bucket_width(
    lsh: HashTables, sample: pa.Table, neighbours: pa.Table, settings: ProbeSettings
) -> HashTables:
    """Return the hash tables with approximately the smallest bucket width that reaches the target recall."""
    if not len(neighbours):
        return replace(lsh, width=_WIDEST)

    def recall(candidate: HashTables) -> float:
        probed = candidate.probe_sequences(
            to_matrix(sample["embedding"]), sample["length"].to_numpy(), settings.probes
        )
        neighbour_buckets = candidate.buckets(
            to_matrix(neighbours["embedding"]), neighbours["length"].to_numpy()
        )
        return (
            (probed[neighbours["query"].to_numpy()] == neighbour_buckets[..., None])
            .any(axis=(1, 2))
            .mean()
        )

    low, high = _NARROWEST, _WIDEST
    while high > 1.02 * low:
        mid = math.sqrt(low * high)
        if recall(replace(lsh, width=mid)) >= settings.target_recall:
            high = mid
        else:
            low = mid
    tuned = replace(lsh, width=high)
    _log.info(
        "slots of width %.3g find %.3f of %d sampled true neighbours",
        high,
        recall(tuned),
        len(neighbours),
    )
    return tuned


def _assign_shards(
    table: VectorTable, lsh: HashTables, settings: ProbeSettings
) -> DataFrame:
    """Add a ``shard`` column by splitting the rows into equal-sized ranges, ordered by orientation and then id."""
    num_shards = max(
        1,
        math.ceil(
            table.count * 8 * (table.dimension + settings.tables) / settings.cell_bytes
        ),
    )
    rows = table.padded(table.dimension)
    shards_per_range = math.ceil(num_shards / MAX_RANGES)
    if num_shards == 1:
        return rows.withColumn("shard", lit(0))
    oriented = _with_bucket_keys(rows, lsh.orientations).selectExpr(
        *rows.columns, "keys[0] AS orientation"
    )
    bounds = RangeBoundaries.even(
        oriented.select("orientation", "vec_id"),
        table.count,
        min(num_shards, MAX_RANGES),
    )
    sharded = bounds.with_range_number(
        oriented, "shard", ["orientation", "vec_id"]
    ).drop("orientation")
    return sharded.withColumn(
        "shard",
        col("shard") * shards_per_range + pmod(F.hash("vec_id"), shards_per_range),
    )


def route_probes(index: DataFrame, probing: DataFrame) -> DataFrame:
    """Return one row per query (``vec_id``) and candidate ``shard``, with the query's matched bucket ``keys``."""
    shard_buckets = index.select("shard", explode("keys").alias("bucket")).distinct()
    shard_lookup = shard_buckets.groupBy("bucket").agg(
        collect_list("shard").alias("shards")
    )
    probes = materialize(probing.select("vec_id", explode("keys").alias("bucket")))
    hits = salted_join(probes, shard_lookup, "bucket", "vec_id").where(
        "shards IS NOT NULL"
    )
    per_query = hits.groupBy("vec_id").agg(
        collect_list("bucket").alias("keys"),
        array_distinct(flatten(collect_set("shards"))).alias("shards"),
    )
    return per_query.select("vec_id", "keys", explode("shards").alias("shard"))


def _search_shards(
    sharded: DataFrame,
    queries: DataFrame,
    lsh: HashTables,
    k: int,
    skip_own_id: bool,
    settings: ProbeSettings,
) -> DataFrame:
    index = _with_bucket_keys(sharded, lsh.buckets)
    probe_df = _with_bucket_keys(
        repartition_if_needed(queries),
        partial(lsh.probe_sequences, probes=settings.probes),
    )
    routes = materialize(route_probes(index, probe_df))
    queries_per_block = max(
        1,
        settings.cell_bytes
        // (8 * (len(lsh.directions) + settings.tables * settings.probes)),
    )
    block_counts = routes.groupBy("shard").agg(
        expr(f"ceil(count(*) / {queries_per_block}) AS blocks")
    )
    routed_queries = routes.join(queries.select("vec_id", "embedding"), "vec_id")
    return search_routed(
        routed_queries,
        index.drop("length"),
        block_counts,
        partial(_search_cell, k, skip_own_id),
    )


def _with_bucket_keys(
    vectors: DataFrame, key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                sub_batch = batch.slice(start, _VECTOR_BATCH_SIZE)
                keys = key_fn(
                    to_matrix(sub_batch["embedding"]), sub_batch["length"].to_numpy()
                )
                yield sub_batch.append_column(
                    "keys", to_list_column(keys.reshape(len(sub_batch), -1))
                )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return map_batches(vectors, add_keys, f"{input_schema}, keys ARRAY<BIGINT>")


def _search_cell(
    k: int, skip_own_id: bool, queries: pa.Table, rows: pa.Table
) -> Matches:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["embedding"])
    buckets = to_matrix(rows["keys"])
    bucket_order = np.argsort(buckets, axis=None)
    keys, starts, sizes = np.unique(
        buckets.ravel()[bucket_order], return_index=True, return_counts=True
    )
    bucket_lookup = pd.Index(keys)
    row_indices = bucket_order // buckets.shape[1]

    matches = []
    query_columns = (
        queries["vec_id"].to_numpy(),
        to_matrix(queries["embedding"]),
        queries["keys"].to_numpy(),
    )
    for query_id, query, probes in zip(*query_columns):
        bucket_indices = bucket_lookup.get_indexer(probes)
        bucket_indices = bucket_indices[bucket_indices >= 0]
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            row_indices[concat_ranges(starts[bucket_indices], sizes[bucket_indices])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        if skip_own_id:
            candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum rounds every row the same way, so duplicate vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        top_indices = _highest(scores, k)
        matches.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(~(scores < threshold))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
