"""Exact top-k inner product search with upper-bound pruning (based on Li et al., 2017).

Vectors are scanned by descending norm, and each query tracks a threshold (``floor``): its k-th best score so far.

* A query terminates early once its norm times the next vector's norm is below its threshold. This also prunes whole
  shards, since shards are range-partitioned by norm and the first shard gives every query an initial threshold.
* Rotating by the right singular vectors concentrates the energy in the leading components. Their partial inner
  product, plus the product of the two residual norms, is a Cauchy-Schwarz upper bound. Only pairs whose bound reaches
  the threshold are scored exactly, using the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, sequence, when
from pyspark.sql.types import IntegralType

from editscreen.llm.tasks import Batches, to_matrix, map_batches
from editscreen.llm.vectors import (
    CELL_BYTES,
    Matches,
    VectorTable,
    top_k_per_query,
    query_block_count,
    merge_top_k,
    search_cells,
)
from editscreen.operators.ordering import MAX_RANGES, RangeBoundaries
from editscreen.operators.skew import HIGHEST_ID
from editscreen.sources.scratch import materialize

# Bounds are relaxed by this fraction of the largest possible product, which far exceeds their rounding error.
_FLOAT_TOLERANCE = 1e-9
_QUERIES_AT_ONCE = 512
_ROWS_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 2**20


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    head_energy: float = 0.8,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``. If both hold integers, scores are exact 64-bit integers and
    an overflow fails the job. Otherwise scores are doubles. Ties are broken by the smaller id.

    Null ids, null vectors and vectors with a null or non-finite component are dropped. Zero and empty vectors are
    kept, and vectors with fewer dimensions are zero-padded. Rows are deduplicated by id. If either input is empty,
    the result is empty. Other columns are ignored.

    Args:
        skip_own_id: Whether to exclude the row with the same id as the query.
        head_energy: Fraction of the total squared singular values covered by the leading components. Like
            ``cell_bytes``, it affects performance but not the result.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    score_type = "BIGINT" if is_integral else "DOUBLE"
    vector_table, query_table = (
        VectorTable.of(df, score_type, keep_zero=True) for df in (vectors, queries)
    )
    vector_bytes = 8 * vector_table.dimension + 32
    bands = _NormBands.of(
        vector_table, math.ceil(max(vector_table.count, 1) * vector_bytes / cell_bytes)
    )
    rows, queries = bands.with_shard(
        vector_table.padded(vector_table.dimension)
    ), query_table.padded(vector_table.dimension)
    scan = partial(
        _scan_cell, _SvdRotation.of(vector_table, head_energy), k, skip_own_id
    )

    def search_shards(query_df: DataFrame, min_shard: int, max_shard: int) -> DataFrame:
        num_blocks = query_block_count(
            query_table, vector_bytes, max_shard - min_shard + 1, cell_bytes
        )
        query_df = query_df.withColumn("shards", sequence(lit(min_shard), "last_shard"))
        return search_cells(
            query_df,
            rows.filter(col("shard").between(min_shard, max_shard)),
            num_blocks,
            scan,
            score_type,
        )

    initial_matches = materialize(
        search_shards(
            queries.withColumns({"floor": lit(-math.inf), "last_shard": lit(0)}), 0, 0
        )
    )
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score").cast("double")).alias("floor")
    )
    with_thresholds = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )
    active_queries = materialize(
        bands.with_last_shard(with_thresholds).filter("last_shard > 0")
    )
    last_shard = active_queries.agg(F.max("last_shard")).first()[0]
    return merge_top_k(
        (
            initial_matches.union(search_shards(active_queries, 1, last_shard))
            if last_shard
            else initial_matches
        ),
        k,
    )


@dataclass(frozen=True)
class _NormBands:
    """Range partitions (bands) by descending norm, each hash-partitioned into ``spread`` shards."""

    cuts: RangeBoundaries
    spread: int

    @classmethod
    def of(cls, table: VectorTable, num_shards: int) -> _NormBands:
        sort_keys = table.rows.selectExpr("-length AS shortness", "vec_id")
        return cls(
            RangeBoundaries.even(sort_keys, table.count, min(num_shards, MAX_RANGES)),
            math.ceil(num_shards / MAX_RANGES),
        )

    def with_shard(self, rows: DataFrame) -> DataFrame:
        banded = self.cuts.with_range_number(rows, "band", ["-length", "vec_id"])
        return banded.withColumn(
            "shard", col("band") * self.spread + pmod(F.hash("vec_id"), self.spread)
        )

    def with_last_shard(self, queries: DataFrame) -> DataFrame:
        """Add ``last_shard``, the last shard whose norms are large enough to reach each query's threshold."""
        min_norm_expr = f"if(floor > 0, floor / length * {1 - _FLOAT_TOLERANCE}D, 0D)"
        banded = self.cuts.with_range_number(
            queries, "band", [f"-{min_norm_expr}", f"{HIGHEST_ID}L"]
        )
        return banded.withColumn("last_shard", (col("band") + 1) * self.spread - 1)


@dataclass(frozen=True)
class _SvdRotation:
    """The table's right singular vectors, by descending singular value, and the number of leading components to use."""

    basis: np.ndarray
    head: int

    @classmethod
    def of(cls, table: VectorTable, head_energy: float) -> _SvdRotation:
        dimension = table.dimension
        scale = table.longest or 1.0

        def compute_partial_gram(batches: Batches) -> Batches:
            partial_gram = np.zeros((dimension, dimension))
            for batch in batches:
                matrix = to_matrix(batch["embedding"]) / scale
                partial_gram += matrix.T @ matrix
            yield pa.record_batch(
                {"entry": np.arange(partial_gram.size), "product": partial_gram.ravel()}
            )

        partial_grams = map_batches(
            table.padded(dimension).select("embedding"),
            compute_partial_gram,
            "entry BIGINT, product DOUBLE",
        )
        flat_indices, sums = (
            partial_grams.groupBy("entry").sum("product").toArrow().columns
        )
        gram = np.bincount(
            flat_indices.to_numpy(), sums.to_numpy(), dimension**2
        ).reshape(dimension, dimension)
        basis, energies, _ = np.linalg.svd(gram)
        return cls(
            basis,
            1 + int(np.searchsorted(np.cumsum(energies), head_energy * energies.sum())),
        )

    def summarise(self, matrix: np.ndarray) -> np.ndarray:
        """Return each vector's leading rotated components and residual norm.

        The inner product of two summaries is an upper bound on that of the original vectors.
        """
        rotated = matrix @ self.basis
        return np.column_stack(
            [rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)]
        )


class _CellVectors:
    """A cell's query or candidate vectors, with their ids, norms and summaries."""

    def __init__(self, table: pa.Table, rotation: _SvdRotation) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.vectors = to_matrix(table["embedding"])
        self.summaries = rotation.summarise(self.vectors)


def _scan_cell(
    rotation: _SvdRotation, k: int, skip_own_id: bool, queries: pa.Table, rows: pa.Table
) -> Matches:
    sorted_rows = _CellVectors(
        rows.sort_by([("length", "descending"), ("vec_id", "ascending")]), rotation
    )
    query_batches = (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    )
    matches = [
        _scan(
            _CellVectors(batch, rotation),
            batch["floor"].to_numpy(),
            sorted_rows,
            k,
            skip_own_id,
        )
        for batch in query_batches
    ]
    return tuple(map(np.concatenate, zip(*matches)))


def _scan(
    queries: _CellVectors,
    thresholds: np.ndarray,
    rows: _CellVectors,
    k: int,
    skip_own_id: bool,
) -> Matches:
    """Scan the rows for each query's top k. Batches start small so that thresholds are set before the large ones."""
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, rows.vectors.dtype),
    )
    thresholds = thresholds.copy()
    start = 0
    batch_size = k + 1
    while start < len(rows.ids):
        norm_bounds = queries.lengths * rows.lengths[start]
        relaxed_thresholds = thresholds - _FLOAT_TOLERANCE * norm_bounds
        active_idx = np.flatnonzero(norm_bounds >= relaxed_thresholds)
        if not len(active_idx):
            break
        upper_bounds = (
            queries.summaries[active_idx] @ rows.summaries[start : start + batch_size].T
        )
        query_idx, row_idx = np.nonzero(
            upper_bounds >= relaxed_thresholds[active_idx, None]
        )
        query_idx = active_idx[query_idx]
        row_idx = start + row_idx
        if skip_own_id:
            ids_differ = queries.ids[query_idx] != rows.ids[row_idx]
            query_idx = query_idx[ids_differ]
            row_idx = row_idx[ids_differ]
        scores = _products(
            queries.vectors,
            query_idx,
            rows.vectors,
            row_idx,
            may_overflow=norm_bounds.max() >= 2.0**62,
        )
        meets_threshold = scores >= thresholds[query_idx]
        new_matches = (
            query_idx[meets_threshold],
            rows.ids[row_idx[meets_threshold]],
            scores[meets_threshold],
        )
        top_k = top_k_per_query(*map(np.concatenate, zip(top_k, new_matches)), k)
        match_counts = np.bincount(top_k[0], minlength=len(thresholds))
        thresholds[match_counts == k] = top_k[2][
            np.cumsum(match_counts)[match_counts == k] - 1
        ]
        start = start + batch_size
        batch_size = min(2 * batch_size, _ROWS_AT_ONCE)
    return queries.ids[top_k[0]], top_k[1], top_k[2]


def _products(
    left: np.ndarray,
    lefts: np.ndarray,
    right: np.ndarray,
    rights: np.ndarray,
    may_overflow: bool,
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[lefts]`` and ``right[rights]`` in the vectors' dtype."""
    scores = np.empty(len(lefts), right.dtype)
    batch_size = max(1, _COMPONENTS_AT_ONCE // right.shape[1])
    for start in range(0, len(lefts), batch_size):
        pairs = (
            left[lefts[start : start + batch_size]],
            right[rights[start : start + batch_size]],
        )
        scores[start : start + batch_size] = np.einsum("ij,ij->i", *pairs)
        if (
            may_overflow
            and right.dtype.kind == "i"
            and abs(np.einsum("ij,ij->i", *pairs, dtype=float)).max() >= 2**63
        ):
            raise OverflowError("an inner product does not fit into 64 bits")
    return scores
