"""Shared vector search utilities: input cleaning, grid partitioning into bounded cells, and top-k merging.

Corpus rows are partitioned into *shards* and queries into *blocks*. Each (shard, block) pair is a *cell*, which returns
at most ``k`` matches per query. Neither side is partitioned by vector value alone, so duplicate vectors cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from editscreen.llm.tasks import distribute_package
from editscreen.sources.scratch import materialize

# Target maximum size of a cell's corpus rows and, separately, of its queries.
CELL_BYTES = 16 * 2**20

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorTable:
    """Materialized rows of ``vec_id``, ``embedding`` and ``length`` (the L2 norm), with summary statistics."""

    rows: DataFrame
    count: int
    dimension: int
    longest: float

    @classmethod
    def of(
        cls, vectors: DataFrame, element_type: str, *, keep_zero: bool
    ) -> VectorTable:
        """Build a table, dropping null ids, null vectors and vectors with a null or non-finite component.

        Rows are deduplicated by id, keeping the vector that sorts last.
        """
        is_finite = forall(
            "embedding", lambda component: F.abs(component.cast("double")) < math.inf
        )
        passes_zero_filter = lit(keep_zero) | exists(
            "embedding", lambda component: component != 0
        )
        rows = materialize(
            vectors.selectExpr(
                "bigint(vec_id) AS vec_id",
                f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
            )
            .filter(col("vec_id").isNotNull() & is_finite & passes_zero_filter)
            .groupBy("vec_id")
            .agg(F.max("embedding").alias("embedding"))
            .withColumn(
                "length", aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
            )
        )
        count, dimension, max_norm = rows.selectExpr(
            "count(*)", "max(size(embedding))", "max(length)"
        ).first()
        return cls(rows, count, dimension or 1, max_norm or 0.0)

    def padded(self, dimension: int) -> DataFrame:
        """Zero-pad or truncate embeddings to ``dimension``. Truncated components would only be multiplied by zero."""
        zeros = f"array_repeat(0, {dimension} - size(embedding))"
        return self.rows.withColumn(
            "embedding", expr(f"concat(slice(embedding, 1, {dimension}), {zeros})")
        )


def query_block_count(
    queries: VectorTable, query_bytes: int, num_shards: int, cell_bytes: int
) -> int:
    """Return enough blocks to bound the cell size and, if each keeps a few hundred queries, to use every core."""
    cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(queries.count * query_bytes / cell_bytes),
        min(cores // num_shards, queries.count // 256),
    )


def search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    num_blocks: int,
    search: Callable[[pa.Table, pa.Table], Matches],
    score_type: str,
) -> DataFrame:
    """Run ``search`` in every cell. Each corpus row has a ``shard``, and each query lists the ``shards`` to probe."""
    query_df = queries.withColumn("shard", explode("shards")).withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    )
    corpus_df = corpus.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return _cogroup_and_search(query_df.drop("shards"), corpus_df, search, score_type)


def search_routed(
    probes: DataFrame,
    corpus: DataFrame,
    block_counts: DataFrame,
    search: Callable[[pa.Table, pa.Table], Matches],
) -> DataFrame:
    """Run ``search`` in every cell when shard load is skewed. ``probes`` has a row per query and ``shard`` to probe.

    ``block_counts`` gives the number of query ``blocks`` per shard. Shards missing from it are not searched.
    """
    query_df = probes.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    corpus_df = corpus.join(block_counts, "shard").withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    return _cogroup_and_search(
        query_df.drop("blocks"), corpus_df.drop("blocks"), search, "DOUBLE"
    )


def _cogroup_and_search(
    query_df: DataFrame,
    corpus_df: DataFrame,
    search: Callable[[pa.Table, pa.Table], Matches],
    score_type: str,
) -> DataFrame:
    distribute_package(corpus_df.sparkSession)
    cell_keys = {name: col(name).cast("bigint") for name in ("shard", "block")}
    schema = pa.schema(
        {
            "query_id": "int64",
            "vec_id": "int64",
            "score": "int64" if score_type == "BIGINT" else "f8",
        }
    )

    def search_cell(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        if not (len(cell_queries) and len(cell_rows)):
            return schema.empty_table()
        return pa.table(list(search(cell_queries, cell_rows)), schema=schema)

    return (
        query_df.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .cogroup(corpus_df.withColumns(cell_keys).groupBy(*cell_keys))
        .applyInArrow(
            search_cell, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
    )


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    """Return the top ``k`` matches per query, sorted by query, then descending score, then ascending vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-cell matches into the global top ``k`` per query. Spark applies a partial limit before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)
