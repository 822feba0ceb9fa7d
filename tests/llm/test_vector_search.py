"""Compare exact and approximate vector search with brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from editscreen.llm import exact_search, multiprobe, queries
from editscreen.llm.exact_search import exact_top_k
from editscreen.llm.multiprobe import HashTables, ProbeSettings, approximate_top_k
from editscreen.llm.tasks import to_list_column
from tests.llm import corpus
from tests.support import assert_same_rows, read_table_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]
VALID_VECTORS = {
    1: [1.0, 2.0],
    2: [1.0, 2.0],
    3: [-3.0],
    4: [0.5, -1.0, 8.0],
    5: [2.0, 0.0],
}
ZERO_VECTORS = {6: [0.0, 0.0], 7: []}


def make_anisotropic_vectors(count, dimension, seed):
    """Generate vectors with widely varying norms and variance concentrated in a few directions."""
    rng = np.random.default_rng(seed)
    mixing_matrix = (
        rng.standard_normal((dimension, dimension))
        * 0.7 ** np.arange(dimension)[:, None]
    )
    return (
        rng.standard_normal((count, dimension))
        @ mixing_matrix
        * rng.lognormal(0, 0.7, (count, 1))
    )


def make_edge_case_df(spark):
    rows = [
        *VALID_VECTORS.items(),
        *ZERO_VECTORS.items(),
        *INVALID_VECTORS,
        (1, [1.0, 2.0]),
        (5, [1.0, 7.0]),
    ]
    return corpus.with_clashing_columns(
        corpus.vectors(spark, rows), "length", "shard", "score", "rank"
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_search_handles_ties_across_shards(spark):
    matrix = np.round(make_anisotropic_vectors(600, 8, seed=1) * 4).astype(int)
    matrix[::3] = matrix[np.linalg.norm(matrix, axis=1).argsort()[-30]]
    vectors_df = corpus.vectors(spark, enumerate(matrix), "INT")
    result_df = exact_top_k(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), k=7, cell_bytes=4000
    )
    assert_same_rows(
        result_df,
        corpus.reference_top_k(dict(enumerate(matrix.tolist())), range(0, 600, 10), 7),
    )


def test_exact_search_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    vectors_df = make_edge_case_df(spark)
    vectors_by_id = VALID_VECTORS | ZERO_VECTORS
    expected = [
        (*match, float(score))
        for *match, score in corpus.reference_top_k(vectors_by_id, vectors_by_id, 10)
    ]
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, k=10, cell_bytes=150), expected
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_by_id = {n: [2**30, n] for n in range(1, 6)}
    vectors_df = corpus.vectors(spark, vectors_by_id.items(), "BIGINT")
    assert_same_rows(
        exact_top_k(vectors_df, vectors_df, k=2),
        corpus.reference_top_k(vectors_by_id, vectors_by_id, 2),
    )


def test_out_of_range_finite_vector_raises_instead_of_being_dropped(spark, tmp_path):
    rows = [(0, [0.0, 1.0]), (1, [1e16, math.nan]), (2, [1.0, 1.0]), (3, [1e16, 5.0])]
    for name, case_rows in {"sound": rows[:3], "too_long": rows}.items():
        corpus.vectors(spark, case_rows).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    assert_same_rows(
        queries.exact_neighbours(spark, f"{tmp_path}/sound"), [(0, 1, 2, 2**20)]
    )
    with pytest.raises(SparkRuntimeException, match="vector 3 does not fit"):
        queries.exact_neighbours(spark, f"{tmp_path}/too_long")


def test_bounds_prune_most_inner_products(monkeypatch):
    matrix = make_anisotropic_vectors(20_000, 32, seed=2)
    product_counts = []
    original_products = exact_search._products
    norms = np.linalg.norm(matrix, axis=1)
    table = pa.table(
        {
            "vec_id": range(len(matrix)),
            "embedding": to_list_column(matrix),
            "length": norms,
        }
    )

    def products_spy(left, left_indices, *args, **kwargs):
        product_counts.append(len(left_indices))
        return original_products(left, left_indices, *args, **kwargs)

    monkeypatch.setattr(exact_search, "_products", products_spy)
    rotation = exact_search._SvdRotation(np.linalg.svd(matrix.T @ matrix)[0], head=6)
    _, ids, _ = exact_search._scan_cell(
        rotation, 5, False, table[:50].append_column("floor", [[-math.inf] * 50]), table
    )
    assert (ids.reshape(50, 5) == np.argsort(-matrix[:50] @ matrix.T)[:, :5]).all()
    assert sum(product_counts) < 0.01 * 50 * len(matrix)


def test_probes_are_ordered_by_squared_distance_to_slot_boundaries():
    hash_tables = HashTables.draw(4, 1.0, ProbeSettings(tables=1, projections=5))
    query = np.array([0.1, -0.7, 0.5, 0.5])
    projection = query @ hash_tables.directions[:4, 0] + hash_tables.shifts[0]
    perturbations = np.array(list(np.ndindex(*[3] * 5))) - 1
    costs = (
        np.where(perturbations < 0, projection % 1, 1 - projection % 1) ** 2
        * (perturbations != 0)
    ).sum(axis=1)
    expected_buckets = (
        np.floor(projection).astype(np.int64) + perturbations[costs.argsort()[:20]]
    ) @ hash_tables.mixers[0]
    assert (
        hash_tables.probe_sequences(query[None], np.ones(1), 20).ravel().tolist()
        == expected_buckets.tolist()
    )


def test_approximate_search_has_high_recall_with_varying_norms(spark):
    vectors_by_id = dict(enumerate(make_anisotropic_vectors(3000, 16, seed=3).tolist()))
    vectors_df = corpus.vectors(spark, vectors_by_id.items())
    settings = ProbeSettings(sample_queries=50, cell_bytes=400_000)
    actual = approximate_top_k(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, settings
    ).collect()
    assert (
        len(actual) == 1500
        and recall(
            actual, corpus.reference_top_k(vectors_by_id, range(0, 3000, 20), 10)
        )
        >= 0.9
    )


def test_queries_probe_only_their_cluster_shards_and_duplicates_are_split(
    spark, monkeypatch
):
    original_route_probes = multiprobe.route_probes
    routing_calls = []

    def route_probes_spy(index_df, probes_df):
        routing_calls.append(
            (
                index_df.select("vec_id", "shard").toPandas(),
                original_route_probes(index_df, probes_df),
            )
        )
        return routing_calls[-1][1]

    def search_and_count_routes(matrix):
        vectors_df = corpus.vectors(spark, enumerate(matrix))
        query_ids = np.arange(0, len(matrix), 40)
        settings = ProbeSettings(
            tables=8, probes=8, sample_queries=50, cell_bytes=50_000
        )
        routing_calls.clear()
        actual = approximate_top_k(
            vectors_df,
            vectors_df.where("vec_id % 40 = 0"),
            10,
            settings,
            skip_own_id=False,
        ).collect()
        top_k_ids = np.argsort(
            -np.einsum("qd,nd->qn", matrix[query_ids], matrix), kind="stable"
        )[:, :10]
        assert (
            recall(
                actual,
                [
                    (query_id, None, vec_id)
                    for query_id, vec_ids in zip(query_ids, top_k_ids)
                    for vec_id in vec_ids
                ],
            )
            >= 0.9
        )
        return routing_calls[0][1].count()

    def make_clustered_vectors(count):
        rng = np.random.default_rng(count)
        matrix = np.repeat(
            rng.standard_normal((count // 50, 24)), 50, axis=0
        ) + rng.normal(0, 0.1, (count, 24))
        return rng.permutation(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    monkeypatch.setattr(multiprobe, "route_probes", route_probes_spy)
    small_index_routes = search_and_count_routes(make_clustered_vectors(3000))
    large_index_routes = search_and_count_routes(make_clustered_vectors(12_000))
    assert (
        large_index_routes < 7 * small_index_routes
        and large_index_routes < 3 * 12_000 // 40
    )
    with_duplicates = make_clustered_vectors(3000)
    with_duplicates[1::3] = with_duplicates[0]
    search_and_count_routes(with_duplicates)
    assert routing_calls[0][0].groupby("shard").size().max() < 500


def test_search_widens_when_queries_have_too_few_candidates(spark):
    vectors_df = make_edge_case_df(spark)
    result_df = approximate_top_k(
        vectors_df, vectors_df, 10, ProbeSettings(target_recall=0.5)
    )
    assert_same_rows(
        result_df, corpus.reference_top_k(VALID_VECTORS, VALID_VECTORS, 10)
    )


def test_approximate_query_has_exact_scores_and_at_least_90_percent_recall(
    spark, medium_tables
):
    vectors_by_id = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_tables, "embeddings")
    }
    expected = corpus.reference_top_k(
        vectors_by_id, [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0], 20
    )
    actual = sorted(queries.approximate_neighbours(spark, medium_tables).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        math.isclose(
            row.score,
            np.dot(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]),
            rel_tol=1e-12,
        )
        for row in actual
    )
