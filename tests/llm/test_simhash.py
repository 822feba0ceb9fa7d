"""Tests for SimHash grouping against a brute-force reference, Golay blocking keys and connected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
import xxhash

from editscreen.llm import golay, queries, simhash
from editscreen.llm.components import connected_components
from editscreen.llm.tasks import create_local_dataframe
from editscreen.sources.scratch import get_scratch_root
from tests.llm import corpus
from tests.support import assert_same_rows, read_table_rows


def reference_fingerprint(text):
    normalized = "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else " " if "\t" <= c <= "\r" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = corpus.reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= 2
        ],
    )
    ids_by_root = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root[roots[fingerprint]] |= {doc_id} - {None}
    return [
        (doc_id, fingerprint, min(ids_by_root[roots[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def get_blocking_keys(fingerprints, max_distance):
    keys = defaultdict(set)
    for row, key in zip(
        *golay.fuzzy_keys(
            np.array(fingerprints, np.uint64).view(np.int64), max_distance
        )
    ):
        keys[row].add(key)
    return keys


def test_codewords_match_golay_weight_distribution():
    messages = np.arange(4096) << 11
    weights = Counter(
        np.bitwise_count(messages | golay.compute_syndromes(messages)).tolist()
    )
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }


def test_fingerprints_within_two_bits_share_a_blocking_key():
    rng = random.Random(1)
    flip_masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    for original in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        keys = get_blocking_keys(
            [original, *(original ^ mask for mask in flip_masks)], 2
        )
        assert len(keys[0]) <= 18 and all(
            keys[0] & keys[row + 1] for row in range(len(flip_masks))
        )


@pytest.mark.parametrize("max_distance", [3, 5, 6, 8])
def test_fingerprints_share_a_blocking_key_at_larger_max_distances(max_distance):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(1000)]
    perturbed = [
        original ^ sum(1 << bit for bit in rng.sample(range(64), max_distance))
        for original in originals
    ]
    original_keys = get_blocking_keys(originals, max_distance)
    perturbed_keys = get_blocking_keys(perturbed, max_distance)
    assert all(
        original_keys[row] & perturbed_keys[row] for row in range(len(originals))
    )


def test_connected_components_of_chain_star_and_cycle(spark, large_scale_plans):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (70, 71),
        (71, 72),
        (72, 70),
        (80, 80),
    ]
    roots = corpus.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_components_retains_only_last_two_scratch_tables(spark):
    def list_scratch_tables():
        return set(Path(get_scratch_root(spark)).rglob("_SUCCESS"))

    existing_tables = list_scratch_tables()
    components_df = connected_components(
        create_local_dataframe(spark, pairwise(range(9)), "a BIGINT, b BIGINT")
    )
    assert len(list_scratch_tables() - existing_tables) == 2
    assert_same_rows(components_df, [(node, 0) for node in range(1, 9)])


def test_tiling_skewed_buckets_preserves_components(spark, large_scale_plans):
    rng = random.Random(3)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(43, 62), 6))
        for _ in range(400)
    }
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint BIGINT"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, max_distance=2, tile_size=50
    ).collect()
    expected = corpus.reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ],
    )
    assert (
        corpus.reference_connected_components(fingerprints, edges) == expected
        and 20 < len(set(expected.values())) < 380
    )


@pytest.fixture(scope="module")
def rows_with_copies():
    original = corpus.generate_text(7, 3000)
    duplicate_rows = [
        (100, original),
        (101, original.upper()),
        (102, f"{original} the end"),
        (None, original),
    ]
    return [
        *corpus.make_edge_case_rows(),
        *duplicate_rows,
        (103, "ÉCOLE a b"),
        (104, "école a b"),
    ]


def test_edge_case_groups_match_brute_force(spark, rows_with_copies):
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows_with_copies), "fingerprint", "component_id"
    )
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in simhash.near_duplicate_groups(
            documents_df
        ).collect()
    ]
    assert Counter(actual) == Counter(reference_groups(rows_with_copies))
    assert {
        component
        for doc_id, _, component in actual
        if doc_id in (100, 101, 102, 103, 104)
    } == {100, 103, 104}


def test_deduplication_keeps_one_row_per_group(spark, rows_with_copies, either_scale):
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows_with_copies), "text_hash", "count"
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [0, *range(3, 10), 20, 21, 21, None, -5, 100, 103, 104]
    assert_same_rows(deduplicated_df.select("doc_id"), zip(expected))


def test_near_duplicate_query_matches_brute_force(spark, medium_tables):
    groups = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(medium_tables, "documents")
        ]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in groups
    ]
    assert_same_rows(queries.near_duplicate_components(spark, medium_tables), expected)
