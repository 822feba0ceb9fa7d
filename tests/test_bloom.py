"""Tests for hashing and for building, probing, updating and saving Bloom filters."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from editscreen import schemas
from editscreen.operators.bloom import (
    XXHASH64,
    BloomFilter,
    FilterShape,
    build_sized_filter,
)
from editscreen.operators.feedback import GrowingFilter, find_first_bit_setters
from editscreen.operators.hashing import with_murmur3
from editscreen.plans import filters, screening
from editscreen.session import BROADCAST_BYTES
from editscreen.sources import filter_files
from editscreen.sources.filter_files import (
    InvalidFilterError,
    load_filter,
    save_filter,
    get_stored_filter,
)
from editscreen.sources.tables import read_table
from tests import by_hand, invented, support
from tests.by_hand import ReferenceBloomFilter
from tests.support import (
    assert_same_rows,
    read_deployed_blocklist,
    set_bits,
    read_table_rows,
)

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_names_df(spark, names):
    return spark.createDataFrame(enumerate(names), "id BIGINT, name STRING")


def test_murmur3_matches_published_test_vectors(spark):
    vectors = {
        "": 0,
        "hello": 0x248BFA47,
        "The quick brown fox jumps over the lazy dog": 0x2E4FF723,
        None: None,
    }
    assert_same_rows(
        with_murmur3(make_names_df(spark, vectors), "name", ["hash"]).drop("id"),
        vectors.items(),
    )
    positions_df, position_cols = FilterShape(480, 4, 0.1).with_positions(
        make_names_df(spark, ["foo"]), "name"
    )
    assert tuple(positions_df.select(*position_cols).first()) == (128, 466, 322, 362)


@few_examples
@given(st.lists(st.text(), min_size=60, max_size=100))
def test_murmur3_matches_reference_for_any_text_and_seed(spark, texts):
    hashed_df = with_murmur3(
        make_names_df(spark, texts), "name", [f"hash{seed}" for seed in range(12)]
    )
    expected = [
        (text, *(by_hand.murmur3(text, seed) for seed in range(12))) for text in texts
    ]
    assert_same_rows(hashed_df.drop("id"), expected)


def test_build_insert_and_probe_match_reference_filter(spark, either_scale):
    members = [f"bot {n}" for n in range(100)]
    shape = FilterShape.sized_for(100)
    reference = ReferenceBloomFilter.holding(members)
    partial_filter = BloomFilter.of(
        make_names_df(spark, [None, *members[:60]]), "name", shape
    )
    bloom = partial_filter.insert(make_names_df(spark, members[40:]), "name")
    assert set_bits(bloom) == reference.bits

    probe_keys = [
        None,
        "",
        *members,
        *(f"human {n}" for n in range(300)),
        *["bot 1"] * 200,
    ]
    expected = [
        (n, name, name is not None and name in reference)
        for n, name in enumerate(probe_keys)
    ]
    assert_same_rows(
        bloom.probe(make_names_df(spark, probe_keys), "name", "id"), expected
    )
    assert_same_rows(
        bloom.gate(make_names_df(spark, probe_keys), "name", "id"),
        [row[:2] for row in expected if not row[2]],
    )


def test_filters_of_different_shapes_cannot_be_merged(spark):
    with pytest.raises(ValueError, match="cannot merge"):
        xxhash_shape = FilterShape(480, 4, 0.1, XXHASH64)
        BloomFilter.empty(spark, FilterShape(480, 4, 0.1)).merge(
            BloomFilter.empty(spark, xxhash_shape)
        )


def test_very_large_filter_uses_full_bit_range(spark, either_scale):
    bloom = BloomFilter.of(
        make_names_df(spark, map(str, range(200))),
        "name",
        FilterShape.sized_for(10**11, 0.1, XXHASH64),
    )
    assert not bloom.is_small and max(set_bits(bloom)) > 0.9 * bloom.shape.size
    hits_df = bloom.probe(
        make_names_df(spark, map(str, range(400))), "name", "id"
    ).filter("hit")
    assert_same_rows(hits_df.select("id"), zip(range(200)))


@pytest.mark.parametrize("size", [7, 64, 300, 2_000_000_011])
def test_growing_filter_matches_sequential_reference(spark, either_scale, size):
    rng = random.Random(size)
    names = ["hot"] * 40 + [*map(str, range(80))]
    rows = [(3 * n - 50, rng.choice(names), rng.random() < 0.15) for n in range(300)]
    reference = ReferenceBloomFilter(size, 3)
    initial_reference = ReferenceBloomFilter(size, 3)
    expected = []
    for bloom in (reference, initial_reference):
        bloom.insert("1")
    for row_id, name, inserted in rows:
        expected.append((row_id, name in reference, name in initial_reference))
        if inserted and name not in reference:
            reference.insert(name)

    df = spark.createDataFrame(rows, "id BIGINT, name STRING, inserted BOOLEAN")
    initial_filter = BloomFilter.of(
        make_names_df(spark, ["1"]), "name", FilterShape(size, 3, 0.1)
    )
    growing_filter = GrowingFilter(
        initial_filter,
        find_first_bit_setters(initial_filter, df.filter("inserted"), "name", "id"),
    )
    assert_same_rows(
        growing_filter.probe(df, "name", "id").select("id", "hit", "hit_at_start"),
        expected,
    )
    assert set_bits(growing_filter.grown()) == reference.bits


def test_filter_is_saved_as_single_json_document(spark, tmp_path):
    names = [f"bot {n}" for n in range(100)]
    save_filter(
        build_sized_filter(make_names_df(spark, names * 2), "name")[0], str(tmp_path)
    )
    [document] = [
        file.read_text()
        for file in tmp_path.glob("v000001/*.json")
        if file.stat().st_size
    ]
    assert {"filter_name": "saved", **json.loads(document)} == invented.make_filter_row(
        "saved", 480, 4, names
    )


def test_loads_pretty_printed_external_filter_file(spark, tmp_path):
    document = invented.make_filter_row("old", 4793, 4, ["foo", "bar"])
    (tmp_path / "old.json").write_text(json.dumps(document, indent=4))
    bloom = load_filter(spark, str(tmp_path / "old.json"))
    assert (bloom.shape, set_bits(bloom)) == (
        FilterShape(4793, 4, 0.1),
        ReferenceBloomFilter.stored(document).bits,
    )


def test_large_filter_chunks_are_concatenated_into_single_document(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filter_files, "WORDS_PER_PIECE", 2000)
    bloom, _ = build_sized_filter(
        spark.range(300_000).selectExpr("string(id) AS name"), "name"
    )
    save_filter(bloom, str(tmp_path))
    [document] = [
        json.loads(file.read_text()) for file in tmp_path.glob("v000001/*.json")
    ]
    assert list(document) == ["size", "hash_count", "fp_rate", "bit_array"]
    assert len(document["bit_array"]) == document["size"] == bloom.shape.size > 2**20
    stored_filter = ReferenceBloomFilter.stored(document)
    assert all(str(name) in stored_filter for name in range(0, 300_000, 100))
    assert stored_filter.bits == set(
        load_filter(spark, str(tmp_path)).set_positions().toArrow()[0].to_pylist()
    )
    health_df = filter_files.filter_health(
        filter_files.import_filter_table(spark, str(tmp_path))
    )
    assert_same_rows(
        health_df.select("sound", "set_bits"), [(True, len(stored_filter.bits))]
    )


def test_load_preserves_hash_family_and_rejects_truncated_file(spark, tmp_path):
    bloom = BloomFilter.of(
        make_names_df(spark, "abc"), "name", FilterShape(1000, 2, 0.1, XXHASH64)
    )
    save_filter(bloom, str(tmp_path))
    filter_path = tmp_path / "v000001/filter.json"
    for loaded in (
        load_filter(spark, str(tmp_path)),
        load_filter(spark, str(filter_path)),
    ):
        assert (loaded.shape, set_bits(loaded)) == (bloom.shape, set_bits(bloom))
    filter_path.write_text(filter_path.read_text()[:-100])
    with pytest.raises(InvalidFilterError):
        load_filter(spark, str(tmp_path))


def test_large_filter_bank_is_probed_in_batches(spark, tmp_path):
    filter_rows = [
        invented.make_filter_row(f"f{n}", 10 + n % 50, 1 + n % 2, ["foo"] * (n % 3))
        for n in range(1100)
    ]
    invented.write_table(
        tmp_path / "stored_filters.parquet", "stored_filters", filter_rows
    )
    expected = [
        (name, row["filter_name"], name in ReferenceBloomFilter.stored(row))
        for row in filter_rows
        for name in ("foo", "bar")
    ]
    with support.settings(spark, {BROADCAST_BYTES: "8000"}):
        filter_bank = filter_files.sound_filters(
            read_table(spark, str(tmp_path), "stored_filters")
        )
        assert_same_rows(
            filter_bank.probe(make_names_df(spark, ["foo", "bar"]), "name").drop("id"),
            expected,
        )


@pytest.mark.parametrize(
    "name",
    [
        "cut short",
        "too long",
        "holds a two",
        "holds a null",
        "no hashes",
        "no bits",
        "absent",
    ],
)
def test_invalid_filter_is_rejected(spark, odd_tables, name):
    with pytest.raises(InvalidFilterError):
        get_stored_filter(read_table(spark, odd_tables, "stored_filters"), name)


@pytest.mark.parametrize(
    "query",
    [
        filters.bloom_gate,
        filters.bloom_extend,
        screening.screen_edits,
        screening.adaptive_screen,
    ],
)
def test_jobs_fail_on_invalid_blocklist(spark, tmp_path, query):
    invalid_row = {**invented.make_filter_row("blocklist", 64, 2, []), "size": 65}
    with pytest.raises(InvalidFilterError):
        query(
            spark,
            invented.write_tables(
                tmp_path, {**invented.odd_tables(), "stored_filters": [invalid_row]}
            ),
        )


def test_corrupt_file_does_not_prevent_loading_other_filters(spark, tmp_path):
    text = json.dumps(invented.make_filter_row("whole", 8, 1, ["foo"]), indent=4)
    (tmp_path / "whole.json").write_text(text)
    (tmp_path / "torn.json").write_text(text[:10])
    health_df = filter_files.filter_health(
        filter_files.import_filter_table(spark, str(tmp_path))
    )
    expected = [("whole", True, 0.125), ("torn.json", False, None)]
    assert_same_rows(
        health_df.select("filter_name", "sound", "current_fp_rate"), expected
    )


def test_probe_returns_no_rows_without_valid_filters(spark):
    invalid_df = spark.createDataFrame(
        [("bad", 2, 1, 0.1, [1])], schemas.STORED_FILTERS
    )
    assert (
        filter_files.sound_filters(invalid_df)
        .probe(make_names_df(spark, ["foo"]), "name")
        .count()
        == 0
    )


def test_extend_and_merge_jobs_preserve_existing_bits(spark, odd_tables, tmp_path):
    extended = read_deployed_blocklist(odd_tables)
    merged = read_deployed_blocklist(odd_tables)
    for row in read_table_rows(odd_tables, "captured_edits"):
        if row["bot_ground_truth"] and row["username"] is not None:
            extended.insert(row["username"])
    merged.bits |= ReferenceBloomFilter.stored(
        invented.odd_tables()["stored_filters"][1]
    ).bits

    for job, expected in (
        (filters.bloom_extend, extended),
        (filters.bloom_merge, merged),
    ):
        job(spark, odd_tables, str(tmp_path))
        assert set_bits(load_filter(spark, str(tmp_path))) == expected.bits


def test_insertion_count_includes_duplicates_across_insert_merge_and_save(
    spark, tmp_path
):
    shape = FilterShape.sized_for(100)
    original = BloomFilter.of(make_names_df(spark, ["a", "a", "", None]), "name", shape)
    save_filter(
        original.insert(make_names_df(spark, ["a", "b"]), "name"), f"{tmp_path}/one"
    )
    extended = load_filter(spark, f"{tmp_path}/one")
    save_filter(
        extended.merge(original).merge(BloomFilter.empty(spark, shape)),
        f"{tmp_path}/two",
    )
    merged = load_filter(spark, f"{tmp_path}/two")
    assert (
        original.count_insertions(),
        extended.count_insertions(),
        merged.count_insertions(),
    ) == (3, 5, 8)
    assert merged.expected_fp_rate() == pytest.approx(
        (1 - (1 - 1 / 480) ** (4 * 8)) ** 4
    )
    assert BloomFilter.empty(spark, shape).expected_fp_rate() == 0

    filter_path = tmp_path / "two/v000001/filter.json"
    assert list(json.loads(filter_path.read_text())) == [
        "size",
        "hash_count",
        "fp_rate",
        "bit_array",
    ]
    assert (
        load_filter(spark, str(filter_path)).merge(original).count_insertions() is None
    )
    summary_df = filter_files.describe_saved_filter(spark, str(filter_path))
    assert_same_rows(summary_df, [(480, 4, None, len(set_bits(merged)), None)])
