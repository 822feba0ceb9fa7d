"""Tests for model release criteria and how a running screening job handles corrupt artifacts and outages."""

import pytest
from pyspark.errors import StreamingQueryException

from editscreen.jobs import offline
from editscreen.model import artifacts as artifact_module
from editscreen.model.artifacts import Artifacts, CorruptReleaseError
from editscreen.model.training import BoostingSettings
from editscreen.model.trees import constant_tree
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.plans import inputs
from editscreen.streaming import screen
from editscreen.streaming.screen import RefreshingScreen
from tests.support import read_table_rows


@pytest.fixture
def artifacts(spark, tmp_path):
    """Return an artifact store with two valid releases."""
    store = Artifacts(spark, str(tmp_path / "kit"))
    blocklist = BloomFilter.of(
        spark.sql("SELECT 'somebody' AS name"), "name", FilterShape.sized_for(50)
    )
    for leaf_value in (-9.0, 9.0):
        store.publish([constant_tree(leaf_value)], blocklist)
    return store


def corrupt_file(directory, pattern, transform, remove_checksum=True):
    """Corrupt the largest matching file. If ``remove_checksum`` is set, also delete its Hadoop ``.crc`` file."""
    file = max(directory.glob(pattern), key=lambda path: path.stat().st_size)
    file.write_bytes(transform(file.read_bytes()))
    if remove_checksum:
        file.with_name(f".{file.name}.crc").unlink()


def cut_off(content):
    return content[: len(content) // 2]


def inject_model_load_failures(spark, monkeypatch, times):
    load_model = artifact_module.load_model
    failures = iter(range(times))

    def flaky_load_model(*args):
        if next(failures, None) is not None:
            spark._jvm.java.io.FileInputStream("/made/up/for/this/test")
        return load_model(*args)

    monkeypatch.setattr(artifact_module, "load_model", flaky_load_model)
    monkeypatch.setattr(screen, "RETRY_PAUSES", (0, 0))


def model_versions(verdicts):
    return {row.model_version for row in verdicts.collect()}


def test_transient_read_failure_does_not_skip_release(
    spark, odd_tables, events, artifacts, monkeypatch
):
    inject_model_load_failures(spark, monkeypatch, times=1)
    stream = events.deliver(read_table_rows(odd_tables, "edit_events"))
    assert model_versions(RefreshingScreen(events.run(), artifacts).events(stream)) == {
        2
    }


def test_persistent_outage_fails_step_without_using_stale_model(
    spark, odd_tables, events, artifacts, monkeypatch
):
    inject_model_load_failures(spark, monkeypatch, times=3)
    stream = events.deliver(read_table_rows(odd_tables, "edit_events"))
    with pytest.raises(StreamingQueryException):
        RefreshingScreen(events.run(), artifacts).events(stream)
    assert model_versions(RefreshingScreen(events.run(), artifacts).events(stream)) == {
        2
    }


def test_corrupt_release_is_skipped_until_restored(
    odd_tables, events, artifacts, tmp_path, monkeypatch
):
    artifacts.publish([constant_tree(0.0)])
    corrupt_file(tmp_path, "kit/releases/v000003/release.json", cut_off)
    [model_file] = tmp_path.glob("kit/model/v000002/*.parquet")
    original_bytes = model_file.read_bytes()
    rows = read_table_rows(odd_tables, "edit_events")
    corrupt_file(model_file.parent, model_file.name, cut_off)
    monkeypatch.setattr(screen, "RECHECK_SECONDS", 0)
    run = events.run(on_progress=lambda _: model_file.write_bytes(original_bytes))
    verdicts = RefreshingScreen(run, artifacts).events(
        events.deliver(rows[:200], rows[200:])
    )
    assert all(
        row.model_version == 1 + (row.edit_id >= rows[200]["edit_id"])
        for row in verdicts.collect()
    )
    assert model_versions(verdicts) == {1, 2}


@pytest.mark.parametrize(
    ("change", "hidden"),
    [
        (cut_off, False),
        (lambda _: b"[]", True),
        (lambda text: text.replace(b"2", b'"2"'), True),
    ],
)
def test_corrupt_manifest_falls_back_to_previous_release(
    artifacts, tmp_path, change, hidden
):
    corrupt_file(tmp_path, "kit/releases/v000002/release.json", change, hidden)
    assert artifacts.current_release().model_version == 1


@pytest.mark.parametrize("hidden", [False, True])
def test_corrupt_model_or_filter_fails_to_load(artifacts, tmp_path, hidden):
    corrupt_file(
        tmp_path, "kit/model/v000001/*.parquet", lambda content: content[::-1], hidden
    )
    corrupt_file(
        tmp_path, "kit/blocklist/v000002/_table/words/*.parquet", cut_off, hidden
    )
    for release in artifacts.releases():
        with pytest.raises(CorruptReleaseError):
            artifacts.load_release(release)


@pytest.mark.parametrize(
    ("job", "bots"),
    [
        (offline.train_classifier, True),
        (offline.train_to_best_size, False),
        (offline.train_and_seed, True),
    ],
)
def test_single_class_training_keeps_current_release(
    spark, odd_tables, artifacts, job, bots
):
    releases_before = list(artifacts.releases())
    job(
        inputs.capture(spark, odd_tables).filter(f"bot_ground_truth = {bots}"),
        artifacts,
        BoostingSettings(trees=3),
    )
    assert list(artifacts.releases()) == releases_before and artifacts.load_model() == [
        constant_tree(9.0)
    ]
