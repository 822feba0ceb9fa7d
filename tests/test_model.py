"""Tests for scoring with stored trees, exporting MLlib trees, and the training jobs."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import permutations, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from editscreen import schemas
from editscreen.functions.times import hour_start
from editscreen.jobs import offline
from editscreen.jobs.hourly import backtest_retraining
from editscreen.model import training as boosting
from editscreen.model.artifacts import Artifacts
from editscreen.model.explanation import with_feature_effects
from editscreen.model.scoring import bot_probability, with_score
from editscreen.model.training import BoostingSettings
from editscreen.model.trees import Tree, InvalidModelError, model_from_table
from editscreen.operators.edits import with_keywords
from editscreen.operators.features import with_capture_features, with_edit_features
from editscreen.plans import features, filters, inputs, streams, training
from editscreen.session import BROADCAST_BYTES, run_concurrently
from tests import by_hand, invented
from tests.by_hand import ReferenceBloomFilter
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_deployed_blocklist,
    set_bits,
    settings,
    read_table_rows,
)

# For tests of properties that hold for any number of trees.
FEW_TREES = BoostingSettings(trees=4)


def test_scores_match_reference_tree_traversal(spark, either_scale):
    rng = random.Random(5)
    trees = [
        invented.random_tree(rng, leaves)
        for leaves in (2, 3, 31, 32, 33, 64, 65, 128, 200, 5)
    ]
    values = [None, -(10**12), -30, -1, 0, 1, 5, 30, 31, 100, 10**12]
    rows = [
        (a if a is None else float(a), b, c)
        for a in values
        for b in values
        for c in invented.COMMENTS[:7]
    ]
    edits = spark.createDataFrame(
        rows, "time_interval DOUBLE, edit_size BIGINT, comment STRING"
    )
    expected = [
        (*row, by_hand.score(trees, dict(zip(edits.columns, row)))) for row in rows
    ]
    scored = with_score(with_keywords(edits), [Tree(**tree) for tree in trees])
    assert_same_rows(scored.drop("keyword_bits"), expected)


@pytest.mark.parametrize(("count", "leaves"), [(140, 31), (1200, 2)])
def test_scoring_supports_many_trees_and_thresholds(spark, count, leaves):
    rng = random.Random(6)
    trees = [{"tree_id": n, **invented.random_tree(rng, leaves)} for n in range(count)]
    for tree in trees:
        tree["threshold"] = [
            threshold + rng.random() / 2 for threshold in tree["threshold"]
        ]
        tree["leaf_value"] = [value / count for value in tree["leaf_value"]]
    model = model_from_table(spark.createDataFrame(trees, schemas.MODEL_TREES))
    rows = [
        (rng.uniform(-2, 2), rng.randint(-40, 110), "fix", n % 5 == 0)
        for n in range(50)
    ]
    edits = spark.createDataFrame(
        rows, "time_interval DOUBLE, edit_size BIGINT, comment STRING, listed BOOLEAN"
    )
    expected = [
        (*row, None if row[-1] else by_hand.score(trees, dict(zip(edits.columns, row))))
        for row in rows
    ]
    with settings(spark, {BROADCAST_BYTES: str(2**20)}):
        assert_same_rows(
            with_score(with_keywords(edits), model, unless="listed").drop(
                "keyword_bits"
            ),
            expected,
        )


def test_feature_effects_match_shapley_values(spark, either_scale):
    trees = [
        invented.random_tree(random.Random(leaves), leaves) for leaves in (2, 3, 31, 70)
    ]
    baseline = {"time_interval": None, "edit_size": 0, "comment": ""}
    rows = list(
        product(
            [None, -1.0, 30.0], [None, 0, 100], ["", "plain", "fix by a bot", "undo"]
        )
    )

    def log_odds(row, feature_names):
        score = by_hand.score(
            trees, {**baseline, **{name: row[name] for name in feature_names}}
        )
        return math.log(score / (1 - score))

    edits = spark.createDataFrame(
        rows, "time_interval DOUBLE, edit_size BIGINT, comment STRING"
    )
    explained = with_feature_effects(
        with_keywords(edits), [Tree(**tree) for tree in trees]
    ).collect()
    assert Counter(row[:3] for row in explained) == Counter(rows)
    for row in explained:
        assert row.score == pytest.approx(by_hand.score(trees, row))
        for name, effect in zip(baseline, row[-3:]):
            coalitions = [
                order[: order.index(name)] for order in permutations(baseline)
            ]
            contributions = [
                log_odds(row, (*coalition, name)) - log_odds(row, coalition)
                for coalition in coalitions
            ]
            assert effect == (
                pytest.approx(sum(contributions) / 6, abs=1e-9) if row[name] else 0
            )


def test_tree_exceeding_max_leaves_prunes_lowest_gain_terminal_split():
    # Synthetic tree in MLlib's toDebugString format.
    split = "If (feature {} <= 0.5) ".format
    leaf = "Predict: {} ".format
    debug_string = (
        split(0) + split(1) + leaf(1) + leaf(4) + split(2) + leaf(-1) + leaf(-2)
    )
    gbt_model = SimpleNamespace(
        trees=[SimpleNamespace(toDebugString=debug_string)], treeWeights=[0.5]
    )

    def export_pruned_tree(*row_counts):
        rows_per_leaf = {(0, leaf): count for leaf, count in enumerate(row_counts)}
        return boosting.export_trees(
            gbt_model, rows_per_leaf, BoostingSettings(max_leaves=3)
        )[0]

    expected = Tree(
        ["time_interval", "edit_size"],
        [0, 0],
        [False, False],
        [1, -2],
        [-1, -3],
        [-1.5, 1, 4],
    )
    assert export_pruned_tree(5, 5, 5, 5) == expected
    assert export_pruned_tree(5, 5, 30, 10).leaf_value == [-1.25, 1, 4]
    assert export_pruned_tree(2, 1, 500, 500).leaf_value == [2, -1, -2]


@pytest.mark.parametrize(
    "damage",
    [
        {"split_feature": ["username"]},
        {"left_child": [0]},
        {"threshold": []},
        {"leaf_value": [1.0, None]},
    ],
)
def test_invalid_model_is_rejected(spark, damage):
    tree = {"tree_id": 0, **invented.random_tree(random.Random(0), 2), **damage}
    with pytest.raises(InvalidModelError):
        model_from_table(spark.createDataFrame([tree], schemas.MODEL_TREES))


def test_exported_trees_match_mllib_probabilities_on_raw_features(spark, medium_tables):
    features_df = with_capture_features(inputs.capture(spark, medium_tables))
    unpruned_settings = BoostingSettings(trees=12, max_leaves=32, bins_per_doubling=16)
    examples = boosting.build_weighted_examples(
        features_df, settings=unpruned_settings
    ).cache()
    gbt_model = boosting.fit_gbt_classifier(examples, unpruned_settings)
    rows_per_leaf = boosting.count_rows_per_leaf(gbt_model, examples)
    exported = boosting.export_trees(gbt_model, rows_per_leaf, unpruned_settings)
    shifted_cols = {
        "edit_size": expr("edit_size * 1.03 + 0.4"),
        "time_interval": expr("time_interval * 1.07"),
    }
    between_bins = features_df.withColumns(shifted_cols)
    scored = features_df.union(between_bins).withColumn(
        "score", bot_probability(exported)
    )
    predictions = gbt_model.transform(
        boosting.with_feature_vector(
            boosting.with_binned_features(scored, unpruned_settings)
        )
    )
    assert (
        predictions.select(
            F.max(F.abs(vector_to_array("probability")[1] - col("score")))
        ).first()[0]
        < 1e-12
    )

    def mean_log_odds(model):
        scores = features_df.select(bot_probability(model).alias("score"))
        return scores.selectExpr("avg(ln(score / (1 - score)))").first()[0]

    pruned = boosting.export_trees(
        gbt_model, rows_per_leaf, replace(unpruned_settings, max_leaves=5)
    )
    assert mean_log_odds(pruned) == pytest.approx(mean_log_odds(exported), abs=1e-9)


def test_weighted_example_count_stays_bounded_as_data_grows(spark):
    def summarize_examples(row_count):
        numeric_cols = ["time_interval", "edit_size"]
        exprs = [
            f"double(pmod(hash(id, {n}), 100000)) AS {name}"
            for n, name in enumerate(numeric_cols)
        ]
        features_df = with_edit_features(
            spark.range(row_count).selectExpr(
                "id % 2 = 0 AS bot", "0 AS keyword_bits", *exprs
            )
        )
        return (
            boosting.build_weighted_examples(features_df)
            .selectExpr("count(*)", "sum(weight)")
            .first()
        )

    (small_count, _), (large_count, total_weight) = summarize_examples(
        200_000
    ), summarize_examples(2_000_000)
    assert total_weight == 2_000_000 and large_count < 2 * small_count < 25_000


def test_model_is_independent_of_holdout_labels_usernames_and_partitioning(
    spark, small_tables
):
    split_df = inputs.load_split_capture(spark, small_tables)
    flipped_holdout_labels = expr("bot_ground_truth = (split = 'train')")
    modified_df = split_df.withColumns(
        {"bot_ground_truth": flipped_holdout_labels, "username": lit("x")}
    )
    captures = (split_df, modified_df.repartition(5))
    models = [
        offline.TrainingResult.on_earliest(df.drop("split"), FEW_TREES).model
        for df in captures
    ]
    assert models[0] == models[1]


def test_training_stops_below_min_improvement_without_changing_trees(
    spark, small_tables
):
    capture = inputs.capture(spark, small_tables)
    early_stopped = offline.TrainingResult.on_earliest(
        capture, BoostingSettings(min_improvement=0.004)
    ).model
    assert len(early_stopped) < 20
    assert (
        early_stopped
        == offline.TrainingResult.on_earliest(
            capture, BoostingSettings(trees=len(early_stopped))
        ).model
    )


@pytest.mark.parametrize("rows", [0, 1, 2, 9])
def test_tiny_capture_produces_usable_model(spark, tmp_path, rows):
    capture = spark.createDataFrame(
        invented.capture(random.Random(1), rows), schemas.CAPTURED_EDITS
    )
    artifacts = Artifacts(spark, str(tmp_path))
    assert (
        sum(
            row.edits
            for row in offline.train_classifier(capture, artifacts, FEW_TREES).collect()
        )
        == rows
    )
    assert artifacts.load_model()


def test_empty_capture_keeps_current_release_and_reports_all_detectors(
    spark, odd_tables, tmp_path
):
    artifacts = Artifacts(spark, str(tmp_path))
    empty_df = inputs.capture(spark, odd_tables).filter("false")
    release = artifacts.publish(
        inputs.load_deployed_model(spark, odd_tables),
        inputs.load_deployed_filter(spark, odd_tables),
    )
    offline.train_classifier(empty_df, artifacts)
    offline.train_and_seed(empty_df, artifacts)
    assert list(artifacts.releases()) == [release]
    zero_metrics = [
        (name, *[0] * 6, *[0.0] * 4)
        for name in ("model", "name_filter", "signature_filter")
    ]
    assert_same_rows(offline.compare_on_test_set(empty_df, artifacts), zero_metrics)


def test_backtest_labels_affect_only_later_hours(spark, odd_tables):
    features_df = with_edit_features(
        inputs.load_edits_with_intervals(spark, odd_tables)
    )
    scores = backtest_retraining(features_df, FEW_TREES).drop("label")
    cutoff_hour = sorted({row.hour_start for row in scores.collect()})[1]
    flipped_df = features_df.withColumn(
        "bot", col("bot") == (hour_start() < cutoff_hour)
    )
    changed_scores = (
        backtest_retraining(flipped_df, FEW_TREES).drop("label").subtract(scores)
    )
    assert changed_scores.agg(F.min("hour_start")).first()[0] > cutoff_hour


@pytest.fixture(scope="module")
def trained(spark, medium_tables, tmp_path_factory):
    """Run the training queries concurrently with default settings; map each to its rows and any output directory."""
    queries_with_output = [
        training.train_bot_classifier,
        training.train_early_stopping,
        training.train_and_seed_blocklist,
        training.compare_detectors,
        training.publish_model_trees,
        training.model_roundtrip_scores,
        streams.feed_to_verdicts,
        streams.screen_with_model_refresh,
    ]
    output_dirs = {
        query: [str(tmp_path_factory.mktemp("trained"))]
        for query in queries_with_output
    }
    output_dirs |= {training.train_stratified: [], training.hourly_retrain_backtest: []}

    def run_query(query):
        return (
            query(spark, medium_tables, *output_dirs[query]).collect(),
            *output_dirs[query],
        )

    return dict(
        zip(
            output_dirs,
            run_concurrently(
                spark,
                (partial(run_query, query) for query in output_dirs),
                len(output_dirs),
            ),
        )
    )


def mean_loss(labelled_scores):
    losses = [
        -math.log(score if label else 1 - score) for label, score in labelled_scores
    ]
    return sum(losses) / len(losses)


def assert_beats_baseline(rows):
    base_rate = sum(row.label for row in rows) / len(rows)
    assert mean_loss((row.label, row.score) for row in rows) < 0.9 * mean_loss(
        (row.label, base_rate) for row in rows
    )


def load_saved_trees(spark, artifacts_dir, version=None):
    return [
        tree._asdict() for tree in Artifacts(spark, artifacts_dir).load_model(version)
    ]


def load_saved_filter(spark, artifacts_dir):
    bloom = Artifacts(spark, artifacts_dir).load_blocklist()
    return ReferenceBloomFilter(
        bloom.shape.size, bloom.shape.hash_count, set_bits(bloom)
    )


def reference_scores(spark, data_dir, trees, split):
    rows = (
        with_capture_features(inputs.load_split_capture(spark, data_dir))
        .filter(col("split") == split)
        .collect()
    )
    return [(row, by_hand.score(trees, row)) for row in rows]


def test_classifier_beats_baseline_on_test_split_and_matches_report(
    spark, medium_tables, trained
):
    report, output_dir = trained[training.train_bot_classifier]
    assert {row.split: row.edits for row in report} == {
        "train": 4000,
        "validation": 500,
        "test": 500,
    }
    [metrics] = [row for row in report if row.split == "test"]
    scored = reference_scores(
        spark, medium_tables, load_saved_trees(spark, output_dir), "test"
    )
    confusion = Counter((row.bot, score >= 0.5) for row, score in scored)
    assert confusion == {
        (True, True): metrics.tp,
        (False, True): metrics.fp,
        (True, False): metrics.fn,
        (False, False): metrics.tn,
    }
    assert metrics.log_loss == pytest.approx(
        mean_loss((row.bot, score) for row, score in scored)
    )
    assert metrics.log_loss < 0.9 * mean_loss(
        (row.bot, metrics.bot_edits / metrics.edits) for row, _ in scored
    )
    assert metrics.accuracy > 1 - metrics.bot_edits / metrics.edits


def test_published_trees_match_loaded_model_and_training_is_deterministic(
    spark, trained
):
    rows, output_dir = trained[training.publish_model_trees]
    assert sorted(row.tree_id for row in rows) == list(range(100))
    assert all(
        2 <= len(row.leaf_value) <= 31 and all(map(math.isfinite, row.threshold))
        for row in rows
    )
    assert [Tree(*row[1:])._asdict() for row in sorted(rows)] == load_saved_trees(
        spark, output_dir
    )
    assert load_saved_trees(spark, output_dir) == load_saved_trees(
        spark, trained[training.train_bot_classifier][1]
    )


def test_early_stopping_saves_trees_up_to_best_validation_loss(
    spark, medium_tables, trained
):
    loss_curve, output_dir = trained[training.train_early_stopping]
    best = min(loss_curve, key=lambda row: (row.validation_loss, row.trees))
    assert sorted(row.trees for row in loss_curve) == list(range(1, 101))
    assert [row for row in loss_curve if row.kept] == [best]
    trees = load_saved_trees(spark, output_dir)
    assert len(trees) == best.trees
    for split, loss in {
        "train": best.train_loss,
        "validation": best.validation_loss,
    }.items():
        scored = reference_scores(spark, medium_tables, trees, split)
        assert loss == pytest.approx(
            mean_loss((row.bot, score) for row, score in scored)
        )


def test_seeded_blocklist_contains_exactly_the_confirmed_bots(
    spark, medium_tables, trained
):
    accounts, output_dir = trained[training.train_and_seed_blocklist]
    scored = reference_scores(
        spark, medium_tables, load_saved_trees(spark, output_dir), "test"
    )
    scored_with_username = [
        (row, score) for row, score in scored if row.username is not None
    ]
    bot_counts = Counter(row.username for row, _ in scored_with_username if row.bot)
    confirmed = Counter(
        row.username for row, score in scored_with_username if row.bot and score >= 0.5
    )
    bloom = ReferenceBloomFilter.holding(confirmed)
    edit_counts = Counter(row.username for row, _ in scored_with_username)
    assert sorted(accounts) == sorted(
        (name, edit_counts[name], bot_counts[name], confirmed[name], name in bloom)
        for name in edit_counts
    )
    assert (
        load_saved_filter(spark, output_dir).bits == bloom.bits
        and confirmed.total() >= bot_counts.total() / 3
    )
    report = spark.read.json(f"{output_dir}/reports/bots/v000001").first()
    known_bot_count = inputs.load_bot_names(spark, medium_tables).count()
    assert (report.known_bots, report.confirmed_bots) == (
        known_bot_count,
        len(confirmed),
    )


def test_detector_comparison_matches_individual_detectors(
    spark, medium_tables, trained
):
    comparison, output_dir = trained[training.compare_detectors]
    [metrics] = [
        row for row in trained[training.train_bot_classifier][0] if row.split == "test"
    ]
    expected = {"model": (metrics.tp, metrics.fp, metrics.fn, metrics.tn)}
    detectors = {
        "name_filter": filters.name_detector,
        "signature_filter": filters.signature_detector,
    }
    for name, detector in detectors.items():
        counts = Counter(
            (row.bot_ground_truth, row.hit)
            for row in detector(spark, medium_tables).collect()
        )
        expected[name] = (
            counts[True, True],
            counts[False, True],
            counts[True, False],
            counts[False, False],
        )
    assert {
        row.detector: (row.tp, row.fp, row.fn, row.tn) for row in comparison
    } == expected
    saved_report = spark.read.json(f"{output_dir}/reports/detector_confusion/v000001")
    matrices = saved_report.select("detector", "truth", "pred", "edits")
    label_pairs = (1, 1), (0, 1), (1, 0), (0, 0)
    assert_same_rows(
        matrices,
        [
            (name, *pair, n)
            for name, counts in expected.items()
            for pair, n in zip(label_pairs, counts)
        ],
    )


def test_reloaded_model_matches_fitted_model_on_live_edits(trained):
    rows, _ = trained[training.model_roundtrip_scores]
    assert all(row.score == row.reloaded_score for row in rows)
    assert_beats_baseline(rows)


def test_stratified_predictions_align_with_source_rows(spark, medium_tables, trained):
    [rows] = trained[training.train_stratified]
    test_df = features.stratified_split(spark, medium_tables).filter("split = 'test'")
    expected = test_df.join(inputs.capture(spark, medium_tables), "row_id").select(
        "row_id", "username", "label"
    )
    assert_same_rows(expected, [row[:3] for row in rows])
    assert all(row.pred == (row.score >= 0.5) for row in rows)
    assert_beats_baseline(rows)


def test_backtest_scores_every_edit_after_first_hour(medium_tables, trained):
    [rows] = trained[training.hourly_retrain_backtest]
    edits = by_hand.build_timed_edits(read_table_rows(medium_tables, "edit_events"))
    hourly_edits = [
        (edit["edit_id"], by_hand.window_start(edit, 3600), edit["bot"])
        for edit in edits
    ]
    assert sorted(row[:3] for row in rows) == [
        edit for edit in hourly_edits if edit[1] > hourly_edits[0][1]
    ]
    assert_beats_baseline(rows)


def test_end_to_end_pipeline_screens_feed_with_saved_artifacts(
    spark, medium_tables, trained
):
    verdicts, output_dir = trained[streams.feed_to_verdicts]
    artifacts_dir = f"{output_dir}/v000001/artifacts"
    edits = by_hand.build_timed_edits(
        by_hand.parse_events(read_table_rows(medium_tables, "edit_lines"))
    )
    expected = by_hand.screen_edits(
        edits,
        load_saved_trees(spark, artifacts_dir),
        load_saved_filter(spark, artifacts_dir),
        feedback=False,
    )
    expected_rows = by_hand.columns(
        expected, "edit_id", "username", "bot", "score", "verdict"
    )
    assert_same_rows(spark.createDataFrame(verdicts), expected_rows)

    bot_scores, human_scores = (
        [row.score for row in verdicts if row.bot is flag and row.score]
        for flag in (True, False)
    )
    assert sum(bot_scores) / len(bot_scores) > sum(human_scores) / len(human_scores)
    published = read_csv_records(
        f"{output_dir}/v000001/scored_csv", invented.SCORED_HEADER
    )
    assert len(published) == len(bot_scores + human_scores) < len(verdicts)


def test_screening_runs_during_retraining_and_switches_release_at_expected_edit(
    spark, medium_tables, trained
):
    verdicts, output_dir = trained[streams.screen_with_model_refresh]
    versions = [(row.model_version, row.filter_version) for row in sorted(verdicts)]
    assert versions == sorted(versions) and set(versions) == {(1, 1), (2, 2)}

    edits = by_hand.build_timed_edits(read_table_rows(medium_tables, "edit_events"))
    cutover = versions.index((2, 2))
    edit_ids = [
        event["edit_id"] for event in read_table_rows(medium_tables, "edit_events")
    ]
    assert (
        edits[cutover - 1]["edit_id"]
        < edit_ids[len(edit_ids) * 3 // 4]
        <= edits[cutover]["edit_id"]
    )
    first_step_path = Path(output_dir, "v000001/progress/step=000000000000.json")
    assert (
        first_step_path.stat().st_mtime
        < Path(output_dir, "artifacts/model/v000002").stat().st_mtime
    )
    old_artifacts = read_table_rows(
        medium_tables, "model_trees"
    ), read_deployed_blocklist(medium_tables)
    new_artifacts = load_saved_trees(
        spark, f"{output_dir}/artifacts"
    ), load_saved_filter(spark, f"{output_dir}/artifacts")
    expected = by_hand.screen_edits(edits[:cutover], *old_artifacts, feedback=False)
    expected += by_hand.screen_edits(edits[cutover:], *new_artifacts, feedback=False)
    columns = ("edit_id", "username", "score", "verdict")
    assert_same_rows(
        spark.createDataFrame(verdicts).select(*columns),
        by_hand.columns(expected, *columns),
    )
