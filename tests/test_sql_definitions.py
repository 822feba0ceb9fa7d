"""Tests that each query expressible in SQL matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from editscreen.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    filters,
    filters_sql,
    ingestion,
    ingestion_sql,
    reports,
    reports_sql,
    screening,
    screening_sql,
    streams,
    streams_sql,
)
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql, settings

DEFINITIONS = {
    ingestion.decode_edit_lines: ingestion_sql.DECODED_LINES,
    ingestion.quarantine_bad_lines: ingestion_sql.REJECTED_LINES,
    ingestion.flatten_edits: ingestion_sql.FLAT_EDITS,
    ingestion.backfill_training_table: ingestion_sql.BACKFILLED_TRAINING_TABLE,
    ingestion.append_hourly_capture: ingestion_sql.HOURLY_TRAINING_TABLE,
    ingestion.export_training_csv: ingestion_sql.TRAINING_CSV_ROWS,
    features.title_intervals: features_sql.TITLE_INTERVALS,
    features.resume_title_intervals: features_sql.RESUMED_INTERVALS,
    features.wiki_page_intervals: features_sql.PAGE_INTERVALS,
    features.upsert_title_state: features_sql.MERGED_TITLE_STATE,
    features.comment_keywords: features_sql.KEYWORDS_BY_EDIT,
    features.edit_signatures: features_sql.SIGNATURES,
    features.serving_features: features_sql.SERVING_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.keyword_vocabulary: features_sql.VOCABULARY,
    features.keyword_counts: features_sql.TOKEN_COUNTS,
    features.chronological_split: features_sql.TIME_RANKS,
    reports.class_distribution: reports_sql.CLASS_DISTRIBUTION,
    reports.batch_running_counts: reports_sql.RUNNING_COUNTS,
    reports.budget_cutoff: reports_sql.BUDGET_STOPS,
    reports.distinct_bots: reports_sql.KNOWN_BOT_EDITS,
    reports.split_summary: reports_sql.SPLIT_SUMMARY,
    reports.keyword_class_profile: reports_sql.BOT_SHARE_BY_KEYWORDS,
    reports.signature_overlap: reports_sql.CLASSES_BY_SIGNATURE,
    filters.bloom_sizing: filters_sql.SIZES_FOR_RATES,
    filters.bloom_fill_forecast: filters_sql.FP_RATES_OVER_TIME,
    filters.bloom_build: filters_sql.KNOWN_BOT_BITS,
    filters.seed_blocklist: filters_sql.CONFIRMED_BOT_BITS,
    filters.bloom_load_and_validate: filters_sql.FILTER_HEALTH,
    filters.bloom_probe: filters_sql.ACCOUNT_PROBES,
    filters.bloom_gate: filters_sql.GATED_EDITS,
    filters.bloom_error_report: filters_sql.ERRORS_BY_FILTER,
    filters.bloom_extend: filters_sql.BITS_ADDED_BY_KNOWN_BOTS,
    filters.bloom_merge: filters_sql.BLOCKED_BY_MERGED_FILTER,
    filters.bloom_insertion_report: filters_sql.INSERTIONS_BY_STAGE,
    filters.name_detector: filters_sql.NAME_DETECTIONS,
    evaluation.threshold_decisions: evaluation_sql.DECISIONS,
    evaluation.align_predictions: evaluation_sql.ALIGNED_PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.METRICS,
    evaluation.gated_confusion: evaluation_sql.GATED_OUTCOMES,
    evaluation.confirmed_bots: evaluation_sql.CONFIRMED_BOTS,
    evaluation.threshold_sweep: evaluation_sql.QUALITY_BY_THRESHOLD,
    evaluation.loss_by_round: evaluation_sql.LOSS_BY_TREE_COUNT,
    evaluation.hourly_model_quality: evaluation_sql.QUALITY_BY_WIKI_AND_HOUR,
    evaluation.suspected_unflagged_bots: evaluation_sql.SUSPECTED_UNFLAGGED_BOTS,
    screening.score_edits: screening_sql.SCORES,
    screening.explain_scores: screening_sql.SHAPLEY_EFFECTS,
    screening.screen_edits: screening_sql.STATIC_VERDICTS,
    screening.adaptive_screen: screening_sql.ADAPTIVE_VERDICTS,
    screening.screen_outcome_report: screening_sql.OUTCOMES_BY_SCREEN,
    screening.wrongly_blocked_users: screening_sql.BLOCKED_HUMANS,
    screening.exact_blocklist_screen: screening_sql.EXACT_LIST_VERDICTS,
    screening.export_scored_csv: screening_sql.SCORED_CSV_ROWS,
    streams.relay_feed_stream: streams_sql.PAYLOADS,
    streams.stream_line_batches: streams_sql.LINES_PER_BATCH,
    streams.stream_running_counts: streams_sql.FILTER_TOTALS,
    streams.stream_title_intervals: streams_sql.INTERVALS,
    streams.stream_expiring_intervals: streams_sql.RECENT_INTERVALS,
    streams.stream_resumed_intervals: streams_sql.INTERVALS_AFTER_SAVED_TITLES,
    streams.stream_title_handover: streams_sql.LAST_TIMESTAMPS,
    streams.stream_adaptive_screen: screening_sql.ADAPTIVE_VERDICTS,
    streams.stream_screen_health: streams_sql.SCREEN_HEALTH,
    streams.stream_expiring_screen: streams_sql.VERDICTS_WITH_TITLE_TTL,
    streams.stream_blocklist_rebuild: streams_sql.ACCOUNTS_AFTER_REBUILD,
    streams.stream_blocklist_growth: streams_sql.BLOCKLIST_GROWTH,
}

# The edge-case tables also exercise the query plans used for very large inputs.
SETTINGS = {"small_tables": {}, "odd_tables": LARGE_SCALE_SETTINGS, "empty_tables": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(spark, request):
    """Return completed comparison futures for one dataset. Small queries use one core each, so they run in parallel."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), DEFINITIONS[query], data_dir)

    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare, query) for query in reversed(DEFINITIONS)}


@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
