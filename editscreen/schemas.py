"""Explicit schemas for all of the library's inputs. Schema inference is never used."""

# Text lines with their arrival order and time, holding either the raw feed or one JSON document per line.
LINES = "line_id BIGINT, received_at TIMESTAMP, value STRING"

# Decoded change events; edit_id is the arrival order and bot is the flag provided by the feed.
EDIT_EVENTS = (
    "edit_id BIGINT, received_at TIMESTAMP, wiki STRING, event_type STRING, title STRING, user STRING, "
    "timestamp BIGINT, bot BOOLEAN, comment STRING, length STRUCT<old: BIGINT, new: BIGINT>"
)

# The labelled CSV written by a capture. edit_size is read as a string because old captures contain malformed values.
TRAINING_CSV = (
    "title STRING, username STRING, timestamp DOUBLE, bot_ground_truth BOOLEAN, time_interval DOUBLE, "
    "comment STRING, edit_size STRING, formatted_time STRING"
)

# Captured edits as a table; row_id is the capture order.
CAPTURED_EDITS = f"row_id BIGINT, {TRAINING_CSV}"

# The CSV published by screening. It omits usernames, and is_bot_predicted is a probability.
SCORED_CSV = (
    "title STRING, timestamp DOUBLE, is_bot_predicted DOUBLE, time_interval DOUBLE, "
    "comment STRING, edit_size BIGINT, formatted_time STRING"
)

# Whole training CSV files, one per row.
CAPTURE_FILES = "file_id BIGINT, content STRING"

# Bot probabilities logged by a classifier; retries produce duplicate rows and failed calls produce null scores.
LOGGED_SCORES = "edit_id BIGINT, score DOUBLE"

# The timestamp of the last edit seen for each title.
TITLE_STATE = "title STRING, last_timestamp DOUBLE"

# A Bloom filter as a JSON document, with one array entry per bit.
FILTER_FILE = "size BIGINT, hash_count INT, fp_rate DOUBLE, bit_array ARRAY<INT>"
STORED_FILTERS = f"filter_name STRING, {FILTER_FILE}"

# One boosted tree per row; see editscreen.model.trees.Tree.
MODEL_TREES = (
    "tree_id BIGINT, split_feature ARRAY<STRING>, threshold ARRAY<DOUBLE>, missing_left ARRAY<BOOLEAN>, "
    "left_child ARRAY<INT>, right_child ARRAY<INT>, leaf_value ARRAY<DOUBLE>"
)

TABLES = {
    "feed_lines": LINES,
    "edit_lines": LINES,
    "edit_events": EDIT_EVENTS,
    "captured_edits": CAPTURED_EDITS,
    "capture_files": CAPTURE_FILES,
    "logged_scores": LOGGED_SCORES,
    "title_state": TITLE_STATE,
    "stored_filters": STORED_FILTERS,
    "model_trees": MODEL_TREES,
}
