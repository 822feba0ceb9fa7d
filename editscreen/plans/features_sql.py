"""DuckDB SQL reference queries for ``editscreen.plans.features``."""

from editscreen.functions.keywords import TOKENS
from editscreen.plans.inputs_sql import (
    COMMENT_KEYWORDS,
    EDITS,
    SIGNED,
    SPLIT_CAPTURE,
    finite_number,
    keyword_flags,
)

TITLE_INTERVALS = (
    f"WITH {EDITS} SELECT edit_id, title, timestamp, time_interval FROM edits"
)

RESUMED_INTERVALS = f"""
WITH {EDITS}
SELECT edit_id, title, coalesce(time_interval, timestamp - last_timestamp) AS time_interval,
       edits.time_interval IS NULL AND last_timestamp IS NOT NULL AS from_state
FROM edits LEFT JOIN title_state USING (title)"""

PAGE_INTERVALS = f"""
WITH {EDITS}
SELECT edit_id, wiki, title,
       timestamp - lag(timestamp) OVER (PARTITION BY wiki, title ORDER BY timestamp, edit_id) AS time_interval
FROM edits"""

MERGED_TITLE_STATE = f"""
WITH {EDITS},
latest AS (SELECT title, arg_max(timestamp, edit_id) AS edited FROM edits WHERE title IS NOT NULL GROUP BY title)
SELECT title, edited AS last_timestamp, if(title IN (SELECT title FROM title_state), 'updated', 'inserted') AS action
FROM latest
UNION ALL
SELECT title, last_timestamp, 'kept' FROM title_state ANTI JOIN latest USING (title)"""

KEYWORDS_BY_EDIT = (
    f"SELECT edit_id, {COMMENT_KEYWORDS} AS comment_keywords FROM edit_events"
)

SIGNATURES = f"WITH {EDITS}, {SIGNED} SELECT edit_id, signature FROM signed"

SERVING_FEATURES = f"""
WITH {EDITS} SELECT edit_id, time_interval, coalesce(edit_size, 0) AS edit_size, {keyword_flags()} FROM edits"""

TRAINING_MATRIX = f"""
SELECT row_id, bot_ground_truth::INT AS label, time_interval, coalesce({finite_number("edit_size")}, 0) AS edit_size,
       {keyword_flags(sorted(TOKENS))}
FROM captured_edits"""

VOCABULARY = f"""
WITH {SPLIT_CAPTURE}
SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS token_index,
       count(*) FILTER (split = 'train') AS train_edits,
       count(*) FILTER (split = 'validation') AS validation_edits,
       count(*) FILTER (split = 'test') AS test_edits
FROM (SELECT split, unnest(string_split({COMMENT_KEYWORDS}, ' ')) AS token FROM split_capture)
GROUP BY token
HAVING train_edits > 0"""

TOKEN_COUNTS = f"""
WITH {SPLIT_CAPTURE}, vocabulary AS (SELECT coalesce(list(token ORDER BY token), []) AS tokens FROM ({VOCABULARY}))
SELECT row_id, split, list_transform(tokens, lambda token: list_contains(found, token)::INT) AS token_counts
FROM (SELECT *, string_split({COMMENT_KEYWORDS}, ' ') AS found FROM split_capture), vocabulary"""

TIME_RANKS = f"WITH {SPLIT_CAPTURE} SELECT row_id, time_rank, split FROM split_capture"
