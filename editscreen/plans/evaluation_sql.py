"""DuckDB SQL reference queries for ``editscreen.plans.evaluation``."""

from editscreen.plans.inputs_sql import (
    EDITS,
    HOUR_START,
    KNOWN_BOTS,
    PREDICTIONS,
    SCORED,
    SPLIT_CAPTURE,
    finite_number,
    leaf_value_ctes,
    classification_metrics,
)

DECISIONS = """
SELECT DISTINCT edit_id, score, (score >= 0.5)::INT AS offline_bot, (score > 0.2::DOUBLE)::INT AS online_bot
FROM logged_scores"""

ALIGNED_PREDICTIONS = f"""
WITH {PREDICTIONS} SELECT edit_id, username, bot::INT AS truth, score, (score >= 0.5)::INT AS pred FROM predictions"""

CONFUSION_MATRIX = f"""
SELECT truth, pred, count(edit_id) AS edits
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (truth, pred) LEFT JOIN ({ALIGNED_PREDICTIONS}) USING (truth, pred)
GROUP BY truth, pred"""

METRICS = f"""
WITH {PREDICTIONS}
SELECT {classification_metrics("score >= 0.5")}, avg(-ln(greatest(if(bot, score, 1 - score), 1e-15))) AS log_loss FROM predictions"""

GATED_OUTCOMES = f"""
WITH {PREDICTIONS}, {KNOWN_BOTS}
SELECT count(*) FILTER (bot AND score >= 0.5 AND known) AS tp, count(*) FILTER (NOT bot AND score >= 0.5) AS fp,
       count(*) FILTER (bot AND score < 0.5) AS fn, count(*) FILTER (NOT bot AND score < 0.5) AS tn,
       count(*) FILTER (bot AND score >= 0.5 AND NOT known) AS uncounted
FROM (SELECT *, coalesce("user" IN (FROM known_bots), false) AS known FROM predictions)"""

CONFIRMED_BOTS = f"""
WITH {PREDICTIONS}, {KNOWN_BOTS}
SELECT username, count(*) AS confirmed_edits FROM predictions
WHERE bot AND score >= 0.5 AND "user" IN (FROM known_bots) GROUP BY username"""

QUALITY_BY_THRESHOLD = f"""
WITH {PREDICTIONS}
SELECT threshold_pct, {classification_metrics("score > threshold_pct / 100")}
FROM (SELECT unnest(range(101))::INT AS threshold_pct) LEFT JOIN predictions ON true
GROUP BY threshold_pct"""

_CAPTURE_FEATURES = f"""
SELECT row_id AS id, time_interval, coalesce({finite_number("edit_size")}, 0) AS edit_size, comment
FROM captured_edits"""

LOSS_BY_TREE_COUNT = f"""
WITH RECURSIVE {SPLIT_CAPTURE}, {leaf_value_ctes(_CAPTURE_FEATURES)},
staged AS (
    SELECT id AS row_id, row_number() OVER boosting::INT AS trees, 1 / (1 + exp(-sum(leaf) OVER boosting)) AS score
    FROM leaves WINDOW boosting AS (PARTITION BY id ORDER BY tree_id))
SELECT split, trees, count(*) AS edits, avg(-ln(greatest(if(bot_ground_truth, score, 1 - score), 1e-15))) AS log_loss
FROM staged JOIN split_capture USING (row_id)
GROUP BY split, trees"""

QUALITY_BY_WIKI_AND_HOUR = f"""
WITH RECURSIVE {EDITS}, {SCORED}
SELECT wiki, {HOUR_START} AS hour_start, {classification_metrics("score >= 0.5")}, avg(score) AS mean_score
FROM scored GROUP BY wiki, hour_start"""

SUSPECTED_UNFLAGGED_BOTS = f"""
WITH RECURSIVE {EDITS}, {SCORED}
SELECT username, count(*) AS edits, count(*) FILTER (score >= 0.5) AS predicted_bot_edits,
       count(DISTINCT title) AS titles, avg(score) AS mean_score
FROM scored WHERE username != '' GROUP BY username
HAVING NOT bool_or(bot) AND predicted_bot_edits > 0"""
