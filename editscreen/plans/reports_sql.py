"""DuckDB reference queries for ``editscreen.plans.reports``."""

from editscreen.plans.inputs_sql import (
    BATCH_START,
    CLASS_COUNTS,
    COMMENT_KEYWORDS,
    EDITS,
    SIGNED,
    SPLIT_CAPTURE,
    percentage,
)

CLASS_DISTRIBUTION = f"""
WITH {EDITS}
SELECT {CLASS_COUNTS},
       {percentage("bot_edits", "total_edits")} AS bot_pct, {percentage("human_edits", "total_edits")} AS human_pct
FROM edits"""

RUNNING_COUNTS = f"""
WITH {EDITS}
SELECT *, sum(total_edits) OVER so_far::BIGINT AS running_total, sum(bot_edits) OVER so_far::BIGINT AS running_bots,
       sum(human_edits) OVER so_far::BIGINT AS running_humans
FROM (SELECT {BATCH_START} AS batch_start, {CLASS_COUNTS} FROM edits GROUP BY batch_start)
WINDOW so_far AS (ORDER BY batch_start)"""

BUDGET_STOPS = f"""
SELECT budget, count(batch_start) AS batches, coalesce(sum(kept.total_edits), 0)::BIGINT AS total_edits,
       coalesce(sum(bot_edits), 0)::BIGINT AS bot_edits, max(batch_start) AS last_batch_start,
       coalesce(sum(kept.total_edits), 0) >= budget AS reached
FROM (SELECT unnest([400, 4000, 40000])::BIGINT AS budget)
LEFT JOIN ({RUNNING_COUNTS}) kept ON running_total - kept.total_edits < budget
GROUP BY budget"""

KNOWN_BOT_EDITS = """
SELECT username, count(*) AS bot_edits FROM captured_edits
WHERE bot_ground_truth AND username IS NOT NULL GROUP BY username"""

SPLIT_SUMMARY = f"""
WITH {SPLIT_CAPTURE},
trained_on AS (SELECT DISTINCT username, true AS seen FROM split_capture WHERE split = 'train')
SELECT split, count(*) AS edits, count(*) FILTER (bot_ground_truth) AS bot_edits,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT username) AS users, count(DISTINCT username) FILTER (seen IS NULL) AS unseen_users
FROM split_capture LEFT JOIN trained_on USING (username)
GROUP BY split"""

BOT_SHARE_BY_KEYWORDS = f"""
SELECT {COMMENT_KEYWORDS} AS comment_keywords, count(*) AS edits, count(*) FILTER (bot_ground_truth) AS bot_edits,
       bot_edits / edits AS bot_share, count(DISTINCT username) AS users
FROM captured_edits GROUP BY comment_keywords"""

CLASSES_BY_SIGNATURE = f"""
WITH {EDITS}, {SIGNED}
SELECT signature, count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits,
       count(DISTINCT "user") AS users, bot_edits > 0 AND human_edits > 0 AS ambiguous
FROM signed GROUP BY signature"""
