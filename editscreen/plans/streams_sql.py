"""DuckDB reference queries for ``editscreen.plans.streams``, computed without micro-batching."""

from editscreen.plans.features_sql import RESUMED_INTERVALS
from editscreen.plans.inputs_sql import (
    BATCH_START,
    CLASS_COUNTS,
    DEPLOYED_HITS,
    EDITS,
    FILTERS,
    KNOWN_BOTS,
    filter_growth_ctes,
    line_validation_ctes,
    percentage,
    positions,
    sized_for,
)
from editscreen.plans.screening_sql import SCREENING_CTES, screening_ctes

PAYLOADS = "SELECT line_id, value[7:] AS payload FROM feed_lines WHERE starts_with(value, 'data: ')"

LINES_PER_BATCH = f"""
WITH {line_validation_ctes("FROM edit_lines")}
SELECT {BATCH_START} AS batch_start, count(*) AS total_lines, count(*) - count(reason) AS valid_lines,
       count(reason) AS invalid_lines
FROM inspected GROUP BY batch_start"""

FILTER_TOTALS = f"""
WITH {EDITS}, {FILTERS}, {DEPLOYED_HITS}
SELECT {CLASS_COUNTS},
       count(*) FILTER (bot AND hit) AS true_positives, count(*) FILTER (NOT bot AND hit) AS false_positives
FROM edits JOIN deployed_hits USING (username)"""

INTERVALS = f"WITH {EDITS} SELECT edit_id, title, time_interval FROM edits"

RECENT_INTERVALS = f"""
WITH {EDITS}
SELECT edit_id, title,
       CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at)) OVER arrival <= 3600000000
            THEN timestamp - lag(timestamp) OVER arrival END AS time_interval
FROM edits WINDOW arrival AS (PARTITION BY title ORDER BY received_at, edit_id)"""

INTERVALS_AFTER_SAVED_TITLES = (
    f"SELECT edit_id, title, time_interval FROM ({RESUMED_INTERVALS})"
)

LAST_TIMESTAMPS = f"""
WITH {EDITS}, latest AS (SELECT title, arg_max(timestamp, edit_id) AS last_timestamp FROM edits GROUP BY title)
FROM latest
UNION ALL
SELECT title, last_timestamp FROM title_state ANTI JOIN latest USING (title)"""

BLOCKLIST_GROWTH = f"""
WITH {EDITS}, {FILTERS}, {DEPLOYED_HITS}, {filter_growth_ctes("FROM edits WHERE bot")},
gains AS (SELECT edit_id, count(*) AS gained FROM new_bits GROUP BY edit_id)
SELECT {BATCH_START} AS batch_start, count(*) AS edits, count(*) FILTER (bot AND hit) AS true_positives,
       count(*) FILTER (bot AND NOT hit) AS missed_bots, count(*) FILTER (NOT bot AND hit) AS false_positives,
       coalesce(sum(gained), 0)::BIGINT AS new_bits
FROM edits JOIN growing_hits USING (edit_id) LEFT JOIN gains USING (edit_id)
GROUP BY batch_start"""

SCREEN_HEALTH = f"""
WITH {SCREENING_CTES},
gains AS (SELECT edit_id, count(*) AS gained FROM new_bits GROUP BY edit_id),
running AS (
    SELECT DISTINCT batch_start,
           count(*) FILTER (bot) OVER so_far AS bot_edits, count(*) FILTER (NOT bot) OVER so_far AS human_edits,
           count(*) FILTER (bot AND hit) OVER so_far AS true_positives,
           count(*) FILTER (NOT bot AND hit) OVER so_far AS false_positives,
           count(*) FILTER (verdict = 'flagged') OVER so_far AS insertions,
           ((SELECT count(*) FROM deployed_bits) + coalesce(sum(gained) OVER so_far, 0))::BIGINT AS set_bits
    FROM (SELECT *, {BATCH_START} AS batch_start FROM adaptive LEFT JOIN gains USING (edit_id))
    WINDOW so_far AS (ORDER BY batch_start))
SELECT batch_start, bot_edits, human_edits, true_positives, false_positives,
       {percentage("false_positives", "human_edits")} AS false_positive_pct, insertions, running.set_bits,
       pow(running.set_bits / size, hash_count) AS current_fp_rate, current_fp_rate > fp_rate AS overfull
FROM running, (FROM stored_filters SEMI JOIN deployed USING (filter_name))"""

_EDITS_WITH_TITLE_TTL = f"""recent AS (
    WITH {EDITS}
    SELECT * REPLACE (if(clock - lag(clock) OVER page <= 3600000000, time_interval, NULL) AS time_interval)
    FROM (SELECT *, max(epoch_us(received_at)) OVER (ORDER BY edit_id) AS clock FROM edits)
    WINDOW page AS (PARTITION BY title ORDER BY edit_id)),
edits AS (FROM recent)"""

VERDICTS_WITH_TITLE_TTL = f"""
WITH {screening_ctes(_EDITS_WITH_TITLE_TTL)}
SELECT edit_id, username, if(hit, NULL, score) AS score, verdict FROM adaptive"""

ACCOUNTS_AFTER_REBUILD = f"""
WITH {SCREENING_CTES}, {KNOWN_BOTS},
accounts AS (
    SELECT username, count(*) FILTER (verdict = 'blocked') AS blocked_edits, bool_or(verdict = 'flagged') AS flagged
    FROM adaptive FULL JOIN (SELECT username FROM known_bots) USING (username) GROUP BY ALL),
{positions("old_positions", "FROM (SELECT username FROM accounts), deployed")},
old_hits AS (
    SELECT username,
           bool_and(bit_position IN (FROM deployed_bits UNION SELECT bit_position FROM new_bits)) AS hit_before
    FROM old_positions GROUP BY username),
listed AS MATERIALIZED (
    SELECT username, blocked_edits,
           CASE WHEN flagged THEN 'flagged'
                WHEN hit_before AND username IN (SELECT username FROM known_bots) THEN 'known_bot' END AS listed_as,
           hit_before
    FROM accounts JOIN old_hits USING (username)),
shape AS (SELECT {sized_for("2 * count(listed_as)")} FROM listed),
{positions("rebuilt_positions", "FROM listed, shape")}
SELECT username, blocked_edits, listed_as, hit_before,
       bool_and(bit_position IN (SELECT bit_position FROM rebuilt_positions WHERE listed_as IS NOT NULL)) AS hit_after
FROM rebuilt_positions GROUP BY ALL"""
