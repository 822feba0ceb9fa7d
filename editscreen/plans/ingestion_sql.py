"""DuckDB SQL reference queries for ``editscreen.plans.ingestion``."""

from editscreen.plans.inputs_sql import (
    EDITS,
    FORMATTED_TIME,
    HOUR_START,
    TRAINING_COLUMNS,
    line_validation_ctes,
)

DECODED_LINES = f"WITH {line_validation_ctes('FROM edit_lines')} SELECT * FROM decoded"

REJECTED_LINES = f"""
WITH {line_validation_ctes("FROM edit_lines")}
SELECT line_id, reason, value FROM inspected WHERE reason IS NOT NULL"""

FLAT_EDITS = f"""
WITH {EDITS}
SELECT edit_id, title, username, timestamp, bot::INT AS label, comment, edit_size, {FORMATTED_TIME} AS formatted_time
FROM edits"""

BACKFILLED_TRAINING_TABLE = f"""
WITH {line_validation_ctes("SELECT line_id, value[7:] AS value FROM feed_lines WHERE starts_with(value, 'data: ')")}
SELECT line_id, {TRAINING_COLUMNS}
FROM (SELECT *, length_new - length_old AS edit_size,
             timestamp - lag(timestamp) OVER (PARTITION BY title ORDER BY line_id) AS time_interval
      FROM decoded)"""

HOURLY_TRAINING_TABLE = f"""
WITH {EDITS}, hourly AS (SELECT * EXCLUDE (time_interval), {HOUR_START} AS hour_start FROM edits)
SELECT edit_id, hour_start, {TRAINING_COLUMNS}
FROM (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY title ORDER BY hour_start, edit_id) AS time_interval
      FROM hourly)"""

TRAINING_CSV_ROWS = """
SELECT nullif(title, '') AS title, nullif(username, '') AS username, timestamp, bot_ground_truth, time_interval,
       nullif(comment, '') AS comment, nullif(edit_size, '') AS edit_size, nullif(formatted_time, '') AS formatted_time
FROM captured_edits"""
