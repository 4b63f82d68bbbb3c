"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from sensorlake.monitoring.sql import PASS_FAIL_MEANS
from sensorlake.sql_fragments import (
    BRONZE_CELLS,
    IMPUTED_ROWS,
    RESULT_COUNTS,
    TEST_TIME,
    nan_to_null,
    query,
)

JOINED_UNITS = query(
    BRONZE_CELLS,
    IMPUTED_ROWS,
    f"""
SELECT row_id, sensors, label, {TEST_TIME} AS tested_at
FROM filled s JOIN raw_labels l USING (row_id)
WHERE l.loaded_at BETWEEN s.loaded_at - INTERVAL 168 HOURS AND s.loaded_at + INTERVAL 168 HOURS""",
)

TESTS_BY_MONTH = f"""
SELECT strftime({TEST_TIME}, '%Y-%m') AS month, count(*) AS n_tests, {RESULT_COUNTS}
FROM (SELECT DISTINCT * FROM label_feed) WHERE month IS NOT NULL GROUP BY month"""

MISSING_RATIOS = query(
    BRONZE_CELLS,
    """
SELECT sensor_idx, n_units, n_missing, null_ratio, 5 * n_missing < n_units AS kept
FROM per_sensor""",
)

CLASS_MEANS = PASS_FAIL_MEANS

DAILY_READINGS = query(
    f"messages AS (SELECT DISTINCT *, {nan_to_null('reading')} AS value FROM reading_feed)",
    """
SELECT sensor_idx, measured_at::DATE AS measured_day, count(*) AS n_messages,
       count(*) - count(value) AS n_missing, avg(value) AS mean, min(value) AS min_value,
       max(value) AS max_value
FROM messages WHERE sensor_idx IS NOT NULL AND received_at <= measured_at + INTERVAL 24 HOURS
GROUP BY ALL""",
)

LIMIT_ALERTS = query(
    BRONZE_CELLS,
    """
limits AS (
    SELECT sensor_idx, avg(value) AS mean, stddev_samp(value) AS std
    FROM cells GROUP BY sensor_idx HAVING min(value) < max(value)
)""",
    """
SELECT DISTINCT message_id, row_id, sensor_idx, reading, (reading - mean) / std AS score
FROM reading_feed JOIN limits USING (sensor_idx) WHERE NOT isnan(reading) AND abs(score) > 3""",
)
