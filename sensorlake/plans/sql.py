"""DuckDB SQL equivalents of the stage and merge jobs."""

from sensorlake.sql_fragments import (
    ALL_RESULTS,
    BRONZE_CELLS,
    CHECKED_LABEL_LINES,
    CHECKED_SENSOR_LINES,
    IMPUTED_ROWS,
    LARGEST_DIFFERENCES,
    SENSOR_COLUMNS,
    GOLD_TABLES_UNION,
    TEST_TIME,
    UNIT_CELLS,
    build_bronze_cells_ctes,
    nan_to_null,
    query,
)

REJECTED_LINES = query(
    CHECKED_SENSOR_LINES,
    CHECKED_LABEL_LINES,
    """
SELECT 'sensors' AS file_kind, delivery_id, line_no,
       if(len(tokens) > width, 'too_wide', 'bad_token') AS reason,
       tokens[first_bad] AS bad_token, (first_bad - 1)::INT AS bad_position
FROM checked_sensors WHERE first_bad IS NOT NULL OR len(tokens) > width
UNION ALL
SELECT 'labels', delivery_id, line_no, 'bad_label_line', NULL, NULL
FROM checked_labels WHERE NOT accepted""",
)

SILVER_TABLE = query(
    BRONZE_CELLS,
    IMPUTED_ROWS,
    f"""
SELECT row_id, sensors, label, {TEST_TIME} AS tested_at
FROM filled FULL JOIN raw_labels USING (row_id)""",
)

SENSOR_MAP = query(
    BRONZE_CELLS, "SELECT sensor, sensor_idx, null_ratio, median FROM kept"
)

QUALITY_REPORT = query(
    BRONZE_CELLS,
    f"""
SELECT (SELECT count(*) FROM positions) AS n_sensors_before,
       (SELECT count(*) FROM kept) AS n_sensors_after,
       count(*) - count(value) AS n_null_before,
       count(*) - count(coalesce(value, median)) AS n_null_after,
       (SELECT count(*) FROM raw_sensors s FULL JOIN raw_labels l ON s.row_id = l.row_id
        WHERE s.row_id IS NULL OR l.row_id IS NULL) AS n_unmatched_rows,
       (SELECT count(ts_text) - count({TEST_TIME}) FROM raw_labels) AS n_invalid_times
FROM cells JOIN kept USING (sensor_idx)""",
)

IMPUTED_CELLS = query(
    BRONZE_CELLS,
    """
SELECT row_id, sensor_idx, sensor, median AS fill_value
FROM cells JOIN kept USING (sensor_idx) WHERE value IS NULL""",
)

CLEANED_PER_TOOL = query(
    BRONZE_CELLS,
    """
tool_cells AS (
    SELECT row_id, sensor_idx, coalesce(value, median(value) OVER tool) AS filled
    FROM cells WINDOW tool AS (PARTITION BY tool_id, sensor_idx)
    QUALIFY 5 * count(value) OVER tool > 4 * count(*) OVER tool
)""",
    """
SELECT row_id, tool_id, coalesce(kept_idx, []) AS kept_idx, coalesce(sensors, []) AS sensors
FROM raw_sensors LEFT JOIN (
    SELECT row_id, list(sensor_idx ORDER BY sensor_idx) AS kept_idx,
           list(filled ORDER BY sensor_idx) AS sensors
    FROM tool_cells GROUP BY row_id
) USING (row_id)""",
)

FROZEN_SILVER = query(
    build_bronze_cells_ctes("(FROM raw_sensors WHERE loaded_at < '2024-02-01')"),
    f"""
later_cells AS (
    SELECT row_id, sensor_idx, median, {nan_to_null("readings[sensor_idx + 1]")} AS value
    FROM raw_sensors, kept
)""",
    """
SELECT row_id, loaded_at >= '2024-02-01' AS appended, coalesce(sensors, []) AS sensors,
       coalesce(n_filled, 0)::INT AS n_filled
FROM raw_sensors LEFT JOIN (
    SELECT row_id, list(coalesce(value, median) ORDER BY sensor_idx) AS sensors,
           count(*) - count(value) AS n_filled
    FROM later_cells GROUP BY row_id
) USING (row_id)""",
)

LONG_READINGS = query(
    UNIT_CELLS,
    "SELECT unit_id, sensor, value AS reading, label, tested_at FROM unit_cells",
)

SUMMARY_COLUMNS = """
count(*) AS total_units, count(*) FILTER (label = -1) AS total_pass,
count(*) FILTER (label = 1) AS total_fail,
100.0 * total_pass / nullif(total_units, 0) AS yield_rate_pct,
min(tested_at) AS date_start, max(tested_at) AS date_end,
(SELECT count(*) FROM sensors) AS n_sensors"""

GOLD_TABLES = query(
    UNIT_CELLS, SENSOR_COLUMNS, "units AS (FROM tested_units)", GOLD_TABLES_UNION
)

YIELD_BY_MONTH = """
SELECT strftime(tested_at, '%Y-%m') AS month,
       100.0 * count(*) FILTER (label = -1) / count(*) AS yield_rate_pct
FROM tested_units WHERE tested_at IS NOT NULL GROUP BY month ORDER BY month"""

TOP_MEAN_DIFFERENCES = query(UNIT_CELLS, SENSOR_COLUMNS, LARGEST_DIFFERENCES)

SUMMARY = query(SENSOR_COLUMNS, f"SELECT {SUMMARY_COLUMNS} FROM tested_units")

_LATEST_RESULTS = f"""{ALL_RESULTS},
latest AS (
    FROM results
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY tested_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
)"""

MERGED_LABELS = query(_LATEST_RESULTS, "FROM latest")

CURRENT_YIELD = query(
    _LATEST_RESULTS,
    """
SELECT strftime(tested_at, '%Y-%m') AS month, count(*) AS n_units,
       count(*) FILTER (label = -1) AS n_pass, 100.0 * n_pass / n_units AS yield_rate_pct
FROM latest WHERE tested_at IS NOT NULL GROUP BY month""",
)

MERGED_READINGS = query(
    BRONZE_CELLS,
    """
winners AS (
    SELECT row_id, sensor_idx, first(reading ORDER BY measured_at DESC, message_id DESC) AS sent
    FROM reading_feed WHERE measured_at IS NOT NULL AND NOT isnan(reading) GROUP BY ALL
)""",
    """
SELECT row_id, coalesce(merged, []) AS readings, coalesce(n_merged, 0)::INT AS n_merged,
       coalesce(n_gaps_closed, 0)::INT AS n_gaps_closed
FROM raw_sensors LEFT JOIN (
    SELECT row_id, list(coalesce(sent, value) ORDER BY sensor_idx) AS merged,
           count(sent) AS n_merged, count(sent) FILTER (value IS NULL) AS n_gaps_closed
    FROM cells LEFT JOIN winners USING (row_id, sensor_idx) GROUP BY row_id
) USING (row_id)""",
)
