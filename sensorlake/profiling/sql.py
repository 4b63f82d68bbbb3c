"""DuckDB SQL equivalents of the profiling jobs."""

from sensorlake.sql_fragments import (
    BRONZE_CELLS,
    CHECKED_LABEL_LINES,
    CHECKED_SENSOR_LINES,
    DELIVERIES,
    RESULT_COUNTS,
    TEST_TIME,
    build_bronze_cells_ctes,
    nan_to_null,
    query,
)


def build_profile_query(sensors_table: str, labels_table: str) -> str:
    return query(
        build_bronze_cells_ctes(sensors_table),
        f"""
SELECT (SELECT count(*) FROM {sensors_table}) AS n_sensor_rows,
       (SELECT count(*) FROM {labels_table}) AS n_label_rows,
       count(*) AS n_sensors, coalesce(sum(n_missing), 0)::BIGINT AS total_missing,
       avg(n_missing) AS missing_mean, stddev_samp(n_missing) AS missing_std,
       min(n_missing) AS missing_min, quantile_cont(n_missing, 0.25) AS missing_p25,
       quantile_cont(n_missing, 0.5) AS missing_p50, quantile_cont(n_missing, 0.75) AS missing_p75,
       max(n_missing) AS missing_max
FROM per_sensor""",
    )


BRONZE_PROFILE = build_profile_query("raw_sensors", "raw_labels")

MISSING_BY_SENSOR = query(
    BRONZE_CELLS, "SELECT sensor_idx, n_missing, null_ratio FROM per_sensor"
)

THRESHOLD_SWEEP = query(
    BRONZE_CELLS,
    """
SELECT pct::INT AS threshold_pct,
       (SELECT count(*) FROM per_sensor WHERE 100 * n_missing > pct * n_units) AS n_dropped,
       (SELECT count(*) FROM per_sensor WHERE 100 * n_missing < pct * n_units) AS n_kept,
       n_cells_to_fill, (SELECT count(*) FROM raw_sensors) - n_units_to_fill AS n_complete_units
FROM range(10, 60, 10) thresholds(pct), LATERAL (
    SELECT count(*) AS n_cells_to_fill, count(DISTINCT row_id) AS n_units_to_fill
    FROM cells JOIN per_sensor USING (sensor_idx)
    WHERE value IS NULL AND 100 * n_missing < pct * n_units
)""",
)

MISSING_BY_MONTH = query(
    BRONZE_CELLS,
    f"months AS (SELECT row_id, strftime({TEST_TIME}, '%Y-%m') AS month FROM raw_labels)",
    """
SELECT sensor_idx, month, count(*) AS n_units, count(*) - count(value) AS n_missing,
       n_missing / n_units AS null_ratio,
       5 * n_missing >= n_units AND sensor_idx IN (SELECT sensor_idx FROM kept) AS hidden_outage
FROM cells JOIN months USING (row_id) WHERE month IS NOT NULL GROUP BY sensor_idx, month""",
)

PATTERN_GROUPS = query(
    BRONZE_CELLS,
    """
patterns AS (
    SELECT sensor_idx, coalesce(list(row_id ORDER BY row_id) FILTER (value IS NULL), []) AS lacking
    FROM cells GROUP BY sensor_idx
)""",
    """
SELECT sensor_idx, min(sensor_idx) OVER alike AS group_idx,
       (count(*) OVER alike)::INT AS group_size, len(lacking) AS n_missing
FROM patterns WINDOW alike AS (PARTITION BY lacking)""",
)

MISSINGNESS_VS_FAILURE = query(
    BRONZE_CELLS,
    """
results AS (SELECT row_id, 100 * (label = 1)::INT AS fail FROM raw_labels WHERE abs(label) = 1)""",
    """
SELECT sensor_idx, count(fail) FILTER (value IS NULL) AS n_missing,
       count(fail) FILTER (value IS NOT NULL) AS n_present,
       avg(fail) FILTER (value IS NULL) AS fail_pct_missing,
       avg(fail) FILTER (value IS NOT NULL) AS fail_pct_present
FROM cells LEFT JOIN results USING (row_id) GROUP BY sensor_idx""",
)

YIELD_BY_IMPUTED_COUNT = query(
    BRONZE_CELLS,
    """
gaps AS (
    SELECT row_id, count(*) AS n_gaps
    FROM cells JOIN kept USING (sensor_idx) WHERE value IS NULL GROUP BY row_id
)""",
    f"""
SELECT coalesce(n_gaps, 0)::INT AS n_filled, count(*) AS n_units, {RESULT_COUNTS}
FROM raw_sensors LEFT JOIN gaps USING (row_id) LEFT JOIN raw_labels USING (row_id)
GROUP BY n_filled""",
)

SENSOR_DESCRIPTION = query(
    BRONZE_CELLS,
    """
SELECT sensor_idx, count(value) AS n_present, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value,
       count(DISTINCT value) < 2 AS is_constant
FROM cells GROUP BY sensor_idx""",
)

FIRST_ROWS = f"""
SELECT row_id, [{nan_to_null("value")} FOR value IN readings] AS readings, label, ts_text
FROM raw_sensors FULL JOIN raw_labels USING (row_id) ORDER BY row_id LIMIT 5"""

TIME_AUDIT = f"""
SELECT row_id, {TEST_TIME} AS tested_at, strftime(tested_at, '%Y-%m') AS month,
       CASE WHEN ts_text IS NULL THEN 'absent'
            WHEN tested_at IS NULL THEN 'invalid'
            WHEN day(tested_at) <= 12 AND day(tested_at) != month(tested_at) THEN 'ambiguous'
            ELSE 'clear' END AS status
FROM raw_labels"""

ALIGNMENT_AUDIT = query(
    DELIVERIES,
    CHECKED_SENSOR_LINES,
    CHECKED_LABEL_LINES,
    """
SELECT delivery_id, count(s.line_no) AS n_sensor_rows, count(l.line_no) AS n_label_rows,
       abs(n_sensor_rows - n_label_rows) AS n_unmatched, max(s.width)::INT AS width,
       count(*) FILTER (len(tokens) < s.width) AS n_short,
       count(*) FILTER (len(tokens) > s.width) AS n_wide,
       CASE sign(n_sensor_rows - n_label_rows)
            WHEN 0 THEN 'aligned' WHEN 1 THEN 'labels_short' ELSE 'sensors_short' END AS status
FROM checked_sensors s FULL JOIN checked_labels l USING (delivery_id, row_no)
RIGHT JOIN deliveries USING (delivery_id) GROUP BY delivery_id""",
)

LINE_PAIRS = query(
    CHECKED_SENSOR_LINES,
    CHECKED_LABEL_LINES,
    """
SELECT row_number() OVER (ORDER BY delivery_id, row_no) - 1 AS row_id, delivery_id, row_no,
       s.line_no AS sensor_line_no, l.line_no AS label_line_no
FROM checked_sensors s FULL JOIN checked_labels l USING (delivery_id, row_no)""",
)

DUPLICATE_UNITS = query(
    BRONZE_CELLS,
    """
contents AS (
    SELECT row_id, list(value + 0.0 ORDER BY sensor_idx) AS content
    FROM cells GROUP BY row_id HAVING count(value) > 0
)""",
    """
SELECT row_id, min(row_id) OVER alike AS first_row_id, count(*) OVER alike AS n_alike
FROM contents WINDOW alike AS (PARTITION BY content) QUALIFY row_id > first_row_id""",
)

FEED_DELAYS = query(
    f"""
messages AS (
    SELECT 'labels' AS feed, message_id, received_at, {TEST_TIME} AS moment FROM label_feed
    UNION
    SELECT 'readings', message_id, received_at, measured_at FROM reading_feed
)""",
    """
SELECT feed, count(*) AS n_messages, median(delay) AS p50_hours,
       quantile_cont(delay, 0.9) AS p90_hours, quantile_cont(delay, 0.99) AS p99_hours,
       max(delay) AS max_hours
FROM (SELECT feed, epoch(received_at - moment) / 3600 AS delay FROM messages)
WHERE delay IS NOT NULL GROUP BY feed""",
)

REPEATABILITY = query(
    """
readings AS (
    SELECT *, reading - avg(reading) OVER unit AS error, count(*) OVER unit AS n_of_unit
    FROM (SELECT DISTINCT * FROM reading_feed)
    WHERE row_id IS NOT NULL AND sensor_idx IS NOT NULL AND NOT isnan(reading)
    WINDOW unit AS (PARTITION BY sensor_idx, row_id)
)""",
    """
SELECT sensor_idx, count(DISTINCT row_id) FILTER (n_of_unit > 1) AS n_repeated_units,
       sqrt(sum(error ^ 2) / nullif(count(*) - count(DISTINCT row_id), 0)) AS repeat_std,
       stddev_samp(reading) AS overall_std, 100 * repeat_std / nullif(overall_std, 0) AS noise_pct
FROM readings GROUP BY sensor_idx""",
)

_BASELINE_MAP = query(
    build_bronze_cells_ctes("(FROM raw_sensors WHERE loaded_at < '2024-02-01')"),
    "FROM kept",
)

COLUMN_CHANGES = f"""
SELECT sensor_idx, b.sensor AS sensor_before, b.median AS median_before,
       a.sensor AS sensor_after, a.median AS median_after,
       CASE WHEN b.sensor IS NULL THEN 'added' WHEN a.sensor IS NULL THEN 'dropped'
            WHEN a.sensor != b.sensor THEN 'renamed' ELSE 'same' END AS change
FROM ({_BASELINE_MAP}) b FULL JOIN ({query(BRONZE_CELLS, "FROM kept")}) a USING (sensor_idx)"""

IMPUTATION_SENSITIVITY = query(
    BRONZE_CELLS,
    """
SELECT sensor, sensor_idx, null_ratio,
       abs(avg(coalesce(value, median) - median) FILTER (label = -1)
           - avg(coalesce(value, median) - median) FILTER (label = 1)) AS filled_difference,
       abs(avg(value) FILTER (label = -1) - avg(value) FILTER (label = 1)) AS measured_difference
FROM cells JOIN kept USING (sensor_idx) LEFT JOIN raw_labels USING (row_id)
GROUP BY ALL ORDER BY filled_difference DESC NULLS LAST, sensor_idx LIMIT 20""",
)
