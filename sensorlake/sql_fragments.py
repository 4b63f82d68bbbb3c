"""Shared fragments of the reference SQL that defines each job's expected output.

Each package's ``sql`` module expresses its jobs' results in DuckDB SQL, favoring simplicity over
scalability. The tests compare job output against these queries. Most fragments are common table
expressions (CTEs), to be combined with ``query``.
"""

from __future__ import annotations

from sensorlake.functions.tokens import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def query(*parts: str) -> str:
    """Build a query from CTEs followed by the final statement that uses them."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def nan_to_null(value: str) -> str:
    """Convert NaN to null. Avoids ``nullif``, which misses NaN because of Parquet statistics."""
    return f"if(isnan({value}), NULL, {value})"


TEST_TIME = r"""
CASE WHEN regexp_full_match(trim(ts_text, ' '), '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND ts_text NOT LIKE '%/0000 %'
     THEN try_strptime(trim(ts_text, ' '), '%d/%m/%Y %H:%M:%S') END"""

RESULT_COUNTS = """
count(*) FILTER (label = -1) AS n_pass, count(*) FILTER (label = 1) AS n_fail,
100.0 * count(*) FILTER (label = -1) / count(*) AS yield_rate_pct"""

ALL_RESULTS = f"""
results AS (
    SELECT row_id, label, {TEST_TIME} AS tested_at, NULL::BIGINT AS message_id FROM raw_labels
    UNION ALL
    SELECT row_id, label, {TEST_TIME} AS tested_at, message_id FROM label_feed
    WHERE row_id IS NOT NULL AND tested_at IS NOT NULL
)"""


def build_bronze_cells_ctes(sensors_table: str = "raw_sensors") -> str:
    """Build the CTEs ``cells`` (full matrix), ``per_sensor`` (stats) and ``kept`` (sensors)."""
    return f"""
positions AS (
    SELECT unnest(range(max(len(readings))))::INT AS sensor_idx FROM {sensors_table}
),
cells AS (
    SELECT s.* EXCLUDE (readings), sensor_idx, {nan_to_null("readings[sensor_idx + 1]")} AS value
    FROM {sensors_table} s, positions
),
per_sensor AS (
    SELECT sensor_idx, count(*) AS n_units, count(*) - count(value) AS n_missing,
           n_missing / n_units AS null_ratio, median(value) AS median
    FROM cells GROUP BY sensor_idx
),
kept AS (
    SELECT 'sensor_' || (row_number() OVER (ORDER BY sensor_idx) - 1) AS sensor, *
    FROM per_sensor WHERE 5 * n_missing < n_units
)"""


BRONZE_CELLS = build_bronze_cells_ctes()

IMPUTED_ROWS = """
filled AS (
    SELECT row_id, loaded_at, coalesce(sensors, []) AS sensors
    FROM raw_sensors LEFT JOIN (
        SELECT row_id, list(coalesce(value, median) ORDER BY sensor_idx) AS sensors
        FROM cells JOIN kept USING (sensor_idx) GROUP BY row_id
    ) USING (row_id)
)"""

UNIT_CELLS = f"""
unit_cells AS (
    SELECT unit_id, tool_id, label, tested_at, strftime(tested_at, '%Y-%m') AS month, sensor,
           sensor[8:]::INT AS number, {nan_to_null("reading")} AS value
    FROM tested_units UNPIVOT INCLUDE NULLS (reading FOR sensor IN (COLUMNS('^sensor_')))
)"""

SENSOR_COLUMNS = """
sensors AS (
    SELECT column_name AS sensor, try_cast(column_name[8:] AS INT) AS number
    FROM (DESCRIBE tested_units) WHERE starts_with(column_name, 'sensor_')
)"""

DELIVERIES = """
deliveries AS (SELECT delivery_id FROM sensor_lines UNION SELECT delivery_id FROM label_lines)"""

CHECKED_SENSOR_LINES = rf"""
sensor_tokens AS (
    SELECT delivery_id, line_no, regexp_extract_all(line_text, '[^ \t\r]+') AS tokens
    FROM sensor_lines WHERE len(tokens) > 0
),
checked_sensors AS (
    SELECT *, row_number() OVER file - 1 AS row_no, first(len(tokens)) OVER file AS width,
           list_position([
               token IN ({_MISSING_TOKENS_SQL})
               OR regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               FOR token IN tokens
           ], false) AS first_bad
    FROM sensor_tokens WINDOW file AS (PARTITION BY delivery_id ORDER BY line_no)
),
loaded_sensors AS (
    SELECT delivery_id, row_no, list_resize([
               CASE WHEN token NOT IN ({_MISSING_TOKENS_SQL}) THEN try_cast(token AS DOUBLE) END
               FOR token IN tokens
           ], width) AS readings
    FROM checked_sensors WHERE first_bad IS NULL AND len(tokens) <= width
)"""

CHECKED_LABEL_LINES = rf"""
checked_labels AS (
    SELECT delivery_id, line_no,
           row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1 AS row_no,
           regexp_extract(line_text, '[^ \t\r]+') AS token,
           nullif(split_part(line_text, '"', 2), '') AS ts_text,
           regexp_full_match(line_text, '[ \t\r]*[^ \t\r]+([ \t\r]+"[^"]*")?[ \t\r]*')
           AND (token IN ({_MISSING_TOKENS_SQL}) OR regexp_full_match(token, '[+-]?\d{{1,18}}')) AS accepted
    FROM label_lines WHERE regexp_matches(line_text, '[^ \t\r]')
),
loaded_labels AS (
    SELECT delivery_id, row_no, try_cast(token AS BIGINT) AS label, ts_text
    FROM checked_labels WHERE accepted
)"""

LARGEST_DIFFERENCES = """
SELECT sensor,
       abs(avg(value) FILTER (label = -1) - avg(value) FILTER (label = 1)) AS mean_difference
FROM sensors LEFT JOIN unit_cells USING (sensor, number)
GROUP BY sensor, number ORDER BY mean_difference DESC NULLS LAST, number LIMIT 20"""

# Union of the three gold tables. Requires ``units``, ``sensors`` and ``unit_cells``.
GOLD_TABLES_UNION = f"""
SELECT 'gold_yield_by_month' AS gold_table, strftime(tested_at, '%Y-%m') AS item,
       100.0 * count(*) FILTER (label = -1) / count(*) AS amount, NULL::TIMESTAMP AS moment
FROM units WHERE tested_at IS NOT NULL GROUP BY item
UNION ALL
SELECT 'gold_sensor_correlation', *, NULL FROM ({LARGEST_DIFFERENCES})
UNION ALL
SELECT 'gold_summary',
       unnest(['total_units', 'total_pass', 'total_fail', 'yield_rate_pct', 'n_sensors']),
       unnest([count(*), count(*) FILTER (label = -1), count(*) FILTER (label = 1),
               100.0 * count(*) FILTER (label = -1) / nullif(count(*), 0),
               (SELECT count(*) FROM sensors)]),
       NULL
FROM units
UNION ALL
SELECT 'gold_summary', unnest(['date_start', 'date_end']), NULL,
       unnest([min(tested_at), max(tested_at)])
FROM units"""
