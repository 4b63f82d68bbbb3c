"""DuckDB reference queries for the monitoring jobs."""

from sensorlake.sql_fragments import (
    ALL_RESULTS,
    RESULT_COUNTS,
    SENSOR_COLUMNS,
    UNIT_CELLS,
    query,
)

YIELD_ROLLUP = f"""
SELECT ['tool_month', 'tool', 'month', 'total'][grouping(tool_id, month) + 1] AS grain,
       tool_id, month, count(*) AS n_units, {RESULT_COUNTS}
FROM (SELECT tool_id, label, strftime(tested_at, '%Y-%m') AS month FROM tested_units)
WHERE month IS NOT NULL GROUP BY CUBE (tool_id, month) HAVING n_units > 0"""

_DAYS = """
days AS (
    SELECT tested_at::DATE AS test_day, count(*) AS n_units, count(*) FILTER (label = -1) AS n_pass
    FROM tested_units WHERE tested_at IS NOT NULL GROUP BY test_day
),
chart AS (
    SELECT *, p - 3 * sqrt(p * (1 - p) / n_units) AS lower_limit,
           n_pass / n_units < lower_limit AS is_excursion
    FROM (SELECT *, sum(n_pass) OVER () / sum(n_units) OVER () AS p FROM days)
)"""

DAILY_CONTROL_CHART = query(
    _DAYS,
    """
SELECT test_day, n_units, 100.0 * n_pass / n_units AS yield_rate_pct,
       100 * sum(n_pass) OVER week / sum(n_units) OVER week AS trailing_yield_pct,
       greatest(100 * lower_limit, 0) AS lower_limit_pct, is_excursion
FROM chart WINDOW week AS (ORDER BY test_day RANGE INTERVAL 6 DAYS PRECEDING)""",
)

EXCURSION_KEY_SENSORS = query(
    UNIT_CELLS,
    _DAYS,
    "dated AS (FROM unit_cells JOIN chart ON test_day = tested_at::DATE WHERE value IS NOT NULL)",
    """
baseline AS (
    SELECT sensor, avg(value) AS mean, stddev_samp(value) AS std
    FROM dated WHERE NOT is_excursion GROUP BY sensor HAVING min(value) < max(value)
)""",
    """
SELECT test_day, sensor, (avg(value) - mean) / std AS shift
FROM dated JOIN baseline USING (sensor) WHERE is_excursion
GROUP BY test_day, sensor, number, mean, std
QUALIFY row_number() OVER (PARTITION BY test_day ORDER BY abs(shift) DESC, number) <= 20""",
)

FAIL_STREAKS = query(
    """
runs AS (
    SELECT tool_id, unit_id, tested_at, label,
           count(*) FILTER (label = -1)
               OVER (PARTITION BY tool_id ORDER BY tested_at, unit_id) AS run
    FROM tested_units WHERE tool_id IS NOT NULL AND tested_at IS NOT NULL AND label IN (-1, 1)
)""",
    """
SELECT tool_id, first(unit_id ORDER BY tested_at, unit_id) AS first_unit_id,
       min(tested_at) AS started_at, max(tested_at) AS ended_at, count(*) AS n_units
FROM runs WHERE label = 1 GROUP BY tool_id, run HAVING n_units >= 2""",
)

PASS_FAIL_MEANS = query(
    UNIT_CELLS,
    SENSOR_COLUMNS,
    """
SELECT sensor,
       count(value) FILTER (label = -1) AS n_pass, count(value) FILTER (label = 1) AS n_fail,
       avg(value) FILTER (label = -1) AS mean_pass, avg(value) FILTER (label = 1) AS mean_fail,
       abs(mean_pass - mean_fail) AS mean_difference
FROM sensors LEFT JOIN unit_cells USING (sensor) GROUP BY sensor""",
)

MONTHLY_TOP_SHIFT = query(
    UNIT_CELLS,
    """
listed AS (
    SELECT month, sensor,
           abs(avg(value) FILTER (label = -1) - avg(value) FILTER (label = 1)) AS mean_difference
    FROM unit_cells WHERE month IS NOT NULL
    GROUP BY month, sensor, number HAVING mean_difference IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY mean_difference DESC, number) <= 20
)""",
    "SELECT *, (count(*) OVER (PARTITION BY sensor))::INT AS n_months_listed FROM listed",
)

MONTHLY_DRIFT = query(
    UNIT_CELLS,
    "dated AS (FROM unit_cells WHERE tested_at IS NOT NULL AND value IS NOT NULL)",
    """
overall AS (
    SELECT sensor, stddev_samp(value) AS std
    FROM dated GROUP BY sensor HAVING min(value) < max(value)
),
monthly AS (
    SELECT sensor, month, date_trunc('month', tested_at) AS first_day, count(*) AS n_present,
           avg(value) AS mean
    FROM dated GROUP BY ALL
)""",
    """
SELECT m.sensor, m.month, m.n_present, m.mean, (m.mean - earlier.mean) / std AS drift
FROM monthly m LEFT JOIN overall USING (sensor)
LEFT JOIN monthly earlier
    ON earlier.sensor = m.sensor AND earlier.first_day = m.first_day - INTERVAL 1 MONTH""",
)

LIMIT_VIOLATIONS = query(
    UNIT_CELLS,
    """
scales AS (
    SELECT sensor, avg(value) AS mean, stddev_samp(value) AS std
    FROM unit_cells GROUP BY sensor HAVING min(value) < max(value)
),
scores AS (
    SELECT *, abs(value - mean) / std AS score FROM unit_cells LEFT JOIN scales USING (sensor)
)""",
    """
SELECT unit_id, coalesce(list(sensor ORDER BY number) FILTER (score > 3), []) AS sensors_beyond,
       len(sensors_beyond)::INT AS n_beyond, max(score) AS max_score
FROM scores GROUP BY unit_id""",
)

FAIL_RATE_BY_DECILE = query(
    UNIT_CELLS,
    """
placed AS (
    SELECT sensor, value, label, rank() OVER (PARTITION BY sensor ORDER BY value) - 1 AS smaller,
           count(*) OVER (PARTITION BY sensor) AS n
    FROM unit_cells WHERE label IN (-1, 1) AND value IS NOT NULL
)""",
    """
SELECT sensor, (1 + 10 * smaller // n)::INT AS decile, min(value) AS low_value,
       max(value) AS high_value, count(*) AS n_units, count(*) FILTER (label = 1) AS n_fail,
       100.0 * n_fail / n_units AS fail_pct
FROM placed GROUP BY sensor, decile""",
)

FIRST_PASS_YIELD = query(
    ALL_RESULTS,
    """
histories AS (
    SELECT min(tested_at) AS first_at, max(tested_at) AS last_at,
           list(label ORDER BY tested_at, message_id NULLS FIRST) AS labels,
           list(label ORDER BY tested_at, message_id DESC NULLS LAST)[1] AS first_label
    FROM results WHERE tested_at IS NOT NULL GROUP BY row_id
)""",
    """
SELECT strftime(first_at, '%Y-%m') AS month, count(*) AS n_units,
       count(*) FILTER (last_at > first_at) AS n_retested,
       count(*) FILTER (first_label = 1 AND labels[-1] = -1) AS n_recovered,
       100.0 * count(*) FILTER (first_label = -1) / n_units AS first_pass_pct,
       100.0 * count(*) FILTER (labels[-1] = -1) / n_units AS final_pass_pct
FROM histories GROUP BY month""",
)

CHANGE_POINTS = query(
    UNIT_CELLS,
    """
splits AS (
    SELECT sensor, tested_at::DATE AS change_day,
           avg(value) OVER earlier AS mean_before, avg(value) OVER later AS mean_after,
           (mean_after - mean_before) ^ 2 * count(*) OVER earlier * count(*) OVER later
           / (count(*) OVER whole) ^ 2 / var_pop(value) OVER whole AS explained
    FROM unit_cells WHERE tested_at IS NOT NULL AND value IS NOT NULL
    WINDOW whole AS (PARTITION BY sensor),
           earlier AS (whole ORDER BY tested_at::DATE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           later AS (whole ORDER BY tested_at::DATE DESC)
    QUALIFY min(value) OVER whole < max(value) OVER whole AND mean_before IS NOT NULL
)""",
    """
FROM splits QUALIFY
row_number() OVER (PARTITION BY sensor ORDER BY round(explained, 12) DESC, change_day) = 1""",
)

FAIL_COMMONALITY = query(
    """
daily AS (
    SELECT tool_id, count(*) AS n, count(*) FILTER (label = 1) AS fails,
           sum(n) OVER day AS day_n, sum(fails) OVER day AS day_fails
    FROM (SELECT tool_id, label, tested_at::DATE AS test_day FROM tested_units)
    WHERE tool_id IS NOT NULL AND test_day IS NOT NULL AND label IN (-1, 1)
    GROUP BY tool_id, test_day WINDOW day AS (PARTITION BY test_day)
)""",
    """
SELECT tool_id, sum(n)::BIGINT AS n_units, sum(fails)::BIGINT AS n_fail,
       sum(n * day_fails / day_n) AS expected_fail,
       (n_fail - expected_fail) / nullif(sqrt(sum(
           n * (day_n - n) * day_fails * (day_n - day_fails) / (day_n ^ 2 * nullif(day_n - 1, 0))
       )), 0) AS z_score,
       coalesce(z_score > 3, false) AS is_suspect
FROM daily GROUP BY tool_id""",
)

SENSOR_OFFSETS = query(
    UNIT_CELLS,
    """
compared AS (
    SELECT tool_id, sensor, number, count(*) OVER own AS n_present, avg(value) OVER own AS mean,
           avg(value) OVER others AS others_mean,
           (mean - others_mean) / stddev_samp(value) OVER fleet AS shift
    FROM unit_cells WHERE tool_id IS NOT NULL AND value IS NOT NULL
    WINDOW fleet AS (PARTITION BY sensor), own AS (PARTITION BY sensor, tool_id),
           others AS (fleet ORDER BY tool_id
                      RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
    QUALIFY min(value) OVER fleet < max(value) OVER fleet AND row_number() OVER own = 1
)""",
    """
SELECT * EXCLUDE (number) FROM compared WHERE shift IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tool_id ORDER BY abs(shift) DESC, number) <= 10""",
)
