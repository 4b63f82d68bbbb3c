"""DuckDB reference queries for the model jobs whose results can be expressed in SQL."""

from sensorlake.sql_fragments import UNIT_CELLS, query

STANDARDIZED_UNITS = query(
    UNIT_CELLS,
    """
scales AS (
    SELECT sensor, avg(value) AS mean, stddev_samp(value) AS std
    FROM unit_cells GROUP BY sensor HAVING min(value) < max(value)
),
standardized AS (
    SELECT unit_id, list(coalesce((value - mean) / std, 0) ORDER BY number) AS scores
    FROM unit_cells JOIN scales USING (sensor) GROUP BY unit_id
)""",
    """
SELECT unit_id, coalesce(scores, []) AS scores, label
FROM tested_units LEFT JOIN standardized USING (unit_id)""",
)
