"""DuckDB reference queries for the feature selection jobs that can be expressed in SQL."""

from sensorlake.sql_fragments import UNIT_CELLS, query

_LABELLED = "labelled AS (FROM unit_cells WHERE label IN (-1, 1) AND value IS NOT NULL)"

_CLASS_STATISTICS = """
count(*) FILTER (label = 1) AS nf, count(*) FILTER (label = -1) AS np,
avg(value) FILTER (label = 1) AS mf, avg(value) FILTER (label = -1) AS mp, avg(value) AS m,
var_samp(value) FILTER (label = 1) AS vf, var_samp(value) FILTER (label = -1) AS vp,
min(value) FILTER (label = 1) < max(value) FILTER (label = 1)
OR min(value) FILTER (label = -1) < max(value) FILTER (label = -1) AS varies"""


def _build_ranking_query(score_alias: str, score_expr: str, predicate: str) -> str:
    return query(
        UNIT_CELLS,
        _LABELLED,
        f"classes AS (SELECT sensor, number, {_CLASS_STATISTICS} FROM labelled GROUP BY ALL)",
        f"""
SELECT sensor, {score_expr} AS {score_alias} FROM classes WHERE varies AND {predicate}
ORDER BY abs({score_alias}) DESC, number LIMIT 40""",
    )


SIGNAL_TO_NOISE_RANKING = _build_ranking_query(
    "score", "abs(mf - mp) / (sqrt(vf) + sqrt(vp))", "least(nf, np) >= 2"
)

T_TEST_RANKING = _build_ranking_query(
    "t_value", "(mf - mp) / sqrt(vf / nf + vp / np)", "least(nf, np) >= 2"
)

F_TEST_RANKING = _build_ranking_query(
    "f_value",
    """(nf * (mf - m) ^ 2 + np * (mp - m) ^ 2) * (nf + np - 2)
       / (coalesce(vf, 0) * (nf - 1) + coalesce(vp, 0) * (np - 1))""",
    "least(nf, np) >= 1",
)

PEARSON_RANKING = query(
    UNIT_CELLS,
    _LABELLED,
    """
SELECT sensor, corr(value, label) AS correlation
FROM labelled GROUP BY sensor, number HAVING min(label) < max(label) AND min(value) < max(value)
ORDER BY abs(correlation) DESC, number LIMIT 40""",
)

SELECTION_STABILITY = query(
    UNIT_CELLS,
    _LABELLED,
    f"""
classes AS (
    SELECT fold, sensor, number, {_CLASS_STATISTICS}
    FROM labelled JOIN range(10) folds(fold) ON (unit_id % 10 + 10) % 10 != fold GROUP BY ALL
),
selected AS (
    SELECT sensor, abs(mf - mp) / (sqrt(vf) + sqrt(vp)) AS score
    FROM classes WHERE varies AND least(nf, np) >= 2
    QUALIFY row_number() OVER (PARTITION BY fold ORDER BY score DESC, number) <= 40
)""",
    """
SELECT sensor, count(*)::INT AS n_folds, avg(score) AS mean_score FROM selected GROUP BY sensor""",
)

_STRONG_PAIRS = """
vectors AS (
    SELECT sensor, number, list(coalesce(value - mean, 0) ORDER BY unit_id) AS centred
    FROM (SELECT *, avg(value) OVER (PARTITION BY sensor) AS mean FROM unit_cells)
    GROUP BY ALL HAVING min(value) < max(value)
),
strong AS (
    SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, a.number < b.number AS ascending,
           list_cosine_similarity(a.centred, b.centred) AS correlation
    FROM vectors a, vectors b WHERE abs(correlation) >= 0.9
)"""

CORRELATED_PAIRS = query(
    UNIT_CELLS,
    _STRONG_PAIRS,
    "SELECT sensor_a, sensor_b, correlation FROM strong WHERE ascending",
)

REDUNDANCY_CLUSTERS = query(
    UNIT_CELLS,
    _STRONG_PAIRS,
    """
reach(sensor, other) AS (
    SELECT sensor, sensor FROM vectors
    UNION
    SELECT sensor, sensor_b FROM reach JOIN strong ON other = sensor_a
)""",
    """
SELECT sensor, arg_min(other, other[8:]::INT) AS representative, count(*)::INT AS cluster_size
FROM reach GROUP BY sensor""",
)
