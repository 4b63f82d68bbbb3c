"""Causal discovery over the sensors and the label, using conditional independence tests.

Spark aggregates the cross products of all sensors and the label once; every test is then a partial
correlation derived from that matrix. The search follows Margaritis and Thrun's grow-shrink method:
tasks find each node's Markov blanket, then connect the nodes that no subset of a blanket separates.
Edges are oriented at colliders (v-structures), and those orientations are propagated along chains.
The label is observed after all readings, so it is never a cause.

The tests assume roughly linear relationships and no unmeasured confounders. Treat an edge as a
hypothesis for an engineer to investigate, not as proof.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sensorlake.operators.blocks import map_blocks
from sensorlake.selection.gram_schmidt import covariation_with_label
from sensorlake.sources.tables import local_table

LABEL_NODE = "label"
# The probability that a node gets a false-positive edge.
FALSE_EDGE_RATE = 0.01
# With millions of units everything is significant, so an edge also needs a minimum effect size.
MIN_CORRELATION = 0.02

_SCHEMA = (
    "source string, target string, directed boolean, partial_correlation double, p_value double,"
    " steps_to_label int"
)
# Diagonal regularisation keeps duplicate sensors from making the correlation matrix singular.
_EPSILON = 1e-6

_NodePair = tuple[int, int]


class _IndependenceTestResult(NamedTuple):
    """The partial correlation of two nodes and its conditioning set."""

    partial: float
    given: list[int]


@dataclass(frozen=True)
class _FisherZTest:
    """Fisher's z test on partial correlations."""

    correlations: np.ndarray
    n_units: int
    critical_z: float
    least: float

    def z(self, partial_corr: float, n_given: int) -> float:
        return math.atanh(abs(partial_corr)) * math.sqrt(
            max(self.n_units - n_given - 3, 0)
        )

    def dependent(self, partial_corr: float, n_given: int) -> bool:
        return (
            abs(partial_corr) >= self.least
            and self.z(partial_corr, n_given) > self.critical_z
        )

    def precision(self, nodes: list[int]) -> np.ndarray:
        return np.linalg.inv(self.correlations[np.ix_(nodes, nodes)])


class _EliminationMatrix:
    """A symmetric matrix that supports incremental Gaussian elimination of nodes.

    Eliminating a node conditions on it in a correlation matrix, and marginalises it out in a
    precision matrix.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        self.diagonal = np.diag(matrix)
        self.pivots = np.empty((0, len(matrix)))

    def row(self, node: int) -> np.ndarray:
        return self.matrix[node] - self.pivots[:, node] @ self.pivots

    def eliminate(self, node: int) -> None:
        pivot = self.row(node) / math.sqrt(self.diagonal[node])
        self.diagonal = self.diagonal - pivot**2
        self.pivots = np.vstack([self.pivots, pivot])


def discover_causal_graph(
    units_df: DataFrame,
    false_edge_rate: float = FALSE_EDGE_RATE,
    least_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Return one row per edge in the causal graph of the non-constant sensors and ``label``.

    ``directed`` is true if the data orients the edge from ``source`` to ``target``. The partial
    correlation and its p-value come from the test that found the weakest dependence for the pair.
    ``steps_to_label`` is the length of the shortest path to the label that starts with this edge:
    1 for direct causes, null if there is no such path.
    """
    names, covariation = covariation_with_label(units_df)
    label_idx = names.index(LABEL_NODE) if LABEL_NODE in names else None
    correlations = covariation.correlations() + _EPSILON * np.eye(len(names))
    critical_z = NormalDist().inv_cdf(1 - false_edge_rate / max(len(names), 1) / 2)
    z_test = _FisherZTest(
        correlations, covariation.n_units, critical_z, least_correlation
    )

    edges, separated = _learn_skeleton(units_df.sparkSession, z_test)
    directed_edges = _orient_edges(list(edges), separated, label_idx)
    distances = _compute_distances_to(label_idx, list(edges), directed_edges)
    rows = []
    for (a, b), (partial_corr, given) in edges.items():
        # An undirected edge is reported in the direction that leads towards the label.
        directions = [
            edge for edge in ((a, b), (b, a)) if edge[::-1] not in directed_edges
        ]
        source, target = min(
            directions, key=lambda edge: distances.get(edge[1], math.inf)
        )
        p_value = math.erfc(z_test.z(partial_corr, len(given)) / math.sqrt(2))
        n_steps = distances[target] + 1 if target in distances else None
        rows.append(
            (
                names[source],
                names[target],
                len(directions) == 1,
                partial_corr,
                p_value,
                n_steps,
            )
        )
    return local_table(units_df.sparkSession, rows, _SCHEMA)


def _learn_skeleton(
    spark: SparkSession, z_test: _FisherZTest
) -> tuple[
    dict[_NodePair, _IndependenceTestResult], dict[_NodePair, _IndependenceTestResult]
]:
    """Split the pairs of nodes in each other's Markov blanket into edges and separated pairs.

    Each pair maps to the test result with the weakest dependence.
    """

    def run_independence_tests(batch: pa.RecordBatch) -> dict:
        results = [
            (*sorted((node, other)), *result)
            for node in batch["id"].to_pylist()
            for other, result in _find_weakest_dependencies(z_test, node).items()
        ]
        column_types = {
            "a": "int64",
            "b": "int64",
            "partial": "double",
            "given": pa.list_(pa.int64()),
        }
        return {
            name: pa.array([result[idx] for result in results], dtype)
            for idx, (name, dtype) in enumerate(column_types.items())
        }

    nodes_df = spark.range(len(z_test.correlations))
    mutual_pairs_df = (
        map_blocks(
            nodes_df,
            run_independence_tests,
            "a bigint, b bigint, partial double, given array<bigint>",
        )
        .groupBy("a", "b")
        .agg(F.min(struct(F.abs("partial"), "partial", "given")), count("*"))
        .toDF("a", "b", "weakest", "n_blankets")
        .where(col("n_blankets") == 2)
        .select("a", "b", "weakest.partial", "weakest.given")
    )
    edges, separated = {}, {}
    for a, b, partial_corr, given in sorted(mutual_pairs_df.collect()):
        destination = edges if z_test.dependent(partial_corr, len(given)) else separated
        destination[a, b] = _IndependenceTestResult(partial_corr, given)
    return edges, separated


def _find_markov_blanket(z_test: _FisherZTest, node: int) -> list[int]:
    """Return the nodes given which ``node`` is conditionally independent of all others."""
    residual = _EliminationMatrix(z_test.correlations)
    blanket = []
    candidates = [other for other in range(len(z_test.correlations)) if other != node]
    while candidates:
        partial_corrs = residual.row(node)[candidates] / np.sqrt(
            residual.diagonal[node] * residual.diagonal[candidates]
        )
        strongest = np.abs(partial_corrs).argmax()
        if not z_test.dependent(partial_corrs[strongest], len(blanket)):
            break
        blanket.append(candidates.pop(strongest))
        residual.eliminate(blanket[-1])
    while blanket:
        precision = z_test.precision([node, *blanket])
        abs_corrs = np.abs(precision[0, 1:]) / np.sqrt(
            precision[0, 0] * np.diag(precision)[1:]
        )
        if z_test.dependent(abs_corrs.min(), len(blanket) - 1):
            break
        del blanket[abs_corrs.argmin()]
    return sorted(blanket)


def _find_weakest_dependencies(
    z_test: _FisherZTest, node: int
) -> dict[int, _IndependenceTestResult]:
    """Find the weakest conditional dependence between ``node`` and each Markov blanket member.

    Other members are greedily dropped from the conditioning set while that weakens the dependence,
    which removes colliders.
    """
    nodes = [node, *_find_markov_blanket(z_test, node)]
    precision, results = z_test.precision(nodes), {}
    for member in range(1, len(nodes)):
        marginal = _EliminationMatrix(precision)
        given = [other for other in range(1, len(nodes)) if other != member]
        partial_corr = -precision[0, member] / math.sqrt(
            precision[0, 0] * precision[member, member]
        )
        while given and z_test.dependent(partial_corr, len(given)):
            a, b = (
                marginal.row(idx)[given] / np.sqrt(marginal.diagonal[given])
                for idx in (0, member)
            )
            norms = np.sqrt(
                (marginal.diagonal[0] - a**2) * (marginal.diagonal[member] - b**2)
            )
            leave_one_out_corrs = (a * b - marginal.row(0)[member]) / norms
            weakest = np.abs(leave_one_out_corrs).argmin()
            if abs(leave_one_out_corrs[weakest]) >= abs(partial_corr):
                break
            partial_corr = leave_one_out_corrs[weakest]
            marginal.eliminate(given.pop(weakest))
        results[nodes[member]] = _IndependenceTestResult(
            partial_corr, [nodes[other] for other in given]
        )
    return results


def _orient_edges(
    edges: list[_NodePair],
    separated: dict[_NodePair, _IndependenceTestResult],
    label_idx: int | None,
) -> set[_NodePair]:
    """Return the edges that can be oriented without conflict, as ``(cause, effect)``."""
    adjacency = _build_adjacency(edges)
    # A common neighbour of two non-adjacent nodes is a collider if their separating set omits it.
    candidates, chains = set(), []
    for middle, neighbours in adjacency.items():
        for a, b in combinations(sorted(neighbours - {label_idx}), 2):
            if (a, b) in separated and middle not in separated[a, b].given:
                candidates |= {(a, middle), (b, middle)}
            elif b not in adjacency[a] and middle != label_idx:
                chains += [(a, middle, b), (b, middle, a)]

    directed_edges = _drop_conflicting_orientations(candidates)
    while True:
        propagated = {
            (middle, effect)
            for cause, middle, effect in chains
            if (cause, middle) in directed_edges
        }
        if propagated <= candidates:
            break
        candidates |= propagated
        directed_edges |= _drop_conflicting_orientations(candidates)
    return directed_edges | {
        (sensor, label_idx) for sensor in adjacency.get(label_idx, ())
    }


def _drop_conflicting_orientations(directed_edges: set[_NodePair]) -> set[_NodePair]:
    return {edge for edge in directed_edges if edge[::-1] not in directed_edges}


def _compute_distances_to(
    label_idx: int | None, edges: list[_NodePair], directed_edges: set[_NodePair]
) -> dict[int, int]:
    """Compute each node's shortest-path distance to the label, respecting edge directions."""
    adjacency = _build_adjacency(edges)
    distances, queue = {label_idx: 0}, [label_idx]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances and (node, neighbour) not in directed_edges:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def _build_adjacency(edges: list[_NodePair]) -> dict[int, set[int]]:
    adjacency: dict[int, set[int]] = {}
    for a, b in edges:
        adjacency.setdefault(a, set()).add(b)
        adjacency.setdefault(b, set()).add(a)
    return adjacency
