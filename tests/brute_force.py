"""Single-machine reference implementations of calculations that SQL can't express."""

import statistics

import numpy as np
import pandas as pd


def clip(values: list[float]) -> tuple[int, int, float, float]:
    """Return (retained count, removed count, mean, stddev) after iterative three-sigma clipping."""
    retained = values
    while True:
        mean, sd = statistics.mean(retained), (
            statistics.stdev(retained) if len(retained) > 1 else 0.0
        )
        inliers = [value for value in retained if abs(value - mean) <= 3 * sd]
        if len(inliers) == len(retained):
            return len(retained), len(values) - len(retained), mean, sd
        retained = inliers


def weibull(values: list[float]) -> tuple[float, float]:
    """Estimate the Weibull shape and scale by ternary search on the log-likelihood."""
    max_value = max(values)
    log_values = np.log(np.array(values) / max_value)

    def log_likelihood(log_shape: float) -> float:
        log_powers = np.exp(log_shape) * log_values
        return log_shape + log_powers.mean() - np.log(np.exp(log_powers).mean())

    low, high = -10.0, 40.0
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    shape = float(np.exp(low))
    return shape, float(max_value * np.exp(shape * log_values).mean() ** (1 / shape))


def page_rank(edges: list[tuple], damping: float = 0.85) -> list[tuple]:
    """Return (node, score) pairs by solving the PageRank linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(num_nodes) - damping * adjacency / adjacency.sum(axis=0)
    return list(
        zip(
            nodes,
            np.linalg.solve(
                system, np.full(num_nodes, (1 - damping) / num_nodes)
            ).tolist(),
        )
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a random positive outscores a random negative."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
