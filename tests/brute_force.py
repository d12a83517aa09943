"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_nearest_entry(
    text: str, dictionary: list[tuple[str, str]], max_distance: int
) -> tuple[int, str] | None:
    """Return the smallest ``(distance, label)`` within ``max_distance``, using length difference as a lower bound."""
    candidates = (
        (entry, label)
        for entry, label in dictionary
        if abs(len(entry) - len(text)) <= max_distance
    )
    scored = ((edit_distance(text, entry), label) for entry, label in candidates)
    return min((match for match in scored if match[0] <= max_distance), default=None)


def pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def components(edges: list[tuple]) -> dict:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def count_itemsets(basket_items: list[tuple], size: int) -> Counter:
    """Count the baskets containing each sorted itemset of length ``size``. Size 0 gives the total basket count."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return Counter(
        itemset
        for items in baskets.values()
        for itemset in combinations(sorted(items), size)
    )


def distance_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat = math.radians(latitude)
        lon = math.radians(0 if abs(latitude) == 90 else longitude % 360)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def min_k_means_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 200
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)
