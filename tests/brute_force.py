"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component, including the node itself."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def page_rank(
    nodes: Iterable[int],
    edges: Iterable[tuple[int, int, int]],
    damping: float,
    iterations: int,
) -> list[tuple]:
    adjacency = {node: {} for node in nodes}
    for src, dst, weight in edges:
        adjacency[src][dst] = adjacency[dst][src] = weight
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = adjacency[node] or dict.fromkeys(adjacency, 1)
            total_weight = sum(targets.values())
            contributions.update(
                {
                    target: score * weight / total_weight
                    for target, weight in targets.items()
                }
            )
        scores = {
            node: (1 - damping) / len(adjacency) + damping * contributions[node]
            for node in adjacency
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


def itemsets(
    entries: Iterable[tuple[int, int]], size: int, min_count: int
) -> list[tuple[tuple[int, ...], int]]:
    baskets = defaultdict(set)
    for basket_id, item in entries:
        baskets[basket_id].add(item)
    counts = Counter(
        itemset
        for basket in baskets.values()
        for itemset in combinations(sorted(basket), size)
    )
    return [(itemset, count) for itemset, count in counts.items() if count >= min_count]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
