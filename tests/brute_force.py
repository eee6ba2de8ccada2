"""Brute-force reference implementations of the spatial algorithms."""

import numpy as np


def distances_from(points, index):
    return np.hypot(*(points - points[index]).T)


def compute_core_distances(points, min_samples):
    """Return each point's distance to its ``min_samples``-th nearest neighbour, counting itself."""
    kth = min_samples - 1
    return np.array(
        [np.partition(distances_from(points, i), kth)[kth] for i in range(len(points))]
    )


def build_reachability_mst(points, core_dist):
    """Return the mutual reachability MST as sorted (radius, a, b) edges, using Prim's algorithm."""
    min_dist = np.full(len(points), np.inf)
    source = np.zeros(len(points), dtype=int)
    unvisited = np.ones(len(points), dtype=bool)
    node = 0
    edges = []
    for _ in range(len(points) - 1):
        unvisited[node], min_dist[node] = False, np.inf
        radius = np.maximum(
            np.maximum(distances_from(points, node), core_dist), core_dist[node]
        )
        is_closer = unvisited & (radius < min_dist)
        min_dist[is_closer], source[is_closer] = radius[is_closer], node
        node = int(min_dist.argmin())
        edges.append((min_dist[node], source[node], node))
    return sorted(edges)


def single_linkage(edges, size):
    """Return the merges as {node: (left, right, radius)} and the point count under each node."""
    parent = list(range(size))
    merges = {}
    sizes = [1] * size

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for node, (radius, a, b) in enumerate(edges, start=size):
        left, right = find_root(a), find_root(b)
        parent[left] = parent[right] = node
        parent.append(node)
        merges[node] = (left, right, max(radius, 1e-12))
        sizes.append(sizes[left] + sizes[right])
    return merges, sizes


def labels_from_tree(edges, size, min_cluster_size, epsilon):
    """Condense the hierarchy from the top down and select clusters by excess of mass."""
    merges, sizes = single_linkage(edges, size)

    def select_clusters(start, birth_radius, is_root=False):
        stability, node = 0.0, start
        while True:
            *children, radius = merges[node]
            large_children = [
                child for child in children if sizes[child] >= min_cluster_size
            ]
            remaining_size = sizes[large_children[0]] if len(large_children) == 1 else 0
            stability += (sizes[node] - remaining_size) * (
                1 / radius - 1 / birth_radius
            )
            if not remaining_size:
                break
            node = large_children[0]
        child_results = [select_clusters(child, radius) for child in large_children]
        child_stability = sum(value for value, _ in child_results)
        subclusters = [cluster for _, clusters in child_results for cluster in clusters]
        should_split = is_root or (
            subclusters and radius >= epsilon and child_stability > stability
        )
        return max(child_stability, stability), subclusters if should_split else [start]

    labels = np.full(size, -1)
    for label, cluster in enumerate(
        select_clusters(len(sizes) - 1, np.inf, is_root=True)[1]
    ):
        stack = [cluster]
        while stack:
            node = stack.pop()
            if node < size:
                labels[node] = label
            else:
                stack += merges[node][:2]
    return labels


def hdbscan(points, min_cluster_size, min_samples, epsilon):
    points = np.asarray(points, dtype=np.float32).astype(float)
    edges = build_reachability_mst(points, compute_core_distances(points, min_samples))
    return labels_from_tree(edges, len(points), min_cluster_size, epsilon)


def adjusted_rand_index(labels_a, labels_b):
    def count_pairs(*labelings):
        counts = np.unique(np.stack(labelings), axis=1, return_counts=True)[1].astype(
            float
        )
        return (counts * (counts - 1) / 2).sum()

    expected = (
        count_pairs(labels_a)
        * count_pairs(labels_b)
        / count_pairs(np.zeros(len(labels_a)))
    )
    maximum = (count_pairs(labels_a) + count_pairs(labels_b)) / 2
    return (count_pairs(labels_a, labels_b) - expected) / (maximum - expected)
