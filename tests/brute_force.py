"""Single-machine reference implementations of the distributed algorithms."""

from collections import Counter, defaultdict

import numpy as np


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            substitution_cost = previous_row[j - 1] + (left_char != right_char)
            current_row.append(
                min(previous_row[j] + 1, current_row[-1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def hop_distances(sources, edges) -> dict:
    """Return each reachable node's hop count from the nearest source, using undirected BFS."""
    neighbors = defaultdict(set)
    for u, v in edges:
        neighbors[u].add(v)
        neighbors[v].add(u)
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for neighbor in neighbors[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def exact_page_rank(edges, damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system. Edges are weighted by multiplicity."""
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(source for source, _ in edges)
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition[nodes.index(target), nodes.index(source)] += 1 / out_degree[source]
    transition[:, [node not in out_degree for node in nodes]] = 1 / len(nodes)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * transition, teleport))
    )


def group_into_sets(pairs) -> dict:
    sets = defaultdict(set)
    for key, item in pairs:
        sets[key].add(item)
    return dict(sets)


def jaccard_peers(sets: dict, threshold, min_size: int) -> dict:
    """Return the Jaccard similarity of each ordered pair of distinct keys meeting the threshold."""
    eligible_sets = {
        key: items for key, items in sets.items() if len(items) >= min_size
    }
    return {
        (key, other_key): len(items & other_items) / len(items | other_items)
        for key, items in eligible_sets.items()
        for other_key, other_items in eligible_sets.items()
        if key != other_key
        and len(items & other_items) >= threshold * len(items | other_items)
    }


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean(np.sign(differences)) + 1) / 2


def max_matching_size(candidates: dict) -> int:
    """Return the size of a maximum bipartite matching between keys and their candidates."""
    matching = {}

    def try_augment(key, visited: set) -> bool:
        for candidate in candidates[key]:
            if candidate not in visited:
                visited.add(candidate)
                if candidate not in matching or try_augment(
                    matching[candidate], visited
                ):
                    matching[candidate] = key
                    return True
        return False

    return sum(try_augment(key, set()) for key in candidates)
