"""A directed proximity graph over unit vectors, built by greedy search and robust pruning.

A graph is an adjacency array with one row of neighbours per point, padded with -1. Queries are
searched in batches, and points are inserted in batches that grow with the graph.
"""

from dataclasses import dataclass

import numpy as np

from cambista.llm.arrays import value_counts, concat_ranges

# Searches use the first few points, a random sample, as entry points. With a single entry point
# inside a dense cluster, they would rarely escape that cluster.
_N_STARTS = 16
_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters."""

    degree: int = 32
    """Maximum out-degree after pruning. Back edges may add up to 50% more."""
    beam: int = 48
    """Beam width of the search for candidate neighbours."""
    relaxation: float = 1.2
    """An edge is pruned if a selected neighbour is this many times closer to its destination."""


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph by inserting the points in the given order, which should be random."""
    n = len(points)
    graph = np.full((n, config.degree * 3 // 2), -1, np.int32)
    n_inserted = 1
    while n_inserted < n:
        new_ids = np.arange(
            n_inserted, min(n, n_inserted + min(_BATCH_SIZE, n_inserted // 4 + 1))
        )
        candidates = beam_search(
            points[:n_inserted], graph, points[new_ids], config.beam
        )
        graph[new_ids, : config.degree] = robust_prune(
            points, new_ids, candidates, config
        )
        _add_back_edges(points, graph, new_ids, config)
        n_inserted += len(new_ids)
    # Add a ring through all points so that every point stays reachable after pruning.
    return np.column_stack([graph, np.roll(np.arange(n, dtype=np.int32), -1)])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the `width` nearest points found for each query, nearest first and padded with -1.

    Repeatedly expands the nearest unexpanded point in the beam until none remains.
    """
    n_starts = min(_N_STARTS, len(points))
    beam_ids = np.full((len(queries), width), -1, np.int32)
    beam_scores = np.full(beam_ids.shape, -np.inf, points.dtype)
    is_unexpanded = np.zeros(beam_ids.shape, bool)
    # The -1 padding indexes the extra last column, so it always counts as visited.
    is_visited = np.zeros((len(queries), len(points) + 1), bool)
    is_visited[:, -1] = True
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(n_starts, dtype=np.int32), (len(queries), 1))
    while len(active):
        is_new = ~is_visited[active[:, None], candidates]
        rows = active[np.nonzero(is_new)[0]]
        new_ids = candidates[is_new]
        is_visited[rows, new_ids] = True
        scores = np.full(candidates.shape, -np.inf, points.dtype)
        scores[is_new] = np.einsum(
            "pd,pd->p", points.take(new_ids, 0), queries.take(rows, 0)
        )
        order = np.argsort(
            -np.hstack([beam_scores[active], scores]), axis=1, kind="stable"
        )
        updates = (beam_ids, candidates), (beam_scores, scores), (is_unexpanded, is_new)
        for beam, added in updates:
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], added]), order[:, :width], 1
            )
        active = active[is_unexpanded[active].any(axis=1)]
        nearest = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, nearest] = False
        candidates = graph[beam_ids[active, nearest]]
    return beam_ids


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to `degree` candidates in diverse directions for each source.

    Candidates are considered nearest first, and one is pruned if a selected neighbour is closer to
    it than the source is. A second pass fills the remaining slots using the relaxation factor.
    """
    distances = 1 - np.einsum("scd,sd->sc", points[candidates], points[sources])
    distances[candidates < 0] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")
    candidates, distances = (
        np.take_along_axis(arr, order, 1) for arr in (candidates, distances)
    )
    vectors = points[candidates]
    selected = np.full((len(sources), config.degree), -1, np.int32)
    n_selected = np.zeros(len(sources), int)
    is_available = candidates >= 0
    dist_to_selected = np.full_like(distances, np.inf)
    # For unit vectors, one minus the dot product is half the squared distance.
    for factor in (1, config.relaxation**2):
        while True:
            is_eligible = is_available & (factor * dist_to_selected > distances)
            rows = np.flatnonzero(
                is_eligible.any(axis=1) & (n_selected < config.degree)
            )
            if not len(rows):
                break
            nearest = is_eligible[rows].argmax(axis=1)
            selected[rows, n_selected[rows]] = candidates[rows, nearest]
            n_selected[rows] += 1
            is_available[rows, nearest] = False
            similarities = vectors[rows] @ vectors[rows, nearest, :, None]
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], 1 - similarities[:, :, 0]
            )
    return selected


def _add_back_edges(
    points: np.ndarray, graph: np.ndarray, new_ids: np.ndarray, config: GraphConfig
) -> None:
    """Add back edges to the new points in place, and prune neighbour lists that overflow."""
    rows, cols = np.nonzero(graph[new_ids] >= 0)
    neighbours = graph[new_ids[rows], cols]
    sources, n_added = value_counts(neighbours)
    max_degree = graph.shape[1]
    degrees = (graph[sources] >= 0).sum(axis=1)
    merged = np.pad(graph[sources], ((0, 0), (0, n_added.max())), constant_values=-1)
    added_ids = new_ids[rows[np.argsort(neighbours, kind="stable")]]
    merged[np.arange(len(sources)).repeat(n_added), concat_ranges(degrees, n_added)] = (
        added_ids
    )
    has_overflow = degrees + n_added > max_degree
    graph[sources] = np.where(has_overflow[:, None], -1, merged[:, :max_degree])
    to_prune = sources[has_overflow]
    graph[to_prune, : config.degree] = robust_prune(
        points, to_prune, merged[has_overflow], config
    )
