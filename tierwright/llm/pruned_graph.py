"""A Vamana graph index over one shard of unit vectors, with robust pruning and batched beam search."""

import numpy as np

from tierwright.llm.arrays import MISSING, spread

# Start from several scattered entry nodes so searches do not all get stuck in one dense cluster.
_ENTRY_NODES = 16
_SEARCH_BATCH_SIZE = 256


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the adjacency list of each node, padded with MISSING. The vectors should be in random order.

    Nodes are inserted in batches that double in size. Each new node searches the current graph and links to a pruned
    set of the visited nodes, which get reverse edges. A final edge to the next node makes every node reachable.
    """
    n_nodes = len(vectors)
    edges = np.full((n_nodes, 2 * degree), MISSING, np.int32)
    n_inserted = 1
    while n_inserted < n_nodes:
        nodes = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + _SEARCH_BATCH_SIZE, n_nodes)
        )
        _, visited = _search(vectors[:n_inserted], edges, vectors[nodes], beam_width)
        edges[nodes, :degree] = robust_prune(vectors, nodes, visited, degree, alpha)
        _add_reverse_edges(vectors, edges, nodes, degree, alpha)
        n_inserted += len(nodes)
    _prune_adjacency_lists(
        vectors, edges, np.flatnonzero(edges[:, degree] != MISSING), degree, alpha
    )
    next_nodes = (np.arange(n_nodes) + 1) % n_nodes
    edges[:, degree] = np.where(
        (edges == next_nodes[:, None]).any(axis=1), MISSING, next_nodes
    )
    return edges[:, : degree + 1]


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found for each query, unordered and padded with MISSING."""
    return _search(vectors, edges, queries, beam_width)[0]


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node, nearest first.

    The first pass skips a candidate if it is closer to a selected neighbour than to the node. The second pass fills
    the remaining slots, skipping a candidate only if it is `alpha` times closer.
    """
    distances = 1 - np.einsum("nd,ncd->nc", vectors[nodes], vectors[candidates])
    order = np.argsort(np.where(candidates == MISSING, np.inf, distances), axis=1)
    candidates, distances = (
        np.take_along_axis(array, order, axis=1) for array in (candidates, distances)
    )
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    selected = np.zeros(candidates.shape, bool)
    distance_to_selected = np.full(candidates.shape, np.inf, np.float32)
    free_slots = np.full(len(nodes), degree)
    # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
    for factor in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            is_eligible = (
                (candidates[:, rank] != MISSING) & ~selected[:, rank] & (free_slots > 0)
            )
            rows = np.flatnonzero(
                is_eligible
                & (factor * distance_to_selected[:, rank] > distances[:, rank])
            )
            selected[rows, rank] = True
            free_slots[rows] -= 1
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, rank]
            )
    neighbours = np.full((len(nodes), degree), MISSING, np.int32)
    neighbours[spread(degree - free_slots)] = candidates[selected]
    return neighbours


def _search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its beam has none. Return the beams and expanded nodes."""
    n_queries = len(queries)
    # The extra column is a sentinel indexed by MISSING.
    seen = np.zeros((n_queries, len(vectors) + 1), bool)
    seen[:, MISSING] = True
    nodes = np.full((n_queries, beam_width), MISSING)
    distances = np.full((n_queries, beam_width), np.inf, np.float32)
    is_open = np.zeros((n_queries, beam_width), bool)
    active = np.arange(n_queries)
    visited = []
    candidates = np.tile(np.arange(min(_ENTRY_NODES, len(vectors))), (n_queries, 1))
    while len(active):
        is_new = ~seen[active[:, None], candidates]
        row, column = np.nonzero(is_new)
        seen[active[row], candidates[row, column]] = True
        new_distances = np.full(candidates.shape, np.inf, np.float32)
        new_distances[row, column] = 1 - np.einsum(
            "nd,nd->n", queries[active[row]], vectors[candidates[row, column]]
        )
        best = np.argpartition(
            np.hstack([distances[active], new_distances]), beam_width - 1, axis=1
        )[:, :beam_width]
        for current, new in (
            (nodes, np.where(is_new, candidates, MISSING)),
            (distances, new_distances),
            (is_open, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), best, axis=1
            )

        active = active[is_open[active].any(axis=1)]
        nearest = np.where(is_open[active], distances[active], np.inf).argmin(axis=1)
        is_open[active, nearest] = False
        visited.append(np.full(n_queries, MISSING))
        visited[-1][active] = nodes[active, nearest]
        candidates = edges[nodes[active, nearest]]
    return nodes, np.column_stack(visited)


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add the reverse of each new edge. An adjacency list may grow to twice the degree before it is pruned."""
    row, column = np.nonzero(edges[nodes] != MISSING)
    order = np.argsort(edges[nodes[row], column], kind="stable")
    sources = edges[nodes[row], column][order]
    targets = nodes[row][order]
    while len(sources):
        slots = (
            (edges[sources] != MISSING).sum(axis=1)
            + np.arange(len(sources))
            - np.searchsorted(sources, sources)
        )
        fits = slots < edges.shape[1]
        edges[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        _prune_adjacency_lists(vectors, edges, np.unique(sources), degree, alpha)


def _prune_adjacency_lists(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch = nodes[start : start + _SEARCH_BATCH_SIZE]
        edges[batch, :degree] = robust_prune(
            vectors, batch, edges[batch], degree, alpha
        )
        edges[batch, degree:] = MISSING
