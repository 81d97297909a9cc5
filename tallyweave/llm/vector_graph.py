"""Flat proximity graph index over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

The graph is stored as a matrix with one adjacency list per row, padded with -1. All queries in a batch advance in
lockstep so that the search can be vectorized with NumPy.
"""

import numpy as np

NO_POINT = -1

_PRUNE_ALPHA = 1.2
_NUM_RANDOM_EDGES = 4
_MAX_INSERT_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**12
_QUERY_BATCH_SIZE = 128


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest total cosine similarity to all other points."""
    return int(np.argmax(points @ points.sum(axis=0)))


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the graph in batches of increasing size: search for each point, prune the visited set, add reverse edges.

    Every point also gets a few random edges, the first of which form a ring. These let a search escape clusters of
    near-duplicates, whose members would otherwise link only to each other.
    """
    order = np.random.default_rng(0).permutation(len(points))
    graph = np.full((len(points), degree + _NUM_RANDOM_EDGES), NO_POINT, np.int32)
    for i in range(_NUM_RANDOM_EDGES):
        graph[order, degree + i] = np.roll(
            order, int(len(points) ** (i / _NUM_RANDOM_EDGES))
        )
    entry_point, num_inserted = find_medoid(points), 0
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted
            + min(max(num_inserted, degree), _MAX_INSERT_BATCH_SIZE)
        ]
        visited = greedy_search(points, graph, entry_point, points[batch], beam_width)
        neighbours = robust_prune(
            points, batch, np.hstack([visited, graph[batch, :degree]]), degree
        )
        graph[batch, :degree] = neighbours
        sources, slots = np.nonzero(neighbours != NO_POINT)
        incoming = build_padded_lists(
            neighbours[sources, slots], batch[sources], len(points)
        )[:, :degree]
        targets = np.flatnonzero(incoming[:, 0] != NO_POINT)
        candidates = np.hstack([graph[targets, :degree], incoming[targets]])
        graph[targets, :degree] = robust_prune(points, targets, candidates, degree)
        num_inserted += len(batch)
    return graph


def build_padded_lists(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Group ``values`` by ``row_indices`` into a matrix whose rows are padded with ``NO_POINT``."""
    order = np.argsort(row_indices, kind="stable")
    row_indices = row_indices[order]
    slots = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
    padded = np.full((num_rows, slots.max(initial=0) + 1), NO_POINT, np.int32)
    padded[row_indices, slots] = values[order]
    return padded


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the points visited for each query by a best-first search that keeps the top ``beam_width`` candidates."""
    beam = np.full((len(queries), beam_width), NO_POINT, np.int32)
    scores = np.full(beam.shape, -np.inf, np.float32)
    beam[:, 0], scores[:, 0] = entry_point, queries @ points[entry_point]
    is_open = beam != NO_POINT
    # The extra last column is the one indexed by the NO_POINT padding.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, [entry_point, NO_POINT]] = True
    visited = []
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        best_slot = np.where(is_open[active], scores[active], -np.inf).argmax(axis=1)
        is_open[active, best_slot] = False
        visited.append(np.full(len(queries), NO_POINT, np.int32))
        visited[-1][active] = beam[active, best_slot]

        neighbours = graph[beam[active, best_slot]]
        is_unseen = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        cosines = np.where(
            is_unseen, (points[neighbours] @ queries[active, :, None])[..., 0], -np.inf
        )
        top_indices = np.argpartition(
            np.hstack([scores[active], cosines]), -beam_width, axis=1
        )[:, -beam_width:]
        for state, new_values in (
            (beam, neighbours),
            (scores, cosines),
            (is_open, is_unseen),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_indices, axis=1
            )
    return np.column_stack(visited)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly pick the nearest candidate and discard the candidates that are much closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), NO_POINT, np.int32)
    for start in range(0, len(nodes), _MAX_INSERT_BATCH_SIZE):
        node_ids = nodes[start : start + _MAX_INSERT_BATCH_SIZE]
        candidate_ids = candidates[start : start + _MAX_INSERT_BATCH_SIZE]
        rows = np.arange(len(node_ids))
        vectors = points[candidate_ids]
        # For unit vectors, 1 - cosine is half the squared distance.
        distances = 1 - (vectors @ points[node_ids, :, None])[..., 0]
        pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)
        distances[
            (candidate_ids == NO_POINT) | (candidate_ids == node_ids[:, None])
        ] = np.inf
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            selected = np.where(
                np.isfinite(distances[rows, nearest]),
                candidate_ids[rows, nearest],
                NO_POINT,
            )
            neighbours[start + rows, slot] = selected
            distances[
                (_PRUNE_ALPHA**2 * pairwise_distances[rows, nearest] <= distances)
                | (candidate_ids == selected[:, None])
            ] = np.inf
    return neighbours


def range_search(
    points: np.ndarray, graph: np.ndarray, min_cosine: float, beam_width: int
) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs found with similarity >= ``min_cosine``, including self-pairs.

    Each point is queried starting from the medoid. The search then expands beyond the beam, following edges in both
    directions from every in-range point until no new ones are found, so the number of matches is not capped.
    """
    entry_point = find_medoid(points)
    matches = np.eye(len(points), dtype=bool)
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(points), _QUERY_BATCH_SIZE)
    ]
    for batch in batches:
        visited = greedy_search(points, graph, entry_point, points[batch], beam_width)
        queries, slots = np.nonzero(visited != NO_POINT)
        queries, candidates = queries + batch.start, visited[queries, slots]
        matches[queries, candidates] |= (
            pair_cosines(points, queries, candidates) >= min_cosine
        )

    sources, slots = np.nonzero(graph != NO_POINT)
    adjacency = matches.copy()
    adjacency[sources, graph[sources, slots]] = True
    adjacency = np.packbits(adjacency | adjacency.T, axis=1)
    for batch in batches:
        seen = matches[batch].copy()
        queries, frontier = np.nonzero(seen)
        while len(frontier):
            active, group_starts = np.unique(queries, return_index=True)
            reached = np.unpackbits(
                np.bitwise_or.reduceat(adjacency[frontier], group_starts),
                axis=1,
                count=len(points),
            )
            rows, candidates = np.nonzero(reached.view(bool) & ~seen[active])
            seen[active[rows], candidates] = True
            in_range = (
                pair_cosines(points, batch.start + active[rows], candidates)
                >= min_cosine
            )
            queries = active[rows[in_range]]
            frontier = candidates[in_range]
            matches[batch.start + queries, frontier] = True
    return matches | matches.T


def pair_cosines(
    points: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each index pair, using the dtype of ``points``."""
    cosines = np.empty(len(left_indices), points.dtype)
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        cosines[batch] = np.einsum(
            "pd,pd->p", points[left_indices[batch]], points[right_indices[batch]]
        )
    return cosines
