import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallyweave.operators.key_graph import connected_components, transitive_closure
from tallyweave.operators.word_graph import word_graph_rank
from tests.support import collect_multiset, make_lines_df


def build_mixed_topology_edges() -> list[tuple]:
    """Build edges for a long shuffled chain, a cycle, a star, a random subgraph, a self-loop and null endpoints."""
    rng = random.Random(3)
    chain = pairwise(rng.sample(range(-100, 100), 140))
    cycle = pairwise([*range(200, 216), 200])
    star = [(leaf, 350) for leaf in range(300, 340)] + [
        (350, leaf) for leaf in range(360, 380)
    ]
    random_edges = [
        (rng.randrange(400, 440), rng.randrange(400, 440)) for _ in range(60)
    ]
    return [
        *chain,
        *cycle,
        *star,
        *random_edges,
        *random_edges,
        (500, 500),
        (501, None),
        (None, 502),
        (None, None),
    ]


def distances_from(start, edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        if None not in (source, target):
            adjacency[source].add(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def test_connected_components_match_bfs(spark, either_size):
    edges = build_mixed_topology_edges()
    undirected_edges = edges + [(target, source) for source, target in edges]
    components = {
        node: distances_from(node, undirected_edges)
        for node, _ in undirected_edges
        if node is not None
    }
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_multiset(actual) == Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_transitive_closure_hops_match_bfs_distances(spark, either_size):
    edges = build_mixed_topology_edges()
    expected = Counter(
        (source, target, hops)
        for source in dict(edges)
        for target, hops in distances_from(source, edges).items()
        if hops
    )
    assert (
        collect_multiset(
            transitive_closure(spark.createDataFrame(edges, "a long, b long"), "a", "b")
        )
        == expected
    )


def test_single_pagerank_iteration_matches_expected_scores(spark):
    scores = dict(
        word_graph_rank(
            make_lines_df(spark, ["a a b", "a b", "lone"]), iterations=1
        ).collect()
    )
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    assert scores == pytest.approx(
        {"a": base_score + 0.85 / 9, "b": base_score + 0.85 * 2 / 9, "lone": base_score}
    )
