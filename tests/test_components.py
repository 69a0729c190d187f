"""Tests for connected components against breadth-first search, with the edges split into many small chunks."""

import random
from collections import defaultdict

import pytest

from hearthline.operators.components import connected_components

RNG = random.Random(11)
SHUFFLED_NODES = RNG.sample(range(-200, 200), 400)
HUB_EDGES = [(2**63 - 1, node) for node in range(150)]
SPARSE_EDGES = [(RNG.randrange(400), RNG.randrange(400)) for _ in range(190)]
GRAPHS = {
    "long chain in random order": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub and chain in order": HUB_EDGES
    + [(node, node + 1) for node in range(149, 300)],
    "many small groups, loops and repeats": SPARSE_EDGES * 2 + [(-1, -1)],
}


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_match_reference(spark, as_if_huge, graph):
    labels = connected_components(
        spark.createDataFrame(GRAPHS[graph], "a bigint, b bigint")
    ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        GRAPHS[graph]
    )
    assert len(labels) == len({node for node, _ in labels})
