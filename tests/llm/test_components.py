import random

import pytest

from shelfcast.llm import components
from shelfcast.llm.components import connected_components
from tests.building import create_df
from tests.llm.corpus import brute_force_connected_components


@pytest.mark.parametrize("unshuffled_bytes", [0, components.MAX_UNSHUFFLED_BYTES])
def test_matches_brute_force_on_chain_star_and_random_graphs(
    spark, monkeypatch, unshuffled_bytes
):
    monkeypatch.setattr(components, "MAX_UNSHUFFLED_BYTES", unshuffled_bytes)
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    actual = dict(
        connected_components(
            create_df(spark, "a bigint, b bigint", [*edges, *edges, (5000, 5000)])
        ).collect()
    )

    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    expected = brute_force_connected_components(
        {node for edge in edges for node in edge},
        lambda *pair: pair in undirected_edges,
    )
    assert {
        node: {other for other in actual if actual[other] == actual[node]}
        for node in actual
    } == expected
    assert all(actual[node] in expected[node] for node in actual)


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(create_df(spark, "a bigint, b bigint", [])).collect() == []
    )
