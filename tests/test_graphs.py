import random

import numpy as np
import pytest

from feedmart.operators.graphs import connected_components, page_rank
from tests.builders import create_dataframe, rows, sorted_rows


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("edges_per_batch", [1, 16, 10_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, settings, edges_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)})
    rng = random.Random(1)
    chain = rng.sample([f"chain {n}" for n in range(120)], 120)
    edges = [*zip(chain, chain[1:]), *(("zone", f"spoke {n}") for n in range(40))]
    edges += [
        (f"loose {rng.randrange(60)}", f"loose {rng.randrange(60)}") for _ in range(40)
    ]
    edges += [("alone", "alone"), ("é", "z"), ("z", "é"), ("💊", "￿"), ("", "a")]
    result = connected_components(
        create_dataframe(
            spark, "source string, target string", rng.sample(edges, len(edges))
        )
    )
    assert sorted_rows(result) == brute_force_components(edges)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng, num_nodes = random.Random(2), 12
    weights = {
        (rng.randrange(8), rng.randrange(10)): rng.randint(1, 5) for _ in range(20)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges = create_dataframe(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    ranks = page_rank(spark.range(num_nodes).toDF("node"), edges, iterations)

    assert dict(rows(ranks)) == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_graphs_without_edges(spark):
    edges = create_dataframe(spark, "source bigint, target bigint, weight bigint", [])
    assert rows(connected_components(edges)) == []
    assert sorted_rows(page_rank(spark.range(2).toDF("node"), edges, 2)) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert rows(page_rank(spark.range(0).toDF("node"), edges, 2)) == []
