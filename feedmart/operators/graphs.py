"""Iterative graph algorithms over `source`/`target` edge lists. Iterations are materialized in the shared folder."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, get, lit

from feedmart.operators.joins import join_skewed
from feedmart.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_STEPS_PER_WRITE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum node connected to it. These root nodes are omitted.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), whose number of iterations grows with the logarithm of a component's size and not with its
    diameter. Path compression is applied within each Arrow batch before an iteration is materialized.
    """
    edges = edges.selectExpr(
        "greatest(source, target) as node", "least(source, target) as component"
    )
    edges = edges.filter("node != component")
    while True:
        edges = materialize(
            edges.mapInArrow(_compress_paths, edges.schema), "components"
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _join_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("component").alias("lowest"))
        .withColumnRenamed("node", join_key)
    )
    return join_skewed(edges, min_neighbours, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    return _join_min_neighbour(edges, "component").selectExpr(
        "node", "coalesce(lowest, component) as component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = _join_min_neighbour(edges.distinct(), "node")
    return joined.selectExpr(
        "if(component = lowest, node, component) as node", "lowest as component"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) as (node, is_upper)"
    )
    violates_star = bool_or("is_upper") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each batch's edges to point directly to the minimum node of their component within that batch."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        labels = merge_components(np.arange(len(nodes)), endpoints)
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(labels[non_roots])],
            names=batch.schema.names,
        )


def merge_components(labels: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return the component labels after adding the edges from `endpoints[0]` to `endpoints[1]`.

    A node's label is the minimum node in its component.
    """
    labels = labels.copy()
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        roots = labels[endpoints]
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s `rank` after exactly `iterations` of weighted PageRank, starting from uniform ranks.

    In every iteration all nodes receive the same base rank (the random jump plus the rank of dangling nodes) and the
    rest propagates along edges. Rank is therefore a weighted sum of walks: unit mass placed on every node and
    propagated 0, 1, 2, ... steps. The walks need no global aggregate between steps, so several run in one Spark job,
    and they shrink to the nodes still being reached. Base ranks are derived at the end, since ranks must sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    links = join_skewed(edges, out_weights, ["source"]).select(
        col("source").alias("node"), "target", share
    )
    # Filter nulls explicitly. Otherwise Spark infers these filters for only some copies of a step and runs both plans.
    links = materialize(links, "links").filter(
        "node is not null and target is not null"
    )

    walk = nodes.filter("node is not null").selectExpr(
        "node", "1d as mass", "0 as step"
    )
    materialized, pending = [], [walk]
    for step in range(1, iterations + 1):
        walk = (
            join_skewed(links, walk, ["node"])
            .groupBy(col("target").alias("node"))
            .agg(expr("sum(mass * share) as mass"), lit(step).alias("step"))
        )
        pending.append(walk)
        if step % _STEPS_PER_WRITE == 0 or step == iterations:
            materialized.append(materialize(reduce(DataFrame.union, pending), "walks"))
            walk = materialized[-1].filter(col("step") == step)
            pending = []
    walks = reduce(DataFrame.union, materialized + pending)

    mass_by_step = dict(walks.groupBy("step").sum("mass").collect())
    # base_ranks[k] is the base rank that every node received k iterations ago.
    base_ranks: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base_rank * mass_by_step.get(lag, 0.0)
            for lag, base_rank in enumerate(base_ranks, 1)
        )
        base_ranks.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    return walks.groupBy("node").agg(
        F.sum(col("mass") * get(lit(base_ranks), "step")).alias("rank")
    )
