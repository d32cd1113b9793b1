"""Cluster matching items, assuming that every matching pair shares at least one bucket."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from feedmart.operators.graphs import connected_components, merge_components
from feedmart.operators.joins import join_skewed
from feedmart.session import materialize, task_count

_CELLS_PER_TASK = 4

Matcher = Callable[[pa.Table], Iterable[np.ndarray]]


def link_within_buckets(
    entries: DataFrame, entry_count: int, matcher: Matcher, cell_rows: int
) -> DataFrame:
    """Return (`source`, `target`) edges that connect all matching nodes, directly or transitively.

    `entries` has a long `node`, a hashed long `bucket` and any columns `matcher` needs. `matcher` receives entries
    sorted by bucket and yields arrays of shape (2, n) holding the row indices of matching pairs.

    Buckets are hash-partitioned into cells of about `cell_rows` entries. A cell made oversized by a skewed bucket is
    split into slices of that size, and each pair of slices is compared in its own tile, so every group fits in memory
    and no match is missed. Each tile emits a spanning forest of its matches rather than all matching pairs.
    """
    num_tasks = task_count(entries.sparkSession)
    num_cells = max(_CELLS_PER_TASK * num_tasks, entry_count // cell_rows)
    entries = entries.withColumn("cell", pmod("bucket", lit(num_cells)))
    slice_counts = entries.groupBy("cell").agg(
        ceil(count("*") / cell_rows).alias("slices")
    )
    entries = join_skewed(
        entries,
        materialize(slice_counts.filter("slices > 2"), "crowded-cells"),
        ["cell"],
        "left",
    )
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("node"), num_slices)
    tile_ids = transform(
        sequence(lit(0), num_slices - 1),
        lambda other: least(slice_id, other) * num_slices + greatest(slice_id, other),
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("bucket", "ascending"), ("node", "ascending")])
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for pairs in matcher(tile):
            roots = merge_components(roots, node_indices[pairs])
        is_child = roots != np.arange(len(nodes))
        return pa.table({"source": nodes[is_child], "target": nodes[roots[is_child]]})

    tiled = (
        entries.withColumn("tile", explode(tile_ids))
        .drop("slices")
        .repartition(num_tasks, "cell", "tile")
    )
    return (
        tiled.groupBy("cell", "tile")
        .applyInArrow(build_spanning_forest, "source long, target long")
        .distinct()
    )


def label_connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize `members` with a `component` column: the smallest node in each `node`'s connected component."""
    labelled = join_skewed(members, connected_components(edges), ["node"], "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "node")), "group-members"
    )


def with_component_ids(labelled: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each `component`."""
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(labelled, component_ids, ["component"])
