"""Repartition rows for a partitioned write and join a few columns to them in a single shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod, xxhash64

# Groups are counted by hash slot to bound what is collected to the driver. A collision only costs a few extra files.
_SLOTS = 4096
_FEWEST_ROWS, _MOST_ROWS = 10_000, 300_000


@dataclass(frozen=True)
class BlockPartitioning:
    """A partitioning of `members` into `count` blocks, where `number` is the expression for a row's block id."""

    members: DataFrame
    number: Column
    count: int


def plan_balanced_blocks(
    members: DataFrame, group: Column, key: Sequence[str]
) -> BlockPartitioning:
    """Plan similarly sized blocks that co-locate groups: small groups share a block and large ones are split by key.

    Only the `group` and `key` columns are read, but more than once, so `members` should be materialized.
    """
    slot = pmod(F.hash(group), lit(_SLOTS))
    sizes = dict(sorted(members.groupBy(slot).count().collect()))
    if not sizes:
        return BlockPartitioning(members, lit(0), 1)
    *starts, total_rows = accumulate(sizes.values(), initial=0)
    rows_per_core = -(
        -total_rows // members.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_block = min(max(rows_per_core, _FEWEST_ROWS), _MOST_ROWS)
    spans = (
        f"{idx}, named_struct('start', {start}L, 'size', {sizes[idx]}L)"
        for idx, start in zip(sizes, starts)
    )
    span = expr(f"map({', '.join(spans)})")[slot]
    position = span["start"] + pmod(xxhash64(*key), span["size"])
    return BlockPartitioning(
        members,
        floor(position / rows_per_block).cast("int"),
        -(-total_rows // rows_per_block),
    )


def join_in_blocks(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], blocks: BlockPartitioning
) -> DataFrame:
    """Left join `rows` to `lookup`, which has one row per key, producing one partition per block.

    A regular join shuffles `rows` by key, and repartitioning would shuffle them again. Instead, each lookup row gets
    its key's block id from `blocks.members` and both sides are shuffled by block. Every row's key and group must be
    present in `blocks.members`.
    """
    tagged_lookup = blocks.members.select(*key, blocks.number.alias("_block")).join(
        lookup, list(key)
    )
    tagged_rows = rows.withColumns({"_block": blocks.number, "_is_row": lit(True)})
    combined = tagged_rows.unionByName(
        tagged_lookup, allowMissingColumns=True
    ).repartitionById(blocks.count, "_block")
    key_window = Window.partitionBy(*key, "_block")
    joined = combined.withColumns(
        {
            name: F.max(name).over(key_window)
            for name in lookup.columns
            if name not in key
        }
    )
    return joined.filter("_is_row").drop("_block", "_is_row")
