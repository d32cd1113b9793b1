"""Range partitioning by sampled splitters, into shards of nearly equal size. Uses built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedmart.session import materialize, task_count

_SAMPLES_PER_RANGE = 16
_RANGES_PER_TASK = 4
_OVERFULL = 2
_MOST_ATTEMPTS = 5


@dataclass(frozen=True)
class RangePartitioning:
    """Consecutive ranges of positions, which are structs of a `key` and a long `tie`.

    `loads` has a row for each `range` that is not empty, with its `load`, its `rows` and its `highest` position. The
    number of ranges follows from what was asked for, not from the data, so both members are small.
    """

    splitters: Column
    splitter_count: int
    loads: DataFrame

    def range_of(self, position: Column) -> Column:
        """The number of the range that a position lies in."""
        return _bisect_right(self.splitters, self.splitter_count, position)


def build_sort_key(key: Column, tie: Column) -> Column:
    """Where a record sorts: by its key, nulls first, and among equal keys by a hash of `tie`."""
    return struct(key.alias("key"), xxhash64(tie).alias("tie"))


def split_ranges(
    records: DataFrame,
    position: Column,
    size: Column,
    count: int,
    key_share: float = 0.0,
) -> RangePartitioning:
    """About `count` ranges of nearly equal total size.

    A sample, drawn in proportion to size, is cut at its quantiles. Ranges that then prove overfull are sampled again
    more densely and subdivided. A key is cut through only if it holds over `key_share` of the total.
    """
    sized = materialize(
        records.select(position.alias("position"), size.alias("size")), "range-keys"
    )
    target = max(1, sized.agg(F.sum("size")).first()[0] or 0) / count
    kind = ArrayType(sized.schema["position"].dataType)
    splitters = array().cast(kind)
    crowded = sized.withColumn("range", lit(0))
    for attempt in range(_MOST_ATTEMPTS):
        cuts = _estimate_range_boundaries(
            crowded, target, target * count * key_share, attempt
        )
        merged = cuts.agg(array_union(splitters, collect_set("cut")).alias("all"))
        text, found = merged.select(to_json("all"), F.size("all")).first()
        splitters = sort_array(from_json(lit(text), kind))
        placed = sized.withColumn(
            "range", _bisect_right(splitters, found, col("position"))
        )
        loads = materialize(
            _compute_range_stats(placed, target, target * count * key_share),
            "range-loads",
        )
        overfull = loads.filter("overfull").select("range")
        if overfull.isEmpty():
            break
        crowded = placed.join(broadcast(overfull), "range", "left_semi")
    return RangePartitioning(splitters, found, loads.drop("overfull"))


def _bisect_right(ordered: Column, length: int, value: Column) -> Column:
    """Binary search in a sorted array."""
    steps = lit([2**power for power in range(length.bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda at, step: when(
            get(ordered, at + step - 1) <= value, at + step
        ).otherwise(at),
    )


def _estimate_range_boundaries(
    records: DataFrame, target: float, key_limit: float, attempt: int
) -> DataFrame:
    """Within each `range`, the sampled positions at which its estimated size passes a multiple of `target`."""
    gap = target / (_SAMPLES_PER_RANGE * 2**attempt)
    draw = shiftrightunsigned(xxhash64("position", lit(attempt)), 11) / 2**53
    sample = records.filter(draw * gap < col("size")).groupBy("range", "position")
    sample = sample.agg(F.sum(greatest("size", lit(gap))).alias("weight"))
    reached = F.sum("weight").over(Window.partitionBy("range").orderBy("position"))
    key_weight = F.sum("weight").over(Window.partitionBy("range", "position.key"))
    passes = floor(reached / target) > floor((reached - col("weight")) / target)
    # Without a tie, a cut lies before all records of its key.
    cut = struct(
        "position.key", when(key_weight > key_limit, col("position.tie")).alias("tie")
    )
    return sample.select(cut.alias("cut"), passes.alias("passes")).filter("passes")


def _compute_range_stats(
    placed: DataFrame, target: float, key_limit: float
) -> DataFrame:
    load = F.sum("size")
    lowest = F.min("position")
    highest = F.max("position")
    divisible = ~lowest["key"].eqNullSafe(highest["key"]) | (
        (load > key_limit) & (lowest != highest)
    )
    overfull = divisible & (load - F.max("size") > _OVERFULL * target)
    return placed.groupBy("range").agg(
        load.alias("load"),
        F.count("*").alias("rows"),
        highest.alias("highest"),
        overfull.alias("overfull"),
    )


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column,
    tie: Column,
    size: Column,
    ranges_per_shard: int = 128,
    key_share: float = 0.05,
) -> DataFrame:
    """The records with their `shard`, from 0, and their `slot`, which counts from 0 in key order within the shard.

    Shards are consecutive key ranges of nearly equal total `size`; more `ranges_per_shard` make them more equal.
    Records with one key stay together unless they would fill over `key_share` of a shard, and are then divided by
    `tie`. Only records equal in both always stay together, in neighbouring slots. The result does not depend on how
    the input is partitioned.

    A null key sorts first, and a size that is null or below 1 counts as 1. Shards stay empty if there are too few
    records. Existing columns named `shard` or `slot` are replaced, and all others are kept.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position = build_sort_key(key, tie)
    size = greatest(size.cast("long"), lit(1))
    count = max(
        shards * ranges_per_shard, _RANGES_PER_TASK * task_count(records.sparkSession)
    )
    ranges = split_ranges(records, position, size, count, key_share / shards)

    middle = F.sum("load").over(Window.orderBy("range")) - col("load") / 2
    shard = floor(middle * shards / F.sum("load").over(Window.partitionBy())).cast(
        "int"
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - col(
        "rows"
    )
    layout = ranges.loads.withColumn("shard", shard).select(
        "range", "shard", first_slot.alias("first_slot")
    )

    others = [name for name in records.columns if name.lower() not in ("shard", "slot")]
    record = struct(*(f"`{name.replace('`', '``')}`" for name in others))
    placed = records.select(record.alias("record"), position.alias("position"))
    placed = placed.withColumn("range", ranges.range_of(col("position"))).join(
        broadcast(layout), "range", "left"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("position"))
        - 1
    )
    return placed.select("record.*", "shard", slot.alias("slot"))


def stored_size() -> Column:
    """What a document takes in a shard: the UTF-8 bytes of its `text`, none if that is null, and a separator."""
    return coalesce(octet_length("text").cast("long"), lit(0)) + 1


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write documents as Parquet below a new folder, one subfolder per shard, in an order shuffled by their texts."""
    placed = assign_shards(docs, shards, xxhash64("text"), col("doc_id"), stored_size())
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
