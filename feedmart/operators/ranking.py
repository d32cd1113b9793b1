"""Skew-resistant ranking, running totals and medians that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2, signum

# For rank limits up to this threshold, Spark applies the rank filter both before and after the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_BUCKETS_PER_DOUBLING = 256


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Each map task shuffles at most `limit` rows per key. The session's window group limit threshold is raised if needed.
    """
    conf = df.sparkSession.conf
    conf.set(
        _WINDOW_GROUP_LIMIT_CONF,
        max(limit + 1, int(conf.get(_WINDOW_GROUP_LIMIT_CONF))),
    )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Unlike `dropDuplicates`, a retried task picks the same row."""
    return top_per_key(df, key, order_by, 1, "_position").drop("_position")


def running_total(
    df: DataFrame, key: Sequence[str], order_by: Column, bucket: Column, weight: Column
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` per key sorted by `order_by` ascending, and the key's `total`.

    `bucket` must be a coarser, non-decreasing function of `order_by`. Each bucket is summed independently and offset
    by the preceding buckets, so a key's parallelism equals its bucket count. Keys and buckets must not be null.
    """
    bucketed = df.withColumn("_band", bucket)
    key_window = Window.partitionBy(*key)
    offsets = (
        bucketed.groupBy(*key, "_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *key,
            "_band",
            (F.sum("_weight").over(key_window.orderBy("_band")) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(key_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*key, "_band")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, [*key, "_band"])
        .withColumn("running", col("_offset") + F.sum(weight).over(cumulative_window))
        .drop("_band", "_offset")
    )


def median_per_key(
    df: DataFrame, key: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of `value_col` per key, ignoring nulls and using `weight_col` as a frequency weight.

    Spark's `median` collects a key's distinct values in one buffer. This uses cumulative counts over log-scale buckets.
    """
    value = col(value_col).cast("double")
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*key, value_col)
        .agg(F.sum(weight_col).alias("_count"))
    )
    log_bucket = floor(signum(value) * log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING)
    cumulative_counts = running_total(counts, key, value, log_bucket, col("_count"))
    median_rows = cumulative_counts.filter(
        "2 * running >= total and 2 * (running - _count) <= total"
    )
    return median_rows.groupBy(*key).agg(avg(value).alias(output_col))
