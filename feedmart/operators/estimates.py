"""Approximate aggregations that accept a documented error to keep state small at any message volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from feedmart.functions.text import words
from feedmart.functions.times import utc_date, year_month
from feedmart.operators.reports import filter_with_channel
from feedmart.session import materialize


def approx_distinct_senders(messages: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct senders per channel and month, and across all months (reported as month `all`).

    The monthly HyperLogLog sketches are merged for the overall count. At 14 bits the standard error is 0.8%, and
    small counts are effectively exact.
    """
    sender_hash = when(isnotnull("sender_id"), xxhash64("sender_id"))
    monthly_sketches = (
        filter_with_channel(messages)
        .filter("message_timestamp is not null")
        .groupBy(
            "channel_username",
            trunc(utc_date("message_timestamp"), "month").alias("month"),
        )
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(sender_hash, sketch_bits).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "year_month", explode(array(year_month("month"), lit("all")))
        )
        .groupBy("channel_username", "year_month")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
        )
    )


def approx_view_quantiles(messages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each channel's p50, p90 and p99 of positive view counts, each within `rank_error` of its true rank."""
    quantiles = percentile_approx(
        "message_views", [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return (
        filter_with_channel(messages)
        .filter("message_views > 0")
        .groupBy("channel_username")
        .agg(count("*").alias("messages"), quantiles.alias("views"))
        .selectExpr(
            "channel_username",
            "messages",
            "views[0] as views_p50",
            "views[1] as views_p90",
            "views[2] as views_p99",
        )
    )


def find_frequent_words(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the words that appear in at least `min_share` of all messages, with the message count for each.

    The counts are exact. Partial aggregation already shrinks the shuffle to each task's vocabulary, whereas a
    heavy-hitter sketch would need a second pass over every text to count its candidates.
    """
    # Append a null sentinel to every message's words to get the total message count in the same pass.
    tokens = array_append(
        array_distinct(words("message_text")), lit(None).cast("string")
    )
    counts = (
        messages.select(explode(tokens).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("messages"))
    )
    counts = materialize(counts, "word-counts")
    total_messages = counts.filter("word is null").select("messages").scalar()
    return counts.filter(
        isnotnull("word") & (col("messages") / total_messages >= min_share)
    )
