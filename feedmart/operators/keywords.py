"""Keyword analytics over message text: mention trends and quoted prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    length,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from feedmart.functions.text import quoted_price
from feedmart.functions.times import year_month
from feedmart.operators.matching import match_patterns
from feedmart.operators.ranking import median_per_key
from feedmart.operators.reports import (
    MIN_QUERY_LENGTH,
    filter_with_channel,
    filter_with_channel_and_date,
)
from feedmart.session import materialize


def extract_search_keywords(requests: DataFrame) -> DataFrame:
    """Return the `keyword` of each search request that meets the minimum query length."""
    searches = requests.filter(
        (col("report_name") == "search_messages")
        & (length("argument") >= MIN_QUERY_LENGTH)
    )
    return searches.selectExpr("argument as keyword")


def keyword_monthly_trend(keywords: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate messages, channels and views by lowercased `keyword` and month, using a literal substring match."""
    escaped = regexp_replace("keyword", r"[\\%_]", r"\\$0")
    patterns = keywords.selectExpr("lower(keyword) as keyword").withColumn(
        "pattern", format_string("%%%s%%", escaped)
    )
    monthly_totals = (
        match_patterns(filter_with_channel_and_date(messages), "message_text", patterns)
        .groupBy("pattern", year_month("date_fk").alias("year_month"))
        .agg(
            count("*").alias("messages"),
            count_distinct("channel_username").alias("channels"),
            F.sum("message_views").alias("total_views"),
        )
    )
    return patterns.distinct().join(monthly_totals, "pattern").drop("pattern")


def keyword_prices_by_channel(messages: DataFrame, keyword: str) -> DataFrame:
    """Return the min, median, max and latest quoted price per channel for messages containing the keyword."""
    text = lower("message_text")
    recency = struct("message_timestamp", "message_id")
    price_counts = materialize(
        filter_with_channel(messages)
        .filter(text.contains(keyword.lower()))
        .groupBy("channel_username", quoted_price(text).alias("price"))
        .agg(count("*").alias("mentions"), F.max(recency).alias("last_quoted")),
        "quotes",
    )
    has_price = isnotnull("price")
    totals = price_counts.groupBy("channel_username").agg(
        F.sum("mentions").alias("mentions"),
        F.sum(when(has_price, col("mentions")).otherwise(0)).alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        max_by("price", when(has_price, col("last_quoted"))).alias("latest_price"),
    )
    medians = median_per_key(
        price_counts, ["channel_username"], "price", "mentions", "median_price"
    )
    return totals.join(medians, "channel_username", "left").select(
        "channel_username",
        "mentions",
        "priced",
        "min_price",
        "median_price",
        "max_price",
        "latest_price",
    )
