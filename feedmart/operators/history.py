"""Version history of each post's text and photo, which the first-write-wins load does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, struct, unix_seconds

from feedmart.functions.times import SECONDS_PER_HOUR
from feedmart.operators.feed import POST_KEY
from feedmart.operators.ranking import running_total
from feedmart.session import materialize


def build_edit_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of posts, with each version valid from its first fetch until the next version's.

    Rows are numbered in hourly buckets and self-joined on adjacent row numbers, so no single task has to process a
    post's entire history, however often it was fetched.
    """
    fetches = feed.select(
        *POST_KEY, "scraped_at", struct("text", "photo_id").alias("content")
    ).distinct()
    numbered = _add_row_numbers(fetches, "fetch_no", "all_fetches")
    previous_fetches = numbered.selectExpr(
        *POST_KEY, "fetch_no + 1 as fetch_no", "content as content_before"
    )
    changes = numbered.join(previous_fetches, [*POST_KEY, "fetch_no"], "left").filter(
        "not content <=> content_before"
    )
    versions = _add_row_numbers(
        changes.drop("content_before"), "version_no", "all_versions"
    )
    next_versions = versions.selectExpr(
        *POST_KEY,
        "version_no - 1 as version_no",
        "scraped_at as valid_to",
        "fetch_no as next_fetch_no",
    )
    return versions.join(next_versions, [*POST_KEY, "version_no"], "left").selectExpr(
        *POST_KEY,
        "int(version_no) as version_no",
        "content.*",
        "scraped_at as valid_from",
        "valid_to",
        "coalesce(next_fetch_no, all_fetches + 1) - fetch_no as fetches",
    )


def _add_row_numbers(df: DataFrame, number_column: str, total_column: str) -> DataFrame:
    hour_bucket = floor(unix_seconds("scraped_at") / SECONDS_PER_HOUR)
    numbered = running_total(df, POST_KEY, col("scraped_at"), hour_bucket, lit(1))
    return materialize(
        numbered.withColumnsRenamed({"running": number_column, "total": total_column}),
        "post-history",
    )
