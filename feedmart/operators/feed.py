"""Transformations for the exported feed, which has one row per post per scrape run that fetched it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from feedmart.functions import paths
from feedmart.functions.payloads import to_json_object
from feedmart.functions.times import utc_date, utc_text
from feedmart.operators.joins import join_skewed
from feedmart.operators.ranking import first_per_key, running_total, top_per_key

POST_KEY = ("channel_id", "id")
# A message document's fields, in the order they are written.
DOCUMENT_FIELDS = {
    "id": "bigint",
    "date": "string",
    "text": "string",
    "sender_id": "bigint",
    "media_type": "string",
    "file_path": "string",
}
# When there is no limit, posts are ranked in buckets of about 16,000 consecutive ids.
_ID_BAND_BITS = 14


def with_channel(feed: DataFrame) -> DataFrame:
    """Add `channel`: the channel handle, falling back to the numeric channel id."""
    return feed.withColumn(
        "channel", expr("coalesce(nullif(channel_handle, ''), string(channel_id))")
    )


def select_channels(feed: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the posts whose `channel` exactly matches a `channel_name` in `channels`."""
    return join_skewed(
        with_channel(feed), _distinct_channel_names(channels), ["channel"], "left_semi"
    )


def _distinct_channel_names(channels: DataFrame) -> DataFrame:
    return channels.selectExpr("channel_name as channel").distinct()


def _with_landing_columns(posts: DataFrame) -> DataFrame:
    """Add each post's date directory and photo path in the lake, and whether this fetch downloaded the photo."""
    photo_file = expr(
        "concat(date_dir, '/', channel, '/message_', string(id), '_', string(photo_id), '.jpg')"
    )
    return posts.withColumn(
        "date_dir", utc_date("posted_at").cast("string")
    ).withColumns(
        {
            "photo_file": photo_file,
            "downloaded": expr(
                "photo_saved and photo_id is not null and photo is not null"
            ),
        }
    )


def _latest_fetch_order() -> list[Column]:
    return [desc("scraped_at"), desc("channel_id")]


def normalize_feed(
    posts: DataFrame, image_folder: str = paths.IMAGE_FOLDER, per: Sequence[str] = ()
) -> DataFrame:
    """Build one document per `date_dir`, `channel` and `id` from its latest fetch. Only saved photos count as media.

    Columns in `per` are added to the deduplication key.
    """
    fetches = _with_landing_columns(posts).withColumns(
        {
            "date": utc_text("posted_at"),
            "media_type": when(col("downloaded"), "photo"),
            "file_path": when(
                col("downloaded"), paths.image_path(col("photo_file"), image_folder)
            ),
        }
    )
    latest = first_per_key(
        fetches, ["date_dir", "channel", "id", *per], _latest_fetch_order()
    )
    return latest.select("date_dir", "channel", *DOCUMENT_FIELDS, *per)


def to_message_files(documents: DataFrame) -> DataFrame:
    """Serialize each document to JSON as `file_text`, with the `file_path` `<date_dir>/<channel>/<id>.json`."""
    folder_expr = "if(contains(channel, '/'), raise_error(concat('no folder can have the name ', channel)), channel)"
    return documents.select(
        expr(
            f"concat(date_dir, '/', {folder_expr}, '/', string(id), '.json') as file_path"
        ),
        to_json_object(*DOCUMENT_FIELDS).alias("file_text"),
        *documents.drop("date_dir", "channel", *DOCUMENT_FIELDS).columns,
    )


def to_photo_files(posts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each photo's `file_path` and the `file_bytes` of its latest successful download (null if none succeeded).

    Columns in `per` are added to the deduplication key.
    """
    fetches = _with_landing_columns(posts.filter("photo_id is not null")).selectExpr(
        "photo_file as file_path",
        "if(downloaded, photo, null) as file_bytes",
        "downloaded",
        "scraped_at",
        "channel_id",
    )
    deduplicated = first_per_key(
        fetches, ["file_path", *per], [desc("downloaded"), *_latest_fetch_order()]
    )
    return deduplicated.select("file_path", "file_bytes", *per)


def limit_per_run(feed: DataFrame, limit: int | None) -> DataFrame:
    """Keep the `limit` highest post ids per channel and scrape run, or all rows if `limit` is None."""
    if limit is None:
        return feed
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    fetch_key = [*POST_KEY, "scraped_at"]
    top_keys = top_per_key(
        feed.select(fetch_key).distinct(),
        ["channel_id", "scraped_at"],
        [desc("id")],
        limit,
    )
    return join_skewed(feed, top_keys, fetch_key, "left_semi").select(feed.columns)


def landing_summary(
    feed: DataFrame, channels: DataFrame, limit: int | None = None
) -> DataFrame:
    """Count the posts that each day's last run fetched from each tracked channel, including zero counts."""
    runs = (
        feed.groupBy(utc_date("scraped_at"))
        .agg(F.max("scraped_at").alias("scraped_at"))
        .select("scraped_at")
    )
    # The collected array has one run per calendar day, regardless of feed size.
    expected = (
        _distinct_channel_names(channels)
        .withColumn("runs", runs.agg(collect_list("scraped_at")).scalar())
        .selectExpr("channel", "explode(runs) as scraped_at")
    )
    fetched_counts = (
        with_channel(limit_per_run(feed, limit))
        .groupBy("channel", "scraped_at")
        .agg(count_distinct(*POST_KEY).alias("messages_downloaded"))
    )
    return expected.join(fetched_counts, ["channel", "scraped_at"], "left").select(
        utc_date("scraped_at").alias("run_date"),
        "channel",
        col("scraped_at").alias("scrape_date"),
        zeroifnull("messages_downloaded").alias("messages_downloaded"),
    )


def limit_per_channel(feed: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the latest fetch of each channel's `limit` highest post ids, or of all posts if `limit` is None.

    Adds `recency_rank`, which is 1 for a channel's highest id.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    posts = first_per_key(feed, POST_KEY, [desc("scraped_at")])
    if limit is not None:
        return top_per_key(posts, ["channel_id"], [desc("id")], limit, "recency_rank")
    inverted_id = bitwise_not("id")
    ranked = running_total(
        posts,
        ["channel_id"],
        inverted_id,
        shiftright(inverted_id, _ID_BAND_BITS),
        lit(1),
    )
    return ranked.select(
        *feed.columns, col("running").cast("int").alias("recency_rank")
    )


def find_channel_renames(feed: DataFrame, channels: DataFrame) -> DataFrame:
    """Return every name of each renamed channel, with its first and last scrape time and whether it is tracked.

    The lake and the warehouse identify channels by name only. After a rename, a channel's history is split in two,
    or, if the new name is not tracked, its posts silently stop being ingested.
    """
    grouped = with_channel(feed).groupBy("channel_id", "channel")
    name_history = grouped.agg(
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        count_distinct("id").alias("posts"),
    )
    renamed = name_history.withColumn(
        "names", count("*").over(Window.partitionBy("channel_id"))
    ).filter("names > 1")
    tracked = _distinct_channel_names(channels).withColumn("is_tracked", lit(True))
    return (
        renamed.join(tracked, "channel", "left")
        .select(*name_history.columns, "is_tracked")
        .fillna(False)
    )


def to_post_states(feed: DataFrame) -> DataFrame:
    """Convert each fetch into a post state record based on that fetch alone."""
    return with_channel(feed).selectExpr(
        *POST_KEY,
        "channel",
        "posted_at",
        "text",
        "photo_id",
        "scraped_at as first_scraped_at",
        "scraped_at as last_scraped_at",
    )


def merge_post_states(states: DataFrame) -> DataFrame:
    """Merge states into one per post, keeping the latest content and the first and last scrape times.

    Input order and duplicates do not affect the result.
    """
    merged = states.groupBy(*POST_KEY).agg(
        max_by(
            struct("channel", "posted_at", "text", "photo_id"), "last_scraped_at"
        ).alias("content"),
        F.min("first_scraped_at").alias("first_scraped_at"),
        F.max("last_scraped_at").alias("last_scraped_at"),
    )
    return merged.select(*POST_KEY, "content.*", "first_scraped_at", "last_scraped_at")
