"""Queries over the exported feed and the files landed from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from feedmart.functions.paths import path_parts
from feedmart.jobs import land
from feedmart.operators import feed, history
from feedmart.plans.inputs import Inputs
from feedmart.sources.lake import FolderLake


def land_channel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tracked channels' documents, photos and run summaries, and read the documents back from the lake."""
    data = Inputs(spark, data_dir)
    lake = FolderLake.scratch(spark)
    land.land_feed(data["feed_posts"], data["tracked_channels"], lake)
    return land.read_documents(lake)


def land_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracked channels' downloaded photos to a lake and return each photo's status, size and checksum."""
    data = Inputs(spark, data_dir)
    photos = feed.to_photo_files(
        feed.select_channels(data["feed_posts"], data["tracked_channels"])
    )
    return land.write_image_lake(photos, FolderLake.scratch(spark)).rows


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message count per tracked channel for each day's last run, including channels with no messages."""
    data = Inputs(spark, data_dir)
    summaries = feed.landing_summary(data["feed_posts"], data["tracked_channels"])
    return (
        data.warehouse()["landing_summaries"]
        .replace(summaries, partition_by=["run_date"], sort_by=["channel"])
        .rows
    )


def newest_posts_per_channel(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the latest `limit` posts per channel, as a limited scrape would, or all posts if `limit` is None."""
    posts = feed.with_channel(
        feed.limit_per_channel(Inputs(spark, data_dir)["feed_posts"], limit)
    )
    return posts.select(
        "channel_id", "id", "recency_rank", "channel", "posted_at", "text"
    )


def message_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history (SCD Type 2) of each post's text and photo across scrapes."""
    data = Inputs(spark, data_dir)
    return (
        data.warehouse()["post_history"]
        .replace(history.build_edit_history(data["feed_posts"]))
        .rows
    )


def channel_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names of channels whose handle changed between scrapes, flagging the tracked names."""
    data = Inputs(spark, data_dir)
    return feed.find_channel_renames(data["feed_posts"], data["tracked_channels"])


def compact_message_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-message files into a few large files and return totals by date folder and channel."""
    data = Inputs(spark, data_dir)
    compacted_df = land.pack_messages(
        data.lake(), data.warehouse()["packed_messages"]
    ).rows
    date_dir, channel, _ = path_parts(col("file_path"), "channel")
    return compacted_df.groupBy(date_dir, channel).agg(
        count("*").alias("documents"),
        F.sum(octet_length("file_text")).alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
