"""Reconciliation checks across the lake, the raw tables and the message payloads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    regexp_replace,
    struct,
)

from feedmart.functions import paths
from feedmart.functions.payloads import (
    build_payload_schema,
    parse_integer,
    with_parsed_payload,
)
from feedmart.operators.loading import parse_message_files, filter_valid_files
from feedmart.schemas import CHANNEL_MESSAGE_KEY
from feedmart.session import materialize, ensure_parallelism

_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def message_id_collisions(
    raw_messages: DataFrame, raw_images: DataFrame, message_files: DataFrame
) -> DataFrame:
    """Find message IDs used by multiple channels and count the files and images from outside the stored channel.

    The three sources are unioned rather than joined, so skewed IDs are partially aggregated before the shuffle.
    """
    sources = {
        "stored": raw_messages,
        "images": raw_images,
        "files": filter_valid_files(parse_message_files(message_files)),
    }
    source_keys = (
        df.select(*CHANNEL_MESSAGE_KEY, lit(name).alias("source"))
        for name, df in sources.items()
    )
    per_channel = (
        reduce(DataFrame.union, source_keys)
        .filter("channel_username is not null")
        .groupBy(*CHANNEL_MESSAGE_KEY)
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    per_id = per_channel.groupBy("message_id").agg(
        count("*").alias("channels"),
        expr("max(channel_username) filter (where stored > 0) as stored_channel"),
        expr("if(sum(stored) > 0, sum(if(stored > 0, 0, files)), 0) as foreign_files"),
        expr(
            "if(sum(stored) > 0, sum(if(stored > 0, 0, images)), 0) as foreign_images"
        ),
    )
    return per_id.filter("channels > 1")


def payload_key_profile(raw_messages: DataFrame) -> DataFrame:
    """Count valid payloads by top-level key and JSON type, with first-seen and last-seen timestamps."""
    # "5" and 5 are identical when parsed as strings. Prefix every JSON string, including keys, to distinguish them.
    tagged_json = regexp_replace("raw_json", _JSON_STRING_PATTERN, '"s$1"')
    payloads = with_parsed_payload(
        ensure_parallelism(raw_messages, "message_id"),
        tagged_json,
        "map<string, string>",
    )
    # Deduplicate keys, keeping the last value. A payload's last entry is always kept, so it is used to count payloads.
    entries = (
        payloads.filter("payload is not null")
        .selectExpr("*", "reverse(map_keys(payload)) as keys_from_end")
        .selectExpr(
            "message_timestamp",
            "keys_from_end",
            "posexplode_outer(payload) as (place, key, value)",
        )
        .selectExpr("*", "coalesce(size(keys_from_end) - place, 1) as place_from_end")
        .filter("key is null or array_position(keys_from_end, key) = place_from_end")
    )
    value_type = expr(
        """case coalesce(left(value, 1), 'n')
            when 's' then 'string' when 'n' then 'null' when 't' then 'boolean' when 'f' then 'boolean'
            when '{' then 'object' when '[' then 'array' else 'number' end as value_type"""
    )
    counts = entries.groupBy("key", value_type).agg(
        count("*").alias("messages"),
        count_if(col("place_from_end") == 1).alias("payloads"),
        F.min("message_timestamp").alias("first_seen"),
        F.max("message_timestamp").alias("last_seen"),
    )
    counts = materialize(counts, "key-counts")
    return counts.filter("key is not null").select(
        expr("substr(key, 2) as payload_key"),
        "value_type",
        "messages",
        (col("messages") / counts.agg(F.sum("payloads")).scalar()).alias("share"),
        "first_seen",
        "last_seen",
    )


def reconcile_image_paths(
    messages: DataFrame, images: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return image paths present in some but not all of the staged messages, the image table and the lake."""
    file_path = col("file_path")
    sources = {
        "in_messages": messages.filter("has_image_attachment")
        .select("attached_media_path")
        .dropna(),
        "in_table": images.select("image_path"),
        "in_lake": listing.filter(paths.is_picture(file_path)).select(
            paths.image_path(file_path)
        ),
    }
    source_paths = (
        df.toDF("path").withColumn("source", lit(name)) for name, df in sources.items()
    )
    return (
        reduce(DataFrame.union, source_paths)
        .groupBy(paths.strip_leading_slashes(col("path")).alias("image_path"))
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .filter("not (in_messages and in_table and in_lake)")
    )


def reconcile_landing_summaries(message_files: DataFrame) -> DataFrame:
    """Compare each channel folder's message file count with the count in its latest valid run summary."""
    path = col("file_path")
    files = message_files.select("*", *paths.path_parts(path, "channel"))
    actual = (
        files.filter(paths.is_message_file(path))
        .groupBy("channel")
        .agg(count("*").alias("message_count"))
    )
    summaries = files.filter(paths.is_summary_file(path))
    reported = (
        with_parsed_payload(
            summaries, col("file_text"), build_payload_schema(["messages_downloaded"])
        )
        .withColumn("reported", parse_integer(col("payload.messages_downloaded")))
        .filter("reported is not null")
        .groupBy("channel")
        .agg(max_by("reported", struct("modified_at", path)).alias("reported"))
    )
    status = """case when reported is null then 'no_summary' when message_count < reported then 'short'
        when message_count > reported then 'surplus' else 'match' end as status"""
    return (
        actual.join(reported, "channel", "full")
        .fillna(0, "message_count")
        .selectExpr("*", status)
    )
