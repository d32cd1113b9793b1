"""Ingestion rules for loading lake files into raw tables, and audits that apply the same rules to every file."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    try_validate_utf8,
    when,
)

from feedmart.functions import paths
from feedmart.functions.payloads import (
    build_payload_schema,
    parse_integer,
    with_parsed_payload,
)
from feedmart.functions.times import (
    to_timestamp_column,
    parse_folder_date,
    parse_instant,
)
from feedmart.operators.joins import join_skewed, filter_new_rows
from feedmart.operators.ranking import first_per_key
from feedmart.schemas import MESSAGE_KEY
from feedmart.session import materialize, ensure_parallelism

# Sort orders for deduplicating files with the same key: by lake path or by arrival time. The first file is loaded.
FOLDER_ORDER = ("date_dir", "channel_username", "file_name")
ARRIVAL_ORDER = ("modified_at", *FOLDER_ORDER)
IMAGE_STATUSES = ("ignored", "bad_date", "bad_name", "orphan", "duplicate", "inserted")
RAW_MESSAGE_COLUMNS = (
    "message_id",
    "channel_username",
    "message_timestamp",
    "raw_json",
)
RAW_IMAGE_COLUMNS = ("image_path", "message_id", "channel_username", "image_date")


def resolve_message_id(payload: Column) -> Column:
    """Return the payload's `id` as a string, falling back to `message_id`. Null, zero and empty count as missing."""
    candidates = (
        when(~payload[name].rlike(r"\A(?:[+-]?0+)?\z"), payload[name])
        for name in ("id", "message_id")
    )
    return coalesce(*candidates)


def resolve_message_timestamp(
    messages: DataFrame, run_time: datetime | Column
) -> DataFrame:
    """Parse `date_text` into `message_timestamp`. Missing or invalid dates default to `run_time` and are flagged."""
    return messages.withColumn(
        "message_timestamp", parse_instant(col("date_text"))
    ).withColumns(
        {
            "timestamp_replaced": isnull("message_timestamp"),
            "message_timestamp": coalesce(
                "message_timestamp", to_timestamp_column(run_time)
            ),
        }
    )


def parse_message_files(files: DataFrame) -> DataFrame:
    """Parse each file, setting either its `message_id` or its `problem`: ignored, bad_json, no_id or bad_id."""
    path = col("file_path")
    payload = col("payload")
    schema = build_payload_schema(["id", "message_id", "date"])
    parsed_files = with_parsed_payload(
        ensure_parallelism(files, "file_path"), try_validate_utf8("file_text"), schema
    )
    skip_reason = (
        when(isnotnull("message_id"), None)
        .when(~paths.is_message_file(path), "ignored")
        .when(payload.isNull(), "bad_json")
        .when(isnull("id_text"), "no_id")
        .otherwise("bad_id")
    )
    return (
        parsed_files.withColumn("id_text", resolve_message_id(payload))
        .withColumn(
            "message_id",
            when(paths.is_message_file(path), parse_integer(col("id_text"))),
        )
        .select(
            path,
            *paths.path_parts(path),
            "modified_at",
            "message_id",
            payload["date"].alias("date_text"),
            col("file_text").alias("raw_json"),
            skip_reason.alias("problem"),
        )
    )


def filter_valid_files(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.filter("message_id is not null")


def filter_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the message files that cannot be loaded, with their rejection reason and contents."""
    return parsed_files.filter("problem != 'ignored'").selectExpr(
        "file_path",
        "modified_at",
        "problem as reason",
        "make_valid_utf8(raw_json) as file_text",
    )


def deduplicate_message_files(
    parsed_files: DataFrame,
    run_time: datetime | Column,
    key: Sequence[str],
    order_by: Sequence[str] = FOLDER_ORDER,
) -> DataFrame:
    """Keep the first valid file per key, sorted by `order_by`, and resolve its timestamp."""
    return resolve_message_timestamp(
        first_per_key(filter_valid_files(parsed_files), key, order_by), run_time
    )


def message_load_audit(
    files: DataFrame, existing_messages: DataFrame, key: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Return each file's status in a dry-run load: its `problem`, already_stored, duplicate or inserted."""
    parsed_files = materialize(
        parse_message_files(files).drop("raw_json"), "parsed-files"
    )
    inserts = filter_new_rows(
        first_per_key(filter_valid_files(parsed_files), key, FOLDER_ORDER),
        existing_messages,
        key,
    )
    joined = join_skewed(
        parsed_files, inserts.selectExpr(*key, "file_path as winner"), key, "left"
    )
    is_inserted = expr("file_path <=> winner")
    status = (
        when(is_inserted, "inserted")
        .when(isnull("winner"), "already_stored")
        .otherwise("duplicate")
    )
    return joined.select(
        "file_path",
        coalesce("problem", status).alias("status"),
        "message_id",
        (is_inserted & parse_instant(col("date_text")).isNull()).alias(
            "timestamp_replaced"
        ),
    )


def parse_image_listing(
    listing: DataFrame, image_root: str = paths.IMAGE_FOLDER
) -> DataFrame:
    """Add each file's raw image columns, and its `problem` if it has one: ignored, bad_date or bad_name."""
    path = col("file_path")
    parsed_files = listing.select("*", *paths.path_parts(path)).withColumns(
        {
            "image_path": paths.image_path(path, image_root),
            "message_id": paths.message_id_in_name(col("file_name")),
            "image_date": parse_folder_date(col("date_dir")),
        }
    )
    skip_reason = (
        when(~paths.is_image_file(path), "ignored")
        .when(isnull("image_date"), "bad_date")
        .when(isnull("message_id"), "bad_name")
    )
    return parsed_files.withColumn("problem", skip_reason)


def with_parent_flag(
    images: DataFrame, raw_messages: DataFrame, key: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Add `has_parent`, true if the image's message exists. The join key must be unique in `raw_messages`."""
    parents = raw_messages.selectExpr(*key, "true as has_parent")
    return join_skewed(images, parents, key, "left").fillna(False, "has_parent")


def classify_image_files(
    listing: DataFrame,
    raw_messages: DataFrame,
    raw_images: DataFrame,
    key: Sequence[str] = MESSAGE_KEY,
    image_root: str = paths.IMAGE_FOLDER,
) -> DataFrame:
    """Add each file's raw image columns and its `status`, the first of `IMAGE_STATUSES` that applies."""
    existing_images = raw_images.selectExpr("image_path", "true as stored")
    joined = parse_image_listing(listing, image_root).join(
        existing_images, "image_path", "left"
    )
    status = (
        when(~col("has_parent"), "orphan")
        .when(col("stored"), "duplicate")
        .otherwise("inserted")
    )
    classified_files = with_parent_flag(joined, raw_messages, key).withColumn(
        "status", coalesce("problem", status)
    )
    return classified_files.select(*listing.columns, *RAW_IMAGE_COLUMNS, "status")


def image_load_audit(classified_files: DataFrame) -> DataFrame:
    """Return the file count and total bytes per status, with zeros for statuses that have no files."""
    totals = (
        expr(
            f"struct('{status}' as status, count_if(status = '{status}') as files, "
            f"zeroifnull(sum(byte_count) filter (where status = '{status}')) as total_bytes)"
        )
        for status in IMAGE_STATUSES
    )
    return classified_files.agg(array(*totals).alias("totals")).select(inline("totals"))
