"""Typed staging views of the raw tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    zeroifnull,
)

from feedmart.functions.payloads import (
    build_payload_schema,
    parse_integer,
    with_parsed_payload,
)
from feedmart.functions.text import has_content
from feedmart.session import ensure_parallelism

# The two payload schemas use different keys for the text and the attachment path. The first non-null value is used.
TEXT_KEYS = ("message", "text")
PATH_KEYS = ("media_path", "file_path")
_NEVER_ESCAPED = re.compile(r"[a-z0-9 %_.,+-]+")


def extract_message_fields(
    raw_messages: DataFrame,
    text_keys: Sequence[str] = TEXT_KEYS,
    path_keys: Sequence[str] = PATH_KEYS,
    strict: bool = False,
) -> DataFrame:
    """Replace `raw_json` with its typed fields, parsing each payload once. Other columns pass through.

    A non-null `views` value that is not a valid 32-bit integer defaults to 0, or fails the query if `strict` is set.
    """
    keys = ["sender_id", "views", "media_type", *text_keys, *path_keys]
    parsed = with_parsed_payload(
        raw_messages, col("raw_json"), build_payload_schema(keys)
    )
    payload = col("payload")
    text = coalesce(*(payload[key] for key in text_keys))
    media_type = payload["media_type"]
    views = parse_integer(payload["views"], "int")
    if strict:
        error_message = concat(lit("unreadable views: "), payload["views"])
        parsed = parsed.filter(
            assert_true(
                views.isNotNull() | payload["views"].isNull(), error_message
            ).isNull()
        )
    return parsed.select(
        *(name for name in raw_messages.columns if name != "raw_json"),
        payload["sender_id"].alias("sender_id"),
        text.alias("message_text"),
        zeroifnull(views).alias("message_views"),
        media_type.alias("attached_media_type"),
        coalesce(*(payload[key] for key in path_keys)).alias("attached_media_path"),
        length(text).alias("message_length"),
        media_type.isNotNull().alias("has_media_attachment"),
        media_type.eqNullSafe("photo").alias("has_image_attachment"),
    )


def stage_messages(
    raw_messages: DataFrame,
    text_keys: Sequence[str] = TEXT_KEYS,
    path_keys: Sequence[str] = PATH_KEYS,
    strict: bool = False,
) -> DataFrame:
    """Parse raw messages into typed columns, keeping only messages with text or media."""
    parsed = extract_message_fields(
        ensure_parallelism(raw_messages, "message_id"), text_keys, path_keys, strict
    )
    leading_cols = ["message_id", "message_timestamp", "channel_username"]
    non_empty = parsed.filter(has_content("message_text") | col("has_media_attachment"))
    return non_empty.select(
        *leading_cols, *(name for name in parsed.columns if name not in leading_cols)
    )


def prefilter_by_text(raw_messages: DataFrame, text: str) -> DataFrame:
    """Drop payloads whose strings cannot contain `text` (case-insensitive), without parsing the JSON.

    JSON stores most ASCII characters verbatim unless Unicode escapes are used, so payloads with those are always kept.
    """
    longest_literal = max(_NEVER_ESCAPED.findall(text.lower()), key=len, default=None)
    if longest_literal is None:
        return raw_messages
    return raw_messages.filter(
        lower("raw_json").contains(longest_literal) | col("raw_json").contains("\\u")
    )


def stage_images(raw_images: DataFrame) -> DataFrame:
    """Return registered images with a non-null path."""
    valid_images = raw_images.filter("image_path is not null")
    return valid_images.select(
        "message_id", "image_path", "channel_username", "image_date"
    )
