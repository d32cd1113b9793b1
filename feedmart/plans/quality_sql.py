"""DuckDB reference queries for the data quality checks and reconciliations."""

from feedmart.plans.inputs_sql import (
    MESSAGE_FILES,
    MESSAGES,
    STAR,
    json_object_sql,
    parse_integer_sql,
)

_UNIQUE_COLUMNS = [
    ("raw_messages", "message_id"),
    ("raw_images", "image_path"),
    ("dim_channels", "channel_sk"),
    ("dim_channels", "channel_username"),
    ("dim_dates", "date_pk"),
    ("dim_dates", "date_id"),
    ("fct_messages", "message_id"),
]
_REQUIRED_MESSAGE_COLUMNS = [
    ("fct_messages", name)
    for name in ("channel_fk", "date_fk", "message_views", "num_images_attached")
]
_REQUIRED_DETECTION_COLUMNS = [
    ("fct_image_detections", name)
    for name in (
        "message_id",
        "image_path",
        "detected_object_class",
        "confidence_score",
    )
]
_COUNT_COLUMNS = [
    ("fct_messages", "message_views"),
    ("fct_messages", "num_images_attached"),
]
_MART_FOREIGN_KEYS = [
    ("fct_messages", "channel_fk", "dim_channels", "channel_sk"),
    ("fct_messages", "date_fk", "dim_dates", "date_pk"),
    ("fct_image_detections", "message_id", "fct_messages", "message_id"),
]
_RAW_FOREIGN_KEYS = [
    ("raw_images", "message_id", "raw_messages", "message_id"),
    ("raw_detections", "message_id", "raw_messages", "message_id"),
    ("raw_detections", "image_path", "raw_images", "image_path"),
]
_LABEL_COLUMNS = "'{0}' AS table_name, '{1}' AS column_name"
_ORPHANS = "{0} WHERE {1} IS NOT NULL AND {1} NOT IN (SELECT p.{3} FROM {2} p)"
_NULL_DETECTION_COLUMNS = (
    "NULL::VARCHAR AS image_path, NULL::VARCHAR AS detected_object_class"
)


def _union_checks_sql(template: str, checks: list[tuple[str, ...]]) -> str:
    return " UNION ALL ".join(template.format(*check) for check in checks)


def _count_failures_sql(
    name: str, from_clause: str, checks: list[tuple[str, ...]]
) -> str:
    return _union_checks_sql(
        f"SELECT {_LABEL_COLUMNS}, '{name}' AS check_name, count(*) AS failures FROM {from_clause}",
        checks,
    )


_REQUIRED_COLUMNS = [
    *_UNIQUE_COLUMNS,
    ("raw_images", "message_id"),
    *_REQUIRED_MESSAGE_COLUMNS,
    *_REQUIRED_DETECTION_COLUMNS,
]
_PHOTO_FLAG = [("fct_messages", "has_image_attachment")]

RUN_QUALITY_SUITE = f"""
WITH {STAR}
SELECT *, failures = 0 AS passed FROM (
    {_count_failures_sql("unique", "(SELECT {1} FROM {0} GROUP BY {1} HAVING count({1}) > 1)", _UNIQUE_COLUMNS)}
    UNION ALL {_count_failures_sql("not_null", "{0} WHERE {1} IS NULL", _REQUIRED_COLUMNS)}
    UNION ALL {_count_failures_sql("relationships", _ORPHANS, _MART_FOREIGN_KEYS)}
    UNION ALL {_count_failures_sql("non_negative", "{0} WHERE {1} < 0", _COUNT_COLUMNS)}
    UNION ALL {_count_failures_sql("photo_has_image", "{0} WHERE {1} AND num_images_attached = 0", _PHOTO_FLAG)}
)
"""

CHECK_UNIQUE = _union_checks_sql(
    f"SELECT {_LABEL_COLUMNS}, {{1}}::VARCHAR AS repeated_value, count(*) AS occurrences "
    "FROM {0} GROUP BY {1} HAVING count({1}) > 1",
    [
        ("raw_messages", "message_id"),
        ("raw_images", "image_path"),
        ("feed_posts", "id"),
        ("feed_posts", "photo_id"),
    ],
)

_NULL_IN_MESSAGE = f"SELECT {_LABEL_COLUMNS}, message_id, {_NULL_DETECTION_COLUMNS} FROM {{0}} WHERE {{1}} IS NULL"
_NULL_IN_DETECTION = f"SELECT {_LABEL_COLUMNS}, message_id, image_path, detected_object_class FROM {{0}} WHERE {{1}} IS NULL"

CHECK_NOT_NULL = f"""
WITH {STAR}
{_union_checks_sql(_NULL_IN_MESSAGE, [("fct_messages", "message_id"), *_REQUIRED_MESSAGE_COLUMNS])}
UNION ALL {_union_checks_sql(_NULL_IN_DETECTION, _REQUIRED_DETECTION_COLUMNS)}
"""

CHECK_RELATIONSHIPS = f"WITH {STAR} " + _union_checks_sql(
    f"SELECT {_LABEL_COLUMNS}, {{1}}::VARCHAR AS missing_value, count(*) AS child_rows FROM {_ORPHANS} GROUP BY {{1}}",
    _MART_FOREIGN_KEYS + _RAW_FOREIGN_KEYS,
)

_NEGATIVE_VALUES = f"""
SELECT '{{1}}' AS column_name, message_id, {_NULL_DETECTION_COLUMNS}, {{1}}::DOUBLE AS bad_value FROM {{0}} WHERE {{1}} < 0"""

CHECK_VALUE_RANGES = f"""
WITH {STAR}
{_union_checks_sql(_NEGATIVE_VALUES, _COUNT_COLUMNS)}
UNION ALL SELECT 'confidence_score', message_id, image_path, detected_object_class, confidence_score
FROM fct_image_detections WHERE isnan(confidence_score) OR confidence_score NOT BETWEEN 0 AND 1
"""

CHECK_IMAGE_CONSISTENCY = f"""
WITH {MESSAGES} SELECT message_id FROM messages ANTI JOIN raw_images USING (message_id) WHERE has_image_attachment
"""

MESSAGE_ID_COLLISIONS = f"""
WITH {MESSAGE_FILES},
claims AS (
    SELECT message_id, channel_username FROM raw_messages UNION SELECT message_id, channel_username FROM raw_images
    UNION SELECT message_id, channel_username FROM valid
),
shared AS (SELECT message_id, count(channel_username) AS channels FROM claims GROUP BY message_id HAVING channels > 1)
SELECT s.message_id, channels, r.channel_username AS stored_channel,
       (SELECT count(*) FROM valid v
        WHERE v.message_id = s.message_id AND v.channel_username <> r.channel_username) AS foreign_files,
       (SELECT count(*) FROM raw_images i
        WHERE i.message_id = s.message_id AND i.channel_username <> r.channel_username) AS foreign_images
FROM shared s LEFT JOIN raw_messages r ON r.message_id = s.message_id
"""

PAYLOAD_KEY_PROFILE = f"""
WITH payloads AS (SELECT message_timestamp, {json_object_sql("raw_json")} AS doc FROM raw_messages WHERE doc IS NOT NULL),
entries AS (
    SELECT message_timestamp, unnest(json_keys(doc)) AS payload_key, unnest(json_type(doc, '$.*')) AS kind FROM payloads
)
SELECT payload_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS messages, count(*) / (SELECT count(*) FROM payloads) AS share,
       min(message_timestamp) AS first_seen, max(message_timestamp) AS last_seen
FROM entries GROUP BY payload_key, value_type
"""

RECONCILE_IMAGE_PATHS = f"""
WITH {MESSAGES},
mentions AS (
    SELECT attached_media_path AS path, 'messages' AS source FROM messages WHERE has_image_attachment
    UNION ALL SELECT image_path, 'table' FROM raw_images
    UNION ALL SELECT 'data/raw/images/' || file_path, 'lake' FROM image_files
    WHERE right(file_path, 4) IN ('.jpg', '.png')
)
SELECT ltrim(path, '/') AS image_path, bool_or(source = 'messages') AS in_messages,
       bool_or(source = 'table') AS in_table, bool_or(source = 'lake') AS in_lake
FROM mentions WHERE path IS NOT NULL GROUP BY image_path HAVING count(DISTINCT source) < 3
"""

RECONCILE_LANDING_SUMMARIES = f"""
WITH {MESSAGE_FILES},
usable AS (
    SELECT *, CASE WHEN regexp_full_match(file_path, '[^/]+/[^/]+/_scrape_metadata[.]json')
                   THEN {parse_integer_sql("(doc->>'messages_downloaded')")} END AS downloaded
    FROM files WHERE is_message OR downloaded IS NOT NULL
)
SELECT channel_username AS channel, count(*) FILTER (is_message) AS message_count,
       first(downloaded ORDER BY modified_at DESC, file_path DESC) FILTER (downloaded IS NOT NULL) AS reported,
       CASE WHEN reported IS NULL THEN 'no_summary' WHEN message_count < reported THEN 'short'
            WHEN message_count > reported THEN 'surplus' ELSE 'match' END AS status
FROM usable GROUP BY channel
"""

QUARANTINE_FAILING_FACTS = f"""
WITH {STAR},
judged AS (
    SELECT message_id,
           concat_ws(',', if(message_views < 0, 'negative_views', NULL), if(channel_fk = '-1', 'no_channel', NULL),
                     if(date_fk IS NULL, 'no_date', NULL),
                     if(has_image_attachment AND num_images_attached = 0, 'photo_without_image', NULL)) AS reasons
    FROM fct_messages
)
SELECT 'fct_image_detections' AS table_name, message_id, image_path, detected_object_class,
       concat_ws(',', if(detected_object_class IS NULL, 'no_class', NULL),
                 if(confidence_score IS NULL, 'no_confidence', NULL),
                 if(reasons <> '', 'parent_failed', NULL)) AS reasons
FROM fct_image_detections JOIN judged USING (message_id)
UNION ALL SELECT 'fct_messages', message_id, NULL, NULL, reasons FROM judged
"""
