"""DuckDB SQL common table expressions shared by the reference queries."""

IN_CALENDAR = "BETWEEN DATE '2021-10-01' AND DATE '2025-12-31'"
CHANNEL_KEY = "channel_username, message_id"
RUN_TIME = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"


def json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def parse_integer_sql(text: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def folder_date_sql(name: str) -> str:
    return rf"CASE WHEN regexp_full_match({name}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({name} AS DATE) END"


def fields(
    source: str,
    text: str = "coalesce(doc->>'message', doc->>'text')",
    path: str | None = None,
) -> str:
    """Return SQL that extracts typed fields from the JSON payload of each row in `source`."""
    return f"""
    SELECT message_id, message_timestamp, channel_username, doc->>'sender_id' AS sender_id, {text} AS message_text,
           coalesce({parse_integer_sql("(doc->>'views')", "INTEGER")}, 0) AS message_views,
           doc->>'media_type' AS attached_media_type,
           {path or "coalesce(doc->>'media_path', doc->>'file_path')"} AS attached_media_path,
           length(message_text)::INTEGER AS message_length, attached_media_type IS NOT NULL AS has_media_attachment,
           coalesce(attached_media_type = 'photo', false) AS has_image_attachment
    FROM (SELECT *, {json_object_sql("raw_json")} AS doc FROM {source})"""


def staged_messages_sql(source: str, **field_exprs: str) -> str:
    """Return SQL that selects the parsed rows of `source` that have text or media."""
    return f"SELECT * FROM ({fields(source, **field_exprs)}) WHERE trim(message_text, ' ') <> '' OR has_media_attachment"


def keyed_messages_sql(source: str) -> str:
    """Return SQL that adds the UTC date and the channel and date foreign keys to the staged rows of `source`."""
    return f"""
    SELECT *, coalesce(md5(channel_username), '-1') AS channel_fk, timezone('UTC', message_timestamp)::DATE AS utc_day,
           CASE WHEN utc_day {IN_CALENDAR} THEN utc_day END AS date_fk
    FROM ({staged_messages_sql(source)})"""


def calendar(
    start_date: str = "DATE '2021-10-01'", end_date: str = "DATE '2025-12-31'"
) -> str:
    return f"""
    SELECT d AS date_pk, strftime(d, '%Y%m%d')::INTEGER AS date_id, d AS full_date, year(d)::INTEGER AS year,
           month(d)::INTEGER AS month, strftime(d, '%b') AS month_name_short,
           rpad(monthname(d), 9, ' ') AS month_name_full, day(d)::INTEGER AS day_of_month,
           dayofweek(d)::INTEGER AS day_of_week, strftime(d, '%a') AS day_name_short,
           rpad(dayname(d), 9, ' ') AS day_name_full, week(d)::INTEGER AS week_of_year,
           quarter(d)::INTEGER AS quarter, year(d) || '-Q' || quarter(d) AS quarter_name,
           dayofweek(d) IN (0, 6) AS is_weekend, strftime(d, '%Y-%m') AS year_month
    FROM (SELECT unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE AS d)"""


MESSAGES = f"messages AS ({keyed_messages_sql('raw_messages')})"


def latest_detections(source: str = "raw_detections") -> str:
    return f"""
    SELECT * FROM {source}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY image_path, detected_object_class
        ORDER BY detection_timestamp DESC NULLS FIRST, confidence_score DESC NULLS LAST, message_id)"""


def detection_facts(source: str = "raw_detections") -> str:
    return f"""
    SELECT message_id, channel_fk, date_fk, image_path, detected_object_class, confidence_score, detection_timestamp,
           {RUN_TIME} AS loaded_at
    FROM ({latest_detections(source)}) JOIN messages USING (message_id)"""


DETECTION_FACTS = f"{MESSAGES}, fct_image_detections AS ({detection_facts()})"

STAR = f"""{DETECTION_FACTS},
dim_channels AS (
    SELECT DISTINCT md5(channel_username) AS channel_sk, channel_username
    FROM messages WHERE channel_username IS NOT NULL
),
dim_dates AS ({calendar()}),
fct_messages AS (
    SELECT message_id, channel_fk, date_fk, sender_id, message_text, message_views, attached_media_type,
           attached_media_path, message_length, has_media_attachment, has_image_attachment,
           message_timestamp AS full_message_timestamp,
           (SELECT count(*) FROM raw_images i WHERE i.message_id = m.message_id) AS num_images_attached,
           {RUN_TIME} AS loaded_at
    FROM messages m
)"""

WORDS_EXPR = r"regexp_extract_all(lower(coalesce(message_text, '')), '[\p{L}\p{N}]+')"

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)

MESSAGE_FILES = rf"""
files AS (
    SELECT *, split_part(file_path, '/', 1) AS date_dir, split_part(file_path, '/', 2) AS channel_username,
           split_part(file_path, '/', 3) AS file_name, {json_object_sql("file_text")} AS doc,
           regexp_full_match(file_path, '[^/]+/[^/]+/([^_/][^/]*)?\.json') AS is_message
    FROM message_files
),
parsed AS (
    SELECT *, coalesce(nullif(nullif(doc->>'id', '0'), ''), nullif(nullif(doc->>'message_id', '0'), '')) AS id_text,
           CASE WHEN is_message THEN {parse_integer_sql("id_text")} END AS message_id, doc->>'date' AS date_text,
           CASE WHEN NOT regexp_full_match(date_text, '{_ISO_TIMESTAMP_PATTERN}') THEN NULL
                WHEN regexp_matches(date_text[11:], '[Z+-]') THEN try_cast(date_text AS TIMESTAMPTZ)
                ELSE timezone('UTC', try_cast(date_text AS TIMESTAMP)) END AS posted
    FROM files
),
valid AS (
    SELECT * EXCLUDE (doc), coalesce(posted, {RUN_TIME}) AS message_timestamp, file_text AS raw_json
    FROM parsed WHERE message_id IS NOT NULL
)"""

IMAGE_FILES = rf"""
pictures AS (
    SELECT 'data/raw/images/' || file_path AS image_path, split_part(file_path, '/', 2) AS channel_username,
           {folder_date_sql("split_part(file_path, '/', 1)")} AS image_date,
           split_part(split_part(file_path, '/', 3), '_', 2) AS token,
           CASE WHEN regexp_full_match(token, '[0-9]+') THEN try_cast(token AS BIGINT) END AS message_id,
           regexp_full_match(file_path, '[^/]+/[^/]+/[^/]*\.(jpg|png)') AS is_image, octet_length(file_bytes) AS bytes
    FROM image_files
)"""


def loaded_messages(
    key: str = "message_id", order: str = "date_dir, channel_username, file_name"
) -> str:
    """Return the CTEs `new_messages` (rows a message load inserts) and `loaded_messages` (the resulting table)."""
    return f"""{MESSAGE_FILES},
new_messages AS (
    SELECT * FROM valid ANTI JOIN raw_messages USING ({key})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
),
loaded_messages AS (
    SELECT message_id, channel_username, message_timestamp, raw_json FROM raw_messages
    UNION ALL SELECT message_id, channel_username, message_timestamp, raw_json FROM new_messages
)"""


def loaded_images(parent_table: str, key: str = "message_id") -> str:
    """Return the CTEs `new_images` (rows an image load inserts) and `loaded_images` (the resulting table)."""
    return f"""{IMAGE_FILES},
new_images AS (
    SELECT image_path, message_id, channel_username, image_date FROM pictures SEMI JOIN {parent_table} USING ({key})
    WHERE is_image AND image_date IS NOT NULL AND image_path NOT IN (SELECT image_path FROM raw_images)
),
loaded_images AS (SELECT * FROM raw_images UNION ALL BY NAME SELECT * FROM new_images)"""
