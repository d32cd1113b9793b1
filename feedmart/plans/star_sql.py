"""DuckDB reference queries for staging and the marts."""

from feedmart.plans.detection_sql import STORE_DETECTOR_BOXES
from feedmart.plans.inputs_sql import (
    CHANNEL_KEY,
    MESSAGES,
    STAR,
    calendar,
    detection_facts,
    keyed_messages_sql,
    latest_detections,
    loaded_images,
    loaded_messages,
    staged_messages_sql,
)
from feedmart.plans.loading_sql import LATEST_FILES, UPSERT_EDITED_MESSAGES

_OVERVIEW = f"""{STAR},
overview AS (
    SELECT *, (SELECT count(*) FROM fct_image_detections d WHERE d.message_id = f.message_id) AS detections
    FROM fct_messages f LEFT JOIN dim_channels ON channel_sk = channel_fk LEFT JOIN dim_dates ON date_pk = date_fk
)"""

STAGE_MESSAGES = staged_messages_sql("raw_messages")

STAGE_MESSAGES_READER_KEYS = staged_messages_sql(
    "raw_messages", text="doc->>'message'", path="doc->>'media_path'"
)

DIM_CHANNELS = f"WITH {STAR} SELECT * FROM dim_channels"

DIM_DATES = f"WITH {MESSAGES}" + calendar(
    "(SELECT least(min(utc_day), DATE '2021-10-01') FROM messages)",
    "(SELECT greatest(max(utc_day), DATE '2025-12-31') FROM messages)",
)

FCT_MESSAGES = f"WITH {STAR} SELECT * FROM fct_messages"

FCT_IMAGE_DETECTIONS = f"WITH {STAR} SELECT * FROM fct_image_detections"

BUILD_STAR_SCHEMA = f"""
WITH {_OVERVIEW}
SELECT channel_username, year_month, count(*) AS messages, sum(message_views)::BIGINT AS total_views,
       sum(num_images_attached)::BIGINT AS images, sum(detections)::BIGINT AS detections
FROM overview GROUP BY ALL
"""

PUBLISH_MARTS = f"""
WITH {_OVERVIEW}
SELECT message_id, channel_username, date_id, message_text, full_message_timestamp, num_images_attached, detections
FROM overview
"""

BUILD_STAR_WITH_CHANNEL_KEY = f"""
WITH {loaded_messages(CHANNEL_KEY)}, {loaded_images("loaded_messages", CHANNEL_KEY)},
attached AS (SELECT {CHANNEL_KEY}, count(*) AS n FROM loaded_images GROUP BY ALL),
found AS (
    SELECT coalesce(md5(if(i.message_id IS NULL, string_split(image_path, '/')[-2], channel_username)), '-1')
               AS channel_fk,
           d.message_id, count(*) AS n
    FROM ({latest_detections()}) d LEFT JOIN loaded_images i USING (image_path) GROUP BY ALL
)
SELECT channel_username, strftime(date_fk, '%Y-%m') AS year_month, count(*) AS messages,
       sum(message_views)::BIGINT AS total_views, coalesce(sum(attached.n), 0)::BIGINT AS images,
       coalesce(sum(found.n), 0)::BIGINT AS detections
FROM ({keyed_messages_sql("loaded_messages")})
LEFT JOIN attached USING ({CHANNEL_KEY}) LEFT JOIN found USING (channel_fk, message_id) GROUP BY ALL
"""

UPDATE_FACTS_INCREMENTALLY = f"""
WITH {loaded_messages()}, {loaded_images("loaded_messages")},
counted AS (
    SELECT *, message_id IN (SELECT message_id FROM new_messages) AS is_new,
           (SELECT count(*) FROM raw_images i WHERE i.message_id = m.message_id) AS earlier,
           (SELECT count(*) FROM loaded_images i WHERE i.message_id = m.message_id) AS num_images_attached
    FROM ({keyed_messages_sql("loaded_messages")}) m
)
SELECT message_id, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS change_type, channel_fk, date_fk,
       CASE WHEN NOT is_new THEN earlier END AS images_before, num_images_attached
FROM counted WHERE is_new OR num_images_attached > earlier
"""

MERGE_EDITS_INTO_FACTS = f"""
WITH {LATEST_FILES},
taken AS (SELECT message_id FROM ({UPSERT_EDITED_MESSAGES}) WHERE action <> 'unchanged'),
merged AS (
    SELECT * FROM raw_messages ANTI JOIN taken USING (message_id)
    UNION ALL
    SELECT w.message_id, w.channel_username,
           CASE WHEN r.message_id IS NULL THEN w.message_timestamp ELSE r.message_timestamp END, w.raw_json
    FROM winners w SEMI JOIN taken USING (message_id) LEFT JOIN raw_messages r ON r.message_id = w.message_id
)
SELECT message_id, channel_fk, date_fk, message_text, message_views,
       (SELECT count(*) FROM raw_images i WHERE i.message_id = m.message_id) AS num_images_attached
FROM ({keyed_messages_sql("merged")}) m
"""

MERGE_DETECTIONS_INTO_FACTS = (
    f"WITH {MESSAGES}, stored AS ({STORE_DETECTOR_BOXES}) {detection_facts('stored')}"
)


def _missing(entity: str, table: str, required: str) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END"
        for name in sorted(required.split())
    )
    return f"SELECT '{entity}' AS entity, concat_ws(',', {null_checks}) AS missing_fields FROM {table}"


_RECORDS = " UNION ALL ".join(
    [
        _missing("channel", "dim_channels", "channel_sk channel_username"),
        _missing(
            "date",
            "dim_dates",
            "date_pk year month month_name_full day_of_month day_of_week day_name_full is_weekend",
        ),
        _missing(
            "message",
            "fct_messages",
            "message_id channel_fk date_fk message_views has_media_attachment has_image_attachment "
            "full_message_timestamp num_images_attached",
        ),
        _missing(
            "detection",
            "fct_image_detections",
            "message_id image_path detected_object_class confidence_score detection_timestamp",
        ),
    ]
)

CONFORM_MART_RECORDS = f"WITH {STAR} SELECT entity, missing_fields, count(*) AS records FROM ({_RECORDS}) GROUP BY ALL"
