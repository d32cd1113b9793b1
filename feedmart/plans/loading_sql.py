"""DuckDB reference SQL for the load and load audit queries."""

from feedmart.plans.inputs_sql import (
    CHANNEL_KEY,
    MESSAGE_FILES,
    IMAGE_FILES,
    fields,
    folder_date_sql,
    loaded_images,
    loaded_messages,
)

LOAD_RAW_MESSAGES = f"WITH {loaded_messages()} SELECT * FROM loaded_messages"

MESSAGES_LOADED_IN_ARRIVAL_ORDER = f"""
WITH {loaded_messages(order="modified_at, date_dir, channel_username, file_name")} SELECT * FROM loaded_messages
"""

LOAD_RAW_IMAGES = f"WITH {loaded_images('raw_messages')} SELECT * FROM loaded_images"

IMAGES_ADDED_AFTER_MESSAGES = f"WITH {loaded_messages()}, {loaded_images('loaded_messages')} SELECT * FROM new_images"

LOAD_WITH_CHANNEL_KEY = f"""
WITH {loaded_messages(CHANNEL_KEY)}, {loaded_images("loaded_messages", CHANNEL_KEY)}
SELECT channel_username, message_id, message_timestamp, count(image_path) AS images
FROM loaded_messages LEFT JOIN loaded_images USING (channel_username, message_id) GROUP BY ALL
"""

BACKFILL_MESSAGE_DATES = f"""
WITH {MESSAGE_FILES}
SELECT message_id, channel_username, message_timestamp, file_path
FROM valid ANTI JOIN raw_messages USING (message_id)
WHERE {folder_date_sql("date_dir")} BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY date_dir, channel_username, file_name) = 1
"""

LATEST_FILES = f"""{MESSAGE_FILES},
winners AS (
    SELECT v.* FROM valid v LEFT JOIN raw_messages r ON r.message_id = v.message_id
    WHERE r.message_id IS NULL OR r.channel_username = v.channel_username
    QUALIFY row_number() OVER (PARTITION BY v.message_id ORDER BY modified_at DESC, file_path DESC) = 1
)"""

UPSERT_EDITED_MESSAGES = f"""
WITH {LATEST_FILES}
SELECT coalesce(s.message_id, w.message_id) AS message_id,
       CASE WHEN s.message_id IS NULL THEN 'inserted'
            WHEN w.message_id IS NULL THEN 'unchanged'
            WHEN w.message_text IS DISTINCT FROM s.message_text OR w.message_views <> s.message_views THEN 'updated'
            ELSE 'unchanged' END AS action,
       coalesce(w.channel_username, s.channel_username) AS channel_username,
       CASE WHEN w.message_id IS NULL THEN s.message_text ELSE w.message_text END AS message_text,
       coalesce(w.message_views, s.message_views) AS message_views
FROM ({fields("raw_messages")}) s FULL JOIN ({fields("winners")}) w ON w.message_id = s.message_id
"""

MESSAGE_LOAD_AUDIT = f"""
WITH {loaded_messages()},
classed AS (
    SELECT *, CASE WHEN NOT is_message THEN 'ignored' WHEN doc IS NULL THEN 'bad_json'
                   WHEN id_text IS NULL THEN 'no_id' WHEN message_id IS NULL THEN 'bad_id'
                   WHEN message_id IN (SELECT message_id FROM raw_messages) THEN 'already_stored'
                   WHEN file_path IN (SELECT file_path FROM new_messages) THEN 'inserted' ELSE 'duplicate' END AS status
    FROM parsed
)
SELECT file_path, status, message_id, status = 'inserted' AND posted IS NULL AS timestamp_replaced FROM classed
"""

IMAGE_LOAD_AUDIT = f"""
WITH {IMAGE_FILES},
classed AS (
    SELECT bytes, CASE WHEN NOT is_image THEN 'ignored' WHEN image_date IS NULL THEN 'bad_date'
                       WHEN message_id IS NULL THEN 'bad_name'
                       WHEN message_id NOT IN (SELECT message_id FROM raw_messages) THEN 'orphan'
                       WHEN image_path IN (SELECT image_path FROM raw_images) THEN 'duplicate'
                       ELSE 'inserted' END AS status
    FROM pictures
)
SELECT status, count(bytes) AS files, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT unnest(['ignored', 'bad_date', 'bad_name', 'orphan', 'duplicate', 'inserted']) AS status)
LEFT JOIN classed USING (status) GROUP BY status
"""
