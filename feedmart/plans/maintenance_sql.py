"""DuckDB reference SQL for the only maintenance query that does not read image content."""

from feedmart.plans.inputs_sql import DETECTION_FACTS, latest_detections

PURGE_UNTRACKED_CHANNELS = f"""
WITH {DETECTION_FACTS},
files AS (
    SELECT table_name, if(len(string_split(file_path, '/')) >= 3, split_part(file_path, '/', 2), NULL) AS channel
    FROM (SELECT 'message_files' AS table_name, file_path FROM message_files
          UNION ALL SELECT 'image_files', file_path FROM image_files)
),
gone AS (SELECT message_id FROM raw_messages WHERE channel_username NOT IN (FROM tracked_channels)),
gone_images AS (
    SELECT image_path FROM raw_images WHERE channel_username NOT IN (FROM tracked_channels) OR message_id IN (FROM gone)
),
left_over AS (FROM raw_detections WHERE message_id NOT IN (FROM gone) AND image_path NOT IN (FROM gone_images)),
by_message (table_name, message_id, before, after) AS (
    SELECT 'raw_detections', message_id, true, false FROM raw_detections
    UNION ALL SELECT 'raw_detections', message_id, false, true FROM left_over
    UNION ALL SELECT 'fct_messages', message_id, true, message_id NOT IN (FROM gone) FROM messages
    UNION ALL SELECT 'fct_image_detections', message_id, true, false FROM fct_image_detections
    UNION ALL SELECT 'fct_image_detections', message_id, false, true
              FROM ({latest_detections("left_over")}) SEMI JOIN messages USING (message_id)
),
counted (table_name, channel, before, after) AS (
    SELECT *, true, channel IS NULL OR channel IN (FROM tracked_channels) FROM files
    UNION ALL SELECT 'raw_messages', channel_username, true, message_id NOT IN (FROM gone) FROM raw_messages
    UNION ALL SELECT 'raw_images', channel_username, true, image_path NOT IN (FROM gone_images) FROM raw_images
    UNION ALL SELECT table_name, channel_username, before, after
              FROM by_message LEFT JOIN raw_messages USING (message_id)
)
SELECT table_name, channel, count(*) FILTER (before) AS rows_before, count(*) FILTER (after) AS rows_after
FROM counted GROUP BY ALL
"""
