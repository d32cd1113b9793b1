"""DuckDB reference queries for the individual pipeline steps."""

from feedmart.plans.inputs_sql import (
    MESSAGE_FILES,
    IMAGE_FILES,
    STAR,
    fields,
    latest_detections,
)
from feedmart.plans.landing_sql import POSTS

SELECT_CHANNELS = f"WITH {POSTS} SELECT DISTINCT channel, channel_id, id, posted_at, scraped_at FROM tracked"

REJECTED_MESSAGE_FILES = f"""
WITH {MESSAGE_FILES}
SELECT file_path, modified_at,
       CASE WHEN doc IS NULL THEN 'bad_json' WHEN id_text IS NULL THEN 'no_id' ELSE 'bad_id' END AS reason, file_text
FROM parsed WHERE is_message AND message_id IS NULL
"""

PARSE_IMAGE_LISTING = f"""
WITH {IMAGE_FILES}
SELECT image_path, message_id, channel_username, image_date FROM pictures
WHERE is_image AND image_date IS NOT NULL AND message_id IS NOT NULL
"""

EXTRACT_MESSAGE_FIELDS = f"""
SELECT message_id, channel_username, * EXCLUDE (message_id, channel_username) FROM ({fields("raw_messages")})
"""

STAGE_IMAGES = "SELECT message_id, image_path, channel_username, image_date FROM raw_images WHERE image_path NOTNULL"

IMAGE_COUNTS = "SELECT message_id, count(image_path) AS num_images_attached FROM raw_images GROUP BY message_id"

LATEST_DETECTIONS = latest_detections()

LABEL_DETECTIONS = """
SELECT DISTINCT b.*, class_name AS detected_object_class FROM detector_boxes b LEFT JOIN object_classes USING (class_id)
WHERE confidence_score > 0.01 AND NOT isnan(confidence_score)
"""

CLASS_COUNTS = f"""
WITH {STAR}
SELECT detected_object_class, count(*) AS detection_count FROM fct_image_detections
WHERE detected_object_class IS NOT NULL GROUP BY detected_object_class
"""

STAR_JOIN = f"""
WITH {STAR}
SELECT message_id, channel_username, date_fk, message_views, num_images_attached
FROM fct_messages JOIN dim_channels ON channel_sk = channel_fk JOIN dim_dates ON date_pk = date_fk
"""
