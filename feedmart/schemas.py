"""Explicit schemas and keys for the input and raw tables. Schemas are never inferred from files."""

FEED_POSTS = (
    "id bigint, channel_id bigint, channel_handle string, posted_at timestamp, text string, sender_id bigint, "
    "photo_id bigint, photo_saved boolean, photo binary, scraped_at timestamp"
)
TRACKED_CHANNELS = "channel_name string"
MESSAGE_FILES = "file_path string, file_text string, modified_at timestamp"
IMAGE_FILES = "file_path string, file_bytes binary, modified_at timestamp"
RAW_MESSAGES = "message_id bigint, channel_username string, message_timestamp timestamp, raw_json string"
RAW_IMAGES = (
    "image_path string, message_id bigint, channel_username string, image_date date"
)
RAW_DETECTIONS = (
    "message_id bigint, image_path string, detected_object_class string, confidence_score double, "
    "detection_timestamp timestamp"
)
DETECTOR_BOXES = "message_id bigint, image_path string, box_index int, class_id bigint, confidence_score double"
OBJECT_CLASSES = "class_id bigint, class_name string, red int, green int, blue int"
REPORT_REQUESTS = (
    "request_id bigint, report_name string, argument string, row_limit int"
)

RAW_TABLES = {
    "raw_messages": RAW_MESSAGES,
    "raw_images": RAW_IMAGES,
    "raw_detections": RAW_DETECTIONS,
}
SNAPSHOT_TABLES = {
    "feed_posts": FEED_POSTS,
    "tracked_channels": TRACKED_CHANNELS,
    "message_files": MESSAGE_FILES,
    "image_files": IMAGE_FILES,
    "detector_boxes": DETECTOR_BOXES,
    "object_classes": OBJECT_CLASSES,
    "report_requests": REPORT_REQUESTS,
    **RAW_TABLES,
}

# Message ids are only unique within a channel. MESSAGE_KEY treats them as globally unique, as existing warehouses do,
# and so deduplicates to one message per id; CHANNEL_MESSAGE_KEY preserves messages that share an id across channels.
MESSAGE_KEY = ("message_id",)
CHANNEL_MESSAGE_KEY = ("channel_username", "message_id")
DETECTION_KEY = ("message_id", "image_path", "detected_object_class")
