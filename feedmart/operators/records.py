"""Output schemas for downstream consumers, and a helper to conform DataFrames to them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class RecordType:
    """A source mart or report and its DDL schema, where `not null` marks a required field."""

    source: str
    fields: str


ENTITIES = {
    "channel": RecordType(
        "dim_channels", "channel_sk string not null, channel_username string not null"
    ),
    "date": RecordType(
        "dim_dates",
        "date_pk date not null, year int not null, month int not null, month_name_full string not null, "
        "day_of_month int not null, day_of_week int not null, day_name_full string not null, "
        "is_weekend boolean not null",
    ),
    "message": RecordType(
        "fct_messages",
        "message_id bigint not null, channel_fk string not null, date_fk date not null, sender_id string, "
        "message_text string, message_views int not null, attached_media_type string, attached_media_path string, "
        "message_length int, has_media_attachment boolean not null, has_image_attachment boolean not null, "
        "full_message_timestamp timestamp not null, num_images_attached bigint not null",
    ),
    "detection": RecordType(
        "fct_image_detections",
        "message_id bigint not null, image_path string not null, detected_object_class string not null, "
        "confidence_score double not null, detection_timestamp timestamp not null",
    ),
}
REPORT_RECORDS = (
    RecordType(
        "top_products",
        "detected_object_class string not null, detection_count bigint not null",
    ),
    RecordType(
        "channel_activity",
        "channel_username string not null, date_fk date not null, total_messages bigint not null, "
        "total_views bigint not null, messages_with_images bigint not null, avg_message_length double",
    ),
    RecordType(
        "search_messages",
        "message_id bigint not null, channel_username string not null, message_text string not null, "
        "message_views int not null, full_message_timestamp timestamp not null",
    ),
)


def conform_records(
    df: DataFrame, record_type: RecordType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the declared fields, and add `missing_fields`, a comma-separated list of null required fields."""
    schema = StructType.fromDDL(record_type.fields)
    required_cols = sorted(field.name for field in schema if not field.nullable)
    missing_fields = concat_ws(
        ",", *(when(isnull(name), name) for name in required_cols)
    )
    typed_df = df.select(
        *passthrough_cols,
        *(col(field.name).try_cast(field.dataType) for field in schema)
    )
    return typed_df.withColumn("missing_fields", missing_fields)
