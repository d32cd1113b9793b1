from datetime import date

from pyspark.sql.functions import col

from feedmart import schemas
from feedmart.operators import quality
from feedmart.operators.reconcile import payload_key_profile
from tests.builders import create_dataframe, rows, sorted_rows

DAY = date(2024, 3, 1)
# Table name -> (schema of the checked columns, valid rows, invalid rows that together fail every check).
TABLES = {
    "raw_messages": ("message_id bigint", [(1,)], [(1,), (None,)]),
    "raw_images": (
        "message_id bigint, image_path string",
        [(1, "a")],
        [(1, "a"), (None, None)],
    ),
    "dim_channels": (
        "channel_sk string, channel_username string",
        [("k", "c")],
        [("k", "c"), (None, None)],
    ),
    "dim_dates": ("date_pk date, date_id int", [(DAY, 1)], [(DAY, 1), (None, None)]),
    "fct_messages": (
        "message_id bigint, channel_fk string, date_fk date, message_views int, num_images_attached bigint, "
        "has_image_attachment boolean",
        [(1, "k", DAY, 0, 1, True), (2, "k", DAY, 0, 0, False)],
        [
            (1, "-1", date(1999, 1, 1), -1, -1, False),
            (3, "k", DAY, 0, 0, True),
            (None,) * 6,
        ],
    ),
    "fct_image_detections": (
        "message_id bigint, image_path string, detected_object_class string, confidence_score double",
        [(1, "a", "", 7.0)],
        [(9, "a", "cup", 0.5), (None,) * 4],
    ),
}


def test_valid_tables_pass_every_check(spark):
    tables = {
        name: create_dataframe(spark, schema, valid)
        for name, (schema, valid, _) in TABLES.items()
    }
    assert (
        rows(
            quality.quality_report(tables, quality.build_warehouse_checks()),
            "failures",
            "passed",
        )
        == [(0, True)] * 29
    )


def test_every_check_detects_its_injected_violation(spark):
    tables = {
        name: create_dataframe(spark, schema, valid + invalid)
        for name, (schema, valid, invalid) in TABLES.items()
    }
    assert (
        rows(
            quality.quality_report(tables, quality.build_warehouse_checks()),
            "failures",
            "passed",
        )
        == [(1, False)] * 29
    )


def test_checks_accept_any_table_and_only_not_null_check_flags_nulls(spark):
    df = create_dataframe(spark, "size int", [(1,), (1,), (-2,), (None,), (None,)])
    assert rows(quality.check_unique(df, "size")) == [(1, 2)]
    assert rows(quality.check_not_null(df, "size")) == [(None,), (None,)]
    assert rows(quality.check_expression(df, col("size") >= 0)) == [(-2,)]
    parent_df = create_dataframe(spark, "allowed int", [(-2,), (None,)])
    assert rows(quality.check_relationship(df, "size", parent_df, "allowed")) == [
        (1, 2)
    ]


def test_payload_profile_distinguishes_types_and_uses_last_value_of_duplicate_key(
    spark,
):
    # The last two payloads are intentionally not JSON objects.
    payloads = [
        '{"a": 1, "b": {"x": 1, "x": 2}, "a": "5"}',
        '{"a": "true", "b": "{}", "\\"q\\\\": [], "": null}',
        '{"a": -1e999, "b": false}',
        "{}",
        "[1]",
        '{"a": "cut',
    ]
    raw_df = create_dataframe(
        spark,
        schemas.RAW_MESSAGES,
        [(n, None, None, payload) for n, payload in enumerate(payloads)],
    )
    assert sorted_rows(
        payload_key_profile(raw_df), "payload_key", "value_type", "messages", "share"
    ) == [
        ("", "null", 1, 0.25),
        ('"q\\', "array", 1, 0.25),
        ("a", "number", 1, 0.25),
        ("a", "string", 2, 0.5),
        ("b", "boolean", 1, 0.25),
        ("b", "object", 1, 0.25),
        ("b", "string", 1, 0.25),
    ]
