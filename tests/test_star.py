import hashlib
from datetime import date

import duckdb
import pytest

from feedmart import schemas
from feedmart.functions.times import DateRange
from feedmart.jobs import build, deliver
from feedmart.jobs.load import load_messages
from feedmart.operators import marts, reports
from feedmart.operators.records import REPORT_RECORDS, conform_records
from feedmart.operators.staging import prefilter_by_text, stage_messages
from feedmart.sources.star import StoredMarts
from feedmart.sources.warehouse import Warehouse
from tests.builders import (
    RUN_TIME,
    create_dataframe,
    message_file,
    raw_message,
    rows,
    sorted_rows,
)
from tests.small_star import populate_warehouse, raw_table


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> StoredMarts:
    warehouse = populate_warehouse(
        Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    )
    build.build_star_schema(warehouse, RUN_TIME)
    return StoredMarts(warehouse)


def test_staging_keys_are_configurable_and_strict_mode_rejects_unparseable_views(spark):
    raw = raw_table(spark, "raw_messages")
    assert [n for (n,) in sorted_rows(stage_messages(raw), "message_id")] == [
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]
    assert [
        n for (n,) in sorted_rows(stage_messages(raw, ["message"]), "message_id")
    ] == [1, 2, 3, 5, 7, 8]
    assert len(rows(stage_messages(raw.filter("message_id != 5"), strict=True))) == 6
    with pytest.raises(Exception, match="unreadable views: 1.2K"):
        stage_messages(raw, strict=True).collect()


def test_text_prefilter_drops_only_payloads_that_cannot_match(spark):
    texts = [
        "DAY/NIGHT Kit",
        "day\\/night kit",
        "day/nigh\\u0074 kit",
        "day/night \N{KELVIN SIGN}it",
        "day kit",
    ]
    payloads = [
        (message_id, "c", None, '{"text": "%s"}' % text)
        for message_id, text in enumerate(texts)
    ]
    raw = create_dataframe(spark, schemas.RAW_MESSAGES, payloads)
    matching = reports.filter_by_text(stage_messages(raw), "Day/Night Kit")
    assert sorted_rows(
        prefilter_by_text(raw, "Day/Night Kit"), "message_id"
    ) == sorted_rows(matching, "message_id")
    assert (matching.count(), prefilter_by_text(raw, "ሰላም").count()) == (4, 5)


def test_staging_views_are_published(spark, star):
    build.publish_staging_views(star.warehouse)
    assert (spark.table("stg_messages").count(), spark.table("stg_images").count()) == (
        7,
        4,
    )


def test_dim_dates_uses_iso_week_with_calendar_year(spark):
    day = date(2023, 1, 1)
    assert rows(marts.dim_dates(spark, DateRange(day, day))) == [
        (
            day,
            20230101,
            day,
            2023,
            1,
            "Jan",
            "January  ",
            1,
            0,
            "Sun",
            "Sunday   ",
            52,
            1,
            "2023-Q1",
            True,
            "2023-01",
        )
    ]
    assert rows(
        marts.dim_dates(spark, DateRange(date.min, date.min)), "date_pk", "date_id"
    ) == [(date.min, 10101)]


def test_message_facts_and_channel_dimension(star):
    facts = star.messages().select(
        "message_id",
        "channel_username",
        "date_fk",
        "message_length",
        "num_images_attached",
    )
    assert sorted_rows(facts) == [
        (1, "alpha_med", date(2024, 3, 1), 17, 2),
        (2, "alpha_med", date(2024, 3, 1), 19, 0),
        (3, "alpha_med", date(2024, 3, 2), None, 0),
        (5, "alphaXmed", date(2024, 3, 2), 1, 0),
        (6, "beta", date(2024, 4, 3), 13, 0),
        (7, "beta", None, 4, 0),
        (8, None, date(2024, 3, 3), 18, 0),
    ]
    assert sorted_rows(star.read("dim_channels"), "channel_username") == [
        ("alphaXmed",),
        ("alpha_med",),
        ("beta",),
    ]
    filtered_marts = StoredMarts(
        star.warehouse, DateRange(date(2024, 3, 3), date(2024, 4, 3))
    )
    assert sorted_rows(filtered_marts.messages(), "message_id") == [(6,), (8,)]


def test_latest_detection_supersedes_older_ones_even_if_orphaned(star):
    assert sorted_rows(
        star.detections(),
        "image_path",
        "detected_object_class",
        "message_id",
        "confidence_score",
    ) == [
        ("a", "bottle", 2, 0.2),
        ("a", "cup", 1, 0.3),
        ("b", "bottle", 1, 0.5),
    ]


def test_reports_from_stored_marts(star):
    messages = star.messages()
    assert rows(reports.top_products(star.detections())) == [("bottle", 2), ("cup", 1)]
    assert rows(reports.channel_activity(messages, "ALPHA_MED")) == [
        ("alpha_med", date(2024, 3, 1), 2, 15, 1, 18.0),
        ("alphaXmed", date(2024, 3, 2), 1, 0, 0, 1.0),
        ("alpha_med", date(2024, 3, 2), 1, 0, 1, None),
    ]
    assert set(
        rows(reports.channel_activity(messages, "alpha\\_med"), "channel_username")
    ) == {("alpha_med",)}
    assert rows(reports.search_messages(messages, "PARACETAMOL"), "message_id") == [
        (2,),
        (1,),
    ]
    assert rows(reports.search_messages(messages, "50%"), "message_id") == [(2,), (1,)]
    assert rows(
        reports.search_messages(messages, "50%", literal=True), "message_id"
    ) == [(2,)]
    assert rows(reports.search_messages(messages, "ም_"), "message_id") == [(7,)]
    assert rows(reports.channel_activity(messages, "nobody")) == []
    assert rows(reports.search_messages(messages, "nothing")) == []


def test_reports_match_declared_record_schemas(star):
    results = {
        "top_products": reports.top_products(star.detections()),
        "channel_activity": reports.channel_activity(star.messages(), "%"),
        "search_messages": reports.search_messages(star.messages(), "%%"),
    }
    for record in REPORT_RECORDS:
        conformed = conform_records(results[record.source], record)
        assert conformed.drop("missing_fields").dtypes == results[record.source].dtypes
        assert set(rows(conformed, "missing_fields")) == {("",)}


@pytest.mark.parametrize(
    "ask",
    [
        lambda star: reports.top_products(star.detections(), 0),
        lambda star: reports.top_products(star.detections(), 101),
        lambda star: reports.channel_activity(star.messages(), "alpha\\"),
        lambda star: reports.search_messages(star.messages(), "💊"),
        lambda star: reports.search_messages(star.messages(), "syrup\\"),
        lambda star: reports.search_messages(star.messages(), "syrup", 501),
    ],
)
def test_reports_reject_invalid_arguments(star, ask):
    with pytest.raises(ValueError):
        ask(star)


def test_data_quality_suite_reports_failed_checks(star):
    result = deliver.check_warehouse(star.warehouse)
    assert result.counts == {"checks": 29, "failed": 4, "passed": False}
    assert sorted_rows(
        result.rows.filter("not passed"), "column_name", "check_name", "failures"
    ) == [
        ("channel_fk", "relationships", 1),
        ("date_fk", "not_null", 1),
        ("has_image_attachment", "photo_has_image", 1),
        ("message_views", "non_negative", 1),
    ]


def test_incomplete_records_are_quarantined(star, warehouse):
    deliver.export_records(star.read_all(), warehouse)
    accepted = warehouse["message_records"].read()
    assert accepted.count() == 6 and not {"loaded_at", "missing_fields"} & set(
        accepted.columns
    )
    assert rows(
        warehouse["refused_message_records"].read(), "message_id", "missing_fields"
    ) == [(7, "date_fk")]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publish_marts_is_idempotent_and_preserves_data(spark, star, tmp_path, kind):
    # Derby runs embedded in the test JVM and does not listen on a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    location = (
        str(tmp_path) if kind == "folder" else "jdbc:derby:memory:marts;create=true"
    )
    for _ in range(2):
        serving = deliver.publish_marts(star.warehouse, location)
    for name, mart in star.read_all().items():
        published = serving.read(name)
        assert published.dtypes == mart.dtypes and sorted_rows(
            published
        ) == sorted_rows(mart)
        if kind == "folder":
            assert duckdb.sql(
                f"SELECT count(*) FROM '{location}/{name}/**/*.parquet'"
            ).fetchall() == [(mart.count(),)]


@pytest.mark.parametrize(
    ("posted", "known", "date_id"),
    [
        ("0001-01-01T00:00:00+03:00", date.min, 1231),
        ("9999-12-31T23:00:00-03:00", date.max, 100_000_101),
    ],
)
def test_date_outside_python_range_gets_date_key(
    spark, warehouse, posted, known, date_id
):
    settings = build.StarSettings(calendar=DateRange(known, known), widen_calendar=True)
    files = create_dataframe(
        spark,
        schemas.MESSAGE_FILES,
        [message_file("d/c/1.json", id=1, date=posted, message="hi")],
    )
    load_messages(files, warehouse, RUN_TIME)
    assert (
        build.build_star_schema(warehouse, RUN_TIME, settings).counts["dim_dates"] == 2
    )
    assert rows(
        marts.message_overview(StoredMarts(warehouse).read_all()), "date_id"
    ) == [(date_id,)]


def test_unregistered_image_derives_channel_key_from_directory(spark):
    detections = create_dataframe(
        spark,
        "image_path string",
        [("x/d/alpha/1.jpg",), ("x/d/alpha/2.jpg",), ("bare",)],
    )
    images = create_dataframe(
        spark, "image_path string, channel_username string", [("x/d/alpha/2.jpg", None)]
    )
    keys = sorted_rows(marts.with_image_channel(detections, images))
    assert [key for _, key in keys] == ["-1", hashlib.md5(b"alpha").hexdigest(), "-1"]


def fail(*_, **__):
    raise RuntimeError("stopped")


def test_failed_build_preserves_existing_marts(spark, warehouse, monkeypatch):
    build.build_star_schema(populate_warehouse(warehouse), RUN_TIME)
    warehouse["raw_messages"].append(
        create_dataframe(
            spark, schemas.RAW_MESSAGES, [raw_message(20, "new", message="hi")]
        )
    )
    monkeypatch.setattr(marts, "attach_message_keys", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        build.build_star_schema(
            warehouse, RUN_TIME, build.StarSettings(widen_calendar=True)
        )
    assert [mart.count() for mart in StoredMarts(warehouse).read_all().values()] == [
        3,
        1_553,
        7,
        3,
    ]
