from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, format_string, lit

from feedmart.functions import keys, paths, payloads, text, times
from tests.builders import at, create_dataframe, rows


def evaluate(spark, function, cases: dict, data_type: str = "string") -> dict:
    input_df = create_dataframe(
        spark, f"value {data_type}", [(value,) for value in cases]
    )
    return dict(rows(input_df.select("value", function(col("value")))))


def test_payload_must_be_single_valid_json_object(spark):
    # All inputs after the first five are intentionally malformed.
    cases = {
        ' {"id": 1}\n': {"id": "1"},
        '{"id": "\\u00e9", "more": [{"id": 2}]}': {"id": "é"},
        '{"id": 1, "id": 2}': {"id": "2"},
        '{"ID": 1, "corrupt": "no", "closed": false}': {"id": None},
        "{}": {"id": None},
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "null",
                "7",
                '"id"',
                '[{"id": 1}]',
                "{'id': 1}",
                '{"id": NaN}',
                '{"id": 01}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"id": 1,}',
                '{"id": 1',
                '{"id": 1} x',
                '{"id": 1}}',
                '{"id": 1}]}',
                '{"id": 1},{"id": 2}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"id": 1}],"closed":true} junk',
                '{"id": 2}],"x":[1',
                '{"id": 1},{"_seal": "0"}]} junk',
            ]
        ),
        **dict.fromkeys(
            ['{}],"items":[{"_seal": "0"},{"id": 1}', '{"id": 1},{"x": [1']
        ),
        **dict.fromkeys(
            ['{"id": "line\nbreak"}', '{"id": "cut\n}', '{"id": {"a": tru}}']
        ),
    }
    input_df = create_dataframe(spark, "text string", [(value,) for value in cases])
    parsed = payloads.with_parsed_payload(
        input_df, col("text"), payloads.build_payload_schema(["id"])
    )
    assert (
        dict(rows(parsed.select("text", col("payload").dropFields("_seal")))) == cases
    )


def test_payload_preserves_strings_and_integers_and_normalises_floats(spark):
    cases = {
        '"1.50"': "1.50",
        "-7": "-7",
        "9" * 30: "9" * 30,
        "true": "true",
        "1.50": "1.5",
        "1e3": "1000.0",
    }
    input_df = create_dataframe(spark, "value string", [(value,) for value in cases])
    parsed = payloads.with_parsed_payload(
        input_df,
        format_string('{"id": %s}', "value"),
        payloads.build_payload_schema(["id"]),
    )
    assert dict(rows(parsed, "value", "payload.id")) == cases


def test_parse_integer(spark):
    cases = {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        ["2147483648", "1.0", "1e3", " 7", "7\n", "1.2K", "٧", "", None]
    )
    assert (
        evaluate(spark, lambda value: payloads.parse_integer(value, "int"), cases)
        == cases
    )


def test_parse_instant(spark):
    cases = {
        "2024-01-02": at("2024-01-02"),
        "2024-01-02T03": at("2024-01-02 03:00"),
        "2024-01-02 03:04": at("2024-01-02 03:04"),
        "2024-01-02T03:04Z": at("2024-01-02 03:04"),
        "2024-01-02T01:30:00+03:00": at("2024-01-01 22:30"),
        "2024-01-02T01:30-0330": at("2024-01-02 05:00"),
        "2024-01-02T01:30:00,25+03": at("2024-01-01 22:30:00.25"),
        "2024-01-02T03:04:05.1234567": at("2024-01-02 03:04:05.123456"),
        "2024-10-06T02:30:00": at("2024-10-06 02:30"),
        **dict.fromkeys(
            [
                "2024",
                "2024-1-2",
                "20240102",
                "2024-02-30",
                "2024-01-02T24:30",
                "2024-01-02 junk",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-02T03:04:05+25:00",
                "2024-01-02T03:04:05 CET",
                "yesterday",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, times.parse_instant, cases) == cases


def test_parse_folder_date(spark):
    cases = {"2024-01-05": date(2024, 1, 5), "2024-1-5": date(2024, 1, 5)}
    cases |= dict.fromkeys(
        ["2024-02-30", "24-01-05", "2024-01-05 old", "0000-01-01", "20240105", "misc"]
    )
    assert evaluate(spark, times.parse_folder_date, cases) == cases


def test_utc_conversions_ignore_session_time_zone(spark):
    cases = {
        at("2024-10-06 02:30:59.999999"): "2024-10-06T02:30:59+00:00",
        at("2024-04-06 16:45"): "2024-04-06T16:45:00+00:00",
        at("1969-12-31 23:59:59.5"): "1969-12-31T23:59:59+00:00",
    }
    assert evaluate(spark, times.utc_text, cases, "timestamp") == cases
    assert evaluate(spark, times.utc_date, cases, "timestamp") == {
        ts: ts.date() for ts in cases
    }
    assert evaluate(spark, times.utc_hour, cases, "timestamp") == {
        ts: ts.hour for ts in cases
    }
    assert rows(
        spark.range(1).select(times.to_timestamp_column(datetime(2026, 2, 1)))
    ) == [(at("2026-02-01"),)]


def test_date_range_extends_to_cover_dates_and_rejects_reversed_bounds():
    march = times.DateRange(date(2024, 3, 1), date(2024, 3, 31))
    assert march.covering(None, date(2024, 3, 5), date(2024, 5, 1)) == times.DateRange(
        march.first, date(2024, 5, 1)
    )
    with pytest.raises(ValueError):
        times.DateRange(march.last, march.first)


def test_identifies_message_and_image_files(spark):
    message_cases = {"d/c/1.json": True, "d/_c/.json": True}
    message_cases |= dict.fromkeys(["d/c/_1.json", "d/c/1.JSON", "d/c/1.json\n"], False)
    message_cases |= dict.fromkeys(["d/1.json", "d/c/x/1.json", "d//1.json"], False)
    assert evaluate(spark, paths.is_message_file, message_cases) == message_cases
    image_cases = {
        "d/c/_a.jpg": True,
        "d/c/a.png": True,
        **dict.fromkeys(["d/c/a.JPG", "d/c/a.jpeg", "/d/c/a.jpg"], False),
    }
    assert evaluate(spark, paths.is_image_file, image_cases) == image_cases


def test_extracts_ids_from_image_filenames(spark):
    message_id_cases = {"message_1_77.jpg": 1, "photo_007_x.png": 7}
    message_id_cases |= dict.fromkeys(
        ["message_7.jpg", "cover.jpg", "m__1.jpg", "m_-1_2.jpg", f"m_{2**63}_2.jpg"]
    )
    assert (
        evaluate(spark, paths.message_id_in_name, message_id_cases) == message_id_cases
    )
    photo_id_cases = {
        "a/m_1_077.jpg": "077",
        **dict.fromkeys(["77.jpg", "m_1_x7.png", "a_1/7.jpg", "m_7.jpeg", "m_.jpg"]),
    }
    assert evaluate(spark, paths.photo_in_path, photo_id_cases) == photo_id_cases


def test_tokenisation_and_price_extraction(spark):
    token_cases = {
        "Élan_2x, МИР!💊ሰላም": ["élan", "2x", "мир", "ሰላም"],
        "...": [],
        None: [],
    }
    assert evaluate(spark, text.words, token_cases) == token_cases
    price_cases = {
        "5mg 1,250.50  birr, 3 birr": 1250.5,
        "1.2.3birr": 2.3,
        "7, birr": 7.0,
        "7\nbirr": None,
        "birr": None,
    }
    price_cases |= {"tablets,,8birr": 8.0, "1," * 500_000 + " or 9 birr": 9.0}
    assert evaluate(spark, text.quoted_price, price_cases) == price_cases


def test_surrogate_keys(spark):
    cases = {
        "alpha_med": "9926a9f6a2fa6f6af1676bd8356de02d",
        "": "d41d8cd98f00b204e9800998ecf8427e",
        None: "-1",
    }
    assert evaluate(spark, keys.channel_key, cases) == cases
    composite_keys = evaluate(
        spark, lambda part: keys.surrogate_key(lit(1), part), cases
    )
    assert len(set(composite_keys.values())) == 3
