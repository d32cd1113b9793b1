import os
from datetime import date

import pytest

from feedmart import schemas
from feedmart.functions.times import DateRange
from feedmart.jobs.land import pack_messages
from feedmart.sources.files import write_files
from feedmart.sources.lake import TableLake, scan_image_lake, scan_message_lake
from tests.builders import (
    at,
    read_files,
    create_dataframe,
    image_file,
    put_files,
    rows,
    sorted_rows,
)


def test_message_scan_handles_special_characters_and_empty_and_multiline_files(
    spark, lake
):
    # The third document is intentionally truncated.
    included = {
        "2024-03-01/a b+c%20é/1.json": '{\r\n "id": "💊"\n}\n',
        "misc/_hidden/.json": "",
        "x=1/[c]*/2.json": '{"id',
    }
    excluded = [
        "1.json",
        "d/1.json",
        "d/c/old/1.json",
        "d/c/_scrape_metadata.json",
        "d/c/1.JSON",
        "d/c/f.json/1.json",
    ]
    put_files(lake.message_folder, included | dict.fromkeys(excluded, "{}"))
    expected = sorted((*path.split("/"), text) for path, text in included.items())
    assert sorted_rows(scan_message_lake(spark, lake.message_folder)) == expected


def test_image_scan_lists_sizes(spark, lake):
    put_files(
        lake.image_folder,
        {
            "d/c/a.jpg": b"123",
            "d/c/_b.png": b"",
            "d/c/a.JPG": b"1",
            "d/c/t/a.jpg": b"1",
        },
    )
    assert sorted_rows(scan_image_lake(spark, lake.image_folder)) == [
        ("d", "c", "_b.png", 0),
        ("d", "c", "a.jpg", 3),
    ]


def test_scan_returns_no_rows_for_empty_lake_and_raises_for_missing_lake(spark, lake):
    assert (
        rows(scan_message_lake(spark, lake.message_folder))
        == rows(scan_image_lake(spark, lake.image_folder))
        == []
    )
    with pytest.raises(FileNotFoundError):
        scan_message_lake(spark, f"{lake.root}/mistyped")


def test_lakes_attach_same_bytes_and_folder_lake_resolves_any_path_under_root(
    spark, lake
):
    put_files(
        lake.root,
        {
            "data/raw/images/d/c/a.jpg": b"a",
            "data/raw/images/d/c/e.jpg": b"",
            "data/raw/x.jpg": b"x",
        },
    )
    images_df = create_dataframe(
        spark,
        schemas.IMAGE_FILES,
        [image_file("d/c/a.jpg", b"a"), image_file("d/c/e.jpg")],
    )
    expected = {
        "data/raw/images/d/c/a.jpg": b"a",
        "//data/raw/images/d/c/a.jpg": b"a",
        "data/raw/images/d/c/e.jpg": b"",
    }
    unresolvable_paths = [
        "d/c/gone.jpg",
        "../x.jpg",
        "d/c",
        "d/c/a.jpg/b.jpg",
        "d//c/a.jpg",
        "n" * 300 + ".jpg",
    ]
    expected |= dict.fromkeys(
        ["data/raw/x.jpg", *(f"data/raw/images/{path}" for path in unresolvable_paths)]
    )
    paths_df = create_dataframe(
        spark, "image_path string", [(path,) for path in expected]
    )
    assert (
        dict(rows(TableLake(None, images_df).attach_image_bytes(paths_df))) == expected
    )
    assert dict(rows(lake.attach_image_bytes(paths_df))) == expected | {
        "data/raw/x.jpg": b"x"
    }


def test_failed_write_leaves_no_partial_files(spark, tmp_path):
    root = str(tmp_path / "root")
    put_files(root, {"folder/inside": b"kept"})
    paths = ["fine.gz", "../outside", "/absolute", "folder", "folder/inside/deeper"]
    files = create_dataframe(
        spark, "file_path string, file_bytes binary", [(path, b"new") for path in paths]
    )
    assert rows(
        write_files(files, root, keep_going=True).filter("write_error is null")
    ) == [("fine.gz", None)]
    assert read_files(str(tmp_path)) == {
        "root/folder/inside": b"kept",
        "root/fine.gz": b"new",
    }
    with pytest.raises(Exception, match="cannot write"):
        write_files(files, root).count()


def test_packed_lake_matches_source_lake(lake, warehouse):
    paths = [
        "2024-02-29/c/1.json",
        "2024-3-1/c/2.json",
        "2024-03-31/c/3.json",
        "2024-04-02/c/4.json",
        "misc/c/5.json",
    ]
    put_files(lake.message_folder, {path: f"text of {path}" for path in paths})
    os.utime(f"{lake.message_folder}/{paths[1]}", (0, at("2020-01-01").timestamp()))
    original_files = read_files(lake.root)
    for _ in range(2):
        pack_messages(lake, warehouse["packed"])
    packed_lake = TableLake(warehouse["packed"].read(), None)

    assert sorted_rows(packed_lake.message_files()) == sorted_rows(lake.message_files())
    date_range = DateRange(date(2024, 3, 1), date(2024, 4, 1))
    for source in (lake, packed_lake):
        assert sorted_rows(source.message_files(date_range), "file_path") == [
            (paths[2],),
            (paths[1],),
        ]
        assert rows(
            source.message_files(date_range, landed_since=at("2020-01-02")), "file_path"
        ) == [(paths[2],)]
    assert read_files(lake.root) == original_files
