import hashlib
import json

import pytest

from feedmart import schemas
from feedmart.jobs.land import land_feed, read_documents
from feedmart.operators.feed import limit_per_channel
from feedmart.operators.history import build_edit_history
from feedmart.sources.files import FileTree
from tests.builders import (
    at,
    read_files,
    create_dataframe,
    post,
    put_files,
    sorted_rows,
)


@pytest.fixture
def land(spark, lake):
    def run(posts, channel_names=("alpha",)):
        channels = create_dataframe(
            spark, schemas.TRACKED_CHANNELS, [(name,) for name in channel_names]
        )
        return land_feed(
            create_dataframe(spark, schemas.FEED_POSTS, posts), channels, lake
        )

    return run


def test_landing_writes_documents_photos_and_summaries(lake, land):
    posts = [
        post(1, text="ሰላም", photo_id=9, photo=b"pixels"),
        post(2, None, None, channel_id=77),
        post(3, "Alpha"),
    ]
    result = land(posts * 2, ["alpha", "77", "silent"])

    files = read_files(lake.message_folder)
    assert "ሰላም".encode() in files["2024-03-01/alpha/1.json"]
    common_fields = {"date": "2024-03-01T08:00:00+00:00", "sender_id": None}
    photo_fields = {
        "media_type": "photo",
        "file_path": "data/raw/images/2024-03-01/alpha/message_1_9.jpg",
    }
    assert {name: json.loads(text) for name, text in files.items()} == {
        "2024-03-01/alpha/1.json": {
            "id": 1,
            "text": "ሰላም",
            **common_fields,
            **photo_fields,
        },
        "2024-03-01/77/2.json": {
            "id": 2,
            "text": None,
            **common_fields,
            **dict.fromkeys(photo_fields),
        },
        **{
            f"2026-01-10/{name}/_scrape_metadata.json": {
                "channel": name,
                "scrape_date": "2026-01-10T00:00:00+00:00",
                "messages_downloaded": count,
            }
            for name, count in [("alpha", 1), ("77", 1), ("silent", 0)]
        },
    }
    assert read_files(lake.image_folder) == {
        "2024-03-01/alpha/message_1_9.jpg": b"pixels"
    }
    assert result.counts == {
        "documents": 2,
        "summaries": 3,
        "photos_saved": 1,
        "photos_failed": 0,
    }


def test_landing_same_id_overwrites_document_and_preserves_other_files(lake, land):
    land([post(1, photo_id=9, photo=b"pixels"), post(2)])
    land([post(1, text="edited", scraped="2026-01-11", photo_id=9)])
    assert sorted_rows(read_documents(lake), "id", "text") == [
        (1, "edited"),
        (2, "hello"),
    ]
    assert list(read_files(lake.image_folder).values()) == [b"pixels"]


def test_landing_continues_after_photo_write_failure(lake, land):
    put_files(lake.image_folder, {"2024-03-01/alpha/message_1_9.jpg/in the way": b""})
    result = land(
        [
            post(1, photo_id=9, photo=b"one"),
            post(2, photo_id=9, photo=b"two"),
            post(3, photo_id=9),
        ]
    )
    assert [row[1:] for row in sorted_rows(result.rows)] == [
        ("failed", None, None),
        ("saved", 3, hashlib.sha256(b"two").hexdigest()),
        ("failed", None, None),
    ]
    assert result.counts["documents"] == 3


def test_summary_write_skips_invalid_channel_names_and_raises_on_failure(lake, land):
    assert (
        land([post(1)], ["alpha", "a/b", "..", "", "x" * 300]).counts["summaries"] == 1
    )
    put_files(lake.message_folder, {"2026-01-11": "in the way"})
    with pytest.raises(Exception, match="cannot write"):
        land([post(1, scraped="2026-01-11")])


def test_write_retries_on_error_and_skips_unchanged_files(tmp_path, monkeypatch):
    tree, errors = FileTree(tmp_path.as_uri()), [OSError("busy")]

    def flaky_put(self, target, content, original_put=FileTree._put):
        if errors:
            raise errors.pop()
        original_put(self, target, content)

    monkeypatch.setattr(FileTree, "_put", flaky_put)
    assert tree.write("a/b.jpg", b"one") is None
    errors += [OSError("full")] * 3
    assert (tree.write("a/b.jpg", b"one"), tree.write("a/b.jpg", b"two")) == (
        None,
        "full",
    )
    assert read_files(str(tmp_path)) == {"a/b.jpg": b"one"}


def test_limit_lands_latest_posts_per_run_and_channel(spark, lake):
    posts = [
        *map(post, (0, 1, 2, 3, 3)),
        post(1, scraped="2026-01-11"),
        post(0, "beta", channel_id=2),
    ]
    channels = create_dataframe(
        spark, schemas.TRACKED_CHANNELS, [("alpha",), ("beta",)]
    )
    land_feed(
        create_dataframe(spark, schemas.FEED_POSTS, posts), channels, lake, limit=2
    )
    assert sorted_rows(read_documents(lake), "channel", "id") == [
        ("alpha", 1),
        ("alpha", 2),
        ("alpha", 3),
        ("beta", 0),
    ]
    assert (
        b'"messages_downloaded":2'
        in read_files(lake.message_folder)["2026-01-10/alpha/_scrape_metadata.json"]
    )


@pytest.mark.parametrize("name", ["a/b", ".."])
def test_landing_fails_when_post_channel_is_invalid_folder_name(land, name):
    with pytest.raises(Exception, match="no folder can have the name|cannot write"):
        land([post(1, name)], [name])


def test_limit_per_channel_ranks_all_posts_by_default(spark):
    ids = [2**63 - 1, 2**40, 2**20 + 1, 2**20, 7, 0, -5, -(2**63)]
    feed = create_dataframe(
        spark,
        schemas.FEED_POSTS,
        [*map(post, ids * 2), post(7, channel_id=2), post(7, scraped="2026-01-11")],
    )
    expected = [(1, rank, post_id) for rank, post_id in enumerate(ids, 1)]
    assert sorted_rows(limit_per_channel(feed), "channel_id", "recency_rank", "id") == [
        *expected,
        (2, 1, 7),
    ]
    assert sorted_rows(
        limit_per_channel(feed, 2), "channel_id", "recency_rank", "id"
    ) == [*expected[:2], (2, 1, 7)]
    assert limit_per_channel(feed).dtypes == limit_per_channel(feed, 2).dtypes


def test_reverting_text_creates_new_version(spark):
    posts = [
        post(1, text=text, scraped=f"2026-01-0{day}")
        for day, text in enumerate([None, None, "", None], 1)
    ]
    history = build_edit_history(create_dataframe(spark, schemas.FEED_POSTS, posts * 2))
    assert sorted_rows(
        history, "version_no", "text", "valid_from", "valid_to", "fetches"
    ) == [
        (1, None, at("2026-01-01"), at("2026-01-03"), 2),
        (2, "", at("2026-01-03"), at("2026-01-04"), 1),
        (3, None, at("2026-01-04"), None, 1),
    ]
