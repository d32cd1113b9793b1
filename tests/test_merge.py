import pytest

from feedmart import schemas
from feedmart.jobs.build import StarSettings, build_message_facts, build_star_schema
from feedmart.jobs.merge import (
    RebuildRequiredError,
    merge_message_facts,
    update_star_schema,
)
from feedmart.sources.star import StoredMarts
from feedmart.sources.warehouse import Table, Warehouse
from tests.builders import (
    RUN_TIME,
    at,
    create_dataframe,
    raw_message,
    rows,
    sorted_rows,
)
from tests.small_star import populate_warehouse

NEXT_RUN_TIME = at("2026-02-02")
INSERTED_ROWS = {
    "raw_messages": [
        raw_message(
            9, "new", "2026-03-01", message="its image and detection came first"
        ),
        raw_message(10, "new but blank", "2027-01-01"),
    ],
    "raw_images": [
        ("e", 1, "alpha_med", None),
        ("f", 9, "new", None),
        ("g", 7, "beta", None),
        ("h", 8, None, None),
    ],
    "raw_detections": [
        (99, "a", "cup", 0.1, at("2026-01-01")),
        (1, "e", None, None, None),
        (3, "a", "bottle", 0.3, at("2026-01-01")),
        (3, "b", "bottle", 0.9, at("2020-01-01")),
    ],
}
UPDATED_MESSAGES = [
    raw_message(4, "blank_only", "2024-03-02 11:00", message="blank no longer"),
    raw_message(5, "alphaXmed", "2024-03-02 12:00", message=" "),
    raw_message(6, "beta", "2024-04-03 08:00", text="edited", views=3),
]


def marts(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: sorted_rows(mart.drop("loaded_at"))
        for name, mart in StoredMarts(warehouse).read_all().items()
    }


@pytest.mark.parametrize(
    ("star", "updated", "stop_before"),
    [
        (StarSettings(widen_calendar=True), [1, 6, 7, 8], "fct_messages"),
        (StarSettings(schemas.CHANNEL_MESSAGE_KEY), [1, 6, 7], "fct_image_detections"),
    ],
    ids=["plain key", "channel key"],
)
def test_interrupted_merge_matches_full_rebuild_after_retry(
    spark, warehouse, monkeypatch, star, updated, stop_before
):
    def commit_or_raise(table, version, original_commit=Table.commit):
        if table.path.endswith(stop_before):
            raise InterruptedError
        original_commit(table, version)

    early_detections = [(9, "f", "jar", 0.5, None), (5, "b", None, 0.5, None)]
    populate_warehouse(warehouse)["raw_detections"].append(
        create_dataframe(spark, schemas.RAW_DETECTIONS, early_detections)
    )
    build_star_schema(warehouse, RUN_TIME, star)
    for name, new_rows in INSERTED_ROWS.items():
        warehouse[name].append(
            create_dataframe(spark, schemas.RAW_TABLES[name], new_rows)
        )
    warehouse["raw_messages"].upsert(
        create_dataframe(spark, schemas.RAW_MESSAGES, UPDATED_MESSAGES), star.key
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", commit_or_raise)
        update_star_schema(warehouse, NEXT_RUN_TIME, star)

    _, second_run = (
        update_star_schema(warehouse, NEXT_RUN_TIME, star) for _ in range(2)
    )

    assert second_run.counts == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
        "findings_revised": 0,
    }
    load_times = rows(warehouse["fct_messages"].read(), "message_id", "loaded_at")
    assert {
        message_id for message_id, loaded_at in load_times if loaded_at == NEXT_RUN_TIME
    } == {4, 9, *updated}
    merged_rows = marts(warehouse)
    build_star_schema(warehouse, RUN_TIME, star)
    assert merged_rows == marts(warehouse)


def test_merge_reports_inserts_updates_and_deletes(spark, warehouse):
    build_message_facts(populate_warehouse(warehouse), RUN_TIME)
    warehouse["raw_messages"].upsert(
        create_dataframe(spark, schemas.RAW_MESSAGES, UPDATED_MESSAGES),
        schemas.MESSAGE_KEY,
    )
    result = merge_message_facts(warehouse, NEXT_RUN_TIME)
    assert result.counts == {"inserted": 1, "updated": 1, "deleted": 1}
    assert sorted_rows(
        result.rows, "message_id", "change_type", "images_before", "num_images_attached"
    ) == [
        (4, "inserted", None, 1),
        (5, "deleted", 0, None),
        (6, "updated", 0, 0),
    ]


def test_changed_settings_or_rewritten_raw_table_require_rebuild(warehouse):
    assert (
        update_star_schema(populate_warehouse(warehouse), RUN_TIME).job
        == "build_star_schema"
    )
    with pytest.raises(RebuildRequiredError, match="widened"):
        merge_message_facts(warehouse, NEXT_RUN_TIME, StarSettings(widen_calendar=True))
    warehouse["raw_images"].compact()
    assert merge_message_facts(warehouse, NEXT_RUN_TIME).counts == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }
    warehouse["raw_images"].delete(
        warehouse["raw_images"].read().select("image_path").filter("image_path = 'a'")
    )
    with pytest.raises(RebuildRequiredError, match="raw_images has been rewritten"):
        merge_message_facts(warehouse, NEXT_RUN_TIME)
