"""A small synthetic raw dataset whose marts and reports can be verified by hand."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import RAW_TABLES
from feedmart.sources.warehouse import Warehouse
from tests.builders import at, create_dataframe, raw_message

ROWS = {
    "raw_messages": [
        raw_message(
            1,
            "alpha_med",
            "2024-03-01 08:00",
            message="Paracetamol 500mg",
            views=10,
            media_type="photo",
        ),
        raw_message(
            2,
            "alpha_med",
            "2024-03-01 23:59:59.999999",
            message="50% off paracetamol",
            views="5",
        ),
        raw_message(3, "alpha_med", "2024-03-02 10:00", media_type="photo"),
        raw_message(4, "blank_only", "2024-03-02 11:00", message="   "),
        raw_message(5, "alphaXmed", "2024-03-02 12:00", message="\n", views="1.2K"),
        raw_message(
            6,
            "beta",
            "2024-04-03 08:00",
            text="other shape  ",
            file_path="p.jpg",
            views=-1,
        ),
        raw_message(
            7, "beta", "2026-01-05 08:00", message="ሰላም💊", media_type="document"
        ),
        raw_message(8, None, "2024-03-03 09:00", message="paracetamol orphan"),
    ],
    "raw_images": [
        ("a", 1, "alpha_med", None),
        ("b", 1, "beta", None),
        ("c", 4, None, None),
        ("d", 9, None, None),
    ],
    "raw_detections": [
        (1, "a", "bottle", 0.9, at("2025-01-01")),
        (2, "a", "bottle", 0.2, at("2025-01-02")),
        (1, "a", "cup", 0.3, at("2025-01-01")),
        (1, "b", "bottle", 0.5, None),
        (2, "b", "bottle", 0.6, at("2025-01-02")),
        (1, "c", "tube", 0.9, at("2025-01-01")),
        (4, "c", "tube", 0.1, at("2025-01-02")),
    ],
}


def raw_table(spark: SparkSession, name: str) -> DataFrame:
    return create_dataframe(spark, RAW_TABLES[name], ROWS[name])


def populate_warehouse(warehouse: Warehouse) -> Warehouse:
    for name in ROWS:
        warehouse[name].append(raw_table(warehouse.spark, name))
    return warehouse
