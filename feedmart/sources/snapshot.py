"""A point-in-time snapshot of the feed, the lake and the raw tables, stored as a folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import SNAPSHOT_TABLES
from feedmart.sources.lake import TableLake
from feedmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """`snapshot[name]` reads `<folder>/<name>.parquet` with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_TABLES[name]).parquet(self.path(name))

    def lake(self) -> TableLake:
        return TableLake(self["message_files"], self["image_files"])

    def warehouse(self, *raw_tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with shallow clones of the given raw tables."""
        warehouse = Warehouse.scratch(self.spark)
        for name in raw_tables:
            warehouse[name].clone_from(self.path(name))
        return warehouse
