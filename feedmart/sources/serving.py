"""Serving stores that expose the marts to the report service through a relational database or a folder."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from feedmart.sources.hadoop import HadoopPath

# Subfolders of a serving folder for in-progress writes and superseded tables.
STAGING, REPLACED = "_staging", "_replaced"


class ServingStore(Protocol):
    """Interface for reading and writing tables by name."""

    def write(self, name: str, rows: DataFrame) -> None:
        """Create or overwrite the named table with `rows`."""

    def read(self, name: str) -> DataFrame:
        """Read the named table, preserving the column types it was written with."""


@dataclass(frozen=True)
class ParquetStore:
    """Plain Parquet tables that any reader can open, with one subfolder per table.

    Each table is written to a staging folder and then renamed into place. The previous version is moved under
    `REPLACED`, where it can be restored or expired.
    """

    spark: SparkSession
    location: str

    def write(self, name: str, rows: DataFrame) -> None:
        folder = HadoopPath(self.spark, self.location)
        unique_name = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{STAGING}/{unique_name}")
        if folder.has(name):
            folder.rename(name, f"{REPLACED}/{unique_name}")
        folder.rename(f"{STAGING}/{unique_name}", name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a JDBC database. `options` are Spark's JDBC options, such as the user and password.

    Fact reads and writes use up to `connections` concurrent connections. Rows are loaded into a staging table and
    then replace the target table's rows in a single transaction, so readers never see a partial write.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def write(self, name: str, rows: DataFrame) -> None:
        options = {
            "url": self.url,
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
        rows.limit(0).write.save(format="jdbc", dbtable=staging_table, **options)
        try:
            rows.write.save(
                format="jdbc", mode="append", dbtable=staging_table, **options
            )
            # If an executor is lost just after a task commits, the retried task inserts duplicate rows.
            if (
                self._first_row(f"select count(*) as stored_rows from {staging_table}")[
                    0
                ]
                != rows.count()
            ):
                raise RuntimeError(
                    f"{name} did not arrive exactly once and was left as it was; publish it again"
                )
            rows.limit(0).write.save(
                format="jdbc", mode="ignore", dbtable=name, **options
            )
            self._in_one_transaction(
                f"delete from {name}",
                f"insert into {name} select * from {staging_table}",
            )
        finally:
            self._in_one_transaction(f"drop table {staging_table}")

    def read(self, name: str) -> DataFrame:
        unpartitioned_df = self._reader().option("dbtable", name).load()
        if "message_id" not in unpartitioned_df.columns:
            return unpartitioned_df
        min_id, max_id = self._first_row(
            f'select min("message_id") as low, max("message_id") as high from {name}'
        )
        if min_id is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": "message_id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        return (
            self._reader()
            .options(dbtable=name, numPartitions=self.connections, **partition_options)
            .load()
        )

    def _in_one_transaction(self, *statements: str) -> None:
        properties = self.spark._jvm.java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, str(value))
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _first_row(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, **{"fetchsize": 10_000, **self.options}
        )


def open_serving_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> ServingStore:
    """Return a `JdbcStore` for a `jdbc:` URL, or a `ParquetStore` for any other location."""
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location, options or {})
    return ParquetStore(spark, location.rstrip("/"))
