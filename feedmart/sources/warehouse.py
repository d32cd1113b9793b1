"""Versioned Parquet tables with atomic writes.

Plain Parquet writes are not atomic: `overwrite` deletes the old table first, and an interrupted `append` can leave
partial output. Here, every write goes to a new folder and is committed by listing it in a numbered version file.
A read simply scans the listed paths. Committed files are never modified or deleted, so a DataFrame also stays valid
while its table is being written. Each table supports one writer at a time.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from feedmart.operators.joins import Keys, having_keys, exclude_keys
from feedmart.schemas import SNAPSHOT_TABLES
from feedmart.session import empty_dataframe, new_scratch_path
from feedmart.sources.hadoop import HadoopPath

# The number of the version that added each row, used as a watermark by incremental jobs.
_WRITTEN_IN = "written_in"
# Write folders use Hive-style partition names with this column, so Spark reads them as one partitioned table.
_FOLDER = "write_id"
_VERSION_FILES = "_version-*.json"
# The source file column added by `Table.located`.
STORED_IN = "_stored_in"

CommitMetadata = Mapping[str, Any]


def _version_file(number: int) -> str:
    return _VERSION_FILES.replace("*", f"{number:010d}")


@dataclass(frozen=True)
class TableVersion:
    """The manifest of folders and files in a table version. Version 0 means that the table does not exist yet.

    `last_removal` is the latest version that overwrote the table or deleted from it. `note` is commit metadata set
    by the writing job, which lets it record its progress atomically with its output.
    """

    number: int = 0
    schema: Mapping[str, Any] | None = None
    paths: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    last_removal: int = 0
    note: CommitMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class Written:
    """The result of a write: its rows and the table version that commits them."""

    table: "Table"
    version: TableVersion
    paths: Sequence[str]
    schema: StructType
    row_count: int

    @property
    def rows(self) -> DataFrame:
        """The written rows with their input schema, including any columns that are not in the table schema."""
        return self.table.read(
            dataclasses.replace(
                self.version, schema=self.schema.jsonValue(), paths=self.paths
            )
        )

    def commit(self, note: CommitMetadata | None = None) -> "Written":
        self.table.commit(
            dataclasses.replace(self.version, note=note or self.version.note)
        )
        return self


class Table:
    """A versioned Parquet table. If `schema` is declared, reads before the first write return an empty DataFrame."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark, self.path = spark, path
        self._folder = HadoopPath(spark, path)
        self._missing = TableVersion(
            schema=StructType.fromDDL(schema).jsonValue() if schema else None
        )

    def version(self) -> TableVersion:
        name = self._latest_file()
        return self._load(name) if name else self._missing

    def exists(self) -> bool:
        return self._latest_file() is not None

    def read(self, version: TableVersion | None = None, after: int = 0) -> DataFrame:
        """Read a version, by default the current one. With `after`, return only rows added after that version."""
        version = version or self.version()
        df = self._scan(self._added_since(version, after) if after else version)
        return (df.filter(col(_WRITTEN_IN) > after) if after else df).drop(_WRITTEN_IN)

    def located(self, version: TableVersion | None = None) -> DataFrame:
        """Read rows with their source file in `STORED_IN`. Writes skip the key lookup for files listed in `Keys`."""
        version = version or self.version()
        source_file = col("_metadata.file_path") if version.paths else lit("")
        return self._scan(version).withColumn(STORED_IN, source_file).drop(_WRITTEN_IN)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted writes. Expire them only while no job is running."""
        referenced = {path.partition("/")[0] for path in self.version().paths}
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(self._folder.names(f"{_FOLDER}=*")) - referenced)
        ]

    def clone_from(self, path: str) -> None:
        """Initialize as a shallow clone of a Parquet table with the declared schema, never modifying its files."""
        self.commit(
            dataclasses.replace(
                self._missing, number=1, paths=[HadoopPath(self.spark, path).location]
            )
        )

    def draft(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        note: CommitMetadata | None = None,
        laid_out: bool = False,
    ) -> Written:
        """Stage a full overwrite, which is not visible to readers until it is committed.

        Set `laid_out` to skip the shuffle when rows are already partitioned with few partition values per task.
        """
        number = self.version().number + 1
        version = TableVersion(
            number,
            rows.schema.jsonValue(),
            [],
            partition_by,
            sort_by,
            number,
            note or {},
        )
        return self._add(rows, version, laid_out)

    def replace(self, rows: DataFrame, **options: Any) -> Written:
        """Overwrite the table atomically. `options` are passed to `draft`."""
        return self.draft(rows, **options).commit()

    def append(self, rows: DataFrame, note: CommitMetadata | None = None) -> Written:
        """Append rows, whose keys must be new. Creates the table if needed; otherwise an empty append is a no-op."""
        current = self.version()
        added = self._add(rows, self._successor(current, rows))
        return added.commit(note) if added.row_count or not current.number else added

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        note: CommitMetadata | None = None,
        replacing: DataFrame | Keys | None = None,
    ) -> Written:
        """Insert `rows` and delete existing rows that match their keys, or the keys of `replacing` if given.

        Key comparison is null-safe. Only files that contain a matching key are rewritten (copy-on-write).
        """
        current = self.version()
        added = self._add(rows, self._successor(current, rows))
        replaced = added.rows if replacing is None else replacing
        retained = self._paths_without(
            current, replaced if isinstance(replaced, Keys) else replaced.select(*key)
        )
        merged = dataclasses.replace(
            added,
            version=dataclasses.replace(added.version, paths=[*retained, *added.paths]),
        )
        return merged.commit(note) if merged.version.paths != current.paths else merged

    def delete(self, keys: DataFrame | Keys, *other_keys: DataFrame | Keys) -> None:
        """Delete rows that match any key set on all of its columns, rewriting only the affected files.

        Keys are evaluated several times, so materialize them if they are expensive to compute.
        """
        current = self.version()
        if (retained := self._paths_without(current, keys, *other_keys)) != list(
            current.paths
        ):
            number = current.number + 1
            self.commit(
                dataclasses.replace(
                    current, number=number, paths=retained, last_removal=number
                )
            )

    def compact(self) -> Written:
        """Rewrite the table as one folder of evenly sized files."""
        current = self.version()
        df = self._scan(current)
        version = dataclasses.replace(current, number=current.number + 1, paths=[])
        return self._add(
            df if current.partition_by else df.hint("rebalance"), version
        ).commit()

    def commit(self, version: TableVersion) -> None:
        """Make `version` current. Raise FileExistsError if another writer has already committed that version number."""
        self._folder.create_text(
            _version_file(version.number), json.dumps(dataclasses.asdict(version))
        )

    def _latest_file(self) -> str | None:
        """Binary search the contiguous versions for the latest file. List the folder only if version 1 is missing."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(_version_file(number))

        if is_missing(1):
            return self._folder.last_name(_VERSION_FILES)
        lower_bound = 1
        while not is_missing(2 * lower_bound):
            lower_bound *= 2
        return _version_file(
            lower_bound
            + bisect_left(range(lower_bound + 1, 2 * lower_bound), True, key=is_missing)
        )

    def _load(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._folder.read_text(name)))

    def _added_since(self, version: TableVersion, number: int) -> TableVersion:
        """Return `version` without clone source paths and, unless version `number` has expired, the paths it lists."""
        name = _version_file(number)
        old_paths = set(self._load(name).paths if self._folder.has(name) else ())
        managed_paths = (path for path in version.paths if path.startswith(_FOLDER))
        new_paths = [
            path
            for path in managed_paths
            if path not in old_paths and path.partition("/")[0] not in old_paths
        ]
        return dataclasses.replace(version, paths=new_paths)

    def _scan(self, version: TableVersion) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema).toNullable()
        if _WRITTEN_IN not in schema.names:
            schema = schema.add(_WRITTEN_IN, "long")
        if not version.paths:
            return empty_dataframe(self.spark, schema)
        paths = [
            f"{self.path}/{path}" if path.startswith(_FOLDER) else path
            for path in version.paths
        ]
        if version.partition_by:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .select(schema.names)
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _successor(self, current: TableVersion, rows: DataFrame) -> TableVersion:
        schema = current.schema or rows.schema.jsonValue()
        required_columns = {
            (column.name, column.dataType.simpleString())
            for column in StructType.fromJson(schema)
        }
        if missing_columns := required_columns - set(rows.dtypes):
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        return dataclasses.replace(current, number=current.number + 1, schema=schema)

    def _paths_without(
        self, version: TableVersion, *delete_keys: DataFrame | Keys
    ) -> list[str]:
        """Rewrite the files that contain any of `delete_keys` without the matching rows, and return the new paths."""
        if not version.paths:
            return []
        key_sets = [
            keys if isinstance(keys, Keys) else Keys.of(keys) for keys in delete_keys
        ]
        known_files = {
            self._listed_as(uri) for keys in key_sets for uri in keys.found_in
        }
        touched_files = known_files & self._files(version) if known_files else set()
        untouched = self._apart_from(version, touched_files)
        # A single match marks a file for rewrite, so each lookup scans only the files that have not matched yet.
        for keys in key_sets:
            if untouched.paths and not keys.found_all:
                matched_files_df = (
                    having_keys(self.located(untouched), keys)
                    .select(STORED_IN)
                    .distinct()
                )
                matched_files = {
                    self._listed_as(uri) for (uri,) in matched_files_df.collect()
                }
                touched_files = touched_files | matched_files
                untouched = self._apart_from(untouched, matched_files)
        if not touched_files:
            return list(version.paths)

        touched_df = self._scan(
            dataclasses.replace(version, paths=sorted(touched_files))
        )
        retained_df = exclude_keys(touched_df, key_sets, version.partition_by)
        return list(self._add(retained_df, untouched, laid_out=True).version.paths)

    def _apart_from(self, version: TableVersion, files: set[str]) -> TableVersion:
        """Return `version` without `files`. Unaffected write folders are not expanded into individual files."""
        if not files:
            return version
        touched_folders = {file.partition("/")[0] for file in files}
        intact_folders = {
            path for path in version.paths if "/" not in path
        } - touched_folders
        file_paths = {
            file
            for file in self._files(version) - files
            if file.partition("/")[0] not in intact_folders
        }
        return dataclasses.replace(version, paths=sorted(intact_folders | file_paths))

    def _files(self, version: TableVersion) -> set[str]:
        return set(map(self._listed_as, self._scan(version).inputFiles()))

    def _listed_as(self, uri: str) -> str:
        """Convert a file URI to its manifest path, which is relative for files under the table root."""
        parts = urlsplit(uri)
        root = unquote(urlsplit(self._folder.uri).path) + "/"
        path = unquote(parts.path)
        return (
            path.removeprefix(root)
            if path.startswith(root)
            else f"{parts.scheme}://{parts.netloc}{path}"
        )

    def _add(
        self, rows: DataFrame, version: TableVersion, laid_out: bool = False
    ) -> Written:
        """Write rows to a new folder and add it to the version, unless the write is empty."""
        folder = f"{_FOLDER}=w{uuid.uuid4().hex}"
        observation = Observation()
        output_df = (
            rows
            if _WRITTEN_IN in rows.columns
            else rows.withColumn(_WRITTEN_IN, expr(f"{version.number}L"))
        )
        # Unlike a repartition, a rebalance splits skewed partitions.
        if version.partition_by and not laid_out:
            output_df = output_df.hint("rebalance", *version.partition_by)
        output_df = output_df.observe(observation, expr("count(1) as row_count"))
        if version.sort_by:
            output_df = output_df.sortWithinPartitions(
                *version.partition_by, *version.sort_by
            )
        output_df.write.partitionBy(*version.partition_by).parquet(
            f"{self.path}/{folder}", compression="zstd"
        )
        paths = [folder] if observation.get["row_count"] else []
        if not paths:
            HadoopPath(self.spark, f"{self.path}/{folder}").delete()
        version = dataclasses.replace(version, paths=[*version.paths, *paths])
        return Written(self, version, paths, rows.schema, observation.get["row_count"])


class Warehouse:
    """A folder of tables, accessed as `warehouse[name]`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", SNAPSHOT_TABLES.get(name))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"
