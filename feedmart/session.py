"""SparkSession setup, scratch storage and helpers for running Spark actions."""

import atexit
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart.sources.hadoop import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SMALLEST_SPLIT = 4 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a tuned SparkSession. Tuning does not affect results. Master and resources come from `spark-submit`."""
    defaults = {
        "spark.app.name": "feedmart",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # This timestamp type supports predicate pushdown; the default INT96 does not.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # A refresh builds many plans and generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # The jobs add no session artifacts, so all streams can share one class loader and its generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the directory shared by all executors. The path is deleted at process exit."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    scratch_path = f"{shared_dir.rstrip('/')}/feedmart-{label}-{uuid.uuid4().hex}"
    atexit.register(_remove_scratch, HadoopPath(spark, scratch_path))
    return scratch_path


def _remove_scratch(folder: HadoopPath) -> None:
    # If the JVM has already shut down, the directory is left behind. This does not affect results.
    with suppress(Py4JError, ConnectionError):
        folder.delete()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed once and survive executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the context exits."""
    scratch_path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, scratch_path)
    finally:
        HadoopPath(rows.sparkSession, scratch_path).delete()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer detect the empty relation and prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, wait for all of them, and return their results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that AQE cannot size: stateful operators and expensive per-row work."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )


def ensure_parallelism(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition `rows` if the input files have fewer splits than cores. Use before expensive per-row work."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    cumulative_splits = accumulate(
        -(-HadoopPath(spark, unquote(file)).size // _SMALLEST_SPLIT) for file in files
    )
    if 0 < len(files) < cores and all(
        num_splits < cores for num_splits in cumulative_splits
    ):
        return rows.repartition(cores, *columns)
    return rows


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
