"""Helpers for running vectorised code over a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

TextFunction = Callable[[list[bytes]], Sequence[Sequence | np.ndarray | pa.Array]]


def slices(
    batches: Iterable[pa.RecordBatch], text_index: int, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, with up to roughly `slice_bytes` of column `text_index` per slice."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch.column(text_index)).fill_null(0).to_numpy() + 1,
                dtype=np.int64,
            )
            split_points = np.searchsorted(
                end_offsets,
                np.linspace(0, end_offsets[-1], -(-end_offsets[-1] // slice_bytes) + 1),
                side="right",
            )
            for start, stop in pairwise(np.unique(split_points)):
                yield batch.slice(start, stop - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_rows(
    docs: DataFrame, transform: Callable[[pa.RecordBatch, int], pa.RecordBatch]
) -> DataFrame:
    """Apply `transform` to each batch slice, passing the index of the `text` column. All columns are preserved."""
    text_index = [name.lower() for name in docs.columns].index("text")
    renamed = docs.toDF(*(f"column_{index}" for index in range(len(docs.columns))))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (transform(batch, text_index) for batch in slices(batches, text_index))

    return renamed.mapInArrow(process_batches, renamed.schema).toDF(*docs.columns)


def map_texts(
    docs: DataFrame,
    func: TextFunction,
    fields_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns followed by the fields in `fields_ddl`, computed by `func`.

    `func` takes a list of texts and returns one column per field. A field replaces any `keep` column of the same name.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    passthrough_schema = docs.select(*keep).drop(*added_schema.names).schema
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, -1):
            *passthrough, texts = batch.columns
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(to_utf8_bytes(texts)), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*passthrough, *computed],
                names=passthrough_schema.names + added_schema.names,
            )

    inputs = docs.select(
        *passthrough_schema.names, col("text").cast("binary").alias("_utf8")
    )
    return inputs.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand runs of consecutive integers into two flat arrays: each element's run index and its value."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_ids,
        np.arange(len(run_ids)) + (starts - lengths_to_offsets(lengths)[:-1])[run_ids],
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of non-negative integers using the much faster plain sort.

    Each value is packed with its index in the low bits. If value bits were dropped to fit, a second sort fixes the order.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values.astype(np.uint64) >> dropped_bits << index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    indices = packed.view(np.int64)
    return (
        indices[np.argsort(values[indices], kind="stable")] if dropped_bits else indices
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
