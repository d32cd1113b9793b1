"""Aggregate per-block key counts and return the corpus-wide totals to each block in one round trip.

Keys are range-partitioned across shards. A block sends each shard one row with its sorted keys in that range and gets
one row back with the totals in the same order, so replies can omit the keys. Keys are delta-encoded, and counts take
one byte each, with the few larger values in an overflow list. No step loops over rows, however small the rows are.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.batches import lengths_to_offsets, stable_argsort, is_run_start

REQUEST_SCHEMA = "shard long, block long, gap_bytes long, gaps binary, counts binary, large_counts array<long>"
REPLY_SCHEMA = "shard long, block long, counts binary, large_counts array<long>, odd_total long, odd_keys long"
_OVERFLOW_SENTINEL = 255


def requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int, key_bits: int
) -> pa.RecordBatch:
    """Build one request row per destination shard from a block's sorted keys and their counts."""
    shard_ids, local_keys = np.divmod(
        keys, np.uint64(2**key_bits // (num_shards + 1) & ~1)
    )
    is_shard_start = is_run_start(shard_ids)
    deltas = np.where(
        is_shard_start, local_keys, np.diff(keys, prepend=np.uint64(0))
    ).astype("<u8", copy=False)
    offsets = np.append(np.flatnonzero(is_shard_start), len(keys))
    byte_width = max(1, -(-int(deltas.max()).bit_length() // 8))
    return pa.record_batch(
        {
            "shard": shard_ids[is_shard_start].astype(np.int64),
            "block": np.full(len(offsets) - 1, block_id),
            "gap_bytes": np.full(len(offsets) - 1, byte_width),
            "gaps": _to_binary_array(
                deltas.view(np.uint8).reshape(-1, 8)[:, :byte_width].ravel(),
                offsets * byte_width,
            ),
            **_encode_counts(counts, offsets),
        }
    )


def replies(shard_requests: pa.Table) -> pa.Table:
    """Build one shard's replies. The first also carries the total count and number of odd keys with nonzero counts."""
    shard_requests = shard_requests.sort_by("gap_bytes")
    offsets = lengths_to_offsets(pc.binary_length(shard_requests["counts"]).to_numpy())
    deltas = np.zeros((offsets[-1], 8), np.uint8)
    num_decoded = 0
    for byte_width in pc.unique(shard_requests["gap_bytes"]).to_pylist():
        packed_deltas = _concat_binary(
            shard_requests["gaps"].filter(
                pc.equal(shard_requests["gap_bytes"], byte_width)
            )
        ).reshape(-1, byte_width)
        deltas[num_decoded : num_decoded + len(packed_deltas), :byte_width] = (
            packed_deltas
        )
        num_decoded += len(packed_deltas)
    prefix_sums = np.cumulative_sum(deltas.view("<u8").ravel(), include_initial=True)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))

    sort_indices = stable_argsort(keys)
    is_new_key = is_run_start(keys[sort_indices])
    totals = np.add.reduceat(
        decode_counts(shard_requests)[sort_indices], np.flatnonzero(is_new_key)
    )
    reply_counts = np.empty(len(keys), np.int64)
    reply_counts[sort_indices] = totals[np.cumsum(is_new_key) - 1]
    odd_key_totals = totals[keys[sort_indices[is_new_key]] & 1 == 1]
    is_first_row = np.arange(len(shard_requests)) == 0
    summary = {
        "odd_total": is_first_row * odd_key_totals.sum(),
        "odd_keys": is_first_row * np.count_nonzero(odd_key_totals),
    }
    return pa.table(
        {
            "shard": shard_requests["shard"],
            "block": shard_requests["block"],
            **_encode_counts(reply_counts, offsets),
            **summary,
        }
    )


def decode_counts(messages: pa.Table) -> np.ndarray:
    """Decode the counts in request or reply rows into one flat array."""
    counts = _concat_binary(messages["counts"]).astype(np.int64)
    counts[counts == _OVERFLOW_SENTINEL] = pc.list_flatten(
        messages["large_counts"]
    ).to_numpy()
    return counts


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _OVERFLOW_SENTINEL)
    return {
        "counts": _to_binary_array(
            np.minimum(counts, _OVERFLOW_SENTINEL).astype(np.uint8), offsets
        ),
        "large_counts": pa.ListArray.from_arrays(
            np.searchsorted(overflow_indices, offsets), counts[overflow_indices]
        ),
    }


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8)
