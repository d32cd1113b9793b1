"""Near-duplicate detection using 64-bit SimHash fingerprints and bit-sliced Hamming distance."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from feedmart.llm.batches import expand_runs, map_texts
from feedmart.llm.linking import (
    label_connected_components,
    link_within_buckets,
    with_component_ids,
)
from feedmart.llm.words import iter_text_chunks
from feedmart.operators.joins import join_skewed, may_be_among
from feedmart.session import materialize

_BITS = 64
_HASH_SEED = 42
_KEY_PARTS = 3
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 2**14
_ALL_BITS_MASK = ~np.uint64(0)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a text. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    words: list[bytes] = []
    is_short = True
    for chunk in iter_text_chunks(text):
        words = words[max(0, len(words) - length + 1) :] + chunk.lower().split()
        is_short &= len(words) < length
        yield map(b" ".join, zip(*(words[shift:] for shift in range(length))))
    if is_short and words:
        yield iter([b" ".join(words)])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, cell_rows: int = 4096
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A text shorter than `shingle_words` is a
    single shingle. All fingerprints within Hamming distance `radius` are linked. Null texts and texts without words
    have fingerprint 0. Null ids are ignored when taking the minimum, so `component_id` is null only if every id in the
    group is null. Rows that share an id are grouped independently by text. `cell_rows` limits how many rows a task
    compares at once.
    """
    groups = _label_duplicate_groups(
        docs.select("doc_id", "text"), shingle_words, radius, cell_rows
    )
    return with_component_ids(groups).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, cell_rows: int = 4096
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` group, preserving all columns.

    One Bloom filter lets nearly all singleton rows skip the shuffle, and a second drops nearly all duplicates. Only
    the remaining rows, about one per multi-row group, are shuffled for an exact check.
    """
    row_key = concat_ws(":", "doc_id", xxhash64("text")).alias("identity")
    groups = _label_duplicate_groups(
        docs.select("doc_id", row_key, "text"), shingle_words, radius, cell_rows
    )
    canonical_key = min_by(
        "identity", struct(isnull("doc_id"), "doc_id", "identity")
    ).alias("kept")
    group_summary = groups.groupBy("component").agg(
        canonical_key, count("*").alias("members")
    )
    keep_flags = join_skewed(groups, group_summary, ["component"]).selectExpr(
        "identity", "members", "identity = kept as stays"
    )
    keep_flags = materialize(keep_flags, "duplicate-fates")

    rows = docs.select(row_key, struct("*").alias("row"))
    may_have_duplicates = may_be_among(keep_flags.filter("members > 1"), "identity")
    keys_to_keep = materialize(
        keep_flags.filter(may_have_duplicates & col("stays")).select("identity"),
        "contested-keepers",
    )
    candidates = rows.filter(
        may_have_duplicates & may_be_among(keys_to_keep, "identity")
    )
    deduplicated = candidates.dropDuplicates(["identity"]).join(
        keys_to_keep, "identity", "left_semi"
    )
    return rows.filter(~may_have_duplicates).union(deduplicated).select("row.*")


def _label_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, cell_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius <= _BITS - _KEY_PARTS:
        raise ValueError(
            f"shingle_words must be positive and radius from 0 to {_BITS - _KEY_PARTS}"
        )

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    members = materialize(
        map_texts(docs, compute_fingerprints, "node long", docs.columns[:-1]),
        "fingerprints",
    )
    masks = _build_key_masks(radius)
    buckets = F.array(
        *(xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    )
    entries = members.select("node").distinct().withColumn("bucket", explode(buckets))
    links = link_within_buckets(
        entries,
        members.count() * len(masks),
        partial(_find_near_pairs, radius=radius),
        cell_rows,
    )
    return label_connected_components(members, links)


def _build_key_masks(radius: int) -> list[int]:
    """Build blocking key masks such that fingerprints within `radius` are equal under at least one mask.

    With `radius + _KEY_PARTS` parts and at most `radius` differing bits, at least `_KEY_PARTS` parts must match.
    """
    boundaries = [
        _BITS * part // (radius + _KEY_PARTS) for part in range(radius + _KEY_PARTS + 1)
    ]
    part_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return (
        np.array(
            [sum(subset) for subset in combinations(part_masks, _KEY_PARTS)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_near_pairs(tile: pa.Table, radius: int) -> Iterator[np.ndarray]:
    """Yield row index pairs within `radius`, comparing each row with later rows of its bucket in blocks of 64."""
    fingerprints = tile["node"].to_numpy()
    buckets = tile["bucket"].to_numpy()
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    stops = np.searchsorted(buckets, buckets, side="right")
    block_counts = np.where(
        starts < stops, (stops - 1) // _BITS - starts // _BITS + 1, 0
    )
    probes, blocks = expand_runs(starts // _BITS, block_counts)
    for offset in range(0, len(probes), _BLOCKS_PER_BATCH):
        probe = probes[offset : offset + _BLOCKS_PER_BATCH]
        block = blocks[offset : offset + _BLOCKS_PER_BATCH]
        candidate_masks = _lane_mask_from(
            starts[probe] - block * _BITS
        ) & ~_lane_mask_from(stops[probe] - block * _BITS)
        matched_idx, match_masks = _filter_within_radius(
            fingerprints[probe], planes, block, candidate_masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(match_masks))
        yield np.stack(
            [probe[matched_idx[row]], block[matched_idx[row]] * _BITS + lane]
        )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _BITS,
        _ALL_BITS_MASK << np.clip(first_lane, 0, _BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _filter_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of probes with a match within `radius` in their block, and masks of the matching lanes.

    Only lanes set in `lane_masks` are considered. Each lane's Hamming distance is stored in `counter_bits`, one word
    per binary digit, and a carry-save adder consumes two planes per step. The counters are initialized to overflow as
    soon as the distance exceeds the radius, which permanently clears the lane.
    """
    width = max(1, radius.bit_length())
    initial_count = 2**width - 1 - radius
    counter_bits = np.stack(
        [
            np.full(len(probes), _ALL_BITS_MASK * np.uint64(initial_count >> digit & 1))
            for digit in range(width)
        ]
    )
    active_idx = np.arange(len(probes))

    def get_diff_mask(bit: int) -> np.ndarray:
        return planes[bit, blocks] ^ (-(probes >> bit & 1)).view(np.uint64)

    for bit in range(0, _BITS, 2):
        first = get_diff_mask(bit)
        second = get_diff_mask(bit + 1)
        carry = (first & second) | (counter_bits[0] & (first ^ second))
        counter_bits[0] ^= first ^ second
        for digit in counter_bits[1:]:
            digit[:], carry = digit ^ carry, digit & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(lane_masks)
            active_idx, probes, blocks, lane_masks, counter_bits = (
                array[..., remaining]
                for array in (active_idx, probes, blocks, lane_masks, counter_bits)
            )
            if not len(active_idx):
                break
    return active_idx, lane_masks
