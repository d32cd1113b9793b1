"""Document fingerprinting with spot signatures, based on Theobald et al., "SpotSigs" (2008).

A signature is a stopword (the anchor) combined with the next few non-stopwords, and a fingerprint is the set of a
text's signatures. Stopwords indicate prose, so short menus and other boilerplate contribute little. A long run of
words without a stopword would produce no signatures, so every word in such a run starts one.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bit_xor,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    when,
    xxhash64,
)

from feedmart.llm.batches import to_utf8_bytes, lengths_to_offsets, slices, is_run_start
from feedmart.llm.linking import (
    label_connected_components,
    link_within_buckets,
    with_component_ids,
)
from feedmart.llm.words import (
    combine_hashes,
    hash_words,
    dictionary_encode_words,
    split_on_punctuation,
)
from feedmart.operators.joins import join_skewed
from feedmart.session import materialize

# English, German, French and Spanish stopwords: articles, auxiliaries and the most common linking words.
COMMON_WORDS = tuple("""
    the a an is are was were be been have has had do does did can will would of and to in that it for with this
    der die das den dem ein eine ist sind war hat wird und von zu mit sich nicht auf
    le la les un une des est sont ont de du et que qui dans pour
    el los las una es son fue ha del y en por con se
    """.split())


class SpotSignatureSettings(NamedTuple):
    """Signature extraction settings.

    A signature is one of the `anchors` followed by `chain` non-anchor words, taken with a step of `distance`. In a run
    without anchors, every word also starts a signature if the run has at least `long_run` words or at least half of
    the text's non-anchor words.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    long_run: int = 20

    def fingerprints(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return each text's sorted, distinct 64-bit signatures, including chains truncated by the end of the text."""
        words = split_on_punctuation(texts)
        word_ids, vocabulary = dictionary_encode_words(words.values)
        hashes = hash_words(vocabulary)[word_ids]
        anchors = pa.array(
            [anchor.lower().encode() for anchor in self.anchors], vocabulary.type
        )
        is_anchor = pc.is_in(vocabulary, anchors).to_numpy(zero_copy_only=False)[
            word_ids
        ]
        content_idx = np.flatnonzero(~is_anchor)
        content_offsets = content_idx.searchsorted(words.first)

        run_starts = np.union1d(
            np.flatnonzero(np.diff(content_idx) > 1) + 1, content_offsets
        )
        run_lengths = np.diff(run_starts)
        text_content_counts = np.diff(content_offsets)[
            words.text_of(content_idx[run_starts[:-1]])
        ]
        is_spot = is_anchor.copy()
        is_spot[content_idx] = np.repeat(
            (run_lengths >= self.long_run) | (2 * run_lengths >= text_content_counts),
            run_lengths,
        )

        spot_idx = np.flatnonzero(is_spot)
        chain_starts = content_idx.searchsorted(spot_idx, "right")
        end = content_offsets[words.text_of(spot_idx) + 1]
        signatures = hashes[spot_idx]
        for step in range(1, self.chain + 1):
            pos = chain_starts + step * self.distance - 1
            signatures[pos < end] = combine_hashes(
                signatures[pos < end], hashes[content_idx[pos[pos < end]]]
            )
        sorted_signatures = map(
            np.sort,
            np.split(
                signatures.view(np.int64), spot_idx.searchsorted(words.first[1:-1])
            ),
        )
        signature_sets = [
            text_signatures[is_run_start(text_signatures)]
            for text_signatures in sorted_signatures
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(map(len, signature_sets)), np.concatenate(signature_sets)
        )


def fingerprint(
    text: Column, settings: SpotSignatureSettings = SpotSignatureSettings()
) -> Column:
    """Return a text's signatures as a sorted array, ignoring punctuation and ASCII case.

    Every word acts as an anchor when there are no stopwords, so only null texts and texts without words have no
    signatures.
    """

    @arrow_udf("array<long>")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch([texts], names=["text"])], 0)
        return pa.concat_arrays(
            [settings.fingerprints(to_utf8_bytes(batch.column(0))) for batch in batches]
        )

    return spot_signatures(text.cast("binary"))


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size so that sets with Jaccard similarity >= `threshold` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(size, lit(1))) / (1e-9 - math.log(threshold)))


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.1
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Pairs whose length partitions or sizes rule out reaching `min_similarity` are pruned and get 0 without a comparison.
    """
    sizes = F.size(left), F.size(right)
    partition_gap = F.abs(
        length_partition(sizes[0], min_similarity)
        - length_partition(sizes[1], min_similarity)
    )
    overlap = F.size(array_intersect(left, right))
    is_pruned = (partition_gap > 1) | (
        least(*sizes) < min_similarity * greatest(*sizes)
    )
    return (
        when(left == right, 1.0)
        .when(is_pruned, 0.0)
        .otherwise(overlap / (sizes[0] + sizes[1] - overlap))
    )


def group_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    settings: SpotSignatureSettings = SpotSignatureSettings(),
    cell_rows: int = 512,
) -> DataFrame:
    """Return each `doc_id` with `component_id`, the smallest id in its connected component.

    Documents are linked if their Jaccard similarity is at least `threshold`. Such fingerprints are always in the same
    or adjacent length partitions and share one of their rarest signatures, so comparing only those pairs misses no
    links. Texts without words form one group, and `component_id` is null if every id in the group is null.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(col("text"), settings).alias("signatures")
    )
    fingerprints = materialize(
        fingerprints.withColumn("node", xxhash64("signatures")), "spot-signatures"
    )
    signature_sets = materialize(
        fingerprints.drop("doc_id").dropDuplicates(["node"]), "distinct-signatures"
    )
    buckets = materialize(
        _build_candidate_buckets(signature_sets, threshold), "signature-buckets"
    )
    entries = join_skewed(buckets, signature_sets, ["node"])
    links = link_within_buckets(
        entries,
        buckets.count(),
        partial(_find_similar_pairs, threshold=threshold),
        cell_rows,
    )
    return with_component_ids(
        label_connected_components(fingerprints.drop("signatures"), links)
    ).select("doc_id", "component_id")


def _build_candidate_buckets(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (`node`, `bucket`) rows for buckets with multiple nodes, deduplicating buckets with identical members."""
    postings = signature_sets.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = postings.groupBy("signature").count().filter("count > 1")
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "signature")
    )
    # Prefix filtering: a match shares at least `threshold * size` signatures, so one must have at least that rank.
    prefix_postings = join_skewed(
        postings, shared_signatures, ["signature"]
    ).withColumn("place", frequency_rank)
    prefix_postings = prefix_postings.filter(col("place") / col("size") >= threshold)

    partition = length_partition(col("size"), threshold)
    blocking_keys = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    members = prefix_postings.select("node", explode(blocking_keys).alias("key"))
    buckets = members.groupBy("key").agg(
        count("*").alias("members"), bit_xor(xxhash64("node")).alias("bucket")
    )
    return (
        join_skewed(members, buckets.filter("members > 1"), ["key"])
        .select("node", "bucket")
        .distinct()
    )


def _find_similar_pairs(tile: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Link each signature set to the matching groups found so far in its bucket, stopping at a group's first match."""
    buckets = tile["bucket"].to_pylist()
    signatures = tile["signatures"]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return (
            min_size / max_size >= threshold
            and (overlap := len(left & right)) / (min_size + max_size - overlap)
            >= threshold
        )

    pairs = []
    for _, rows in groupby(range(len(tile)), buckets.__getitem__):
        signature_sets = {
            row: frozenset(signatures[row].values.to_numpy().tolist()) for row in rows
        }
        groups: list[list[int]] = []
        for row, signature_set in signature_sets.items():
            matched_groups = [
                group
                for group in groups
                if any(
                    is_similar(signature_set, signature_sets[other]) for other in group
                )
            ]
            pairs += [(row, group[0]) for group in matched_groups]
            groups = [group for group in groups if group not in matched_groups] + [
                sum(matched_groups, []) + [row]
            ]
    yield np.array(pairs, np.int64).reshape(-1, 2).T
