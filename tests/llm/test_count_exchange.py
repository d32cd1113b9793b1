from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from feedmart.llm import count_exchange


@pytest.mark.parametrize(("shards", "key_bits"), [(1, 64), (7, 56), (5_000, 64)])
def test_each_block_receives_global_counts_for_its_keys(shards, key_bits):
    rng = np.random.default_rng(shards)
    totals = Counter()
    key_pool = np.append(
        rng.integers(2**key_bits, size=400, dtype=np.uint64),
        np.array([0, 2**key_bits - 1], np.uint64),
    )
    blocks = [
        np.sort(rng.choice(key_pool, size, replace=False))
        for size in (1, 30, 300, len(key_pool))
    ]
    request_batches = []
    for block, keys in enumerate(blocks):
        counts = rng.choice([0, 1, 254, 255, 2**40], len(keys))
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
        request_batches.append(
            count_exchange.requests(block, keys, counts, shards, key_bits)
        )

    requests = pa.Table.from_batches(request_batches)
    requests_by_shard = (
        requests.filter(pc.field("shard") == shard)
        for shard in pc.unique(requests["shard"])
    )
    replies = pa.concat_tables(map(count_exchange.replies, requests_by_shard)).sort_by(
        "shard"
    )

    for block, keys in enumerate(blocks):
        actual_counts = count_exchange.decode_counts(
            replies.filter(pc.field("block") == block)
        )
        assert actual_counts.tolist() == [totals[key] for key in keys.tolist()]
    odd_key_totals = [total for key, total in totals.items() if key % 2 and total]
    assert [pc.sum(replies[name]).as_py() for name in ("odd_total", "odd_keys")] == [
        sum(odd_key_totals),
        len(odd_key_totals),
    ]
