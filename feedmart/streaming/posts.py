"""Streaming upserts that maintain the latest version of each fetched post."""

from pyspark.sql import DataFrame

from feedmart.operators.feed import POST_KEY, to_post_states, merge_post_states
from feedmart.operators.joins import filter_by_batch_keys
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.runner import for_each_batch

CURRENT_POSTS_TABLE = "current_posts"


def update_current_posts(fetches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge each micro-batch with the existing rows for its posts, and return the updated table.

    The table is the only state, which avoids duplicating post text in a state store. The merge is order-independent
    and idempotent, so it handles both late-arriving fetches and replayed batches.
    """
    table = warehouse[CURRENT_POSTS_TABLE]

    def upsert_batch(batch: DataFrame, _: str) -> None:
        incoming = to_post_states(batch)
        existing = filter_by_batch_keys(
            incoming, table.read_or_empty(incoming.schema), POST_KEY
        )
        table.upsert(merge_post_states(incoming.unionByName(existing)), POST_KEY)

    for_each_batch(
        fetches.drop("photo"), warehouse.checkpoint(CURRENT_POSTS_TABLE), upsert_batch
    )
    return table.read_or_empty(to_post_states(fetches).schema)
