"""Join helpers that limit how much data is read or that handle data skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from feedmart.session import materialize

# Up to this many keys, broadcasting is cheaper than building a Bloom filter.
_FEW_KEYS = 10_000


@dataclass(frozen=True)
class Keys:
    """A materialized key set of at most `count` rows, with metadata cached to avoid recomputing it on each use.

    `may_include` returns the keys' Bloom filter predicate over the named columns. `found_in` lists files known to
    contain at least one key. If `found_all` is true, no other file of that table contains any.
    """

    rows: DataFrame
    count: int
    may_include: Callable[..., Column]
    found_in: Sequence[str] = ()
    found_all: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, count: int | None = None, reused: bool = False
    ) -> "Keys":
        """Create a key set, counting `rows` unless `count` is given. With `reused`, each Bloom filter is built once."""
        count = rows.count() if count is None else count
        return cls(
            rows, count, cache(partial(may_be_among, rows, count=count, store=reused))
        )

    def found(self, files: Sequence[str], only_there: bool = False) -> "Keys":
        return replace(self, found_in=files, found_all=only_there)

    def as_parents(self) -> "Keys":
        """Return the keys for a foreign key lookup in another table, dropping null keys and known file locations."""
        return replace(self, rows=self.rows.dropna(), found_in=(), found_all=False)


def filter_new_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `stored`. Only the key columns of `stored` are read."""
    return rows.join(stored.select(*key), list(key), "left_anti").select(rows.columns)


def filter_by_batch_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in `batch`.

    An anti-join or left join from a batch to a large table shuffles the table, however small the batch. Prefiltering
    the table with this semi-join lets Spark broadcast the batch instead when it knows the batch is small.
    """
    return stored.join(batch.select(*key).distinct(), list(key), "left_semi").select(
        stored.columns
    )


def join_skewed(
    skewed: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join where `skewed` may have hot keys and `lookup` has few rows per key.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is shared with another
    operator. They are shared when a side was just grouped by the join key, or the result is about to be. Also joining
    on a hash of the key prevents that, so a hot key is always split. A side that turns out small is still broadcast.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*key)) for side in (skewed, lookup)
    )
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def having_keys(rows: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows that match a row of `keys` on all key columns, using null-safe equality.

    Almost no unmatched rows are shuffled.
    """
    if keys.count <= _FEW_KEYS:
        return _null_safe_join(rows, broadcast(keys.rows), "left_semi")
    return _null_safe_join(
        rows.filter(_might_match_keys(rows, keys)), keys.rows, "left_semi"
    )


def exclude_keys(
    rows: DataFrame, key_sets: Sequence[Keys], rebalance_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that match none of the key sets, as defined by `having_keys`. Almost none are shuffled.

    The few Bloom filter false positives are recovered by an exact anti-join, then rebalanced by `rebalance_by`.
    """
    if all(keys.count <= _FEW_KEYS for keys in key_sets):
        return reduce(
            _null_safe_join, (broadcast(keys.rows) for keys in key_sets), rows
        )
    might_match = reduce(or_, (_might_match_keys(rows, keys) for keys in key_sets))
    false_positives = reduce(
        _null_safe_join, (keys.rows for keys in key_sets), rows.filter(might_match)
    )
    return rows.filter(~might_match).union(
        false_positives.hint("rebalance", *rebalance_by)
    )


def _null_safe_join(
    rows: DataFrame, keys: DataFrame, how: str = "left_anti"
) -> DataFrame:
    renamed = keys.toDF(*(f"_{name}" for name in keys.columns))
    return rows.join(
        renamed, [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns], how
    )


def _might_match_keys(rows: DataFrame, keys: Keys) -> Column:
    """Return a Bloom filter predicate over the key columns that have the same type on both sides.

    Equal values of different types hash differently, so the other columns cannot rule a row out.
    """
    same_type_columns = [
        name for name, dtype in keys.rows.dtypes if (name, dtype) in rows.dtypes
    ]
    return keys.may_include(*same_type_columns) if same_type_columns else lit(True)


def may_be_among(
    keys: DataFrame,
    *columns: str,
    max_bytes: int = 32 * 2**20,
    count: int | None = None,
    store: bool = False,
) -> Column:
    """Build a Bloom filter predicate that is true where `columns` match a row of `keys`, with ~0.5% false positives.

    The filter is sent to every task. It uses two bytes per key, capped at `max_bytes`, beyond which the false positive
    rate rises. `keys` should be materialized: it is counted unless `count` is given, and read by each query that uses
    the filter. With `store`, the filter is materialized eagerly and those queries read it instead.
    """
    count = keys.count() if count is None else count
    num_words = min(count // 4 + 1, max_bytes // 8)
    key_hash = xxhash64(*columns)
    word_index = pmod(shiftrightunsigned(key_hash, 24), lit(num_words))
    key_sql = ", ".join(f"`{name}`" for name in columns)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key_sql}) >> {shift} & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "id as word", "0L as bits"
    )
    word_masks = zero_words.union(keys.select(word_index, mask))
    merged = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = merged.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
    )
    if store:
        bitset = materialize(bitset, "key-filter")
    return get(bitset.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
