"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, when

# Foreign key for facts whose message has no channel. It has no matching row in the channel dimension.
UNKNOWN_CHANNEL_KEY = "-1"
_NULL_SENTINEL = "\0"


def surrogate_key(*cols: Column) -> Column:
    """Return the hex MD5 of the columns as hyphen-joined strings. Nulls and empty strings hash differently."""
    return md5(
        concat_ws(
            "-", *(coalesce(col.cast("string"), lit(_NULL_SENTINEL)) for col in cols)
        )
    )


def channel_key(name: Column) -> Column:
    """Return a channel's surrogate key, derived only from its name so that it is stable across builds."""
    return when(name.isNull(), UNKNOWN_CHANNEL_KEY).otherwise(surrogate_key(name))
