"""Strict parsing and serialization of JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_payload_schema(keys: Sequence[str]) -> str:
    """Build a DDL schema that reads a payload's top-level `keys` as strings, regardless of their JSON type.

    Strings and integers are preserved. Other numbers are normalized: `1.50` becomes `1.5` and `1e3` becomes `1000.0`.
    """
    fields = (
        "`{}` string".format(key.replace("`", "``"))
        for key in dict.fromkeys([*keys, "_seal"])
    )
    return f"struct<{', '.join(fields)}>"


def with_parsed_payload(
    df: DataFrame, text: Column, payload_schema: str, output_col: str = "payload"
) -> DataFrame:
    """Add a column of `text` parsed with `payload_schema`, or null unless `text` is exactly one valid JSON object.

    The schema is a map of strings or comes from `build_payload_schema`. `from_json` stops after the first value and
    returns partial results for malformed input, so the text is wrapped in an array between two sentinel objects. The
    sentinels contain a hash of the text, so the input cannot forge them. The result passes through a single-row
    `explode` to block predicate pushdown, which would otherwise reparse the text for every field a filter references.
    """
    checksum = xxhash64(text).cast("string")
    items = col("_json.items")
    envelope = from_json(
        concat(
            lit('{"items":[{"_seal":"'),
            checksum,
            lit('"},'),
            text,
            lit(',{"_seal":"'),
            checksum,
            lit('"}]}'),
        ),
        f"items array<{payload_schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    sentinels_match = (get(items, 0)["_seal"] == checksum) & (
        get(items, 2)["_seal"] == checksum
    )
    payload = when(isnull("_json.corrupt") & sentinels_match, get(items, 1))
    return (
        df.select("*", explode(array(envelope)).alias("_json"))
        .withColumn(output_col, payload)
        .drop("_json")
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `data_type`, returning null on invalid input or overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, preserving nulls and non-ASCII text."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
