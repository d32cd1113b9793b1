"""Column expressions for message text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    translate,
    trim,
)

_WORD_REGEX = r"[\p{L}\p{N}]+"
_ALPHABETIC_WORD_REGEX = r"(?<![\p{L}\p{N}])\p{L}{2,}+(?!\p{N})"
# An amount followed by the currency. The lookbehind and possessive quantifiers prevent rescanning and backtracking.
_PRICE_REGEX = r"(?<![0-9,]),*+([0-9][0-9,]*+(?:\.[0-9]++)?) *+birr"


def has_content(text: Column | str) -> Column:
    """Check whether the text contains any character other than a space. A line break counts as content."""
    return trim(text) != ""


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase Unicode alphanumeric words, in order. Null input gives an empty array."""
    return _extract_lowercase_matches(text, _WORD_REGEX)


def extract_alphabetic_words(text: Column | str) -> Column:
    """Return the purely alphabetic `words` of at least two letters, which excludes amounts and doses."""
    return _extract_lowercase_matches(text, _ALPHABETIC_WORD_REGEX)


def _extract_lowercase_matches(text: Column | str, regex: str) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(regex), 0)


def quoted_price(lower_text: Column) -> Column:
    """Extract the first price in birr from lowercase text, or null if there is none."""
    amount = translate(regexp_extract(lower_text, _PRICE_REGEX, 1), ",", "")
    return nullif(amount, lit("")).cast("double")
