"""LIKE-style patterns: `%` matches any sequence, `_` matches one character, and a backslash escapes any character.

Spark's LIKE rejects a backslash before an ordinary character and can backtrack catastrophically when a pattern has
many `%` wildcards. Patterns are user input, so they are matched by substring search or by a regex whose atomic
groups commit to the first match of each part.
"""

import re

from pyspark.sql import Column

from feedmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

_LITERAL_THEN_WILDCARD = re.compile(r"((?:\\.|[^\\%_])*)([%_]|\Z)", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape wildcards and backslashes so that the resulting pattern matches `text` literally."""
    return re.sub(r"([\\%_])", r"\\\1", text)


def validate_pattern(pattern: str) -> None:
    if (len(pattern) - len(pattern.rstrip("\\"))) % 2:
        raise ValueError(f"the pattern {pattern!r} ends in an unpaired backslash")


def is_valid_pattern(pattern: Column) -> Column:
    """Check that a pattern does not end in an unpaired backslash."""
    return pattern.rlike(r"(?<!\\)(?:\\\\)*+\z")


def _split_pattern(pattern: str) -> list[tuple[str, str]]:
    """Split a pattern into (unescaped literal, following wildcard) pairs."""
    validate_pattern(pattern)
    return [
        (_ESCAPE.sub(r"\1", literal), wildcard)
        for literal, wildcard in _LITERAL_THEN_WILDCARD.findall(pattern)
    ]


def longest_literal(pattern: str) -> str:
    """Return the longest literal substring that every match must contain."""
    return max((literal for literal, _ in _split_pattern(pattern)), key=len)


def to_regex(pattern: str) -> str:
    """Convert `pattern` to a full-match regex that is valid in both Java and Python."""
    wildcards = {"%": ")(?>.*?", "_": ".", "": ""}
    body = "".join(
        re.escape(literal) + wildcards[wildcard]
        for literal, wildcard in _split_pattern(pattern)
    )
    return (
        r"(?s)\A(?>"
        + (body.removesuffix(".*?") if body.endswith("(?>.*?") else body + "(?!.)")
        + ")"
    )


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern` (case-sensitive)."""
    literal = longest_literal(pattern)
    if pattern == escape(literal):
        return text == literal
    if pattern == f"%{escape(literal)}%":
        return text.contains(literal)
    return text.contains(literal) & text.rlike(to_regex(pattern))
