import random
from functools import cache

import pytest
from pyspark.sql.functions import col

from feedmart.functions import patterns
from feedmart.operators.matching import match_patterns
from tests.builders import create_dataframe, rows, sorted_rows


@cache
def is_match(text: str, pattern: str) -> bool:
    if not pattern:
        return not text
    if pattern[0] == "%":
        return any(
            is_match(text[offset:], pattern[1:]) for offset in range(len(text) + 1)
        )
    if pattern[0] == "\\":
        return text[:1] == pattern[1] and is_match(text[1:], pattern[2:])
    return (
        bool(text) and pattern[0] in ("_", text[0]) and is_match(text[1:], pattern[1:])
    )


@pytest.mark.parametrize("block_size", [1_000, 40], ids=["one block", "several blocks"])
def test_match_patterns_agrees_with_brute_force_on_random_patterns(spark, block_size):
    rng = random.Random(5)
    tokens = [
        "a",
        "a",
        "b",
        "%",
        "%",
        "%",
        "_",
        "\\%",
        "\\_",
        "\\\\",
        "\\a",
        ".",
        "(",
        "💊",
        "\n",
        " ",
    ]
    texts = [
        "".join(rng.choices("aaAAbB%_\\.(💊\n ", k=rng.randint(0, 9)))
        for _ in range(400)
    ]
    like_patterns = {
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(110)
    }
    like_patterns |= {"", "%", "%%", "__", "%long literal part%", "%(?>.*?"}
    texts += ["A LONG literal PART.", "long literal pa", "x(?>.*?"]
    input_df = create_dataframe(
        spark, "id bigint, text string", [*enumerate(texts), (-1, None)]
    )
    patterns_df = create_dataframe(
        spark, "pattern string", [(pattern,) for pattern in like_patterns] * 2
    )

    result = match_patterns(input_df, "text", patterns_df, block_size)

    expected = [
        (n, pattern)
        for n, text in enumerate(texts)
        for pattern in like_patterns
        if is_match(text.lower(), pattern)
    ]
    assert sorted_rows(result, "id", "pattern") == sorted(expected)


def test_empty_pattern_table_returns_no_matches(spark):
    input_df = create_dataframe(spark, "id bigint, text string", [(1, "a")])
    assert (
        rows(
            match_patterns(
                input_df, "text", create_dataframe(spark, "pattern string", [])
            )
        )
        == []
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    input_df = create_dataframe(
        spark, "text string", [("b" + "a" * 50_000,), ("a" * 50_000 + "b",)]
    )
    assert rows(input_df.select(patterns.matches(col("text"), "%a" * 20 + "%b"))) == [
        (False,),
        (True,),
    ]


def test_pattern_with_unpaired_trailing_backslash_is_invalid(spark):
    cases = {"a": True, "a\\": False, "a\\\\": True, "\\\\\\": False, "a\\\n": True}
    input_df = create_dataframe(
        spark, "pattern string", [(pattern,) for pattern in cases]
    )
    assert (
        dict(
            rows(input_df.select("pattern", patterns.is_valid_pattern(col("pattern"))))
        )
        == cases
    )
    with pytest.raises(ValueError, match="unpaired backslash"):
        patterns.validate_pattern("\\\\\\")
