"""Multi-pattern text matching without a cross join."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, isnotnull, lower

from feedmart.functions.patterns import escape, longest_literal, to_regex
from feedmart.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)


def match_patterns(
    df: DataFrame, text_col: str, patterns: DataFrame, batch_size: int = 50_000
) -> DataFrame:
    """Return each row once per distinct lowercase `pattern` that fully matches its lowercased `text_col`.

    Matching runs map-side and emits only matches. Patterns are sent in the task closure, in batches of at most
    `batch_size`. Each batch scans the input once, at a cost nearly independent of its number of patterns.
    """
    distinct_patterns = patterns.select("pattern").dropna().distinct()
    batch_matches = []
    remaining = distinct_patterns
    while (
        len(
            batch := [
                row.pattern for row in remaining.orderBy("pattern").head(batch_size)
            ]
        )
        == batch_size
    ):
        batch_matches.append(materialize(_hits(df, text_col, batch), "pattern-hits"))
        remaining = distinct_patterns.filter(col("pattern") > batch[-1])
    return reduce(DataFrame.union, batch_matches, _hits(df, text_col, batch))


def _hits(df: DataFrame, text_col: str, patterns: Sequence[str]) -> DataFrame:
    @arrow_udf("array<string>")
    def find_matching_patterns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _PatternMatcher(patterns)
        for texts in batches:
            yield pa.array(
                map(matcher.patterns_of, texts.to_pylist()), pa.list_(pa.string())
            )

    return df.filter(isnotnull(text_col)).withColumn(
        "pattern", explode(find_matching_patterns(lower(text_col)))
    )


class _PatternMatcher:
    """Matcher with an Aho-Corasick prefilter: only patterns whose longest literal occurs in the text are evaluated."""

    def __init__(self, patterns: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        self._by_literal = defaultdict(list)
        for pattern in patterns:
            literal = longest_literal(pattern)
            regex = (
                None
                if pattern == f"%{escape(literal)}%"
                else re.compile(to_regex(pattern))
            )
            self._by_literal[literal].append((pattern, regex))
            self._automaton.add_word(literal, literal)
        self._automaton.make_automaton()

    def patterns_of(self, text: str) -> list[str]:
        literals = (
            {"", *(literal for _, literal in self._automaton.iter(text))}
            if len(self._automaton)
            else {""}
        )
        candidates = (
            entry for literal in literals for entry in self._by_literal[literal]
        )
        return [
            pattern
            for pattern, regex in candidates
            if regex is None or regex.match(text)
        ]
