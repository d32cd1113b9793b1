"""Builders for small test corpora. All texts are synthetic, including the insults and personal data in them."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INSULTS = ("grobnik", "grobniks", "zwerfling", "plonkard")
_SYLLABLES = ("ta", "mi", "lo", "sé", "ru", "ven", "da", "ki")
_COMMON_WORDS = ("the", "of", "and", "is", "a")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size key tie band bucket node cell tile block shard slot range position row record identity origin quality "
    "copies target epochs weight measures component component_id fingerprint signatures spans matches license "
    "training n_tokens token_ids decoded toxic _utf8 _key_hash column_1 row.text"
).split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(words)
    )


def insulting(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def edited(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.choice('abcdefgh')}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "One", "b"),
    (5, "ÉCOLE ሰላም 💊\x00\x1c end  THE The the", "b"),
    (6, prose(6), "b"),
    (6, prose(6), "b"),
    (6, prose(7), None),
    (None, prose(8), "c"),
    (None, None, None),
    (-7, prose(6), "c"),
    (2**63 - 1, "x" * 100_000, "a"),
    (10, prose(10, 60_000), "a"),
]


def documents(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in data
    ]
    return create_dataframe(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def edge_case_documents(spark: SparkSession, extra_rows: list[tuple] = ()) -> DataFrame:
    """Build documents with nulls, blank and very long texts, duplicate rows and ids, and conflicting extra columns."""
    return with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))


def sort_nulls_first(data: list[tuple]) -> list[tuple]:
    return sorted(data, key=lambda row: [(value is not None, value) for value in row])


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum id in each position's connected component, checking every pair of positions for an edge."""
    labels = list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    components = [
        [
            doc_id
            for doc_id, label in zip(ids, labels)
            if label == row_label and doc_id is not None
        ]
        for row_label in labels
    ]
    return [min(member_ids, default=None) for member_ids in components]
