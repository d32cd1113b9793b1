import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.license_templates import TEMPLATES
from feedmart.llm.licenses import LicenseScanner, scan_licenses
from feedmart.llm.patience import align, longest_increasing_subsequence
from tests.builders import rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    edge_case_documents,
    prose,
)

MIT_TEXT = re.sub("[{}]", "", TEMPLATES[0][1])


def scan(text: str) -> list[tuple]:
    (matches,) = LicenseScanner(TEMPLATES, 0.7).scan([text.encode()])
    return [
        (match.license, match.coverage, text[match.start : match.end])
        for match in matches
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    subsequences = (
        subsequence
        for size in range(len(values) + 1)
        for subsequence in combinations(values, size)
    )
    increasing = [
        subsequence
        for subsequence in subsequences
        if list(subsequence) == sorted(subsequence)
    ]
    assert tuple(actual) in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        first[0] < second[0] and first[1] < second[1]
        for first, second in pairwise(pairs)
    )


def test_repeated_words_align_between_unique_anchors():
    assert align("tAtBtt", "tAxtBtt") == [
        (0, 0),
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]
    assert align("tt", "tt") == []


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_each_template_matches_only_its_own_license(name, wording):
    text = f"{prose(1)}\n{re.sub('[{}]', '', wording).upper()}\n{prose(2)}"
    assert [match[:2] for match in scan(text)] == [(name, 1.0)]


def test_detects_reworded_license_in_comments():
    reworded = (
        MIT_TEXT.replace("any person", "anybody")
        .replace("merge, ", "")
        .replace("sell", "“lend” or sell")
    )
    ((name, coverage, span),) = scan(
        f"é💊 {prose(3)}\n" + reworded.replace("\n", "\n * ")
    )
    word_count = len(re.findall(r"\w+", MIT_TEXT))
    assert (name, coverage) == ("MIT", (word_count - 3) / word_count)
    assert span.startswith("Permission") and span.endswith("Software")


@pytest.mark.parametrize("length", [50, 5_000])
@pytest.mark.parametrize(
    "before", ["to deal in", "publish", "and to permit", "The above"]
)
def test_match_spans_inserted_clause_of_any_length(before, length):
    text = MIT_TEXT.replace(before, f"{prose(5, length)} {before}")
    assert scan(f"{prose(1)}\n{text}\n{prose(2)}") == [
        ("MIT", 1.0, text.removesuffix("."))
    ]


def test_match_expansion_excludes_other_notices_and_documents():
    gpl_notice = "Licensed under the GNU General Public License, version 2"
    agpl_mention = "GNU Affero General Public License, version 3"
    assert [
        span for *_, span in scan(f"{gpl_notice} {'filler ' * 99} {agpl_mention}")
    ] == [gpl_notice, agpl_mention]
    prefix, suffix = MIT_TEXT.split("shall be")
    assert [
        coverage == 1
        for _, coverage, _ in scan(f"{prefix} {'filler ' * 99} {MIT_TEXT}")
    ] == [True, False]
    (prefix_match,), suffix_matches = LicenseScanner(TEMPLATES, 0.7).scan(
        [prefix.encode(), suffix.encode()]
    )
    assert (prefix_match.coverage, suffix_matches) == (scan(prefix)[0][1], [])


def test_finds_repeated_notices_and_ignores_scattered_words():
    assert (
        scan("All rights reserved. " * 5)
        == [("All-Rights-Reserved", 1.0, "All rights reserved")] * 5
    )
    assert scan(" ".join(sorted(MIT_TEXT.split()))) == []
    assert (
        scan(
            "She studied at MIT. The Apache helicopter needs a license. Reserved seats for all."
        )
        == []
    )


def test_match_does_not_cross_document_boundaries():
    assert LicenseScanner(TEMPLATES, 0.7).scan([b"all rights", b"reserved"]) == [[], []]


def test_edge_case_rows_and_notice_at_end_of_long_text(spark):
    text = f"All rights reserved. {prose(4, 100_000)} It is licensed under the GNU General Public License, version 3."
    result = scan_licenses(edge_case_documents(spark, [(99, text)]))
    expected = [(doc_id, None, 0.0, 0) for doc_id, *_ in EDGE_CASE_ROWS] + [
        (99, "GPL-3.0", 1.0, 2)
    ]
    assert sorted_rows(
        result.selectExpr("doc_id", "license", "coverage", "size(matches)")
    ) == sort_nulls_first(expected)
    assert rows(scan_licenses(documents(spark, []))) == []


def test_template_requires_keyword_in_braces():
    with pytest.raises(ValueError, match="in braces"):
        LicenseScanner([("Own", "some plain words")], 0.7)
