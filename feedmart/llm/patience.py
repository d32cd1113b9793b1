"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept. The
    gaps between those are aligned in the same way, since a word that is common overall may be unique within a gap. A
    gap without anchors can still extend an adjacent match.
    """
    start, end = (-1, -1), (len(text), len(template))
    aligned, gaps = [], [(start, end)]
    while gaps:
        left, right = gaps.pop()
        text_range, template_range = range(left[0] + 1, right[0]), range(
            left[1] + 1, right[1]
        )
        if not text_range or not template_range:
            continue
        template_index = _find_unique_words(template, template_range)
        anchors = [
            (pos, template_index[word])
            for word, pos in _find_unique_words(text, text_range).items()
            if word in template_index
        ]
        matches = longest_increasing_subsequence(anchors)
        if not matches:
            sides = [
                side
                for side, neighbour in ((0, left), (-1, right))
                if neighbour not in (start, end)
            ]
            adjacent = [(text_range[side], template_range[side]) for side in sides]
            matches = [
                (pos, template_pos)
                for pos, template_pos in adjacent
                if text[pos] == template[template_pos]
            ][:1]
        if matches:
            aligned += matches
            gaps += pairwise([left, *matches, right])
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements are strictly increasing, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [i]
    subsequence = []
    i = pile_tops[-1] if pile_tops else None
    while i is not None:
        subsequence.append(pairs[i])
        i = predecessors[i]
    return subsequence[::-1]


def _find_unique_words(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once within `positions` to its position, in order of occurrence."""
    seen: dict[Hashable, int | None] = {}
    for pos in positions:
        seen[words[pos]] = None if words[pos] in seen else pos
    return {word: pos for word, pos in seen.items() if pos is not None}
