"""Detect licenses in text using word-level alignment against license templates."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from feedmart.llm.batches import map_texts
from feedmart.llm.license_templates import TEMPLATES
from feedmart.llm.patience import Pair, align
from feedmart.llm.words import TokenizedTexts, split_on_punctuation

_MATCHES_FIELD = (
    "matches array<struct<license: string, coverage: double, start: int, end: int>>"
)
_UNKNOWN_WORD_ID = -1
# Consecutive template words needed to resume a match after a gap of any length; shorter phrases occur by chance.
_PHRASE_LENGTH = 4


class LicenseMatch(NamedTuple):
    """A match spanning code points [`start`, `end`), where `coverage` is the fraction of template words aligned."""

    license: str
    coverage: float
    start: int
    end: int


class _Template(NamedTuple):
    """A template's word ids, its `required` word positions, and the one among them used as the search `seed`."""

    license: str
    words: list[int]
    required: set[int]
    seed: int


class _CandidateMatch(NamedTuple):
    text: int
    pairs: list[Pair]
    template: _Template
    widened: bool

    @property
    def first(self) -> int:
        return self.pairs[0][0]

    @property
    def last(self) -> int:
        return self.pairs[-1][0]

    @property
    def aligned(self) -> int:
        return len(self.pairs)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.7,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_columns`, each text's `matches` (best first), and the `license` and `coverage` of the best match.

    A template matches when at least `min_coverage` of its words align, including all required words (those in braces).
    Case, punctuation and line breaks are ignored, and insertions may be of any length. Matches are ranked by aligned
    words minus missing words; ties prefer a match without long insertions, then the earlier match, then the earlier
    template. Where matches overlap, only the best is kept. A text with no matches, such as a null or empty one, gets
    a null license and coverage 0. No shuffle is required.
    """
    scanner = LicenseScanner(templates, min_coverage)
    best = get("matches", 0)
    scanned = map_texts(
        docs, lambda texts: [scanner.scan(texts)], _MATCHES_FIELD, keep_columns
    )
    return scanned.withColumns(
        {"license": best["license"], "coverage": coalesce(best["coverage"], lit(0.0))}
    )


class LicenseScanner:
    """Aligns each template around every occurrence of its seed word, so that repeated notices are all detected."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._numbers: dict[bytes, int] = {}
        self._templates = [self._prepare(*template) for template in templates]
        self._min_coverage = min_coverage

    def scan(self, texts: Sequence[bytes]) -> list[list[LicenseMatch]]:
        """Return the license matches for each text, best first."""
        words = split_on_punctuation(texts)
        word_ids = (
            pc.index_in(words.values, pa.array(self._numbers, words.values.type))
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )
        known_positions = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        hits = [
            hit
            for template in self._templates
            for hit in self._hits(template, words, word_ids, known_positions)
        ]
        # A widened match may contain a shorter notice, but must not reuse its optional words without its required ones.
        required_by_pos: dict[int, frozenset[int]] = {}
        for hit in _select_non_overlapping(
            [hit for hit in hits if not hit.widened], len(word_ids)
        ):
            required = frozenset(
                pos
                for pos, template_pos in hit.pairs
                if template_pos in hit.template.required
            )
            required_by_pos.update((pos, required) for pos, _ in hit.pairs)

        def reuses_partial_notice(hit: _CandidateMatch) -> bool:
            aligned = {pos for pos, _ in hit.pairs}
            required_at_seed = {
                required_by_pos.get(pos)
                for pos, template_pos in hit.pairs
                if template_pos == hit.template.seed
            }
            return not all(
                required <= aligned
                for required in {
                    required_by_pos[pos] for pos in aligned if pos in required_by_pos
                }
                - required_at_seed
            )

        hits_by_text: list[list[_CandidateMatch]] = [[] for _ in texts]
        for hit in _select_non_overlapping(
            [hit for hit in hits if not (hit.widened and reuses_partial_notice(hit))],
            len(word_ids),
        ):
            hits_by_text[hit.text].append(hit)
        return [
            _to_license_matches(text, words, text_hits) if text_hits else []
            for text, text_hits in zip(texts, hits_by_text)
        ]

    def _prepare(self, name: str, template_text: str) -> _Template:
        parts = split_on_punctuation(re.split(b"[{}]", template_text.encode()))
        words = parts.values.to_pylist()
        required = np.flatnonzero(parts.text_of(np.arange(len(words))) % 2).tolist()
        if not required:
            raise ValueError(f"the template of {name} needs a word in braces")
        word_ids = [
            self._numbers.setdefault(word, len(self._numbers)) for word in words
        ]
        return _Template(
            name,
            word_ids,
            set(required),
            max(required, key=lambda pos: len(words[pos])),
        )

    def _hits(
        self,
        template: _Template,
        words: TokenizedTexts,
        word_ids: np.ndarray,
        known_positions: np.ndarray,
    ) -> Iterator[_CandidateMatch]:
        template_words = template.words
        template_len = len(template.words)
        known_ids = word_ids[known_positions]
        seeds = known_positions[known_ids == template_words[template.seed]]
        if not len(seeds):
            return
        text_indices = words.text_of(seeds)
        slack = template_len // 4 + 1

        def get_window_bounds(margin: int) -> np.ndarray:
            bounds = (
                seeds - template.seed + np.array([[-margin], [template_len + margin]])
            )
            return np.clip(
                bounds, words.first[text_indices], words.first[text_indices + 1]
            ).T

        # The wide window tolerates insertions; the exact one keeps anchors unique when a notice repeats nearby.
        wide_bounds = get_window_bounds(slack)
        exact_bounds = get_window_bounds(0)
        text_bounds = np.stack(
            [words.first[text_indices], words.first[text_indices + 1]], 1
        )
        shared_positions = known_positions[np.isin(known_ids, template_words)]
        can_match = (
            np.diff(np.searchsorted(shared_positions, text_bounds))[:, 0] / template_len
            >= self._min_coverage
        )
        phrase_index = _index_phrases(word_ids, shared_positions)
        for i in np.flatnonzero(can_match):
            local_alignments = [
                _align_at(word_ids, np.arange(*exact_bounds[i]), template_words)
            ]
            if len(local_alignments[0]) < template_len:
                local_alignments.append(
                    _align_at(word_ids, np.arange(*wide_bounds[i]), template_words)
                )
            best = max(local_alignments, key=len)
            extended_alignments = []
            if len(best) < template_len:
                phrase_positions = _find_missing_phrase_positions(
                    template, int(seeds[i]), best, phrase_index
                )
                extended_alignments = _extend_alignment(
                    word_ids,
                    template_words,
                    best,
                    [seeds[i], *phrase_positions],
                    text_bounds[i],
                    slack,
                )
            for widened, alignments in (
                (False, local_alignments),
                (True, extended_alignments),
            ):
                for pairs in alignments:
                    if len(
                        pairs
                    ) / template_len >= self._min_coverage and template.required <= {
                        template_pos for _, template_pos in pairs
                    }:
                        yield _CandidateMatch(text_indices[i], pairs, template, widened)


def _align_at(
    word_ids: np.ndarray, positions: np.ndarray, template_words: list[int]
) -> list[Pair]:
    text_positions = positions.tolist()
    return [
        (text_positions[i], template_pos)
        for i, template_pos in align(word_ids[positions].tolist(), template_words)
    ]


def _index_phrases(
    word_ids: np.ndarray, positions: np.ndarray
) -> dict[tuple[int, ...], list[int]]:
    """Map each phrase formed by consecutive words at `positions` to its sorted start positions."""
    ends = positions[_PHRASE_LENGTH - 1 :]
    phrase_index = defaultdict(list)
    starts = ends[ends - positions[: len(ends)] == _PHRASE_LENGTH - 1] - (
        _PHRASE_LENGTH - 1
    )
    for start, phrase in zip(
        starts.tolist(), word_ids[starts[:, None] + np.arange(_PHRASE_LENGTH)].tolist()
    ):
        phrase_index[tuple(phrase)].append(start)
    return phrase_index


def _find_missing_phrase_positions(
    template: _Template,
    seed_pos: int,
    pairs: list[Pair],
    phrase_index: dict[tuple[int, ...], list[int]],
) -> Iterator[int]:
    """Yield the text positions of each template phrase missing from `pairs`.

    Uses the occurrence nearest to the seed, on the same side of the seed as in the template.
    """
    template_to_text = {template_pos: pos for pos, template_pos in pairs}
    for i in range(len(template.words) - _PHRASE_LENGTH + 1):
        if i in template_to_text and all(
            template_to_text.get(i + offset) == template_to_text[i] + offset
            for offset in range(_PHRASE_LENGTH)
        ):
            continue
        starts = phrase_index.get(tuple(template.words[i : i + _PHRASE_LENGTH]), ())
        nearest = bisect_left(starts, seed_pos) - (i < template.seed)
        if 0 <= nearest < len(starts):
            yield from range(starts[nearest], starts[nearest] + _PHRASE_LENGTH)


def _extend_alignment(
    word_ids: np.ndarray,
    template_words: list[int],
    pairs: list[Pair],
    seeds: list[int],
    text_bounds: np.ndarray,
    slack: int,
) -> Iterator[list[Pair]]:
    """Yield successively longer alignments around `pairs` and `seeds`, within `text_bounds`, until none improves."""
    can_extend = True
    while can_extend:
        can_extend = False
        for margin in (0, slack + 1):
            positions = np.unique(
                np.add.outer(
                    [*seeds, *(pos for pos, _ in pairs)], np.arange(-margin, margin + 1)
                )
            )
            new_pairs = _align_at(
                word_ids,
                positions[(text_bounds[0] <= positions) & (positions < text_bounds[1])],
                template_words,
            )
            if len(new_pairs) > len(pairs):
                pairs, can_extend = new_pairs, len(new_pairs) < len(template_words)
                yield pairs
                break


def _select_non_overlapping(
    hits: list[_CandidateMatch], word_count: int
) -> Iterator[_CandidateMatch]:
    covered = np.zeros(word_count, bool)
    for hit in sorted(
        hits,
        key=lambda hit: (
            len(hit.template.words) - 2 * hit.aligned,
            hit.widened,
            hit.first,
        ),
    ):
        if not covered[hit.first : hit.last + 1].any():
            covered[hit.first : hit.last + 1] = True
            yield hit


def _to_license_matches(
    text: bytes, words: TokenizedTexts, hits: Sequence[_CandidateMatch]
) -> list[LicenseMatch]:
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    spans = np.array([words.byte_span(hit.text, hit.first, hit.last) for hit in hits])
    spans = (spans - np.searchsorted(continuation_bytes, spans)).tolist()
    return [
        LicenseMatch(hit.template.license, hit.aligned / len(hit.template.words), *span)
        for hit, span in zip(hits, spans)
    ]
