"""Candidate span generation and span-level feature extraction for PII detection.

A token is a run of alphanumeric characters or a single symbol. A candidate is any span of at most `MAX_SEGMENT_LENGTH`
tokens within a line. Its features describe its start, end and inside. Inside features are grouped by the span's
profile: one flag for containing a digit, mixed case or part of an email address, and one for a lowercase word.
"""

import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedmart.llm.batches import lengths_to_offsets

MAX_SEGMENT_LENGTH = 16
NUM_PROFILES = 4

_WORD_END = re.compile(r"[\W_]|\Z")
_WORD_CONTEXT_WINDOW = 8
# Number of tokens on either side of a candidate's first token that its features can depend on.
_MARGIN = max(2 * _WORD_CONTEXT_WINDOW, MAX_SEGMENT_LENGTH + 2)
_PUNCTUATION = "@.-:/()+,_[]\"'=!"
# Features never use context beyond an empty line.
PADDING = "\n\n"
_NUM_INSIDE_TEMPLATES = 9
_PROSE_PROFILE = 0b10
# The bits above a feature code's hash identify its group: the template and, for inside features, the span's profile.
_HASH_BITS = 26
# Text is tokenized in chunks of this many characters per window token.
_CHARS_PER_TOKEN = 32


class Candidates(NamedTuple):
    """Spans of the same `length` that begin at the token indexes in `starts`. `features` has one column per span."""

    starts: np.ndarray
    length: int
    features: np.ndarray


class ScoreUpperBound(NamedTuple):
    """Additive terms of an upper bound on a span's score, with one column per entity type.

    `opening` has one row per first token, `closing` one per last token, and `inside` one per length and profile.
    """

    opening: np.ndarray
    closing: np.ndarray
    inside: np.ndarray


class _TokenAttributes(NamedTuple):
    word: np.ndarray
    shape: np.ndarray
    kind: np.ndarray
    digits: np.ndarray
    has_letters: np.ndarray
    is_plain: np.ndarray
    over_byte: np.ndarray
    sign: np.ndarray
    luhn: np.ndarray
    luhn_shifted: np.ndarray
    profile: np.ndarray
    is_break: np.ndarray


_ATTRIBUTES_STRUCT_FORMAT = f"={len(_TokenAttributes._fields)}I"


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid payment card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


class Tokens:
    """Consecutive tokens of a newline-padded text, with their code point offsets in `starts` and `ends`.

    `table` has one column per token, as returned by `_tokenize`. Candidates start only at tokens in `candidate_slice`.
    The remaining tokens provide context.
    """

    def __init__(self, table: np.ndarray, candidate_slice: slice = slice(None)):
        self._own = candidate_slice
        self.starts, self.ends = starts, ends = table[:2].astype(np.int32) - len(
            PADDING
        )
        self._traits = attrs = _TokenAttributes(*table[2:])
        self._glued = np.append(False, starts[1:] == ends[:-1]) & (
            attrs.is_break + np.roll(attrs.is_break, 1) == 0
        )

        positions = np.arange(len(starts), dtype=np.int32)
        last_word = np.maximum.accumulate(positions * (attrs.sign == 0))
        # Indexes of the last word or line break before each token, and of the first line break at or after it.
        self._word_before = np.maximum(
            np.append(0, last_word[:-1]), positions - _WORD_CONTEXT_WINDOW
        )
        self._next_break = np.minimum.accumulate(
            np.where(attrs.is_break, positions, len(positions))[::-1]
        )[::-1]

    @classmethod
    def of(cls, text: str) -> "Tokens":
        """Tokenize the entire text at once."""
        return cls(_tokenize(PADDING + text + PADDING))

    @classmethod
    def in_windows(cls, text: str, window_size: int) -> Iterator["Tokens"]:
        """Yield overlapping windows of about `window_size` tokens that together cover each candidate exactly once."""
        padded = PADDING + text + PADDING
        offset = len(PADDING)
        candidate_start = 0
        table = _tokenize(PADDING)
        while offset < len(padded):
            stop = _WORD_END.search(
                padded, offset + _CHARS_PER_TOKEN * window_size
            ).end()
            table = np.concatenate(
                [table, _tokenize(padded[offset:stop], offset)], axis=1
            )
            offset = stop
            while table.shape[1] > window_size + 2 * _MARGIN:
                yield cls(
                    table[:, : window_size + 2 * _MARGIN],
                    slice(candidate_start, -_MARGIN),
                )
                table = table[:, window_size:]
                candidate_start = _MARGIN
        yield cls(table, slice(candidate_start, None))

    @property
    def line_breaks(self) -> np.ndarray:
        """Indexes of the line break tokens: one before each line and one after the last."""
        return np.flatnonzero(self._traits.is_break)[1:-1]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundary features for spans that start and end at each token, with one column per token."""
        (word, shape, kind, *_), no_space_before, prev_word_idx = (
            self._traits,
            self._glued,
            self._word_before,
        )
        prev_word = word[prev_word_idx]
        prev_prev_word = word[prev_word_idx[prev_word_idx]]
        prev_kind = np.roll(kind, 1)
        next_kind = np.roll(kind, -1)
        no_space_after = np.roll(no_space_before, -1)
        start_templates = (
            (word,),
            (
                _hash_columns(prev_kind, np.roll(prev_kind * no_space_before, 1))
                * no_space_before,
            ),
            (kind, prev_kind, no_space_before),
            (shape, next_kind),
            (prev_word,),
            (prev_prev_word,),
            (prev_word, prev_prev_word),
            (prev_word, kind),
        )
        end_templates = (
            (word,),
            (
                _hash_columns(next_kind, np.roll(next_kind * no_space_after, -1))
                * no_space_after,
            ),
            (kind, next_kind, no_space_after),
            (shape, prev_kind, no_space_before),
            (np.roll(word, -1),),
        )
        templates = enumerate(
            start_templates + end_templates, _NUM_INSIDE_TEMPLATES * NUM_PROFILES
        )
        codes = np.stack(
            [_encode_feature(group, *columns) for group, columns in templates]
        )
        return codes[: len(start_templates)], codes[len(start_templates) :]

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidates of each length with their inside and boundary features."""
        start_features, end_features = self.edges()
        for starts, length, inside_features in self.insides():
            features = np.concatenate(
                [
                    inside_features,
                    start_features[:, starts],
                    end_features[:, starts + length - 1],
                ]
            )
            yield Candidates(starts, length, features)

    def insides(self, bound: ScoreUpperBound | None = None) -> Iterator[Candidates]:
        """Yield candidates with their inside features, pruned by `bound` if one is given.

        Spans are extended one token at a time, updating the running aggregates that the features need.
        """
        candidate_mask = self._wanted(bound)
        max_lengths = (
            candidate_mask
            * np.arange(1, MAX_SEGMENT_LENGTH + 1, dtype=np.uint8)[:, None]
        ).max(axis=0)
        starts = np.flatnonzero(max_lengths)
        attrs = self._traits
        aggregates = np.zeros((10, len(starts)), np.uint32)
        for length in range(1, MAX_SEGMENT_LENGTH + 1):
            can_extend = max_lengths[starts] >= length
            starts = starts[can_extend]
            aggregates = aggregates.compress(can_extend, axis=1)
            if not len(starts):
                return
            last = starts + length - 1
            (
                shapes,
                kinds,
                digit_count,
                plain_count,
                space_count,
                symbol_mask,
                flags,
                profile,
                luhn,
                luhn_shifted,
            ) = aggregates
            has_space = ~self._glued[last] & (length > 1)
            shapes[:], kinds[:] = _hash_columns(
                shapes, attrs.shape[last], has_space
            ), _hash_columns(kinds, attrs.kind[last], has_space)
            digit_count += attrs.digits[last]
            plain_count += attrs.is_plain[last]
            space_count += has_space
            symbol_mask |= attrs.sign[last]
            flags |= attrs.has_letters[last] | attrs.over_byte[last] << 1
            profile |= attrs.profile[last]
            luhn_sums = np.where(
                attrs.digits[last] % 2, [luhn_shifted, luhn], [luhn, luhn_shifted]
            )
            luhn[:], luhn_shifted[:] = (
                luhn_sums[0] + attrs.luhn[last],
                luhn_sums[1] + attrs.luhn_shifted[last],
            )
            is_selected = candidate_mask[length - 1, starts]
            selected_starts = starts[is_selected]
            yield Candidates(
                selected_starts,
                length,
                self._describe(
                    selected_starts,
                    length,
                    *aggregates[:-1].compress(is_selected, axis=1),
                ),
            )

    def _wanted(self, bound: ScoreUpperBound | None) -> np.ndarray:
        """Return a mask, indexed by length and first token, of the valid candidates that `bound` does not prune.

        Each term of the bound is maximized over entity types separately. This needs one sum per span instead of one
        per type, and only loosens the bound, so it can only let more spans through to scoring.
        """
        num_tokens = len(self.starts)
        max_lengths = np.zeros(num_tokens, np.int32)
        max_lengths[self._own] = (self._next_break - np.arange(num_tokens))[self._own]
        fits_in_line = (
            np.arange(MAX_SEGMENT_LENGTH, dtype=np.int32)[:, None] < max_lengths
        )
        if bound is None:
            return fits_in_line
        start_bound, end_bound = (
            reduce(np.maximum, term.T) for term in (bound.opening, bound.closing)
        )
        has_positive_bound = np.zeros_like(fits_in_line)
        profile = np.zeros(num_tokens + 1, np.uint32)
        for offset in range(min(MAX_SEGMENT_LENGTH, num_tokens)):
            profile = profile[:-1] | self._traits.profile[offset:]
            inside_bound = bound.inside[offset].max(axis=1).take(profile)
            has_positive_bound[offset, : num_tokens - offset] = (
                inside_bound + start_bound[: num_tokens - offset] + end_bound[offset:]
                > 0
            )
        return fits_in_line & has_positive_bound

    def _describe(
        self, starts: np.ndarray, length: int, *aggregates: np.ndarray
    ) -> np.ndarray:
        (
            shapes,
            kinds,
            digit_count,
            plain_count,
            space_count,
            symbol_mask,
            flags,
            profile,
            luhn,
        ) = aggregates
        log_width = np.log2(self.ends[starts + length - 1] - self.starts[starts]) * 2
        templates = (
            (np.full(len(starts), length),),
            *_digit_features(digit_count, luhn, flags & 1),
            (shapes,),
            (kinds,),
            (kinds, flags),
            (log_width, np.minimum(space_count, 6)),
            (np.minimum(plain_count, 4), space_count > 0, symbol_mask & 1),
            (symbol_mask, flags),
        )
        return np.stack(
            [
                _encode_feature(template_id * NUM_PROFILES + profile, *columns)
                for template_id, columns in enumerate(templates)
            ]
        )


def compute_inside_upper_bounds(
    known_codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return upper bounds on a span's inside score by length, profile and entity type, given `known_codes`' weights.

    A span has one feature per template. The length feature is known exactly, as are the digit features of prose spans,
    which contain no digits. Any other feature has weight 0 if unknown, and otherwise at most its group's maximum.
    """

    def lookup_weights(codes: np.ndarray) -> np.ndarray:
        rows = known_codes.searchsorted(codes) % len(known_codes)
        return weights[rows] * (known_codes[rows] == codes)[..., None]

    max_weights = np.zeros((2 ** (32 - _HASH_BITS), weights.shape[1]), weights.dtype)
    np.maximum.at(max_weights, known_codes >> _HASH_BITS, weights)
    for template_id, columns in enumerate(
        _digit_features(np.zeros(1), np.zeros(1), np.ones(1)), 1
    ):
        group = template_id * NUM_PROFILES + _PROSE_PROFILE
        max_weights[group] = lookup_weights(_encode_feature(group, *columns))[0]
    non_length_bounds = (
        max_weights[NUM_PROFILES : _NUM_INSIDE_TEMPLATES * NUM_PROFILES]
        .reshape(_NUM_INSIDE_TEMPLATES - 1, NUM_PROFILES, -1)
        .sum(axis=0)
    )
    return non_length_bounds + lookup_weights(
        _encode_feature(
            np.arange(NUM_PROFILES), np.arange(1, MAX_SEGMENT_LENGTH + 1)[:, None]
        )
    )


def _digit_features(
    digit_count: np.ndarray, luhn: np.ndarray, has_letters: np.ndarray
) -> tuple[tuple[np.ndarray, ...], ...]:
    return (np.minimum(digit_count, 34), has_letters), (
        luhn % 10 == 0,
        (13 <= digit_count) & (digit_count <= 19),
        has_letters,
    )


def _encode_feature(group: int | np.ndarray, *columns: np.ndarray) -> np.ndarray:
    return np.uint32(group) << _HASH_BITS | _hash_columns(*columns) >> 32 - _HASH_BITS


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine several columns of small integers into one 32-bit hash per row."""

    def mix(acc: np.ndarray, column: np.ndarray) -> np.ndarray:
        acc = (acc + column.astype(np.uint32)) * np.uint32(0x9E3779B1)
        return acc ^ acc >> np.uint32(15)

    return reduce(mix, columns, np.ones(1, np.uint32))


def _tokenize(text: str, offset: int = 0) -> np.ndarray:
    """Return one column per token: its start and end positions, shifted by `offset`, followed by its attributes."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    present = np.flatnonzero(counts := np.bincount(code_points))
    is_alnum, is_token_char = np.zeros((2, len(counts)), bool)
    is_alnum[present] = [char.isalnum() for char in map(chr, present)]
    is_token_char[present] = [
        char == "\n" or not char.isspace() for char in map(chr, present)
    ]
    in_word = is_alnum.take(code_points)
    in_token = is_token_char.take(code_points)
    continues_word = in_word[:-1] & in_word[1:]
    starts = np.flatnonzero(in_token & np.append(True, ~continues_word))
    ends = np.flatnonzero(in_token & np.append(~continues_word, True)) + 1

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts) * code_points.itemsize),
        pa.py_buffer(code_points[in_token]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    occurrence_idx = np.zeros(len(encoded.dictionary), np.int64)
    occurrence_idx[token_ids] = np.arange(len(token_ids))
    distinct_tokens = [
        text[start:end]
        for start, end in zip(
            starts[occurrence_idx].tolist(), ends[occurrence_idx].tolist()
        )
    ]

    packed = b"".join(
        map(cache(_pack_token_attributes), map(_canonicalize_token, distinct_tokens))
    )
    table = (
        np.frombuffer(packed, np.uint32)
        .reshape(-1, len(_TokenAttributes._fields))
        .T.copy()
    )
    word_hashes = np.fromiter(
        map(zlib.crc32, map(str.encode, map(str.lower, distinct_tokens))), np.uint32
    )
    attrs = _TokenAttributes(*table)
    attrs.word[:] = np.where(attrs.digits, attrs.kind, word_hashes)
    return np.concatenate(
        [
            np.array([starts + offset, ends + offset], np.uint32),
            table.take(token_ids, axis=1),
        ]
    )


def _canonicalize_token(token: str) -> str:
    """Return a token with the same attributes except `word`, so plain words of equal length share a cache entry."""
    if token.isalpha() and len(token) > len("dot"):
        return (
            "x" * len(token)
            if token.islower()
            else "X".ljust(len(token), "x") if token.istitle() else token
        )
    return token


def _pack_token_attributes(token: str) -> bytes:
    """Pack the token's attributes into bytes, with `word` set to 0."""
    word = token.lower()
    digits = "" if token.isalpha() else re.sub("[^0-9]", "", token)
    size = min(len(token).bit_length(), 6)
    if not token.isalnum() or word in ("at", "dot"):
        kind = shape = word
    elif digits == token:
        kind = "number"
        shape = f"number {min(len(token), 24)} {token[0] == '0'}"
    elif digits:
        kind = "code"
        shape = f"code {size} {not token.strip(string.hexdigits)}"
    else:
        kind = (
            "lower"
            if token.islower()
            else "title" if token.istitle() else "upper" if token.isupper() else "mixed"
        )
        shape = f"{kind} {size}"
    is_symbol = not token.isalnum() and token != "\n"
    return struct.pack(
        _ATTRIBUTES_STRUCT_FORMAT,
        0,
        zlib.crc32(shape.encode()),
        zlib.crc32(kind.encode()),
        len(digits),
        token.isalnum() and digits != token,
        kind in ("lower", "upper"),
        kind == "number" and (len(token) > 3 or int(token) > 255),
        is_symbol << _PUNCTUATION.find(token) % (len(_PUNCTUATION) + 1),
        luhn_sum(digits[-20:]) if digits else 0,
        luhn_sum(digits[-20:] + "0") if digits else 0,
        (bool(digits) or kind in ("@", "at", "dot", "mixed")) | (kind == "lower") << 1,
        token == "\n",
    )
