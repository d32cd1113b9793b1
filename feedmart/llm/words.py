"""Vectorized word tokenization, and hashing of words and word sequences."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from feedmart.llm.batches import lengths_to_offsets

_SPACE = ord(" ")
# UTF-8 sequences for the General Punctuation block and Latin-1 symbols: curly quotes, dashes, no-break spaces.
_MULTIBYTE_PUNCTUATION = (
    (re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"), b"   "),
    (re.compile(rb"\xc2[\x80-\xbf]"), b"  "),
)
_CHUNK_REGEX = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. The words of text `i` are `values[first[i]:first[i + 1]]`."""

    values: pa.Array
    first: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.first, positions, side="right") - 1

    def byte_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the start and end byte offsets of a range of word positions, relative to its text."""
        text_start = self.text_starts[text_index]
        return int(self.edges[first_word, 0] - text_start), int(
            self.edges[last_word, 1] - text_start
        )


def split_on_spaces(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, lowercasing A-Z."""
    return _split(
        texts, b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TRANSLATION)
    )


def split_on_punctuation(texts: Sequence[bytes]) -> TokenizedTexts:
    """Tokenize texts into runs of letters and digits, lowercasing A-Z."""
    joined = b" ".join([b"", *texts, b""]).translate(_PUNCTUATION_TRANSLATION)
    for pattern, replacement in _MULTIBYTE_PUNCTUATION:
        joined = pattern.sub(replacement, joined)
    return _split(texts, joined)


def _split(texts: Sequence[bytes], joined: bytes) -> TokenizedTexts:
    is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
    spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(spans[:, 1] - spans[:, 0])),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    text_starts = lengths_to_offsets(len(text) + 1 for text in texts)
    values = pa.Array.from_buffers(pa.large_binary(), len(spans), buffers)
    return TokenizedTexts(
        values, np.searchsorted(spans[:, 0], text_starts), spans, text_starts
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks that end before ASCII whitespace, to avoid holding all of a long text's words in memory."""
    return (match[0] for match in _CHUNK_REGEX.finditer(text))


def iter_window_chunks(
    text: bytes, window: int, stride: int, chunk_size: int
) -> Iterator[bytes]:
    """Yield overlapping chunks that together contain exactly the text's sliding windows of words.

    Words are tokenized by `split_on_punctuation`. A window of `window` words starts every `stride` words, until one
    reaches the end. At least one chunk is yielded, and none exceeds `chunk_size` bytes unless a single window nearly
    fills that size.
    """
    if not 0 < stride <= window or chunk_size < 1:
        raise ValueError(
            "stride must be from 1 to the window's length, and size positive"
        )
    start, read_size = 0, chunk_size
    while start + read_size < len(text):
        # The last word may be truncated, and one more must remain for the next chunk to have a window.
        word_spans = split_on_punctuation([text[start : start + read_size]]).edges[:-1]
        last_window = (len(word_spans) - 1 - window) // stride * stride
        if last_window < 0:
            read_size *= 2
        else:
            yield text[start : start + word_spans[last_window + window - 1, 1]]
            start = start + word_spans[last_window + stride, 0]
            read_size = chunk_size
    yield text[start:]


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary index, and the dictionary of distinct words."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def combine_hashes(prefix_hash: np.ndarray, element_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence's prefix with the hash of its last element, using SplitMix64 mixing."""
    mixed = prefix_hash * np.uint64(0x9E3779B97F4A7C15) + element_hash
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
