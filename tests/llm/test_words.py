import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.words import (
    split_on_punctuation,
    iter_text_chunks,
    iter_window_chunks,
)


def brute_force_windows(
    text: bytes, window_size: int, stride: int
) -> list[list[bytes]]:
    words = split_on_punctuation([text]).values.to_pylist()
    return [
        words[start : start + window_size]
        for start in range(0, max(1, len(words) - window_size + stride), stride)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.text("aBé💊 ,—\xa0\n", max_size=120),
    st.integers(1, 4),
    st.integers(0, 3),
    st.integers(1, 40),
)
def test_chunking_preserves_sliding_windows(text, stride, overlap, chunk_size):
    utf8 = text.encode() * 3
    window_size = stride + overlap
    chunks = iter_window_chunks(utf8, window_size, stride, chunk_size)
    assert [
        window
        for chunk in chunks
        for window in brute_force_windows(chunk, window_size, stride)
    ] == brute_force_windows(utf8, window_size, stride)


def test_rejects_stride_larger_than_window():
    with pytest.raises(ValueError, match="stride"):
        list(iter_window_chunks(b"one two three", 2, 3, 100))


def test_chunking_does_not_split_words():
    text = b"ab \n" * 100_000 + b"x" * 600_000 + b" " * 600_000 + b"end"
    chunks = list(iter_text_chunks(text))
    assert (
        len(chunks) > 2
        and [word for chunk in chunks for word in chunk.split()] == text.split()
    )
