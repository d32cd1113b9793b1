"""Byte-level BPE encoding and decoding with a public vocabulary of ranked byte strings.

The vocabulary is serialised as a sentencepiece BPE model. Each byte maps to one character, each token maps to a piece
scored by its negative rank, and normalisation is disabled. sentencepiece then merges the lowest-ranked pair first,
breaking ties from the left. This is equivalent to byte-level BPE, with piece ids equal to the ranks.
"""

import base64
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedmart.llm.batches import to_utf8_bytes, map_texts, lengths_to_offsets

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. These vocabularies split on Unicode 16 character classes.
_NEWER_LETTERS_AND_NUMBERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = regex.sub(
    r"\s*(\w+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{_NEWER_LETTERS_AND_NUMBERS}]",
)

# Map bytes to characters starting at U+0100, none of which have special meaning in sentencepiece.
_TO_SYMBOLS = {byte: 0x100 + byte for byte in range(256)}
_TO_BYTES = {symbol: byte for byte, symbol in _TO_SYMBOLS.items()}
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2
_REMEMBERED_PRE_TOKENS = 400_000
_STRETCH_CHARACTERS = 4096
_STRETCHES_AT_ONCE = 256
# Number of trailing pre-tokens in a chunk that may change with the following text: "'l" is two, but "'ll" is one.
_UNSETTLED = 2


class BytePairTokenizer:
    """Byte-level BPE tokenizer. A token's index in `tokens` is both its rank and its id. There are no special tokens.

    The matches of `pattern` must cover every text without gaps.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("the vocabulary must hold every single byte")
        self.model = _serialise_model_proto(tokens)
        self._pattern = pattern
        self._known: dict[str, bytes] = {}

    @classmethod
    def from_rank_file(
        cls, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens_by_rank) != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} must count from 0 without gaps")
        return cls(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
        )

    def __getstate__(self) -> dict:
        return {"model": self.model, "_pattern": self._pattern, "_known": {}}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _findall(self) -> Callable[..., list[str]]:
        return partial(regex.compile(self._pattern).findall, concurrent=False)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_TO_BYTES).encode("latin-1") for piece in pieces]
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. The number of pre-tokens in memory is bounded regardless of text length."""
        packed = [bytearray() for _ in texts]
        for chunks in batched(self._split(texts), _STRETCHES_AT_ONCE):
            self._merge(chain.from_iterable(pre_tokens for _, pre_tokens in chunks))
            for text_index, pre_tokens in chunks:
                packed[text_index] += b"".join(map(self._known.__getitem__, pre_tokens))
        return _unpack_token_ids(packed)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty, and an out-of-vocabulary id raises."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._token_bytes.take(ids.flatten())),
            b"",
        )

    def _split(self, texts: Sequence[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Yield (text index, pre-tokens) in chunks. Characters not in Unicode 16 are treated as symbols."""
        new_chars_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()).view(pa.large_string()), _NEWER
        )
        for text_index, has_new_chars in enumerate(new_chars_mask.to_pylist()):
            text = texts[text_index].decode(errors="replace")
            masked_text = (
                regex.sub(_NEWER, "\N{REPLACEMENT CHARACTER}", text)
                if has_new_chars
                else text
            )
            for start, pre_tokens in _iter_match_chunks(self._findall, masked_text):
                if has_new_chars:
                    pre_tokens = [
                        text[begin:end]
                        for begin, end in pairwise(
                            accumulate(map(len, pre_tokens), initial=start)
                        )
                    ]
                yield text_index, pre_tokens

    def _merge(self, pre_tokens: Iterable[str]) -> None:
        """Apply BPE merges to any uncached pre-tokens and cache their packed ids."""
        if len(self._known) > _REMEMBERED_PRE_TOKENS:
            self._known.clear()
        if uncached := list(set(pre_tokens).difference(self._known)):
            symbols = [
                pre_token.encode().decode("latin-1").translate(_TO_SYMBOLS)
                for pre_token in uncached
            ]
            encoded = self._processor.encode(symbols, num_threads=1)
            self._known.update(
                zip(uncached, (struct.pack(f"<{len(ids)}i", *ids) for ids in encoded))
            )


def _iter_match_chunks(
    findall: Callable[..., list[str]], text: str
) -> Iterator[tuple[int, list[str]]]:
    """Yield all regex matches in chunks, as (start offset, matches) pairs."""
    start, stop = 0, _STRETCH_CHARACTERS
    while stop < len(text):
        matches = findall(text, start, stop)
        yield start, matches[:-_UNSETTLED]
        rescan_chars = sum(map(len, matches[-_UNSETTLED:]))
        start = stop - rescan_chars
        stop = stop + max(_STRETCH_CHARACTERS, rescan_chars)
    yield start, findall(text, start)


def encode_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return the `keep` columns plus each document's `n_tokens` and `token_ids`. Null or empty text has no tokens.

    The ids are an array or, if `packed`, a buffer of little-endian 32-bit integers that training code can memory-map.
    `round_trip` adds `decoded`, the ids decoded back to bytes. Invalid UTF-8 is replaced with U+FFFD.
    """

    def encode(texts: list[bytes]) -> Iterator[Sequence | pa.Array]:
        ids = tokenizer.encode(texts)
        yield ids.value_lengths()
        yield _pack_token_ids(ids) if packed else ids
        if round_trip:
            yield tokenizer.decode(ids)

    fields_ddl = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * round_trip
    )
    return map_texts(docs, encode, fields_ddl, keep)


def decode_documents(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add `decoded` bytes from array or packed `token_ids`. Null input gives empty bytes; a null element gives null."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(
            ids
            if pa.types.is_nested(ids.type)
            else _unpack_token_ids(to_utf8_bytes(ids))
        )

    return encoded.withColumn("decoded", decode("token_ids"))


def _pack_token_ids(ids: pa.ListArray) -> list[bytes]:
    values = ids.values.to_numpy().astype("<u4")
    return [
        values[start:stop].tobytes()
        for start, stop in pairwise(ids.offsets.to_pylist())
    ]


def _unpack_token_ids(packed: Sequence[bytes | bytearray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(map(len, packed)) // 4,
        np.frombuffer(b"".join(packed), "<i4"),
    )


def _serialise_model_proto(tokens: Sequence[bytes]) -> bytes:
    """Serialise `tokens` as a sentencepiece `ModelProto`. Dict keys are field numbers in its public protobuf schema."""
    pieces = [
        _encode_proto_message(
            {
                1: token.decode("latin-1").translate(_TO_SYMBOLS).encode(),
                2: -float(rank),
            }
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_proto_message({1: b"<unk>", 3: _UNKNOWN_PIECE}))
    trainer_spec = _encode_proto_message({3: _BPE_MODEL, 4: len(pieces)})
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normaliser_spec = _encode_proto_message(
        {1: b"identity", 3: False, 4: False, 5: False}
    )
    return b"".join(
        _encode_proto_message({1: piece}) for piece in pieces
    ) + _encode_proto_message({2: trainer_spec, 3: normaliser_spec})


def _encode_proto_message(fields: dict[int, int | float | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields.items():
        match value:
            case int():
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            case float():
                encoded += _encode_varint(field_number << 3 | 5) + struct.pack(
                    "<f", value
                )
            case bytes():
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(value))
                    + value
                )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
