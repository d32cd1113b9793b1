import base64
import hashlib
import os
import random
import struct
import sys
from itertools import batched
from pathlib import Path

import pytest
import regex
import tiktoken

from feedmart.llm import byte_pairs, queries
from feedmart.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairTokenizer,
    decode_documents,
    encode_documents,
)
from tests.builders import create_dataframe, rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    edge_case_documents,
)


def load_reference_encoder(path: Path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("stretch", [1, 5, 4096])
@pytest.mark.parametrize(
    "vocabulary", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, stretch, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_STRETCH_CHARACTERS", stretch)
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_PRE_TOKENS", 100)
    path = Path(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(3)
    tokenizer = BytePairTokenizer.from_rank_file(str(path))
    reference_encode = load_reference_encoder(path)
    fragments = [
        *"aae  \n\n\t\r\0\x1c\x85\xa0 ▁07½'!é́ß中ሰ💊�Ā",
        "'ll",
        "'S",
        " the",
        "<unk>",
        "<|endoftext|>",
        "====",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1_000)
        ]
        ids = tokenizer.encode([text.encode() for text in texts])
        assert ids.to_pylist() == list(map(reference_encode, texts))
        assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tokenization_matches_tiktoken_for_all_assigned_code_points():
    reference_encode = load_reference_encoder(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        " ".join(f"a{char}'s {char}1" for char in chars)
        for chars in batched(assigned_chars, 16)
    ]
    actual = (
        queries.load_tokenizer().encode([text.encode() for text in texts]).to_pylist()
    )
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference_encode(text)
    ] == []


def test_invalid_utf8_is_read_as_replacement_characters():
    # Synthetic test bytes, deliberately corrupted.
    tokenizer = queries.load_tokenizer()
    invalid_utf8 = b"\xff\xc3 cut \xe0\xa2" + "\u088f's".encode()
    assert tokenizer.encode([invalid_utf8]) == tokenizer.encode(
        [invalid_utf8.decode(errors="replace").encode()]
    )


def test_round_trip_digests_for_edge_case_rows(spark, tmp_path):
    edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    reference_encode = load_reference_encoder(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = reference_encode(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(
        queries.token_round_trip(spark, str(tmp_path))
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("packed", [False, True])
def test_encoded_documents_decode_in_separate_step(spark, packed):
    tokenizer = queries.load_tokenizer()
    encoded = encode_documents(
        edge_case_documents(spark), tokenizer, keep=("text", "n_tokens"), packed=packed
    )
    assert encoded.columns == ["text", "n_tokens", "token_ids"]
    decoded = rows(decode_documents(encoded, tokenizer), "text", "decoded")
    assert len(decoded) == len(EDGE_CASE_ROWS) and all(
        (text or "").encode() == decoded_bytes for text, decoded_bytes in decoded
    )


def test_empty_tables_and_null_ids(spark):
    tokenizer = queries.load_tokenizer()
    assert rows(encode_documents(documents(spark, []), tokenizer)) == []
    decoded = decode_documents(
        create_dataframe(spark, "token_ids array<int>", [(None,), ([0, None],)]),
        tokenizer,
    )
    assert rows(decoded, "decoded") == [(b"",), (None,)]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairTokenizer([b"a", b"b", b"ab"])
