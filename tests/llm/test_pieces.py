from __future__ import annotations

import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from headsign.llm import queries
from headsign.llm.piece_model import PieceModel
from headsign.llm.pieces import decode_pieces, encode_pieces
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_document_texts,
    table,
)

FRAGMENTS = [
    *"ab  \n\t▁é😀ﬁ㍿Ａ①¨\u3000\u200b\x01\x00ｶﾞ가",
    "e\u0301",
    "\u1100\u1161",
    "ﷺ",
    "<ﬁ>",
]
FUZZ_TEXTS = [
    "".join(random.Random(n).choices(FRAGMENTS, k=n % 9)) for n in range(1500)
]


def field(field_number: int, payload: bytes) -> bytes:
    size, varint_bytes = len(payload), []
    while size >= 0x80:
        size, varint_bytes = size >> 7, [*varint_bytes, size & 0x7F | 0x80]
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def serialize_piece(text: str, score: float, kind: int = 1) -> bytes:
    score_and_kind = b"\x15" + struct.pack("<f", score) + bytes([24, kind])
    return field(1, field(1, text.encode()) + score_and_kind)


def with_nfkc(
    model: bytes, dummy_space: bool = True, remove_spaces: bool = True
) -> bytes:
    """Return the model with its character map replaced by SentencePiece's built-in NFKC map."""
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    return model + field(3, spec + bytes([24, dummy_space, 32, remove_spaces, 40, 1]))


@pytest.fixture(scope="module")
def supplied():
    return Path(queries.tokenizer_file(queries.PIECE_MODEL)).read_bytes()


# A synthetic unigram model with a user-defined symbol and without byte pieces.
TINY_MODEL = (
    serialize_piece("<unk>", 0, 2)
    + serialize_piece("<ﬁ>", 0, 4)
    + b"".join(serialize_piece(x, -2) for x in ("▁", "a", "▁ab"))
)


@pytest.mark.parametrize(
    "suffix", [b"", field(2, b"\xc0\x01\x01")], ids=["prefix", "suffix"]
)
@pytest.mark.parametrize("dummy_space", [False, True])
@pytest.mark.parametrize("remove_spaces", [False, True])
def test_normalization_and_offsets_match_sentencepiece(
    suffix, dummy_space, remove_spaces
):
    serialized = with_nfkc(TINY_MODEL + suffix, dummy_space, remove_spaces)
    model = PieceModel.parse(serialized)
    processor = SentencePieceProcessor(model_proto=serialized)
    for text in map(str.encode, FUZZ_TEXTS):
        normalized, offsets = model.normalize(text)
        expected, expected_offsets = processor.normalize(text, with_offsets=True)
        assert normalized == expected, text
        assert not normalized or offsets.tolist() == expected_offsets, text


@pytest.mark.parametrize(
    "kind", ["supplied", "with a character map", "with unknown pieces"]
)
def test_ids_spans_and_decoding_match_sentencepiece(spark, supplied, kind):
    serialized = TINY_MODEL if "unknown" in kind else supplied
    serialized = serialized if kind == "supplied" else with_nfkc(serialized)
    processor = SentencePieceProcessor(model_proto=serialized)
    expected = []
    texts = [
        *EDGE_CASE_TEXTS,
        *FUZZ_TEXTS[:300],
        "<s> </s> <0x41>",
        generate_text(1, 150_000),
    ]
    rows = [*enumerate(texts), (None, "a"), (0, "b"), (0, "b")]
    for doc_id, text in rows:
        encoding = processor.encode_as_offset_mapping((text or "").encode())
        spans = [[span[side] for span in encoding["offsets"]] for side in (0, 1)]
        expected.append(
            (doc_id, encoding["ids"], *spans, processor.decode(encoding["ids"]))
        )
    encoded_df = encode_pieces(
        documents(spark, rows), PieceModel.parse(serialized), round_trip=True
    )
    assert_same_rows(collect_sorted_rows(encoded_df), expected)


def test_encode_decode_round_trip(spark, supplied):
    model = PieceModel.parse(supplied)
    rows = [(1, "  Grüße,\n😀 𝒳 "), (2, "")]
    docs = documents(spark, rows)
    assert collect_sorted_rows(decode_pieces(encode_pieces(docs, model), model)) == rows
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).isEmpty()
    nulls_df = table(
        spark, [(None, None), (1, [None])], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(nulls_df, model)) == [(None, ""), (1, "")]


def test_query_on_sample_documents(spark, folders, supplied):
    processor = SentencePieceProcessor(model_proto=supplied)
    expected = []
    for doc_id, text in read_document_texts(folders["sample"]).items():
        ids = processor.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(processor.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert (
        collect_sorted_rows(queries.piece_digests(spark, folders["sample"])) == expected
    )
