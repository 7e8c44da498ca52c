"""Tests that shortest-path encoding matches the sentencepiece library and round-trips through decoding."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tallywick.llm.inputs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tallywick.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXT_STRATEGY,
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def build_unigram_model(byte_fallback: bool = True) -> bytes:
    """Build a serialized model with synthetic pieces and scores, and a normalizer that collapses spaces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    normal_pieces = [
        *"▁astrevlmd",
        "▁a",
        "▁the",
        "the",
        "ing",
        "st",
        "re",
        "ll",
        "as",
        "▁s",
        "est",
        "hei",
    ]
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, -rng.uniform(2, 9), 1) for text in normal_pieces]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(path, kind):
    model = Path(path).read_bytes() if kind == "bpe" else build_unigram_model()
    codec = SentencePieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=200, deadline=None, database=None)
    @given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [
            reference.decode(reference.encode(text)) for text in texts
        ]

    check()


def test_edge_case_rows_round_trip(spark, path):
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_pieces(make_edge_case_documents(spark), path)
    expected = [
        (doc_id, reference.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert to_sorted_tuples(decode_pieces(encoded_df, path)) == to_sorted_tuples(
        (n, text or "") for n, text in make_edge_case_rows()
    )
    assert decode_pieces(encode_pieces(create_df(spark, []), path), path).isEmpty()


def test_literal_whitespace_marker_is_reported_as_lossy(spark, path):
    assert (
        encode_pieces(create_df(spark, [(1, "a▁b")]), path).first().round_trips is False
    )


def test_decodes_null_control_and_invalid_ids(spark, path):
    hello_ids = SentencePieceProcessor(model_file=path).encode("hello")
    rows = [
        (0, None),
        (1, []),
        (2, [1, *hello_ids, 2]),
        (3, [None, 99_999]),
        (4, [3 + 0xFF]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, rows, "doc_id long, ids array<int>"), path
    )
    assert [text for _, text in to_sorted_tuples(decoded_df)] == [
        "",
        "",
        "hello",
        " ⁇  ⁇ ",
        "�",
    ]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        SentencePieceCodec(build_unigram_model(byte_fallback=False))
