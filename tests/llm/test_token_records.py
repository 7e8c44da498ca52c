"""Tests that binary records store token IDs in order and that corruption is detected."""

from __future__ import annotations

import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallywick.llm.checksums import crc32c
from tallywick.llm.inputs import resolve_tokenizer_path
from tallywick.llm.token_records import (
    TextEncoder,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from tallywick.llm.words import WordCache, split_words
from tests.llm.support import (
    EDGE_CASE_TEXT_STRATEGY,
    create_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_edge_case_rows,
)


def bitwise_crc32c(message: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (register & 1) * 0x82F63B78
    return register ^ 0xFFFFFFFF


def compute_masked_crc(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_encoder(by_word: bool = True) -> TextEncoder:
    return TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=by_word
    )


def test_crc32c_matches_bitwise_reference():
    messages = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 8, 123, 124, 125, 128, 1000, 5000)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_per_word_encoding_matches_full_text_encoding(library):
    encoder = make_encoder()

    @settings(max_examples=300, deadline=None, database=None)
    @given(EDGE_CASE_TEXT_STRATEGY)
    def check(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == library(text)

    check()


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(max_bytes=200)
    for text in ("", *(f"a {'b' * (n % 23)} a {'c' * n}" for n in range(60))):
        lengths, _ = cache.expand(
            split_words(pa.array([text])),
            lambda misses: [struct.pack("i", len(w)) for w in misses],
        )
        assert lengths.tolist() == [len(word) for word in text.split()]


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, library, by_word):
    output_dir = str(tmp_path / "with space")
    write_records(make_edge_case_documents(spark), output_dir, make_encoder(by_word))

    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (-1 if row[0] is None else row[0], row[1] or ""),
    )
    sequences = [library(text) for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, sequences)
    ]
    assert to_sorted_tuples(
        read_records(read_index(spark, output_dir), output_dir)
    ) == to_sorted_tuples(expected)


def test_files_are_readable_without_index_or_in_shuffled_order(
    spark, tmp_path, library
):
    texts = {n: f"text number {n}" for n in range(60)}
    write_records(
        create_df(spark, reversed(texts.items())), str(tmp_path), make_encoder()
    )

    content = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "records").iterdir())
    )
    records = []
    while content:
        end = 12 + struct.unpack_from("<Q", content)[0]
        payload = content[12:end]
        assert (content[8:12], content[end : end + 4]) == (
            compute_masked_crc(content[:8]),
            compute_masked_crc(payload),
        )
        records.append(
            (
                struct.unpack_from("<q", payload)[0],
                memoryview(payload[10:]).cast("H").tolist(),
            )
        )
        content = content[end + 4 :]
    assert records == [(n, library(text)) for n, text in texts.items()]

    shuffled, same_seed_rows, other_seed_rows = (
        [
            (row.doc_id, row.ids)
            for row in read_shuffled(spark, str(tmp_path), seed).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert (
        records != shuffled == same_seed_rows != other_seed_rows
        and sorted(shuffled) == records
    )


@pytest.mark.parametrize("place", [0, 9, 23, -1])
def test_detects_corrupted_byte(spark, tmp_path, place):
    write_records(create_df(spark, [(1, "some text")]), str(tmp_path), make_encoder())
    (shard,) = (tmp_path / "records").iterdir()
    # Intentionally corrupt the shard by flipping one bit.
    content = bytearray(shard.read_bytes())
    content[place] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="DamagedRecord"):
        read_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    write_records(create_df(spark, []), str(tmp_path), make_encoder())
    assert read_shuffled(spark, str(tmp_path), seed=0).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_records(create_df(spark, [(1, "text")]), str(tmp_path), make_encoder())


def test_per_word_encoding_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2, by_word=True)


@pytest.mark.parametrize(
    "text",
    [
        "a <|ENDOFTEXT|> b",
        "The,<|StartOfText|>END <|endoftext|>",
        "J\u030c W\u030a, So",
    ],
)
def test_per_word_encoding_preserves_case_where_tokenizer_is_case_sensitive(text):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    ids, _ = TextEncoder(path, end_id=2, by_word=True).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        2,
    ]
