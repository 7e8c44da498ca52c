"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder contains ``records/part-NNNNN.tfrecord`` and a Parquet table ``index``. Records use TFRecord
framing, with all values little-endian::

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

The payload layout is ``int64 doc_id | uint8 has_doc_id | uint8 bytes per id | ids``.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from copy import deepcopy
from functools import cached_property, partial
from itertools import batched, chain, groupby, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywick.llm.checksums import masked_crc32c
from tallywick.llm.tasks import (
    SLICE_BYTES,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    iter_balanced_ranges,
    to_list_array,
    map_batches,
    to_byte_buffer,
    iter_text_slices,
    normalized_text,
)
from tallywick.llm.words import WordCache, TokenizedTexts, split_words
from tallywick.sources.folder import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_PAYLOAD_OFFSET = _LENGTH.size + _CHECKSUM.size
_INDEX_SCHEMA = "doc_id long, shard int, offset long, n_bytes long, n_tokens long, tokens_before long"

_SPLIT_PUNCTUATION = b".,;:!?#$%&*"
# UTF-8 lead bytes of U+0300 to U+037F, which includes every mark that can combine with an ASCII letter.
_COMBINING_MARKS = (b"\xcc", b"\xcd")
_PROBE_TEXT = "Two WORDS, it's 42 cafés.\n\n  etc.; really?!"


class DamagedRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


class TextEncoder:
    """Encodes texts with a tokenizers library file, appending ``end_id`` to every document.

    ``by_word`` requires a tokenizer that ignores case, drops whitespace and splits letters from punctuation.
    Each distinct word is then encoded once, which is much faster and gives the same ids. Raises
    ``ValueError`` if word-level and full-text encoding differ on a probe text.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, *, by_word: bool = False
    ) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._end_id = end_id
        self._by_word = by_word
        self._memo = WordCache()
        if by_word:
            probe_encoder = deepcopy(self)
            ids, _ = probe_encoder.encode(pa.array([_PROBE_TEXT]))
            if (
                ids[:-1].tolist()
                != probe_encoder._tokenizer.encode(
                    _PROBE_TEXT, add_special_tokens=False
                ).ids
            ):
                raise ValueError("this tokenizer cannot encode word by word")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_type(self) -> str:
        return (
            "<u2"
            if max(self._end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in the narrowest dtype that fits the vocabulary, and each text's offsets."""
        text_offsets = np.arange(len(texts) + 1)
        if self._by_word:
            words = split_words(
                texts, lower=self._ignores_case_of(texts), stops=_SPLIT_PUNCTUATION
            )
            ids, token_offsets = self._memo.expand(words, self._encode_words)
        else:
            ids, token_offsets = self._memo.expand(
                TokenizedTexts.of(texts.cast(pa.binary()), text_offsets),
                self._encode_texts,
            )
        return (
            np.insert(ids, token_offsets[1:], self._end_id).astype(self._id_type),
            token_offsets + text_offsets,
        )

    def _ignores_case_of(self, texts: pa.Array) -> bool:
        """Return whether texts can safely be lowercased up front to reduce the number of distinct words.

        Two steps precede the tokenizer's own lowercasing: special tokens are matched case-sensitively, and
        a combining mark may compose with only one case of a letter.
        """
        lowercased = to_byte_buffer(texts)[0].tobytes().lower()
        special_tokens = (
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return not any(
            marker in lowercased for marker in (*special_tokens, *_COMBINING_MARKS)
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words. Those with only ASCII letters skip the normalizer and pre-tokenizer, which dominate runtime."""
        tokenize = self._tokenizer.model.tokenize
        fallback_encodings = iter(
            self._encode_texts([w for w in words if not w.isalpha()])
        )
        return [
            (
                array(
                    "i", [token.id for token in tokenize(w.lower().decode())]
                ).tobytes()
                if w.isalpha()
                else next(fallback_encodings)
            )
            for w in words
        ]

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = batched((text.decode() for text in texts), 256)
        return [
            array("i", encoding.ids).tobytes()
            for batch in batches
            for encoding in encode(list(batch))
        ]


def write_records(docs: DataFrame, folder: str, encoder: TextEncoder) -> None:
    """Encode every text and write one record per row, in ascending ``doc_id`` order, to a new folder.

    Null and empty texts encode to just the end id. Duplicate rows are all written; ties on ``doc_id`` are
    ordered by text, and null ids sort first. Shards are published atomically, and a retried task writes the
    same bytes to the same path. Spark commits the index only after all shards exist. Empty input produces
    an empty index.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    base_uri = Folder(docs.sparkSession, folder).uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        bytes_written = 0
        tokens_written = 0
        fs, path = _resolve_shard_path(base_uri, shard)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(temp_path) as stream:
            for doc_ids, texts in iter_text_slices(chain([first_batch], batches)):
                ids, token_offsets = broadcast_encoder.value.encode(texts)
                records = _serialize_records(doc_ids.to_pylist(), ids, token_offsets)
                stream.write(b"".join(records))
                byte_offsets = bytes_written + lengths_to_offsets(
                    [len(record) for record in records]
                )
                shards = np.full(len(records), shard)
                yield [
                    doc_ids,
                    shards,
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    np.diff(token_offsets),
                    tokens_written + token_offsets[:-1],
                ]
                bytes_written, tokens_written = (
                    byte_offsets[-1],
                    tokens_written + token_offsets[-1],
                )
        fs.move(temp_path, path)

    input_df = docs.select(F.col("doc_id").cast("long"), normalized_text())
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(sorted_df, write_shard, _INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``shard``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start`` for each record.

    ``start`` is the number of tokens in all preceding records. The running sum and broadcast use only one
    total per shard, and the shard count is at most the writer's number of shuffle partitions.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_starts = shard_totals.selectExpr(
        "shard", "sum(total) OVER (ORDER BY shard) - total AS shard_start"
    )
    with_starts = index.join(F.broadcast(shard_starts), "shard").withColumn(
        "start", F.expr("shard_start + tokens_before")
    )
    return with_starts.select(
        "doc_id", "shard", "offset", "n_bytes", "n_tokens", "start"
    )


def read_records(index: DataFrame, folder: str, *, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the given ``read_index`` rows, preserving their order.

    ``ids`` is an array, or a binary of little-endian 32-bit integers if ``packed``. Contiguous records in a
    shard are fetched in a single read. Corrupt records raise ``DamagedRecord``.
    """
    base_uri = Folder(index.sparkSession, folder).uri

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in iter_balanced_ranges(
                lengths_to_offsets(batch["n_bytes"].to_numpy()), SLICE_BYTES
            ):
                *location_columns, token_starts = batch.slice(
                    start, end - start
                ).columns
                doc_ids, sequences = zip(
                    *_deserialize_records(
                        _fetch_records(
                            base_uri, *(col.to_numpy() for col in location_columns)
                        )
                    )
                )
                ids = np.concatenate(sequences).astype("<i4")
                offsets = lengths_to_offsets(list(map(len, sequences)))
                yield [
                    list(doc_ids),
                    token_starts,
                    (
                        to_binary_array(ids, 4 * offsets)
                        if packed
                        else to_list_array(ids, offsets)
                    ),
                ]

    locations = index.select("shard", "offset", "n_bytes", "start")
    return map_batches(
        locations,
        read_batches,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a pseudorandom order determined by ``seed``. Only the index is shuffled."""
    return read_records(
        read_index(spark, folder).orderBy(F.xxhash64(F.lit(seed), "start"), "start"),
        folder,
    )


def _resolve_shard_path(base_uri: str, shard: int) -> tuple[FileSystem, str]:
    shard_uri = f"{base_uri}/records/part-{shard:05d}.tfrecord".replace(
        "s3a://", "s3://", 1
    )
    return FileSystem.from_uri(quote(shard_uri, safe=":/@"))


def _serialize_records(
    doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    payloads = [
        _HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids[start:end].tobytes()
        for doc_id, (start, end) in zip(doc_ids, pairwise(offsets.tolist()))
    ]
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(
        lengths, _compute_checksums(lengths), payloads, _compute_checksums(payloads)
    )
    return list(map(b"".join, parts))


def _deserialize_records(
    records: list[bytes],
) -> Iterator[tuple[int | None, np.ndarray]]:
    payloads = [record[_PAYLOAD_OFFSET : -_CHECKSUM.size] for record in records]
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    for record, payload, length, *checksums in zip(
        records, payloads, lengths, *map(_compute_checksums, (lengths, payloads))
    ):
        if not (
            record.startswith(length + checksums[0]) and record.endswith(checksums[1])
        ):
            raise DamagedRecord("a record does not match its length or its checksums")
        doc_id, has_doc_id, bytes_per_id = _HEADER.unpack_from(payload)
        yield doc_id if has_doc_id else None, np.frombuffer(
            payload, f"<u{bytes_per_id}", offset=_HEADER.size
        )


def _compute_checksums(messages: list[bytes]) -> list[bytes]:
    return list(map(_CHECKSUM.pack, masked_crc32c(messages).tolist()))


def _fetch_records(
    base_uri: str, shards: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    order = np.lexsort((offsets, shards))
    records = [b""] * len(shards)
    is_run_boundary = (np.diff(shards[order]) != 0) | (
        np.diff(offsets[order]) != sizes[order][:-1]
    )
    for shard, runs in groupby(
        np.split(order, np.flatnonzero(is_run_boundary) + 1),
        key=lambda run: shards[run[0]],
    ):
        fs, path = _resolve_shard_path(base_uri, shard)
        with fs.open_input_file(path) as file:
            for run in runs:
                record_offsets = lengths_to_offsets(sizes[run]).tolist()
                content = file.read_at(record_offsets[-1], offsets[run[0]])
                for record_index, (start, end) in zip(
                    run.tolist(), pairwise(record_offsets)
                ):
                    records[record_index] = content[start:end]
    return records
