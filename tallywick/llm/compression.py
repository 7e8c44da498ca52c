"""Sliding word windows and their compressed sizes under a zstandard dictionary."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallywick.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from tallywick.llm.words import TokenizedTexts, split_words

# Every word appears in two windows, and every n-gram of up to three words fits entirely within one.
WINDOW_WORDS, WINDOW_STEP = 4, 2

# Many dictionary segments share a prefix, so finding the longest match requires a high search depth.
ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "search_log": 5,
    "min_match": 6,
    "window_log": 18,
}
COMPRESSION_LEVEL = 6
# zstandard stores very short inputs uncompressed. Padding the window with zeros forces compression.
PADDING = bytes(24)
# The bytes at either end of a dictionary are not searched for matches.
MARGIN = b"-" * 16

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_DELIMITER = b"\xfd"
# Appended to each word so that even three-letter words reach the minimum match length.
_TERMINATOR = b" "
_SEGMENTS_PER_CALL = 8192
_COVER_PARAMETERS = {"k": 32, "d": 6, "f": 18, "split_point": 1.0, "steps": 1}
# The three initial repeat offsets, which end the entropy tables of a trained dictionary (RFC 8878).
_HEADER_END = struct.pack("<3I", 1, 4, 8)


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and tokenize them on ASCII whitespace and punctuation."""
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


@dataclass(frozen=True)
class TextSegments:
    """Word spans in a shared buffer. Segment ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def __len__(self) -> int:
        return len(self.owners)

    def __iter__(self) -> Iterator[bytes]:
        data = self.data
        return (
            data[start:end]
            for start, end in zip(memoryview(self.starts), memoryview(self.ends))
        )

    def take(self, indexer: np.ndarray | slice) -> TextSegments:
        """Select segments by boolean mask, slice or index array."""
        return TextSegments(
            self.data, self.starts[indexer], self.ends[indexer], self.owners[indexer]
        )

    def savings(self, dictionary: bytes) -> np.ndarray:
        """Return the bytes saved by compressing each segment with ``dictionary``, excluding frame and padding overhead."""
        zstd_dict = zstandard.ZstdCompressionDict(
            MARGIN + dictionary + MARGIN, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL, write_content_size=0, **ZSTD_PARAMETERS
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        sizes = self.ends - self.starts
        savings = (
            sizes
            + len(compressor.compress(_WORD_DELIMITER + PADDING))
            - len(_WORD_DELIMITER)
        )
        for start in range(0, len(self), _SEGMENTS_PER_CALL):
            batch = slice(start, start + _SEGMENTS_PER_CALL)
            padded_sizes = sizes[batch] + len(PADDING)
            segments = np.column_stack(
                [lengths_to_offsets(padded_sizes)[:-1], padded_sizes]
            ).tobytes()
            inputs = zstandard.BufferWithSegments(
                PADDING.join(self.take(batch)) + PADDING, segments
            )
            savings[batch] -= np.fromiter(
                map(len, compressor.multi_compress_to_buffer(inputs)),
                np.int64,
                len(padded_sizes),
            )
        return savings

    def train(self, max_bytes: int) -> bytes:
        """Train a dictionary and return its raw content, at most ``max_bytes`` long.

        Falls back to concatenating the distinct segments if there are too few to train on. The trainer splits
        samples at arbitrary offsets, so repeated segments missing from its output are appended in full.
        """
        samples = list(self)
        try:
            content = (
                zstandard.train_dictionary(max_bytes, samples, **_COVER_PARAMETERS)
                .as_bytes()
                .split(_HEADER_END, 1)[-1]
            )
        except zstandard.ZstdError:
            content = b"".join(dict.fromkeys(samples))
        missing_samples = [
            sample
            for sample, count in Counter(samples).most_common()
            if count > 1 and sample not in content
        ]
        return b"".join([content, *reversed(missing_samples)])[-max_bytes:]


class FilteredText:
    """Text encoded for compression: words are delimited, and each byte is replaced by its word's prefix sum.

    The encoding is lossless, but lets a match start only at a word boundary. Without it, common suffixes
    and syllables would outweigh the few informative bytes.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                words.distinct.cast(pa.binary()), _TERMINATOR, b""
            )
        )
        prefix_sums = np.cumsum(data, dtype=np.uint8)
        prefix_sums -= np.repeat((prefix_sums - data)[offsets[:-1]], np.diff(offsets))
        delimited_words = to_binary_array(
            np.insert(prefix_sums, offsets[:-1], _WORD_DELIMITER[0]),
            offsets + np.arange(len(offsets)),
        )
        data, self._offsets = to_byte_buffer(delimited_words.take(words.codes))
        self._data = data.tobytes() + _WORD_DELIMITER
        self._bounds = words.bounds

    def between(self, starts: np.ndarray, ends: np.ndarray) -> TextSegments:
        """Return a segment for each ``[start, end)`` word range, including the delimiters on both sides."""
        text_indices = np.searchsorted(self._bounds, starts, side="right") - 1
        return TextSegments(
            self._data,
            self._offsets[starts],
            self._offsets[ends] + len(_WORD_DELIMITER),
            text_indices,
        )

    def windows(self) -> TextSegments:
        """Return the sliding windows of every text. Windows are truncated at text boundaries."""
        word_counts = np.diff(self._bounds)
        overlap = WINDOW_WORDS - WINDOW_STEP
        window_counts = np.where(
            word_counts > 0, (word_counts + WINDOW_WORDS - 1) // WINDOW_STEP, 0
        )
        text_starts = np.repeat(self._bounds[:-1], window_counts)
        text_ends = np.repeat(self._bounds[1:], window_counts)
        window_starts = (
            text_starts
            - overlap
            + WINDOW_STEP * concat_ranges(np.zeros_like(window_counts), window_counts)
        )
        return self.between(
            np.maximum(window_starts, text_starts),
            np.minimum(window_starts + WINDOW_WORDS, text_ends),
        )
