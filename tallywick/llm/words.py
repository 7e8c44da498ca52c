"""Tokenize batches of text into words and run expensive computations once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywick.llm.tasks import to_binary_array, lengths_to_offsets, to_byte_buffer

WHITESPACE = b" \t\n\v\f\r"
# Spark regex that matches the same words as splitting on WHITESPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "result": pa.binary()})


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build an instance from a flat, ordered array of words and per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array,
    separators: bytes = WHITESPACE,
    *,
    lower: bool = False,
    stops: bytes = b"",
) -> TokenizedTexts:
    """Split texts into words on ASCII ``separators``, lowercasing A-Z if ``lower`` is set.

    A byte in ``stops`` starts a new word when it follows a letter in a-z.
    """
    data, offsets = to_byte_buffer(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = ~_byte_mask(content, separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    if stops:
        stop_indices = np.flatnonzero(_byte_mask(content, stops))
        prev_bytes = np.frombuffer(content, np.uint8)[stop_indices - 1]
        continues_word[
            stop_indices[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        ] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = to_binary_array(
        content.translate(None, separators), lengths_to_offsets(ends - starts + 1)
    )
    return TokenizedTexts.of(words, np.searchsorted(starts, offsets))


def _byte_mask(content: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


class WordCache:
    """Maps words to sequences of 32-bit integers, caching up to ``max_bytes`` of words and results.

    When stored in a broadcast object, the cache is shared by all tasks that a Python worker runs for a job.
    """

    def __init__(self, max_bytes: int = 48 << 20) -> None:
        self._known: list[pa.RecordBatch] = []
        self._max_bytes = max_bytes

    def expand(
        self, words: TokenizedTexts, compute: Callable[[list[bytes]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated integers for all words in order, and each text's offsets into them.

        ``compute`` is called with the cache misses and returns the packed integers for each word.
        """
        vocabulary = words.distinct.cast(pa.binary())
        cache = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        vocab_indices = pc.index_in(cache["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(vocabulary)) == 0
        )
        new_words = vocabulary.take(miss_indices)
        new_entries = pa.record_batch(
            [new_words, pa.array(compute(new_words.to_pylist()), pa.binary())],
            schema=_CACHE_SCHEMA,
        )
        self._remember(new_entries)

        results = pa.concat_arrays(
            [
                *cache["result"].filter(vocab_indices.is_valid()).chunks,
                new_entries["result"],
            ]
        )
        result_indices = np.empty(len(vocabulary), np.int32)
        result_indices[np.append(hit_indices, miss_indices)] = np.arange(
            len(vocabulary)
        )
        data, offsets = to_byte_buffer(results.take(result_indices[words.codes]))
        return data.view(np.int32), offsets[words.bounds] // 4

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Add entries to the cache, evicting the newest first because frequent words tend to appear early."""
        if 0 < new_entries.nbytes <= self._max_bytes // 4:
            while (
                sum(batch.nbytes for batch in self._known) + new_entries.nbytes
                > self._max_bytes
            ):
                self._known.pop()
            if self._known and self._known[-1].nbytes < self._max_bytes // 64:
                new_entries = pa.concat_batches([self._known.pop(), new_entries])
            self._known.append(new_entries)
