"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

The alphabet is the benchmark vocabulary and the patterns are its word n-grams. A cursor hashes the block of
words that ends its window and skips ahead according to a shift table. When the shift is zero, the block hash
selects a bucket of patterns, a prefix hash narrows it down, and a word-by-word comparison verifies
the match (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.llm.rows import ROW_KEY, drop_rows
from tallywick.llm.tasks import (
    Columns,
    to_list_array,
    map_texts,
    concat_ranges,
    normalized_text,
)
from tallywick.llm.words import split_words
from tallywick.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if benchmark n-grams of length ``window`` cover at least ``min_percent`` of its words.

    The benchmark is measured and split into chunks of about ``bytes_per_pass`` to limit the broadcast
    size. Each chunk requires one scan of the documents.
    """

    window: int = 13
    min_percent: int = 5
    bytes_per_pass: int = 8 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``n_words``, ``hit_words``, ``item_ids``, ``n_hit`` and ``contaminated`` for each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter than
    the window is treated as a single n-gram. ``hit_words`` lists the positions of words covered by any
    matching n-gram, and ``item_ids`` lists the matching items' ids as sorted strings.

    Null texts have no words, items with a null id still match, rows with the same id and text produce one
    result, and other columns are ignored. Empty input returns no rows. Only match results are shuffled.
    """
    return _compute_overlap(docs, benchmark, rule).select("row.doc_id", "*").drop("row")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Remove contaminated rows from ``docs``, preserving all columns."""
    return drop_rows(
        docs,
        materialize(
            _compute_overlap(docs, benchmark, rule).filter("contaminated").select("row")
        ),
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        *aliased_columns(item_id="string(item_id)"), normalized_text()
    ).distinct()
    n_chunks = max(
        1,
        math.ceil(
            (items.selectExpr("sum(octet_length(text))").first()[0] or 0)
            / rule.bytes_per_pass
        ),
    )

    def search_chunk(chunk_id: int) -> DataFrame:
        matcher = WindowMatcher(
            items.filter(f"pmod(xxhash64(*), {n_chunks}) = {chunk_id}").toArrow(),
            rule.window,
        )
        matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
        schema = "n_words long, hit_words array<int>, item_ids array<string>"
        return map_texts(
            docs.selectExpr(ROW_KEY, "text"),
            lambda batch: matcher_bc.value.search(batch),
            schema,
            ["row"],
        )

    merge_aggs = aliased_columns(
        n_words="max(n_words)",
        hit_words="sort_array(array_distinct(flatten(collect_set(hit_words))))",
        item_ids="sort_array(array_compact(array_distinct(flatten(collect_set(item_ids)))))",
    )
    overlaps = with_columns(
        union_all(map(search_chunk, range(n_chunks))).groupBy("row").agg(*merge_aggs),
        n_hit="bigint(size(hit_words))",
    )
    return with_columns(
        overlaps,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words",
    )


class WindowMatcher:
    """A Wu-Manber n-gram matcher built from a table of ``item_id`` and ``text``."""

    def __init__(self, items: pa.Table, window_size: int) -> None:
        words = split_words(items["text"].combine_chunks(), _SEPARATORS, lower=True)
        self._vocabulary = words.distinct
        self._item_ids = items["item_id"].combine_chunks()
        pattern_lengths = np.minimum(words.counts, window_size)
        # Shifts cannot exceed the shortest pattern length, so short items get separate tables.
        self._tables = []
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            item_indices = np.flatnonzero(pattern_lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], ngram_counts)
            self._tables.append(
                _ShiftTable(
                    words.codes, starts, np.repeat(item_indices, ngram_counts), length
                )
            )

    def search(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = split_words(texts, _SEPARATORS, lower=True)
        codes = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_hit = np.zeros(len(codes), bool)
        pair_batches = [np.empty(0, np.int64)]
        for table in self._tables:
            for starts, pattern_ids in table.occurrences(codes):
                text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                in_bounds = starts + table.length <= words.bounds[text_indices + 1]
                for offset in range(table.length):
                    is_hit[starts[in_bounds] + offset] = True
                pair_batches.append(
                    table.items_of(text_indices[in_bounds], pattern_ids[in_bounds])
                )
        hits = np.flatnonzero(is_hit)
        text_item_pairs = np.unique(np.concatenate(pair_batches))
        hit_offsets = np.searchsorted(hits, words.bounds)
        positions = (hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets))).astype(
            np.int32
        )
        item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1))
        item_ids = self._item_ids.take(text_item_pairs.astype(np.int32))
        return [
            words.counts,
            to_list_array(positions, hit_offsets),
            to_list_array(item_ids, item_offsets),
        ]


class _ShiftTable:
    """The shift table and hash buckets for distinct n-grams of one length, at offsets ``starts`` in ``codes``."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._codes = codes
        self._block = min(_BLOCK_WORDS, length)
        keys = self._bucket_keys(codes, starts)
        order = np.lexsort(
            [*(codes[starts + offset] for offset in range(length)), keys]
        )
        starts, self._items = starts[order], items[order].astype(np.int32)
        unique_indices = np.flatnonzero(
            np.append(True, ~self._equal(codes, starts[1:], starts[:-1]))
        )
        self._keys = keys[order][unique_indices]
        self._starts = starts[unique_indices].astype(np.int32)
        self._item_bounds = np.append(unique_indices, len(starts)).astype(np.int32)

        hash_bits = (8 * len(starts) + 1024).bit_length()
        self._spare_bits, max_shift = (
            np.uint64(64 - hash_bits),
            length - self._block + 1,
        )
        self._shifts = np.full(1 << hash_bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self._shifts[
                self._block_hashes(codes, self._starts + offset) >> self._spare_bits
            ] = (max_shift - 1 - offset)

    def occurrences(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start offsets and pattern ids for the matches in ``codes``."""
        starts = self._stops(codes)
        keys = self._bucket_keys(codes, starts)
        pattern_ids = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")
        while (pending := pattern_ids < bucket_ends).any():
            starts = starts[pending]
            pattern_ids = pattern_ids[pending]
            bucket_ends = bucket_ends[pending]
            is_match = self._equal(codes, starts, self._starts[pattern_ids])
            yield starts[is_match], pattern_ids[is_match]
            pattern_ids = np.where(is_match, bucket_ends, pattern_ids + 1)

    def items_of(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the distinct text-item pairs that share an n-gram, packed as ``text_index << 32 | item_index``."""
        matches = np.unique(text_indices << 32 | pattern_ids)
        pattern_ids = matches.astype(np.int32)
        item_starts = self._item_bounds[pattern_ids]
        counts = self._item_bounds[pattern_ids + 1] - item_starts
        return np.unique(
            np.repeat(matches >> 32 << 32, counts)
            | self._items[concat_ranges(item_starts, counts)]
        )

    def _stops(self, codes: np.ndarray) -> np.ndarray:
        """Return the window offsets with a zero shift. The scan is vectorized, with one cursor per segment."""
        n_windows = max(len(codes) - self.length + 1, 0)
        cursors = np.arange(0, n_windows, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_windows)
        candidates = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[
                self._block_hashes(codes, cursors + self.length - self._block)
                >> self._spare_bits
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _bucket_keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each n-gram's suffix hash into the high 32 bits and its prefix hash into the low 32 bits."""
        suffix_hashes = self._block_hashes(codes, starts + self.length - self._block)
        return suffix_hashes >> 32 << 32 | self._block_hashes(codes, starts) >> 32

    def _block_hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + codes[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return hashes

    def _equal(
        self, codes: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_equal &= codes[starts + offset] == self._codes[pattern_starts + offset]
        return is_equal
