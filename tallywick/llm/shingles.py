"""Word shingle sets for batches of texts, with their fingerprints, MinHash signatures and parity bitmaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tallywick.llm.tasks import lengths_to_offsets, iter_balanced_ranges
from tallywick.llm.words import split_words

PARITY_LONGS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a batch of 32-bit hashes stays in the CPU cache across all permutations.
_SHINGLES_PER_BATCH = 1 << 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as sorted 64-bit hashes, after lowercasing A-Z.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(texts, lower=True)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes ^= padded[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 29
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _deduplicate(shingle_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_fingerprints(shingle_sets: list[np.ndarray]) -> list[bytes | None]:
    """Return a 128-bit fingerprint for each shingle set, or None for an empty set."""
    return [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]


def compute_minhashes(
    shingle_sets: list[np.ndarray], n_hashes: int, first_seed: int = 0
) -> np.ndarray:
    """Return ``n_hashes`` 16-bit MinHash values per set. The match rate of two sets estimates Jaccard similarity."""
    multipliers = np.array(
        [
            xxhash.xxh32_intdigest(b"", first_seed + seed) | 1
            for seed in range(n_hashes)
        ],
        np.uint32,
    )
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    offsets = lengths_to_offsets(list(map(len, padded_sets)))
    minhashes = np.empty((n_hashes, len(shingle_sets)), np.uint32)
    for start, end in iter_balanced_ranges(offsets, _SHINGLES_PER_BATCH):
        values = np.concatenate(padded_sets[start:end]).astype(np.uint32)
        set_starts = offsets[start:end] - offsets[start]
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted),
                set_starts,
                out=row[start:end],
            )
    return np.ascontiguousarray(minhashes.T * _HASH_MULTIPLIER >> 48, np.uint16)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash bucket, set if the bucket holds an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    n_buckets = 64 * PARITY_LONGS
    return np.packbits(
        np.bincount((shingles % n_buckets).astype(int), minlength=n_buckets) & 1
    ).view(np.int64)


def are_similar(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int, min_percent: int
) -> list[bool]:
    """Return whether the exact Jaccard similarity of each pair's shingle sets is at least ``min_percent``."""
    encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
    shingle_sets = compute_shingle_sets(encoded.dictionary, shingle_size)
    results = []
    for left, right in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
        union_size = len(
            _deduplicate(np.concatenate([shingle_sets[left], shingle_sets[right]]))
        )
        results.append(
            100 * (len(shingle_sets[left]) + len(shingle_sets[right]) - union_size)
            >= min_percent * union_size
        )
    return results


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_indices) if duplicate_indices.size else values
