"""Find the spans that distinguish positive from negative texts, using only document-level labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywick.llm.words import TokenizedTexts

# A stem or n-gram is discriminative if most texts containing it are positive and the association is significant.
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 64)
_PHRASE_WORDS = (2, 3)
_MIN_PURITY = 0.8
_MAX_P_VALUE = 1e-5
# Distinct words with the same stem count separately, capped so that no single text can make a stem significant.
_MAX_VOTES_PER_TEXT = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ContrastiveTermIndex:
    """Index of which labelled texts contain each word, and each n-gram that recurs in the positive texts."""

    def __init__(self, words: TokenizedTexts, is_positive: np.ndarray) -> None:
        self._words, self._marked = words, is_positive
        self._owners = np.repeat(
            np.arange(len(is_positive), dtype=np.int32), words.counts
        )
        self._holders, self._codes = _count_distinct_pairs(self._owners, words.codes)[
            :2
        ]
        self._phrases = {n: self._recurring(n) for n in _PHRASE_WORDS}

    def telling_runs(self, text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of discriminative spans in the positive texts selected by ``text_mask``.

        Statistics use only the selected texts. An n-gram is skipped if any of its words is already flagged.
        """
        is_positive = self._marked[self._holders[text_mask[self._holders]]]
        positive_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
        is_flagged = self._telling_words(text_mask, positive_rate)[self._words.codes]
        for n, (starts, ngram_ids) in self._phrases.items():
            word_positions = starts[:, None] + np.arange(n)
            is_candidate = text_mask[self._owners[starts]] & ~is_flagged[
                word_positions
            ].any(axis=1)
            text_indices, pair_ngram_ids, _ = _count_distinct_pairs(
                self._owners[starts[is_candidate]], ngram_ids[is_candidate]
            )
            class_counts = (
                np.bincount(
                    pair_ngram_ids[self._marked[text_indices] == label],
                    minlength=len(starts),
                )
                for label in (True, False)
            )
            is_flagged[
                word_positions[
                    is_candidate
                    & _is_discriminative(*class_counts, positive_rate)[ngram_ids]
                ]
            ] = True

        is_flagged &= (text_mask & self._marked)[self._owners]
        continues_span = np.zeros(len(is_flagged) + 1, bool)
        continues_span[1:-1] = is_flagged[1:] & is_flagged[:-1]
        continues_span[self._words.bounds] = False
        return (
            np.flatnonzero(is_flagged & ~continues_span[:-1]),
            np.flatnonzero(is_flagged & ~continues_span[1:]) + 1,
        )

    def _telling_words(self, text_mask: np.ndarray, positive_rate: float) -> np.ndarray:
        vocab = self._words.distinct
        pair_mask = text_mask[self._holders]
        text_indices = self._holders[pair_mask]
        word_ids = self._codes[pair_mask]
        word_lengths = pc.binary_length(vocab).to_numpy()
        is_flagged = np.zeros(len(vocab), bool)
        is_positive = self._marked[text_indices]
        for stem_length in _STEM_BYTES:
            stem_ids = 2 * pc.binary_slice(
                vocab, 0, stem_length
            ).dictionary_encode().indices.to_numpy() + (word_lengths > stem_length)
            _, positive_stem_ids, variant_counts = _count_distinct_pairs(
                text_indices[is_positive], stem_ids[word_ids[is_positive]]
            )
            positive_counts = np.bincount(
                positive_stem_ids,
                np.minimum(variant_counts, _MAX_VOTES_PER_TEXT),
                minlength=2 * len(stem_ids),
            )
            negative_counts = np.bincount(
                stem_ids[word_ids[~is_positive]], minlength=2 * len(stem_ids)
            )
            is_flagged |= _is_discriminative(
                positive_counts, negative_counts, positive_rate
            )[stem_ids]
        return is_flagged

    def _recurring(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ID of every occurrence of an n-gram seen at least twice in positive texts."""
        num_ngrams = max(len(self._owners) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(n):
            hashes += self._words.codes[offset : offset + num_ngrams].astype(np.uint32)
            hashes *= _HASH_MULTIPLIER
        is_within_text = self._owners[:num_ngrams] == self._owners[n - 1 :]
        positive_hashes, counts = np.unique(
            hashes[is_within_text & self._marked[self._owners[:num_ngrams]]],
            return_counts=True,
        )
        ngram_ids = (
            pc.index_in(pa.array(hashes), pa.array(positive_hashes[counts > 1]))
            .fill_null(-1)
            .to_numpy()
        )
        starts = np.flatnonzero(is_within_text & (ngram_ids >= 0))
        return starts, ngram_ids[starts]


def _count_distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts


def _is_discriminative(
    positive_counts: np.ndarray, negative_counts: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Apply the purity threshold and a likelihood-ratio test against the share of all words in positive texts."""
    total = np.maximum(positive_counts + negative_counts, 1)
    classes = ((positive_counts, positive_rate), (negative_counts, 1 - positive_rate))
    log_likelihood_ratio = sum(
        counts * np.log(np.maximum(counts, 1) / (expected_rate * total))
        for counts, expected_rate in classes
    )
    return (positive_counts >= _MIN_PURITY * total) & (
        log_likelihood_ratio >= -np.log(_MAX_P_VALUE)
    )
