"""Score toxicity by compression distance: how much a toxic dictionary improves compression over a non-toxic one.

Texts are split into overlapping four-word windows, and a zstandard dictionary is trained for each class.
Toxic documents are mostly non-toxic text, so the toxic dictionary is trained on their discriminative spans.
The non-toxic dictionary is trained on hard negatives: the non-toxic windows most similar to those spans.

A window's *saving* is the size reduction from the toxic dictionary. If it is positive, the window is also
compressed with the non-toxic dictionary alone and with both, and the difference is its *gain*. A document is
scored by logistic regression on the windows that meet each of two calibrated (saving, gain) thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.compression import FilteredText, TextSegments, split_lowercase_words
from tallywick.llm.contrast import ContrastiveTermIndex
from tallywick.llm.tasks import Columns, filter_texts, map_batches, map_texts
from tallywick.llm.words import WORD_PATTERN

_TOXIC_BYTES, _ORDINARY_BYTES = 32 << 10, 64 << 10
# Hard negative mining for the non-toxic dictionary: how many evenly spaced windows to search, and how many to keep.
_SEARCHED_WINDOWS, _LOOK_ALIKES = 200_000, 4000
_NUM_FOLDS = 4
_THRESHOLDS = tuple(product((*range(1, 11), 12, 14, 17), range(7)))
_CHOSEN_THRESHOLDS = 2
_MODEL_SCHEMA = (
    "toxic binary, ordinary binary, thresholds array<array<int>>, weights array<double>"
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Trained zstandard dictionaries for the toxic and non-toxic (``ordinary``) classes."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic_spans: TextSegments, negatives: TextSegments
    ) -> CompressionDictionaries:
        """Train the dictionaries on abusive spans from toxic texts and windows from non-toxic texts."""
        toxic_dict = toxic_spans.train(_TOXIC_BYTES)
        candidates = negatives.take(
            np.linspace(
                0, len(negatives) - 1, min(len(negatives), _SEARCHED_WINDOWS), dtype=int
            )
        )
        savings = candidates.savings(toxic_dict)
        top_indices = np.argsort(savings, kind="stable")[-_LOOK_ALIKES:]
        return cls(
            toxic_dict,
            candidates.take(top_indices[savings[top_indices] > 0]).train(
                _ORDINARY_BYTES
            ),
        )

    def compare(self, windows: TextSegments) -> np.ndarray:
        """Return a 3 x N array of text index, saving and gain for the windows with a positive saving."""
        savings = windows.savings(self.toxic)
        compressible = windows.take(savings > 0)
        # Subtract the no-dictionary baseline so that repetition within a window does not count.
        savings = savings[savings > 0] - compressible.savings(b"")
        candidates = compressible.take(savings > 0)
        # Matches are searched from the end of a dictionary. Padding keeps non-toxic match offsets the same in both.
        combined_dict = self.ordinary + self.toxic
        baseline_dict = self.ordinary + b"-" * len(self.toxic)
        return np.array(
            [
                candidates.owners,
                savings[savings > 0],
                candidates.savings(combined_dict) - candidates.savings(baseline_dict),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, (saving, gain) thresholds for flagging windows, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    thresholds: tuple[tuple[int, int], ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
        """Fit the model, calibrating thresholds and weights on folds held out from dictionary training."""
        words = split_lowercase_words(texts)
        filtered_text = FilteredText(words)
        term_index = ContrastiveTermIndex(words, is_toxic)
        windows = filtered_text.windows()

        def train_dictionaries(train_mask: np.ndarray) -> CompressionDictionaries:
            negatives = windows.take((train_mask & ~is_toxic)[windows.owners])
            return CompressionDictionaries.train(
                filtered_text.between(*term_index.telling_runs(train_mask)), negatives
            )

        window_counts = np.bincount(windows.owners, minlength=len(is_toxic))
        fold_ids = np.arange(len(is_toxic)) % _NUM_FOLDS
        holdout_masks = (fold_ids == fold for fold in range(_NUM_FOLDS))
        window_stats = np.hstack(
            [
                train_dictionaries(~mask).compare(windows.take(mask[windows.owners]))
                for mask in holdout_masks
            ]
        )
        candidates = {
            pair: _count_flagged_windows(window_stats, [pair], len(is_toxic))
            for pair in _THRESHOLDS
        }
        selected = {}
        for _ in range(_CHOSEN_THRESHOLDS):
            fits = {
                pair: _fit_logistic(
                    _build_features(window_counts, [*selected.values(), n]), is_toxic
                )
                for pair, n in candidates.items()
            }
            best_pair = min(fits, key=lambda pair: fits[pair][0])
            selected[best_pair] = candidates.pop(best_pair)
        return cls(
            train_dictionaries(np.ones(len(is_toxic), bool)),
            tuple(selected),
            tuple(fits[best_pair][1].tolist()),
        )

    def assess(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's score, window count, and count of windows that meet either threshold."""
        windows = FilteredText(split_lowercase_words(texts)).windows()
        window_counts = np.bincount(windows.owners, minlength=len(texts))
        window_stats = self.dictionaries.compare(windows)
        features = _build_features(
            window_counts,
            [
                _count_flagged_windows(window_stats, [pair], len(texts))
                for pair in self.thresholds
            ],
        )
        return [
            _sigmoid(features @ self.weights),
            window_counts,
            _count_flagged_windows(window_stats, self.thresholds, len(texts)),
        ]


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each input row, returning the ``keep`` columns, ``score``, ``n_windows`` and ``n_flagged``.

    All windows are evaluated, without a shuffle. Null and empty texts have no windows and score the same as
    a text with no flagged windows. Identical texts get identical scores, and empty input returns no rows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    output_schema = "score double, n_windows long, n_flagged long"
    return map_texts(
        docs_df, lambda texts: broadcast_model.value.assess(texts), output_schema, keep
    )


def drop_toxic(docs_df: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs_df`` that score below ``threshold``, preserving all columns."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return filter_texts(
        docs_df, lambda texts: broadcast_model.value.assess(texts)[0] < threshold
    )


def train_toxicity(sample_df: DataFrame, max_bytes: int = 24 << 20) -> ToxicityModel:
    """Fit a model on up to ``max_bytes`` of untruncated texts from a bounded ``sample_training_data`` result.

    Texts larger than 5% of that limit are skipped. Without toxic examples, every score is below 0.5.
    Fitting needs many times the input size in memory, and the process retains much of it afterwards. It therefore
    runs on an executor, where later tasks can reuse that memory, and only the model is collected to the driver.
    """
    cumulative_df = _deduplicate_sample(
        sample_df.filter(f"octet_length(text) <= {max_bytes // 20}")
    ).selectExpr(
        "text",
        "label",
        "sum(octet_length(text)) OVER (ORDER BY xxhash64(text), label) AS bytes_so_far",
    )
    train_df = cumulative_df.filter(f"bytes_so_far <= {max_bytes}").select(
        "text", "label"
    )
    sorted_df = train_df.coalesce(1).sortWithinPartitions(F.xxhash64("text"), "label")
    if not (
        model_rows := map_batches(
            sorted_df, _fit_model_from_batches, _MODEL_SCHEMA
        ).collect()
    ):
        return ToxicityModel.fit(pa.array([], pa.string()), np.zeros(0, bool))
    toxic_dict, non_toxic_dict, thresholds, weights = model_rows[0]
    return ToxicityModel(
        CompressionDictionaries(bytes(toxic_dict), bytes(non_toxic_dict)),
        tuple(map(tuple, thresholds)),
        tuple(weights),
    )


def _fit_model_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Fit a model on all batches and yield it as a single row. Yield nothing for empty input."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    model = ToxicityModel.fit(
        table["text"].combine_chunks(), table["label"].to_numpy() == 1
    )
    yield [
        [model.dictionaries.toxic],
        [model.dictionaries.ordinary],
        [model.thresholds],
        [model.weights],
    ]


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label using word-bigram MinHashes, so they are not overweighted in training."""
    bigram_hashes = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b, {}))"
    )
    df = sample_df.selectExpr(
        "text", "label", f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words"
    )
    df = df.selectExpr(
        "text",
        "label",
        *(
            f"array_min({bigram_hashes.format(seed)}) AS least_{seed}"
            for seed in range(3)
        ),
    )
    for seed in range(3):
        row_number = f"row_number() OVER (PARTITION BY label, least_{seed} ORDER BY xxhash64(text))"
        df = (
            df.selectExpr("*", f"{row_number} AS place")
            .filter("place = 1")
            .drop("place")
        )
    return df


def _count_flagged_windows(
    window_stats: np.ndarray, thresholds: Sequence[tuple[int, int]], num_texts: int
) -> np.ndarray:
    """Count the windows in each text that meet at least one threshold."""
    text_indices, savings, gains = window_stats
    is_flagged = np.any(
        [
            (savings >= min_saving) & (gains >= min_gain)
            for min_saving, min_gain in thresholds
        ],
        axis=0,
    )
    return np.bincount(text_indices[is_flagged], minlength=num_texts)


def _build_features(
    window_counts: np.ndarray, flagged_counts: Sequence[np.ndarray]
) -> np.ndarray:
    densities = [50 * counts / (window_counts + 25) for counts in flagged_counts]
    return np.column_stack(
        [np.ones(len(window_counts)), *map(np.log1p, [*flagged_counts, *densities])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with Newton's method and return the loss and weights.

    One synthetic negative example with no flagged windows is added to stabilize the fit.
    """
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, False)
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    logits = features @ weights
    return (
        np.logaddexp(0, np.where(labels, -logits, logits)).sum()
        + l2_penalty / 2 * weights @ weights,
        weights,
    )
