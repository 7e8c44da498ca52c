"""An interpretable quality classifier built from a small set of rules over text features.

Shallow trees are trained on the features, the path to each node becomes a candidate rule, and a lasso
selects among the rules (Friedman and Popescu, "Predictive learning via rule ensembles", 2008). The
result compiles to a single column expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.expressions import with_columns, aliased_columns
from tallywick.llm.tasks import normalized_text
from tallywick.llm.words import WORD_PATTERN


def _character_ratio(characters: str) -> str:
    return f"1 - length(regexp_replace(text, r'[{characters}]+', '')) / n_chars"


TEXT_FEATURES = {
    "n_words": "size(words)",
    "mean_word_length": "length(array_join(words, '')) / nullif(size(words), 0)",
    "distinct_word_share": "size(array_distinct(words)) / nullif(size(words), 0)",
    "distinct_pair_share": "size(array_distinct(pairs)) / nullif(size(words), 0)",
    "words_per_line": "size(words) / size(lines)",
    "distinct_line_share": "size(array_distinct(lines)) / size(lines)",
    "capital_share": _character_ratio(r"\p{Lu}"),
    "digit_share": _character_ratio("0-9"),
    "symbol_share": _character_ratio("#*$%&|<>{}=_~^"),
    "stop_share": _character_ratio(".,;:"),
    "exclamation_share": _character_ratio("!?"),
}

_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_COORDINATE_DESCENT_PASSES = 150
_DAMPING = 1e-6

# A rule is a conjunction of conditions such as ("symbol_share", ">", 0.1).
Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the columns of ``compute_text_features``."""
        terms = [
            f"if({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f}",
                *(f"{w:+.2f} if {_rule_to_sql(rule)}" for rule, w in rules),
            ]
        )


def compute_text_features(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and the ``TEXT_FEATURES`` of each full text. Ratios with a zero denominator are 0."""
    tokenized_df = with_columns(
        docs.select(key, normalized_text()),
        words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
        lines=r"split(text, '\n')",
        n_chars="nullif(length(text), 0)",
    )
    tokenized_df = with_columns(
        tokenized_df,
        pairs="zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b))",
    )
    return tokenized_df.select(
        key,
        *aliased_columns(
            **{
                name: f"coalesce(double({sql}), 0)"
                for name, sql in TEXT_FEATURES.items()
            }
        ),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` between 0 and 1 for each input row.

    Null text is scored as empty, identical texts get the same score, and other columns are ignored. Does not
    shuffle or compute features that no rule uses. Empty input returns no rows.
    """
    return compute_text_features(docs).select(
        "doc_id", model.probability().alias("score")
    )


def train_rule_ensemble(
    sample_df: DataFrame,
    *,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to a bounded sample from ``sample_training_data``. A higher ``penalty`` keeps fewer rules.

    Examples are deduplicated. With fewer than two classes, the model predicts the smoothed proportion of label 1.
    """
    examples = (
        compute_text_features(sample_df, key="label")
        .distinct()
        .toPandas()
        .sort_values([*TEXT_FEATURES, "label"])
    )
    labels = examples["label"].to_numpy()
    rules = (
        _generate_rules(sample_df.sparkSession, examples, trees, depth, seed)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), {}
        )
    condition_masks = (
        [(examples[name] > threshold) == (op == ">") for name, op, threshold in rule]
        for rule in rules
    )
    intercept, *weights = _fit_lasso(
        np.column_stack([np.all(masks, axis=0) for masks in condition_masks]),
        labels,
        penalty,
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _generate_rules(
    spark: SparkSession, examples: pd.DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Train a random forest and extract candidate rules from its paths, shortest first.

    Sampling depends on partitioning and row order, so a single sorted partition gives the same rules on any cluster.
    """
    features = array_to_vector(F.array(*TEXT_FEATURES)).alias("features")
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    model = forest.fit(
        spark.createDataFrame(examples).coalesce(1).select("label", features)
    )
    return sorted(
        set(_parse_tree_paths(model.toDebugString)), key=lambda rule: (len(rule), rule)
    )


def _fit_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit L1-regularized logistic regression by coordinate descent. Return the intercept and one weight per column.

    Duplicate rows are merged into sample weights. Shorter rules come first, so are preferred to equivalent longer ones.
    """
    rows, counts = np.unique(
        np.column_stack([labels, np.ones_like(labels), rule_matrix]),
        axis=0,
        return_counts=True,
    )
    (labels, *columns), sample_weights = rows.T, counts / counts.sum()
    rows_by_column = list(map(np.flatnonzero, columns))
    weights = np.zeros(len(columns))
    margins = np.zeros(len(rows))
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for j, active_rows in enumerate(rows_by_column):
            probabilities = 1 / (1 + np.exp(-margins[active_rows]))
            curvature = (
                sample_weights[active_rows] @ (probabilities * (1 - probabilities))
                + _DAMPING
            )
            linear_term = curvature * weights[j] - sample_weights[active_rows] @ (
                probabilities - labels[active_rows]
            )
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalty * (j > 0), 0)
                / curvature
            )
            step = min(max(target_weight - weights[j], -1), 1)
            weights[j] += step
            margins[active_rows] += step
    return weights.tolist()


def _parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield a rule for the path to each node in a forest's debug string. Tighter thresholds replace looser ones."""
    feature_names, path = list(TEXT_FEATURES), {}
    for indent, feature_index, op, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = (feature_names[int(feature_index)], op), float(threshold)
        yield tuple(
            sorted(
                (*feature_op, bound)
                for feature_op, bound in dict(path.values()).items()
            )
        )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(f"{name} {op} {threshold!r}D" for name, op, threshold in rule)
