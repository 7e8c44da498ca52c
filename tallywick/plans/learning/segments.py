"""Behavioural segmentation: k-means over transaction count, outflow, inflow and card usage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.config import CARD_CHANNELS
from tallywick.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    aliased_columns,
    is_in,
    record,
    text,
)
from tallywick.plans.learning.training import SEED, training_rows
from tallywick.sources.table import TableLayout, Table

BEHAVIOUR_FEATURES = {
    "log_count": "log1p(count(*))",
    "log_out": "log1p(sum(greatest(-amount_cents, 0)) / 100)",
    "log_in": "log1p(sum(greatest(amount_cents, 0)) / 100)",
    "card_share": f"count_if({is_in('channel', CARD_CHANNELS)}) / count(*)",
}

CLUSTER_LAYOUT = TableLayout("cluster", "cluster")

_MAX_ATTEMPTS = 5

# Floating-point sums vary slightly with task order; rounding keeps the results reproducible.
_ROUNDING_DIGITS = 10


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centroids in standardised feature space (zero mean, unit population variance)."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @property
    def scaled(self) -> list[str]:
        """SQL expressions for the standardised features. Zero-variance features map to 0."""
        return [
            f"(({name} - {mean}D) / {stddev}D)" if stddev else "0D"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as ``cluster``, and the Euclidean ``distance`` to it."""
        squared_distances = ", ".join(
            " + ".join(
                f"pow({value} - {coord}D, 2)"
                for value, coord in zip(self.scaled, centroid)
            )
            for centroid in self.centres
        )
        return with_columns_no_pushdown(
            with_columns(df, _squares=f"array({squared_distances})"),
            cluster="int(array_position(_squares, array_min(_squares))) - 1",
            distance="sqrt(array_min(_squares))",
        ).drop("_squares")

    def save(self, table: Table) -> None:
        """Write one row per cluster and feature, with the scaling parameters and centroid coordinate."""
        structs_sql = ", ".join(
            record(
                cluster=str(index),
                feature=text(name),
                mean=f"{mean}D",
                std=f"{stddev}D",
                centre=f"{coord}D",
            )
            for index, centroid in enumerate(self.centres)
            for name, mean, stddev, coord in zip(
                self.features, self.means, self.deviations, centroid
            )
        )
        table.overwrite(table.spark.sql(f"SELECT inline(array({structs_sql}))"))

    @classmethod
    def load(cls, table: Table, features: Sequence[str]) -> ClusterModel:
        """Load a model from a table written by ``save``."""
        rows = {(row.cluster, row.feature): row for row in table.read().collect()}
        clusters = [
            [rows[index, name] for name in features]
            for index in range(len(rows) // len(features))
        ]
        means, stddevs = (
            [row[column] for row in clusters[0]] for column in ("mean", "std")
        )
        return cls(
            features,
            means,
            stddevs,
            [[row.centre for row in cluster_rows] for cluster_rows in clusters],
        )


def build_behaviour_features(facts: DataFrame) -> DataFrame:
    """Compute the unscaled ``BEHAVIOUR_FEATURES`` for each customer with at least one transaction."""
    return facts.groupBy("customer_id").agg(*aliased_columns(**BEHAVIOUR_FEATURES))


def fit_clusters(
    df: DataFrame, key: str, features: Sequence[str], num_clusters: int
) -> ClusterModel:
    """Standardise the features and fit k-means, retrying with a new seed if any cluster is empty."""

    def agg_expr(agg_func: str) -> str:
        return f"array({', '.join(f'nvl(round({agg_func}({name}), {_ROUNDING_DIGITS}), 0)' for name in features)})"

    distinct_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(features)})))"
    )
    with training_rows(df.select(key, *features), key) as train_df:
        means, stddevs, num_distinct = train_df.selectExpr(
            agg_expr("avg"), agg_expr("stddev_pop"), distinct_expr
        ).first()
        scaled_exprs = ClusterModel(features, means, stddevs).scaled
        vectors = train_df.select(
            array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})")).alias(
                "features"
            )
        )

        best_centroids = [[0.0] * len(features)]
        for attempt in range(_MAX_ATTEMPTS):
            if len(best_centroids) >= min(num_clusters, num_distinct):
                break
            model = KMeans(
                k=num_clusters, seed=SEED + attempt, initSteps=2 + attempt, maxIter=200
            ).fit(vectors)
            clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
            best_centroids = max(
                best_centroids,
                [
                    centroid.round(_ROUNDING_DIGITS).tolist()
                    for centroid, size in clusters
                    if size
                ],
                key=len,
            )
    return ClusterModel(features, means, stddevs, sorted(best_centroids))
