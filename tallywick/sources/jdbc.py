"""Read a source table over JDBC in parallel, partitioned by primary key range.

Requires the database's JDBC driver on Spark's classpath.
"""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.expressions import aliased_columns
from tallywick.schemas import SourceTable

CONNECTIONS_SETTING = "spark.tallywick.jdbc.connections"
_DEFAULT_CONNECTIONS = "16"


def build_key_range_predicates(key: str, num_partitions: int) -> list[str]:
    """Return SQL predicates that split the full UUID space into ``num_partitions`` disjoint ranges."""
    bounds = [
        f"'{uuid.UUID(int=(i << 128) // num_partitions)}'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [f"{key} < {bounds[0]}", *inner_ranges, f"{key} >= {bounds[-1]}"]


def cast_to_declared_types(df: DataFrame, table: SourceTable) -> DataFrame:
    """Cast JDBC columns to the table's declared types. Array columns are parsed from JSON strings."""
    cast_exprs = {
        field.name: (
            f"from_json({field.name}, '{field.kind}')"
            if field.kind.startswith("array")
            else f"CAST({field.name} AS {field.sql_type})"
        )
        for field in table.fields
    }
    return df.select(*aliased_columns(**cast_exprs))


def read_table(spark: SparkSession, url: str, table: SourceTable) -> DataFrame:
    """Read a table from a JDBC URL using parallel connections."""
    num_connections = int(spark.conf.get(CONNECTIONS_SETTING, _DEFAULT_CONNECTIONS))
    df = spark.read.jdbc(
        url,
        table.name,
        predicates=build_key_range_predicates(table.key, num_connections),
    )
    return cast_to_declared_types(df, table)
