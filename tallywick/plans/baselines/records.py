"""Encode and decode published baseline records, one nested document per customer.

A message is ``{"key", "as_of", "value"}`` with the record as its value. Each record embeds all of the
customer's counterpart profiles, with no limit on their number.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.functions.dates import epoch_millis, to_micros
from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    empty_dataframe,
    record,
)
from tallywick.functions.money import to_cents, to_money
from tallywick.operators.ranking import latest_per_key
from tallywick.plans.baselines.snapshot import Baselines, BaselineTables
from tallywick.plans.baselines.windows import (
    MONTH_COLUMNS,
    WEEK_COLUMNS,
    with_window_moments,
)

MESSAGE_VERSION_EXPR = "as_of, bigint(value.computedAt)"

_MONEY_TYPE = "decimal(20,2)"
_COUNTERPART_RANK = record(fewer="-p.paymentCount12m", token="p.counterpartToken")

# (published name, source column, data type) for each profile field. Money columns hold cents and are
# published in currency units; dates are published as epoch milliseconds, with 0 for null.
_PROFILE_FIELDS = (
    ("counterpartToken", "counterpart", "string"),
    ("direction", "direction", "string"),
    ("paymentCount12m", "payment_count", "bigint"),
    ("sumAmount12m", "amount_sum_cents", _MONEY_TYPE),
    ("avgAmount12m", "amount_avg_cents", _MONEY_TYPE),
    ("stdDev12m", "amount_std_cents", _MONEY_TYPE),
    ("lastAmount", "last_amount_cents", _MONEY_TYPE),
    ("minAmount12m", "amount_min_cents", _MONEY_TYPE),
    ("maxAmount12m", "amount_max_cents", _MONEY_TYPE),
    ("avgIntervalDays", "interval_days", "decimal(4,1)"),
    ("isRecurring", "is_recurring", "boolean"),
    ("isSubscription", "is_subscription", "boolean"),
    ("expectedNextDate", "expected_next", "date"),
    ("lastDate", "last_seen", "date"),
    ("firstSeenDate", "first_seen", "date"),
    ("monthsActive", "months_active", "int"),
    ("merchantCategory", "merchant_category", "string"),
    ("channel", "channel", "string"),
    ("lastUpdateTs", "computed_at", "bigint"),
)

_FieldSpecs = tuple[tuple[str, str | list[str], str], ...]


def _struct_type_ddl(fields: _FieldSpecs) -> str:
    field_ddls = (
        f"{name}: {'bigint' if data_type == 'date' else data_type}"
        for name, _, data_type in fields
    )
    return f"struct<{', '.join(field_ddls)}>"


def _build_window_fields(window: str) -> _FieldSpecs:
    return (
        (f"{window}SumAmt", f"{window}_sum_cents", _MONEY_TYPE),
        (f"{window}Count", f"{window}_count", "bigint"),
        (f"{window}AvgAmt", f"{window}_avg_cents", _MONEY_TYPE),
        (f"{window}MaxAmt", f"{window}_max_cents", _MONEY_TYPE),
        (f"{window}MinAmt", f"{window}_min_cents", _MONEY_TYPE),
        (f"{window}StdDev", f"{window}_std_cents", _MONEY_TYPE),
    )


# Field specs for the top-level record. A list of columns is published as an array, oldest bucket first.
_RECORD_FIELDS: _FieldSpecs = (
    ("customerId", "customer_id", "string"),
    ("computedAt", "computed_at", "string"),
    ("isColdStart", "is_cold_start", "int"),
    *_build_window_fields("w30"),
    ("w30WeeklySums", WEEK_COLUMNS, f"array<{_MONEY_TYPE}>"),
    ("w30WeeklySlope", "weekly_slope_cents", _MONEY_TYPE),
    *_build_window_fields("w90"),
    ("w90MonthlySums", MONTH_COLUMNS[3:], f"array<{_MONEY_TYPE}>"),
    ("w90MonthlySlope", "w90_slope_cents", _MONEY_TYPE),
    ("w180SumAmt", "w180_sum_cents", _MONEY_TYPE),
    ("w180Count", "w180_count", "bigint"),
    ("w180MonthlySums", MONTH_COLUMNS, f"array<{_MONEY_TYPE}>"),
    ("w180MonthlySlope", "w180_slope_cents", _MONEY_TYPE),
    *_build_window_fields("w365"),
    ("merchantCatAmounts30d", "category_amount_30d", f"map<string, {_MONEY_TYPE}>"),
    ("merchantCatCounts30d", "category_count_30d", "map<string, bigint>"),
    ("merchantCatAvgAmounts90d", "category_avg_90d", f"map<string, {_MONEY_TYPE}>"),
    ("channelCounts30d", "channel_count_30d", "map<string, bigint>"),
    ("estimatedMonthlyIncome", "income_cents", _MONEY_TYPE),
    ("distinctCounterparts30d", "distinct_counterparts", "bigint"),
    (
        "counterparts",
        "counterparts",
        f"map<string, {_struct_type_ddl(_PROFILE_FIELDS)}>",
    ),
)

MESSAGE_SCHEMA = f"key string, as_of date, value {_struct_type_ddl(_RECORD_FIELDS)}"

# (filter predicate, value expression) for each map field built from the breakdown rows.
BASELINE_MAPS = {
    "category_amount_30d": (
        "dimension = 'category' AND count_30d > 0",
        to_money("amount_30d_cents"),
    ),
    "category_count_30d": ("dimension = 'category' AND count_30d > 0", "count_30d"),
    "category_avg_90d": ("dimension = 'category'", to_money("avg_90d_cents")),
    "channel_count_30d": ("dimension = 'channel' AND count_30d > 0", "count_30d"),
}


def build_baseline_messages(baselines: Baselines, computed_at: datetime) -> DataFrame:
    """Build messages from newly computed baselines, each with an ``is_sound`` validity flag.

    A record is invalid if the counterpart rollup contains more of the customer's recent transactions
    than the daily rollup, which can happen while a write has been committed to only one of the two.
    """
    millis_literal = f"{to_micros(computed_at) // 1000}L"
    customers_df = (
        with_window_moments(baselines.customers)
        .join(_build_nested_maps(baselines.breakdown), "customer_id", "left")
        .join(
            _build_nested_profiles(
                with_columns(baselines.profiles, computed_at=millis_literal)
            ),
            "customer_id",
            "left",
        )
        .fillna({"named_counterparts": 0, "named_transactions": 0})
    )
    records_df = with_columns(
        customers_df,
        computed_at=f"string({millis_literal})",
        distinct_counterparts="named_counterparts + int(w30_count > named_transactions)",
        **{
            name: f"coalesce({name}, map())"
            for name in (*BASELINE_MAPS, "counterparts")
        },
    )
    return records_df.selectExpr(
        "customer_id AS key",
        "as_of",
        f"{_encode_fields(_RECORD_FIELDS)} AS value",
        "w30_count >= named_transactions AS is_sound",
    )


def create_empty_messages(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the baseline message schema."""
    return empty_dataframe(spark, StructType.fromDDL(MESSAGE_SCHEMA))


def build_short_messages(
    stats_df: DataFrame, metric_columns: Collection[str]
) -> DataFrame:
    """Build messages with only the given metrics, using the standard field names so any record reader accepts them."""
    selected_columns = ["customer_id", "computed_at", *metric_columns]
    value_expr = _encode_fields(
        tuple(field for field in _RECORD_FIELDS if field[1] in selected_columns)
    )
    return stats_df.selectExpr("customer_id AS key", "as_of", f"{value_expr} AS value")


def get_latest_messages(log_df: DataFrame) -> DataFrame:
    """Return the latest message per customer in a log, matching what the cache would store."""
    return latest_per_key(
        log_df.select("key", "as_of", "value"), ["key"], MESSAGE_VERSION_EXPR
    )


def get_latest_metrics(log_df: DataFrame, metric_columns: Collection[str]) -> DataFrame:
    """Return each customer's latest metrics and ``top_token``, the counterpart with the most payments.

    Ties go to the smallest token. Unrequested metrics are pruned before the shuffle.
    """
    ranks_expr = f"transform(map_values(value.counterparts), p -> {_COUNTERPART_RANK})"
    annotated_df = with_columns(
        log_df,
        top_token=f"array_min({ranks_expr}).token",
        version=f"struct({MESSAGE_VERSION_EXPR})",
    )
    extra_columns = ["top_token", "version"]
    projected_df = extract_published_metrics(annotated_df, extra_columns).select(
        "customer_id", *metric_columns, *extra_columns
    )
    return latest_per_key(projected_df, ["customer_id"], "version").drop("version")


def extract_published_metrics(
    messages_df: DataFrame, extra_columns: Collection[str] = ()
) -> DataFrame:
    """Flatten each message's record into columns, replacing the nested profiles with ``profile_count``."""
    field_names = messages_df.schema["value"].dataType.names
    column_exprs = _decode_fields(
        "value", tuple(field for field in _RECORD_FIELDS if field[0] in field_names)
    )
    if profiles_expr := column_exprs.pop("counterparts", None):
        column_exprs["profile_count"] = f"cardinality({profiles_expr})"
    return messages_df.select("as_of", *extra_columns, *aliased_columns(**column_exprs))


def extract_published_profiles(messages_df: DataFrame) -> DataFrame:
    """Explode the nested counterpart profiles into one row per profile."""
    exploded_df = messages_df.selectExpr(
        "key AS customer_id", "explode(map_values(value.counterparts))"
    )
    return exploded_df.select(
        "customer_id", *aliased_columns(**_decode_fields("col", _PROFILE_FIELDS))
    )


def extract_baseline_tables(messages_df: DataFrame) -> BaselineTables:
    """Flatten messages into the lookup tables used for scoring. Expects one message per customer."""
    customers_df = extract_published_metrics(messages_df)
    averages_df = customers_df.selectExpr(
        "customer_id", "explode(category_avg_90d) AS (entry, average)"
    )
    breakdown_df = with_columns(
        averages_df, dimension="'category'", avg_90d_cents=to_cents("average")
    )
    return BaselineTables(
        customers_df, breakdown_df, extract_published_profiles(messages_df)
    )


def _build_nested_maps(breakdown_df: DataFrame) -> DataFrame:
    map_exprs = {
        name: f"map_from_entries(sort_array(collect_list(if({predicate}, struct(entry, {value_expr}), NULL))))"
        for name, (predicate, value_expr) in BASELINE_MAPS.items()
    }
    return breakdown_df.groupBy("customer_id").agg(*aliased_columns(**map_exprs))


def _build_nested_profiles(profiles_df: DataFrame) -> DataFrame:
    entries_expr = f"sort_array(collect_list(struct(counterpart, {_encode_fields(_PROFILE_FIELDS)})))"
    return profiles_df.groupBy("customer_id").agg(
        *aliased_columns(
            counterparts=f"map_from_entries({entries_expr})",
            named_counterparts="count_if(count_30d > 0)",
            named_transactions="sum(count_30d)",
        )
    )


def _encode_fields(fields: _FieldSpecs) -> str:
    def encode_field(column: str | list[str], data_type: str) -> str:
        if isinstance(column, list):
            return f"array({', '.join(map(to_money, column))})"
        return {_MONEY_TYPE: to_money, "date": epoch_millis}.get(data_type, str)(column)

    return record(
        **{name: encode_field(column, data_type) for name, column, data_type in fields}
    )


def _decode_fields(struct_column: str, fields: _FieldSpecs) -> dict[str, str]:
    column_exprs = {}
    for name, column, data_type in fields:
        value_expr = f"{struct_column}.{name}"
        if isinstance(column, list):
            column_exprs |= {
                bucket: to_cents(f"{value_expr}[{i}]")
                for i, bucket in enumerate(column)
            }
        elif data_type == "date":
            column_exprs[column] = (
                f"date_from_unix_date(int(nullif({value_expr}, 0) div 86400000))"
            )
        else:
            column_exprs[column] = (
                to_cents(value_expr) if data_type == _MONEY_TYPE else value_expr
            )
    return column_exprs
