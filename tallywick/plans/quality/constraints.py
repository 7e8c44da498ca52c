"""Set-based validation of the constraints declared on the source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    aliased_columns,
    is_in,
    record,
    text,
    union_all,
)
from tallywick.functions.formats import (
    from_text,
    is_numeric,
    is_well_formed,
    to_message_json,
)
from tallywick.operators.skew import KeyFilter
from tallywick.schemas import Field, SourceTable
from tallywick.sources.scratch import materialize


def apply_defaults(df: DataFrame, table: SourceTable) -> DataFrame:
    """Fill nulls with each column's declared default. Supports both typed and raw string columns."""
    dtypes = dict(df.dtypes)
    return with_columns(
        df,
        **{
            field.name: f"coalesce({field.name}, CAST({field.default} AS {dtypes[field.name]}))"
            for field in table.fields
            if field.default
        },
    )


def violated_rule_expr(field: Field, *, mandatory: bool, as_text: bool) -> str:
    """Return a SQL expression that yields the first rule a column's value violates, or null.

    The rules are ``not_null``, ``enum``, ``length`` and, for UUIDs, ``format``. Raw strings that have
    not been cast yet can also violate ``format`` and ``precision``.
    """
    column = field.name
    cases = [(f"{column} IS NULL", "'not_null'" if mandatory else "string(NULL)")]
    if field.values:
        cases.append((f"NOT {is_in(column, field.values)}", "'enum'"))
    if field.length:
        cases.append((f"length({column}) > {field.length}", "'length'"))
    if field.kind == "uuid" or (as_text and field.kind != "string"):
        cases.append((f"NOT {is_well_formed(column, field)}", "'format'"))
    if as_text and field.sql_type != "string":
        cast_failure_rule = "'precision'" if is_numeric(field) else "'format'"
        cases.append(
            (f"try_cast({column} AS {field.sql_type}) IS NULL", cast_failure_rule)
        )
    return f"CASE {' '.join(f'WHEN {condition} THEN {rule}' for condition, rule in cases)} END"


def list_violations(df: DataFrame, key: str, rules: Mapping[str, str]) -> DataFrame:
    """Return one ``(key, column_name, rule)`` row per value whose ``violated_rule_expr`` is not null."""
    rule_structs = ", ".join(
        record(column_name=text(name), rule=rule) for name, rule in rules.items()
    )
    return df.selectExpr(key, f"inline(array({rule_structs}))").filter(
        "rule IS NOT NULL"
    )


def find_domain_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return the not-null, enum, length and UUID format violations in a typed table."""
    rules = {
        f.name: violated_rule_expr(f, mandatory=not f.nullable, as_text=False)
        for f in table.fields
    }
    return list_violations(df, table.key, rules)


def cast_to_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Cast string columns to the table's declared types; unparseable values become null."""
    cast_exprs = {
        f.name: from_text(f.name, f) for f in table.fields if f.sql_type != "string"
    }
    return with_columns(df, **cast_exprs)


def find_orphans(
    children: Mapping[SourceTable, DataFrame], parents: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Return one row per child row and non-null foreign key that has no match in its parent table.

    Only distinct foreign keys are anti-joined to the parents; child rows are then filtered by the missing keys.
    """

    def unpivot_foreign_keys(table: SourceTable, df: DataFrame) -> DataFrame:
        fk_columns = (field.name for field in table.fields if field.parent)
        fk_structs = ", ".join(
            record(column_name=text(name), missing_value=name) for name in fk_columns
        )
        child_exprs = (f"'{table.name}' AS child_table", f"{table.key} AS child_key")
        return df.selectExpr(*child_exprs, f"inline(array({fk_structs}))").filter(
            "missing_value IS NOT NULL"
        )

    fk_df = union_all(unpivot_foreign_keys(table, df) for table, df in children.items())
    pk_df = union_all(
        df.select(
            *aliased_columns(column_name=text(table.key), missing_value=table.key)
        )
        for table, df in parents.items()
    )
    missing_keys_df = materialize(
        fk_df.select(pk_df.columns).distinct().join(pk_df, pk_df.columns, "left_anti")
    )
    return KeyFilter(missing_keys_df).keep(fk_df, spread_by="child_key").distinct()


def find_duplicate_keys(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return the duplicate values in columns that should be unique.

    ``tables`` maps a table name to its DataFrame and the columns to check. ``row_count`` counts the
    rows with a given value and ``variant_count`` the distinct rows among them. Only the keys are
    shuffled in full; entire rows are compared only for duplicate keys.
    """
    group_keys = ["table_name", "column_name", "key_value"]

    def unpivot_keys(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        key_structs = ", ".join(
            record(table_name=text(name), column_name=text(column), key_value=column)
            for column in columns
        )
        return df.selectExpr(f"struct(*) AS {name}", f"inline(array({key_structs}))")

    keyed_df = union_all(
        unpivot_keys(name, *spec) for name, spec in tables.items()
    ).dropna(subset="key_value")
    duplicate_keys_df = materialize(
        keyed_df.groupBy(*group_keys).count().filter("count > 1").drop("count")
    )
    row_json = f"coalesce({', '.join(map(to_message_json, tables))})"
    duplicates_df = with_columns(
        KeyFilter(duplicate_keys_df).keep(keyed_df, spread_by=row_json),
        content=row_json,
    )
    variants_df = duplicates_df.groupBy(*group_keys, "content").count()
    return variants_df.groupBy(*group_keys).agg(
        *aliased_columns(row_count="sum(count)", variant_count="count(*)")
    )
