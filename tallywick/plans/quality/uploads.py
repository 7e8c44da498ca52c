"""Validation of uploaded transactions against the constraints the source database enforces on insert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.dates import month_key_sql, utc_day
from tallywick.functions.expressions import with_columns, aliased_columns, union_all
from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import exclude_existing_keys
from tallywick.plans.quality.constraints import (
    apply_defaults,
    violated_rule_expr,
    list_violations,
    find_orphans,
    cast_to_schema,
)
from tallywick.schemas import TRANSACTIONS, TXN_UPLOADS, SourceTable
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.table import TableLayout, Table


def _build_validation_rules() -> dict[str, str]:
    """Build each column's validation expression. The id and columns with a default may be omitted."""
    return {
        field.name: violated_rule_expr(
            field,
            mandatory=not (
                field.nullable or field.default or field.name == TRANSACTIONS.key
            ),
            as_text=True,
        )
        for field in TRANSACTIONS.fields
    }


def find_upload_violations(uploads_df: DataFrame) -> DataFrame:
    """Return one row per uploaded row and column that violates a rule."""
    return list_violations(uploads_df, "upload_id", _build_validation_rules())


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Apply defaults to uploaded rows, add an ``is_valid`` flag and cast them to the transaction schema.

    A missing id is derived from a hash of the row and its upload id, so task retries and repeated
    loads assign the same one.
    """
    hash_expr = f"sha2(to_json(struct({', '.join(TXN_UPLOADS.columns)})), 256)"
    uuid_regex_args = "'^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', '$1-$2-8$3-8$4-$5'"
    validated_df = with_columns(
        apply_defaults(uploads_df, TRANSACTIONS),
        is_valid=f"coalesce({', '.join(_build_validation_rules().values())}) IS NULL",
        transaction_id=f"coalesce(transaction_id, regexp_replace({hash_expr}, {uuid_regex_args}))",
    )
    return cast_to_schema(validated_df, TRANSACTIONS)


def classify_uploads(
    parsed_df: DataFrame,
    parents: Mapping[SourceTable, DataFrame],
    existing_df: DataFrame,
    loaded_df: DataFrame | None = None,
) -> DataFrame:
    """Add an ``outcome`` column to ``parse_uploads`` output: invalid, orphan, duplicate or accepted.

    ``existing_df`` holds the ids already in the transaction table. ``loaded_df`` holds the rows
    accepted by earlier loads; they keep their ids and stay accepted.
    """
    valid_df = parsed_df.filter("is_valid")
    orphans_df = find_orphans({TXN_UPLOADS: valid_df}, parents).selectExpr(
        "child_key AS upload_id"
    )

    candidate_dfs = [
        with_columns(valid_df.join(orphans_df, "upload_id", "left_anti"), is_new="true")
    ]
    if loaded_df is not None:
        candidate_dfs.append(with_columns(loaded_df, is_new="false"))
    deduplicated_df = (
        union_all(
            df.select("transaction_id", "upload_id", "is_new") for df in candidate_dfs
        )
        .groupBy("transaction_id")
        .agg(*aliased_columns(upload_id="min(struct(is_new, upload_id)).upload_id"))
    )
    accepted_df = exclude_existing_keys(
        deduplicated_df, existing_df, ["transaction_id"]
    )
    outcomes_df = union_all(
        [
            with_columns(orphans_df.distinct(), verdict="'orphan'"),
            accepted_df.selectExpr("upload_id", "'accepted' AS verdict"),
        ]
    )
    joined_df = parsed_df.join(outcomes_df, "upload_id", "left")
    outcome_expr = "if(is_valid, coalesce(verdict, 'duplicate'), 'invalid')"
    return with_columns(joined_df, outcome=outcome_expr).drop("is_valid", "verdict")


class UploadStore:
    """Stores accepted uploads as typed transactions, and the ids and outcomes of rejected uploads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        monthly_layout = TableLayout(
            "month", month_key_sql(utc_day("transaction_date")), ["transaction_id"]
        )
        self._spark = spark
        self._accepted = Table(spark, f"{folder}/uploaded_transactions", monthly_layout)
        self._rejected = Table(
            spark, f"{folder}/rejected_uploads", TableLayout("outcome", "outcome")
        )

    def load(
        self,
        uploads_df: DataFrame,
        parents: Mapping[SourceTable, DataFrame],
        existing_df: DataFrame,
    ) -> None:
        """Validate and store uploaded rows. Previously rejected rows are revalidated if resubmitted."""
        loaded_df = self._accepted.read() if self._accepted.exists() else None
        with temporary_folder(self._spark) as scratch:
            parsed_df = materialize(parse_uploads(uploads_df), scratch)
            classified_df = materialize(
                classify_uploads(parsed_df, parents, existing_df, loaded_df), scratch
            )
            accepted_df = classified_df.filter("outcome = 'accepted'").drop("outcome")
            rejected_df = classified_df.filter("outcome != 'accepted'").select(
                "upload_id", "outcome"
            )
            if loaded_df is not None:
                accepted_df = accepted_df.join(loaded_df, "upload_id", "left_anti")
            if self._rejected.exists():
                rejected_df = rejected_df.unionByName(
                    self._rejected.read().join(classified_df, "upload_id", "left_anti")
                )
            writes = [
                lambda: self._accepted.append(accepted_df),
                lambda: self._rejected.overwrite(rejected_df),
            ]
            run_concurrently(self._spark, writes)

    def outcomes(self) -> DataFrame:
        """Return every upload processed so far with its outcome and, if it was accepted, its stored values."""
        return union_all(
            [
                with_columns(self._accepted.read(), outcome="'accepted'"),
                self._rejected.read(),
            ]
        )
