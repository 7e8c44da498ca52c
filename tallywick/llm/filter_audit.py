"""Measure each filter's removals, redundancy and label losses across all permutations of a filter chain.

The texts are scanned once, and the ids that fail each filter are materialized. Later stages only join on
ids. The rows that pass a prefix of the chain depend only on which filters it contains, so the ``n!``
permutations share ``2^n`` prefixes, each encoded as a bitmask:

* *anti-joining* the rows that pass a prefix with a filter's failed ids gives the rows that also pass that filter;
* *semi-joining* the same tables gives the rows that the filter removes at that step, with their labels.

Documents that fail no filter pass every prefix, so they are only counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.llm.tasks import NORMALIZED_TEXT_SQL
from tallywick.llm.words import WORD_PATTERN
from tallywick.operators.parallel import run_concurrently
from tallywick.operators.skew import lookup_join
from tallywick.sources.scratch import materialize, temporary_folder

# Sentinel for the deduplication filter: a document fails if any document with a smaller id has the same text.
EXACT_DUPLICATE = None

# Seven filters have 5,040 permutations and produce 35,280 rows per value of ``part``.
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, str | None],
    labels: DataFrame | None = None,
    losses: Mapping[str, str] | None = None,
    *,
    part: str = "source",
    output: str | None = None,
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a letter to ``EXACT_DUPLICATE`` or to a SQL failure predicate over ``text`` and ``words``.
    The metrics count documents that are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter
    but were removed earlier) and ``unique_fails`` (fail only that filter). ``shapley`` sums the filter's removals
    over all permutations. Each entry in ``losses`` is a predicate on ``labels`` and adds a count of the removed
    documents that match it. If ``output`` is set, failed ids are saved there in ``filter=<letter>`` directories.

    A null text or part is treated as empty, texts are never truncated, and a predicate that evaluates to null
    passes. Every row is counted. Rows sharing an id are not duplicates of each other, and rows with a null id are
    neither duplicates nor originals. An id has a label if any of its label rows matches. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(name) != 1 or not name.isalnum() for name in filters
    ):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, each named by one letter")
    spark, losses = docs.sparkSession, losses or {}
    with temporary_folder(spark) as scratch_dir:
        evaluated = materialize(
            _evaluate_filters(docs, list(filters.values()), part), scratch_dir
        )

        def write_failed_ids(filter_index: int, name: str) -> DataFrame:
            failed_rows = (
                _find_exact_duplicates(evaluated)
                if filters[name] is EXACT_DUPLICATE
                else evaluated.filter(f"fails[{filter_index}]")
            )
            path = f"{output or scratch_dir}/filter={name}"
            failed_rows.select("row_id", "doc_id").write.parquet(path)
            return spark.read.schema("row_id bigint").parquet(path).hint("merge")

        failed_id_dfs = run_concurrently(
            spark, (partial(write_failed_ids, *entry) for entry in enumerate(filters))
        )
        rejected = evaluated.join(
            union_all(failed_id_dfs).hint("merge"), "row_id", "left_semi"
        )
        retained = _expand_surviving_prefixes(
            _join_labels(rejected, labels, losses), failed_id_dfs, scratch_dir
        )
        totals = materialize(_totals(evaluated, retained, failed_id_dfs, len(losses)))
    return _compute_step_metrics(totals, list(filters), list(losses))


def _evaluate_filters(
    docs: DataFrame, conditions: Sequence[str | None], part: str
) -> DataFrame:
    """Evaluate all filter predicates in a single scan. ``row_id`` is stable only after materialization."""
    normalized = docs.select(
        "doc_id",
        *aliased_columns(
            part=f"coalesce(string(`{part}`), '')", text=NORMALIZED_TEXT_SQL
        ),
    )
    failure_flags = ", ".join(
        f"({condition or 'false'}) IS TRUE" for condition in conditions
    )
    return with_columns_no_pushdown(
        normalized, words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"
    ).select(
        "doc_id",
        "part",
        *aliased_columns(
            row_id="monotonically_increasing_id()",
            fails=f"array({failure_flags})",
            digest=(
                "unhex(sha2(text, 256))"
                if EXACT_DUPLICATE in conditions
                else "binary(NULL)"
            ),
        ),
    )


def _find_exact_duplicates(evaluated: DataFrame) -> DataFrame:
    groups = evaluated.groupBy("digest").agg(
        *aliased_columns(original="min(doc_id)", last="max(doc_id)")
    )
    duplicate_groups = groups.filter("original < last").hint("merge")
    return lookup_join(
        evaluated, duplicate_groups, ["digest"], spread_by="row_id", how="inner"
    ).filter("doc_id > original")


def _join_labels(
    df: DataFrame, labels: DataFrame | None, losses: Mapping[str, str]
) -> DataFrame:
    """Return ``row_id``, ``part`` and a ``marks`` bitmask with one bit per loss predicate."""
    if not losses:
        return df.selectExpr("row_id", "part", "0 AS marks")
    mask_expr = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(losses.values())
    )
    label_masks = (
        labels.groupBy("doc_id")
        .agg(*aliased_columns(marks=f"bit_or({mask_expr})"))
        .hint("merge")
    )
    joined = lookup_join(df, label_masks, ["doc_id"], spread_by="row_id")
    return joined.selectExpr("row_id", "part", "coalesce(marks, 0) AS marks")


def _expand_surviving_prefixes(
    df: DataFrame, failed_id_dfs: Sequence[DataFrame], scratch_dir: str
) -> DataFrame:
    """Emit each row once per ``prefix`` it passes. Each filter adds one anti-join and doubles the prefix count."""

    def extend_prefixes(retained: DataFrame, filter_index: int) -> DataFrame:
        passing = retained.join(failed_id_dfs[filter_index], "row_id", "left_anti")
        return retained.unionByName(
            materialize(
                with_columns(passing, prefix=f"prefix | {1 << filter_index}"),
                scratch_dir,
            )
        )

    return reduce(
        extend_prefixes,
        range(len(failed_id_dfs)),
        materialize(with_columns(df, prefix="0"), scratch_dir),
    )


def _totals(
    evaluated: DataFrame,
    retained: DataFrame,
    failed_id_dfs: Sequence[DataFrame],
    n_losses: int,
) -> DataFrame:
    """Aggregate each part into a ``documents`` count and a ``cells`` map of removal counts by prefix and filter.

    An extra sentinel filter index stores the counts of rows that pass the prefix.
    """
    cell_dfs = [
        *(retained.join(ids, "row_id", "left_semi") for ids in failed_id_dfs),
        retained,
    ]
    count_exprs = [
        "count(*)",
        *(f"count_if(marks & {1 << bit} > 0)" for bit in range(n_losses)),
    ]
    cells = union_all(
        with_columns(df, cell=_cell_index("prefix", filter_index))
        for filter_index, df in enumerate(cell_dfs)
    )
    cell_counts = cells.groupBy("part", "cell").agg(
        *aliased_columns(counts=f"array({', '.join(count_exprs)})")
    )
    doc_counts = evaluated.groupBy("part").agg(*aliased_columns(documents="count(*)"))
    entries = "collect_list(struct(cell, counts)) FILTER (WHERE cell IS NOT NULL)"
    part_aggs = aliased_columns(
        documents="max(documents)", cells=f"map_from_entries({entries})"
    )
    return union_all([cell_counts, doc_counts]).groupBy("part").agg(*part_aggs)


def _compute_step_metrics(
    totals: DataFrame, filter_names: Sequence[str], loss_names: Sequence[str]
) -> DataFrame:
    n_filters = len(filter_names)

    def count_expr(
        prefix: str, filter_index: str | int = "number", metric_index: int = 0
    ) -> str:
        return f"coalesce(try_element_at(cells, {_cell_index(prefix, filter_index)})[{metric_index}], 0)"

    def filter_index_expr(step: str) -> str:
        return f"(instr({text(''.join(filter_names))}, substr(filter_order, {step}, 1)) - 1)"

    filter_orders = " ".join(map("".join, permutations(filter_names)))
    applied_mask = f"aggregate(sequence(1, step), 0, (bits, at) -> bits | shiftleft(1, {filter_index_expr('at')}))"
    step = record(step="step", number=filter_index_expr("step"), after=applied_mask)
    steps = totals.selectExpr(
        "*", f"explode(split({text(filter_orders)}, ' ')) AS filter_order"
    )
    steps = steps.selectExpr(
        "*", f"inline(transform(sequence(1, {n_filters}), step -> {step}))"
    )
    prior_mask, others_mask = (
        f"{prefix} ^ shiftleft(1, number)" for prefix in ("after", (1 << n_filters) - 1)
    )
    # A filter removes nothing after a prefix that already contains it, so those prefixes' weights do not matter.
    shapley_weight = f"factorial(bit_count(prefix)) * factorial(greatest({n_filters - 1} - bit_count(prefix), 0))"
    add_contribution = (
        f"(total, prefix) -> total + {shapley_weight} * {count_expr('prefix')}"
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        *aliased_columns(
            kept=f"documents - {count_expr('0', n_filters)} + {count_expr('after', n_filters)}",
            removed=count_expr(prior_mask),
            redundant=f"{count_expr('0')} - {count_expr(prior_mask)}",
            unique_fails=count_expr(others_mask),
            **{
                name: count_expr(prior_mask, metric_index=index)
                for index, name in enumerate(loss_names, start=1)
            },
            shapley=f"aggregate(sequence(0, {(1 << n_filters) - 1}), 0L, {add_contribution})",
        ),
    )


def _cell_index(prefix: str, filter_index: str | int) -> str:
    return f"({prefix}) * {MAX_FILTERS + 1} + {filter_index}"
