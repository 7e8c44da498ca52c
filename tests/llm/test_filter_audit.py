"""Tests for the filter audit, comparing it with a brute-force evaluation of every filter permutation."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tallywick.llm.filter_audit import EXACT_DUPLICATE, audit_filters
from tallywick.llm.jobs import AUDITED_FILTERS
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support.plans import written_plans

DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality long, toxic long"
LOSS_PREDICATES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_name for filter_name, failed in failure_flags.items() if failed}


def brute_force_filter_audit(rows, labels):
    positive_id_sets = [
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    ]
    for source_key in {source or "" for *_, source in rows}:
        source_docs = [
            (doc_id, get_failed_filters(doc_id, text or "", rows))
            for doc_id, text, source in rows
            if (source or "") == source_key
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining, already_removed = source_docs, []
            for step, filter_name in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_name in doc[1]]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                num_redundant = sum(
                    filter_name in failures for _, failures in already_removed
                )
                num_unique = sum(f == {filter_name} for _, f in source_docs)
                loss_counts = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in positive_id_sets
                ]
                steps.append(
                    (
                        filter_name,
                        (
                            source_key,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            num_redundant,
                            num_unique,
                            *loss_counts,
                        ),
                    )
                )
                shapley[filter_name] += len(removed)
                already_removed = already_removed + removed
        yield from ((*row, shapley[filter_name]) for filter_name, row in steps)


def test_matches_brute_force_on_edge_case_and_random_documents(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, text, rng.choice([None, "", "web"]))
        for doc_id, text in make_edge_case_rows()
    ]
    for doc_id in range(100, 400):
        words = generate_words(rng, rng.choice([49, 50, 80])) * rng.choice(
            [1, 1, 2]
        ) + rng.choice([[], [], ["#"]])
        text = rng.choice([str, str, str.upper])(" ".join(words))
        rows.append(
            (
                doc_id,
                rows[20][1] if doc_id > 120 and doc_id % 3 == 0 else text,
                rng.choice(["web", "news"]),
            )
        )
    rows.append((999, " ".join(f"w{n}" for n in range(60)), "spotless"))
    labels = [
        (rng.randrange(400), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(300)
    ]
    labels.append((None, 1, 1))

    docs = with_conflicting_columns(create_df(spark, rows, DOCS)).selectExpr(
        "*", "1 AS part", "2 AS row_id", "3 AS prefix"
    )
    with written_plans() as plans:
        audit_df = audit_filters(
            docs,
            AUDITED_FILTERS,
            with_conflicting_columns(create_df(spark, labels, LABELS)),
            LOSS_PREDICATES,
        )
    assert to_sorted_tuples(audit_df) == to_sorted_tuples(
        brute_force_filter_audit(rows, labels)
    )
    assert all(
        join_type in "".join(plans) for join_type in ("LeftAnti", "LeftSemi")
    ) and "Broadcast" not in "".join(plans)


def test_writes_failing_ids_for_each_filter(spark, tmp_path):
    docs = create_df(spark, [(1, "a b", "x"), (2, "a b", "x"), (3, "a", "x")], DOCS)
    audit_df = audit_filters(
        docs, {"S": "size(words) < 2", "C": EXACT_DUPLICATE}, output=str(tmp_path)
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("filter", "doc_id")
    ) == [("C", 2), ("S", 3)]
    assert to_sorted_tuples(
        audit_df.filter("filter_order = 'CS'").select("step", "kept", "shapley")
    ) == [(1, 2, 2), (2, 1, 2)]


def test_returns_no_rows_for_empty_tables(spark):
    assert (
        audit_filters(
            create_df(spark, [], DOCS),
            AUDITED_FILTERS,
            create_df(spark, [], LABELS),
            LOSS_PREDICATES,
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", ["", "ABCDEFGH", ["AB"], "/"])
def test_rejects_invalid_filter_names_or_count(spark, names):
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(create_df(spark, [], DOCS), dict.fromkeys(names, "true"))
