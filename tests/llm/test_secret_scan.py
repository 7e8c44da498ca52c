"""Tests for the secret scan against a reference regex implementation. All credentials here are fake."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tallywick.llm.secret_scan import scan_secrets
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan, written_plans

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
HIGH_ENTROPY_PATTERN = "[A-Za-z0-9+/]{32,}={0,2}"


def find_base_matches(text):
    """Return (kind, start, end, value) for each base rule match, sorted by start offset and then rule order."""
    matches = [
        (kind, *match.span(), match[group])
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: (span[1], list(BASE_RULES).index(span[0])))


def test_base_spans_and_owner_counts_match_reference(spark):
    rng = random.Random(13)
    fragments = [
        *("token", "Secret", "API_KEY", "apikey", "passwd", "to\u212aen"),
        *("=", ":", " = ", "'", '"', " ", "\n", "🙂", "é", "short", "kT9/x+Lm.2-_"),
        *(
            "AKIA",
            "AKIAQ7ZX4M2P9W1KLT",
            "Q7ZX4M2P9W1KL",
            "9f3c1a7e5b2d8046",
            "9f3c1a7e5b2d804",
        ),
    ]
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    rows += [
        (n, "".join(rng.choices(fragments, k=40)), rng.choice(["a", "b", "c", None]))
        for n in range(100, 500)
    ]
    rows += [rows[-1], (600, "é token=kT9/x+Lm.2-_ 9f3c1a7e5b2d8046 " * 10_000, "a")]
    locations = defaultdict(set)
    for doc_id, text, source in rows:
        for value in [
            *(span[-1] for span in find_base_matches(text)),
            *re.findall(HIGH_ENTROPY_PATTERN, text or ""),
        ]:
            locations[value].add((source, doc_id))

    def get_expected_findings(text):
        return [
            (
                *span,
                len({owner for owner, _ in locations[value]}),
                len(locations[value]),
            )
            for *span, value in find_base_matches(text)
        ]

    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS owner", "2 AS value", "3 AS row_id")
    actual = [
        (
            doc_id,
            [
                (f.kind, f.start, f.end, f.n_owners, f.n_repositories)
                for f in findings
                if f.is_base
            ],
        )
        for doc_id, findings in scan_secrets(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, get_expected_findings(text)) for doc_id, text, _ in rows
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_Zk3vQ8mT1xW6bN4cR7"
    live_token = "ghp_Hy5dL9sA2fJ7uE3gP8"
    shared_password = "Bw4nC8rV1zM6tK2q"
    rows = [
        (n, f"use {example_token} or token: {example_token}", f"owner {n % 5}")
        for n in range(60)
    ]
    rows += [(100 + n, f"deploy with {live_token}", "careless") for n in range(30)]
    rows += [(200 + n, f"password={shared_password}", f"partner {n}") for n in range(2)]
    rows += [
        (300, "secret = your_secret_here_1", "tidy"),
        (301, "db://admin:r7Gx2Lq9Vt4m@db.invalid", "careless"),
    ]
    rows += [(302, f"token={live_token}", "careless")]
    with written_plans() as plans:
        scanned_df = scan_secrets(create_df(spark, rows, DOCUMENTS_SCHEMA))
    actual = {
        doc_id: [(f.kind, f.verdict, f.n_owners, f.n_repositories) for f in findings]
        for doc_id, findings in scanned_df.collect()
    }
    assert actual[0] == [("assign", "example", 5, 60)]
    assert actual[100] == [("issued", "live", 1, 31)]
    assert actual[200] == [("assign", "shared", 2, 2)]
    assert actual[300] == [("assign", "unlikely", 1, 1)]
    assert actual[301] == [("url_password", "live", 1, 1)]
    assert actual[302] == [("assign", "live", 1, 31)]
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast",
        "".join([*plans, get_physical_plan(scanned_df)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
