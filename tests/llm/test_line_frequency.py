"""Tests that boilerplate is detected per host over distinct texts and that metrics match a Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallywick.llm.line_frequency import LineFilterThresholds, filter_frequent_lines
from tests.llm.support import (
    create_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_computes_metrics_for_edge_case_rows(spark):
    extra_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\n \nx\n \nx \n<#>",
        "ab c d a bc d",
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*make_edge_case_rows(), *enumerate(extra_texts, start=100)]
    ]
    result_df = filter_frequent_lines(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    expected = [
        (doc_id, *compute_expected_metrics(text or ""), text or "")
        for doc_id, text, _ in rows
    ]
    assert to_sorted_tuples(
        result_df.drop("kept", "n_removed_lines", "n_removed_words")
    ) == to_sorted_tuples(expected)
    assert filter_frequent_lines(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_removes_lines_only_on_hosts_where_they_are_frequent(spark):
    rng = random.Random(9)

    def make_text(length: int = 60) -> str:
        return " ".join(generate_words(rng, length))

    footer, duplicate_text = make_text(), make_text()
    cases = [
        (f"{body}\n\n{footer} Page  {n}", "large", f"{body}\n", True)
        for n in range(6)
        for body in [make_text()]
    ]
    cases += [(f"{footer.upper()} page 77\nlittle else", "large", "little else", False)]
    cases += [
        (body, "large", body, True)
        for body in [duplicate_text] * 10 + [make_text() for _ in range(30)]
    ]
    cases += [
        (body, "large", body, True)
        for body in (f"{make_text()}\nrare menu" for _ in range(5))
    ]
    cases += [
        (body, "other", body, True) for body in [f"{make_text()}\n{footer} page 1"]
    ]
    cases += [
        (f"rare menu\n{body}", None, body, True)
        for body in (make_text() for _ in range(4))
    ]

    docs = create_df(
        spark,
        [(n, text, host) for n, (text, host, _, _) in enumerate(cases)],
        DOCUMENTS_SCHEMA,
    )
    result_df = filter_frequent_lines(
        docs.union(docs), limits=LineFilterThresholds(max_documents=5)
    )
    expected = [
        (n, clean_text, is_kept, len(text.split()) - len(clean_text.split()))
        for n, (text, _, clean_text, is_kept) in enumerate(cases)
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "clean_text", "kept", "n_removed_words")
    ) == to_sorted_tuples(expected * 2)


@pytest.mark.parametrize("max_listed", [0, 100_000])
def test_clean_text_and_kept_flag_match_python_reference(spark, max_listed):
    rng = random.Random(1)
    boilerplate_lines = [
        " ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(40)
    ]

    def make_line() -> str:
        boilerplate = rng.choice([str, str.upper])(
            f"{boilerplate_lines[int(rng.triangular(0, 40, 0))]} {rng.randrange(99)}"
        )
        return rng.choice(
            [boilerplate, boilerplate, " ", " ".join(generate_words(rng, 25))]
        )

    def normalize(text: str) -> str:
        return re.sub("[0-9]+", "0", " ".join(WORD_PATTERN.findall(text.lower())))

    hosts = rng.choices(["large", "medium", None], [20, 5, 1], k=300)
    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 12))), host)
        for n, host in enumerate(hosts)
    ]
    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for normalized_line in filter(None, map(normalize, text.split("\n"))):
            texts_by_host_line[host, normalized_line].add(text)
            texts_by_host[host].add(text)

    expected = []
    for doc_id, text, host in rows:
        line_frequencies = [
            (line, len(texts_by_host_line[host, normalize(line)]))
            for line in text.split("\n")
        ]
        clean_text = "\n".join(
            line
            for line, n in line_frequencies
            if n <= 20 and (n < 4 or 10 * n <= 3 * len(texts_by_host[host]))
        )
        has_enough_words = len(clean_text.split()) >= max(50, 0.3 * len(text.split()))
        expected.append(
            (
                doc_id,
                clean_text,
                has_enough_words and not compute_expected_metrics(text)[-1],
            )
        )
    result_df = filter_frequent_lines(
        create_df(spark, rows, DOCUMENTS_SCHEMA), max_listed=max_listed
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "clean_text", "kept")
    ) == to_sorted_tuples(expected)
