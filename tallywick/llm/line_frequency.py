"""Remove boilerplate lines shared by many documents on a host, and reject documents with too little left.

Uses only Spark built-in functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    let,
    aliased_columns,
    record,
)
from tallywick.llm.tasks import normalized_text
from tallywick.llm.words import WORD_PATTERN
from tallywick.operators.skew import lookup_join
from tallywick.sources.scratch import materialize, temporary_folder

_WORD_PATTERN_SQL = f"r'{WORD_PATTERN}'"
_LINES_SQL = r"split(text, '\n')"
_DOCUMENT_KEY = ["document", "version"]
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class LineFilterThresholds:
    """Thresholds for per-host boilerplate detection and document quality filtering.

    A line is removed if it occurs in more than ``max_documents`` of a host's distinct texts. On small hosts it
    is also removed if it occurs in more than ``max_host_percent`` of them and in at least ``min_documents``.
    """

    max_documents: int = 20
    max_host_percent: int = 30
    min_documents: int = 4

    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 70


def filter_frequent_lines(
    docs: DataFrame,
    host_expr: str = "source",
    limits: LineFilterThresholds = LineFilterThresholds(),
    *,
    max_listed: int = 100_000,
) -> DataFrame:
    """Remove frequent lines, returning ``doc_id``, metrics, a ``kept`` flag and ``clean_text`` for each input row.

    ``host_expr`` is a SQL expression such as ``parse_url(url, 'HOST')``; nulls are grouped as one host. Lines
    are compared after normalizing case, numbers and whitespace. Exact duplicates count as one document, so
    duplication alone never empties a text. Lines without words are never removed.

    The metrics are those of ``with_text_metrics``, plus ``base_failed`` (too short or too repetitive),
    ``n_removed_lines`` and ``n_removed_words``. A document is also rejected if it loses too large a fraction
    of its words or has too few left. Only line hashes are aggregated across documents. Up to ``max_listed``
    raw variants of frequent lines are inlined in the query plan; above that, a join shuffles the texts once.

    Null texts are treated as empty and rejected. Texts are never truncated, duplicate rows get identical
    results, other columns are ignored, and empty input returns no rows.
    """
    df = docs.select(
        "doc_id",
        normalized_text(),
        *aliased_columns(host=f"xxhash64(string({host_expr}))"),
    )
    df = with_columns(df, version="xxhash64(text)", document="xxhash64(doc_id, host)")
    with temporary_folder(docs.sparkSession) as scratch_dir:
        flagged = _with_removed_lines(
            df, _find_frequent_lines(df, limits, scratch_dir), max_listed
        )
    metrics = with_columns(
        with_text_metrics(flagged),
        base_failed=f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words",
        n_removed_words=f"aggregate(removed, 0L, (total, place) -> total + regexp_count(lines[place], {_WORD_PATTERN_SQL}))",
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), place -> lines[place])"
    has_enough_words = (
        f"100 * n_removed_words <= {limits.max_removed_percent} * n_words "
        f"AND n_words - n_removed_words >= {limits.min_words}"
    )
    return metrics.selectExpr(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        f"NOT base_failed AND {has_enough_words} AS kept",
        "bigint(size(removed)) AS n_removed_lines",
        "n_removed_words",
        rf"if(size(removed) = 0, text, array_join({remaining_lines}, '\n')) AS clean_text",
    )


def with_text_metrics(df: DataFrame) -> DataFrame:
    """Add quality metrics for the ``text`` column, which must not be null.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts markup
    characters. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    tokenized = with_columns_no_pushdown(
        df,
        words=f"regexp_extract_all(text, {_WORD_PATTERN_SQL}, 0)",
        worded_lines=rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN_SQL})",
    )
    # Pack 32 bits of trigram hash (high) and the position (low) into a long: longs sort much faster than structs.
    pack_key_sql = (
        "(word, at) -> shiftleft(xxhash64(words[at], words[at + 1], word), 32) + at"
    )
    return with_columns(
        with_columns(
            tokenized,
            keys=f"sort_array(transform(slice(words, 3, size(words)), {pack_key_sql}))",
        ),
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(regexp_count(text, '{_SYMBOL_PATTERN}'))",
        n_dup_lines="bigint(size(worded_lines) - size(array_distinct(worded_lines)))",
        n_repeat_words=f"bigint({_repeated_words_sql()})",
    ).drop("words", "worded_lines", "keys")


def _repeated_words_sql() -> str:
    """Build SQL counting words in repeated trigrams: match hashes in ``keys``, then verify against ``words``."""

    def duplicate_indices_sql(items: str, equals_previous: str) -> str:
        indices = f"filter(sequence(0, greatest(size({items}) - 1, 0)), k -> k > 0 AND {equals_previous})"
        return f"array_distinct(flatten(transform({indices}, k -> array(k - 1, k))))"

    trigram = record(
        phrase="concat_ws(' ', words[at], words[at + 1], words[at + 2])", at="at"
    )
    return let(
        "size(array_distinct(flatten(transform(repeats, k -> sequence(suspects[k].at, suspects[k].at + 2)))))",
        places=f"transform({duplicate_indices_sql('keys', '(keys[k] ^ keys[k - 1]) >> 32 = 0')}, k -> int(keys[k] & {2**32 - 1}))",
        suspects=f"sort_array(transform(places, at -> {trigram}))",
        repeats=duplicate_indices_sql(
            "suspects", "suspects[k].phrase = suspects[k - 1].phrase"
        ),
    )


def _with_removed_lines(
    df: DataFrame, frequent_lines: DataFrame, max_listed: int
) -> DataFrame:
    """Add ``lines`` (the split text) and ``removed`` (the indices of its frequent lines)."""
    line_hashes = (
        frequent_lines.select("spelling").distinct().limit(max_listed + 1).collect()
    )
    if len(line_hashes) > max_listed:
        positions = materialize(
            frequent_lines.groupBy(*_DOCUMENT_KEY).agg(
                *aliased_columns(removed="collect_set(place)")
            )
        )
        joined = df.join(positions.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
        return with_columns(
            joined, lines=_LINES_SQL, removed="coalesce(removed, array())"
        )
    hash_literals = ", ".join(f"{row.spelling}L" for row in line_hashes) or "NULL"
    positions = f"filter(sequence(0, size(lines) - 1), place -> xxhash64(host, lines[place]) IN ({hash_literals}))"
    return with_columns(with_columns(df, lines=_LINES_SQL), removed=positions)


def _find_frequent_lines(
    df: DataFrame, limits: LineFilterThresholds, scratch_dir: str
) -> DataFrame:
    """Return frequent line occurrences with document key, index (``place``) and host/raw line hash (``spelling``)."""
    lines = df.selectExpr(
        *_DOCUMENT_KEY, "host", f"posexplode({_LINES_SQL}) AS (place, content)"
    )
    lines = with_columns_no_pushdown(
        lines, words=f"regexp_extract_all(lower(content), {_WORD_PATTERN_SQL}, 0)"
    ).filter("size(words) > 0")
    normalized_line = "regexp_replace(array_join(words, ' '), '[0-9]+', '0')"
    lines = with_columns(
        lines, line=f"xxhash64({normalized_line})", spelling="xxhash64(host, content)"
    ).drop("content", "words")
    lines = materialize(lines, scratch_dir)

    doc_frequency = aliased_columns(holders="count(DISTINCT version)")
    min_frequency = min(limits.min_documents, limits.max_documents + 1)
    line_counts = (
        lines.groupBy("host", "line")
        .agg(*doc_frequency)
        .filter(f"holders >= {min_frequency}")
    )
    # On larger hosts, a line reaches the absolute threshold before the percentage threshold.
    is_small_host = f"{limits.max_host_percent} * texts < 100 * {limits.max_documents}"
    small_hosts = (
        lines.groupBy("host")
        .agg(*aliased_columns(texts="count(DISTINCT version)"))
        .filter(is_small_host)
    )
    small_host_lines = line_counts.filter(f"holders <= {limits.max_documents}").join(
        small_hosts, "host"
    )
    frequent_lines = materialize(
        line_counts.filter(f"holders > {limits.max_documents}")
        .unionByName(
            small_host_lines.filter(
                f"100 * holders > {limits.max_host_percent} * texts"
            ).drop("texts")
        )
        .drop("holders"),
        scratch_dir,
    )

    return lookup_join(
        lines, frequent_lines, ["host", "line"], spread_by="document", how="left_semi"
    )
