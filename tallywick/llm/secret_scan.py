"""Detect credentials and distinguish live secrets from examples by how widely they are shared.

Regex patterns extract candidates. Each candidate value is hashed immediately, and distinct owners and
repositories are counted per hash across the corpus. A widely copied value, such as a key from documentation or a
well-known digest, is an *example*. A high-entropy value with a single owner is probably *live*.

Matches from the three *base* detectors are always reported. The extended detectors are noisier, so their matches
are reported only when classified as live. All logic uses Spark SQL expressions, texts are read once and never
shuffled, and raw secret values are never stored or returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywick.functions.expressions import (
    with_columns,
    let,
    aliased_columns,
    record,
    text,
    union_all,
)
from tallywick.llm.tasks import NORMALIZED_TEXT_SQL
from tallywick.operators.skew import lookup_join
from tallywick.sources.scratch import materialize, temporary_folder


@dataclass(frozen=True)
class _SecretDetector:
    """Detects full matches of ``pattern`` whose value, captured by ``group``, has at least ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


_BASE_DETECTORS = (
    _SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    _SecretDetector("access", "AKIA[A-Z0-9]{14,}"),
    _SecretDetector("hex", "[0-9a-f]{16,}"),
)

# Token prefixes used by code hosts, package indexes, and chat, payment and cloud services.
_ISSUER_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|npm_|pypi-|hf_|xox[abprs]-|[sr]k_live_|sk-|AIza|ASIA"
)
_EXTENDED_DETECTORS = (
    _SecretDetector(
        "issued", rf"(?<![\w-])(?=[ghnpxsrA])(?:{_ISSUER_PREFIXES})[\w-]{{16,}}"
    ),
    _SecretDetector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    _SecretDetector("bearer", r"Bearer ([\w.~+/-]{16,}=*)", 1),
    _SecretDetector("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)@", 1),
    _SecretDetector(
        "private_key", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{60,}+)-----END", 1
    ),
    _SecretDetector("random", r"[A-Za-z0-9+/]{32,}={0,2}"),
)
_DETECTORS = (*_BASE_DETECTORS, *_EXTENDED_DETECTORS)

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|123456|abcdef|(.)\1{5}"


@dataclass(frozen=True)
class SecretThresholds:
    """Minimum owner or repository count for an example, and minimum entropy (bits per character) for a live secret."""

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    limits: SecretThresholds = SecretThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start and then kind.

    Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, ``is_base``, the ``n_owners`` and
    ``n_repositories`` for its value, and a ``verdict``: ``example`` if it has multiple owners and is widely
    copied, else ``unlikely`` if it does not look random, else ``live`` for one owner and ``shared`` for a few.
    ``owner`` and ``repository`` are column names; repositories are counted separately per owner.

    Null and empty texts have no findings, and texts are never truncated. Null counts as one owner or
    repository, duplicate rows affect neither count, and spans of different kinds may overlap. Other columns are
    ignored, and empty input returns no rows.
    """
    input_df = docs.select(
        "doc_id",
        *aliased_columns(
            owner=f"`{owner}`", repository=f"`{repository}`", text=NORMALIZED_TEXT_SQL
        ),
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        matches_sql = f"concat({', '.join(_extract_matches(index, detector, limits) for index, detector in enumerate(_DETECTORS))})"
        scanned = with_columns(
            input_df, row_id="monotonically_increasing_id()", matches=matches_sql
        )
        scanned = materialize(scanned.drop("text"), temp_dir)
        candidates = materialize(_locate_candidates(scanned), temp_dir)
        with_counts = lookup_join(
            candidates,
            count_owners_and_repositories(candidates).hint("merge"),
            ["digest"],
            spread_by="row_id, start",
        )
        return materialize(
            _group_findings_by_document(
                scanned, _classify_candidates(with_counts, limits)
            )
        )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Return ``n_owners`` and ``n_repositories`` for each ``digest``.

    All three aggregations combine map-side before the shuffle, so a value in every document causes no skew.
    """
    locations = candidates.select("digest", "owner", "repository").distinct()
    repositories_per_owner = locations.groupBy("digest", "owner").count()
    return repositories_per_owner.groupBy("digest").agg(
        *aliased_columns(n_owners="count(*)", n_repositories="sum(count)")
    )


def _extract_matches(
    detector_index: int, detector: _SecretDetector, limits: SecretThresholds
) -> str:
    """Build SQL that extracts each match with its ``length`` and ``step``, its end offset from the previous match's end.

    Matches whose value is too short get a null ``digest``. They are retained here because later offsets depend on them.
    """
    pattern = text(detector.pattern)
    match_struct = record(
        kind=str(detector_index),
        step="length(gaps[n]) + length(found)",
        length="length(found)",
        digest=f"if(length(value) >= {detector.min_length}, unhex(sha2(value, 256)), NULL)",
        looks_live=_looks_live(limits),
    )
    match_sql = let(
        match_struct,
        value=(
            f"regexp_extract(found, {pattern}, {detector.group})"
            if detector.group
            else "found"
        ),
    )
    return let(
        f"transform(all_found, (found, n) -> {match_sql})",
        all_found=f"regexp_extract_all(text, {pattern}, 0)",
        gaps=f"if(size(all_found) > 0, split(text, {pattern}), NULL)",
    )


def _looks_live(limits: SecretThresholds) -> str:
    """Build a SQL predicate: ``value`` has letters and digits, is not a placeholder, and has enough Shannon entropy."""
    probability = "(1 - length(replace(value, symbol)) / length(value))"
    entropy = f"aggregate(array_distinct(split(value, '')), 0D, (bits, symbol) -> bits - {probability} * log2({probability}))"
    has_letters_and_digits = "value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'"
    return f"({has_letters_and_digits} AND NOT value RLIKE {text(_PLACEHOLDER_PATTERN)} AND {entropy} >= {limits.min_entropy}D)"


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Explode matches into one row per candidate, computing offsets with a running sum per text and detector."""
    matches = scanned.selectExpr(
        "row_id", "owner", "repository", "posexplode(matches)"
    ).select("*", "col.*")
    with_end_offsets = with_columns(
        matches,
        end="sum(step) OVER (PARTITION BY row_id, kind ORDER BY pos ROWS UNBOUNDED PRECEDING)",
    )
    return with_columns(
        with_end_offsets.filter("digest IS NOT NULL"), start="`end` - length"
    ).drop("pos", "col", "step", "length")


def _classify_candidates(candidates: DataFrame, limits: SecretThresholds) -> DataFrame:
    is_widely_copied = f"n_owners >= {limits.example_owners} OR n_repositories >= {limits.example_repositories}"
    classified = with_columns(
        candidates,
        is_base=f"kind < {len(_BASE_DETECTORS)}",
        verdict=f"CASE WHEN n_owners > 1 AND ({is_widely_copied}) THEN 'example' WHEN NOT looks_live THEN 'unlikely' "
        "WHEN n_owners = 1 THEN 'live' ELSE 'shared' END",
        is_first="kind = min(kind) OVER (PARTITION BY row_id, digest, `end`)",
    )
    return classified.filter("is_base OR verdict = 'live' AND is_first")


def _group_findings_by_document(scanned: DataFrame, findings: DataFrame) -> DataFrame:
    detail_columns = ("end", "is_base", "verdict", "n_owners", "n_repositories")
    sortable_struct = (
        f"struct(start, kind, {', '.join(f'`{name}`' for name in detail_columns)})"
    )
    nested_findings = findings.select("row_id", *aliased_columns(found=sortable_struct))
    detector_names = (
        f"array({', '.join(text(detector.name) for detector in _DETECTORS)})"
    )
    output_struct = record(
        kind=f"{detector_names}[f.kind]",
        start="f.start",
        **{name: f"f.`{name}`" for name in detail_columns},
    )
    aggregations = aliased_columns(
        doc_id="max(doc_id)",
        findings=f"transform(sort_array(collect_list(found)), f -> {output_struct})",
    )
    return (
        union_all([scanned.select("row_id", "doc_id"), nested_findings])
        .groupBy("row_id")
        .agg(*aggregations)
        .drop("row_id")
    )
