"""Keyed, format-preserving pseudonymization of PII such as personal numbers, dates and addresses.

Each value that passes validation for its format is parsed into a list of *fields*, each a bounded integer.
A Feistel network encrypts the fields, and the result is rendered in the original layout with recomputed
check digits. The permutation depends only on the key and the PII type, so pseudonyms are consistent across
documents, collision-free within a format, and reversible with the key.
Implemented entirely in Spark SQL expressions, with no Python on the executors, lookup table or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallywick.functions.expressions import with_columns, let, record, text
from tallywick.functions.masking import hmac_token

_FEISTEL_ROUNDS = 10

_MONTH_NAMES = "January February March April May June July August September October November December".split()

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Reject matches inside a longer word, decimal number or version string. Only cased letters count as part of
# a word, because caseless scripts such as Chinese do not put spaces around numbers.
_BEFORE = r"(?<![\p{LC}\p{N}])(?<!\d\.(?=\d))"
_AFTER = r"(?:(?=T\d\d:)|(?![\p{LC}\p{N}]|(?<=\d)\.\d))"

# Likelihood weights for card number prefixes: the two largest networks, other networks, and year-like prefixes.
_ISSUER_WEIGHTS = {"[45]": 3, "[36]|2[2-7]": 2, "19|20": 0}
# Per separator, the suffix that marks a digit group as the start of another value. The run ends before that group.
_DIGIT_RUN_END_PATTERNS = {" ": r"[./-]\d", "-": r"[./]\d|-\d\d?\b"}


@dataclass(frozen=True)
class _PiiFormat:
    """A regex ``layout`` for one ``kind`` of PII, with SQL expressions over the match ``found`` and its ``digits``.

    ``written`` can also reference ``new``, the permuted values of ``fields``. A space in ``layout`` matches
    any Unicode space separator.
    """

    kind: str
    layout: str
    valid: str
    fields: str
    written: str

    @property
    def pattern(self) -> str:
        return self.layout.replace(" ", r"\p{Zs}")


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    day_first: bool = True,
    count_as: str | None = "n_pseudonyms",
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and store the replacement count in the ``count_as`` column.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4
    addresses, dates from 1900 to 2099 and email addresses. ``day_first`` controls how ambiguous slash-separated
    dates are parsed. A value maps to the same pseudonym regardless of its layout. Length is preserved, except
    for dates that are unpadded or have an English month name.

    Values that fail validation are left unchanged. Null texts stay null, long texts are scanned in full, duplicate
    rows produce identical output, and empty input returns no rows. All other columns pass through, except that an
    existing ``count_as`` column is overwritten.
    """
    rewritten_df = with_columns(
        docs, text=_rewrite_text_sql(key, _build_formats(day_first), direction=1)
    )
    return with_columns(
        rewritten_df, text="text.text", **({count_as: "text.count"} if count_as else {})
    )


def depseudonymize(docs: DataFrame, key: str, *, day_first: bool = True) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    Dates are restored to the same day, but zero padding or month abbreviation is lost if it cannot be inferred
    from the pseudonym (e.g. "May"). A card number adjacent to other four-digit groups may be missed if another
    window of groups now passes the Luhn check and has an equally likely issuer prefix.
    """
    return with_columns(
        docs,
        text=f"{_rewrite_text_sql(key, _build_formats(day_first), direction=-1)}.text",
    )


def derive_key_from_content(docs: DataFrame) -> str:
    """Derive a key from an order-independent hash of all unmasked texts, so the masked output does not reveal it."""
    digests_df = docs.selectExpr("sha2(text, 256) AS digest")
    sums = (
        f"sum(CAST(conv(substr(digest, {start}, 16), 16, 10) AS decimal(28)))"
        for start in (1, 17, 33, 49)
    )
    return " ".join(map(str, digests_df.selectExpr(*sums).first()))


def _rewrite_text_sql(key: str, formats: list[_PiiFormat], direction: int) -> str:
    """Build SQL for a struct of the rewritten ``text`` and the ``count`` of replaced values."""
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def case_by_format(exprs: Iterable[str]) -> str:
        return f"CASE form {' '.join(f'WHEN {i} THEN {expr}' for i, expr in enumerate(exprs))} END"

    when_clauses = (
        f"WHEN if(found RLIKE r'^(?:{fmt.pattern})$', {fmt.valid}, false) THEN {i}"
        for i, fmt in enumerate(formats)
    )
    permuted = let(
        case_by_format(fmt.written for fmt in formats),
        fields=case_by_format(fmt.fields for fmt in formats),
        tweak=f"concat_ws(' ', {case_by_format(text(fmt.kind) for fmt in formats)}, array_join(fields.size, ','))",
        new=_feistel_permute(key, direction),
    )
    pseudonym = let(
        f"if(form IS NULL, NULL, {permuted})",
        digits=_numbers(r"\d"),
        form=f"CASE {' '.join(when_clauses)} END",
    )
    pattern = f"r'{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}'"
    replacements = f"transform({_split_match_sql()}, found -> {record(old='found', new=pseudonym)})"
    rewritten_match = "array_join(transform(get(swaps, n), piece -> coalesce(piece.new, piece.old)), '')"
    segments = f"transform(split(text, {pattern}), (gap, n) -> gap || coalesce({rewritten_match}, ''))"
    return let(
        record(
            text=f"if(swapped = 0, text, array_join({segments}, ''))",
            count="bigint(swapped)",
        ),
        matches=f"if(text RLIKE '[0-9@]', regexp_extract_all(text, {pattern}, 0), array())",
        swaps=f"transform(matches, matched -> {replacements})",
        swapped="size(array_compact(flatten(swaps).new))",
    )


def _split_match_sql() -> str:
    """Build SQL that splits ``matched`` into segments containing at most one value each.

    Only runs of five or more four-digit groups are split. Non-overlapping windows of four groups that pass the
    Luhn check are selected as card numbers, favouring the most cards and then the most likely issuer prefixes.
    """
    issuer_cases = " ".join(
        f"WHEN found RLIKE '^(?:{prefix})' THEN {weight}"
        for prefix, weight in _ISSUER_WEIGHTS.items()
    )
    # Dynamic programming state: ``best`` holds the best selection preceding each of the next four windows.
    candidate = record(
        score=f"best[0].score + 10 + CASE {issuer_cases} ELSE 1 END",
        cuts="concat(best[0].cuts, array(at, at + 19))",
    )
    is_better = f"digits[15] = {_luhn_check_digit('slice(digits, 1, 15)')} AND taken.score > best[3].score"
    step = let(
        f"array(best[1], best[2], best[3], if({is_better}, taken, best[3]))",
        found="substr(matched, at + 1, 19)",
        digits=_numbers(r"\d"),
        taken=candidate,
    )
    initial_state = f"array_repeat({record(score='0', cuts='array(0)')}, 4)"
    segments = let(
        "transform(cuts, (cut, n) -> substr(matched, cut + 1, coalesce(get(cuts, n + 1), length(matched)) - cut))",
        cuts=f"aggregate(sequence(0, length(matched) - 19, 5), {initial_state}, (best, at) -> {step})[3].cuts",
    )
    return rf"if(matched RLIKE r'^\d{{4}}(?:\D\d{{4}}){{4,}}$', {segments}, array(matched))"


def _feistel_permute(key: str, direction: int) -> str:
    """Build SQL that permutes ``fields``. Each Feistel round shifts alternate fields by a keyed hash of the rest."""
    rounds = (
        f"sequence(0, {_FEISTEL_ROUNDS - 1})"
        if direction > 0
        else f"sequence({_FEISTEL_ROUNDS - 1}, 0)"
    )
    other_half = "array_join(filter(state, (value, n) -> n % 2 != round % 2), ',')"
    shift = "bigint(conv(left(sha2(round_key || n, 256), 15), 16, 10))"
    shifted_value = f"int(fields[n].low + pmod(value - fields[n].low + {direction} * {shift}, fields[n].size))"
    round_sql = let(
        f"transform(state, (value, n) -> if(n % 2 = round % 2, {shifted_value}, value))",
        message=f"concat_ws(' ', tweak, string(round), {other_half})",
        round_key=hmac_token("message", key),
    )
    return f"aggregate({rounds}, fields.value, (state, round) -> {round_sql})"


def _build_formats(day_first: bool) -> list[_PiiFormat]:
    return [
        _email_format(),
        _iban_format(),
        _card_format(),
        _ipv4_format(),
        _ssn_format(),
        _date_format(day_first),
        _north_american_phone_format(),
        _international_phone_format(),
    ]


def _email_format() -> _PiiFormat:
    """Build the email format, preserving character class (letter or digit), case and the top-level domain."""
    address_chars = _extract_alphanumerics(r"regexp_replace(found, r'\.[^.]+$', '')")
    return _PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        "true",
        f"transform({address_chars}, c -> {_character_field('ascii(lower(c))', 'a')})",
        _replace_preserving_case("transform(new, code -> chr(code))"),
    )


def _iban_format() -> _PiiFormat:
    """Build the IBAN format, preserving the country code.

    The end of a space-separated IBAN is determined by the country's IBAN length, or by the digits for unlisted
    countries. Lowercase values match only listed countries and lengths; otherwise about 1% of hash digests
    would be false positives.
    """

    def check_digits_sql(account_codes: str) -> str:
        codes = f"concat({account_codes}, array(ascii(upper(found)), ascii(upper(substr(found, 2))), 48, 48))"
        step = "(rest, code) -> if(code < 65, rest * 10 + code - 48, rest * 100 + code - 55) % 97"
        return f"format_string('%02d', 98 - aggregate({codes}, 0, {step}))"

    account_codes = (
        f"transform({_extract_alphanumerics('upper(substr(found, 5))')}, c -> ascii(c))"
    )
    new_iban = f"left(found, 2) || {check_digits_sql('new')} || array_join(transform(new, code -> chr(code)), '')"
    country_patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d"
        + rf"(?:[A-Z\d]{{{length - 4}}}|"
        + "".join(
            rf" [A-Z\d]{{{min(4, length - offset)}}}" for offset in range(4, length, 4)
        )
        + ")"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return _PiiFormat(
        "iban",
        rf"(?=[A-Za-z]{{2}}\d\d)(?i:{'|'.join(country_patterns)})|"
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d[A-Z\d]{0,2})?)",
        f"substr(found, 3, 2) = {check_digits_sql(account_codes)}",
        f"transform({account_codes}, code -> {_character_field('code', 'A')})",
        _replace_preserving_case(f"split({new_iban}, '')"),
    )


def _card_format() -> _PiiFormat:
    """Build the card format, preserving the first (network) digit. Excludes epoch timestamps, which start with 1."""
    grouped_patterns = (
        rf"\d{{4}}(?:{sep}\d{{4}}){{3}}(?:{sep}\d{{4}}(?!{suffix}))*"
        for sep, suffix in _DIGIT_RUN_END_PATTERNS.items()
    )
    payload = "array_prepend(new, digits[0])"
    return _PiiFormat(
        "card",
        "|".join([r"\d{13,19}", *grouped_patterns, r"\d{4}[ -]\d{6}[ -]\d{4,5}"]),
        f"(size(digits) = 16 OR size(digits) < 20 AND digits[0] > 1) "
        f"AND element_at(digits, -1) = {_luhn_check_digit('slice(digits, 1, size(digits) - 1)')}",
        f"transform(slice(digits, 2, size(digits) - 2), d -> {_feistel_field('d', 0, 10)})",
        _replace_symbols(f"array_append({payload}, {_luhn_check_digit(payload)})"),
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = f"transform(reverse({payload}), (d, n) -> if(n % 2 = 1, d, 2 * d - if(d > 4, 9, 0)))"
    return f"pmod(-aggregate({weighted}, 0, (total, d) -> total + d), 10)"


def _ipv4_format() -> _PiiFormat:
    """Build the IPv4 format, preserving the number of digits in each octet."""
    octet_cases = f"CASE WHEN v < 10 THEN {_feistel_field('v', 0, 10)} WHEN v < 100 THEN {_feistel_field('v', 10, 90)} "
    octets = _numbers(r"\d+")
    return _PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        f"array_max({octets}) < 256 AND array_join({octets}, '.') = found",
        f"transform({octets}, v -> {octet_cases} ELSE {_feistel_field('v', 100, 156)} END)",
        "array_join(new, '.')",
    )


def _ssn_format() -> _PiiFormat:
    """Build the SSN format. Area numbers range from 001 to 899, excluding 666, and no part may be zero."""
    area = _feistel_field("parts[0] - int(parts[0] > 666)", 1, 898)
    fields = f"array({area}, {_feistel_field('parts[1]', 1, 99)}, {_feistel_field('parts[2]', 1, 9999)})"
    return _PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        "NOT found RLIKE '^(000|666|9)|-00-|-0000'",
        let(fields, parts=_numbers(r"\d+")),
        "format_string('%03d-%02d-%04d', new[0] + int(new[0] >= 666), new[1], new[2])",
    )


def _date_format(day_first: bool) -> _PiiFormat:
    """Build the date format. Dates are mapped independently of layout and rendered in their original layout.

    Days 1-12 of a month map only to days 1-12, so a pseudonym's day/month order is ambiguous if and only if
    the original's is. Leap days map to leap days within the 49 supported leap years.
    """

    def is_month_name(index: int | str) -> str:
        return f"parts[{index}] >= 'A'"

    def with_parsed_date(body: str) -> str:
        default, fallback, month_index = (
            ("'dmy'", "'mdy'", 1) if day_first else ("'mdy'", "'dmy'", 0)
        )
        return let(
            body,
            parts="regexp_extract_all(found, '[A-Za-z0-9]+', 0)",
            numbers=f"transform(parts, p -> int(coalesce(try_cast(p AS int), array_position({short_names}, left(p, 3)))))",
            layout=f"""CASE WHEN {is_month_name(0)} THEN 'mdy' WHEN length(parts[0]) = 4 THEN 'ymd'
                WHEN NOT contains(found, '/') THEN 'dmy' WHEN numbers[{month_index}] > 12 THEN {fallback} ELSE {default} END""",
            year="numbers[instr(layout, 'y') - 1]",
            day="100 * numbers[instr(layout, 'm') - 1] + numbers[instr(layout, 'd') - 1]",
            peers=f"get(filter(array({day_groups_sql}), days -> array_contains(days, day)), 0)",
        )

    full_names, short_names = (
        f"array({', '.join(text(name[:length]) for name in _MONTH_NAMES)})"
        for length in (None, 3)
    )
    days = [
        100 * day.month + day.day
        for day in (date(2001, 1, 1) + timedelta(n) for n in range(365))
    ]
    day_groups = (
        [day for day in days if day % 100 <= 12],
        [day for day in days if day % 100 > 12],
        [229],
    )
    day_groups_sql = ", ".join(
        f"CAST(split('{' '.join(map(str, group))}', ' ') AS array<int>)"
        for group in day_groups
    )
    day_field = record(
        value="int(array_position(peers, day))", low="1", size="size(peers)"
    )
    leap_year_fields = f"array({_feistel_field('int((year - 1904) div 28)', 0, 7)}, {_feistel_field('int((year - 1904) div 4 % 7)', 0, 7)})"
    formatted_part = f"""CASE WHEN {is_month_name("n")}
            THEN left({full_names}[moved[n] - 1], if(array_contains({full_names}, parts[n]), 9, 3))
        WHEN is_padded THEN format_string('%02d', moved[n]) ELSE string(moved[n]) END"""
    formatted_date = let(
        _replace_symbols(
            f"transform(sequence(0, 2), n -> {formatted_part})", "[A-Za-z0-9]+"
        ),
        new_day="if(size(peers) > 1, peers[new[0] - 1], day)",
        by_letter="map('y', if(size(peers) > 1, new[1], 1904 + 28 * new[0] + 4 * new[1]), "
        "'m', int(new_day div 100), 'd', new_day % 100)",
        moved="transform(sequence(1, 3), n -> by_letter[substr(layout, n, 1)])",
        is_padded=rf"if({is_month_name(0)} OR {is_month_name(1)}, found RLIKE r'\b0', NOT found RLIKE r'\b\d\b')",
    )
    month_pattern = f"(?=[A-Z])(?:{'|'.join(dict.fromkeys([*_MONTH_NAMES, *(name[:3] for name in _MONTH_NAMES)]))})"
    return _PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|"
        rf"(?:\d\d?(?:/\d\d?/|\.\d\d?\.| {month_pattern} )|{month_pattern} \d\d?, )(?:19|20)\d\d",
        with_parsed_date(
            "peers IS NOT NULL AND year div 100 IN (19, 20) AND (size(peers) > 1 OR year % 4 = 0 AND year > 1900)"
        ),
        with_parsed_date(
            f"if(size(peers) > 1, array({day_field}, {_feistel_field('year', 1900, 200)}), {leap_year_fields})"
        ),
        with_parsed_date(formatted_date),
    )


def _north_american_phone_format() -> _PiiFormat:
    """Build the North American phone format.

    Area codes and exchanges must start with 2-9. After "+1", a leading 0 or 1 is also accepted and maps to 0 or 1.
    """
    leading_field = (
        f"if(d < 2, {_feistel_field('d', 0, 2)}, {_feistel_field('d', 2, 8)})"
    )
    return _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        "startswith(found, '+') OR least(element_at(digits, -10), element_at(digits, -7)) > 1",
        f"transform(slice(digits, -10, 10), (d, n) -> if(n IN (0, 3), {leading_field}, {_feistel_field('d', 0, 10)}))",
        _replace_symbols("concat(slice(digits, 1, size(digits) - 10), new)"),
    )


def _international_phone_format() -> _PiiFormat:
    """Build the international phone format, preserving the first three digits, which contain the country code."""
    return _PiiFormat(
        "international phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        "size(digits) >= 9 AND size(digits) <= 15",
        f"transform(slice(digits, 4, 12), d -> {_feistel_field('d', 0, 10)})",
        _replace_symbols("concat(slice(digits, 1, 3), new)"),
    )


def _feistel_field(value: str, low: int, size: int) -> str:
    return record(value=value, low=str(low), size=str(size))


def _character_field(code: str, first_letter: str) -> str:
    return f"if({code} <= {ord('9')}, {_feistel_field(code, ord('0'), 10)}, {_feistel_field(code, ord(first_letter), 26)})"


def _numbers(pattern: str) -> str:
    return f"CAST(regexp_extract_all(found, r'{pattern}', 0) AS array<int>)"


def _replace_symbols(symbols: str, pattern: str = "[0-9]") -> str:
    """Build SQL that replaces successive matches of ``pattern`` in ``found`` with ``symbols``."""
    segments = f"zip_with(split(found, '{pattern}'), {symbols}, (gap, symbol) -> gap || coalesce(string(symbol), ''))"
    return f"array_join({segments}, '')"


def _extract_alphanumerics(value: str) -> str:
    return f"regexp_extract_all({value}, '[A-Za-z0-9]', 0)"


def _replace_preserving_case(symbols: str) -> str:
    """Build SQL that replaces the leading alphanumerics in ``found`` with ``symbols``, preserving the original case."""
    match_case = "(old, symbol) -> coalesce(if(old = lower(old), lower(symbol), upper(symbol)), old)"
    return _replace_symbols(
        f"zip_with({_extract_alphanumerics('found')}, {symbols}, {match_case})",
        "[A-Za-z0-9]",
    )
