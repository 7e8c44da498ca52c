"""Tests that pseudonyms are valid, consistent, collision-free and reversible. All PII here is synthetic."""

from __future__ import annotations

import hmac
import random
import re
from datetime import date, timedelta
from hashlib import sha256
from ipaddress import IPv4Address

import pytest

from tallywick.llm.pseudonyms import (
    derive_key_from_content,
    pseudonymize,
    depseudonymize,
)
from tests.llm.support import create_df, to_sorted_tuples, make_edge_case_documents

MASKING_KEY = "key made up for the test"


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) << n % 2, 10))
            for n, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(text: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in (text[4:] + text[:4]).replace(" ", "")))
        % 97
        == 1
    )


VALID_IDENTIFIERS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "4111\xa01111\xa01111\u202f1111": passes_luhn,
    "gb82west12345698765432": passes_mod_97,
    "3782-822463-10005": passes_luhn,
    "GB82WEST12345698765432": passes_mod_97,
    "GB82 WEST 1234 5698 7654 32": passes_mod_97,
    "192.0.2.44": IPv4Address,
    "123-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "1984-02-29": date.fromisoformat,
    "29.02.1984": lambda text: date(*map(int, text.split(".")[::-1])),
    "29/02/1984": lambda text: date(*map(int, text.split("/")[::-1])),
    "+1 (212) 555-0143": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}").fullmatch,
    "212-555-0143": re.compile(r"[2-9]\d\d-[2-9]\d\d-\d{4}").fullmatch,
    "+44 20 7946 0958": re.compile(r"\+44 2\d \d{4} \d{4}").fullmatch,
    "jo.81@mail7.example.com": re.compile(
        r"[a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"
    ).fullmatch,
    "Jo.81@Mail7.example.com": re.compile(r"[A-Z][a-z]\.\d\d@[A-Z].*").fullmatch,
}
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "GB00WEST12345698765432",
        "300.1.2.3",
        "01.2.3.4",
        "1.2.3.4.5",
        "666-45-6789",
    ),
    *(
        "1983-02-29",
        "1899-12-31",
        "123-155-0143",
        "x4111111111111111",
        "0.4111111111111111",
        "version 3.0, 42",
    ),
]


def pseudonymize_texts(spark, texts, key: str = MASKING_KEY) -> list[str]:
    return [
        row.text
        for row in sorted(
            pseudonymize(create_df(spark, enumerate(texts)), key).collect()
        )
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    actual = pseudonymize_texts(
        spark,
        [
            *VALID_IDENTIFIERS,
            *(f"Write to {value}. Or ({value})" for value in VALID_IDENTIFIERS),
            *INVALID_IDENTIFIERS,
        ],
    )
    pseudonyms = dict(zip(VALID_IDENTIFIERS, actual))
    for value, is_valid in VALID_IDENTIFIERS.items():
        assert (
            pseudonyms[value] != value
            and len(pseudonyms[value]) == len(value)
            and is_valid(pseudonyms[value])
        )
    assert actual[len(VALID_IDENTIFIERS) :] == [
        *(f"Write to {pseudonyms[v]}. Or ({pseudonyms[v]})" for v in VALID_IDENTIFIERS),
        *INVALID_IDENTIFIERS,
    ]

    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == pseudonyms["GB82WEST12345698765432"]
    )
    assert (
        extract_digits(pseudonyms["4111\xa01111\xa01111\u202f1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["gb82west12345698765432"]
        == pseudonyms["GB82WEST12345698765432"].lower()
    )
    assert pseudonyms["29.02.1984"].split(".")[::-1] == pseudonyms["1984-02-29"].split(
        "-"
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0143"]) == "1" + extract_digits(
        pseudonyms["212-555-0143"]
    )
    assert (
        pseudonyms["Jo.81@Mail7.example.com"].lower()
        == pseudonyms["jo.81@mail7.example.com"]
    )
    assert not set(pseudonyms.values()) & set(
        pseudonymize_texts(spark, VALID_IDENTIFIERS, key="another made-up key")
    )


def test_detects_identifiers_adjacent_to_other_numbers(spark):
    card = "4111 1111 1111 1111"
    belgian_iban = "BE68 5390 0754 7034"
    french_iban = "FR14 2004 1010 0505 0001 3M02 606"
    cases = [
        *(
            (card, template)
            for template in ("since 2024 {}", "{} 1225", "1999 2024 {} 1225")
        ),
        (card.replace(" ", "-"), "2024-{}"),
        (card.replace(" ", ""), "卡号{}号"),
        ("212-555-0143", "電話{}"),
        *((belgian_iban, template) for template in ("{} 100 euros", "{} 2024")),
        (french_iban, "{} 12"),
        ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", "to {}."),
    ]
    actual = pseudonymize_texts(
        spark,
        [text for value, template in cases for text in (value, template.format(value))],
    )
    for (value, template), standalone, embedded in zip(
        cases, actual[::2], actual[1::2], strict=True
    ):
        assert standalone != value and embedded == template.format(standalone)

    masked_card, masked_date, *combined = pseudonymize_texts(
        spark, [card, "2024-01-31", f"{card} 2024-01-31", f"{card} {card}"]
    )
    assert combined == [f"{masked_card} {masked_date}", f"{masked_card} {masked_card}"]


def reference_feistel(kind: str, fields: list[tuple[int, int, int]]) -> list[int]:
    """Apply the Feistel permutation in pure Python to (value, minimum, domain size) fields."""
    state = [value for value, _, _ in fields]
    tweak = f"{kind} {','.join(str(size) for *_, size in fields)}"
    for round_index in range(10):
        message = f"{tweak} {round_index} {','.join(map(str, state[1 - round_index % 2 :: 2]))}"
        round_key = hmac.digest(MASKING_KEY.encode(), message.encode(), "sha256").hex()
        for n in range(round_index % 2, len(state), 2):
            _, minimum, size = fields[n]
            state[n] = (
                minimum
                + (
                    state[n]
                    - minimum
                    + int(sha256(f"{round_key}{n}".encode()).hexdigest()[:15], 16)
                )
                % size
            )
    return state


def test_card_sequences_of_any_length_match_reference(spark):
    def format_with_check_digit(payload: str) -> str:
        card_number = next(
            payload + check_digit
            for check_digit in "0123456789"
            if passes_luhn(payload + check_digit)
        )
        return " ".join(re.findall("....", card_number))

    def make_card_pair(payload: str) -> tuple[str, str]:
        permuted = reference_feistel(
            "card", [(int(digit), 0, 10) for digit in payload[1:]]
        )
        return format_with_check_digit(payload), format_with_check_digit(
            payload[0] + "".join(map(str, permuted))
        )

    rng = random.Random(3)
    rows = [
        [
            ("2024", "2024"),
            make_card_pair("411111111111111"),
            make_card_pair("555555555555444"),
        ]
    ]
    for count in [1] * 200 + [2, 3, 40] * 3:
        year = str(rng.randrange(1990, 2030))
        rows.append(
            [
                (year, year),
                *(
                    make_card_pair(str(rng.randrange(4 * 10**14, 6 * 10**14)))
                    for _ in range(count)
                ),
            ]
        )
    inputs, expected = (
        [" ".join(values) for values in column]
        for column in zip(*(zip(*row) for row in rows))
    )
    filler = " and so on." * 100
    assert pseudonymize_texts(spark, [*inputs, f"{filler} ".join(inputs)]) == [
        *expected,
        f"{filler} ".join(expected),
    ]


@pytest.mark.parametrize("day_first", [True, False])
def test_date_pseudonyms_are_consistent_across_formats(spark, day_first):
    non_leap_dates = [date(2001, 1, 1) + timedelta(n) for n in range(365)]

    def permute_date(day: date) -> date:
        if (day.month, day.day) == (2, 29):
            high, low = reference_feistel(
                "date", [(part, 0, 7) for part in divmod((day.year - 1904) // 4, 7)]
            )
            return day.replace(1904 + 28 * high + 4 * low)
        domain = [
            candidate
            for candidate in non_leap_dates
            if (candidate.day > 12) == (day.day > 12)
        ]
        position, year = reference_feistel(
            "date",
            [
                (domain.index(day.replace(2001)) + 1, 1, len(domain)),
                (day.year, 1900, 200),
            ],
        )
        return domain[position - 1].replace(year)

    def format_variants(day: date, original: date) -> str:
        default_format, swapped_format = ("%d/%m/%Y", "%m/%d/%Y")[
            :: 1 if day_first else -1
        ]
        reversible_formats = [
            "%Y-%m-%d",
            "%d.%m.%Y",
            default_format,
            "%-d %B %Y",
            "%B %-d, %Y",
            *[swapped_format] * (original.day > 12),
        ]
        lossy_formats = [default_format.replace("%", "%-"), "%-d.%-m.%Y"] * (
            min(original.day, original.month) < 10
        )
        lossy_formats += ["%b %-d, %Y"] * (original.month != 5)
        return "|".join(
            "; ".join(map(day.strftime, formats))
            for formats in (reversible_formats, lossy_formats)
        )

    days = [date(1984, 1, 1) + timedelta(n) for n in range(366)]
    texts = [
        *(format_variants(day, day) for day in days),
        "29 February 1900; 31 April 1984; 2/29/1983; 13/13/1984",
    ]
    masked_rows = sorted(
        pseudonymize(
            create_df(spark, enumerate(texts)),
            MASKING_KEY,
            day_first=day_first,
            count_as=None,
        ).collect()
    )
    assert [row.text for row in masked_rows] == [
        *(format_variants(permute_date(day), day) for day in days),
        texts[-1],
    ]
    assert len(set(map(permute_date, days))) == len(days)
    restored_rows = sorted(
        depseudonymize(
            create_df(spark, map(tuple, masked_rows)), MASKING_KEY, day_first=day_first
        ).collect()
    )
    assert [row.text.partition("|")[0] for row in restored_rows] == [
        text.partition("|")[0] for text in texts
    ]


def test_permutes_full_domain_without_collisions(spark):
    addresses = [
        f"{a}@{b}.it" for a in "abcdefghijklmnopqrstuvwxyz" for b in "0123456789"
    ]
    (actual,) = pseudonymize_texts(spark, [" ".join(addresses)])
    assert actual.split() != addresses == sorted(actual.split())


def test_depseudonymize_restores_original_texts(spark):
    timestamps = " ".join(
        f"{date(1900, 1, 1) + timedelta(n)}T08:00"
        for n in (*range(0, 73_049, 365), 73_048)
    )
    ssns = " ".join(f"{area:03d}-99-0001" for area in (1, 665, 667, 899))
    docs = create_df(
        spark,
        enumerate(
            [
                ", ".join([*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]),
                " ".join(VALID_IDENTIFIERS),
                timestamps,
                ssns,
                None,
            ]
        ),
    )
    masked_df = pseudonymize(docs, MASKING_KEY)
    assert [row.n_pseudonyms for row in sorted(masked_df.collect())] == [
        len(VALID_IDENTIFIERS),
        len(VALID_IDENTIFIERS),
        202,
        4,
        0,
    ]
    assert to_sorted_tuples(
        depseudonymize(masked_df, MASKING_KEY).drop("n_pseudonyms")
    ) == to_sorted_tuples(docs)


def test_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark, capsys):
    docs = make_edge_case_documents(spark)
    masked_df = pseudonymize(docs, MASKING_KEY, count_as=None)
    assert to_sorted_tuples(masked_df) == to_sorted_tuples(docs)
    assert pseudonymize(create_df(spark, []), MASKING_KEY).isEmpty()
    masked_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, "")


def test_derived_key_depends_on_content_but_not_row_order(spark):
    original_key, reordered_key, modified_key = (
        derive_key_from_content(create_df(spark, enumerate(texts)))
        for texts in ("ab", "ba", "ac")
    )
    assert original_key == reordered_key != modified_key
