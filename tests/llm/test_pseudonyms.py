"""Tests for format-preserving pseudonymisation. All numbers, addresses and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from marketflow.llm import queries
from marketflow.llm.feistel import permute
from marketflow.llm.pseudonyms import pseudonymise
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents,
    make_edge_case_documents,
)
from tests.support import get_query_plan

SECRET = "made up"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "Jo.Müller+7@mail.example.com": "email",
}


def pseudonymise_texts(spark, texts, secret: str = SECRET, **options) -> list[str]:
    return [
        row["text"]
        for row in collect_dicts(
            pseudonymise(make_documents(spark, texts), secret, **options)
        )
    ]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    rows = collect_dicts(pseudonymise(make_documents(spark, PII_SAMPLES), SECRET))
    assert [row["replaced"] for row in rows] == [
        [pii_type] for pii_type in PII_SAMPLES.values()
    ]
    return {value: row["text"] for value, row in zip(PII_SAMPLES, rows)}


def test_feistel_network_permutes_full_domain_and_is_invertible(spark):
    symbols = "array(id % 3, id DIV 3 % 10, id DIV 30)"
    radices = "array(3, 10, 7)"
    permuted = spark.range(210).selectExpr(
        f"{symbols} AS plain", f"{permute(symbols, radices, SECRET, 'x')} AS mixed"
    )
    rows = permuted.selectExpr(
        "*", f"{permute('mixed', radices, SECRET, 'x', inverse=True)} AS back"
    ).collect()
    assert sorted(row.mixed for row in rows) == sorted(row.plain for row in rows)
    assert (
        all(row.back == row.plain for row in rows)
        and sum(row.mixed == row.plain for row in rows) < 6
    )


def test_pseudonyms_differ_but_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        if PII_SAMPLES[value] == "card":
            assert passes_luhn(pseudonym)
        if PII_SAMPLES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms["078-05-1120"]
    )
    assert pseudonyms["+44 20 7946 0958"].startswith("+44")
    assert pseudonyms["Jo.Müller+7@mail.example.com"].endswith(".com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "02/29/1984": "%m/%d/%Y",
        "29.02.1984": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_in_free_text_are_consistent_keyed_and_reversible(spark, pseudonyms):
    texts = [
        " ".join(f"See {value}." for value in PII_SAMPLES),
        "!! ".join(PII_SAMPLES),
        "at 1984-02-29T10:00:00Z",
    ]
    texts.append(
        "+1 (202) 555-0143 192.0.2.17 4111111111111111 4111111111111111 电话202.555.0143"
    )
    expected = [
        re.sub(
            "|".join(map(re.escape, PII_SAMPLES)),
            lambda match: pseudonyms[match[0]],
            text,
        )
        for text in texts
    ]
    assert (
        pseudonymise_texts(spark, texts)
        == expected
        != pseudonymise_texts(spark, texts, "another")
    )
    assert pseudonymise_texts(spark, expected, inverse=True) == texts


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73_049, 97), 73_048)
    ]
    pseudonymised_dates = set(
        map(date.fromisoformat, pseudonymise_texts(spark, [" ".join(dates)])[0].split())
    )
    assert len(pseudonymised_dates) == len(dates) and all(
        1900 <= day.year <= 2099 for day in pseudonymised_dates
    )


def test_non_pii_lookalikes_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-05-1120",
        "300.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
    ]
    texts += [
        "2023-02-30",
        "1899-12-31",
        "version 2.0.",
        "x4111111111111111",
        "0.4111111111111111",
        "a@b",
        "+1 23",
    ]
    assert pseudonymise_texts(spark, texts) == texts


def test_job_replaces_all_valid_pii_without_python_udfs(spark, sample):
    result = queries.pseudonymised_documents(spark, sample)
    pii_pattern = re.compile(
        r"(?i)\S+@mail\d\.example\.com|\d{16}(?![\w\"])|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
    )
    original_texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for original, row in zip(original_texts, collect_dicts(result), strict=True):
        pii_values = [
            value
            for value in pii_pattern.findall(original)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in row["text"] for value in pii_values) and len(
            row["replaced"]
        ) == len(pii_values)
        assert len(row["text"]) == len(original) and (
            pii_values or row["text"] == original
        )
    assert "Python" not in get_query_plan(result)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_dicts(pseudonymise(docs, SECRET))
    assert rows == [row | {"replaced": []} for row in collect_dicts(docs)]
    assert_extra_columns_preserved(rows)
    long_text = "1" * 100_000 + " a." * 50_000
    assert (
        pseudonymise_texts(spark, [f"{long_text} 192.0.2.17"])[0].removeprefix(
            long_text
        )
        == f" {pseudonymise_texts(spark, ['192.0.2.17'])[0]}"
    )
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(docs, "")
