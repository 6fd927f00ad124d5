"""Tests that pseudonymization preserves format, validity and referential integrity.

All addresses, numbers and keys are synthetic.
"""

import ipaddress
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from termloom.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import make_documents, random_sentences
from tests.support.tables import row_multiset, column_values

KEY = "test key"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "phone": ["+1 (877) 555-5242", "877-555-5242", "(877) 555.5242", "+18775555242"],
    "abroad": ["+47 22 12 34 56", "+4722123456"],
    "date": ["2024-02-29", "2024/02/29", "29.02.2024", "02/29/2024", "29/02/2024"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    "email": ["kari.n_14@mail.example.com", "Kari.N_14@mail.example.com"],
    "ipv4": ["192.0.2.45", "10.255.100.9"],
    "ssn": ["078-05-1120", "899-99-9999"],
}
NON_PII_VALUES = [
    "4111111111111112",
    "2023-02-29 or 1850-01-01",
    "256.1.1.1 and 1.2.3.4.5",
    "666-05-1120",
    "GB83WEST12345698765432",
    "version 4.0, page 12345, a4111111111111111",
    "name@host",
    "1111 1111 1111 1111 1111 1111",
    "",
    None,
]


def pseudonymize_texts(spark, texts, key=KEY):
    return column_values(
        pseudonymize(make_documents(spark, list(enumerate(texts))), key), "text"
    )


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    pseudonymized = iter(
        pseudonymize_texts(
            spark, [value for values in PII_VALUES.values() for value in values]
        )
    )
    return {
        pii_type: [next(pseudonymized) for _ in values]
        for pii_type, values in PII_VALUES.items()
    }


def test_replaces_values_and_preserves_format(pseudonyms):
    for pii_type, values in PII_VALUES.items():
        for value, pseudonym in zip(values, pseudonyms[pii_type]):
            assert pseudonym != value and shape(pseudonym) == shape(value)


def test_pseudonyms_are_valid(pseudonyms):
    card_digits = [int(digit) for digit in reversed(pseudonyms["card"][0])]
    assert (
        sum(card_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    ) % 10 == 0
    iban = pseudonyms["iban"][1]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ipv4"]))
    assert not any(
        re.match("000|666|9|...-00|.*0000$", ssn) for ssn in pseudonyms["ssn"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for pii_type in ("card", "phone", "abroad", "iban"):
        assert len({digits(pseudonym)[-10:] for pseudonym in pseudonyms[pii_type]}) == 1
    assert len({pseudonym.lower() for pseudonym in pseudonyms["email"]}) == 1
    date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_day_first_and_month_first_dates_are_permuted_without_collisions(spark):
    start_date = datetime(1900, 1, 1)
    end_date = datetime(2100, 12, 31)
    days = [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
    date_strings = sorted(
        {
            f"{day:{date_format}}"
            for day in days
            for date_format in ("%m/%d/%Y", "%d/%m/%Y")
        }
    )
    texts = [
        ", ".join(date_strings[i : i + 1000]) for i in range(0, len(date_strings), 1000)
    ]
    docs = make_documents(spark, list(enumerate(texts))).repartition(8)
    pseudonymized = ", ".join(
        row.text for row in sorted(pseudonymize(docs, KEY).collect())
    ).split(", ")
    assert sorted(pseudonymized) == date_strings
    assert sum(new == old for new, old in zip(pseudonymized, date_strings)) < 20


def test_replaces_adjacent_values_in_long_texts(spark, pseudonyms):
    def build_text(values_by_type):
        values = " ".join(
            values_by_type[pii_type][0]
            for pii_type in ("ipv4", "phone", "card", "email", "date")
        )
        return f"Blå: {values}. {random_sentences(1, 20_000)} ({values})%%%"

    assert (
        pseudonymize_texts(spark, [build_text(PII_VALUES)] * 2)
        == [build_text(pseudonyms)] * 2
    )
    assert (
        pseudonymize_texts(spark, PII_VALUES["card"][:1], "another key")
        != pseudonyms["card"][:1]
    )


def test_detects_pii_next_to_other_words_and_numbers(spark):
    values = ["4111 1111 1111 1111", "BE68 5390 0754 7034", "2024-02-29"]
    templates = [
        "in 2021 {0} was used",
        "{0} 0427 and 1999 2021 {0}-0427",
        "{0} {0} {0}",
        "2021 {0} {2}",
        "2021 {0} 12345",
        "{1} EUR 20, {1} BANK, {1} {0}",
        "1111 " * 20_000 + "2021 {0}",
    ]
    standalone_pseudonyms = pseudonymize_texts(spark, values)
    assert not set(standalone_pseudonyms) & set(values)
    texts = [template.format(*values) for template in templates]
    assert pseudonymize_texts(spark, texts) == [
        template.format(*standalone_pseudonyms) for template in templates
    ]


def test_preserves_non_pii_text_and_other_columns(spark):
    docs = make_documents(
        spark, [(None, text) for text in NON_PII_VALUES], ["digits", "value", "x"]
    )
    assert row_multiset(pseudonymize(docs, KEY)) == row_multiset(docs)
    assert pseudonymize(make_documents(spark, []), KEY).collect() == []


def test_feistel_network_is_a_permutation(spark):
    numbers = F.expr("array(int(id % 3), int(id div 3 % 10), int(id div 30))")
    permuted = spark.range(3 * 10 * 7).select(
        feistel_permute(numbers, F.lit([3, 10, 7]), F.lit("t"), KEY)
    )
    assert row_multiset(permuted) == row_multiset(
        spark.range(3 * 10 * 7).select(numbers)
    )


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    pseudonymize(spark.range(1).selectExpr("string(id) AS text"), KEY).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
