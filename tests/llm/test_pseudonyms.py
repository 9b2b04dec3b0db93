"""Tests that pseudonymization is one-to-one, preserves formats and produces valid values.

All PII and keys in this module are synthetic.
"""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.llm.pseudonyms import pseudonymize
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import sort_rows, collect_rows

PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "123-45-6789": "ssn",
    "+1 (988) 555-2485": "phone",
    "988.555.2485": "phone",
    "+44 20 7946 0958": "phone",
    "+1 (013) 555-9871": "phone",
    "(212) 155-0100": "phone",
    "+19885552485": "phone",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "192.0.2.133": "ip",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Jo.Doe42@mail8.example.com": "email",
    "jo.doe42@mail8.example.com": "email",
}
NON_PII_TEXTS = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00, XDE89370400440532013000, DE893704004405320130001",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000",
    "256.1.1.1 1.2.3.4.5 version 2.0.",
    "2023-02-29 31.04.2020 1850-01-01",
    "id4111111111111111 41111111111111111111111",
    "me@home, @handle, 123-555-0100",
]


def pseudonymize_texts(spark, texts, key="test key"):
    result_df = pseudonymize(documents(spark, enumerate(texts)), key)
    return [text for _, text in collect_rows(result_df, "doc_id", "text")]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def passes_luhn(number):
    terms = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def iban_remainder(iban):
    chars = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_VALUES, pseudonymize_texts(spark, PII_VALUES)))


def test_replaces_values_and_preserves_formats(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and format_mask(pseudonym) == format_mask(value)
        assert PII_VALUES[value] != "card" or (
            passes_luhn(pseudonym) and pseudonym[0] == value[0]
        )
        assert PII_VALUES[value] != "iban" or iban_remainder(pseudonym) == 1


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    card, spaced_card, _, _, phone, dotted_phone, *_ = pseudonyms.values()
    *_, iso_date, german_date, us_date, mixed_case_email, lowercase_email = (
        pseudonyms.values()
    )
    assert (
        card == extract_digits(spaced_card)
        and extract_digits(phone) == f"1{extract_digits(dotted_phone)}"
    )
    iban = "DE89 3704 0044 0532 0130 00"
    assert pseudonyms[iban].replace(" ", "") == pseudonyms[iban.replace(" ", "")]
    parsed_date = datetime.fromisoformat(iso_date)
    assert (german_date, us_date) == (
        f"{parsed_date:%d.%m.%Y}",
        f"{parsed_date:%m/%d/%Y}",
    )
    assert mixed_case_email.lower() == lowercase_email and lowercase_email.endswith(
        ".com"
    )


def test_pseudonyms_are_consistent_across_documents_and_non_pii_is_unchanged(
    spark, pseudonyms
):
    def make_text(values):
        return (
            "😀 "
            + " ".join(values)
            + ", é\n"
            + "filler 7 " * 50_000
            + f"({values[0]})."
        )

    rows = [
        *make_edge_case_rows(0),
        *enumerate(NON_PII_TEXTS, 50),
        (60, "a" * 300_000 + "@"),
    ]
    result_df = pseudonymize(
        documents(spark, [*rows, (99, make_text(list(PII_VALUES)))]), "test key"
    )
    expected = [(*row, []) for row in rows]
    expected.append(
        (99, make_text(list(pseudonyms.values())), [*PII_VALUES.values(), "card"])
    )
    assert collect_rows(result_df) == sort_rows(expected)


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    assert not set(pseudonymize_texts(spark, PII_VALUES, "other key")) & set(
        pseudonyms.values()
    )


def test_distinct_values_map_to_distinct_valid_pseudonyms(spark):
    ip_addresses = [".".join(f"{number:04}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73_049, 97), 73_048]
    ]
    ssns = [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    pseudonymized = iter(pseudonymize_texts(spark, [*ip_addresses, *dates, *ssns]))

    assert {ipaddress.ip_address(next(pseudonymized)) for _ in ip_addresses} == set(
        map(ipaddress.ip_address, ip_addresses)
    )
    date_pseudonyms = {date.fromisoformat(next(pseudonymized)) for _ in dates}
    assert len(date_pseudonyms) == len(dates) and all(
        1900 <= day.year <= 2099 for day in date_pseudonyms
    )
    ssn_pseudonyms = set(pseudonymized)
    assert len(ssn_pseudonyms) == len(ssns)
    assert not any(re.search("^(000|666|9)|-00-|0000$", ssn) for ssn in ssn_pseudonyms)


def test_phone_pseudonyms_are_distinct_and_match_original_validity(spark):
    def check_area_and_exchange_codes(phone):
        return phone[1] > "1", phone[6] > "1"

    phones = [
        f"({area:03}) {first_digit}55-0100"
        for area in range(0, 1000, 7)
        for first_digit in range(10)
    ]
    pseudonymized = pseudonymize_texts(spark, phones)
    assert len(set(pseudonymized)) == len(phones) and not set(pseudonymized) & set(
        phones
    )
    assert list(map(check_area_and_exchange_codes, pseudonymized)) == list(
        map(check_area_and_exchange_codes, phones)
    )


def test_iban_pseudonyms_are_distinct_valid_and_preserve_country_code(spark):
    ibans = [f"NO{98 - iban_remainder(f'NO00{n:011}'):02}{n:011}" for n in range(500)]
    pseudonymized = set(pseudonymize_texts(spark, ibans))
    assert len(pseudonymized) == len(ibans) and not pseudonymized & set(ibans)
    assert all(
        iban.startswith("NO") and iban_remainder(iban) == 1 for iban in pseudonymized
    )


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize_texts(spark, [], key="")
