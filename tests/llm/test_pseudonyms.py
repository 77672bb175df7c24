from __future__ import annotations

import re
from datetime import datetime
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
    create_documents_df,
)
from tillstone.llm.feistel import FeistelCipher
from tillstone.llm.pseudonyms import pseudonymize, restore

# The key and all PII and credentials in this module are synthetic test data.
KEY = "not a real key"
VALUES = {
    "email": ["Jo.Doe+7@mail3.example.com", "çré.ß1@example.org"],
    "password": [
        "password=0a1b2c3d4e5f6a7b8c",
        "DB_PASSWORD=Not!Real",
        '"api_key": "made-up-for-this-test"',
    ],
    "access_key": [
        "AKIA" + "MADEUP27" * 2,
        "ASIA" + "NOTAREAL" * 2,
        "ghp_" + "madeUp" * 6,
    ],
    "secret": ["0123456789abcdef0123456789abcdef01234567", "FEDCBA98" * 4],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "ip": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "phone": ["+1 (017) 555-0113", "017-555-0113", "+44 20 7946 0958", "+4930901820"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "9807915762804491",
    ],
}
ALL_VALUES = [value for values in VALUES.values() for value in values]


@pytest.fixture(scope="module")
def rows(spark):
    return sorted(
        pseudonymize(
            documents(spark, [f"See {value}, then." for value in ALL_VALUES]), KEY
        ).collect()
    )


@pytest.fixture(scope="module")
def pseudonym_of(rows):
    return {
        value: re.fullmatch(r"See (.*), then\.", row.text)[1]
        for value, row in zip(ALL_VALUES, rows)
    }


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def test_feistel_cipher_is_invertible_permutation(spark):
    digits = expr("array(id % 3, id div 3 % 10, id div 30)")
    radixes = lit([3, 10, 7])
    permuted = FeistelCipher(KEY).permute(digits, radixes, "test")
    extra_cols = [
        FeistelCipher(KEY, inverse=True).permute(permuted, radixes, "test"),
        FeistelCipher("k").permute(digits, radixes, "test"),
    ]
    original, encrypted, decrypted, by_other_key = zip(
        *spark.range(210).select(digits, permuted, *extra_cols).collect()
    )
    assert sorted(encrypted) == sorted(original) and decrypted == original
    assert sum(a == b for a, b in zip(original + by_other_key, encrypted * 2)) < 12


def test_detects_and_replaces_every_pii_kind_preserving_format(rows, pseudonym_of):
    def to_mask(value):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))

    assert [row.pii_kinds for row in rows] == [
        [kind] for kind, values in VALUES.items() for _ in values
    ]
    assert all(new != old for old, new in pseudonym_of.items())
    assert all(
        to_mask(new) == to_mask(old)
        for old, new in pseudonym_of.items()
        if old not in VALUES["ip"]
    )


def test_pseudonyms_preserve_checksum_and_ip_validity(pseudonym_of):
    def luhn_checksum(number):
        return (
            sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(number)[::-1])
            )
            % 10
        )

    assert [luhn_checksum(pseudonym_of[card]) for card in VALUES["card"]] == [
        0,
        0,
        0,
        luhn_checksum(VALUES["card"][-1]),
    ]
    for iban in (pseudonym_of[value].replace(" ", "") for value in VALUES["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(
        ip_address(pseudonym_of[address]).version == 4 for address in VALUES["ip"]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonym_of):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(pseudonym_of[value], fmt)
                for value, fmt in zip(VALUES["date"], date_formats)
            }
        )
        == 1
    )
    assert len({extract_digits(pseudonym_of[card]) for card in VALUES["card"][:2]}) == 1
    assert (
        len(
            {extract_digits(pseudonym_of[phone])[-10:] for phone in VALUES["phone"][:2]}
        )
        == 1
    )


def test_credential_pseudonyms_preserve_label_and_charset_and_match_unlabeled_form(
    spark, pseudonym_of
):
    assert re.fullmatch("password=[0-9a-f]{18}", pseudonym_of[VALUES["password"][0]])
    assert re.fullmatch("AKIA[A-Z2-7]{16}", pseudonym_of[VALUES["access_key"][0]])
    keys = VALUES["access_key"] + VALUES["secret"]
    labeled_df = pseudonymize(
        documents(spark, [f'token = "{key}"' for key in keys]), KEY
    )
    assert [row.text for row in labeled_df.collect()] == [
        f'token = "{pseudonym_of[key]}"' for key in keys
    ]


def test_restore_round_trips_long_text_with_many_pii_values(spark):
    texts = [
        " and ".join(ALL_VALUES),
        "\n".join([EDGE_CASE_TEXTS[-1], *ALL_VALUES, "at 2024-05-06T07:08"]),
    ]
    result_df = pseudonymize(documents(spark, texts), KEY)
    assert [len(row.pii_kinds) for row in result_df.collect()] == [
        len(ALL_VALUES),
        len(ALL_VALUES) + 1,
    ]
    assert [row.text for row in restore(result_df, KEY).collect()] == texts


def test_non_pii_values_and_edge_case_rows_are_unchanged(spark):
    non_pii = "2023-02-29 31.04.2020 256.1.1.1 1.2.3.4.5 666-12-3456 GB83 WEST 1234 5698 7654 32 x4111111111111111 v2.0"
    non_pii += " 3.1415926535897932 1700000000001 token = reader.next() The secret: nobody knows ASIA"
    texts = [*EDGE_CASE_TEXTS, non_pii, "1" * 50_000, "a." * 20_000 + "@"]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (None, "a"), (4, "a")]),
        "pii_kinds",
        "kinds",
    )
    result_df = pseudonymize(docs, KEY)
    assert [row.asDict() for row in result_df.collect()] == [
        row.asDict() | {"pii_kinds": []} for row in docs.collect()
    ]
    assert pseudonymize(docs.limit(0), KEY).collect() == []
