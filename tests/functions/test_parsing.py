"""The unreadable values here are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import BinaryType, BooleanType, IntegerType

from tests.support import create_df, collect_rows
from tillstone.functions.parsing import parse
from tillstone.functions.text import normalize_identifier, normalize_text, trim_to_null
from tillstone.schemas import DAY, ID, PRICE, TIME

# Per data type: valid inputs with their expected values, and invalid inputs that parse to null.
CASES = {
    IntegerType(): (
        {
            "7": 7,
            "+7": 7,
            "-007": -7,
            " \t7\r\n": 7,
            "2147483647": 2**31 - 1,
            "0" * 50 + "1": 1,
        },
        ["2147483648", "7.0", "1e3", "1 2", "٣", "+", "7\x0b", "7\xa0", "0x1F"],
    ),
    ID: ({"-9223372036854775808": -(2**63)}, ["9223372036854775808", "5L"]),
    PRICE: (
        {
            "5": Decimal("5.00"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.004": Decimal("0.00"),
            "0.004" + "9" * 60: Decimal("0.00"),
            "0" * 60 + "2.5": Decimal("2.50"),
            " +99999999.99\n": Decimal("99999999.99"),
        },
        ["99999999.995", "1" * 60, ".5", "5.", "1,50", "1e2", "NaN", "$5"],
    ),
    DAY: (
        {
            "2024-02-29": date(2024, 2, 29),
            "\t2024-03-01\n": date(2024, 3, 1),
            "2024-03-01T": date(2024, 3, 1),
            "2024-03-01 at\nnoon": date(2024, 3, 1),
            "0001-01-01": date(1, 1, 1),
            "9999-12-31": date(9999, 12, 31),
        },
        [
            "2025-02-29",
            "2024",
            "2024-03",
            "2024-3-1",
            "01/03/2024",
            "2024-03-01x",
            "0000-01-01",
            "today",
        ],
    ),
    TIME: (
        {
            "2024-03-10": datetime(2024, 3, 10),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            " 2024-03-10T02:30:00.25\n": datetime(2024, 3, 10, 2, 30, 0, 250_000),
            "1500-01-01 00:00:00": datetime(1500, 1, 1),
        },
        [
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-03-10 02:30",
            "2024-03-10 02:30:00Z",
            "2024-03-10T",
            "now",
        ],
    ),
    BooleanType(): (
        {"1": True, "0": False, " TRUE ": True, "false": False},
        ["yes", "2", "10"],
    ),
}


@pytest.mark.parametrize(("zone", "ansi"), [("UTC", True), ("America/New_York", False)])
@pytest.mark.parametrize(
    "data_type", CASES, ids=lambda data_type: data_type.simpleString()
)
def test_parse_accepts_only_documented_formats_regardless_of_session_config(
    spark, data_type, zone, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid_cases, invalid_inputs = CASES[data_type]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None, "", " "])}
    texts_df = create_df(session, "text string", [(text,) for text in expected])
    assert (
        dict(collect_rows(texts_df.select("text", parse("text", data_type))))
        == expected
    )


def test_parse_rejects_unsupported_type():
    with pytest.raises(TypeError):
        parse("text", BinaryType())


def test_trimming_removes_spaces_only(spark):
    texts_df = create_df(
        spark, "text string", [(" Ä b ",), ("\tA\xa0",), ("  ",), (None,)]
    )
    cleaned = collect_rows(
        texts_df.select(trim_to_null("text"), normalize_text("text"))
    )
    assert cleaned == [
        ("Ä b", "ä b"),
        ("\tA\xa0", "\ta\xa0"),
        (None, None),
        (None, None),
    ]


def test_normalize_identifier_ignores_case_and_separators():
    assert (
        normalize_identifier("OrderDetailID")
        == normalize_identifier(" order_detail_id")
        != normalize_identifier("order_id")
    )
