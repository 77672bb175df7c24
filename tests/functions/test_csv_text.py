"""All the CSV text here, sound or damaged, is made up for the tests."""

from __future__ import annotations

from itertools import product

from pyspark.sql.functions import col

from tests.support import create_df, collect_rows
from tillstone.functions.csv_text import csv_fields, csv_header, csv_lines


def generate_all_strings(alphabet: str, max_length: int) -> list[tuple[str]]:
    return [
        ("".join(chars),)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def reference_split_csv_line(line: str) -> list[str] | None:
    raw_fields = [""]
    for character in line:
        if character == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for raw in raw_fields:
        if '"' not in raw:
            fields.append(raw)
        elif (
            len(raw) > 1
            and raw[0] == raw[-1] == '"'
            and '"' not in raw[1:-1].replace('""', "")
        ):
            fields.append(raw[1:-1].replace('""', '"'))
        else:
            return None
    return fields


def test_csv_fields_matches_reference_on_all_short_lines(spark):
    lines_df = create_df(spark, "line string", generate_all_strings('😀," ', 6))
    for line, fields in collect_rows(lines_df.select("line", csv_fields(col("line")))):
        assert fields == reference_split_csv_line(line), line


def test_csv_fields_handles_very_long_lines(spark):
    many_fields = ",".join(['"a,b"'] * 50_000)
    many_quotes = '"' + '""' * 100_000 + '"'
    df = create_df(
        spark, "line string", [(many_fields,), (many_quotes,), (many_fields + '"',)]
    )
    assert collect_rows(df.select(csv_fields(col("line")))) == [
        (["a,b"] * 50_000,),
        (['"' * 100_000],),
        (None,),
    ]


def test_csv_header_returns_first_non_empty_line(spark):
    texts_df = create_df(spark, "text string", generate_all_strings("a\r\n\N{BOM}", 5))
    for text, lines, header in collect_rows(
        texts_df.select("text", csv_lines("text"), csv_header("text"))
    ):
        assert lines == text.removeprefix("\N{BOM}").replace("\r\n", "\n").split("\n")
        assert header == next(filter(None, lines), "")
