"""Synthetic documents for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Edge cases: null, blank, irregular whitespace, non-ASCII, duplicate and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "a",
    "It's  two spaces,\n\nthen\ta tab. We'll see...  ",
    "no-break\u00a0 space \u2003 em\u2028 line \x85 next\x1c sep \x00 nul",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 Привет, мир! 日本語のテキスト。 👩\u200d👩\u200d👧 ½ 2024",
    "stop<|endoftext|> go <|startoftext|>on",
    "twice the same",
    "twice the same",
    "x" * 20_000,
    "Quite a long text, again and again. " * 70_000,
]


def words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu".split()
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "doc_id long, text string"
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "odd.name"))
    )
