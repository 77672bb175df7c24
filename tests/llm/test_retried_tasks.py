"""Test retries of tasks that write files directly and crash mid-write, simulating executor loss.

A local session only retries tasks if configured to at startup, so the jobs run in a separate process.
"""

from __future__ import annotations

import os
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from itertools import accumulate
from multiprocessing import get_context
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text
from tillstone import build_session
from tillstone.llm import token_files, warc
from tillstone.llm.files import RollingWriter
from tillstone.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path

TEXTS = [generate_text(seed, 30) for seed in range(60)]
VOCABULARY = "byte_bpe_50k.json"

# Synthetic partial record that a failing task leaves at the end of its file.
PARTIAL_RECORD = b"half a record"


def write_with_dying_tasks_and_read(folder: Path) -> tuple[list, list]:
    class FailingWriter(RollingWriter):
        def append(self, content: bytes) -> tuple[str, int]:
            location = super().append(content)
            if TaskContext.get().attemptNumber() == 0:
                super().append(PARTIAL_RECORD)
                self.close()
                os._exit(1)
            return location

    warc.RollingWriter = token_files.RollingWriter = FailingWriter
    with build_session(
        "local[2,3]", {"spark.sql.shuffle.partitions": "2", "spark.log.level": "OFF"}
    ) as spark:
        docs_df = documents(spark, TEXTS)
        archive_dir = str(folder / "archive")
        tokens_dir = str(folder / "tokens")
        pages_df = docs_df.selectExpr(
            "doc_id AS page_id",
            "'https://example.org/' || doc_id AS url",
            "text AS html",
        )
        warc.write_archive(pages_df, archive_dir, datetime(2025, 1, 1, tzinfo=UTC))
        token_files.write_token_files(
            docs_df, tokens_dir, resolve_tokenizer_path(VOCABULARY), end_id=1
        )
        records_df = warc.read_records(pages_df, archive_dir).select(
            "page_id", "payload"
        )
        return sorted(records_df.collect()), sorted(
            token_files.read_token_files(spark, tokens_dir).collect()
        )


def test_retries_ignore_partial_files_without_losing_or_duplicating_rows(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        records, token_rows = pool.submit(
            write_with_dying_tasks_and_read, tmp_path
        ).result()

    for pattern in ("archive/*.warc.gz", "tokens/*.svb"):
        assert any(
            path.read_bytes().endswith(PARTIAL_RECORD)
            for path in tmp_path.glob(pattern)
        )
    assert records == list(enumerate(text.encode() for text in TEXTS))
    ids = [
        [*encoding.ids, 1]
        for encoding in Tokenizer.from_file(
            resolve_tokenizer_path(VOCABULARY)
        ).encode_batch_fast(TEXTS)
    ]
    assert [
        np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist() for row in token_rows
    ] == ids
    assert [row.start for row in token_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
