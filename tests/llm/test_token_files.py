from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    create_documents_df,
)
from tillstone.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from tillstone.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def test_control_byte_encodes_four_value_lengths_low_bits_first():
    control, data = encode_values(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@pytest.mark.parametrize("count", [0, 1, 4, 5, 1003])
def test_values_of_all_byte_widths_round_trip(count):
    boundary_values = [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1]
    values = np.random.default_rng(count).choice(boundary_values, count)
    assert decode_values(*encode_values(values), count).tolist() == values.tolist()


def test_edge_case_documents_round_trip_in_id_order_across_files(
    shuffling_spark, tokenizer_path, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(80))]
    rows = [(None, "no id"), (-4, "again"), (-4, "again"), *enumerate(texts)]
    docs_df = add_conflicting_columns(
        create_documents_df(shuffling_spark, rows[::-1]), "start"
    )
    output_dir = tmp_path / "the tokens"
    write_token_files(
        docs_df, str(output_dir), tokenizer_path, end_id=1, file_bytes=100
    )

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for _, text in rows]
    )
    ids = [[*encoding.ids, 1] for encoding in encodings]
    actual = (
        read_token_files(shuffling_spark, str(output_dir)).orderBy("start").collect()
    )
    assert [np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist() for row in actual] == ids
    assert [(row.doc_id, row.start, row.n_tokens) for row in actual] == list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, ids), initial=0),
            map(len, ids),
        )
    )
    token_counts = Counter(token for document in ids for token in document)
    assert np.fromfile(output_dir / "ids_by_rank.u32", TOKEN_DTYPE).tolist() == sorted(
        token_counts, key=lambda n: (-token_counts[n], n)
    )
    file_sizes = [file.stat().st_size for file in output_dir.glob("*.svb")]
    assert len(file_sizes) > 5 and sum(file_sizes) < 1.3 * token_counts.total()


def test_ignores_orphaned_files_and_detects_corruption(spark, tokenizer_path, tmp_path):
    write_token_files(
        documents(spark, ["some words"]), str(tmp_path), tokenizer_path, end_id=1
    )
    [file] = tmp_path.glob("*.svb")
    (tmp_path / "lost.svb").write_bytes(file.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tokenizer_path, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), tokenizer_path, end_id=1
        )
