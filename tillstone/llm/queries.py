"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a table directory."""

from __future__ import annotations

import warnings
from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tillstone.llm.byte_bpe import round_trip
from tillstone.llm.byte_network import ByteNetwork
from tillstone.llm.jaccard_join import JaccardJoin
from tillstone.llm.licenses import scan_licenses
from tillstone.llm.packing import chunk_documents, pack
from tillstone.llm.pseudonyms import pseudonymize
from tillstone.llm.quality import fit_quality_model, score_quality
from tillstone.llm.token_files import read_token_files, write_token_files
from tillstone.llm.tokenizing import resolve_tokenizer_path
from tillstone.llm.top_k import TopK, quantize
from tillstone.llm.warc import read_records, write_archive
from tillstone.settings import run_date
from tillstone.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 4096

# Spark config that holds the pseudonymization key. The name contains "secret", so Spark redacts its value in logs.
PSEUDONYM_SECRET_CONF = "spark.tillstone.pseudonyms.secret"

_BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
_WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the quality model."""
    return expr("crc32(cast(doc_id AS string)) % 4 <=> 2")


def train_quality_model(docs: DataFrame, folder: str) -> ByteNetwork:
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").where(~is_held_out())
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo the pseudonyms",
        stacklevel=2,
    )
    return "a public key for trial runs"


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit in a training sequence, and add a checksum of each chunk's token ids."""
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(_WORD_TOKENIZER_FILE),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality model on the labels that are not held out, and score every document."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    scored = score_quality(docs, train_quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    return round_trip(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(_BYTE_RANKS_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read each record back through the index."""
    pages = read_table(spark, sf_dir, "pages")
    folder = create_scratch_folder(spark, "archive").uri
    write_archive(pages, folder, datetime.combine(run_date(spark), time(), UTC))
    return read_records(pages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return each chunk's sequence id and offset."""
    packed = pack(
        build_training_pieces(read_table(spark, sf_dir, "documents")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens").uri
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        folder,
        resolve_tokenizer_path(_WORD_TOKENIZER_FILE),
        end_id=1,
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs that mention them."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents with PII replaced by pseudonyms."""
    docs = read_table(spark, sf_dir, "documents")
    return pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", "pii_kinds"
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.85 on four-word shingles), and count each document's links."""
    return JaccardJoin(words=4, threshold=0.85).link_counts(
        read_table(spark, sf_dir, "documents")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return TopK(5).search(vectors.where("vec_id % 50 = 0"), vectors)
