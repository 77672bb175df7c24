"""Turn raw documents into packed training sequences: filter by quality, drop near duplicates, pseudonymize and pack."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstone import build_session
from tillstone.llm import queries
from tillstone.llm.jaccard_join import JaccardJoin
from tillstone.llm.packing import pack
from tillstone.llm.pseudonyms import pseudonymize
from tillstone.llm.quality import filter_by_quality
from tillstone.sources.scratch import materialize, create_scratch_folder


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labels in `sf_dir` and filter out low-quality documents."""
    return filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(words=5, threshold=0.8).keep_one_per_component(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the document text and recompute `n_chars`."""
    pseudonymized_df = pseudonymize(
        docs, queries.get_pseudonym_key(spark), kinds_column=None
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into pieces and assign each piece a training sequence and an offset within it."""
    return pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with create_scratch_folder(spark, "pipeline") as scratch_dir:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
