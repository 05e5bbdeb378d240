"""Pipeline that cleans raw documents and tokenizes them for training.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing ``documents.parquet`` and ``benchmark.parquet``. All stages except the last return
the document columns.

Empty input produces empty output, and texts are never truncated. Extra columns, and nulls in columns that
a stage doesn't read, pass through; only ``n_chars`` and the last stage's output columns are overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, language, near_duplicates, pii
from tallyhouse.llm.queries import read_table, get_tokenizer_path
from tallyhouse.session import get_or_create_session
from tallyhouse.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus languages.

    Null texts and texts without letters are dropped. Rows without a ``lang`` are excluded from training
    but are still classified.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster.

    Rows without a text or an id are never treated as duplicates and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, decontamination.index_benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``. Null texts stay null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trips`` (whether the ids decode to the text). Null texts have no tokens."""
    lexicon = bpe.compile_lexicon(
        docs, bpe.load_vocabulary(spark, get_tokenizer_path())
    )
    decoded = bpe.with_token_ids(docs, lexicon, decode=True)
    return decoded.withColumn(
        "round_trips", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args()
    run(get_or_create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
