"""Queries that run each corpus operator over a full table, all with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Long outputs such as
token ids are returned as digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    licenses,
    pii,
    quality,
    sharding,
    urls,
)
from tallyhouse.llm.license_notices import BASE_TEMPLATES, TEMPLATES
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.sources.reports import create_report_df

SHARD_COUNT = 24
RECORD_HEADER_BYTES = 8
# PII types that are detected without a context keyword. Each gets its own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")
# (host, path, verdict)
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a query's expected result, or some of its columns, from the same tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a quarter of the documents (``held_out``) from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language.fit_language_model(documents.where("not held_out"))
    predictions = language.with_language(documents, model)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    index = decontamination.index_benchmark(read_table(spark, data_dir, "benchmark"))
    return decontamination.with_contamination(
        read_table(spark, data_dir, "documents"), index
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = bpe.compile_lexicon(
        documents, bpe.load_vocabulary(spark, get_tokenizer_path())
    )
    return bpe.with_token_ids(documents, lexicon, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.with_main_text(pages, extraction.fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment after adding a shard. Null text counts as empty."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.with_shards(
        records, "doc_id", sharding.equal_weights(SHARD_COUNT), ["size", "text_crc32"]
    )
    grown_shard = sharding.assign_shard(
        F.col("doc_id"), sharding.equal_weights(SHARD_COUNT + 1)
    )
    return sharded.withColumn("grown_shard", grown_shard)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the cluster's representative as ``kept``."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of its base template matches."""
    documents = read_table(spark, data_dir, "documents")
    scanned = licenses.with_licenses(documents, licenses.index_templates(documents))
    base_template_ids = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(base_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the length, repetition and distance checks."""
    documents = read_table(spark, data_dir, "documents")
    return quality.with_quality(
        documents, quality.fit_reference_profiles(documents)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.col("fault")
        .isin("too_short", "repetitive")
        .eqNullSafe(True)
        .alias("base_failed"),
        "kept",
        "fault",
        "character_distance",
        "word_distance",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the types in ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in COUNTED_KINDS),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Hosts retain any userinfo and port."""
    rules = create_report_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = urls.with_verdicts(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        rules,
        bare_hosts=False,
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
