"""Tests for the corpus queries and pipeline on sample data, synthetic edge cases and empty tables."""

import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import connect_duckdb

# Each query's source table and the leading columns of its output schema.
QUERY_SPECS = {
    queries.document_languages: (
        "documents",
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    ),
    queries.benchmark_contamination: (
        "documents",
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
    ),
    queries.token_round_trip: (
        "documents",
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    ),
    queries.page_main_texts: (
        "pages",
        "page_id:bigint,url:string,text:string,n_chars:bigint",
    ),
    queries.document_shards: (
        "documents",
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    ),
    queries.duplicate_classes: (
        "documents",
        "doc_id:bigint,class_id:bigint,kept:boolean",
    ),
    queries.document_licenses: (
        "documents",
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double",
    ),
    queries.document_quality: (
        "documents",
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean",
    ),
    queries.personal_data: (
        "documents",
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string",
    ),
    queries.url_verdicts: (
        "pages",
        "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    ),
}
QUERIES_BY_SQL_NAME = {
    "benchmark_contamination": queries.benchmark_contamination,
    "base_license_phrases": queries.document_licenses,
    "text_measures": queries.document_quality,
    "url_verdicts": queries.url_verdicts,
}
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
# Output and intermediate column names that may collide with input columns.
CLASHING_COLUMNS = (
    "held_out LANG_PRED score n_words n_hit item_ids token_ids decoded shard slot size class_id id digest "
    "licenses fault kept pii_spans host Path rule verdict count words window a.b"
).split()


def write_corpus(output_dir: Path, extra_columns=(), **tables) -> str:
    for name, columns in SCHEMAS.items():
        schema = pa.schema(columns | dict.fromkeys(extra_columns, "string"))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpora(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "CC BY-NC cc by nc, under the MIT License",
        prose(random.Random(1), 80),
    ]
    page_urls = [
        None,
        "",
        "HTTP://WWW.Example.ORG/en/12#x",
        "http://example.org:80/es/",
        "x://a.com/de/?q",
        "://org",
    ]
    edge_case_tables = {
        "documents": [
            (doc_id, text, ["ka", None, "or"][doc_id % 3])
            for doc_id, text in enumerate(texts)
        ],
        "pages": [
            (page_id, page_urls[page_id % 6], text)
            for page_id, text in enumerate(texts)
        ],
        "benchmark": [
            (10, "same"),
            (9, "SAME same"),
            (9, None),
            (None, "a"),
            (3, texts[-1][50:200]),
        ],
    }
    for rows in edge_case_tables.values():
        rows += [rows[-1], (None, *rows[-2][1:]), ()]
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), CLASHING_COLUMNS, **edge_case_tables
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result_of(spark, corpora):
    """Yield a function that returns a query's schema and rows for a dataset.

    All queries are submitted up front to run concurrently, since one small query leaves most cores idle.
    """

    def run_query(query, dataset):
        df = query(spark, corpora[dataset])
        return df.schema, df.collect()

    with ThreadPoolExecutor(4) as pool:
        cases = [
            (query, dataset)
            for query in (corpus_pipeline.run, *QUERY_SPECS)
            for dataset in corpora
        ]
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda *case: futures[case].result()


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERY_SPECS, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(result_of, corpora, query, data):
    (table, schema_prefix), (schema, rows) = QUERY_SPECS[query], result_of(query, data)
    assert schema.simpleString().startswith(f"struct<{schema_prefix}")
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in connect_duckdb(corpora[data]).table(table).fetchall()
    )


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("statement", QUERIES_BY_SQL_NAME)
def test_query_matches_reference_sql(result_of, corpora, statement, data):
    expected, (_, rows) = connect_duckdb(corpora[data]).sql(
        queries.get_reference_sql(statement)
    ), result_of(QUERIES_BY_SQL_NAME[statement], data)
    assert Counter(
        tuple(row[name] for name in expected.columns) for row in rows
    ) == Counter(expected.fetchall())


def test_language_detection_is_accurate_on_held_out_documents(result_of, corpora):
    ground_truth = dict(
        connect_duckdb(corpora["sample"])
        .sql("select doc_id, lang from documents")
        .fetchall()
    )
    _, rows = result_of(queries.document_languages, "sample")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_predictions_match_unseen_labels(result_of, corpora):
    ground_truth = dict(
        connect_duckdb(corpora["sample"])
        .sql("select doc_id, quality from labels")
        .fetchall()
    )
    _, rows = result_of(queries.document_quality, "sample")
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if ground_truth.get(row.doc_id) == label and not row.base_failed
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_extracted_text_matches_article_element_on_sample_pages(result_of, corpora):
    articles = connect_duckdb(corpora["sample"]).sql(
        r"""select page_id, regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>', ' ', 'g')
        from pages where not contains(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '&')"""
    )
    texts = {
        row.page_id: row.text for row in result_of(queries.page_main_texts, "sample")[1]
    }
    assert all(
        texts[page_id].split() == article.split()
        for page_id, article in articles.fetchall()
    )


def test_shard_records_have_expected_size_and_checksum(result_of, corpora):
    texts = (
        connect_duckdb(corpora["odd"])
        .sql("select doc_id, encode(coalesce(text, '')) from documents")
        .fetchall()
    )
    _, rows = result_of(queries.document_shards, "odd")
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    assert all(row.grown_shard in (row.shard, 24) for row in rows)


@pytest.mark.parametrize(
    ("data", "least_rows"), [("sample", 800), ("odd", 1), ("empty", 0)]
)
def test_pipeline_output_is_deduplicated_and_tokens_round_trip(
    result_of, data, least_rows
):
    _, rows = result_of(corpus_pipeline.run, data)
    texts = [row.text for row in rows if row.doc_id is not None]
    assert len(set(texts)) == len(texts) >= least_rows
    assert all(row.round_trips and row.n_chars == len(row.text) for row in rows)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    clean_text = prose(rng, 200)
    benchmark_text = prose(rng, 20)
    email_body = prose(rng, 80)
    texts = [
        clean_text,
        prose(rng, 100, "or"),
        "12345",
        f"{clean_text} ka",
        f"{prose(rng, 90)} {benchmark_text}",
    ]
    # The email address is synthetic.
    texts.append(f"{email_body} ann@example.org")
    rows = [
        (doc_id, text, "or" if doc_id == 1 else "ka", "web", len(text))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df, doc_ids_by_stage = queries.read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(SCHEMAS["documents"])
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 5],
        [0, 1, 5],
        [0, 1, 5],
    ]
    expected_ids = (
        Tokenizer.from_file(queries.get_tokenizer_path())
        .encode(f"{email_body} [EMAIL]")
        .ids
    )
    assert docs_df.where("doc_id = 5").first().token_ids == expected_ids
