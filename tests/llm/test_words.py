"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    chunked_udf,
    split_batch,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.words import HashSet, Words
from tests.llm.corpus import make_documents_df, tokenize_words
from tests.support import collect_multiset, get_executed_plan


@settings(deadline=None)
@given(
    st.lists(st.text("aB1é😀 .\0\n", max_size=40) | st.text(max_size=20), max_size=6)
)
def test_tokens_offsets_and_hashes_are_consistent_with_reference_tokenizer(texts):
    words = Words.normalised(pa.array(["left out", *texts], pa.string()).slice(1))
    indices = np.arange(len(words))
    tokens = words.spelled(indices).to_pylist()
    assert tokens == [word for text in texts for word in tokenize_words(text)]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]

    offsets = words.places(indices, indices + 1)
    spans = zip(words.rows, offsets["start"], offsets["end"], strict=True)
    assert [tokenize_words(texts[row][start:end]) for row, start, end in spans] == [
        [word] for word in tokens
    ]
    assert (
        len(set(zip(tokens, words.hashes, strict=True)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_hash_set_finds_all_entries_for_duplicate_hash():
    query_indices, entry_indices = HashSet(np.array([7, 2**63, 7], np.uint64)).find(
        np.array([8, 7, 2**63], np.uint64)
    )
    assert (query_indices.tolist(), entry_indices.tolist()) == ([1, 1, 2], [0, 2, 1])


def test_split_batch_preserves_order_and_limits_multi_row_chunk_size():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 300)]}
    )
    chunks = list(split_batch(batch, 700))
    assert pa.concat_batches(chunks) == batch
    assert all(chunk.nbytes <= 700 or len(chunk) == 1 for chunk in chunks)


def test_udf_is_evaluated_once_when_filtering_on_its_result(spark):
    length_udf = chunked_udf(
        spark, lambda texts: [pc.utf8_length(texts), texts], "size int, copy string"
    )
    filtered_df = with_struct_fields(
        make_documents_df(spark, ["a", "abc"]), length_udf("text")
    ).where("size > 1")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_multiset(filtered_df, "size", "copy") == {(3, "abc"): 1}


def test_invalid_utf8_is_sanitized_before_reaching_python(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(
            chunked_udf(spark, pa.Array.to_pylist, "string")(sanitize_text("text"))
        ).first()[0]
        == "a\ufffdb"
    )
