"""Detect and remove benchmark contamination in training documents.

Texts are compared word by word, ignoring ASCII case, ASCII punctuation and whitespace. The hashes of all
word windows (n-grams) in the benchmark items are broadcast. Each task looks up the hash of every window
in its documents and verifies hits with an exact comparison to rule out hash collisions.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    chunked_udf,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.characters import ascii_lower
from tallyhouse.llm.ragged import interval_mask, to_record_lists, run_bounds
from tallyhouse.llm.spans import with_spans_replaced
from tallyhouse.llm.words import LOWER_ALPHANUMERIC, HashSet, Words, window_hashes
from tallyhouse.operators.joins import estimate_size_bytes, lookup, union_by_name
from tallyhouse.workspace import materialize, materialize_and_measure

_SPANS_TYPE = "array<struct<first_word:long, end_word:long, start:long, end:long>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized benchmark windows and the number of partitions needed to fit the broadcast size limit."""

    windows: DataFrame
    parts: int


def index_benchmark(
    items: DataFrame,
    item_id: str = "item_id",
    text: str = "text",
    window_words: int = 10,
    max_broadcast_bytes: int = 2**27,
) -> BenchmarkIndex:
    """Materialize each item's sliding windows of ``window_words`` words and estimate their total size.

    A shorter item yields a single window; an item with null text or no words yields none. Rows sharing an
    ID count as one item. Windows from items with a null ID still match but contribute no item ID.
    """
    words = F.regexp_extract_all(
        ascii_lower(sanitize_text(text)), F.lit(f"{LOWER_ALPHANUMERIC}+"), 0
    )
    tokenized_df = items.select(
        F.col(item_id).cast("string").alias("item_id"), words.alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    windows_df = tokenized_df.select(
        "item_id", F.explode(F.array_distinct(phrases)).alias("window")
    ).where("window != ''")

    hashed_df = with_struct_fields(
        windows_df,
        chunked_udf(items.sparkSession, _hash_windows, "size int, hash long")("window"),
    )
    materialized_df, metrics = materialize_and_measure(
        hashed_df, "benchmark-windows", size=estimate_size_bytes(hashed_df)
    )
    return BenchmarkIndex(
        materialized_df, max(1, math.ceil(metrics["size"] / max_broadcast_bytes))
    )


def with_contamination(
    documents: DataFrame, index: BenchmarkIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids``.

    A word is a hit if any matching window covers it. ``hit_spans`` holds the runs of such words as word
    indices and text offsets, and ``item_ids`` holds the matching item IDs, sorted as strings. Null text
    has zero words. Documents are only shuffled if the index has multiple partitions. In that case they are
    scanned once per partition, and the hits from all but one partition are joined back to them.
    """
    joined_df, hits, temp_columns = _scan_documents(
        documents, index, text, _scan, _HITS_SCHEMA
    )
    return with_struct_fields(joined_df, hits).drop(*temp_columns)


def decontaminate(
    documents: DataFrame,
    index: BenchmarkIndex,
    text: str = "text",
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop contaminated documents or replace each matching span with a newline. Other rows are unchanged."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"Can remove documents or spans, not {remove!r}.")
    if remove == "documents":
        joined_df, hits, temp_columns = _scan_documents(
            documents, index, text, _scan, _HITS_SCHEMA
        )
        return joined_df.where(hits["n_hit"] == 0).drop(*temp_columns)
    joined_df, cleaned_text, temp_columns = _scan_documents(
        documents, index, text, _scan_and_remove_spans, "string"
    )
    return with_struct_fields(
        joined_df, F.struct(F.coalesce(cleaned_text, F.col(text)).alias(text))
    ).drop(*temp_columns)


class _WindowIndex:
    """Broadcast lookup table for one index partition: distinct windows with their hashes and item IDs."""

    def __init__(self, windows: pa.Table):
        distinct = windows.group_by(["window", "size", "hash"]).aggregate(
            [("item_id", "distinct")]
        )
        self.phrases = distinct["window"].combine_chunks()
        self.items = distinct["item_id_distinct"].combine_chunks()
        self.sizes = distinct["size"].to_numpy()
        self._distinct_sizes = np.unique(self.sizes).tolist()
        self._hashes = HashSet(distinct["hash"].to_numpy().view(np.uint64))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window ID of each verified match."""
        candidates = [np.empty((2, 0), np.int64)]
        for size in self._distinct_sizes:
            hash_matches = np.array(
                self._hashes.find(window_hashes(words.hashes, size))
            )
            in_same_row = (
                words.rows[hash_matches[0]] == words.rows[hash_matches[0] + size - 1]
            )
            candidates.append(
                hash_matches[:, in_same_row & (self.sizes[hash_matches[1]] == size)]
            )
        starts, window_ids = np.hstack(candidates)
        is_match = np.asarray(
            pc.equal(
                words.phrases(starts, self.sizes[window_ids]),
                self.phrases.take(window_ids),
            )
        )
        return starts[is_match], window_ids[is_match]


def _scan_documents(
    documents: DataFrame,
    index: BenchmarkIndex,
    text: str,
    final_scan_fn: Callable,
    return_type: str,
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with any temporary columns, the final scan expression, and the temporary column names."""
    final_scan_udf = _make_scan_udf(index, 0, final_scan_fn, return_type)
    no_hits = F.lit(None).cast(_SPANS_TYPE), F.lit(None).cast("array<string>")
    if index.parts == 1:
        return documents, final_scan_udf(sanitize_text(text), *no_hits), []

    digest_col, spans_col, items_col = temp_columns = [
        temp_column_name() for _ in range(3)
    ]
    keyed_df = documents.withColumn(digest_col, F.sha2(sanitize_text(text), 256))

    def materialize_hits(partition_id: int) -> DataFrame:
        hits_df = with_struct_fields(
            keyed_df,
            _make_scan_udf(index, partition_id, _scan, _HITS_SCHEMA)(
                sanitize_text(text), *no_hits
            ),
        ).where("n_hit > 0")
        return materialize(
            hits_df.select(digest_col, "hit_spans", "item_ids").dropDuplicates(
                [digest_col]
            ),
            "benchmark-hits",
        )

    agg_exprs = [
        F.flatten(F.collect_list("hit_spans")).alias(spans_col),
        F.flatten(F.collect_list("item_ids")).alias(items_col),
    ]
    earlier_hits_df = (
        union_by_name(map(materialize_hits, range(1, index.parts)))
        .groupBy(digest_col)
        .agg(*agg_exprs)
    )
    hits = final_scan_udf(sanitize_text(text), spans_col, items_col)
    return (
        lookup(keyed_df, earlier_hits_df.hint("merge"), [digest_col]),
        hits,
        temp_columns,
    )


def _make_scan_udf(
    index: BenchmarkIndex, partition_id: int, scan_fn: Callable, return_type: str
) -> Callable[..., Column]:
    spark = index.windows.sparkSession
    partition_df = index.windows.where(
        F.pmod(F.xxhash64("window", "item_id"), F.lit(index.parts)) == partition_id
    )
    broadcast_index = spark.sparkContext.broadcast(_WindowIndex(partition_df.toArrow()))
    return chunked_udf(
        spark, lambda *columns: scan_fn(broadcast_index.value, *columns), return_type
    )


def _hash_windows(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.normalised(phrases)
    hashes = np.zeros(len(phrases), np.uint64)
    for size in np.unique(words.counts):
        phrase_indices = np.flatnonzero(words.counts == size)
        hashes[phrase_indices] = window_hashes(words.hashes, size)[
            words.bounds[phrase_indices]
        ]
    return words.counts, hashes.view(np.int64)


def _scan(
    window_set: _WindowIndex,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> tuple:
    words = Words.normalised(texts)
    starts, window_ids = window_set.occurrences(words)

    item_ids = [set(ids or ()) for ids in earlier_items.to_pylist()]
    rows, distinct_windows = np.unique([words.rows[starts], window_ids], axis=1)
    bounds = run_bounds(rows)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        item_ids[rows[start]].update(
            window_set.items.take(distinct_windows[start:end])
            .flatten()
            .unique()
            .to_pylist()
        )

    row_offsets = np.repeat(
        words.bounds[:-1], earlier_spans.value_lengths().fill_null(0)
    )
    earlier_intervals = [
        row_offsets + earlier_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    ]
    is_hit = interval_mask(
        len(words),
        *np.hstack(
            [[starts, starts + window_set.sizes[window_ids]], earlier_intervals]
        ),
    )
    runs = run_bounds(is_hit, words.rows)
    span_starts = runs[:-1][is_hit[runs[:-1]]]
    span_ends = runs[1:][is_hit[runs[:-1]]]
    spans = to_record_lists(
        len(texts), words.rows[span_starts], **words.places(span_starts, span_ends)
    )
    return (
        words.counts,
        words.count_per_text(is_hit),
        spans,
        [sorted(ids) for ids in item_ids],
    )


def _scan_and_remove_spans(
    window_set: _WindowIndex, texts: pa.Array, *earlier_hits: pa.Array
) -> list[str | None]:
    _, _, spans, _ = _scan(window_set, texts, *earlier_hits)
    edits = (
        [(span["start"], span["end"], "\n") for span in row_spans]
        for row_spans in spans.to_pylist()
    )
    return list(map(with_spans_replaced, texts.to_pylist(), edits))
