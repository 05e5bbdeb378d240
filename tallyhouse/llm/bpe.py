"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

A small set of distinct words makes up most of a corpus. These are counted and BPE-merged once, then compiled
with their token ids into a transducer that the executors memory-map. All other words are merged on the fly,
so the lexicon affects only performance, never the token ids.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and an input column with the same name as an output column is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    chunked_udf,
    aggregate_counts,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.llm.ragged import to_binary_array, lengths_to_bounds, flatten_bytes
from tallyhouse.llm.transducer import Transducer, compile_transducer
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.shipping import ship_file
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import materialize

_MAX_LEXICON_WORD_BYTES = 32
# Each distinct word is looked up once per chunk, so larger chunks mean fewer lookups.
_CHUNK_BYTES = 2 * CHUNK_BYTES


@dataclass(frozen=True)
class Lexicon:
    """A broadcast vocabulary and the name of its compiled transducer in this application's ``SparkFiles``."""

    vocabulary: Broadcast[Vocabulary]
    file_name: str
    word_count: int


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Load a ``tokenizers`` JSON file from any Spark-readable path and broadcast its vocabulary."""
    return spark.sparkContext.broadcast(
        Vocabulary.from_json(Location(spark, path).read_text())
    )


def compile_lexicon(
    documents_df: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    text_col: str = "text",
    max_words: int = 250_000,
) -> Lexicon:
    """Compile a lexicon of the most frequent words that occur more than once in the corpus.

    At most ``max_words`` words of up to 32 bytes each are compiled. Words with the same frequency are
    either all included or all excluded. If none qualify, the lexicon is empty but can still encode any text.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(sanitize_text(text_col).alias("text"))
    counts_df = aggregate_counts(
        texts_df,
        lambda chunk: _count_words(vocabulary.value, chunk),
        "word binary",
        _CHUNK_BYTES,
    )
    repeated_df = materialize(counts_df.where("count > 1"), "word-counts")

    histogram_df = (
        repeated_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(max_words)
    )
    frequencies, words_per_frequency = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    top_frequencies = frequencies[np.cumsum(words_per_frequency) <= max_words]
    frequent_df = repeated_df.where(
        F.col("count") >= int(top_frequencies[-1])
        if len(top_frequencies)
        else F.lit(False)
    )

    merge_udf = chunked_udf(
        spark, lambda words: _merge_words(vocabulary.value, words), "array<int>"
    )
    entries = frequent_df.select("word", merge_udf("word").alias("ids")).toArrow()
    compiled = compile_transducer(
        zip(
            entries["word"].to_pylist(),
            map(tuple, entries["ids"].to_pylist()),
            strict=True,
        )
    )
    return Lexicon(vocabulary, ship_file(spark, compiled, ".lexicon"), len(entries))


def with_token_ids(
    documents_df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` without a shuffle. Null text is treated as empty and has no tokens.

    No extra tokens, truncation or padding are applied; special tokens in the text are encoded as their ids.
    The ids are an array or, if ``packed``, one binary value of little-endian uint32s for data loaders to memory-map.
    If ``decode`` is set, the output of ``with_decoded_text`` is added in the same pass.
    """

    def encode(texts: pa.Array) -> list:
        vocabulary = lexicon.vocabulary.value
        ids, bounds = _encode(
            vocabulary, Transducer(SparkFiles.get(lexicon.file_name)), texts
        )
        if packed:
            encoded = to_binary_array(ids.astype("<u4").view(np.uint8), 4 * bounds)
        else:
            encoded = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        return [
            np.diff(bounds),
            encoded,
            *([_decode(vocabulary, encoded)] if decode else []),
        ]

    return_type = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}{', decoded string' if decode else ''}"
    return with_struct_fields(
        documents_df,
        chunked_udf(documents_df.sparkSession, encode, return_type, _CHUNK_BYTES)(
            sanitize_text(text_col)
        ),
    )


def with_decoded_text(
    encoded_df: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    token_ids_col: str = "token_ids",
) -> DataFrame:
    """Decode packed or unpacked token ids into a ``decoded`` column.

    Null input decodes to an empty string. Null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    decode_udf = chunked_udf(
        encoded_df.sparkSession,
        lambda ids: [_decode(vocabulary.value, ids)],
        "decoded string",
    )
    return with_struct_fields(encoded_df, decode_udf(token_ids_col))


def _count_words(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    counts = vocabulary.split(texts)[0].value_counts()
    return counts.filter(
        pc.less_equal(pc.binary_length(counts.field("values")), _MAX_LEXICON_WORD_BYTES)
    ).flatten()


def _merge_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    return pa.array(
        [vocabulary.merge(word) for word in words.to_pylist()], pa.list_(pa.int32())
    )


def _encode(
    vocabulary: Vocabulary, transducer: Transducer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and the offsets that delimit each text."""
    words, word_bounds = vocabulary.split(texts)
    dict_encoded = words.dictionary_encode()
    in_lexicon, lexicon_ids = transducer.look_up(dict_encoded.dictionary)
    ids_by_word = pa.concat_arrays(
        [
            lexicon_ids,
            _merge_words(vocabulary, dict_encoded.dictionary.filter(~in_lexicon)),
        ]
    )
    positions = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    ids = ids_by_word.take(positions[dict_encoded.indices.to_numpy()])
    return ids.values.to_numpy(), ids.offsets.to_numpy()[word_bounds].astype(np.int64)


def _decode(vocabulary: Vocabulary, encoded: pa.Array) -> list[str]:
    if pa.types.is_list(encoded.type):
        ids = encoded.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_bounds(encoded.value_lengths().fill_null(0).to_numpy())
    else:
        packed, byte_bounds = flatten_bytes(encoded.fill_null(b""))
        if np.any(byte_bounds % 4):
            raise ValueError("Packed token ids must take four bytes each.")
        ids, bounds = packed.view("<u4"), byte_bounds // 4
    valid_indices = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.tokens)))
    data, token_bounds = flatten_bytes(vocabulary.tokens.take(ids[valid_indices]))
    text_bounds = token_bounds[np.searchsorted(valid_indices, bounds)]
    return [
        str(data[start:end], "utf-8", "replace") for start, end in pairwise(text_bounds)
    ]
