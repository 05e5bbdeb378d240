"""Copy, assemble and fingerprint named files inside Spark tasks.

Spark's writers generate their own file names, but a landed file must keep its name and exact contents,
so tasks write chunks at known offsets instead. On a mounted POSIX file system, multiple tasks write
the chunks of one file concurrently, and task retries are idempotent. On stores without positional
writes, such as HDFS or S3, each file is written sequentially as a single stream, one chunk at a time.
"""

from __future__ import annotations

import fcntl
import hashlib
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.reports import create_report_df

FINGERPRINT_BYTES = 64 * 1024 * 1024
COPY_RANGE_BYTES = 32 * 1024 * 1024
_READ_CHUNK_BYTES = 4 * 1024 * 1024
_LOCAL_FILE_SCHEME = "file:"

# Pickle the task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allows_positional_writes(uri: str) -> bool:
    """Return whether multiple tasks can write to different offsets of one file at ``uri``."""
    return uri.startswith(_LOCAL_FILE_SCHEME)


def write_chunks(pieces: DataFrame, target_uri: str) -> None:
    """Assemble files in an existing directory from rows of ``file_name``, ``offset`` and binary ``data``."""
    _run_write_job(pieces, target_uri, itemgetter("data"))


def create_empty_files(spark: SparkSession, names: list[str], target_uri: str) -> None:
    """Create empty files in an existing directory, since a DataFrame of lines has no rows for them."""
    if names:
        chunks = [(name, 0, b"") for name in names]
        write_chunks(
            create_report_df(
                spark, chunks, "file_name string, offset bigint, data binary"
            ),
            target_uri,
        )


def copy_files(files: DataFrame, source_uri: str, target_uri: str) -> None:
    """Copy the first ``size_bytes`` of each ``file_name`` to an existing directory, split into byte ranges."""
    last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    offsets = F.sequence(F.lit(0).cast("bigint"), last_byte, F.lit(COPY_RANGE_BYTES))
    length = F.least(F.col("size_bytes") - F.col("offset"), F.lit(COPY_RANGE_BYTES))
    ranges_df = files.withColumn("offset", F.explode(offsets)).select(
        "file_name", "offset", length.alias("length")
    )
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    _run_write_job(
        ranges_df.repartition(num_partitions, "file_name", "offset"),
        target_uri,
        partial(_read_range, source_uri),
    )


def fingerprint_files(files: DataFrame, folder_uri: str) -> DataFrame:
    """Add ``fingerprint``, the SHA-256 of the first 64 MiB, to rows of ``file_name`` and ``size_bytes``."""
    return files.select("file_name", "size_bytes").mapInArrow(
        partial(_fingerprint_batches, folder_uri, FINGERPRINT_BYTES),
        "file_name string, size_bytes bigint, fingerprint string",
    )


def _run_write_job(
    pieces: DataFrame, target_uri: str, bytes_of: Callable[[dict], bytes]
) -> None:
    if allows_positional_writes(target_uri):
        write_file = _write_at_offsets
    else:
        num_partitions = pieces.sparkSession.sparkContext.defaultParallelism
        pieces = pieces.repartition(num_partitions, "file_name").sortWithinPartitions(
            "file_name", "offset"
        )
        write_file = _write_in_order
    partition_writer = partial(_write_partition, target_uri, bytes_of, write_file)
    pieces.mapInArrow(partition_writer, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _write_partition(
    target_uri: str,
    bytes_of: Callable,
    write_file: Callable,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    for name, file_chunks in groupby(chunks, key=itemgetter("file_name")):
        write_file(
            f"{target_uri}/{name}",
            ((chunk["offset"], bytes_of(chunk)) for chunk in file_chunks),
        )
        yield pa.record_batch({"file_name": [name]})


def _write_at_offsets(uri: str, pieces: Iterable[tuple[int, bytes]]) -> None:
    _, path = _resolve_filesystem(uri)
    with os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
        for offset, data in pieces:
            # Lock the byte range so page writeback on a network file system can't overwrite an adjacent chunk.
            fcntl.lockf(file, fcntl.LOCK_EX, len(data), offset)
            file.seek(offset)
            file.write(data)
            file.flush()
            fcntl.lockf(file, fcntl.LOCK_UN, len(data), offset)


def _write_in_order(uri: str, pieces: Iterable[tuple[int, bytes]]) -> None:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path, compression=None) as stream:
        for _, data in pieces:
            stream.write(data)


def _read_range(source_uri: str, piece: dict) -> bytes:
    filesystem, path = _resolve_filesystem(f"{source_uri}/{piece['file_name']}")
    with filesystem.open_input_file(path) as file:
        return file.read_at(
            min(piece["length"], file.size() - piece["offset"]), piece["offset"]
        )


def _fingerprint_batches(
    folder_uri: str, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [
            _hash_file_prefix(f"{folder_uri}/{name}", length)
            for name in batch["file_name"].to_pylist()
        ]
        yield batch.append_column("fingerprint", pa.array(digests, pa.string()))


def _hash_file_prefix(uri: str, length: int) -> str:
    filesystem, path = _resolve_filesystem(uri)
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while length and (data := stream.read(min(length, _READ_CHUNK_BYTES))):
            digest.update(data)
            length -= len(data)
    return digest.hexdigest()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(_LOCAL_FILE_SCHEME):
        return fs.LocalFileSystem(), "/" + uri.removeprefix(_LOCAL_FILE_SCHEME).lstrip(
            "/"
        )
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
