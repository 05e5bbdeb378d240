"""Text file sources, backed by either a directory or a table with one row per line.

Both expose their content as rows of ``file_name``, ``line_no`` and ``line_text``. Line numbers
increase within a file but may have gaps. Order-dependent operations group lines into *blocks* of
bounded size, so even a very large file is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import use_small_splits
from tallyhouse.sources import transfer
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.reports import create_report_df
from tallyhouse.workspace import materialize, make_temp_path

BLOCK_LINES = 8192
BLOCK_KEY = ["file_name", "block"]
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

# Line numbers reserved per byte of a file, so that the ranges of different splits never overlap.
_LINE_NUMBERS_PER_BYTE = 1024
_ROWS_PER_TASK = 2**33
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class FileFolder:
    """Uniquely named files in a directory. ``sizes`` maps each relative path to its size in bytes."""

    spark: SparkSession
    path: str
    sizes: Mapping[str, int]

    def files(self) -> DataFrame:
        """Return the ``file_name`` and ``size_bytes`` of each file."""
        return create_report_df(
            self.spark, self.sizes.items(), "file_name string, size_bytes bigint"
        )

    def where(self, condition: Column) -> FileFolder:
        """Filter the files by a condition on ``file_name``."""
        return replace(self, sizes=dict(self.files().where(condition).collect()))

    def only(self, names: Collection[str]) -> FileFolder:
        """Select the files with the given names."""
        return replace(self, sizes={name: self.sizes[name] for name in names})

    def lines(self) -> DataFrame:
        """Read all lines, deriving ``line_no`` from the split offset and the row's position in its task."""
        # By default the split size depends on the executor count, so two scans could number lines differently.
        if self.spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
            self.spark.conf.set(
                _MIN_PARTITIONS_CONF, self.spark.sparkContext.defaultParallelism
            )
        use_small_splits(self.spark)
        text_df = self.spark.read.text(
            [f"{self.path}/{name}" for name in self.sizes], lineSep="\n"
        )
        row_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        line_no = (
            F.col("_metadata.file_block_start") * _LINE_NUMBERS_PER_BYTE
            + row_in_task
            + 1
        )
        lines_df = text_df.select(
            "_metadata.file_name",
            line_no.alias("line_no"),
            F.col("value").alias("line_text"),
        )
        return lines_df.withMetadata("file_name", {})

    def beginnings(self, size_bytes: int) -> FileFolder:
        """Copy each file's first ``size_bytes`` to the shared temp directory, or return ``self`` if none is larger."""
        truncated_sizes = {
            name: min(size, size_bytes) for name, size in self.sizes.items()
        }
        if truncated_sizes == self.sizes:
            return self
        target = Location(self.spark, make_temp_path(self.spark, "beginnings"))
        replace(self, sizes=truncated_sizes).copy_to(target)
        return FileFolder(self.spark, target.path, truncated_sizes)

    def fingerprints(self) -> DataFrame:
        """Return ``files`` with a ``fingerprint`` column: the SHA-256 of each file's first 64 MiB."""
        return transfer.fingerprint_files(
            self.files(), Location(self.spark, self.path).qualified()
        )

    def copy_to(self, target: Location) -> None:
        """Copy the files byte for byte to ``target``, which must not already contain them."""
        target.make_folder()
        transfer.copy_files(
            self.files(),
            Location(self.spark, self.path).qualified(),
            target.qualified(),
        )


@dataclass(frozen=True)
class LineTable:
    """Files stored as one row per line. A file's content is its lines in order, each followed by a line feed."""

    spark: SparkSession
    path: str
    rows: DataFrame

    def files(self) -> DataFrame:
        """Return the ``file_name`` and ``size_bytes`` of each file."""
        return self.rows.groupBy("file_name").agg(_sum_line_bytes().alias("size_bytes"))

    def where(self, condition: Column) -> LineTable:
        """Filter the files by a condition on ``file_name``, evaluated once per file rather than per line."""
        names_df = self.rows.select("file_name").distinct()
        listing_df = create_report_df(self.spark, names_df.collect(), names_df.schema)
        return self.only(
            [row.file_name for row in listing_df.where(condition).collect()]
        )

    def only(self, names: Collection[str]) -> LineTable:
        """Select the files with the given names."""
        return replace(self, rows=self.rows.where(F.col("file_name").isin(list(names))))

    def lines(self) -> DataFrame:
        """Return all lines."""
        return self.rows

    def fingerprints(self) -> DataFrame:
        """Return ``files`` with a SHA-256 ``fingerprint``. Only each file's first 64 MiB is collected and hashed."""
        extents_df = materialize(self._extents(), "block-extents")
        leading_extents_df = extents_df.where(
            F.col("offset") < transfer.FINGERPRINT_BYTES
        )
        blocks_df = _concat_block_lines(
            with_blocks(self.rows).join(leading_extents_df, BLOCK_KEY, "left_semi")
        )
        prefix_bytes = (
            concat_ordered("block", "text")
            .cast("binary")
            .substr(1, transfer.FINGERPRINT_BYTES)
        )
        digests_df = blocks_df.groupBy("file_name").agg(
            F.sha2(prefix_bytes, 256).alias("fingerprint")
        )
        return (
            extents_df.groupBy("file_name")
            .agg(F.sum("size_bytes").alias("size_bytes"))
            .join(digests_df, "file_name")
        )

    def copy_to(self, target: Location) -> None:
        """Write the files to ``target``, which must not already contain them. Skip file names that are paths."""
        target.make_folder()
        is_path = F.col("file_name").contains("/") | F.col("file_name").isin(
            "", ".", ".."
        )
        chunks_df = (
            _concat_block_lines(with_blocks(self.rows))
            .join(self._extents(), BLOCK_KEY)
            .where(~is_path)
        )
        data = F.col("text").cast("binary").alias("data")
        transfer.write_chunks(
            chunks_df.select("file_name", "offset", data), target.qualified()
        )

    def _extents(self) -> DataFrame:
        block_sizes_df = (
            with_blocks(self.rows)
            .groupBy(BLOCK_KEY)
            .agg(_sum_line_bytes().alias("size_bytes"))
        )
        end_offset = F.sum("size_bytes").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        return block_sizes_df.withColumn("offset", end_offset - F.col("size_bytes"))


Folder = FileFolder | LineTable


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Open ``path`` as a line table if it ends in ``.parquet``, otherwise as a directory, which need not exist."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return LineTable(spark, path, spark.read.schema(LINE_SCHEMA).parquet(path))
    entries = Location(spark, path).entries()
    return FileFolder(
        spark,
        path,
        {entry.name: entry.size_bytes for entry in entries if not entry.is_folder},
    )


def with_blocks(lines_df: DataFrame) -> DataFrame:
    """Add a ``block`` column: ``line_no`` rounded down to a multiple of ``BLOCK_LINES``."""
    return lines_df.withColumn(
        "block", F.col("line_no") - F.pmod("line_no", F.lit(BLOCK_LINES))
    )


def concat_ordered(order_by: str, text: str, separator: str = "") -> Column:
    """Return an aggregate that concatenates ``text`` sorted by ``order_by``. Groups must be bounded in size."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text)))[text], separator
    )


def _sum_line_bytes() -> Column:
    return F.sum(F.octet_length("line_text") + 1)


def _concat_block_lines(lines_df: DataFrame) -> DataFrame:
    text = F.concat(concat_ordered("line_no", "line_text", "\n"), F.lit("\n"))
    return lines_df.groupBy(BLOCK_KEY).agg(text.alias("text"))
