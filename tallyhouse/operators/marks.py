"""Select rows of a stored table by file and row index, without shuffling the rows themselves.

Each row position takes one bit, so the bitmap can still be broadcast when the keys of the same rows are far too large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import can_broadcast, with_join_hint, union_by_name
from tallyhouse.sources.compaction import group_files_by_size
from tallyhouse.sources.tables import FILE, ROW_INDEX, Table
from tallyhouse.workspace import materialize_and_measure

_BLOCK_WORDS = 256
_BLOCK_ROWS = 64 * _BLOCK_WORDS
# Estimated broadcast size of a block: its 64-bit words plus an allowance for the file URI.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 512
# If the bitmap needs more broadcasts than this, fall back to shuffling the marked files.
_MAX_BROADCASTS = 16


@dataclass(frozen=True)
class RowBitmap:
    """A bitmap of marked table rows, stored in ``blocks``. It is valid until any of its ``files`` is replaced."""

    table: Table
    blocks: DataFrame
    files: list[str]
    size_bytes: int

    @classmethod
    def at(cls, table: Table, positions: DataFrame) -> RowBitmap:
        """Build a bitmap that marks the rows at the given ``FILE`` and ``ROW_INDEX`` positions."""
        word_keys = [
            F.expr(f"{ROW_INDEX} div {_BLOCK_ROWS} as _block"),
            F.expr(f"{ROW_INDEX} % {_BLOCK_ROWS} div 64 as _word"),
        ]
        words = positions.groupBy(FILE, *word_keys).agg(
            F.expr(f"bit_or(shiftleft(1L, int({ROW_INDEX} % 64))) as _bits")
        )
        blocks = (
            words.groupBy(FILE, "_block")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                    "_words"
                )
            )
            .selectExpr(
                f"{FILE} as _marked_file",
                "_block",
                f"transform(sequence(0L, {_BLOCK_WORDS - 1}), word -> coalesce(_words[word], 0)) as _bits",
            )
        )
        materialized, metrics = materialize_and_measure(
            blocks,
            "marks",
            files=F.collect_set("_marked_file"),
            size_bytes=F.count("*") * _BLOCK_BYTES,
        )
        return cls(table, materialized, **metrics)

    def marked(self) -> DataFrame:
        """Return the marked rows, including their ``FILE`` and ``ROW_INDEX`` columns."""
        return self._join("left_semi")

    def others(self) -> DataFrame:
        """Return the unmarked rows from files that contain at least one marked row."""
        return self._join("left_anti")

    def _join(self, how: str) -> DataFrame:
        is_marked = F.expr(
            f"""{FILE} = _marked_file and {ROW_INDEX} div {_BLOCK_ROWS} = _block
            and getbit(_bits[int({ROW_INDEX} % {_BLOCK_ROWS} div 64)], int({ROW_INDEX} % 64)) = 1"""
        )
        return union_by_name(
            self.table.read_files(self.table.files_at(files), numbered=True).join(
                blocks, is_marked, how
            )
            for files, blocks in self._parts()
        )

    def _parts(self) -> list[tuple[list[str], DataFrame]]:
        """Return groups of files, each paired with its bitmap blocks under a size-based join hint."""
        spark = self.table.spark
        if can_broadcast(spark, self.size_bytes) or not can_broadcast(
            spark, self.size_bytes / _MAX_BROADCASTS
        ):
            return [(self.files, with_join_hint(self.blocks, self.size_bytes))]
        bitmap_sizes = dict(
            self.blocks.groupBy("_marked_file")
            .agg(F.count("*") * _BLOCK_BYTES)
            .collect()
        )
        return [
            (
                files,
                with_join_hint(
                    self.blocks.where(F.col("_marked_file").isin(files)),
                    sum(map(bitmap_sizes.get, files)),
                ),
            )
            for files in group_files_by_size(
                bitmap_sizes, spark._jconf.autoBroadcastJoinThreshold()
            )
        ]
