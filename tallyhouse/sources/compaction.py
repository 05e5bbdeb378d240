"""Compact the small files produced by repeated appends into fewer, larger files."""

from __future__ import annotations

import posixpath
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping

from tallyhouse.sources.tables import StagedWrite, Table
from tallyhouse.workspace import map_concurrently

TARGET_FILE_BYTES = 1024**3

# Input files are never split, so a group's total size may exceed the target by this factor.
_SIZE_TOLERANCE = 1.05


def group_files_by_size(sizes: Mapping[str, int], max_bytes: float) -> list[list[str]]:
    """Pack files in name order into groups of up to ``max_bytes``. An oversized file gets its own group."""
    groups: list[list[str]] = []
    group_bytes = 0
    for file, size_bytes in sorted(sizes.items()):
        if not groups or group_bytes + size_bytes > max_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(file)
        group_bytes += size_bytes
    return groups


def group_files_evenly(sizes: Mapping[str, int], max_bytes: float) -> list[list[str]]:
    """Pack files into as many groups as ``group_files_by_size`` does, minimizing the size of the largest group."""
    num_groups = len(group_files_by_size(sizes, max_bytes))
    min_capacity = bisect_left(
        range(int(max_bytes)),
        True,
        key=lambda capacity: len(group_files_by_size(sizes, capacity)) <= num_groups,
    )
    return group_files_by_size(sizes, min_capacity)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Merge files under half the target size within each partition and return the number of partitions compacted.

    Each output file is written by one task, which copies adjacent input files totalling up to about
    ``target_bytes`` without a shuffle or sort. Work is balanced across a partition's tasks. Readers see the old
    files until all new files are complete.
    """
    partition_by = table.layout().partition_by
    small_files: defaultdict[str, dict[str, int]] = defaultdict(dict)
    for file, size_bytes in table.files().items():
        if 2 * size_bytes < target_bytes:
            small_files[posixpath.dirname(file)][file] = size_bytes

    def rewrite_group(files: list[str]) -> StagedWrite:
        return table.draft(
            table.read(files).coalesce(1),
            partition_by,
            only_partition=posixpath.dirname(files[0]),
        )

    max_bytes = target_bytes * _SIZE_TOLERANCE
    groups = [
        files
        for sizes in small_files.values()
        for files in group_files_evenly(sizes, max_bytes)
        if len(files) > 1
    ]
    if groups:
        staged_writes = map_concurrently(
            table.spark,
            rewrite_group,
            groups,
            table.spark.sparkContext.defaultParallelism,
        )
        table.append(
            *staged_writes, instead_of=[file for files in groups for file in files]
        )
    return len({posixpath.dirname(files[0]) for files in groups})
