"""Near-duplicate verification for candidate groups of any size, without materializing a row per pair.

Each candidate group (``meeting``) has a build side (``residents``) and a probe side (``visitors``), and every
probe text is compared with every build text. Both sides are split into slices, and each pair of slices forms
a tile of bounded size. A task holds a tile's build side in memory and streams its probe side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.batches import split_batch
from tallyhouse.llm.order_minhash import Kmers, OrderMinHash
from tallyhouse.llm.ragged import lengths_to_bounds, parent_indices, concat_ranges
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.workspace import materialize

WORD_HASH_DTYPE = np.dtype("<u4")

_LINKS_PER_BATCH = 10_000
_PROBES_PER_INDEXED_TEXT = 64


def verified_links(
    residents: DataFrame,
    visitors: DataFrame,
    words: DataFrame,
    method: OrderMinHash,
    slice_kmers: int,
) -> DataFrame:
    """Return enough edges from probe label ``a`` to build label ``b`` to connect each group's near duplicates.

    Both sides have a ``meeting`` group key, a ``text`` struct with ``id`` and ``length``, and a ``label`` shared
    only by texts known to be connected. ``words`` holds the packed word hashes for each ``id``.
    """
    is_probe = F.col("visits")
    members = union_by_name(
        [
            residents.withColumn("visits", F.lit(False)),
            visitors.withColumn("visits", F.lit(True)),
        ]
    )
    members = materialize(members, "meetings")

    def count_slices(side: Column, min_slices: Column) -> Column:
        slices_by_size = F.sum(F.when(side, F.col("text.length"))) / slice_kmers
        return F.least(F.ceil(F.greatest(slices_by_size, min_slices)), F.count_if(side))

    # A small build side is cheap to replicate, so split its probe side into more slices than memory requires.
    min_probe_slices = F.try_divide(
        F.count_if(is_probe), _PROBES_PER_INDEXED_TEXT * F.count_if(~is_probe)
    )
    grid_dims = count_slices(is_probe, min_probe_slices).alias("columns"), count_slices(
        ~is_probe, F.lit(1)
    ).alias("rows")
    with_grid = skew_aware_join(
        members, members.groupBy("meeting").agg(*grid_dims), ["meeting"]
    )
    with_words = lookup(
        with_grid.where("columns > 0").withColumn("id", F.col("text.id")),
        words.hint("merge"),
        ["id"],
        "inner",
    )

    def assign_slices(count_col: str, is_own_side: Column) -> Column:
        own_slice = F.array(F.pmod(F.xxhash64("id"), count_col))
        return F.explode(
            F.when(is_own_side, own_slice).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiled = with_words.withColumn(
        "column", assign_slices("columns", is_probe)
    ).withColumn("row", assign_slices("rows", ~is_probe))
    tiled = tiled.select(
        F.struct("meeting", "row", "column").alias("tile"), "visits", "label", "words"
    )
    schema = tiled.select(F.col("label").alias("a"), F.col("label").alias("b")).schema
    arrow_schema = to_arrow_schema(schema)

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        links = (
            link
            for _, tile in groupby(rows, itemgetter("tile"))
            for link in _link_tile(tile, method)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(link_batch, arrow_schema)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "visits")
        .mapInArrow(link_tiles, schema)
    )


class _KmerIndex:
    """An inverted index from labelled k-mers to the texts that contain them."""

    def __init__(self, texts: list[Kmers]):
        self._lengths = np.array([len(text) for text in texts])
        kmers = np.concatenate([text.labelled for text in texts])
        order = np.argsort(kmers)
        self._kmers, self._owners = (
            kmers[order],
            parent_indices(lengths_to_bounds(self._lengths))[order],
        )

    def worth_aligning(self, probe: Kmers, method: OrderMinHash) -> np.ndarray:
        """Return the indices of texts that share enough k-mers with ``probe``, by descending overlap."""
        probe_kmers = np.sort(probe.labelled)
        starts = np.searchsorted(self._kmers, probe_kmers, "left")
        postings = concat_ranges(
            starts, np.searchsorted(self._kmers, probe_kmers, "right") - starts
        )
        overlaps = np.bincount(self._owners[postings], minlength=len(self._lengths))
        candidates = np.flatnonzero(
            overlaps >= method.matches_needed(np.maximum(self._lengths, len(probe)))
        )
        return candidates[np.argsort(-overlaps[candidates])]


def _link_tile(rows: Iterable[dict], method: OrderMinHash) -> Iterator[dict]:
    """Yield the edges of a spanning forest of one tile's near duplicates. Build-side rows must come first."""
    labels, texts, kmer_index = [], [], None
    parents: dict = {}

    def find_root(label: dict) -> object:
        node = label["id"]
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for row in rows:
        text = method.kmers(np.frombuffer(row["words"], WORD_HASH_DTYPE))
        if not row["visits"]:
            labels.append(row["label"])
            texts.append(text)
        elif texts:
            kmer_index = kmer_index or _KmerIndex(texts)
            for candidate in kmer_index.worth_aligning(text, method):
                probe_root = find_root(row["label"])
                build_root = find_root(labels[candidate])
                if probe_root != build_root and method.are_near(text, texts[candidate]):
                    parents[probe_root] = build_root
                    yield {"a": row["label"], "b": labels[candidate]}
