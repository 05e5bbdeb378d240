"""Filter rows to a manually maintained peer group of manufacturers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case
from tallyhouse.operators.joins import lookup

# Up to this many names are inlined as an IN predicate; a longer list uses a join.
INLINE_NAMES = 1000


def with_peer_flag(rows: DataFrame, peers: DataFrame, name_column: str) -> DataFrame:
    """Add ``is_peer``: whether the name matches a ``manufacturer_name`` in ``peers``, ignoring case and padding.

    Submitters capitalize their own names inconsistently, so an exact match would miss much of the group.
    If ``peers`` has no non-blank names, every row is flagged as a peer.
    """
    peer_names = (
        peers.select(fold_case("manufacturer_name").alias("_name"))
        .where(F.col("_name") != "")
        .distinct()
    )
    collected_names = [row[0] for row in peer_names.head(INLINE_NAMES + 1)]
    if not collected_names:
        return rows.withColumn("is_peer", F.lit(True))
    if len(collected_names) <= INLINE_NAMES:
        return rows.withColumn(
            "is_peer", fold_case(name_column).isin(collected_names).eqNullSafe(True)
        )
    normalized = rows.withColumn("_name", fold_case(name_column))
    joined = lookup(
        normalized, peer_names.withColumn("is_peer", F.lit(True)), ["_name"]
    )
    return joined.fillna({"is_peer": False}).drop("_name")


def filter_peers(rows: DataFrame, peers: DataFrame, name_column: str) -> DataFrame:
    """Return the rows that belong to the peer group."""
    return with_peer_flag(rows, peers, name_column).where("is_peer").drop("is_peer")
