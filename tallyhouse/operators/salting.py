"""Salted lookup joins that spread a hot key across tasks, with or without adaptive query execution (AQE).

Skew is measured by hashing keys into a fixed number of buckets and counting their rows, which shuffles very little.
Rows in a skewed bucket are salted, and that bucket's few lookup rows are replicated for every salt value. No salt
value of a bucket gets much more than 1/2000 of all rows, and the lookup side grows by about 50% at most.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import can_broadcast, lookup

NUM_HASH_BUCKETS = 4096
# Fewer rows than this do not justify a separate task.
MIN_ROWS_PER_SALT = 2000


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt values for each skewed hash bucket of ``keys``. It affects join balance, never the result."""

    keys: Sequence[str]
    slices: Mapping[int, int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> SaltingPlan:
        """Build a plan from per-bucket row counts. ``weight`` names a column of pre-aggregated row counts."""
        counts = dict(
            df.groupBy(_hash_bucket(keys))
            .agg(F.sum(weight) if weight else F.count("*"))
            .collect()
        )
        threshold = MIN_ROWS_PER_SALT + 2 * sum(counts.values()) / NUM_HASH_BUCKETS
        return cls(
            keys,
            {
                bucket: math.ceil(count / threshold)
                for bucket, count in counts.items()
                if count > threshold
            },
        )

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Run ``joins.lookup`` as a salted shuffle join. ``lookup_df`` may have a few rows per key; key types must match.

        The salt is a hash of the whole row, so it is deterministic across task retries. Exact duplicates
        get the same salt, and only AQE can split them across tasks.
        """
        if not self.slices:
            return lookup(df, lookup_df.hint("merge"), self.keys, how)
        salt_counts = F.split(
            F.lit(
                " ".join(
                    str(self.slices.get(bucket, 1))
                    for bucket in range(NUM_HASH_BUCKETS)
                )
            ),
            " ",
        )
        num_salts = salt_counts.cast("array<int>")[_hash_bucket(self.keys)]
        salt_column = f"_{uuid.uuid4().hex}"
        row_salt = F.when(
            num_salts > 1, F.pmod(F.hash(F.struct("*").cast("string")), num_salts)
        ).otherwise(0)
        replicated = lookup_df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).hint("merge")
        return lookup(
            df.withColumn(salt_column, row_salt),
            replicated,
            [*self.keys, salt_column],
            how,
        ).drop(salt_column)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: float = math.inf,
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if it is known to be small; otherwise salt the join, with an extra scan of ``df``."""
    if can_broadcast(df.sparkSession, table_bytes):
        return lookup(df, lookup_df.hint("broadcast"), keys, how)
    return SaltingPlan.measure(df, keys).lookup(df, lookup_df, how)


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_BUCKETS)).cast("int")
