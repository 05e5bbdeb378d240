"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers give a standard error below 0.6 percent; low cardinalities are counted almost exactly.
REGISTER_BITS = 15


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch. Values are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), REGISTER_BITS)
