"""Flat code point arrays for batches of text, and character class lookup tables."""

from __future__ import annotations

import string
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import lengths_to_bounds, flatten_bytes

NUM_CODE_POINTS = sys.maxunicode + 1


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, which is locale-independent and preserves offsets."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets that delimit each text."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


@cache
def class_table(classes: tuple[str, ...]) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the first matching regex class, or 0 if none."""
    all_characters = (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(NUM_CODE_POINTS, np.uint8)
    for class_id, pattern in reversed(list(enumerate(classes, 1))):
        for match in regex.finditer(f"{pattern}+", all_characters, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table
