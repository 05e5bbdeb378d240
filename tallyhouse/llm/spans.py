"""Span removal and replacement in text."""

from __future__ import annotations

from collections.abc import Sequence


def with_spans_replaced(text: str, edits: Sequence[tuple[int, int, str]]) -> str | None:
    """Apply ``(start, end, replacement)`` edits to ``text``. Edits must be sorted by start.

    Overlapping spans are merged and use the first span's replacement. Returns None if there are no edits,
    which avoids serializing the many unchanged texts back to Spark.
    """
    parts, cursor = [], 0
    for start, end, replacement in edits:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if edits else None
