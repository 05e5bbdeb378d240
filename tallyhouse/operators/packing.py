"""A compact, order-preserving encoding for wide rows.

In a sort or shuffle, each string column adds an offset, a length and padding. This overhead exceeds the size of a
short value and compresses poorly, so adjacent string columns are packed into one delimited string.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.sources.tables import quoted

# The null marker sorts before the field separator, which sorts before any text. Bytes 0x00-0x02 in values are escaped.
_NULL_MARKER = r"'\u0000'"
_FIELD_SEPARATOR = r"'\u0001'"
_ESCAPE_CHAR = r"'\u0002'"
_ESCAPE_SEQUENCES = {
    _ESCAPE_CHAR: r"'\u0002c'",
    _FIELD_SEPARATOR: r"'\u0002b'",
    _NULL_MARKER: r"'\u0002a'",
}


@dataclass(frozen=True)
class ColumnPacking:
    """Columns in comparison order, grouped into ``runs`` of adjacent columns that are each packed into one value."""

    runs: Sequence[Sequence[str]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> ColumnPacking:
        string_columns = {
            field.name for field in df.schema if field.dataType == StringType()
        }
        runs = []
        for is_string, run in groupby(columns, string_columns.__contains__):
            runs += [list(run)] if is_string else [[name] for name in run]
        return cls(runs)

    def packed(self) -> Column:
        """Return a packed struct that compares exactly like a struct of the original columns."""
        return F.expr(
            _struct_expr(
                {
                    run[0]: _encode_fields_expr(run) if len(run) > 1 else quoted(run[0])
                    for run in self.runs
                }
            )
        )

    def unpack(self, df: DataFrame, column: str, nullable: bool = True) -> DataFrame:
        """Decode a packed column into a struct of the original columns."""
        if all(len(run) == 1 for run in self.runs):
            return df
        decode_exprs, field_exprs = {}, {}
        for run in self.runs:
            packed = f"{quoted(column)}.{quoted(run[0])}"
            if len(run) == 1:
                field_exprs[run[0]] = packed
            else:
                decode_exprs[run[0]] = _decode_fields_expr(packed)
                field_exprs |= {
                    name: f"get(_texts.{quoted(run[0])}, {index})"
                    for index, name in enumerate(run)
                }
        # The explode generator ensures each string is split only once, however many downstream filters use its fields.
        decoded = df.selectExpr(
            "*", f"explode(array({_struct_expr(decode_exprs)})) as _texts"
        )
        unpacked = F.expr(_struct_expr(field_exprs))
        return decoded.withColumn(
            column,
            F.when(F.col(column).isNotNull(), unpacked) if nullable else unpacked,
        ).drop("_texts")


def _struct_expr(field_exprs: dict[str, str]) -> str:
    fields = ", ".join(
        f"{expr} as {quoted(name)}" for name, expr in field_exprs.items()
    )
    return f"struct({fields})"


def _encode_fields_expr(columns: Sequence[str]) -> str:
    columns_sql = ", ".join(map(quoted, columns))
    escaped = "text"
    for byte, escape_sequence in _ESCAPE_SEQUENCES.items():
        escaped = f"replace({escaped}, {byte}, {escape_sequence})"
    fields = f"array({columns_sql}, '')"
    needs_escaping = rf"concat_ws('', {columns_sql}) rlike r'[\x00-\x02]'"
    return f"array_join(if({needs_escaping}, transform({fields}, text -> {escaped}), {fields}), {_FIELD_SEPARATOR}, {_NULL_MARKER})"


def _decode_fields_expr(packed: str) -> str:
    """Build SQL to decode a packed string.

    ``split`` replaces invalid UTF-8 bytes, so the rare strings with invalid bytes or escapes are split bytewise.
    """
    field_expr = f"if(field = {_NULL_MARKER}, null, field)"
    plain_split = (
        f"transform(split({packed}, {_FIELD_SEPARATOR}), field -> {field_expr})"
    )
    for byte, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        field_expr = f"replace({field_expr}, {escape_sequence}, {byte})"
    fields = f"split(decode(binary({packed}), 'ISO-8859-1'), {_FIELD_SEPARATOR})"
    bytewise_split = (
        f"transform({fields}, field -> string(encode({field_expr}, 'ISO-8859-1')))"
    )
    return f"if(is_valid_utf8({packed}) and not contains({packed}, {_ESCAPE_CHAR}), {plain_split}, {bytewise_split})"
