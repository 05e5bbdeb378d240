"""Parse delimited records using each file's own header.

``spark.read.csv`` would apply the first file's header to all files and misalign the columns of the
others, so records are split first and then mapped to columns by header name. Parsing rules:

* A file's first non-empty line is its header. Names are matched in lowercase; duplicate names count once.
* A record is corrupt if its field count differs from the header's, it has an unclosed quote, or
  a value can't be parsed as its declared type.
* Empty fields, quoted or not, are null, as are columns missing from the header.
* A doubled quote inside quotes is an escaped quote. Padding and backslashes are preserved. A file's leading
  byte order mark and a record's trailing carriage return are stripped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_as
from tallyhouse.operators.joins import (
    estimate_size_bytes,
    lookup,
    with_join_hint,
    materialize_with_join_hint,
)
from tallyhouse.sources.dialect import Dialect
from tallyhouse.sources.folders import BLOCK_KEY, with_blocks
from tallyhouse.sources.multiline import (
    find_multiline_spans,
    is_non_empty_line,
    may_change_quote_state,
    reassemble_records,
    summarize_blocks,
    strip_bom,
)
from tallyhouse.workspace import materialize, materialize_and_measure, run_concurrently

# Estimated broadcast size of one row's line numbers, excluding the file name.
_LINE_KEY_BYTES = 64


class RecordReader:
    """Reads delimited records, scanning the lines once up front to find headers and multiline records.

    ``headers`` holds the distinct headers. If the dialect has no header, files use the ``declared`` columns.
    Records have the columns ``file_name``, ``line_no`` (their first line), ``record_text`` and ``left_open``.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        dialect: Dialect = Dialect(),
        declared: Sequence[str] = (),
    ):
        self._dialect = dialect
        self._lines = lines_df.withColumn(
            "line_text", dialect.decoded(F.col("line_text"))
        )
        blocks_df = materialize(
            summarize_blocks(self._lines, dialect, len(declared)), "blocks"
        )
        layouts_df = _layouts(
            blocks_df.select("file_name", "first_filled.*").dropna(), dialect, declared
        )
        spans_df = find_multiline_spans(
            blocks_df,
            layouts_df.select("file_name", F.array_size("header").alias("width")),
        )

        def estimate_exploded_bytes(col_name: str) -> Column:
            return F.zeroifnull(
                F.sum(
                    F.array_size(col_name)
                    * (F.octet_length("file_name") + _LINE_KEY_BYTES)
                )
            )

        (self._spans, self._span_bytes), (self._layouts, layout_metrics) = (
            run_concurrently(
                lines_df.sparkSession,
                lambda: materialize_and_measure(
                    spans_df,
                    "spans",
                    **{
                        name: estimate_exploded_bytes(name)
                        for name in spans_df.columns[1:]
                    },
                ),
                lambda: materialize_and_measure(
                    layouts_df,
                    "layouts",
                    size=estimate_size_bytes(layouts_df),
                    all=F.collect_set("header"),
                ),
            )
        )
        self.headers: list[list[str]] = sorted(layout_metrics["all"])
        self._layout_bytes = layout_metrics["size"]

    def whole_records(self, lines_df: DataFrame | None = None) -> DataFrame:
        """Return all records, including headers, or only those in ``lines_df``, which must not hold partial records."""
        lines_df = self._lines if lines_df is None else lines_df
        join_keys = ["file_name", "line_no"]
        span_lines_df = with_join_hint(
            self._spans.select("file_name", F.inline("lines")),
            self._span_bytes["lines"],
        )
        single_line_df = lines_df.where(is_non_empty_line()).join(
            span_lines_df, join_keys, "left_anti"
        )
        multiline_df = reassemble_records(
            lines_df.join(span_lines_df, join_keys), self._dialect
        )
        return multiline_df.union(
            single_line_df.select(*join_keys, "line_text", F.lit(False))
        )

    def lines_as_records(self) -> DataFrame:
        """Treat each line as a record, in a single scan.

        A line that isn't a complete record is flagged ``left_open`` or has too few fields, so ``whole_records`` only
        needs the lines that parse as corrupt. Most are detectable on their own; only rare ambiguous lines need a join.
        """
        lines_df = self._lines
        may_be_partial = ~is_non_empty_line() | may_change_quote_state(
            strip_bom(F.col("line_text")), self._dialect
        )
        if size_bytes := self._span_bytes["lookalikes"]:
            ambiguous_df = self._spans.selectExpr(
                "file_name", "explode(lookalikes) as line_no", "true as is_lookalike"
            )
            lines_df = lines_df.join(
                with_join_hint(ambiguous_df, size_bytes),
                ["file_name", "line_no"],
                "left",
            )
            may_be_partial |= F.col("is_lookalike").isNotNull()
        flagged_df = lines_df.withColumn("left_open", may_be_partial)
        return flagged_df.selectExpr(
            "file_name", "line_no", "line_text as record_text", "left_open"
        )

    def parse(
        self,
        records_df: DataFrame,
        columns: Sequence[str],
        column_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Parse the records after the header, adding ``is_corrupt`` and ``fields``.

        ``fields`` is a struct of ``columns``, as strings unless listed in ``column_types``, all null for corrupt records.
        """
        column_names = F.lit(list(columns)).cast("array<string>")
        header_indexes = F.transform(
            column_names, lambda name: F.array_position("header", name).cast("int") - 1
        )
        layouts_df = self._layouts.withColumns(
            {"width": F.array_size("header"), "places": header_indexes}
        ).drop("header")
        joined_df = lookup(
            records_df,
            with_join_hint(layouts_df, self._layout_bytes),
            ["file_name"],
            "inner",
        )
        # Wrapping the split in a generator evaluates it once per record, however many later filters use its fields.
        values = F.explode(
            F.array(self._dialect.values(_strip_bom_and_cr(F.col("record_text"))))
        )
        split_df = joined_df.where("line_no > header_line_no").withColumn(
            "values", values
        )

        fields = {
            name: F.expr(f"nullif(get(values, places[{index}]), '')")
            for index, name in enumerate(columns)
        }
        is_corrupt = F.col("left_open") | (F.array_size("values") != F.col("width"))
        for name, data_type in (column_types or {}).items():
            raw_value, fields[name] = fields[name], parse_as(fields[name], data_type)
            is_corrupt |= raw_value.isNotNull() & fields[name].isNull()
        flagged_df = split_df.withColumn("is_corrupt", is_corrupt)
        return flagged_df.withColumn(
            "values", F.when(~F.col("is_corrupt"), F.col("values"))
        ).select(
            *records_df.columns,
            "is_corrupt",
            F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
                "fields"
            ),
        )


def read_records(
    lines_df: DataFrame, columns: Sequence[str] = (), dialect: Dialect = Dialect()
) -> DataFrame:
    """Return ``file_name``, ``record_text``, ``is_corrupt`` and ``fields`` for each record after the header.

    ``record_text`` is the record exactly as it appears in the file, without the trailing line feed.
    """
    reader = RecordReader(lines_df, dialect, columns)
    return reader.parse(reader.whole_records(), columns).select(
        "file_name", "record_text", "is_corrupt", "fields"
    )


def read_first_records(
    lines_df: DataFrame, limit: int, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return each file's header (``record_no`` 0) and first ``limit`` records, preserving the original bytes."""
    records_df = with_blocks(RecordReader(lines_df, dialect).whole_records())
    preceding_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("count")
    blocks_df = (
        records_df.groupBy(BLOCK_KEY)
        .count()
        .select(*BLOCK_KEY, preceding_count.alias("before"))
    )
    leading_df = records_df.join(
        materialize_with_join_hint(
            blocks_df.where(F.col("before") <= limit), "leading-blocks"
        ),
        BLOCK_KEY,
    )
    row_in_block = F.row_number().over(Window.partitionBy(BLOCK_KEY).orderBy("line_no"))
    numbered_df = leading_df.select(
        "file_name",
        (F.col("before") + row_in_block - int(dialect.header)).alias("record_no"),
        dialect.encoded(F.col("record_text")).alias("record_text"),
    )
    return numbered_df.where(F.col("record_no") <= limit)


def read_file_headers(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each file's ``file_name``, ``header_line_no`` and ``header``, an array of lowercase column names."""
    return _layouts(
        lines_df.withColumn("line_text", dialect.decoded(F.col("line_text"))).where(
            is_non_empty_line()
        ),
        dialect,
        (),
    )


def _layouts(
    non_empty_lines_df: DataFrame, dialect: Dialect, declared: Sequence[str]
) -> DataFrame:
    first_lines_df = non_empty_lines_df.groupBy("file_name").agg(
        F.min(F.struct("line_no", "line_text")).alias("first")
    )
    column_names = dialect.values(F.lower(_strip_bom_and_cr(F.col("line_text"))))
    line_no, header = (
        (F.col("line_no"), column_names)
        if dialect.header
        else (F.col("line_no") - 1, F.lit(list(declared)))
    )
    return first_lines_df.select("file_name", "first.*").select(
        "file_name",
        line_no.alias("header_line_no"),
        header.cast("array<string>").alias("header"),
    )


def _strip_bom_and_cr(record: Column) -> Column:
    return strip_bom(
        F.when(record.endswith("\r"), F.left(record, F.length(record) - 1)).otherwise(
            record
        )
    )
