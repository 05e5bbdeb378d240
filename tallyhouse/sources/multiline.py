"""Detect multiline CSV records, processing each file in parallel.

Quoted fields may contain line feeds, which is why ``spark.read.csv`` reads a whole file in one task.
However, a line's effect on the quote state can be computed from that line alone, for both starting
states: at the start of a record and inside quotes. One pass encodes this *transition* as a letter. A regex
over each block's transitions then finds its records, and only a few values are carried between blocks.

Well-formed records are read as Python's ``csv`` module reads them, except that a multiline field must
close at a field boundary. If the next unescaped quote is anywhere else, or there is none, the record is
treated as truncated and parsing restarts on the following line. However, a truncated quoted field followed
by a later field ending in a quote is valid CSV, so all lines in between become one record. Loads warn
about such records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.dialect import Dialect
from tallyhouse.sources.folders import BLOCK_KEY, concat_ordered, with_blocks

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Quote state transitions. At the start of a record, "o", "f" and "k" leave a field open. Inside quotes,
# "c" and "f" end the record, "k" continues it in another field, and "o" and "x" mean it was truncated.
_TRANSITIONS = "ofkcx"
# Each transition is followed by its line's offset in the block. "i" marks a record continued from an earlier block.
_RECORD_TRANSITIONS_PATTERN = r"(?:i|[ofk]\d+)(?:k\d+)*+(?:[cf]\d+)?"


def summarize_blocks(
    lines_df: DataFrame, dialect: Dialect, expected_field_count: int
) -> DataFrame:
    """Return each block's encoded transitions (``turns``), first non-empty line (``first_filled``) and key line numbers.

    ``narrow`` lists the lines with too few delimiters for ``expected_field_count``, with their maximum field counts.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    transition = F.col("turn")
    delimiter_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(dialect.delimiter))
    )
    transitions_df = with_blocks(lines_df).withColumns(
        {
            "turn": _transition_index(strip_bom(text), dialect),
            "fields": delimiter_count + 1,
        }
    )
    packed_codes = F.sort_array(
        F.collect_list(((line_no - F.col("block")) * 8 + transition).cast("int"))
    )
    tokens = F.transform(
        packed_codes,
        lambda code: F.concat(
            F.lit(list(_TRANSITIONS))[code % 8], F.shiftright(code, 3)
        ),
    )
    return transitions_df.groupBy(BLOCK_KEY).agg(
        # Collapse runs of "x": nearly every line with a quoted field is one, and only the first can matter.
        F.regexp_replace(F.array_join(tokens, ""), r"(x\d+)[x\d]*", "$1").alias(
            "turns"
        ),
        F.collect_list(
            F.when(
                F.col("fields") < expected_field_count, F.struct("line_no", "fields")
            )
        ).alias("narrow"),
        F.min(F.when(is_non_empty_line(), F.struct("line_no", "line_text"))).alias(
            "first_filled"
        ),
        F.min(line_no).alias("first_no"),
        F.max(line_no).alias("last_no"),
        F.max(F.when(transition.isNotNull(), line_no)).alias("last_turn"),
        F.max(F.when(is_non_empty_line(), line_no)).alias("last_filled"),
        F.max(F.when(F.col("fields") > 1, line_no)).alias("last_delimited"),
    )


def find_multiline_spans(blocks_df: DataFrame, field_counts_df: DataFrame) -> DataFrame:
    """Return, per affected block, the ``lines`` of records whose first line ends inside quotes, each with ``first_line``.

    ``lookalikes`` holds the numbers of those lines that could be mistaken for a complete record of ``width`` fields.
    """
    states_df = _resolve_cross_block_records(blocks_df).join(
        field_counts_df.hint("merge"), "file_name"
    )
    resolved_df = blocks_df.join(states_df.hint("merge"), BLOCK_KEY)
    resolved_df = resolved_df.withColumn(
        "turns", F.concat(F.nvl2("open_since", F.lit("i"), F.lit("")), "turns")
    )
    transitions = F.col("turns")

    def expand_record_lines(record: Column) -> Column:
        start, first_line = (
            F.coalesce(_record_start_line(record), name)
            for name in ("first_no", "open_since")
        )
        end = F.coalesce(
            F.when(_is_unterminated(record, transitions), F.col("open_until")),
            _extract_line_number(record, r"(\d+)\z"),
        )
        line_numbers = F.when(start <= end, F.sequence(start, end))
        return F.transform(
            line_numbers,
            lambda line_no: F.struct(
                line_no.alias("line_no"), first_line.alias("first_line")
            ),
        )

    spans_df = resolved_df.withColumn(
        "lines",
        F.flatten(
            F.array_compact(
                F.transform(
                    _extract_record_transitions(transitions), expand_record_lines
                )
            )
        ),
    )
    offsets = F.regexp_extract_all(transitions, F.lit(r"[ofkc](\d+)"))
    transition_lines = F.transform(
        offsets, lambda offset: F.col("block") + offset.cast("int")
    )
    incomplete_lines = F.filter("narrow", lambda line: line["fields"] < F.col("width"))[
        "line_no"
    ]
    ambiguous_lines = F.array_except(
        "lines.line_no", F.concat(transition_lines, incomplete_lines)
    ).alias("lookalikes")
    return spans_df.where(transitions.rlike("[iofk]")).select(
        "file_name", "lines", ambiguous_lines
    )


def may_change_quote_state(line: Column, dialect: Dialect) -> Column:
    """Return whether the line could start or end a multiline record."""
    opens_or_closes = dialect.closes_quotes(
        line, at_field_end=True
    ) | dialect.ends_in_quotes(line)
    return line.contains(dialect.quote) & opens_or_closes


def reassemble_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Group lines by ``first_line`` into records of ``file_name``, ``line_no``, ``record_text`` and ``left_open``."""
    record_text = concat_ordered("line_no", "line_text", "\n")
    records_df = (
        lines_df.groupBy("file_name", "first_line")
        .agg(record_text)
        .toDF("file_name", "line_no", "record_text")
    )
    return records_df.withColumn(
        "left_open", dialect.ends_in_quotes(strip_bom(F.col("record_text")))
    )


def is_non_empty_line() -> Column:
    """Return whether the line is non-empty, allowing for both LF and CRLF line endings."""
    return ~strip_bom(F.col("line_text")).isin("", "\r")


def strip_bom(text: Column) -> Column:
    """Strip a leading byte order mark from ``text`` where ``line_no`` is 1."""
    has_bom = (F.col("line_no") == 1) & text.startswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def _transition_index(line: Column, dialect: Dialect) -> Column:
    """Return the index of the line's transition in ``_TRANSITIONS``, or null if it doesn't affect the quote state."""
    o, f, k, c, x = range(len(_TRANSITIONS))
    opens_quotes = dialect.ends_in_quotes(line)
    ends_record = ~dialect.ends_in_quotes(line, starts_in_quotes=True)
    closing_transition = F.when(ends_record, F.when(opens_quotes, f).otherwise(c)).when(
        opens_quotes, k
    )
    return (
        F.when(~line.contains(dialect.quote), None)
        .when(dialect.closes_quotes(line, at_field_end=True), closing_transition)
        .when(opens_quotes, o)
        .when(dialect.closes_quotes(line, at_field_end=False), x)
    )


def _extract_record_transitions(transitions: Column) -> Column:
    return F.regexp_extract_all(transitions, F.lit(_RECORD_TRANSITIONS_PATTERN), 0)


def _is_unterminated(record: Column, transitions: Column) -> Column:
    return transitions.endswith(record) & ~record.rlike(".[cf]")


def _extract_line_number(record: Column, pattern: str) -> Column:
    return F.col("block") + F.regexp_extract(record, pattern, 1).try_cast("bigint")


def _record_start_line(record: Column) -> Column:
    """Return the record's first line number, or null if it starts in an earlier block."""
    return _extract_line_number(record, r"\A[ofk](\d+)")


def _resolve_cross_block_records(blocks_df: DataFrame) -> DataFrame:
    """For each block, find where a record open at its start began, and how far a record open at its end extends.

    A block either resets the quote state to a fixed value or propagates the incoming state, possibly toggled.
    A few values therefore summarize each block, and only those pass through the per-file window functions.
    """

    def get_end_state(transitions: Column) -> Column:
        last_record = F.try_element_at(
            _extract_record_transitions(transitions), F.lit(-1)
        )
        return F.struct(
            _is_unterminated(last_record, transitions).eqNullSafe(True).alias("open"),
            _record_start_line(last_record).alias("since"),
        )

    summaries_df = blocks_df.withColumns(
        {
            "from_closed": get_end_state(F.col("turns")),
            "from_open": get_end_state(F.concat(F.lit("i"), "turns")),
            "first_turn_closes": F.when(
                F.col("turns") != "", F.col("turns").rlike(r"\A[cfk]")
            ),
        }
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = preceding_window.orderBy("block")
    later_blocks = preceding_window.orderBy(F.desc("block"))

    flips_before = F.zeroifnull(
        F.sum(F.col("from_closed.open").cast("int")).over(earlier_blocks)
    )
    resets_state = F.col("from_closed.open") == F.col("from_open.open")
    flips_at_last_reset = F.zeroifnull(
        F.max(F.when(resets_state, F.col("flips_before"))).over(earlier_blocks)
    )
    is_open = (F.col("flips_before") - flips_at_last_reset) % 2 == 1
    last_record_start = F.max(
        F.when(F.col("is_open"), F.col("from_open.since")).otherwise(
            F.col("from_closed.since")
        )
    )

    # If a file ends inside quotes, trailing lines without a delimiter can't be records, so they join the open record.
    is_closed_later = F.last("first_turn_closes", ignorenulls=True).over(later_blocks)
    last_delimited = F.zeroifnull(F.max("last_delimited").over(file_window))
    is_truncated = is_closed_later.isNull() & (
        last_delimited <= F.max("last_turn").over(file_window)
    )
    truncated_end = F.least("last_no", F.max("last_filled").over(file_window))
    return (
        summaries_df.withColumn("flips_before", flips_before)
        .withColumn("is_open", is_open)
        .select(
            *BLOCK_KEY,
            F.when(F.col("is_open"), last_record_start.over(earlier_blocks)).alias(
                "open_since"
            ),
            F.when(is_closed_later, F.col("last_no"))
            .when(is_truncated, truncated_end)
            .alias("open_until"),
        )
    )
