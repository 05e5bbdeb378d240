"""Read and write delimited files with Spark's CSV data source, using the quoting rules of the published extracts.

Intended for exports, which consist of many moderately sized files with the same header. Extracts are read with
``tallyhouse.sources.records``, which can split a single large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.parsing import DATE_FORMAT

# CSV dialect of the extracts: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
DEFAULT_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
}


def write_delimited(df: DataFrame, path: str, **options: str | bool) -> None:
    """Write ``df`` to a new directory as one file per task, each with a header. Nulls become empty fields."""
    df.write.options(**{**DEFAULT_CSV_OPTIONS, **options}).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read delimited files using ``schema``, or as strings if it is omitted. ``options`` override the defaults.

    By default, a mismatched header or malformed record fails the read instead of being coerced.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(
        **{**DEFAULT_CSV_OPTIONS, **strict_options, **options}
    ).csv(path, schema=schema)
