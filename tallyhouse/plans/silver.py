"""Silver layer: one cleansed row per current payment, built from the general and research bronze tables.

A bronze row is one *version* of a payment: the publisher corrects, republishes and deletes
records under the same id. Versions are conformed to a common schema, cleansed and typed, then
deduplicated to the latest version per payment. Payments whose latest version is a deletion are excluded.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import (
    COLUMN_ALIASES,
    PAYER_ID,
    PAYER_NAME,
    PAYER_STATE,
    PAYMENT_DATASETS,
    STUDY_COLUMNS,
    Dataset,
)
from tallyhouse.functions.keys import recipient_key
from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import (
    DATE_FORMAT,
    parse_date,
    parse_money,
    parse_whole_number,
)
from tallyhouse.functions.payments import is_deletion
from tallyhouse.functions.text import blank_to_null, normalize_company
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.latest import get_latest_rows, build_ranking_struct
from tallyhouse.operators.sieve import split_duplicate_candidates
from tallyhouse.sources.tables import (
    WITHHELD_SECTION,
    StagedWrite,
    MissingTableError,
    Table,
    quoted,
)
from tallyhouse.workspace import map_concurrently

log = logging.getLogger(__name__)

# Maps each silver column, in table order, to its bronze source column.
PAYMENT_COLUMN_MAPPING = {
    "payment_id": "record_id",
    "payment_category": None,
    "program_year": "program_year",
    "payment_date": "date_of_payment",
    "amount_usd": "total_amount_of_payment_usdollars",
    "number_of_payments": "number_of_payments_included_in_total_amount",
    "nature_of_payment": "nature_of_payment_or_transfer_of_value",
    "form_of_payment": "form_of_payment_or_transfer_of_value",
    "recipient_profile_id": "covered_recipient_profile_id",
    "recipient_type": "covered_recipient_type",
    "recipient_npi": "covered_recipient_npi",
    "recipient_first_name": "covered_recipient_first_name",
    "recipient_last_name": "covered_recipient_last_name",
    "recipient_specialty": "covered_recipient_specialty_1",
    "recipient_city": "recipient_city",
    "recipient_state": "recipient_state",
    "teaching_hospital_id": "teaching_hospital_id",
    "teaching_hospital_name": "teaching_hospital_name",
    "manufacturer_id": PAYER_ID,
    "manufacturer_name": PAYER_NAME,
    "manufacturer_state": PAYER_STATE,
    "related_product_indicator": "related_product_indicator",
    "dispute_indicator": "dispute_status_for_publication",
    "delay_in_publication": "delay_in_publication_indicator",
    "change_type": "change_type",
    "_ingest_timestamp": "_ingest_timestamp",
    "_ingest_run_id": "_ingest_run_id",
    "_ingest_source_file": "_ingest_source_file",
}

# Constant values for the columns missing from each category's extract.
CONSTANTS_BY_CATEGORY = {
    "GENERAL": {"payment_category": "GENERAL"},
    "RESEARCH": {
        "payment_category": "RESEARCH",
        "number_of_payments": "1",
        "nature_of_payment": "Research",
    },
}

# String columns that submitters pad or leave blank, followed by the parsers for typed columns.
TRIMMED_COLUMNS = (
    "nature_of_payment",
    "form_of_payment",
    "recipient_profile_id",
    "recipient_npi",
    "recipient_first_name",
    "recipient_last_name",
    "recipient_specialty",
    "recipient_city",
    "recipient_state",
    "teaching_hospital_id",
    "teaching_hospital_name",
    "manufacturer_name",
)
COLUMN_PARSERS = {
    "amount_usd": parse_money,
    "number_of_payments": parse_whole_number,
    "program_year": parse_whole_number,
    "payment_date": parse_date,
}

PAYMENT_KEY = ["payment_id"]
VERSION_ORDER = ["_ingest_timestamp", "program_year"]
PARTITION_BY = ("program_year",)

# Maps each dataset code to its payment category.
SILVER_SOURCES = {
    dataset.code: category for category, dataset in PAYMENT_DATASETS.items()
}


@dataclass(frozen=True)
class BronzeSource:
    """A bronze table and the payment category of its rows."""

    path: str
    category: str

    def __post_init__(self) -> None:
        if self.category not in CONSTANTS_BY_CATEGORY:
            raise ValueError(
                f"{self.category!r} is no payment category; choose from {sorted(CONSTANTS_BY_CATEGORY)}"
            )


@dataclass(frozen=True)
class SilverBuildResult:
    """Metrics for a silver build. ``rows_removed`` counts superseded versions and deletions."""

    run_id: str
    rows_in: dict[str, int]
    rows_out: int
    rows_removed: int
    total_usd: Decimal


def bronze_sources(
    bronze_path: str,
    datasets: Iterable[Dataset] = tuple(PAYMENT_DATASETS.values()),
    categories: Mapping[str, str] = SILVER_SOURCES,
) -> list[BronzeSource]:
    """Return the payment tables under ``bronze_path``, by default the general and research tables."""
    return [
        BronzeSource(f"{bronze_path}/{ds.table}", categories[ds.code])
        for ds in datasets
        if ds.code in categories
    ]


def read_sources(
    spark: SparkSession, sources: Sequence[BronzeSource]
) -> dict[BronzeSource, DataFrame]:
    """Read the bronze tables, skipping missing ones with a warning. Raise ``MissingTableError`` if none exist."""

    def read_if_exists(source: BronzeSource) -> DataFrame | None:
        try:
            return Table(spark, source.path).read()
        except MissingTableError:
            log.warning(
                "Going on without the bronze table %s, which doesn't exist", source.path
            )
            return None

    results = zip(
        sources, map_concurrently(spark, read_if_exists, sources), strict=True
    )
    bronze_dfs = {source: df for source, df in results if df is not None}
    if not bronze_dfs:
        raise MissingTableError(
            f"None of the bronze tables exists: {[source.path for source in sources]}"
        )
    return bronze_dfs


def to_published_schema(bronze_df: DataFrame) -> DataFrame:
    """Convert bronze rows from any source to the published schema: cast source columns to string and resolve aliases."""
    dtypes = {
        name: dtype
        for name, dtype in bronze_df.dtypes
        if not name.startswith("_ingest_")
    }
    typed_cols = {
        name: F.col(quoted(name)) for name, dtype in dtypes.items() if dtype != "string"
    }
    exprs = {
        name: F.date_format(col, DATE_FORMAT) if dtypes[name] == "date" else col
        for name, col in typed_cols.items()
    }
    for name, alias in COLUMN_ALIASES.items():
        if alias in dtypes:
            exprs[name] = F.coalesce(
                *[candidate for candidate in (name, alias) if candidate in dtypes]
            )
    return (
        bronze_df.withColumns(
            {name: expr.cast("string") for name, expr in exprs.items()}
        )
        if exprs
        else bronze_df
    )


def conform(bronze_df: DataFrame, category: str, also: Sequence[str] = ()) -> DataFrame:
    """Map bronze columns to their silver names without cleansing values, and append the columns in ``also``.

    Columns missing from the bronze table are filled with nulls.
    """
    constants = CONSTANTS_BY_CATEGORY[category]
    published_df = to_published_schema(bronze_df)
    existing_cols = set(published_df.columns)
    mapping = {**PAYMENT_COLUMN_MAPPING, **{name: name for name in also}}
    exprs = {
        name: source if source in existing_cols else "cast(null as string)"
        for name, source in mapping.items()
    }
    exprs |= {name: f"'{value}'" for name, value in constants.items()}
    return published_df.selectExpr(
        *(f"{expr} as {name}" for name, expr in exprs.items())
    )


def conform_all(bronze_dfs: Mapping[BronzeSource, DataFrame]) -> DataFrame:
    """Conform and union all bronze tables."""
    return union_by_name(
        conform(df, source.category) for source, df in bronze_dfs.items()
    )


def cleanse(conformed_df: DataFrame) -> DataFrame:
    """Trim strings, convert blanks to nulls, and parse amounts, counts, years and dates. No rows are dropped."""
    trimmed = {name: blank_to_null(name) for name in TRIMMED_COLUMNS}
    return conformed_df.withColumns(
        trimmed | {name: parse(F.col(name)) for name, parse in COLUMN_PARSERS.items()}
    )


def with_keys(payments: DataFrame) -> DataFrame:
    """Add the recipient and manufacturer grouping keys. The reported manufacturer name is kept for workpapers."""
    return payments.withColumns(
        {
            "recipient_key": recipient_key(
                "recipient_profile_id", "teaching_hospital_id", "recipient_npi"
            ),
            "manufacturer_name_norm": normalize_company("manufacturer_name"),
        }
    )


def version_rank(versions: DataFrame) -> Column:
    """Build a struct that orders versions by ingest timestamp, program year and then all other columns."""
    return build_ranking_struct(versions, PAYMENT_KEY, VERSION_ORDER)


def get_latest_versions(
    versions: DataFrame, in_ranges: bool = False, bounded: bool = False
) -> DataFrame:
    """Return the latest version of each payment, including deletions. Keys are derived after deduplication."""
    return with_keys(
        get_latest_rows(versions, PAYMENT_KEY, VERSION_ORDER, in_ranges, bounded)
    )


def get_current_payments(versions: DataFrame) -> DataFrame:
    """Return the silver rows. Deletions are filtered after deduplication so that older versions don't reappear."""
    return get_latest_versions(versions).where(~is_deletion())


def get_current_payment_columns(
    versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return selected columns of ``get_current_payments``, pruning the rest early to reduce shuffle size.

    The other columns only break ties between versions of a payment with the same ingest timestamp, so they are
    shuffled only for rows that may tie. Derived keys sort last and depend on other columns, so they never break ties.
    """
    tie_candidates_df, unique_df = map(
        with_keys,
        split_duplicate_candidates(versions, [*PAYMENT_KEY, VERSION_ORDER[0]]),
    )
    required = dict.fromkeys([*PAYMENT_KEY, *VERSION_ORDER, "change_type", *columns])
    latest_df = get_latest_rows(
        union_by_name([tie_candidates_df, unique_df.select(*required)]),
        PAYMENT_KEY,
        VERSION_ORDER,
    )
    return latest_df.where(~is_deletion()).select(*columns)


def tombstone_section() -> Column:
    """Return a row's table section. Deletions are kept as tombstones so that merging an older version can't undo them."""
    return F.when(is_deletion(), WITHHELD_SECTION)


def write_silver(
    conformed_df: DataFrame,
    target_path: str,
    partition_by: Sequence[str] = PARTITION_BY,
    cluster: bool = False,
) -> StagedWrite:
    """Cleanse and deduplicate the conformed rows, then overwrite the silver table.

    ``cluster`` range-partitions files by payment id. This adds sampling scans but speeds up later merges.
    """
    table = Table(conformed_df.sparkSession, target_path)
    df = get_latest_versions(cleanse(conformed_df), cluster, bounded=True)
    metrics = [total(where=~is_deletion()).alias("total_usd")]
    staged = table.draft(
        df,
        partition_by,
        tombstone_section(),
        metrics,
        sort_by=PAYMENT_KEY if cluster else (),
    )
    table.replace(staged)
    return staged


def build_silver(
    spark: SparkSession,
    sources: Sequence[BronzeSource],
    target_path: str,
    run_id: str,
    partition_by: Sequence[str] = PARTITION_BY,
    cluster: bool = False,
) -> SilverBuildResult:
    """Rebuild the silver table from the bronze tables and return reconciliation metrics."""
    bronze_dfs = read_sources(spark, sources)
    staged = write_silver(conform_all(bronze_dfs), target_path, partition_by, cluster)
    counts = map_concurrently(spark, lambda df: df.count(), bronze_dfs.values())
    rows_in = {
        source.path: count for source, count in zip(bronze_dfs, counts, strict=True)
    }
    result = SilverBuildResult(
        run_id,
        rows_in,
        staged.rows,
        sum(counts) - staged.rows,
        staged.metrics["total_usd"],
    )
    log.info("Replaced %s: %s", target_path, result)
    return result


def is_research() -> Column:
    """Return a condition that matches research payments."""
    return F.col("payment_category") == "RESEARCH"


def payments_with_study(
    bronze_dfs: Mapping[BronzeSource, DataFrame], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the silver rows with study columns appended (null for general payments), or only ``columns`` if given.

    Study columns sort last, so they only break ties between versions that are identical in silver.
    """
    conformed_df = union_by_name(
        conform(
            df, source.category, STUDY_COLUMNS if source.category == "RESEARCH" else ()
        )
        for source, df in bronze_dfs.items()
    )
    existing_cols = set(conformed_df.columns)
    study_cols = {
        name: (
            blank_to_null(name) if name in existing_cols else F.lit(None).cast("string")
        )
        for name in STUDY_COLUMNS
    }
    versions = cleanse(conformed_df).withColumns(study_cols)
    return (
        get_current_payment_columns(versions, columns)
        if columns
        else get_current_payments(versions)
    )


def build_study_satellite(
    spark: SparkSession, sources: Sequence[BronzeSource], target_path: str
) -> int:
    """Overwrite the satellite table that stores study attributes separately from payments; return its row count."""
    research_df = payments_with_study(read_sources(spark, sources)).where(is_research())
    satellite_df = research_df.select(*PAYMENT_KEY, "program_year", *STUDY_COLUMNS)
    return Table(spark, target_path).write(satellite_df, PARTITION_BY).rows
