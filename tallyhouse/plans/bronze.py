"""Bronze layer: ingest landed records as untyped rows with lineage, and quarantine corrupt records.

Every record goes to either the bronze table or the quarantine, never both, because silently dropped
rows are an audit finding in themselves.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from tallyhouse.datasets import DATASETS, COLUMN_ALIASES, PAYER_NAME, Dataset
from tallyhouse.functions.money import TOTAL_TYPE, as_total
from tallyhouse.functions.parsing import parse_money
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.peers import with_peer_flag
from tallyhouse.plans.landing import (
    LandingScope,
    resolve_manifest_files,
    file_name_part,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.folders import Folder, open_folder
from tallyhouse.sources.records import RecordReader, read_file_headers, read_records
from tallyhouse.sources.reports import create_report_df
from tallyhouse.sources.tables import (
    RESERVED_PREFIXES,
    WITHHELD_SECTION,
    StagedWrite,
    Table,
    quoted,
)
from tallyhouse.workspace import short_lived_scratch

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "dataset string, file_name string, record_text string, run_id string"
)
PARTITION_BY = ("program_year",)

# A record with more lines than this is probably several records merged by a missing quote.
SUSPICIOUS_RECORD_LINES = 100

_LOAD_PREFIX = "load-"


@dataclass(frozen=True)
class BronzeLoadResult:
    """Summary of a bronze load.

    ``peers_only`` indicates that the rows were filtered to the peer group. ``missing_columns`` lists the declared
    columns absent from at least one file's header; they are null in that file's rows.
    """

    run_id: str
    table: str
    rows_written: int
    rows_quarantined: int
    peers_only: bool
    missing_columns: list[str]
    longest_record_lines: int


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def next_load_timestamp(tables: Iterable[DataFrame]) -> datetime:
    """Return an ingest timestamp later than any in these tables, even if an earlier load's clock ran ahead."""
    timestamps = union_by_name(table.select("_ingest_timestamp") for table in tables)
    latest = timestamps.agg(F.max("_ingest_timestamp")).first()[0]
    return (
        utc_now()
        if latest is None
        else max(utc_now(), latest + timedelta(microseconds=1))
    )


def get_landed_files(
    spark: SparkSession,
    dataset: Dataset,
    landing_path: str,
    manifest_path: str | None = None,
) -> Folder:
    """Return the dataset's files from the manifest, or from the landing folder if no manifest is given."""
    if manifest_path is None:
        return open_folder(spark, landing_path).where(
            LandingScope([dataset.code]).covers()
        )
    files = resolve_manifest_files(spark, manifest_path, dataset.code)
    if not files.sizes:
        log.warning("%s lists no %s file", manifest_path, dataset.code)
    return files


def load_bronze(
    files: Folder,
    dataset: Dataset,
    target_path: str,
    quarantine_path: str,
    run_id: str,
    loaded_at: datetime | None = None,
    peers: DataFrame | None = None,
    append: bool = False,
    keep_undeclared: bool = True,
    partition_by: Sequence[str] = PARTITION_BY,
) -> BronzeLoadResult:
    """Load the files into a bronze table and quarantine corrupt records. The raw text is read twice and never copied.

    ``peers`` filters the table, but not the quarantine, to the listed manufacturers. The load overwrites
    the table unless ``append`` is set; appends are idempotent per run id. The table contains the
    dataset's declared columns and, if ``keep_undeclared`` is set, any other columns found in the headers.
    """
    table = Table(files.spark, target_path)
    lineage = [
        F.lit((loaded_at or utc_now()).isoformat())
        .cast("timestamp_ntz")
        .alias("_ingest_timestamp"),
        F.concat(F.lit(f"{files.path}/"), "file_name").alias("_ingest_source_file"),
        F.lit(run_id).alias("_ingest_run_id"),
    ]
    with short_lived_scratch(files.spark):
        reader = RecordReader(files.lines(), dataset.dialect, dataset.columns)
        undeclared = {name for header in reader.headers for name in header} - {
            "",
            *dataset.columns,
        }
        columns = [*dataset.columns, *sorted(undeclared if keep_undeclared else ())]

        def parse_and_stage(records: DataFrame) -> StagedWrite:
            """Stage valid records and route corrupt ones, with their raw text, to the withheld section in one pass."""
            parsed = reader.parse(records, columns, dataset.types)
            if peers is not None:
                parsed = with_peer_flag(parsed, peers, f"fields.{PAYER_NAME}").where(
                    "is_peer or is_corrupt"
                )
            value_cols = [
                F.expr(f"fields.{quoted(name)} as {quoted(bronze_column_name(name))}")
                for name in columns
            ]
            raw_record = F.when(F.col("is_corrupt"), F.struct(*records.columns)).alias(
                "_withheld_record"
            )
            section = F.when(F.col("_withheld_record").isNotNull(), WITHHELD_SECTION)
            return table.draft(
                parsed.select(*value_cols, *lineage, raw_record), partition_by, section
            )

        staged_writes, corrupt_df, max_record_lines = _stage_records(
            reader, parse_and_stage
        )

    rows_quarantined = quarantine(corrupt_df, dataset, quarantine_path, run_id)
    valid_writes = [staged.without_withheld() for staged in staged_writes]
    if not append:
        table.replace(*valid_writes, label=run_id)
    elif not table.has_label(run_id):
        table.append(*valid_writes, label=run_id)
    _write_load_marker(table, run_id)

    missing = _missing_columns(reader.headers, dataset)
    rows_written = sum(staged.rows for staged in staged_writes)
    result = BronzeLoadResult(
        run_id,
        dataset.table,
        rows_written,
        rows_quarantined,
        peers is not None,
        missing,
        max_record_lines,
    )
    _log_load_warnings(result)
    return result


def bronze_column_name(column: str) -> str:
    """Return a source column's bronze name, prefixing names that are reserved for lineage or table layout."""
    return (
        f"_source{column}"
        if column.startswith(("_ingest_", "_source", *RESERVED_PREFIXES))
        else column
    )


def load_marker_dir(table: Table) -> Location:
    """Return the directory where each run writes a marker file for streaming consumers once its rows are committed."""
    return table.folder / "_loads/finished"


def run_of_notice(file_name: str) -> str:
    return unquote(file_name.removeprefix(_LOAD_PREFIX))


def quarantine(
    corrupt_df: DataFrame, dataset: Dataset, quarantine_path: str, run_id: str
) -> int:
    """Overwrite this run's JSON quarantine with ``file_name`` and ``record_text`` rows, and return the row count."""
    table = Table(
        corrupt_df.sparkSession, f"{quarantine_path}/{dataset.table}/{run_id}", "json"
    )
    if not table.exists() and corrupt_df.isEmpty():
        return 0
    dataset_col = F.lit(dataset.code).alias("dataset")
    run_id_col = F.lit(run_id).alias("run_id")
    return table.write(
        corrupt_df.select(dataset_col, "file_name", "record_text", run_id_col).hint(
            "rebalance"
        )
    ).rows


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the quarantined records for all tables and runs."""
    root = Location(spark, quarantine_path)
    folders = [root / table.name for table in root.entries()]
    tables = [
        Table(spark, f"{folder.path}/{run.name}", "json")
        for folder in folders
        for run in folder.entries()
    ]
    return union_by_name(
        [
            create_report_df(spark, [], QUARANTINE_SCHEMA),
            *(table.read() for table in tables if table.exists()),
        ]
    )


def source_file_name() -> Column:
    """Return the base name of each row's source file as ``file_name``."""
    return F.substring_index("_ingest_source_file", "/", -1).alias("file_name")


def profile_columns(
    files: Folder, dataset: Dataset, bronze_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Profile each named column per file: file row counts, non-null count, and total string length or amount."""
    column_types = {
        field.name: field.dataType
        for field in bronze_df.schema
        if not field.name.startswith("_ingest_")
    }
    string_columns = [
        name
        for name, data_type in column_types.items()
        if isinstance(data_type, StringType)
    ]
    amount_columns = [
        name
        for name, data_type in column_types.items()
        if isinstance(data_type, DecimalType)
    ]

    def build_column_stats(name: str) -> Column:
        value = F.col(quoted(name))
        return F.struct(
            F.count(value).alias("rows"),
            (F.sum(F.length(value)) if name in string_columns else F.lit(None))
            .cast("bigint")
            .alias("length"),
            (F.sum(value) if name in amount_columns else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("usd"),
        )

    def to_source_names(names: Iterable[str]) -> list[str]:
        return [name.removeprefix("_source") for name in names]

    stats_map = F.map_from_arrays(
        F.lit(to_source_names(column_types)),
        F.array(*map(build_column_stats, column_types)),
    )
    file_stats = bronze_df.groupBy(source_file_name()).agg(
        F.count("*").alias("rows_loaded"), stats_map.alias("fills")
    )
    quarantine_counts = quarantine_df.groupBy("file_name").agg(
        F.count("*").alias("rows_quarantined")
    )
    if dataset.dialect.header:
        headers = read_file_headers(files.lines(), dataset.dialect)
    else:
        headers = files.files().withColumn("header", F.lit(list(dataset.columns)))

    name = F.col("column_name")
    column_stats = F.try_element_at("fills", name)
    return (
        headers.join(file_stats, "file_name", "left")
        .join(quarantine_counts, "file_name", "left")
        .withColumn(
            "column_name", F.explode(F.array_remove(F.array_distinct("header"), ""))
        )
        .select(
            F.lit(dataset.code).alias("dataset"),
            "file_name",
            name,
            F.zeroifnull("rows_loaded").alias("rows_loaded"),
            F.zeroifnull("rows_quarantined").alias("rows_quarantined"),
            F.zeroifnull(column_stats["rows"]).alias("filled_rows"),
            F.when(
                name.isin(to_source_names(string_columns)),
                F.zeroifnull(column_stats["length"]),
            ).alias("total_length"),
            F.when(
                name.isin(to_source_names(amount_columns)),
                as_total(column_stats["usd"]),
            ).alias("total_usd"),
        )
    )


def count_by_file(tables: Iterable[DataFrame], quarantine_df: DataFrame) -> DataFrame:
    """Count loaded rows, quarantined rows and distinct record ids for each source file."""
    loaded = [
        table.select(source_file_name(), "record_id", F.lit(True).alias("is_loaded"))
        for table in tables
    ]
    quarantined = quarantine_df.selectExpr(
        "file_name", "cast(null as string) as record_id", "false as is_loaded"
    )
    return (
        union_by_name([quarantined, *loaded])
        .groupBy("file_name")
        .agg(
            file_name_part("dataset").alias("dataset"),
            F.count_if("is_loaded").alias("rows_loaded"),
            F.count_if(~F.col("is_loaded")).alias("rows_quarantined"),
            F.count_distinct("record_id").alias("record_ids"),
        )
    )


def reconcile_files(files: Folder) -> DataFrame:
    """Return each file's line count, counts of records read, loaded and quarantined, and control total."""
    amount_columns = sorted({dataset.amount_column for dataset in DATASETS.values()})
    lines = files.lines()
    file_totals = (
        read_records(lines, amount_columns)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records_read"),
            F.count_if(~F.col("is_corrupt")).alias("rows_loaded"),
            F.count_if("is_corrupt").alias("rows_quarantined"),
            *[
                F.sum(parse_money(F.col("fields")[name])).alias(name)
                for name in amount_columns
            ],
        )
    )
    count_columns = ["records_read", "rows_loaded", "rows_quarantined"]
    dataset_amounts = [
        F.when(F.col("dataset") == code, F.col(dataset.amount_column))
        for code, dataset in DATASETS.items()
    ]
    control_total = as_total(F.coalesce(*dataset_amounts)).alias("control_total_usd")
    return (
        lines.groupBy("file_name")
        .agg(
            file_name_part("dataset").alias("dataset"),
            F.count("*").alias("physical_lines"),
        )
        .join(file_totals, "file_name", "left")
        .fillna(0, count_columns)
        .select("file_name", "dataset", "physical_lines", *count_columns, control_total)
    )


def detect_header_drift(files: Folder) -> DataFrame:
    """Return the columns that are missing, unexpected or moved in each file's header relative to the declared schema."""
    dataset_code = file_name_part("dataset")
    declared = F.coalesce(
        *[
            F.when(dataset_code == code, F.lit(list(dataset.columns)))
            for code, dataset in DATASETS.items()
        ]
    )
    file_columns = (
        read_file_headers(files.lines())
        .withColumn("declared", declared)
        .withColumn("column_name", F.explode(F.array_union("declared", "header")))
    )

    def find_position(array_column: str) -> Column:
        return F.nullifzero(F.array_position(array_column, F.col("column_name"))).cast(
            "int"
        )

    positions = file_columns.select(
        "file_name",
        "column_name",
        find_position("declared").alias("declared_position"),
        find_position("header").alias("found_position"),
    )
    drift = (
        F.when(F.col("found_position").isNull(), "missing")
        .when(F.col("declared_position").isNull(), "unexpected")
        .otherwise("moved")
    )
    return positions.where(
        ~F.col("declared_position").eqNullSafe(F.col("found_position"))
    ).withColumn("drift", drift)


def _stage_records(
    reader: RecordReader, stage: Callable[[DataFrame], StagedWrite]
) -> tuple[list[StagedWrite], DataFrame, int]:
    """Stage all valid records, and return the staged writes, the corrupt records and the maximum lines per record.

    The first pass withholds lines that are not valid records on their own; the second reassembles multiline
    records from them. This avoids rescanning or shuffling most of the input.
    """

    def read_withheld(staged: StagedWrite) -> DataFrame:
        return staged.read(WITHHELD_SECTION).select("_withheld_record.*")

    first_pass = stage(reader.lines_as_records())
    if not first_pass.withheld_rows:
        return [first_pass], read_withheld(first_pass), 1
    records = reader.whole_records(
        read_withheld(first_pass).withColumnRenamed("record_text", "line_text")
    )
    observation = Observation()
    line_count = F.regexp_count("record_text", F.lit("\n")) + 1
    second_pass = stage(records.observe(observation, F.max(line_count).alias("lines")))
    return (
        [first_pass, second_pass],
        read_withheld(second_pass),
        observation.get.get("lines") or 1,
    )


def _missing_columns(headers: Sequence[Sequence[str]], dataset: Dataset) -> list[str]:
    def is_in_header(name: str, header: Sequence[str]) -> bool:
        return name in header or COLUMN_ALIASES.get(name) in header

    return [
        name
        for name in dataset.columns
        if not all(is_in_header(name, header) for header in headers)
    ]


def _write_load_marker(table: Table, run_id: str) -> None:
    marker = load_marker_dir(table) / f"{_LOAD_PREFIX}{quote(run_id, safe='')}"
    if not marker.exists():
        temp_file = load_marker_dir(table) / f"_{uuid.uuid4().hex}"
        temp_file.write_text(run_id)
        temp_file.move_to(marker)


def _log_load_warnings(result: BronzeLoadResult) -> None:
    log_prefix = f"Run {result.run_id}, table {result.table}"
    if result.rows_quarantined:
        log.warning(
            "%s: quarantined %d corrupt record(s)", log_prefix, result.rows_quarantined
        )
    if result.missing_columns:
        log.warning(
            "%s: some headers lack the columns %s, which stay null",
            log_prefix,
            result.missing_columns,
        )
    if result.longest_record_lines > SUSPICIOUS_RECORD_LINES:
        log.warning(
            "%s: a record spans %d lines; a lost quote may have fused many",
            log_prefix,
            result.longest_record_lines,
        )
