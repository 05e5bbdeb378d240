"""Tables stored as plain partitioned directories, readable by any tool and updated without deleting files.

Spark's overwrite mode deletes the old files first, so an interrupted job loses the table. Here, Spark
writes to ``_staged`` inside the table directory, which readers ignore. Only once all files are complete
are they renamed into place, and the files they replace moved to ``_replaced``. A full overwrite moves whole
partition directories, and a new table with no readers yet can be written directly to its final location.

Only one application may write to a table at a time. As with any Parquet directory, a DataFrame must be
reloaded after its table's files have been replaced.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.session import use_small_splits
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.switch import settled, switch

# Metadata columns added by ``Table.read_files``: each row's source file and its index in that file.
FILE = "_file"
ROW_INDEX = "_row_in_file"
_METADATA_COLUMNS = {
    FILE: ("_metadata.file_path", StringType()),
    ROW_INDEX: ("_metadata.row_index", LongType()),
}

# Rows in different sections are written to separate files. Rows in the withheld
# section are stored alongside the table but are hidden from its readers.
_SECTION_COLUMN = "_section"
_MAIN_SECTION = "main"
WITHHELD_SECTION = "withheld"

# Metadata and internal paths within the table directory.
_LAYOUT_FILE = "_layout.json"
_LABELS_DIR = "_labels"
_STAGING_DIR = "_staged"
_REPLACED_DIR = "_replaced"
_WITHHELD_ROWS_DIR = "_withheld/rows"

# Partition values that are unsafe as directory names share a placeholder; an extra column keeps the original.
_IRREGULAR = "_irregular"
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?!_)[\w .-]{1,64}\z"

# Prefixes of internal columns that data files may contain in addition to the table schema.
RESERVED_PREFIXES = (_SECTION_COLUMN, "_exact_", "_withheld_")


class MissingTableError(FileNotFoundError):
    """Raised when a job requires a table that has not been written yet."""


@dataclass(frozen=True)
class TableLayout:
    """Table metadata that the data files don't record: the types and schema positions of the partition columns.

    ``widened`` indicates that some files have additional columns. ``write_id`` changes with every write.
    """

    schema: StructType
    partition_by: Sequence[str]
    file_format: str
    write_id: str
    widened: bool = False

    def read(
        self,
        folder: Location,
        files: Collection[str] | None = None,
        metadata_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Read a directory, which need not exist, or only the given ``files`` within it."""
        if not (folder.exists() if files is None else files):
            fields = [
                *self.schema,
                *(
                    StructField(name, _METADATA_COLUMNS[name][1])
                    for name in metadata_cols
                ),
            ]
            return folder.spark.range(0).select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
            )
        placeholder_cols = [
            name
            for depth, name in enumerate(self.partition_by)
            if folder.count_matches(f"{'*/' * depth}{name}={_IRREGULAR}")
        ]
        schema = StructType(
            [
                *self.schema,
                *(
                    StructField(f"_exact_{name}", StringType())
                    for name in placeholder_cols
                ),
            ]
        )
        paths = (
            [folder.path]
            if files is None
            else [f"{folder.path}/{file}" for file in files]
        )
        restore_exprs = {
            name: f"coalesce({quoted(f'_exact_{name}')}, {quoted(name)}) as {quoted(name)}"
            for name in placeholder_cols
        }
        select_exprs = [
            restore_exprs.get(name, quoted(name)) for name in self.schema.names
        ]
        df = folder.spark.read.load(
            paths, self.file_format, schema, basePath=folder.path
        )
        return df.selectExpr(
            *select_exprs,
            *(f"{_METADATA_COLUMNS[name][0]} as {name}" for name in metadata_cols),
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed to the table, with the row counts and metrics of the write."""

    folder: Location
    layout: TableLayout
    rows: int
    withheld_rows: int
    metrics: dict[str, Any]
    in_place: bool = False

    def read(self, section: str = _MAIN_SECTION) -> DataFrame:
        if self.in_place and section == _MAIN_SECTION:
            return self.layout.read(self.folder)
        return self.layout.read(self.folder / f"{_SECTION_COLUMN}={section}")

    def without_withheld(self) -> StagedWrite:
        """Return a copy that excludes the withheld rows and the reserved columns that only they needed."""
        return replace(
            self,
            layout=replace(
                self.layout, schema=_drop_reserved_fields(self.layout.schema)
            ),
            withheld_rows=0,
        )


class Table:
    """A path-based table. Tables written by other tools, as plain files or Delta, are read-only."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = Location(spark, path)
        self.path = self.folder.path
        self.file_format = file_format
        use_small_splits(spark)

    def exists(self) -> bool:
        return bool(self._layout() or self._foreign_format())

    def layout(self) -> TableLayout:
        """Return the table's schema and partitioning, using Spark's ``mergeSchema`` if columns have been added."""
        layout = self._layout()
        if layout is None:
            raise MissingTableError(f"No table has been stored at {self.path}")
        if not layout.widened:
            return layout
        merged_schema = self.spark.read.load(
            self.path, layout.file_format, mergeSchema=True
        ).schema
        added_fields = [
            field
            for field in _drop_reserved_fields(merged_schema)
            if field.name not in layout.schema.names
        ]
        return replace(layout, schema=StructType([*layout.schema, *added_fields]))

    def has_label(self, label: str) -> bool:
        """Return whether the table contains a committed write with this label, so that a retry can skip it."""
        with settled(self.folder):
            return (self.folder / _label_path(label)).exists()

    def labels(self) -> list[str]:
        """Return the labels of the committed writes that the table contains."""
        with settled(self.folder):
            return [
                unquote(entry.name) for entry in (self.folder / _LABELS_DIR).entries()
            ]

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``files``."""
        with settled(self.folder):
            external_format = (
                None
                if (self.folder / _LAYOUT_FILE).exists()
                else self._foreign_format()
            )
            if external_format:
                return self.spark.read.format(external_format).load(self.path)
            return self.layout().read(self.folder, files)

    def read_files(
        self, files: Collection[str] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read all or the given ``files``, including withheld rows, adding the source file URI as ``FILE``.

        If ``numbered`` is set, also add ``ROW_INDEX`` (Parquet tables only).
        """
        layout = self.layout()
        prefix = f"{_WITHHELD_ROWS_DIR}/"
        metadata_cols = [FILE, ROW_INDEX] if numbered else [FILE]
        data_files = files and [file for file in files if not file.startswith(prefix)]
        withheld_files = files and [
            file.removeprefix(prefix) for file in files if file.startswith(prefix)
        ]
        df = layout.read(self.folder, data_files, metadata_cols)
        return df.union(
            layout.read(self.folder / _WITHHELD_ROWS_DIR, withheld_files, metadata_cols)
        )

    def files(self) -> dict[str, int]:
        """Return the size of each data file, keyed by its path relative to the table directory."""
        return self.folder.data_files()

    def files_at(self, uris: Collection[str]) -> list[str]:
        """Convert ``FILE`` URIs to paths relative to the table directory."""
        depth = len(self.layout().partition_by) + 1
        uri_parts = (unquote(uri).rsplit("/", depth) for uri in sorted(uris))
        return [
            "/".join(
                [_WITHHELD_ROWS_DIR] * base.endswith(f"/{_WITHHELD_ROWS_DIR}")
                + segments
            )
            for base, *segments in uri_parts
        ]

    def draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        section: Column | None = None,
        metrics: Sequence[Column] = (),
        unserved: bool = False,
        sort_by: Sequence[str] = (),
        only_partition: str = "",
    ) -> StagedWrite:
        """Stage ``df``, collecting row counts and ``metrics`` in the same pass.

        Partition columns missing from ``df`` are ignored. ``section`` evaluates to a simple name, or null for the main section.
        ``unserved`` means the directory has no readers yet, so a new table without sections is written in place.
        ``sort_by`` orders the rows within each file, as part of the sort that groups rows by partition.
        ``only_partition`` is the partition directory of all rows in a staged write without sections; it avoids that sort.
        """
        with settled(self.folder):
            if not (self.folder / _LAYOUT_FILE).exists() and self._foreign_format():
                raise FileExistsError(
                    f"{self.path} holds a table that another tool wrote; it can only be read"
                )
            in_place = unserved and section is None and not self.folder.exists()
            if in_place:
                (self.folder / _STAGING_DIR).make_folder()
        schema = df.schema
        partition_by = [name for name in partition_by if name in schema.names]
        layout = TableLayout(schema, partition_by, self.file_format, uuid.uuid4().hex)
        partition_exprs = {
            _SECTION_COLUMN: F.coalesce(F.lit(section), F.lit(_MAIN_SECTION))
        }
        for name in partition_by:
            if isinstance(schema[name].dataType, StringType):
                is_unsafe = ~F.col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN)
                partition_exprs[f"_exact_{name}"] = F.when(is_unsafe, F.col(name))
                partition_exprs[name] = F.when(is_unsafe, _IRREGULAR).otherwise(
                    F.col(name)
                )

        observation = Observation()
        is_withheld = F.col(_SECTION_COLUMN) == WITHHELD_SECTION
        row_counts = [
            F.count_if(~is_withheld).alias("rows"),
            F.count_if(is_withheld).alias("withheld_rows"),
        ]
        output_df = df.withColumns(partition_exprs).observe(
            observation, *row_counts, *metrics
        )
        if sort_by:
            sort_cols = [
                *[_SECTION_COLUMN] * (section is not None),
                *partition_by,
                *sort_by,
            ]
            output_df = output_df.sortWithinPartitions(*map(quoted, sort_cols))
        folder = (
            self.folder
            if in_place
            else self.folder / f"{_STAGING_DIR}/{layout.write_id}"
        )
        main_path = f"{folder.path}/{_SECTION_COLUMN}={_MAIN_SECTION}"
        if in_place:
            self._writer(output_df.drop(_SECTION_COLUMN)).save(
                folder.path, mode="append", partitionBy=partition_by
            )
        elif section is None and only_partition:
            self._writer(output_df.drop(_SECTION_COLUMN, *partition_by)).save(
                f"{main_path}/{only_partition}"
            )
        elif section is None:
            # Put the only section in the output path so that Spark doesn't have to sort by it.
            self._writer(output_df.drop(_SECTION_COLUMN)).save(
                main_path, partitionBy=partition_by
            )
        else:
            self._writer(output_df).save(
                folder.path, partitionBy=[_SECTION_COLUMN, *partition_by]
            )
        observed = dict(observation.get)
        return StagedWrite(
            folder,
            layout,
            observed.pop("rows"),
            observed.pop("withheld_rows"),
            observed,
            in_place,
        )

    def replace(self, *staged_writes: StagedWrite, label: str | None = None) -> None:
        """Overwrite the table with the staged writes, using the schema of the first."""
        with settled(self.folder):
            old_paths = [entry.name for entry in self.folder.entries() if entry.is_data]
            old_paths = (
                []
                if any(staged_write.in_place for staged_write in staged_writes)
                else [*old_paths, _WITHHELD_ROWS_DIR, _LABELS_DIR]
            )
            self._publish(
                staged_writes,
                staged_writes[0].layout,
                label,
                old_paths,
                needs_file=True,
                whole=True,
            )

    def append(
        self,
        *staged_writes: StagedWrite,
        label: str | None = None,
        instead_of: Collection[str] = (),
    ) -> None:
        """Append the staged writes, replacing the files or partitions in ``instead_of``. New columns are allowed."""
        with settled(self.folder):
            existing = self._layout()
            incoming = staged_writes[0].layout
            if existing is None:
                self.replace(*staged_writes, label=label)
                return
            if existing.partition_by != incoming.partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {existing.partition_by}, not {incoming.partition_by}"
                )
            adds_columns = _has_new_columns(
                incoming.schema,
                (self.layout() if existing.widened else existing).schema,
            )
            layout = replace(
                existing,
                write_id=incoming.write_id,
                widened=existing.widened or adds_columns,
            )
            self._publish(
                staged_writes, layout, label, instead_of, needs_file=adds_columns
            )

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), mode: str = "overwrite"
    ) -> StagedWrite:
        """Stage and commit ``df`` in one call. ``mode`` is ``overwrite`` or ``append``."""
        commit = {"overwrite": self.replace, "append": self.append}[mode]
        staged_write = self.draft(df, partition_by)
        commit(staged_write)
        return staged_write

    def unused_folders(self) -> list[str]:
        """Return the directories that a retention job may delete while no job is writing."""
        return [
            folder.path
            for folder in (self.folder / _REPLACED_DIR, self.folder / _STAGING_DIR)
            if folder.exists()
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Create a writer. Parquet uses Zstandard, which unlike Snappy halves the size of hexadecimal keys and IDs."""
        writer = rows.write.format(self.file_format)
        return (
            writer.option("compression", "zstd")
            if self.file_format == "parquet"
            else writer
        )

    def _publish(
        self,
        staged_writes: Sequence[StagedWrite],
        layout: TableLayout,
        label: str | None,
        old_paths: Collection[str],
        needs_file: bool,
        whole: bool = False,
    ) -> None:
        if (
            needs_file
            and layout.partition_by
            and not any(staged_write.rows for staged_write in staged_writes)
        ):
            _write_empty_file(staged_writes[0])
        staging_path = f"{_STAGING_DIR}/{layout.write_id}"
        metadata_files = {
            _LAYOUT_FILE: json.dumps(
                {**vars(layout), "schema": layout.schema.jsonValue()}
            )
        }
        metadata_files |= {_label_path(label): label} if label else {}
        for path, text in metadata_files.items():
            (self.folder / f"{staging_path}/{path}").write_text(text)

        replaced_paths = [
            path for path in (*old_paths, _LAYOUT_FILE) if (self.folder / path).exists()
        ]
        steps = [
            {
                path: f"{_REPLACED_DIR}/{layout.write_id}/{path}"
                for path in replaced_paths
            }
        ]
        for staged_write in staged_writes:
            steps += [] if staged_write.in_place else _places(staged_write, whole)
        steps.append({f"{staging_path}/{path}": path for path in metadata_files})
        switch(self.folder, steps, f"{staging_path}/switch.json")

    def _layout(self) -> TableLayout | None:
        with settled(self.folder):
            layout_file = self.folder / _LAYOUT_FILE
            metadata = (
                json.loads(layout_file.read_text()) if layout_file.exists() else None
            )
        return metadata and TableLayout(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _foreign_format(self) -> str | None:
        if self.folder.is_file():
            return self.file_format
        if (self.folder / "_delta_log").exists():
            return "delta"
        if (self.folder / _STAGING_DIR).exists():
            # With a staging directory but no layout, any files belong to an incomplete in-place write.
            return None
        return self.file_format if self.folder.count_matches("[^_.]*") else None


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def _drop_reserved_fields(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if not field.name.startswith(RESERVED_PREFIXES)]
    )


def _label_path(label: str) -> str:
    return f"{_LABELS_DIR}/{quote(label, safe='')}"


def _places(staged_write: StagedWrite, whole: bool) -> list[dict[str, str]]:
    """Map staged paths to table paths: directory moves for a full overwrite (``whole``), then individual file moves.

    File names can collide across sections, so files placed beside the main section's are prefixed with their section.
    """
    folder_moves, file_moves = {}, {}
    for section_dir in (
        entry.name for entry in staged_write.folder.entries() if entry.is_data
    ):
        section, staging_path = (
            section_dir.removeprefix(f"{_SECTION_COLUMN}="),
            f"{_STAGING_DIR}/{staged_write.layout.write_id}/{section_dir}",
        )
        if section == WITHHELD_SECTION and not staged_write.withheld_rows:
            continue
        target_dir = _WITHHELD_ROWS_DIR if section == WITHHELD_SECTION else ""
        if whole and section == WITHHELD_SECTION:
            folder_moves[staging_path] = target_dir
        elif whole and section == _MAIN_SECTION:
            folder_moves |= {
                f"{staging_path}/{child.name}": child.name
                for child in (staged_write.folder / section_dir).entries()
                if child.is_data
            }
        else:
            for path in (staged_write.folder / section_dir).data_files():
                *partition_dirs, name = path.split("/")
                name = name if section == _MAIN_SECTION else f"{section}-{name}"
                file_moves[f"{staging_path}/{path}"] = posixpath.join(
                    target_dir, *partition_dirs, name
                )
    return [folder_moves, file_moves]


def _write_empty_file(staged_write: StagedWrite) -> None:
    """Write an empty file so other readers can infer the schema; Spark writes none for an empty partitioned table."""
    layout = staged_write.layout
    partition_path = "/".join(
        f"{name}=__HIVE_DEFAULT_PARTITION__" for name in layout.partition_by
    )
    empty_df = layout.read(staged_write.folder, files=()).drop(*layout.partition_by)
    main_folder = (
        staged_write.folder
        if staged_write.in_place
        else staged_write.folder / f"{_SECTION_COLUMN}={_MAIN_SECTION}"
    )
    empty_df.write.save(f"{main_folder.path}/{partition_path}", layout.file_format)


def _has_new_columns(incoming: StructType, existing: StructType) -> bool:
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].simpleString() != field.simpleString()
        ):
            raise TypeError(
                f"Cannot append {field.simpleString()} to {existing[field.name].simpleString()}"
            )
    return not set(incoming.names) <= set(existing.names)
