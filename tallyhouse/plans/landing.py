"""Landing layer: copy the published extracts unmodified and record them in a manifest.

The landing folder is the audit trail of what the source delivered. Downstream jobs get their input files
from the manifest, which is written only after every file has landed, so they never see a partial delivery.
When a file is republished, the previous version moves to the archive path recorded in its manifests.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.datasets import DATASETS, Dataset
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources import transfer
from tallyhouse.sources.dialect import Dialect
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.folders import FileFolder, Folder, LineTable, open_folder
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.records import read_first_records
from tallyhouse.sources.reports import create_report_df
from tallyhouse.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# The publisher's file naming convention, and the names of its four capture groups.
EXTRACT_NAME_PATTERN = (
    r"\AOP_DTL_(GNRL|RSRCH|OWNRSHP)_PGYR(\d{4})_P(\d{8})_(\d{8})\.csv\z"
)
FILE_NAME_PARTS = ("dataset", "program_year", "published", "submitted")

DEFAULT_HEAD_RECORDS = 400_000
# Deliberately high estimate of the record size, used to size the initial read of a file's first records.
_ESTIMATED_RECORD_BYTES = 2048

MANIFEST_SCHEMA = """
    file_name string, dataset string, program_year string, published string, submitted string,
    size_bytes bigint, content_fingerprint string, run_id string, source_path string, landed_path string,
    landed_fingerprint string, landed_bytes_before bigint, action string, superseded_path string,
    extract_path string, extract_bytes bigint
"""


@dataclass(frozen=True)
class LandingScope:
    """The datasets and program years to land. An empty ``program_years`` selects all years."""

    datasets: Collection[str] = tuple(DATASETS)
    program_years: Collection[int] = ()

    def covers(self) -> Column:
        """Return a predicate that is true when ``file_name`` is valid and in scope."""
        in_scope = has_valid_file_name() & file_name_part("dataset").isin(
            list(self.datasets)
        )
        if self.program_years:
            in_scope &= file_name_part("program_year").isin(
                [f"{year:04d}" for year in self.program_years]
            )
        return in_scope


@dataclass(frozen=True)
class LandingResult:
    """Summary of a landing run."""

    run_id: str
    manifest_path: str
    files_landed: int
    bytes_landed: int
    rejected: list[str]
    out_of_scope: list[str]


def has_valid_file_name() -> Column:
    """Check that ``file_name`` follows the naming convention, so its dataset and year can be parsed."""
    return F.col("file_name").rlike(EXTRACT_NAME_PATTERN)


def file_name_part(part: str) -> Column:
    """Extract one of ``FILE_NAME_PARTS`` from ``file_name``, or null if the name is invalid."""
    return F.when(
        has_valid_file_name(),
        F.regexp_extract(
            "file_name", EXTRACT_NAME_PATTERN, FILE_NAME_PARTS.index(part) + 1
        ),
    )


def parse_dataset_code(file_name: str) -> str:
    """Extract the dataset code from a valid file name."""
    return re.match(EXTRACT_NAME_PATTERN.removesuffix(r"\z"), file_name)[1]


def catalogue_files(folder: Folder, scope: LandingScope = LandingScope()) -> DataFrame:
    """List each file with its size, parsed name parts and status: accepted, out_of_scope or rejected."""
    status = (
        F.when(scope.covers(), "accepted")
        .when(has_valid_file_name(), "out_of_scope")
        .otherwise("rejected")
    )
    return folder.files().withColumns(
        {"status": status, **{part: file_name_part(part) for part in FILE_NAME_PARTS}}
    )


def land(
    spark: SparkSession,
    source_path: str,
    landing_path: str,
    run_id: str,
    scope: LandingScope = LandingScope(),
    in_place: bool = False,
    head_records: int | None = None,
    allow_empty: bool = False,
    trust_sizes: bool = False,
    datasets: Collection[Dataset] = (),
) -> LandingResult:
    """Land the validly named, in-scope files from a source folder or line table and write the run's manifest.

    Previously landed files are skipped unless the source has changed, so an interrupted run can resume.
    With ``trust_sizes``, only a size difference counts as a change. ``in_place`` skips the copy and points
    the manifest at the source folder. With ``head_records``, downstream jobs read head extracts, parsed
    with the CSV dialects of ``datasets``, instead of the full files. Raises if there are no files to land,
    unless ``allow_empty`` is set.
    """
    source = open_folder(spark, source_path)
    if in_place and not isinstance(source, FileFolder):
        raise ValueError(
            f"{source_path} is a line table; only real files can be left in place"
        )
    source_files = sorted(catalogue_files(source, scope).collect())
    accepted = [file for file in source_files if file.status == "accepted"]
    rejected = [file.file_name for file in source_files if file.status == "rejected"]
    if rejected:
        log.warning(
            "Not landing %d file(s) whose names break the convention: %s",
            len(rejected),
            rejected,
        )
    if not accepted and not allow_empty:
        raise FileNotFoundError(
            f"Nothing to land: no file in {source_path} has a conforming name in scope"
        )

    sizes = {file.file_name: file.size_bytes for file in accepted}
    existing = source if in_place else open_folder(spark, landing_path)
    same_size = [
        name for name, size in sizes.items() if existing.sizes.get(name) == size
    ]
    source_fingerprints, changed = (
        ({}, ())
        if in_place
        else _compare_files(source.only(same_size), existing.only(same_size))
    )
    unchanged = set(same_size).difference(() if trust_sizes else changed)
    _copy_files_atomically(
        source,
        {name: size for name, size in sizes.items() if name not in unchanged},
        existing.path,
    )
    landed = FileFolder(spark, existing.path, sizes)
    landed_fingerprints = _collect_fingerprints(landed)

    manifest = {
        name: {
            **{
                column: file[column]
                for column in ("file_name", *FILE_NAME_PARTS, "size_bytes")
            },
            "content_fingerprint": source_fingerprints.get(
                name, landed_fingerprints[name]
            ),
            "run_id": run_id,
            "source_path": f"{source.path}/{name}",
            "landed_path": f"{landed.path}/{name}",
            "landed_fingerprint": landed_fingerprints[name],
            "landed_bytes_before": existing.sizes.get(name),
            "action": (
                "kept"
                if name in unchanged
                else "replaced" if name in existing.sizes else "copied"
            ),
            "superseded_path": _next_archive_path(
                Location(spark, landed.path), name
            ).path,
        }
        for name, file in zip(sizes, accepted, strict=True)
    }
    if head_records:
        extracts_path = f"{landing_path}/_extracts/{run_id}"
        dialects = {
            dataset.code: dataset.dialect for dataset in (*DATASETS.values(), *datasets)
        }
        for dialect in {dialects[file.dataset] for file in accepted}:
            files = landed.only(
                [
                    file.file_name
                    for file in accepted
                    if dialects[file.dataset] == dialect
                ]
            )
            for extract in write_head_extracts(
                files, extracts_path, [head_records], dialect
            ).collect():
                manifest[extract.file_name].update(
                    extract_path=f"{extracts_path}/{extract.extract_name}",
                    extract_bytes=extract.size_bytes,
                )
    manifest_path = _manifest_journal(spark, landing_path, run_id).write(
        list(manifest.values())
    )
    out_of_scope = [
        file.file_name for file in source_files if file.status == "out_of_scope"
    ]
    return LandingResult(
        run_id, manifest_path, len(sizes), sum(sizes.values()), rejected, out_of_scope
    )


def find_manifest_path(
    spark: SparkSession, landing_path: str, run_id: str
) -> str | None:
    """Return the path of a run's manifest, or None if its landing has not completed."""
    return _manifest_journal(spark, landing_path, run_id).current_path()


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read a manifest as a DataFrame with one row per landed file."""
    return spark.read.json(manifest_path, schema=MANIFEST_SCHEMA, multiLine=True)


def resolve_manifest_files(
    spark: SparkSession, manifest_path: str, dataset: str, verify: bool = False
) -> FileFolder:
    """What a run is to load of a dataset: its head extracts, or else the very editions that it landed.

    With ``verify``, it is an error if one of those editions is missing or differs in size or fingerprint.
    """
    entries = [
        entry
        for entry in json.loads(Location(spark, manifest_path).read_text())
        if entry["dataset"] == dataset
    ]
    folder = posixpath.dirname(entries[0]["landed_path"] if entries else manifest_path)

    def resolve_version_path(entry: Mapping[str, str]) -> str:
        is_superseded = Location(spark, entry["superseded_path"]).exists()
        return entry[
            "superseded_path" if is_superseded else "landed_path"
        ].removeprefix(f"{folder}/")

    entries_by_path = {resolve_version_path(entry): entry for entry in entries}
    files = FileFolder(
        spark,
        folder,
        {path: entry["size_bytes"] for path, entry in entries_by_path.items()},
    )
    if verify:
        _verify_files(
            files,
            {
                path: entry["landed_fingerprint"]
                for path, entry in entries_by_path.items()
            },
        )
    extracts = {
        entry["extract_path"]: entry["extract_bytes"]
        for entry in entries
        if "extract_path" in entry
    }
    if not extracts:
        return files
    sizes = {posixpath.basename(path): size for path, size in extracts.items()}
    return FileFolder(spark, posixpath.dirname(min(extracts)), sizes)


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Aggregate a manifest into one row with the file count, total bytes, program years and datasets."""
    return manifest.agg(
        F.count("*").alias("files_landed"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes_landed"),
        F.array_join(F.sort_array(F.collect_set("program_year")), ",").alias(
            "program_years"
        ),
        F.array_join(F.sort_array(F.collect_set("dataset")), ",").alias("datasets"),
    )


def detect_changes(source: Folder, landed: Folder) -> DataFrame:
    """Classify each validly named file in either folder as new, withdrawn, changed or unchanged."""

    def get_file_metadata(folder: Folder, side: str) -> DataFrame:
        renames = {"size_bytes": f"{side}_bytes", "fingerprint": f"{side}_fingerprint"}
        return (
            folder.where(has_valid_file_name())
            .fingerprints()
            .withColumnsRenamed(renames)
        )

    same_size = F.col("source_bytes") == F.col("landed_bytes")
    status = (
        F.when(F.col("landed_bytes").isNull(), "new")
        .when(F.col("source_bytes").isNull(), "withdrawn")
        .when(
            same_size & (F.col("source_fingerprint") == F.col("landed_fingerprint")),
            "unchanged",
        )
        .otherwise("changed")
    )
    joined_df = get_file_metadata(source, "source").join(
        get_file_metadata(landed, "landed"), "file_name", "full"
    )
    return joined_df.select(
        "file_name",
        status.alias("status"),
        "source_bytes",
        "landed_bytes",
        "source_fingerprint",
        "landed_fingerprint",
    )


def write_head_extracts(
    folder: Folder,
    target_path: str,
    limits: Sequence[int] = (DEFAULT_HEAD_RECORDS,),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Write each file's header and first N records for every N in ``limits``, and return the extracts' metadata.

    The extracts are meant for trial runs. Limits count records, not lines, so multiline records are never split.
    """

    def explode_by_limit(df: DataFrame) -> DataFrame:
        name = F.format_string(
            "%s__dev%d.csv", F.regexp_replace("file_name", r"\.csv\z", ""), "row_limit"
        )
        return df.withColumn(
            "row_limit", F.explode(F.lit(sorted(set(limits))))
        ).withColumn("extract_name", name)

    head_df = _read_head_records(folder, max(limits), dialect)
    limited_df = explode_by_limit(head_df).where(
        F.col("record_no") <= F.col("row_limit")
    )
    metadata_df = (
        union_by_name(
            [limited_df, explode_by_limit(folder.files().select("file_name"))]
        )
        .groupBy("file_name", "row_limit", "extract_name")
        .agg(
            F.zeroifnull(F.max("record_no")).alias("records"),
            F.zeroifnull(F.sum(F.octet_length("record_text") + 1)).alias("size_bytes"),
        )
    )
    extracts = metadata_df.collect()
    lines_df = limited_df.select("extract_name", "record_no", "record_text").toDF(
        "file_name", "line_no", "line_text"
    )
    sizes = {extract.extract_name: extract.size_bytes for extract in extracts}
    _copy_files_atomically(
        LineTable(folder.spark, folder.path, lines_df), sizes, target_path
    )
    return create_report_df(folder.spark, extracts, metadata_df.schema)


def _manifest_journal(spark: SparkSession, landing_path: str, run_id: str) -> Journal:
    return Journal(spark, f"{landing_path}/_manifest/{run_id}")


def _collect_fingerprints(folder: Folder) -> dict[str, str]:
    return {
        file.file_name: file.fingerprint for file in folder.fingerprints().collect()
    }


def _compare_files(
    source: Folder, landed: FileFolder
) -> tuple[dict[str, str], list[str]]:
    """Compare same-size source and landed files, returning the source fingerprints and the changed file names.

    A fingerprint covers only a file's first bytes, so a larger file also counts as changed if the source
    was modified after the landed copy.
    """
    if not landed.sizes:
        return {}, []
    spark = landed.spark
    new, old = run_concurrently(
        spark,
        lambda: _collect_fingerprints(source),
        lambda: _collect_fingerprints(landed),
    )

    def may_differ_after_prefix(name: str) -> bool:
        if landed.sizes[name] <= transfer.FINGERPRINT_BYTES:
            return False
        source_location = Location(
            spark,
            f"{source.path}/{name}" if isinstance(source, FileFolder) else source.path,
        )
        return (
            source_location.modified_at()
            > Location(spark, f"{landed.path}/{name}").modified_at()
        )

    return new, [
        name for name in new if new[name] != old[name] or may_differ_after_prefix(name)
    ]


def _verify_files(files: FileFolder, fingerprints: Mapping[str, str]) -> None:
    locations = {
        path: Location(files.spark, f"{files.path}/{path}") for path in files.sizes
    }
    if missing := [file.path for file in locations.values() if not file.exists()]:
        raise FileNotFoundError(f"Files that the manifest lists are gone: {missing}")
    actual = {
        path: (locations[path].size_bytes(), fingerprint)
        for path, fingerprint in _collect_fingerprints(files).items()
    }
    if mismatched := [
        path
        for path, size in files.sizes.items()
        if actual[path] != (size, fingerprints[path])
    ]:
        raise OSError(
            f"Files in {files.path} are no longer as the manifest describes them: {mismatched}"
        )


def _next_archive_path(folder: Location, name: str) -> Location:
    """Return the path where the file's current version is archived when replaced. Versions are numbered from 1."""
    archive_dir = folder / f"_replaced/{name}"
    return next(
        candidate
        for version in count(1)
        if not (candidate := archive_dir / f"{version}/{name}").exists()
    )


def _read_head_records(folder: Folder, limit: int, dialect: Dialect) -> DataFrame:
    """Materialize each file's first records. For physical files, read a growing prefix until it contains them."""
    prefix_bytes = _ESTIMATED_RECORD_BYTES * (limit + 2)
    while True:
        source = (
            folder.beginnings(prefix_bytes)
            if isinstance(folder, FileFolder)
            else folder
        )
        head_df = materialize(
            read_first_records(source.lines(), limit + 1, dialect), "head-records"
        )
        if source is folder:
            return head_df
        # The records are complete if another record follows them and none has an unclosed quote.
        has_more = F.max("record_no") > limit
        has_open_quote = F.bool_or(
            (F.col("record_no") <= limit) & dialect.ends_in_quotes(F.col("record_text"))
        )
        complete = (
            head_df.groupBy("file_name")
            .agg((has_more & ~has_open_quote).alias("whole"))
            .where("whole")
            .collect()
        )
        if {name for name, size in folder.sizes.items() if size > prefix_bytes} <= {
            file.file_name for file in complete
        }:
            return head_df
        prefix_bytes *= 8


def _copy_files_atomically(
    source: Folder, sizes: Mapping[str, int], target_path: str
) -> None:
    """Copy the given files to the target through a staging directory, so partial files are never visible.

    An existing file with the same name is archived under ``_replaced`` to preserve the audit trail.
    """
    if not sizes:
        return
    target = Location(source.spark, target_path)
    staging_dir = target / f"_incoming/{uuid.uuid4().hex}"
    source.only(sizes).copy_to(staging_dir)
    transfer.create_empty_files(
        source.spark,
        [name for name, size in sizes.items() if not size],
        staging_dir.qualified(),
    )
    source_changed = (
        isinstance(source, FileFolder)
        and sizes.items() - open_folder(source.spark, source.path).sizes.items()
    )
    if source_changed or open_folder(source.spark, staging_dir.path).sizes != sizes:
        causes = f"they changed while they were being copied, or not every executor has mounted {target_path}"
        raise OSError(
            f"The copies of the files of {source.path} are incomplete: {causes}"
        )
    for name in sizes:
        destination = target / name
        if destination.exists():
            destination.move_to(_next_archive_path(target, name))
        (staging_dir / name).move_to(destination)
