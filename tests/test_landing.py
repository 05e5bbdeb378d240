"""Tests for the landing stage, using synthetic source files."""

import hashlib
from pathlib import Path

import pytest

from tallyhouse.datasets import GENERAL, OWNERSHIP, RESEARCH
from tallyhouse.plans import landing
from tallyhouse.plans.bronze import get_landed_files
from tallyhouse.sources import folders, transfer
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.folders import FileFolder, open_folder
from tests import made_up
from tests.made_up import extract_name
from tests.support import collect_multiset

LONG = extract_name(GENERAL)
SHORT = extract_name(RESEARCH)
OLD = extract_name(OWNERSHIP, 2019)
EXTRACTS = {
    LONG: "id,text\n" + "".join(f'{i},"é\r\n\n{i}"\n' for i in range(100)),
    SHORT: "id\n1\n",
    OLD: "id\n",
}
SOURCE_FILES = {**EXTRACTS, LONG.lower(): "id\n", f"{LONG}.tmp": "id\n"}


@pytest.fixture(params=["files", "line table"])
def source(request, tmp_path, monkeypatch):
    """Provide the source as files or a line table, with low size limits to force chunked copies."""
    monkeypatch.setattr(folders, "BLOCK_LINES", 7)
    monkeypatch.setattr(transfer, "COPY_RANGE_BYTES", 100)
    monkeypatch.setattr(transfer, "FINGERPRINT_BYTES", 500)
    if request.param == "files":
        return made_up.write_files(tmp_path / "source", SOURCE_FILES)
    return made_up.write_table(
        tmp_path / "source.parquet",
        "source_lines",
        made_up.make_line_rows(SOURCE_FILES),
    )


def read_folder_contents(folder) -> dict[str, str]:
    return {
        path.name: path.read_bytes().decode()
        for path in Path(folder).iterdir()
        if path.is_file()
    }


@pytest.mark.parametrize("positional", [True, False], ids=["mounted", "streamed"])
def test_files_with_valid_names_are_copied_byte_for_byte(
    spark, source, lakehouse, monkeypatch, positional
):
    monkeypatch.setattr(transfer, "allows_positional_writes", lambda uri: positional)
    result = landing.land(spark, source, lakehouse.landing, "r1")

    assert read_folder_contents(lakehouse.landing) == EXTRACTS
    assert set(result.rejected) == SOURCE_FILES.keys() - EXTRACTS.keys()
    manifest_df = landing.read_manifest(
        spark, landing.find_manifest_path(spark, lakehouse.landing, "r1")
    )
    assert set(
        collect_multiset(
            manifest_df, "landed_path", "size_bytes", "content_fingerprint"
        )
    ) == {
        (
            f"{lakehouse.landing}/{name}",
            len(text.encode()),
            hashlib.sha256(text.encode()[:500]).hexdigest(),
        )
        for name, text in EXTRACTS.items()
    }


def test_resumed_landing_copies_only_missing_or_truncated_files(
    spark, source, lakehouse
):
    existing_files = {
        LONG: EXTRACTS[LONG][:50],
        SHORT: "id\n2\n",
        "other.txt": "stays\n",
    }
    made_up.write_files(Path(lakehouse.landing), existing_files)

    def land_and_get_actions():
        result = landing.land(spark, source, lakehouse.landing, "r1", trust_sizes=True)
        manifest_df = landing.read_manifest(spark, result.manifest_path)
        return dict(manifest_df.select("file_name", "action").collect())

    assert land_and_get_actions() == {LONG: "replaced", SHORT: "kept", OLD: "copied"}
    assert read_folder_contents(lakehouse.landing) == {
        **existing_files,
        LONG: EXTRACTS[LONG],
        OLD: EXTRACTS[OLD],
    }
    assert set(land_and_get_actions().values()) == {"kept"}


def test_manifest_resolves_file_versions_landed_by_its_run(
    spark, tmp_path, lakehouse, monkeypatch
):
    monkeypatch.setattr(transfer, "FINGERPRINT_BYTES", 5)
    content_by_run = {
        "r1": "id\n1\nA\n",
        "r2": "id\n2\nA\n",
        "changed past the fingerprint": "id\n2\nB\n",
    }
    source = made_up.write_files(tmp_path / "source", {LONG: EXTRACTS[LONG]})
    for run_id, text in content_by_run.items():
        made_up.write_files(tmp_path / "source", {SHORT: text})
        manifest_df = landing.read_manifest(
            spark, landing.land(spark, source, lakehouse.landing, run_id).manifest_path
        )
    assert dict(manifest_df.select("file_name", "action").collect()) == {
        LONG: "kept",
        SHORT: "replaced",
    }

    for run_id, text in content_by_run.items():
        files = landing.resolve_manifest_files(
            spark,
            landing.find_manifest_path(spark, lakehouse.landing, run_id),
            "RSRCH",
            True,
        )
        assert [Path(files.path, name).read_text() for name in files.sizes] == [text]


def test_head_extract_avoids_full_file_scan(spark, tmp_path, monkeypatch):
    head = 'id,text\n1,"' + "a,line\n" * 2000 + '"\n'
    sizes_read = []
    original_lines = FileFolder.lines
    source = made_up.write_files(
        tmp_path / "source", {LONG: head + "2,more\n" * 100_000, SHORT: "id\n"}
    )
    monkeypatch.setattr(
        FileFolder,
        "lines",
        lambda folder: sizes_read.append(folder.sizes[LONG]) or original_lines(folder),
    )
    landing.write_head_extracts(
        open_folder(spark, source), str(tmp_path / "heads"), [1]
    )
    assert sorted(read_folder_contents(tmp_path / "heads").values()) == ["id\n", head]
    assert max(sizes_read) < 8 * len(head)


def test_detects_changes_by_size_or_leading_bytes(spark, source, tmp_path):
    withdrawn_file = extract_name(GENERAL, 2020)
    landed_files = {
        LONG: EXTRACTS[LONG].replace("99", "00"),
        SHORT: "id\n2\n",
        withdrawn_file: "id\n",
    }
    folder = open_folder(spark, made_up.write_files(tmp_path / "landed", landed_files))
    statuses = dict(
        landing.detect_changes(open_folder(spark, source), folder)
        .select("file_name", "status")
        .collect()
    )
    assert statuses == {
        LONG: "unchanged",
        SHORT: "changed",
        OLD: "new",
        withdrawn_file: "withdrawn",
    }


def test_dev_run_reads_head_extracts_with_complete_records(spark, source, lakehouse):
    result = landing.land(spark, source, lakehouse.landing, "r1", head_records=2)
    extracts = get_landed_files(spark, GENERAL, lakehouse.landing, result.manifest_path)
    [name] = extracts.sizes
    assert name == LONG.replace(".csv", "__dev2.csv")
    assert (
        read_folder_contents(extracts.path)[name]
        == 'id,text\n0,"é\r\n\n0"\n1,"é\r\n\n1"\n'
    )
    assert read_folder_contents(lakehouse.landing) == EXTRACTS


def test_in_place_landing_registers_in_scope_files_without_copying(
    spark, tmp_path, lakehouse
):
    source = made_up.write_files(tmp_path / "source", SOURCE_FILES)
    scope = landing.LandingScope([GENERAL.code, OWNERSHIP.code], [2024])
    result = landing.land(spark, source, lakehouse.landing, "r1", scope, in_place=True)
    assert (result.files_landed, set(result.out_of_scope)) == (1, {SHORT, OLD})
    assert read_folder_contents(lakehouse.landing) == {}
    assert (
        get_landed_files(spark, GENERAL, lakehouse.landing, result.manifest_path).path
        == source
    )


def test_preserves_empty_files_and_missing_trailing_newlines(
    spark, tmp_path, lakehouse
):
    files = {LONG: "", SHORT: "id\n1"}
    landing.land(
        spark,
        made_up.write_files(tmp_path / "a source", files),
        lakehouse.landing,
        "r1",
        head_records=5,
    )
    assert read_folder_contents(lakehouse.landing) == files
    assert sorted(
        read_folder_contents(f"{lakehouse.landing}/_extracts/r1").values()
    ) == ["", "id\n1\n"]


def test_raises_when_no_files_to_land(spark, tmp_path, lakehouse):
    with pytest.raises(FileNotFoundError, match="Nothing to land"):
        landing.land(
            spark,
            made_up.write_files(tmp_path / "source", {"notes.txt": "\n"}),
            lakehouse.landing,
            "r1",
        )


def test_incomplete_copy_leaves_no_files_or_manifest(
    spark, tmp_path, lakehouse, monkeypatch
):
    def write_partial_copy(_folder, target):
        made_up.write_files(Path(target.path), {LONG: "id,"})

    monkeypatch.setattr(FileFolder, "copy_to", write_partial_copy)
    with pytest.raises(OSError, match="while they were being copied"):
        landing.land(
            spark,
            made_up.write_files(tmp_path / "source", SOURCE_FILES),
            lakehouse.landing,
            "r1",
        )
    assert read_folder_contents(lakehouse.landing) == {}
    assert landing.find_manifest_path(spark, lakehouse.landing, "r1") is None


def test_line_table_copy_prevents_path_traversal(spark, tmp_path):
    lines = made_up.make_line_rows({"../escaped": "x\n", "..": "x\n", "plain": "x\n"})
    table = open_folder(
        spark, made_up.write_table(tmp_path / "lines.parquet", "source_lines", lines)
    )
    table.copy_to(Location(spark, str(tmp_path / "target")))
    assert read_folder_contents(tmp_path / "target") == {"plain": "x\n"}
    assert not (tmp_path / "escaped").exists()
