"""Distribute files and this package to all executors, including those added later."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import make_temp_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` to every executor and return the file name to pass to ``SparkFiles.get``."""
    path = _write_artifact(spark, content, suffix)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if running from a zip, which was shipped at submit time."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_artifact(spark, buffer.getvalue(), ".zip"))
    _shipped_app_ids.add(app_id)


def _write_artifact(spark: SparkSession, content: bytes, suffix: str) -> str:
    artifact = (
        Location(spark, make_temp_path(spark, "shipped"))
        / f"tallyhouse-{uuid.uuid4().hex}{suffix}"
    )
    artifact.write_bytes(content)
    return artifact.qualified()
