"""A small, versioned JSON document that retains its history."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import Location


class Journal:
    """A directory of numbered JSON files, where the highest number is the current version.

    Each version is committed by a rename, so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def latest(self) -> int:
        """Return the current version number, or 0 if the journal is empty."""
        file_name = self.folder.last_match("[0-9]*.json")
        return int(file_name.removesuffix(".json")) if file_name else 0

    def current_path(self) -> str | None:
        """Return the path of the current version, or None if the journal is empty."""
        edition = self.latest()
        return self._file(edition).path if edition else None

    def read(self, edition: int | None = None) -> Any:
        """Read version ``edition`` (default: the current version, or None if the journal is empty)."""
        edition = edition or self.latest()
        return json.loads(self._file(edition).read_text()) if edition else None

    def write(self, content: Any, edition: int | None = None) -> str:
        """Write version ``edition`` (default: the next version) and return its path. Fail if it already exists."""
        target = self._file(edition or self.latest() + 1)
        temp_file = self.folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(content, indent=1))
        temp_file.move_to(target)
        return target.path

    def _file(self, edition: int) -> Location:
        return self.folder / f"{edition:08d}.json"
