"""Rename multiple files within a directory, using a write-ahead plan to recover from interruptions."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import map_concurrently

_PLAN_FILE = "_switch.json"

_locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


@contextmanager
def settled(folder: Location) -> Iterator[None]:
    """Complete any interrupted ``switch`` and hold a lock that prevents other threads from starting one."""
    with _locks[folder.qualified()]:
        if (folder / _PLAN_FILE).exists():
            _execute_plan(folder, **json.loads((folder / _PLAN_FILE).read_text()))
        yield


def switch(folder: Location, steps: Sequence[Mapping[str, str]], note: str) -> None:
    """Apply the renames in ``steps``, one step at a time. All paths are relative to ``folder``.

    The first step moves existing paths aside. In later steps, a directory is merged into its target if that exists.
    The plan is written to the path ``note`` and moved to ``_PLAN_FILE`` for as long as it is being executed.
    """
    with settled(folder):
        (folder / note).write_text(json.dumps({"steps": steps, "note": note}))
        (folder / note).move_to(folder / _PLAN_FILE)
        _execute_plan(folder, steps, note)


def _execute_plan(
    folder: Location, steps: Sequence[Mapping[str, str]], note: str
) -> None:
    def rename(paths: tuple[str, str], allow_merge: bool) -> None:
        source, target = (folder / path for path in paths)
        if not target.exists():
            source.move_to(target)
        elif allow_merge and not source.is_file():
            # Object stores move directories file by file, so an interrupted move may also have left files behind.
            for path in source.data_files().keys() - target.data_files().keys():
                (source / path).move_to(target / path)

    for step_index, step in enumerate(steps):
        map_concurrently(
            folder.spark, partial(rename, allow_merge=step_index > 0), step.items()
        )
    (folder / _PLAN_FILE).move_to(folder / note)
