"""Helpers for simulating a job crash between table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from barsmith.sources.folders import Folder


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after(commits: int) -> Iterator[None]:
    """Allow ``commits`` batch commits, then fail the next one after its files are written."""
    original_rename = Folder.rename
    remaining_commits = iter(range(commits))

    def rename_or_crash(folder: Folder, target: Folder) -> None:
        if next(remaining_commits, None) is None:
            raise SimulatedCrash(target.path)
        original_rename(folder, target)

    with patch.object(Folder, "rename", rename_or_crash):
        yield


def list_paths(folder: Path) -> list[Path]:
    return sorted(Path(folder).rglob("*"))
