"""Atomic commits for job output, so that a failed job never exposes partial results.

A job writes to its own staging directory and then adds one numbered JSON entry under
``_commits``. Readers only see committed output. Nothing is ever overwritten or deleted.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.sources.files import Folder


@dataclass(frozen=True)
class Commit:
    """A committed output with its version number, name, directory and metadata."""

    number: int
    name: str
    path: str
    details: Mapping[str, Any]


class CommitLog:
    """Commit log for the outputs under a root directory. ``label`` names them in error messages."""

    def __init__(self, spark: SparkSession, root: str, label: str = "output") -> None:
        self.root = Folder(spark, root)
        self._entries = self.root / "_commits"
        self._noun = label

    def draft(self) -> str:
        """Return a unique, timestamped staging path."""
        return f"{self.root.path}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    def publish(
        self,
        staging_path: str,
        details: Mapping[str, Any],
        name: str | None = None,
        after: int | None = None,
    ) -> Commit:
        """Commit a staging directory under ``name``, which defaults to the directory's name.

        For optimistic concurrency, pass the base version as ``after``: ``FileExistsError`` is raised
        if another job has committed since. Without it, the commit takes the next available version.
        """
        relative_dir = staging_path.removeprefix(f"{self.root.path}/")
        entry = {
            "name": name or relative_dir,
            "folder": relative_dir,
            "details": details,
        }
        while True:
            version = (max(self._numbers(), default=0) if after is None else after) + 1
            try:
                self._entries.write_json(_entry_name(version), entry)
                return Commit(version, entry["name"], staging_path, details)
            except FileExistsError:
                if after is not None or version not in self._numbers():
                    raise

    def newest_first(self) -> Iterator[Commit]:
        for version in sorted(self._numbers(), reverse=True):
            entry = self._entries.read_json(_entry_name(version))
            path = f"{self.root.path}/{entry['folder']}"
            yield Commit(version, entry["name"], path, entry["details"])

    def paths(self, after: int = 0, up_to: int | None = None) -> list[str]:
        """Return the directories for a range of commits, reading entries in parallel with Spark."""
        end_version = max(self._numbers(), default=0) if up_to is None else up_to
        if end_version <= max(after, 0):
            return []
        reader = self.root.spark.read.options(multiLine=True, mode="FAILFAST")
        entries_df = reader.json(self._entries.path, "folder string")
        in_range = F.col("_metadata.file_name").between(
            _entry_name(after + 1), _entry_name(end_version)
        )
        return sorted(
            f"{self.root.path}/{row.folder}"
            for row in entries_df.where(in_range).collect()
        )

    def find(self, name: str | None = None) -> Commit:
        """Return the latest commit, optionally by name. Raise ``FileNotFoundError`` if none."""
        available_names = []
        for commit in self.newest_first():
            if name in (None, commit.name):
                return commit
            available_names.append(commit.name)
        description = self._noun if name is None else f"{self._noun} named {name!r}"
        hint = f"; it has {available_names}" if available_names else ""
        raise FileNotFoundError(
            f"no finished {description} under {self.root.path}{hint}"
        )

    def _numbers(self) -> list[int]:
        file_names = self._entries.names()
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]


def _entry_name(version: int) -> str:
    return f"{version:010d}.json"
