"""Versioned output backed by a file-based commit log.

Storage is append-only. A writer stages data in a new subfolder, then commits it by adding a
small numbered commit record. Readers locate data only through these records, so a job that
fails mid-write leaves the previous state intact.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from botsieve.storage.folders import exists, list_names, read_json, write_json

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A commit's number, data path and writer-supplied metadata."""

    number: int
    path: str
    notes: dict[str, Any]


class CommitFolder:
    """A folder of numbered commits. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        names = list_names(self._spark, f"{self.root}/_commits")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def has(self, commit_no: int) -> bool:
        """Return whether a commit with this number exists."""
        return exists(self._spark, self._record_path(commit_no))

    def get(self, commit_no: int) -> Commit:
        """Return the commit with this number."""
        record = read_json(self._spark, self._record_path(commit_no))
        return Commit(commit_no, f"{self.root}/{record['folder']}", record["notes"])

    def all(self) -> list[Commit]:
        """Return all commits in ascending order of commit number."""
        return [self.get(commit_no) for commit_no in self.numbers()]

    def latest(self) -> Commit:
        """Return the commit with the highest number."""
        commit_numbers = self.numbers()
        if not commit_numbers:
            raise FileNotFoundError(f"nothing is committed in {self.root}")
        return self.get(commit_numbers[-1])

    def stage(self, commit_no: int | None = None, **notes: Any) -> Commit:
        """Allocate a staging path for a commit, using the next commit number by default."""
        if commit_no is None:
            commit_no = max(self.numbers(), default=-1) + 1
        return Commit(
            commit_no, f"{self.root}/{commit_no:08d}-{uuid.uuid4().hex[:12]}", notes
        )

    def commit(self, staged: Commit) -> None:
        """Publish a staged commit to readers. Fails if its number has already been committed."""
        record = {"folder": staged.path.rsplit("/", 1)[1], "notes": staged.notes}
        write_json(self._spark, self._record_path(staged.number), record)
        _log.info("committed %s", staged.path)

    @contextmanager
    def writing(self, commit_no: int | None = None, **notes: Any) -> Iterator[str]:
        """Yield a staging path and commit it if the block exits without an exception."""
        staged = self.stage(commit_no, **notes)
        yield staged.path
        self.commit(staged)

    def _record_path(self, commit_no: int) -> str:
        return f"{self.root}/_commits/{commit_no:08d}.json"
