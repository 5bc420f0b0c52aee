"""A sequential commit log that is the source of truth for a destination's output.

Tasks write data once to a unique run directory, then a small commit record references it.
Readers resolve paths through the log, so uncommitted data is invisible and no renames are needed.
This makes commits atomic on object stores.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from threshline.sources import filesystem as fs

COMMITS_FOLDER = "_commits"
# Hidden so that readers unaware of the commit log see no rows instead of a mix of all runs.
RUNS_FOLDER = "_runs"


@dataclass(frozen=True)
class OutputRun:
    """The output directory and commit metadata of a single write attempt."""

    folder: str
    facts: dict[str, Any]


@dataclass(frozen=True)
class CommitLog:
    """A destination's commit log, with consecutive commit IDs starting at 0."""

    spark: SparkSession
    destination: str

    def get(self, commit_id: int) -> OutputRun | None:
        """Return the run committed as ``commit_id``, if any, ignoring partially written records."""
        for path in self._attempts(commit_id):
            if not fs.exists(self.spark, path):
                break
            with suppress(json.JSONDecodeError):
                record = fs.read_json(self.spark, path)
                return OutputRun(self._folder(record["run"]), record["facts"])
        return None

    def size(self) -> int:
        """Return the number of commits, using binary search to avoid listing a long history."""
        upper_bound = 1
        while self.get(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda n: not self.get(n),
        )

    def latest(self) -> OutputRun | None:
        """Return the most recently committed run, if any."""
        size = self.size()
        return self.get(size - 1) if size else None

    def runs(self) -> Iterator[OutputRun]:
        """Yield all committed runs, oldest first."""
        for commit_id in count():
            if not (run := self.get(commit_id)):
                return
            yield run

    @contextmanager
    def committing(self, commit_id: int) -> Iterator[OutputRun]:
        """Yield a new run and commit it as ``commit_id`` if the block succeeds.

        If the block fails, the run directory is deleted. If a concurrent writer has already
        committed this ID, ``FileExistsError`` is raised and the existing commit is preserved.
        """
        if commit_id and not self.get(commit_id - 1):
            raise ValueError(
                f"commit {commit_id - 1} of {self.destination} must come before {commit_id}"
            )
        run_name = fs.generate_unique_name()
        run = OutputRun(self._folder(run_name), {})
        with fs.folder_kept_on_success(self.spark, run.folder):
            yield run
        self._record(commit_id, {"run": run_name, "facts": run.facts})
        if self.get(commit_id).folder != run.folder:
            raise FileExistsError(f"commit {commit_id} of {self.destination} is taken")

    def _record(self, commit_id: int, record: Mapping[str, Any]) -> None:
        record_path = next(
            path
            for path in self._attempts(commit_id)
            if not fs.exists(self.spark, path)
        )
        fs.write_json(self.spark, record_path, [record])

    def _folder(self, run_name: str) -> str:
        return fs.join(self.destination, RUNS_FOLDER, run_name)

    def _attempts(self, commit_id: int) -> Iterator[str]:
        return (
            fs.join(self.destination, COMMITS_FOLDER, f"{commit_id:010d}.{n}.json")
            for n in count()
        )
