"""Atomic commits for Parquet output, using numbered commit files in ``_commits``.

Every write goes to a new ``load=<id>`` directory, and readers only see loads referenced by a commit.
Nothing is overwritten or deleted, so a failed write only leaves an orphaned directory, and every
earlier version stays readable. Each table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rowferry.files import Location


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    `parent` is the version it is based on, and `added` lists the loads it added. `token` identifies
    the micro-batch that produced it. For multi-load tables, `loads` maps every load in the version
    to the number of times its rows have been compacted.
    """

    version: int
    parent: int | None
    added: list[str]
    token: str | None = None
    loads: dict[str, int] | None = None
    notes: dict = field(default_factory=dict)
    committed_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())


class CommitLog:
    """A table's commit files, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.path = f"{table_path}/_commits"
        self._folder = Location(spark, self.path)

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(f"{version}.json")

    def next_version(self) -> int:
        """Find the next version by binary search, since a long-running stream leaves too many commit files to list."""
        upper_bound = 1
        while not self._lacks(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._lacks
        )

    def get(self, version: int) -> Commit:
        if self._lacks(version):
            raise LookupError(f"{self.path} has no version {version}")
        return Commit(**json.loads(self._folder.read_text(f"{version}.json")))

    def head(self) -> Commit | None:
        count = self.next_version()
        return self.get(count - 1) if count else None

    def current(self) -> Commit:
        """Return the latest commit. Unlike `head`, raise `LookupError` if the table has no commits."""
        head = self.head()
        if head is None:
            raise LookupError(f"{self.path} has no version yet")
        return head

    def latest(self, count: int) -> list[Commit]:
        """Return up to `count` commits, newest first."""
        return [
            self.get(version) for version in range(self.next_version())[::-1][:count]
        ]

    def parent(self, commit: Commit) -> Commit | None:
        return None if commit.parent is None else self.get(commit.parent)

    def lineage(self) -> Iterator[Commit]:
        """Yield the current commit and its ancestors, newest first."""
        commit = self.head()
        while commit:
            yield commit
            commit = self.parent(commit)

    def publish(self, commit: Commit) -> Commit:
        self._folder.publish_text(f"{commit.version}.json", json.dumps(asdict(commit)))
        return commit

    def publish_after(
        self, head: Commit | None, added: list[str], **commit_fields
    ) -> Commit:
        """Commit the version that follows `head`. Fails if a concurrent writer has already committed it."""
        version, parent = (head.version + 1, head.version) if head else (0, None)
        return self.publish(Commit(version, parent, added, **commit_fields))


def new_load_id() -> str:
    return uuid.uuid4().hex[:16]


def is_replay(head: Commit | None, token: str | None) -> bool:
    """Return whether the batch identified by `token` is already committed. Only the last batch is ever replayed."""
    return token is not None and head is not None and head.token == token
