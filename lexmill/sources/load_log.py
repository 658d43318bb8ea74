"""A commit log that tracks a folder's committed loads and its active data parts."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

from lexmill.sources.filesystem import Location


class LoadLog:
    """A folder's commit log. ``loads`` is the commit count and ``parts`` lists the active parts.

    Each load writes its data to a unique path, then commits a small manifest listing all active
    parts, oldest first, so partial loads are never visible. Nothing is overwritten or deleted,
    so readers keep a consistent snapshot.

    The full history is never listed: opening the log takes O(log n) file operations, and checking
    for a load takes O(1). Only one writer may use a folder at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self.loads = self._count_commits()
        self.parts: list[str] = (
            self._commit(self.loads).read_json()["parts"] if self.loads else []
        )

    def has(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        versions = [
            n for n in map(int, self._claims(load_name).names()) if n <= self.loads
        ]
        return any(
            self._commit(version).read_json()["load"] == load_name
            for version in versions
        )

    def new_part(self) -> str:
        """Generate a unique name for a new part."""
        return f"parts/{uuid4().hex}"

    def path(self, part: str) -> str:
        """Return the path of a part. An empty name refers to the folder itself."""
        return f"{self._folder.path}/{part}".rstrip("/")

    def commit(self, load_name: str, parts: Sequence[str]) -> None:
        """Commit a load, making ``parts`` the current snapshot."""
        version = self.loads + 1
        # A claim is only a pointer to a commit. It is valid once that commit records the load name.
        claim = self._claims(load_name) / str(version)
        if not claim.exists():
            claim.touch()
        try:
            self._commit(version).write_json({"load": load_name, "parts": list(parts)})
        except FileExistsError as error:
            raise RuntimeError(
                f"{self._folder.path} has two writers, at load {load_name!r}"
            ) from error
        self.loads, self.parts = version, list(parts)

    def superseded_parts(self) -> Iterator[str]:
        """Yield the parts superseded by later commits. This reads the full history."""
        previous_parts = []
        for version in range(1, self.loads + 1):
            current_parts = self._commit(version).read_json()["parts"]
            yield from (part for part in previous_parts if part not in current_parts)
            previous_parts = current_parts

    def _count_commits(self) -> int:
        upper_bound = 1
        while self._commit(upper_bound).exists():
            upper_bound *= 2
        count = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._commit(n).exists()
        )
        orphan_files = [] if count else (self._folder / "commits").names()
        if self._commit(count + 2).exists() or any(
            name[0].isdigit() for name in orphan_files
        ):
            raise RuntimeError(
                f"{self._folder.path} lacks commit {count + 1} but has others"
            )
        return count

    def _commit(self, version: int) -> Location:
        return self._folder / f"commits/{version:012d}.json"

    def _claims(self, load_name: str) -> Location:
        return self._folder / f"loads/{sha256(load_name.encode()).hexdigest()}"
