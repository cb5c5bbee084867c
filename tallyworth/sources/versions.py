"""Atomic publishing of versioned output, so readers see either the old or the new version and never a mix.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table. Instead,
a job writes to a new directory and then commits a small numbered manifest to ``_versions``. The latest
manifest lists the current directories. A run deletes the directories it created once they are two
versions out of date, so readers of the previous version are unaffected.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tallyworth.errors import ConcurrentWriteError, NotPublishedError
from tallyworth.sources.files import Folder

_FOLDER_PREFIX = "data-"


@dataclass(frozen=True)
class Version:
    """A snapshot of the data at a location. Version 0 means nothing has been published, and has no directories.

    Attributes:
        folders: Data directories in this version, oldest first.
        facts: Writer-defined metadata published along with the files.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    facts: dict = field(default_factory=dict)


def _record_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


class VersionLog:
    """The commit log of versions published at a location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._folder = Folder(spark, self.location)
        self._records = Folder(spark, f"{self.location}/_versions")
        self._known = Version()

    def latest(self) -> Version:
        """Return the latest version, which may be empty."""
        version_number = self._latest_number()
        if version_number != self._known.number:
            self._known = Version(
                **json.loads(self._records.read_text(_record_name(version_number)))
            )
        return self._known

    def published(self) -> Version:
        """Return the latest version, or raise ``NotPublishedError`` if it has no data directories."""
        version = self.latest()
        if not version.folders:
            raise NotPublishedError(f"nothing is published at {self.location}")
        return version

    def new_folder(self, previous: Version) -> str:
        """Generate a directory name that is unique to this write attempt."""
        name = f"{_FOLDER_PREFIX}{previous.number + 1:06d}-{uuid.uuid4().hex[:12]}"
        self._folder.note_as_made(name)
        return name

    def path_of(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def size_of(self, folder: str) -> int:
        return self._folder.size(folder)

    def publish(self, previous: Version, folders: list[str], metadata: dict) -> None:
        """Commit ``folders`` as the next version. Fail if another version has been published since ``previous``."""
        version = Version(previous.number + 1, folders, metadata)
        if not self._records.add_text(
            _record_name(version.number), json.dumps(asdict(version), indent=1)
        ):
            raise ConcurrentWriteError(
                f"another job published version {version.number} at {self.location}"
            )
        for stale_folder in self._folder.made_names() - {*folders, *previous.folders}:
            self._folder.delete_if_made(stale_folder)

    def current_paths(self) -> list[str]:
        return [self.path_of(folder) for folder in self.published().folders]

    def unused_paths(self) -> list[str]:
        """List directories orphaned by old versions or interrupted jobs, safe to delete when no job is running."""
        current_folders = self.latest().folders
        names = self._folder.names()
        return [
            self.path_of(name)
            for name in names
            if name.startswith(_FOLDER_PREFIX) and name not in current_folders
        ]

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so exponential search avoids a directory listing."""
        version_number, step = self._known.number, 1
        while step:
            if self._records.has(_record_name(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        return version_number
