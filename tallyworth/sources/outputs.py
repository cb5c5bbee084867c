"""Batch job outputs, stored as plain Parquet or CSV directories that any tool can read."""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyworth.errors import JobError, NotPublishedError, TableExistsError
from tallyworth.sources.csv_files import read_csv, write_csv
from tallyworth.sources.files import Folder

# Subdirectory of the output directory where replaced files from previous runs are archived.
REPLACED = "_replaced"

# Spark's success marker for a completed write, and its staging directory for an incomplete one.
_FINISHED, _UNFINISHED = "_SUCCESS", "_temporary"


class OutputTable:
    """A table stored at ``<folder>/<name>`` that is always written in full."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark, self.name = spark, name
        self.location = f"{folder}/{name}"
        self._replaced = f"{folder}/{REPLACED}"
        self._folder = Folder(spark, self.location)

    def exists(self) -> bool:
        files = list(self._files())
        return bool(files) and _UNFINISHED not in files

    def read(self) -> DataFrame:
        """Read the table. Only Parquet is supported."""
        if not self.exists():
            raise NotPublishedError(f"there is no finished table at {self.location}")
        return self.spark.read.parquet(self.location)

    def write(
        self,
        df: DataFrame,
        *,
        refresh: bool = False,
        partition_by: Sequence[str] = (),
        csv: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the full table and read it back. Overwriting an existing table requires ``refresh``."""
        if not refresh and self.exists():
            raise TableExistsError(
                f"table {self.location} exists; ask for a refresh to replace it"
            )
        self.require_unread_by(df)
        self.drop()
        if csv:
            write_csv(df, self.location, mode="append")
        else:
            df.write.partitionBy(*partition_by).parquet(self.location, mode="append")
        self._folder.note_as_made(*self._files())
        if csv:
            return read_csv(self.spark, self.location, df.schema, multiline=True)
        return (
            self.spark.read.schema(df.schema).parquet(self.location).select(df.columns)
        )

    def drop(self) -> None:
        """Remove the table's data files and any leftovers from interrupted writes. Other files are left in place.

        Files written by this run are deleted. Files from previous runs move to the output directory's ``_replaced``.
        """
        previous_files = [
            name for name in self._files() if not self._folder.delete_if_made(name)
        ]
        if previous_files:
            archive_dir = Folder(
                self.spark, f"{self._replaced}/{uuid.uuid4().hex[:12]}/{self.name}"
            )
            for name in previous_files:
                self._folder.move(name, archive_dir)

    def require_unread_by(self, df: DataFrame) -> None:
        """Fail if ``df`` reads from this table, since overwriting the table would remove its input files."""
        path_prefix = f"{urlsplit(self._folder.uri).path}/"
        if self._folder.has("") and any(
            urlsplit(file).path.startswith(path_prefix) for file in df.inputFiles()
        ):
            raise JobError(
                f"table {self.location} cannot be replaced by rows that are read from it"
            )

    def _files(self, subdir: str = "") -> Iterator[str]:
        for name in self._folder.names(subdir):
            if name.startswith("part-") or name in (_FINISHED, _UNFINISHED):
                yield f"{subdir}{name}"
            elif "=" in name:
                yield from self._files(f"{subdir}{name}/")
