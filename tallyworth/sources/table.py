"""Tables with atomic appends and upserts for incremental and streaming jobs.

A table consists of a base directory and delta directories that are merged on read. The base may be bucketed, so
that full reads and key lookups shuffle only the deltas and the lookup keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyworth.errors import RulesChangedError, TableExistsError
from tallyworth.functions.numbers import all_of
from tallyworth.rules import Rules
from tallyworth.sources.buckets import Buckets
from tallyworth.sources.versions import Version, VersionLog

# Deltas are merged into one when a table exceeds MAX_FOLDERS directories. The base is rewritten only once the deltas
# reach REWRITE_RATIO of its size, which keeps compaction cost proportional to the amount of changed data.
MAX_FOLDERS = 32
REWRITE_RATIO = 0.25

# Up to this many keys are pushed down as an IN filter, which prunes buckets and skips most pages in the remaining ones.
MAX_LISTED_KEYS = 200


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.facts["schema"])


def _buckets(version: Version) -> Buckets | None:
    return Buckets(*version.facts["buckets"]) if version.facts.get("buckets") else None


def _join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, version: Version
) -> DataFrame:
    """Perform a null-safe semi or anti join, so that null keys such as unknown dates match each other."""
    buckets = _buckets(version)

    def build_condition(name: str) -> Column:
        left_col = col(name)
        right_col = col(f"_{name}")
        if not buckets:
            return left_col.eqNullSafe(right_col)
        # Spark uses bucketing only if the bucket column is the sole equi-join key it can extract from the condition.
        return (
            left_col == right_col
            if name == buckets.column
            else coalesce(left_col == right_col, left_col.isNull() & right_col.isNull())
        )

    return left.join(
        right.select([col(name).alias(f"_{name}") for name in key]),
        all_of(map(build_condition, key)),
        how,
    )


def _newest(delta_df: DataFrame, key: Sequence[str]) -> DataFrame:
    with_max_version = delta_df.withColumn(
        "_newest", F.max("_version").over(Window.partitionBy(*key))
    )
    return with_max_version.filter(col("_version") == col("_newest")).drop("_newest")


class Table:
    """A versioned Parquet table that supports a single writer at a time.

    Each write may include a ``progress`` offset, such as the last batch applied, which is committed
    atomically with the rows. A restarted job reads it to determine where to resume.

    Args:
        rules: Business rules used to build the rows, if any. Writes with different rules are rejected.
        bucket_by: Column used to bucket the base. It must be non-null and part of every key.
        fold: Function that reduces appended rows during compaction, for example by aggregating them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Rules | None = None,
        *,
        bucket_by: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, location)
        self.location = self.versions.location
        self._rules = rules.as_json() if rules else None
        self._bucket_by, self._fold = bucket_by, fold

    def exists(self) -> bool:
        return bool(self.versions.latest().folders)

    def progress(self) -> int:
        """Return the progress offset of the last write, or 0 if nothing has been written."""
        return self.versions.latest().facts.get("progress_by_folder", [0])[-1]

    def require_same_rules(self) -> None:
        """Fail if the table exists and was built with different rules."""
        stored_rules = self.versions.latest().facts.get("rules", self._rules)
        if stored_rules != self._rules:
            raise RulesChangedError(
                f"table {self.location} was made under other rules: {stored_rules}"
            )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. The result stays pinned to this version when the next one is published.

        Args:
            keys: Read only rows matching these keys. They are evaluated several times, so materialize them first.
        """
        version = self.versions.published()
        schema, key, (_, *delta_folders) = (
            _schema(version),
            version.facts.get("key"),
            version.folders,
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else _join_on_key(rows, keys, keys.columns, "left_semi", version)
            )

        base_df = filter_by_keys(self._base(version, keys))
        if not delta_folders:
            return base_df
        delta_df = filter_by_keys(self._changes(version))
        if not key:
            return base_df.unionByName(delta_df)
        upserts_df = (
            _newest(delta_df, key) if len(delta_folders) > 1 else delta_df
        ).filter(~col("_gone"))
        return _join_on_key(base_df, delta_df, key, "left_anti", version).unionByName(
            upserts_df.select(schema.names)
        )

    def written_since(self, progress: int) -> DataFrame:
        """Return the rows appended after ``progress``, plus any older rows that were compacted with them."""
        version = self.versions.published()
        folder_offsets = zip(version.folders, version.facts["progress_by_folder"])
        return self._scan(
            [folder for folder, offset in folder_offsets if offset > progress],
            _schema(version),
        )

    def create(self, rows: DataFrame, *, progress: int = 0) -> None:
        """Create the table with its initial rows."""
        version = self.versions.latest()
        if version.folders:
            raise TableExistsError(f"table {self.location} exists")
        metadata = {
            "schema": rows.schema.jsonValue(),
            "rules": self._rules,
            "progress_by_folder": [progress],
        }
        self._publish_base(version, rows, self._bucket_by, metadata)

    def append(self, rows: DataFrame, *, progress: int = 0) -> None:
        """Add rows to an append-only table. Empty input leaves an existing table unchanged."""
        version = self.versions.latest()
        if not version.folders:
            self.create(rows, progress=progress)
            return
        self._require_fit(version, rows, key=None)
        folder = self._write_folder(version, rows)
        if not self._scan([folder], rows.schema).isEmpty():
            self._add_folder(version, folder, progress, key=None)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        delete: DataFrame | None = None,
        progress: int = 0,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key, and delete any other keys listed in ``delete``.

        Only the delta is written, so the cost scales with the size of the change. Keys do not have to be unique.
        """
        version = self.versions.latest()
        if not version.folders:
            self.create(rows, progress=progress)
            return
        self._require_fit(version, rows, list(key))
        delta_df = rows.withColumn("_gone", lit(False))
        if delete is not None:
            delta_df = delta_df.unionByName(
                delete.select(*key, lit(True).alias("_gone")), allowMissingColumns=True
            )
        folder = self._write_folder(
            version,
            delta_df.withColumn("_version", lit(version.number + 1).cast("long")),
        )
        self._add_folder(version, folder, progress, list(key))

    def compact(self) -> None:
        """Rewrite the table as a single directory of plain Parquet files."""
        version = self.versions.published()
        if len(version.folders) > 1:
            metadata = {
                **version.facts,
                "key": None,
                "progress_by_folder": [self.progress()],
            }
            buckets = _buckets(version)
            self._publish_base(
                version, self._fold(self.read()), buckets and buckets.column, metadata
            )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(self.versions.path_of, folders)
        )

    def _base(self, version: Version, keys: DataFrame | None) -> DataFrame:
        buckets = _buckets(version)
        if not buckets:
            return self._scan(version.folders[:1], _schema(version))
        base_df = buckets.read(
            self.spark, self.versions.path_of(version.folders[0]), _schema(version)
        )
        if (
            keys is None
            or len(key_rows := keys.take(MAX_LISTED_KEYS + 1)) > MAX_LISTED_KEYS
        ):
            return base_df
        return base_df.filter(
            col(buckets.column).isin({row[buckets.column] for row in key_rows})
        )

    def _changes(self, version: Version) -> DataFrame:
        schema = _schema(version)
        if version.facts.get("key"):
            schema.add("_version", "long").add("_gone", "boolean")
        return self._scan(version.folders[1:], schema)

    def _require_fit(
        self, version: Version, rows: DataFrame, key: list[str] | None
    ) -> None:
        self.require_same_rules()
        if rows.schema.simpleString() != _schema(version).simpleString():
            raise ValueError(
                f"rows of {rows.schema.simpleString()} cannot be added to table {self.location}"
            )
        if len(version.folders) > 1 and version.facts.get("key") != key:
            raise ValueError(
                f"table {self.location} is updated by key {version.facts.get('key')}, not by {key}"
            )

    def _write_folder(
        self, version: Version, rows: DataFrame, buckets: Buckets | None = None
    ) -> str:
        folder = self.versions.new_folder(version)
        if buckets:
            buckets.write(rows, self.versions.path_of(folder))
        else:
            rows.write.parquet(self.versions.path_of(folder))
        return folder

    def _publish_base(
        self, version: Version, rows: DataFrame, bucket_by: str | None, metadata: dict
    ) -> None:
        buckets = (
            Buckets.like_a_shuffle(rows.sparkSession, bucket_by) if bucket_by else None
        )
        self.versions.publish(
            version,
            [self._write_folder(version, rows, buckets)],
            {**metadata, "buckets": buckets},
        )

    def _add_folder(
        self, version: Version, folder: str, progress: int, key: list[str] | None
    ) -> None:
        metadata = {
            **version.facts,
            "key": key,
            "progress_by_folder": [*version.facts["progress_by_folder"], progress],
        }
        self.versions.publish(version, [*version.folders, folder], metadata)
        if len(version.folders) >= MAX_FOLDERS:
            self._merge_folders(self.versions.published())

    def _merge_folders(self, version: Version) -> None:
        base_bytes, *delta_bytes = map(self.versions.size_of, version.folders)
        if sum(delta_bytes) >= REWRITE_RATIO * base_bytes:
            self.compact()
            return
        delta_df, key, (base_offset, *_, last_offset) = (
            self._changes(version),
            version.facts["key"],
            version.facts["progress_by_folder"],
        )
        merged_folder = self._write_folder(
            version, _newest(delta_df, key) if key else self._fold(delta_df)
        )
        metadata = {**version.facts, "progress_by_folder": [base_offset, last_offset]}
        self.versions.publish(version, [version.folders[0], merged_folder], metadata)
