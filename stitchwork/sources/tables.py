"""Output tables with atomic, idempotent writes.

Spark writes to a hidden staging directory, which is then published with a single rename. A failed
write leaves the table unchanged, and retrying a write with the same commit ID adds nothing. Like
Spark's own checkpoints, this requires a file system with atomic renames.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from stitchwork.functions.text import named, to_sql_literal
from stitchwork.functions.times import utc_date
from stitchwork.operators.sessions import DATE, START
from stitchwork.sources.folders import Location, Scratch

REVISION = "_revision"
DELETED = "_deleted"

_METADATA_PREFIX = "_note_"
_DAY = "_day"


def _consume(df: DataFrame) -> None:
    """Evaluate ``df`` without writing it again. A replayed micro-batch only commits its state
    if all of its output is consumed."""
    df.write.format("noop").mode("append").save()


def _write_if_absent(
    df: DataFrame,
    parent_dir: Location,
    name: str,
    check: Callable[[DataFrame], None] | None = None,
    **options,
) -> Scratch | None:
    """Write ``df`` to ``parent_dir / name`` unless that path already exists.

    :param check: validates the staged data before it is published, and raises to abort the write
    """
    if not re.fullmatch(r"[\w=%~.-]+", name):
        raise ValueError(f"{name!r} cannot be part of a folder name")
    if (parent_dir / name).exists():
        _consume(df)
        return None
    staging_dir = Scratch(parent_dir, "_draft")
    try:
        df.write.save(staging_dir.location.path, **{"format": "parquet", **options})
        if check:
            check(
                df.sparkSession.read.schema(df.schema).parquet(
                    staging_dir.location.path
                )
            )
    except Exception:
        staging_dir.discard()
        raise
    staging_dir.publish(parent_dir / name)
    return staging_dir


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the columns to match ``schema``, raising if any column names or types differ."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if actual_types != expected_types:
        mismatched_cols = sorted(
            {name for name, _ in actual_types.items() ^ expected_types.items()}
        )
        raise ValueError(
            f"the rows and the table differ in the columns {mismatched_cols}"
        )
    return (
        df
        if list(actual_types) == list(expected_types)
        else df.select(*map(named, expected_types))
    )


class _SchemaBackedTable:
    """A table that stores its schema alongside its data, so the schema is known even when empty."""

    _FILES = {"format": "parquet"}

    def __init__(self, location: Location):
        self.location = location
        self._schemas = location / "_schemas"

    def create(self, schema: StructType) -> Self:
        """Create the table if it does not exist. An existing table keeps its schema."""
        if not self._schemas.names():
            if self.location.names():
                raise ValueError(f"{self.location} holds files but is not a table")
            self._declare(schema)
        return self

    def _declare(self, schema: StructType) -> None:
        version = len(self._schemas.names())
        (self._schemas / f"{version:06d}.json").write_text(schema.toNullable().json())

    def schema(self) -> StructType:
        """Return the latest version of the schema."""
        versions = self._schemas.names()
        if not versions:
            raise ValueError(f"cannot read the schema of the table at {self.location}")
        return StructType.fromJson(
            json.loads((self._schemas / versions[-1]).read_text())
        )

    def _scan(self, *paths: Location) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema()).option(
            "recursiveFileLookup", True
        )
        return reader.load(list(map(str, paths)), **self._FILES)

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add columns to the schema. Existing files are not rewritten and return null for them."""
        evolved_schema = StructType([*self.schema(), *columns])
        if len({name.lower() for name in evolved_schema.names}) < len(evolved_schema):
            raise ValueError("the table already has a column of that name")
        self._declare(evolved_schema)


class AppendTable(_SchemaBackedTable):
    """An append-only Parquet table with one subdirectory per commit.

    Sessions are also partitioned by UTC start date and rebalanced into evenly sized files.
    """

    def commits(self) -> list[str]:
        return [name.removeprefix("commit=") for name in self.location.names()]

    def has(self, commit_id: str) -> bool:
        return (self.location / f"commit={commit_id}").exists()

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append ``df``, unless ``commit_id`` has already been committed."""
        df = _align_to_schema(df, self.schema())
        write_options = self._FILES
        if (START, "timestamp") in df.dtypes:
            df = df.withColumn(_DAY, utc_date(START)).hint("rebalance", _DAY)
            write_options = write_options | {"partitionBy": _DAY}
        _write_if_absent(df, self.location, f"commit={commit_id}", **write_options)

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the sessions that start in this inclusive UTC date range, pruning other partitions."""
        schema = self.schema()
        reader = self.location.spark.read.schema(
            StructType(list(schema)).add(_DAY, "date")
        )
        df = reader.load(self.location.path, **self._FILES)
        return df.filter(col(_DAY).between(start_date, end_date)).select(
            *map(named, schema.names)
        )

    def read(self, commit_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given commits."""
        if commit_ids is None:
            return self._scan(self.location)
        return self._scan(
            *[self.location / f"commit={commit_id}" for commit_id in commit_ids]
        )


class JsonLinesTable(AppendTable):
    """An :class:`AppendTable` stored as UTF-8 JSON Lines, for reading with external tools."""

    _FILES = {
        "format": "json",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


class CatalogTable:
    """A Spark catalog table of any format, used as the sink of a session job.

    The table properties record each run's last commit, so a retried commit is skipped without
    scanning data. The table is only scanned, by its ``commit_id`` string column, if a commit was
    started but not marked as done. A table without that column may then receive duplicate rows.
    """

    COMMIT_COLUMN = "commit_id"

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name})

    def create(self, schema: StructType, location: Location | None = None) -> Self:
        """Create the table if it does not exist, partitioned by ``session_date`` if present."""
        columns_ddl = schema.toNullable().add(self.COMMIT_COLUMN, "string").toDDL()
        partition_clause = f" PARTITIONED BY ({DATE})" if DATE in schema.names else ""
        location_clause = (
            f" LOCATION {to_sql_literal(location.path)}" if location else ""
        )
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns_ddl}){partition_clause}{location_clause}"
        )
        return self

    def _current(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def schema(self) -> StructType:
        return self.read().schema

    def _entry(self, commit_id: str) -> str:
        """Return the table property key for a commit.

        A stream can only retry its last commit, so all of its commits share one key.
        """
        return "stitchwork.commit." + re.sub(r"(?<=^[0-9a-f]{32})-\d+$", "", commit_id)

    def _note(self, commit_id: str, status: str) -> None:
        assignment = f"{to_sql_literal(self._entry(commit_id))} = {to_sql_literal(f'{status} {commit_id}')}"
        self._sql(f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({assignment})")

    def has(self, commit_id: str) -> bool:
        properties = dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:table)").collect())
        commit_status = properties.get(self._entry(commit_id))
        if (
            commit_status == f"begun {commit_id}"
            and self.COMMIT_COLUMN in self._current().columns
        ):
            return not self.read([commit_id]).isEmpty()
        return commit_status == f"done {commit_id}"

    def append(self, df: DataFrame, commit_id: str) -> None:
        if self.has(commit_id):
            _consume(df)
            return
        tagged_df = _align_to_schema(df, self.schema()).withColumn(
            self.COMMIT_COLUMN, lit(commit_id)
        )
        self._note(commit_id, "begun")
        # A stream writes through its own SparkSession, which may have cached a stale schema.
        df.sparkSession.catalog.refreshTable(self.name)
        rebalanced_df = tagged_df.hint(
            "rebalance", *[name for name in df.columns if name == DATE]
        )
        rebalanced_df.select(*map(named, self._current().columns)).write.insertInto(
            self.name
        )
        self._note(commit_id, "done")

    def read(self, commit_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given commits."""
        df = self._current()
        if commit_ids is not None:
            df = df.filter(col(self.COMMIT_COLUMN).isin(*commit_ids))
        return df.drop(self.COMMIT_COLUMN)


Target = AppendTable | CatalogTable


class SnapshotTable:
    """A Parquet table written as full snapshots, one directory per version. The highest is current.

    :param keep: number of versions written by this instance to retain. Versions from earlier runs
        are never deleted here; :meth:`superseded` lists them for a retention job.
    """

    def __init__(self, location: Location, keep: int = 2):
        self.location = location
        self._keep = keep
        self._written: dict[int, tuple[Scratch, StructType]] = {}

    def _folder(self, version: int) -> str:
        return f"{version:012d}"

    def latest(self) -> int | None:
        return max(map(int, self.location.names()), default=None)

    def superseded(self) -> list[str]:
        """Return the paths of all versions except the latest."""
        return [(self.location / name).path for name in self.location.names()[:-1]]

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the latest version's non-empty data files."""
        files_df = (
            self.read().select("_metadata.file_path", "_metadata.file_size").distinct()
        )
        num_files, total_bytes = files_df.agg(count("*"), F.sum("file_size")).first()
        return num_files, total_bytes or 0

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Publish ``df`` as the next version, or as the given version unless it already exists.

        :param notes: metadata columns that describe how this version changed each row. They are
            stored with the version but are not part of the table's schema.
        :param check: validates the staged data before it is published, and raises to abort the write
        """
        rename_map = {name: _METADATA_PREFIX + name for name in notes}
        df = df.withColumnsRenamed(rename_map)
        partition_cols = [rename_map.get(c, c) for c in partition_by]
        if version is None:
            latest_version = self.latest()
            version = 0 if latest_version is None else latest_version + 1
        name = self._folder(version)
        if version_dir := _write_if_absent(
            df, self.location, name, check, partitionBy=partition_cols
        ):
            self._written[version] = version_dir, df.schema
        self.discard_own(self._keep)

    def discard_own(self, keep: int = 0) -> None:
        """Delete the versions written by this instance, except for the latest ``keep``."""
        for version in sorted(self._written, reverse=True)[keep:]:
            self._written.pop(version)[0].discard()

    def read(self, version: int | None = None, with_notes: bool = False) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise ValueError(f"there is no table at {self.location}")
        reader = self.location.spark.read
        if version in self._written:
            reader = reader.schema(self._written[version][1])
        df = reader.parquet((self.location / self._folder(version)).path)
        metadata_cols = {
            name: name.removeprefix(_METADATA_PREFIX)
            for name in df.columns
            if name.startswith(_METADATA_PREFIX)
        }
        return (
            df.withColumnsRenamed(metadata_cols)
            if with_notes
            else df.drop(*metadata_cols)
        )


class UpsertTable(_SchemaBackedTable):
    """A merge-on-read table with one row per key, whose write cost scales with the changed rows.

    Changes are appended with increasing revision numbers and merged with a base snapshot at read
    time. Every ``compact_after`` commits, the merged rows are compacted into a new base snapshot.

    :param merge_fn: reduces each key's rows, which include ``REVISION``, to a single row. By default
        the latest row wins, and a row whose ``DELETED`` column is true deletes the key.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 32,
    ):
        super().__init__(location)
        self.key = list(key)
        self._fold = merge_fn or self._latest_rows
        self._compact_after = compact_after
        self._base = SnapshotTable(location / "base")
        self._folded = location / "folded-commits"

    def create(self, schema: StructType) -> Self:
        storage_schema = (
            StructType(list(schema)).add(DELETED, "boolean").add(REVISION, "integer")
        )
        return super().create(storage_schema)

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        value_cols = [
            named(name) for name in df.columns if name not in (*self.key, REVISION)
        ]
        latest_df = df.groupBy(self.key).agg(
            max_by(struct(value_cols), REVISION).alias("_row")
        )
        return latest_df.select(*self.key, "_row.*").filter(f"NOT {DELETED}")

    def _labelled(self, df: DataFrame, revision: int) -> DataFrame:
        default_cols = {} if DELETED in df.columns else {DELETED: lit(False)}
        return _align_to_schema(
            df.withColumns({**default_cols, REVISION: lit(revision)}), self.schema()
        )

    def _changes(self) -> tuple[int, Location]:
        """Return the base snapshot version (0 if none) and the directory of changes made since."""
        base_version = self._base.latest() or 0
        return base_version, self.location / "changes" / str(base_version)

    def has(self, commit_id: str) -> bool:
        uncompacted_commits = (
            name.partition("-")[2] for name in self._changes()[1].names()
        )
        return commit_id in uncompacted_commits or (self._folded / commit_id).exists()

    def upsert(self, df: DataFrame, commit_id: str) -> None:
        """Upsert ``df`` atomically, unless ``commit_id`` has already been committed."""
        if self.has(commit_id):
            _consume(df)
            return
        _, changes_dir = self._changes()
        revision = len(changes_dir.names()) + 1
        _write_if_absent(
            self._labelled(df, revision), changes_dir, f"{revision}-{commit_id}"
        )
        if revision >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the merged rows as a new base snapshot, so reads no longer scan earlier changes."""
        base_version, changes_dir = self._changes()
        if change_names := changes_dir.names():
            for name in change_names:
                (self._folded / name.partition("-")[2]).make()
            self._base.replace(self._labelled(self.read(), 0), base_version + 1)

    def read(
        self, pre_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current state of the table.

        :param pre_filter: a filter to apply before merging. If it keeps a row, it must also keep all
            later revisions of that row.
        """
        base_version, changes_dir = self._changes()
        change_paths = [changes_dir / name for name in changes_dir.names()]
        df = self._scan(*change_paths)
        output_cols = [
            named(name) for name in df.columns if name not in (DELETED, REVISION)
        ]
        if base_version:
            df = df.unionByName(self._base.read(base_version), allowMissingColumns=True)
        df = pre_filter(df)
        return (self._fold(df) if change_paths else df).select(output_cols)
