"""Parquet tables with atomic commits.

Spark writes each change to a new folder. A small numbered commit file then lists the folders that
make up the table, or individual files where only part of a folder is still active. Readers use the
latest commit, so they never see a partial write, and a job can read the table it is replacing.
A table supports one writer at a time. This module never deletes data: ``unused_folders`` lists the
paths that a retention policy can consider for removal.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from walletlake.runtime import batched_listing, create_small_dataframe
from walletlake.sources.folders import Folder

FILE_COLUMN = "_file"

_COMMITS_DIR = "_commits"
_WRITE_COLUMN = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_dir(column: str, value: object) -> str:
    return f"{column}={_NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    partition_by: Sequence[str] = ()
    cluster: bool = False
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)

    def holding(self, partitions: Iterable[object]) -> list[str]:
        """Return the paths for the given values of the first partition column."""
        partition_dirs = {
            _format_partition_dir(self.partition_by[0], value) for value in partitions
        }
        return [path for path in self.folders if path.split("/")[1] in partition_dirs]

    def scan(
        self, root: Folder, paths: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        """Read the given paths, adding each row's write ID and, optionally, its source file."""
        schema = StructType.fromJson(self.schema).add(_WRITE_COLUMN, "string")
        if not paths:
            return create_small_dataframe(
                root.spark,
                [],
                schema.add(FILE_COLUMN, "string") if with_file else schema,
            )
        reader = root.spark.read.schema(schema).option("basePath", root.path)
        with batched_listing(root.spark):
            df = reader.parquet(*[(root / path).path for path in paths])
        source_file = substring_index(
            "_metadata.file_path", "/", -2 - len(self.partition_by)
        ).alias(FILE_COLUMN)
        return (
            df.select(*schema.names, source_file)
            if with_file
            else df.select(schema.names)
        )


@dataclass(frozen=True)
class PendingCommit:
    """A staged change that readers cannot see yet, so that related tables can be published together."""

    folder: Folder
    commit: _Commit

    def read(self) -> DataFrame:
        """Read the table as it will be after this commit is published."""
        return self.commit.scan(self.folder, self.commit.folders).drop(_WRITE_COLUMN)

    def publish(self) -> None:
        """Make the commit visible to readers. Fails if the table has changed since it was staged."""
        file_name = f"{self.commit.number:010d}.json"
        (self.folder / _COMMITS_DIR).publish_text(
            file_name, json.dumps(asdict(self.commit))
        )


@dataclass(frozen=True)
class Table:
    """A table in ``folder``, partitioned by dates, integers or strings without special characters.

    A change can include labels, which are committed with it. A restarted job checks ``labels()``
    to see which batches are already committed. With ``cluster``, rows are rebalanced by the
    partition columns before writing to reduce the number of files. ``append`` and
    ``replace_partitions`` preserve the partitioning of an existing table.
    """

    folder: Folder
    partition_by: Sequence[str] = ()
    cluster: bool = False

    def version(self) -> int:
        """Return the latest commit number, or 0 if the table does not exist."""
        commit_files = (self.folder / _COMMITS_DIR).find("*.json")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def exists(self) -> bool:
        return self.version() > 0

    def labels(self) -> list[str]:
        """Return the labels of all committed changes, oldest first."""
        return self._last_commit().labels

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of its first partition column.

        The result is a snapshot and is unaffected by later commits.
        """
        commit = self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        paths = commit.folders if partitions is None else commit.holding(partitions)
        return commit.scan(self.folder, paths).drop(_WRITE_COLUMN)

    @property
    def commit_log(self) -> Folder:
        """The commit log folder, containing one JSON file per commit."""
        return self.folder / _COMMITS_DIR

    def parts(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the active relative paths, optionally filtered by values of the first partition column."""
        commit = self._last_commit()
        return commit.folders if partitions is None else commit.holding(partitions)

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        """Read paths from ``parts()``, or files within them, adding the source file as ``FILE_COLUMN``."""
        return (
            self._last_commit()
            .scan(self.folder, paths, with_file=True)
            .drop(_WRITE_COLUMN)
        )

    def locations(self) -> list[str]:
        """Return the URIs of the current snapshot's Parquet data, for external readers."""
        return [(self.folder / path).uri() for path in self._last_commit().folders]

    def unused_folders(self) -> list[str]:
        """Return the URIs of unreferenced data from superseded, abandoned or in-progress writes."""
        commit = self._last_commit()
        active_writes = {path.split("/")[0] for path in commit.folders}
        unused_paths = set(self._written("*", ())) - active_writes
        partially_used_dirs = set(map(dirname, commit.folders))
        for path in set(self._written("*", commit.partition_by)) - set(commit.folders):
            if path in partially_used_dirs:
                unused_paths |= set(self._files(path)) - set(commit.folders)
            elif path.split("/")[0] in active_writes:
                unused_paths.add(path)
        return [(self.folder / path).uri() for path in sorted(unused_paths)]

    def replace(self, df: DataFrame, *labels: str) -> None:
        """Overwrite the whole table, including its labels."""
        self.draft(df, *labels).publish()

    def draft(self, df: DataFrame, *labels: str) -> PendingCommit:
        """Stage a full overwrite of the table without publishing it."""
        return self._write(
            _Commit(self.version(), self.partition_by, self.cluster), df, (), labels
        )

    def lay_out(self) -> None:
        """Rewrite the table if its stored partitioning differs from ``partition_by``."""
        commit = self._last_commit()
        if list(commit.partition_by) != list(self.partition_by):
            self.replace(self.read(), *commit.labels)

    def append(self, df: DataFrame, *labels: str) -> None:
        """Append rows without modifying existing data."""
        self._write(self._last_commit(), df, (), labels).publish()

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        *labels: str,
        staying: DataFrame | None = None,
    ) -> None:
        """Drop the partitions with the given values of the first partition column and add ``df``.

        ``staying`` holds rows to retain from those partitions. They are already clustered, so they
        are not shuffled.
        """
        commit = self._last_commit()
        self._write(commit, df, commit.holding(partitions), labels, staying).publish()

    def replace_files(self, df: DataFrame, files: Iterable[str], *labels: str) -> None:
        """Remove ``files`` (paths as reported by ``read_parts``) from the table and add ``df``."""
        commit, files = self._last_commit(), set(files)
        affected_dirs = set(map(dirname, files)) & set(commit.folders)
        expanded_files = [
            file for folder in affected_dirs for file in self._files(folder)
        ]
        base_commit = replace(commit, folders=commit.folders + expanded_files)
        self._write(base_commit, df, files | affected_dirs, labels).publish()

    def merge(
        self,
        incoming_df: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        *labels: str,
    ) -> None:
        """Upsert by key, rewriting only the folders that contain an incoming key.

        ``resolve`` receives the union of those folders' rows and the incoming rows, and returns
        the rows to store for each key.
        """
        commit = self._last_commit()
        affected_paths = []
        if list(commit.partition_by) != list(self.partition_by):
            affected_paths = commit.folders
        elif commit.folders:
            partition_cols = [_WRITE_COLUMN, *self.partition_by]
            keys_df = incoming_df.select(*keys).distinct()
            matched_df = commit.scan(self.folder, commit.folders).join(
                keys_df, list(keys), "left_semi"
            )
            partition_rows = matched_df.select(*partition_cols).distinct().collect()
            affected_paths = [
                "/".join(map(_format_partition_dir, partition_cols, row))
                for row in partition_rows
            ]
        if commit.schema:
            existing_df = commit.scan(self.folder, affected_paths).drop(_WRITE_COLUMN)
            incoming_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        base_commit = replace(
            commit, partition_by=self.partition_by, cluster=self.cluster
        )
        self._write(base_commit, resolve(incoming_df), affected_paths, labels).publish()

    def _last_commit(self) -> _Commit:
        version = self.version()
        if not version:
            return _Commit(0, self.partition_by, self.cluster)
        return _Commit(
            **json.loads((self.folder / _COMMITS_DIR).read_text(f"{version:010d}.json"))
        )

    def _files(self, folder: str) -> list[str]:
        return self.folder.find(f"{folder}/*.parquet")

    def _written(self, write_id: str, partition_by: Sequence[str]) -> list[str]:
        partition_globs = [
            _format_partition_dir(column, "*") for column in partition_by
        ]
        return self.folder.find(
            "/".join([_format_partition_dir(_WRITE_COLUMN, write_id), *partition_globs])
        )

    def _write(
        self,
        base_commit: _Commit,
        df: DataFrame,
        removed_paths: Iterable[str],
        labels: Sequence[str],
        staying: DataFrame | None = None,
    ) -> PendingCommit:
        write_id = uuid.uuid4().hex
        if base_commit.cluster:
            df = df.hint("rebalance", *base_commit.partition_by)
        if staying is not None:
            df = staying.unionByName(df)
        target = self.folder / _format_partition_dir(_WRITE_COLUMN, write_id)
        df.write.partitionBy(*base_commit.partition_by).parquet(target.path)
        retained_paths = sorted(set(base_commit.folders) - set(removed_paths))
        commit = replace(
            base_commit,
            number=base_commit.number + 1,
            schema=df.schema.jsonValue(),
            folders=retained_paths + self._written(write_id, base_commit.partition_by),
            labels=[*base_commit.labels, *labels],
        )
        return PendingCommit(self.folder, commit)


def find_tables(root: Folder, pattern: str) -> dict[str, Table]:
    """Return the tables whose folders match a glob pattern, keyed by path relative to ``root``."""
    paths = [
        log_dir.removesuffix(f"/{_COMMITS_DIR}")
        for log_dir in root.find(f"{pattern}/{_COMMITS_DIR}")
    ]
    return {path: table for path in paths if (table := Table(root / path)).exists()}
