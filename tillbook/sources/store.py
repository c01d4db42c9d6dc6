"""Versioned Parquet tables with atomic multi-table commits.

A *plain folder* holds one ``<table>.parquet`` file or folder per table. A *store* holds numbered
commit files, each listing the Parquet folders of every table at one version. A job writes its
tables to new folders and then adds one commit file, so readers see all of its changes or none,
and a failed job leaves only unreferenced folders. Files are never modified or deleted: an append
references one more folder, and unchanged rows stay in place, including those in the plain folder
from which the store was seeded.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import union_all
from tillbook.runtime import JobError, map_concurrently, new_run_dir
from tillbook.schema import RAW_TABLES, STORED_TABLES, Tables
from tillbook.sources.files import Folder

_ALL_ROWS_PREDICATE = "true"


class MissingTableError(JobError, KeyError):
    """Raised when a required table is missing from the store."""


class StaleSnapshotError(JobError):
    """Raised when another job has committed to the store since this snapshot was taken."""


@dataclass(frozen=True)
class TableFiles:
    """A table's DDL schema and data folders, each with a SQL predicate that selects its live rows.

    ``arrivals`` lists the folders of rows inserted by commits, oldest first, for streaming readers
    to consume. ``last_id`` is the maximum id, if it is known without a scan.
    """

    schema: str
    parts: Mapping[str, str]
    arrivals: Sequence[str] = ()
    last_id: int | None = None

    def narrowed(self, predicate: str) -> TableFiles:
        """Return a copy with every folder additionally filtered by ``predicate``."""
        parts = {
            path: (
                predicate
                if existing in (_ALL_ROWS_PREDICATE, predicate)
                else f"({existing}) AND ({predicate})"
            )
            for path, existing in self.parts.items()
        }
        return replace(self, parts=parts)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.scan_with(
            lambda paths: spark.read.schema(self.schema).parquet(*paths)
        )

    def scan_with(self, scan: Callable[[list[str]], DataFrame]) -> DataFrame:
        """Read the table by calling ``scan`` once per distinct predicate and unioning the results."""
        paths_by_predicate: dict[str, list[str]] = {}
        for path, predicate in self.parts.items():
            paths_by_predicate.setdefault(predicate, []).append(path)
        return union_all(
            (
                scan(paths)
                if predicate == _ALL_ROWS_PREDICATE
                else scan(paths).filter(predicate)
            )
            for predicate, paths in paths_by_predicate.items()
        )


@dataclass(frozen=True)
class Changes:
    """The changes to apply in one commit, keyed by table name.

    ``keep`` filters a table's existing rows by a SQL predicate. Combined with ``append``, it
    rewrites part of a table without copying the rest.

    Streaming readers receive a table's appended rows, but not those written by a rewrite. Rows
    that a rewrite inserts must therefore also be listed in ``arrived``. ``last_ids`` optionally
    records a table's maximum id after the commit, which saves the next writer a scan.
    """

    replace: Tables = field(default_factory=dict)
    append: Tables = field(default_factory=dict)
    keep: Mapping[str, str] = field(default_factory=dict)
    arrived: Tables = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        return Changes(
            *({**getattr(self, f.name), **getattr(other, f.name)} for f in fields(self))
        )


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """An immutable view of all tables at one version.

    ``batches`` tracks the progress of each stream or resumable job. ``generation`` counts store
    resets, after which every stream and job restarts from the beginning.
    """

    spark: SparkSession
    folder: Folder
    version: int = 0
    files: Mapping[str, TableFiles] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    generation: int = 0

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.files:
            raise MissingTableError(
                f"Neither {self.folder.uri} nor its seed has the table {name}."
            )
        return self.files[name].read(self.spark)

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def emptied(self) -> Snapshot:
        """Return this version with no tables, so that the next commit resets the store."""
        return Snapshot(
            self.spark, self.folder, self.version, generation=self.generation + 1
        )

    def at(self, version: int) -> Snapshot:
        """Load the snapshot of the store as of ``version``."""
        manifest = json.loads(self.folder.read_text(_get_commit_path(version)))
        files = {
            name: TableFiles(**table) for name, table in manifest.pop("tables").items()
        }
        return Snapshot(self.spark, self.folder, version, files, **manifest)

    def stage(self, tables: Tables) -> dict[str, TableFiles]:
        """Write tables to new folders without making them visible to readers."""

        def stage_table(name: str) -> TableFiles:
            df = tables[name]
            path = f"{self.folder.uri}/{name}/v{self.version + 1}-{uuid.uuid4().hex}"
            df.write.parquet(path)
            return TableFiles(
                df.schema.toNullable().toDDL(), {path: _ALL_ROWS_PREDICATE}
            )

        return dict(zip(tables, map_concurrently(self.spark, stage_table, tables)))

    def commit(
        self, changes: Changes, batches: Mapping[str, int] | None = None
    ) -> Snapshot:
        """Write the changes and publish them atomically as the next version."""
        if conflicts := changes.replace.keys() & changes.append.keys():
            raise ValueError(f"Cannot both replace and append to {sorted(conflicts)}.")
        files = dict(self.files)
        for name, predicate in changes.keep.items():
            files[name] = files[name].narrowed(predicate)
        arrival_tables = {
            f"{name}/_arrived": df for name, df in changes.arrived.items()
        }
        staged = self.stage({**changes.replace, **changes.append, **arrival_tables})
        for name in (*changes.replace, *changes.append):
            old, new = files.get(name), staged[name]
            is_rewrite = old is not None and (
                name in changes.replace or name in changes.keep
            )
            inserted = staged.get(f"{name}/_arrived") if is_rewrite else new
            if old and name in changes.append:
                new = replace(old, parts={**old.parts, **new.parts})
            files[name] = replace(
                new,
                arrivals=[
                    *(old.arrivals if old else ()),
                    *(inserted.parts if inserted else ()),
                ],
                last_id=changes.last_ids.get(name, None if inserted else new.last_id),
            )
        committed = replace(
            self,
            version=self.version + 1,
            files=files,
            batches={**self.batches, **(batches or {})},
        )
        manifest = {
            "tables": {name: asdict(table) for name, table in files.items()},
            "batches": committed.batches,
            "generation": self.generation,
        }
        try:
            self.folder.publish_text(
                _get_commit_path(committed.version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise StaleSnapshotError(
                f"{self.folder.uri} has moved past version {self.version}; run the job again."
            ) from error
        return committed


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open a store's latest version, or a plain folder's tables with their declared schemas."""
    latest = _load_latest_snapshot(spark, data_dir)
    if latest.version:
        return latest
    files = {
        table.name: TableFiles(
            table.ddl,
            {get_table_path(latest.folder.uri, table.name): _ALL_ROWS_PREDICATE},
        )
        for table in STORED_TABLES + RAW_TABLES
    }
    return Snapshot(spark, latest.folder, files=files)


def open_store(
    spark: SparkSession, store_dir: str | None, seed_dir: str | None = None
) -> Snapshot:
    """Open a store's latest version for writing, or a new store if ``store_dir`` is None.

    Until its first commit, a store exposes the tables in ``seed_dir``, or is empty without a seed.
    """
    latest = _load_latest_snapshot(spark, store_dir or new_run_dir(spark, "store"))
    if latest.version or seed_dir is None:
        return latest
    seed = open_tables(spark, seed_dir)
    seed_tables = [
        name for name in seed if seed.version or seed.folder.has(f"{name}.parquet")
    ]
    return Snapshot(
        spark, latest.folder, files={name: seed.files[name] for name in seed_tables}
    )


def create_store(
    spark: SparkSession, output_dir: str | None, seed_dir: str | None = None
) -> Snapshot:
    """Open a store like :func:`open_store`, but raise ``JobError`` if it already has commits."""
    store = open_store(spark, output_dir, seed_dir)
    if store.version:
        raise JobError(f"{store.folder.uri} already holds tables; name a new folder.")
    return store


def write_tables(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Write a new plain folder, which any Parquet reader can open, and read its tables back."""

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        df.write.parquet(get_table_path(folder, name))
        return spark.read.schema(df.schema).parquet(get_table_path(folder, name))

    return dict(zip(tables, map_concurrently(spark, write_table, tables)))


def get_table_path(folder: str, table: str) -> str:
    """Return the path of a table in a plain folder."""
    return f"{folder}/{table}.parquet"


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _load_latest_snapshot(spark: SparkSession, path: str) -> Snapshot:
    folder = Folder(spark, path)
    # Versions are contiguous, so a binary search finds the latest without listing every commit.
    upper_bound = 1
    while folder.has(_get_commit_path(upper_bound)):
        upper_bound *= 2
    version = bisect_left(
        range(1, upper_bound), True, key=lambda v: not folder.has(_get_commit_path(v))
    )
    return Snapshot(spark, folder).at(version) if version else Snapshot(spark, folder)
