"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is durable, and cannot read
from the path it replaces. Instead, every change is written to a new folder and committed with a
small JSON manifest that lists the table's data folders::

    institution_financial/
        data/write=3f2a/year=2021/part-....parquet
        data/write=9c41/year=2022/part-....parquet
        versions/000000007.json

Readers see the previous version until the manifest is committed, and a DataFrame read before a
commit stays valid until its version is expired. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.operators.sizing import estimated_bytes
from quadrangle.schema import to_ddl
from quadrangle.sources.buckets import BucketedStorage
from quadrangle.sources.storage import StoragePath

# Patches are compacted into the base data once they exceed both this fraction of it and this size.
MAX_PATCH_FRACTION = 0.25
MIN_FOLDED_BYTES = 16 * 2**20


class MergeSpec(NamedTuple):
    """A ``combine`` function that applies patches to base rows, and its ``hidden`` columns."""

    combine: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName
    hidden: Mapping[str, str] = {}


class Step(NamedTuple):
    """A numbered unit of work in a job, such as an incremental load or a streaming micro-batch.

    A write commits its step together with its data, so a restarted job can skip completed steps.
    """

    job: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest of one table snapshot.

    ``source`` is the Parquet dataset, or the table at ``source_version``, that this table was
    cloned from. It is read-only and still supplies every year except ``replaced_years``.
    ``patches`` maps each patch folder to the number of merges it contains.
    """

    columns: dict[str, str]
    by_year: bool = False
    buckets: int | None = None
    constraints: dict = field(default_factory=dict)
    source: str | None = None
    source_version: int | None = None
    replaced_years: list[int] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    patches: dict[str, int] = field(default_factory=dict)
    compacted: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    number: int = 0


class Table:
    """A versioned table at ``path``. If missing, the first write creates it and sets its schema."""

    def __init__(
        self, path: StoragePath, by_year: bool = False, merge: MergeSpec = MergeSpec()
    ):
        self.path = path
        self._merge = merge
        self._by_year = by_year
        self._data = path / "data"
        self._versions = path / "versions"

    def exists(self) -> bool:
        return self._versions.last("*.json") is not None

    def version(self) -> Version | None:
        latest_manifest = self._versions.last("*.json")
        return Version(**latest_manifest.read_json()) if latest_manifest else None

    def has_done(self, step: Step | None) -> bool:
        """Return whether ``step``, or a later step of the same job, has been committed."""
        version = self.version() if step else None
        return version is not None and version.progress.get(step.job, -1) >= step.number

    def read(self, **extra_columns: str) -> DataFrame:
        """Read the latest version. ``extra_columns`` (name=type) are null in files without them."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._rows(version, version.columns | extra_columns)

    def create(self, initial_version: Version) -> None:
        """Create or reset the table: empty, or a copy-on-write clone if given a source."""
        previous = self.version()
        self._commit(
            replace(initial_version, number=previous.number if previous else 0)
        )

    def create_if_absent(self, columns: dict[str, str]) -> None:
        if not self.exists():
            self.create(Version(columns, self._by_year))

    def overwrite(self, rows: DataFrame, step: Step | None = None) -> None:
        """Replace all rows."""
        version, new_folders = self._write(rows)
        self._commit(_with_all_replaced(version, new_folders), step)

    def overwrite_years(
        self, rows: DataFrame, years: Collection[int], step: Step | None = None
    ) -> None:
        """Overwrite the partitions for ``years`` with ``rows``, leaving the others untouched."""
        version, new_folders = self._write(rows)
        if not all(_year(folder) in years for folder in new_folders):
            raise ValueError(
                f"rows for {self.path} lie outside the years {sorted(years)}"
            )
        self._commit(_with_years_replaced(version, years, new_folders), step)

    def merge(self, rows: DataFrame, step: Step | None = None) -> None:
        """Merge ``rows`` into the table at a cost that scales with their size, not the table's.

        The rows are written as a merge-on-read patch. Patches with equal merge counts are combined
        to keep their number low, and all are compacted into the base data once they grow large.
        """
        version = self.version()
        if version is None:
            return self.overwrite(rows, step)
        columns = {**version.columns, **self._merge.hidden}
        base_df = self._unpatched_rows(version, columns)
        rows = rows.selectExpr(*columns)
        pending_df = rows.unionByName(
            self._folder_rows(version, list(version.patches), columns)
        )
        max_patch_bytes = max(
            MIN_FOLDED_BYTES, MAX_PATCH_FRACTION * estimated_bytes(base_df)
        )
        if estimated_bytes(pending_df) > max_patch_bytes:
            return self.overwrite(self._merge.combine(base_df, pending_df), step)

        merges = 1
        while merges in version.patches.values():
            merges *= 2
        retained = {
            folder: count for folder, count in version.patches.items() if count > merges
        }
        rewrite_df = self._folder_rows(
            version, sorted(version.patches.keys() - retained), columns
        )
        _, new_folders = self._write(rows.unionByName(rewrite_df))
        self._commit(
            replace(version, patches=retained | dict.fromkeys(new_folders, merges)),
            step,
        )

    def append(self, rows: DataFrame, step: Step | None = None) -> None:
        version, new_folders = self._write(rows)
        self._commit(replace(version, folders=version.folders + new_folders), step)

    def append_new(
        self, rows: DataFrame, key: list[str], step: Step | None = None
    ) -> None:
        """Append only the rows whose ``key`` is not in the table, making reruns idempotent."""
        if self.exists():
            rows = rows.join(self.read().select(*key), key, "left_anti")
        self.append(rows, step)

    def record(self, step: Step | None) -> None:
        """Mark ``step`` as completed without writing any data."""
        if step:
            self._commit(self.version(), step)

    def compact(self) -> None:
        """Apply patches and rewrite data changed since the last compaction as a few large files."""
        version = self.version()
        changed_folders = {*version.folders, *version.patches}.difference(
            version.compacted
        )
        if not changed_folders and not version.source:
            return
        df = self.read(**self._merge.hidden)
        if version.by_year and not version.source:
            years = sorted(set(map(_year, changed_folders)))
            _, new_folders = self._write(
                df.filter(df.year.isin(years)).hint("rebalance", "year")
            )
            version = _with_years_replaced(version, years, new_folders)
        else:
            _, new_folders = self._write(
                df.hint("rebalance", *(["year"] if version.by_year else []))
            )
            version = _with_all_replaced(version, new_folders)
        self._commit(replace(version, compacted=version.folders))

    def unused_folders(self, retain: int = 0) -> list[str]:
        """List data folders not referenced by the latest version or the ``retain`` before it."""
        if retain < 0:
            raise ValueError("cannot retain a negative number of states")
        manifests = [
            self._versions / name for name in self._versions.names()[-retain - 1 :]
        ]
        versions = [Version(**manifest.read_json()) for manifest in manifests]
        referenced = {folder for v in versions for folder in (*v.folders, *v.patches)}
        candidates = []
        for write_folder in self._data.names():
            in_use = any(
                folder.partition("/")[0] == write_folder for folder in referenced
            )
            candidates += (
                self._parts(write_folder, versions[-1]) if in_use else [write_folder]
            )
        return [
            (self._data / folder).uri
            for folder in candidates
            if folder not in referenced
        ]

    def expire(self, retain: int = 0) -> list[str]:
        """Expire old versions and unreferenced data, keeping ``retain`` previous versions.

        Paths written by this run are deleted. Paths from earlier runs are returned for their owner
        to clean up.
        """
        manifests = [
            (self._versions / name).uri
            for name in self._versions.names()[: -retain - 1]
        ]
        expired = [*manifests, *self.unused_folders(retain)]
        return [
            path
            for path in expired
            if not StoragePath(self.path.spark, path).remove_if_own()
        ]

    def rows_on_storage(self) -> DataFrame:
        """Return the ``year`` and ``file`` of every row in all data files, referenced or not."""
        if not self._data.names():
            return empty_dataframe(
                self.path.spark, {"year": "smallint", "file": "string"}
            )
        reader = self.path.spark.read.schema("year smallint").option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(self._data.pattern).selectExpr(
            "year", "_metadata.file_path AS file"
        )
        year_from_path = (
            "try_cast(regexp_extract(file, '/year=([0-9]+)/[^/]*$') AS smallint)"
        )
        return df.selectExpr(f"coalesce(year, {year_from_path}) AS year", "file")

    def _rows(self, version: Version, columns: dict[str, str]) -> DataFrame:
        if not version.patches:
            return self._unpatched_rows(version, columns)
        read_columns = {**version.columns, **self._merge.hidden, **columns}
        patches_df = self._folder_rows(version, list(version.patches), read_columns)
        merged_df = self._merge.combine(
            self._unpatched_rows(version, read_columns), patches_df
        )
        return merged_df.selectExpr(*columns)

    def _unpatched_rows(self, version: Version, columns: dict[str, str]) -> DataFrame:
        if not version.source:
            return self._folder_rows(version, version.folders, columns)
        df = self._source_rows(version, columns)
        replaced_years = version.replaced_years
        df = df.filter(~F.col("year").isin(replaced_years)) if replaced_years else df
        if not version.folders:
            return df
        return df.unionByName(self._folder_rows(version, version.folders, columns))

    def _folder_rows(
        self, version: Version, folders: list[str], columns: dict
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.path.spark, columns)
        if version.buckets:
            return self._buckets(version).read(folders, columns)
        reader = self.path.spark.read.schema(to_ddl(columns)).option(
            "basePath", self._data.uri
        )
        df = reader.parquet(*((self._data / folder).pattern for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in columns))

    def _source_rows(self, version: Version, columns: dict[str, str]) -> DataFrame:
        source = Table(StoragePath(self.path.spark, version.source), merge=self._merge)
        if version.source_version is None:
            return self.path.spark.read.schema(to_ddl(columns)).parquet(
                source.path.pattern
            )
        return source._rows(
            Version(**source._file(version.source_version).read_json()), columns
        )

    def _file(self, number: int) -> StoragePath:
        return self._versions / f"{number:09d}.json"

    def _write(self, rows: DataFrame) -> tuple[Version, list[str]]:
        columns = {
            name: dtype for name, dtype in rows.dtypes if name not in self._merge.hidden
        }
        version = self.version() or Version(columns, self._by_year)
        write_id = str(uuid.uuid4())
        folder = (self._data / f"write={write_id}").claim().name
        if version.buckets:
            self._buckets(version).write(rows, write_id)
        else:
            writer = rows.write.partitionBy("year") if version.by_year else rows.write
            writer.parquet((self._data / folder).uri)
        return version, self._parts(folder, version)

    def _buckets(self, version: Version) -> BucketedStorage:
        return BucketedStorage(self._data, version.buckets, version.by_year)

    def _parts(self, folder: str, version: Version) -> list[str]:
        if not version.by_year:
            return [folder]
        return [f"{folder}/{partition}" for partition in (self._data / folder).names()]

    def _commit(self, version: Version, step: Step | None = None) -> None:
        progress = (
            {**version.progress, step.job: step.number} if step else version.progress
        )
        version = replace(version, progress=progress, number=version.number + 1)
        self._file(version.number).write_json(asdict(version))
        self._file(version.number).claim()


def _year(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _with_all_replaced(version: Version, new_folders: list[str]) -> Version:
    return replace(
        version, source=None, replaced_years=[], folders=new_folders, patches={}
    )


def _with_years_replaced(
    version: Version, years: Collection[int], new_folders: list[str]
) -> Version:
    return replace(
        version,
        replaced_years=(
            sorted({*version.replaced_years, *years}) if version.source else []
        ),
        folders=[folder for folder in version.folders if _year(folder) not in years]
        + new_folders,
        patches={
            folder: n
            for folder, n in version.patches.items()
            if _year(folder) not in years
        },
    )


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize and prune from any plan."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
