"""A warehouse: the five core tables and any job-specific auxiliary tables under one folder."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.merge import ORDER_COLUMNS, upsert
from quadrangle.schema import DIRECTORY, FEEDS, TABLES, FeedSpec, TableSpec, to_ddl
from quadrangle.session import run_concurrently
from quadrangle.sources.load_order import LoadOrder
from quadrangle.sources.scratch import new_folder
from quadrangle.sources.storage import StoragePath
from quadrangle.sources.table import MergeSpec, Table, Version


class Warehouse:
    """The tables stored under ``location``."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self.path = StoragePath(spark, location)

    @property
    def location(self) -> str:
        return self.path.uri

    def table(self, spec: TableSpec) -> Table:
        """Return a core table. Merges upsert by key, keeping the latest row in load order."""
        upsert_spec = MergeSpec(
            partial(upsert, key=spec.key, in_sequence=True), ORDER_COLUMNS
        )
        return Table(self.path / spec.name, spec.by_year, upsert_spec)

    def load_order(self, feed: FeedSpec) -> LoadOrder:
        return LoadOrder(self.path / "load_order" / feed.name)

    def side_table(
        self, name: str, by_year: bool = False, merge: MergeSpec = MergeSpec()
    ) -> Table:
        """Return a job-specific auxiliary table, such as rejected rows or a published report."""
        return Table(self.path / name, by_year, merge)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a core table with its declared schema.

        Falls back to the Parquet export, ``<table name>.parquet``, if the table does not exist.
        """
        table = self.table(spec)
        if table.exists():
            return table.read()
        return self.spark.read.schema(to_ddl(spec.types)).parquet(
            self._export(spec).pattern
        )

    def require(self, *specs: TableSpec) -> None:
        """Fail fast if any of the given tables does not exist."""
        missing = [spec.name for spec in specs if not self.table(spec).exists()]
        if missing:
            raise FileNotFoundError(
                f"{self.location} lacks {', '.join(missing)}; create it first"
            )

    def create(self, replace: bool = False, buckets: int | None = None) -> None:
        """Create the five core tables with no rows. Fail if any exists, unless ``replace`` is set.

        Set ``buckets`` if the directory table will be too large to broadcast. Bucketing adds one
        shuffle to each load but avoids shuffling those rows in reports. Replaced tables keep their
        bucket count unless a new one is given; 0 disables bucketing.
        """
        existing = [spec.name for spec in TABLES if self.table(spec).exists()]
        if existing and not replace:
            raise FileExistsError(
                f"{self.location} already holds {', '.join(existing)}"
            )
        if buckets is None and DIRECTORY.name in existing:
            buckets = self.table(DIRECTORY).version().buckets
        for spec in reversed(TABLES):
            self.table(spec).create(
                _build_initial_version(spec, buckets=buckets or None)
            )

    def clone(self, *specs: TableSpec) -> Warehouse:
        """Clone the given tables (default: all five) to a new path in the cluster's shared folder.

        The clone is copy-on-write: no row is copied until a load changes its year, and the source
        tables are never modified. Clones are used for dry runs.
        """
        target = Warehouse(self.spark, new_folder(self.spark, "warehouse"))

        def clone_table(spec: TableSpec) -> None:
            source_ref = {"source": self._export(spec).uri}
            if current := self.table(spec).version():
                source_ref = {
                    "source": self.table(spec).path.uri,
                    "source_version": current.number,
                }
            target.table(spec).create(_build_initial_version(spec, **source_ref))

        run_concurrently(
            self.spark, [partial(clone_table, spec) for spec in specs or TABLES]
        )
        for feed in FEEDS:
            if (position := self.load_order(feed).latest()).load_no:
                target.load_order(feed).enter(position)
        return target

    def _export(self, spec: TableSpec) -> StoragePath:
        return self.path / f"{spec.name}.parquet"


def _build_initial_version(spec: TableSpec, **storage_options) -> Version:
    """Build a table's first version, with its key and constraints as informational metadata."""
    columns = [
        {attr: value for attr, value in asdict(c).items() if value}
        for c in spec.columns
    ]
    constraints = {"key": spec.key, "parent": spec.parent, "columns": columns}
    return Version(spec.types, spec.by_year, constraints=constraints, **storage_options)


def read_table(spark: SparkSession, spec: TableSpec, location: str) -> DataFrame:
    """Read a core table from a warehouse or a folder of Parquet exports."""
    return Warehouse(spark, location).read(spec)


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` under ``output_dir`` with ``df`` and read it back.

    ``output_dir`` defaults to a new path in the cluster's shared folder.
    """
    table = output_folder(df.sparkSession, output_dir).side_table(name)
    table.overwrite(df)
    return table.read()


def output_folder(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return a job's output warehouse, at ``output_dir`` or a new path in the shared folder."""
    return Warehouse(spark, output_dir or new_folder(spark, "output"))


def target_warehouse(
    spark: SparkSession, data_dir: str, location: str | None, *specs: TableSpec
) -> Warehouse:
    """Return the warehouse to modify: the one at ``location``, or else a clone of ``data_dir``."""
    return (
        Warehouse(spark, location)
        if location
        else Warehouse(spark, data_dir).clone(*specs)
    )
