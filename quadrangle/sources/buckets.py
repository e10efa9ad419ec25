"""Store tables bucketed by ``unitid`` to avoid a shuffle when joining on that key.

Spark reads bucketing metadata only from its catalog, so a bucketed table is registered on first
use in a session as an external table whose partitions are its data folders.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.functions.cells import literal
from quadrangle.schema import to_ddl
from quadrangle.sources.storage import StoragePath


@dataclass(frozen=True)
class BucketedStorage:
    """Bucketed files under ``data``, in ``write=<id>`` or ``write=<id>/year=<year>`` partitions."""

    data: StoragePath
    count: int
    by_year: bool

    def write(self, df: DataFrame, write_id: str) -> None:
        """Write one sorted file per bucket and year into a new folder."""
        table_name = self._register(dict(df.dtypes))
        partitioned_df = df.repartition(self.count, "unitid").withColumn(
            "write", F.lit(write_id)
        )
        partitioned_df.select(
            *self.data.spark.table(table_name).columns
        ).write.insertInto(table_name)

    def read(self, folders: list[str], columns: dict[str, str]) -> DataFrame:
        table_name = self._register(columns)
        partitions = [
            [
                f"{key} = '{value}'"
                for key, value in (part.split("=") for part in folder.split("/"))
            ]
            for folder in folders
        ]
        partition_specs = " ".join(
            f"PARTITION ({', '.join(partition)})" for partition in partitions
        )
        self.data.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
        )
        partition_filter = " OR ".join(
            " AND ".join(partition) for partition in partitions
        )
        return (
            self.data.spark.table(table_name)
            .filter(partition_filter)
            .selectExpr(*columns)
        )

    def _register(self, columns: dict[str, str]) -> str:
        definition = f"""
            ({to_ddl({**dict(sorted(columns.items())), "write": "string"})}) USING parquet
            PARTITIONED BY ({"write, year" if self.by_year else "write"})
            CLUSTERED BY (unitid) SORTED BY (unitid) INTO {self.count} BUCKETS
            LOCATION {literal(self.data.qualified)}"""
        table_name = (
            f"quadrangle_{hashlib.sha256(definition.encode()).hexdigest()[:20]}"
        )
        self.data.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        return table_name
