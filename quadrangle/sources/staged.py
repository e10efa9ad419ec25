"""Readers for staged feeds: records parsed into string columns but not yet loaded.

``<feed>_feed.parquet`` has one row per source record. ``load_seq`` is unique and increases in
load order, ``file_name`` is the source file and ``received_at`` is the arrival timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrangle.functions.file_names import file_year
from quadrangle.schema import DIRECTORY_FEED, FeedSpec, to_ddl
from quadrangle.sources.storage import StoragePath


def staged_columns(feed: FeedSpec) -> dict[str, str]:
    metadata_columns = {
        "load_seq": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
    }
    return {
        **metadata_columns,
        "unitid": "bigint",
        **dict.fromkeys(feed.cells, "string"),
    }


def read_input(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` with an explicit schema."""
    path = StoragePath(spark, data_dir) / f"{name}.parquet"
    return spark.read.schema(schema).parquet(path.pattern)


def with_file_year(df: DataFrame, feed: FeedSpec) -> DataFrame:
    return df.withColumn("year", file_year("file_name", feed))


def read_staged(spark: SparkSession, feed: FeedSpec, data_dir: str) -> DataFrame:
    """Read a feed's staged rows and add a ``year`` column derived from the source file name."""
    df = read_input(spark, data_dir, f"{feed.name}_feed", to_ddl(staged_columns(feed)))
    return with_file_year(df, feed)


def read_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged directory rows whose ``newid`` names the institution they merged into."""
    schema = "load_seq bigint, unitid bigint, newid bigint"
    return read_input(spark, data_dir, f"{DIRECTORY_FEED.name}_feed", schema).dropna()


def read_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of institutions with a removal request."""
    return read_input(spark, data_dir, "institution_removals", "unitid bigint")
