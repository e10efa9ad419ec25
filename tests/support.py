"""Helpers for building small test datasets and comparing job output with expected results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quadrangle import sql
from quadrangle.schema import DIRECTORY_FEED, FEEDS, MONEY, TABLES, FeedSpec
from quadrangle.sources.rejects import rejects_table
from quadrangle.sources.warehouse import Warehouse

ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "string": pa.string(),
    MONEY: pa.decimal128(10, 2),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
FIRST_ARRIVAL = datetime(2026, 1, 1)


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def _schemas() -> dict[str, pa.Schema]:
    schemas = {
        t.name: [(c.name, ARROW_TYPES[c.data_type]) for c in t.columns] for t in TABLES
    }
    lineage_fields = [("load_seq", pa.int64()), ("file_name", pa.string())]
    for feed in FEEDS:
        schemas[f"{feed.name}_csv"] = [*lineage_fields, ("raw", pa.binary())]
        schemas[f"{feed.name}_feed"] = [
            *lineage_fields,
            ("received_at", pa.timestamp("us")),
            ("unitid", pa.int64()),
            *((name, pa.string()) for name in feed.cells),
            *([("newid", pa.int64())] if feed is DIRECTORY_FEED else []),
        ]
    schemas["institution_removals"] = [("unitid", pa.int64())]
    return {name: pa.schema(fields) for name, fields in schemas.items()}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a test dataset as Parquet. Omitted tables are empty, and omitted columns are null.

    Warehouse tables are keyed by subject, such as ``financial``. For feed rows, ``load_seq`` and
    ``received_at`` default to values that increase in list order.
    """
    names_by_subject = {spec.subject: spec.name for spec in TABLES}
    rows_by_table = {
        names_by_subject.get(name, name): rows for name, rows in tables.items()
    }
    schemas = _schemas()
    assert set(rows_by_table) <= set(schemas)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        rows = []
        for index, row in enumerate(rows_by_table.get(name, [])):
            assert set(row) <= set(schema.names), row
            received_at = FIRST_ARRIVAL + timedelta(hours=index)
            decimal_values = {
                column: Decimal(str(value))
                for column, value in row.items()
                if value is not None and pa.types.is_decimal(schema.field(column).type)
            }
            rows.append(
                {
                    "load_seq": 10 * index + 1,
                    "received_at": received_at,
                    **row,
                    **decimal_values,
                }
            )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def directory_file(year: int, sender: str = "a") -> str:
    return f"inbox/{sender}/hd{year}.csv"


def scorecard_file(year: int, sender: str = "a") -> str:
    return f"inbox/{sender}/MERGED{year - 1}_{year % 100:02d}_PP.csv"


def csv_records(
    feed: FeedSpec,
    rows: list[dict | str],
    header: list[str] | None = None,
    end: str = "\n",
) -> list[bytes]:
    """Encode a header and rows as CSV. Rows are dicts keyed by lowercase column name, or raw text."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    header = header or feed.headers
    lines = [",".join(map(format_field, header))] + [
        (
            row
            if isinstance(row, str)
            else ",".join(format_field(row.get(name.lower())) for name in header)
        )
        for row in rows
    ]
    return [(line + end).encode(feed.encoding) for line in lines]


def write_csv(path: Path, feed: FeedSpec, rows: list[dict | str], **csv_options) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(csv_records(feed, rows, **csv_options)))
    return str(path)


def to_archive_rows(file_name: str, records: list[bytes]) -> list[dict]:
    return [{"file_name": file_name, "raw": record} for record in records]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats rounded and last, so floating-point error cannot reorder rows."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(pa.table(list(zip(*rows)), column_names), schema)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row) for row in (rows.selectExpr(*columns) if columns else rows).collect()
    ]


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, Counter]:
    """Collect the five warehouse tables and the rejects table, excluding ``rejected_at``."""
    tables = {spec.name: warehouse.read(spec) for spec in TABLES}
    tables["rejects"] = rejects_table(warehouse).read().drop("rejected_at")
    return {name: Counter(values(rows)) for name, rows in tables.items()}


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, with a tolerance for doubles since they depend on summation order."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in _schemas():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same schema and rows as the named query run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql.load_statement(query_name))
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), result_df.dtypes
    assert_same_rows(values(result_df), expected.fetchall(), ordered)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
