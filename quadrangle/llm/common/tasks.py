"""Helpers for running this package's array code in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import quadrangle
from quadrangle.llm.common.arrays import chunk_by_size
from quadrangle.sources.scratch import new_folder

# Intermediate arrays take tens of times a chunk's size. Even an empty text has per-row overhead.
CHUNK_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256

_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, through the shared folder."""
    context = spark.sparkContext
    if context.applicationId in _applications_with_package:
        return
    package_dir = Path(quadrangle.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = new_folder(spark, "code") / f"quadrangle-{uuid.uuid4().hex}.zip"
    with closing(target.file_system.create(target.hadoop_path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    context.addPyFile(target.scan_path)
    _applications_with_package.add(context.applicationId)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    return chunk_by_size(
        sizes.fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, CHUNK_BYTES
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def with_computed_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns with the same names.

    ``compute`` receives a chunk of each input as an Arrow array, split by the size of the first
    input, and returns one array or list per new column. The other columns never leave the JVM.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_slices(columns[0]):
                results = compute(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(*pair) for pair in zip(results, (f.type for f in fields))
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in explode() so that a filter on a new column cannot evaluate it a second time.
    struct_col = f"computed_{uuid.uuid4().hex}"
    result_df = df.withColumn(struct_col, F.explode(F.array(compute_columns(*inputs))))
    return (
        result_df.drop(*result_type.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
