"""Read files of any size in place as line-aligned chunks, without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to WHOLE_FILE_BYTES are read as one chunk. Larger files are split into CHUNK_BYTES chunks.
WHOLE_FILE_BYTES = 32 * 2**20
CHUNK_BYTES = 8 * 2**20


def decode_path(uri: str) -> str:
    """Return a SQL expression that percent-decodes a path reported by a file scan."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def natural_sort_key(path: str) -> str:
    """Return a SQL expression for a path's natural sort key: ``part-9`` before ``part-10``."""
    padded = f"regexp_replace({path}, '[0-9]+', '{'0' * 20}$0')"
    return f"split(regexp_replace({padded}, '0*([0-9]{{20,}})', '$1'), '/')"


def scan_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Scan ``patterns`` recursively, skipping files whose names start with ``.`` or ``_``."""
    return spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)


def read_chunks(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read files as binary ``content``. ``chunk`` holds the ``path`` and sorts in read order."""
    files = scan_files(spark, patterns)
    is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    whole_file_exprs = ["_metadata.file_path", "0L AS start", "0L AS number", "content"]
    chunks = files.filter(is_small).selectExpr(*whole_file_exprs)
    if not files.filter(~is_small).isEmpty():
        lines = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True)
        chunks = chunks.unionByName(
            _with_fixed_splits(_pack_lines(lines.filter(~is_small)))
        )
    chunk_key = (
        f"struct({natural_sort_key('path')} AS order, path, start, number) AS chunk"
    )
    return chunks.selectExpr("*", f"{decode_path('file_path')} AS path").selectExpr(
        chunk_key, "content"
    )


def _pack_lines(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines of a text scan into chunks within each partition."""
    chunk_bytes = CHUNK_BYTES

    def pack_batches(batches):
        for batch in filter(len, batches):
            chunk_ids = np.cumsum(pc.binary_length(batch["content"])) // chunk_bytes
            file_changed = np.asarray(
                pc.not_equal(batch["file_path"][1:], batch["file_path"][:-1])
            )
            boundaries = np.flatnonzero(
                np.diff(chunk_ids) | np.diff(batch["start"]) | file_changed
            )
            offsets = np.append(0, boundaries + 1)
            chunk_lines = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["content"]
            )
            yield batch.take(offsets).set_column(
                3, "content", pc.binary_join(chunk_lines, b"")
            )

    indexed_lines = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS number",
        r"binary(concat(value, '\n')) AS content",
    )
    return indexed_lines.mapInArrow(
        pack_batches, "file_path string, start long, number long, content binary"
    )


def _with_fixed_splits(rows: DataFrame) -> DataFrame:
    """Pin a scan's input splits, since replanning with more executors could change them."""
    spark = rows.sparkSession
    planned_rdd = rows._jdf.rdd()
    return DataFrame(
        spark._jsparkSession.createDataFrame(planned_rdd, rows._jdf.schema()), spark
    )
