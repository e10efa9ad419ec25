"""Read input CSV files of any size and column order.

Spark's CSV source has three limitations here: it reads a multiline file in a single task, it maps
columns by position across files, and it does not expose a row's position in its file. Files are
therefore read as line-aligned chunks, in two passes:

1. The first pass counts each chunk's records for both possible start states: inside and outside a
   quoted field. A window over these counts resolves the actual state, the number of preceding
   records and the file's header.
2. The second pass splits each chunk into numbered records and selects their fields by header name.
   Only records that span a chunk boundary are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle.functions import csv_text
from quadrangle.functions.cells import sql_string_array
from quadrangle.functions.file_names import file_year
from quadrangle.schema import FEEDS, FeedSpec
from quadrangle.sources.chunks import read_chunks
from quadrangle.sources.scratch import Scratch
from quadrangle.sources.staged import with_file_year
from quadrangle.sources.storage import StoragePath

log = logging.getLogger(__name__)

OVERLONG = "record:overlong"
ROWS_PER_FILE = 2**40
FILE_COLUMNS = "file_no bigint, file_name string, location string, feed string"

# Decodes any byte sequence and yields the same records and header names as the feeds' encodings.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"
# Broadcast the chunk index up to this many chunks. Above that, fall back to a shuffle join.
MAX_BROADCAST_CHUNKS = 250_000
MAX_NAMED_FILES = 1_000


@dataclass(frozen=True)
class Delivery:
    """An input file. The year is parsed from ``name`` and the data is read from ``path``.

    The path is either the file itself or a folder of numbered parts split on line boundaries.
    """

    name: str
    path: str


@dataclass(frozen=True)
class FileList:
    """A manifest of input files located at or under ``roots``.

    ``entries`` has the ``FILE_COLUMNS`` schema: load order position, name and full path (as in
    ``Delivery``), and feed name. If ``feeds_known`` is false, null feeds are inferred from headers.
    """

    roots: list[str]
    entries: DataFrame
    feeds_known: bool = True

    @classmethod
    def of(
        cls, spark: SparkSession, feed: FeedSpec, paths: Iterable[str | Delivery]
    ) -> FileList:
        deliveries = [
            p if isinstance(p, Delivery) else Delivery(str(p), str(p)) for p in paths
        ]
        locations = [StoragePath(spark, delivery.path) for delivery in deliveries]
        entries = {
            "file_no": range(len(deliveries)),
            "file_name": [delivery.name for delivery in deliveries],
            "location": [location.qualified for location in locations],
            "feed": [feed.name] * len(deliveries),
        }
        roots = sorted({location.pattern for location in locations})
        return cls(roots, spark.createDataFrame(pa.table(entries), FILE_COLUMNS))


@dataclass(frozen=True)
class RejectedFile:
    """A file rejected with status ``no_year``, ``missing_columns`` or ``unclosed_quote``."""

    file_name: str
    status: str
    missing_columns: str | None


@dataclass(frozen=True)
class FeedFiles:
    """The result of reading a feed: data records from accepted files, plus the rejected files.

    ``rows`` has ``load_seq`` (row order within this read only), ``file_name``, ``row_no``,
    ``year``, ``unitid`` and the feed's attribute columns as strings, and ``defect``, which flags
    records with more fields than the header. ``refused`` holds the first ``MAX_NAMED_FILES`` rows
    of ``refusals``.
    """

    rows: DataFrame
    refusals: DataFrame
    refused: list[RejectedFile]


class FileIndex:
    """The first-pass chunk index. DataFrames read through it are valid while ``scratch`` exists."""

    def __init__(self, files: FileList, scratch: Scratch):
        self._chunks = read_chunks(files.entries.sparkSession, files.roots)
        # Skip the inside-quotes case for chunks that seem to start with a header; retry if wrong.
        for is_header_expr in (
            "contains(substring_index(text, '\\n', 1), 'UNITID')",
            "false",
        ):
            summaries = _summarize_chunks(self._chunks, is_header_expr)
            index = scratch.store(_resolve_chunk_offsets(summaries, files.entries))
            split_checks = (
                "any(inside)",
                "any(inside AND before = 1)",
                "any(inside AND is_opening)",
            )
            count, has_split_record, has_split_header, needs_retry = index.selectExpr(
                "count(*)", *split_checks
            ).first()
            if not needs_retry:
                break
        self._count = count
        self._is_cut = has_split_record
        self._index = (
            scratch.store(self._with_whole_headers(index))
            if has_split_header
            else index
        )
        if not files.feeds_known:
            self._index = self._index.withColumn(
                "feed", F.coalesce("feed", _infer_feed())
            )

    def read(self, feed: FeedSpec, optional: Sequence[str] = ()) -> FeedFiles:
        """Read one feed's files. The ``optional`` columns are null for files that lack them."""
        index = with_file_status(self._of_feed(feed), feed).withColumn(
            "status", F.expr("IF(status = 'ok' AND unclosed, 'unclosed_quote', status)")
        )
        invalid_df = index.filter("status != 'ok' AND lines_before IS NULL").orderBy(
            "file_no"
        )
        rejected_df = invalid_df.select("file_name", "status", "missing_columns")
        rejected_files = [
            RejectedFile(*row) for row in rejected_df.take(MAX_NAMED_FILES)
        ]
        for file in rejected_files:
            log.warning(
                "refused %s: %s %s",
                file.file_name,
                file.status,
                file.missing_columns or "",
            )

        headers = [*feed.headers, *optional]
        column_indices = f"transform({sql_string_array(headers)}, name -> int(array_position(header, name) - 1))"
        file_expr = f"struct(file_no, file_name, year, size(header) AS width, {column_indices} AS places)"
        records = self._records(index.filter("status = 'ok'"), file_expr, feed.encoding)
        return FeedFiles(
            _map_cells_to_columns(records.filter("row_no >= 0"), headers),
            rejected_df,
            rejected_files,
        )

    def raw_records(self, feed: FeedSpec) -> DataFrame:
        """Return a feed's records as bytes, including headers, blank lines and rejected files."""
        file_expr = "struct(file_no, file_name)"
        return self._records(
            self._of_feed(feed), file_expr, BYTE_PRESERVING_ENCODING, with_blanks=True
        ).selectExpr(
            f"file.file_no * {ROWS_PER_FILE} + position AS load_seq",
            "file.file_name",
            rf"encode(IF(endswith(record, '\n'), record, record || '\n'), '{BYTE_PRESERVING_ENCODING}') AS raw",
        )

    def _of_feed(self, feed: FeedSpec) -> DataFrame:
        return self._index.filter(f"feed = '{feed.name}'")

    def _with_whole_headers(self, index: DataFrame) -> DataFrame:
        """Re-read the headers to handle the rare case of a header spanning multiple chunks."""
        header_chunks = index.filter("before = 0 OR inside AND before = 1")
        records = self._records(
            header_chunks, "struct(file_no, location)", BYTE_PRESERVING_ENCODING
        )
        names_expr = f"{csv_text.header_names('record')} AS whole"
        headers = records.filter("row_no = -1").selectExpr("file.*", names_expr)
        header = F.when(F.col("header").isNotNull(), F.col("whole"))
        joined_df = index.join(headers, ["file_no", "location"], "left")
        return joined_df.withColumn("header", header).drop("whole")

    def _records(
        self, index: DataFrame, file: str, encoding: str, with_blanks: bool = False
    ) -> DataFrame:
        """Split the chunks in ``index`` into records with ``file`` and an ascending ``position``.

        When blank records are excluded, ``row_no`` numbers the records from -1 (the header).
        """
        index_columns = (
            "inside",
            "ends_inside",
            "before",
            "begun",
            "ifnull(lines_before, 0) AS lines",
        )
        split_expr = csv_text.split_records(
            csv_text.decode("content", encoding), "inside", with_blanks
        )

        def explode_chunks(index_subset: DataFrame) -> DataFrame:
            offsets = index_subset.selectExpr(
                "chunk", *index_columns, f"{file} AS file"
            )
            offsets = (
                F.broadcast(offsets) if self._count <= MAX_BROADCAST_CHUNKS else offsets
            )
            return (
                self._chunks.join(offsets, "chunk")
                .selectExpr(
                    *offsets.columns, f"posexplode({split_expr}) AS (place, record)"
                )
                .selectExpr(
                    "*",
                    f"ends_inside AND {csv_text.is_unfinished('record')} AS goes_on",
                )
                .selectExpr(
                    "file",
                    "before + IF(goes_on, begun - 1, place - int(inside)) - 1 AS row_no",
                    "lines + place AS position",
                    "IF(inside AND place = 0, substring(record, 2), record) AS record",
                    "inside AND place = 0 OR goes_on AS fragment",
                )
            )

        if not self._is_cut:
            return explode_chunks(index)
        reassembled_df = _reassemble_records(
            explode_chunks(index.filter("inside OR ends_inside")).filter("fragment")
        )
        return (
            explode_chunks(index)
            .filter("NOT fragment")
            .drop("fragment")
            .unionByName(reassembled_df)
        )


def read_feed(
    spark: SparkSession,
    feed: FeedSpec,
    paths: Iterable[str | Delivery] | FileList,
    scratch: Scratch,
) -> FeedFiles:
    """Read a feed's files in the given load order. The result is valid while ``scratch`` exists."""
    files = paths if isinstance(paths, FileList) else FileList.of(spark, feed, paths)
    return FileIndex(files, scratch).read(feed)


def _missing_columns_sql(feed: FeedSpec) -> str:
    return f"array_except({sql_string_array(sorted(feed.headers))}, coalesce(header, array()))"


def with_file_status(files: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add ``year``, ``missing_columns`` and ``status`` based on ``file_name`` and ``header``."""
    missing_expr = f"nullif(array_join({_missing_columns_sql(feed)}, ','), '')"
    status_expr = "IF(year IS NULL, 'no_year', IF(missing_columns IS NULL, 'ok', 'missing_columns'))"
    df = with_file_year(files, feed).selectExpr(
        "*", f"{missing_expr} AS missing_columns"
    )
    return df.selectExpr("*", f"{status_expr} AS status")


def _infer_feed() -> Column:
    """Infer the feed by best header match, breaking ties by whether the file name yields a year."""
    candidates = (
        F.struct(
            F.expr(
                f"size({_missing_columns_sql(feed)}) / {len(feed.headers)} AS absent"
            ),
            file_year("file_name", feed).isNull().alias("undated"),
            F.lit(feed.name).alias("name"),
        )
        for feed in FEEDS
    )
    return F.least(*candidates)["name"]


def _summarize_chunks(chunks: DataFrame, is_header_expr: str) -> DataFrame:
    """Count the records starting in each chunk and find its final quote state, per start state."""
    decoded_df = chunks.selectExpr(
        "chunk", f"{csv_text.decode('content', BYTE_PRESERVING_ENCODING)} AS text"
    )
    split_df = decoded_df.selectExpr("*", f"{is_header_expr} AS is_opening").selectExpr(
        "chunk",
        "is_opening",
        r"octet_length(text) - octet_length(replace(text, '\n')) + 1 AS lines",
        r"startswith(text, '\n') OR startswith(text, '\r\n') AS starts_blank",
        f"{csv_text.split_records('text', 'false')} AS outside",
        f"IF(is_opening, array(), {csv_text.split_records('text', 'true')}) AS inside",
    )
    summary_exprs = []
    for state, continued_records in (("outside", 0), ("inside", 1)):
        ends_in_quotes = csv_text.is_unfinished(f"try_element_at({state}, -1)")
        summary_exprs.append(f"size({state}) - {continued_records} AS begun_if_{state}")
        summary_exprs.append(f"coalesce({ends_in_quotes}, false) AS open_if_{state}")
    first_record = (
        "IF(chunk.start > 0 OR starts_blank, NULL, get(outside, 0)) AS first_record"
    )
    return split_df.selectExpr(
        "chunk", "is_opening", "lines", first_record, *summary_exprs
    )


def path_and_parent(path: str) -> Column:
    """Return a file's candidate locations: its own path and, for part files, its parent folder."""
    return F.array(path, F.regexp_replace(path, "/[^/]*$", ""))


def _resolve_chunk_offsets(summaries: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each chunk's file, ``header``, quote state (``inside``) and record offset (``before``).

    A chunk preserves the quote state, toggles it or resets it to a fixed value. Its start state is
    therefore the most recent reset value, toggled once for every toggling chunk since.
    """
    chunk_locations = summaries.withColumn(
        "location", F.explode(path_and_parent("chunk.path"))
    )
    window_prefix = "PARTITION BY file_no, location ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND"
    over_preceding = f"OVER ({window_prefix} 1 PRECEDING)"
    over_file = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    toggle_count = f"count_if(open_if_outside AND NOT open_if_inside) {over_preceding}"
    reset_state = (
        "IF(open_if_outside = open_if_inside, open_if_outside != flipped, NULL)"
    )
    return (
        files.join(chunk_locations, "location", "left")
        .selectExpr("*", f"{toggle_count} % 2 = 1 AS flipped")
        .selectExpr(
            "*",
            f"coalesce(last({reset_state}, true) {over_preceding}, false) != flipped AS inside",
        )
        .selectExpr(
            "*",
            "IF(inside, open_if_inside, open_if_outside) AS ends_inside",
            "IF(inside, begun_if_inside, begun_if_outside) AS begun",
        )
        .selectExpr(
            *(*files.columns, "chunk", "is_opening", "inside", "ends_inside", "begun"),
            f"ifnull(sum(begun) {over_preceding}, 0) AS before",
            f"sum(lines) {over_preceding} AS lines_before",
            f"last(ends_inside) {over_file} AS unclosed",
            f"first(first_record) {over_file} AS header",
        )
        .withColumn("header", F.expr(csv_text.header_names("header")))
    )


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments of each record that spans multiple chunks."""
    record_expr = "array_join(sort_array(collect_list(struct(position, record))).record, '') AS record"
    position = F.min("position").alias("position")
    return fragments.groupBy("file", "row_no").agg(position, F.expr(record_expr))


def _map_cells_to_columns(records: DataFrame, headers: list[str]) -> DataFrame:
    # Use a single transform: forty expressions would generate a method too large to run fast.
    cells_expr = (
        f"transform(file.places, place -> {csv_text.unquote('get(cells, place)')})"
    )
    return (
        records.selectExpr(
            "file", "row_no", f"{csv_text.without_line_end('record')} AS record"
        )
        .selectExpr("file", "row_no", f"{csv_text.split_cells('record')} AS cells")
        .selectExpr(
            "file",
            "row_no",
            "size(cells) > file.width AS overlong",
            f"{cells_expr} AS cells",
        )
        .selectExpr(
            f"file.file_no * {ROWS_PER_FILE} + row_no AS load_seq",
            "file.file_name",
            "row_no",
            "file.year",
            f"IF(overlong, '{OVERLONG}', NULL) AS defect",
            *(
                f"get(cells, {index}) AS {name.lower()}"
                for index, name in enumerate(headers)
            ),
        )
    )
