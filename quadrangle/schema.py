"""Schema definitions for the five warehouse tables and the two feeds that populate them.

These specs drive the rest of the pipeline: column types, validation rules, upsert keys and the
headers required in input files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(10,2)"

# Valid ranges (inclusive) for years, Carnegie classes, rates and test scores.
YEARS = (1980, 2100)
CARNEGIE_CLASSES = (0, 33)
RATE = (0, 1)
SAT_SECTION = (200, 800)
SAT_TOTAL = (200, 2400)
ACT_SCORE = (1, 36)

# Strings that are parsed as null.
MISSING_MARKERS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Ownership codes mapped to their report labels.
OWNERSHIP = {1: "Public", 2: "Private / Nonprofit", 3: "Proprietary"}

# Column suffixes for completion rates by student group.
STUDENT_GROUPS = (
    "white",
    "black",
    "hisp",
    "asian",
    "aian",
    "nhpi",
    "2mor",
    "nra",
    "unkn",
)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its validation rules. Nulls pass every rule except ``required``.

    ``codes`` configures cleaning rather than validation: integers in that range are stored as
    strings, and any other value becomes null.
    """

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    allowed: tuple[int, ...] | None = None
    codes: tuple[int, int] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``subject`` is its short name and ``parent`` its foreign key target."""

    name: str
    subject: str
    key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]
    parent: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def cells(self) -> list[str]:
        """The attribute column names: all columns except ``unitid`` and ``year``."""
        return [name for name in self.names if name not in ("unitid", "year")]

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.data_type for column in self.columns}

    @property
    def by_year(self) -> bool:
        """Whether the key includes ``year``, in which case the table is partitioned by year."""
        return "year" in self.key


@dataclass(frozen=True)
class FeedSpec:
    """A feed of yearly files and its target tables.

    A file's year is the four digits that start ``year_from_end`` characters before the end of its
    name, plus ``year_offset``.
    """

    name: str
    encoding: str
    year_from_end: int
    year_offset: int
    tables: tuple[TableSpec, ...]
    missing_markers: tuple[str, ...] = MISSING_MARKERS

    @property
    def cells(self) -> list[str]:
        return [name for table in self.tables for name in table.cells]

    @property
    def headers(self) -> list[str]:
        """The header names required in an input file."""
        return [name.upper() for name in ("unitid", *self.cells)]

    @property
    def needs_listing(self) -> bool:
        """Whether a row's institution must exist in the directory table for the row to load."""
        return any(table.parent for table in self.tables)

    def only(self, *tables: TableSpec) -> FeedSpec:
        """Return a copy of this feed restricted to the given tables."""
        return replace(self, tables=tables)

    def also_missing(self, *markers: str) -> FeedSpec:
        """Return a copy of this feed with extra null markers, such as suppression placeholders."""
        return replace(self, missing_markers=(*self.missing_markers, *markers))


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def _columns(names: str, data_type: str = "string", **rules) -> list[ColumnSpec]:
    return [ColumnSpec(name, data_type, **rules) for name in names.split()]


UNITID = ColumnSpec("unitid", "bigint", required=True)
YEAR = ColumnSpec("year", "smallint", required=True, bounds=YEARS)
FACT_KEY = ["unitid", "year"]

DIRECTORY = TableSpec(
    "institution_ipeds_info",
    "directory",
    key=("unitid",),
    columns=(
        UNITID,
        ColumnSpec("instnm", required=True),
        ColumnSpec("addr"),
        ColumnSpec("city"),
        ColumnSpec("stabbr", max_length=2),
        ColumnSpec("zip", max_length=10),
        ColumnSpec("fips", max_length=5),
        ColumnSpec("countycd", max_length=5),
        ColumnSpec("countynm"),
        ColumnSpec("cbsa", max_length=5),
        ColumnSpec("cbsatype", "smallint", allowed=(1, 2, -2)),
        ColumnSpec("csa", max_length=3),
        ColumnSpec("latitude", "float"),
        ColumnSpec("longitud", "float"),
        ColumnSpec("ccbasic", codes=CARNEGIE_CLASSES),
        replace(YEAR, required=False),
    ),
)


def _build_fact_spec(name: str, subject: str, *columns: ColumnSpec) -> TableSpec:
    return TableSpec(
        name, subject, tuple(FACT_KEY), (UNITID, YEAR, *columns), DIRECTORY.name
    )


INFO = _build_fact_spec(
    "institution_scorecard_info",
    "info",
    *_columns("accredagency preddeg highdeg"),
    ColumnSpec("control", "smallint", allowed=tuple(OWNERSHIP)),
    ColumnSpec("region"),
)
FINANCIAL = _build_fact_spec(
    "institution_financial",
    "financial",
    *_columns("tuitionfee_in tuitionfee_out tuitionfee_prog tuitfte avgfacsal", MONEY),
    *_columns("cdr2 cdr3", "float", bounds=RATE),
)
ADMISSIONS = _build_fact_spec(
    "institution_admissions",
    "admissions",
    ColumnSpec("adm_rate", "float", bounds=RATE),
    *_columns(
        "satvr25 satvr75 satmt25 satmt75 satvrmid satmtmid", "float", bounds=SAT_SECTION
    ),
    *_columns(
        "actcm25 actcm75 acten25 acten75 actmt25 actmt75", "float", bounds=ACT_SCORE
    ),
    *_columns("actcmmid actenmid actmtmid", "float", bounds=ACT_SCORE),
    ColumnSpec("sat_avg", "float", bounds=SAT_TOTAL),
)
COMPLETION = _build_fact_spec(
    "institution_completion",
    "completion",
    ColumnSpec("c150_4", "float"),
    *(ColumnSpec(f"c150_4_{group}", "float") for group in STUDENT_GROUPS),
)

FACT_TABLES = (INFO, FINANCIAL, ADMISSIONS, COMPLETION)
METRIC_TABLES = (FINANCIAL, ADMISSIONS, COMPLETION)
TABLES = (DIRECTORY, *FACT_TABLES)

# hd2023.csv is the 2023 directory file; MERGED2022_23_PP.csv is the 2023 scorecard file.
DIRECTORY_FEED = FeedSpec(
    "directory", "ISO-8859-1", year_from_end=8, year_offset=0, tables=(DIRECTORY,)
)
SCORECARD_FEED = FeedSpec(
    "scorecard", "UTF-8", year_from_end=14, year_offset=1, tables=FACT_TABLES
)
# Listed in load order: fact rows reference their institution's directory row.
FEEDS = (DIRECTORY_FEED, SCORECARD_FEED)
