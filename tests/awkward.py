"""Generate a small synthetic dataset of edge cases permitted by the table constraints.

It covers orphaned fact rows, null and empty keys, ties, amounts that average to half a cent,
a skewed key with a third of the feed, sequence numbers from large negative values up to the 64-bit
limit, out-of-order arrivals, and deliberately malformed cells, records and file names.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from quadrangle.schema import (
    DIRECTORY_FEED,
    FACT_TABLES,
    MISSING_MARKERS,
    MONEY,
    SCORECARD_FEED,
    ColumnSpec,
    FeedSpec,
)
from tests.support import (
    FIRST_ARRIVAL,
    to_archive_rows,
    csv_records,
    directory_file,
    scorecard_file,
)

LISTED_IDS = [-7, 0, *range(1, 37), 2**40]
UNLISTED_IDS = [900, 901, 902, 903]
HOT_ID = 1
NAMES = ["Alpha", "ALPHA ", " al  pha", "Al Pha", 'Beta, "B"', "Élan", "élan"]
TEXTS = [*NAMES, "a\\b", " ", "x\r\ny"]
AMOUNTS = ["0", "-0.01", "-10000.02", "10000.00", "10000.01", "733.33", "99999999.99"]
MALFORMED_NUMBERS = [
    "15d",
    "inf",
    "1e40",
    "0x1F",
    " NA",
    "1,5",
    ".",
    "-",
    "7\n",
    "\t7",
    "1 2",
    "withheld",
]
CLASS_CELLS = [
    "0",
    "2",
    "10",
    "33",
    "15.7",
    " 7",
    "1e1",
    "33.5",
    "-0.5",
    "-0",
    "+02",
    "x",
]


def _generate_stored_value(random: Random, column: ColumnSpec) -> object:
    if random.random() < 0.25:
        return None
    if column.data_type == MONEY:
        return random.choice(AMOUNTS)
    if column.allowed:
        return random.choice(column.allowed)
    if column.bounds:
        low, high = column.bounds
        return low + (high - low) * random.choice([0, 0.1, 0.25, 0.285, 0.5, 0.75, 1])
    if column.data_type == "float":
        return random.choice([0, 0.285, 0.5, 0.75, 1, 1.5, -0.125, 90, -181])
    if column.codes:
        return random.choice(["0", "2", "10", "33"])
    return random.choice(
        ["PA", "pa", "NY", "", "É "] if column.max_length else [*TEXTS, ""]
    )


def _generate_cell(random: Random, column: ColumnSpec) -> str | None:
    draw = random.random()
    if draw < 0.1:
        return random.choice(MISSING_MARKERS)
    if column.codes:
        return random.choice(CLASS_CELLS)
    if column.max_length and draw < 0.14:
        return random.choice(["x" * (column.max_length + 1), "NY" + " " * 12])
    if column.data_type != "string" and draw < 0.115:
        return random.choice([*MALFORMED_NUMBERS, "99999999.995", "-3", "40000"])
    value = _generate_stored_value(random, column)
    if value is None or column.data_type == "string":
        return value
    return random.choice(["{}", "{}", " {} ", "{}e0"]).format(value)


def _generate_feed_row(random: Random, feed: FeedSpec) -> dict:
    unitid = (
        HOT_ID
        if random.random() < 1 / 3
        else random.choice([*LISTED_IDS, *UNLISTED_IDS, None])
    )
    columns = [
        c for table in feed.tables for c in table.columns if c.name in feed.cells
    ]
    return {
        "unitid": unitid,
        **{column.name: _generate_cell(random, column) for column in columns},
    }


def _assign_load_seq(random: Random, rows: list[dict]) -> list[dict]:
    load_seq = -(2**62)
    for row in rows:
        load_seq += random.choice([1, 1, 2, 70_000, 2**41, 2**52])
        row["load_seq"] = load_seq
    rows[-1]["load_seq"] = 2**63 - 1
    return rows


def _generate_staged_rows(
    random: Random, feed: FeedSpec, row_counts: dict[str, int]
) -> list[dict]:
    rows = []
    for file_name, row_count in row_counts.items():
        for _ in range(row_count):
            received_at = FIRST_ARRIVAL + timedelta(
                microseconds=random.randrange(10**13)
            )
            metadata = {"file_name": file_name, "received_at": received_at}
            rows.append(metadata | _generate_feed_row(random, feed))
            if feed is DIRECTORY_FEED and random.random() < 0.1:
                rows[-1]["newid"] = random.choice([*LISTED_IDS, *UNLISTED_IDS, 999])
            if feed is SCORECARD_FEED and random.random() < 0.02:
                rows[-1]["unitid"] = 999
    return _assign_load_seq(random, rows)


def _generate_archive_rows(
    random: Random, feed: FeedSpec, make_file_name
) -> list[dict]:
    def generate_rows(count: int) -> list[dict]:
        rows = [_generate_feed_row(random, feed) for _ in range(count)]
        for row in rows:
            row["unitid"] = random.choice(["{}", "{}", "{}.0", " {}", "U{}"]).format(
                row["unitid"]
            )
        return rows

    headers = [*feed.headers, "EXTRA", 'NOTE,\n"2"', "unitid"]
    shuffled_headers = random.sample(headers, len(headers))
    malformed_records = ["", "5", " ", '""', "6" + "," * len(feed.headers), ""]
    bom_records = csv_records(feed, generate_rows(30), shuffled_headers, end="\r\n")
    bom_records[0] = b"\xef\xbb\xbf" + bom_records[0]
    unterminated_records = csv_records(feed, generate_rows(9))
    unterminated_records[-1] = unterminated_records[-1].removesuffix(b"\n")
    files = {
        make_file_name(2021, "z"): csv_records(
            feed, [*generate_rows(30), *malformed_records, *generate_rows(5)]
        ),
        make_file_name(2024, "../[a] 100% é"): bom_records,
        make_file_name(2022): csv_records(feed, []),
        make_file_name(2022, "b"): csv_records(
            feed, generate_rows(3), feed.headers[1:-1]
        ),
        make_file_name(2019): csv_records(feed, ["3,4"], ["UNITID", *feed.headers]),
        make_file_name(2204): csv_records(feed, generate_rows(3)),
        make_file_name(2018): [b"\r\n", *csv_records(feed, ["3"])],
        "x.csv": csv_records(feed, generate_rows(3)),
        make_file_name(2021): unterminated_records,
    }
    return _assign_load_seq(
        random, [row for name in files for row in to_archive_rows(name, files[name])]
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    random = Random(seed)

    def generate_stored_row(spec, **overrides) -> dict:
        cells = {
            c.name: _generate_stored_value(random, c)
            for c in spec.columns
            if c.name in spec.cells
        }
        return cells | overrides

    (directory_spec,) = DIRECTORY_FEED.tables
    tables = {
        "directory": [
            generate_stored_row(
                directory_spec, unitid=unitid, instnm=random.choice(TEXTS), year=year
            )
            for unitid in LISTED_IDS
            for year in [random.choice([None, 2019, 2022, 2030])]
        ]
    }
    for spec in FACT_TABLES:
        keys = [
            (u, y) for u in [*LISTED_IDS[:-2], 800] for y in (2018, 2019, 2020, 2021)
        ]
        selected_keys = [*random.sample(keys, 110), (2**40, 1980), (800, 2100)]
        tables[spec.subject] = [
            generate_stored_row(spec, unitid=unitid, year=year)
            for unitid, year in selected_keys
        ]

    def build_row_counts(make_file_name, max_rows: int) -> dict[str, int]:
        valid_files = {
            make_file_name(2021): max_rows,
            make_file_name(2023): 40,
            make_file_name(2019): 30,
        }
        valid_files[make_file_name(2021, "b")] = 20
        return {
            **valid_files,
            make_file_name(1979): 4,
            "2020": 3,
            "inbox/٢٠٢٠_21_PP٢٠٢٠.csv": 3,
        }

    return tables | {
        "directory_feed": _generate_staged_rows(
            random, DIRECTORY_FEED, build_row_counts(directory_file, 60)
        ),
        "scorecard_feed": _generate_staged_rows(
            random, SCORECARD_FEED, build_row_counts(scorecard_file, 600)
        ),
        "directory_csv": _generate_archive_rows(random, DIRECTORY_FEED, directory_file),
        "scorecard_csv": _generate_archive_rows(random, SCORECARD_FEED, scorecard_file),
        "institution_removals": [
            {"unitid": unitid} for unitid in (3, 3, None, 901, 800, 2**40)
        ],
    }
