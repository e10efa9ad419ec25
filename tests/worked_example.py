"""Two small synthetic source files for 2020, with hand-calculated load and report results."""

from __future__ import annotations

from pathlib import Path

from quadrangle.schema import DIRECTORY_FEED, SCORECARD_FEED
from tests.support import write_csv

DIRECTORY_ROWS = [
    ("unitid", "instnm", "stabbr", "cbsatype", "ccbasic", "zip"),
    (1, "Collège Alpha", "PA", 1, 15, "01234"),
    (2, 'Beta, "B"', "PA", 2, 15.7, None),
    (3, "Gamma", "NY", -2, -2, None),
    (4, "Delta", None, None, 2, None),
    (5, "Old name", "NY", 1, "x", None),
    (5, "Epsilon", "NY", 1, 33, None),
    (6, None, "NY", 1, 0, None),
    (7, "Eta", "NY", 1, 34, None),
    (8, "Theta", "NYC", 3, 1, None),
]
SCORECARD_ROWS = [
    "unitid control tuitionfee_in tuitionfee_out cdr3 satvr25 satmt75 actcm25 c150_4".split(),
    (1, 1, "10000.00", 20000, 0.1, 500, 700, 20, 0.5),
    (2, 1, "10000.01", "NULL", 0.05, 501, 711, 21, 0.75),
    (3, 2, 30000, 30000, 0.05, "NULL", "NULL", "NULL", 1.5),
    (4, 3, 5000, 5000, "NULL", 400, 600, 1, "NULL"),
    (5, "NULL", 8000, "NULL", 1, 199, 800, 36, 0.25),
    (99, 1, 1, 1, 0, 200, 200, 1, 0),
]


def write_inbox(inbox: Path) -> str:
    for file_name, feed, (columns, *rows) in [
        ("hd2020.csv", DIRECTORY_FEED, DIRECTORY_ROWS),
        ("MERGED2019_20_PP.csv", SCORECARD_FEED, SCORECARD_ROWS),
    ]:
        write_csv(inbox / file_name, feed, [dict(zip(columns, row)) for row in rows])
    return str(inbox)
