"""Tests for reading source CSV files. All test data, including corrupt records, is synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException
from quadrangle.plans.intake.quarantine import quarantine_files
from quadrangle.plans.loads.files import load_scorecard
from quadrangle.schema import DIRECTORY, DIRECTORY_FEED
from quadrangle.sources import chunks, csv_files
from quadrangle.sources.csv_files import OVERLONG, Delivery, RejectedFile, read_feed
from quadrangle.sources.scratch import Scratch
from tests.support import csv_records, physical_plan, values, write_csv

# The directory feed restricted to UNITID, INSTNM and ADDR.
FEED = DIRECTORY_FEED.only(replace(DIRECTORY, columns=DIRECTORY.columns[:3]))
HEADER = b"UNITID,INSTNM,ADDR\n"


def read(spark, *paths, feed=FEED) -> list[tuple]:
    df = read_feed(spark, feed, paths, Scratch(spark)).rows
    return [
        row[1:]
        for row in sorted(values(df, "load_seq", "row_no", "unitid", *feed.cells))
    ]


def delivered(base_dir: Path, content: bytes, file_name: str = "hd2020.csv") -> str:
    base_dir.mkdir(exist_ok=True)
    (base_dir / file_name).write_bytes(content)
    return str(base_dir / file_name)


@pytest.fixture
def cut_finely(configure, monkeypatch):
    """Return a helper that forces the large-file code path: many splits of several chunks each."""

    def configure_splits(split_bytes: int) -> None:
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", 100)
        monkeypatch.setattr(chunks, "CHUNK_BYTES", 20)

    return configure_splits


@pytest.mark.parametrize(("split_bytes", "end"), [(61, "\n"), (173, "\r\n")])
def test_parsing_is_independent_of_split_size(
    spark, cut_finely, tmp_path, split_bytes, end
):
    rng = Random(split_bytes)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        " ",
        "é",
        "word",
        '","',
        "9,x,y\n",
    ]

    def generate_field() -> str:
        return "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 60])))

    rows = [
        {"unitid": str(n), "instnm": generate_field(), "addr": generate_field()}
        for n in range(60)
    ]
    rows[7]["addr"] = "a line without quotes\n" * 20
    path = write_csv(
        tmp_path / "hd2020.csv", FEED, [*rows[:30], "", "", *rows[30:]], end=end
    )
    expected = [(n, *row.values()) for n, row in enumerate(rows)]
    assert read(spark, path) == expected

    cut_finely(split_bytes)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    small_path = delivered(tmp_path, HEADER + b"1,A,a\n", "hd2021.csv")
    assert read(spark, path, small_path) == [*expected, (0, "1", "A", "a")]


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    first_path = delivered(tmp_path / "a [1] 50%", HEADER + b"1,Coll\xe8ge,01234\n")
    second_path = delivered(
        tmp_path / "b", b'\xef\xbb\xbf"ADDR",X,UNITID,INSTNM,ADDR\r\nhere,,2,B,no'
    )
    first_row = (0, "1", "Collège", "01234")
    second_row = (0, "2", "B", "here")
    assert read(spark, second_path, first_path, second_path) == [
        second_row,
        first_row,
        second_row,
    ]


def test_handles_blank_short_and_overlong_records(spark, tmp_path):
    path = delivered(tmp_path, HEADER + b"1\n\n\r\n2,B,b,\n \n4,,\n")
    df = read_feed(spark, FEED, [path], Scratch(spark)).rows
    assert sorted(values(df, "row_no", "unitid", "addr", "defect")) == [
        (0, "1", None, None),
        (1, "2", "b", OVERLONG),
        (2, " ", None, None),
        (3, "4", "", None),
    ]


def test_unescaped_quote_or_invalid_byte_does_not_affect_other_records(spark, tmp_path):
    path = delivered(tmp_path, HEADER + b'1,5" disk,a\n2,\xff,b\n3,"C\nc",\xc3\xa9\n')
    assert read(spark, path, feed=replace(FEED, encoding="UTF-8")) == [
        (0, "1", '5" disk', "a"),
        (1, "2", "�", "b"),
        (2, "3", "C\nc", "é"),
    ]


def test_long_field_is_not_truncated(spark, tmp_path):
    address = 'a "long", address\n' * 20_000
    row = {"unitid": 1, "instnm": '"' * 50_000, "addr": address}
    path = write_csv(tmp_path / "hd2020.csv", FEED, [row])
    assert read(spark, path) == [(0, "1", '"' * 50_000, address)]


@pytest.mark.parametrize("in_chunks", [False, True])
def test_unclosed_quote_rejects_only_affected_file_at_any_size(
    spark, cut_finely, tmp_path, in_chunks
):
    if in_chunks:
        cut_finely(1000)
    malformed_path = delivered(tmp_path, HEADER + b'0,A,a\n1,"A,a\n' + b"2,B,b\n" * 500)
    valid_path = delivered(tmp_path, HEADER + b"3,C,c\n", "hd2021.csv")
    result = read_feed(spark, FEED, [malformed_path, valid_path], Scratch(spark))
    assert result.refused == [RejectedFile(malformed_path, "unclosed_quote", None)]
    assert values(result.rows, "unitid") == [("3",)]


def test_raw_text_is_not_shuffled_when_broadcast_is_disabled(
    spark, cut_finely, no_broadcast, tmp_path
):
    cut_finely(1000)
    path = delivered(tmp_path, HEADER + b"2,B,b\n" * 500)
    plan = physical_plan(read_feed(spark, FEED, [path], Scratch(spark)).rows)
    assert not re.search(r"Exchange (hash|range)", plan)


def test_reads_file_when_chunk_count_exceeds_broadcast_limit(
    spark, cut_finely, no_broadcast, monkeypatch, tmp_path
):
    cut_finely(1000)
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_CHUNKS", 1)
    path = delivered(tmp_path, HEADER + b'2,"B\nUNITID",b\n' * 50)
    assert read(spark, path) == [(n, "2", "B\nUNITID", "b") for n in range(50)]


def test_rejects_files_with_missing_year_or_columns(spark, tmp_path, caplog):
    paths = [
        delivered(tmp_path, HEADER + b"1,A,a\n", "hd_final.csv"),
        delivered(tmp_path, b"UNITID,instnm\n1,A\n", "hd2020.csv"),
        delivered(tmp_path, b"", "hd2021.csv"),
        delivered(tmp_path, HEADER, "hd2022.csv"),
    ]
    result = read_feed(spark, FEED, paths, Scratch(spark))
    assert result.refused == [
        RejectedFile(paths[0], "no_year", None),
        RejectedFile(paths[1], "missing_columns", "ADDR,INSTNM"),
        RejectedFile(paths[2], "missing_columns", "ADDR,INSTNM,UNITID"),
    ]
    assert result.rows.isEmpty()
    assert all(path in caplog.text for path in paths[:3])


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, tmp_path / "hd2020.csv")


def test_reads_delivery_split_across_part_files(spark, tmp_path):
    rows = [{"unitid": str(n), "instnm": "two\nlines", "addr": "a"} for n in range(6)]
    for index, line in enumerate(
        b"".join(csv_records(FEED, rows)).splitlines(keepends=True)
    ):
        delivered(tmp_path, line, f"part-{index}")
    expected = [(n, *row.values()) for n, row in enumerate(rows)]
    assert read(spark, Delivery("hd2020.csv", str(tmp_path))) == expected


def test_preserves_order_with_over_1000_part_files_per_task(spark, tmp_path):
    records = [HEADER, *(b"%d,A,a\n" % n for n in range(2_003))]
    for index, record in enumerate(records):
        delivered(
            tmp_path, record, f"part-{index // 1_002:05d}-7f3a.c{index % 1_002:03d}.txt"
        )
    actual = read(spark, Delivery("hd2020.csv", str(tmp_path)))
    assert actual == [(n, str(n), "A", "a") for n in range(2_003)]
