"""Tests for JSON pages, CSV sheets, exports and feed formats. Edge-case inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from funnelhouse import open_feeds
from funnelhouse.sources import feeds, pages, sheets
from funnelhouse.sources.exports import export, checksums_match
from funnelhouse.sources.feeds import Feeds
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.landing import at

EDGE_CASE_STRINGS = [
    " lead ",
    'a,"b"',
    "x\r\ny",
    "x\ry",
    "x\ny",
    "back\\slash\\",
    "#1",
    "null",
    "é😀",
    '"',
]


def parse_with_csv_reader(body: str) -> list[tuple]:
    return list(enumerate(filter(None, csv.reader(io.StringIO(body, newline="")))))


def parse_all_cells(lines_df) -> list[tuple]:
    unpadded_cells = F.slice("cells", 1, sheets.cell_count("line")).alias("own")
    return collect_sorted_tuples(
        sheets.with_cells(lines_df, 40).select("file_name", "line_no", unpadded_cells)
    )


def test_truncated_page_yields_no_records(landing):
    body = json.dumps(
        {"data": [{"id": "a", "amount": 1}, {"id": "b"}], "has_more": False}
    )
    for length in range(len(body)):
        landing.file("charges", body[:length])
    landed_df = landing.feeds().read(feeds.LANDED_FILES)
    assert pages.parse_page_records(landed_df, "charges").count() == 0
    assert pages.unreadable_pages(landed_df).count() == len(body)


def test_page_with_trailing_content_yields_no_records(landing):
    page = json.dumps({"data": [{"id": "a"}]})
    suffixes = ["<html>502", page[:9], page, f",{page}", "]", "}", ",", ", 1]", ", 0]"]
    for suffix in [*suffixes, " \n"]:
        landing.file("charges", page + suffix)
    landed_df = landing.feeds().read(feeds.LANDED_FILES)
    assert pages.parse_page_records(landed_df, "charges").count() == 1
    assert collect_sorted_tuples(pages.unreadable_pages(landed_df), "problem") == [
        ("broken JSON",)
    ] * len(suffixes)


def test_type_mismatch_nulls_only_affected_field(landing):
    landing.page(
        "charges",
        {"id": "a", "amount": "lots"},
        {"id": "b", "amount": 5, "metadata": []},
    )
    records_df = pages.parse_page_records(
        landing.feeds().read(feeds.LANDED_FILES), "charges"
    )
    assert collect_sorted_tuples(records_df, "id", "amount", "position") == [
        ("a", None, 0),
        ("b", 5, 1),
    ]


def test_sheet_parsing_matches_python_csv_reader_on_random_input(spark):
    rng = random.Random(5)
    tokens = ["a", "b ", ",", ",", '"', '""', "\n", "\r\n", "é"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(1500)]
    files_df = spark.createDataFrame(list(enumerate(bodies)), ["file_name", "body"])
    expected = [
        (n, *line)
        for n, body in enumerate(bodies)
        for line in parse_with_csv_reader(body)
    ]
    assert parse_all_cells(sheets.split_sheet_lines(files_df)) == expected


@pytest.mark.parametrize("quotes", [[], ['"x,""y"'], ['"', '""', '"\n\n"', "\r"]])
def test_parallel_read_of_large_file_matches_python_csv_reader(
    spark, tmp_path, configure, quotes
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    tokens = ["a", "b c", ",", ",", ",", "\n", "\r\n", "é", "\\", "#", *quotes]
    bodies = {
        name: "".join(random.Random(name).choices(tokens, k=2_500)) + "z"
        for name in "ab"
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())

    spark.sparkContext.setJobGroup(str(tmp_path), "")
    actual = parse_all_cells(sheets.read_sheets(spark, str(tmp_path)))
    assert actual == [
        (name, *line) for name in bodies for line in parse_with_csv_reader(bodies[name])
    ]
    tracker = spark.sparkContext.statusTracker()
    scan_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(tmp_path))))
    assert tracker.getStageInfo(scan_job.stageIds[0]).numTasks > 20


def test_long_quoted_cell_is_not_truncated(spark):
    cell = 'say "hi", ' * 50_000
    body = '"{}",end'.format(cell.replace('"', '""'))
    files_df = spark.createDataFrame([("long.csv", body)], ["file_name", "body"])
    parsed_df = sheets.parse_sheet_rows(
        sheets.split_sheet_lines(files_df), ["text", "last"]
    )
    assert collect_sorted_tuples(parsed_df, "text", "last") == [(cell, "end")]


def test_sheet_rows_are_padded_or_truncated_to_requested_columns(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "\ufeffemail,owner\nshort\n\na,b,too many\n", "utf-8"
    )
    lines_df = sheets.read_sheets(spark, str(tmp_path))
    assert collect_sorted_tuples(
        sheets.parse_sheet_rows(lines_df, ["email", "owner"], header=True)
    ) == [
        ("list.csv", 1, "short", ""),
        ("list.csv", 2, "a", "b"),
    ]
    assert collect_sorted_tuples(sheets.parse_sheet_rows(lines_df, ["email"]))[0] == (
        "list.csv",
        0,
        "email",
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip_preserves_data(spark, tmp_path, file_format):
    values = (date(2026, 7, 1), at("2026-07-01T01:02:03.000004"), Decimal("1.50"))
    df = spark.createDataFrame(
        [*((text, *values) for text in EDGE_CASE_STRINGS), (None, None, None, None)],
        "text string, day date, time timestamp, amount decimal(9,2)",
    )
    exported_df = export(df, str(tmp_path / "out"), file_format)
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(df)
    assert checksums_match([df, exported_df])
    assert not checksums_match([df, exported_df.replace("#1", "#2")])


def test_exports_are_readable_without_spark(spark, tmp_path):
    data = [(text, date(2026, 7, 1), float("nan")) for text in EDGE_CASE_STRINGS]
    df = spark.createDataFrame(data, "text string, day date, rate double").coalesce(1)
    export(df, str(tmp_path / "csv"), "csv")
    export(df, str(tmp_path / "json"), "json")

    with next((tmp_path / "csv").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert list(csv.reader(file)) == [
            df.columns,
            *([t, "2026-07-01", ""] for t in EDGE_CASE_STRINGS),
        ]
    with next((tmp_path / "json").glob("*.json")).open(encoding="utf-8") as file:
        assert next(file) == '{"text":" lead ","day":"2026-07-01","rate":null}\n'


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        export(spark.range(1), str(tmp_path), "json")


def test_feeds_support_json_format(spark, messy_dir, tmp_path):
    for feed in (feeds.CATALOG, feeds.OPPORTUNITIES):
        export(
            Feeds(spark, messy_dir).read(feed), str(tmp_path / f"{feed}.json"), "json"
        )
    json_wh = open_feeds(spark, str(tmp_path), "json")
    assert_same_rows(
        collect_dicts(json_wh.deals), collect_dicts(open_feeds(spark, messy_dir).deals)
    )
