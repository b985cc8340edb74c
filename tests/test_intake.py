"""Tests for ingesting JSON pages and CSV files. The malformed files and addresses are synthetic."""

from __future__ import annotations

import json
import os
from decimal import Decimal
from pathlib import Path

from funnelhouse.jobs.loading import intake
from funnelhouse.model import tables
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from tests.support.compare import collect_sorted_tuples


def page(*records) -> str:
    return json.dumps({"data": records, "has_more": False}, indent=1)


def search_ad(campaign_id: int | None, day: str) -> dict:
    return {"campaign": {"id": campaign_id}, "segments": {"date": day}}


SEARCH_ADS = (
    search_ad(7, "2026-07-01"),
    search_ad(7, "2026-02-30"),
    search_ad(None, "2026-07-01"),
)
FILES = [
    (
        "charges",
        "1.json",
        page({"id": "a", "amount": 100}, {"amount": 5}, 7, {"id": "b"}),
    ),
    (
        "charges",
        "july/2 b+.json",
        page({"id": "a", "amount": 200}, {"id": "a", "amount": 300}),
    ),
    ("charges", "cut.json", page({"id": "c"})[:-1]),
    ("balance", "none.json", page()),
    ("balance", "error.json", '{"error": "busy"}'),
    ("balance", "zero.json", ""),
    ("search_ads", "1.json", page(*SEARCH_ADS)),
    (
        "outside_list",
        "l.csv",
        'a@example.com,"Ada\nB",,,,,,,,\r\n \r\n ,Bo\r\nc@example.com\r\n',
    ),
    ("wide_report", "r.csv", "Metric,June,July\nLeads,1\n\nSpend,1,2,3\nShows,4,5"),
    ("wide_report", "bare.csv", "Metric,June\n"),
    ("notes", "todo.txt", "call back"),
]
EXPECTED_FILE_AUDITS = [
    ("balance", "error.json", "unreadable", 0, 0, 0, 0, 0),
    ("balance", "none.json", "empty", 0, 0, 0, 0, 0),
    ("balance", "zero.json", "unreadable", 0, 0, 0, 0, 0),
    ("charges", "1.json", "loaded", 4, 1, 1, 2, 0),
    ("charges", "cut.json", "unreadable", 0, 0, 0, 0, 0),
    ("charges", "july/2 b+.json", "loaded", 2, 1, 1, 0, 0),
    ("notes", "todo.txt", "unknown_feed", 0, 0, 0, 0, 0),
    ("outside_list", "l.csv", "loaded", 3, 2, 0, 1, 2),
    ("search_ads", "1.json", "loaded", 3, 1, 0, 2, 0),
    ("wide_report", "bare.csv", "empty", 0, 0, 0, 0, 0),
    ("wide_report", "r.csv", "loaded", 3, 3, 0, 0, 2),
]


def assert_all_is_stored(store, audit_df) -> None:
    assert collect_sorted_tuples(audit_df.drop("seq")) == EXPECTED_FILE_AUDITS
    charges_df = store.table(tables.CHARGES).read()
    assert collect_sorted_tuples(charges_df, "charge_id", "amount") == [
        ("a", Decimal(3)),
        ("b", Decimal(0)),
    ]
    lists_df, reports_df = (
        store.table(spec).read() for spec in intake.SHEET_TABLES.values()
    )
    assert collect_sorted_tuples(
        lists_df, "position", "email", "owner", "field_10"
    ) == [(0, "a@example.com", "Ada\nB", ""), (2, "c@example.com", "", "")]
    assert collect_sorted_tuples(reports_df, "position", "cells") == [
        (1, ["Leads", "1", ""]),
        (2, ["Spend", "1", "2"]),
        (3, ["Shows", "4", "5"]),
    ]
    quarantine_df = store.table(intake.QUARANTINE).read()
    assert collect_sorted_tuples(
        quarantine_df, "feed", "file_name", "position", "reason"
    ) == [
        ("balance", "error.json", None, "no record list"),
        ("balance", "zero.json", None, "broken JSON"),
        ("charges", "1.json", 1, "no readable id"),
        ("charges", "1.json", 2, "no readable id"),
        ("charges", "cut.json", None, "broken JSON"),
        ("notes", "todo.txt", None, "unknown feed"),
        ("outside_list", "l.csv", 1, "no e-mail"),
        ("search_ads", "1.json", 1, "no readable segments.date"),
        ("search_ads", "1.json", 2, "no readable campaign.id"),
    ]
    assert (" ,Bo",) in collect_sorted_tuples(quarantine_df, "record")


def test_table_ingestion_is_idempotent_and_replaces_reuploaded_files(landing, store):
    def ingest():
        return intake.ingest_files(store, landing.feeds().read(feeds.LANDED_FILES))

    for feed, name, body in FILES:
        landing.pending[feeds.LANDED_FILES].append(landing.file(feed, body, name))
    assert_all_is_stored(store, ingest())

    paths_before = sorted(Path(store.folder).rglob("*"))
    assert collect_sorted_tuples(ingest().drop("seq")) == EXPECTED_FILE_AUDITS
    assert sorted(Path(store.folder).rglob("*")) == paths_before

    landing.file("outside_list", "shorter@example.com", "l.csv")
    landing.file("wide_report", None, "r.csv")
    audit_df = ingest().filter("file_name IN ('l.csv', 'r.csv')")
    assert [row[1] for row in collect_sorted_tuples(audit_df, "seq", "status")] == [
        "replaced",
        "replaced",
        "loaded",
        "unreadable",
    ]
    lists_df, reports_df = (
        store.table(spec).read() for spec in intake.SHEET_TABLES.values()
    )
    assert (collect_sorted_tuples(lists_df, "email"), reports_df.count()) == (
        [("shorter@example.com",)],
        0,
    )


def test_directory_ingestion_matches_table_ingestion(store, tmp_path):
    for feed, name, body in FILES:
        file = tmp_path / "in box" / feed / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(body.encode())
        os.utime(file, (1e9, 1e9))
    assert_all_is_stored(store, intake.ingest_files(store, str(tmp_path / "in box")))


def test_malformed_json_lines_are_quarantined_with_file_name(spark, store, tmp_path):
    landing = Feeds(spark, str(tmp_path), "json")
    for feed in feeds.SCHEMAS:
        Path(landing.path(feed)).mkdir()
    lines = [
        '{"seq": 1, "id": "a"}',
        '{"seq": 2, "id": "cut',
        "<html>",
        '{"seq": 3, "tags": 5}',
    ]
    (Path(landing.path(feeds.CONTACTS)) / "pull.json").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        intake.quarantine_malformed_lines(landing, store), "feed", "file_name", "line"
    ) == [(feeds.CONTACTS, "pull.json", line) for line in (lines[2], lines[1])]
