from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path

from funnelhouse.cli import main
from funnelhouse.jobs.upkeep.audit import FINDINGS
from funnelhouse.jobs.upkeep.refetch import REFETCH_LIST
from funnelhouse.jobs.upkeep.writeback import SOURCE_UPDATES
from funnelhouse.model.tables import DAILY_KPIS
from funnelhouse.plans.registry import REPORTS
from tests.support.compare import collect_sorted_tuples


def read_exported_json(export_dir: Path) -> list[dict]:
    return [
        json.loads(line) for file in export_dir.glob("*.json") for line in file.open()
    ]


def read_exported_csv(export_dir: Path) -> list[dict]:
    return [
        row for file in export_dir.glob("*.csv") for row in csv.DictReader(file.open())
    ]


def test_refresh_stream_upkeep_and_report_end_to_end(landing, store, tmp_path):
    landing.contact("c1", city="VIC")
    landing.contact("veteran", "2023-12-30")
    path_args = ["--landing", landing.write(), "--store", store.folder]
    assert main(["refresh", "--full", *path_args]) == 0

    landing.contact("c2", city="Melbourne")
    landing.contact("c3", city="Sydney")
    landing.form("missed", "2026-08-04", campaign="Spring")
    landing.write()
    assert main(["stream", *path_args]) == 0

    assert main(["compact", *path_args[2:]]) == 0
    assert len(store.table(DAILY_KPIS).batches) == 1

    daily_leads = collect_sorted_tuples(
        store.table(DAILY_KPIS).read(), "kpi_date", "total_leads"
    )
    assert daily_leads[:2] + daily_leads[-1:] == [
        (date(2023, 12, 30), 1),
        (date(2023, 12, 31), 0),
        (date(2026, 7, 10), 3),
    ]

    assert main(["upkeep", "--today", "2026-08-05", *path_args]) == 0
    assert collect_sorted_tuples(
        store.table(SOURCE_UPDATES).read(), "latest_source"
    ) == [("Spring",)]
    assert collect_sorted_tuples(store.table(REFETCH_LIST).read()) == [
        ("missing_contact", "missed", 1)
    ]
    violations_df = store.table(FINDINGS).read().filter("violations > 0")
    assert collect_sorted_tuples(violations_df, "table_name", "rule") == [
        ("crm_submissions", "contact_unknown")
    ]

    filter_args = ["--range", "2026-07-01..2026-07-31", "--region", "Melbourne"]
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "report",
                "new_contact_profile",
                *path_args[2:],
                *filter_args,
                "--out",
                str(output_dir),
            ]
        )
        == 0
    )
    assert read_exported_json(output_dir / "new_contact_profile") == [
        {
            "preset": "custom",
            "source_class": "other",
            "region": "Melbourne",
            "visa_bucket": "Unspecified",
            "contacts": 2,
        }
    ]


def test_unknown_report_fails_run_without_blocking_other_reports(
    landing, tmp_path, caplog
):
    landing.ad_day("Spring", "2026-07-29", "3.00")
    period_args = [
        "--today",
        "2026-08-05",
        "--preset",
        "last_7_days",
        "--preset",
        "last_30_days",
    ]
    output_dir = tmp_path / "out"
    report_args = [
        "no_such",
        "ad_scorecard",
        "--landing",
        landing.write(),
        "--out",
        str(output_dir),
    ]

    assert main(["report", *report_args, *period_args]) == 1
    assert "no report named 'no_such'" in caplog.text
    periods = {
        (row["preset"], row["tag"])
        for row in read_exported_json(output_dir / "ad_scorecard")
    }
    assert periods == {("last_7_days", "prior"), ("last_30_days", "current")}


def test_report_supports_weekly_and_calendar_file_periods(landing, tmp_path, caplog):
    for day, spend in (
        ("2026-07-05", "1.00"),
        ("2026-07-06", "2.00"),
        ("2026-07-13", "4.00"),
    ):
        landing.ad_day("Spring", day, spend)
    calendar_path = tmp_path / "terms.csv"
    calendar_path.write_text(
        "tag,since,until\n26/a,2026-07-06,2026-07-31\nall,2026-01-01,2026-12-31\n"
    )

    def run_report(output_dir: str, *args: str) -> tuple[int, list[tuple]]:
        exit_code = main(
            ["report", *args, "--landing", landing.write(), "--out", output_dir]
        )
        totals = [
            r
            for r in read_exported_json(Path(output_dir) / "ad_scorecard")
            if r["account_label"] == "All"
        ]
        return exit_code, sorted(
            (row["preset"], row["tag"], row["spend"]) for row in totals
        )

    weekly_args = ["--range", "2026-07-06..2026-07-19", "--each", "week"]
    assert run_report(f"{tmp_path}/weeks", "ad_scorecard", *weekly_args) == (
        0,
        [
            ("2026-07-06..2026-07-12", "current", 2),
            ("2026-07-06..2026-07-12", "prior", 1),
            ("2026-07-13..2026-07-19", "current", 4),
            ("2026-07-13..2026-07-19", "prior", 2),
        ],
    )
    assert run_report(
        f"{tmp_path}/terms",
        "ad_scorecard",
        "stage_dwell",
        "--calendar",
        str(calendar_path),
    ) == (1, [("26/a", "current", 6), ("26/a", "prior", 1), ("all", "current", 7)])
    assert "stage_dwell takes one period at a time" in caplog.text


def test_intake_reconcile_and_compare_accept_csv_path(landing, tmp_path, capsys):
    landing.contact("c1")
    contacts_path = tmp_path / "people.csv"
    report_path = tmp_path / "report.csv"
    contacts_path.write_text(
        " C1@example.com ,Ada\nc1@example.com,Bo\nnobody@example.com\n"
    )
    report_path.write_text('Metric,June,July\nSpend,"$1,000",1500\n')

    intake_args = ["--feed", "outside_list", "--store", str(tmp_path / "store")]
    assert main(["intake", str(contacts_path), *intake_args]) == 0
    assert capsys.readouterr().out.split() == ["loaded", "1"]

    path_args = ["--landing", landing.write(), "--out", str(tmp_path / "lists")]
    assert main(["reconcile", str(contacts_path), *path_args]) == 0
    assert sorted(
        list(row.values())[:6] for row in read_exported_csv(tmp_path / "lists")
    ) == [
        ["people.csv", "c1@example.com", "Ada", "true", "1", "c1"],
        ["people.csv", "nobody@example.com", "", "false", "0", ""],
    ]

    assert main(["compare", str(report_path), "--out", str(tmp_path / "compared")]) == 0
    rebased = {
        row["period"]: row["rebased"]
        for row in read_exported_csv(tmp_path / "compared")
    }
    assert rebased == {"June": "100.0", "July": "150.0"}


def test_every_report_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(REPORTS)
