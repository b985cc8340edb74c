from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from funnelhouse.functions import classes, dates, identity, numbers, text, tracking
from funnelhouse.functions.rules import Rule, classify
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import at


@pytest.fixture
def check(spark):
    """Assert that a function applied to column `value` maps each key in `cases` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(list(enumerate(cases)), f"n int, value {data_type}")
        results = [
            result
            for _, result in collect_sorted_tuples(
                df.select("n", column_fn("value").alias("out"))
            )
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_trimming_handles_unicode_whitespace(check):
    check(
        text.trimmed,
        {"\u00a0\t a b\u3000\n": "a b", "\u200bkept": "\u200bkept", None: None},
    )


def test_local_day_rolls_over_at_1400_utc(check):
    cases = {
        at("2026-07-31T13:59:59.999999"): date(2026, 7, 31),
        at("2026-07-31T14:00:00"): date(2026, 8, 1),
        at("1969-12-31T13:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    check(dates.local_day, cases, "timestamp")


def test_parses_timestamps_from_epoch_millis_and_iso_strings(check):
    new_year_inputs = [
        "1704067200000",
        "\u00a01704067200000 ",
        "2024-01-01",
        "2024-01-01T00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00Z",
        "2024-01-01T00:00:00.000Z",
        "2024-01-01T10:00:00+10:00",
        "2024-01-01T10:00+1000",
        "2023-12-31T19:00:00-05",
    ]
    invalid_inputs = [
        "",
        "junk",
        "now",
        "-5",
        "9" * 17,
        "9" * 30,
        "2026-13-40T25:00:00Z",
        "10:00",
        None,
    ]
    cases = dict.fromkeys(new_year_inputs, at("2024-01-01")) | dict.fromkeys(
        invalid_inputs
    )
    check(dates.parse_time, cases)


def test_report_dates_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["20260231", "2026-02-31", "2026-7-1", " 20260701", "202607011"]
    )
    check(
        dates.parse_compact_date,
        {"20260701": date(2026, 7, 1), "2026-07-01": None} | invalid_cases,
    )
    check(
        dates.parse_iso_date,
        {"2026-07-01": date(2026, 7, 1), "20260701": None} | invalid_cases,
    )


@pytest.mark.parametrize(
    ("grain", "friday", "saturday"),
    [
        ("day", date(2026, 7, 31), date(2026, 8, 1)),
        ("week", date(2026, 7, 27), date(2026, 7, 27)),
        ("saturday_week", date(2026, 7, 25), date(2026, 8, 1)),
        ("tier", date(2026, 7, 21), date(2026, 8, 1)),
        ("month", date(2026, 7, 1), date(2026, 8, 1)),
        ("quarter", date(2026, 7, 1), date(2026, 7, 1)),
        ("year", date(2026, 1, 1), date(2026, 1, 1)),
    ],
)
def test_calendar_buckets(check, grain, friday, saturday):
    cases = {date(2026, 7, 31): friday, date(2026, 8, 1): saturday}
    check(lambda day: dates.bucket_start(day, grain), cases, "date")


def test_classify_uses_first_matching_rule_and_literal_keywords(check):
    rules = [
        Rule("quoted", contains=("it's", "a\\b")),
        Rule("wild", starts=("%_",), equals=("x",)),
    ]
    cases = {
        "%_ IT'S": "quoted",
        "A\\B": "quoted",
        "%_y": "wild",
        "X": "wild",
        "ab": "-",
        None: "-",
    }
    check(lambda value: classify(value, rules, "-"), cases)


def test_source_keywords_are_whitespace_sensitive(check):
    cases = {
        "lead FB": "meta_paid",
        "fb": "other",
        "Big fair": "meta_paid",
        "Robot form": "chatbot",
    }
    check(classes.source_class, cases)


def test_city_matching_both_regions_maps_to_others(check):
    cases = {"VIC": "Melbourne", "vic ": "Others", "Sydney or Melbourne": "Others"}
    check(classes.region, cases | {"": "Unidentified", None: "Unidentified"})


def test_page_paths(check):
    cases = {
        "https://example.com/Blog/Caf%C3%A9//?a=/b#c": "/blog/caf%c3%a9",
        "https://example.com?next=/courses": "/",
        "/relative/#top": "/relative",
        "": None,
    }
    check(tracking.page_path, cases)


def test_campaign_name_variants_normalize_to_same_key(check):
    variants = ["Study & Work | 18+", "study+%26+work%20%7C%2018%2B", "STUDY/WORK é 18"]
    check(tracking.campaign_key, dict.fromkeys(variants, "studywork18"))


def test_phone_keys_ignore_formatting_and_country_codes(check):
    # These phone numbers are synthetic.
    cases = {
        "+61 900 000 001": "900000001",
        "(09) 0000-0001": "900000001",
        "9000 0001": "90000001",
    }
    check(identity.phone_key, cases | {"900 0001": None, "٩٠٠٠٠٠٠٠١": None})


def test_minor_units_convert_exactly(check):
    cases = {123456789012345678: Decimal("123456789012.345678"), None: 0}
    check(lambda micros: numbers.from_minor_units(micros, 6), cases, "bigint")


def test_safe_divide_by_zero_returns_null(check):
    check(
        lambda divisor: numbers.safe_divide(lit(1), divisor),
        {4: 0.25, 0: None, None: None},
        "int",
    )
