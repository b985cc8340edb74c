from __future__ import annotations

from datetime import date

import pytest

from funnelhouse import Period
from funnelhouse.functions.dates import GRAINS, bucket_start
from funnelhouse.operators.periods import (
    build_date_spine,
    build_period_rows,
    tag_periods,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.landing import JULY, TODAY


def test_prior_period_has_same_length_and_ends_day_before_start():
    assert Period(date(2026, 5, 1), date(2026, 5, 17)).prior() == Period(
        date(2026, 4, 14), date(2026, 4, 30)
    )


@pytest.mark.parametrize(
    ("preset", "since"),
    [
        ("month_to_date", date(2026, 8, 1)),
        ("last_7_days", date(2026, 7, 30)),
        ("last_30_days", date(2026, 7, 7)),
    ],
)
def test_presets_end_today(preset, since):
    assert Period.from_preset(preset, TODAY) == Period(since, TODAY)


@pytest.mark.parametrize("preset", ["custom", "last_decade"])
def test_rejects_preset_without_date_range(preset):
    with pytest.raises(ValueError):
        Period.from_preset(preset, TODAY)


def test_rejects_end_date_before_start_date():
    with pytest.raises(ValueError):
        Period(JULY.until, JULY.since)


def test_split_covers_period_exactly():
    period = Period(date(2024, 2, 15), date(2024, 3, 11))
    assert [(p.since.day, p.until.day) for p in period.split("month")] == [
        (15, 29),
        (1, 11),
    ]
    tiers = [(p.since.day, p.until.day) for p in period.split("tier")]
    assert tiers == [(15, 20), (21, 29), (1, 10), (11, 11)]
    assert [week.is_whole("week") for week in period.split("week")] == [
        False,
        *[True] * 3,
        False,
    ]


def test_weekdays():
    assert JULY.weekdays == 23


def test_tag_periods_tags_row_with_every_matching_period(spark):
    days = [(date(2026, 7, 1),), (date(2026, 7, 31),), (date(2026, 9, 1),), (None,)]
    periods = {"july": JULY, "week": Period.ending(TODAY, 7)}
    tagged_df = tag_periods(spark.createDataFrame(days, "day date"), "day", periods)
    assert [
        (tag, day.day) for tag, day in collect_sorted_tuples(tagged_df, "tag", "day")
    ] == [
        ("july", 1),
        ("july", 31),
        ("week", 31),
    ]


def test_empty_periods_return_no_rows(spark):
    assert build_period_rows(spark, {}).count() == 0


@pytest.mark.parametrize("grain", GRAINS)
def test_split_boundaries_match_spark_bucket_starts(spark, grain):
    period = Period.last(3, grain, TODAY)
    starts = (
        build_date_spine(spark, period, "day")
        .select(bucket_start("day", grain))
        .distinct()
    )
    assert [(part.since,) for part in period.split(grain)] == collect_sorted_tuples(
        starts
    )
    assert len(period.split(grain)) == 3 and period.until == TODAY
