"""Test the full attribution waterfall with one synthetic contact per rule and brute-force checks."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from operator import itemgetter

import pytest

from funnelhouse import Period, open_feeds
from funnelhouse.plans.leads import attribution, detail, ladders, queries
from funnelhouse.plans.revenue.conversions import contact_conversions
from funnelhouse.plans.reviews.queries import management_period_report
from tests.support.compare import (
    index_by_key,
    collect_dicts,
    sql_rows,
    collect_sorted_tuples,
)
from tests.support.landing import JULY, TODAY, LandingBuilder

OLD_DATE = "2026-01-05"


def build_attributions(*sources: str) -> dict:
    return {"attributions": [{"source": source} for source in sources]}


def declared(source: str) -> dict:
    return {"custom_fields": [{"id": "x_4", "value": source}]}


# Case name: (expected source, input records). 'contact' holds contact fields.
CASES = {
    "junk_beats_all": (
        "No Activity",
        {"form": {"campaign": "Ad"}, "deal": ("Junk Leads", "Nurture")},
    ),
    "paid_form": ("Paid Social", {"form": {"source": "Paid Social"}, "walk_in": True}),
    "form_campaign": (
        "Paid Social",
        {"form": {"source": "Organic Search", "campaign": "Any"}},
    ),
    "only_a_chat": ("Queries", {"thread": "TYPE_FACEBOOK"}),
    "nothing_yet": ("Unknown", {"thread": "TYPE_EMAIL"}),
    "facebook_chat": ("Paid Social", {"thread": "TYPE_FACEBOOK", "deal": ()}),
    "facebook_click": (
        "Paid Social",
        {"form": {"source": "Referral", "referrer": "m.fb.example"}},
    ),
    "running_campaign": (
        "Paid Social",
        {"form": {"url": "/?utm_campaign=spring+%7C+SALE"}},
    ),
    "listing_form": (
        "Organic Search",
        {"form": {"source": "Referral", "campaign": "GMB_maps"}},
    ),
    "listing_touch": (
        "Organic Search",
        {"contact": {"attributions": [{"medium": "gbp"}]}},
    ),
    "assistant": (
        "Organic Search",
        {"form": {"source": "Referral", "url": "/?utm_source=chatgpt.com"}},
    ),
    "referral": (
        "Referral",
        {"form": {"source": "Referral", "url": "/?utm_source=plumbing"}},
    ),
    "direct": ("Direct", {"form": {"source": "Direct traffic"}, "walk_in": True}),
    "walk_in": (
        "Walk-in",
        {"form": {"source": "Podcast"}, "walk_in": True, "thread": "TYPE_TIKTOK"},
    ),
    "social_chat": (
        "Social media",
        {"form": {"source": "Podcast"}, "thread": "TYPE_WHATSAPP"},
    ),
    "other_form_source": ("Podcast", {"form": {"source": "Podcast"}}),
    "anonymous_chat": (
        "Queries",
        {"contact": {"email": "", "source": "Meta"}, "thread": "TYPE_SMS"},
    ),
    "instant_form": (
        "Paid Social",
        {"contact": {"source": "Meta Ads"} | build_attributions("Referral")},
    ),
    "website_class": ("Organic Search", {"contact": {"source": "Homepage"}}),
    "first_touch": (
        "Direct",
        {"contact": build_attributions("direct traffic", "Referral"), "deal": ()},
    ),
    "latest_touch": (
        "Referral",
        {"contact": build_attributions("CRM UI", "REFERRAL"), "deal": ()},
    ),
    "old_deal": (
        "Returning Client",
        {"deal": ("New Lead", "L2C-Visa", OLD_DATE), "booking": True},
    ),
    "booked_unasked": (
        "Direct Bookings",
        {"booking": True, "paid": True, "thread": "TYPE_EMAIL"},
    ),
    "paid_in_funnel": (
        "Unknown",
        {"paid": True, "deal": (), "contact": declared("Walk-in")},
    ),
    "paid_outside": (
        "Legacy CRM",
        {"paid": True, "deal": ("Imported", "Legacy Import")},
    ),
    "asked_and_booked": ("Queries", {"booking": True, "thread": "TYPE_CALL"}),
    "declared": (
        "Web Chat",
        {"contact": declared("Chatbot"), "deal": (), "thread": "TYPE_SMS"},
    ),
    "reception": ("Walk-in", {"contact": {"source": "Check-in App"}, "deal": ()}),
    "short_name": ("Social media", {"contact": {"source": "IG"}, "deal": ()}),
    "imported": (
        "Unknown",
        {"deal": ("Imported", "Legacy Import"), "thread": "TYPE_SMS"},
    ),
    "texted": ("SMS", {"deal": (), "thread": "TYPE_SMS"}),
    "called": ("Direct call", {"deal": (), "thread": "TYPE_CALL"}),
    "bare_deal": ("Unknown", {"deal": ()}),
}


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory) -> dict[str, dict]:
    landing = LandingBuilder(spark, tmp_path_factory.mktemp("ladder"))
    landing.ad_day("Spring | Sale", OLD_DATE, "1.00")
    for name, (_, inputs) in CASES.items():
        landing.contact(name, **inputs.get("contact", {}))
        if "form" in inputs:
            landing.form(name, **inputs["form"])
        if "deal" in inputs:
            landing.deal(name, *inputs["deal"])
        if "thread" in inputs:
            landing.thread(name, inputs["thread"])
        if "booking" in inputs or "walk_in" in inputs:
            title = "Walk-in" if "walk_in" in inputs else "Call"
            landing.appointment(name, "2026-07-11", "2026-08-20", title=title)
        if "paid" in inputs:
            landing.record("crm_payments", contact_id=name, status="succeeded")

    landing.contact("revived", OLD_DATE)
    landing.form("revived", "2026-07-20")
    landing.appointment(
        "revived", "2026-07-19", "2026-07-21", "showed", title="Earlier booking"
    )
    landing.deal("revived", "Query Open", "Query Management")
    for name, form_name in (
        ("unnamed_form", None),
        ("question", "Query Management (staff)"),
    ):
        landing.contact(name, OLD_DATE)
        landing.form(name, name=form_name)
    landing.contact("moved_on", OLD_DATE)
    landing.form("moved_on", "2026-07-10")
    landing.form("moved_on", "2026-07-31T14:00:00")
    landing.contact("robot", contact_name=" INSTA AI ")
    return index_by_key(
        collect_dicts(detail.lead_detail(landing.warehouse(), JULY, TODAY))
    )


@pytest.mark.parametrize("name", CASES)
def test_each_attribution_rule_assigns_expected_source(cases, name):
    assert cases[name]["refined_source"] == CASES[name][0]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("facebook_click", "social_platform", "Facebook"),
        ("social_chat", "social_platform", "WhatsApp"),
        ("texted", "social_platform", "Other social"),
        ("called", "query_channel", "Call"),
        ("running_campaign", "campaign", "spring | SALE"),
        ("assistant", "utm_source", "chatgpt.com"),
        ("assistant", "is_google_organic", False),
        ("bare_deal", "is_google_organic", False),
        ("listing_form", "is_google_organic", True),
        ("listing_touch", "is_google_organic", True),
        ("walk_in", "notes", "Walk-in"),
        ("walk_in", "calendar_name", "Ada - Online"),
        ("walk_in", "appt_upcoming", True),
    ],
)
def test_descriptive_columns(cases, name, column, expected):
    assert cases[name][column] == expected


@pytest.mark.parametrize("name", ["unnamed_form", "question", "moved_on", "robot"])
def test_excludes_contacts_that_are_not_leads_in_period(cases, name):
    assert name not in cases


def test_ignores_appointment_booked_before_reactivation(cases):
    lead = cases["revived"]
    assert len(lead) == 32
    assert lead["is_revived"] and lead["booked_in_range"] and lead["is_query_only"]
    assert not (lead["appt_booked"] or lead["appt_showed"] or lead["appt_upcoming"])
    null_cols = (
        "calendar_name",
        "appt_status",
        "appt_start_date",
        "appt_booked_date",
        "pipeline",
    )
    assert [lead[column] for column in null_cols] == [None] * 5


@pytest.fixture(scope="module", params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def leads(spark, data_dir) -> list[dict]:
    return collect_dicts(queries.lead_detail_full(spark, data_dir))


def get_candidate_sources(row: dict, matches_ad_campaign: bool):
    """Yield candidate sources in priority order, with falsy values for rules that do not match."""
    lowered = {
        name: value.lower() if isinstance(value, str) else ""
        for name, value in row.items()
    }
    form_source = row["form_source"]
    channel = row["channel"]
    pipeline = row["pipeline_name"]
    has_inquiry = channel not in (None, "Email")
    has_submission = row["submission_id"] is not None
    is_inquiry_only = has_inquiry and not has_submission and pipeline is None
    traffic_labels = {
        s: s
        for s in ("Paid Social", "Organic Search", "Referral", "Social media", "Direct")
    }
    traffic_labels["Direct traffic"] = "Direct"
    source_by_class = dict.fromkeys(("organic_seo", "website_form"), "Organic Search")
    source_by_class = (source_by_class | {"meta_paid": "Paid Social"}).get(
        row["source_class"]
    )

    def matches(column: str, pattern: str) -> bool:
        return bool(re.search(pattern, lowered[column]))

    def is_organic(campaign_cols: list[str], medium_cols: list[str]) -> bool:
        return any(matches(c, "^(gmb|gbp)") for c in campaign_cols) or any(
            matches(m, "^(gmb|gbp|organic)$") for m in medium_cols
        )

    has_organic_touch = is_organic(
        ["attribution_campaign"], ["first_medium", "latest_medium"]
    )
    sites = "|".join(ladders.SEARCH_ENGINES)
    assistants = "|".join(ladders.AI_ASSISTANTS)

    yield row["stage_name"] == "Junk Leads" and "No Activity"
    yield (
        form_source == "Paid Social" or matches("form_campaign", "^(?!gmb|gbp).")
    ) and "Paid Social"
    if not any(
        (
            has_submission,
            pipeline,
            row["has_appointment"],
            row["has_paid"],
            source_by_class,
            has_organic_touch,
        )
    ):
        yield "Queries" if has_inquiry else "Unknown"
    from_facebook = matches("referrer", r"facebook|fb\.") or matches(
        "url_source", "^(fb|facebook)$"
    )
    yield (
        matches_ad_campaign or row["email"] and (from_facebook or channel == "Facebook")
    ) and "Paid Social"
    if has_organic_touch or is_organic(
        ["form_campaign", "url_campaign"], ["url_medium"]
    ):
        yield "Organic Search"
    if matches("referrer", sites) or matches("url_source", f"^({sites})$|{assistants}"):
        yield form_source == "Referral" and "Organic Search"
    yield traffic_labels.get(form_source)
    yield row["walked_in"] and "Walk-in"
    yield row["email"] and matches(
        "channel", "instagram|whatsapp|tiktok"
    ) and "Social media"
    yield form_source
    yield is_inquiry_only and not row["email"] and "Queries"
    yield source_by_class
    for touch_col in ("first_source", "latest_source"):
        yield from (
            label
            for name, label in traffic_labels.items()
            if name.lower() == lowered[touch_col]
        )
    yield row["first_deal"] and row["first_deal"] < JULY.since and "Returning Client"
    if not has_submission and not has_inquiry:
        yield row["has_appointment"] and "Direct Bookings"
        yield row["has_paid"] and (
            "Unknown" if matches("pipeline_name", "^(l2c|clt)") else "Legacy CRM"
        )
    yield is_inquiry_only and "Queries"
    yield ladders.DECLARED_SOURCES.get(row["declared_source"])
    yield {"check-in app": "Walk-in", "fb": "Paid Social", "ig": "Social media"}.get(
        lowered["source"]
    )
    if not matches("pipeline_name", "^legacy"):
        phone_source = (
            "SMS" if row["last_message_type"] == "TYPE_SMS" else "Direct call"
        )
        yield {"Phone/SMS": phone_source, "Web Chat": "Web Chat", "Email": "Email"}.get(
            channel
        )
    yield "Unknown"


def is_real(lead: dict) -> bool:
    return lead["refined_source"] not in ("No Activity", "Queries")


def is_fresh(lead: dict) -> bool:
    has_email = bool((lead["email"] or "").strip())
    return is_real(lead) and has_email and (lead["is_created"] or lead["is_revived"])


@pytest.fixture(scope="module")
def is_headline(data_dir):
    known_campaign_keys = {
        row["campaign_key"] for row in sql_rows(data_dir, "campaign_accounts")
    }

    def predicate(lead: dict) -> bool:
        key = re.sub(
            r"%(7c|2f|2b|20|26)|[^a-z0-9]", "", (lead["campaign"] or "").lower()
        )
        return is_fresh(lead) and (
            lead["refined_source"] != "Paid Social" or key in known_campaign_keys
        )

    return predicate


def test_scorecards_support_complete_attribution(spark, data_dir, leads, is_headline):
    wh = open_feeds(spark, data_dir).with_complete_attribution()
    expected = sorted(
        (lead["contact_id"], lead["refined_source"])
        for lead in filter(is_headline, leads)
    )
    assert (
        collect_sorted_tuples(
            attribution.headline_leads(wh, JULY), "contact_id", "lead_source"
        )
        == expected
    )
    kpis = dict(
        collect_sorted_tuples(
            queries.executive_kpis_complete(spark, data_dir), "metric", "current_value"
        )
    )
    assert kpis["leads"] == len(expected)


def test_drilldown_counts_headline_leads(spark, data_dir, leads, is_headline):
    counts, bookings = Counter(), Counter()
    for lead in filter(is_headline, leads):
        source = lead["refined_source"]
        segments = [("source", source)]
        segments += [("social_platform", lead["social_platform"])] * (
            source == "Social media"
        )
        segments += [("campaign", lead["campaign"])] * (source == "Paid Social")
        counts.update(segments)
        bookings.update(segments * lead["appt_booked"])
    rows = collect_dicts(
        queries.lead_drilldown(spark, data_dir).filter("tag = 'current'")
    )
    actual = {
        (row["dimension"], row["label"]): (row["leads"], row["booked"]) for row in rows
    }
    assert actual == {
        segment: (counts[segment], bookings[segment]) for segment in counts
    }


def test_inquiries_count_headline_leads_and_queries(
    spark, data_dir, leads, is_headline
):
    inquiries = [
        lead
        for lead in leads
        if is_headline(lead) or lead["refined_source"] == "Queries"
    ]
    channel_counts = Counter(
        lead["query_channel"] for lead in inquiries if lead["query_channel"]
    )
    rows = collect_dicts(queries.inquiry_channels(spark, data_dir))
    assert {r["channel"]: r["inquiries"] for r in rows} == {
        **channel_counts,
        "Total": channel_counts.total(),
    }


def test_counts_valid_leads_by_outcome(spark, data_dir, leads):
    outcome_by_status = {
        "open": "open",
        "won": "won",
        "lost": "lost",
        "abandoned": "lost",
    }
    expected = Counter()
    for lead in filter(is_real, leads):
        outcome = outcome_by_status.get(
            (lead["status"] or "").lower(), "no_opportunity"
        )
        expected.update(["all", outcome, *["booked"] * lead["appt_booked"]])
    rows = collect_dicts(queries.lead_outcomes(spark, data_dir))
    assert Counter({row["outcome"]: row["leads"] for row in rows}) == expected


def get_source_group(source: str, **overrides: str) -> str:
    group_by_source = {
        "Social media": "Social Media",
        "Referral": "Referrals",
        **overrides,
    }
    return group_by_source.get(
        source,
        source if source in ("Organic Search", "Walk-in", "Direct") else "Others",
    )


def test_management_report_buckets_one_cohort_per_grain(spark, data_dir):
    rows = collect_dicts(management_period_report(spark, data_dir).sort("period_start"))
    periods_by_grain = {
        grain: [r for r in rows if r["grain"] == grain]
        for grain in {r["grain"] for r in rows}
    }
    get_bounds = itemgetter("period_start", "period_end")
    assert {
        grain: (len(periods), *get_bounds(periods[0]))
        for grain, periods in periods_by_grain.items()
    } == {
        "day": (14, date(2026, 7, 23), date(2026, 7, 23)),
        "week": (8, date(2026, 6, 13), date(2026, 6, 19)),
        "month": (6, date(2026, 3, 1), date(2026, 3, 31)),
        "quarter": (4, date(2025, 10, 1), date(2025, 12, 31)),
        "year": (2, date(2025, 1, 1), date(2025, 12, 31)),
    }
    assert {periods[-1]["period_end"] for periods in periods_by_grain.values()} == {
        TODAY
    }

    wh = open_feeds(spark, data_dir)
    cohort_period = Period(date(2026, 6, 13), TODAY)
    cohort_leads = list(
        filter(is_fresh, collect_dicts(detail.lead_detail(wh, cohort_period, TODAY)))
    )
    ads = sql_rows(data_dir, "daily_ad_rows")
    conversions = collect_dicts(contact_conversions(wh, cohort_period))
    for week in periods_by_grain["week"]:
        start_date, end_date = week["period_start"], week["period_end"]
        week_leads = [
            lead for lead in cohort_leads if start_date <= lead["lead_date"] <= end_date
        ]
        paid_leads = [
            lead for lead in week_leads if lead["refined_source"] == "Paid Social"
        ]
        assert (week["paid_leads"], week["organic_leads"]) == (
            len(paid_leads),
            len(week_leads) - len(paid_leads),
        )
        assert week["paid_booked"] == sum(lead["appt_booked"] for lead in paid_leads)
        assert week["paid_showed"] + week["organic_showed"] == sum(
            lead["appt_showed"] for lead in week_leads
        )
        spend = sum(
            ad["spend"] for ad in ads if start_date <= ad["report_date"] <= end_date
        )
        assert week["ad_spend"] == spend * Decimal("1.52")
        conversion_counts = Counter(
            row["conv_type"]
            for row in conversions
            if start_date <= row["changed_date"] <= end_date
        )
        assert (week["coes"], week["pocs"]) == (
            conversion_counts["COE"],
            conversion_counts["POC"],
        )
