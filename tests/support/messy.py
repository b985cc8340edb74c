"""Generate random synthetic feeds that are far dirtier than production data.

Values are drawn from small pools so that ties, duplicate keys and join matches are common. Any
field may be null, a third of the records are skewed to one contact, and most timestamps fall on a
day boundary.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from funnelhouse.sources import feeds
from tests.support.landing import PIPELINES, LandingBuilder, at

NUM_CONTACTS = 260
DAYS = (
    "2023-12-31",
    "2025-10-01",
    "2026-03-02",
    "2026-05-07",
    "2026-05-30",
    "2026-05-31",
    "2026-06-10",
    "2026-06-20",
    "2026-06-30",
    "2026-06-30",
    "2026-07-01",
    "2026-07-05",
    "2026-07-06",
    "2026-07-10",
    "2026-07-14",
    "2026-07-15",
    "2026-07-20",
    "2026-07-22",
    "2026-07-30",
    "2026-07-31",
    "2026-08-02",
    "2026-08-03",
    "2026-08-05",
)
TIMES_OF_DAY = ("00:00:00", "03:00:00", "13:59:59.999999", "14:00:00", "23:59:59")
USERS = ("u_ada", "u_bo", "u_cy", "u_nameless", "u_gone")
CALENDARS = ("k_ada", "k_ada", "k_bo", "k_bo", "k_desk", "k_unnamed", "k_gone")
CITIES = (
    "Melbourne",
    "VIC",
    "vic ",
    "New South Wales",
    "nsw",
    "Sydney or Melb",
    "Zürich",
    "",
)
CAMPAIGNS = (
    "Study | MEL",
    "study%20%7C%20mel",
    "Visa 18+",
    "Only Listed",
    "gmb_maps",
    "é",
    "",
)
TRAFFIC_SOURCES = (
    "Paid Social",
    "paid social",
    "Organic Search",
    "Organic Search",
    "Social media",
    "Referral",
    "Direct traffic",
    "Direct",
    "Email Marketing",
    "Podcast",
    "CRM UI",
    "",
    "",
    "",
)
SOURCES = (
    "Facebook",
    "lead FB",
    "fb",
    "ig",
    "IG_story",
    "SEO",
    "Website",
    "Contact Us",
    "chat",
    "Referred",
    "Quiz",
    "Check-in App",
    "Front desk",
    "Import",
    "",
    "",
)
MESSAGE_TYPES = (
    "TYPE_SMS",
    "TYPE_CALL",
    "type_email",
    "TYPE_FB_MESSENGER",
    "TYPE_INSTAGRAM",
    "TYPE_GMB",
    "TYPE_WHATSAPP",
    "TYPE_TIKTOK",
    "TYPE_LIVE_CHAT",
    "type_activity_contact",
    "",
)
ACTION_TYPES = (
    "lead",
    "offsite_conversion.fb_pixel_lead",
    "offsite_conversion.fb_pixel_custom",
    "offsite_conversion.view",
    "onsite_conversion.messaging_conversation_started_7d",
    "offsite_lead_add_20_s_calls",
    "video_view",
)
PATHS = ("", "/", "/Courses/", "/courses", "/visa//", "/blog/é")


def build_messy_landing(spark: SparkSession, folder: Path, seed: int) -> LandingBuilder:
    landing = LandingBuilder(spark, folder)
    landing.pending[feeds.CATALOG] += _edge_case_catalog_rows()
    generator = _RandomRowGenerator(seed)
    for feed, num_records, make_row in (
        (feeds.CONTACTS, NUM_CONTACTS, generator.contact),
        (feeds.OPPORTUNITIES, 500, generator.opportunity),
        (feeds.CONVERSATIONS, 250, generator.conversation),
        (feeds.MESSAGES, 1200, generator.message),
        (feeds.APPOINTMENTS, 450, generator.appointment),
        (feeds.PAYMENTS, 200, generator.payment),
        (feeds.SUBMISSIONS, 380, generator.submission),
        (feeds.AD_LEADS, 120, generator.ad_lead),
        (feeds.AD_INSIGHTS, 300, generator.ad_row),
        (feeds.WEB_REPORTS, 900, generator.web_row),
        (feeds.LANDED_FILES, 90, generator.landed_file),
    ):
        record_ids = [
            *range(num_records),
            *generator.choices(range(num_records), k=num_records // 3),
        ]
        generator.shuffle(record_ids)
        for record_id in record_ids:
            fields = {
                "id": generator.maybe(f"id{record_id}", 0.02),
                "pulled_at": generator.time(),
            }
            landing.add(feed, **(fields | make_row()))
        rows = landing.pending[feed]
        rows += generator.sample(rows, len(rows) // 20)
        generator.shuffle(rows)
    return landing


def _edge_case_catalog_rows() -> list[dict]:
    duplicate_stages = [
        {"id": "a", "name": None},
        None,
        {"id": "a", "name": "Won"},
        {"id": "b", "name": "Won"},
    ]
    return [
        {"kind": "pipeline", "id": "unnamed", "stages": duplicate_stages},
        {"kind": "pipeline", "id": "draft", "name": "Accounts", "stages": []},
        {
            "kind": "user",
            "id": "u_cy",
            "name": "Cy Éxample",
            "first_name": "CY",
            "deleted": True,
        },
        {"kind": "user", "id": "u_nameless", "name": ""},
        {"kind": "calendar", "id": "k_desk", "name": "Desk", "is_active": False}
        | {"member_ids": ["u_gone", None, "u_nameless", "u_bo", "u_ada"]},
        {"kind": "calendar", "id": "k_unnamed"},
        {"kind": "consultant", "id": "cy", "match_text": "", "is_paid": True}
        | {"member_ids": ["k_bo", "k_unnamed", "u_cy", None]},
        {"kind": "consultant", "id": "idle"},
        {"kind": "team", "id": "extra", "member_ids": ["u_bo", None, "u_never"]},
        {"kind": "form", "id": "f_blank", "name": ""},
        {"kind": "survey", "id": "s_query", "name": "Query Management feedback"},
        {"kind": "field", "id": "x_5", "field_key": "", "name": "VISA of utm_source"},
        {"kind": "ad_account", "id": "act_unnamed"},
    ]


class _RandomRowGenerator(random.Random):
    """Generate random rows as dicts, with one method per feed."""

    def maybe(self, value, null_rate: float = 0.07):
        return None if self.random() < null_rate else value

    def fields(self, **values) -> dict:
        """Build a record, sampling one value from each tuple. Any field may be set to null."""
        sampled = {
            k: self.choice(v) if isinstance(v, tuple) else v for k, v in values.items()
        }
        return {name: self.maybe(value) for name, value in sampled.items()}

    def some(self, make_item, max_items: int = 3) -> list:
        return [self.maybe(make_item()) for _ in range(self.randint(0, max_items))]

    def time(self):
        return at(f"{self.choice(DAYS)}T{self.choice(TIMES_OF_DAY)}")

    def day(self) -> date:
        return date.fromisoformat(self.choice(DAYS))

    def amount(self) -> Decimal:
        return Decimal(self.choice(("0", "0", "10.50", "99.99", "200", "-5")))

    def person(self) -> str:
        return (
            "id7" if self.random() < 1 / 3 else f"id{self.randrange(NUM_CONTACTS + 15)}"
        )

    def email(self) -> str:
        address = f"p{self.randrange(400)}@example.com"
        return self.choice(
            (*[address] * 8, address.upper(), f"{address} ", "", "\u00a0")
        )

    def phone(self) -> str:
        number = f"9{self.randrange(500):08d}"
        formats = ("+61 {}", "0{}", "+92-{}", "0091{}", "({})")
        return self.choice(
            (*(fmt.format(number) for fmt in formats), number[1:], number[2:])
        )

    def contact(self) -> dict:
        def make_attribution() -> dict:
            mediums = ("paid", "paid", "paid", "", "", "GBP")
            campaigns = (*CAMPAIGNS[:3], *[""] * 12, "gbp_profile")
            return self.fields(
                utm_session_source=TRAFFIC_SOURCES,
                source=TRAFFIC_SOURCES,
                medium=mediums,
                utm_medium=("cpc", ""),
                form_name=("Plan", ""),
                form=("Old plan", ""),
                utm_campaign=campaigns,
                campaign=campaigns,
            )

        def make_custom_field() -> dict:
            field_id, values = self.choice(
                [
                    ("x_0", ("Organic", "cpc", "cpc", "")),
                    ("x_1", CAMPAIGNS),
                    ("x_2", ("485", "Apprentice", "Student", "partner", "Unsure", "")),
                    (
                        "x_3",
                        (
                            "Study | MEL -- Reel",
                            " -- Reel",
                            "Paid Social",
                            "Study Plan",
                        ),
                    ),
                    ("x_4", ("Walk-in", "Meta Ads", "Chatbot", "Radio")),
                    ("x_5", ("Bridging",)),
                    ("own_visa_key", ("Permanent",)),
                ]
            )
            return self.fields(id=field_id, value=values, field_value=values)

        tags = (
            " VIP\u2003",
            "vip",
            "",
            "Follow-Up-2",
            "x-follow-up-10 follow-up-3",
            "follow-up-x",
        )
        return self.fields(
            contact_name=(
                *["Zoë Example"] * 12,
                " Insta User\u00a0",
                ' a,"b"\r\nc\\ ',
                "",
            ),
            email=self.email(),
            phone=self.phone(),
            date_added=self.time(),
            date_updated=self.time(),
            source=SOURCES,
            assigned_to=USERS,
            city=CITIES,
            tags=self.some(lambda: self.choice(tags)),
            custom_fields=self.some(make_custom_field, 4),
            attributions=self.some(make_attribution, 2),
        )

    def opportunity(self) -> dict:
        pipeline = self.choice(
            (*["L2C-Education"] * 6, "L2C-Visa", *PIPELINES, "unnamed", "gone")
        )
        timestamp_columns = (
            "created_at",
            "updated_at",
            "last_stage_change_at",
            "last_status_change_at",
        )
        return self.fields(
            contact_id=self.person(),
            name=("Deal", ""),
            pipeline_id=pipeline,
            stage_id=(*PIPELINES.get(pipeline, ["a", "b"]), "Query Open"),
            status=(
                "open",
                "open",
                "OPEN",
                "won",
                "Won",
                "lost",
                "abandoned",
                "paused",
            ),
            monetary_value=self.amount(),
            assigned_to=USERS,
            source=(*SOURCES[:4], " Study | MEL -- Reel ", "Visa  -- ", "\u00a0"),
            lost_reason=(
                "Not eligible",
                "GHOSTED, price",
                "too expensive",
                "other agent",
                "moved",
            ),
            country=("AU", ""),
            city=CITIES,
            contact=self.fields(country=("NZ", ""), city=CITIES),
            followers=self.some(lambda: self.choice((*USERS, "")), 2),
            **{name: self.time() for name in timestamp_columns},
        )

    def conversation(self) -> dict:
        def make_timestamp_strings() -> tuple[str, ...]:
            time = self.time()
            millis = str(int(time.timestamp() * 1000))
            iso = time.strftime("%Y-%m-%dT%H:%M:%S")
            parseable = (millis, f"\u00a0{millis} ", f"{iso}.250Z", f"{iso}+10:00", iso)
            return (*parseable, iso[:10], "2026-13-40T25:00:00Z", "soon", "9" * 25, "")

        return self.fields(
            contact_id=self.person(),
            conv_type=(*["TYPE_PHONE"] * 20, *MESSAGE_TYPES),
            last_message_type=MESSAGE_TYPES,
            last_message_date=make_timestamp_strings(),
            date_added=make_timestamp_strings(),
        )

    def message(self) -> dict:
        stages = (
            *PIPELINES["L2C-Education"],
            "New Lead",
            "pre sales",
            "Non Responders",
            "",
        )
        data = self.fields(
            id=f"id{self.randrange(520)}",
            pipeline=("L2C-Education", "L2C-Visa", "Nurture"),
            stage=self.fields(
                old_stage_name=(*stages, None, None), new_stage_name=stages
            ),
        )
        return self.fields(
            conversation_id=("t1", "t2"),
            contact_id=self.person(),
            user_id=USERS,
            message_type=MESSAGE_TYPES,
            alt_type=MESSAGE_TYPES,
            direction=("outbound", "outbound", "inbound", "INBOUND"),
            date_added=self.time(),
            activity=self.maybe(self.fields(data=data), 0.5),
        )

    def appointment(self) -> dict:
        def make_amounts() -> dict | None:
            names = ("amountpaid", "amount_paid", "total_amount", "amount")
            return self.maybe(
                {name: self.maybe(self.amount(), 0.6) for name in names}, 0.4
            )

        return self.fields(
            contact_id=self.person(),
            calendar_id=CALENDARS,
            appointment_status=(
                "confirmed",
                "confirmed",
                "showed",
                "showed",
                "Showed",
                "show",
                "noshow",
                "No Show",
                "cancelled",
                "Canceled",
                "Invalid",
            ),
            start_time=self.time(),
            date_added=self.time(),
            title=(*["Consultation"] * 8, "Walk In", "FOLLOW-UP call"),
            payment_details=make_amounts(),
            payment=make_amounts(),
            meta={"payment": make_amounts()},
        )

    def payment(self) -> dict:
        row = self.fields(
            alt_id=f"id{self.randrange(200)}",
            contact_id=self.person(),
            amount=self.amount(),
            amount_refunded=self.amount(),
            currency=("AUD",),
            status=("succeeded", "succeeded", "SUCCEEDED", "failed"),
            created_at=self.time(),
        )
        return row | ({"id": self.choice(("", None))} if self.random() < 0.2 else {})

    def submission(self) -> dict:
        utm_params = {
            "utm_source": (
                "ig",
                "FB",
                "google",
                "my+linkedin%2Bx",
                "chatgpt.com",
                "email",
                "",
            ),
            "utm_medium": ("paid+social", "gbp", ""),
            "utm_campaign": (*CAMPAIGNS, "Visa+18%2B"),
            "utm_content": ("Reel+1", ""),
        }
        query = "&".join(
            f"{k}={self.choice(v)}"
            for k, v in utm_params.items()
            if self.random() < 0.3
        )
        url = f"https://www.example.com{self.choice(PATHS)}?{query}{self.choice(('', '#top'))}"
        attribution = self.fields(
            session_source=TRAFFIC_SOURCES,
            campaign=(*CAMPAIGNS, *[""] * 5, *[None] * 5),
            utm_content=("Reel", ""),
            form_name=("Study Plan", "Study Plan", "Query Management (staff)", "", ""),
        )
        event = self.fields(
            parent_name=("\u00a0Ask us ", "\u00a0", ""),
            event_source=TRAFFIC_SOURCES,
            referrer=(
                *[""] * 6,
                "https://l.Instagram.example",
                "m.fb.example",
                "bing",
                "youtube",
            ),
            page=self.fields(url=(url, url, url, "")),
        )
        details = self.fields(
            product_type=("form", "form", "chat-widget"),
            facebook_form_name=("", "", "", "Instant form"),
            last_attribution=attribution,
            event_data=event,
        )
        return {"kind": self.choice(("form", "form", "form", "survey"))} | self.fields(
            contact_id=self.person(),
            form_id=(
                "f_plan",
                "f_blank",
                "s_quiz",
                "s_quiz",
                "s_query",
                "cwf-1",
                "gone",
            ),
            created_at=self.time(),
            details=details,
        )

    def ad_lead(self) -> dict:
        def make_answer() -> dict:
            name = self.choice(
                ("email", "Work_EMAIL", "PHONE", "phone", "phone_or_email", "name")
            )
            make_value = self.email if "email" in name.lower() else self.phone
            return self.fields(name=name, answers=self.some(make_value, 2))

        return self.fields(campaign_id=("1", "2"), created_time=self.time()) | {
            "field_data": self.maybe([self.maybe(make_answer()) for _ in range(5)])
        }

    def ad_row(self) -> dict:
        metric_values = ("0", "1", "2", "2", "70", "", "n/a")

        def make_actions() -> list:
            return self.some(
                lambda: self.fields(action_type=ACTION_TYPES, value=metric_values), 6
            )

        grain = self.choice(("day", "day", "day", "window"))
        account_id = self.choice(
            ("act_1", "act_1", "act_2", "act_2", "act_unnamed", "act_gone")
        )
        return {"grain": grain, "account_id": account_id} | self.fields(
            campaign_id=("1", "2", "3", ""),
            campaign_name=(*CAMPAIGNS[:3], "Retired", "é"),
            objective=("OUTCOME_LEADS", "outcome_leads", "OUTCOME_TRAFFIC"),
            date_start=self.day(),
            date_stop=self.day(),
            country=("AU", ""),
            spend=("0.00", "12.34", "50.00", "7.50", "n/a"),
            **dict.fromkeys(
                ("impressions", "reach", "click_count", "link_clicks"), metric_values
            ),
            **{
                name: make_actions()
                for name in ("actions", "video_thruplay", "video_p50", "video_p95")
            },
        )

    def web_row(self) -> dict:
        report = self.choice(
            ("daily", "sessions", "pages", "events", "search", "search", "novel")
        )
        day = self.day()
        valid_date = day.isoformat()
        misformatted_date = day.strftime("%Y%m%d")
        if report != "search":
            valid_date, misformatted_date = misformatted_date, valid_date
        metric_columns = (
            "sessions",
            "engaged_sessions",
            "total_users",
            "active_users",
            "new_users",
            "page_views",
            "key_events",
            "event_count",
            "click_count",
            "impressions",
        )
        dimensions_by_report = {
            "sessions": {"city": (*CITIES, "(none)"), "session_source": ("google", "")},
            "pages": {"page_path": PATHS},
            "events": {
                "event_name": ("contact_us", "Contact_Us", "generate_lead", "scroll")
            },
            "search": {
                "dimension_name": ("query", "query", "page", "device"),
                "dimension_value": f"term {self.randrange(70)}",
            },
        }
        pulled_at = at(day.isoformat()) + timedelta(
            days=self.choice((0, 2, 3, 14, 15)), hours=23
        )
        return {
            "site": self.choice("ab"),
            "report": report,
            "pulled_at": pulled_at,
        } | self.fields(
            report_date=(
                *[valid_date] * 12,
                misformatted_date,
                "20260231",
                "2026-7-1",
                "",
            ),
            bounce_rate=(Decimal("0.3333"), Decimal(1)),
            avg_position=(Decimal("1.25"), Decimal(40)),
            **dimensions_by_report.get(report, {}),
            **dict.fromkeys(metric_columns, (0, 1, 2, 30)),
        )

    def landed_file(self) -> dict:
        json_factories = {
            "charges": self.charge,
            "balance": self.ledger_entry,
            "search_ads": self.search_ad,
            "ad_campaigns": self.listed_campaign,
        }
        csv_factories = {
            "outside_list": self.outside_list,
            "wide_report": self.wide_report,
        }
        feed = self.choice(("charges", "charges", *json_factories, *csv_factories))
        if feed in csv_factories:
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator=self.choice(("\n", "\r\n"))).writerows(
                csv_factories[feed]()
            )
            body = buffer.getvalue()
        else:
            page = json.dumps(
                {"data": self.some(json_factories[feed], 25), "has_more": False}
            )
            body = self.choice(
                (*[page] * 8, page[:-9], '{"error": "slow down"}', f"[{page}]")
            )
        return {
            "feed": feed,
            "file_name": f"{feed}/{self.randrange(12)}",
            "body": self.maybe(body),
        }

    def charge(self) -> dict:
        return self.fields(
            id=f"ch{self.randrange(400)}",
            status=(*["succeeded"] * 6, "Succeeded", "failed"),
            paid=(*[True] * 6, False),
            amount=(11000, 22050, 1),
            amount_refunded=(0, 0, 0, 11000),
            created=int(self.time().timestamp()),
            metadata=self.fields(contactId=self.person()),
        )

    def ledger_entry(self) -> dict:
        return self.fields(
            id=f"txn{self.randrange(200)}",
            **dict.fromkeys(("amount", "fee", "net"), (22000, 404, -1999)),
            created=int(self.time().timestamp()),
            description=(
                " Ada Example  - Call - 1",
                "Refund for charge (BO - Call)",
                "Cy - Call",
                "Tip",
                "Ada - INVOICE 7",
                "REFUND FOR CHARGE (",
                "\u00a0",
            ),
        )

    def search_ad(self) -> dict:
        return self.fields(
            segments=self.fields(date=(*DAYS[:6], "2026-02-30", "soon")),
            campaign=self.fields(id=(1, 55_000_000_001), name="Search"),
            metrics=self.fields(
                cost_micros=(1, 18_593_363), clicks=(0, 9), conversions=(0.13, 2)
            ),
        )

    def listed_campaign(self) -> dict:
        return self.fields(
            id=str(self.randrange(30)),
            name=CAMPAIGNS,
            account_id=("act_1", "act_2", "act_gone"),
        )

    def outside_list(self) -> list[list[str]]:
        owners = ("Ada", " ADA ", "Bo, Jr.", 'say "hi"\nthere', "")
        rows = ([self.email(), self.choice(owners), *["x"] * 10] for _ in range(30))
        return [row[: self.choice((0, 1, 2, 10, 12))] for row in rows for _ in range(2)]

    def wide_report(self) -> list[list[str]]:
        cells = ("0", "$1,200.50", " -3 ", "+7%", "12", "n/a", "1e3", "")
        header = [self.choice(("Period", "Metric")), "May, 2026", " June", "July"]
        rows = ([f"Line {n}", *self.choices(cells, k=5)] for n in range(5))
        return [[], header, *(row[: self.randint(0, 6)] for row in rows)]
