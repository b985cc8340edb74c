"""Build a landing directory from rows defined in a test. All personal data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse import Period, Warehouse, open_feeds
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds

JUNE = Period(date(2026, 6, 1), date(2026, 6, 30))
JULY = Period(date(2026, 7, 1), date(2026, 7, 31))
TODAY = date(2026, 8, 5)

PIPELINES = {
    "L2C-Education": [
        "New Lead",
        "Qualifier",
        "Pre Sales (1)",
        "Pre Sales (2)",
        "Booking Link Shared",
        "Appointment Booked",
        "No Show",
        "Post Consultation",
        "Initial Requested",
        "Initial Received",
        "Deposit Paid",
        "COE Received",
        "Cold Leads",
    ],
    "L2C-Visa": [
        "New Lead",
        "Visa Appointment Booked",
        "Post Consultation",
        "Fee Paid",
    ],
    "L2C-Skills": ["New Lead", "Follow up 1", "Pre Sales", "Appointment Booked"],
    "CLT-Admission": [
        "File Opened",
        "COE Payment Received",
        "Requested for COE",
        "COE Received",
    ],
    "CLT-Visa": [
        "File Opened",
        "Payment Received",
        "Application Submitted",
        "COE Received",
    ],
    "Query Management": ["Query Open"],
    "Nurture": ["In Communication", "Non Responders", "Junk Leads"],
    "Legacy Import": ["Imported"],
}


def at(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def small_catalog() -> list[dict]:
    """Build a minimal catalog. Pipelines and stages use names as IDs to keep tests readable."""
    rows = [
        {
            "kind": "pipeline",
            "id": name,
            "name": name,
            "stages": [{"id": s, "name": s} for s in stages],
        }
        for name, stages in PIPELINES.items()
    ]
    for name, office, is_paid in (("Ada", "Melbourne", True), ("Bo", "Sydney", False)):
        key = name.lower()
        rows += [
            {
                "kind": "user",
                "id": f"u_{key}",
                "first_name": name,
                "last_name": "Example",
            },
            {"kind": "calendar", "id": f"k_{key}", "name": f"{name} - Online"},
            {
                "kind": "consultant",
                "id": key,
                "name": name,
                "match_text": key,
                "office": office,
            }
            | {"is_paid": is_paid, "member_ids": [f"k_{key}", f"u_{key}"]},
        ]
    fields = ("utm_medium", "utm_campaign", "visa_type", "latest_source", "lead_source")
    return rows + [
        {"kind": "team", "id": "sales", "member_ids": ["u_ada", "u_bo"]},
        {"kind": "form", "id": "f_plan", "name": "Study Plan"},
        {"kind": "survey", "id": "s_quiz", "name": "Quiz"},
        {"kind": "ad_account", "id": "act_1", "name": "Melbourne"},
        {"kind": "ad_account", "id": "act_2", "name": "Sydney"},
        *(
            {"kind": "field", "id": f"x_{n}", "field_key": key}
            for n, key in enumerate(fields)
        ),
    ]


class LandingBuilder:
    """Buffer raw rows with increasing sequence numbers, so a later row is a newer version."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.pending: dict[str, list[dict]] = {feed: [] for feed in feeds.SCHEMAS}
        self.pending[feeds.CATALOG] = small_catalog()
        self._numbers, self._files = count(1), count()

    def add(self, feed_name: str, /, **fields) -> dict:
        row = {"seq": next(self._numbers), "pulled_at": at("2026-08-01"), **fields}
        self.pending[feed_name].append(row)
        return row

    def record(self, feed_name: str, /, **fields) -> dict:
        """Add a row, generating an ID unless one is provided."""
        return self.add(feed_name, **{"id": f"r{next(self._numbers):05d}", **fields})

    def contact(self, contact_id: str, added: str = "2026-07-10", **fields) -> dict:
        defaults = {"email": f"{contact_id}@example.com", "date_added": at(added)}
        return self.add(feeds.CONTACTS, id=contact_id, **(defaults | fields))

    def deal(
        self,
        contact_id: str,
        stage: str = "New Lead",
        pipeline: str = "L2C-Education",
        created: str = "2026-07-10",
        **fields,
    ) -> dict:
        defaults = {
            "status": "open",
            "created_at": at(created),
            "updated_at": at(created),
        }
        foreign_keys = {
            "contact_id": contact_id,
            "pipeline_id": pipeline,
            "stage_id": stage,
        }
        return self.record(feeds.OPPORTUNITIES, **(defaults | foreign_keys | fields))

    def form(
        self,
        contact_id: str,
        sent: str = "2026-07-10",
        *,
        name: str | None = "Study Plan",
        source: str | None = None,
        campaign: str | None = None,
        url: str | None = None,
        referrer: str | None = None,
        **fields,
    ) -> dict:
        details = {
            "last_attribution": {"form_name": name, "campaign": campaign},
            "event_data": {
                "event_source": source,
                "referrer": referrer,
                "page": {"url": url},
            },
        }
        defaults = {"kind": "form", "contact_id": contact_id, "created_at": at(sent)}
        return self.record(feeds.SUBMISSIONS, **(defaults | fields), details=details)

    def appointment(
        self,
        contact_id: str,
        booked: str,
        held: str,
        status: str | None = "confirmed",
        **fields,
    ) -> dict:
        defaults = {
            "contact_id": contact_id,
            "calendar_id": "k_ada",
            "appointment_status": status,
        }
        timestamps = {"date_added": at(booked), "start_time": at(held)}
        return self.record(feeds.APPOINTMENTS, **(defaults | timestamps | fields))

    def thread(self, contact_id: str, message_type: str) -> dict:
        return self.record(
            feeds.CONVERSATIONS, contact_id=contact_id, last_message_type=message_type
        )

    def move(
        self,
        deal: dict,
        old_stage: str | None,
        new_stage: str,
        changed_at: str,
        **fields,
    ) -> dict:
        """Add a stage change event for a deal."""
        stage = {"old_stage_name": old_stage, "new_stage_name": new_stage}
        activity = {
            "data": {"id": deal["id"], "pipeline": deal["pipeline_id"], "stage": stage}
        }
        defaults = {
            "contact_id": deal["contact_id"],
            "date_added": at(changed_at),
            "activity": activity,
        }
        return self.record(
            feeds.MESSAGES, **(defaults | fields), message_type="TYPE_ACTIVITY_STAGE"
        )

    def ad_day(self, campaign: str, day: str, spend: str, **fields) -> dict:
        defaults = {
            "grain": "day",
            "account_id": "act_1",
            "date_start": date.fromisoformat(day),
        }
        campaign_fields = {
            "campaign_id": campaign,
            "campaign_name": campaign,
            "spend": spend,
        }
        return self.add(feeds.AD_INSIGHTS, **(defaults | campaign_fields | fields))

    def file(self, feed: str, body: str | None, file_name: str = "upload") -> dict:
        return self.add(feeds.LANDED_FILES, feed=feed, file_name=file_name, body=body)

    def page(self, feed: str, *records: dict | None) -> dict:
        return self.file(feed, json.dumps({"data": records, "has_more": False}))

    def write(self) -> str:
        """Flush the rows added since the last call to one new Parquet file per feed."""
        file_name = f"{next(self._files):03d}.parquet"
        for feed, rows in self.pending.items():
            feed_dir = self.folder / f"{feed}.parquet"
            if rows or not feed_dir.exists():
                feed_dir.mkdir(parents=True, exist_ok=True)
                schema = to_arrow_schema(StructType.fromDDL(feeds.SCHEMAS[feed]))
                pq.write_table(pa.Table.from_pylist(rows, schema), feed_dir / file_name)
            self.pending[feed] = []
        return str(self.folder)

    def feeds(self) -> Feeds:
        return Feeds(self.spark, self.write())

    def warehouse(self) -> Warehouse:
        return open_feeds(self.spark, self.write())
