"""Schemas and readers for the raw feeds.

Extracts overlap, so a record can land many times. Every feed except the catalog starts with `seq`,
the ingestion sequence number, and `pulled_at`. The row with the highest `seq` is a record's
current version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from funnelhouse.functions.columns import named
from funnelhouse.operators.observe import QualityRule
from funnelhouse.sources import files

CATALOG = "crm_catalog"
CONTACTS = "crm_contacts"
OPPORTUNITIES = "crm_opportunities"
CONVERSATIONS = "crm_conversations"
MESSAGES = "crm_messages"
APPOINTMENTS = "crm_appointments"
PAYMENTS = "crm_payments"
SUBMISSIONS = "crm_submissions"
AD_INSIGHTS = "ad_insights"
AD_LEADS = "ad_leads"
WEB_REPORTS = "web_reports"
LANDED_FILES = "landed_files"

CRM = (
    CONTACTS,
    OPPORTUNITIES,
    CONVERSATIONS,
    MESSAGES,
    APPOINTMENTS,
    PAYMENTS,
    SUBMISSIONS,
)

_LANDING_COLUMNS = "seq bigint, pulled_at timestamp"
_AMOUNTS_TYPE = """struct<amountpaid decimal(12,2), amount_paid decimal(12,2),
    total_amount decimal(12,2), amount decimal(12,2)>"""
_ACTIONS_TYPE = "array<struct<action_type string, value string>>"

SCHEMAS = {
    CATALOG: """id string, kind string, name string,
        stages array<struct<id string, name string>>, member_ids array<string>,
        first_name string, last_name string, email string, deleted boolean, is_active boolean,
        field_key string, match_text string, office string, service string, is_paid boolean""",
    CONTACTS: f"""{_LANDING_COLUMNS}, id string, contact_name string, email string, phone string,
        date_added timestamp, date_updated timestamp, source string, assigned_to string,
        country string, city string, tags array<string>,
        custom_fields array<struct<id string, value string, field_value string>>,
        attributions array<struct<utm_session_source string, source string, medium string,
            utm_medium string, form_name string, form string, utm_campaign string,
            campaign string>>""",
    OPPORTUNITIES: f"""{_LANDING_COLUMNS}, id string, contact_id string, name string, pipeline_id string,
        stage_id string, status string, monetary_value decimal(12,2), assigned_to string,
        source string, lost_reason string, created_at timestamp, updated_at timestamp,
        last_stage_change_at timestamp, last_status_change_at timestamp, country string,
        city string, contact struct<country string, city string>, followers array<string>""",
    CONVERSATIONS: f"""{_LANDING_COLUMNS}, id string, contact_id string, conv_type string,
        last_message_type string, last_message_date string, date_added string""",
    # The message body is omitted: no table stores it, and it accounts for most of the feed's size.
    MESSAGES: f"""{_LANDING_COLUMNS}, id string, conversation_id string, contact_id string,
        user_id string, message_type string, alt_type string, direction string,
        date_added timestamp,
        activity struct<data struct<id string, pipeline string,
            stage struct<old_stage_name string, new_stage_name string>>>""",
    APPOINTMENTS: f"""{_LANDING_COLUMNS}, id string, contact_id string, calendar_id string,
        appointment_status string, start_time timestamp, end_time timestamp,
        date_added timestamp, title string,
        payment_details {_AMOUNTS_TYPE}, payment {_AMOUNTS_TYPE}, meta struct<payment {_AMOUNTS_TYPE}>""",
    PAYMENTS: f"""{_LANDING_COLUMNS}, id string, alt_id string, contact_id string, contact_email string,
        amount decimal(12,2), amount_refunded decimal(12,2), currency string, status string,
        entity_type string, entity_source_name string, provider string, created_at timestamp,
        fulfilled_at timestamp""",
    SUBMISSIONS: f"""{_LANDING_COLUMNS}, id string, kind string, contact_id string, form_id string,
        email string, created_at timestamp,
        details struct<product_type string, facebook_form_name string,
            last_attribution struct<session_source string, campaign string, utm_content string,
                form_name string>,
            event_data struct<parent_name string, event_source string, referrer string,
                page struct<url string>>>""",
    AD_INSIGHTS: f"""{_LANDING_COLUMNS}, grain string, account_id string, campaign_id string,
        campaign_name string, objective string, date_start date, date_stop date, country string,
        spend string, impressions string, reach string, click_count string, link_clicks string,
        actions {_ACTIONS_TYPE}, video_thruplay {_ACTIONS_TYPE}, video_p50 {_ACTIONS_TYPE},
        video_p95 {_ACTIONS_TYPE}""",
    AD_LEADS: f"""{_LANDING_COLUMNS}, id string, ad_id string, campaign_id string, form_id string,
        created_time timestamp, field_data array<struct<name string, answers array<string>>>""",
    WEB_REPORTS: f"""{_LANDING_COLUMNS}, site string, report string, report_date string,
        session_source string, session_medium string, country string, city string,
        page_path string, event_name string, dimension_name string, dimension_value string,
        sessions bigint, engaged_sessions bigint, total_users bigint, active_users bigint,
        new_users bigint, page_views bigint, key_events bigint, event_count bigint,
        click_count bigint, impressions bigint, bounce_rate decimal(8,4),
        avg_position decimal(8,2)""",
    LANDED_FILES: f"{_LANDING_COLUMNS}, feed string, file_name string, body string",
}


def record_id(feed: str) -> Column:
    """Return the record ID column for a CRM or ad lead feed."""
    return expr(_id_expr(feed))


def id_rule(feed: str) -> QualityRule:
    """Build the quality rule that flags rows with no ID, which are dropped during the load."""
    return QualityRule("id_missing", f"{_id_expr(feed)} IS NULL")


def _id_expr(feed: str) -> str:
    """Return the SQL expression for the record ID. Some payments store theirs in `alt_id`."""
    return "coalesce(nullif(id, ''), alt_id)" if feed == PAYMENTS else "id"


@dataclass(frozen=True)
class Feeds:
    """Reader for a landing folder with one `<feed>.<file_format>` file or folder per feed.

    The format is 'parquet', 'orc' or 'json' (one record per line).
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, feed: str) -> str:
        return f"{self.folder}/{feed}.{self.file_format}"

    def read(self, feed: str) -> DataFrame:
        return self.spark.read.load(self.path(feed), self.file_format, SCHEMAS[feed])

    def broken_lines(self, feed: str) -> DataFrame:
        """Return the `feed`, `file_name` and raw `line` of each corrupt record in a JSON feed."""
        # Include `seq` because Spark detects corrupt records only when parsing at least one field.
        schema = "seq bigint, line string"
        df = self.spark.read.json(
            self.path(feed), schema, columnNameOfCorruptRecord="line"
        )
        file_name = files.relative_path(
            self.spark, self.path(feed), "_metadata.file_path"
        )
        return df.select(*named(feed=lit(feed), file_name=file_name), "*").dropna(
            subset="line"
        )

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed's folder as a stream, processing each file once as it lands."""
        # By default Spark would skip a file that is a week older than the newest it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self.path(feed), self.file_format, SCHEMAS[feed])
