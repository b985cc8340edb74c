"""Warehouse table definitions: name, key, schema and source feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from funnelhouse.model import ads, contacts, crm, gateway, web
from funnelhouse.model.catalog import Catalog
from funnelhouse.operators.observe import QualityRule
from funnelhouse.sources import feeds, pages
from funnelhouse.sources.layout import TableSpec


@dataclass(frozen=True, kw_only=True)
class FeedTable(TableSpec):
    """A table loaded by normalising and upserting batches of raw rows from a single feed."""

    feed: str
    normalise: Callable[..., DataFrame]
    needs_catalog: bool = False

    def build(self, raw: DataFrame, load_catalog: Callable[[], Catalog]) -> DataFrame:
        """Transform a raw batch into table rows, including tombstones."""
        return (
            self.normalise(raw, load_catalog())
            if self.needs_catalog
            else self.normalise(raw)
        )


CATALOG = FeedTable(
    name="dim_catalog",
    key=("id",),
    columns=feeds.SCHEMAS[feeds.CATALOG],
    feed=feeds.CATALOG,
    normalise=lambda raw: raw,
)
PIPELINES = FeedTable(
    name="dim_pipelines",
    key=("pipeline_id",),
    columns="pipeline_id string, pipeline_name string, pipeline_type string, is_canonical boolean",
    feed=feeds.CATALOG,
    normalise=lambda raw: Catalog(raw).pipelines(),
)
STAGES = FeedTable(
    name="dim_stages",
    key=("pipeline_id",),
    content="stage_order",
    columns="""pipeline_id string, stage_order int, stage_id string, stage_name string,
        funnel_step string""",
    feed=feeds.CATALOG,
    normalise=lambda raw: Catalog(raw).stages(),
)
CALENDARS = FeedTable(
    name="dim_calendars",
    key=("calendar_id",),
    columns="""calendar_id string, calendar_name string, is_active boolean, consultant_id string,
        matched_by string, is_named_consultant boolean""",
    feed=feeds.CATALOG,
    normalise=lambda raw: Catalog(raw).calendars(),
)
USERS = FeedTable(
    name="dim_users",
    key=("user_id",),
    columns="user_id string, user_name string, email string, deleted boolean",
    feed=feeds.CATALOG,
    normalise=lambda raw: Catalog(raw).users(),
)

CONTACTS = FeedTable(
    name="fact_contacts",
    key=("contact_id",),
    columns="""contact_id string, contact_name string, email string, phone string, phone_key string,
        date_added timestamp, date_updated timestamp, source string, source_class string,
        assigned_to string, country string, city string, first_source string,
        latest_source string, first_medium string, latest_medium string, first_form string,
        latest_form string, attribution_campaign string, visa_type string, stored_source string,
        declared_source string, follow_up_level int, seq bigint""",
    feed=feeds.CONTACTS,
    normalise=contacts.contacts,
    needs_catalog=True,
)
TAGS = FeedTable(
    name="fact_contact_tags",
    key=("contact_id",),
    content="tag",
    columns="contact_id string, tag string, seq bigint",
    feed=feeds.CONTACTS,
    normalise=contacts.tags,
)
OPPORTUNITIES = FeedTable(
    name="fact_opportunities",
    key=("opportunity_id",),
    sorted_by="created_at",
    columns="""opportunity_id string, contact_id string, opportunity_name string,
        pipeline_id string, stage_id string, status string, monetary_value decimal(12,2),
        owner_id string, follower_ids array<string>, source string, source_class string,
        lost_reason string, loss_class string, country string, city string, created_at timestamp,
        updated_at timestamp, last_stage_change_at timestamp, last_status_change_at timestamp,
        seq bigint""",
    feed=feeds.OPPORTUNITIES,
    normalise=crm.opportunities,
)
FOLLOWERS = FeedTable(
    name="fact_opportunity_followers",
    key=("opportunity_id",),
    content="follower_id",
    columns="opportunity_id string, follower_id string, seq bigint",
    feed=feeds.OPPORTUNITIES,
    normalise=crm.followers,
)
CONVERSATIONS = FeedTable(
    name="fact_conversations",
    key=("conversation_id",),
    columns="""conversation_id string, contact_id string, channel string, conv_type string,
        last_message_type string, last_message_at timestamp, date_added timestamp, seq bigint""",
    feed=feeds.CONVERSATIONS,
    normalise=crm.conversations,
)
MESSAGES = FeedTable(
    name="fact_messages",
    key=("message_id",),
    dated_by="date_added",
    sorted_by="date_added",
    columns="""message_id string, conversation_id string, contact_id string, user_id string,
        message_type string, direction string, date_added timestamp, seq bigint""",
    feed=feeds.MESSAGES,
    normalise=crm.messages,
)
STAGE_EVENTS = FeedTable(
    name="fact_opp_stage_events",
    key=("event_id",),
    content="opportunity_id",
    sorted_by="changed_at",
    columns="""event_id string, opportunity_id string, contact_id string, pipeline_name string,
        old_stage string, new_stage string, changed_at timestamp, seq bigint""",
    feed=feeds.MESSAGES,
    normalise=crm.stage_events,
)
APPOINTMENTS = FeedTable(
    name="fact_appointments",
    key=("appointment_id",),
    sorted_by="start_time",
    columns="""appointment_id string, contact_id string, calendar_id string,
        appointment_status string, outcome string, start_time timestamp, end_time timestamp,
        date_added timestamp, amount_paid decimal(12,2), title string, seq bigint""",
    feed=feeds.APPOINTMENTS,
    normalise=crm.appointments,
)
PAYMENTS = FeedTable(
    name="fact_payments",
    key=("transaction_id",),
    sorted_by="created_at",
    columns="""transaction_id string, contact_id string, contact_email string,
        amount decimal(12,2), amount_refunded decimal(12,2), currency string, status string,
        entity_type string, entity_source_name string, provider string, created_at timestamp,
        fulfilled_at timestamp, seq bigint""",
    feed=feeds.PAYMENTS,
    normalise=crm.payments,
)

_SUBMISSION_SCHEMA = """submission_id string, kind string, contact_id string, form_id string,
    form_name string, email string, submitted_at timestamp, session_source string,
    campaign string, utm_content string, event_source string, referrer string, page_url string,
    page_path string, url_source string, url_medium string, url_campaign string,
    url_content string, seq bigint"""

FORMS = FeedTable(
    name="fact_form_submissions",
    key=("submission_id",),
    content="kind",
    sorted_by="submitted_at",
    columns=_SUBMISSION_SCHEMA,
    feed=feeds.SUBMISSIONS,
    normalise=crm.form_submissions,
)
SURVEYS = FeedTable(
    name="fact_survey_submissions",
    key=("submission_id",),
    content="kind",
    sorted_by="submitted_at",
    columns=_SUBMISSION_SCHEMA,
    feed=feeds.SUBMISSIONS,
    normalise=crm.survey_submissions,
)

_DELIVERY_SCHEMA = """account_id string, campaign_id string, campaign_name string,
    objective string, spend decimal(12,2), impressions bigint, clicks bigint, link_clicks bigint,
    total_leads bigint"""

AD_DAILY = FeedTable(
    name="fact_ad_daily",
    key=ads.DAILY_KEY,
    dated_by="report_date",
    sorted_by="report_date",
    columns=f"""report_date date, country string, {_DELIVERY_SCHEMA}, result_event string,
        result_count bigint, result_leads bigint, seq bigint""",
    feed=feeds.AD_INSIGHTS,
    normalise=ads.daily_delivery,
)
AD_WINDOWS = FeedTable(
    name="fact_ad_windows",
    key=ads.WINDOW_KEY,
    columns=f"""date_start date, date_stop date, {_DELIVERY_SCHEMA}, reach bigint,
        form_leads bigint, pixel_leads bigint, pixel_custom bigint, messenger_leads bigint,
        call_leads bigint, video_3s bigint, video_thruplay bigint, video_p50 bigint,
        video_p95 bigint, seq bigint""",
    feed=feeds.AD_INSIGHTS,
    normalise=ads.window_delivery,
    rules=(
        QualityRule(
            "lead_identity", "total_leads != form_leads + pixel_leads + pixel_custom"
        ),
    ),
)

_AD_LEAD_SCHEMA = """ad_id string, campaign_id string, form_id string, lead_created timestamp,
    email string, phone string, phone_key string"""

AD_LEADS = FeedTable(
    name="fact_ad_leads",
    key=("lead_id",),
    columns=f"lead_id string, {_AD_LEAD_SCHEMA}, seq bigint",
    feed=feeds.AD_LEADS,
    normalise=crm.ad_leads,
)
AD_CAMPAIGNS = FeedTable(
    name="dim_ad_campaigns",
    key=("campaign_id",),
    columns="campaign_id string, campaign_name string, account_id string, seq bigint",
    feed=feeds.LANDED_FILES,
    normalise=ads.campaign_list,
)
SEARCH_ADS = FeedTable(
    name="fact_search_ads",
    key=ads.SEARCH_KEY,
    columns="""report_date date, campaign_id string, campaign_name string, spend decimal(18,6),
        impressions bigint, clicks bigint, conversions double, conversions_value double,
        seq bigint""",
    feed=feeds.LANDED_FILES,
    normalise=ads.search_delivery,
    rules=(
        QualityRule(
            "out_of_range", "spend IS NULL", "search ad costs are out of range"
        ),
    ),
)
CHARGES = FeedTable(
    name="fact_gateway_charges",
    key=("charge_id",),
    columns="""charge_id string, contact_id string, status string, paid boolean,
        amount decimal(12,2), net decimal(12,2), created_date date, description string,
        seq bigint""",
    feed=feeds.LANDED_FILES,
    normalise=gateway.charges,
    rules=(
        QualityRule(
            "out_of_range",
            "amount + net IS NULL",
            "charges have an amount out of range",
        ),
    ),
)
LEDGER = FeedTable(
    name="fact_gateway_ledger",
    key=("entry_id",),
    sorted_by="created_at",
    columns="""entry_id string, type string, reporting_category string, gross decimal(12,2),
        fee decimal(12,2), net decimal(12,2), currency string, created_at timestamp,
        description string, source_id string, seq bigint""",
    feed=feeds.LANDED_FILES,
    normalise=gateway.ledger,
    rules=(
        QualityRule(
            "out_of_range",
            "gross + fee + net IS NULL",
            "ledger amounts are out of range",
        ),
    ),
)
UNREADABLE_PAGES = FeedTable(
    name="log_unreadable_pages",
    key=("seq",),
    columns="feed string, file_name string, seq bigint, pulled_at timestamp, problem string",
    feed=feeds.LANDED_FILES,
    normalise=pages.unreadable_pages,
    rules=(QualityRule("unreadable", "true", "landed pages could not be read"),),
)


def _build_web_table_spec(report: str | None) -> FeedTable:
    """Build the table spec for `report`, or a catch-all spec for unknown reports if None."""

    def normalise(raw: DataFrame) -> DataFrame:
        report_column = col("report")
        return web.get_latest_report_rows(
            raw.filter(
                report_column == report if report else ~report_column.isin(*web.REPORTS)
            )
        )

    dimension_ddl = ", ".join(
        f"{dimension} string" for dimension in web.DIMENSION_COLUMNS
    )
    metric_ddl = ", ".join(
        f"{metric} {data_type}" for metric, data_type in web.METRIC_TYPES.items()
    )
    return FeedTable(
        name=f"fact_web_{report or 'other'}",
        key=web.KEY,
        dated_by="report_date",
        sorted_by="report_date",
        columns=f"site string, report string, report_date date, {dimension_ddl}, {metric_ddl}, seq bigint",
        feed=feeds.WEB_REPORTS,
        normalise=normalise,
    )


KNOWN_WEB_REPORTS = tuple(map(_build_web_table_spec, web.REPORTS))
WEB_REPORTS = (*KNOWN_WEB_REPORTS, _build_web_table_spec(None))
TRAFFIC_REPORTS = (_build_web_table_spec("sessions"), _build_web_table_spec("search"))

FEED_TABLES = (
    CATALOG,
    PIPELINES,
    STAGES,
    CALENDARS,
    USERS,
    CONTACTS,
    TAGS,
    OPPORTUNITIES,
    FOLLOWERS,
    CONVERSATIONS,
    MESSAGES,
    STAGE_EVENTS,
    APPOINTMENTS,
    PAYMENTS,
    FORMS,
    SURVEYS,
    AD_DAILY,
    AD_WINDOWS,
    AD_LEADS,
    *WEB_REPORTS,
    AD_CAMPAIGNS,
    SEARCH_ADS,
    CHARGES,
    LEDGER,
    UNREADABLE_PAGES,
)

# Maps each feed with record IDs to the tables that together hold one row per record.
RECORD_TABLES = {
    feeds.CONTACTS: (CONTACTS,),
    feeds.OPPORTUNITIES: (OPPORTUNITIES,),
    feeds.CONVERSATIONS: (CONVERSATIONS,),
    feeds.MESSAGES: (MESSAGES,),
    feeds.APPOINTMENTS: (APPOINTMENTS,),
    feeds.PAYMENTS: (PAYMENTS,),
    feeds.SUBMISSIONS: (FORMS, SURVEYS),
    feeds.AD_LEADS: (AD_LEADS,),
}


def get_tables_for_feeds(*feed_names: str) -> tuple[FeedTable, ...]:
    """Return the tables built from the given feeds."""
    return tuple(table for table in FEED_TABLES if table.feed in feed_names)


# Tables derived from other tables.

TIMELINE = TableSpec(
    name="fact_stage_observations",
    key=("contact_id",),
    content="obs_date",
    columns="contact_id string, obs_date date, stage string",
)
BRIDGE = TableSpec(
    name="bridge_lead_attribution",
    key=("lead_id",),
    content="contact_id",
    columns="""lead_id string, contact_id string, match_method string, matched_value string,
        ad_id string, campaign_id string, form_id string, lead_created timestamp,
        contact_created timestamp""",
)


def _build_address_index_spec(name: str, id_column: str, columns: str) -> TableSpec:
    """Build an index spec with one row per address and record, plus the columns for matching."""
    return TableSpec(
        name=name,
        key=("address", id_column),
        content="is_held",
        partitioned_by=("part",),
        sorted_by="address",
        columns=f"address string, {id_column} string, {columns}, is_held boolean, part int",
    )


CONTACT_ADDRESSES = _build_address_index_spec(
    "index_contact_addresses", "contact_id", "date_added timestamp"
)
LEAD_ADDRESSES = _build_address_index_spec(
    "index_lead_addresses", "lead_id", _AD_LEAD_SCHEMA
)

AD_SPEND = TableSpec(
    name="agg_ad_spend",
    key=("network", "campaign_id", "report_date"),
    columns="""network string, campaign_id string, report_date date, spend decimal(18,6),
        impressions bigint, clicks bigint, conversions double""",
)

_CRM_METRICS_SCHEMA = """kpi_date date, total_leads bigint, paid_leads bigint, organic_leads bigint,
    bookings bigint, shows bigint, no_shows bigint, new_opportunities bigint,
    value_added decimal(18,2), won_opportunities bigint, won_value decimal(18,2)"""

DAILY_CRM = TableSpec(
    name="agg_daily_crm", key=("kpi_date",), columns=_CRM_METRICS_SCHEMA
)
DAILY_KPIS = TableSpec(
    name="agg_daily_kpis",
    key=("kpi_date",),
    columns=f"""{_CRM_METRICS_SCHEMA}, initials_requested bigint, paid_count bigint, coe_voe bigint,
        ad_spend decimal(18,2), web_sessions bigint, web_active_users bigint,
        search_clicks bigint, search_impressions bigint, cpl double, refreshed_at timestamp""",
    rules=(
        QualityRule("lead_identity", "total_leads != paid_leads + organic_leads"),
        QualityRule("negative_value", "least(ad_spend, value_added, won_value) < 0"),
    ),
)

# Tables that receive incremental batches and therefore benefit from compaction.
UPSERTED_TABLES = (
    *FEED_TABLES,
    TIMELINE,
    BRIDGE,
    CONTACT_ADDRESSES,
    LEAD_ADDRESSES,
    DAILY_CRM,
    DAILY_KPIS,
)
