"""Read layer for reports: the current rows of each table, from stored tables or raw feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from funnelhouse.model import crm, rollup, tables, web
from funnelhouse.model.catalog import Catalog
from funnelhouse.model.tables import FeedTable
from funnelhouse.model.timeline import stage_timeline
from funnelhouse.operators.sharing import shared
from funnelhouse.operators.totals import stack
from funnelhouse.periods import Period
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.store import Store


def _cached_table_property(spec: FeedTable) -> cached_property[DataFrame]:
    return cached_property(lambda warehouse: warehouse.table(spec))


class Warehouse(ABC):
    """Lazy DataFrames with one current row per record. Only query plans are cached, not data."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.complete_attribution = False

    def with_complete_attribution(self) -> Warehouse:
        """Return a copy whose lead reports use the complete attribution hierarchy."""
        warehouse = copy(self)
        warehouse.complete_attribution = True
        return warehouse

    def sharing(self, **columns: str) -> Warehouse:
        """Return an equivalent warehouse optimized for reading tables in several plan branches.

        Each argument names a table and lists the columns used, as in `contacts="contact_id city"`.
        A table derived from its feed is then scanned and shuffled once for all branches.
        Stored tables are unchanged, so each branch still benefits from predicate pushdown.
        """
        return self

    @property
    def whole(self) -> Warehouse:
        """The unfiltered warehouse, for computing facts that are filtered by region later."""
        return self

    def in_region(self, df: DataFrame) -> DataFrame:
        """Filter `df`, built from `whole` and aggregated per contact, to this region."""
        return df

    @abstractmethod
    def table(self, spec: FeedTable, period: Period | None = None) -> DataFrame:
        """Return a table's current rows. Months outside `period`, if given, may be pruned."""

    def ad_days(self, *periods: Period) -> DataFrame:
        """Return the daily ad rows in the date range spanning all `periods`."""
        bounding_period = Period.covering(periods)
        return self.table(tables.AD_DAILY, bounding_period).filter(
            bounding_period.has_day("report_date")
        )

    def web_days(self, *periods: Period) -> DataFrame:
        """Return the `web_reports` rows in the date range spanning all `periods`."""
        bounding_period = Period.covering(periods)
        return self._web_rows(bounding_period).filter(
            bounding_period.has_day("report_date")
        )

    def messages_in(self, period: Period) -> DataFrame:
        """Return the messages whose local date falls within `period`."""
        return self.table(tables.MESSAGES, period).filter(
            period.has_local("date_added")
        )

    contacts = _cached_table_property(tables.CONTACTS)
    tags = _cached_table_property(tables.TAGS)
    opportunities = _cached_table_property(tables.OPPORTUNITIES)
    followers = _cached_table_property(tables.FOLLOWERS)
    conversations = _cached_table_property(tables.CONVERSATIONS)
    messages = _cached_table_property(tables.MESSAGES)
    stage_events = _cached_table_property(tables.STAGE_EVENTS)
    appointments = _cached_table_property(tables.APPOINTMENTS)
    payments = _cached_table_property(tables.PAYMENTS)
    ad_daily = _cached_table_property(tables.AD_DAILY)
    ad_windows = _cached_table_property(tables.AD_WINDOWS)
    ad_leads = _cached_table_property(tables.AD_LEADS)
    ad_campaigns = _cached_table_property(tables.AD_CAMPAIGNS)
    search_ads = _cached_table_property(tables.SEARCH_ADS)
    ledger = _cached_table_property(tables.LEDGER)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.table(tables.CATALOG))

    @cached_property
    def contact_ids(self) -> DataFrame:
        """Known contact IDs. Other feeds may reference contacts missing from the contact feed."""
        return self.contacts.select("contact_id")

    @cached_property
    def deals(self) -> DataFrame:
        """Opportunities with `pipeline_name`, `stage_name` and `stage_order`."""
        return self.catalog.with_stage(self.opportunities)

    @cached_property
    def valid_appointments(self) -> DataFrame:
        """Appointments that are not marked invalid, including those with a null status."""
        return self.appointments.filter("NOT lower(appointment_status) <=> 'invalid'")

    @cached_property
    def tracked_appointments(self) -> DataFrame:
        """Valid appointments with a non-null status."""
        return self.appointments.filter("lower(appointment_status) != 'invalid'")

    @cached_property
    def succeeded_payments(self) -> DataFrame:
        """Successful payments, with the amount after refunds in `net`."""
        succeeded_df = self.payments.filter("lower(status) = 'succeeded'")
        return succeeded_df.withColumn(
            "net", expr("coalesce(amount - amount_refunded, 0)")
        )

    @cached_property
    def settled_charges(self) -> DataFrame:
        return self.table(tables.CHARGES).filter("status = 'succeeded' AND paid")

    @cached_property
    def submissions(self) -> DataFrame:
        """Form and survey submissions. Surveys have no `form_name`; see `named_submissions`."""
        return stack(self.table(tables.FORMS), self.table(tables.SURVEYS))

    @cached_property
    def named_submissions(self) -> DataFrame:
        """Submissions, with each survey's catalog name as its `form_name`."""
        enriched_df = self.catalog.with_name(
            self.submissions, "survey", "form_id", "survey_name"
        )
        form_name = when(crm.is_survey(), col("survey_name")).otherwise(
            col("form_name")
        )
        return enriched_df.withColumn("form_name", form_name).drop("survey_name")

    @cached_property
    def forms(self) -> DataFrame:
        return self.submissions.filter("kind = 'form'")

    @cached_property
    def web_reports(self) -> DataFrame:
        """The union of all web and search reports. Callers should always filter on `report`."""
        return self._web_rows(None)

    def _web_rows(self, period: Period | None) -> DataFrame:
        return stack(*(self.table(spec, period) for spec in tables.WEB_REPORTS))

    @cached_property
    def stage_observations(self) -> DataFrame:
        return stage_timeline(self.stage_events, self.deals)

    def daily_kpis(self, period: Period | None) -> DataFrame:
        source_dfs = (
            self.contacts,
            self.appointments,
            self.deals,
            self.ad_daily,
            self.web_reports,
        )
        return rollup.daily_kpis(
            period, *rollup.build_kpi_contributions(lit(1), *source_dfs)
        )


class StoredWarehouse(Warehouse):
    """Warehouse backed by stored tables. Reading a table that was never loaded raises an error."""

    def __init__(self, store: Store) -> None:
        super().__init__(store.spark)
        self.store = store

    def table(self, spec: FeedTable, period: Period | None = None) -> DataFrame:
        return self.store.table(spec).loaded().read(period)

    @cached_property
    def stage_observations(self) -> DataFrame:
        return self.store.table(tables.TIMELINE).loaded().read()


class FeedWarehouse(Warehouse):
    """Warehouse that derives its tables from the raw feeds within each report's query plan."""

    def __init__(self, landing: Feeds) -> None:
        super().__init__(landing.spark)
        self.landing = landing
        self._plans: dict[str, DataFrame] = {}

    def table(self, spec: FeedTable, period: Period | None = None) -> DataFrame:
        if spec.name not in self._plans:
            df = spec.build(self.landing.read(spec.feed), lambda: self.catalog)
            self._plans[spec.name] = spec.without_withdrawals(df)
        return self._plans[spec.name]

    def sharing(self, **columns: str) -> Warehouse:
        warehouse = FeedWarehouse(self.landing)
        warehouse.complete_attribution, warehouse.catalog = (
            self.complete_attribution,
            self.catalog,
        )
        for table_name, column_names in columns.items():
            setattr(
                warehouse,
                table_name,
                shared(getattr(self, table_name), column_names.split()),
            )
        if "contacts" in columns:
            warehouse.contact_ids = warehouse.contacts.select("contact_id")
        return warehouse

    @cached_property
    def contact_ids(self) -> DataFrame:
        ids_df = self.landing.read(feeds.CONTACTS).selectExpr("id AS contact_id")
        return ids_df.filter("contact_id IS NOT NULL").distinct()

    # These feeds are split across several stored tables, but can be read here in a single scan.

    @cached_property
    def submissions(self) -> DataFrame:
        return crm.submissions(self.landing.read(feeds.SUBMISSIONS))

    def _web_rows(self, period: Period | None) -> DataFrame:
        return web.get_latest_report_rows(self.landing.read(feeds.WEB_REPORTS))


def open_feeds(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> FeedWarehouse:
    """Open a warehouse that reads directly from a landing directory, with no load step."""
    return FeedWarehouse(Feeds(spark, data_dir, file_format))


def open_store(spark: SparkSession, store_dir: str) -> StoredWarehouse:
    """Open a warehouse over loaded tables, so reports do not need to deduplicate the raw feeds."""
    return StoredWarehouse(Store(spark, store_dir))
