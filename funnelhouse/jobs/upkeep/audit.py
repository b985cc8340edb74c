"""Key, referential integrity and reconciliation checks for raw feeds and derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from funnelhouse.functions.columns import explode_matches, named
from funnelhouse.functions.stages import has_known_stage
from funnelhouse.model.bridge import match_ad_leads
from funnelhouse.model.catalog import Catalog
from funnelhouse.model.tables import AD_WINDOWS, DAILY_KPIS
from funnelhouse.model.warehouse import Warehouse
from funnelhouse.operators.observe import QualityRule
from funnelhouse.operators.totals import explode_labels, single_row_df, stack
from funnelhouse.periods import Period
from funnelhouse.sources import feeds
from funnelhouse.sources.feeds import Feeds
from funnelhouse.sources.layout import TableSpec

BRIDGE = "ad_lead_bridge"

FINDINGS = TableSpec(
    name="out_audit",
    key=("table_name", "rule"),
    columns="""table_name string, rule string, checked bigint, violations bigint,
        last_pulled timestamp""",
)


def audit(landing: Feeds, wh: Warehouse, history: Period | None = None) -> DataFrame:
    """Return `checked` and `violations` counts and the feed's `last_pulled`, per table and rule."""
    wh = wh.sharing(
        contacts="contact_id email phone_key date_added source_class",
        opportunities="pipeline_id status monetary_value created_at updated_at",
    )
    return stack(
        _run_key_checks(landing, wh),
        _count_violations("daily_kpi_rollup", wh.daily_kpis(history), DAILY_KPIS.rules),
        _count_violations("load_ad_windows", wh.ad_windows, AD_WINDOWS.rules),
    )


def _count_violations(
    table_name: str, df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    counts = {rule.name: count_if(expr(rule.broken_if)) for rule in rules}
    totals_df = df.agg(*named(table_name=lit(table_name), checked=count("*"), **counts))
    return totals_df.unpivot(
        ["table_name", "checked"], list(counts), "rule", "violations"
    )


def _run_key_checks(landing: Feeds, wh: Warehouse) -> DataFrame:
    """Run all primary and foreign key checks in a single pass over each feed.

    Rows are aggregated by record, then by contact, then by table.
    """
    records_df = (
        stack(*(_read_landed_rows(landing, wh.catalog, feed) for feed in feeds.CRM))
        .groupBy("id", "table_name")
        .agg(
            expr("count(*) AS landed"),
            expr("max(pulled_at) AS last_pulled"),
            expr("max_by((contact_id, is_unlisted), seq) AS current"),
        )
        .selectExpr(
            "table_name",
            "current.contact_id",
            "last_pulled",
            "landed",
            "IF(id IS NULL, landed, 0) AS without_id",
            "int(id IS NOT NULL) AS records",
            "int(id IS NOT NULL AND current.is_unlisted) AS unlisted",
        )
    )
    links_df = match_ad_leads(wh.ad_leads, wh.contacts).filter("contact_id IS NOT NULL")
    agg_exprs = [expr("max(last_pulled) AS last_pulled")] + [
        expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
        for count_col in ("landed", "without_id", "records", "unlisted")
    ]
    table_stats_df = (
        stack(
            records_df,
            links_df.selectExpr(
                f"'{BRIDGE}' AS table_name", "contact_id", "1 AS records"
            ),
        )
        .groupBy("table_name", "contact_id")
        .agg(*agg_exprs)
        .join(wh.contact_ids.withColumn("is_known", lit(True)), "contact_id", "left")
        .unionByName(
            single_row_df(wh.spark).select(
                explode_labels([*feeds.CRM, BRIDGE]).alias("table_name")
            ),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            *agg_exprs, expr("coalesce(sum(IF(is_known, 0, records)), 0) AS strangers")
        )
    )
    findings_df = table_stats_df.withColumn("finding", _explode_findings())
    return findings_df.select("table_name", "finding.*", "last_pulled")


def _read_landed_rows(landing: Feeds, catalog: Catalog, feed: str) -> DataFrame:
    """Read a feed's IDs, setting `is_unlisted` if the stage or calendar is not in the catalog."""
    df, is_unlisted = landing.read(feed), lit(False)
    if feed == feeds.OPPORTUNITIES:
        df = catalog.with_stage(df)
        is_unlisted = ~has_known_stage()
    elif feed == feeds.APPOINTMENTS:
        calendars_df = catalog.of_kind("calendar").selectExpr(
            "id AS calendar_id", "true AS listed"
        )
        df = df.join(catalog.small(calendars_df), "calendar_id", "left")
        is_unlisted = isnull("listed")
    columns = named(
        table_name=lit(feed),
        id=feeds.record_id(feed),
        contact_id="id" if feed == feeds.CONTACTS else "contact_id",
        is_unlisted=is_unlisted,
    )
    return df.select(*columns, "seq", "pulled_at")


def _explode_findings() -> Column:
    """Return a generator column that emits one row per rule applicable to the table."""

    def build_finding(rule: str, checked: str, violations: str) -> Column:
        return expr(
            f"struct('{rule}' AS rule, {checked} AS checked, {violations} AS violations)"
        )

    table = col("table_name")
    return explode_matches(
        [
            (table != BRIDGE, build_finding("id_missing", "landed", "without_id")),
            (
                table != BRIDGE,
                build_finding("id_repeated", "landed", "landed - without_id - records"),
            ),
            (
                table != feeds.CONTACTS,
                build_finding("contact_unknown", "records", "strangers"),
            ),
            (
                table == feeds.OPPORTUNITIES,
                build_finding("stage_unknown", "records", "unlisted"),
            ),
            (
                table == feeds.APPOINTMENTS,
                build_finding("calendar_unknown", "records", "unlisted"),
            ),
        ]
    )
