"""Ingest JSON pages and CSV uploads: store valid records, quarantine the rest, log every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from funnelhouse.functions.columns import case_when, named
from funnelhouse.functions.text import trimmed
from funnelhouse.model import tables
from funnelhouse.operators.latest import latest_per_key
from funnelhouse.operators.observe import QualityRule
from funnelhouse.operators.skew import salted_join
from funnelhouse.operators.totals import sum_by_key, stack
from funnelhouse.session import cut_lineage, run_concurrently, run_with_cleanup
from funnelhouse.sources import pages, sheets
from funnelhouse.sources.deliveries import KNOWN_FEEDS, SHEET_FEEDS, Delivery
from funnelhouse.sources.feeds import SCHEMAS, Feeds
from funnelhouse.sources.layout import TableSpec
from funnelhouse.sources.sheets import LIST_FIELDS, OUTSIDE_LIST, WIDE_REPORT
from funnelhouse.sources.store import Store, Table

PAGE_TABLES = {
    "charges": tables.CHARGES,
    "balance": tables.LEDGER,
    "search_ads": tables.SEARCH_ADS,
    "ad_campaigns": tables.AD_CAMPAIGNS,
}
SHEET_TABLES = {
    OUTSIDE_LIST: TableSpec(
        name="upload_outside_lists",
        key=("file_name", "position"),
        content="email",
        columns=f"""file_name string, position bigint, {" string, ".join(LIST_FIELDS)} string,
            seq bigint""",
    ),
    WIDE_REPORT: TableSpec(
        name="upload_wide_reports",
        key=("file_name", "position"),
        content="cells",
        columns="""file_name string, position bigint, header array<string>, cells array<string>,
            seq bigint""",
    ),
}

_FILE_KEY = ("seq", "feed", "file_name")
_FILE_COLUMNS = "seq bigint, feed string, file_name string"

# `position` is the zero-based index of a record in its page, or of a line in its sheet. It is null
# when the whole file is quarantined.
QUARANTINE = TableSpec(
    name="log_quarantine",
    key=(*_FILE_KEY, "position"),
    columns=f"{_FILE_COLUMNS}, position bigint, reason string, record string",
    rules=(QualityRule("quarantined", "true", "files or records were set aside"),),
)
FILE_INGESTION_LOG = TableSpec(
    name="log_file_intake",
    key=_FILE_KEY,
    columns=f"""{_FILE_COLUMNS}, status string, records bigint, accepted bigint, superseded bigint,
        rejected bigint, ragged bigint""",
)
MALFORMED_LINES = TableSpec(
    name="log_broken_lines",
    key=("feed", "file_name"),
    columns="feed string, file_name string, seq bigint, line string",
    rules=(QualityRule("broken", "true", "lines of the JSON feeds could not be read"),),
)


def ingest_files(
    store: Store, source: DataFrame | str, feed: str | None = None
) -> DataFrame:
    """Ingest a DataFrame of landed files, or the files at a path via `Delivery.from_path`.

    Accepted records go to their feed's table; unreadable files and records without a key go to
    `QUARANTINE`. Returns the `FILE_INGESTION_LOG` rows for these files, each with a `status` and
    counts of total `records`, `accepted`, `superseded` (by a later version in this delivery),
    `rejected` and, for sheets, `ragged`. The log is written last, so an interrupted run is safe to
    retry, and rerunning a completed one writes nothing.
    """
    if isinstance(source, str):
        delivery = Delivery.from_path(store.spark, source, feed)
    else:
        delivery = Delivery.from_table(
            source.filter(col("feed") == feed) if feed else source
        )
    return run_with_cleanup(lambda: _ingest_delivery(store, delivery))


def quarantine_malformed_lines(landing: Feeds, store: Store) -> DataFrame:
    """Overwrite `MALFORMED_LINES` with the JSON feeds' unparseable lines and return them."""
    table = store.table(MALFORMED_LINES)
    table.replace(stack(*map(landing.broken_lines, SCHEMAS)))
    return table.read()


def _ingest_delivery(store: Store, delivery: Delivery) -> DataFrame:
    validated_files = cut_lineage(_validate_files(delivery.files))
    latest_files = {
        feed: validated_files.filter(
            (col("feed") == feed) & ~col("is_replaced")
        ).select(*_FILE_KEY)
        for feed in SHEET_FEEDS
    }
    lines = {
        feed: salted_join(
            cut_lineage(delivery.lines[feed]), files, "file_name", "line_no"
        )
        for feed, files in latest_files.items()
    }
    sheet_rows = {
        OUTSIDE_LIST: cut_lineage(_parse_list_rows(lines[OUTSIDE_LIST])),
        WIDE_REPORT: cut_lineage(_parse_report_rows(lines[WIDE_REPORT])),
    }
    page_records = (_parse_page_records(delivery.files, feed) for feed in PAGE_TABLES)
    records = stack(
        cut_lineage(stack(*page_records).distinct()),
        *map(_to_sheet_records, sheet_rows.values()),
    )

    summary = cut_lineage(_summarize_ingestion(validated_files, records))
    log_table = store.table(FILE_INGESTION_LOG)
    if log_table.batches and summary.exceptAll(log_table.read()).isEmpty():
        return summary
    batches = {spec: spec.normalise(delivery.files) for spec in PAGE_TABLES.values()}
    for feed, spec in SHEET_TABLES.items():
        batches[spec] = _with_tombstones(
            store.table(spec), latest_files[feed], sheet_rows[feed]
        )
    batches[QUARANTINE] = stack(validated_files, records).filter("reason IS NOT NULL")
    run_concurrently(
        store.spark, lambda spec: store.table(spec).upsert(batches[spec]), batches
    )
    log_table.upsert(summary)
    return log_table.last_write()


def _validate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files, adding an `is_replaced` flag and a failure `reason` if unreadable."""
    feed = col("feed")
    reasons = [
        (~feed.isin(*KNOWN_FEEDS), "unknown feed"),
        (isnull("body"), "no body"),
        (feed.isin(*PAGE_TABLES), pages.problem()),
    ]
    validated_files = files.select(
        *_FILE_KEY, case_when(reasons).alias("reason")
    ).distinct()
    latest_seq = F.max("seq").over(Window.partitionBy("feed", "file_name"))
    return validated_files.withColumn(
        "is_replaced", feed.isin(*SHEET_FEEDS) & (col("seq") < latest_seq)
    )


def _parse_page_records(files: DataFrame, feed: str) -> DataFrame:
    """Extract each entry's `key`, or a rejection `reason` and the raw `record` if it has none."""
    reason = pages.missing_key_reason(feed)
    key = array(*pages.record_key(feed).values())
    validated_entries = pages.parse_page_entries(files, feed).withColumn(
        "reason", reason
    )
    return validated_entries.select(
        *_FILE_KEY,
        "position",
        "reason",
        *named(
            key=key,
            record=expr("IF(reason IS NULL, NULL, entry)"),
            is_ragged=lit(False),
        ),
    )


def _parse_list_rows(lines: DataFrame) -> DataFrame:
    fields = {name: get("cells", n) for n, name in enumerate(LIST_FIELDS)}
    rows = sheets.with_cells(lines, len(LIST_FIELDS)).withColumns(fields).drop("cells")
    return rows.withColumnRenamed("line_no", "position").withColumns(
        {
            "reason": when(trimmed("email") == "", "no e-mail"),
            "is_ragged": sheets.cell_count("line") != len(LIST_FIELDS),
        }
    )


def _parse_report_rows(lines: DataFrame) -> DataFrame:
    rows = sheets.parse_report_rows(lines).withColumnRenamed("line_no", "position")
    is_ragged = sheets.cell_count("line") != size("header")
    return rows.withColumns(
        {"reason": lit(None).cast("string"), "is_ragged": is_ragged}
    )


def _to_sheet_records(rows: DataFrame) -> DataFrame:
    """Key sheet rows by file name and position, since rows in a sheet never supersede each other."""
    return rows.selectExpr(
        *_FILE_KEY,
        "position",
        "reason",
        "is_ragged",
        "array(file_name, string(position)) AS key",
        "IF(reason IS NULL, NULL, line) AS record",
    )


def _summarize_ingestion(validated_files: DataFrame, records: DataFrame) -> DataFrame:
    accepted = latest_per_key(
        records.filter("reason IS NULL"), ["feed", "key"], *pages.VERSION_ORDER
    )
    counts = sum_by_key(
        _FILE_KEY,
        validated_files.select(*_FILE_KEY),
        records.selectExpr(
            *_FILE_KEY, "1 records", "isnotnull(reason) rejected", "is_ragged ragged"
        ),
        accepted.selectExpr(*_FILE_KEY, "true AS accepted"),
    )
    statuses = [
        (~col("feed").isin(*KNOWN_FEEDS), "unknown_feed"),
        (col("is_replaced"), "replaced"),
        (isnotnull("reason"), "unreadable"),
        (col("records") == 0, "empty"),
    ]
    superseded = expr("records - accepted - rejected")
    return (
        validated_files.join(counts, list(_FILE_KEY))
        .withColumns(
            {"status": case_when(statuses, "loaded"), "superseded": superseded}
        )
        .select(FILE_INGESTION_LOG.schema.names)
    )


def _with_tombstones(table: Table, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the accepted `rows` plus tombstones for rows left by earlier uploads of `files`."""
    key_cols = list(table.spec.key)
    accepted = rows.filter("reason IS NULL")
    existing_keys = salted_join(
        table.read().select(key_cols), files, "file_name", spread_by="position"
    )
    return stack(accepted, existing_keys.join(accepted, key_cols, "anti"))
