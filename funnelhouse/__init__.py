"""Marketing and sales-funnel analytics on Spark: a data warehouse, ETL jobs and reports."""

from funnelhouse.model.warehouse import Warehouse, open_feeds, open_store
from funnelhouse.operators.periods import PeriodTable
from funnelhouse.periods import Period
from funnelhouse.session import build_session

__all__ = [
    "Period",
    "PeriodTable",
    "Warehouse",
    "build_session",
    "open_feeds",
    "open_store",
]
