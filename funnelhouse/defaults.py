"""Default dates and rates for the standard reporting run.

Reports never read the system clock: they take the period, current date and exchange rate as
arguments. The predefined entry points in the `queries` modules pass the values below.
"""

from datetime import date
from decimal import Decimal

from funnelhouse.periods import DAY, Period

TODAY = date(2026, 8, 5)

# The last closed month, which most reports cover, and the month before it.
REPORT_MONTH = Period.month_of(TODAY.replace(day=1) - DAY)
PREVIOUS_MONTH = Period.month_of(REPORT_MONTH.since - DAY)

# The CRM contains records that predate the first feed extraction.
CRM_HISTORY = Period(date(2024, 1, 1), TODAY)
FIRST_PULL_DATE = date(2025, 10, 1)
CLOSED_MONTHS = Period(FIRST_PULL_DATE, REPORT_MONTH.until)

# Exclusive UTC cutoff dates for two scheduled loads, with an outage between them.
RUN_CUTOFFS = (date(2026, 7, 30), date(2026, 8, 4))

# The daily forecast holds out the last two weeks to evaluate its accuracy.
FORECAST_TRAINING_PERIOD = Period(FIRST_PULL_DATE, date(2026, 7, 21))

# Manually maintained lists are matched against leads from this period.
LIST_LEADS_PERIOD = Period(date(2025, 1, 1), date(2026, 12, 31))

# The business review uses full weeks starting on Monday; capacity report weeks start on Saturday.
REVIEW_WEEKS = Period(date(2026, 3, 2), date(2026, 8, 2))
CAPACITY_WEEKS = Period(date(2025, 10, 4), TODAY)

# Local currency per unit of the ad network's billing currency.
EXCHANGE_RATE = Decimal("1.52")
