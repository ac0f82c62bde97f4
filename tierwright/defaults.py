"""Default business dates and run parameters for jobs.

No job reads the system clock, so every run is reproducible. Scheduled runs pass their own values;
these defaults form a consistent set as of the morning of 15 January 2023.
"""

from datetime import date, datetime

RUN_DATE = date(2023, 1, 15)
LAST_REFRESH = datetime(2023, 1, 8)
LAST_ORDER_LOAD = datetime(2022, 11, 26)
# Removed accounts are retained for a year after their last invoice.
ERASURE_CUTOFF = datetime(2022, 1, 15)

# The campaign being closed, and the latest campaign closed by all mail plans.
CLOSING_CAMPAIGN = "2022-12"
LAST_CLOSED_CAMPAIGN = "2022-11"
# The latest quarter end reviewed by all mail plans, and the preceding quarter end.
LAST_REVIEW = "2022-09"
PRIOR_REVIEW = "2022-06"

MARKET = "M02"
CLOSING_MARKETS = ("M02", "M03")
MAILPLAN = "A"
CLOSING_MAILPLANS = ("A", "B")
MID_QUARTER_MAILPLAN = "C"
NEXT_MAILPLAN = "C"

# Model cutoffs leave enough later data to evaluate predictions against actual outcomes.
LAPSE_CUTOFF = date(2022, 10, 1)
RECOMMENDATION_CUTOFF = datetime(2022, 12, 1)
