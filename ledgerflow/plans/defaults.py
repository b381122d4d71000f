"""Default parameters of the stored-table jobs."""

import datetime as dt

# The evaluation time: the end of the period the stored ledgers cover.
AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)
AS_OF_DATE = AS_OF.date()
DAYS_REMAINING = 30
DEFAULT_REQUEST_BUDGET = 10000.0
