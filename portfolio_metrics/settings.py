"""Parameters of the standard monthly reporting run.

Every report takes its dates and labels as arguments; the job entry points
fill them with the values below, which describe the December 2024 close.
"""

from __future__ import annotations

import datetime as dt

# Reporting date of the monthly close.
REPORT_AS_OF = dt.date(2024, 12, 31)

# Look-back length, in days, of the "prior twelve months" windows.
LOOKBACK_DAYS = 365

# Audit dates for the spot checks, one year apart.
AUDIT_DATES = (dt.date(2023, 9, 30), dt.date(2024, 9, 30))

# Customers whose figures are checked by hand at each close.
SPOT_CHECK_CUSTOMERS = ("10000001",)

# Start and end of the explained change in balances.
BRIDGE_DATES = (dt.date(2023, 12, 31), dt.date(2024, 12, 31))

# Month-end range of the transaction spot check (13 month-ends, both ends included).
TRANSACTION_AUDIT_RANGE = (dt.date(2023, 9, 30), dt.date(2024, 9, 30))

# Current and prior dates of the term-loan comparison.
TERM_LOAN_DATES = (dt.date(2024, 9, 30), dt.date(2023, 9, 30))

# Product level-1 labels of the deposit and loan categories, matched exactly.
DEPOSIT_LABEL = "deposits"
LOAN_LABEL = "loans"

# Level-2 word that marks revolving products, matched in lower case.
REVOLVING_WORD = "revolving"

# Activity type whose values make up the trailing total.
TRAILING_ACTIVITY = "WIRE_IN"

# Fixed CAD-to-USD rate of the month-per-column volume report.
WIDE_USD_RATE = 0.75

# Number of monthly columns in the month-per-column history.
WIDE_MONTHS = 18

# First and last as-of month-ends of the snapshot backfill.
BACKFILL_RANGE = (dt.date(2024, 1, 31), dt.date(2024, 12, 31))

# Rows shown for review.
PREVIEW_ROWS = 20

# A snapshot row loaded more than this many days after its period end is late.
LATE_LOAD_DAYS = 31

# Day whose exchange rates restate the balance history.
RESTATEMENT_RATE_DATE = dt.date(2024, 12, 31)

# Last period of the feed, at which accounts still present count as open.
FEED_END = dt.date(2025, 3, 31)
