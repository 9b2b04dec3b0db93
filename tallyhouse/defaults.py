"""Default dates for the named queries.

They are hard-coded rather than read from the system clock so that query results are reproducible.
The scheduled commands, ``refresh`` and ``build``, default to today instead.
"""

from datetime import UTC, date, datetime

# As-of date for marts and reports.
AS_OF = date(2026, 9, 3)

# Year covered by the manually maintained plan.
PLAN_YEAR = 2026

# Freshness of the bronze logs is measured at the start of this day.
FRESHNESS_CHECKED_ON = date(2026, 9, 1)

# Date on which all prior months were closed and reported.
BOOKS_CLOSED_ON = date(2026, 7, 1)

# Watermarks up to which the incremental jobs treat bronze data as already processed.
LEDGER_EXTRACTED_BEFORE = "20260601T000000Z"
SENSORS_PAUSED_AT = "20260801T060000Z"
ACTIVITY_STORED_BEFORE = "20260825T000000Z"

# Time at which the paused sensor ingestion resumes.
SENSORS_RESUME_AT = datetime(2026, 8, 31, tzinfo=UTC)

# Prediction periods for the ML models. Each trains only on data from before its start date.
CATEGORIES_PREDICTED_FROM = date(2026, 6, 1)
SPEND_FORECAST_FROM = date(2026, 6, 1)
INVOICES_SCORED_FROM = date(2026, 3, 1)
INVOICES_SCORED_THROUGH = date(2026, 8, 31)
