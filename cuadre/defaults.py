"""Default values shared across jobs."""

from datetime import date

# Jobs never read the system clock, so reruns and task retries use the same date as the first run.
RUN_DATE = date(2025, 7, 15)
