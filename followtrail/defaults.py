"""Default timestamps, dates and username for running queries on the sample tables from Python.

These only suit the sample data, so store jobs do not use them and the CLI requires explicit values.
"""

from datetime import date, datetime

RUN_TIME = datetime(2024, 4, 15)
REPORT_TIME = datetime(2024, 4, 1)
LOOKBACK_TIME = datetime(2024, 3, 1)
DOWNSAMPLE_BEFORE = datetime(2024, 3, 4)
RETAIN_FROM = datetime(2024, 4, 8)
FAILURES_KNOWN_UNTIL = datetime(2024, 4, 11)
REVIEWS_KNOWN_UNTIL = datetime(2024, 4, 10)

COMPACT_DAY = date(2024, 3, 31)
PEER_MONTH = date(2024, 3, 1)
FOUR_WEEKS_AFTER = date(2024, 3, 3)
FORECAST_FROM = date(2024, 3, 25)

USERNAME = "velquorin.daily"
