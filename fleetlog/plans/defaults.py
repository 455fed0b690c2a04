"""Default parameters of the jobs: fixed dates inside the fleet's recorded span."""

from __future__ import annotations

import datetime as dt

from fleetlog.config import TABLED_LOG_TYPES

# The day a daily run validates by default.
DAY = "20260421"
# Days of a multi-day request: a promoted day, the day before, and the two newest days.
DAYS = ("20260420", "20260421", "20260429", "20260430")
# A day for which stored validation results exist.
RESULTS_DAY = "20260309"
# Anchor of the seven provisioned partitions.
ANCHOR = dt.date(2026, 4, 21)
# The instant that silence and retention are measured against (end of the recorded span).
AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# The collection instant of a batch collection run.
COLLECTED_AT = dt.datetime(2026, 5, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
TABLES = TABLED_LOG_TYPES
# Texts that a ranked search looks for.
SEARCHES = ("failed password for root", "disk error", "Out of memory: killed process", "session opened")
