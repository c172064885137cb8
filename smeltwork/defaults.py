"""Fixed run timestamps and dates that make the built-in queries reproducible.

Scheduled jobs take their run and dates as arguments and do not use these defaults.
"""

from datetime import date, datetime

from smeltwork.run import Run

LOAD_RUN = Run("run-1", datetime(2025, 4, 1, 3))
VALIDATION_RUN = Run("run-1", datetime(2025, 4, 1, 4))
FIRST_WEEKLY_RUN = date(2024, 12, 2)
DIGEST_DATE = date(2025, 3, 31)
ARCHIVE_END = date(2024, 11, 30)
