"""Wall-clock time parsing for sensor lines.

``date_heure`` is accepted, after trimming, as ``YYYY-MM-DDTHH:MM:SS+HH:MM``
(or ``-HH:MM``) or as ``YYYY-MM-DD HH:MM:SS``.  The result is the wall-clock
time as written, a ``timestamp_ntz``; the offset is ignored, so the hour of
day never depends on the session or machine time zone.  Impossible calendar
times (30 February, hour 24, second 60) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][+-][0-9]{2}:[0-9]{2}"
    r"| ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"
)


def parse_wall_clock(raw: Column) -> Column:
    """Parse ``date_heure`` text into a ``timestamp_ntz`` or null."""
    text = F.trim(raw)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))
