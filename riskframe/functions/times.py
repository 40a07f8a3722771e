"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_COLUMN = "event_day"
SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, aliased as ``event_day``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    ).alias(DAY_COLUMN)
