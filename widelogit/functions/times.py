"""UTC calendar buckets that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_truncate(timestamp, MICROS_PER_HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.call_function(
        "div", _truncate(timestamp, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def _truncate(timestamp: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))
