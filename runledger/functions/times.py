"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap, so they are avoided here.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnLike, column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in microseconds, as a signed integer."""
    return F.call_function("div", column(end) - column(start), F.lit(MICROSECOND))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in signed, fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def floor_time(timestamp: ColumnLike, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its time bucket of length ``interval``."""
    return column(timestamp) - F.lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(interval // MICROSECOND)
    )


def hours_before(timestamp: ColumnLike, hours: ColumnLike) -> Column:
    """Subtract a number of hours from ``timestamp``."""
    return column(timestamp) - F.lit(HOUR) * column(hours)


def calendar_date(timestamp: ColumnLike) -> Column:
    """Cast ``timestamp`` to a date."""
    return column(timestamp).cast("date")


def start_of_week(timestamp: ColumnLike) -> Column:
    """Return the date of the Monday that starts the week containing ``timestamp``."""
    return F.date_sub(calendar_date(timestamp), F.weekday(calendar_date(timestamp)))


def format_compact_timestamp(timestamp: ColumnLike) -> Column:
    """Format ``timestamp`` as ``yyyyMMddHHmmss``, truncating fractional seconds."""
    return F.translate(
        F.substring(column(timestamp).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")),
        "-: ",
        "",
    )
