"""Wall-clock calendar expressions.

All times are TIMESTAMP_NTZ: wall-clock values with no time zone, so no
daylight-saving shift applies. Hours are built from their parts rather than
with ``date_trunc``, which works on zoned timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels, Monday first (weekday 0).
WEEKDAY_LABELS = ("Mon", "Tues", "Wed", "Thurs", "Fri", "Sat", "Sun")


def hour_start(ts: Column) -> Column:
    """The timestamp with minutes and seconds set to zero, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def weekday0(ts: Column) -> Column:
    """Day of the week, 0 = Monday .. 6 = Sunday."""
    return F.weekday(ts)


def two_digits(c: Column) -> Column:
    """An integer 0..99 as two-digit text: 9 -> '09'."""
    return F.lpad(c.cast("string"), 2, "0")


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def micros_in_hour(ts: Column) -> Column:
    """Microseconds since the start of the hour."""
    return F.minute(ts).cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another."""
    hours = F.datediff(end, start).cast("long") * 24 + F.hour(end) - F.hour(start)
    return hours * 3_600_000_000 + micros_in_hour(end) - micros_in_hour(start)
