"""Parse the creation times that the crawler sends as text.

Three forms are read, all as UTC instants:

* ``Www Mmm dd HH:MM:SS +0000 YYYY`` (English day and month abbreviations),
* ISO-8601 ``YYYY-MM-DDTHH:MM:SSZ``,
* epoch milliseconds written as digits only.

Anything else, including empty, blank and NULL text, gives NULL. Parsing is
pure column arithmetic (``regexp_extract`` and ``try_make_timestamp``), so it
never raises on bad input and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# English day abbreviations.
DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_WIRE = (
    r"^(?:" + "|".join(DAYS) + r") (" + "|".join(MONTHS) + r") (\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})\z"
)
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
_DIGITS = r"^\d+\z"
# The last millisecond of the year 9999, the end of the timestamp range.
_LAST_MILLI = 253_402_300_799_999


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = (F.when(name == m, F.lit(i)) if expr is None else expr.when(name == m, F.lit(i)))
    return expr


def _int(c: Column) -> Column:
    return c.cast("int")


def parse_created_at(c: Column | str) -> Column:
    """Return the instant written in ``c`` as a TIMESTAMP, or NULL when unreadable."""
    s = F.col(c) if isinstance(c, str) else c
    utc = F.lit("UTC")

    wire = F.try_make_timestamp(
        _int(F.regexp_extract(s, _WIRE, 6)),
        _month_number(F.regexp_extract(s, _WIRE, 1)),
        _int(F.regexp_extract(s, _WIRE, 2)),
        _int(F.regexp_extract(s, _WIRE, 3)),
        _int(F.regexp_extract(s, _WIRE, 4)),
        _int(F.regexp_extract(s, _WIRE, 5)).cast("decimal(16,6)"),
        utc,
    )
    iso = F.try_make_timestamp(
        _int(F.regexp_extract(s, _ISO, 1)),
        _int(F.regexp_extract(s, _ISO, 2)),
        _int(F.regexp_extract(s, _ISO, 3)),
        _int(F.regexp_extract(s, _ISO, 4)),
        _int(F.regexp_extract(s, _ISO, 5)),
        _int(F.regexp_extract(s, _ISO, 6)).cast("decimal(16,6)"),
        utc,
    )
    number = s.try_cast("bigint")
    millis = F.timestamp_millis(F.when(number <= _LAST_MILLI, number))
    return (
        F.when(s.rlike(_WIRE), wire)
        .when(s.rlike(_ISO), iso)
        .when(s.rlike(_DIGITS), millis)
    )
