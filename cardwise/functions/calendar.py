"""Calendar rules for transactions and message scheduling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in Spark's dayofweek order (Sunday = 1 ... Saturday = 7).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_month(date: Column | str) -> Column:
    """Days 1-7, 8-14, 15-21 and 22-31 of a month are weeks 1 to 4."""
    return F.least(F.lit(4), F.floor((F.dayofmonth(_col(date)) - 1) / 7) + 1).cast("int")


def weekday_number(name: Column | str) -> Column:
    """Spark weekday number (Sunday = 1) of an exact English weekday name, else null."""
    mapping = F.create_map(*[x for i, n in enumerate(WEEKDAYS) for x in (F.lit(n), F.lit(i + 1))])
    return mapping[_col(name)]


def _time_parts(time: Column) -> tuple[Column, Column, Column]:
    return F.hour(time), F.minute(time), F.second(time)


def nth_weekday_delivery(
    week_no: Column | str, weekday: Column | str, time: Column | str, as_of: dt.date
) -> Column:
    """The ``week_no``-th (1-4) named weekday of the month of ``as_of``, at the time of day of ``time``.

    A week outside 1-4, an unknown weekday name or a null time gives null, which disqualifies
    the offer.
    """
    week_no, time = _col(week_no), _col(time)
    first = dt.date(as_of.year, as_of.month, 1)
    first_dow = (first.isoweekday() % 7) + 1  # Sunday = 1
    target = weekday_number(weekday)
    day = F.pmod(target - F.lit(first_dow), F.lit(7)) + 1 + 7 * (week_no - 1)
    h, m, s = _time_parts(time)
    ok = week_no.between(1, 4) & target.isNotNull() & time.isNotNull()
    return F.when(
        ok,
        F.make_timestamp_ntz(F.lit(as_of.year), F.lit(as_of.month), day, h, m, s),
    )


def same_day_delivery(time: Column | str, as_of: dt.date) -> Column:
    """``as_of`` at the hour, minute and second of ``time``; null when ``time`` is null."""
    time = _col(time)
    h, m, s = _time_parts(time)
    return F.when(
        time.isNotNull(),
        F.make_timestamp_ntz(F.lit(as_of.year), F.lit(as_of.month), F.lit(as_of.day), h, m, s),
    )
