"""Typing of raw feed text.

Feeds deliver every value as text. These expressions type a value once, strictly, and give null
for anything unreadable, so a dirty line never fails a job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def parse_date(c: Column | str) -> Column:
    """The text read strictly as yyyy-MM-dd (no padding, no impossible days), else null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The text read strictly with ``fmt`` as a timestamp without zone, else null.

    Zero dates such as ``0000-00-00 00:00:00`` are unreadable and give null.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_amount(c: Column | str) -> Column:
    """Money text with thousands commas removed, as decimal(18,2); null when unreadable."""
    return _try_decimal(F.regexp_replace(_col(c), ",", ""))


def parse_amount_plain(c: Column | str) -> Column:
    """Money text as decimal(18,2) without removing commas; null when unreadable."""
    return _try_decimal(_col(c))


def _try_decimal(c: Column) -> Column:
    return c.try_cast(MONEY)


def parse_age(c: Column | str) -> Column:
    """The trimmed text as an integer when it is all digits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
