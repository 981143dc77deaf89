"""Calendar expressions over zone-less timestamps.

Every expression here is independent of the session time zone: timestamps are
``TIMESTAMP_NTZ`` and only ever turned into dates or their own wall-clock text,
never shifted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: dt.date | dt.datetime | str) -> Column:
    """A zone-less timestamp literal; a date means its midnight."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast(T.TimestampNTZType())


def day(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_date(col: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(col))


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days from the date of ``earlier`` to the date of ``later``.

    Negative when ``later`` is before ``earlier``; null when either is null.
    23:50 to 00:10 the next day is one day.
    """
    return F.datediff(as_date(later), as_date(earlier))


def _text(ts: str | Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss[.ffffff]': the wall-clock text of a zone-less timestamp.
    return _c(ts).cast("string")


def year_text(ts: str | Column) -> Column:
    """Zero-padded four-digit year, as text."""
    return F.substring(_text(ts), 1, 4)


def month_text(ts: str | Column) -> Column:
    """Zero-padded two-digit month, as text."""
    return F.substring(_text(ts), 6, 2)


def day_text(ts: str | Column) -> Column:
    """Zero-padded two-digit day of month, as text."""
    return F.substring(_text(ts), 9, 2)


def time_text(ts: str | Column) -> Column:
    """``HH:mm:ss`` of the timestamp, as text."""
    return F.substring(_text(ts), 12, 8)


def month_key(ts: str | Column) -> Column:
    """``yyyyMM`` of a timestamp or date, as text."""
    text = _text(ts)
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """The purchase-calendar columns of the sales fact."""
    return {
        "pur_year": year_text(ts),
        "pur_month": month_text(ts),
        "pur_day": day_text(ts),
        "pur_time": time_text(ts),
        "refym": month_key(ts),
    }


def next_month_key(refym: str | Column) -> Column:
    """The ``yyyyMM`` key of the calendar month after ``refym``."""
    first = F.to_date(F.concat(_c(refym), F.lit("01")), "yyyyMMdd")
    return F.date_format(F.add_months(first, 1), "yyyyMM")


def months_between_keys(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, both ``yyyyMM`` keys."""
    def index(k: Column) -> Column:
        return F.substring(k, 1, 4).cast("int") * 12 + F.substring(k, 5, 2).cast("int")

    return index(_c(later)) - index(_c(earlier))
