"""Day column names of wide series.

A wide series names each day column ``day_YYYY_MM_DD``.  Names are parsed on
the driver from the schema only (never from the data), so the date of every
column becomes a literal in the plan.
"""

from __future__ import annotations

import datetime as dt
import re

DAY_PREFIX = "day_"
_DAY_NAME = re.compile(r"^day_(\d{4})_(\d{2})_(\d{2})$")


def parse_day_column(name: str) -> dt.date:
    """Date of a ``day_YYYY_MM_DD`` column; ValueError for any other name."""
    match = _DAY_NAME.match(name)
    if not match:
        raise ValueError(f"not a day column (expected day_YYYY_MM_DD): {name!r}")
    year, month, day = (int(part) for part in match.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"not a valid day in column name {name!r}: {exc}") from None


def day_column_name(day: dt.date) -> str:
    """Column name of a day, the inverse of :func:`parse_day_column`."""
    return f"{DAY_PREFIX}{day.year:04d}_{day.month:02d}_{day.day:02d}"


def parse_slash_date(text: str) -> dt.date:
    """Parse an unpadded ``M/d/yy`` header such as ``1/22/20`` (years 20xx)."""
    parts = text.strip().split("/")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        raise ValueError(f"not a M/d/yy day header: {text!r}")
    month, day, year = (int(p) for p in parts)
    if len(parts[2]) != 2:
        raise ValueError(f"not a M/d/yy day header: {text!r}")
    return dt.date(2000 + year, month, day)
