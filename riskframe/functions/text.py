"""Parsing and normalising text fields as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^[\s ]+|[\s ]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, tabs included (``trim`` removes only spaces)."""
    return F.regexp_replace(c, _WS, "")


def norm_key(c: Column) -> Column:
    """Trimmed, lower-cased text, as status and disease keys are compared."""
    return F.lower(strip_ws(c))


def parse_ymd(c: Column) -> Column:
    """A ``yyyy-MM-dd`` date after trimming; anything else, or an impossible date, is NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def parse_number(c: Column) -> Column:
    """A decimal number with surrounding white space ignored; anything else is NULL."""
    t = strip_ws(c)
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a date or naive datetime, whatever the time zones."""
    import datetime as dt
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")
