"""Scalar column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.  Casts are explicit
``try_cast`` so results do not depend on the caller's ANSI setting, and time
texts are computed on TIMESTAMP_NTZ values so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Zone of the sensor network: Central European time with EU summer time.
CET_ZONE = "CET"

# Separator of a station label 'CODE - City (note)': whitespace, hyphen,
# whitespace; or whitespace followed by an opening parenthesis.  Java's \s is
# exactly space, tab, line feed, vertical tab, form feed and carriage return.
LABEL_SEPARATOR = r"\s-\s|\s\("

# A decimal number as text, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A whole number as text, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WINDOW_HOURS = 23


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_id(c) -> Column:
    """The 32-bit integer an id text spells after trimming spaces, else NULL.

    Leading zeros are allowed ('007' -> 7); junk and out-of-range numbers give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def nan_to_null(c) -> Column:
    """NULL for NaN, the value otherwise (NULL stays NULL)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def coordinate_item(coords, index: int) -> Column:
    """Item ``index`` (0-based) of a float coordinate array; NULL when absent or NaN."""
    return nan_to_null(F.get(_col(coords), index))


def decimal_text_to_float(c) -> Column:
    """A decimal number text rounded to float; NULL for junk, 'NaN' and NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("float"))


def city_from_label(label) -> Column:
    """Second piece of the label split at every separator; NULL without one.

    Pieces are not trimmed and may be empty: 'X - ' gives ''.
    """
    return F.get(F.split(_col(label), LABEL_SEPARATOR), 1)


def epoch_ntz(ms) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_seconds(ms) -> Column:
    """Epoch milliseconds divided by 1000, truncated toward zero."""
    ms = _col(ms)
    # The remainder takes the dividend's sign, so this truncates toward zero;
    # the quotient is a whole number well inside double precision.
    return ((ms - ms % 1000) / 1000).cast("long")


def utc_text(ms) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, fractions dropped."""
    return F.date_format(epoch_ntz(ms), "yyyy-MM-dd HH:mm:ss")


def local_ntz(ms, zone: str = CET_ZONE) -> Column:
    """Local wall-clock time in ``zone`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_ntz(ms))


def local_text(ms, zone: str = CET_ZONE) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in ``zone`` (daylight saving applied), fractions dropped."""
    return F.date_format(local_ntz(ms, zone), "yyyy-MM-dd HH:mm:ss")


def window_bounds_ms(ds) -> tuple[Column, Column]:
    """Inclusive epoch-ms bounds of a run date's request window.

    The window is the 23 hours ending at the run date's 00:00 UTC.
    """
    end = F.unix_date(F.to_date(_col(ds))).cast("long") * DAY_MS
    return end - WINDOW_HOURS * HOUR_MS, end


def in_request_window(ms, ds) -> Column:
    lo, hi = window_bounds_ms(ds)
    return _col(ms).between(lo, hi)


def hour_bit(hour) -> Column:
    """A number with one bit set: that of ``hour``, counted since 1970, among the 24 hours of a day.

    A run date's readings lie in 24 consecutive hours, so each has its own bit.
    """
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(_col(hour), F.lit(24)).cast("int"))


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in km on a sphere of radius EARTH_RADIUS_KM, in double."""
    lon1, lat1, lon2, lat2 = (_col(c).cast("double") for c in (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
