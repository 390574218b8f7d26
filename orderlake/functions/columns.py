"""Column expressions shared by the staging, mart and quality jobs.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as revenue in every mart and KPI.
REVENUE_STATUSES = ("paid", "shipped")

# Order statuses the source accepts.
ACCEPTED_STATUSES = ("pending", "paid", "cancelled", "shipped")

# Product categories of the catalogue.
CATEGORIES = ("t-shirts", "hoodies", "shoes", "accessories", "jackets")

# Variant colours used by the generator.
COLORS = ("Red", "Blue", "Black", "White", "Green")

# Sizes: shoes take numeric sizes, every other category takes letter sizes.
SHOE_CATEGORY = "shoes"
SHOE_SIZES = ("36", "38", "40", "42", "44")
LETTER_SIZES = ("S", "M", "L", "XL")

# Characters stripped from both ends of emails and countries: the ordinary
# space U+0020 and the no-break space U+00A0 (tabs and line breaks stay).
TRIM_CHARACTERS = "\u0020\u00a0"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_at_zero(c: str | Column, data_type: str) -> Column:
    """Negative values become 0, NULL stays NULL, the type is unchanged."""
    x = col(c)
    return F.when(x < 0, F.lit(0).cast(data_type)).otherwise(x).cast(data_type)


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 and U+00A0 from both ends; inner characters are kept."""
    return F.btrim(col(c), F.lit(TRIM_CHARACTERS))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works on the epoch microseconds, so it needs no string round trip and no
    time-zone lookup.
    """
    micros = F.unix_micros(col(c))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(c), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two instants in hours, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(_MICROS_PER_HOUR))


def is_revenue_status(c: str | Column = "status") -> Column:
    """Status is exactly 'paid' or 'shipped' (case and spaces matter)."""
    return col(c).isin(*REVENUE_STATUSES)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as doubles, 0.0 when the denominator is 0.

    A NULL operand gives NULL, as ordinary division does.
    """
    num = col(numerator).cast("double")
    den = col(denominator).cast("double")
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def utc_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def epoch_seconds(value: str | _dt.datetime) -> int:
    """Whole seconds since the epoch of a UTC wall-clock time."""
    return int(utc_datetime(value).timestamp())


def utc_instant(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as '2025-06-01 00:00:00'."""
    return F.timestamp_micros(F.lit(epoch_seconds(value) * 1_000_000 + utc_datetime(value).microsecond))


def in_window(c: str | Column, start, end) -> Column:
    """Closed interval test; NULL for a NULL value, which a filter treats as
    outside. Kept as a plain range so Parquet scans can skip row groups."""
    return col(c).between(utc_instant(start), utc_instant(end))


def outside_window(c: str | Column, start, end) -> Column:
    """Complement of ``in_window`` that keeps NULL values (never NULL itself)."""
    x = col(c)
    return x.isNull() | (x < utc_instant(start)) | (x > utc_instant(end))


def size_is_invalid(category: str | Column, size: str | Column) -> Column:
    """The category's size rule, broken.

    Shoes need a size made only of ASCII digits; every other non-NULL category
    needs exactly one of S, M, L, XL. A NULL size or category is never invalid.
    """
    cat, sz = col(category), col(size)
    shoe_bad = ~sz.rlike(r"\A[0-9]+\z")
    other_bad = ~sz.isin(*LETTER_SIZES)
    rule = F.when(cat == F.lit(SHOE_CATEGORY), shoe_bad).otherwise(other_bad)
    return F.coalesce(cat.isNotNull() & sz.isNotNull() & rule, F.lit(False))
