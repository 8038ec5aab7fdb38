"""Scalar column expressions shared by the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_day(c: str | Column = "created_at") -> Column:
    """Calendar date of a zone-less timestamp, with no time-zone shift."""
    return F.to_date(_col(c).try_cast("timestamp_ntz"))


def hour_start(c: str | Column = "created_at") -> Column:
    """Start of the clock hour of a zone-less timestamp, computed from its own
    fields so no session time zone (or daylight-saving gap) can shift it."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read
    from its calendar fields, so differences ignore any session time zone."""
    t = _col(c)
    return (F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
            + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long"))


def to_count(c: str | Column) -> Column:
    """A count stored as a float, truncated toward zero (3.9 gives 3).

    Null, NaN, infinite or out-of-range values give null, so they add nothing
    to a sum instead of failing the job.
    """
    return _col(c).try_cast("double").try_cast("long")


def to_post_id(c: str | Column) -> Column:
    """Post id from text, through a decimal so 19-digit ids keep every digit.

    Ids printed in scientific notation (``1.3e+18``) parse too; text that is
    not a number gives null.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast("long")


def text_or_empty(c: str | Column) -> Column:
    """Text of a column, with null read as the empty string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def source_key(c: str | Column = "source") -> Column:
    """Client-application group key: exact text, with null merged into ''."""
    return F.coalesce(_col(c), F.lit(""))


def known_state(c: str | Column = "state") -> Column:
    """True for a state that is neither null nor empty (no trimming)."""
    return _col(c).isNotNull() & (_col(c) != F.lit(""))


def sum_or_zero(c: str | Column) -> Column:
    """64-bit sum that is 0, not null, when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))
