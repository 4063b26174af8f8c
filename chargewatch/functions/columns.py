"""Column expressions.  All are built-in Spark functions, so they stay inside
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the (UTC) date of ``ts``, as a DATE."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def week_start_ts(day: Column) -> Column:
    """Midnight of a DATE as a zone-less timestamp."""
    return day.cast("timestamp_ntz")


def gateway_from_group(group: Column | str) -> Column:
    """The gateway part of ``<CC>_<GATEWAY>``: everything from the 4th character.

    Shorter values give ``''``; NULL stays NULL.
    """
    return F.substr(F.col(group) if isinstance(group, str) else group, F.lit(4))


def id_text(value: Column | str) -> Column:
    """A numeric identifier as decimal text without a fraction; NULL stays NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("long").cast("string")


def billing_frequency(days: Column | str) -> Column:
    """Items in a comma list of billing days; ``''`` is 1, NULL is -1.

    Items are counted, not distinct days: ``'1,'`` and ``'1,1'`` are both 2.
    """
    col = F.col(days) if isinstance(days, str) else days
    return F.when(col.isNull(), F.lit(-1)).otherwise(F.size(F.split(col, ",", -1))).cast("int")


def parse_threshold(text: Column | str) -> Column:
    """A typed threshold as a double; text that is not a number becomes NULL.

    Spark alone would also read ``5d``, ``NaN`` and ``Infinity``.
    """
    col = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(col.rlike(r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"), col).try_cast("double")


def delivered_flag(status: Column | str = "dnstatus") -> Column:
    """1 when the delivery status is exactly ``Delivered``, else 0 (NULL included)."""
    col = F.col(status) if isinstance(status, str) else status
    return F.when(col == F.lit("Delivered"), F.lit(1)).otherwise(F.lit(0))


def nonblank_or(value: Column | str, default: str) -> Column:
    """``value`` unless it is NULL or ``''``, else ``default``."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col.isNull() | (col == F.lit("")), F.lit(default)).otherwise(col)
