"""Calendar parts of a timestamp; the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoframe.functions.fields import col_


def weekday(c: str | Column = "created_at") -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(col_(c)).cast("int")


def month(c: str | Column = "created_at") -> Column:
    return F.month(col_(c)).cast("int")


def day(c: str | Column = "created_at") -> Column:
    return F.dayofmonth(col_(c)).cast("int")


def hour(c: str | Column = "created_at") -> Column:
    return F.hour(col_(c)).cast("int")


def date(c: str | Column = "created_at") -> Column:
    return F.to_date(col_(c))
