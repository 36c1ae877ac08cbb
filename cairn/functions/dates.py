"""Calendar helpers: integer date keys and their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column | str) -> Column:
    """The date of a timestamp or date as the integer ``yyyymmdd`` (NULL stays NULL)."""
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: Column | str) -> Column:
    """The inverse of :func:`date_key`: an integer ``yyyymmdd`` as a date."""
    k = F.col(c) if isinstance(c, str) else c
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))
