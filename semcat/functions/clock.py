"""Zone-less time literals.

Catalog and log timestamps are ``timestamp_ntz``. A Python ``datetime``
turned into a Spark literal passes through the session time zone; a string
cast to ``timestamp_ntz`` does not, so clock parameters such as ``as_of``
mean the same wall-clock time in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the wall-clock time ``value``."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day(value: dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(value.isoformat()).cast("date")
