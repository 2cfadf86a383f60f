"""Column expressions shared by the operators that run entirely inside Spark."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def covered(spans: Column) -> Column:
    """How many positions a list of (start, length) spans covers together; positions count once."""
    def add(state: Column, span: Column) -> Column:
        last = span["start"] + span["length"] - 1
        return F.struct(F.greatest(state["end"], last).alias("end"), (state["n"] + F.greatest(
            last - F.greatest(state["end"], span["start"] - 1), F.lit(0).cast("long"))).alias("n"))

    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), zero, add, lambda state: state["n"])
