"""Column expressions for three-part view names.

A view is named ``catalog.schema.name``. Catalog tables store the parts in
three columns; apps and logs pass the whole name. Keys are compared
upper-cased everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW_PARTS = ("view_catalog", "view_schema", "view_name")


def view_fqn(prefix: str = "") -> Column:
    """Upper-cased ``CATALOG.SCHEMA.NAME`` from the three part columns."""
    return F.upper(
        F.concat_ws(".", *(F.col(f"{prefix}{p}") for p in VIEW_PARTS))
    )


def upper_parts(df):
    """Upper-case the three view part columns in place."""
    for p in VIEW_PARTS:
        df = df.withColumn(p, F.upper(F.col(p)))
    return df


def is_three_part(fqn: Column) -> Column:
    """True when the name has exactly three non-empty dot-separated parts."""
    parts = F.split(fqn, r"\.", -1)
    return (
        fqn.isNotNull()
        & (F.size(parts) == 3)
        & (F.length(F.try_element_at(parts, F.lit(1))) > 0)
        & (F.length(F.try_element_at(parts, F.lit(2))) > 0)
        & (F.length(F.try_element_at(parts, F.lit(3))) > 0)
    )


def fqn_part(fqn: Column, index: int) -> Column:
    """Part ``index`` (1-based) of a three-part name, NULL unless it has three parts."""
    parts = F.split(fqn, r"\.", -1)
    return F.when(F.size(parts) == 3, F.try_element_at(parts, F.lit(index)))
