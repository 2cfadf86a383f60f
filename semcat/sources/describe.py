"""Column inventory of source tables, taken from their schemas."""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVENTORY_SCHEMA = (
    "source_table string, column_name string, data_type string, type_family string, ordinal_position int, "
    "nullable boolean, is_primary_key boolean, is_unique_key boolean, comment string, status string"
)


def type_family(dtype: T.DataType) -> str:
    """Family of a Spark type, from the type class rather than its name."""
    if isinstance(dtype, T.IntegralType):
        return "INTEGRAL"
    if isinstance(dtype, T.DecimalType):
        return "DECIMAL"
    if isinstance(dtype, T.FractionalType):
        return "FLOAT"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "STRING"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dtype, T.ArrayType):
        return "ARRAY"
    return "OTHER"


def describe_tables(spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]],
                    declared_keys: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One inventory row per column of each table; a table that cannot be read gives an ERROR row.

    ``tables`` maps the inventory name of a table to a function that binds
    it. Only schemas are read (no data); the inventory is as small as the
    number of columns.
    """
    declared_keys = declared_keys or {}
    rows = []
    for name, bind in tables.items():
        try:
            schema = bind().schema
        except Exception:
            rows.append((name, None, None, None, None, None, None, None, None, "ERROR"))
            continue
        keys = {k.lower() for k in declared_keys.get(name, ())}
        for pos, f in enumerate(schema.fields, start=1):
            comment = f.metadata.get("comment") if f.metadata else None
            rows.append((name, f.name, f.dataType.simpleString().lower(), type_family(f.dataType), pos,
                         f.nullable, f.name.lower() in keys, False, comment, "OK"))
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)
