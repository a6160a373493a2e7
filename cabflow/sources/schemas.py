"""Schemas built from (name, type name) pairs, without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

# Spark SQL type names used by the trip tables.
TYPE_BY_NAME = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "binary": T.BinaryType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable struct type with the given column names and type names."""
    return T.StructType([T.StructField(n, TYPE_BY_NAME[t]) for n, t in columns])
