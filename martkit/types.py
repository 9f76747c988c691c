"""Declared column types without a running session.

``schema("a int, b string")`` builds a ``StructType`` from a short column list using
only the Python type classes, so schemas can be module constants.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def data_type(name: str) -> T.DataType:
    name = name.strip().lower()
    m = re.fullmatch(r"decimal\((\d+)\s*,\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema(ddl: str) -> T.StructType:
    """``"name type, name type NOT NULL, ..."`` to a ``StructType``."""
    fields = []
    for part in re.split(r",(?![^(]*\))", ddl):
        tokens = part.strip().split()
        nullable = not (len(tokens) >= 4 and tokens[-2].upper() == "NOT" and tokens[-1].upper() == "NULL")
        fields.append(T.StructField(tokens[0], data_type(tokens[1]), nullable))
    return T.StructType(fields)
