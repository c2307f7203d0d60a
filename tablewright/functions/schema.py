"""Build StructTypes from short "name type, name type" lists without a session."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
    "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def schema_of(columns: str) -> StructType:
    """``schema_of("id BIGINT, name STRING")`` -> a nullable StructType."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip().upper()], True))
    return StructType(fields)
