"""normalize_types: one projection that casts raw columns to the fact type system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Floats become exact decimals of this precision and scale by default.
FLOAT_DECIMAL = T.DecimalType(38, 10)


def _normalized(field: T.StructField, float_type: T.DataType | None):
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, T.BooleanType):
        return c.cast("int")
    if isinstance(t, T.ByteType):
        return c.cast("smallint")
    if isinstance(t, (T.FloatType, T.DoubleType)) and float_type is not None:
        # NaN has no decimal form; it becomes NULL like other invalid numbers.
        return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast(float_type)
    if isinstance(t, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    return c


def normalize_types(df: DataFrame, float_type: T.DataType | None = FLOAT_DECIMAL) -> DataFrame:
    """Cast booleans to int, bytes to smallint, floats to decimals and binary to hex text.

    Strings, integers, decimals, dates, timestamps, intervals, arrays, maps and
    structs are left as they are. Pass ``float_type=None`` to keep floats.
    """
    return df.select(*[_normalized(f, float_type).alias(f.name) for f in df.schema.fields])
