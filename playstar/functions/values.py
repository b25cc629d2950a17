"""Typed values from JSON text.

A value read out of a JSON document arrives as text: a JSON string as its raw characters, a
number in its decimal form. Number columns accept either a JSON number or a string holding one.
The empty string means NULL. Anything else that cannot become the column's type - other text,
a fraction in an integer column, a value outside the type's range - is a bad value, which the
loaders reject rather than turn into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings of numbers: optional minus sign, digits, and for floating point an optional
# fraction and exponent.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def json_number_as(text: Column, dtype: T.DataType) -> Column:
    """``text`` as ``dtype`` when it spells a number of that type, else NULL."""
    if isinstance(dtype, _INTEGRAL):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if isinstance(dtype, _FRACTIONAL):
        value = text.try_cast(dtype)
        return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    raise TypeError(f"not a number type: {dtype}")


def typed_json_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, is_bad) for JSON text bound to a column of ``dtype``.

    Strings pass through unchanged. For numbers, NULL and '' give NULL; any other text that
    does not convert flags the value as bad.
    """
    if isinstance(dtype, T.StringType):
        return text, F.lit(False)
    value = json_number_as(text, dtype)
    nullish = text.isNull() | (text == F.lit(""))
    value = F.when(~nullish, value)
    is_bad = ~nullish & value.isNull()
    return value, is_bad
