"""Weights and prices as exact decimals.

Every measure (a harvest ``amount`` in kg, a market ``price`` per kg) is
carried as ``decimal(18,6)`` so that sums do not depend on row order or on
how the data is partitioned, which double arithmetic cannot promise.

Measures arrive either typed (double, integer or decimal columns of a table)
or as raw text cells of a delivered CSV file. Text is accepted only when,
ignoring surrounding white space, it is a plain decimal number with an
optional sign, decimal point and exponent; anything else becomes NULL and the
row is kept. A magnitude of 1e12 or more does not fit the type and is raised
as an error rather than silently turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(18, 6)

# A measure of this magnitude or more cannot be held as decimal(18,6).
MEASURE_LIMIT = 10**12

# A plain decimal number: optional sign, digits with an optional decimal
# point (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A number whose digits before the exponent are all zero.
ZERO_PATTERN = r"^[+-]?[0.]+([eE]|\z)"

# White space ignored at either end of a text cell: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped_text(cell: str | Column) -> Column:
    """The text cell without white space at either end."""
    return F.btrim(_col(cell), F.lit(WHITE_SPACE))


def is_number_text(cell: str | Column) -> Column:
    """True when the cell is a plain decimal number, NULL for a NULL cell."""
    return stripped_text(cell).rlike(NUMBER_PATTERN)


def is_unreadable_measure(cell: str | Column) -> Column:
    """True when a present cell is not a plain decimal number.

    NULL cells are not unreadable (they are simply missing), and ``NaN`` or
    ``Infinity`` are unreadable because they are not plain numbers.
    """
    c = _col(cell)
    return c.isNotNull() & ~is_number_text(c)


def _too_large(name: str) -> Column:
    return F.raise_error(
        F.lit(f"measure '{name}' has a magnitude of 1e12 or more and does not fit decimal(18,6)")
    )


def number_value(text: str | Column) -> Column:
    """Plain decimal number to ``decimal(18,6)``, rounded half away from zero.

    Other text and magnitudes of 1e12 or more give NULL.
    """
    text = _col(text)
    value = F.when(text.rlike(NUMBER_PATTERN), text).try_cast(MEASURE_TYPE)
    # A zero with a large exponent fails the cast, too.
    zero = text.rlike(NUMBER_PATTERN) & text.rlike(ZERO_PATTERN) & value.isNull()
    return F.when(zero, F.lit(0).cast(MEASURE_TYPE)).otherwise(value)


def parse_measure(cell: str | Column, name: str = "measure") -> Column:
    """Text cell to ``decimal(18,6)``, rounded half away from zero.

    Unreadable text becomes NULL; a readable number of magnitude 1e12 or more
    raises an error naming the measure.
    """
    text = stripped_text(cell)
    value = number_value(text)
    return F.when(text.rlike(NUMBER_PATTERN) & value.isNull(), _too_large(name)).otherwise(value)


def typed_measure(value: str | Column, data_type: T.DataType, name: str = "measure") -> Column:
    """A numeric column of the given type as ``decimal(18,6)``.

    Doubles are rounded half away from zero at six places; NaN and infinity
    become NULL. Text columns are parsed with :func:`parse_measure`.
    """
    c = _col(value)
    if isinstance(data_type, T.StringType):
        return parse_measure(c, name)
    if isinstance(data_type, T.DecimalType) and data_type.precision - data_type.scale <= 12:
        return c.cast(MEASURE_TYPE)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast(MEASURE_TYPE)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return (
            F.when(bad, F.lit(None).cast(MEASURE_TYPE))
            .when(F.abs(c) >= F.lit(float(MEASURE_LIMIT)), _too_large(name))
            .otherwise(c.cast(MEASURE_TYPE))
        )
    return F.when(F.abs(c) >= F.lit(MEASURE_LIMIT), _too_large(name)).otherwise(c.cast(MEASURE_TYPE))


def measure_of(df: DataFrame, column: str) -> Column:
    """``df[column]`` as ``decimal(18,6)``, whatever numeric or text type it has."""
    return typed_measure(F.col(column), df.schema[column].dataType, column)
