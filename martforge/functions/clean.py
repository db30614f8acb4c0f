"""Column functions for dirty source text: blanks, dates, numbers and sink fills.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them raises on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

# A month/day/year date text: one or two digit month and day, four digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MDY_FORMAT = "M/d/yyyy"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when a text value is usable as a name: neither null nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null; every other value, including white space, is kept."""
    return F.nullif(_col(c), F.lit(""))


def parse_mdy(c: Column | str) -> Column:
    """Parse month/day/year text into a date; anything else becomes null.

    The text must be exactly digits/digits/digits (no spaces) and a real
    calendar date, so '13/45/2021', ISO dates, 'n/a' and padded text are null.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, MDY_FORMAT))


def parse_number(c: Column | str, dtype: DataType) -> Column:
    """Cast number text to `dtype`; '', spaces and non-numbers become null."""
    c = _col(c)
    pattern = INTEGER_PATTERN if isinstance(dtype, IntegralType) else DECIMAL_PATTERN
    return F.when(c.rlike(pattern), c.try_cast(dtype))


def null_fill(df: DataFrame) -> DataFrame:
    """Fill nulls the way sinks without nulls expect them.

    Text becomes '', every numeric column (decimals included) 0; dates and
    booleans stay null.
    """
    return df.na.fill("").na.fill(0)


def decimals_as_double(df: DataFrame) -> DataFrame:
    """Convert every decimal column to the nearest double, others unchanged."""
    return df.select(
        *[
            F.col(f.name).cast(DoubleType()).alias(f.name)
            if isinstance(f.dataType, DecimalType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half-up to `digits`, exact for decimal sums.

    `num` is an exact decimal (or integral) sum and `den` a row count.  The
    division keeps at least 17 fractional digits, which is enough for a
    quotient of counts below 10**14 never to round across a half point, so
    the result equals rounding the exact rational value.
    """
    wide = num.cast(DecimalType(38, 18))
    quotient = F.when(den > 0, wide / den.cast(DecimalType(20, 0)))
    return F.round(quotient, digits)
