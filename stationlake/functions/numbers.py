"""Exact decimal sums and means for the warehouse, and floating-point rounding for the dashboard.

The decimal aggregates are also available as SQL strings, because catalog views can only be defined in SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    expr,
    format_number,
    lit,
    replace,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

# The widest decimal that Spark still sums as a 64-bit long. Sums can reach 10^16.
SUM_INPUT_TYPE = "decimal(8,2)"

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def exact_sum_sql(column: str, summed_as: str = SUM_INPUT_TYPE, over: str = "") -> str:
    """Build SQL for the exact sum of a measure, optionally ``over`` a window."""
    return f"sum(CAST({column} AS {summed_as})) {over}"


def exact_mean_sql(column: str, summed_as: str = SUM_INPUT_TYPE, over: str = "") -> str:
    """Build SQL for the mean of a measure, rounded once, half away from zero, to 2 decimal places.

    ``round(avg(x), 2)`` would round twice, since ``avg`` keeps only four more decimal places than its input.
    """
    sum_sql = exact_sum_sql(column, summed_as, over)
    return f"round(try_divide(CAST({sum_sql} AS decimal(21,2)), count({column}) {over}), 2)"


def exact_sum(column: str) -> Column:
    """Return the exact sum of a measure with 2 decimal places."""
    return expr(exact_sum_sql(column))


def exact_mean(column: str, summed_as: str = SUM_INPUT_TYPE) -> Column:
    """Return the mean of a measure to 2 decimal places. Use ``summed_as="bigint"`` for integer measures."""
    return expr(exact_mean_sql(column, summed_as))


def mean_from_totals(total: Column, count: Column) -> Column:
    """Compute an exact mean from a pre-aggregated decimal sum and count."""
    return F.round(try_divide(total.cast("decimal(21,2)"), count), 2)


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to integer hundredths, for fast and exact multiplication."""
    return (value * 100).cast("bigint")


def round_float(value: Column, scale: int) -> Column:
    """Round a double by its exact binary value, ties to even, so that 17.915 gives 17.91.

    ``round`` and ``bround`` both use the shortest decimal representation instead, and give 17.92.
    """
    return replace(format_number(value, scale), lit(",")).try_cast("double")


def to_number(text: Column) -> Column:
    """Parse text as a double. Special values and suffixes that a plain cast accepts, such as NaN or 1d, give null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def clamp_exponents(column: str) -> Column:
    """Clamp extreme exponents in a text column to smaller ones that overflow or underflow in the same way.

    Rounding 1e-99999999 as a decimal would stall a task for hours. A number of up to 900 digits overflows or
    underflows identically with the exponent 999, one of up to 9,000 digits with 9999, and so on.
    """
    clamped_sql = column
    for max_digits in range(3, 10):
        pattern = rf"(?<![\d.])(?<lead>[\d.]{{1,{9 * 10 ** (max_digits - 1)}}}+[eE][+-]?)0*+[1-9]\d{{{max_digits},}}"
        clamped_sql = f"regexp_replace({clamped_sql}, r'{pattern}', '$' || '{{lead}}{'9' * max_digits}')"
    return expr(rf"if({column} RLIKE r'[eE][+-]?\d{{4}}', {clamped_sql}, {column})")


def array_sum(values: Column, start: Column | None = None) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(
        values, lit(0.0) if start is None else start, lambda acc, x: acc + x
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null doubles, summed from left to right, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output. Apply only after all exact arithmetic is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
