"""Statistics computed from exact sums, so results do not depend on row order or partitioning.

Each group is summarised by its count ``n``, its decimal price sum ``total`` and, for standard deviations, its sum of
squared prices in *ticks*, ``squares``. A tick is 0.0001, the smallest price increment. Functions accept column names
or SQL expressions. The decimal types support a trillion maximum-value prices per group without overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from forecourt.layout import CENTS_TYPE, PRICE_TYPE

TICKS_PER_UNIT = 10_000
TOTAL_TYPE = "decimal(24,4)"

# Center the sum of squares on the integer part of the mean to avoid catastrophic cancellation in floating point.
# In ticks, with total = quotient * n + remainder, the centered sum is squares - quotient * (total + remainder).
_TOTAL_TICKS = f"CAST(total * {TICKS_PER_UNIT} AS DECIMAL(25,0))"
_REMAINDER = f"({_TOTAL_TICKS} % n)"
_CENTERED_SQUARES = (
    f"(squares - ({_TOTAL_TICKS} DIV n) * ({_TOTAL_TICKS} + {_REMAINDER}))"
)


def to_ticks(price: str = "price") -> Column:
    """Convert a price to an integer number of ticks."""
    return expr(f"CAST(({price}) * {TICKS_PER_UNIT} AS BIGINT)")


def sum_of(price: str = "price") -> Column:
    """Return an aggregate expression for the exact sum of row-level prices."""
    return expr(_sum_sql(price))


def count_and_total() -> list[Column]:
    """Return the ``n`` and ``total`` aggregates over row-level prices."""
    return [expr("count(price) AS n"), expr(f"{_sum_sql('price')} AS total")]


def weighted_moments() -> list[Column]:
    """Return the ``n``, ``total`` and ``squares`` aggregates of ``price``, using ``weight`` as a frequency weight."""
    decimal_ticks = f"CAST(price * {TICKS_PER_UNIT} AS DECIMAL(13,0))"
    return [
        expr("sum(weight) AS n"),
        expr(f"CAST(sum(price * weight) AS {TOTAL_TYPE}) AS total"),
        expr(f"sum({decimal_ticks} * {decimal_ticks} * weight) AS squares"),
    ]


def mean(total: str = "total", n: str = "n") -> Column:
    """Return the mean as a double, or null if there are no prices. Integer-valued operands avoid double rounding."""
    return expr(
        f"try_divide(double(CAST(({total}) * {TICKS_PER_UNIT} AS DECIMAL(25,0))), ({n}) * {TICKS_PER_UNIT}D)"
    )


def mean_of(price: str = "price") -> Column:
    """Return an aggregate expression for the ``mean`` of row-level prices."""
    return mean(_sum_sql(price), f"count({price})")


def pooled_mean() -> Column:
    """Return an aggregate expression for the overall ``mean`` of pre-aggregated rows with ``n`` and ``total``."""
    return mean("sum(total)", "sum(n)")


def mean_sort_key() -> Column:
    """Return a sort key that ties if and only if the means are exactly equal.

    Distinct means of up to a trillion prices each differ by at least 1e-28. A single decimal division lacks that
    precision, so the residual is divided separately.
    """
    rounded_mean = f"CAST({_decimal_mean_sql()} AS {PRICE_TYPE})"
    return expr(
        f"{rounded_mean} + CAST(total - {rounded_mean} * n AS DECIMAL(13,4)) / CAST(n AS DECIMAL(24,0))"
    )


def mean_in_cents() -> Column:
    """Return the exact mean rounded half up to two decimal places, or null if there are no prices."""
    return expr(f"CAST({_decimal_mean_sql()} AS {CENTS_TYPE})")


def stddev(sample: bool = False) -> Column:
    """Return the population standard deviation, or the sample one if ``sample`` is set (null for a single price)."""
    sum_squared_deviations = f"double({_CENTERED_SQUARES} - abs({_REMAINDER})) + abs({_REMAINDER}) * double(n - abs({_REMAINDER})) / n"
    return expr(
        f"sqrt(try_divide({sum_squared_deviations}, n - {int(sample)})) / {TICKS_PER_UNIT}"
    )


def stddev_in_cents(sample: bool = False) -> Column:
    """Return the standard deviation rounded half up to two decimal places, correct even at half-cent boundaries.

    Half a cent is an integer number of ticks, so rounding depends only on the integer part of the variance, which is
    computed exactly.
    """
    divisor = f"nullif(n - {int(sample)}, 0)"
    squares_remainder = f"({_CENTERED_SQUARES} % {divisor})"
    floor_correction = (
        f"IF({squares_remainder} * n < {_REMAINDER} * {_REMAINDER}, 1, 0)"
    )
    variance_floor = (
        f"({_CENTERED_SQUARES} - {squares_remainder}) / {divisor} - {floor_correction}"
    )
    return expr(
        f"CAST(floor(sqrt({variance_floor})) AS DECIMAL(13,0)) / {TICKS_PER_UNIT}"
    ).cast(CENTS_TYPE)


def _sum_sql(price: str) -> str:
    """Build the SQL for an exact sum. Spark adds ten digits of precision to a sum, so it yields ``TOTAL_TYPE``."""
    return f"sum(CAST({price} AS DECIMAL(14,4)))"


def _decimal_mean_sql() -> str:
    return f"try_divide(CAST(total AS {TOTAL_TYPE}), CAST(n AS DECIMAL(13,0)))"
