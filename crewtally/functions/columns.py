"""General helpers for column aliases, flags, ratios and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(18,2)"


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Alias each expression to its keyword, for ``select`` or ``agg``. Strings are parsed as SQL."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return alias_columns(**{name: f"sum({name})" for name in names})


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return null_as_false(condition).cast("int")


def decimal_lit(value: float) -> Column:
    """Create a decimal literal to avoid floating-point error in monetary calculations."""
    return F.lit(Decimal(str(value)))


def to_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY``, rounding half away from zero to whole cents."""
    return amount.cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is zero.

    Rounding precedes the final division, so floating-point error cannot affect ties such as 23/40.
    """
    scale = 10**places
    divisor = F.abs(denominator)
    scaled_ratio = F.floor(
        F.try_divide(F.abs(numerator) * (2 * scale) + divisor, divisor * 2)
    )
    return (
        F.when((numerator < 0) != (denominator < 0), -scaled_ratio).otherwise(
            scaled_ratio
        )
        / scale
    )
