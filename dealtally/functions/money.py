"""Exact decimal arithmetic on amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

from dealtally.model import TOTAL


def _to_column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to the ``TOTAL`` type."""
    return coalesce(_to_column(amount), lit(0)).cast(TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts on rows matching ``where``, returning null if there are no amounts."""
    amount = _to_column(amount)
    return F.sum(amount if where is None else when(where, amount)).cast(TOTAL)


def total_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum like :func:`total`, but return 0 if there are no amounts."""
    return coalesce_zero(total(amount, where))


def ratio(dividend: Column | str, divisor: Column | str | int, scale: int) -> Column:
    """Divide and round half away from zero to ``scale`` places; return null if the divisor is 0.

    Spark's decimal division already rounds, and double rounding can give the wrong result near a
    tie. To avoid this, the quotient is truncated exactly to ``scale + 1`` places, then rounded.
    """
    factor = Decimal(10) ** (scale + 1)
    scaled = _to_column(dividend).cast(TOTAL) * lit(factor)
    divisor = _to_column(divisor).cast(TOTAL)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return (truncated * lit(1 / factor)).cast(f"decimal(28,{scale})")


def ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Return the SQL equivalent of :func:`ratio` for two SQL expressions."""
    factor = 10 ** (scale + 1)
    scaled = f"CAST({dividend} AS {TOTAL}) * {factor}BD"
    divisor = f"CAST({divisor} AS {TOTAL})"
    truncated = f"CAST(try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor}) AS decimal(30,0))"
    return f"CAST({truncated} * {1 / Decimal(factor)}BD AS decimal(28,{scale}))"


def share(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
