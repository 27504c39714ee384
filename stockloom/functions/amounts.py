"""Column expressions for sums, monetary amounts and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

MONEY_TYPE = "decimal(38,2)"

# Limits the relative rank error of approximate percentiles to 1/2,000.
PERCENTILE_ACCURACY = 2_000


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`, returning 0 instead of null if there are no values."""
    column = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(column if where is None else when(where, column)))


def line_amount(units_col: str, price_col: str = "unit_price") -> Column:
    """Multiply units by price, returning an exact decimal amount."""
    return (col(units_col) * col(price_col)).cast(MONEY_TYPE)


def percentiles(column: str, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentiles named `p<percent>_<column>`. They share one sketch, so they are monotonic."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_{column}")
        for index, percent in enumerate(percents)
    ]
