"""Error metrics, and score quantization for comparisons that tolerate floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, rint, sqrt, when

TICKS_PER_STAR = 1e9


def ticks(score: Column) -> Column:
    """Quantize ``score`` to a fixed-point long in units of 1e-9.

    The low-order bits of a floating-point sum depend on the partitioning. Ordering by the quantized score and
    then by id makes rankings deterministic.
    """
    return rint(score * TICKS_PER_STAR).cast("long")


def rmse(prediction: Column, actual: Column) -> Column:
    """Return the root mean squared error as an aggregate expression.

    The result is null if any prediction is null, so a model cannot improve its score by skipping hard rows.
    """
    squared_error = F.pow(prediction - actual, 2)
    return when(count(squared_error) == count("*"), sqrt(avg(squared_error)))


def rms_from_sum_squares(sum_squares: Column, n: Column) -> Column:
    """Compute the root mean square from a sum of squares and its row count, or null if the count is 0."""
    return when(n > 0, sqrt(greatest(sum_squares, lit(0.0)) / n))


def number(value: float | None) -> Column:
    """Return a literal that is typed as double even when ``value`` is None."""
    return lit(value).cast("double")
