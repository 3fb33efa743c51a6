"""Numeric expressions for loads and measures. Null represents a missing value."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, lit, nanvl, sqrt, try_divide

# A standard deviation below this is floating-point noise on a constant column.
CONSTANT_SPREAD_THRESHOLD = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, since Spark aggregates skip null but not NaN."""
    return nanvl(value, lit(None).cast("double"))


def fill_missing(value: Column | str, fallback: Column | str) -> Column:
    """Replace null or NaN with the fallback, leaving other values unchanged."""
    return coalesce(nan_to_null(value), fallback)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value so that `low` maps to 0 and `high` to 1. Return null if the bounds are equal."""
    return try_divide(value - low, high - low)


def residual(value: Column, baseline: Column) -> Column:
    """Return the value minus the baseline, which is the models' training target."""
    return value - baseline


def recompose_forecast(baseline: Column, predicted_residual: Column) -> Column:
    """Add the predicted residual to the baseline, without clipping."""
    return baseline + predicted_residual


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values into their root mean square."""
    return sqrt(avg(value * value))
