"""Aggregate metrics for evaluating predictions. Rows with a null label or prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotevane.functions.numeric import ColumnOrName, as_column, square

_METRIC_DECIMALS = 6


def relative_error(target: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the signed relative error ``1 - prediction / target``, or null for a zero label."""
    return 1 - F.try_divide(prediction, target)


def rmspe(target: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the root mean squared percentage error over non-zero labels, as a fraction."""
    return F.sqrt(F.avg(square(relative_error(target, prediction))))


def r2_score(target: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the coefficient of determination, or null if the labels are constant."""
    target = as_column(target)
    prediction = as_column(prediction)
    scored_target = F.when(prediction.isNotNull(), target)
    unexplained_ratio = F.try_divide(
        F.avg(square(target - prediction)), F.var_pop(scored_target)
    )
    return F.when(_is_non_constant(scored_target), 1 - unexplained_ratio)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null for a constant input, where ``F.corr`` would fail."""
    both_non_null = F.isnotnull(left) & F.isnotnull(right)
    left = F.when(both_non_null, as_column(left))
    right = F.when(both_non_null, as_column(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        _is_non_constant(left) & _is_non_constant(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )


def round_metric(metric: Column) -> Column:
    """Round a metric to six decimal places for reporting, using half-even rounding."""
    return F.bround(metric, _METRIC_DECIMALS)


def _is_non_constant(value: Column) -> Column:
    """Check whether the values vary.

    Variance is unreliable here: merging partial aggregates can make it non-zero for a constant.
    """
    return F.max(value) > F.min(value)
