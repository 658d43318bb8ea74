"""Arithmetic and statistical expressions. Undefined results are null, never an error or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 12


def round_score(score: Column) -> Column:
    """Round a score to 12 decimal places so that floating-point error cannot break ties."""
    scale = 10.0**SCORE_DECIMALS
    return F.rint(score * scale) / scale


def bucket(value: Column, size: int) -> Column:
    """Return a value's bucket index using floor division by ``size``."""
    return F.floor(value / size)


def balance(positive: Column, negative: Column) -> Column:
    """Return the normalized difference of positive and negative counts, from -1 to 1."""
    return F.try_divide(positive - negative, positive + negative)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: check for multiple distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of complete pairs, null if either side is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )


def phi(n_xy: Column, n_x: Column, n_y: Column, total: Column) -> Column:
    """Return the phi coefficient of two binary variables from joint, marginal and total counts."""
    n_xy, n_x, n_y, total = (count.cast("double") for count in (n_xy, n_x, n_y, total))
    marginal_product = (n_x * (total - n_x)) * (n_y * (total - n_y))
    return F.try_divide(total * n_xy - n_x * n_y, F.sqrt(marginal_product))


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic using Spark's bundled Apache Commons Math."""
    x = F.try_divide(dof, dof + t * t)
    p_value = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        dof / 2.0,
        F.lit(0.5),
    )
    return F.when(x.isNotNull(), p_value.cast("double"))
