"""Numeric column expressions. All are safe from division-by-zero errors, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An absolute z-score above this threshold marks an anomaly.
Z_THRESHOLD = 3.0

# Differences below this tolerance are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-9


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.expr(f"abs(double({column})) < double('Infinity')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.expr(column))


def stable_mean(column: str) -> Column:
    """Aggregate to the mean, returning the exact value for a constant series."""
    return F.expr(f"if(min({column}) = max({column}), min({column}), avg({column}))")


def stable_stddev(column: str) -> Column:
    """Aggregate to the population standard deviation, returning exactly 0 for a constant series."""
    return F.expr(f"if(min({column}) = max({column}), 0D, sqrt(var_pop({column})))")


def z_score(column: str, mean: str, stddev: str) -> Column:
    """Compute the z-score, or the unscaled difference from the mean if the standard deviation is 0."""
    score = f"({column} - {mean}) / if({stddev} > 0, {stddev}, 1D)"
    return F.expr(f"if(abs({score}) <= {FLOAT_TOLERANCE}D, 0D, {score})")


def anomaly_flag(*scores: str, threshold: float = Z_THRESHOLD) -> Column:
    """Return 1 if any absolute score strictly exceeds the threshold, else 0. Null scores are ignored.

    One outlier among nine equal values scores exactly 3, so a tolerance keeps floating-point error from flagging it.
    """
    exceeds_threshold = " OR ".join(
        f"abs({score}) > {threshold + FLOAT_TOLERANCE}D" for score in scores
    )
    return F.expr(f"if({exceeds_threshold}, 1, 0)")


def correlation(x: str, y: str, tolerance: float = 0.0) -> Column:
    """Aggregate to the Pearson correlation, or null if either column is constant within ``tolerance``."""
    both_vary = " AND ".join(
        f"double(max({column})) - min({column}) > {tolerance}D" for column in (x, y)
    )
    return F.expr(
        f"if({both_vary}, try_divide(covar_pop({x}, {y}), sqrt(var_pop({x})) * sqrt(var_pop({y}))), NULL)"
    )


def round_for_ranking(mean: str) -> Column:
    """Round a mean to nine decimal places so that rankings do not depend on summation order."""
    return F.round(mean, 9)
