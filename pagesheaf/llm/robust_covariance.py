"""Minimum covariance determinant (MCD) estimation for many groups at once, using column expressions.

Based on Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999).
Starting from the coordinate-wise median, each concentration step (C-step) refits the mean and covariance to the points
nearest the previous fit, lowering the determinant until it converges. A step is one pass over all points. They are
pre-aggregated into narrow distance bins before the shuffle, so a group of any size reduces to a bounded number of rows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    when,
)

from pagesheaf.operators.skew import join_small_lookup
from pagesheaf.scratch import checkpoint

_LOG_DETERMINANT_TOLERANCE = 0.02
_SHELLS_PER_LOG_UNIT = 32
# Coordinates are quantized to a power-of-two grid so that their floating-point sums do not depend on row order.
_QUANTIZATION_SCALE = 1024


def fit_mcd(
    points: DataFrame,
    id_col: str,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Fit ``(group, center, whitening, log_determinant)`` to ``points`` with a ``group`` and a ``features`` array.

    ``points`` is scanned once per step. The squares of ``min_stddevs`` are added to the variances, which keeps the
    covariance invertible when most points share a feature value. ``whitening`` is its inverse Cholesky factor.
    Each group iterates until its determinant stops decreasing; the variance floors give the determinant a lower bound.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError(
            "The support must be at least a half and less than all of the points"
        )
    active = _initial_median_estimate(points, min_stddevs)
    converged = []
    is_improving = col("before") - col("log_determinant") > _LOG_DETERMINANT_TOLERANCE
    while not converged or active.count():
        moments = _compute_support_moments(
            join_small_lookup(points, active, "group", id_col),
            len(min_stddevs),
            support_fraction,
        )
        estimates = checkpoint(
            _factorize_covariance(moments, min_stddevs, support_fraction)
        )
        active = estimates.filter(is_improving)
        converged.append(estimates.filter(~is_improving))
    return reduce(DataFrame.union, converged).drop("before")


def average_estimates(
    estimates: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Group ``estimates`` by ``keys`` and return the ``center`` and ``whitening`` of their ``share``-weighted average.

    This averages the whitened deviations rather than the covariances. An estimate inflated by outliers, as happens
    in very small samples, can therefore reduce their distance by no more than its share.
    """
    rows = [
        [(f"w_{i}_{j}", f"whitening[{i}][{j}]", j) for j in range(i + 1)]
        for i in range(n_features)
    ]
    sums = [f"sum(share * {entry}) AS {name}" for row in rows for name, entry, _ in row]
    for i, row in enumerate(rows):
        sums.append(
            f"sum(share * ({' + '.join(f'{entry} * center[{j}]' for _, entry, j in row)})) AS c_{i}"
        )
    averaged = estimates.groupBy(*keys).agg(*map(F.expr, sums))
    for i in range(n_features):
        residual = " - ".join([f"c_{i}", *(f"w_{i}_{j} * c_{j}" for j in range(i))])
        averaged = averaged.withColumn(f"c_{i}", F.expr(f"({residual}) / w_{i}_{i}"))
    center = array(*(f"c_{i}" for i in range(n_features))).alias("center")
    whitening = array(*(array(*(name for name, _, _ in row)) for row in rows)).alias(
        "whitening"
    )
    return averaged.select(*keys, center, whitening)


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``features`` from the estimate in the same row."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{i}][{j}] * (features[{j}] - center[{j}])" for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def _quantize(value: Column) -> Column:
    return rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _initial_median_estimate(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    values = points.select("group", posexplode("features").alias("feature", "value"))
    counts = values.groupBy(
        "group", "feature", _quantize(col("value")).alias("value")
    ).count()
    feature_window = Window.partitionBy("group", "feature")
    in_upper_half = 2 * F.sum("count").over(feature_window.orderBy("value")) >= F.sum(
        "count"
    ).over(feature_window)
    medians = [
        F.min(when(col("feature") == i, col("value"))) for i in range(len(min_stddevs))
    ]
    whitening = array(
        *(lit([0.0] * i + [1 / stddev]) for i, stddev in enumerate(min_stddevs))
    )
    upper_halves = (
        counts.withColumn("past_half", in_upper_half)
        .filter("past_half")
        .groupBy("group")
    )
    return upper_halves.agg(
        array(*medians).alias("center"),
        whitening.alias("whitening"),
        lit(math.inf).alias("log_determinant"),
    )


def _compute_support_moments(
    points: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Compute the means of the features (``m_i``) and their products (``m_i_j``) over each group's nearest points.

    The distance bin (``shell``) that crosses ``support_fraction`` is weighted by the portion needed to reach it.
    """
    values = [_quantize(col("features")[i]) for i in range(n_features)]
    terms = {f"m_{i}": value for i, value in enumerate(values)}
    terms |= {
        f"m_{i}_{j}": values[i] * values[j]
        for j, i in combinations_with_replacement(range(n_features), 2)
    }
    distance_bin = floor(
        log1p(squared_distance(n_features)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    bins = points.groupBy(
        "group", col("log_determinant").alias("before"), distance_bin
    ).agg(
        count("*").alias("n"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )
    window = Window.partitionBy("group")
    n_needed = (
        ceil(support_fraction * F.sum("n").over(window))
        - F.sum("n").over(window.orderBy("shell"))
        + col("n")
    )
    support_bins = bins.withColumn(
        "share", least(n_needed / col("n"), lit(1.0))
    ).filter("share > 0")
    means = (
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms
    )
    return support_bins.groupBy("group", "before").agg(*means)


def _factorize_covariance(
    moments: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Compute the covariance's Cholesky factor ``l`` column by column, then its inverse ``w`` row by row."""
    n_features = len(min_stddevs)
    scale = _consistency_factor(len(min_stddevs), support_fraction)

    def residual_sql(i: int, j: int) -> str:
        covariance = f"{scale}d * (m_{i}_{j} - m_{i} * m_{j}) + {min_stddevs[i] ** 2 if i == j else 0}d"
        return " - ".join([covariance, *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])

    def inverse_numerator_sql(i: int, j: int) -> str:
        return " - ".join(
            [str(int(i == j)), *(f"l_{i}_{k} * w_{k}_{j}" for k in range(j, i))]
        )

    for j in range(n_features):
        entries = {
            f"l_{i}_{j}": F.expr(f"({residual_sql(i, j)}) / sqrt({residual_sql(j, j)})")
            for i in range(j, n_features)
        }
        moments = moments.withColumns(entries)
    for i in range(n_features):
        moments = moments.withColumns(
            {
                f"w_{i}_{j}": F.expr(f"({inverse_numerator_sql(i, j)}) / l_{i}_{i}")
                for j in range(i + 1)
            }
        )
    return moments.select(
        "group",
        array(*(f"m_{i}" for i in range(n_features))).alias("center"),
        array(
            *(array(*(f"w_{i}_{j}" for j in range(i + 1))) for i in range(n_features))
        ).alias("whitening"),
        (2 * reduce(add, (log(f"l_{i}_{i}") for i in range(n_features)))).alias(
            "log_determinant"
        ),
        "before",
    )


def _consistency_factor(n_features: int, support_fraction: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support_fraction``."""

    def chi2_cdf(value: float, dof: int) -> float:
        powers = (dof / 2 + k for k in range(400))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 2 * n_features
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi2_cdf(middle, n_features) < support_fraction
            else (low, middle)
        )
    return support_fraction / chi2_cdf(high, n_features + 2)
