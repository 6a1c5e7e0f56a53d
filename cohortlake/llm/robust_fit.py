"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrames.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose
covariance has the smallest determinant. It is found by concentration steps (Rousseeuw and Van
Driessen, 1999): select the points nearest to the current estimate and refit. Each covariance is
regularized by adding the identity matrix (Boudt et al., 2020), so a near-constant feature cannot
make it singular.
"""

import math
from itertools import combinations_with_replacement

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
    log2,
    min_by,
    percentile_approx,
    posexplode,
    struct,
)

from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize

# Fraction of each group used for the fit. The fit tolerates outliers up to the remaining fraction.
SUPPORT_FRACTION = 0.6
MAX_STEPS = 20
# Convergence threshold: stop once no group's log determinant decreases by more than this.
TOLERANCE = 0.05
_BINS_PER_DOUBLING = 16


def fit_groups(
    points: DataFrame,
    dimensions: int,
    folder: str,
    min_points: int,
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Fit a `center` and row-major `precision` matrix for each `group` with enough points `x`.

    Each step is a single scan of all points with map-side aggregation, so skewed group sizes do
    not matter. Two initializations run in parallel, the medians and the empirical estimate, and
    the one with the smaller final determinant is selected. Steps are materialized under `folder`.
    """
    fits = materialize(_initial_estimates(points, dimensions, min_points), folder)
    for _ in range(MAX_STEPS):
        fits = materialize(
            _run_concentration_step(points, fits, dimensions, support_fraction), folder
        )
        if fits.where(col("earlier_log_det") - col("log_det") > TOLERANCE).isEmpty():
            break
    best_fit = min_by(struct("center", "precision"), struct("log_det", "start"))
    return fits.groupBy("group").agg(best_fit.alias("fit")).select("group", "fit.*")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column `x`, given `center` and `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _dimension_pairs(dimensions)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(999)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 500.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _dimension_pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Map the column name of each first and second moment to the SQL expression to average."""
    first_moments = {f"m_{i}": f"x[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _dimension_pairs(dimensions)
    }


def _initial_estimates(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    means = (
        F.expr(f"avg({expr}) AS {name}")
        for name, expr in _moment_expressions(dimensions).items()
    )
    # Initialization only needs approximate medians, whose sketches stay small for any group size.
    medians = array(
        *(percentile_approx(col("x")[i], 0.5, 50) for i in range(dimensions))
    )
    group_size = count("*").alias("size")
    group_stats = points.groupBy("group").agg(
        group_size, medians.alias("medians"), *means
    )
    identity = [float(i == j) for i in range(dimensions) for j in range(dimensions)]
    initial_fits = array(
        struct(col("medians").alias("center"), lit(identity).alias("precision")),
        struct("center", "precision"),
    )
    estimates = _with_estimate(
        group_stats.where(col("size") >= min_points), dimensions, 1.0
    )
    return estimates.select(
        "group", "size", posexplode(initial_fits).alias("start", "fit")
    ).select("group", "size", "start", "fit.*", lit(math.inf).alias("log_det"))


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Refit each estimate on the points nearest to it.

    Points are aggregated into narrow distance bins, a few hundred at most, which are selected in
    ascending order. Points in the last selected bin are tied and split the remaining weight.
    """
    moment_exprs = _moment_expressions(dimensions)
    fit_columns = ["group", "start", "size", "earlier_log_det"]
    distance_bin = floor(
        log2(1 + squared_mahalanobis_distance(dimensions)) * _BINS_PER_DOUBLING
    )
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in moment_exprs.items())
    joined = join_aggregate(
        points, fits.withColumn("earlier_log_det", col("log_det")), ["group"]
    )
    bins = joined.groupBy(*fit_columns, distance_bin.alias("shell")).agg(
        count("*").alias("points"), *sums
    )

    cumulative_count = F.sum("points").over(
        Window.partitionBy("group", "start").orderBy("shell")
    )
    remaining_count = (
        ceil(col("size") * support_fraction) - cumulative_count + col("points")
    )
    weighted_bins = bins.withColumn(
        "weight", least(remaining_count / col("points"), lit(1.0))
    )
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight * points) AS {name}")
        for name in moment_exprs
    )
    support_moments = (
        weighted_bins.where(col("weight") > 0).groupBy(*fit_columns).agg(*means)
    )

    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    scale = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    return _with_estimate(support_moments, dimensions, scale).select(
        *fit_columns, "center", "precision", "log_det"
    )


def _with_estimate(moments: DataFrame, n: int, scale: float) -> DataFrame:
    """Add `center`, `precision` and `log_det`; the last two use Gauss-Jordan elimination."""
    covariance = ", ".join(
        f"{scale}D * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) + {int(i == j)}"
        for i in range(n)
        for j in range(n)
    )
    pivot = f"a.cells[k * {n} + k]"
    pivot_row_cell = f"a.cells[k * {n} + place % {n}]"
    pivot_column_cell = f"a.cells[place - place % {n} + k]"
    inverse = f"""
        aggregate(
            sequence(0, {n - 1}),
            named_struct('cells', array({covariance}), 'log_det', 0D),
            (a, k) -> named_struct(
                'cells', transform(a.cells, (cell, place) -> CASE
                    WHEN place = k * {n} + k THEN 1 / cell
                    WHEN place div {n} = k THEN cell / {pivot}
                    WHEN place % {n} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_row_cell} * {pivot_column_cell} / {pivot} END),
                'log_det', a.log_det + ln({pivot})))
    """
    return moments.withColumn("inverse", F.expr(inverse)).withColumns(
        {
            "center": array(*(f"m_{i}" for i in range(n))),
            "precision": col("inverse.cells"),
            "log_det": col("inverse.log_det"),
        }
    )
