"""Minimum covariance determinant (MCD) estimation for many groups of arbitrary size.

The MCD estimate is the mean and covariance of the subset, a given fraction of a group's rows, with
the smallest covariance determinant. A concentration step (Rousseeuw and Van Driessen, 1999) refits
on the rows closest to the current estimate, which lowers the determinant. Each step is a single
aggregation: moments are summed into narrow distance bins, and each group then combines its closest
bins. This uses every row without ever collecting a whole group.

Two initializations are tried, the classical estimate and a ball around the medians, and the result
with the smaller determinant is kept. Coordinates are quantized to integers so that sums do not
depend on row order.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    log2,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from shelftally.llm.common.documents import broadcast_if_small
from shelftally.llm.common.workspace import Workspace, materialize

_QUANTIZATION_SCALE = 64
_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 5e-3
_ESTIMATE_SCHEMA = (
    "scope string, start string, centre array<double>, whitener array<double>, log_det double, "
    "gain double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    exponents = (shape + term for term in range(int(2 * value) + 100))
    return sum(
        math.exp(n * math.log(half_value) - half_value - math.lgamma(n + 1))
        for n in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance that encloses the given probability of a normal distribution."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``centre`` and ``whitener``."""
    whitened_exprs = [
        " + ".join(
            f"whitener[{row * dimensions + axis}] * (point[{axis}] - centre[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float = 0.75, max_steps: int = 20
) -> DataFrame:
    """Fit one estimate per scope from materialized rows of ``scope`` (string), ``point`` (array).

    ``whitener`` is the inverse Cholesky factor of the covariance, in row-major order. The
    covariance is scaled for consistency on normal data and regularized by adding the identity.
    Near-constant coordinates are therefore safe, but each coordinate should be scaled so that one
    unit is the smallest meaningful spread.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    inflation = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    quantized = [
        rint(col("point")[axis] * _QUANTIZATION_SCALE).cast("bigint")
        for axis in range(dimensions)
    ]
    points = points.select(
        "scope", "point", *[x.alias(f"x{i}") for i, x in enumerate(quantized)]
    )
    with Workspace() as workspace:
        estimates = workspace.store(_initialize_estimates(points, dimensions))
        shares = {"classical": 1.0, "medians": support}
        for _ in range(max_steps + 1):
            estimates = workspace.store(
                _run_concentration_step(
                    points, estimates, dimensions, shares, inflation
                )
            )
            shares = dict.fromkeys(shares, support)
            if estimates.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
                break
        best = F.min(struct("log_det", "start", "centre", "whitener")).alias("best")
        return materialize(
            estimates.groupBy("scope")
            .agg(best)
            .select("scope", "best.centre", "best.whitener")
        )


def _initialize_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize both estimates of each scope to the unit ball at its coordinate-wise median."""
    values = posexplode(array(*[f"x{axis}" for axis in range(dimensions)]))
    histograms = points.select("scope", values.alias("axis", "value"))
    histograms = (
        histograms.groupBy("scope", "axis", "value").count().repartition("scope")
    )
    window = Window.partitionBy("scope", "axis")
    reaches_median = 2 * F.sum("count").over(window.orderBy("value")) >= F.sum(
        "count"
    ).over(window)
    medians = [F.min(when(col("axis") == i, col("value"))) for i in range(dimensions)]
    return (
        histograms.withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy("scope")
        .agg(
            array(*[median / _QUANTIZATION_SCALE for median in medians]).alias("centre")
        )
        .withColumn("whitener", lit(np.eye(dimensions).ravel().tolist()))
        .withColumn("log_det", lit(math.inf))
        .withColumn("start", explode(lit(["classical", "medians"])))
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    shares: dict[str, float],
    inflation: float,
) -> DataFrame:
    """Refit each estimate on the given fraction of its scope's rows that are closest to it."""
    terms = ["1L", *(f"x{axis}" for axis in range(dimensions))]
    moment_exprs = [
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    ]
    distance_bin = floor(_BINS_PER_DOUBLING * log2(1e-3 + squared_distance(dimensions)))
    return (
        points.join(broadcast_if_small(estimates), "scope")
        .groupBy("scope", "start", "log_det", distance_bin.alias("bin"))
        .agg(F.expr(f"array({', '.join(moment_exprs)})").alias("moments"))
        .groupBy("scope", "start", "log_det")
        .agg(
            sort_array(collect_list(struct("bin", "moments")))["moments"].alias("bins")
        )
        .mapInArrow(
            partial(_compute_estimates, dimensions, shares, inflation), _ESTIMATE_SCHEMA
        )
    )


def _compute_estimates(
    dimensions: int,
    shares: dict[str, float],
    inflation: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def fit_group(group: dict) -> dict:
        bins = np.array(group["bins"], float)
        counts = bins[:, 0]
        remaining_support = shares[group["start"]] * counts.sum() - (
            np.cumsum(counts) - counts
        )
        moments = np.zeros((dimensions + 1, dimensions + 1))
        moments[np.triu_indices(dimensions + 1)] = (
            np.clip(remaining_support / counts, 0, 1) @ bins
        )
        moments = (moments + np.triu(moments, 1).T) / moments[0, 0]
        mean = moments[0, 1:] / _QUANTIZATION_SCALE
        covariance = moments[1:, 1:] / _QUANTIZATION_SCALE**2 - np.outer(mean, mean)
        cholesky_factor = np.linalg.cholesky(
            inflation * covariance + np.eye(dimensions)
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        return {
            "scope": group["scope"],
            "start": group["start"],
            "centre": mean,
            "whitener": np.linalg.inv(cholesky_factor).ravel(),
            "log_det": log_det,
            "gain": group["log_det"] - log_det,
        }

    for batch in batches:
        groups = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
        yield pa.RecordBatch.from_pylist([fit_group(group) for group in groups])
