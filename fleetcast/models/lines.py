"""Linear regression of energy use on outdoor temperature."""

from __future__ import annotations

import logging
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.aggregates import least_squares
from fleetcast.models import median_line
from fleetcast.operators.joins import join_lookup, join_stats
from fleetcast.operators.profiles import MIN_SLOPE_PAIRS
from fleetcast.operators.selection import (
    filter_finite_pairs,
    train_rows,
    drop_null_device_types,
)
from fleetcast.session import get_shuffle_partitions
from fleetcast.workspace import materialize

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(median_line)

log = logging.getLogger("fleetcast")

# For each pass, the bins per doubling of the distance from the line and from the mean temperature.
# Devices that converge slowly get the finer grids.
_BINS_PER_DOUBLING = (8, 8, 16, 32, 64)
_EXACT_FIT_TOLERANCE = 1e-10


def predict_linear_by_type(readings: DataFrame) -> DataFrame:
    """Add a ``prediction`` from a least-squares fit on the training rows of each device type.

    Fitting takes one pass, which makes this a fast option for bias and error analysis. The
    prediction is null if the type or temperature is missing or the fit is undefined.
    """
    ols = least_squares(F.col("temperature"), F.col("x2"))
    coefficients = (
        drop_null_device_types(train_rows(readings))
        .groupBy("device_type")
        .agg(ols.intercept.alias("intercept"), ols.slope.alias("slope"))
    )
    joined = join_stats(readings, coefficients, "device_type")
    return joined.selectExpr(
        *readings.columns, "intercept + slope * temperature AS prediction"
    )


def fit_lad_lines(
    train: DataFrame,
    min_pairs: int = MIN_SLOPE_PAIRS,
    tolerance: float = 0.001,
    max_passes: int = 40,
) -> DataFrame:
    """Fit a least absolute deviations line per device, with MAE within ``tolerance`` of optimal.

    Each device's pairs, however many, are reduced to the centroids of a grid of bins aligned with
    its current line. No bin straddles that line, so the centroids give its exact error, and by
    Jensen's inequality the best fit to the centroids gives a lower bound on the optimal error.
    Passes repeat from that improved line until the error meets the bound. A device that has not
    converged after ``max_passes`` keeps its last line and its true error, and a warning is logged.
    """
    pairs = filter_finite_pairs(train, "temperature", "x2")
    ols = least_squares(F.col("temperature"), F.col("x2"))
    pending = materialize(
        pairs.groupBy("device_id")
        .agg(
            ols.pairs.alias("pairs"),
            F.avg("temperature").alias("centre"),
            F.stddev_pop("temperature").alias("width"),
            ols.intercept.alias("intercept"),
            ols.slope.alias("slope"),
            F.stddev_pop("x2").alias("mae"),
        )
        .filter((F.col("pairs") >= min_pairs) & F.col("slope").isNotNull())
    )
    results = []
    for pass_idx in range(max_passes):
        bins_per_doubling = _BINS_PER_DOUBLING[
            min(pass_idx, len(_BINS_PER_DOUBLING) - 1)
        ]
        evaluated = materialize(_evaluate_lines(pairs, pending, bins_per_doubling))
        is_converged = (
            F.col("mae") <= F.col("least") * (1 + tolerance) + _EXACT_FIT_TOLERANCE
        )
        unconverged_count = evaluated.filter(~is_converged).count()
        if not unconverged_count or pass_idx + 1 == max_passes:
            results.append(evaluated)
            break
        results.append(evaluated.filter(is_converged))
        updates = {
            "intercept": "intercept + lift",
            "slope": "slope + tilt",
            "mae": "least",
        }
        update_exprs = (
            f"{updates.get(name, name)} AS {name}" for name in pending.columns
        )
        pending = evaluated.filter(~is_converged).selectExpr(*update_exprs)
    if unconverged_count:
        log.warning(
            "the lines of %d devices are not proven to be the best", unconverged_count
        )
    lines = reduce(DataFrame.unionByName, results)
    return lines.select("device_id", "pairs", "intercept", "slope", "mae")


def _evaluate_lines(
    pairs: DataFrame, lines: DataFrame, bins_per_doubling: int
) -> DataFrame:
    """Compute each line's exact ``mae`` and its :func:`_fit_centroids` result in one pass."""
    residual = F.expr("x2 - intercept - slope * temperature")
    temperature_bin = _log_bin(
        F.expr("temperature - centre"), F.col("width"), bins_per_doubling
    )
    residual_bin = _log_bin(residual, F.col("mae") / 16, bins_per_doubling)
    centroids = (
        join_lookup(pairs, lines)
        .filter("pairs IS NOT NULL")
        .groupBy(
            "device_id", temperature_bin.alias("along"), residual_bin.alias("across")
        )
        .agg(
            F.avg("temperature").alias("x"),
            F.avg(residual).alias("y"),
            F.count("*").alias("weight"),
        )
    )
    return lines.join(_fit_centroids(centroids), "device_id").withColumn(
        "mae", F.col("current")
    )


def _log_bin(distance: Column, scale: Column, bins_per_doubling: int) -> Column:
    """Return a signed bin index; bins start at zero on either side and widen with the distance.

    The index grows logarithmically, so even extreme outliers add few bins.
    """
    normalized = F.abs(distance) / F.greatest(scale, F.lit(_EXACT_FIT_TOLERANCE))
    return F.signum(distance) * (
        F.floor(F.log2(1 + normalized) * bins_per_doubling) + 1.0
    )


def _fit_centroids(centroids: DataFrame) -> DataFrame:
    """Fit a least absolute deviations line to each device's residual centroids.

    Returns the ``current`` MAE, its lower bound ``least``, and the intercept and slope updates
    ``lift`` and ``tilt``.
    """

    def fit_device(table: pa.Table) -> pa.Table:
        x, y, counts = (table[name].to_numpy() for name in ("x", "y", "weight"))
        weights = counts / counts.sum()
        stats = (weights @ abs(y), *median_line.fit(x, y, weights))
        names = ["device_id", "current", "lift", "tilt", "least"]
        return pa.table([table["device_id"][:1], *([stat] for stat in stats)], names)

    id_type = dict(centroids.dtypes)["device_id"]
    return (
        centroids.select("device_id", "x", "y", "weight")
        .repartition(get_shuffle_partitions(centroids.sparkSession), "device_id")
        .groupBy("device_id")
        .applyInArrow(
            fit_device,
            f"device_id {id_type}, current double, lift double, tilt double, least double",
        )
    )
