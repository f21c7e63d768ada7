"""Aggregate expressions. All use partial aggregation, so large groups add no shuffle cost."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def means(col_names: Iterable[str]) -> list[Column]:
    """Return the mean of each column, aliased to the original column name."""
    return [F.expr(f"avg(`{col_name}`) AS `{col_name}`") for col_name in col_names]


def std_or_zero(col_name: str) -> Column:
    """Return the sample standard deviation, or 0 if there are fewer than two values."""
    return F.coalesce(F.stddev_samp(col_name), F.lit(0.0))


def earliest_value(col_name: str, time_col: str = "timedate") -> Column:
    """Return the earliest non-null value, breaking timestamp ties by the smallest value."""
    return F.min(F.when(F.col(col_name).isNotNull(), F.struct(time_col, col_name)))[
        col_name
    ]


class LinearFit(NamedTuple):
    """Aggregate expressions for a least-squares linear fit."""

    pairs: Column
    slope: Column
    intercept: Column


def least_squares(x: Column, y: Column) -> LinearFit:
    """Regress ``y`` on ``x`` over non-null pairs. The coefficients are null if ``x`` is constant.

    Merging partial variances of a constant can leave a small positive floating-point error, so
    constant ``x`` is detected by comparing its minimum and maximum instead.
    """
    paired_x = F.when(y.isNotNull(), x)
    x_varies = F.min(paired_x) < F.max(paired_x)
    return LinearFit(
        pairs=F.count(paired_x),
        slope=F.when(x_varies, F.regr_slope(y, x)),
        intercept=F.when(x_varies, F.regr_intercept(y, x)),
    )
