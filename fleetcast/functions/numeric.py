"""Numeric column expressions with null-preserving arithmetic."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"if(abs(`{col_name}`) < double('inf'), `{col_name}`, null)")


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip ``value`` to bounds. Unlike ``greatest`` and ``least``, return null for null or NaN."""
    clipped = F.when(F.isnan(value), None).when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def clip_non_negative(value: Column) -> Column:
    """Clip negative values to zero, since no device produces energy."""
    return clip(value, 0.0)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places as NumPy does: scale, round half to even, then scale back."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals


def lookup_factor(key: Column, factors: Mapping[int, float]) -> Column:
    """Look up the factor for ``key``, defaulting to 1."""
    if not factors:
        return F.lit(1.0)
    factor_map = F.map_from_arrays(
        F.lit(list(factors)), F.lit([float(v) for v in factors.values()])
    )
    return F.coalesce(F.try_element_at(factor_map, key), F.lit(1.0))


def cyclic_encode(value: Column, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine so it is continuous across the period boundary."""
    angle = value * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)


def coalesce_with_label(candidates: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the first non-null candidate and its label, using the last label if all are null."""
    *preferred_labels, fallback_label = candidates
    label_exprs = [
        F.when(candidates[label].isNotNull(), label) for label in preferred_labels
    ]
    return F.coalesce(*candidates.values()), F.coalesce(
        *label_exprs, F.lit(fallback_label)
    )
