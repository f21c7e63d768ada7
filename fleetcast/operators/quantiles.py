"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.operators.pieces import ChunkPlan

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sketch accuracy is multiplied by this factor to allow for error introduced by merging.
_SKETCH_MARGIN = 4


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: str | None = None,
    weight: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null values, one column per named quantile.

    Spark's ``percentile`` holds a group's values in one task's memory, so it is used only for an
    ungrouped table that fits in a single chunk. Otherwise, each distinct value is counted first,
    and ranks are derived from running totals over chunks of the sorted group.

    ``weight`` is an optional frequency column. Without ``by``, the result has exactly one row.
    ``df`` is scanned more than once, so materialize it if it is expensive to compute, and pass
    ``row_count`` if known.
    """
    group_cols = [by] if by else []
    values_df = df.select(
        *group_cols, F.col(value_col).alias("value"), F.expr(f"{weight or 1} AS copies")
    )
    chunk_plan = ChunkPlan.plan(values_df, by, ["value"], row_count=row_count)
    if not (by or chunk_plan.cuts):
        percentiles = (
            F.percentile("value", probability, F.col("copies"))
            for probability in quantiles.values()
        )
        return values_df.agg(*percentiles).toDF(*quantiles)
    value_counts = (
        values_df.dropna()
        .groupBy(*group_cols, "value")
        .agg(F.sum("copies").alias("copies"))
    )
    with_offsets = chunk_plan.carry(
        chunk_plan.assign(value_counts),
        {"copies": F.sum("copies")},
        {
            "earlier": F.sum("copies").over(chunk_plan.earlier),
            "later": F.sum("copies").over(chunk_plan.later),
        },
    ).fillna({"earlier": 0, "later": 0})
    running_window = chunk_plan.forward.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = with_offsets.withColumns(
        {
            "first_rank": F.col("earlier")
            + F.sum("copies").over(running_window)
            - F.col("copies"),
            "total": F.col("earlier")
            + F.sum("copies").over(chunk_plan.whole)
            + F.col("later"),
        }
    )
    return ranked.groupBy(*group_cols).agg(
        *(
            _interpolate(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def sketch_quantiles(
    value_col: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate for an array of quantiles, each within the relative ``rank_error``."""
    return F.percentile_approx(
        value_col, list(probabilities), int(_SKETCH_MARGIN / rank_error)
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches, along with exact non-null counts."""
    aggregated = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("labelled_rows"),
            sketch_quantiles(value_col, list(quantiles.values()), rank_error).alias(
                "estimates"
            ),
        )
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated.select(*by, "labelled_rows", *estimates)


def _interpolate(probability: float) -> Column:
    position = (F.col("total") - 1) * probability

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("first_rank") <= rank, F.col("value")))

    lower = get_value_at_rank(F.floor(position))
    upper = get_value_at_rank(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
