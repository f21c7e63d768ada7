"""Usage statistics and calendar profiles per device and device type over the training period.

Functions that take ``train_df`` expect training rows only, to prevent target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import utc
from fleetcast.functions.aggregates import least_squares, std_or_zero
from fleetcast.operators.joins import join_lookup, join_single_row
from fleetcast.operators.quantiles import exact_quantiles
from fleetcast.operators.row_features import WARM_TEMPERATURE_THRESHOLD
from fleetcast.operators.selection import train_rows, drop_null_device_types
from fleetcast.workspace import materialize

# Minimum number of (temperature, usage) pairs to fit the overall and warm-weather slopes.
MIN_SLOPE_PAIRS = 100
MIN_WARM_PAIRS = 31
# Avoids division by zero in the coefficient of variation for a device with no energy usage.
_MEAN_EPSILON = 1e-9

# Maps each profiled calendar cycle to a function that extracts a reading's slot in that cycle.
CYCLES = {"hour": utc.hour, "dow": utc.weekday, "month": utc.month}

DEVICE_STATS = (
    "dev_mean_x2",
    "dev_std_x2",
    "dev_median_x2",
    "dev_min_x2",
    "dev_max_x2",
    "dev_cv_x2",
    "dev_mean_x1",
    "dev_mean_t1",
    "dev_std_t1",
)
TYPE_STATS = ("dt_mean_x2", "dt_std_x2")
SLOPES = ("dev_temp_slope", "dev_temp_warm_slope")
PROFILE_FEATURES = (
    "dev_month_x2",
    "dev_month_x2_std",
    "dev_month_temp_mean",
    "temp_dev_from_monthly",
    "dev_hour_x2",
    "dev_dow_x2",
)


def usage_aggregates() -> list[Column]:
    """Return aggregates for the row count and the mean, stddev, min and max of energy usage."""
    return [
        F.count("*").alias("train_rows"),
        F.avg("x2").alias("dev_mean_x2"),
        std_or_zero("x2").alias("dev_std_x2"),
        F.min("x2").alias("dev_min_x2"),
        F.max("x2").alias("dev_max_x2"),
    ]


def response_aggregates(
    warm_threshold: float = WARM_TEMPERATURE_THRESHOLD,
    min_pairs: int = MIN_SLOPE_PAIRS,
    min_warm_pairs: int = MIN_WARM_PAIRS,
) -> dict[str, Column]:
    """Return aggregates for the regression slopes of usage on temperature and their pair counts.

    One slope uses all pairs, the other only those above ``warm_threshold``. Both are 0 with fewer
    than ``min_pairs`` pairs. The warm slope falls back to the overall slope if it is undefined or
    has fewer than ``min_warm_pairs`` pairs.
    """
    temperature = F.col("temperature")
    usage = F.col("x2")
    overall_fit = least_squares(temperature, usage)
    warm_fit = least_squares(F.when(temperature > warm_threshold, temperature), usage)
    has_min_pairs = overall_fit.pairs >= min_pairs
    slope = F.coalesce(F.when(has_min_pairs, overall_fit.slope), F.lit(0.0))
    warm_slope = F.coalesce(
        F.when(has_min_pairs & (warm_fit.pairs >= min_warm_pairs), warm_fit.slope),
        slope,
    )
    return {
        "pairs": overall_fit.pairs,
        "warm_pairs": warm_fit.pairs,
        "dev_temp_slope": slope,
        "dev_temp_warm_slope": warm_slope,
    }


def compute_response_slopes(train_df: DataFrame) -> DataFrame:
    """Compute :func:`response_aggregates` for each device."""
    return train_df.groupBy("device_id").agg(*_alias_columns(response_aggregates()))


def compute_device_stats(
    train_df: DataFrame,
    extra_aggs: Mapping[str, Column] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute ``DEVICE_STATS`` per device, evaluating any ``extra_aggs`` in the same pass."""
    extra_aggs = extra_aggs or {}
    moments = train_df.groupBy("device_id").agg(
        *usage_aggregates(),
        F.avg("x1").alias("dev_mean_x1"),
        F.avg("t1").alias("dev_mean_t1"),
        F.stddev_samp("t1").alias("dev_std_t1"),
        *_alias_columns(extra_aggs),
    )
    medians = exact_quantiles(
        train_df, "x2", {"dev_median_x2": 0.5}, "device_id", row_count=row_count
    )
    stats = add_coefficient_of_variation(moments).join(medians, "device_id", "left")
    return stats.select("device_id", "train_rows", *DEVICE_STATS, *extra_aggs)


def add_coefficient_of_variation(stats: DataFrame) -> DataFrame:
    """Add ``dev_cv_x2``, the standard deviation of a device's usage divided by its mean."""
    denominator = F.col("dev_mean_x2") + _MEAN_EPSILON
    return stats.withColumn("dev_cv_x2", F.try_divide("dev_std_x2", denominator))


def compute_device_type_stats(train_df: DataFrame) -> DataFrame:
    """Compute the usage mean and stddev per device type, over readings rather than devices."""
    return (
        drop_null_device_types(train_df)
        .groupBy("device_type")
        .agg(
            F.count("*").alias("train_rows"),
            F.count_distinct("device_id").alias("device_count"),
            F.avg("x2").alias("dt_mean_x2"),
            F.stddev_samp("x2").alias("dt_std_x2"),
        )
    )


def compute_month_profile(train_df: DataFrame) -> DataFrame:
    """Compute usage mean and stddev and mean temperature per device and month, across years."""
    return train_df.groupBy("device_id", utc.month().alias("month")).agg(
        F.count("*").alias("train_rows"),
        F.avg("x2").alias("dev_month_x2"),
        std_or_zero("x2").alias("dev_month_x2_std"),
        F.avg("temperature").alias("dev_month_temp_mean"),
    )


def hour_profile(train_df: DataFrame) -> DataFrame:
    """Compute mean usage per device and hour of day."""
    return compute_mean_usage_by_slot(train_df, utc.hour().alias("hour"), "dev_hour_x2")


def compute_weekday_profile(train_df: DataFrame) -> DataFrame:
    """Compute mean usage per device and day of week."""
    return compute_mean_usage_by_slot(
        train_df, utc.weekday().alias("dayofweek"), "dev_dow_x2"
    )


def compute_mean_usage_by_slot(
    train_df: DataFrame, slot: Column, output_col: str
) -> DataFrame:
    """Compute mean usage and the labelled row count per device and calendar slot."""
    return train_df.groupBy("device_id", slot).agg(
        F.count("x2").alias("labelled_rows"), F.avg("x2").alias(output_col)
    )


def collect_slot_map(slot_col: str, value_col: str) -> Column:
    """Return an aggregate that collects a device's profile into a map from calendar slot to value.

    The map has at most 24 entries. Storing all profiles in one row per device lets them be attached
    with a single join instead of shuffling the readings once per profile.
    """
    return F.map_from_entries(F.collect_list(F.struct(slot_col, value_col)))


def pooled_mean(mean_col: str, count_col: str) -> Column:
    """Return an aggregate that averages group means, weighted by their row counts."""
    return F.try_divide(F.sum(F.col(mean_col) * F.col(count_col)), F.sum(count_col))


def build_profile_maps(
    train_df: DataFrame, cycles: Sequence[str] = tuple(CYCLES)
) -> DataFrame:
    """Build per-device ``by_<cycle>`` maps from calendar slot to usage and temperature statistics.

    All cycles are computed in a single pass over the training rows.
    """
    slots = (
        F.struct(F.lit(name).alias("cycle"), CYCLES[name]().alias("slot"))
        for name in cycles
    )
    slot_stats = F.struct(
        F.avg("x2").alias("mean"),
        std_or_zero("x2").alias("std"),
        F.avg("temperature").alias("temperature"),
    )
    map_exprs = (
        F.expr(
            f"map_from_entries(collect_list((slot, usual)) FILTER (WHERE cycle = '{name}'))"
        )
        for name in cycles
    )
    return (
        train_df.select("device_id", "x2", "temperature", F.inline(F.array(*slots)))
        .groupBy("device_id", "cycle", "slot")
        .agg(slot_stats.alias("usual"))
        .groupBy("device_id")
        .agg(*(expr.alias(f"by_{name}") for name, expr in zip(cycles, map_exprs)))
    )


def unpack_profile_maps(df: DataFrame) -> DataFrame:
    """Replace the joined profile maps with the entries matching each reading's timestamp.

    Missing entries fall back to the device's ``dev_mean_x2`` or ``dev_std_x2``. For a month absent
    from the training data, the reading's own temperature is the baseline, so its anomaly is 0.
    """
    slot_stats = {
        name: F.try_element_at(f"by_{name}", slot_fn())
        for name, slot_fn in CYCLES.items()
        if f"by_{name}" in df.columns
    }
    columns = {
        f"dev_{name}_x2": F.coalesce(slot_stats[name]["mean"], "dev_mean_x2")
        for name in slot_stats
    }
    if "month" in slot_stats:
        baseline_temp = F.coalesce(slot_stats["month"]["temperature"], "temperature")
        columns |= {
            "dev_month_x2_std": F.coalesce(slot_stats["month"]["std"], "dev_std_x2"),
            "dev_month_temp_mean": baseline_temp,
            "temp_dev_from_monthly": F.col("temperature") - baseline_temp,
        }
    return df.withColumns(columns).drop(*(f"by_{name}" for name in slot_stats))


def target_encode(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``devicetype_mean_x2``, the mean training usage in ``readings`` for each device type.

    Rows with an unknown type fall back to the fleet-wide mean and are flagged ``used_global``.
    """
    type_stats = materialize(
        train_rows(readings)
        .groupBy("device_type")
        .agg(F.avg("x2").alias("type_mean"), F.count("x2").alias("labels"))
    )
    fleet_stats = type_stats.agg(pooled_mean("type_mean", "labels").alias("fleet_mean"))
    encoded = join_single_row(
        join_lookup(df, type_stats.drop("labels"), "device_type"), fleet_stats
    )
    return encoded.select(
        *df.columns,
        F.coalesce("type_mean", "fleet_mean").alias("devicetype_mean_x2"),
        F.col("type_mean").isNull().alias("used_global"),
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
