"""Rolling and lag features over each device's readings.

Windows are row-based, not time-based, and span all periods, so the windows of the first future
readings include the last training readings. Any list of features needs one shuffle and one sort.
The sort is newest first so that backfilling can also be computed as a running aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.operators.pieces import IS_CONTEXT_COL, CHUNK_COL, ChunkPlan
from fleetcast.operators.row_features import (
    EXCHANGER_INTERACTION_SQL,
    SENSOR_DELTAS,
    ZERO_FILL_COLUMNS,
)

# SQL expressions for derived signals; any other signal is read directly from its column.
_SIGNALS = {
    **SENSOR_DELTAS,
    "hex_cross": EXCHANGER_INTERACTION_SQL,
    **{name: f"coalesce({name}, 0)" for name in ZERO_FILL_COLUMNS},
}

# Spark re-aggregates a sliding frame for every row, so long windows are built from blocks of this
# many rows: a week takes 12 + 14 additions rather than 168. Subtracting cumulative sums would be
# faster still, but one huge value would cause precision loss in all subsequent rows, so that
# approach is used only for counts, which are exact.
_BLOCK = 12

_NEWEST_FIRST = (
    f"PARTITION BY device_id, {CHUNK_COL} ORDER BY timedate DESC, row_id DESC"
)


@dataclass(frozen=True)
class WindowFeature:
    """An output column defined by a signal, a statistic and a window size or lag of ``rows``."""

    name: str
    statistic: Literal["mean", "sum", "std", "lag", "change"]
    signal: str
    rows: int

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding readings this feature requires."""
        return self.rows if self.statistic in ("lag", "change") else self.rows - 1


def rolling_mean(signal: str, rows: int, name: str | None = None) -> WindowFeature:
    """Define a mean over the last ``rows`` readings, ignoring nulls; null if all are null."""
    return WindowFeature(name or f"{signal}_roll{rows}h", "mean", signal, rows)


def rolling_sum(signal: str, rows: int, name: str) -> WindowFeature:
    """Define a sum over the last ``rows`` readings, ignoring nulls; null if all are null."""
    return WindowFeature(name, "sum", signal, rows)


def rolling_std(signal: str, rows: int, name: str) -> WindowFeature:
    """Define a sample standard deviation over the last ``rows`` readings.

    The result is 0 if there are fewer than two non-null values.
    """
    return WindowFeature(name, "std", signal, rows)


def lag_value(signal: str, rows: int) -> WindowFeature:
    """Define a lag of ``rows`` readings, backfilled from the device's next non-null lag."""
    return WindowFeature(f"{signal}_lag_{rows}h", "lag", signal, rows)


def lag_diff(signal: str, rows: int, name: str | None = None) -> WindowFeature:
    """Define the difference from ``rows`` readings earlier; 0 if either value is null."""
    return WindowFeature(name or f"{signal}_delta_{rows}h", "change", signal, rows)


def short_trend(signal: str, rows: int = 5) -> tuple[WindowFeature, WindowFeature]:
    """Define a short-term lag difference and rolling mean for a signal."""
    return lag_diff(signal, rows), rolling_mean(signal, rows, f"{signal}_rmean_{rows}h")


_CORE_SIGNALS = ("temperature", "t1", "t2", "t10", "x1")

TEMPERATURE_CHANGE = lag_diff("temperature", 12, "temp_delta_12h")
SHORT_WINDOWS = (
    *(rolling_mean(signal, rows) for signal in _CORE_SIGNALS for rows in (6, 24)),
    rolling_std("temperature", 24, "temp_roll_std_24h"),
)
SHORT_WINDOW_INPUT = ("row_id", "timedate", *_CORE_SIGNALS)
LONG_WINDOWS = (
    *(rolling_mean(signal, 48) for signal in _CORE_SIGNALS),
    rolling_mean("temperature", 168),
    rolling_mean("x1", 3, "x1_rolling_3h"),
    rolling_mean("sunshine_duration", 6, "sunshine_rolling_6h"),
    rolling_mean("sunshine_duration", 24, "sunshine_rolling_24h"),
    rolling_mean("hex_cross", 6, "hex_cross_rolling_6h"),
    rolling_sum("rain", 24, "rain_last_24h"),
)
LAGS_AND_TRENDS = (
    lag_value("t2", 1),
    lag_value("t2", 3),
    lag_value("x1", 1),
    TEMPERATURE_CHANGE,
    *short_trend("t_app_diff"),
    *short_trend("temperature"),
    *short_trend("delta_t_out"),
    *short_trend("hex_cross"),
)


def reach(features: Iterable[WindowFeature]) -> int:
    """Return the maximum lookback, in readings, required by ``features``."""
    return max((feature.reach for feature in features), default=0)


def plan_history_chunks(
    readings: DataFrame, features: Sequence[WindowFeature], row_count: int | None = None
) -> ChunkPlan:
    """Plan chunks for long device histories, each large enough for the next chunk's lookback."""
    return ChunkPlan.plan(
        readings, "device_id", schema.HISTORY_ORDER, reach(features), row_count
    )


def add_window_features(
    readings: DataFrame, features: Sequence[WindowFeature], position: str | None = None
) -> DataFrame:
    """Add ``features`` and, optionally, a per-device row index in the column named by ``position``.

    Features that depend on optional columns missing from ``readings`` are skipped.
    """
    chunk_plan = plan_history_chunks(readings, features)
    result = add_chunked_window_features(readings, features, chunk_plan)
    if position:
        result = chunk_plan.with_position(result, position, chunk_plan.assign(readings))
    return result.drop(CHUNK_COL)


def add_chunked_window_features(
    readings: DataFrame, features: Sequence[WindowFeature], chunk_plan: ChunkPlan
) -> DataFrame:
    """Add ``features``, keeping the chunk column so a later join can reuse the partitioning."""
    missing_columns = set(schema.READING_OPTIONAL_COLUMNS) - set(readings.columns)
    features = [
        feature for feature in features if feature.signal not in missing_columns
    ]
    signal_exprs = {f"_{f.signal}": _SIGNALS.get(f.signal, f.signal) for f in features}
    inner_exprs, lag_exprs = {}, {}
    feature_exprs = {
        feature.name: _build_feature_sql(feature, inner_exprs, lag_exprs)
        for feature in features
    }

    chunked = chunk_plan.spread(
        chunk_plan.with_context(chunk_plan.assign(readings), reach(features))
    )
    result = (
        chunked.selectExpr("*", *_select_list(signal_exprs))
        .selectExpr("*", *_select_list(inner_exprs))
        .selectExpr("*", *_select_list(lag_exprs))
        .selectExpr(*chunked.columns, *_select_list(feature_exprs))
        .filter(f"NOT {IS_CONTEXT_COL}")
        .drop(IS_CONTEXT_COL)
    )
    return _backfill_across_chunks(
        result, [f.name for f in features if f.statistic == "lag"], chunk_plan
    )


def _build_feature_sql(
    feature: WindowFeature, inner_exprs: dict[str, str], lag_exprs: dict[str, str]
) -> str:
    """Build a feature's SQL expression and register the intermediate columns it needs.

    Window functions cannot be nested, so inner ones are added to ``inner_exprs`` by alias. Lags
    are added to ``lag_exprs`` so that Spark does not re-evaluate them for every reference.
    """
    signal_col = f"_{feature.signal}"
    rows = feature.rows

    def register_lag(column: str, offset: int) -> str:
        lag_exprs[f"{column}_back_{offset}"] = _lag_sql(column, offset)
        return f"{column}_back_{offset}"

    if feature.statistic == "change":
        return f"coalesce({signal_col} - {register_lag(signal_col, rows)}, 0)"
    if feature.statistic == "lag":
        inner_exprs[f"_{feature.name}"] = _lag_sql(signal_col, rows)
        return f"last(_{feature.name}, true) OVER ({_NEWEST_FIRST} ROWS UNBOUNDED PRECEDING)"

    block_size = rows if rows % _BLOCK else _BLOCK
    frame = f"{_NEWEST_FIRST} ROWS BETWEEN CURRENT ROW AND {block_size - 1} FOLLOWING"

    def build_count_sql(start: int, stop: int) -> str:
        """Build SQL that counts non-null values at lags from ``start`` to ``stop`` (exclusive)."""
        newer_col = f"{signal_col}_newer"
        total_col = f"{signal_col}_every"
        prefix = f"count({signal_col}) OVER ({_NEWEST_FIRST} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        inner_exprs[newer_col], inner_exprs[total_col] = (
            f"{prefix} 1 PRECEDING)",
            f"{prefix} UNBOUNDED FOLLOWING)",
        )
        start_count = (
            f"coalesce({register_lag(newer_col, start)}, {total_col})"
            if start
            else newer_col
        )
        return (
            f"(coalesce({register_lag(newer_col, stop)}, {total_col}) - {start_count})"
        )

    def build_block_aggregates(agg_func: str) -> list[str]:
        agg_col = f"{signal_col}_{agg_func}_{block_size}"
        inner_exprs[agg_col] = f"{agg_func}({signal_col}) OVER ({frame})"
        block_cols = [
            agg_col,
            *(
                register_lag(agg_col, offset)
                for offset in range(block_size, rows, block_size)
            ),
        ]
        return [f"coalesce({block_col}, 0)" for block_col in block_cols]

    sums = build_block_aggregates("sum")
    total = _sum_sql(sums)
    count = build_count_sql(0, rows)
    if feature.statistic == "mean":
        return f"try_divide({total}, {count})"
    if feature.statistic == "sum":
        return f"if({count} > 0, {total}, null)"
    counts = [
        build_count_sql(start, start + block_size)
        for start in range(0, rows, block_size)
    ]
    return _pooled_std_sql(sums, counts, build_block_aggregates("var_pop"))


def _pooled_std_sql(
    sums: Sequence[str], counts: Sequence[str], variances: Sequence[str]
) -> str:
    """Build sample standard deviation SQL from within-block and between-block sums of squares."""
    ss_within = _sum_sql(f"{n} * {variance}" for n, variance in zip(counts, variances))
    ss_between = _sum_sql(
        f"pow({sum_a} * {n_b} - {sum_b} * {n_a}, 2) / greatest({n_a} * {n_b}, 1)"
        for (sum_a, n_a), (sum_b, n_b) in combinations(zip(sums, counts), 2)
    )
    count = _sum_sql(counts)
    return f"if({count} > 1, sqrt(({ss_within} + {ss_between} / {count}) / ({count} - 1)), 0)"


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or 0})"


def _lag_sql(column: str, rows: int) -> str:
    return f"lead({column}, {rows}) OVER ({_NEWEST_FIRST})"


def _select_list(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def _backfill_across_chunks(
    df: DataFrame, columns: Sequence[str], chunk_plan: ChunkPlan
) -> DataFrame:
    """Backfill each chunk's trailing nulls from the next chunk that has a non-null value."""
    if not (columns and chunk_plan.cuts):
        return df
    sort_key = F.struct(*chunk_plan.order)
    with_next_values = chunk_plan.carry(
        df,
        {name: F.min_by(name, sort_key) for name in columns},
        {
            f"_next_{name}": F.last(name, True).over(chunk_plan.later)
            for name in columns
        },
    )
    fill_exprs = {name: F.coalesce(name, f"_next_{name}") for name in columns}
    return with_next_values.withColumns(fill_exprs).select(*df.columns)
