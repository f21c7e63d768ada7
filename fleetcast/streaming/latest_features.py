"""Latest window features per device, with support for out-of-order readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.operators import windows
from fleetcast.operators.pieces import ChunkPlan
from fleetcast.operators.selection import clean_readings, get_latest_rows
from fleetcast.streaming.job import StreamJob

_FEATURES = windows.SHORT_WINDOWS
_WINDOW_INPUT = windows.SHORT_WINDOW_INPUT


class LatestFeatures(StreamJob):
    """Maintain short-window features as of each device's latest reading.

    Each device's row stores its features and the readings in its longest window. A late reading
    either evicts one of those or falls outside the window, so no other state is needed.
    """

    columns = ("device_id", *_WINDOW_INPUT)
    key = ("device_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        return clean_readings(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        recent_df = self._newest(batch)
        if self.table.exists():
            existing_df = self.table.read().join(recent_df, "device_id", "left_semi")
            history_df = existing_df.select("device_id", F.inline("recent"))
            recent_df = self._newest(
                recent_df.unionByName(history_df).repartition("device_id").distinct()
            )

        unchunked_plan = ChunkPlan("device_id", schema.HISTORY_ORDER)
        features_df = windows.add_chunked_window_features(
            recent_df, _FEATURES, unchunked_plan
        ).withColumns(
            {
                "recent": F.collect_list(F.struct(*_WINDOW_INPUT)).over(
                    unchunked_plan.whole
                ),
                "is_last": F.row_number().over(unchunked_plan.backward) == 1,
            }
        )
        names = (feature.name for feature in _FEATURES)
        self.table.merge(
            features_df.filter("is_last").select(
                "device_id", "row_id", "timedate", *names, "recent"
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")

    def _newest(self, readings: DataFrame) -> DataFrame:
        return get_latest_rows(
            readings, self.key, schema.HISTORY_ORDER, windows.reach(_FEATURES) + 1
        )
