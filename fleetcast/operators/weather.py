"""Join each device to the weather observations from its nearest site."""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.workspace import materialize

# Maximum number of sites to inline in the query plan as an array; larger sets use a grid join.
MAX_SITE_ARRAY_SIZE = 1000

_SITE_TYPE = "array<struct<site_id: bigint, latitude: double, longitude: double>>"
_CELL_GROWTH_FACTOR = 4


def find_nearest_sites(
    devices: DataFrame, sites: DataFrame, max_array_size: int = MAX_SITE_ARRAY_SIZE
) -> DataFrame:
    """Return the nearest ``site_id`` for each device that has both coordinates.

    Uses squared Euclidean distance in degrees, breaking ties by the smallest site ID.
    """
    located_devices = devices.dropna(subset=schema.COORDINATES)
    sites = sites.dropna(subset=schema.COORDINATES)
    site_rows = sites.select(*schema.WEATHER_SITE_COLUMNS).take(max_array_size + 1)
    if len(site_rows) > max_array_size:
        return _find_nearest_on_grid(located_devices, sites)
    candidates = F.from_json(
        F.lit(json.dumps([site.asDict() for site in site_rows])), _SITE_TYPE
    )
    nearest = F.array_min(F.transform(candidates, _distance_sort_key))
    return located_devices.select("device_id", nearest["site_id"].alias("site_id"))


def attach_weather(
    hourly: DataFrame, device_sites: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add ``site_id`` and that site's weather to rows that are unique per device and hour.

    Neither join key is skewed: a device has at most one row per hour, and the rows of a site with
    many devices are distributed across its hours.
    """
    join_keys = ["site_id", "timedate"]
    hourly_with_site = hourly.join(device_sites, "device_id", "left")
    return hourly_with_site.join(weather.dropDuplicates(join_keys), join_keys, "left")


def _distance_sort_key(site: Column) -> Column:
    lat_diff, lon_diff = (site[axis] - F.col(axis) for axis in schema.COORDINATES)
    squared_distance = lat_diff * lat_diff + lon_diff * lon_diff
    return F.struct(
        squared_distance.alias("distance"), site["site_id"].alias("site_id")
    )


def _find_nearest_on_grid(devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each device's nearest site by searching the surrounding 3x3 grid cells.

    A match less than one cell width away is final, since all sites outside those cells are
    farther away. Unresolved devices are retried on a coarser grid.
    """
    extent = sites.agg(
        F.count("*").alias("sites"),
        F.greatest(*(F.max(axis) - F.min(axis) for axis in schema.COORDINATES)).alias(
            "span"
        ),
    ).first()
    cell_width = (extent.span or 1.0) / math.sqrt(extent.sites) / _CELL_GROWTH_FACTOR
    offsets = F.lit([-1, 0, 1])
    resolved_dfs = []
    while not resolved_dfs or not devices.isEmpty():
        grid_row, grid_col = (
            F.floor(F.col(axis) / cell_width).cast("double")
            for axis in schema.COORDINATES
        )
        candidate_sites = (
            sites.withColumn("up", F.explode(offsets))
            .withColumn("across", F.explode(offsets))
            .select(
                (grid_row + F.col("up")).alias("row"),
                (grid_col + F.col("across")).alias("column"),
                F.struct(*schema.WEATHER_SITE_COLUMNS).alias("site"),
            )
        )
        sort_key = F.when(F.col("site").isNotNull(), _distance_sort_key(F.col("site")))
        best_matches = materialize(
            devices.withColumns({"row": grid_row, "column": grid_col})
            .join(candidate_sites, ["row", "column"], "left")
            .groupBy(*schema.DEVICES)
            .agg(F.min(sort_key).alias("best"))
        )
        is_resolved = (F.col("best.distance") < cell_width * cell_width) | F.lit(
            math.isinf(cell_width * cell_width)
        )
        resolved_dfs.append(
            best_matches.filter(is_resolved).select("device_id", "best.site_id")
        )
        devices = best_matches.filter(~is_resolved.eqNullSafe(True)).drop("best")
        cell_width *= _CELL_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, resolved_dfs)
