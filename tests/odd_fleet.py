"""Small edge-case tables for tests. All data, including the malformed files, is synthetic."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetcast import schema
from tests.helpers import parse_utc

NAN, INF = float("nan"), float("inf")
SHARED_ID = 4_000_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(columns, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the library's declared column types."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[schema.COLUMN_TYPES[name]]) for name in columns]
    )
    rows = [r if isinstance(r, dict) else dict(zip(columns, r)) for r in records]
    return pa.Table.from_pylist(rows, arrow_schema)


def write(output_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables_by_name.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_device_readings(
    device_id, device_type, start, count, interval_hours, **overrides
) -> list[dict]:
    """Generate evenly spaced readings with energy use correlated to the compressor signal."""
    rng = np.random.default_rng([abs(device_id), count])
    readings = []
    for step in range(count):
        timestamp = parse_utc(start) + timedelta(hours=step * interval_hours)
        values = dict(zip(schema.MEASUREMENTS, rng.integers(0, 100, 30) / 100))
        values["temperature"] = rng.integers(-50, 250) / 10
        values["x2"] = 0.3 * values["x1"] + rng.normal(0, 0.005)
        period = "test" if timestamp >= parse_utc("2025-06-30 22:00") else "valid"
        period = "train" if timestamp < parse_utc("2025-04-30 22:00") else period
        keys = dict(
            device_id=device_id,
            timedate=timestamp,
            period=period,
            device_type=device_type,
        )
        readings.append({**keys, **values, **overrides})
    return readings


def build_hourly_table(readings: list[dict]) -> pa.Table:
    """Build an hourly table with shuffled row IDs to simulate out-of-order arrival."""
    row_ids = np.random.default_rng(0).permutation(len(readings)) * 7 - 500
    return table(schema.HOURLY, [{**r, "row_id": i} for r, i in zip(readings, row_ids)])


def tables() -> dict[str, pa.Table]:
    return {
        "hourly_readings": build_hourly_table(_make_hourly_readings()),
        "raw_readings": table(schema.RAW_COLUMNS, _make_raw_readings()),
        "reading_files": table(schema.DELIVERY_COLUMNS, _files()),
        "devices": table(schema.DEVICES, _DEVICES),
        "draft_forecasts": table(schema.FORECAST_COLUMNS, _make_draft_rows()),
        "weather_sites": table(
            schema.WEATHER_SITE_COLUMNS, [(2, 50, 20), (1, 52, 20), (3, 50, 20)]
        ),
        "weather_hours": table(schema.HOURLY_WEATHER_COLUMNS, _make_weather_rows()),
    }


_DEVICES = [
    (1, 51, 20),
    (2, 49, 21),
    (3, None, 20),
    (4, NAN, INF),
    (5, 53, 18),
    (99, 50, 20),
]


def _inject_invalid_values(readings: list[dict]) -> list[dict]:
    """Randomly inject nulls, NaN, infinities, invalid periods and null device types in place."""
    rng = np.random.default_rng(len(readings))
    for reading in readings:
        for name in rng.choice(schema.MEASUREMENTS, 2):
            reading[name] = (None, None, NAN, INF, -INF, -0.0)[rng.integers(6)]
        if rng.random() < 0.04:
            reading["period"] = (None, "Train", " valid", "")[rng.integers(4)]
        if rng.random() < 0.04:
            reading["device_type"] = None
    return readings


def _make_hourly_readings() -> list[dict]:
    shared_id_readings = [
        *make_device_readings(SHARED_ID, 19, "2025-03-01", 200, 20),
        *make_device_readings(SHARED_ID, 11, "2025-03-01", 150, 20),
        *make_device_readings(SHARED_ID, 19, "2025-04-30 21:00", 420, 0, t2=None),
        *make_device_readings(SHARED_ID, 7, "2025-10-30", 70, 1, x1=None),
    ]
    return [
        *_inject_invalid_values(shared_id_readings),
        *_inject_invalid_values(make_device_readings(1, 19, "2024-04-01", 330, 41)),
        *_inject_invalid_values(make_device_readings(2, 11, "2025-02-01", 250, 13)),
        *make_device_readings(3, 7, "2025-03-01", 150, 11, temperature=0.1),
        *make_device_readings(4, 23, "2025-05-20", 30, 30),
        *make_device_readings(5, 7, "2025-04-01", 50, 24, x2=None),
        *make_device_readings(6, 11, "2025-04-30 20:30", 3, 1),
        *make_device_readings(7, 19, "2025-01-01", 20, 24, x2=-0.02),
        *make_device_readings(8, 19, "2025-04-01", 40, 24, temperature=None),
        *make_device_readings(-9, None, "1969-12-31 22:59:59", 2, 1),
    ]


def _make_raw_readings() -> list[dict]:
    readings = _inject_invalid_values(
        [
            *make_device_readings(SHARED_ID, 7, "2025-04-30 20:00", 60, 1 / 12),
            *make_device_readings(SHARED_ID, 19, "2025-04-30 20:00", 61, 1 / 12),
            *make_device_readings(1, 19, "2025-04-30 21:02", 40, 1 / 12),
            *make_device_readings(2, 11, "2025-04-30 21:00", 20, 1 / 12, x3=None),
            *make_device_readings(2, 11, "2024-10-01", 30, 200),
            *make_device_readings(3, 100, "2025-06-30 21:00", 30, 1 / 12, x2=None),
            *make_device_readings(4, None, "2025-01-01", 3, 1),
            *make_device_readings(6, 7, "2025-01-01", 3, 1),
        ]
    )
    null_key_rows = [
        {**readings[0], "device_id": None, "device_type": -1},
        {"device_id": 7},
    ]
    special_float_rows = [
        {**readings[70], "t1": value} for value in (0.0, -0.0, None, NAN, INF)
    ]
    return [*readings, *readings[::9], *null_key_rows, *special_float_rows]


def _make_weather_rows() -> list[dict]:
    hourly_rows = [
        {**reading, "site_id": site_id}
        for site_id in (1, 2, 3)
        for reading in _inject_invalid_values(
            make_device_readings(site_id, None, "2025-04-30 21:00", 3, 1)
        )
    ]
    return [*hourly_rows, *hourly_rows[::2]]


def _make_draft_rows() -> list[tuple]:
    valid_rows = [
        (device_id, 2025, m, m / 50)
        for device_id in (1, SHARED_ID)
        for m in range(5, 11)
    ]
    return [
        *valid_rows,
        valid_rows[0],
        (1, 2025, 5, 0.9),
        (1, 2024, 9, 0.2),
        (1, 2025, 4, 1.5),
        *(
            (2, 2025, month, value)
            for month, value in enumerate((-0.1, NAN, INF, -INF, None), 5)
        ),
        (3, 2024, 5, 0.0),
        (4, 2025, 6, None),
        (4, 2025, 6, 0.00025),
        (77, 2025, 13, 0.00125),
    ]


def _files() -> list[tuple]:
    full_header = ",".join(map(schema.csv_name, schema.READING_COLUMNS))
    values = ",".join(f"0.{index}" for index in range(30))
    short_header = "timedate,deviceId,period,x2,t1,x1,temperature"
    lines = [
        "2025-03-30 03:00:00+02:00,1,train,1e-2,+.5,5.,-3",
        " 2025-03-30T23:30:00-01:30 , +1 , Valid ,NaN,inf,1e999,1d",
        "2025-03-30T02:00:00Z,2,,0x1p3,\t1,,1.2.3",
        "",
        "  ",
        short_header,
        "2025-02-29 00:00:00,1,train,1,1,1,1",
        "0000-01-01 00:00:00,1,train,1,1,1,1",
        "2025-03-30 24:00:00,1,train,1,1,1,1",
        "2025-03-30 01:00,1,train,1,1,1,1",
        "2025-03-30 01:00:00,9223372036854775808,train,1,1,1,1",
        "2025-03-30 01:00:00,1.0,train,1,1,1,1",
        "2025-03-30 01:00:00,1,train,1,1,1",
        "2025-03-30 01:00:00,1,train,1,1,1,1,",
    ]
    contents = [
        f"{full_header}\n1,2025-03-30 01:00:00,train,19,{values}\n2,2025-05-01 00:00:00,test,T,{values}",
        "\ufeff" + "\r\n".join([short_header, *lines, lines[0], ""]),
        "x2, deviceId ,,timedate,x2,Temperature,żółć,deviceType\n"
        "0.1,3,,2025-01-01 00:00:00,0.9,4,gęślą,2147483648\n",
        "timedate,x2\n2025-01-01 00:00:00,0.1",
        "\nstray",
        full_header,
        "",
        None,
    ]
    return [
        (10 * index, "export.csv", content) for index, content in enumerate(contents)
    ]
