"""Check that each query with a SQL definition returns the same rows as that SQL in DuckDB."""

import inspect

import pytest

from fleetcast.queries.catalogue import QUERIES
from fleetcast.session import unless_set
from tests import odd_fleet
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    run_duckdb,
    side_by_side,
)


def get_sql_query_params():
    for name, query in QUERIES.items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="class")
def result_of(request, spark, data_dir):
    selected = [item for item in request.session.items if item.cls is request.cls]
    with side_by_side(
        spark, data_dir, [item.callspec.params["query"] for item in selected]
    ) as get_result:
        yield get_result


class SqlParityBase:
    """Base class for SQL parity tests. Subclasses provide the ``data_dir`` fixture."""

    @pytest.mark.parametrize(("query", "sql"), list(get_sql_query_params()))
    def test_matches_reference_sql(self, result_of, data_dir, query, sql):
        assert_tables_equal(result_of(query), run_duckdb(data_dir, sql))


class TestRealisticFleet(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


class TestOddRowsWithLargeGroupsCut(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, odd_dir):
        with unless_set(spark, LARGE_DATA_SETTINGS):
            yield odd_dir


class TestNothingButUnlabelledReadings(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        tables = {name: table.slice(0, 0) for name, table in odd_fleet.tables().items()}
        unlabelled = odd_fleet.make_device_readings(1, 7, "2025-04-28", 6, 24, x2=None)
        tables["hourly_readings"] = odd_fleet.build_hourly_table(unlabelled)
        return odd_fleet.write(tmp_path_factory.mktemp("bare"), tables)
