"""Every report with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from shopledger.plans import (
    current, incremental, sales, traffic,
)
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_incremental_load_matches(spark, root, con, scratch):
    loader = incremental.ExportLoader(spark, root, scratch, period="year")
    loader.run(max_loads=1)
    incremental.ExportLoader(spark, root, scratch, period="year").run()
    done = incremental.ExportLoader(spark, root, scratch, period="year")
    assert_same(done.file_status(), con, incremental.INCREMENTAL_EXPORT_LOAD_SQL)
    assert_same(done.current("sales").select(*current.SALES_COLUMNS), con, current.UPSERT_SALES_SQL)
    assert_same(done.current("traffic").select(*current.TRAFFIC_COLUMNS), con, current.UPSERT_TRAFFIC_SQL)
