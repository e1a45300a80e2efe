"""The export loader survives a crash between writing candidates and recording the load."""

import datetime as dt

import pytest

from shopledger.plans import current, incremental
from shopledger.sources.tables import SCHEMAS
from tests.helpers import assert_same, duck


def test_crash_before_record_then_rerun(spark, small_root, scratch, monkeypatch):
    loader = incremental.ExportLoader(spark, small_root, scratch, period="year")
    first = loader.pending_loads()[0]

    def crash(*args, **kwargs):
        raise RuntimeError("simulated executor loss before the commit record")

    monkeypatch.setattr(incremental.ExportLoader, "_record", crash)
    with pytest.raises(RuntimeError):
        loader.load(first)
    monkeypatch.undo()
    assert loader.load_log() is None
    rerun = incremental.ExportLoader(spark, small_root, scratch, period="year")
    rerun.run()
    assert rerun.pending_loads() == []
    rerun.run()
    con = duck(small_root)
    assert_same(rerun.current("revenue").select(*current.REVENUE_COLUMNS), con, current.UPSERT_REVENUE_SQL)
    assert_same(rerun.current("damage").select(*current.DAMAGE_COLUMNS), con, current.UPSERT_DAMAGE_SQL)
    assert_same(rerun.file_status(), con, incremental.INCREMENTAL_EXPORT_LOAD_SQL)


def test_unrecorded_late_file_of_a_loaded_period_stays_hidden(spark, scratch, monkeypatch):
    """A crash while a later file of an already loaded month is taken shows none of its lines."""
    header = "日期,部门,平台,子平台,成交金额,目标金额"
    root, state = f"{scratch}/in", f"{scratch}/state"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")

    def arrive(file_id):
        spark.createDataFrame([(file_id, f"{file_id}.csv", "revenue", None, None, dt.datetime(2026, 6, file_id), header)],
                              SCHEMAS["export_file"]).write.mode("append").parquet(f"{root}/export_file.parquet")
        spark.createDataFrame([(file_id, 2, f"2026-05-0{file_id}", "常温", "天猫", "s", "1", "2")],
                              SCHEMAS["revenue_line"]).write.mode("append").parquet(f"{root}/revenue_line.parquet")

    def crash(*args, **kwargs):
        raise RuntimeError("simulated loss before the commit record")

    arrive(1)
    incremental.ExportLoader(spark, root, state).run()
    arrive(2)
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(incremental.ExportLoader, "_record", crash)
        incremental.ExportLoader(spark, root, state).run()
    files = lambda: sorted(r.file_id for r in incremental.ExportLoader(spark, root, state).current("revenue").collect())
    assert files() == [1]
    incremental.ExportLoader(spark, root, state).run()
    assert files() == [1, 2]


def test_lines_move_once_on_their_way_into_the_tables(spark, small_root, scratch, monkeypatch):
    """Neither the choice of a period's files, however many, nor the copies of a line need a move of their own."""
    plans = []

    def planned(rows, *args):
        sums = current.per_file_sums(rows, *args)
        plans.append(sums._jdf.queryExecution().executedPlan().toString())
        return sums

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        monkeypatch.setattr(incremental, "per_file_sums", planned)
        loader = incremental.ExportLoader(spark, small_root, scratch, period="year")
        loader.load(loader.pending_loads()[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 3
    assert all(plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan for plan in plans)
