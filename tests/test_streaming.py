"""A stream of made-up sale lines (repeats, a late re-export, a restart) keeps current sales exact."""

import datetime as dt
import os

import pytest

from shopledger.plans.current import CurrentTables
from shopledger.sources.tables import EXPORT_FILE_SCHEMA, SCHEMAS, UNIT_SALE_LINE_SCHEMA
from shopledger.streaming.current_stream import read_quarantine
from shopledger.streaming.jobs import run_current_stream, streamed_sales_daily
from shopledger.plans.sales import sales_daily

HEADER = "统计日期,平台,子平台,产品名称,销售数量,销售金额"
FILES = [
    (1, "常温销量_2026-05_g0.csv", "sales", "常温", None, dt.datetime(2026, 6, 2), HEADER),
    (2, "常温销量_2026-05_g0_重导.csv", "sales", "常温", None, dt.datetime(2026, 9, 1), HEADER),
    (3, "低温销量_2026-05_g0.csv", "sales", "低温", None, dt.datetime(2026, 6, 3), "统计日期,平台,产品名称,销售数量"),
]
LINES = [
    [(1, 2, "2026-5-1", "天猫", "s1", "p", "2", "10"), (1, 3, "2026/5/1", "天猫", "s1", "p", "3", "5"),
     (1, 2, "2026-5-1", "天猫", "s1", "p", "2", "10")],                       # a repeated line
    [(3, 2, "2026-5-1", "京东", None, "p", "9", None),                         # quarantined: no 子平台
     (1, 4, "2026-5-2", "天猫", "s1", "q", "1,000", "x")],                     # numbers that read as 0
    [(2, 2, "20260501", "天猫", "s1", "p", "7", "70")],                        # the late re-export
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, UNIT_SALE_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_and_restatement(spark, scratch):
    files = spark.createDataFrame(FILES, EXPORT_FILE_SCHEMA)
    inbox, state = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    stream = lambda: spark.readStream.schema(UNIT_SALE_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    _write(spark, LINES[0], inbox)
    _write(spark, LINES[1], inbox)
    first = {r.day: r.quantity for r in streamed_sales_daily(spark, stream(), files, state).collect()}
    assert first == {dt.date(2026, 5, 1): 5, dt.date(2026, 5, 2): 0}
    _write(spark, LINES[2], inbox)
    current = run_current_stream(spark, "sales", stream(), files, state)
    got = {(r.day, r.product): (r.quantity, r.file_id, r.lines) for r in current.collect()}
    assert got == {(dt.date(2026, 5, 1), "p"): (7, 2, 1), (dt.date(2026, 5, 2), "q"): (0, 1, 1)}
    quarantined = spark.read.parquet(os.path.join(state, "quarantine"))
    assert quarantined.select("file_id").distinct().collect()[0][0] == 3


def test_stream_equals_batch_on_sample(spark, scratch, small_root):
    from shopledger.sources.tables import read_table
    lines = read_table(spark, small_root, "unit_sale_line", spread_lines=False)
    files = read_table(spark, small_root, "export_file")
    inbox = os.path.join(scratch, "inbox")
    lines.write.parquet(inbox)
    stream = spark.readStream.schema(UNIT_SALE_LINE_SCHEMA).parquet(inbox)
    streamed = streamed_sales_daily(spark, stream, files, os.path.join(scratch, "state"))
    batch = sales_daily(CurrentTables.of(spark, small_root).sales())
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("fact, schema, line, kind", [
    ("sales", UNIT_SALE_LINE_SCHEMA, ("2026-5-1", "天猫", "s1", "p", "2", "10"), "sales"),
    ("revenue", SCHEMAS["revenue_line"], ("2026-5-1", "常温", "天猫", "s1", "2", "10"), "revenue"),
    ("traffic", SCHEMAS["traffic_line"], ("2026-5-1", "常温", "all", "all", "2", "5", "5", "0.5", "10"), "traffic"),
])
def test_lines_before_their_file_is_listed_count_once_it_is(spark, scratch, fact, schema, line, kind):
    inbox, state = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    spark.createDataFrame([(1, 2, *line), (9, 2, "2026-5-2", *line[1:])], schema).write.parquet(inbox)
    stream = lambda: spark.readStream.schema(schema).parquet(inbox)
    listed = [(i, f"{i}.csv", kind, "常温", "shop", dt.datetime(2026, 6, i), HEADER) for i in (1, 9)]
    early = spark.createDataFrame(listed[:1], EXPORT_FILE_SCHEMA)
    assert [r.file_id for r in run_current_stream(spark, fact, stream(), early, state).collect()] == [1]
    late = spark.createDataFrame(listed, EXPORT_FILE_SCHEMA)
    current = run_current_stream(spark, fact, stream(), late, state)
    assert sorted((r.file_id, r.day.day) for r in current.collect()) == [(1, 1), (9, 2)]
    if fact == "sales":  # complete files leave nothing in quarantine, listed late or not
        assert read_quarantine(spark, os.path.join(state, "quarantine"), late).isEmpty()


def test_stream_keeps_no_line_in_memory_between_batches(spark, scratch):
    """State for each line ever seen would outgrow any executor."""
    files = spark.createDataFrame(FILES, EXPORT_FILE_SCHEMA)
    inbox, state = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _write(spark, LINES[0], inbox)
    current = run_current_stream(spark, "sales", spark.readStream.schema(UNIT_SALE_LINE_SCHEMA).parquet(inbox), files, state)
    assert [(r.quantity, r.lines) for r in current.collect()] == [(5, 2)]
    assert not os.path.exists(os.path.join(state, "checkpoint", "current", "state"))
