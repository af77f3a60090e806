"""Side-effecting jobs: the gate records before failing, the stream resumes exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake import entrypoints as E
from marketlake.plans.quality import Check, QualityGateError, run_gate
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import start_raw_stream, stream_raw_orders


def test_gate_records_all_results_then_names_every_failure(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    one = spark.range(1)
    checks = [
        Check("passes", one.select(F.lit(0)), lambda v: v == 0),
        Check("fails_a", one.select(F.lit(3)), lambda v: v == 0),
        Check("null_value", one.select(F.lit(None).cast("double")), lambda v: v > 0),
    ]
    with pytest.raises(QualityGateError) as err:
        run_gate(spark, checks, wh, run_ts=dt.datetime(2024, 1, 1))
    assert "fails_a" in str(err.value) and "null_value" in str(err.value) and "passes" not in str(err.value)
    history = wh.read("audit", "check_history")
    assert history.count() == 3 and history.where(F.col("passed")).count() == 1


def test_stream_restart_keeps_every_row_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = "order_id string, order_status string, landed_at timestamp"
    # made-up order landings, including an exact copy landed twice
    batches = [[("a", "created", dt.datetime(2018, 1, 1)), ("a", "created", dt.datetime(2018, 1, 1))],
               [("b", "shipped", dt.datetime(2018, 1, 2))],
               [("c", "delivered", dt.datetime(2018, 1, 3)), ("d", None, dt.datetime(2018, 1, 3))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / f"orders_{i}"))
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")]
    flat = tmp_path / "flat"
    flat.mkdir()
    table, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    # the first run sees one landed file and stops; the restart finds two more; a third run adds nothing
    os.link(sorted(files)[0], flat / "orders_0.parquet")
    q = start_raw_stream(spark, str(flat), table, ckpt, max_files_per_trigger=1, file_pattern="orders_*.parquet")
    q.awaitTermination()
    assert spark.read.parquet(table).count() == 2
    for i, f in enumerate(sorted(files)[1:], start=1):
        os.link(f, flat / f"orders_{i}.parquet")
    for _ in range(2):
        out = stream_raw_orders(spark, str(flat), table, ckpt, file_pattern="orders_*.parquet")
    got = sorted((r.order_id, r.order_status) for r in out.collect())
    assert got == [("a", "created"), ("a", "created"), ("b", "shipped"), ("c", "delivered"), ("d", None)]


def test_stream_reads_files_and_folders_of_part_files(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = spark.range(10).selectExpr("cast(id as string) order_id")
    rows.repartition(3).write.parquet(str(landing / "shop_orders.parquet"))
    rows.repartition(1).write.parquet(str(landing / "buyers.parquet"))
    for _ in range(2):  # the second run finds nothing new
        assert E.stream_raw_orders(spark, str(landing)).count() == 10
