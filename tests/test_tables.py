"""Stored tables: current-bar upserts and exactly-once delivery loading."""

from __future__ import annotations

import datetime as dt
import os
import random

from conftest import data_root
from helpers import bar, quotes, rows_of
from tickertape.operators.deliveries import parse_lines, reject_lines
from tickertape.operators.ingest import ingest_deliveries, load_log, read_quarantine
from tickertape.operators.latest import latest_per_day, merge_latest, read_latest
from tickertape.sources.tables import read_quote_lines


def restatement_rows():
    t = dt.datetime(2020, 1, 1)
    rows = []
    for day in range(1, 6):
        for k in range(4):
            rows.append(bar("A", 10.0 + k, f"2001-01-{day:02d}", t + dt.timedelta(hours=day, minutes=k)))
    rows.append(bar("A", 50.0, "2001-01-02", t + dt.timedelta(hours=1)))
    rows.append(bar("A", 40.0, "2001-01-02", t + dt.timedelta(hours=2, minutes=3)))
    rows.append(bar("B", 7.0, "1999-12-31", t))
    return rows


def test_upsert_in_any_batch_order_equals_one_pass(spark, scratch):
    rows = restatement_rows()
    one_pass = rows_of(latest_per_day(quotes(spark, rows)))
    for attempt in range(2):
        shuffled = rows[:]
        random.Random(attempt).shuffle(shuffled)
        table = f"{scratch}/latest-{attempt}"
        for i in range(0, len(shuffled), 6):
            merge_latest(spark, quotes(spark, shuffled[i:i + 6]), table)
        assert rows_of(read_latest(spark, table)) == one_pass
        merge_latest(spark, quotes(spark, rows), table)
        assert rows_of(read_latest(spark, table)) == one_pass


def test_later_arrival_wins_then_close(spark):
    rows = restatement_rows()
    got = {(r.ticker, str(r.date)): r.close for r in latest_per_day(quotes(spark, rows)).collect()}
    assert got[("A", "2001-01-02")] == 40.0
    assert got[("A", "2001-01-01")] == 13.0


def test_ingest_each_file_once_across_runs_and_stops(spark, scratch):
    all_lines = read_quote_lines(spark, os.path.join(data_root(), "odd"))
    target = f"{scratch}/ingest"
    # Split the single delivery into three files to make several deliveries.
    from pyspark.sql import functions as F
    parts = all_lines.withColumn("file_name", F.concat("file_name", F.lit("#"),
                                                      (F.col("line_no") % 3).cast("string")))
    first = parts.where(F.col("file_name").endswith("#0"))
    ingest_deliveries(spark, first, target)
    # A stop before the load log was written: drop the log and run again.
    log = load_log(target)
    spark.read.parquet(log).limit(0).write.mode("overwrite").parquet(log)
    ingest_deliveries(spark, first, target)
    ingest_deliveries(spark, parts, target)
    loaded = ingest_deliveries(spark, parts, target)
    assert rows_of(loaded) == rows_of(parse_lines(parts))
    assert rows_of(read_quarantine(spark, target)) == rows_of(reject_lines(parts))
