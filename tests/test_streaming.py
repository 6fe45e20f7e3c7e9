"""Streaming jobs over a feed that lands in several files, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import bar, duck, quotes, rows_of, same_rows
from tickertape.operators.cleaning import (
    clean_companies, complete_row, in_date_range, positive,
)
from tickertape.operators.latest import latest_by_date, latest_per_day, merge_latest, read_latest
from tickertape.operators.trends import trend_groups
from tickertape.operators.yearly import yearly_stats
from tickertape.plans import streams
from tickertape.sources import sinks
from tickertape.sources.tables import QUOTE_COLUMNS, read_companies, read_quotes
from tickertape.streaming.feed import quote_stream, rows_not_stored, run_until_caught_up, table_stream, upsert_by_key

GLOB = "part-*.parquet"


def land_in_batches(spark, scratch, n_batches=3):
    """Split the smallest feed by arrival into batches, yielding after each lands."""
    source = os.path.join(data_root(), "sf0.001")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    pq.write_table(pq.read_table(os.path.join(source, "companies.parquet")),
                   os.path.join(feed, "companies.parquet"))
    raw = read_quotes(spark, source)
    first, last = raw.agg(F.min("received_at"), F.max("received_at")).first()
    step = (last - first) / n_batches
    ranked = raw.withColumn("_b", F.least(
        F.floor((F.unix_micros("received_at") - int(first.timestamp() * 1e6))
                / (step.total_seconds() * 1e6)) + 1, F.lit(n_batches)))
    for b in range(1, n_batches + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(feed)
        yield feed, raw


def expected_stream_clean(raw):
    return raw.where(complete_row() & positive("close") & positive("volume")
                     & in_date_range("date")).select(*QUOTE_COLUMNS).distinct()


def test_streams_after_restarts_equal_batch_results(spark, scratch):
    root = os.path.join(scratch, "out")
    for feed, raw in land_in_batches(spark, scratch):
        streams.stream_clean_quotes(spark, feed, root, GLOB)
        streams.stream_latest_quotes(spark, feed, root, GLOB)
    clean = streams.stream_clean_quotes(spark, feed, root, GLOB)
    expected_clean = expected_stream_clean(raw)
    assert rows_of(clean) == rows_of(expected_clean)
    latest = streams.stream_latest_quotes(spark, feed, root, GLOB)
    assert rows_of(latest) == rows_of(latest_per_day(expected_clean))
    companies = clean_companies(read_companies(spark, feed))
    yearly = streams.stream_yearly_stats(spark, feed, root, GLOB)
    assert rows_of(yearly) == rows_of(yearly_stats(expected_clean, companies))
    groups = streams.stream_trend_groups(spark, feed, root, GLOB)
    assert rows_of(groups) == rows_of(trend_groups(expected_clean, companies))
    late = streams.stream_late_rows(spark, feed, root, GLOB)
    tagged = streams.late_rows(expected_clean)
    assert rows_of(late) == rows_of(tagged.where(F.col("days_late") >= 0))
    live = spark.read.parquet(os.path.join(root, "stream_late_rows", "live_monthly"))
    on_time = expected_clean.where(streams.days_late(7) < 0)
    assert live.agg(F.sum("n_rows")).first()[0] == on_time.count()
    assert live.count() == on_time.select("ticker", F.trunc("date", "month")).distinct().count()


def test_yearly_stream_updates_old_years_across_batches(spark, scratch):
    root = os.path.join(scratch, "out")
    seen = []
    for feed, raw in land_in_batches(spark, scratch, n_batches=4):
        seen.append(streams.stream_yearly_stats(spark, feed, root, GLOB).count())
    companies = clean_companies(read_companies(spark, feed))
    final = streams.stream_yearly_stats(spark, feed, root, GLOB)
    assert rows_of(final) == rows_of(yearly_stats(expected_stream_clean(raw), companies))
    assert seen == sorted(seen)


def test_silences_are_told_once_across_restarts(spark, scratch):
    root, told = os.path.join(scratch, "out"), []
    for feed, raw in land_in_batches(spark, scratch, n_batches=5):
        told.append(streams.stream_silent_tickers(spark, feed, root, GLOB).count())
    again = streams.stream_silent_tickers(spark, feed, root, GLOB).collect()
    want = duck(os.path.join(data_root(), "sf0.001")).sql(streams.STREAM_SILENT_TICKERS_SQL).fetchall()
    assert same_rows(again, want)
    assert 0 < told[1] < told[-1] == len(want)


def test_files_with_old_timestamps_are_read(spark, scratch):
    """Restored files may be dated long before those that have been read."""
    for name, days, ticker in (("quotes-1.parquet", 0, "AAA"), ("quotes-2.parquet", 900, "BBB")):
        part = os.path.join(scratch, "part", name)
        quotes(spark, [bar(ticker, 1, "2001-01-02")]).coalesce(1).write.parquet(part)
        source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.makedirs(os.path.join(scratch, "feed"), exist_ok=True)
        target = shutil.copy(os.path.join(part, source), os.path.join(scratch, "feed", name))
        os.utime(target, (time.time() - days * 86_400,) * 2)
        found = streams.stream_latest_quotes(spark, os.path.join(scratch, "feed"), os.path.join(scratch, "out"))
    assert {r.ticker for r in found.collect()} == {"AAA", "BBB"}


@pytest.mark.parametrize("deleted", [True, False])
def test_a_merge_that_stopped_is_finished(spark, scratch, monkeypatch, deleted):
    """A stop comes right after Spark has deleted the partition that it replaces, or before."""
    table, keyed = os.path.join(scratch, "latest"), os.path.join(scratch, "keyed")
    old, new = quotes(spark, [bar("OLD", 1, "2001-01-02")]), quotes(spark, [bar("NEW", 2, "2001-01-03")])
    merge_latest(spark, old, table)
    upsert_by_key(spark, old.withColumn("year", F.year("date")), keyed, ["ticker"])

    def stop(spark, staging, path, *args):
        if deleted:
            shutil.rmtree(next(os.path.join(path, f) for f in os.listdir(path) if "=" in f))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_apply", stop)
        with pytest.raises(RuntimeError):
            merge_latest(spark, new, table)
        with pytest.raises(RuntimeError):
            upsert_by_key(spark, new.withColumn("year", F.year("date")), keyed, ["ticker"])
    merge_latest(spark, new, table)
    upsert_by_key(spark, new.withColumn("year", F.year("date")), keyed, ["ticker"])
    assert {r.ticker for r in read_latest(spark, table).collect()} == {"OLD", "NEW"}
    assert {r.ticker for r in spark.read.parquet(keyed).collect()} == {"OLD", "NEW"}


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_new_rows_are_found_in_one_shuffle(spark):
    at = dt.datetime(2001, 1, 2, 22)
    stored = bar("AAA", 1, "2001-01-02", at)
    restated, other = bar("AAA", 2, "2001-01-02", at), bar("BBB", 1, "2001-01-02", at)
    fresh = rows_not_stored(quotes(spark, [stored, restated, restated, other]), quotes(spark, [stored]))
    assert shuffles(fresh) == 1
    assert rows_of(fresh) == rows_of(quotes(spark, [restated, other]))


@pytest.mark.parametrize("stream", [table_stream, lambda spark, path: quote_stream(spark, path, "*/part*.parquet")])
def test_a_backlog_of_many_files_is_one_batch(spark, scratch, stream):
    """Every further batch would rewrite the periods that late rows touch."""
    year = os.path.join(scratch, "table", "received_year=2001")
    quotes(spark, [bar("AAA", 1, "2001-01-02")]).coalesce(1).write.parquet(year)
    first = next(os.path.join(year, f) for f in os.listdir(year) if f.startswith("part"))
    for i in range(1000):
        shutil.copy(first, os.path.join(year, f"part-{i}.parquet"))
    counts = []
    rows = stream(spark, os.path.join(scratch, "table"))
    run_until_caught_up(rows.writeStream.foreachBatch(lambda batch, _: counts.append(batch.count())),
                        os.path.join(scratch, "checkpoint"))
    assert counts == [1001]


def test_current_bars_are_dealt_out_once(spark):
    rows = quotes(spark, [bar("AAA", c, f"2001-0{m}-02") for m in (1, 2, 3) for c in (1, 3, 2)] + [bar("BBB", 5, None)])
    current = latest_by_date(rows)
    assert shuffles(current) == 1 and "max_by" not in current._jdf.queryExecution().executedPlan().toString()
    assert {(r.ticker, str(r.date), r.close) for r in current.collect()} == {
        ("AAA", "2001-01-02", 2.0), ("AAA", "2001-02-02", 2.0), ("AAA", "2001-03-02", 2.0), ("BBB", "None", 5.0)}
