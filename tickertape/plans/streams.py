"""Streaming jobs over the price feed, each resumable from its checkpoint.

``base_dir`` is the folder the feed's Parquet files land in (files, or folders
of part files, named ``quotes*.parquet``); every run processes what has arrived since the last
run and stops. Outputs and checkpoints live under ``root``, by default the
session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.cleaning import clean_companies
from tickertape.operators.latest import merge_latest, read_latest
from tickertape.functions.numeric import pct_change
from tickertape.operators.trends import calendar_runs_of_changes, group_calendar_runs
from tickertape.operators.yearly import attach_names, finish_yearly
from tickertape.plans.cleaning import CLEAN_COMPANIES_SQL, VALID_QUOTES_SQL
from tickertape.plans.trends import CALENDAR_RUNS_CTES, GROUPS_OF_RUNS_SELECT
from tickertape.plans.yearly import ROLLUP_CTES, YEARLY_STATS_BODY
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, read_stored
from tickertape.sources.tables import QUOTE_COLUMNS, read_companies
from tickertape.streaming.silence import SILENCE_SCHEMA, report_silences
from tickertape.streaming.feed import (
    CLEAN_SCHEMA, append_new_rows, clean_stream, finish_state, quote_stream, run_until_caught_up, table_stream, upsert_by_key,
    yearly_state,
)

MICROS_PER_DAY = 86_400_000_000
FEED_GLOB = "quotes*.parquet"

# Columns of the stored results and states.
STATS_SCHEMA = ("ticker string, company_name string, year int, pct_change double, min_price double, "
                "max_price double, avg_volume double")
YEARLY_STATE_SCHEMA = ("ticker string, year int, first_close double, last_close double, "
                       "min_price double, max_price double, mean_volume double")
GROUPS_SCHEMA = "year1 int, year2 int, year3 int, pct_change bigint, companies array<string>"
LATE_SCHEMA = ("ticker string, date date, received_at timestamp, close double, period_start date, "
               "period_closed_at timestamp, days_late double")

# The rows the streaming cleaner keeps (every rule but the global outlier rule),
# and the cleaned companies, as named expressions ``cq`` and ``cc``.
_STREAM_CLEANED_CTES = f"""
cq AS (SELECT DISTINCT * FROM ({VALID_QUOTES_SQL}) v
       WHERE date BETWEEN DATE '1970-01-01' AND DATE '2018-12-31'),
cc AS ({CLEAN_COMPANIES_SQL})
"""

STREAM_CLEAN_QUOTES_SQL = f"WITH {_STREAM_CLEANED_CTES} SELECT * FROM cq"

STREAM_LATEST_QUOTES_SQL = f"""
WITH {_STREAM_CLEANED_CTES}
SELECT ticker, open, close, adj_close, low, high, volume, date, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC,
         volume DESC, open DESC, adj_close DESC, low DESC, high DESC) AS rn FROM cq) t
WHERE rn = 1
"""

STREAM_YEARLY_STATS_SQL = f"WITH {_STREAM_CLEANED_CTES}, {ROLLUP_CTES} {YEARLY_STATS_BODY}"

# Streamed rows that arrived after their month closed (month end plus 7 days).
STREAM_LATE_ROWS_SQL = f"""
WITH {_STREAM_CLEANED_CTES},
t AS (SELECT ticker, date, received_at, close,
             date_trunc('month', date)::DATE AS period_start,
             CAST((date_trunc('month', date) + INTERVAL 1 MONTH)::DATE + 7 AS TIMESTAMP)
                 AS period_closed_at
      FROM cq)
SELECT ticker, date, received_at, close, period_start, period_closed_at,
       (epoch_us(received_at) - epoch_us(period_closed_at)) / 86400000000.0 AS days_late
FROM t WHERE epoch_us(received_at) >= epoch_us(period_closed_at)
"""

# A row of a ticker's feed is followed by another within 30 days, unless the ticker falls silent.
STREAM_SILENT_TICKERS_SQL = """
WITH r AS (SELECT DISTINCT ticker, received_at AS r FROM quotes),
n AS (SELECT ticker, r, lead(r) OVER (PARTITION BY ticker ORDER BY r) AS following, max(r) OVER () AS feed_end FROM r)
SELECT ticker, r AS last_received_at, r + INTERVAL 30 DAY AS silent_at FROM n
WHERE coalesce(following, feed_end) > r + INTERVAL 30 DAY
"""

STREAM_TREND_GROUPS_SQL = (
    f"WITH {_STREAM_CLEANED_CTES}, {CALENDAR_RUNS_CTES} {GROUPS_OF_RUNS_SELECT}")


def _root(spark: SparkSession, base_dir: str, root: str | None) -> str:
    return root or job_dir(spark, base_dir)


def _clean_table(root: str) -> str:
    return f"{root}/stream_clean_quotes/table"


def stream_clean_quotes(spark: SparkSession, base_dir: str, root: str | None = None,
                        file_glob: str = FEED_GLOB) -> DataFrame:
    """Stream the feed through the cleaner into the cleaned table; return the table."""
    root = _root(spark, base_dir, root)
    table = _clean_table(root)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch.sparkSession, batch, table)

    rows = clean_stream(quote_stream(spark, base_dir, file_glob))
    run_until_caught_up(rows.writeStream.foreachBatch(append), f"{root}/stream_clean_quotes/checkpoint")
    return read_stored(spark, table, CLEAN_SCHEMA).select(*QUOTE_COLUMNS)


def _companies(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    return materialize(spark, clean_companies(read_companies(spark, base_dir)),
                       f"{out}/companies")


def stream_latest_quotes(spark: SparkSession, base_dir: str, root: str | None = None,
                         file_glob: str = FEED_GLOB) -> DataFrame:
    """Keep the current bar per ticker and day as cleaned rows stream in."""
    root = _root(spark, base_dir, root)
    stream_clean_quotes(spark, base_dir, root, file_glob)
    out = f"{root}/stream_latest_quotes"
    table = f"{out}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, table, granularity="month")

    run_until_caught_up(table_stream(spark, _clean_table(root)).writeStream.foreachBatch(merge),
                        f"{out}/checkpoint")
    return read_latest(spark, table)


def stream_yearly_stats(spark: SparkSession, base_dir: str, root: str | None = None,
                        file_glob: str = FEED_GLOB) -> DataFrame:
    """Maintain the yearly statistics; only the groups new rows touch are rewritten."""
    root = _root(spark, base_dir, root)
    stream_clean_quotes(spark, base_dir, root, file_glob)
    out = f"{root}/stream_yearly_stats"
    companies = _companies(spark, base_dir, out)
    table = f"{out}/table"

    def update(batch: DataFrame, batch_id: int) -> None:
        stats = finish_yearly(attach_names(finish_state(batch), companies))
        upsert_by_key(batch.sparkSession, stats, table, ["ticker", "year"])

    state = yearly_state(table_stream(spark, _clean_table(root)))
    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(update),
                        f"{out}/checkpoint")
    return read_stored(spark, table, STATS_SCHEMA).select(
        "ticker", "company_name", "year", "pct_change", "min_price", "max_price", "avg_volume")


def stream_trend_groups(spark: SparkSession, base_dir: str, root: str | None = None,
                        file_glob: str = FEED_GLOB) -> DataFrame:
    """Maintain the trend groups as yearly changes fill in and late rows restate them.

    The yearly state since 2000 is upserted per (ticker, year); after each
    batch the groups are recomputed from that table, which holds one row
    per ticker and year and so stays small next to the feed.
    """
    root = _root(spark, base_dir, root)
    stream_clean_quotes(spark, base_dir, root, file_glob)
    out = f"{root}/stream_trend_groups"
    companies = _companies(spark, base_dir, out)
    yearly_table = f"{out}/yearly"
    groups_table = f"{out}/groups"

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        upsert_by_key(session, finish_state(batch), yearly_table, ["ticker", "year"])
        yearly = read_stored(session, yearly_table, YEARLY_STATE_SCHEMA)
        changes = yearly.select("ticker", "year",
                                pct_change("first_close", "last_close").alias("change"))
        groups = group_calendar_runs(calendar_runs_of_changes(changes, companies))
        groups.write.mode("overwrite").parquet(groups_table)

    since_2000 = table_stream(spark, _clean_table(root)).where(
        F.col("date") >= F.lit("2000-01-01").cast("date"))
    run_until_caught_up(yearly_state(since_2000).writeStream.outputMode("update")
                        .foreachBatch(update), f"{out}/checkpoint")
    return read_stored(spark, groups_table, GROUPS_SCHEMA)


def _period_close(grace_days: int) -> tuple[Column, Column]:
    """(period_start, close instant in micros): a month closes ``grace_days`` after it ends."""
    period_start = F.trunc("date", "month")
    close_day = F.date_add(F.add_months(period_start, 1), grace_days)
    return period_start, F.unix_date(close_day).cast("bigint") * F.lit(MICROS_PER_DAY)


def days_late(grace_days: int) -> Column:
    """Days between a row's month closing and its arrival; negative when on time."""
    _, closed = _period_close(grace_days)
    return (F.unix_micros("received_at") - closed) / F.lit(float(MICROS_PER_DAY))


def late_rows(rows: DataFrame, grace_days: int = 7) -> DataFrame:
    """Tag rows with their month, the month's closing instant and their lateness."""
    period_start, closed = _period_close(grace_days)
    return rows.select("ticker", "date", "received_at", "close",
                       period_start.alias("period_start"),
                       F.timestamp_micros(closed).alias("period_closed_at"),
                       days_late(grace_days).alias("days_late"))


def live_monthly_state(stream: DataFrame, grace_days: int = 7) -> DataFrame:
    """Streaming monthly aggregates per ticker over the rows that arrive on time."""
    on_time = stream.where(days_late(grace_days) < 0)
    order = F.struct("date", "received_at", "close")
    return on_time.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("low").alias("min_price"),
        F.max("high").alias("max_price"), F.sum("volume").alias("volume"),
        F.min(order).alias("first_row"), F.max(order).alias("last_row"))


def stream_late_rows(spark: SparkSession, base_dir: str, root: str | None = None,
                     file_glob: str = FEED_GLOB, grace_days: int = 7) -> DataFrame:
    """Route cleaned rows arriving after their month closed to a correction table.

    Two streams read the cleaned table. One keeps the live monthly
    aggregates per ticker from the rows that arrive on time (a stateful
    aggregate whose updated months are upserted). The other sends late rows
    to the corrections table, each micro-batch into its own partition with
    overwrite, so a batch replayed after a stop replaces its earlier attempt.
    Returns the corrections.
    """
    root = _root(spark, base_dir, root)
    stream_clean_quotes(spark, base_dir, root, file_glob)
    out = f"{root}/stream_late_rows"

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = late_rows(batch.where(days_late(grace_days) >= 0), grace_days)
        (tagged.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out}/corrections"))

    def update_live(batch: DataFrame, batch_id: int) -> None:
        monthly = batch.select(
            "ticker", "month", F.year("month").alias("year"), "n_rows", "min_price", "max_price",
            "volume", F.col("first_row.close").alias("first_close"),
            F.col("last_row.close").alias("last_close"))
        upsert_by_key(batch.sparkSession, monthly, f"{out}/live_monthly", ["ticker", "month"])

    clean = table_stream(spark, _clean_table(root))
    run_until_caught_up(clean.writeStream.foreachBatch(route), f"{out}/checkpoint")
    run_until_caught_up(live_monthly_state(clean, grace_days).writeStream.outputMode("update")
                        .foreachBatch(update_live), f"{out}/live_checkpoint")
    return read_stored(spark, f"{out}/corrections", f"{LATE_SCHEMA}, batch_id bigint").drop("batch_id")


def stream_silent_tickers(spark: SparkSession, base_dir: str, root: str | None = None,
                          file_glob: str = FEED_GLOB, max_files_per_trigger: int = 1000) -> DataFrame:
    """Report tickers that stop sending rows, batch by batch; the raw feed streams in its order of arrival."""
    out = f"{_root(spark, base_dir, root)}/stream_silent_tickers"

    def report(batch: DataFrame, batch_id: int) -> None:
        report_silences(batch.sparkSession, batch.select("ticker", "received_at"), batch_id, out)

    feed = quote_stream(spark, base_dir, file_glob, max_files_per_trigger)
    run_until_caught_up(feed.writeStream.foreachBatch(report), f"{out}/checkpoint")
    return read_stored(spark, f"{out}/silences", SILENCE_SCHEMA).drop("batch_id")
