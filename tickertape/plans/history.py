"""Jobs on price histories: the one that analysts use, and a second vendor's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import adjustments, comovement, patterns
from tickertape.operators.cleaning import basic_valid_quotes, close_stats
from tickertape.operators.deliveries import parse_lines, usable_bars
from tickertape.operators.history import bars_as_of, gather_bars, price_history
from tickertape.operators.master import merge_companies
from tickertape.operators.names import match_names
from tickertape.plans.cleaning import CLEAN_QUOTES_SQL, CLOSE_MOMENTS_SQL, VALID_QUOTES_SQL
from tickertape.plans.common import cleaned_quotes, full_master
from tickertape.plans.deliveries import CLASSIFIED_LINES_CTES, DELIVERED_BARS_SQL, PARSE_QUOTE_LINES_SQL
from tickertape.plans.market import MERGE_COMPANIES_SQL
from tickertape.session import job_dir
from tickertape.sources.sinks import materialize, staged, write_table
from tickertape.sources.tables import read_quote_lines, read_quotes, read_table
from tickertape.streaming.feed import clean_stream

SPLIT_ADJUSTMENTS_SQL = """
WITH h AS (SELECT DISTINCT symbol, date, adj_close / close AS ratio FROM vendor_history
           WHERE close > 0 AND isfinite(close) AND adj_close > 0 AND isfinite(adj_close)),
p AS (SELECT *, lag(ratio) OVER w AS b, lead(ratio) OVER w AS a FROM h WINDOW w AS (PARTITION BY symbol ORDER BY date)),
k AS (SELECT symbol, date, ratio, lag(ratio) OVER (PARTITION BY symbol ORDER BY date) AS b FROM p
      WHERE NOT coalesce(abs(ratio / b - 1) > 0.002 AND abs(a / ratio - 1) > 0.002 AND abs(a / b - 1) <= 0.002, false)),
s AS (SELECT symbol, date, b / ratio AS factor FROM k WHERE abs(ratio / b - 1) > 0.002)
SELECT symbol, date, factor, product(factor) OVER (PARTITION BY symbol ORDER BY date DESC) AS cumulative_factor FROM s
"""

QUOTES_AS_OF_SQL = f"""
WITH r AS (SELECT file_name, line_no, ticker, (date + 1)::TIMESTAMP AS as_of FROM ({PARSE_QUOTE_LINES_SQL})),
b AS (SELECT * FROM ({VALID_QUOTES_SQL}) WHERE date BETWEEN DATE '1970-01-01' AND DATE '2018-12-31')
SELECT r.*, b.date AS bar_date, b.close, b.volume, b.received_at
FROM r LEFT JOIN b ON b.ticker = r.ticker AND epoch_us(b.received_at) <= epoch_us(r.as_of)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY b.date DESC NULLS LAST, b.received_at DESC, b.close DESC,
                           b.volume DESC, b.open DESC, b.adj_close DESC, b.low DESC, b.high DESC) = 1
"""

PRICE_HISTORY_RUN_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), {CLASSIFIED_LINES_CTES}, s AS ({CLOSE_MOMENTS_SQL}), mc AS ({MERGE_COMPANIES_SQL}),
a AS (SELECT ticker, date, open, close, adj_close, low, high, volume, 'feed' AS source, received_at, NULL AS file_name, NULL AS line_no FROM cq
      UNION ALL SELECT ticker, date, open, close, adj_close, low, high, volume, 'file', NULL, file_name, line_no FROM ({DELIVERED_BARS_SQL})),
t AS (SELECT * REPLACE (upper(regexp_replace(ticker, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS ticker) FROM a
      WHERE low <= high AND close BETWEEN low AND high AND open BETWEEN low AND high),
b AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source, received_at DESC, file_name DESC, line_no DESC,
      close DESC, volume DESC, open DESC, adj_close DESC, low DESC, high DESC) = 1)
SELECT b.ticker, date, open, close, adj_close, low, high, volume, source, name AS company_name, exchange, sector
FROM b LEFT JOIN mc ON mc.ticker = b.ticker
"""


def price_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed and deliveries as one history, written as a table; impossible bars go to a quarantine table."""
    stats = close_stats(basic_valid_quotes(read_quotes(spark, base_dir)))
    delivered = usable_bars(parse_lines(read_quote_lines(spark, base_dir)), stats)
    bars = staged(gather_bars(cleaned_quotes(spark, base_dir), delivered), "bars")
    out = job_dir(spark, base_dir, "price_history_run")
    write_table(bars.where("violation is not null").select(
        "*", "rank.received_at", "rank.file_name", "rank.line_no").drop("rank"), f"{out}/quarantine")
    return materialize(spark, price_history(bars, merge_companies(full_master(spark, base_dir))), f"{out}/history")


def quotes_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the feed had for the ticker of each delivered line at the end of the line's day."""
    midnight = F.date_add("date", 1).cast("timestamp")
    requests = parse_lines(read_quote_lines(spark, base_dir)).select("file_name", "line_no", "ticker", midnight.alias("as_of"))
    return bars_as_of(requests, clean_stream(read_quotes(spark, base_dir)))


def _vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vendor_history")


def split_adjustments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The splits and dividends that the vendor's adjusted closes reveal."""
    return adjustments.split_adjustments(_vendor(spark, base_dir))


def company_name_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor's issuers under the names and tickers of the company master."""
    return match_names(_vendor(spark, base_dir), merge_companies(full_master(spark, base_dir)))


def co_moving_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of the vendor's stocks that moved together in a year."""
    return comovement.co_moving(adjustments.daily_changes(_vendor(spark, base_dir)))


def price_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calm and stormy periods of the vendor's stocks."""
    return patterns.price_regimes(adjustments.daily_changes(_vendor(spark, base_dir)))


def rising_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of the vendor's stocks that keep jumping up on the same days."""
    return comovement.rising_together(adjustments.with_previous(_vendor(spark, base_dir)))


def recurring_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every stretch of 60 bars of the vendor's stocks, the most similar earlier one."""
    return patterns.recurring_shapes(adjustments.usable_prices(_vendor(spark, base_dir), "adj_close"))
