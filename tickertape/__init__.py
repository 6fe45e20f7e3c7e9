"""tickertape: Spark-native analytics for daily market data.

The package cleans a raw price feed and a company master, computes yearly
statistics per ticker, finds groups of companies whose yearly change stays
flat for several years, resizes tables for scaling runs, and writes reports.
Every operator is a DataFrame-in, DataFrame-out transformation built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
