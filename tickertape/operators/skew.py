"""Joins of many rows with few, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.sources.sinks import staged


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], broadcast_rows: int = 500_000,
                salts: int = 64) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which holds one row per key.

    The lookup rows are stored and counted first. Up to ``broadcast_rows``
    of them are sent to every task, and ``rows`` stay where they are. Beyond
    that, each lookup row is repeated ``salts`` times, and the rows of a key
    are dealt over as many tasks.
    """
    lookup = staged(lookup, "lookup")
    if lookup.count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), keys)
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                               F.lit(salts - 1).cast("bigint"))))
    return dealt.join(repeated, [*keys, "_salt"]).drop("_salt")
