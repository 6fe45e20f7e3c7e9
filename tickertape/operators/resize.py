"""Resizing tables for scaling runs: a first-half prefix and a noisy double.

A prefix by position needs a global order, but numbering rows with an
unpartitioned window would pull every row into one task, and sorting the
whole table is more work than needed. Instead rows are cut into ordered
blocks whose key is monotone in the order (a delivery file, an hour of
arrival). Block sizes are counted, the block that holds the cut is found, and
only that block is put in order. Both steps use a range-partitioned
distributed sort and one total per sorted partition, so neither the table of
blocks nor a very large block lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.sources.sinks import staged
from tickertape.sources.tables import PRICE_COLUMNS, QUOTE_COLUMNS

_MASK53 = (1 << 53) - 1


def take_prefix(df: DataFrame, block: Column, order: list[str | Column], n_keep: int) -> DataFrame:
    """The first ``n_keep`` rows of ``df`` in ``order``.

    ``block`` must be non-decreasing along ``order``: every row of a smaller
    block comes before every row of a greater one. A plain filter keeps the
    blocks before the one that holds the cut, and only that block is sorted.
    """
    sizes = df.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("n"))
    part, left = _cut(sizes, ["block"], "n", n_keep)
    if left == 0:
        return df.limit(0)
    along = Window.partitionBy("_part").orderBy("block")
    at = (part.withColumn("_upto", F.sum("n").over(along)).where(F.col("_upto") >= left)
          .orderBy("block").first())
    if at is None:
        return df
    cut, left = F.lit(at.block), left - (at._upto - at.n)
    rows, left = _cut(df.where(block == cut), order, None, left)
    last = rows.where((F.col("_before")) | (F.col("_place") < left)).select(*df.columns)
    return df.where(block < cut).unionByName(last)


def _cut(df: DataFrame, order: list[str | Column], weight: str | None, wanted: int) -> tuple[DataFrame, int]:
    """Sort ``df`` over all tasks and find the sorted partition in which a running total ends.

    The total adds up ``weight``, or counts rows, until it reaches ``wanted``.
    Returns that partition's rows and how much of it is still needed. When
    counting rows, the partitions before it come along, marked ``_before``.
    The sorted rows are stored, so all that read them see the same
    partitions; only one total per partition reaches the driver.
    """
    # The id holds the partition's number above 33 bits that hold the row's place in it.
    placed = staged(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "placed")
    placed = placed.select("*", F.shiftrightunsigned("_id", 33).alias("_part"),
                           F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    totals = placed.groupBy("_part").agg(F.sum(weight or F.lit(1)).alias("total")).collect()
    part = -1
    for part, total in sorted(totals):
        if wanted <= total:
            break
        wanted -= total
    kept = F.col("_part") == part if weight else F.col("_part") <= part
    return placed.where(kept).withColumn("_before", F.col("_part") < part), wanted


def halve_lines(lines: DataFrame) -> DataFrame:
    """The first half of the data lines (all but line 1 of each file) in file order."""
    data = lines.where(F.col("line_no") != 1).select("file_name", "line_no", "line")
    return take_prefix(data, F.col("file_name"), ["file_name", "line_no"], data.count() // 2)


HALVE_ORDER = ["received_at", "ticker", "date", "open", "close", "adj_close", "low", "high", "volume"]


def halve_quotes(clean_quotes: DataFrame) -> DataFrame:
    """The first half of cleaned rows in arrival order, ties broken by every column."""
    rows = clean_quotes.select(*QUOTE_COLUMNS)
    return take_prefix(rows, F.date_trunc("hour", "received_at"), HALVE_ORDER, rows.count() // 2)


def unit_noise(seed: int, row: list[str], copy: Column, column_no: int) -> Column:
    """A factor in [0, 1) drawn from a hash of the seed, the row, the copy and the column.

    The draw depends only on the values, never on partitioning or task
    order, so the same seed and input always give the same output.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row], copy, F.lit(column_no))
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53)))


def double_with_noise(rows: DataFrame, seed: int = 42,
                      numeric: tuple[str, ...] = (*PRICE_COLUMNS, "volume")) -> DataFrame:
    """Every row twice; each numeric value times its own uniform factor in [0, 1).

    Rows are assumed distinct (as cleaned rows are), so the row's values
    identify it for the draw. Integral columns become doubles.
    """
    cols = rows.columns
    copies = rows.select(*cols, F.explode(F.array(F.lit(1), F.lit(2))).alias("_copy"))
    out = []
    for c in cols:
        if c in numeric:
            factor = unit_noise(seed, cols, F.col("_copy"), numeric.index(c))
            out.append((F.col(c).cast("double") * factor).alias(c))
        else:
            out.append(F.col(c))
    return copies.select(*out)


def double_rows(rows: DataFrame) -> DataFrame:
    """Every row exactly twice, unchanged."""
    return rows.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("_copy")).drop("_copy")
