"""Company names that differ by misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.operators.master import tidy


def _part(name: Column, length: Column, number: int | Column, parts: int, shift: Column | None = None) -> Column:
    """The text of one of `parts` about equal parts of a name of that length, read `shift` characters later."""
    begin = F.floor(length * number / parts)
    start = begin + (shift if shift is not None else 0)
    size = F.floor(length * (F.lit(number) + 1) / parts) - begin
    return F.when((start >= 0) & (start + size <= F.length(name)),
                  F.substring(name, (start + 1).cast("int"), size.cast("int")))


def match_names(issuers: DataFrame, master: DataFrame, most: int = 2) -> DataFrame:
    """The nearest names in the merged master for each distinct issuer, up to `most` edits away.

    An edit inserts, deletes or replaces a character. Of two such names, one cut into `most` + 1 parts
    has a part that the other holds unchanged, at most `most` characters away from its place. Only names
    that share such a part are compared.
    """
    issuers = issuers.select(F.upper(tidy("issuer")).alias("issuer")).where("issuer is not null").distinct()
    names = master.select("ticker", F.explode(F.concat(F.array("name"), "other_names")).alias("name")).where(
        "name is not null").distinct()
    parts = most + 1
    distinct = names.select("name").distinct().withColumn("length", F.length("name"))
    keyed = distinct.select("name", "length", F.posexplode(F.array(*[
        _part(F.col("name"), F.col("length"), n, parts) for n in range(parts)])).alias("number", "part"))
    size = F.length("issuer")
    near = issuers.select("issuer", F.explode(F.sequence(F.greatest(size - most, F.lit(0)), size + most)).alias("length"),
                          ).withColumn("shift", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    probes = near.select("issuer", "length", F.posexplode(F.array(*[
        _part(F.col("issuer"), F.col("length"), n, parts, F.col("shift")) for n in range(parts)])).alias("number", "part"))
    pairs = probes.where("part is not null").distinct().join(keyed, ["length", "number", "part"]).select("issuer", "name").distinct()
    close = pairs.withColumn("distance", F.levenshtein("issuer", "name")).where(F.col("distance") <= most)
    least = close.groupBy("issuer").agg(F.min("distance").alias("distance"))
    return close.join(least, ["issuer", "distance"]).join(names, "name").select("issuer", "ticker", "name", "distance")
