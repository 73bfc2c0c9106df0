"""Exact percentiles per group, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a value range; at most that many distinct values are ranked in one task.
VALUE_RANGE = 1 << 16


def same_group(by: list[str], prefix: str) -> Column:
    """Whether the columns ``by`` equal those named with ``prefix``; nulls equal each other."""
    same = F.lit(True)
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"{prefix}{name}"))
    return same


def exact_percentiles(rows: DataFrame, by: list[str], value: str, percents: list[int],
                      width: int = VALUE_RANGE) -> DataFrame:
    """Per group, the smallest ``value`` that at least p percent of its values do not exceed, as ``p<percent>``.

    ``value`` is a whole number; nulls don't count, and a group of nulls gives no
    row. Equal values are counted first. Their counts per value range tell which
    range holds a percentile, and only the values of those ranges are ranked, so
    no group has to fit in one task.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("bigint").alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col("_value") / F.lit(width)))
    ranges = counted.groupBy(*by, "_range").agg(F.sum("_n").alias("_n"))
    order = Window.partitionBy(*by).orderBy("_range")
    ranges = ranges.select(
        *[F.col(name).alias(f"_of_{name}") for name in by], F.col("_range").alias("_of_range"), F.col("_n").alias("_held"),
        (F.sum("_n").over(order) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy(*by)).alias("_all"))
    wanted = ranges.withColumn("_percent", F.explode(F.array(*map(F.lit, percents)))).withColumn(
        "_rank", F.expr("div(_percent * _all + 99, 100)")).where("_rank > _before and _rank <= _before + _held")
    held = counted.join(wanted, same_group(by, "_of_") & (F.col("_range") == F.col("_of_range")))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_percent").orderBy("_value"))
    found = held.withColumn("_upto", upto).where("_upto >= _rank")
    return found.groupBy(*by).agg(*[F.min(F.when(F.col("_percent") == p, F.col("_value"))).alias(f"p{p}") for p in percents])
