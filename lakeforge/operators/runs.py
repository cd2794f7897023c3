"""Runs of successive equal values per key, with busy keys split by time.

Rows of a key are cut into time slices, whose runs are found independently.
Only the first and last run of a slice can continue in a neighbouring one, so
only these meet in one task to be merged: a key that holds a large share of
all rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(value: str, window) -> Column:
    """Whether ``value`` differs from the row before; NULL equals NULL."""
    boxed = F.struct(value)
    return ~F.lag(boxed).over(window).eqNullSafe(boxed)


def equal_runs(rows: DataFrame, keys: list[str], slice_col: str, order: str, value: str) -> DataFrame:
    """``(*keys, value, first, last, next, n)`` for each longest run of rows with equal ``value``.

    ``order`` is unique within a key and rises with ``slice_col``.  ``first``
    and ``last`` are its values at the run's ends, ``next`` its value at the
    start of the key's next run (NULL for the last one), ``n`` the run's rows.
    """
    within = Window.partitionBy(*keys, slice_col)
    numbered = rows.select(*keys, slice_col, F.col(order).alias("at"), F.col(value).alias("value")).withColumn(
        "run", F.sum(_changed("value", within.orderBy("at")).cast("int")).over(within.orderBy("at")))
    runs = (numbered.groupBy(*keys, slice_col, "run")
            .agg(F.first("value").alias("value"), F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
            .withColumn("next", F.lead("first").over(within.orderBy("run"))))
    edge = (F.col("run") == 1) | F.col("next").isNull()

    per_key = Window.partitionBy(*keys)
    by_time = per_key.orderBy("first")
    # An edge run continues the one before only if that one ended its slice.
    joins = F.lag(F.col("next").isNull()).over(by_time) & ~_changed("value", by_time)
    merged = (runs.where(edge).withColumn("group", F.sum(F.when(joins, 0).otherwise(1)).over(by_time))
              .groupBy(*keys, "group")
              .agg(F.first("value").alias("value"), F.max_by("next", "first").alias("next"), F.min("first").alias("first"),
                   F.max("last").alias("last"), F.sum("n").alias("n"))
              .withColumn("next", F.coalesce("next", F.lead("first").over(per_key.orderBy("group")))))
    columns = [*keys, F.col("value").alias(value), "first", "last", "next", "n"]
    return runs.where(~edge).select(*columns).unionByName(merged.select(*columns))
