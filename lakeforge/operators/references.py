"""Records that others refer to but that are not stored."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_records(stored: dict[str, DataFrame], references: Iterable[tuple[str, str, str]], key: str = "Id") -> DataFrame:
    """Every record that a reference names and its table lacks, with the number of records that refer to it.

    ``stored`` maps each object to its table.  A reference is ``(object,
    column, referred object)``.  The result has ``object_name``, ``key`` and a
    count for each referring object, named like it.  NULL and empty text refer
    to nothing.  Referring records are counted before the shuffle, so one that
    a large share of them names is no burden.
    """
    references = list(references)
    named = [stored[by].select(F.lit(to).alias("object_name"), F.col(column).alias(key), F.lit(by).alias("by"))
             for by, column, to in references]
    counted = reduce(DataFrame.unionByName, named).where(F.col(key) != "").groupBy("object_name", key).agg(
        *[F.count_if(F.col("by") == by).alias(by) for by in dict.fromkeys(by for by, _, _ in references)])
    known = [stored[to].select(F.lit(to).alias("object_name"), key) for to in dict.fromkeys(to for _, _, to in references)]
    return counted.join(reduce(DataFrame.unionByName, known), ["object_name", key], "left_anti")
