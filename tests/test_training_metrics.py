"""Training-data preparation and analytics requests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import training


def test_two_documents_fill_both_splits(spark):
    docs = spark.createDataFrame([(5, "a"), (9, "b")], "doc_id long, text string")
    assert {r.split for r in training.assign_split(docs).collect()} == {"train", "validation"}


def _canonical(objects):
    """Order-free, rounding-tolerant form of a list of result objects."""
    rounded = [{k: (round(v, 6) if isinstance(v, float) else v) for k, v in o.items()} for o in objects]
    return sorted(json.dumps(o, sort_keys=True, default=str) for o in rounded)


def test_one_short_batch_per_split_whatever_the_shuffle_width(spark):
    rows = spark.range(203).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 150, "train").when(
        F.col("id") < 197, "validation").alias("split"))
    found = []
    for width in (8, 200):
        spark.conf.set("spark.sql.shuffle.partitions", width)
        try:
            found.append({r.doc_id: r.batch_id for r in training.with_batches(rows).collect()})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1] and len(found[0]) == 203
    sizes = Counter(Counter(found[0].values()).values())
    assert sizes == {4: 37 + 11 + 1, 2: 2, 3: 1}
    splits = {}
    for doc_id, batch in found[0].items():
        splits.setdefault(batch, set()).add(0 if doc_id < 150 else 1 if doc_id < 197 else 2)
    assert all(len(s) == 1 for s in splits.values())


def test_supplied_splits_are_kept(spark):
    docs = spark.createDataFrame([(1, "test"), (2, "train"), (3, None)], "doc_id long, split string")
    assert sorted(map(tuple, training.assign_split(docs).collect())) == [(1, "test"), (2, "train"), (3, None)]
