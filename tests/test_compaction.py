"""Groups of small files to rewrite; the listings are made up or given."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.compaction import plan_compaction
from lakeforge.operators.migration import is_data_file
from lakeforge.plans import migration as jobs

SCHEMA = "listing_id long, bucket string, object_key string, size_bytes long, last_modified timestamp"
DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def check_groups(rows, limit):
    groups, folders = defaultdict(int), defaultdict(list)
    places = defaultdict(set)
    for r in rows:
        groups[r.group_id] += r.size_bytes
        places[r.group_id].add((r.bucket, r.object_key.rpartition("/")[0]))
    for group_id, size in groups.items():
        assert size <= limit and len(places[group_id]) == 1
        folders[places[group_id].pop()].append(size)
    assert all(sum(sorted(sizes)[:2]) > limit for sizes in folders.values() if len(sizes) > 1)


@pytest.mark.parametrize("share_files", [7, 1000])
def test_groups_are_full_and_stay_in_their_folder(spark, share_files):
    rows = [(n, f"b{n % 2}", f"t/{'hot' if n % 5 else n % 3}/{n}.parquet", n * 37 % 101, DAY) for n in range(400)]
    rows += [(1000, "b1", "t/hot/1.parquet", 99, DAY - dt.timedelta(days=1)), (1001, "b1", "t/hot/_SUCCESS", 0, DAY), (1002, "b1", "top.parquet", 0, DAY)]
    found = plan_compaction(spark.createDataFrame(rows, SCHEMA), 100, share_files).collect()
    assert sorted((r.bucket, r.object_key, r.size_bytes) for r in found) == sorted(r[1:4] for r in rows[:400] + rows[-1:] if r[3] < 100)
    check_groups(found, 100)


def test_all_small_files_of_a_listing(spark, sf001):
    found = jobs.plan_compaction(spark, sf001).collect()
    objects = spark.read.parquet(f"{sf001}/storage_objects.parquet").where(is_data_file(F.col("object_key")) & (F.col("size_bytes") < 100_000_000))
    assert len(found) == objects.select("bucket", "object_key").distinct().count() > 0
    check_groups(found, 100_000_000)
    assert plan_compaction(spark.createDataFrame([], SCHEMA)).count() == 0
