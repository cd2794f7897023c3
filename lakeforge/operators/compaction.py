"""Which small data files of a lakehouse to rewrite together."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.migration import is_data_file
from lakeforge.session import materialize, run_dir, ship_package

#: Rewritten files are at most this large, like exported ones.
LARGEST_FILE = 100_000_000
#: About so many files of a folder are grouped by one task.
SHARE_FILES = 100_000


def best_fit(rows: pd.DataFrame, limit: int) -> pd.DataFrame:
    """``rows`` of ``name`` and ``size`` with ``lead``, the first name of the group each is put in.

    Each row, largest first, joins the group whose room it fills best; only one
    that fits nowhere opens a group, so no two groups fit together.
    """
    rows = rows.sort_values(["size", "name"], ascending=[False, True])
    rooms, leads = [], []
    for name, size in zip(rows["name"], rows["size"], strict=True):
        at = bisect_left(rooms, (size, ""))
        room, lead = rooms.pop(at) if at < len(rooms) else (limit, name)
        insort(rooms, (room - size, lead))
        leads.append(lead)
    return rows.assign(lead=leads)


def plan_compaction(objects: DataFrame, limit: int = LARGEST_FILE, share_files: int = SHARE_FILES) -> DataFrame:
    """Data files below ``limit`` bytes with ``group_id``, the same for those to be rewritten as one.

    A group lies in one folder and holds at most ``limit`` bytes; no two groups
    of a folder fit together.  Of an object's repeated entries the latest
    counts.  A folder with very many files is grouped in shares first; the
    groups of all its shares, at least half full but for one a share, are then
    grouped once more.
    """
    spark = objects.sparkSession
    ship_package(spark)
    latest = objects.groupBy("bucket", F.col("object_key").alias("name")).agg(
        F.max_by("size_bytes", F.struct("last_modified", "listing_id")).alias("size"))
    small = latest.where(is_data_file(F.col("name")) & (F.col("size") < limit)).withColumn("folder", F.regexp_extract("name", "(?s)^(.*/)?", 0))
    folder = ["bucket", "folder"]
    shares = small.groupBy(*folder).agg(F.ceil(F.count("*") / share_files).alias("shares"))
    dealt = small.join(shares, folder).select(*folder, "name", "size", F.pmod(F.xxhash64("name"), F.col("shares")).alias("share"))

    schema = "bucket string, folder string, name string, size long, lead string"
    group = lambda rows: best_fit(rows, limit)[["bucket", "folder", "name", "size", "lead"]]
    files = materialize(dealt.groupBy(*folder, "share").applyInPandas(group, schema), f"{run_dir(spark, 'compaction')}/files")
    groups = files.groupBy(*folder, F.col("lead").alias("name")).agg(F.sum("size").alias("size")).groupBy(*folder).applyInPandas(group, schema)
    joined = files.join(groups.select("bucket", F.col("name").alias("lead"), F.col("lead").alias("first")), ["bucket", "lead"])
    return joined.select("bucket", F.col("name").alias("object_key"), F.col("size").alias("size_bytes"), F.concat_ws("/", "bucket", "first").alias("group_id"))
