"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import materialize, run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a long``, ``b long``) with the smallest node it reaches.

    Returns ``node``, ``component``; nodes without an edge to another node are
    left out.  Each round points the neighbours of every node at the smallest
    one, first the larger neighbours, then the smaller, until the edges form
    stars.  Rounds are written to the shared folder, so a lost executor costs
    at most one round.
    """
    spark = edges.sparkSession
    root = run_dir(spark, "components")
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(stars, f"{root}/0")
    step = 0
    while not _are_stars(stars):
        step += 1
        ends = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (stars.select(F.col("b").alias("a"), F.col("a").alias("v")).join(lowest, "a")
                  .select(F.col("v").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                   .where("a <> b").distinct())
        stars = materialize(smaller, f"{root}/{step}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which itself has none."""
    ends = edges.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    node = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return node.where("down > 1 or (down > 0 and up > 0)").limit(1).count() == 0
