"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids come from a sample that is halved until lists are of similar size.
Every vector is posted to its nearest list, and to a few others if it lies
near their boundary.  Centroids are found by walking a graph of their
neighbours.  A query reads the lists whose centroids are not much farther than
its nearest, so queries inside a cluster read few lists and others many.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.session import materialize, run_dir, ship_package, table

#: The most vectors that centroids are fitted on, and the most centroids.
SAMPLE = 20_000
MOST_LISTS = 2048
LIST_VECTORS = 256
REPLICAS = 4
#: A vector is also posted to lists whose centroid is at most so much farther than its nearest.
BOUNDARY = 1.05
#: A query reads lists up to this distance ratio, at most this share of all, and lists with this many vectors at least.
RATIO = 1.22
MOST_SHARE = 0.5
LEAST_READ = 1000
GRAPH_LINKS = 24
BLOCK_VECTORS = 20_000


class Lists(NamedTuple):
    """Unit centroids, and for each the nearest others."""

    centroids: np.ndarray
    links: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, n_lists: int) -> Lists:
    """Halve the largest group of sampled unit vectors until there are ``n_lists`` groups."""
    rng = np.random.default_rng(0)
    groups = [np.arange(len(sample))]
    while len(groups) < n_lists:
        groups.sort(key=len)
        own = groups.pop()
        if len(own) < 2:
            groups.append(own)
            break
        ends = sample[rng.choice(own, 2, replace=False)]
        for _ in range(6):
            lean = sample[own] @ (ends[0] - ends[1])
            order = np.argsort(-lean, kind="stable")
            # Near the middle, so both halves keep at least a third.
            cut = min(max(int((lean > 0).sum()), len(own) // 3, 1), len(own) - max(len(own) // 3, 1))
            halves = own[order[:cut]], own[order[cut:]]
            ends = np.stack([sample[h].mean(axis=0) for h in halves])
        groups += halves
    means = np.stack([sample[g].mean(axis=0) for g in groups])
    centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, :GRAPH_LINKS + 1]
    # Long-range links keep distant clusters within reach.
    far = rng.integers(0, len(centroids), (len(centroids), 4))
    return Lists(centroids, np.concatenate((near, far), axis=1))


def walk(queries: np.ndarray, lists: Lists, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each query and their cosines, found along the graph."""
    n, width = len(lists.centroids), min(width, len(lists.centroids))
    score = np.full((len(queries), n), -np.inf)
    opened = np.zeros((len(queries), n), bool)
    starts = np.unique(np.linspace(0, n - 1, max(8, int(n ** 0.5))).astype(int))
    score[:, starts] = queries @ lists.centroids[starts].T
    active = np.arange(len(queries))
    while len(active):
        best = np.argpartition(-score[active], width - 1, axis=1)[:, :width]
        closed = ~np.take_along_axis(opened[active], best, axis=1) & np.isfinite(np.take_along_axis(score[active], best, axis=1))
        going = closed.any(axis=1)
        active, best, closed = active[going], best[going], closed[going]
        if not len(active):
            break
        here, column = np.nonzero(closed)
        rows, nodes = active[here], best[here, column]
        opened[rows, nodes] = True
        reached = np.unique(np.repeat(rows, lists.links.shape[1]) * n + lists.links[nodes].ravel())
        rows, nodes = reached // n, reached % n
        new = ~np.isfinite(score[rows, nodes])
        rows, nodes = rows[new], nodes[new]
        score[rows, nodes] = np.einsum("ij,ij->i", queries[rows], lists.centroids[nodes])
    order = np.argsort(-score, axis=1, kind="stable")[:, :width]
    return order, np.take_along_axis(score, order, axis=1)


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _post(batches: Iterator[pa.RecordBatch], lists: Lists, sizes: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows with the lists they belong to or, given the lists' sizes, the lists that a query reads."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            vectors = unit(_matrix(part.column("embedding")))
            width = REPLICAS if sizes is None else max(16, int(np.ceil(len(lists.centroids) * MOST_SHARE)))
            nearest, cosines = walk(vectors, lists, width)
            away = distances(cosines)
            keep = away <= away[:, :1] * (BOUNDARY if sizes is None else RATIO)
            keep[:, 0] = True
            if sizes is not None:
                held = np.cumsum(sizes[nearest], axis=1)
                keep |= held - sizes[nearest] < LEAST_READ * REPLICAS
            row, column = np.nonzero(keep)
            yield pa.record_batch({"list": nearest[row, column], "vec_id": part.column("vec_id").take(pa.array(row)),
                                   "embedding": part.column("embedding").take(pa.array(row))})


def _search(queries: pa.Table, posted: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest posted vectors of each query in one block, with all that tie."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and posted.num_rows:
        vectors, ids = _matrix(posted.column("embedding").combine_chunks()), posted.column("vec_id").to_numpy()
        lengths = np.linalg.norm(vectors, axis=1)
        for at in range(0, queries.num_rows, 256):
            some = queries.slice(at, 256)
            own, own_ids = _matrix(some.column("embedding").combine_chunks()), some.column("vec_id").to_numpy()
            cosine = own @ vectors.T / lengths / np.linalg.norm(own, axis=1)[:, None]
            cosine[own_ids[:, None] == ids[None, :]] = -2
            last = np.partition(cosine, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            row, column = np.nonzero((cosine >= last[:, None] - 1e-9) & (cosine > -1.5))
            # Sums in one order for all, so that equal vectors get equal scores.
            exact = (own[row] * vectors[column]).sum(axis=1) / np.sqrt((own[row] ** 2).sum(axis=1) * (vectors[column] ** 2).sum(axis=1))
            for name, values in (("query_id", own_ids[row]), ("vec_id", ids[column]), ("score", exact)):
                out[name].append(values)
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({name: np.concatenate([np.zeros(0, kinds[name]), *parts]) for name, parts in out.items()})


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that have a direction, in the dimension that most have."""
    whole = vectors.where("vec_id is not null and size(embedding) > 0").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return whole.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, without the query's own ``vec_id``.

    Both have ``vec_id`` and ``embedding`` (arrays of one dimension).  Null,
    zero and non-finite vectors take no part.  Of equal vectors only the
    ``k + 1`` smallest ids are listed, which holds every possible answer as
    ties go to the smaller id.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer than ``k`` rows if there are fewer vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    root = run_dir(spark, "neighbours")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = materialize(usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1), f"{root}/vectors")
    total = stored.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = stored.where("copy = 1").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    lists = fit_lists(unit(_matrix(sample.column(0).combine_chunks())), min(MOST_LISTS, max(1, total // LIST_VECTORS)))
    shared = spark.sparkContext.broadcast(lists)
    row = "list long, vec_id long, embedding array<float>"
    single = lambda df: df.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    posted = materialize(single(stored).mapInArrow(lambda b: _post(b, shared.value, None), row), f"{root}/lists")
    sizes = np.zeros(len(lists.centroids), np.int64)
    for r in posted.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    blocks = F.element_at(F.array(*(F.lit(int(-(-s // BLOCK_VECTORS)) or 1) for s in sizes)), (F.col("list") + 1).cast("int"))
    reads = single(usable(queries)).mapInArrow(lambda b: _post(b, shared.value, sizes), row) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    posted = posted.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    found = reads.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(
        lambda q, v: _search(q, v, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
