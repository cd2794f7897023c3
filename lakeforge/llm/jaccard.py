"""Exact Jaccard join of documents on word shingles, split by set size.

Two documents link when the overlap of their shingle sets reaches a share of
their union.  Equal sets form one class first.  Between different sets:

* *Light* sets (few shingles) enumerate their subsets of every size a partner
  must share.  Sets that meet in a subset are linked by arithmetic alone.
* *Heavy* sets scan inverted lists.  A set may lack only a few of a partner's
  shingles, so it is listed under that many plus one of its rarest ones.  The
  lists give families of possible partners, whose overlaps are then counted in
  blocks of bounded size.

The boundary between the two is where enumerating stops being cheaper than
listing, for the sizes found in the data.  Links are returned as stars that
connect what the full list of pairs would connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from lakeforge.llm.components import connected_components
from lakeforge.llm.words import SHINGLE_BITS, mix, segment_sums, shingle_sets
from lakeforge.session import materialize, run_dir, ship_package, table

LARGEST_LIGHT = 40
BLOCK_SETS = 3072
STRIP_SETS = 256
#: A list is long if it holds more than one in this many sets of a block.
LONG_LISTS = 16
HUB_SETS = 32
FILTER_SLOTS = 1 << 18
LISTING_COST = 4
LIST_ROUNDS = 3


def lacking(n, percent: int):
    """How many of its ``n`` shingles a set may have that a linked set lacks."""
    return n - (percent * n + 99) // 100


def subset_count(n: int, percent: int) -> int:
    return sum(comb(n, k) for k in range(lacking(n, percent) + 1))


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size to join by subsets, given how many sets have each size.

    A light set costs its subsets; a heavy one costs its shingles times
    LISTING_COST (they are counted, matched and verified).  Sets just below
    the boundary can link with larger ones and pay for both.
    """
    def cost(limit: int) -> int:
        light = sum(c * subset_count(n, percent) for n, c in sizes.items() if n <= limit)
        return light + sum(c * n * LISTING_COST for n, c in sizes.items() if 100 * n >= percent * (limit + 1))

    return min(range(LARGEST_LIGHT + 1), key=lambda limit: (cost(limit), limit))


def _set_rows(batches: Iterator[pa.RecordBatch], n_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size, fingerprint, a sample of its shingles and, for light or thin sets, all of them.

    The sample is the same part of the shingle universe for every set.  A set
    whose sample is too small to be sure of a shingle in common is thin.  Short
    shingles coincide more often in unrelated texts, so more of them are sampled.
    """
    universe = np.uint64((1 << SHINGLE_BITS) * min(100, (100 - percent) * (25 if n_words < 4 else 16) // 10) // 100)
    for batch in batches:
        for sets in shingle_sets(batch.column("text"), n_words):
            n = np.diff(sets.offsets)
            total = segment_sums(mix(sets.values + np.uint64(1)), sets.offsets)
            set_id = mix(total + n.astype(np.uint64)).view(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            inside = sets.values < universe
            sampled = np.bincount(row[inside], minlength=len(n))
            whole = (sampled <= lacking(n, percent)) | (n <= LARGEST_LIGHT)
            offsets = lambda counts: np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            listed = lambda keep, counts: pa.ListArray.from_arrays(offsets(counts), sets.values[keep].view(np.int64))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(sets.first_row, len(n)).cast(pa.int64()),
                "n_shingles": pa.array(n.astype(np.int64)), "set_id": pa.array(set_id),
                "sample": listed(inside, sampled),
                "whole": listed(whole[row], np.where(whole, n, 0))})


def _subsets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of every subset that a linked set could share with a light set."""
    for batch in batches:
        ids, sizes, keys, shared = [], [], [], []
        for set_id, values in zip(batch.column("set_id").to_pylist(), batch.column("whole"), strict=True):
            marks = mix(values.values.to_numpy().view(np.uint64) + np.uint64(1))
            n, total = len(marks), marks.sum(dtype=np.uint64)
            for k in range(lacking(n, percent) + 1):
                drop = np.array(list(combinations(range(n), k)), dtype=np.int64).reshape(comb(n, k), k)
                keys.append(mix(total - marks[drop].sum(axis=1, dtype=np.uint64) + np.uint64(n - k)).view(np.int64))
                ids.append(np.full(len(drop), set_id))
                sizes.append(np.full(len(drop), n))
                shared.append(np.full(len(drop), n - k))
        if ids:
            yield pa.record_batch({"set_id": np.concatenate(ids), "n": np.concatenate(sizes).astype(np.int64),
                                   "subset": np.concatenate(keys), "shared": np.concatenate(shared).astype(np.int64)})


def light_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that are both light: each subset's holders against its smallest holder.

    If two holders of a subset are linked by it, so is each of them with the
    smallest holder, as that has no more other shingles than either.
    """
    rows = sets.select("set_id", "whole").mapInArrow(
        lambda b: _subsets(b, percent), "set_id long, n long, subset long, shared long")
    centre = rows.groupBy("subset", "shared").agg(F.min(F.struct("n", "set_id")).alias("c"), F.count("*").alias("holders"))
    return (rows.join(centre.where("holders > 1"), ["subset", "shared"])
            .where(f"set_id <> c.set_id and 100 * shared >= {percent} * (n + c.n - shared)")
            .select(F.col("set_id").alias("a"), F.col("c.set_id").alias("b")))


def heavy_families(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of sets among which any link between heavy sets must lie: ``set_id``, ``family``.

    Shingles are ordered by how many sets hold them.  Linked sets share the
    rarest shingle they have in common within the first ``lacking + 1`` of
    either, so frequent lines and passages open no list unless a set has
    little else.
    """
    allowed = F.expr(f"n_shingles - (({percent} * n_shingles + 99) div 100)")
    thin = F.size("sample") <= allowed
    namespaces = F.array(
        F.struct(F.lit(0).alias("space"), F.col("sample").alias("shingles")),
        F.struct(F.lit(1).alias("space"), F.when(thin, F.col("whole")).alias("shingles")))
    listed = sets.select("set_id", allowed.alias("allowed"), F.explode(namespaces).alias("s"))
    # A list may open for as many of a set's shared shingles as ``spare`` and their number add up to.
    postings = listed.select("set_id", (F.col("allowed") + 1 - F.size("s.shingles")).alias("spare"),
                             F.explode("s.shingles").alias("shingle"), F.col("s.space").alias("space")) \
        .withColumn("shingle", F.col("shingle") + F.col("space") * F.lit(1 << SHINGLE_BITS)).drop("space")
    root = run_dir(sets.sparkSession, "lists")
    for step in range(LIST_ROUNDS):
        # A set with too many shingles of its own has no partner; without it, others may have none either.
        frequent = postings.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
        # Plain rows are shuffled, as lists that are begun before the shuffle take more room.
        held = (postings.join(frequent, "shingle").repartition("set_id")
                .groupBy("set_id", "spare", F.expr(f"shingle >> {SHINGLE_BITS}").alias("space"))
                .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
                .withColumn("open", F.expr("spare + size(s)")).where("open > 0"))
        held = materialize(held.select("set_id", "spare", "open", F.col("s.shingle").alias("shingles")), f"{root}/{step}")
        postings = held.select("set_id", "spare", F.explode("shingles").alias("shingle"))
    shared = held.select("set_id", F.explode(F.expr("slice(shingles, 1, int(open))")).alias("shingle"))
    centre = shared.groupBy("shingle").agg(F.min("set_id").alias("b"))
    edges = shared.join(centre, "shingle").select(F.col("set_id").alias("a"), "b")
    found = connected_components(edges)
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct()) \
        .select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def count_links(block: pa.Table, percent: int) -> pa.Table:
    """Stars over the linked sets of one block, from overlaps counted along inverted lists.

    Short lists are walked pair by pair; long ones are multiplied as matrices.
    """
    ids = block.column("set_id").to_numpy()
    values = block.column("shingles").combine_chunks()
    ids, first = np.unique(ids, return_index=True)
    values = values.take(pa.array(first))
    n = np.diff(values.offsets.to_numpy())
    holder = np.repeat(np.arange(len(ids), dtype=np.int32), n)
    order = np.argsort(flat := values.flatten().to_numpy(), kind="stable")
    flat, holder = flat[order], holder[order]
    del order, values
    starts = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1]))) if len(flat) else np.zeros(0, np.int64)
    del flat
    lengths = np.diff(np.append(starts, len(holder)))
    behind = np.repeat(starts + lengths, lengths) - np.arange(len(holder)) - 1
    long = lengths * LONG_LISTS > len(ids)
    overlap = np.zeros((len(ids), len(ids)), dtype=np.float32)
    cells, step = overlap.reshape(-1), 1
    at = np.flatnonzero(np.repeat(~long, lengths) & (behind > 0))
    while len(at):
        one, other = holder[at].astype(np.int64), holder[at + step].astype(np.int64)
        np.add.at(cells, one * len(ids) + other, np.float32(1))
        np.add.at(cells, other * len(ids) + one, np.float32(1))
        at = at[behind[at] > step]
        step += 1
    holder = holder[np.repeat(long, lengths)]
    lists = np.repeat(np.arange(long.sum()), lengths[long])
    width = 1024
    for low in range(0, int(long.sum()), width):
        part = slice(*np.searchsorted(lists, [low, low + width]))
        held = np.zeros((len(ids), width), dtype=np.float32)
        held[holder[part], lists[part] - low] = 1
        for row in range(0, len(ids), STRIP_SETS):
            overlap[row:row + STRIP_SETS] += held[row:row + STRIP_SETS] @ held.T
    strips = [slice(at, at + STRIP_SETS) for at in range(0, len(ids), STRIP_SETS)]
    # Strips keep the comparison of sizes, in wider numbers than the overlaps, small.
    linked = [100 * overlap[own] >= percent * (n[own, None] + n[None, :] - overlap[own]) for own in strips]
    del overlap, cells
    label = np.arange(len(ids))
    while True:
        lower = np.concatenate([np.where(links, label[None, :], len(ids)).min(axis=1) for links in linked]) if strips else label
        lower = np.minimum(lower, label)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    moved = label != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[label[moved]]})


def _member_sets(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """The rows with their texts replaced by ``shingles``."""
    for batch in batches:
        for sets in shingle_sets(batch.column("text"), n_words):
            rows = batch.drop_columns(["text"]).slice(sets.first_row, len(sets.offsets) - 1)
            yield rows.append_column("shingles", pa.ListArray.from_arrays(sets.offsets.astype(np.int32), sets.values.view(np.int64)))


def _texts_of(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``documents`` joined to ``members`` by ``doc_id``, shuffling few texts that have no member.

    A broadcast bitmap of FILTER_SLOTS longs drops most other texts before the
    join.  Its size is fixed; with very many members it only drops fewer.
    """
    mark = F.xxhash64("doc_id")
    slot, bit = F.pmod(mark, F.lit(FILTER_SLOTS)), F.expr("shiftleft(1L, int(xxhash64(doc_id) >> 32 & 63))")
    filled = members.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    near = documents.select("doc_id", "text", slot.alias("slot")).join(F.broadcast(filled), "slot") \
        .where(bit.bitwiseAND(F.col("bits")) != 0)
    return near.select("doc_id", "text").join(members, "doc_id")


def heavy_links(documents: DataFrame, sets: DataFrame, families: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links within families, as stars.

    A family is cut into blocks of about BLOCK_SETS sets, each joined by the
    same few hub sets, which settles tight families in linear work.  Only sets
    left outside their family's largest component then meet every block.
    """
    spark = documents.sparkSession
    root = run_dir(spark, "overlaps")
    sizes = families.groupBy("family").agg(F.count("*").alias("members")).withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK_SETS))
    members = materialize(families.join(sizes, "family").join(sets.select("set_id", "doc_id"), "set_id"),
                          f"{root}/members")

    def held(some: DataFrame) -> DataFrame:
        texts = _texts_of(documents, some)
        columns = StructType([field for field in texts.schema if field.name != "text"]).add("shingles", ArrayType(LongType()))
        return texts.mapInArrow(lambda b: _member_sets(b, n_words), columns)

    place = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    hub = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("members")) < HUB_SETS
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    link = lambda t: count_links(t, percent)
    blocks = held(members).select("family", "set_id", "shingles", F.explode(
        F.when(hub & (F.col("blocks") > 1), every_block).otherwise(F.array(place))).alias("block"))
    first = materialize(blocks.groupBy("family", "block").applyInArrow(link, "a long, b long"), f"{root}/first")

    large = members.where("blocks > 1")
    if large.limit(1).count() == 0:
        return first
    parts = connected_components(first).withColumnRenamed("node", "set_id")
    large = large.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    largest = (large.groupBy("family", "component").count().groupBy("family")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    large = large.join(largest, "family").withColumn("outside", F.expr("component <> largest"))
    spans = large.where("outside").groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("spans"))
    large = materialize(large.join(spans, "family"), f"{root}/large")
    every = held(large.select("doc_id", "family", "set_id", "blocks", "spans", "outside"))
    span = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("spans"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("spans") - 1), lambda s: F.struct(s.alias("span"), place.alias("block")))
    own = F.transform(every_block, lambda b: F.struct(span.alias("span"), b.alias("block")))
    rest = every.select("family", "set_id", "shingles",
                        F.explode(F.when(F.col("outside"), F.concat(cells, own)).otherwise(cells)).alias("cell")) \
        .groupBy("family", "cell").applyInArrow(link, "a long, b long")
    return first.unionByName(rest)


def jaccard_components(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Takes ``doc_id`` and ``text``; returns one row per document: ``doc_id``,
    ``n_shingles`` (distinct shingles) and ``component_id``, the smallest
    ``doc_id`` reachable by links.  Null and blank texts have no shingles and
    link with nothing.  A row without ``doc_id`` has its shingles counted but
    takes no part in links.  Repeated rows are returned as often as given.
    """
    spark = documents.sparkSession
    ship_package(spark)
    root = run_dir(spark, "jaccard")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Shingles are found twice rather than stored, as they take more room than the texts.
    hashed = documents.mapInArrow(
        lambda b: _set_rows(b, n_words, percent),
        "doc_id long, n_shingles long, set_id long, sample array<long>, whole array<long>")
    rows = materialize(hashed.select("doc_id", "n_shingles", "set_id"), f"{root}/rows")
    linkable = "doc_id is not null and n_shingles > 0"
    full = rows.where(linkable)
    smallest = -(-percent // (100 - percent)) if percent < 100 else 1
    sets = hashed.where(linkable).where(F.col("n_shingles") >= smallest).groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "sample", "whole"), "doc_id").alias("s")).select("set_id", "s.*")
    sets = materialize(sets, f"{root}/distinct")
    counts = sets.where(F.col("n_shingles") <= LARGEST_LIGHT * 2).groupBy("n_shingles").count().collect()
    limit = light_boundary({r["n_shingles"]: r["count"] for r in counts}, percent)
    light = light_links(sets.where(F.col("n_shingles") <= limit), percent)
    heavy = sets.where(100 * F.col("n_shingles") >= percent * (limit + 1))
    links = light.unionByName(heavy_links(documents, heavy, heavy_families(heavy, percent), n_words, percent))
    parts = connected_components(links)

    grouped = full.select("doc_id", "set_id").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = grouped.select("set_id", "component").distinct().join(lowest, "component").select("set_id", "component_id")
    return rows.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by three-word shingles at a similarity of 0.9."""
    return jaccard_components(table(spark, tables_dir, "documents"), n_words=3, percent=90)
