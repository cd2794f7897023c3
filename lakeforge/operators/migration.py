"""Warehouse-to-lakehouse migration checks: row counts and storage listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_rows(df: DataFrame | None, name: str, column: str) -> DataFrame:
    """One row ``(table_name, <column>)``: the counted rows of ``df`` (NULL when absent)."""
    if df is None:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([(name, None)], f"table_name string, {column} bigint")
    return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)


def reconcile_counts(pairs: dict[str, tuple[DataFrame, DataFrame | None]]) -> DataFrame:
    """Source and target row counts per table; ``matched`` when they are equal.

    A missing target (``None``) gives ``target_rows`` NULL and ``matched`` false.
    Each count is a global aggregate computed on the executors.
    """
    rows = None
    for name, (source, target) in pairs.items():
        pair = count_rows(source, name, "source_rows").join(count_rows(target, name, "target_rows"), "table_name")
        rows = pair if rows is None else rows.unionByName(pair)
    return rows.select("table_name", "source_rows", "target_rows",
                       F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)).alias("matched"))


def find_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between ``source`` and its copy: ``(key, source_rows, target_rows, changed_columns)``.

    One aggregation over both sides: per key the rows of each side and, per
    column, the least and greatest 64-bit hash of its values, which are equal
    just when all values are.  NULL equals only NULL, a column that one side
    lacks is NULL there, and the order of rows does not matter.  Hashes keep
    the shuffle narrow however wide the values are.
    """
    columns = sorted({*source.columns, *target.columns} - {key})
    # The second hash argument keeps NULL apart from every value's hash.
    mark = lambda name: F.xxhash64(F.col(f"`{name}`"), F.col(f"`{name}`").isNull())
    both = source.withColumn("_copy", F.lit(False)).unionByName(target.withColumn("_copy", F.lit(True)), allowMissingColumns=True)
    hashed = both.select(key, "_copy", *[mark(name).alias(f"h{i}") for i, name in enumerate(columns)])
    counted = hashed.groupBy(key).agg(
        F.count_if(~F.col("_copy")).alias("source_rows"), F.count_if("_copy").alias("target_rows"),
        *[(F.min(f"h{i}") != F.max(f"h{i}")).alias(f"c{i}") for i in range(len(columns))])
    changed = F.array_compact(F.array(*[F.when(F.col(f"c{i}"), F.lit(name)) for i, name in enumerate(columns)])) \
        if columns else F.array().cast("array<string>")
    on_both = (F.col("source_rows") > 0) & (F.col("target_rows") > 0)
    return (counted.select(key, "source_rows", "target_rows",
                           F.when(on_both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("source_rows") != F.col("target_rows")) | (F.size("changed_columns") > 0)))


def is_data_file(key) -> "F.Column":
    """Keys of Parquet data files: not markers, checksums, or leftovers of failed writes."""
    last = F.element_at(F.split(key, "/"), -1)
    return (key.endswith(".parquet") & ~last.startswith("_") & ~last.startswith(".")
            & ~F.array_contains(F.split(key, "/"), "_temporary"))


def storage_inventory(objects: DataFrame) -> DataFrame:
    """Files and bytes per ``(bucket, table_prefix)`` of an object listing.

    An object is a distinct ``(bucket, object_key)``; keys ending in ``/`` are
    folder markers.  ``table_prefix`` is the first three ``/`` segments.
    """
    distinct = (objects.where(~F.col("object_key").endswith("/"))
                .groupBy("bucket", "object_key").agg(F.max("size_bytes").alias("size_bytes")))
    segments = F.split(F.col("object_key"), "/")
    prefixed = distinct.withColumn("table_prefix", F.array_join(F.slice(segments, 1, 3), "/"))
    data = is_data_file(F.col("object_key"))
    return (prefixed.groupBy("bucket", "table_prefix")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                 F.count(F.when(data, 1)).alias("data_files"),
                 F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"))
            .select("bucket", "table_prefix", "files", F.col("bytes").cast("bigint"), "data_files", "data_bytes"))


def data_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Number and total size of the Parquet data files under ``folder``.

    Lists file metadata only: the ``content`` column is never read.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(folder).select("path", "length"))
    return listing.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
