"""Stored tables: path-addressed snapshots, staged exports and catalog tables.

The storage format is a parameter (Parquet by default); a cluster with a
table-format connector passes ``fmt='delta'`` or ``fmt='iceberg'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import delete_file

# Upper bound on the size of one exported file.
MAX_FILE_BYTES = 100 * 1024 * 1024


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}"


def write_snapshot(df: DataFrame, base_path: str, object_name: str, key: str = "Id", fmt: str = "parquet") -> str:
    """Replace the table at ``base_path/object_name`` with ``df``.

    A NULL key fails the job before anything is written.
    """
    if not df.where(F.col(key).isNull()).isEmpty():
        raise ValueError(f"{object_name}: NULL {key} in snapshot; nothing written")
    path = table_path(base_path, object_name)
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def read_table(spark: SparkSession, base_path: str, name: str, view: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Open a stored table and register it as a temporary view (named ``view`` or ``name``).

    A name with no stored table raises an error rather than giving an empty result.
    """
    df = spark.read.format(fmt).load(table_path(base_path, name))
    df.createOrReplaceTempView(view or name)
    return df


def estimate_rows_per_file(df: DataFrame, max_bytes: int = MAX_FILE_BYTES, sample_rows: int = 10_000,
                           safety: float = 0.5) -> int:
    """A first guess of the rows that fit a file of ``max_bytes``, from the JSON width of some rows."""
    sample = df.limit(sample_rows).select(F.length(F.to_json(F.struct("*"))).alias("w"))
    width = sample.agg(F.max("w")).first()[0] or 1
    return max(1, int(max_bytes * safety / width))


def oversized_files(spark: SparkSession, folder: str, max_bytes: int) -> dict[str, int]:
    """Sizes of the data files in ``folder`` above ``max_bytes``, by path; file contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return {r.path: r.length for r in files.select("path", "length").where(F.col("length") > max_bytes).collect()}


def export_table(df: DataFrame, folder: str, max_bytes: int = MAX_FILE_BYTES) -> str:
    """Unload ``df`` into its own folder as Parquet files of at most ``max_bytes``.

    The folder is overwritten.  Column names and types are kept.  Files that
    turn out too large are written again in smaller parts and then removed.
    A failed write raises, and so does a single row above the limit, so a
    broken export never passes silently.
    """
    spark = df.sparkSession
    rows_per_file = estimate_rows_per_file(df, max_bytes)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(folder)
    while large := oversized_files(spark, folder, max_bytes):
        if rows_per_file == 1:
            raise ValueError(f"{folder}: a single row takes more than {max_bytes} bytes")
        rows_per_file = max(1, rows_per_file * max_bytes // (2 * max(large.values())))
        spark.read.schema(df.schema).parquet(*large).write.mode("append") \
            .option("maxRecordsPerFile", rows_per_file).parquet(folder)
        for path in large:
            delete_file(spark, path)
    return folder


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Scan one table's staged Parquet export with the schema the files carry.

    Files whose names start with ``_`` or ``.`` (markers, checksums) are not data.
    """
    return spark.read.parquet(folder)


def write_catalog_table(df: DataFrame, name: str, partition_by: str | list[str] | None = None,
                        fmt: str = "parquet", location: str | None = None, fallback: str | None = None) -> str:
    """Overwrite catalog table ``name`` with ``df``, optionally partitioned; returns the name written.

    A ``catalog.namespace.table`` whose catalog the session does not have is
    an error, unless ``fallback`` names the table to write in that case.
    ``location`` places the namespace's data when the session catalog has to
    create it.
    """
    spark = df.sparkSession
    parts = name.split(".")
    if len(parts) == 3 and parts[0] != "spark_catalog" and not spark.conf.get(f"spark.sql.catalog.{parts[0]}", None):
        if not fallback:
            raise ValueError(f"{name}: the session has no catalog {parts[0]!r}")
        name, parts = fallback, fallback.split(".")
    if len(parts) == 2:
        where = f" LOCATION '{location.rstrip('/')}/{parts[0]}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{parts[0]}`{where}")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.saveAsTable(name)
    return name
