"""Column selection, time filters, renames and distribution of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FIELDS = ("Id", "Name")


def select_fields(df: DataFrame, fields: list[str] | tuple[str, ...] = DEFAULT_FIELDS) -> DataFrame:
    """Exactly ``fields``, in that order; a field the table lacks is an error."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"unknown fields {missing}; table has {df.columns}")
    return df.select(*[F.col(f"`{f}`") for f in fields])


def cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    """The instant ``days`` days before ``as_of``."""
    return as_of - dt.timedelta(days=days)


def modified_since(df: DataFrame, as_of: dt.datetime, days: int, column: str = "LastModifiedDate") -> DataFrame:
    """Rows modified strictly after ``as_of - days``; NULL times are excluded.

    ``as_of`` is an argument rather than the clock, so reruns agree.  The
    comparison is against a literal, so it reaches the Parquet scan as a
    pushed filter.
    """
    return df.where(F.col(column) > F.lit(cutoff(as_of, days)))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``mapping``; names the table lacks are skipped, order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def cluster_by(df: DataFrame, column: str, partitions: int) -> DataFrame:
    """Hash-distribute rows so all rows sharing ``column`` (NULL included) share a partition.

    This is a plain hash repartition: a value holding a large share of the
    rows lands wholly in one partition, which is what the layout asks for.
    """
    return df.repartition(partitions, F.col(column))
