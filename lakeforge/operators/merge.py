"""Merging change records into stored snapshots by key.

Both merges are one ``groupBy(key)`` over the union of stored rows and
changes, using ``max_by`` with an ordering struct.  ``max_by`` and ``max``
combine partially before the shuffle, so a key that receives a large share
of all changes is reduced on the map side instead of landing whole on one
task.  Neither merge joins, so nothing is broadcast.

Ordering of candidates: the later ``LastModifiedDate`` (NULL lowest), then a
change over the stored row, then the later ``fetched_at``, the greater
``page_id`` and the later record position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIELDS = "struct<ts: timestamp, is_change: int, fetched_at: timestamp, page_id: bigint, record_idx: int>"


def _order(ts: Column, is_change: int, fetched_at: Column, page_id: Column, record_idx: Column) -> Column:
    return F.struct(ts.alias("ts"), F.lit(is_change).alias("is_change"), fetched_at.cast("timestamp").alias("fetched_at"),
                    page_id.cast("bigint").alias("page_id"), record_idx.cast("int").alias("record_idx"))


def stored_order(modified: str) -> Column:
    return _order(F.col(modified), 0, F.lit(None), F.lit(None), F.lit(None))


def change_order(modified: str) -> Column:
    return _order(F.col(modified), 1, F.col("fetched_at"), F.col("page_id"), F.col("record_idx"))


def upsert(target: DataFrame, updates: DataFrame, key: str, columns: list[str], modified: str = "LastModifiedDate") -> DataFrame:
    """Whole-row merge: per key the best candidate replaces every column.

    ``updates`` carries ``fetched_at``, ``page_id`` and ``record_idx`` besides
    ``columns``.  Keys only in the target are kept unchanged; new keys are
    inserted; nothing is deleted.
    """
    values = [c for c in columns if c != key]
    stored = target.select(key, F.struct(*values).alias("_row"), stored_order(modified).alias("_ord"))
    changes = updates.select(key, F.struct(*values).alias("_row"), change_order(modified).alias("_ord"))
    merged = stored.unionByName(changes).groupBy(key).agg(F.max_by("_row", "_ord").alias("_row"))
    return merged.select(key, *[F.col(f"_row.`{c}`").alias(c) for c in values])


def provenance_column(field: str) -> str:
    return f"_ord_{field}"


def with_stored_provenance(stored: DataFrame, key: str, fields: list[str], modified: str = "LastModifiedDate") -> DataFrame:
    """A stored snapshot in merge-state form: each field ordered by the row's modification time."""
    ordering = stored_order(modified)
    return stored.select(key, *fields, modified, *[ordering.alias(provenance_column(f)) for f in fields])


def changes_as_state(changes: DataFrame, key: str, fields: list[str], modified: str = "LastModifiedDate") -> DataFrame:
    """Change records in merge-state form: a field a change does not carry has no ordering."""
    ordering = change_order(modified)
    return changes.select(
        key, *[F.when(F.array_contains("carried", f), F.col(f)).alias(f) for f in fields], modified,
        *[F.when(F.array_contains("carried", f), ordering).alias(provenance_column(f)) for f in fields])


def merge_state(state: DataFrame, key: str, fields: list[str], modified: str = "LastModifiedDate") -> DataFrame:
    """Reduce merge-state rows to one per key, each field from its best candidate.

    The result is again merge-state, so merges can be applied batch by batch
    and in any order with the same outcome as one merge over everything.
    """
    aggs = [F.max(modified).alias(modified)]
    for f in fields:
        ordering = provenance_column(f)
        aggs.append(F.max_by(f, ordering).alias(f))
        aggs.append(F.max(ordering).alias(ordering))
    return state.groupBy(key).agg(*aggs).select(key, *fields, modified, *[provenance_column(f) for f in fields])


def sync_fields(stored: DataFrame, changes: DataFrame, key: str, fields: list[str],
                modified: str = "LastModifiedDate") -> DataFrame:
    """Field-by-field merge of ``changes`` into ``stored``, returning merge-state rows.

    ``changes`` carries ``carried`` (the fields each record's page selected),
    ``fetched_at``, ``page_id`` and ``record_idx``.  A field takes its value
    from the latest candidate carrying it, so a late or narrow change never
    erases a newer or unsent value.
    """
    state = with_stored_provenance(stored, key, fields, modified).unionByName(
        changes_as_state(changes, key, fields, modified))
    return merge_state(state, key, fields, modified)


def state_values(state: DataFrame, key: str, fields: list[str], modified: str = "LastModifiedDate") -> DataFrame:
    """Drop the provenance columns of merge-state rows."""
    return state.select(key, *fields, modified)
