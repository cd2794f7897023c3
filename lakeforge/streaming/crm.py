"""Streaming CRM sync: landed change pages applied batch by batch to the stored tables.

The page stream is read with the file source and each micro-batch is merged
in ``foreachBatch``.  State is the synced tables in merge-state form (every
field keeps the ordering of the candidate it came from), so applying pages
batch by batch gives exactly the result of one merge over all pages, in any
batching and page order.

Each table's state is split into hash buckets of the key.  A batch rewrites
only the buckets its changes touch: it reads their previous state (or the
stored snapshot's rows of those buckets), merges, writes them under a folder
named by batch id, and then records the new bucket folders in a commit log.
A batch replayed after a stop rebuilds from the entries of earlier batches
and rewrites its own folders, so nothing is lost or applied twice, and the
cost of a batch follows the keys it changes rather than the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import merge
from lakeforge.plans.crm import recent_changes
from lakeforge.session import CommitLog, stream_path
from lakeforge.sources import crm

PAGE_SCHEMA = "page_id bigint, object_name string, fetched_at timestamp, query string, body string"
# Hash buckets per synced table; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 64


class CrmSyncStream:
    """Sync of the objects in ``stored`` from a page stream into bucketed merge-state tables under ``out``."""

    def __init__(self, spark: SparkSession, stored: dict[str, DataFrame], out: str, buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.stored = stored
        self.out = out
        self.buckets = buckets
        self.commits = CommitLog(spark, out)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(crm.KEY)), F.lit(self.buckets)).cast("int")

    def _stored_state(self, object_name: str) -> DataFrame:
        return merge.with_stored_provenance(self.stored[object_name], crm.KEY, crm.field_names(object_name))

    def _committed(self, object_name: str, before: int | None = None) -> dict[int, str]:
        prefix = f"{crm.OBJECT_TABLES[object_name]}/bucket="
        return {int(name[len(prefix):]): path for name, path in self.commits.latest(before).items()
                if name.startswith(prefix)}

    def _state(self, object_name: str, buckets: list[int] | None, committed: dict[int, str]) -> DataFrame:
        """Merge-state rows of the given buckets (all buckets when ``None``)."""
        chosen = sorted(committed) if buckets is None else [b for b in buckets if b in committed]
        stored = self._stored_state(object_name)
        if buckets is None:
            fresh = stored.where(~self._bucket().isin(chosen)) if chosen else stored
        else:
            fresh = stored.where(self._bucket().isin([b for b in buckets if b not in committed]))
        if not chosen:
            return fresh
        return self.spark.read.parquet(*[committed[b] for b in chosen]).select(*fresh.columns).unionByName(fresh)

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Merge one batch of pages; used as the ``foreachBatch`` function."""
        written, quarantined = {}, [crm.unknown_object_pages(pages)]
        pages = pages.persist()
        for object_name in self.stored:
            changes = recent_changes(pages, object_name)
            quarantined.append(changes.quarantine)
            fields = crm.field_names(object_name)
            incoming = merge.changes_as_state(changes.records, crm.KEY, fields).withColumn("_bucket", self._bucket())
            touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
            if not touched:
                continue
            previous = self._state(object_name, touched, self._committed(object_name, before=batch_id))
            state = merge.merge_state(previous.unionByName(incoming.drop("_bucket")), crm.KEY, fields)
            table = crm.OBJECT_TABLES[object_name]
            path = f"{self.out}/batch={batch_id}/{table}"
            state.withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(path)
            written.update({f"{table}/bucket={b}": f"{path}/bucket={b}" for b in touched})
        bad = quarantined[0]
        for q in quarantined[1:]:
            bad = bad.unionByName(q)
        bad_path = f"{self.out}/batch={batch_id}/quarantine"
        bad.write.mode("overwrite").parquet(bad_path)
        pages.unpersist()
        self.commits.append(batch_id, {**written, f"quarantine/{batch_id}": bad_path})

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None):
        """Process every page available now, then stop; a rerun resumes from ``checkpoint``."""
        reader = self.spark.readStream.schema(PAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(stream_path(source)).writeStream.foreachBatch(self.apply)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def table(self, object_name: str) -> DataFrame:
        """The current synced table of ``object_name``: committed buckets plus untouched stored rows."""
        state = self._state(object_name, None, self._committed(object_name))
        return merge.state_values(state, crm.KEY, crm.field_names(object_name))
