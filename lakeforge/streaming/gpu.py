"""Streaming GPU capacity: each host's latest sample kept in the streaming state store.

The telemetry stream is aggregated per host with ``max(struct(ts,
sample_id, raw))``, a streaming aggregation whose state lives in the
checkpoint, so late, resent and out-of-order rows are handled by the
ordering itself: a late row wins only when its ``ts`` is newer, a resent row
changes nothing.  Each micro-batch writes the complete per-host table (one
row per host) to a folder named by batch id and records it in a commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import gpu
from lakeforge.session import CommitLog, stream_path

TELEMETRY_SCHEMA = "sample_id bigint, host string, ts timestamp, received_at timestamp, raw string"


class GpuCapacityStream:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out
        self.commits = CommitLog(spark, out)

    def _write(self, latest: DataFrame, batch_id: int) -> None:
        path = f"{self.out}/batch={batch_id}/latest"
        latest.select("host", "s.sample_id", "s.ts", "s.raw").write.mode("overwrite").parquet(path)
        self.commits.append(batch_id, {"latest": path})

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(TELEMETRY_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        latest = (reader.parquet(stream_path(source))
                  .groupBy("host").agg(F.max(F.struct("ts", "sample_id", "raw")).alias("s")))
        query = (latest.writeStream.outputMode("complete").foreachBatch(self._write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def report(self, need: int = gpu.NEED) -> DataFrame:
        """Current capacity per host from the latest committed batch."""
        path = self.commits.latest().get("latest")
        if path is None:
            return self.spark.createDataFrame([], "host string, sample_id bigint, ts timestamp, raw string").transform(
                lambda df: gpu.capacity(df, need))
        return gpu.capacity(self.spark.read.parquet(path), need)
