"""Migration jobs and streaming jobs (batching, restart and replay)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import gpu, migration
from lakeforge.plans import migration as migration_plans
from lakeforge.session import run_dir
from lakeforge.sources import tables
from lakeforge.streaming.gpu import GpuCapacityStream
from tests.conftest import same_rows


def test_storage_inventory_matches_reference_sql(spark, sf001, duck001):
    got = migration_plans.storage_inventory(spark, sf001).collect()
    assert same_rows(got, duck001.execute(migration_plans.STORAGE_INVENTORY_SQL).fetchall())


def test_export_round_trip_and_file_sizes(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/crm_order.parquet")
    folder = str(tmp_path / "crm_order")
    tables.export_table(source, folder, max_bytes=20_000)
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) > 1 and all(os.path.getsize(os.path.join(folder, f)) <= 20_000 for f in files)
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
    back = tables.read_export(spark, folder)
    assert back.schema == source.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, source.collect()))


def test_reconcile_flags_mismatch_and_missing(spark, sf001):
    src = spark.read.parquet(f"{sf001}/crm_order.parquet")
    report = {r.table_name: r for r in migration.reconcile_counts({
        "same": (src, src), "lost": (src, src.where(~F.col("Id").endswith("0"))), "gone": (src, None)}).collect()}
    assert report["same"].matched and not report["lost"].matched
    assert report["gone"].target_rows is None and report["gone"].matched is False


def test_migrate_tables_reports_counts(spark, sf001):
    report = {r.table_name: r for r in migration_plans.migrate_tables(spark, sf001).collect()}
    assert set(report) == set(migration_plans.CRM_TABLES)
    for r in report.values():
        assert r.error is None and r.matched and r.source_rows == r.target_rows and r.files >= 1 and r.bytes > 0
    migrated = spark.table("crm.crm_order")
    assert "last_modified" in migrated.columns and "LastModifiedDate" not in migrated.columns


def test_cluster_by_colocates_values(spark, sf001):
    df = migration_plans.cluster_by(spark, sf001, partitions=5)
    placed = df.select("AccountId", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("AccountId").count().where("count > 1").count() == 0
    assert df.rdd.getNumPartitions() == 5 and df.count() == spark.read.parquet(f"{sf001}/crm_opportunity.parquet").count()


def _split_into_files(spark, source: str, folder: str, parts: int):
    spark.read.parquet(source).repartition(parts, "page_id").write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_gpu_stream_with_restart_equals_report(spark, sf001, tmp_path):
    staged = str(tmp_path / "telemetry")
    spark.read.parquet(f"{sf001}/gpu_telemetry.parquet").repartition(3).write.parquet(staged)
    out = run_dir(spark, "test-gpu-stream")
    stream = GpuCapacityStream(spark, out)
    stream.run(staged, f"{out}/checkpoint", max_files_per_trigger=1)
    streamed = stream.report()
    batch = gpu.gpu_capacity_report(spark.read.parquet(f"{sf001}/gpu_telemetry.parquet"))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_export_holds_its_limit_when_later_rows_are_wider(spark, tmp_path):
    source = spark.range(12_000, numPartitions=1).select("id", F.when(F.col("id") < 11_000, "x").otherwise(
        F.concat_ws("", *[F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(i))), 512) for i in range(8)])).alias("text"))
    folder = str(tmp_path / "wide")
    tables.export_table(source, folder, max_bytes=100_000)
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")]
    assert max(sizes) <= 100_000
    back = tables.read_export(spark, folder)
    assert back.count() == 12_000 and back.exceptAll(source).isEmpty()
    with pytest.raises(ValueError):
        tables.export_table(source.where("id > 11997"), folder, max_bytes=500)


def test_missing_catalog_is_an_error_without_a_fallback(spark):
    with pytest.raises(ValueError):
        tables.write_catalog_table(spark.range(1), "nowhere.crm.t")
