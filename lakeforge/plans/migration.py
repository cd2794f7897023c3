"""Warehouse-to-lakehouse migration jobs: export, reshape, load, validate, inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import compaction, migration, projections
from lakeforge.session import run_dir, table
from lakeforge.sources import tables

CRM_TABLES = ["crm_account", "crm_contact", "crm_opportunity", "crm_quote", "crm_order"]
# Renames applied while migrating; names a table lacks are skipped.
MIGRATION_RENAMES = {"LastModifiedDate": "last_modified", "Legacy_Code__c": "legacy_code"}
CATALOG_NAMESPACE = "lakehouse.crm"
# Where tables go, in the session catalog, when the session has no lakehouse catalog.
SESSION_NAMESPACE = "crm"
DISTRIBUTE_BY = "Id"
# Partitions of the hash distribution; the session's shuffle width when unset.
DISTRIBUTE_PARTITIONS = None


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the migration renames applied."""
    return projections.rename_columns(table(spark, tables_dir, "crm_order"), MIGRATION_RENAMES)


def cluster_by(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Opportunities hash-distributed by AccountId."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return projections.cluster_by(table(spark, tables_dir, "crm_opportunity"), "AccountId", n)


def export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unload crm_order into its own export folder and read the folder back."""
    folder = f"{run_dir(spark, 'exports')}/crm_order"
    tables.export_table(table(spark, tables_dir, "crm_order"), folder)
    return spark.read.parquet(folder)


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage crm_order as an export (data files plus a ``_SUCCESS`` marker) and scan it."""
    folder = f"{run_dir(spark, 'staging')}/crm_order"
    tables.export_table(table(spark, tables_dir, "crm_order"), folder)
    return tables.read_export(spark, folder)


def write_catalog_table(spark: SparkSession, tables_dir: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the catalog table lakehouse.crm.crm_quote and read it back."""
    name = tables.write_catalog_table(table(spark, tables_dir, "crm_quote"), f"{CATALOG_NAMESPACE}.crm_quote",
                                      partition_by=partition_by, location=run_dir(spark, "warehouse"),
                                      fallback=f"{SESSION_NAMESPACE}.crm_quote")
    return spark.table(name)


def storage_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per table folder of the lakehouse object listing."""
    return migration.storage_inventory(table(spark, tables_dir, "storage_objects"))


def plan_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small data files of every lakehouse folder, grouped into rewrites of at most 100 MB."""
    return compaction.plan_compaction(table(spark, tables_dir, "storage_objects"))


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


REPORT_SCHEMA = ("table_name string, source_rows bigint, target_rows bigint, matched boolean, "
                 "files bigint, bytes bigint, error string")


def migrate_one(spark: SparkSession, source: DataFrame, table_name: str, staging: str, warehouse: str) -> tuple:
    """Export, read back, rename, distribute and load one table; returns its report row."""
    folder = f"{staging}/{table_name}"
    tables.export_table(source, folder)
    staged = tables.read_export(spark, folder)
    shaped = projections.rename_columns(staged, MIGRATION_RENAMES)
    n = DISTRIBUTE_PARTITIONS or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distribute = DISTRIBUTE_BY if DISTRIBUTE_BY in shaped.columns else shaped.columns[0]
    shaped = projections.cluster_by(shaped, distribute, n)
    name = tables.write_catalog_table(shaped, f"{CATALOG_NAMESPACE}.{table_name}", location=warehouse,
                                      fallback=f"{SESSION_NAMESPACE}.{table_name}")
    source_rows = source.count()
    target_rows = spark.table(name).count()
    stats = migration.data_file_stats(spark, table_location(spark, name)).collect()[0]
    return (table_name, source_rows, target_rows, source_rows == target_rows, stats["files"], stats["bytes"], None)


def migrate_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Migrate each CRM table into the lakehouse catalog and report row counts and files.

    A table that fails is reported with its error and the others still run.
    The report is one small row per table; the data never passes through the driver.
    """
    staging, warehouse = run_dir(spark, "staging"), run_dir(spark, "warehouse")
    report = []
    for table_name in names or CRM_TABLES:
        try:
            report.append(migrate_one(spark, table(spark, tables_dir, table_name), table_name, staging, warehouse))
        except Exception as exc:
            report.append((table_name, None, None, False, None, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


STORAGE_INVENTORY_SQL = """
WITH o AS (SELECT bucket, object_key, max(size_bytes) AS size_bytes FROM storage_objects
           WHERE NOT ends_with(object_key, '/') GROUP BY bucket, object_key),
p AS (SELECT bucket, object_key, size_bytes,
             array_to_string(string_split(object_key, '/')[1:3], '/') AS table_prefix,
             ends_with(object_key, '.parquet')
               AND NOT starts_with(string_split(object_key, '/')[-1], '_')
               AND NOT starts_with(string_split(object_key, '/')[-1], '.')
               AND NOT list_contains(string_split(object_key, '/'), '_temporary') AS is_data
      FROM o)
SELECT bucket, table_prefix, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE is_data) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS data_bytes
FROM p GROUP BY bucket, table_prefix
"""

RENAME_COLUMNS_SQL = """
SELECT Id, OrderNumber, AccountId, OpportunityId, TotalAmount, Status, EffectiveDate,
       LastModifiedDate AS last_modified
FROM crm_order
"""

STORED_ORDER_SQL = """
SELECT Id, OrderNumber, AccountId, OpportunityId, TotalAmount, Status, EffectiveDate, LastModifiedDate FROM crm_order
"""

STORED_QUOTE_SQL = """
SELECT Id, QuoteNumber, OpportunityId, TotalPrice, Status, ExpirationDate, IsSyncing, LastModifiedDate FROM crm_quote
"""

STORED_OPPORTUNITY_SQL = """
SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate FROM crm_opportunity
"""
