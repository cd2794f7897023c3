"""Cloud inventory jobs over landed listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import inventory
from lakeforge.session import run_dir, table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "inventory_pages")


def flatten_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_instances(_pages(spark, tables_dir))


def flatten_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_databases(_pages(spark, tables_dir))


def flatten_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_buckets(_pages(spark, tables_dir))


def flatten_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_functions(_pages(spark, tables_dir))


def flatten_container_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_container_clusters(_pages(spark, tables_dir))


def flatten_kubernetes_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_kubernetes_clusters(_pages(spark, tables_dir))


def flatten_kv_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_kv_tables(_pages(spark, tables_dir))


def flatten_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.flatten_alarms(_pages(spark, tables_dir))


def union_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All services' resources in one shape, plus one error row per failed or unreadable page."""
    return inventory.union_resources(_pages(spark, tables_dir))


def service_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct resource ids per service, account and region."""
    return inventory.service_inventory(inventory.resource_rows(_pages(spark, tables_dir)))


def write_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inventory as one JSON document per service and account, also written as JSON lines."""
    docs = inventory.inventory_json(inventory.resource_rows(_pages(spark, tables_dir)))
    folder = f"{run_dir(spark, 'inventory_json')}/inventory"
    docs.write.mode("overwrite").json(folder)
    return spark.read.schema("service string, account_id string, json string").json(folder)


def discover_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources of every account, region and service; errors and the JSON inventory are written beside."""
    pages = _pages(spark, tables_dir)
    out = run_dir(spark, "discovery")
    resources = inventory.resource_rows(pages).select(*inventory.RESOURCE_COLUMNS)
    resources.write.mode("overwrite").parquet(f"{out}/resources")
    stored = spark.read.parquet(f"{out}/resources")
    inventory.error_rows(pages).write.mode("overwrite").parquet(f"{out}/errors")
    inventory.inventory_json(stored).write.mode("overwrite").json(f"{out}/inventory")
    return stored


def _latest_sql(service: str, shape: str, array: str, columns: dict[str, str], unnamed: bool = True) -> str:
    cols = ", ".join(f"e.{src} AS {dst}" for dst, src in columns.items())
    key = next(iter(columns))
    return f"""
WITH p AS (SELECT page_id, account_id, region, fetched_at, json_transform(body, '{shape}') AS j
           FROM inventory_pages WHERE service = '{service}' AND error IS NULL AND json_valid(body)),
x AS (SELECT page_id, account_id, region, fetched_at, unnest(j.{array}) AS e,
             generate_subscripts(j.{array}, 1) AS pos FROM p),
y AS (SELECT account_id, region, {cols}, e IS NOT NULL AS whole, fetched_at, page_id, pos FROM x)
SELECT account_id, region, {", ".join(columns)} FROM y WHERE {'whole' if unnamed else f'{key} IS NOT NULL'}
QUALIFY {key} IS NULL OR row_number() OVER (PARTITION BY account_id, region, {key} ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
"""


def _names_sql(service: str, array: str, column: str) -> str:
    return f"""
SELECT DISTINCT account_id, region, n AS {column} FROM (
  SELECT account_id, region, unnest(json_transform(body, '{{"{array}": ["VARCHAR"]}}').{array}) AS n
  FROM inventory_pages WHERE service = '{service}' AND error IS NULL AND json_valid(body)) WHERE n IS NOT NULL
"""


# Reference SQL (DuckDB) for the flattened listings.
FLATTEN_DATABASES_SQL = _latest_sql(
    "rds", '{"DBInstances": [{"DBInstanceIdentifier": "VARCHAR", "Engine": "VARCHAR", "DBInstanceStatus": "VARCHAR"}]}',
    "DBInstances", {"db_instance_id": "DBInstanceIdentifier", "engine": "Engine", "status": "DBInstanceStatus"})
FLATTEN_FUNCTIONS_SQL = _latest_sql(
    "lambda", '{"Functions": [{"FunctionName": "VARCHAR", "Runtime": "VARCHAR"}]}',
    "Functions", {"function_name": "FunctionName", "runtime": "Runtime"}, unnamed=False)
FLATTEN_ALARMS_SQL = _latest_sql(
    "cloudwatch", '{"MetricAlarms": [{"AlarmName": "VARCHAR", "StateValue": "VARCHAR"}]}',
    "MetricAlarms", {"alarm_name": "AlarmName", "state": "StateValue"})
FLATTEN_CONTAINER_CLUSTERS_SQL = _names_sql("ecs", "clusterArns", "cluster_arn")
FLATTEN_KUBERNETES_CLUSTERS_SQL = _names_sql("eks", "clusters", "cluster_name")
FLATTEN_KV_TABLES_SQL = _names_sql("dynamodb", "TableNames", "table_name")

FLATTEN_BUCKETS_SQL = """
SELECT DISTINCT account_id, b.Name AS bucket_name FROM (
  SELECT account_id, unnest(json_transform(body, '{"Buckets": [{"Name": "VARCHAR"}]}').Buckets) AS b
  FROM inventory_pages WHERE service = 's3' AND error IS NULL AND json_valid(body)) WHERE b.Name IS NOT NULL
"""

FLATTEN_INSTANCES_SQL = """
WITH p AS (SELECT page_id, account_id, region, fetched_at,
                  json_transform(body, '{"Reservations": [{"Instances": [{"InstanceId": "VARCHAR",
                      "InstanceType": "VARCHAR", "State": {"Name": "VARCHAR"}}]}]}') AS j
           FROM inventory_pages WHERE service = 'ec2' AND error IS NULL AND json_valid(body)),
r AS (SELECT page_id, account_id, region, fetched_at, unnest(j.Reservations) AS r,
             generate_subscripts(j.Reservations, 1) AS r_pos FROM p),
i AS (SELECT page_id, account_id, region, fetched_at, r_pos, unnest(r.Instances) AS i,
             generate_subscripts(r.Instances, 1) AS i_pos FROM r)
SELECT account_id, region, i.InstanceId AS instance_id, i.InstanceType AS type, i.State.Name AS state
FROM i WHERE i IS NOT NULL
QUALIFY i.InstanceId IS NULL OR row_number() OVER (PARTITION BY account_id, region, i.InstanceId
                           ORDER BY fetched_at DESC, page_id DESC, r_pos DESC, i_pos DESC) = 1
"""

RESOURCE_ROWS_SQL = f"""
SELECT 'ec2' AS service, account_id, region, instance_id AS resource_id, type AS detail, state FROM ({FLATTEN_INSTANCES_SQL})
UNION ALL SELECT 'rds', account_id, region, db_instance_id, engine, status FROM ({FLATTEN_DATABASES_SQL})
UNION ALL SELECT 's3', account_id, NULL, bucket_name, NULL, NULL FROM ({FLATTEN_BUCKETS_SQL})
UNION ALL SELECT 'lambda', account_id, region, function_name, runtime, NULL FROM ({FLATTEN_FUNCTIONS_SQL})
UNION ALL SELECT 'ecs', account_id, region, cluster_arn, NULL, NULL FROM ({FLATTEN_CONTAINER_CLUSTERS_SQL})
UNION ALL SELECT 'eks', account_id, region, cluster_name, NULL, NULL FROM ({FLATTEN_KUBERNETES_CLUSTERS_SQL})
UNION ALL SELECT 'dynamodb', account_id, region, table_name, NULL, NULL FROM ({FLATTEN_KV_TABLES_SQL})
UNION ALL SELECT 'cloudwatch', account_id, region, alarm_name, NULL, state FROM ({FLATTEN_ALARMS_SQL})
"""

UNION_RESOURCES_SQL = f"""
SELECT service, account_id, region, resource_id, detail, state, CAST(NULL AS BIGINT) AS page_id,
       CAST(NULL AS VARCHAR) AS error
FROM ({RESOURCE_ROWS_SQL})
UNION ALL
SELECT service, account_id, region, NULL, NULL, NULL, page_id, coalesce(error, 'body is not valid JSON')
FROM inventory_pages WHERE error IS NOT NULL OR body IS NULL OR NOT json_valid(body)
"""

SERVICE_INVENTORY_SQL = f"""
SELECT service, account_id, region, count(DISTINCT resource_id) AS resource_count,
       list_sort(list(DISTINCT resource_id)) AS resource_ids
FROM ({RESOURCE_ROWS_SQL})
GROUP BY service, account_id, region
"""
