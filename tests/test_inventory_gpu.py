"""Cloud inventory and GPU telemetry jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import gpu, inventory
from lakeforge.plans import gpu as gpu_plans
from lakeforge.plans import inventory as inv_plans
from tests.conftest import same_rows

PAGE_SCHEMA = ("page_id bigint, account_id string, service string, region string, page_no int, "
               "fetched_at timestamp, body string, error string")


@pytest.mark.parametrize("job,sql", [
    (inv_plans.flatten_instances, inv_plans.FLATTEN_INSTANCES_SQL),
    (inv_plans.flatten_databases, inv_plans.FLATTEN_DATABASES_SQL),
    (inv_plans.flatten_buckets, inv_plans.FLATTEN_BUCKETS_SQL),
    (inv_plans.flatten_functions, inv_plans.FLATTEN_FUNCTIONS_SQL),
    (inv_plans.flatten_container_clusters, inv_plans.FLATTEN_CONTAINER_CLUSTERS_SQL),
    (inv_plans.flatten_kubernetes_clusters, inv_plans.FLATTEN_KUBERNETES_CLUSTERS_SQL),
    (inv_plans.flatten_kv_tables, inv_plans.FLATTEN_KV_TABLES_SQL),
    (inv_plans.flatten_alarms, inv_plans.FLATTEN_ALARMS_SQL),
    (gpu_plans.parse_gpu_telemetry, gpu_plans.PARSE_GPU_TELEMETRY_SQL),
    (gpu_plans.idle_gpu_capacity, gpu_plans.IDLE_GPU_CAPACITY_SQL),
    (gpu_plans.gpu_capacity_report, gpu_plans.GPU_CAPACITY_REPORT_SQL),
    (gpu_plans.gpu_utilization_hourly, gpu_plans.GPU_UTILIZATION_HOURLY_SQL),
    (inv_plans.union_resources, inv_plans.UNION_RESOURCES_SQL),
    (inv_plans.service_inventory, inv_plans.SERVICE_INVENTORY_SQL),
    (inv_plans.discover_services, inv_plans.RESOURCE_ROWS_SQL),
])
def test_jobs_match_reference_sql(spark, sf001, duck001, job, sql):
    assert same_rows(job(spark, sf001).collect(), duck001.execute(sql).fetchall())


def test_buckets_errors_and_empty_services(spark):
    t = dt.datetime(2026, 5, 1)
    # Made-up listing pages: one bucket listed in two regions, a failed region, a truncated body, an empty listing.
    pages = spark.createDataFrame([
        (1, "111", "s3", "us-east-1", 1, t, json.dumps({"Buckets": [{"Name": "b1"}]}), None),
        (2, "111", "s3", "eu-west-1", 1, t, json.dumps({"Buckets": [{"Name": "b1"}, {"Name": None}]}), None),
        (3, "111", "ec2", "eu-west-1", 1, t, None, "AccessDenied"),
        (4, "111", "eks", "us-east-1", 1, t, '{"clusters": ["a"', None),
        (5, "111", "dynamodb", "us-east-1", 1, t, json.dumps({"TableNames": []}), None),
    ], PAGE_SCHEMA)
    rows = inventory.union_resources(pages).collect()
    resources = [r for r in rows if r.error is None]
    errors = sorted((r.page_id, r.error) for r in rows if r.error is not None)
    assert [(r.service, r.region, r.resource_id) for r in resources] == [("s3", None, "b1")]
    assert errors[0] == (3, "AccessDenied") and errors[1][0] == 4
    summary = inventory.service_inventory(inventory.resource_rows(pages)).collect()
    assert [(r.service, r.resource_count, r.resource_ids) for r in summary] == [("s3", 1, ["b1"])]
    doc = json.loads(inventory.inventory_json(inventory.resource_rows(pages)).collect()[0].json)
    assert doc == {"global": [{"id": "b1"}]}


def test_latest_page_wins_for_repeated_ids(spark):
    early, late = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)

    def body(state):
        return json.dumps({"DBInstances": [{"DBInstanceIdentifier": "db1", "Engine": "pg", "DBInstanceStatus": state}]})

    pages = spark.createDataFrame([(1, "1", "rds", "r", 1, late, body("new"), None),
                                   (2, "1", "rds", "r", 1, early, body("old"), None)], PAGE_SCHEMA)
    assert [r.status for r in inventory.flatten_databases(pages).collect()] == ["new"]


SAMPLE_SCHEMA = "sample_id bigint, host string, ts timestamp, received_at timestamp, raw string"


def test_device_parsing_and_errors(spark):
    t = dt.datetime(2026, 5, 1)
    samples = spark.createDataFrame([
        (1, "h", t, t, " 35, 1024, 16384\r\n[N/A], 1, 2\n 10,5\n"),
        (1, "h", t, t, " 35, 1024, 16384\r\n[N/A], 1, 2\n 10,5\n"),
        (2, "h", t, t, ""),
    ], SAMPLE_SCHEMA)
    rows = sorted(gpu.parse_gpu_telemetry(samples).collect(), key=lambda r: (r.sample_id, r.gpu_id))
    assert [(r.sample_id, r.gpu_id) for r in rows] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert (rows[0].utilization, rows[0].available_memory, rows[0].error) == (35, 15360, None)
    assert all(r.error is not None and r.utilization is None for r in rows[1:])


def test_idle_devices_and_allocation(spark):
    t = dt.datetime(2026, 5, 1)
    samples = spark.createDataFrame([(1, "h", t, t, "10, 1, 2\n50, 1, 2\n49, 1, 2\n90, 1, 2")], SAMPLE_SCHEMA)
    two = gpu.idle_gpu_capacity(samples, 2).collect()[0]
    three = gpu.idle_gpu_capacity(samples, 3).collect()[0]
    assert (two.idle_ids, two.allocation, three.allocation) == ([0, 2], [0, 2], None)


def test_capacity_uses_latest_sample_by_ts(spark):
    t0, t1 = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    samples = spark.createDataFrame([(1, "h", t1, t0, "10, 1, 2"), (2, "h", t0, t1, "90, 1, 2\n[N/A], 1, 1")],
                                    SAMPLE_SCHEMA)
    row = gpu.gpu_capacity_report(samples).collect()[0]
    assert (row.sample_id, row.devices, row.error_lines, row.idle_ids, row.available_memory) == (1, 1, 0, [0], 1)


def test_mistyped_fields_cost_no_other_instance(spark):
    body = json.dumps({"Reservations": [
        {"Instances": [{"InstanceId": "a", "State": "stopped"}, 7, {"InstanceId": "b", "State": {"Name": "running"}}]},
        {"Instances": "none"}, {"Instances": [{"InstanceId": "c", "InstanceType": "m5"}]}]})
    pages = spark.createDataFrame(
        [(1, "acc", "ec2", "r", 1, dt.datetime(2026, 1, 1), body, None),
         (2, "acc", "ec2", "r", 2, dt.datetime(2026, 1, 1), body[:-2], None)],
        "page_id long, account_id string, service string, region string, page_no int, fetched_at timestamp, "
        "body string, error string")
    got = sorted((r.instance_id, r.type, r.state) for r in inventory.flatten_instances(pages).collect())
    assert got == [("a", None, None), ("b", None, "running"), ("c", "m5", None)]
    assert [r.page_id for r in inventory.error_rows(pages).collect()] == [2]


def test_resources_without_an_id_are_kept(spark):
    bodies = [("ec2", '{"Reservations": [{"Instances": [{"InstanceType": "m5"}, {"InstanceId": "i-1"}, null, {"State": {"Name": "x"}}]}]}'),
              ("rds", '{"DBInstances": [{"Engine": "pg"}, {"Engine": "pg"}]}'), ("cloudwatch", '{"MetricAlarms": [{"StateValue": "OK"}]}'),
              ("s3", '{"Buckets": [{"Name": null}, {"Name": "b"}]}')]
    pages = spark.createDataFrame([(i, "1", service, "r", 1, i, body, None) for i, (service, body) in enumerate(bodies)],
                                  "page_id long, account_id string, service string, region string, page_no int, fetched_at int, body string, error string")
    rows = inventory.flatten_instances(pages).collect()
    assert sorted((r.instance_id or "", r.type or "", r.state or "") for r in rows) == [("", "", "x"), ("", "m5", ""), ("i-1", "", "")]
    assert inventory.flatten_databases(pages).count() == 2 and inventory.flatten_alarms(pages).count() == 1
    resources = inventory.resource_rows(pages)
    assert resources.count() == 7
    counts = {r.service: (r.resource_count, r.resource_ids) for r in inventory.service_inventory(resources).collect()}
    assert counts == {"ec2": (1, ["i-1"]), "rds": (0, []), "cloudwatch": (0, []), "s3": (1, ["b"])}


def test_each_device_line_is_matched_once(spark):
    samples = spark.createDataFrame([(1, "a", "1, 2, 3\n+4,5 ,6\r\n7, 8\n\n99999999999, 1, 2")], "sample_id int, host string, raw string") \
        .withColumn("ts", F.lit("2026-05-01 10:20:00").cast("timestamp"))
    devices = samples.select(F.inline(gpu.device_lines(F.col("raw"))))
    hours = gpu.hourly_utilization(samples)
    for df in (devices, hours):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    assert [(r.utilization, r.available_memory, r.error is None) for r in devices.collect()] == [
        (1, 1, True), (4, 1, True), (None, None, False), (None, None, False), (None, None, False)]
    assert [tuple(r)[2:] for r in hours.collect()] == [(1, 2, 2.5, 2)]
