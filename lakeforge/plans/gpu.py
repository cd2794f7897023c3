"""GPU fleet jobs over the telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import gpu
from lakeforge.session import table


def parse_gpu_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample and device, unreadable lines as error rows."""
    return gpu.parse_gpu_telemetry(table(spark, tables_dir, "gpu_telemetry"))


def idle_gpu_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle devices and a two-device allocation for every sample."""
    return gpu.idle_gpu_capacity(table(spark, tables_dir, "gpu_telemetry"))


def gpu_capacity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's current capacity from its latest sample."""
    return gpu.gpu_capacity_report(table(spark, tables_dir, "gpu_telemetry"))


def gpu_idle_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each device sat idle, from first to last idle reading."""
    return gpu.idle_periods(table(spark, tables_dir, "gpu_telemetry"))


_DISTINCT_SAMPLES_SQL = """
s AS (SELECT sample_id, host, ts, raw FROM gpu_telemetry
      QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at) = 1),"""

_LATEST_SAMPLES_SQL = """
s AS (SELECT sample_id, host, ts, raw FROM gpu_telemetry
      QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, sample_id DESC) = 1),"""

_DEVICES_SQL = r"""
l AS (SELECT sample_id, host, ts, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS gpu_id
      FROM (SELECT *, string_split_regex(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\r?\n') AS lines FROM s)),
p AS (SELECT sample_id, host, ts, CAST(gpu_id AS INTEGER) AS gpu_id, line,
             TRY_CAST(regexp_extract(line, '^[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*$', 1) AS INTEGER) AS u,
             TRY_CAST(regexp_extract(line, '^[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*$', 2) AS INTEGER) AS m,
             TRY_CAST(regexp_extract(line, '^[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*,[ \t]*([+-]?[0-9]+)[ \t]*$', 3) AS INTEGER) AS t
      FROM l),
d AS (SELECT sample_id, host, ts, gpu_id,
             CASE WHEN u IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL THEN u END AS utilization,
             CASE WHEN u IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL THEN m END AS memory_used,
             CASE WHEN u IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL THEN t END AS memory_total,
             CASE WHEN u IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL THEN t - m END AS available_memory,
             CASE WHEN u IS NULL OR m IS NULL OR t IS NULL THEN 'unreadable device line: ' || line END AS error
      FROM p)
"""

# Reference SQL (DuckDB): devices per sample.
PARSE_GPU_TELEMETRY_SQL = "WITH " + _DISTINCT_SAMPLES_SQL + _DEVICES_SQL + """
SELECT sample_id, host, ts, gpu_id, utilization, memory_used, memory_total, available_memory, error FROM d
"""

IDLE_GPU_CAPACITY_SQL = "WITH " + _DISTINCT_SAMPLES_SQL + _DEVICES_SQL + """,
i AS (SELECT sample_id, host, ts,
             coalesce(list_sort(list(gpu_id) FILTER (WHERE error IS NULL AND utilization < 50)), []) AS idle_ids
      FROM d GROUP BY sample_id, host, ts)
SELECT sample_id, host, ts, idle_ids, CASE WHEN len(idle_ids) >= 2 THEN idle_ids[1:2] END AS allocation FROM i
"""

GPU_CAPACITY_REPORT_SQL = "WITH " + _LATEST_SAMPLES_SQL + _DEVICES_SQL + """,
c AS (SELECT host, sample_id, ts, CAST(count(*) AS INTEGER) AS devices, CAST(count(error) AS INTEGER) AS error_lines,
             coalesce(list_sort(list(gpu_id) FILTER (WHERE error IS NULL AND utilization < 50)), []) AS idle_ids,
             CAST(sum(available_memory) FILTER (WHERE error IS NULL) AS BIGINT) AS available_memory
      FROM d GROUP BY host, sample_id, ts)
SELECT host, sample_id, ts, devices, error_lines, idle_ids, available_memory,
       CASE WHEN len(idle_ids) >= 2 THEN idle_ids[1:2] END AS allocation
FROM c
"""


def gpu_utilization_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour: mean utilization over readable devices and idle device readings."""
    return gpu.hourly_utilization(table(spark, tables_dir, "gpu_telemetry"))


GPU_UTILIZATION_HOURLY_SQL = "WITH " + _DISTINCT_SAMPLES_SQL + _DEVICES_SQL + """
SELECT host, date_trunc('hour', ts) AS hour, count(DISTINCT sample_id) AS samples,
       count(*) FILTER (WHERE error IS NULL) AS readings,
       sum(utilization) FILTER (WHERE error IS NULL) / nullif(count(*) FILTER (WHERE error IS NULL), 0) AS mean_utilization,
       count(*) FILTER (WHERE error IS NULL AND utilization < 50) AS idle_readings
FROM d GROUP BY host, date_trunc('hour', ts)
"""

GPU_IDLE_PERIODS_SQL = "WITH " + _DISTINCT_SAMPLES_SQL + _DEVICES_SQL + """,
n AS (SELECT host, gpu_id, sample_id, ts, utilization < 50 AS idle,
             row_number() OVER (PARTITION BY host, gpu_id ORDER BY ts, sample_id)
             - row_number() OVER (PARTITION BY host, gpu_id, utilization < 50 ORDER BY ts, sample_id) AS run
      FROM d WHERE error IS NULL)
SELECT host, gpu_id, arg_min(sample_id, struct_pack(ts := ts, s := sample_id)) AS first_sample_id, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS readings
FROM n WHERE idle GROUP BY host, gpu_id, run
"""


def fleet_idle_gpus_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day the most and fewest devices of the fleet that were idle at one time, to place jobs over many hosts."""
    return gpu.fleet_idle_daily(table(spark, tables_dir, "gpu_telemetry"))


FLEET_IDLE_GPUS_DAILY_SQL = "WITH " + _DISTINCT_SAMPLES_SQL + _DEVICES_SQL + """,
r AS (SELECT host, gpu_id, ts, arg_max(utilization, sample_id) < 50 AS idle FROM d WHERE error IS NULL GROUP BY host, gpu_id, ts),
c AS (SELECT ts, CAST(idle AS INTEGER) - CAST(coalesce(lag(idle) OVER (PARTITION BY host, gpu_id ORDER BY ts), false) AS INTEGER) AS step FROM r
      UNION ALL SELECT DISTINCT date_trunc('day', ts), 0 FROM r),
n AS (SELECT ts, sum(step) AS step FROM c GROUP BY ts),
i AS (SELECT ts, CAST(sum(step) OVER (ORDER BY ts) AS BIGINT) AS idle FROM n)
SELECT CAST(date_trunc('day', ts) AS DATE) AS day, max(idle) AS most_idle,
       arg_min(ts, struct_pack(idle := -idle, t := ts)) AS most_idle_from, min(idle) AS least_idle
FROM i GROUP BY date_trunc('day', ts)
"""
