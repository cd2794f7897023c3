"""GPU fleet telemetry: per-device parsing, idle devices and allocation.

A sample is one row ``(sample_id, host, ts, received_at, raw)`` whose ``raw``
holds one ``utilization, memory_used, memory_total`` line per device, in
device order.  Lines are parsed with array functions inside the sample row,
so per-sample results (idle devices, allocation) need no explode and regroup:
the only shuffles are the removal of resent samples and, for the capacity
report, the per-host latest sample, both partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.runs import equal_runs

# A device is idle below this utilization (percent).
IDLE_BELOW = 50
# Devices a job asks for; the allocation is all or nothing.
NEED = 2

_NUM = r"[ \t]*([+-]?[0-9]+)[ \t]*"
LINE_PATTERN = f"^{_NUM},{_NUM},{_NUM}$"


def device_lines(raw: Column) -> Column:
    """``raw`` parsed to ``array<struct<gpu_id, utilization, memory_used, memory_total, available_memory, error>>``.

    ``raw`` is stripped of surrounding white space and split at line breaks
    (a ``\\r`` before ``\\n`` is dropped).  A line that is not exactly three
    integers gives NULL numbers and an error text; an empty ``raw`` is one
    such line.
    """
    stripped = F.regexp_replace(raw, r"^\s+|\s+$", "")
    lines = F.split(stripped, r"\r?\n")

    # Each line is matched once: what a nested call returns is not worked out again for every use.
    def read(line: Column) -> Column:
        found = F.when(line.rlike(LINE_PATTERN), F.regexp_extract_all(line, F.lit("[+-]?[0-9]+"), F.lit(0)))
        return F.struct(line.alias("line"), F.transform(found, lambda n: n.try_cast("int")).alias("nums"))

    def device(parsed: Column, idx: Column) -> Column:
        nums = [F.get(parsed.nums, i) for i in range(3)]
        ok = nums[0].isNotNull() & nums[1].isNotNull() & nums[2].isNotNull()
        util, used, total = [F.when(ok, n) for n in nums]
        return F.struct(
            idx.cast("int").alias("gpu_id"), util.alias("utilization"), used.alias("memory_used"),
            total.alias("memory_total"), F.when(ok, F.try_subtract(nums[2], nums[1])).alias("available_memory"),
            F.when(~ok, F.concat(F.lit("unreadable device line: "), parsed.line)).alias("error"))

    return F.transform(F.transform(lines, read), device)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Resent samples (same ``sample_id``) counted once."""
    return samples.dropDuplicates(["sample_id"])


def parse_gpu_telemetry(samples: DataFrame) -> DataFrame:
    """One row per ``(sample_id, gpu_id)`` with utilization, memory and an error for unreadable lines."""
    return (distinct_samples(samples)
            .select("sample_id", "host", "ts", F.inline(device_lines(F.col("raw"))))
            .select("sample_id", "host", "ts", "gpu_id", "utilization", "memory_used", "memory_total",
                    "available_memory", "error"))


def idle_ids(devices: Column) -> Column:
    """Ids of readable devices below the idle threshold, ascending."""
    idle = F.filter(devices, lambda d: d.error.isNull() & (d.utilization < IDLE_BELOW))
    return F.array_sort(F.transform(idle, lambda d: d.gpu_id))


def allocation(ids: Column, need: int = NEED) -> Column:
    """The first ``need`` ids, or NULL when fewer are available."""
    return F.when(F.size(ids) >= need, F.slice(ids, 1, need))


def idle_gpu_capacity(samples: DataFrame, need: int = NEED) -> DataFrame:
    """Per distinct sample: idle device ids and an all-or-nothing allocation of ``need`` devices."""
    return (distinct_samples(samples)
            .select("sample_id", "host", "ts", idle_ids(device_lines(F.col("raw"))).alias("idle_ids"))
            .withColumn("allocation", allocation(F.col("idle_ids"), need)))


def latest_samples(samples: DataFrame) -> DataFrame:
    """Per host the sample with the greatest ``ts``, ties to the greater ``sample_id``.

    Order of arrival does not matter, and a resent sample changes nothing.
    """
    latest = F.max(F.struct("ts", "sample_id", "raw")).alias("s")
    return samples.groupBy("host").agg(latest).select("host", "s.sample_id", "s.ts", "s.raw")


def capacity(latest: DataFrame, need: int = NEED) -> DataFrame:
    """Capacity of each host's sample: devices, error lines, idle ids, free memory, allocation."""
    devices = device_lines(F.col("raw"))
    readable = F.filter(devices, lambda d: d.error.isNull())
    free = F.aggregate(readable, F.lit(0).cast("bigint"), lambda acc, d: acc + d.available_memory.cast("bigint"))
    return (latest.select(
        "host", "sample_id", "ts", F.size(devices).alias("devices"),
        F.size(F.filter(devices, lambda d: d.error.isNotNull())).alias("error_lines"),
        idle_ids(devices).alias("idle_ids"),
        F.when(F.size(readable) > 0, free).alias("available_memory"))
        .withColumn("allocation", allocation(F.col("idle_ids"), need)))


def gpu_capacity_report(samples: DataFrame, need: int = NEED) -> DataFrame:
    """Each host's current capacity from its latest sample."""
    return capacity(latest_samples(samples), need)


def hourly_utilization(samples: DataFrame) -> DataFrame:
    """Per host and hour: samples, readable device readings, mean utilization and idle readings.

    Resent samples count once.  Each sample is reduced to its readable-device
    totals inside the row (no explode), then hours are aggregated with a
    partial (map-side) aggregation, so a host with a large share of the
    samples is combined before the shuffle.
    """
    def add(acc: Column, d: Column) -> Column:
        idle = F.when(d.utilization < IDLE_BELOW, 1).otherwise(0)
        return F.when(d.error.isNotNull(), acc).otherwise(F.struct(
            (acc.n + 1).alias("n"), (acc.u + d.utilization).alias("u"), (acc.idle + idle).alias("idle")))

    zero = F.lit(0).cast("bigint")
    totals = F.aggregate(device_lines(F.col("raw")), F.struct(zero.alias("n"), zero.alias("u"), zero.alias("idle")), add)
    per_sample = distinct_samples(samples).select("host", F.date_trunc("hour", "ts").alias("hour"), F.inline(F.array(totals)))
    return (per_sample.groupBy("host", "hour")
            .agg(F.count(F.lit(1)).alias("samples"), F.sum("n").alias("readings"),
                 F.try_divide(F.sum("u"), F.sum("n")).alias("mean_utilization"), F.sum("idle").alias("idle_readings"))
            .select("host", "hour", "samples", F.col("readings").cast("bigint"), "mean_utilization",
                    F.col("idle_readings").cast("bigint")))


def _idle_runs(samples: DataFrame) -> DataFrame:
    """Per device the longest runs of successive idle readings; see ``equal_runs``.

    A busy host's readings are searched day by day, then runs are joined at
    midnight.
    """
    day = F.date_trunc("day", "ts")
    # Copies of a sample have the same host and time, so they meet in one day.
    distinct = (samples.select("sample_id", "host", "ts", "raw", day.alias("day")).repartition("host", "day")
                .dropDuplicates(["host", "day", "sample_id"]))
    readings = (distinct.select("host", "day", F.struct("ts", "sample_id").alias("at"), F.inline(device_lines(F.col("raw"))))
                .where("error is null").select("host", "gpu_id", "day", "at", (F.col("utilization") < IDLE_BELOW).alias("idle")))
    return equal_runs(readings, ["host", "gpu_id"], "day", "at", "idle").where("idle")


def idle_periods(samples: DataFrame) -> DataFrame:
    """Per device the longest runs of successive idle readings, in order of sample time.

    Unreadable lines and time without samples do not end a period.
    """
    return _idle_runs(samples).select(
        "host", "gpu_id", F.col("first.sample_id").alias("first_sample_id"), F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("ended_at"), F.col("n").alias("readings"))


def fleet_idle_daily(samples: DataFrame) -> DataFrame:
    """Per day with readings, the most and fewest devices that were idle at one time, and since when the most were.

    A device stays idle from its first idle reading until its next busy one,
    however long that takes.  The starts and ends of these spells are summed
    per instant; days then start from the total of the days before, so each
    day is counted on its own.  A day has no more rows than its sample times.
    """
    runs = _idle_runs(samples)
    ends = F.array(F.struct(F.col("first.ts").alias("at"), F.lit(1).alias("step")), F.struct(F.col("next.ts").alias("at"), F.lit(-1).alias("step")))
    readable = F.exists(device_lines(F.col("raw")), lambda d: d.error.isNull())
    midnights = samples.where(readable).select(F.date_trunc("day", "ts").alias("at")).distinct().withColumn("step", F.lit(0))
    steps = (runs.select(F.inline(ends)).where("at is not null").unionByName(midnights)
             .groupBy("at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at")))
    # One row per day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("day").agg(F.sum("step").alias("total")).select(
        "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    idle = F.col("carried") + F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    return steps.join(days, "day").select("day", "at", idle.alias("idle")).groupBy("day").agg(
        F.max("idle").alias("most_idle"), F.min_by("at", F.struct(-F.col("idle"), "at")).alias("most_idle_from"), F.min("idle").alias("least_idle"))
