"""Runs, stage histories, arrival reports, idle periods and row comparisons against plain replays; all records are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import gpu, history, migration
from lakeforge.operators.references import missing_records
from lakeforge.operators.runs import equal_runs
from lakeforge.plans import crm as crm_jobs
from lakeforge.plans import gpu as gpu_jobs
from tests.conftest import same_rows

UTC = dt.timezone.utc
START = dt.datetime(2026, 5, 1, tzinfo=UTC)


@pytest.mark.parametrize("job, sql", [
    (crm_jobs.opportunity_stage_history, crm_jobs.OPPORTUNITY_STAGE_HISTORY_SQL), (crm_jobs.sync_lag, crm_jobs.SYNC_LAG_SQL),
    (gpu_jobs.gpu_idle_periods, gpu_jobs.GPU_IDLE_PERIODS_SQL), (gpu_jobs.fleet_idle_gpus_daily, gpu_jobs.FLEET_IDLE_GPUS_DAILY_SQL),
    (crm_jobs.find_missing_records, crm_jobs.FIND_MISSING_RECORDS_SQL)])
def test_jobs_match_reference_sql(spark, sf001, duck001, job, sql):
    assert same_rows(job(spark, sf001).collect(), duck001.execute(sql).fetchall())


def test_runs_equal_a_plain_pass(spark):
    draw = random.Random(4)
    rows = [(key, at // width, at, draw.choice(["a", "a", "b", None])) for key, n, width in
            (("hot", 3000, 40), ("alone", 200, 1), ("one slice", 50, 1000), ("single", 1, 1)) for at in range(n)]
    draw.shuffle(rows)
    found = equal_runs(spark.createDataFrame(rows, "k string, part int, at int, v string").repartition(5), ["k"], "part", "at", "v").collect()
    expected = []
    for key, own in groupby(sorted(rows, key=lambda r: (r[0], r[2])), key=lambda r: r[0]):
        runs = [[r[2] for r in run] + [value] for value, run in groupby(own, key=lambda r: r[3])]
        starts = [r[0] for r in runs[1:]] + [None]
        expected += [(key, r[-1], r[0], r[-2], after, len(r) - 1) for r, after in zip(runs, starts, strict=True)]
    assert same_rows(found, expected)


def change(record_id, stage, hour, fetched=0, page=0, carried=("StageName",)):
    return record_id, stage, START + dt.timedelta(hours=hour), START + dt.timedelta(days=9, hours=fetched), page, 0, list(carried)


CHANGE = "Id string, StageName string, LastModifiedDate timestamp, fetched_at timestamp, page_id long, record_idx int, carried array<string>"


def test_stage_periods(spark):
    stored = spark.createDataFrame([("1", "New", START), ("2", None, START), ("3", "Won", None)], "Id string, StageName string, LastModifiedDate timestamp")
    changes = [change("1", "Open", 0), change("1", "Open", 30), change("1", "New", 60, fetched=2), change("1", "Lost", 60, fetched=1),
               change("1", "ignored", 61, carried=["Amount"]), change("2", None, 99), change("2", "new", 100), change("2", "New", 101), change(None, "x", 1)]
    frame = spark.createDataFrame(changes, CHANGE)
    hour = lambda n: START + dt.timedelta(hours=n)
    expected = [("1", "Open", hour(0), hour(60)), ("1", "New", hour(60), None), ("2", None, hour(0), hour(100)), ("2", "new", hour(100), hour(101)),
                ("2", "New", hour(101), None)]
    zoned = lambda rows: {tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in rows}
    assert zoned(history.value_periods(stored, frame, "StageName").collect()) == zoned(expected)
    again = frame.unionByName(frame.withColumn("page_id", F.col("page_id") + 7)).orderBy(F.rand(3))
    assert zoned(history.value_periods(stored, again, "StageName").collect()) == zoned(expected)
    assert history.value_periods(stored.limit(0), frame.limit(0), "StageName").count() == 0


def test_arrivals_equal_a_plain_replay(spark):
    draw = random.Random(5)
    changes = []
    for n in range(3000):
        fetched = START + dt.timedelta(hours=draw.randrange(700))
        changes.append(("A", draw.choice(["hot", "hot", str(n % 40)]), fetched - dt.timedelta(hours=draw.randrange(400)), fetched, n, 0))
    changes.append(("B", "only", START, START + dt.timedelta(days=7), 1, 0))
    stored = [("A", "hot", START), ("A", "3", START + dt.timedelta(days=20)), ("A", "not changed", START), ("C", "no changes", START)]
    newest, seen, delays, lost_late, late = {r[:2]: r[2] for r in stored}, set(), [], 0, 0
    for name, key, modified, fetched, *_ in sorted(changes, key=lambda c: c[3:]):
        if name == "A" and (key, modified) not in seen:
            seen.add((key, modified))
            delay, lost = (fetched - modified).total_seconds(), newest.get((name, key), modified) > modified
            late, lost_late = late + (delay > 604800), lost_late + (delay > 604800 and lost)
            delays += [] if lost else [delay]
            newest[name, key] = max(newest.get((name, key), modified), modified)
    schema = "object_name string, Id string, LastModifiedDate timestamp"
    found = history.arrival_report(spark.createDataFrame(stored, schema), spark.createDataFrame(
        changes, f"{schema}, fetched_at timestamp, page_id long, record_idx int")).collect()
    assert same_rows(found, [("A", len(delays), sum(delays) / len(delays), max(delays), late, lost_late, lost_late / late),
                             ("B", 1, 604800.0, 604800.0, 0, 0, None)])


def test_idle_periods_skip_errors_and_midnight(spark):
    raws = ["10, 1, 9", "49, 1, 9", "50, 1, 9", "bad", "0, 1, 9", "[N/A], 1, 9", "20, 1, 9", "20, 1, 9\n99, 1, 9"]
    rows = [(i, "h", START + dt.timedelta(hours=9 * i), raw) for i, raw in enumerate(raws)]
    found = gpu.idle_periods(spark.createDataFrame(rows + rows[:2], "sample_id long, host string, ts timestamp, raw string")).collect()
    assert sorted((r.gpu_id, r.first_sample_id, r.readings) for r in found) == [(0, 0, 2), (0, 4, 3)]


def test_readings_of_all_periods_add_up(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/gpu_telemetry.parquet")
    idle = gpu.parse_gpu_telemetry(samples).where("error is null and utilization < 50").count()
    assert gpu_jobs.gpu_idle_periods(spark, sf001).agg(F.sum("readings")).first()[0] == idle


def test_differences_between_a_table_and_its_copy(spark):
    schema = "Id string, b double, a string"
    source = spark.createDataFrame([("same", 1.0, None), ("gone", 1.0, "x"), ("twice", 1.0, "x"), ("null", None, ""), ("both", 0.5, "x "), (None, 1.0, "x")], schema)
    copy = [("same", 1.0, None), ("twice", 1.0, "x"), ("twice", 2.0, "x"), ("null", 0.0, None), ("both", 0.5, "x"), ("extra", None, None), (None, 1.0, "x")]
    found = {r.Id: tuple(r)[1:] for r in migration.find_differences(source, spark.createDataFrame(copy, schema), "Id").collect()}
    assert found == {"gone": (1, 0, []), "twice": (1, 2, ["b"]), "null": (1, 1, ["a", "b"]), "both": (1, 1, ["a"]), "extra": (0, 1, [])}
    assert migration.find_differences(source, source.orderBy(F.rand(1)), "Id").count() == 0
    assert {r.Id for r in migration.find_differences(source, source.drop("a"), "Id").collect()} == {"gone", "twice", "null", "both", None}


def test_idle_devices_of_a_fleet(spark):
    at = lambda day, hour: START + dt.timedelta(days=day, hours=hour)
    rows = [(1, "a", at(0, 6), "10, 1, 9\n10, 1, 9"), (2, "b", at(0, 7), "bad"), (3, "b", at(0, 8), "0, 1, 9"), (4, "a", at(0, 9), "90, 1, 9\n10, 1, 9"),
            (5, "a", at(2, 0), "90, 1, 9\n90, 1, 9"), (6, "a", at(2, 0), "10, 1, 9\n90, 1, 9"), (7, "b", at(3, 5), "bad"), (8, "b", at(4, 5), "70, 1, 9")]
    schema = "sample_id long, host string, ts timestamp, raw string"
    found = gpu.fleet_idle_daily(spark.createDataFrame(rows[::-1] + rows[:3], schema)).orderBy("day").collect()
    seen = [((r.day - START.date()).days, r.most_idle, r.most_idle_from.astimezone(UTC), r.least_idle) for r in found]
    assert seen == [(0, 3, at(0, 8), 0), (2, 2, at(2, 0), 2), (4, 2, at(4, 0), 1)]
    assert gpu.fleet_idle_daily(spark.createDataFrame([], schema)).count() == 0


def test_records_that_are_referred_to_but_missing(spark):
    people = spark.createDataFrame([("p1", "a1"), ("p2", "A1"), ("p3", "A1"), ("p4", None), ("p5", "")], "Id string, of string")
    groups = spark.createDataFrame([("a1", "A1"), ("a2", "a1 ")], "Id string, parent string")
    links = [("people", "of", "groups"), ("groups", "parent", "groups")]
    found = missing_records({"people": people, "groups": groups}, links)
    assert {tuple(r) for r in found.collect()} == {("groups", "A1", 2, 1), ("groups", "a1 ", 0, 1)}
    assert missing_records({"people": people.limit(0), "groups": groups.limit(0)}, links).count() == 0
