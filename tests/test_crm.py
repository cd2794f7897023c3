"""CRM jobs: the stage report, merges, ingest and filters."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import merge, projections, sales
from lakeforge.plans import crm as crm_plans
from tests.conftest import same_rows

UTC = dt.timezone.utc


def _opps(spark, rows):
    return spark.createDataFrame(rows, "Id string, StageName string, Amount double")


def _children(spark, rows, value):
    return spark.createDataFrame(rows, f"Id string, OpportunityId string, {value} double")


@pytest.fixture()
def small(spark):
    opps = _opps(spark, [("o1", "A", 100.0), ("o2", "A", 50.0), ("o3", "B", None)])
    quotes = _children(spark, [("q1", "o1", 10.0), ("q2", "o1", 20.0), ("q3", "orphan", 7.0)], "TotalPrice")
    orders = _children(spark, [("r1", "o1", 1.0), ("r2", "o1", 2.0), ("r3", "o1", 3.0)], "TotalAmount")
    return opps, quotes, orders


def test_stage_report_fanout_small_case(small):
    rows = {r[0]: tuple(r[1:]) for r in sales.stage_report(*small, fanout=True).collect()}
    assert rows["A"] == (2, 650.0, 2, 90.0, 3, 12.0)
    assert rows["B"] == (1, None, 0, None, 0, None)


def test_stage_report_true_totals_small_case(small):
    rows = {r[0]: tuple(r[1:]) for r in sales.stage_report(*small, fanout=False).collect()}
    assert rows["A"] == (2, 150.0, 2, 30.0, 3, 6.0)
    assert rows["B"] == (1, None, 0, None, 0, None)


def test_stage_report_matches_join_rows(small):
    detail = sales.opportunity_detail(*small)
    assert detail.count() == 2 * 3 + 1 + 1
    fanout = {r[0]: r[1] for r in sales.stage_report(*small).select("StageName", "total_opportunity_amount").collect()}
    joined = detail.groupBy("stage_name").agg(F.sum("amount")).collect()
    assert {r[0]: r[1] for r in joined} == fanout


def test_null_stage_is_its_own_group(spark):
    opps = _opps(spark, [("o1", None, 5.0), ("o2", None, 6.0), ("o3", "x ", 1.0), ("o4", "x", 1.0)])
    empty = _children(spark, [], "TotalPrice")
    rows = sales.stage_report(opps, empty, empty.withColumnRenamed("TotalPrice", "TotalAmount")).collect()
    assert {r["StageName"]: r["total_opportunities"] for r in rows} == {None: 2, "x ": 1, "x": 1}


@pytest.mark.parametrize("job,sql", [
    (crm_plans.sales_by_stage, crm_plans.SALES_BY_STAGE_SQL),
    (crm_plans.sales_by_stage_true_totals, crm_plans.SALES_BY_STAGE_TRUE_TOTALS_SQL),
    (crm_plans.opportunity_detail, crm_plans.OPPORTUNITY_DETAIL_SQL),
    (crm_plans.modified_since, crm_plans.MODIFIED_SINCE_SQL),
    (crm_plans.select_fields, crm_plans.SELECT_FIELDS_SQL),
    (crm_plans.write_snapshot, crm_plans.STORED_OPPORTUNITY_SQL),
    (crm_plans.read_table, crm_plans.STORED_QUOTE_SQL),
    (crm_plans.ingest_records, crm_plans.INGEST_RECORDS_SQL),
    (crm_plans.upsert, crm_plans.UPSERT_SQL),
    (crm_plans.sync_changes, crm_plans.SYNC_CHANGES_SQL),
])
def test_jobs_match_reference_sql(spark, sf001, duck001, job, sql):
    assert same_rows(job(spark, sf001).collect(), duck001.execute(sql).fetchall())


def test_true_totals_law(spark, sf001, duck001):
    fan = {r[0]: r for r in crm_plans.sales_by_stage(spark, sf001).collect()}
    true = {r[0]: r for r in crm_plans.sales_by_stage_true_totals(spark, sf001).collect()}
    for stage in fan:
        assert (fan[stage][1], fan[stage][3], fan[stage][5]) == (true[stage][1], true[stage][3], true[stage][5])
    total = sum(r[2] or 0.0 for r in true.values())
    assert total == pytest.approx(duck001.execute("SELECT sum(Amount) FROM crm_opportunity").fetchone()[0])


def _page(spark, page_id, body, query="SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate "
                                      "FROM Opportunity", fetched="2026-06-01 00:00:00", obj="Opportunity"):
    return (page_id, obj, dt.datetime.fromisoformat(fetched).replace(tzinfo=UTC), query, body)


PAGE_SCHEMA = "page_id bigint, object_name string, fetched_at timestamp, query string, body string"


def test_modified_since_excludes_cutoff(spark):
    as_of = dt.datetime(2026, 4, 1, tzinfo=UTC)
    df = spark.createDataFrame([("a", dt.datetime(2026, 3, 2, tzinfo=UTC)), ("b", dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=UTC)),
                                ("c", None)], "Id string, LastModifiedDate timestamp")
    assert [r.Id for r in projections.modified_since(df, as_of, 30).collect()] == ["b"]


def _changes(spark, rows):
    schema = ("Id string, Name string, LastModifiedDate timestamp, fetched_at timestamp, page_id bigint, "
              "record_idx int, carried array<string>")
    return spark.createDataFrame(rows, schema)


T0, T1, T2 = (dt.datetime(2026, 5, d, tzinfo=UTC) for d in (1, 2, 3))


def test_upsert_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([("1", "a", T0), ("2", "b", T0), ("4", "d", T0)], "Id string, Name string, LastModifiedDate timestamp")
    updates = _changes(spark, [("2", None, T1, T1, 1, 0, ["Name"]), ("3", "c", T1, T1, 1, 1, ["Name"])])
    out = merge.upsert(target, updates, "Id", ["Id", "Name", "LastModifiedDate"])
    assert sorted((r.Id, r.Name) for r in out.collect()) == [("1", "a"), ("2", None), ("3", "c"), ("4", "d")]
    again = merge.upsert(out, updates, "Id", ["Id", "Name", "LastModifiedDate"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_upsert_latest_update_wins(spark):
    target = spark.createDataFrame([("1", "a", T2)], "Id string, Name string, LastModifiedDate timestamp")
    updates = _changes(spark, [("1", "old", T1, T2, 5, 0, ["Name"]), ("1", "tie", T2, T0, 1, 0, ["Name"])])
    out = merge.upsert(target, updates, "Id", ["Id", "Name", "LastModifiedDate"]).collect()
    assert [(r.Id, r.Name) for r in out] == [("1", "tie")]


def test_sync_keeps_fields_a_narrow_feed_does_not_carry(spark):
    stored = spark.createDataFrame([("1", "a", 5.0, T0)], "Id string, Name string, Amount double, LastModifiedDate timestamp")
    changes = spark.createDataFrame(
        [("1", "b", None, T1, T1, 1, 0, ["Id", "Name", "LastModifiedDate"])],
        "Id string, Name string, Amount double, LastModifiedDate timestamp, fetched_at timestamp, page_id bigint, "
        "record_idx int, carried array<string>")
    state = merge.sync_fields(stored, changes, "Id", ["Name", "Amount"])
    row = merge.state_values(state, "Id", ["Name", "Amount"]).collect()[0]
    assert (row.Id, row.Name, row.Amount, row.LastModifiedDate) == ("1", "b", 5.0, T1.replace(tzinfo=None))


def test_sync_in_batches_equals_one_merge(spark):
    stored = spark.createDataFrame([("1", "a", 5.0, T0)], "Id string, Name string, Amount double, LastModifiedDate timestamp")
    schema = ("Id string, Name string, Amount double, LastModifiedDate timestamp, fetched_at timestamp, page_id bigint, "
              "record_idx int, carried array<string>")
    late = spark.createDataFrame([("1", None, 7.0, T1, T2, 2, 0, ["Amount"])], schema)
    newer = spark.createDataFrame([("1", "z", None, T2, T1, 1, 0, ["Name"])], schema)
    fields = ["Name", "Amount"]
    once = merge.sync_fields(stored, newer.unionByName(late), "Id", fields)
    step = merge.sync_fields(stored, newer, "Id", fields)
    step = merge.merge_state(step.unionByName(merge.changes_as_state(late, "Id", fields)), "Id", fields)

    def values(df):
        return [tuple(r) for r in merge.state_values(df, "Id", fields).collect()]

    assert values(once) == values(step) == [("1", "z", 7.0, T2.replace(tzinfo=None))]


def test_write_snapshot_rejects_null_id(spark, tmp_path):
    from lakeforge.sources import tables

    df = spark.createDataFrame([(None, "x")], "Id string, Name string")
    with pytest.raises(ValueError):
        tables.write_snapshot(df, str(tmp_path), "Opportunity")
    assert not (tmp_path / "Opportunity").exists()
