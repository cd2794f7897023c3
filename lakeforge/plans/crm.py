"""CRM lakehouse jobs: ingest, snapshot, merge, sync and the sales report.

Every job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write put
their output in a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import history, merge, projections, references, sales
from lakeforge.session import materialize, run_dir, table
from lakeforge.sources import crm, tables

UTC = dt.timezone.utc
# Reporting instant and look-back of the modified-since filter.
MODIFIED_AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)
MODIFIED_DAYS = 30
# Change-feed window: changes modified after as_of minus 120 days are applied.
SYNC_AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
SYNC_DAYS = 120


# Fields that name a record of another object.
REFERENCES = [("Contact", "AccountId", "Account"), ("Opportunity", "AccountId", "Account"), ("Quote", "OpportunityId", "Opportunity"),
              ("Order", "AccountId", "Account"), ("Order", "OpportunityId", "Opportunity")]


def _stored(spark: SparkSession, tables_dir: str, object_name: str) -> DataFrame:
    return table(spark, tables_dir, crm.OBJECT_TABLES[object_name]).select(*crm.snapshot_columns(object_name))


def opportunity_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities left-joined to their quotes and orders."""
    return sales.opportunity_detail(table(spark, tables_dir, "crm_opportunity"),
                                    table(spark, tables_dir, "crm_quote"), table(spark, tables_dir, "crm_order"))


def sales_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage report with sums over the joined rows, as the original job computes them."""
    return sales.stage_report(table(spark, tables_dir, "crm_opportunity"), table(spark, tables_dir, "crm_quote"),
                              table(spark, tables_dir, "crm_order"), fanout=True)


def sales_by_stage_true_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage report with every opportunity, quote and order summed once."""
    return sales.stage_report(table(spark, tables_dir, "crm_opportunity"), table(spark, tables_dir, "crm_quote"),
                              table(spark, tables_dir, "crm_order"), fanout=False)


def opportunity_funnel_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage report split by the opportunities' accounts."""
    return sales.stage_report(table(spark, tables_dir, "crm_opportunity"), table(spark, tables_dir, "crm_quote"),
                              table(spark, tables_dir, "crm_order"), by=("AccountId", "StageName"))


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts projected to the default fields, Id and Name."""
    return projections.select_fields(table(spark, tables_dir, "crm_account"))


def modified_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities modified in the 30 days before 2026-04-01."""
    return projections.modified_since(_stored(spark, tables_dir, "Opportunity"), MODIFIED_AS_OF, MODIFIED_DAYS)


def ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Opportunity records of the landed pages; bad records are quarantined."""
    ingested = crm.ingest_records(table(spark, tables_dir, "crm_pages"), "Opportunity")
    out = run_dir(spark, "ingest_opportunity")
    ingested.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return ingested.records.select("page_id", "record_idx", *crm.snapshot_columns("Opportunity"))


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the Opportunity snapshot at base_path/Opportunity and read it back."""
    base = run_dir(spark, "snapshots")
    path = tables.write_snapshot(_stored(spark, tables_dir, "Opportunity"), base, "Opportunity")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the stored quote table and expose it as the SQL view ``crm_quote``."""
    tables.read_table(spark, tables_dir, "crm_quote.parquet", view="crm_quote")
    return spark.sql("SELECT * FROM crm_quote")


def full_field_updates(pages: DataFrame, object_name: str) -> DataFrame:
    """Records of pages whose query selects every field of the object."""
    records = crm.ingest_records(pages, object_name).records
    every = F.lit(True)
    for name in crm.field_names(object_name):
        every = every & F.array_contains("carried", name)
    return records.where(every)


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge full-field Opportunity changes into the stored snapshot, written to a new folder."""
    columns = crm.snapshot_columns("Opportunity")
    updates = full_field_updates(table(spark, tables_dir, "crm_pages"), "Opportunity")
    merged = merge.upsert(_stored(spark, tables_dir, "Opportunity"), updates, crm.KEY, columns)
    return materialize(merged, f"{run_dir(spark, 'upsert_opportunity')}/table").select(*columns)


def recent_changes(pages: DataFrame, object_name: str, as_of: dt.datetime = SYNC_AS_OF,
                   days: int = SYNC_DAYS) -> crm.Ingested:
    """Typed changes of one object modified after the sync cutoff."""
    ingested = crm.ingest_records(pages, object_name)
    return crm.Ingested(projections.modified_since(ingested.records, as_of, days, crm.MODIFIED), ingested.quarantine)


def sync_object(stored: DataFrame, pages: DataFrame, object_name: str) -> tuple[DataFrame, DataFrame]:
    """Field-wise sync of one object's changes into its stored table: (merge-state rows, quarantine)."""
    changes = recent_changes(pages, object_name)
    state = merge.sync_fields(stored, changes.records, crm.KEY, crm.field_names(object_name), crm.MODIFIED)
    return state, changes.quarantine


def sync_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the Opportunity change feed field by field; the result goes to a new folder."""
    out = run_dir(spark, "sync_opportunity")
    state, quarantine = sync_object(_stored(spark, tables_dir, "Opportunity"), table(spark, tables_dir, "crm_pages"),
                                    "Opportunity")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    synced = materialize(merge.state_values(state, crm.KEY, crm.field_names("Opportunity")), f"{out}/table")
    return synced.select(*crm.snapshot_columns("Opportunity"))


def sync_all(spark: SparkSession, tables_dir: str, out: str) -> dict[str, DataFrame]:
    """Sync the five objects into ``out/<table>``; quarantine goes to ``out/quarantine``."""
    pages = table(spark, tables_dir, "crm_pages")
    synced, quarantined = {}, [crm.unknown_object_pages(pages)]
    for object_name, table_name in crm.OBJECT_TABLES.items():
        state, quarantine = sync_object(_stored(spark, tables_dir, object_name), pages, object_name)
        quarantined.append(quarantine)
        values = merge.state_values(state, crm.KEY, crm.field_names(object_name))
        synced[table_name] = materialize(values, f"{out}/{table_name}")
    bad = quarantined[0]
    for q in quarantined[1:]:
        bad = bad.unionByName(q)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return synced


def sync_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync all five CRM objects from the change feed, then report the funnel by stage."""
    synced = sync_all(spark, tables_dir, run_dir(spark, "sync_all"))
    return sales.stage_report(synced["crm_opportunity"], synced["crm_quote"], synced["crm_order"], fanout=True)


def opportunity_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods every opportunity spent in each stage, from its stored row and all landed changes."""
    changes = crm.ingest_records(table(spark, tables_dir, "crm_pages"), "Opportunity").records
    return history.value_periods(_stored(spark, tables_dir, "Opportunity"), changes, "StageName", crm.KEY, crm.MODIFIED)


def sync_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late changes of each object arrive, and what share of the late ones comes after newer values."""
    changes = projections.modified_since(crm.change_times(table(spark, tables_dir, "crm_pages")), SYNC_AS_OF, SYNC_DAYS, crm.MODIFIED)
    stored = [table(spark, tables_dir, name).select(F.lit(object_name).alias("object_name"), crm.KEY, crm.MODIFIED)
              for object_name, name in crm.OBJECT_TABLES.items()]
    return history.arrival_report(reduce(DataFrame.unionByName, stored), changes)


def find_missing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and opportunities that synced records refer to but that are not stored: what to fetch next."""
    synced = sync_all(spark, tables_dir, run_dir(spark, "sync_all"))
    missing = references.missing_records({name: synced[stored] for name, stored in crm.OBJECT_TABLES.items()}, REFERENCES, crm.KEY)
    return missing.select("object_name", crm.KEY, F.col("Contact").alias("contacts"), F.col("Opportunity").alias("opportunities"),
                          F.col("Quote").alias("quotes"), F.col("Order").alias("orders"))


# Reference SQL (DuckDB) for the report queries over the same tables.
SALES_BY_STAGE_SQL = """
SELECT o.StageName,
       count(DISTINCT o.Id) AS total_opportunities,
       sum(o.Amount) AS total_opportunity_amount,
       count(DISTINCT q.Id) AS total_quotes,
       sum(q.TotalPrice) AS total_quote_value,
       count(DISTINCT r.Id) AS total_orders,
       sum(r.TotalAmount) AS total_order_revenue
FROM crm_opportunity o
LEFT JOIN crm_quote q ON q.OpportunityId = o.Id
LEFT JOIN crm_order r ON r.OpportunityId = o.Id
GROUP BY o.StageName
"""

OPPORTUNITY_FUNNEL_BY_ACCOUNT_SQL = SALES_BY_STAGE_SQL.replace("o.StageName", "o.AccountId, o.StageName")

SALES_BY_STAGE_TRUE_TOTALS_SQL = """
WITH q AS (SELECT OpportunityId, count(*) AS n, sum(TotalPrice) AS s FROM crm_quote
           WHERE OpportunityId IS NOT NULL GROUP BY OpportunityId),
     r AS (SELECT OpportunityId, count(*) AS n, sum(TotalAmount) AS s FROM crm_order
           WHERE OpportunityId IS NOT NULL GROUP BY OpportunityId)
SELECT o.StageName,
       count(*) AS total_opportunities,
       sum(o.Amount) AS total_opportunity_amount,
       CAST(coalesce(sum(q.n), 0) AS BIGINT) AS total_quotes,
       sum(q.s) AS total_quote_value,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS total_orders,
       sum(r.s) AS total_order_revenue
FROM crm_opportunity o
LEFT JOIN q ON q.OpportunityId = o.Id
LEFT JOIN r ON r.OpportunityId = o.Id
GROUP BY o.StageName
"""

OPPORTUNITY_DETAIL_SQL = """
SELECT o.Id AS opportunity_id, o.StageName AS stage_name, o.Amount AS amount,
       q.Id AS quote_id, q.TotalPrice AS total_price, r.Id AS order_id, r.TotalAmount AS total_amount
FROM crm_opportunity o
LEFT JOIN crm_quote q ON q.OpportunityId = o.Id
LEFT JOIN crm_order r ON r.OpportunityId = o.Id
"""

MODIFIED_SINCE_SQL = """
SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate
FROM crm_opportunity
WHERE LastModifiedDate > TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

SELECT_FIELDS_SQL = "SELECT Id, Name FROM crm_account"

STORED_OPPORTUNITY_SQL = """
SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate FROM crm_opportunity
"""

STORED_QUOTE_SQL = """
SELECT Id, QuoteNumber, OpportunityId, TotalPrice, Status, ExpirationDate, IsSyncing, LastModifiedDate FROM crm_quote
"""

# Reference SQL (DuckDB) for ingest, upsert and sync, generated from the object schemas.
_SQL_TYPES = {"double": "DOUBLE", "timestamp": "TIMESTAMPTZ"}


def _typed_sql(name: str, kind: str) -> str:
    raw = f"json_extract_string(rec, '$.{name}')"
    if kind == "string":
        return f"{raw} AS {name}"
    if kind == "boolean":
        return f"CASE {raw} WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    return f"TRY_CAST({raw} AS {_SQL_TYPES[kind]}) AS {name}"


def records_sql(object_name: str) -> str:
    """CTEs ending in ``t``: typed records of the object's valid pages, Id not yet checked."""
    fields = [("Id", "string"), *crm.OBJECT_FIELDS[object_name], ("LastModifiedDate", "timestamp")]
    typed = ",\n             ".join(_typed_sql(n, k) for n, k in fields)
    return f"""
WITH p AS (SELECT page_id, fetched_at, query, body FROM crm_pages
           WHERE object_name = '{object_name}' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT page_id, fetched_at, query, unnest(json_extract(body, '$.records[*]')) AS rec,
             CAST(generate_subscripts(json_extract(body, '$.records[*]'), 1) - 1 AS INTEGER) AS record_idx FROM p),
t AS (SELECT page_id, record_idx, fetched_at, query,
             {typed}
      FROM r WHERE json_type(rec) = 'OBJECT')
"""


def sync_sql(object_name: str) -> str:
    """The field-wise sync of one object's changes into its stored table."""
    fields = crm.field_names(object_name)
    table_name = crm.OBJECT_TABLES[object_name]
    cols = ", ".join(fields)
    flags_stored = ", ".join(f"true AS c_{f}" for f in fields)
    flags_change = ", ".join(f"list_contains(carried, '{f}')" for f in fields)
    picks = ",\n       ".join(f"arg_max_null({f}, o) FILTER (WHERE c_{f}) AS {f}" for f in fields)
    return records_sql(object_name) + rf""",
ch AS (SELECT *, list_transform(string_split(regexp_extract(query, '(?i)^\s*select\s+(.*?)\s+from\s', 1), ','),
                                lambda x: trim(x)) AS carried
       FROM t WHERE coalesce(Id, '') <> '' AND LastModifiedDate > TIMESTAMPTZ '2026-03-03 00:00:00+00'),
c AS (SELECT Id, {cols}, LastModifiedDate,
             struct_pack(ts := LastModifiedDate, ch := 0, f := TIMESTAMPTZ '1900-01-01 00:00:00+00', p := -1, r := -1) AS o,
             {flags_stored}
      FROM {table_name}
      UNION ALL
      SELECT Id, {cols}, LastModifiedDate,
             struct_pack(ts := LastModifiedDate, ch := 1, f := fetched_at, p := page_id, r := record_idx),
             {flags_change}
      FROM ch)
SELECT Id,
       {picks},
       max(LastModifiedDate) AS LastModifiedDate
FROM c GROUP BY Id
"""


INGEST_RECORDS_SQL = records_sql("Opportunity") + """
SELECT page_id, record_idx, Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate
FROM t WHERE coalesce(Id, '') <> ''
"""

UPSERT_SQL = records_sql("Opportunity") + """,
u AS (SELECT * FROM t WHERE coalesce(Id, '') <> ''
        AND regexp_matches(query, '(?i)select\\s+.*\\bName\\b.*\\bAmount\\b.*\\bStageName\\b.*\\bCloseDate\\b.*\\bAccountId\\b.*\\s+from\\s')),
c AS (SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate,
             0 AS is_change, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS page_id, NULL::INTEGER AS record_idx
      FROM crm_opportunity
      UNION ALL
      SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate, 1, fetched_at, page_id, record_idx FROM u)
SELECT Id, Name, Amount, StageName, CloseDate, AccountId, LastModifiedDate FROM c
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC NULLS LAST, is_change DESC,
                                                    fetched_at DESC NULLS LAST, page_id DESC NULLS LAST,
                                                    record_idx DESC NULLS LAST) = 1
"""

SYNC_CHANGES_SQL = sync_sql("Opportunity")

SYNC_AND_REPORT_SQL = f"""
WITH so AS ({sync_sql("Opportunity")}),
     sq AS ({sync_sql("Quote")}),
     sr AS ({sync_sql("Order")})
SELECT o.StageName,
       count(DISTINCT o.Id) AS total_opportunities,
       sum(o.Amount) AS total_opportunity_amount,
       count(DISTINCT q.Id) AS total_quotes,
       sum(q.TotalPrice) AS total_quote_value,
       count(DISTINCT r.Id) AS total_orders,
       sum(r.TotalAmount) AS total_order_revenue
FROM so o
LEFT JOIN sq q ON q.OpportunityId = o.Id
LEFT JOIN sr r ON r.OpportunityId = o.Id
GROUP BY o.StageName
"""

OPPORTUNITY_STAGE_HISTORY_SQL = records_sql("Opportunity") + r""",
o AS (SELECT Id, StageName, LastModifiedDate AS since, 0 AS is_change, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS page_id,
             NULL::INTEGER AS record_idx FROM crm_opportunity
      UNION ALL
      SELECT Id, StageName, LastModifiedDate, 1, fetched_at, page_id, record_idx FROM t
      WHERE coalesce(Id, '') <> '' AND LastModifiedDate IS NOT NULL AND list_contains(list_transform(
          string_split(regexp_extract(query, '(?i)^\s*select\s+(.*?)\s+from\s', 1), ','), lambda x: trim(x)), 'StageName')),
i AS (SELECT Id, StageName, since FROM o
      QUALIFY row_number() OVER (PARTITION BY Id, since ORDER BY is_change DESC, fetched_at DESC, page_id DESC, record_idx DESC) = 1),
s AS (SELECT * FROM i WINDOW w AS (PARTITION BY Id ORDER BY since)
      QUALIFY row_number() OVER w = 1 OR StageName IS DISTINCT FROM lag(StageName) OVER w)
SELECT Id, StageName, since AS valid_from, lead(since) OVER (PARTITION BY Id ORDER BY since) AS valid_to FROM s
"""


def _arrivals_sql(object_name: str) -> str:
    return records_sql(object_name) + f"""
SELECT '{object_name}' AS object_name, Id, LastModifiedDate AS at, fetched_at, page_id, record_idx FROM t
WHERE coalesce(Id, '') <> '' AND LastModifiedDate > TIMESTAMPTZ '2026-03-03 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY Id, LastModifiedDate ORDER BY fetched_at, page_id, record_idx) = 1"""


SYNC_LAG_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT * FROM ({_arrivals_sql(name)})" for name in crm.OBJECT_TABLES)}),
s AS ({" UNION ALL ".join(f"SELECT '{name}' AS object_name, Id, LastModifiedDate AS at FROM {stored}" for name, stored in crm.OBJECT_TABLES.items())}),
j AS (SELECT c.object_name, epoch_us(c.fetched_at) / 1e6 - epoch_us(c.at) / 1e6 AS delay,
             coalesce(s.at > c.at, false) OR coalesce(max(c.at) OVER (PARTITION BY c.object_name, c.Id ORDER BY fetched_at, page_id, record_idx
                                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > c.at, false) AS lost
      FROM c LEFT JOIN s ON s.object_name = c.object_name AND s.Id = c.Id)
SELECT object_name, count(*) FILTER (WHERE NOT lost) AS applied_changes, avg(delay) FILTER (WHERE NOT lost) AS mean_delay_seconds,
       max(delay) FILTER (WHERE NOT lost) AS max_delay_seconds, count(*) FILTER (WHERE delay > 604800) AS late_changes,
       count(*) FILTER (WHERE delay > 604800 AND lost) AS late_lost,
       count(*) FILTER (WHERE delay > 604800 AND lost) / nullif(count(*) FILTER (WHERE delay > 604800), 0) AS late_lost_share
FROM j GROUP BY object_name
"""

FIND_MISSING_RECORDS_SQL = f"""
WITH a AS ({sync_sql("Account")}), c AS ({sync_sql("Contact")}), o AS ({sync_sql("Opportunity")}),
     q AS ({sync_sql("Quote")}), r AS ({sync_sql("Order")}),
n AS (SELECT 'Account' AS object_name, AccountId AS Id, 'c' AS kind FROM c
      UNION ALL SELECT 'Account', AccountId, 'o' FROM o
      UNION ALL SELECT 'Account', AccountId, 'r' FROM r
      UNION ALL SELECT 'Opportunity', OpportunityId, 'q' FROM q
      UNION ALL SELECT 'Opportunity', OpportunityId, 'r' FROM r)
SELECT object_name, Id, count(*) FILTER (WHERE kind = 'c') AS contacts, count(*) FILTER (WHERE kind = 'o') AS opportunities,
       count(*) FILTER (WHERE kind = 'q') AS quotes, count(*) FILTER (WHERE kind = 'r') AS orders
FROM n
WHERE Id <> '' AND (object_name, Id) NOT IN (SELECT ('Account', Id) FROM a UNION ALL SELECT ('Opportunity', Id) FROM o)
GROUP BY object_name, Id
"""
