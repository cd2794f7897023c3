"""Cloud resource inventory from landed listing responses.

A landed page is ``(page_id, account_id, service, region, page_no,
fetched_at, body, error)``.  Bodies are parsed as variants, so a field of an
unexpected type gives NULL and costs no other resource of its page.  One scan
lists the resources of all services, whatever the number of accounts, regions
and continuation pages.  Failed pages and bodies that are not valid JSON
become error rows; discovery never stops on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOURCE_COLUMNS = ["service", "account_id", "region", "resource_id", "detail", "state"]


@dataclass(frozen=True)
class Listing:
    """How one service lists its resources; each output column is ``(name, path in an entry)``."""

    array: str                              # key of the list of entries
    id: tuple[str, str]
    detail: tuple[str, str] | None = None
    state: tuple[str, str] | None = None
    inner: str | None = None                # key of the list inside each entry that holds the resources
    regional: bool = True
    unnamed: bool = False                   # whether an entry without an id is a resource too

    def entries(self) -> str:
        """SQL for the resources of a parsed body, as an array of ``(id, detail, state, unnamed)``."""
        items = f"try_variant_get(parsed, '$.{self.array}', 'array<variant>')"
        if self.inner:
            inner = f"try_variant_get(o, '$.{self.inner}', 'array<variant>')"
            items = f"flatten(transform({items}, o -> coalesce({inner}, cast(array() as array<variant>))))"
        fields = ", ".join(f"{self._field(column)} as {name}" for name, column in
                           (("id", self.id), ("detail", self.detail), ("state", self.state)))
        fields += f", {'schema_of_variant(e) like \'OBJECT%\'' if self.unnamed else 'false'} as unnamed"
        return f"transform({items}, e -> struct({fields}))"

    @staticmethod
    def _field(column: tuple[str, str] | None) -> str:
        return f"try_variant_get(e, '{column[1]}', 'string')" if column else "cast(null as string)"


LISTINGS = {
    "ec2": Listing("Reservations", ("instance_id", "$.InstanceId"), ("type", "$.InstanceType"),
                   ("state", "$.State.Name"), inner="Instances", unnamed=True),
    "rds": Listing("DBInstances", ("db_instance_id", "$.DBInstanceIdentifier"), ("engine", "$.Engine"),
                   ("status", "$.DBInstanceStatus"), unnamed=True),
    "s3": Listing("Buckets", ("bucket_name", "$.Name"), regional=False),
    "lambda": Listing("Functions", ("function_name", "$.FunctionName"), ("runtime", "$.Runtime")),
    "ecs": Listing("clusterArns", ("cluster_arn", "$")),
    "eks": Listing("clusters", ("cluster_name", "$")),
    "dynamodb": Listing("TableNames", ("table_name", "$")),
    "cloudwatch": Listing("MetricAlarms", ("alarm_name", "$.AlarmName"), state=("state", "$.StateValue"), unnamed=True),
}


def resource_rows(pages: DataFrame) -> DataFrame:
    """Every service's resources in one shape (``RESOURCE_COLUMNS``).

    One row per service, account, region and id, with the values of the latest
    page, then the greatest page id, then the last occurrence.  Instances,
    databases and alarms without an id are kept, each as a row of its own.
    Global listings have no region.
    """
    entries, region = F.lit(None), F.col("region")
    for service, listing in LISTINGS.items():
        entries = F.when(F.col("service") == service, F.expr(listing.entries())).otherwise(entries)
        if not listing.regional:
            region = F.when(F.col("service") != service, region)
    listed = (pages.where(F.col("error").isNull()).withColumn("parsed", F.try_parse_json("body"))
              .select("service", "account_id", region.alias("region"), "fetched_at", "page_id",
                      F.posexplode(entries).alias("pos", "r"))
              .where("r.id is not null or r.unnamed"))
    own = F.when(F.col("r.id").isNull(), F.struct("page_id", "pos"))
    return (listed.groupBy("service", "account_id", "region", F.col("r.id").alias("resource_id"), own.alias("own"))
            .agg(F.max_by("r", F.struct("fetched_at", "page_id", "pos")).alias("r"))
            .select("service", "account_id", "region", "resource_id", "r.detail", "r.state"))


def _flatten(pages: DataFrame, service: str) -> DataFrame:
    """The resources of one service under that service's own column names."""
    listing = LISTINGS[service]
    names = {"resource_id": listing.id, "detail": listing.detail, "state": listing.state}
    return resource_rows(pages.where(F.col("service") == service)).select(
        "account_id", *(["region"] if listing.regional else []),
        *[F.col(column).alias(name[0]) for column, name in names.items() if name])


def flatten_instances(pages: DataFrame) -> DataFrame:
    """``Reservations[].Instances[]`` to ``(account_id, region, instance_id, type, state)``."""
    return _flatten(pages, "ec2")


def flatten_databases(pages: DataFrame) -> DataFrame:
    """``DBInstances[]`` to ``(account_id, region, db_instance_id, engine, status)``."""
    return _flatten(pages, "rds")


def flatten_functions(pages: DataFrame) -> DataFrame:
    """``Functions[]`` to ``(account_id, region, function_name, runtime)``; no runtime gives NULL."""
    return _flatten(pages, "lambda")


def flatten_alarms(pages: DataFrame) -> DataFrame:
    """``MetricAlarms[]`` to ``(account_id, region, alarm_name, state)``."""
    return _flatten(pages, "cloudwatch")


def flatten_buckets(pages: DataFrame) -> DataFrame:
    """``Buckets[].Name`` to one row per ``(account_id, bucket_name)``: listings are global."""
    return _flatten(pages, "s3")


def flatten_container_clusters(pages: DataFrame) -> DataFrame:
    """``clusterArns[]`` to ``(account_id, region, cluster_arn)``."""
    return _flatten(pages, "ecs")


def flatten_kubernetes_clusters(pages: DataFrame) -> DataFrame:
    """``clusters[]`` to ``(account_id, region, cluster_name)``."""
    return _flatten(pages, "eks")


def flatten_kv_tables(pages: DataFrame) -> DataFrame:
    """``TableNames[]`` to ``(account_id, region, table_name)``."""
    return _flatten(pages, "dynamodb")


def _null(type_name: str = "string") -> Column:
    return F.lit(None).cast(type_name)


def error_rows(pages: DataFrame) -> DataFrame:
    """One row per failed page or page whose body is not valid JSON."""
    return (pages.where(F.col("error").isNotNull() | F.try_parse_json("body").isNull())
            .select("page_id", "service", "account_id", "region",
                    F.coalesce(F.col("error"), F.lit("body is not valid JSON")).alias("error")))


def union_resources(pages: DataFrame) -> DataFrame:
    """Resource rows and error rows in one frame; see ``resource_rows`` and ``error_rows``."""
    resources = resource_rows(pages).select(*RESOURCE_COLUMNS, _null("bigint").alias("page_id"),
                                            _null().alias("error"))
    errors = error_rows(pages).select("service", "account_id", "region", _null().alias("resource_id"),
                                      _null().alias("detail"), _null().alias("state"), "page_id", "error")
    return resources.unionByName(errors)


def service_inventory(resources: DataFrame) -> DataFrame:
    """Distinct resource ids per ``(service, account_id, region)``, sorted by code point."""
    ids = resources.select("service", "account_id", "region", "resource_id").distinct()
    return (ids.groupBy("service", "account_id", "region")
            .agg(F.count("resource_id").alias("resource_count"), F.sort_array(F.collect_list("resource_id")).alias("resource_ids")))


def inventory_json(resources: DataFrame) -> DataFrame:
    """One JSON document per ``(service, account_id)``: region (``global`` for buckets) to resources."""
    entries = (resources.select("service", "account_id", F.coalesce("region", F.lit("global")).alias("region"),
                                F.struct(F.col("resource_id").alias("id"), "detail", "state").alias("r"))
               .dropDuplicates(["service", "account_id", "region", "r"]))
    per_region = (entries.groupBy("service", "account_id", "region")
                  .agg(F.sort_array(F.collect_list("r")).alias("resources")))
    return (per_region.groupBy("service", "account_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("region", "resources"))).alias("m"))
            .select("service", "account_id", F.to_json("m").alias("json")))
