"""What change records tell about time: the periods a field held a value, and how late changes arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.merge import change_order, stored_order
from lakeforge.operators.runs import equal_runs

#: A change is late when it took longer than the span that change queries ask for.
LATE_DAYS = 7


def _day(at: Column) -> Column:
    return F.date_trunc("day", at)


def value_periods(stored: DataFrame, changes: DataFrame, field: str, key: str = "Id", modified: str = "LastModifiedDate") -> DataFrame:
    """``(key, field, valid_from, valid_to)``: the periods in which ``field`` held one value.

    A stored row and every change that carries the field hold from their
    modification time.  Of several at one instant the best by merge order
    counts.  The latest period has no end.  Rows without a key or time are
    left out.
    """
    seen = stored.select(key, F.col(modified).alias("at"), F.struct(field).alias("held"), stored_order(modified).alias("order")).unionByName(
        changes.where(F.array_contains("carried", field))
        .select(key, F.col(modified).alias("at"), F.struct(field).alias("held"), change_order(modified).alias("order")))
    # One shuffle by key and day serves the choice per instant and the runs within a day.
    instants = (seen.where(F.col(key).isNotNull() & F.col("at").isNotNull()).withColumn("day", _day(F.col("at"))).repartition(key, "day")
                .groupBy(key, "day", "at").agg(F.max_by("held", "order").alias("held")).select(key, "day", "at", F.col(f"held.{field}").alias(field)))
    return equal_runs(instants, [key], "day", "at", field).select(
        key, field, F.col("first").alias("valid_from"), F.col("next").alias("valid_to"))


def arrival_report(stored: DataFrame, changes: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per object how long changes took to arrive, and how many late ones lost to a newer row.

    ``stored`` is ``(object_name, Id, LastModifiedDate)``; ``changes`` has
    ``fetched_at``, ``page_id`` and ``record_idx`` too.  Changes with equal id
    and modification time are one, the first to arrive.  A change is lost if
    the stored row, or a change of the same id that arrived before, was
    modified later.  The latest modification so far is found per day of
    arrival first, so an id with very many changes is split over tasks.
    """
    record = ["object_name", "Id"]
    arrival = F.struct("fetched_at", "page_id", "record_idx")
    first = (changes.groupBy(*record, "LastModifiedDate").agg(F.min(arrival).alias("arrival"))
             .withColumn("day", _day(F.col("arrival.fetched_at"))))
    before = Window.partitionBy(*record, "day").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("newest", F.max("LastModifiedDate").over(before))

    # A stored row counts as having arrived before all changes.
    days = first.groupBy(*record, "day").agg(F.max("LastModifiedDate").alias("top")).unionByName(
        stored.select(*record, F.lit(None).cast("timestamp").alias("day"), F.col("LastModifiedDate").alias("top")))
    earlier = Window.partitionBy(*record).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("newest_earlier", F.max("top").over(earlier)).where("day is not null").drop("top")

    delay = (F.unix_micros("arrival.fetched_at") - F.unix_micros("LastModifiedDate")) / 1e6
    judged = first.join(days, [*record, "day"]).select(
        "object_name", delay.alias("delay"),
        F.coalesce(F.greatest("newest", "newest_earlier") > F.col("LastModifiedDate"), F.lit(False)).alias("lost"))
    late = F.col("delay") > late_days * 86_400
    counts = judged.groupBy("object_name").agg(
        F.count_if(~F.col("lost")).alias("applied_changes"),
        F.avg(F.when(~F.col("lost"), F.col("delay"))).alias("mean_delay_seconds"),
        F.max(F.when(~F.col("lost"), F.col("delay"))).alias("max_delay_seconds"),
        F.count_if(late).alias("late_changes"), F.count_if(late & F.col("lost")).alias("late_lost"))
    return counts.withColumn("late_lost_share", F.try_divide("late_lost", "late_changes"))
