"""Sales funnel: opportunities joined to their quotes and orders, reported by stage.

The stage report never materialises the opportunity x quote x order fan-out.
Quotes and orders are first reduced to one row per opportunity (count and
sum, combined map-side), then joined to the opportunities on their unique Id.
The fan-out sums the original report computes follow from multiplicities:
an opportunity with q quotes and o orders contributes its amount
max(1,q)*max(1,o) times, each quote max(1,o) times and each order max(1,q)
times.  This needs unique Ids, which stored snapshots have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["total_opportunities", "total_opportunity_amount", "total_quotes",
                  "total_quote_value", "total_orders", "total_order_revenue"]


def opportunity_detail(opportunities: DataFrame, quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join of opportunities to quotes and to orders: one row per combination."""
    opp = opportunities.select(F.col("Id").alias("opportunity_id"), F.col("StageName").alias("stage_name"),
                               F.col("Amount").alias("amount"))
    q = (quotes.where(F.col("OpportunityId").isNotNull())
         .select(F.col("OpportunityId").alias("_q_opp"), F.col("Id").alias("quote_id"),
                 F.col("TotalPrice").alias("total_price")))
    o = (orders.where(F.col("OpportunityId").isNotNull())
         .select(F.col("OpportunityId").alias("_o_opp"), F.col("Id").alias("order_id"),
                 F.col("TotalAmount").alias("total_amount")))
    return (opp.join(q, opp.opportunity_id == q._q_opp, "left")
            .join(o, opp.opportunity_id == o._o_opp, "left")
            .select("opportunity_id", "stage_name", "amount", "quote_id", "total_price", "order_id", "total_amount"))


def _children_per_opportunity(children: DataFrame, value: str, prefix: str) -> DataFrame:
    return (children.where(F.col("OpportunityId").isNotNull())
            .groupBy(F.col("OpportunityId").alias(f"{prefix}_opp"))
            .agg(F.count("Id").alias(f"{prefix}_n"), F.sum(value).alias(f"{prefix}_sum")))


def stage_report(opportunities: DataFrame, quotes: DataFrame, orders: DataFrame, fanout: bool = True,
                 by: tuple[str, ...] = ("StageName",)) -> DataFrame:
    """Opportunities, quotes and orders by ``StageName``, or by the opportunity columns in ``by``.

    ``fanout=True`` gives the sums over the rows of the left join, as the
    original report computes them; ``fanout=False`` sums every entity once.
    Counts are of distinct Ids either way; NULL is a group of its own.
    """
    opp = opportunities.select("Id", *by, "Amount")
    q = _children_per_opportunity(quotes, "TotalPrice", "q")
    o = _children_per_opportunity(orders, "TotalAmount", "o")
    joined = (opp.join(q, opp.Id == q.q_opp, "left").join(o, opp.Id == o.o_opp, "left")
              .select("Id", *by, "Amount",
                      F.coalesce("q_n", F.lit(0)).alias("q_n"), "q_sum",
                      F.coalesce("o_n", F.lit(0)).alias("o_n"), "o_sum"))
    if fanout:
        rows_q = F.greatest(F.col("q_n"), F.lit(1))
        rows_o = F.greatest(F.col("o_n"), F.lit(1))
        amount = F.col("Amount") * rows_q * rows_o
        quote_value = F.col("q_sum") * rows_o
        order_revenue = F.col("o_sum") * rows_q
    else:
        amount, quote_value, order_revenue = F.col("Amount"), F.col("q_sum"), F.col("o_sum")
    return (joined.groupBy(*by)
            .agg(F.count("Id").alias("total_opportunities"),
                 F.sum(amount).alias("total_opportunity_amount"),
                 F.sum("q_n").cast("bigint").alias("total_quotes"),
                 F.sum(quote_value).alias("total_quote_value"),
                 F.sum("o_n").cast("bigint").alias("total_orders"),
                 F.sum(order_revenue).alias("total_order_revenue"))
            .select(*by, *REPORT_COLUMNS))
