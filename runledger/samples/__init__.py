"""Sample job submissions: the programs below, plus the SQL and properties files in this package."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import finite_or_null
from runledger.jobs.schedules import Schedule
from runledger.operators.relational import word_count


def count_words(text_lines: DataFrame) -> DataFrame:
    """Count the occurrences of each word in lines read from text files."""
    return word_count(text_lines, "value")


def orders_per_customer(
    orders: DataFrame, customers: DataFrame, **params: str
) -> DataFrame:
    """Summarize each customer's orders in the schedule window. Aggregating before the join limits data skew."""
    totals = (
        Schedule.parse(params)
        .window(orders, "o_orderdate")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.count("*").alias("order_count"),
            F.max("o_orderdate").alias("last_order_at"),
            F.sum(finite_or_null("o_totalprice")).alias("total_price"),
        )
    )
    return customers.select("c_custkey", "c_name", "c_mktsegment").join(
        totals, "c_custkey"
    )


def events_by_type(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct users and total value per schedule time and event type, as a daily ``backfill`` task."""
    return events.groupBy("schedule_time", "event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("users"),
        F.sum(finite_or_null("value")).alias("total_value"),
    )
