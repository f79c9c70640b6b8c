"""Standalone job that computes monthly customer retention by first-order cohort.

Usage: cohort_retention.py ORDERS OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def compute_retention(orders: DataFrame) -> DataFrame:
    """Compute retention by cohort and months since the first order.

    Orders are pre-aggregated per customer and month, so each window partition has at most one row per month.
    """
    cohort = F.col("cohort_month")
    month = F.col("month")
    months_since = (
        12 * (F.year(month) - F.year(cohort)) + F.month(month) - F.month(cohort)
    )
    return (
        orders.dropna(subset=["o_custkey", "o_orderdate"])
        .groupBy(
            "o_custkey",
            F.trunc(F.col("o_orderdate").cast("date"), "month").alias("month"),
        )
        .count()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("o_custkey")))
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(F.sum("count").alias("order_count"), F.count("*").alias("customers"))
        .withColumn(
            "retention",
            F.col("customers") / F.max("customers").over(Window.partitionBy(cohort)),
        )
    )


if __name__ == "__main__":
    source, output = sys.argv[1:]
    spark = SparkSession.builder.appName("cohort-retention").getOrCreate()
    compute_retention(spark.read.parquet(source)).write.parquet(
        output, mode="overwrite"
    )
    spark.stop()
