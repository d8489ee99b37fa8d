"""Stored summaries per delivery that can be merged, so that questions over many deliveries read no records.

A distinct count keeps a HyperLogLog sketch, a distribution a KLL sketch. Both have a bounded size and merge
without losing accuracy. One set answers for the customers delivered in any range of months; the other tells
how far each new delivery departs from everything before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnlake.plans import models
from churnlake.sources import catalog

CUSTOMERS, SUBSCRIPTIONS = "customer_delivery_summaries", "subscription_delivery_summaries"
#: Sizes of the sketches: below 1% standard error for distinct counts, below 0.2% rank error for distributions.
DISTINCT_SIZE, RANK_SIZE = 15, 2000
NUMERIC = ("account_length", "vmail_message", "day_mins", "day_calls", "eve_mins", "night_mins", "intl_mins", "intl_calls", "custserv_calls")
#: Distributions are compared at this many quantiles of both sides.
POINTS = 1000
#: Two samples of one distribution exceed this many root mean sizes about once in a thousand times.
DRIFT_LIMIT = 1.95


def store_customer_summaries(spark: SparkSession, raw_customers: DataFrame, landing: DataFrame) -> DataFrame:
    """Write one row per customer delivery: its month, rows, e-mail sketch and spend sketch."""
    months = landing.select("delivery_id", F.trunc("delivered_at", "MM").alias("month"))
    rows = models.clean_customers(raw_customers, ("delivery_id", "email", "yearly_amount_spent_usd")).join(months, "delivery_id")
    summaries = rows.groupBy("delivery_id", "month").agg(
        F.count("*").alias("customer_rows"),
        F.hll_sketch_agg("email", DISTINCT_SIZE).alias("emails"),
        F.kll_sketch_agg_double(F.col("yearly_amount_spent_usd").cast("double"), RANK_SIZE).alias("spend"),
    )
    return catalog.replace_table(summaries, "silver", CUSTOMERS)


def figures_by_month_range(summaries: DataFrame) -> DataFrame:
    """Rows, distinct e-mails and spend quantiles for every range of months that have deliveries."""
    merged = (F.hll_union_agg("emails").alias("emails"), F.kll_merge_agg_double("spend").alias("spend"), F.sum("customer_rows").alias("customer_rows"))
    months = F.collect_set("month").over(Window.partitionBy())  # one row per month
    ranges = (
        summaries.groupBy("month").agg(*merged).withColumn("months", months)
        .withColumn("from_month", F.explode(F.filter("months", lambda x: x <= F.col("month"))))
        .withColumn("to_month", F.explode(F.filter("months", lambda x: x >= F.col("month"))))
    )
    priced = F.kll_sketch_get_n_double("spend") > 0
    quantiles = [F.when(priced, F.kll_sketch_get_quantile_double("spend", F.lit(x))).alias(f"spend_p{round(100 * x)}") for x in (0.5, 0.9)]
    return ranges.groupBy("from_month", "to_month").agg(*merged).select(
        "from_month", "to_month", "customer_rows", F.hll_sketch_estimate("emails").alias("distinct_emails_estimate"), *quantiles
    )


def store_subscription_summaries(spark: SparkSession, raw_subscriptions: DataFrame, landing: DataFrame) -> DataFrame:
    """Write one row per subscription delivery and numeric column: when it arrived and the sketch of its values."""
    values = F.explode(F.array(*(F.struct(F.lit(x).alias("column_name"), F.nanvl(F.col(x).cast("double"), F.lit(None)).alias("value")) for x in NUMERIC)))
    summaries = (
        raw_subscriptions.select("delivery_id", values.alias("found")).groupBy("delivery_id", F.col("found.column_name").alias("column_name"))
        .agg(F.kll_sketch_agg_double("found.value", RANK_SIZE).alias("sketch"))
        .join(landing.select("delivery_id", "delivered_at"), "delivery_id", "left")
    )
    return catalog.replace_table(summaries, "silver", SUBSCRIPTIONS)


@F.pandas_udf(DoubleType())
def greatest_gap(own: pd.Series, other: pd.Series) -> pd.Series:
    """The greatest difference between two distributions, each given by as many evenly spaced quantiles."""

    def gap(a: np.ndarray, b: np.ndarray) -> float:
        at = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, at, "right") - np.searchsorted(b, at, "right")).max() / len(a))

    return pd.Series([gap(a, b) for a, b in zip(own, other)], dtype=float)


def delivery_drift(summaries: DataFrame) -> DataFrame:
    """Per delivery and column, the greatest gap between the shares of its values and of all earlier ones below any number."""
    before = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("delivered_at"), "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = summaries.withColumn("earlier", F.kll_merge_agg_double("sketch").over(before)).select(
        "*", F.kll_sketch_get_n_double("sketch").alias("n"), F.coalesce(F.kll_sketch_get_n_double("earlier"), F.lit(0)).cast("long").alias("m")
    )
    ranks = F.array(*(F.lit((x + 0.5) / POINTS) for x in range(POINTS)))
    compared = sizes.where("n > 0 and m > 0").withColumn(
        "distance", greatest_gap(*(F.kll_sketch_get_quantile_double(x, ranks) for x in ("sketch", "earlier")))
    )
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    judged = compared.withColumn("drifted", F.col("distance") > DRIFT_LIMIT * F.sqrt((n + m) / (n * m)))
    open_ = sizes.where("n = 0 or m = 0").select("*", F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("drifted"))
    columns = ("delivery_id", "column_name", F.col("n").alias("delivery_values"), F.col("m").alias("earlier_values"), "distance", "drifted")
    return judged.select(*columns).unionByName(open_.select(*columns))
