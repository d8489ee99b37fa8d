"""Column profiles of raw tables: NULLs, blank and padded text, distinct values.

One pass: every row is unpivoted to one (column, value) pair per profiled
column and the pairs are counted, pre-aggregated in each task so a value
that fills a third of the table costs one row per task. Every figure then
follows from the pair counts: rows and NULLs by summing, distinct values by
counting the non-NULL pairs, blank and padded text by testing each distinct
value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, LongType, StringType, StructField, StructType

from churnlake.functions import is_blank, is_padded

PROFILE_COLUMNS = ("column_name", "rows", "nulls", "blank", "padded", "distinct_values")


def _as_text(df: DataFrame, name: str):
    """An exact text form of a value for distinct counting; -0.0 counts as 0.0."""
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def column_profile(df: DataFrame, columns) -> DataFrame:
    """One row per column of ``columns``, in the order given."""
    text = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in columns])
        ).alias("pair")
    ).select("pair.column_name", "pair.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_blank("value"), F.col("n"))), F.lit(0)).alias("blank"),
        F.coalesce(F.sum(F.when(is_padded("value"), F.col("n"))), F.lit(0)).alias("padded"),
    )
    order = df.sparkSession.createDataFrame(
        [(c, i, c in text) for i, c in enumerate(columns)],
        StructType(
            [
                StructField("column_name", StringType()),
                StructField("position", LongType()),
                StructField("text_column", BooleanType()),
            ]
        ),
    )
    joined = order.join(per_column, "column_name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.orderBy("position").select(
        "column_name",
        F.coalesce(F.col("rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), zero).cast("bigint").alias("nulls"),
        F.when(F.col("text_column"), F.coalesce(F.col("blank"), zero)).cast("bigint").alias("blank"),
        F.when(F.col("text_column"), F.coalesce(F.col("padded"), zero)).cast("bigint").alias("padded"),
        F.coalesce(F.col("distinct_values"), zero).cast("bigint").alias("distinct_values"),
    )
