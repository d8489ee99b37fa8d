"""Fact-to-dimension joins.

The warehouse has one star join: subscriptions to customers on
``customer_id``. Subscriptions only point at customers 1..modulus, so the
useful part of the dimension never holds more than ``modulus`` rows whatever
the data volume. The joins drop the rest and force no strategy: Spark
broadcasts the dimension side where its size in bytes allows that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_side(dim: DataFrame, key: str, max_key: int | None) -> DataFrame:
    """The rows of ``dim`` with ``key <= max_key``; all rows where no bound is known."""
    return dim if max_key is None else dim.where(F.col(key) <= F.lit(max_key))


def star_join(
    fact: DataFrame, dim: DataFrame, key: str = "customer_id", max_key: int | None = None
) -> DataFrame:
    """Inner equi-join: fact columns, then the dimension's other columns.

    Facts with a NULL or unmatched key drop out; dimension values repeat on
    each matching fact. ``max_key`` is an upper bound on the fact's key values
    (and the dimension's keys are unique 1..N); it lets the join drop
    dimension rows no fact can reach.
    """
    dim_cols = [c for c in dim.columns if c != key]
    joined = fact.join(bounded_side(dim, key, max_key), key, "inner")
    return joined.select(*fact.columns, *dim_cols)


def matched_facts(
    fact: DataFrame, dim: DataFrame, key: str = "customer_id", max_key: int | None = None
) -> DataFrame:
    """Facts whose key exists in the dimension, with no dimension column.

    A left-semi join: each fact appears once however many dimension rows match.
    """
    return fact.join(bounded_side(dim.select(key), key, max_key), key, "left_semi").select(*fact.columns)


def orphan_facts(
    fact: DataFrame, dim: DataFrame, key: str = "customer_id", max_key: int | None = None
) -> DataFrame:
    """Facts whose non-NULL key matches no dimension row (a left-anti join)."""
    keyed = fact.where(F.col(key).isNotNull())
    return keyed.join(bounded_side(dim.select(key), key, max_key), key, "left_anti").select(*fact.columns)
