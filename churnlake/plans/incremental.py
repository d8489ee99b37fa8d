"""Incremental warehouse refresh: newly delivered files reach silver, gold and the marts without a rebuild.

Keys are positions in file order, so a late file that sorts before others moves their keys, and the
customer each subscription is dealt. Silver therefore stores cleaned rows with their place in the delivery,
and an index of deliveries gives the keys (see ``key_index``). A refresh reads and cleans the new rows only,
adds them to bronze and silver and updates the index; rows of earlier deliveries stay as they are written.
The silver and gold relations are views over rows and index, so they show every refresh at once and equal a
full build over everything delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.keys import FILE_ORDER, file_order
from churnlake.plans import key_index, models, warehouse
from churnlake.plans.models import DEFAULT_MODULUS
from churnlake.sources import catalog

_SUBSCRIPTION_VALUES = tuple(c for c in models.STG_SUBSCRIPTION_COLUMNS if c not in ("subscription_id", "customer_id"))
_CUSTOMER_VALUES = tuple(c for c in models.STG_CUSTOMER_COLUMNS if c != "customer_id")


def clean_rows(raw_subscriptions: DataFrame, raw_customers: DataFrame) -> dict[str, DataFrame]:
    """Lineage and cleaned silver values of raw rows, by dataset."""
    subscriptions = models.clean_subscriptions(raw_subscriptions, (*file_order(raw_subscriptions), *_SUBSCRIPTION_VALUES))
    customers = models.clean_customers(raw_customers, (*file_order(raw_customers), *_CUSTOMER_VALUES))
    return {
        "subscriptions": subscriptions.toDF(*FILE_ORDER, *_SUBSCRIPTION_VALUES),
        "customers": customers.toDF(*FILE_ORDER, *_CUSTOMER_VALUES),
    }


def publish(spark: SparkSession, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Publish silver, gold and the marts as views over the stored rows and the index; return relation counts."""
    subscriptions = key_index.keyed_rows_sql("subscriptions", "subscription_id")
    customer = f"CAST(pmod(subscription_id - 1, {int(modulus)}) + 1 AS BIGINT) AS customer_id"
    values = ", ".join(_SUBSCRIPTION_VALUES)
    catalog.replace_view(spark, "silver", "stg_subscriptions", f"SELECT subscription_id, {customer}, {values} FROM ({subscriptions})")
    customers = key_index.keyed_rows_sql("customers", "customer_id")
    catalog.replace_view(spark, "silver", "stg_customers", f"SELECT {', '.join(models.STG_CUSTOMER_COLUMNS)} FROM ({customers})")
    for name, source, columns in (
        ("dim_customers", "stg_customers", models.DIM_CUSTOMER_COLUMNS),
        ("fact_subscriptions", "stg_subscriptions", models.FACT_SUBSCRIPTION_COLUMNS),
    ):
        catalog.replace_view(spark, "gold", name, f"SELECT {', '.join(columns)} FROM silver.{source}")
    warehouse.publish_views(spark, "models")
    return warehouse.relation_counts(spark)


def build_base(
    spark: SparkSession, raw_subscriptions: DataFrame, raw_customers: DataFrame, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Full build from the given raw rows, ready for later refreshes."""
    catalog.ensure_schemas(spark)
    bronze = [
        catalog.replace_table(raw_subscriptions, "bronze", "raw_subscriptions"),
        catalog.replace_table(raw_customers, "bronze", "raw_customers"),
    ]
    rows = clean_rows(*bronze)
    key_index.start(spark, rows)
    for dataset, frame in rows.items():
        key_index.add_rows(spark, dataset, frame, "base")
    return publish(spark, modulus)


def refresh(
    spark: SparkSession,
    new_subscriptions: DataFrame,
    new_customers: DataFrame,
    modulus: int = DEFAULT_MODULUS,
    load: str | None = None,
) -> DataFrame:
    """Add the raw rows of new deliveries, or of further parts of a delivery; return relation counts.

    A refresh is known by its ``load`` name, or else by all its rows together, and repeating it changes
    nothing. Records are never compared one by one, so copies and later parts of a delivery all count.
    """
    new = {"subscriptions": new_subscriptions, "customers": new_customers}
    for dataset, rows in clean_rows(new_subscriptions, new_customers).items():
        if new[dataset].isEmpty():
            continue
        name = load or key_index.load_name(new[dataset])
        catalog.append_batch(new[dataset], "bronze", f"raw_{dataset}", name)
        key_index.add_rows(spark, dataset, rows, name)
    return publish(spark, modulus)


def split_by_cut(raw: DataFrame, landing: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """(rows of deliveries made at or before ``cut``, rows of later deliveries)."""
    old_ids = landing.where(F.col("delivered_at") <= F.lit(cut)).select("delivery_id")
    old = raw.join(old_ids, "delivery_id", "left_semi").select(*raw.columns)
    new = raw.join(old_ids, "delivery_id", "left_anti").select(*raw.columns)
    return old, new


def build_then_refresh(spark: SparkSession, data_dir: str, cut, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Build from deliveries made by ``cut``, then refresh with the later ones."""
    from churnlake.sources.raw_tables import landing_files, raw_customers, raw_subscriptions

    landing = landing_files(spark, data_dir)
    old_subs, new_subs = split_by_cut(raw_subscriptions(spark, data_dir), landing, cut)
    old_cust, new_cust = split_by_cut(raw_customers(spark, data_dir), landing, cut)
    build_base(spark, old_subs, old_cust, modulus)
    return refresh(spark, new_subs, new_cust, modulus)
