"""The warehouse build: bronze sources to silver and gold tables and two mart views.

``build_from_bronze`` refreshes everything downstream of the bronze tables in
dependency order: the two silver tables, the two gold tables, then the two
mart views, which Spark recomputes on every read. Each table is replaced
whole, so a repeated run changes nothing and a run that
was stopped part-way is repaired by running again.

A small build log records which steps of a build finished. ``resume`` skips
the steps an unfinished build with the same parameters already completed and
redoes the rest, so a restart after a failure near the end does not rebuild
the large silver tables again.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnlake.operators import quality
from churnlake.plans import bronze, models
from churnlake.plans.models import DEFAULT_MODULUS
from churnlake.sources import catalog
from churnlake.sources.csv_landing import listed_in_few_tasks
from churnlake.sources.raw_tables import read_table, table_path

RELATIONS = (
    ("bronze", "raw_customers"),
    ("bronze", "raw_subscriptions"),
    ("silver", "stg_customers"),
    ("silver", "stg_subscriptions"),
    ("gold", "dim_customers"),
    ("gold", "fact_subscriptions"),
    ("gold", "mart_churn_by_state"),
    ("gold", "mart_support_calls_impact"),
)

COUNT_SCHEMA = StructType(
    [
        StructField("layer", StringType(), False),
        StructField("relation", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)

# Spark SQL text of the published views. A view must be stored as SQL, so the
# mart logic is restated here over the gold tables; the test suite checks that
# each view returns the same rows as the DataFrame mart.
_R = "round({x} * 100D, 0) / 100D"
_RATE = _R.format(x="CAST(count_if(f.is_churned) AS DOUBLE) * 100D / CAST(count(1) AS DOUBLE)")

CHURN_BY_STATE_VIEW = f"""
SELECT f.state_code,
  CAST(count(1) AS BIGINT) AS total_subscriptions,
  CAST(count_if(f.is_churned) AS BIGINT) AS churned_subscriptions,
  {_RATE} AS churn_rate_pct,
  {_R.format(x="avg(f.customer_service_calls)")} AS avg_support_calls,
  CAST(sum(c.yearly_amount_spent_usd) AS DECIMAL(20,2)) AS total_revenue_usd
FROM gold.fact_subscriptions f JOIN gold.dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.state_code
ORDER BY churn_rate_pct DESC NULLS LAST, state_code ASC NULLS LAST"""

SUPPORT_CALLS_IMPACT_VIEW = f"""
SELECT f.customer_service_calls AS number_of_support_calls,
  CAST(count(1) AS BIGINT) AS total_customers,
  CAST(count_if(f.is_churned) AS BIGINT) AS churned_customers,
  {_RATE} AS churn_rate_pct
FROM gold.fact_subscriptions f
GROUP BY f.customer_service_calls
ORDER BY number_of_support_calls ASC NULLS LAST"""

CHURN_BY_STATE_MEAN_SPEND_VIEW = f"""
SELECT f.state_code,
  CAST(count(1) AS BIGINT) AS total_subscription,
  CAST(count_if(f.is_churned) AS BIGINT) AS churned_subscriptions,
  {_RATE} AS churn_rate_pct,
  {_R.format(x="avg(f.customer_service_calls)")} AS avg_support_calls,
  round(CAST(sum(c.yearly_amount_spent_usd) * 100 AS DOUBLE) / count(c.yearly_amount_spent_usd), 0) / 100D
    AS total_revenue_usd
FROM gold.fact_subscriptions f JOIN gold.dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.state_code
ORDER BY churn_rate_pct DESC NULLS LAST, state_code ASC NULLS LAST"""

SUPPORT_CALLS_IMPACT_MATCHED_VIEW = f"""
SELECT f.customer_service_calls AS number_of_support_calls,
  CAST(count(1) AS BIGINT) AS total_customers,
  CAST(count_if(f.is_churned) AS BIGINT) AS churned_customers,
  {_RATE} AS churn_rate_pct
FROM gold.fact_subscriptions f LEFT SEMI JOIN gold.dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_service_calls
ORDER BY number_of_support_calls DESC NULLS LAST"""

VIEWS = {
    "models": (CHURN_BY_STATE_VIEW, SUPPORT_CALLS_IMPACT_VIEW),
    "script": (CHURN_BY_STATE_MEAN_SPEND_VIEW, SUPPORT_CALLS_IMPACT_MATCHED_VIEW),
}


class BuildLog:
    """Record of begun and finished build steps, kept as Parquet in the warehouse.

    Every entry has a folder of its own, so builds that run at the same time never share a write.
    """

    SCHEMA = StructType(
        [
            StructField("build_id", StringType(), False),
            StructField("params", StringType(), False),
            StructField("step", StringType(), False),
            StructField("finished_at", StringType(), False),
        ]
    )

    def __init__(self, spark: SparkSession):
        self.spark = spark
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        self.path = posixpath.join(warehouse, "_build_log")

    def _rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.SCHEMA).option("recursiveFileLookup", True).parquet(self.path)
        except Exception:
            return None

    def record(self, build_id: str, params: str, step: str) -> None:
        stamp = datetime.now(timezone.utc).isoformat()
        row = self.spark.createDataFrame([(build_id, params, step, stamp)], self.SCHEMA)
        row.coalesce(1).write.mode("overwrite").parquet(posixpath.join(self.path, build_id, step.replace(" ", "_")))

    def unfinished(self, params: str) -> tuple[str, set[str]] | None:
        """The latest build with these parameters that has no ``done`` step, and its steps that still hold.

        A step holds while no other build has begun to write its relation since.
        """
        rows = self._rows()
        if rows is None:
            return None
        builds = (
            rows.where(F.col("params") == params)
            .groupBy("build_id")
            .agg(
                F.max("finished_at").alias("last"),
                F.collect_set("step").alias("steps"),
            )
            .where(~F.array_contains("steps", "done"))
            .orderBy(F.desc("last"))
            .limit(1)
            .collect()
        )
        if not builds:
            return None
        build_id = builds[0]["build_id"]
        latest = (
            rows.groupBy(F.regexp_replace("step", "^begin ", "").alias("relation"))
            .agg(F.max_by(F.struct("build_id", "step"), F.struct("finished_at", F.length("step") * -1)).alias("last"))
            .where((F.col("last.build_id") == build_id) & (F.col("last.step") == F.col("relation")))
            .collect()
        )
        return build_id, {row["relation"] for row in latest}


def publish_views(spark: SparkSession, variant: str) -> None:
    """Publish the two mart views of ``variant`` over the gold tables."""
    state_sql, support_sql = VIEWS[variant]
    catalog.replace_view(spark, "gold", "mart_churn_by_state", state_sql)
    catalog.replace_view(spark, "gold", "mart_support_calls_impact", support_sql)


def relation_counts(spark: SparkSession, frames: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per warehouse relation: layer, relation and rows stored or returned.

    ``frames`` are the rows that a build wrote itself; other relations are read from the catalog.
    """
    frames = frames or {}
    rows = [(layer, name, (frames.get(f"{layer}.{name}") or catalog.scan_table(spark, layer, name)).count()) for layer, name in RELATIONS]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def input_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever a file below ``paths`` is added, removed or written again."""
    with listed_in_few_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return f"{'|'.join(paths)}|{files.agg(state).first()[0]}"


def build_source(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> str:
    """What the gold tables are made from: the state of the raw tables, and the modulus."""
    return f"{input_state(spark, *(table_path(data_dir, x) for x in ('raw_customers', 'raw_subscriptions')))}|{modulus}"


def build_from_bronze(
    spark: SparkSession,
    modulus: int = DEFAULT_MODULUS,
    variant: str = "models",
    resume: bool = False,
    source: str | None = None,
    raw: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Refresh silver, gold and the mart views from ``bronze.raw_*``; return relation counts.

    ``variant`` ``"models"`` publishes the summed-spend state mart and the
    support mart over every subscription; ``"script"`` publishes the
    mean-spend state mart and the support mart over matched subscriptions.
    ``source`` names the input; a build is only resumed over the same one.
    ``raw`` gives the bronze rows where the caller has just written them, so that
    another load of the same tables cannot come between.
    """
    catalog.ensure_schemas(spark)
    log = BuildLog(spark)
    source = source or f"bronze|{modulus}"
    key = f"{source}|{variant}"
    previous = log.unfinished(key) if resume else None
    build_id, done = previous if previous else (uuid.uuid4().hex, set())
    frames = dict(raw or {})

    def read(name: str) -> DataFrame:
        if name not in frames:
            frames[name] = catalog.scan_table(spark, *name.split("."))
        return frames[name]

    for name, model in (
        ("silver.stg_customers", lambda: models.stg_customers(read("bronze.raw_customers"))),
        ("silver.stg_subscriptions", lambda: models.stg_subscriptions(read("bronze.raw_subscriptions"), modulus)),
        ("gold.dim_customers", lambda: models.dim_customers(read("silver.stg_customers"))),
        ("gold.fact_subscriptions", lambda: models.fact_subscriptions(read("silver.stg_subscriptions"))),
    ):
        if name not in done:
            log.record(build_id, key, f"begin {name}")
            frames[name] = catalog.replace_table(model(), *name.split("."), source)
            log.record(build_id, key, name)
    publish_views(spark, variant)
    log.record(build_id, key, "done")
    return relation_counts(spark, frames)


def register_bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Publish the landed raw Parquet tables as ``bronze.raw_customers`` and ``bronze.raw_subscriptions``; return them."""
    names = ("raw_customers", "raw_subscriptions")
    for name in names:
        catalog.register_parquet(spark, "bronze", name, table_path(data_dir, name))
    return {f"bronze.{name}": read_table(spark, data_dir, name) for name in names}


def build_warehouse(
    spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS, variant: str = "models", resume: bool = False
) -> DataFrame:
    """Full refresh from the raw tables in ``data_dir`` through silver and gold to the mart views."""
    source = build_source(spark, data_dir, modulus)
    return build_from_bronze(spark, modulus, variant, resume, source, register_bronze(spark, data_dir))


def build_warehouse_from_csv(
    spark: SparkSession, subscriptions: str, customers: str, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Load the delivered CSV files below two folders into bronze, then build everything up to the mart views."""
    raw = {
        "bronze.raw_subscriptions": bronze.load_raw_subscriptions(spark, subscriptions),
        "bronze.raw_customers": bronze.load_raw_customers(spark, customers),
    }
    return build_from_bronze(spark, modulus, source=f"{input_state(spark, subscriptions, customers)}|{modulus}", raw=raw)


def build_warehouse_scripted(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """The same tables with the mean-spend and matched-only mart views under the same names."""
    return build_warehouse(spark, data_dir, modulus, "script")


def resume_warehouse_build(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Finish a build that stopped part-way, skipping the steps it completed over the same raw files."""
    return build_warehouse(spark, data_dir, modulus, resume=True)


class QualityCheckFailed(RuntimeError):
    """Raised after the quality report is written when a check has failures."""


def ci_build_and_test(spark: SparkSession, data_dir: str, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Build the warehouse, write the six-check report, fail when a check fails.

    The build comes first, so a failing check reports on data that is already
    published. The report is stored as ``gold.warehouse_quality_report``.
    """
    build_warehouse(spark, data_dir, modulus)
    report = quality.warehouse_quality_report(
        catalog.scan_table(spark, "gold", "dim_customers"),
        catalog.scan_table(spark, "gold", "fact_subscriptions"),
    )
    stored = catalog.replace_table(report, "gold", "warehouse_quality_report")
    failed = stored.where(~F.col("passed")).select("table_name", "column_name", "check_name").collect()
    if failed:
        names = ", ".join(".".join(r) for r in failed)
        raise QualityCheckFailed(f"data checks failed: {names}")
    return stored
