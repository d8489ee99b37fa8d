"""Session settings for running the jobs on one machine.

On a cluster the session comes from the deployment; these settings are what
the jobs expect of it: adaptive execution on, UTC session time and ANSI
casts (Spark's default), which the strict integer and money casts rely on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "churnlake") -> SparkSession:
    """A local session with settings sized for ``cores`` worker threads."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
