"""Catalog sinks: layer schemas, fully replaced tables, batch-wise tables and published views.

Every replacement of a table writes a folder of its own beside the table's name
and then points the catalog entry at it. Jobs that replace the same table at the
same time so never touch each other's files, a reader sees either the old rows or
the new ones, and a write that was stopped part-way is never seen. Earlier folders
stay, for readers that still use them.

A table that grows by batches holds one folder per batch, named for it. A batch is
written aside and renamed into place, so one that is repeated after a failure is
recognised by its name, whatever its rows are.
"""

from __future__ import annotations

import posixpath
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")

# Catalog entries are changed by one thread at a time; another process can still come between.
_ENTRIES = threading.RLock()
_ATTEMPTS = 5


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(layer: str, name: str) -> str:
    layer = layer.strip()
    return f"{_quote(layer)}.{_quote(name)}" if layer else _quote(name)


def ensure_schemas(spark: SparkSession, layers=LAYERS) -> None:
    """Create the layer schemas that do not exist yet."""
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(layer.strip())}")


def schema_location(spark: SparkSession, layer: str) -> str:
    return spark.catalog.getDatabase(layer.strip()).locationUri


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    return posixpath.join(schema_location(spark, layer), name)


def _point(spark: SparkSession, layer: str, name: str, schema: StructType, location: str, source: str) -> None:
    """Make the Parquet files below ``location`` the rows of ``layer.name``."""
    target = qualified(layer, name)
    for attempt in range(_ATTEMPTS):
        try:
            with _ENTRIES:
                kind = _kind(spark, layer, name)
                if kind == "VIEW":
                    spark.sql(f"DROP VIEW IF EXISTS {target}")
                if kind == "EXTERNAL" and spark.table(target).schema == _nullable(schema) and properties(spark, layer, name).get("layout") == "folders":
                    spark.sql(f"ALTER TABLE {target} SET LOCATION {_literal(location)}")
                else:
                    spark.sql(f"DROP TABLE IF EXISTS {target}")
                    spark.catalog.createTable(target, path=location, source="parquet", schema=schema, recursiveFileLookup="true")
                spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('layout' = 'folders', 'rows_from' = {_literal(source)})")
                spark.catalog.refreshTable(target)
            return
        except AnalysisException:
            if attempt == _ATTEMPTS - 1:
                raise


def _nullable(schema: StructType) -> StructType:
    """``schema`` as the catalog stores it: every column may be null."""
    return StructType.fromJson({**schema.jsonValue(), "fields": [{**f, "nullable": True} for f in schema.jsonValue()["fields"]]})


def replace_table(df: DataFrame, layer: str, name: str, source: str = "") -> DataFrame:
    """Replace the rows and schema of table ``layer.name`` with ``df``; return the rows written.

    ``df`` may read the table itself. ``source`` says what the rows were made from (see ``properties``).
    The returned rows are those of this call, also when another job replaces the table meanwhile.
    """
    spark = df.sparkSession
    ensure_schemas(spark, [layer])
    location = f"{table_location(spark, layer, name)}__{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(location)
    _point(spark, layer, name, df.schema, location, source)
    return spark.read.schema(df.schema).parquet(location)


def properties(spark: SparkSession, layer: str, name: str) -> dict[str, str]:
    """Properties of a table; ``rows_from`` is the ``source`` it was last written with."""
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {qualified(layer, name)}").collect()}


def _files(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, files = _files(spark, path)
    return files.exists(place)


def append_batch(df: DataFrame, layer: str, name: str, batch: str) -> bool:
    """Add ``df`` to table ``layer.name`` as ``batch``; False if the table holds that batch already.

    The table is created at its fixed location if the catalog lacks it, with any batches already there.
    """
    spark = df.sparkSession
    ensure_schemas(spark, [layer])
    target = qualified(layer, name)
    if not table_exists(spark, layer, name):
        location = table_location(spark, layer, name)
        place, files = _files(spark, location)
        files.mkdirs(place)
        _point(spark, layer, name, df.schema, location, "batches")
    location = spark.sql(f"DESCRIBE FORMATTED {target}").where("col_name = 'Location'").first()["data_type"]
    final, files = _files(spark, posixpath.join(location, batch))
    if files.exists(final):
        return False
    aside = posixpath.join(location, f"_{batch}-{uuid.uuid4().hex[:12]}")
    df.select(*spark.table(target).columns).write.parquet(aside)
    files.rename(_files(spark, aside)[0], final)
    spark.catalog.refreshTable(target)
    return True


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{layer.strip()}.{name}")


def register_parquet(spark: SparkSession, layer: str, name: str, path: str) -> str:
    """Publish existing Parquet data at ``path`` as table ``layer.name`` without copying it."""
    ensure_schemas(spark, [layer])
    _point(spark, layer, name, spark.read.parquet(path).schema, path, path)
    return qualified(layer, name)


def replace_view(spark: SparkSession, layer: str, name: str, sql: str) -> str:
    """Publish ``sql`` as view ``layer.name``, recomputed on every read."""
    ensure_schemas(spark, [layer])
    target = qualified(layer, name)
    with _ENTRIES:
        if _kind(spark, layer, name) not in (None, "VIEW"):
            spark.sql(f"DROP TABLE {target}")
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS {sql}")
    return target


def _kind(spark: SparkSession, layer: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"{layer.strip()}.{name}"):
        return None
    return spark.catalog.getTable(f"{layer.strip()}.{name}").tableType


def scan_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Full scan of a table or view by layer and name.

    The table's file listing is refreshed first: streaming queries append
    through their own session, whose writes another session's cached listing
    would not show.
    """
    target = qualified(layer, name)
    spark.catalog.refreshTable(target)
    return spark.table(target)
