"""Namespaces and typed tables in the session catalog.

The catalog holds names; the rows live in Parquet.  Creating a table declares
its schema up front (columns are never inferred) and the declared rules stay
with the job that writes it (see :mod:`martforge.operators.quality`).

Tables are created as external tables in a new folder under the storage root,
so dropping one only removes its name from the catalog and never deletes
rows; removing old files is left to the storage's retention.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, use: bool = True) -> None:
    """``CREATE SCHEMA IF NOT EXISTS name`` and, with ``use``, ``SET search_path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def create_table(spark: SparkSession, name: str, schema: StructType | str, location: str | None = None) -> DataFrame:
    """Create an empty external Parquet table with a declared schema; return it.

    The files go to ``location`` or to a new version folder of the stored
    table ``name`` under the storage root.
    """
    from martforge.sources.stored import storage_root

    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    path = location or f"{storage_root(spark)}/tables/{name}/v{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], schema).write.format("parquet").mode("errorifexists").option("path", path) \
        .saveAsTable(name)
    return spark.table(name)


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows by column name to a catalog table, casting to its types."""
    from martforge.operators.changes import insert_rows

    table = spark.table(name)
    typed = insert_rows(table.limit(0), rows)
    typed.write.mode("append").insertInto(name)


def list_tables(spark: SparkSession, namespace: str | None = None) -> list[str]:
    """Names of the tables and views in a namespace (the current one by default).

    Spark lists the session's temporary views with those of every namespace; they are left out.
    """
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS name`` for an external table: the name goes, the files stay."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; dropping it would delete its files")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace with its external tables, whose files stay."""
    for table in list_tables(spark, name):
        drop_table(spark, f"{name}.{table}")
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)}")
