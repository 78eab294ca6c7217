"""Restore a set of tables from their backup into a new namespace.

A restore never touches what is there: it fills a namespace of its own, compares
every table with its backup and only then retires the tables of the restore
before it.  When a table is missing or differs, the new namespace is dropped and
the previous restore stays in use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.quality import RuleViolation
from martforge.sources.catalog import create_namespace, drop_namespace, drop_table, list_tables
from martforge.sources.stored import storage_root
from martforge.sources.tables import read_table

BACKUP_TABLES = ["airports", "aircrafts", "flights", "ticket_flights", "films", "renters", "rentals", "payments",
                 "salary_changes", "landed_lines", "user_attributes", "activity_log"]


def fingerprint(table: DataFrame) -> tuple:
    """Column names and types, the number of rows, and two sums over hashes of whole rows.

    It does not depend on the order of the rows, counts repeated ones, and takes
    one scan.  Tables that differ agree in it with a chance of about one in 2^128.
    """
    cells = [F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in table.columns]
    total = lambda *salt: F.sum(F.xxhash64(*salt, *cells).cast("decimal(38,0)"))
    row = table.agg(F.count(F.lit(1)), total(), total(F.lit("again"))).first()
    return [(f.name, f.dataType.simpleString()) for f in table.schema.fields], *row


def restore_tables(spark: SparkSession, backup: dict[str, DataFrame], purpose: str = "restore") -> DataFrame:
    """Restore the tables of ``backup``; list what the new namespace then holds.

    Returns one row per table with ``table_name``, ``column_names`` and ``n_rows``.
    The namespace is named by ``purpose`` and the time, and stays current until
    the next restore with this purpose has passed.
    """
    previous = [n for n in (d.name for d in spark.catalog.listDatabases()) if n.startswith(f"{purpose}_")]
    name = f"{purpose}_{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:8]}"
    create_namespace(spark, name, use=False)
    try:
        for table, rows in backup.items():
            rows.write.option("path", f"{storage_root(spark)}/{name}/{table}").saveAsTable(f"{name}.{table}")
        restored = list_tables(spark, name)
        differing = [t for t in backup if t not in restored or fingerprint(spark.table(f"{name}.{t}")) != fingerprint(backup[t])]
        if differing:
            raise RuleViolation(f"restored tables differ from their backup: {', '.join(differing)}")
    except Exception:
        drop_namespace(spark, name)
        raise
    for old in previous:
        for table in list_tables(spark, old):
            drop_table(spark, f"{old}.{table}")
    found = None
    for table in restored:
        rows = spark.table(f"{name}.{table}")
        line = rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), F.array(*map(F.lit, rows.columns)).alias("column_names"), "n_rows")
        found = line if found is None else found.unionByName(line)
    return found


def database_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_tables(spark, {t: read_table(spark, data_dir, t) for t in BACKUP_TABLES})
