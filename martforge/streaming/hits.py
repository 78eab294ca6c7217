"""Clean site hits, kept current while the activity log arrives.

Each hit counts once, under one action name. Spark's streaming state remembers
every distinct hit without a time limit, since repeats may arrive at any time, so
run the stream with the RocksDB state store, which keeps its state on disk. The
file sink's log and the stream's checkpoint make a restarted stream continue
where it stopped: nothing is lost and nothing is written twice.

Rows that cannot be reported go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.stored import new_root
from martforge.sources.tables import FILES_PER_BATCH, stream_tables

ACTIONS = ["visit", "search", "view_item", "add_to_cart", "registration", "payment", "logout"]
HIT_COLUMNS = ["client_id", "action", "hitdatetime", "payment_amount"]
HITS_SCHEMA = "hit_date date, client_id bigint, action string, hitdatetime timestamp_ntz, payment_amount decimal(12,2)"
QUARANTINE_SCHEMA = "client_id bigint, action string, hitdatetime timestamp_ntz, payment_amount decimal(12,2), reason string"


def action_name(text: Column) -> Column:
    """The known action that ``text`` names, whatever its case and the blanks around it; else NULL."""
    name = F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(name.isin(ACTIONS), name)


def clean_hits(log: DataFrame) -> DataFrame:
    """Distinct hits with a known action and a time, from a table or a stream. NULLs equal each other."""
    return (log.withColumn("action", action_name(F.col("action")))
            .where(F.col("action").isNotNull() & F.col("hitdatetime").isNotNull()).select(*HIT_COLUMNS)
            .dropDuplicates(HIT_COLUMNS).select(F.to_date("hitdatetime").alias("hit_date"), *HIT_COLUMNS))


def rejected_hits(log: DataFrame) -> DataFrame:
    """The rows that :func:`clean_hits` sets aside, as they arrived, with the reason."""
    reason = (F.when(action_name(F.col("action")).isNull(), "unknown action").when(F.col("hitdatetime").isNull(), "no time"))
    return log.select(*HIT_COLUMNS, reason.alias("reason")).where("reason IS NOT NULL")


def start_hit_streams(spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int = FILES_PER_BATCH, parts_per_day: int = 1, available_now: bool = True):
    """Start the streams of clean and rejected hits from the Parquet files of a folder, or folders of them.

    They write ``<root>/hits``, divided by ``hit_date``, and ``<root>/quarantine``.
    ``parts_per_day`` is the number of files that a batch writes for each day; raise it
    where one day's hits of a batch are too many for one task.
    """
    log = stream_tables(spark, source_dir, file_glob, max_files_per_trigger)
    part = F.pmod(F.xxhash64(*HIT_COLUMNS), F.lit(parts_per_day))
    tables = {"hits": clean_hits(log).repartition("hit_date", part), "quarantine": rejected_hits(log)}
    started = []
    for name, rows in tables.items():
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint_{name}")
        if name == "hits":
            writer = writer.partitionBy("hit_date")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start(f"{root}/{name}"))
    return started


def read_hits(spark: SparkSession, root: str) -> DataFrame:
    """The clean hits written so far."""
    return spark.read.schema(HITS_SCHEMA).parquet(f"{root}/hits").select("hit_date", *HIT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows set aside so far."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


def site_hits_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data set folder's activity log to its end; return the clean hits."""
    root = new_root(spark, "site_hits")
    for query in start_hit_streams(spark, data_dir, root, "activity_log.parquet"):
        query.awaitTermination()
    return read_hits(spark, root)


SITE_HITS_SQL = """
WITH named AS (
  SELECT client_id, translate(trim(action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action,
         hitdatetime, payment_amount FROM activity_log)
SELECT DISTINCT CAST(hitdatetime AS DATE) AS hit_date, * FROM named
WHERE action IN ('visit', 'search', 'view_item', 'add_to_cart', 'registration', 'payment', 'logout') AND hitdatetime IS NOT NULL
"""
