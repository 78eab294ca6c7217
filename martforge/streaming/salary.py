"""Streaming salary history: current and history tables kept up to date as changes land.

Each micro-batch of ``salary_changes`` files is handled by ``foreachBatch``:

1. exact repeats within the batch, and changes already logged by earlier
   batches, are dropped (a seq is applied once);
2. the new changes are appended to the change log, partitioned by a hash
   bucket of the order, and the employees named by their INSERTs to an index of
   the orders that each employee has ever had;
3. an order belongs to the employee of its INSERT, whoever later changes name.
   So the changed orders lead to the employees who have had them, and these
   are recomputed from the logged changes of all their orders with the batch jobs
   of :mod:`martforge.plans.salary`; a late change lands in seq order and may
   revise later ones;
4. the current table is a snapshot: other employees' rows are carried over,
   the recomputed employees' rows replaced;
5. history rows of the recomputed employees are written as a delta, and a small
   (employee, batch) map records which batch holds each employee's history.

A batch reads only the log buckets of the orders it needs, and rewrites the
current table, which has one row per employee.  The final tables equal the batch
jobs over the whole feed for any split of the input into batches and any arrival
order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.ordered import checkpoint
from martforge.plans.salary import AUDIT_COLUMNS as HISTORY_COLUMNS
from martforge.plans.salary import apply_feed, audit_rows, current_salaries, distinct_changes
from martforge.sources.stored import storage_root
from martforge.sources.tables import FILES_PER_BATCH, stream_tables
from martforge.streaming.batches import BatchStore

BUCKETS = 64
FEED_COLUMNS = ["seq", "op", "order_id", "emp_id", "salary", "effective_date", "changed_at"]
LOG_SCHEMA = ("seq bigint, op string, order_id bigint, emp_id bigint, salary decimal(12,2), effective_date date, "
              "changed_at timestamp_ntz, bucket int")
HAD_SCHEMA = "emp_id bigint, order_id bigint, bucket int"
CURRENT_SCHEMA = "emp_id bigint, order_id bigint, salary decimal(12,2), effective_date date, last_seq bigint"
HISTORY_SCHEMA = ("seq bigint, emp_id bigint, order_id bigint, salary_old decimal(12,2), salary_new decimal(12,2), "
                  "difference decimal(12,2), last_update timestamp_ntz, batch_id bigint")
OWNER_SCHEMA = "emp_id bigint, batch_id bigint"


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class SalaryHistoryStream:
    """State and batch logic of the streaming salary history."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.store = BatchStore(spark, state_root)

    def logged(self, name: str, schema: str, before: int, keys: DataFrame, key: str) -> DataFrame:
        """Rows of earlier batches whose ``key`` is among ``keys``; only their buckets are read."""
        rows = self.store.union(name, schema, before=before)
        if rows is None:
            return self.spark.createDataFrame([], schema).drop("bucket")
        buckets = [r.bucket for r in keys.select(_bucket(key).alias("bucket")).distinct().collect()]
        return rows.where(F.col("bucket").isin(buckets)).join(keys, key, "left_semi").drop("bucket")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        incoming = distinct_changes(batch.select(*FEED_COLUMNS))
        orders = incoming.select("order_id").distinct()
        earlier = self.logged("log", LOG_SCHEMA, batch_id, orders, "order_id")
        new = incoming.join(earlier.select("seq"), "seq", "left_anti")
        new_path = store.write("log", batch_id, new.withColumn("bucket", _bucket("order_id")), partition_by=["bucket"])
        new = self.spark.read.schema(LOG_SCHEMA).parquet(new_path).drop("bucket")
        had = lambda rows: rows.where(F.col("op") == "INSERT").select("emp_id", "order_id").distinct()
        had_path = store.write("had", batch_id, had(new).withColumn("bucket", _bucket("emp_id")), partition_by=["bucket"])

        changed = new.select("order_id").distinct()
        touched = had(earlier.join(changed, "order_id", "left_semi").unionByName(new)).select("emp_id").distinct()
        touched = checkpoint(touched)
        their_orders = (self.logged("had", HAD_SCHEMA, batch_id, touched, "emp_id")
                        .unionByName(self.spark.read.schema(HAD_SCHEMA).parquet(had_path).drop("bucket")
                                     .join(touched, "emp_id", "left_semi")).select("order_id").distinct())
        their_orders = checkpoint(their_orders)
        changes = (self.logged("log", LOG_SCHEMA, batch_id, their_orders, "order_id")
                   .unionByName(new.join(their_orders, "order_id", "left_semi")))

        # an order that changed hands also brings changes of employees whose other orders are not here
        result = apply_feed(changes.select(*FEED_COLUMNS))
        current_touched = current_salaries(result.orders).join(touched, "emp_id", "left_semi")
        previous = store.latest("current", CURRENT_SCHEMA, before=batch_id)
        current = current_touched if previous is None else \
            previous.join(touched, "emp_id", "left_anti").unionByName(current_touched)
        store.write("current", batch_id, current.select(*[c.split()[0] for c in CURRENT_SCHEMA.split(", ")]))

        batch_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        store.write("history", batch_id, audit_rows(result).join(touched, "emp_id", "left_semi")
                    .select(*HISTORY_COLUMNS, batch_col))
        owners = touched.select("emp_id", batch_col)
        previous_owners = store.latest("history_owner", OWNER_SCHEMA, before=batch_id)
        if previous_owners is not None:
            owners = previous_owners.join(touched, "emp_id", "left_anti").unionByName(owners)
        store.write("history_owner", batch_id, owners)

    def current(self) -> DataFrame | None:
        return self.store.latest("current", CURRENT_SCHEMA)

    def history(self) -> DataFrame | None:
        deltas = self.store.union("history", HISTORY_SCHEMA)
        owners = self.store.latest("history_owner", OWNER_SCHEMA)
        if deltas is None or owners is None:
            return None
        return deltas.join(owners, ["emp_id", "batch_id"], "left_semi").select(*HISTORY_COLUMNS)


def start_salary_stream(spark: SparkSession, source_dir: str, state_root: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int = 1, available_now: bool = True,
                        schema=None) -> tuple[StreamingQuery, SalaryHistoryStream]:
    """Start the stream over the Parquet files, or folders of them, in ``source_dir`` that match ``file_glob``.

    Progress is checkpointed in ``<state_root>/checkpoint``; starting again
    with the same ``state_root`` resumes where the last run stopped.
    """
    job = SalaryHistoryStream(spark, state_root)
    stream = stream_tables(spark, source_dir, file_glob, max_files_per_trigger, schema)
    writer = (stream.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), job


def salary_scd4_stream_job(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream ``salary_changes`` of a data set folder to the end; return the final current table."""
    root = state_root or f"{storage_root(spark)}/salary_stream/{uuid.uuid4().hex}"
    query, job = start_salary_stream(spark, data_dir, root, "salary_changes.parquet", FILES_PER_BATCH)
    query.awaitTermination()
    current = job.current()
    if current is None:
        return spark.createDataFrame([], "emp_id bigint, order_id bigint, salary decimal(12,2), "
                                         "effective_date date, last_seq bigint")
    return current.select("emp_id", "order_id", "salary", "effective_date", "last_seq")
