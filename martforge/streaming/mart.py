"""Streaming customer mart: kept current while activity and attributes arrive.

* ``activity_log`` files are aggregated per client with Spark's streaming
  aggregation (output mode ``update``, no watermark).  The state store keeps
  one row of running aggregates per client: first visit, first registration,
  registration flag and total paid.  Because nothing is ever dropped as late,
  a row logged days after later hits still lowers the first dates.  Spark's
  checkpoint makes the aggregation exactly-once across restarts.
* ``user_attributes`` files are appended batch by batch.
* After every batch the mart is republished from the latest per-client
  aggregates, the attribute rows and the static clients with ages, so it
  equals the batch mart over the input seen so far.

The per-client aggregate table is a snapshot per batch (carried-over clients
plus the clients updated by the batch); attribute rows are per-batch deltas.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.marketing import client_age_backfill, customer_mart
from martforge.sources import read_table
from martforge.sources.stored import publish, storage_root
from martforge.sources.tables import FILES_PER_BATCH, stream_tables
from martforge.streaming.batches import BatchStore

AGG_SCHEMA = ("client_id bigint, _visit timestamp_ntz, _registration timestamp_ntz, is_registration int, "
              "_paid decimal(22,2)")
ATTRIBUTES_SCHEMA = "client_id bigint, utm_campaign string"


def client_aggregates(activity: DataFrame) -> DataFrame:
    """Per-client running aggregates of the activity log (streaming or batch)."""
    action = F.col("action")
    return (activity.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.min(F.when(action == "visit", F.col("hitdatetime"))).alias("_visit"),
        F.min(F.when(action == "registration", F.col("hitdatetime"))).alias("_registration"),
        F.max(F.when(action == "registration", F.lit(1)).otherwise(F.lit(0))).alias("is_registration"),
        F.sum(F.when(action == "payment", F.col("payment_amount"))).cast("decimal(22,2)").alias("_paid")))


def _as_mart_inputs(aggs: DataFrame) -> tuple[DataFrame, DataFrame]:
    summary = aggs.select("client_id", F.to_date("_visit").alias("first_visit"),
                          F.to_date("_registration").alias("registration_date"), "is_registration")
    totals = aggs.select("client_id", F.col("_paid").cast("decimal(22,2)").alias("total_paid"))
    return summary, totals


class CustomerMartStream:
    """State and batch logic of the streaming mart."""

    def __init__(self, spark: SparkSession, clients_with_age: DataFrame, state_root: str,
                 mart_root: str | None = None):
        self.spark = spark
        self.store = BatchStore(spark, state_root)
        self.clients = clients_with_age
        self.mart_root = mart_root or state_root

    def process_activity(self, updated: DataFrame, batch_id: int) -> None:
        previous = self.store.latest("client_aggregates", AGG_SCHEMA, before=batch_id)
        snapshot = updated if previous is None else \
            previous.join(updated.select("client_id"), "client_id", "left_anti").unionByName(updated)
        self.store.write("client_aggregates", batch_id, snapshot)
        self.publish()

    def process_attributes(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write("attributes", batch_id, batch.select("client_id", "utm_campaign"))
        self.publish()

    def mart(self) -> DataFrame:
        aggs = self.store.latest("client_aggregates", AGG_SCHEMA)
        attributes = self.store.union("attributes", ATTRIBUTES_SCHEMA)
        if attributes is None:
            attributes = self.spark.createDataFrame([], ATTRIBUTES_SCHEMA)
        if aggs is None:
            aggs = self.spark.createDataFrame([], AGG_SCHEMA)
        summary, totals = _as_mart_inputs(aggs)
        return customer_mart(attributes, summary, totals, self.clients)

    def publish(self) -> DataFrame:
        return publish(self.mart(), "customer_mart_streamed", self.mart_root)


def start_mart_streams(spark: SparkSession, source_dir: str, clients_with_age: DataFrame, state_root: str,
                       activity_glob: str = "activity_log*.parquet",
                       attributes_glob: str = "user_attributes*.parquet",
                       max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the activity and attribute streams; returns (queries, job)."""
    root = state_root.rstrip("/")
    job = CustomerMartStream(spark, clients_with_age, root)

    def stream(glob):
        return stream_tables(spark, source_dir, glob, max_files_per_trigger)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    activity = trigger(client_aggregates(stream(activity_glob)).writeStream.outputMode("update")
                       .foreachBatch(job.process_activity)
                       .option("checkpointLocation", f"{root}/checkpoint_activity")).start()
    attributes = trigger(stream(attributes_glob).writeStream.foreachBatch(job.process_attributes)
                         .option("checkpointLocation", f"{root}/checkpoint_attributes")).start()
    return [activity, attributes], job


def customer_mart_stream_job(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Stream a data set folder's activity and attributes to the end; return the final mart."""
    root = state_root or f"{storage_root(spark)}/mart_stream/{uuid.uuid4().hex}"
    clients = client_age_backfill(read_table(spark, data_dir, "landed_lines"))
    queries, job = start_mart_streams(spark, data_dir, clients, root, "activity_log.parquet",
                                      "user_attributes.parquet", FILES_PER_BATCH)
    for q in queries:
        q.awaitTermination()
    return job.publish()
