"""Per-batch state tables that make ``foreachBatch`` writes idempotent.

A streaming job's state is a set of named tables.  Batch ``N`` writes each of
its tables to ``<root>/<name>/batch-<N>/<attempt>/``; a write commits when its
job commits (``_SUCCESS``).  Spark replays a batch with exactly the same input
after a failure, and a batch reads only the committed state of earlier
batches, so every attempt of a batch writes the same rows.  Readers therefore
take the first committed attempt of each batch and ignore the rest: no file is
overwritten or deleted, and a half-written attempt is never read.

Two kinds of table are kept:

* snapshots, where the newest committed batch holds the whole table
  (``latest``);
* deltas, where the table is the union of all committed batches
  (``union``), optionally partitioned so a reader can prune to a few
  partitions.

The delta folders of a long-running stream grow by one per batch; a periodic
compaction into a single snapshot keeps the read plans small.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.stored import _fs


class BatchStore:
    """Versioned per-batch tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/{name}/batch-{batch_id:012d}/a-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def committed(self, name: str) -> dict[int, str]:
        """First committed attempt of every batch of table ``name``."""
        base = f"{self.root}/{name}"
        fs, jpath = _fs(self.spark, base)
        found: dict[int, str] = {}
        if not fs.exists(jpath):
            return found
        jvm = self.spark.sparkContext._jvm
        for batch in fs.listStatus(jpath):
            label = batch.getPath().getName()
            if not (batch.isDirectory() and label.startswith("batch-")):
                continue
            attempts = sorted(a.getPath().toString() for a in fs.listStatus(batch.getPath()) if a.isDirectory())
            for attempt in attempts:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
                    found[int(label.split("-", 1)[1])] = attempt
                    break
        return found

    def latest(self, name: str, schema: str, before: int | None = None) -> DataFrame | None:
        """The snapshot of the newest committed batch (older than ``before`` when given).

        ``schema`` is given explicitly so that an empty snapshot reads as an
        empty table.
        """
        batches = {b: p for b, p in self.committed(name).items() if before is None or b < before}
        if not batches:
            return None
        return self.spark.read.schema(schema).parquet(batches[max(batches)])

    def union(self, name: str, schema: str, before: int | None = None) -> DataFrame | None:
        """All committed deltas of table ``name`` (of batches older than ``before``)."""
        paths = [p for b, p in sorted(self.committed(name).items()) if before is None or b < before]
        if not paths:
            return None
        # Each batch folder is its own partitioned root, so they are read one
        # by one and unioned (Spark cannot discover partitions across roots).
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(p) for p in paths])
