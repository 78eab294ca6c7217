"""What several corpus operators need: written tables, row locations, bounded key filters."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a key filter: 2^24 bits are 2 MB, whatever the number of keys.
FILTER_BITS = 1 << 24
_BLOCK = 32768  # bits in one bitmap of Spark's bitmap functions
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Size of the batches that tasks pass to Python; 10,000 long texts at once, Spark's own bound, fill a worker's memory.
BATCH_BYTES = 4 << 20
_kept: list[Callable] = []


def kept_by_worker(make: Callable) -> Callable:
    """Keep the last two results of ``make`` in each Python worker, until :func:`free_worker` lets them go."""
    cached = lru_cache(maxsize=2)(make)
    _kept.append(cached)
    return cached


def free_worker() -> None:
    """Let go what earlier tasks of other operators keep in this Python worker.

    Spark uses a worker again for as long as its executor lives, so tables that
    nobody needs any more would take memory from all later tasks.
    """
    if any(cached.cache_info().currsize for cached in _kept):
        for cached in _kept:
            cached.cache_clear()
        pa.default_memory_pool().release_unused()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The files belong to the checkpoint folder and follow its retention.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession, name)
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_BYTES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows come straight from Parquet files, else a copy written to the shared folder."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return written(docs, "documents")
    return docs


def with_location(docs: DataFrame, column: str) -> DataFrame:
    """Add ``column``: the file and row number where each row is stored.

    The location tells apart rows that repeat each other in every column. To
    find the same locations twice, pass rows that are :func:`stored`.
    """
    location = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return stored(docs).select("*", location.alias(column))


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def key_filter(keys: DataFrame, key: Column) -> DataFrame:
    """A bitmap with the hashes of all keys, as at most 512 rows of 4 KB each."""
    bit = _bit(key)
    return (keys.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("position"))
            .groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits")))


def maybe_in(df: DataFrame, key: Column, filter_rows: DataFrame, column: str) -> DataFrame:
    """Add boolean ``column``: false only if the row's key is surely not in the filter.

    The filter has a fixed size, so it is safe to broadcast. Rows that pass by
    chance are sorted out by the exact join that follows.
    """
    block, bits = f"{column}_block", f"{column}_bits"
    bit = _bit(key)
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col(bits), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    joined = df.join(F.broadcast(filter_rows.select(F.col("block").alias(block), F.col("bits").alias(bits))),
                     F.bitmap_bucket_number(bit) == F.col(block), "left")
    found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], found.alias(column))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose location is not in ``dropped`` (one column, ``location``).

    Only rows that may have to go are shuffled; the rest stay where they are read.
    """
    place, may_go = "_row_location", "_may_go"
    gone = dropped.select(F.col("location").alias("_gone"))
    marked = maybe_in(with_location(docs, place), F.col(place), key_filter(gone, F.col("_gone")), may_go)
    checked = marked.filter(F.col(may_go)).join(gone, F.col(place) == F.col("_gone"), "left_anti")
    return marked.filter(~F.col(may_go)).unionByName(checked).drop(place, may_go)


def id_order(id_col: str, location: str) -> Column:
    """Sort key of rows by id: null ids last, rows with equal ids by where they are stored."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(location).alias("location"))
