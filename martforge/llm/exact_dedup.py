"""Exact deduplication of documents with a stateful stream.

A stream keeps one state row per distinct text, on disk in RocksDB and without
expiry: the text's SHA-256 digest, the smallest document id seen with it, the
place where that document is stored, and the number of copies. A digest that
is met again is a hit; for hits the full texts are compared, so that no
document is dropped on the word of a digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import id_order, key_filter, maybe_in, shared_folder, stored, with_location, without_rows
from martforge.sources.tables import read_table

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def fold_into_state(spark: SparkSession, feed: str, state: str) -> DataFrame:
    """Stream the new files of ``feed`` through the state in folder ``state``.

    Returns the state of every digest seen so far: ``digest``, ``first`` (the
    copy with the smallest id) and ``copies``. Spark combines the rows of a
    digest before it shuffles them, so a text with millions of copies reaches
    its state as one row per task. Each batch writes the digests it changed
    under its own number; a batch that is replayed writes the same rows again.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # each store would otherwise reserve megabytes of disk for its logs, whatever it holds
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    rows = session.readStream.schema(spark.read.parquet(feed).schema).parquet(feed)
    seen = rows.groupBy("digest").agg(F.min("copy").alias("first"), F.count("*").alias("copies"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/digests/batch={batch}")

    (seen.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{state}/stream")
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.parquet(f"{state}/digests").groupBy("digest")
            .agg(F.min("first").alias("first"), F.max("copies").alias("copies")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 state: str | None = None) -> DataFrame:
    """Find documents with equal texts, apart from the kind and amount of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id with
    this text), ``group_size``, ``kept``, ``text_sha256`` and ``location``.

    Null texts count as empty, and all empty texts are copies of each other. A
    null id ranks after all others. Of rows with the same text and id, the one
    stored first stays. An empty table gives no rows. Other columns are not
    read. Pass a ``state`` folder to carry the state from one call to the next:
    documents of earlier calls then count as copies too.
    """
    spark = docs.sparkSession
    state = state or shared_folder(spark, "copies")
    located = with_location(docs.select(id_col, text_col), "location")
    feed = f"{state}/feed"
    new = f"{feed}/{shared_folder(spark, 'added').rsplit('/', 1)[-1]}"
    (located.select(F.sha2(normalized(F.col(text_col)), 256).alias("digest"),
                    id_order(id_col, "location").alias("copy")).write.parquet(new))
    rows = spark.read.parquet(new)
    seen = fold_into_state(spark, f"{feed}/*", state)

    hits = rows.join(seen.filter("copies > 1"), "digest", "left_semi")
    texts = (maybe_in(located, F.col("location"), key_filter(hits, F.col("copy.location")), "hit").filter("hit")
             .select(normalized(F.col(text_col)).alias("text")))
    compared = (texts.groupBy(F.sha2("text", 256).alias("digest"))
                .agg((F.min("text") == F.max("text")).alias("same")))
    wrong = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    return (rows.join(seen, "digest").join(compared, "digest", "left")
            .select(F.col("copy.id").alias("doc_id"), F.col("first.id").alias("keep_id"),
                    F.col("copies").alias("group_size"),
                    F.when(F.coalesce("same", F.lit(True)), F.col("copy") == F.col("first")).otherwise(wrong)
                    .alias("kept"),
                    F.col("digest").alias("text_sha256"), F.col("copy.location").alias("location")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, the row with the smallest id stays."""
    docs = stored(docs)
    copies = exact_copies(docs, id_col, text_col).filter("not kept")
    return without_rows(docs, copies.select("location"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: the copy that stays, the size of its group and the digest of its text."""
    return exact_copies(read_table(spark, data_dir, "documents")).drop("location")
