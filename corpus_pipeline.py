"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bpe import encode_and_decode, read_vocabulary
from martforge.llm.decontaminate import drop_contaminated
from martforge.llm.exact_dedup import drop_copies
from martforge.llm.near_dedup import drop_near_duplicates
from martforge.llm.shared import written
from martforge.llm.toxicity import drop_toxic
from martforge.sources.tables import read_table


#: Words whose tokens a worker remembers. Executors that ran all stages have little memory left for the last one.
REMEMBERED = 100_000


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not read as toxic, judged by a classifier learned from the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text, and a digest of the text that the ids decode to."""
    found = encode_and_decode(F.col("text"), read_vocabulary(), REMEMBERED)
    tokens = docs.select("doc_id", "lang", "source", found.alias("found"))
    return written(tokens.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").alias("n_tokens"),
                                 F.sha2("found.decoded", 256).alias("decoded_sha256")), "tokens")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
