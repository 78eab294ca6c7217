"""How likely texts are under a model of word pairs learned from a corpus.

The pair counts lie in a log-frequency Bloom filter. A count is stored as its
level, the whole part of its logarithm, by entering the pair once for each level
up to its own. A reader asks for the levels one after another until one is
missing. A pair seen once has level 0 and takes no room.

A pair with a level has the share of its context's words that it was counted
with. All others share what Good and Turing leave for the unseen, the share of
words that followed the context only once, in proportion to how frequent the
words are by themselves.

The filter grows with the corpus. It is broadcast in parts of bounded size, and
each part goes over the texts once. Every pair is filed in the part of its context
and in that of its word, so that each part gives whole summands of a text's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import stored, with_location, written
from martforge.llm.words import chunks, mix, word_hashes, words
from martforge.sources.tables import read_table

#: Counts of one level differ by less than this factor.
BASE = 1.5
#: The largest whole count of level n and the smallest one give its value; level 0 stands for none or one.
LEVEL_VALUES = np.array([0.5, *((np.ceil(BASE**n) + np.ceil(BASE**(n + 1)) - 1) / 2 for n in range(1, 160))])
#: A slice of the filter has 2^23 bits (1 MB), and a part at most 64 slices.
SLICE_BITS, PART_SLICES = 1 << 23, 64
#: Bits for each entry, of which every entry sets up to ``HASHES``.
BITS_PER_ENTRY, HASHES = 8, 4
#: Words that make up at least one in so many tokens are broadcast with their counts; there cannot be more of them.
FREQUENT = 1 << 20
#: The token that ends every text, and also the context of its first word.
END = np.uint64(0x9E3779B97F4A7C15)
_U = np.uint64
_LOW = 0xFFFFFFFF


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in ASCII lower case, each text followed by its end, and the number of the text of each."""
    upper = (data >= ord("A")) & (data <= ord("Z"))
    data = np.where(upper, data | 32, data)
    starts, ends, first = words(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
    token = np.full(len(row), END)
    is_word = np.ones(len(row), bool)
    is_word[first[1:] + np.arange(len(first) - 1)] = False
    token[is_word] = word_hashes(data, starts, ends)
    return token, row


def pairs(token: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as the upper halves of both hashes in one integer."""
    before = np.concatenate([[END], token[:-1]])
    return ((before >> _U(32) << _U(32)) | (token >> _U(32))).view(np.int64)


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in chunks(batch.column(0)):
            token, _ = tokens(data, offsets)
            for is_pair, keys in ((False, token.view(np.int64)), (True, pairs(token))):
                key, n = np.unique(keys, return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(key), is_pair)), pa.array(key), pa.array(n)], names=["is_pair", "key", "n"])


def _bits(key: np.ndarray, level: int, slices: int) -> np.ndarray:
    """The places of an entry in its part of the filter, one row for each hash."""
    one = mix(key.view(np.uint64) ^ mix(np.array([level], np.uint64)))
    two = mix(one) | _U(1)
    inside = np.stack([(one + _U(n) * two) & _U(SLICE_BITS - 1) for n in range(HASHES)]).astype(np.int64)
    return inside + (key % slices) * SLICE_BITS


def fill(entries: pa.Table) -> pa.Table:
    """One slice of the filter with all its entries."""
    key, level = entries["key"].to_numpy(), entries["level"].to_numpy()
    bits = np.zeros(SLICE_BITS, bool)
    for n in range(1, int(level.max()) + 1):
        bits[_bits(key[level >= n], n, 1)] = True
    return pa.table({"part": entries["part"][:1], "slice": entries["slice"][:1], "bits": pa.array([np.packbits(bits).tobytes()])})


@dataclass
class CountFilter:
    """One part of the filter: the level of each key by repeated questions."""

    bits: np.ndarray

    def levels(self, key: np.ndarray) -> np.ndarray:
        """The level of each key. Most keys that are missing lack their first bit, so the other places of :func:`_bits` are seldom worked out."""
        slices = len(self.bits) * 8 // SLICE_BITS
        level, open_, asked = np.zeros(len(key), np.int64), np.arange(len(key)), 0
        word, start = key.view(np.uint64), key % slices * SLICE_BITS
        while len(open_):
            asked += 1
            place = mix(word ^ mix(np.array([asked], np.uint64)))
            on = np.flatnonzero(self._set(place, start))
            open_, word, start, place = open_.take(on), word.take(on), start.take(on), place.take(on)
            step, found = mix(place) | _U(1), np.ones(len(on), bool)
            for _ in range(1, HASHES):
                place = place + step
                found &= self._set(place, start)
            on = np.flatnonzero(found)
            open_, word, start = open_.take(on), word.take(on), start.take(on)
            level[open_] = asked
        return level

    def _set(self, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether the bits at these places of the slices that begin at ``start`` are set."""
        at = (place & _U(SLICE_BITS - 1)).view(np.int64) + start
        return self.bits.take(at >> 3) << (at & 7).astype(np.uint8) >= 128

    def values(self, key: np.ndarray) -> np.ndarray:
        """The estimated count of each key."""
        return LEVEL_VALUES[self.levels(key)]


@dataclass
class Model:
    """What :func:`fit` learns; ``total`` is the number of tokens, ``distinct`` that of different ones."""

    word_counts: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]
    total: int
    distinct: int
    slices: DataFrame
    parts: int
    part_slices: int


def fit(texts: DataFrame, text_col: str = "text", part_slices: int = PART_SLICES, entry_bits: int = BITS_PER_ENTRY) -> Model:
    """Count the tokens and word pairs of all texts and fill the filter.

    Pairs seen once are not entered one by one; their number is kept for each
    context. Null texts count as empty, and every text has at least its end. A
    model of no texts finds all texts equally likely.
    """
    counts = texts.select(text_col).mapInArrow(count_tokens, "is_pair boolean, key bigint, n bigint")
    counts = counts.groupBy("is_pair", "key").agg(F.sum("n").alias("n"))
    context = F.when(F.col("is_pair") & (F.col("n") == 1), F.col("key").bitwiseAND(F.lit(-1 << 32)))
    counts = written(counts.select("is_pair", F.coalesce(context, "key").alias("key"), "n")
                     .groupBy("is_pair", "key").agg(F.sum("n").alias("n")), "counts")
    word_counts = counts.filter("not is_pair").select(F.col("key").alias("word"), "n")
    level = F.floor(F.log(F.col("n").cast("double")) / log(BASE) + 1e-9)
    entries = counts.select(F.when(F.col("is_pair"), F.col("key")).otherwise(F.shiftrightunsigned("key", 32)).alias("key"), level.alias("level"))
    size = counts.agg(F.sum(F.when(~F.col("is_pair"), F.col("n"))).alias("total"), F.count(F.when(~F.col("is_pair"), 1)).alias("distinct"),
                      F.sum(level + F.col("is_pair").cast("int")).alias("entries")).first()
    slices = max(1, -(-(size.entries or 0) * entry_bits // SLICE_BITS))
    parts = -(-slices // part_slices)
    part_slices = -(-slices // parts)

    high, low = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(F.lit(_LOW))
    own = F.struct((F.when(high == 0, low).otherwise(high) % parts).alias("part"), F.col("level"))
    other = F.struct((low % parts).alias("part"), F.lit(1).cast("long").alias("level"))
    twice = (high != 0) & (low != 0) & (own["part"] != other["part"])
    filed = (entries.filter("level > 0").select("key", F.explode(F.when(twice, F.array(own, other)).otherwise(F.array(own))).alias("at"))
             .select("key", "at.*", F.pmod("key", F.lit(part_slices)).alias("slice")))
    bits = written(filed.groupBy("part", "slice").applyInArrow(fill, "part bigint, slice bigint, bits binary"), "filter")

    common = word_counts.filter(F.col("n") * FREQUENT >= (size.total or 0)).orderBy("word").toArrow()
    return Model(word_counts, (common["word"].to_numpy(), common["n"].to_numpy()), size.total or 0, size.distinct, bits, parts, part_slices)


def look_up(frequent: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count each text's tokens and weigh its frequent words; other words are returned."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n = frequent
        weight = np.log10(n + 1.0)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                token, row = tokens(data, offsets)
                at = np.searchsorted(word, token.view(np.int64)).clip(max=max(len(word) - 1, 0))
                common = word[at] == token.view(np.int64) if len(word) else np.zeros(len(token), bool)
                rare = np.cumsum(np.concatenate([[0], np.bincount(row[~common], minlength=end - first)])).astype(np.int32)
                sums = np.bincount(row[common], weight[at[common]] if len(word) else None, end - first)
                yield pa.record_batch([*(batch.column(c).slice(first, end - first) for c in ("location", "doc_id")),
                                       pa.array(np.bincount(row, minlength=end - first)),
                                       pa.array(np.bincount(row[common], minlength=end - first)), pa.array(sums.astype(float)),
                                       pa.ListArray.from_arrays(rare, token.view(np.int64)[~common])],
                                      names=["location", "doc_id", "n_tokens", "n_known", "base", "others"])
    return found


def pair_scores(part: int, model_parts: int, total: int, distinct: int, shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The summands of each text's score that one part of the filter can tell."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = CountFilter(np.frombuffer(shared.value, np.uint8))
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                token, row = tokens(data, offsets)
                word, at = np.unique(token >> _U(32), return_inverse=True)
                before, word = np.roll(at, 1), word.astype(np.int64)  # the last token is an end, which is also the first context
                mine = word % model_parts == part
                count, left = np.zeros(len(word)), np.ones(len(word))
                count[mine] = known.values(word[mine])
                often = mine & (count >= 1)
                left[often] = known.values(word[often] << 32) / (count[often] + 0.5)
                by_context, by_word = mine[before], mine[at]
                here = by_context | by_word
                before, at, row, by_context, by_word = (x[here] for x in (before, at, row, by_context, by_word))
                pair, back = np.unique(word[before] << 32 | word[at], return_inverse=True)
                level = known.levels(pair)[back]
                score = np.zeros(len(level))
                context, level_here = before[by_context], level[by_context]
                share = np.where(level_here > 0, LEVEL_VALUES[level_here] / (count[context] + 0.5), left[context])
                score[by_context] = np.log10(np.minimum(share, 1))
                alone = by_word & (level == 0)
                score[alone] += np.log10((count[at[alone]] + 1) / (total + distinct + 1))
                yield pa.record_batch([batch.column("location").slice(first, end - first),
                                       pa.array(np.bincount(row, score, end - first).astype(float))], names=["location", "score"])
    return found


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities. The base score takes the words alone,
    with exact counts and one added to each. Frequent words are looked up where
    the text is read, all others by a join, in which no word has many rows.

    Null and empty texts consist of their end. The result has one row per input
    row, repeated ones included. An empty table gives no rows. Other columns are
    not read.
    """
    spark = docs.sparkSession
    texts = with_location(stored(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "location")
    place, id_type = (texts.schema[c].dataType.simpleString() for c in ("location", "doc_id"))
    exact = written(texts.mapInArrow(look_up(model.frequent), f"location {place}, doc_id {id_type}, n_tokens bigint, n_known bigint, "
                                                              "base double, others array<bigint>"), "tokens")
    others = (exact.select("location", F.explode("others").alias("word")).join(model.word_counts, "word", "left")
              .select("location", F.col("n").isNotNull().cast("long").alias("n_known"),
                      F.log10(F.coalesce("n", F.lit(0)) + 1.0).alias("base")))
    sums = exact.drop("others").unionByName(others, allowMissingColumns=True)
    for part in range(model.parts):
        rows = model.slices.filter(F.col("part") == part).collect()  # at most PART_SLICES rows of 1 MB
        bits = bytearray(model.part_slices * SLICE_BITS // 8)
        for row in rows:
            bits[row.slice * SLICE_BITS // 8:(row.slice + 1) * SLICE_BITS // 8] = row.bits
        shared = spark.sparkContext.broadcast(bytes(bits))
        scored = texts.select("location", "text").mapInArrow(
            pair_scores(part, model.parts, model.total, model.distinct, shared), f"location {place}, score double")
        sums = sums.unionByName(scored, allowMissingColumns=True)
    base = F.sum("base") - F.sum("n_tokens") * float(np.log10(model.total + model.distinct + 1))
    return (sums.groupBy("location").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                         base.alias("base_score"), F.sum("score").alias("score")).drop("location"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the model: one in seven, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its log10 probability by words alone and by the model, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
