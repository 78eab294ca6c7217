"""Near-duplicate documents by weighted MinHash.

Documents are compared as multisets of five-word shingles. Each text gets a
BagMinHash signature: every shingle drives Poisson processes, one for each
doubling of its multiplicity, whose points carry a time, a signature position
and a height. A shingle that occurs w times keeps the points below height w,
and each signature position keeps its earliest point. Two texts then agree in a
position with exactly the probability of their weighted Jaccard similarity.

Bands of the signature put texts into buckets. Within a bucket all texts are held
against the most central one, not against each other. What these links join needs
no further comparison. Texts whose buckets still hold several components then
meet over their rarest shingles, of which two similar texts always share one.
Texts that only have a common passage do not meet. Every link is confirmed on the
full texts before it counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import components
from martforge.llm.shared import free_worker, id_order, key_filter, maybe_in, stored, with_location, without_rows, written
from martforge.llm.words import chunks, mix, shingles, word_hashes, words
from martforge.sources.tables import read_table

SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 5
#: Texts that one task compares with one centre before the centre is handed out again.
TEXTS_PER_CENTRE = 256
#: So many times as many pairs between two components are tested each time.
MORE_TESTS = 64
_U = np.uint64


def multisets(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row with their multiplicities; keeps 44 bits of each hash."""
    key = np.sort((row.astype(np.uint64) << _U(44)) | (shingle >> _U(20)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    weight = np.diff(np.append(first, len(key)))
    return (key[first] >> _U(44)).astype(np.int64), key[first] & _U((1 << 44) - 1), weight


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures of ``rows`` multisets: the time of the earliest point per position."""
    times = np.full(rows * size, np.inf)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # [0, 1), [1, 2), [2, 4), ... up to the multiplicity
    element = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    row, weight, low = row[element], weight[element], np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    seed = mix(shingle[element] + (level.astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15))
    time = np.zeros(len(row))
    while len(row):
        seed = mix(seed + _U(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> _U(11)).astype(np.float64) + 1) / 2.0**53) / (size * width)
        point = mix(seed ^ _U(0xD6E8FEB86659FD93))
        position = (point % _U(size)).astype(np.int64)
        height = low + ((point >> _U(32)).astype(np.int64) * width >> 32)
        counts = height < weight
        np.minimum.at(times, (row * size + position)[counts], time[counts])
        latest = times.reshape(rows, size).max(axis=1)
        on = time < latest[row]  # later points cannot change the signature
        row, weight, low, width, seed, time = (x[on] for x in (row, weight, low, width, seed, time))
    return times.reshape(rows, size)


def band_keys(signature: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """One 64-bit bucket key per row and band."""
    bits = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, bands, band_rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(band_rows):
        key = mix(key * _U(0x9E3779B97F4A7C15) + bits[:, :, k])
    return key.view(np.int64)


def signature_marks(signature: np.ndarray) -> np.ndarray:
    """Four hashed bits of each signature position, 16 positions to an integer."""
    rows, size = signature.shape
    bits = np.zeros((rows, -(-size // 16) * 16), np.uint64)
    bits[:, :size] = mix(signature.astype(np.float32).view(np.uint32).astype(np.uint64)) >> _U(60)
    return np.bitwise_or.reduce(bits.reshape(rows, -1, 16) << (np.arange(16, dtype=np.uint64) * _U(4)), axis=2).view(np.int64)


def may_match(a: Column, b: Column, size: int, similarity: float) -> Column:
    """Whether two texts can be similar, by the marks of their signatures.

    Similar texts differ in a share of 1 - ``similarity`` of the positions at
    most, give or take, and one in 16 of these shows the same marks by chance. A
    pair fails only at five standard deviations beyond that, which happens to
    about one in a million pairs that are just similar enough.
    """
    apart = F.lit(0)
    for k in range(-(-size // 16)):
        x = a[k].bitwiseXOR(b[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        apart = apart + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    share = (1 - similarity) * 15 / 16
    return apart <= size * share + 5 * (size * share * (1 - share)) ** 0.5


def sketcher(bands: int, band_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                starts, ends, word_offsets = words(data, offsets)
                shingle, row, _ = shingles(word_hashes(data, starts, ends), word_offsets)
                times = signatures(*multisets(row, shingle), end - first, bands * band_rows)
                keys = band_keys(times, bands, band_rows)
                marks = signature_marks(times)
                lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                         for x in (keys, marks)]
                yield pa.record_batch([batch.column("node").slice(first, end - first),
                                       batch.column("copy").slice(first, end - first), *lists],
                                      names=["node", "copy", "bands", "marks"])
    return sketch


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of each text to the centre that precedes it in the sorted partition."""
    centre, centre_weight = np.zeros(0, np.uint64), np.zeros(0, int)
    for batch in batches:
        is_text = batch.column("is_text").to_numpy(zero_copy_only=False)
        found = np.zeros(len(batch))
        for first, end, data, offsets in chunks(batch.column("text")):
            starts, ends, word_offsets = words(data, offsets)
            shingle, row, _ = shingles(word_hashes(data, starts, ends), word_offsets)
            row, shingle, weight = multisets(row, shingle)
            sizes = np.bincount(row, weight, end - first)
            edges = np.unique(np.concatenate([[0], np.flatnonzero(~is_text[first:end]), [end - first]]))
            for begin, stop in zip(edges[:-1], edges[1:]):
                low, high = np.searchsorted(row, [begin, stop])
                if not is_text[first + begin]:
                    own = slice(low, np.searchsorted(row, begin + 1))
                    centre, centre_weight = shingle[own], weight[own]
                if not len(centre):
                    continue
                at = np.searchsorted(centre, shingle[low:high]).clip(max=len(centre) - 1)
                both = np.where(centre[at] == shingle[low:high], np.minimum(weight[low:high], centre_weight[at]), 0)
                shared = np.bincount(row[low:high] - begin, both, stop - begin)
                found[first + begin:first + stop] = shared / (sizes[begin:stop] + centre_weight.sum() - shared)
        yield pa.record_batch([batch.column("centre"), batch.column("node"), pa.array(found)],
                              names=["centre", "node", "similarity"]).filter(pa.array(is_text))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``centre`` and ``node`` with their similarity, computed on the full texts.

    A centre with many partners is handed out once for each part of its
    partners, so no task gets them all, and a task holds one centre at a time.
    """
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / TEXTS_PER_CENTRE).cast("int").alias("parts"))
    members = (pairs.join(parts, "centre")
               .select("centre", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node",
                       F.lit(True).alias("is_text")))
    centres = parts.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.col("centre").alias("node"), F.lit(False).alias("is_text"))
    rows = (members.unionByName(centres).join(texts, "node")
            .repartition("centre", "part").sortWithinPartitions("centre", "part", "is_text"))
    return rows.mapInArrow(compare, "centre binary, node binary, similarity double")


def central_links(buckets: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Confirmed links to the most central text of each bucket (``bucket``, ``node``, ``weight`` and ``marks``).

    ``weight`` is the total size of a text's buckets. Heavy texts are central: an
    original shares more bands with its copies than they share with each other.
    """
    heads = written(buckets.groupBy("bucket").agg(F.max(F.struct("weight", "node", "marks")).alias("head"))
                    .select(F.col("bucket").alias("shared"), F.col("head.node").alias("centre"), F.col("head.marks").alias("centre_marks")), "heads")
    near_centre = ((F.col("bucket") == F.col("shared")) & (F.col("centre") != F.col("node"))
                   & may_match(F.col("marks"), F.col("centre_marks"), size, similarity))
    met = buckets.join(heads, near_centre).select("centre", "node").distinct()
    return written(confirmed(written(met, "met"), texts).filter(F.col("similarity") >= similarity), "near")


def shingle_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for every shingle of each text; the n-th repeat of a shingle has a key of its own."""
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            starts, ends, word_offsets = words(data, offsets)
            shingle, row, _ = shingles(word_hashes(data, starts, ends), word_offsets)
            row, shingle, weight = multisets(row, shingle)
            repeat = np.arange(int(weight.sum())) - np.repeat(np.cumsum(weight) - weight, weight)
            keys = mix(np.repeat(shingle, weight) + repeat.astype(np.uint64) * _U(0x9E3779B97F4A7C15)).view(np.int64)
            bounds = np.searchsorted(np.repeat(row, weight), np.arange(end - first + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("node").slice(first, end - first), pa.ListArray.from_arrays(bounds, keys)],
                                  names=["node", "keys"])


def rare_keys(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text: ``node``, ``size`` (shingles in all), ``key``, its ``place`` and ``leads``.

    All texts order their shingles alike, from rare to common. Texts of n
    shingles that are similar enough have at least ``similarity`` * n in common, so two
    of them share one of the first n - similarity * n + 1. Of two such texts, the
    one with fewer shingles even has it among those that ``leads`` marks: what comes
    before the first shared shingle is missing in the other text, so with more of
    it the two would be too different. A passage that many texts hold comes last in
    each of them and does not bring them together.
    """
    keys = written(texts.mapInArrow(shingle_keys, "node binary, keys array<bigint>"), "keys")
    each = keys.select("node", F.explode("keys").alias("key"))
    common = each.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    # shingles of one text only are rarest; they lead nowhere, so their number is enough
    known = each.join(common, "key").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("common"))
    size = F.size("keys")
    first = lambda share: size - F.ceil(size * share - 1e-9).cast("int") + 1
    alone = size - F.size("common")
    placed = keys.join(known, "node").select("node", size.alias("size"), alone.alias("alone"), first(2 * similarity / (1 + similarity)).alias("lead"),
                                             F.posexplode(F.slice("common", F.lit(1), F.greatest(first(similarity) - alone, F.lit(0)))).alias("at", "rare"))
    place = F.col("alone") + F.col("at")
    return placed.select("node", "size", F.col("rare.key").alias("key"), place.alias("place"), (place < F.col("lead")).alias("leads"))


def open_pairs(buckets: DataFrame, labels: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of texts that may be similar and lie in different components ``a`` and ``b``.

    These are texts from buckets with several components that share one of their
    rarest shingles, the smaller text as a leading one. For each shingle the
    texts of its largest component are only held against those outside of it.
    """
    placed = written(buckets.join(labels, "node").select("bucket", "node", "marks", "label"), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
    nodes = written(placed.join(mixed, "bucket", "left_semi").select("node", "label", "marks").dropDuplicates(["node"]), "open")
    shared = written(rare_keys(texts.join(nodes, "node", "left_semi"), similarity).join(nodes, "node"), "rare")
    largest = (shared.groupBy("key", "label").agg(F.count("*").alias("count"), F.max("leads").alias("leads")).groupBy("key")
               .agg(F.max(F.struct("count", "label")).alias("largest"), F.count("*").alias("components"), F.max("leads").alias("leads"))
               .filter("components > 1 and leads").select("key", F.col("largest.label").alias("main")))
    # stored, so that the joins below see the sizes of both sides and can split a large group
    mixed = written(shared.join(largest, "key").withColumn("inside", F.col("label") == F.col("main")), "mixed")
    smaller = mixed.filter("leads").select(*[F.col(c).alias(f"other_{c}") for c in ("key", "node", "size", "place", "marks", "label", "inside")])
    # what follows the first shared shingle is all that two texts can have in common
    both = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    near = ((F.col("key") == F.col("other_key")) & (F.col("label") != F.col("other_label"))
            & (F.struct("other_size", "other_node") < F.struct("size", "node"))
            & (both >= similarity * (F.col("size") + F.col("other_size") - both) - 1e-9)
            & may_match(F.col("marks"), F.col("other_marks"), size, similarity))
    pairs = mixed.join(smaller.filter("not other_inside"), near).unionByName(mixed.filter("not inside").join(smaller.filter("other_inside"), near))
    return pairs.select(F.least("node", "other_node").alias("centre"), F.greatest("node", "other_node").alias("node"),
                        F.least("label", "other_label").alias("a"), F.greatest("label", "other_label").alias("b")).distinct()


def linked(buckets: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Components of all links among texts that share a bucket: ``node`` and ``label``.

    One link joins two components. So some of the pairs between them are tested
    first, and the others only if the components are still apart after that.
    """
    near = central_links(buckets, texts, size, similarity)
    found = components(near.select(F.col("centre").alias("a"), F.col("node").alias("b")))
    labels = written(buckets.select("node").distinct().join(found, "node", "left")
                     .select("node", F.coalesce("label", "node").alias("label")), "labels")
    pairs, tests = written(open_pairs(buckets, labels, texts, size, similarity), "pairs"), TEXTS_PER_CENTRE
    while not pairs.isEmpty():
        drawn = F.pmod(F.xxhash64("centre", "node"), F.ceil(F.col("count") / tests)) == 0
        pairs = written(pairs.join(pairs.groupBy("a", "b").count(), ["a", "b"]).withColumn("drawn", drawn), "drawn")
        near = confirmed(pairs.filter("drawn").select("centre", "node"), texts).filter(F.col("similarity") >= similarity)
        joined = components(near.join(pairs, ["centre", "node"]).select("a", "b"))
        now = lambda c: joined.select(F.col("node").alias(c), F.col("label").alias(f"{c}_now"))
        labels = (labels.join(now("label"), "label", "left")
                  .select("node", F.coalesce("label_now", "label").alias("label")))
        pairs = written(pairs.filter("not drawn").join(now("a"), "a", "left").join(now("b"), "b", "left")
                        .select("centre", "node", F.coalesce("a_now", "a").alias("a"), F.coalesce("b_now", "b").alias("b"))
                        .filter("a <> b").select("centre", "node", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                        "pairs")
        tests *= MORE_TESTS
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose shingle multisets have at least the given Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id of its
    class), ``class_size``, ``kept`` and ``location``. Classes are the connected
    components of the links.

    Null texts count as empty. Equal texts always share a class, empty ones
    too. A null id ranks after all others; of rows with the same id, the one
    stored first stays. An empty table gives no rows. Other columns are not
    read.
    """
    located = with_location(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")),
                            "location")
    rows = located.select(F.unhex(F.md5("text")).alias("node"), id_order("id", "location").alias("copy"), "text")
    copy_type = rows.schema["copy"].dataType.simpleString()
    sketches = written(rows.mapInArrow(sketcher(bands, band_rows),
                                       f"node binary, copy {copy_type}, bands array<bigint>, marks array<bigint>"), "sketches")

    firsts = sketches.groupBy("node").agg(F.min("copy").alias("copy"))
    distinct = sketches.join(firsts, ["node", "copy"], "left_semi")
    buckets = distinct.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = written(buckets.join(shared, "bucket"), "buckets")
    wanted = buckets.select("node").distinct()
    texts = (maybe_in(located, F.unhex(F.md5("text")), key_filter(wanted, F.col("node")), "wanted").filter("wanted")
             .select("id", "location", "text", F.unhex(F.md5("text")).alias("node")))
    texts = written(texts.withColumn("copy", id_order("id", "location")).join(firsts, ["node", "copy"], "left_semi")
                    .select("node", "text"), "texts")
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    members = buckets.join(weights, "node").join(distinct.select("node", "marks"), "node").drop("size")
    found = linked(members, texts, bands * band_rows, similarity)
    classes = firsts.select("node").join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    labelled = sketches.select("node", "copy").join(classes, "node")
    keepers = labelled.groupBy("label").agg(F.min("copy").alias("first"), F.count("*").alias("class_size"))
    return (labelled.join(keepers, "label")
            .select(F.col("copy.id").alias("doc_id"), F.col("first.id").alias("class_id"), "class_size",
                    (F.col("copy") == F.col("first")).alias("kept"), F.col("copy.location").alias("location")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the row with the smallest id stays."""
    docs = stored(docs)
    dropped = near_duplicates(docs, id_col, text_col).filter("not kept")
    return without_rows(docs, dropped.select("location"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document with the class of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("location")
