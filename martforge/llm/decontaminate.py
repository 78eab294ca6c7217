"""Find benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units of measure are replaced by a
placeholder for their kind. Windows of five template words are looked up among
those of the benchmark items. A document holds an item if at least 80 % of the
item's windows occur in it with consistent slots: wherever the item repeats a
value, the document must repeat a value too.

Some items have too few literal words for a template, or a word that reads as a
name only in the document. So windows of the plain words are looked up as well,
as long as the whole item if it has fewer than five words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import FILTER_BITS, stored, with_location, without_rows
from martforge.llm.words import chunks, mix, shingles, word_hashes, words
from martforge.sources.tables import read_tables

WINDOW = 5
COVERAGE = 0.8
#: Literal words that a window needs; a run of placeholders fits any table of numbers.
LITERALS = 3
#: Units of measure that count as such after a number.
UNITS = ("mm cm m km in inch inches ft feet foot yard yards mile miles mg g kg t lb lbs oz ounce ounces pound pounds "
         "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day "
         "days week weeks month months year years mph kmh cent cents dollar dollars euro euros usd eur percent meter "
         "meters metre metres kilometer kilometers gram grams kilogram kilograms degrees").split()
_U = np.uint64
#: Sets the windows of plain words apart from those of template words.
_PLAIN = _U(0x5851F42D4C957F2D)
_SLOT = {"number": _U(1), "name": _U(2), "unit": _U(3)}


def _hashes(texts: list[str]) -> np.ndarray:
    data, ends = "".join(texts).encode(), np.cumsum([len(t) for t in texts])
    return word_hashes(np.frombuffer(data, np.uint8), np.concatenate([[0], ends[:-1]]), ends)


_UNIT_HASHES = np.sort(_hashes(UNITS))


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the template words, of the values in their slots (0: no slot) and of the plain words, and the word
    offsets of the rows.

    Words are runs of letters and digits in any case. A point or comma between
    digits belongs to the number. A capitalised word is a name unless it opens
    a sentence or a row.
    """
    digit = (data >= 48) & (data <= 57)
    upper = (data >= 65) & (data <= 90)
    inner = digit | upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    inner[1:-1] |= ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    starts, ends, word_offsets = words(data, offsets, inner)
    if not len(starts):
        return *[np.zeros(0, np.uint64)] * 3, word_offsets
    value = word_hashes(np.where(upper, data + 32, data).astype(np.uint8), starts, ends)
    digits = np.concatenate([[0], np.cumsum(digit, dtype=np.int32)])
    number = digits[ends] > digits[starts]
    stop = np.concatenate([[0], np.cumsum((data == 46) | (data == 33) | (data == 63) | (data == 10) | (data == 58),
                                          dtype=np.int32)])
    opens = np.ones(len(starts), bool)
    opens[1:] = stop[starts[1:]] > stop[ends[:-1]]
    opens[word_offsets[:-1][np.diff(word_offsets) > 0]] = True
    after = data[np.minimum(starts + 1, len(data) - 1)]
    capital = upper[starts] | ((data[starts] == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    name = capital & ~opens & ~number
    unit = np.zeros(len(starts), bool)
    found = np.searchsorted(_UNIT_HASHES, value).clip(max=len(_UNIT_HASHES) - 1)
    unit[1:] = (_UNIT_HASHES[found] == value)[1:] & number[:-1]
    kind = np.select([number, unit, name], [_SLOT["number"], _SLOT["unit"], _SLOT["name"]], _U(0))
    return np.where(kind > 0, mix(kind), value), np.where(kind > 0, value | _U(1), _U(0)), value, word_offsets


WINDOWS = "window bigint, place int, slots array<bigint>, plain int"


def windower(known: np.ndarray | None = None,
             plain_sizes: tuple[int, ...] = (WINDOW,)) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Emit the windows of each text; with ``known``, only those whose bit is set in that filter.

    ``plain`` is the number of words in a window of plain words, and 0 in a template window.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column("text")):
                word, slot, value, word_offsets = template(data, offsets)
                plain = mix(value ^ _PLAIN)
                for size in (0, *plain_sizes):
                    window, row, at = shingles(plain if size else word, word_offsets, size or WINDOW)
                    if known is not None:
                        bit = (window % _U(FILTER_BITS)).astype(np.int64)
                        hit = np.flatnonzero(known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                        window, row, at = window[hit], row[hit], at[hit]
                    count = np.diff(word_offsets)[row]
                    place = at - word_offsets[row]
                    slots = np.zeros((len(at), WINDOW), np.uint64)
                    if not size:
                        own = np.arange(WINDOW) < np.minimum(count, WINDOW)[:, None]
                        slots = np.where(own, np.append(slot, np.zeros(WINDOW, np.uint64))[at[:, None] + np.arange(WINDOW)], _U(0))
                        keep = (own & (slots == 0)).sum(1) >= np.minimum(LITERALS, count)
                        window, row, place, slots, count = (x[keep] for x in (window, row, place, slots, count))
                    lists = pa.ListArray.from_arrays(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32),
                                                     slots.ravel().view(np.int64))
                    yield pa.record_batch([batch.column("key").take(pa.array(first + row)), pa.array(window.view(np.int64)),
                                           pa.array(place.astype(np.int32)), lists,
                                           pa.array(np.minimum(count, size).astype(np.int32))],
                                          names=["key", "window", "place", "slots", "plain"])
    return windows


def window_filter(windows: DataFrame) -> tuple[np.ndarray, tuple[int, ...]]:
    """One bit per window hash, in a table of fixed size (2 MB) however large the benchmark is, and the sizes of plain windows."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = (windows.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("position"), "plain")
            .groupBy("block").agg(F.bitmap_construct_agg("position").alias("bits"), F.collect_set("plain").alias("sizes"))
            .collect())
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows:
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel(), tuple(sorted({size for row in rows for size in row["sizes"]} - {0}))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's windows
    found), ``same_values`` (false if the item was given other numbers, names or
    units) and ``location``.

    Where the template of an item is not found, its plain words may be; then
    ``coverage`` is the share of their windows. An item of fewer than five words
    is found wherever its words follow each other, even a single word. Null texts
    and texts without words hold nothing and are never found. Repeated documents and items each get their own rows. Items
    are told apart by their texts, so their ids may be null or shared. Other
    columns are not read.
    """
    items = benchmark.select(F.unhex(F.md5("text")).alias("item"), F.col(item_col).alias("item_id"), "text")
    asked = (items.select(F.col("item").alias("key"), "text").distinct()
             .mapInArrow(windower(), f"key binary, {WINDOWS}")
             .select(F.col("key").alias("item"), "window", F.col("place").alias("item_place"),
                     F.col("slots").alias("item_slots"), "plain"))
    located = with_location(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "location")
    rows = located.select(F.struct("id", "location").alias("key"), "text")
    key_type = rows.schema["key"].dataType.simpleString()
    seen = rows.mapInArrow(windower(*window_filter(asked)), f"key {key_type}, {WINDOWS}").drop("plain")
    asked = asked.withColumn("plain", F.col("plain") > 0)
    met = seen.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))

    # first all windows of one alignment, whose slots must agree, then all alignments of one item
    pairs = (met.filter("not plain")
             .select("key", "item", "plain", "shift", F.explode(F.arrays_zip("item_slots", "slots")).alias("pair")))
    clashes = (pairs.filter("pair.item_slots <> 0").groupBy("key", "item", "plain", "shift", "pair.item_slots")
               .agg(F.min("pair.slots").alias("low"), F.max("pair.slots").alias("high"))
               .filter("low <> high").select("key", "item", "plain", "shift").distinct())
    sizes = asked.groupBy("item", "plain").agg(F.countDistinct("window").alias("windows"))
    found = (met.join(clashes, ["key", "item", "plain", "shift"], "left_anti")
             .groupBy("key", "item", "plain", "window").agg(F.max(F.col("slots") == F.col("item_slots")).alias("same"))
             .groupBy("key", "item", "plain").agg(F.count("*").alias("found"), F.min("same").alias("same")))
    same_values = F.when(F.col("plain"), F.col("found") == F.col("windows")).otherwise(F.col("same"))
    # of both ways to find an item, the template comes first
    best = (found.join(sizes, ["item", "plain"]).withColumn("coverage", F.col("found") / F.col("windows"))
            .filter(F.col("coverage") >= coverage).groupBy("key", "item")
            .agg(F.min(F.struct("plain", "coverage", same_values.alias("same_values"))).alias("best")))
    return (best.join(items.select("item", "item_id"), "item")
            .select(F.col("key.id").alias("doc_id"), "item_id", "best.coverage", "best.same_values",
                    F.col("key.location").alias("location")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    docs = stored(docs)
    return without_rows(docs, contaminated(docs, benchmark).select("location").distinct())


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values in its slots."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return contaminated(docs, benchmark).drop("location")
