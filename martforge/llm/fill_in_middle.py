"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut at two of its unit borders. Units are words of ASCII letters and
single other characters, so no word is ever torn. The borders of a text form a
compressed set of numbers: stretches of 65,536 characters each have a container
that lists its borders, marks them in a bitmap or stores their runs, whichever
is smallest. The containers' cumulative sizes lead to the one that holds the
n-th border, and a lookup inside it gives the place of the cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.words import chunks
from martforge.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 documents, so many stay as they are; of 100 rearranged ones, so many have their suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
CONTAINER = 1 << 16


class Listed:
    """A container that lists its members."""

    def __init__(self, members: np.ndarray):
        self.members = np.flatnonzero(members).astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.members[n])


class Marked:
    """A container with one bit for each possible member and the number of members before each 64 of them."""

    def __init__(self, members: np.ndarray):
        padded = np.zeros(-(-len(members) // 64) * 64, bool)
        padded[:len(members)] = members
        self.bits = np.packbits(padded)
        self.before = np.cumsum(np.concatenate([[0], np.bitwise_count(self.bits.view(np.uint64))]), dtype=np.int32)

    def select(self, n: int) -> int:
        group = int(np.searchsorted(self.before, n, "right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bits[group * 8:group * 8 + 8]))
        return group * 64 + int(inside[n - self.before[group]])


class Runs:
    """A container that stores runs of consecutive members: where each starts and the number of members before it."""

    def __init__(self, members: np.ndarray):
        change = np.flatnonzero(np.diff(members, prepend=False, append=False))
        self.starts = change[::2].astype(np.uint16)
        self.before = np.cumsum(np.concatenate([[0], change[1::2] - change[::2]]), dtype=np.int32)

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


class BorderSet:
    """The members of a boolean array, in containers, with the n-th member at hand."""

    def __init__(self, members: np.ndarray):
        parts = [members[at:at + CONTAINER] for at in range(0, len(members), CONTAINER)]
        self.containers = [self.smallest(part) for part in parts]
        self.before = np.cumsum([0, *map(np.count_nonzero, parts)])

    @staticmethod
    def smallest(members: np.ndarray) -> Listed | Marked | Runs:
        runs = (np.count_nonzero(members[1:] != members[:-1]) + 2) // 2
        sizes = {Listed: 2 * np.count_nonzero(members), Marked: len(members) // 8 * 3 // 2, Runs: 6 * runs}
        return min(sizes, key=sizes.get)(members)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The ``n``-th member, counted from 0."""
        at = int(np.searchsorted(self.before, n, "right")) - 1
        return at * CONTAINER + self.containers[at].select(n - int(self.before[at]))


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the texts whether a unit ends with it, and the number of characters before each text."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    character = data[begins] & 0xDF
    other = (data[begins] >= 0x80) | (character < ord("A")) | (character > ord("Z"))
    first = np.searchsorted(begins, offsets)
    ends = other.copy()
    ends[:-1] |= other[1:]
    ends[first[1:][first[1:] > 0] - 1] = True
    return ends, first


def cuts(text: Column, one: Column, other: Column) -> Column:
    """The number of ``units`` of each text and the characters before its ``first`` and ``second`` cut.

    ``one`` and ``other`` are random numbers; modulo the number of places they
    choose the two unit borders, the text's start and end included.
    """

    @F.arrow_udf("struct<units:bigint,first:bigint,second:bigint>")
    def found(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        units, places = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2), np.int64)
        draws = np.stack([one.to_numpy(), other.to_numpy()], axis=1)
        for start, end, data, offsets in chunks(texts):
            ends, first = unit_ends(data, offsets)
            for row in range(start, end):
                borders = BorderSet(ends[first[row - start]:first[row - start + 1]])
                units[row] = len(borders)
                places[row] = [borders.select(n - 1) + 1 if n else 0 for n in sorted(draws[row] % (len(borders) + 1))]
        return pa.StructArray.from_arrays([pa.array(units), pa.array(places[:, 0]), pa.array(places[:, 1])],
                                          names=["units", "first", "second"])

    return found(text, one, other)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Rearrange each whole text for fill-in-the-middle training.

    Returns one row per input row: ``doc_id``, ``units``, ``form``, ``prefix``,
    ``middle`` and ``suffix`` (null if plain) and the ``output`` text. ``psm`` puts
    the middle after prefix and suffix, ``spm`` has the suffix first, ``plain`` is
    the unchanged text. The id and the seed alone decide on form and cuts, so
    rows with equal ids and texts have equal results; a null id counts as empty.

    Null texts count as empty. Empty texts and texts that contain one of the
    three marks stay plain, so every output can be turned back. An empty table
    gives no rows. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda n: F.conv(F.substring(digest, 8 * n - 7, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       *[draw(n).alias(f"draw{n}") for n in range(1, 5)])
    plain = ((F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (F.col("draw3") % 100 >= 100 - PLAIN))
    form = F.when(plain, "plain").when(F.col("draw4") % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), cuts(F.col("text"), F.col("draw1"), F.col("draw2")).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    piece = lambda start, length: F.when(F.col("form") != "plain", F.substring(F.col("text"), start, length))
    pieces = cut.select("doc_id", "text", "form", F.col("cut.units").alias("units"), piece(F.lit(1), first).alias("prefix"),
                        piece(first + 1, second - first).alias("middle"), piece(second + 1, F.length("text")).alias("suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("text")))
    return pieces.select("doc_id", "units", "form", "prefix", "middle", "suffix", output.alias("output"))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its form, the lengths of prefix and middle, and digests of the output and of the text restored from it."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", F.col("units").alias("n"), "form", F.length("prefix").cast("long").alias("prefix_chars"),
                       F.length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
