"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that equals itself moved by its period, at least
four periods long. Every word of a run therefore occurs at least four times in
it. Words that are rarer than that within their segment split the segment, and
the pieces are counted again until nothing changes. Prose falls apart in a few
rounds. What is left is searched at every lag: words at regular places are
compared with those that many places later, first by names of whole blocks,
then extended to both sides as far as the words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import chunks, mix, word_hashes, words

#: A run has at least so many periods and so many words.
PERIODS, WORDS = 4, 6
RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def surviving(word: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, words and segments that rare words do not split any more.

    A segment is settled once all its words occur often enough in it; only
    segments that were split are counted again.
    """
    _, name, count = np.unique(word ^ mix(row.astype(np.uint64)), return_inverse=True, return_counts=True)
    place, segment, settled = np.arange(len(word)), row, []
    often = count[name] >= PERIODS
    while len(place):
        split = np.unique(segment[~often])
        changed = np.isin(segment, split)
        settled.append(place[~changed])
        on = changed & often
        place, old = place[on], segment[on]
        edge = np.concatenate([[True], (place[1:] != place[:-1] + 1) | (old[1:] != old[:-1])])[:len(place)]
        segment = np.cumsum(edge) - 1
        long = np.bincount(segment)[segment] >= WORDS if len(place) else np.zeros(0, bool)
        place, segment = place[long], segment[long]
        _, key, count = np.unique((segment.astype(np.int64) << 32) | name[place], return_inverse=True, return_counts=True)
        often = count[key] >= PERIODS
    place = np.sort(np.concatenate([np.zeros(0, np.int64), *settled]))
    segment = np.cumsum(np.concatenate([[True], (place[1:] != place[:-1] + 1) | (row[place[1:]] != row[place[:-1]])])[:len(place)]) - 1
    return place, name[place], segment


def block_names(word: np.ndarray, longest: int) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... words up to ``longest``, a name at each start: equal blocks have equal names."""
    names, size = [np.unique(word, return_inverse=True)[1].astype(np.int64)], 1
    while size * 2 <= longest:
        # blocks that reach beyond the end get names of their own
        later = np.concatenate([names[-1][size:], -1 - np.arange(min(size, len(word)))])
        key = names[-1] * (2 * len(word) + 2) + later + len(word) + 1
        names.append(np.unique(key, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return names


def agreeing(names: list[np.ndarray], place: np.ndarray, lag: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``place`` on (or before it) equal those ``lag`` places later."""
    total, last = np.zeros(len(place), np.int64), len(names[0]) - 1
    for level in range(len(names) - 1, -1, -1):
        size, open_ = 1 << level, np.arange(len(place))
        while len(open_):
            at = place[open_] + total[open_] if ahead else place[open_] - total[open_] - size
            other = at + lag[open_]
            inside = (at >= 0) & (other <= last)
            same = inside & (names[level][at.clip(0, last)] == names[level][other.clip(0, last)])
            open_ = open_[same]
            total[open_] += size
            if level < len(names) - 1:
                break  # a second block of this size would have been one of the next larger size
    return total


def lag_scan(word: np.ndarray, longest: int) -> np.ndarray:
    """All runs as rows of start, length and period. ``longest`` bounds their length.

    A run whose period lies between ``size`` and twice that has a block of
    ``size`` words that starts at a multiple of ``size`` and recurs one period
    later. So each such block is held against all that start in the next
    stretch, which takes one comparison for each word and size.
    """
    names = block_names(word, max(1, longest // PERIODS))
    found = [np.zeros((0, 3), np.int64)]
    for level, name in enumerate(names):
        size = 1 << level
        blocks = np.concatenate([name, np.full(-len(name) % size, -1)]).reshape(-1, size)
        block, ahead = np.nonzero(blocks[1:] == blocks[:-1, :1])
        place, lag = block * size, size + ahead
        before = agreeing(names, place, lag, False)
        length = before + agreeing(names, place, lag, True) + lag
        good = length >= np.maximum(WORDS, PERIODS * lag)
        found.append(np.unique(np.stack([place - before, length, lag], axis=1)[good], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # multiples of a period show the same stretch again
    fresh = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]
    return runs[fresh]


def runs_of_words(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The runs of all rows, as start (place among all words), length and period."""
    place, name, segment = surviving(word, row)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    # a word of its own between two segments keeps runs from reaching across
    spread = np.arange(len(place)) + segment
    line = -1 - np.arange(spread[-1] + 1)
    line[spread] = name
    runs = lag_scan(line, int(np.bincount(segment).max()))
    back = np.zeros(len(line), np.int64)
    back[spread] = place
    runs[:, 0] = back[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one blank."""
    mark = np.zeros(len(data) + 1, np.int8)
    mark[starts[kept]] += 1
    np.add.at(mark, ends[kept], -1)
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    chosen = np.flatnonzero(kept)
    row = np.searchsorted(first, chosen, "right")
    follows = chosen[:-1][row[1:] == row[:-1]]  # words with another kept word after them in the same row
    out, taken = data.copy(), inside
    out[ends[follows]], taken[ends[follows]] = 32, True
    size = np.zeros(len(first), np.int64)
    length = ends[chosen] - starts[chosen]
    np.add.at(size, row, length)
    np.add.at(size, np.searchsorted(first, follows, "right"), 1)
    offsets = np.cumsum(size)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(out[taken])).cast(pa.string())


def periodic_runs(text: Column) -> Column:
    """The ``runs`` of each text by start and period, and the ``collapsed`` text with one period of each run.

    Words are numbered from 0 and compared by 64-bit hashes. The collapsed text
    has one blank between words. Null and empty texts have no runs and collapse
    to an empty text.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in chunks(texts):
            starts, ends, first = words(data, offsets)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            runs = runs_of_words(word_hashes(data, starts, ends), row)
            gone = np.zeros(len(starts) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
            collapsed = collapsed_texts(data, starts, ends, np.cumsum(gone[:-1]) == 0, first)
            bounds = np.searchsorted(runs[:, 0], first).astype(np.int32)
            runs[:, 0] -= first[row[runs[:, 0]]] if len(runs) else 0
            fields = pa.StructArray.from_arrays([pa.array(runs[:, n].copy()) for n in range(3)], names=["start", "length", "period"])
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, fields), collapsed], names=["runs", "collapsed"]))
        empty = pa.array([], pa.struct({"runs": pa.list_(pa.struct({k: pa.int64() for k in ("start", "length", "period")})),
                                        "collapsed": pa.string()}))
        return pa.concat_arrays([empty, *parts])

    return found(text)


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of each whole text: ``doc_id``, ``runs``, the ``strongest`` of them and the ``collapsed`` text.

    The strongest run has the most periods; the first and then the one with the
    shortest period wins ties, and it is null if there is no run. The result has
    one row per input row, repeated ones included. An empty table gives no rows.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), periodic_runs(F.col(text_col)).alias("found"))
    ranked = F.transform("found.runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("early"),
                                                          (-r["period"]).alias("short"), r.alias("run")))
    return rows.select("doc_id", "found.runs", F.array_max(ranked)["run"].alias("strongest"), "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.col("strongest")
    return repeated_stretches(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
