"""Remove passages that documents share, down to single bytes.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Comparing all suffixes of a corpus would multiply its size, so
only some suffixes are exchanged. Every 50-byte window names one of its
positions, its anchor: the one whose next 16 bytes have the smallest hash. Equal
windows name the same position, so it is enough to compare suffixes that start
at anchors, and only those whose 16 bytes occur more than once.

A passage that many documents share has the same bytes around its anchors in all of
them. Tasks send such an anchor only for the smallest id among their texts; the
others are covered whatever the rest of the corpus holds.

Tasks sort their suffixes and send them as front-coded runs: each suffix as the
length of the prefix it shares with the one before it, and the rest. The
receiving task merges the runs with a loser tree that remembers these lengths
and compares only what lies beyond them. The merged order shows which windows
agree to the right of the anchor; hashes of the bytes to its left decide the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import key_filter, maybe_in, with_location, written
from martforge.llm.words import chunks, mix, text_bytes
from martforge.sources.tables import read_table

LENGTH = 50
GRAM = 16
SPAN = LENGTH - GRAM + 1
#: Bits of the table that tells which anchors may be repeated: 16 MB, whatever the size of the corpus.
ANCHOR_BITS = 1 << 27
#: Suffixes that are merged at a time, on average.
BUCKET_SUFFIXES = 100_000
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` positions."""
    global _powers
    if len(_powers[0]) < size:
        _powers = tuple(np.cumprod(np.append(_U(1), np.full(size, b, np.uint64)))
                        for b in (_BASE, _INVERSE))
    return _powers


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor positions with the first and last window that names each, and the hash of the 16 bytes there."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    up, down = powers(len(data))
    total = np.append(_U(0), np.cumsum((data.astype(np.uint64) + _U(1)) * up[:len(data)]))
    gram = mix((total[GRAM:] - total[:-GRAM]) * down[:len(data) - GRAM + 1])
    low = _U((1 << 32) - 1)  # the same share of the hash decides in every chunk, then the place
    ranked = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
    blocks = np.concatenate([ranked, np.full(-len(ranked) % SPAN, ~_U(0))]).reshape(-1, SPAN)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - LENGTH + 1
    named = (np.minimum(behind[:windows], ahead[SPAN - 1:SPAN - 1 + windows]) & low).astype(np.int64)
    inside = np.zeros(windows + 1, np.int32)  # windows that do not reach into the next row
    lengths = np.diff(offsets)
    np.add.at(inside, offsets[:-1][lengths >= LENGTH], 1)
    np.add.at(inside, (offsets[1:] - LENGTH + 1)[lengths >= LENGTH], -1)
    window = np.flatnonzero(np.cumsum(inside[:-1]))
    named = named[window]
    if not len(named):
        return none, none, none, none.astype(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))
    last = np.append(first[1:], len(named)) - 1
    return named[first], window[first], window[last], gram[named[first]]


def anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in chunks(batch.column("text")):
            yield pa.record_batch([pa.array(anchors(data, offsets)[3].view(np.int64))], names=["gram"])


def suffix_runs(repeated: np.ndarray, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted, front-coded runs of the suffixes at repeated anchors, one run per chunk of text and bucket."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
            for first_row, _, data, offsets in chunks(batch.column("text")):
                at, first, last, gram = anchors(data, offsets)
                bit = (gram & _U(ANCHOR_BITS - 1)).astype(np.int64)
                hit = np.flatnonzero(repeated[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                if not len(hit):
                    continue
                at, far, near = at[hit], (at - first)[hit], (at - last)[hit]
                row = first_row + np.searchsorted(offsets, at, "right") - 1
                begin = offsets[row - first_row]
                bucket = ((gram[hit] >> _U(32)) % _U(buckets)).astype(np.int64)
                padded = np.concatenate([np.zeros(SPAN, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                right, left = np.zeros((len(at), 56), np.uint8), np.zeros((len(at), 40), np.uint8)
                right[:, :LENGTH] = padded[at[:, None] + np.arange(SPAN, SPAN + LENGTH)]
                right[np.arange(56) >= (LENGTH - near)[:, None]] = 0
                left[:, :SPAN - 1] = padded[at[:, None] + np.arange(SPAN - 1, 0, -1)]
                left[np.arange(40) >= far[:, None]] = 0
                left[:, -2], left[:, -1] = far, near
                around = mix(left.view(np.uint64)) @ powers(5)[0][:5]
                order = np.lexsort([ids[row], around, *right.view(">u8").T[::-1], bucket])
                at, far, near, row, begin, bucket, right, left = (
                    x[order] for x in (at, far, near, row, begin, bucket, right, left))

                alike = (right[1:].view(np.uint64) == right[:-1].view(np.uint64)).all(1)
                alike &= (left[1:].view(np.uint64) == left[:-1].view(np.uint64)).all(1) & (bucket[1:] == bucket[:-1])
                leaders = np.flatnonzero(np.concatenate([[True], ~alike]))
                settled = ids[row] > np.repeat(ids[row[leaders]], np.diff(np.append(leaders, len(at))))
                if settled.any():
                    yield settled_ranges(keys, *(x[settled] for x in (row, begin, at - far, at - near + LENGTH)))
                at, far, near, row, begin, bucket, right, left = (
                    x[~settled] for x in (at, far, near, row, begin, bucket, right[:, :LENGTH], left[:, :SPAN - 1]))
                same = np.zeros(len(at), np.int64)
                differs = right[1:] != right[:-1]
                same[1:] = np.where(differs.any(1), differs.argmax(1), LENGTH)
                starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
                same[starts] = 0
                rest = np.arange(LENGTH) >= same[:, None]
                reach = np.arange(SPAN - 1) < far[:, None]
                out = []
                for a, b in zip(starts, np.append(starts[1:], len(at))):
                    out.append((int(bucket[a]), same[a:b].astype(np.uint8).tobytes(), right[a:b][rest[a:b]].tobytes(),
                                left[a:b][reach[a:b]].tobytes(), far[a:b].astype(np.uint8).tobytes(),
                                near[a:b].astype(np.uint8).tobytes(), ids[row[a:b]].tobytes(),
                                keys[row[a:b]].tobytes(), (at - begin)[a:b].astype(np.int64).tobytes(), None))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), RUN_SCHEMA)], schema=RUN_SCHEMA)
    return runs


#: Columns of a run: shared prefix lengths, what follows them, bytes to the left of the anchor, how far left the
#: farthest and nearest window starts, and id, row key and position of each suffix. Settled ranges have only row keys,
#: starts (``at``) and ends, in negative buckets of their own.
RUN = ["same", "rest", "left", "farthest", "nearest", "ids", "keys", "at", "ends"]
RUN_SCHEMA = pa.schema([("bucket", pa.int64()), *[(n, pa.binary()) for n in RUN]])


def settled_ranges(keys: np.ndarray, row: np.ndarray, begin: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Byte ranges that are covered for certain, overlapping ones united; positions count from the start of the chunk."""
    order = np.argsort(start, kind="stable")
    row, begin, start, end = row[order], begin[order], start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate([[True], start[1:] >= end[:-1]]))
    row, begin, start, end = row[first], begin[first], start[first], end[np.append(first[1:], len(end)) - 1]
    packed = {"keys": keys[row], "at": start - begin, "ends": end - begin}
    bucket = -1 - (int(keys[row[0]]) & (2**62 - 1))
    return pa.record_batch([pa.array([bucket]), *[pa.array([packed[n].astype(np.int64).tobytes() if n in packed else None], pa.binary())
                                                 for n in RUN]], schema=RUN_SCHEMA)


def merge(runs: list[list[tuple[int, bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge front-coded runs of strings of equal length.

    Returns run and place of each string in sorted order, and the length of the
    prefix it shares with the string before it. The tree keeps for every loser
    how much it shares with the string that beat it, so two strings are
    compared only if these lengths are equal, and only beyond them.
    """
    count = len(runs)
    place, known = [0] * count, [0] * count
    text: list[bytes | None] = [run[0][1] if run else None for run in runs]

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = text[a], text[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        start = known[a]
        if start != known[b]:
            return (a, b) if start > known[b] else (b, a)
        if x == y:
            known[b] = len(x)
            return a, b
        unlike = (int.from_bytes(x[start:]) ^ int.from_bytes(y[start:])).bit_length()
        shared = len(x) - (unlike + 7) // 8
        winner, loser = (a, b) if x[shared] < y[shared] else (b, a)
        known[loser] = shared
        return winner, loser

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if count > 1 else 0
    order, shared = [], []
    while text[winner] is not None:
        run, at = runs[winner], place[winner]
        order.append((winner, at))
        shared.append(known[winner])
        place[winner] = at = at + 1
        known[winner], text[winner] = run[at] if at < len(run) else (0, None)
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shared


def decoded(same: bytes, rest: bytes) -> list[tuple[int, bytes]]:
    """The strings of a front-coded run, each with its shared prefix length."""
    out, text, at = [], b"", 0
    for n in same:
        text = text[:n] + rest[at:at + LENGTH - n]
        at += LENGTH - n
        out.append((n, text))
    return out


def repeats(rows: list[dict]) -> pa.RecordBatch:
    """Byte ranges covered by windows that also start in a document with a smaller id, from all runs of a bucket."""
    order, shared = merge([decoded(r["same"], r["rest"]) for r in rows])
    begins = np.cumsum([0, *[len(r["same"]) for r in rows]])
    pick = np.array([begins[run] + at for run, at in order])
    joined = {n: np.frombuffer(b"".join(r[n] for r in rows), t)
              for n, t in (("farthest", np.uint8), ("nearest", np.uint8), ("ids", np.int64), ("keys", np.int64),
                           ("at", np.int64), ("left", np.uint8))}
    reach = np.arange(SPAN - 1) < joined["farthest"][:, None]
    left = np.zeros(reach.shape, np.uint8)
    left[reach] = joined.pop("left")
    left = left[pick]
    far, near, ids, keys, at = (joined[n][pick] for n in ("farthest", "nearest", "ids", "keys", "at"))
    shared = np.array(shared)
    lowest, highest = np.full(len(ids), 255), np.full(len(ids), -1)
    before = np.zeros(len(ids), np.uint64)
    for offset in range(SPAN):
        if offset:
            before = mix(before * _U(_BASE) + left[:, offset - 1] + _U(offset))
        own = np.flatnonzero((near <= offset) & (offset <= far))
        if len(own) < 2:
            continue
        alike = np.cumsum(shared < LENGTH - offset).astype(np.uint64)[own]
        key = mix(before[own] + alike * _U(_BASE))
        by_key = np.lexsort([ids[own], key])
        first = np.concatenate([[True], key[by_key][1:] != key[by_key][:-1]])
        smallest = ids[own][by_key][np.flatnonzero(first)[np.cumsum(first) - 1]]
        again = own[by_key[ids[own][by_key] > smallest]]
        lowest[again] = np.minimum(lowest[again], offset)
        highest[again] = offset
    found = highest >= 0
    return pa.record_batch([pa.array(keys[found]), pa.array((at - highest)[found]), pa.array((at - lowest + LENGTH)[found])],
                           names=["key", "start", "end"])


def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one bucket after the other; the partition is sorted by bucket."""
    bucket, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["ends"] is not None:
                yield pa.record_batch([pa.array(np.frombuffer(row[n], np.int64)) for n in ("keys", "at", "ends")],
                                      names=["key", "start", "end"])
                continue
            if row["bucket"] != bucket and rows:
                yield repeats(rows)
                rows = []
            bucket = row["bucket"]
            rows.append(row)
    if rows:
        yield repeats(rows)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the given byte ranges from each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        kept, counts = [], []
        for k, ranges in enumerate(batch.column("ranges").to_pylist()):
            text = data[offsets[k]:offsets[k + 1]]
            edge = np.zeros(len(text) + 1, np.int64)
            if ranges:
                np.add.at(edge, [r["start"] for r in ranges], 1)
                np.add.at(edge, [r["end"] for r in ranges], -1)
            gone = np.cumsum(edge)[:-1] > 0
            starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept.append(text[~gone].tobytes())
            counts.append((len(text), int(gone.sum()), starts))
        size, removed, spans = (pa.array(c, pa.int64()) for c in (zip(*counts) if counts else ([], [], [])))
        yield pa.record_batch([batch.column("doc_id"), size, removed, spans, pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_anchors(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A bit table of the anchors that occur more than once, and how often they do in total."""
    bit = F.col("gram").bitwiseAND(F.lit(ANCHOR_BITS - 1)) + 1
    counted = docs.select("text").mapInArrow(anchor_hashes, "gram bigint").groupBy("gram").count().filter("count > 1")
    rows = (counted.groupBy(F.bitmap_bucket_number(bit).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.sum("count").alias("suffixes")).collect())
    table = np.zeros((ANCHOR_BITS // 32768, 4096), np.uint8)
    for row in rows:
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel(), sum(r["suffixes"] for r in rows)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text what a document with a smaller id has too.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (the bytes that stay, which
    may begin or end inside a character).

    Null texts count as empty. A null id ranks after all others. Rows that share
    an id leave each other alone. Texts below 50 bytes stay whole. Other columns
    are not read.
    """
    located = with_location(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")),
                            "location")
    rows = located.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
                          F.xxhash64("location").alias("key"))
    table, suffixes = repeated_anchors(rows)
    buckets = suffixes // BUCKET_SUFFIXES + 1
    runs = rows.select("id", "key", "text").mapInArrow(
        suffix_runs(table, buckets), "bucket bigint, " + ", ".join(f"{n} binary" for n in RUN))
    ranges = (runs.repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(merge_buckets, "key bigint, start bigint, end bigint"))
    ranges = written(ranges.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    marked = maybe_in(rows, F.col("key"), key_filter(ranges, F.col("key")), "hit")
    whole = marked.filter("not hit").select("doc_id", "text", F.lit(None).cast(ranges.schema["ranges"].dataType).alias("ranges"))
    touched = marked.filter("hit").join(ranges, "key", "left").select("doc_id", "text", "ranges")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return whole.unionByName(touched).mapInArrow(
        cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of its text was removed as repeated, and a digest of what stays."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
