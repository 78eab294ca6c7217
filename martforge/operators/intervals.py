"""Stabbing queries over intervals without emitting interval-point pairs.

The question "for each point, which of the intervals of its key that cover it
has the largest value below the point's bound" is usually written as a range
join on the key.  Its size is points x intervals per key, which is quadratic
for a key holding a large share of the rows.

:func:`best_covering_below` answers it exactly with a segment tree over the
integer positions of each key:

* an interval ``[lo, hi]`` is cut into at most two aligned blocks per level
  (block ``n`` of level ``L`` covers ``[n * 2^L, (n + 1) * 2^L - 1]``), the
  canonical decomposition of a bottom-up segment tree;
* a point at position ``p`` lies in exactly one block per level, ``p >> L``;
* the point is covered by an interval exactly when one of the interval's
  blocks is one of the point's blocks.

So every row becomes O(log n) rows keyed by ``(key, level, block)``.  Within a
block every interval covers every point, and "the largest value below the
bound" is a sorted sweep: order the block's rows by value, points before
intervals at equal values, and take the last interval seen before each point
(:func:`martforge.operators.ordered.ordered_scan`, which splits hot blocks
across tasks).  The best candidate of a point over its blocks is a plain
aggregate.  Nothing pairs rows, so the work is O((points + intervals) log n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.ordered import ScanSpec, ordered_scan

_LEVEL, _BLOCK, _KIND = "_lvl", "_blk", "_kind"


def _shr(x: Column, bits: Column) -> Column:
    """``x >> bits`` with a column shift (``F.shiftright`` only takes a constant)."""
    return F.call_function("shiftright", x, bits)


def _top_level(x: Column) -> Column:
    """floor(log2(x)) for a positive long, exactly: its binary digits minus one."""
    return F.length(F.bin(x)) - 1


def point_blocks(pos: Column | str) -> Column:
    """Array of (level, block) structs containing position ``pos`` (``pos >= 1``)."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    levels = F.sequence(F.lit(0), _top_level(pos))
    return F.transform(levels, lambda lv: F.struct(lv.alias(_LEVEL), _shr(pos, lv).alias(_BLOCK)))


def interval_blocks(lo: Column | str, hi: Column | str) -> Column:
    """Array of (level, block) structs whose union is exactly ``[lo, hi]`` (``1 <= lo <= hi``)."""
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    levels = F.sequence(F.lit(0), _top_level(hi + 1))

    def at(lv):
        left = _shr(lo + F.call_function("shiftleft", F.lit(1).cast("long"), lv) - 1, lv)
        right = _shr(hi + 1, lv)
        open_ = left < right
        return F.array(
            F.struct(lv.alias(_LEVEL), F.when(open_ & ((left % 2) == 1), left).alias(_BLOCK)),
            F.struct(lv.alias(_LEVEL), F.when(open_ & ((right % 2) == 1), right - 1).alias(_BLOCK)),
        )

    blocks = F.flatten(F.transform(levels, at))
    return F.filter(blocks, lambda b: b[_BLOCK].isNotNull())


def best_covering_below(points: DataFrame, intervals: DataFrame, key: str, value: str, tie: str,
                        payload: str) -> DataFrame:
    """For each point, the covering interval with the largest ``(value, tie)`` where ``value`` is below the point's.

    ``points`` has ``point_id`` (unique), ``key``, ``pos`` and ``value``.
    ``intervals`` has ``key``, ``lo``, ``hi`` (inclusive positions, ``1 <= lo
    <= hi``), ``value``, ``tie`` and ``payload``; within one key no two
    intervals that overlap may share a ``tie``.  NULL keys and values never match.
    Returns ``(point_id, payload)`` for points that have a match.
    """
    # The candidate carries its own (value, tie) so the best over blocks is a max.
    cand = F.struct(F.col(value).alias("v"), F.col(tie).cast("long").alias("t"), F.col(payload).alias("p"))
    cand_type = intervals.select(cand.alias("c")).schema["c"].dataType
    p = (points.where(F.col(key).isNotNull() & F.col(value).isNotNull())
         .select(F.col(key), F.inline(point_blocks(F.col("pos").cast("long"))), F.col(value),
                 F.lit(0).alias(_KIND), F.col("point_id").cast("long").alias("_id"),
                 F.col("point_id").cast("long").alias("_point"),
                 F.lit(None).cast(cand_type).alias("_cand")))
    i = (intervals.where(F.col(key).isNotNull() & F.col(value).isNotNull())
         .select(F.col(key), F.inline(interval_blocks(F.col("lo").cast("long"), F.col("hi").cast("long"))),
                 F.col(value), F.lit(1).alias(_KIND), F.col(tie).cast("long").alias("_id"),
                 F.lit(None).cast("long").alias("_point"), cand.alias("_cand")))
    rows = p.unionByName(i)
    swept = ordered_scan(rows, [key, _LEVEL, _BLOCK],
                         [F.col(value).asc(), F.col(_KIND).asc(), F.col("_id").asc()],
                         ScanSpec(last_before=[("_best", "_cand")]))
    found = swept.where((F.col(_KIND) == 0) & F.col("_best").isNotNull())
    best = found.groupBy("_point").agg(F.max("_best").alias("_b"))
    return best.select(F.col("_point").alias("point_id"), F.col("_b.p").alias(payload))


__all__ = ["best_covering_below", "interval_blocks", "point_blocks"]
