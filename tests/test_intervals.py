"""Interval stabbing against a brute-force scan of all interval-point pairs."""

from __future__ import annotations

import random

import pytest

from martforge.operators.intervals import best_covering_below, interval_blocks, point_blocks


def _brute(points, intervals):
    best = {}
    for p_id, key, pos, value in points:
        if key is None or value is None:
            continue
        hits = [(v, t, payload) for k, lo, hi, v, t, payload in intervals
                if k == key and lo <= pos <= hi and v is not None and v < value]
        if hits:
            best[p_id] = max(hits)[2]
    return best


def _random_case(seed):
    rnd = random.Random(seed)
    points, intervals, next_id = [], [], 0
    # One key holds most rows; NULL keys never match anything.
    for key in [None, 0, 1, 2]:
        span = rnd.choice([1, 2, 7, 1000, 1 << 20])
        size = 200 if key == 0 else 25
        for t in range(rnd.randint(0, size)):
            lo = rnd.randint(1, span)
            hi = rnd.randint(lo, min(span, lo + rnd.choice([0, 3, span])))
            intervals.append((key, lo, hi, rnd.choice([None, 1, 2, 3, 5, 8]), t, f"k{key}-{t}"))
        for _ in range(rnd.randint(0, size)):
            next_id += 1
            points.append((next_id, key, rnd.randint(1, span), rnd.choice([None, 1, 2, 3, 4, 9])))
    return points, intervals


@pytest.mark.parametrize("seed", range(3))
def test_best_covering_below_matches_brute_force(spark, seed):
    points, intervals = _random_case(seed)
    p = spark.createDataFrame(points, "point_id long, key int, pos long, value int")
    i = spark.createDataFrame(intervals, "key int, lo long, hi long, value int, tie long, payload string")
    got = {r.point_id: r.payload for r in best_covering_below(p, i, "key", "value", "tie", "payload").collect()}
    assert got == _brute(points, intervals)


def test_blocks_cover_interval_exactly(spark):
    cases = [(lo, hi) for lo in range(1, 40) for hi in range(lo, 40)] + [(5, 1 << 33), ((1 << 33) - 3, 1 << 33)]
    df = spark.createDataFrame(cases, "lo long, hi long").select(
        "lo", "hi", interval_blocks("lo", "hi").alias("blocks"))
    for row in df.collect():
        covered = []
        for b in row.blocks:
            start = b["_blk"] << b["_lvl"]
            covered.append((start, start + (1 << b["_lvl"]) - 1))
        covered.sort()
        # Blocks are disjoint, contiguous and span exactly [lo, hi].
        assert covered[0][0] == row.lo and covered[-1][1] == row.hi
        assert all(a[1] + 1 == b[0] for a, b in zip(covered, covered[1:]))
        assert len(covered) <= 2 * row.hi.bit_length()


def test_point_blocks_are_one_per_level(spark):
    df = spark.createDataFrame([(1,), (6,), (1 << 40,)], "pos long").select("pos", point_blocks("pos").alias("b"))
    for row in df.collect():
        assert [(b["_lvl"], b["_blk"]) for b in row.b] == [(lv, row.pos >> lv) for lv in range(row.pos.bit_length())]
