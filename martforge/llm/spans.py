"""Find patterns in texts and where they stand, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before and after a span that are kept as its context.
CONTEXT = 24


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start``, ``end`` (code points, end exclusive) and ``value``.

    The texts between the matches give the positions: each match starts after
    all earlier matches and the texts before them.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(between, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["value"])
        found = F.struct(begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.when(step["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found")))

    return F.aggregate(steps, start, add, lambda state: state["found"])


def spans(text: Column, kind: str, rank: int, pattern: str, needs: Column, valid: Callable[[Column], Column]) -> Column:
    """Matches that are ``valid``, with their ``kind`` and its ``rank``; texts without what it ``needs`` are not searched."""
    found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
    tagged = F.transform(found, lambda m: F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        m["value"].alias("value")))
    return F.when(needs, tagged).otherwise(
        F.array().cast("array<struct<rank:int,kind:string,start:int,end:int,value:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def apart(candidates: Column, taken: Column) -> Column:
    """The candidates that overlap none of the spans already taken."""
    return F.filter(candidates, lambda c: ~F.exists(taken, lambda t: (c["start"] < t["end"]) & (t["start"] < c["end"])))


def listed(found: Column, by_start: bool = False) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by kind and start or by start and kind."""
    first, second = ("start", "rank") if by_start else ("rank", "start")
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(
        s[first].alias("first"), s[second].alias("second"), s["end"].alias("end"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("name"))))
    return F.array_join(ordered["name"], ",")


def number_of(found: Column, kind: str) -> Column:
    """How many spans are of this kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
