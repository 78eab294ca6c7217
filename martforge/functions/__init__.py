"""Column expressions with exact, documented semantics.

All of these are compositions of built-in ``pyspark.sql.functions``; none is a
Python UDF, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "age_band",
    "array_contains_all",
    "array_position_or_null",
    "clamp_keep_null",
    "div_trunc",
    "great_circle_km",
    "initcap_words",
    "like_column",
    "ratio_round_half_up",
    "seconds_between",
]


def initcap_words(col: Column) -> Column:
    """Title case where every run of letters or digits is a word.

    The first character of each run is upper-cased and the rest lower-cased;
    any other character (blank, hyphen, apostrophe, ...) ends a word, so
    ``'RED-DAWN 2'`` becomes ``'Red-Dawn 2'``.  Spark's ``initcap`` splits on
    blanks only, so the text is cut into alternating word and non-word runs,
    each run is title-cased, and the runs are joined again.
    """
    runs = F.regexp_extract_all(col, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def array_contains_all(arr: Column, wanted: list) -> Column:
    """``arr @> wanted``: every wanted element occurs in ``arr``.

    A NULL array never matches; NULL elements of ``arr`` never equal anything.
    """
    lit_arr = F.array(*[F.lit(v) for v in wanted])
    return F.coalesce(
        F.forall(lit_arr, lambda x: F.exists(arr, lambda e: e == x)), F.lit(False)
    ) & arr.isNotNull()


def array_position_or_null(arr: Column, value) -> Column:
    """1-based position of ``value`` in ``arr``; NULL when absent or ``arr`` is NULL."""
    return F.nullif(F.array_position(arr, value), F.lit(0))


def div_trunc(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    return F.when(den != 0, F.call_function("div", num.cast("long"), den.cast("long")))


def ratio_round_half_up(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``round(num / den, scale)`` computed exactly, halves away from zero.

    Both operands are whole numbers.  The quotient is formed in integer
    arithmetic as ``floor((2 * |num| * 10^scale + |den|) / (2 * |den|))`` with the
    sign restored, so no intermediate rounding can move a half.  NULL when the
    divisor is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    mag = F.call_function("div", F.abs(n) * factor * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    scaled = signed.cast(f"decimal(38,{scale})") / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(d != 0, scaled.cast(f"decimal({precision},{scale})"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def clamp_keep_null(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi] while keeping NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


# Mean Earth radius used by the route distance check, in kilometres.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines on degree coordinates, argument clamped to [-1, 1]."""
    r1, r2 = F.radians(lat1), F.radians(lat2)
    cosine = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon1) - F.radians(lon2))
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamp_keep_null(cosine, -1.0, 1.0))


# Age bands of the customer mart: inclusive ranges labelled with an en dash
# (U+2013), then '55+' above 55; younger or unknown ages have no band.
AGE_BANDS = [(18, 25, "18–25"), (26, 30, "26–30"), (31, 40, "31–40"), (41, 55, "41–55")]
AGE_BAND_OLDEST = "55+"


def age_band(age: Column) -> Column:
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(age > 55, F.lit(AGE_BAND_OLDEST)).otherwise(F.lit(None).cast("string"))


def like_column(value: Column, pattern: Column) -> Column:
    """``value LIKE pattern`` where the pattern comes from each row.

    ``%`` matches any run and ``_`` one character; matching is case-sensitive.
    A backslash stands for itself.
    """
    return F.like(value, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))
