"""Table changes as functions from DataFrames to DataFrames.

Parquet tables cannot be updated in place, so INSERT, UPDATE, DELETE and
ALTER TABLE become transformations whose result is written as a new version
of the table (see :mod:`martforge.sources.stored`).  Each function keeps the
SQL semantics that matter for the data:

* an insert fills omitted columns with their defaults, while an explicit NULL
  stays NULL, and casts values to the table's types;
* an update evaluates every new value from the old row;
* a delete removes rows whose predicate is true, a NULL predicate keeps the
  row;
* an update from a source table gives matched rows the source value, even a
  NULL one, and leaves other rows alone;
* new surrogate keys continue after the largest existing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.ordered import number_rows


def insert_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``rows`` by column name, filling omitted columns and casting types."""
    defaults = defaults or {}
    present = set(rows.columns)
    unknown = present - set(table.columns)
    if unknown:
        raise ValueError(f"columns not in the table: {sorted(unknown)}")
    cols = []
    for f in table.schema.fields:
        if f.name in present:
            value = F.col(f.name)
        else:
            value = defaults.get(f.name, F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    return table.unionByName(rows.select(*cols))


def update_rows(table: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE table SET col = expr, ... [WHERE where]`` with types kept."""
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    new = {c: F.when(hit, expr).otherwise(F.col(c)).cast(types[c]) for c, expr in assignments.items()}
    return table.withColumns(new)


def delete_rows(table: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM table WHERE predicate``; rows where it is NULL stay."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def add_column(table: DataFrame, name: str, data_type: str) -> DataFrame:
    """``ALTER TABLE ADD COLUMN``: existing rows read NULL."""
    return table.withColumn(name, F.lit(None).cast(data_type))


def update_from(table: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``UPDATE table SET c = s.c FROM source s WHERE keys match``.

    ``source`` must hold each key at most once (check it with
    :func:`martforge.operators.quality.duplicate_keys` first); a matched row
    takes the source value even when it is NULL.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns], F.lit(True).alias("_matched"))
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    joined = table.join(src, keys, "left")
    new = {c: F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).cast(types[c]) for c in columns}
    return joined.withColumns(new).select(*table.columns)


def changed_values(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of ``new`` that differ from the row of ``old`` with the same key.

    Both tables have one row per key at most.  ``changed`` lists the names of the
    differing ``columns`` in the given order; NULL equals NULL and differs from
    any value.  A key that ``old`` lacks counts as a row of NULLs, one that ``new``
    lacks likewise.  The values of both are returned as ``old_<column>`` and
    ``<column>``.
    """
    before = old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in columns])
    both = new.select(*keys, *columns).join(before, keys, "full")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in columns]
    return both.withColumn("changed", F.array_compact(F.array(*differs))).where(F.size("changed") > 0)


def assign_surrogate_keys(names: DataFrame, natural_key: list[str], id_col: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Give every distinct natural key not in ``existing`` a new dense id.

    New ids continue after the largest id of ``existing`` (or start at 1), in
    the order of the natural key.  Keys are compared with NULL equal to NULL, so
    a key with a NULL part keeps its id too.  The numbering is a distributed
    ordered scan, so the number of new keys is not limited by one task.  Returns
    the new (natural key, id) rows; union them with ``existing`` for the full
    lookup.
    """
    fresh = names.select(*natural_key).distinct()
    start = F.lit(0).cast("long")
    if existing is not None:
        known = existing.select(*[F.col(k).alias(f"_known{i}") for i, k in enumerate(natural_key)])
        same = None
        for i, k in enumerate(natural_key):
            term = F.col(k).eqNullSafe(F.col(f"_known{i}"))
            same = term if same is None else same & term
        fresh = fresh.join(known, same, "left_anti")
        start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(fresh, [], [F.col(k).asc_nulls_first() for k in natural_key], "_rn")
    return numbered.select(*natural_key, (start + F.col("_rn")).alias(id_col))


def rows_from_arrays(df: DataFrame, columns: dict[str, str], keep: list[str] | None = None,
                     position: str | None = None) -> DataFrame:
    """Zip parallel arrays into rows: ``unnest(a), unnest(b), ...``.

    ``columns`` maps each output column to an array column of ``df``.  Arrays
    are zipped by position; a shorter array is padded with NULLs, and a NULL
    array counts as empty.  ``keep`` names columns of the record to repeat on each
    of its rows, and ``position`` a column for the element's number from 1 on.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    arrays = [F.coalesce(F.col(src), F.array().cast(types[src])).alias(out) for out, src in columns.items()]
    rows = df.select(*(keep or []), F.posexplode(F.arrays_zip(*arrays)).alias("_at", "_row"))
    number = [(F.col("_at") + 1).cast("int").alias(position)] if position else []
    return rows.select(*(keep or []), *number, *[F.col(f"_row.{c}").alias(c) for c in columns])


def apply_change_batch(table: DataFrame, changes: DataFrame, keys: list[str], seq: str, op: str,
                       up_to=None) -> DataFrame:
    """Net effect of ordered inserts, updates and deletes up to a cut-off.

    ``changes`` carries the table's columns plus ``seq`` (commit order) and
    ``op`` (INSERT, UPDATE or DELETE, the row image being the new one).
    Changes after ``up_to`` are ignored, as if rolled back.  The last change of
    every key decides: a DELETE removes the row, any other op replaces it.
    Keys without changes keep their rows.
    """
    scope = changes if up_to is None else changes.where(F.col(seq) <= F.lit(up_to))
    last = latest_per_key(scope, keys, [F.col(seq)], [op, *[c for c in table.columns if c not in keys]])
    kept = table.join(last.select(*keys), keys, "left_anti")
    upserts = last.where(F.col(op) != "DELETE").select(*table.columns)
    return kept.unionByName(upserts)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """One row per key: ``columns`` of the row that is largest by ``order``.

    A max over a struct of (order..., columns...) is an aggregate, so it is
    combined map-side and a hot key costs no more than any other.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """As :func:`latest_per_key`, taking the smallest row by ``order``."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


__all__ = [
    "add_column",
    "apply_change_batch",
    "assign_surrogate_keys",
    "changed_values",
    "delete_rows",
    "earliest_per_key",
    "insert_rows",
    "latest_per_key",
    "rows_from_arrays",
    "update_from",
    "update_rows",
]
