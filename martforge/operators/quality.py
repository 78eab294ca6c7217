"""Data-quality checks: declared table rules turned into queries for violations.

Parquet tables accept NULLs in required columns, repeated keys and orphans, so
rules are checked by the jobs that write tables.  Every check returns the
violating rows (or key values) as a DataFrame, so a job can quarantine them
and write the rest; :func:`fail_if_any` turns a check into a hard stop before
anything is written.

Semantics follow SQL constraints: a CHECK fails only when its predicate is
false (NULL passes), UNIQUE ignores NULL keys, a foreign key with a NULL part
passes, and lengths count Unicode code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleViolation(ValueError):
    """Raised in strict mode when a check finds violating rows."""


def fail_if_any(violations: DataFrame, message: str) -> None:
    """Raise :class:`RuleViolation` when ``violations`` has at least one row."""
    if not violations.isEmpty():
        raise RuleViolation(message)


def check_all(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count the violations of several checks in one Spark job.

    Every check is reduced to one ``(check, n_violations)`` row before the
    union, so the driver receives one row per check.
    """
    rows = None
    for name, violations in checks:
        counted = violations.agg(F.count(F.lit(1)).alias("n_violations")).select(
            F.lit(name).alias("check"), "n_violations")
        rows = counted if rows is None else rows.unionByName(counted)
    return rows


def fail_on_checks(checks: list[tuple[str, DataFrame]]) -> None:
    """Raise :class:`RuleViolation` naming every check that found violations."""
    failed = [(r.check, r.n_violations) for r in check_all(checks).collect() if r.n_violations]
    if failed:
        raise RuleViolation("; ".join(f"{name}: {n} violating rows" for name, n in failed))


def null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns`` (NOT NULL)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def null_counts(df: DataFrame, columns: list[str], when: Column | None = None) -> DataFrame:
    """One row per column: rows checked and NULLs among them, in a single scan."""
    scope = df if when is None else df.where(when)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(columns)]
    row = scope.agg(*aggs)
    pairs = ", ".join(f"'{c}', _z{i}" for i, c in enumerate(columns))
    return row.selectExpr("_n AS n_rows", f"stack({len(columns)}, {pairs}) AS (column_name, n_null)")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (UNIQUE); NULL keys are ignored."""
    present = df.where(~null_condition(keys))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def null_condition(keys: list[str]) -> Column:
    cond = None
    for c in keys:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part (PRIMARY KEY), with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where((F.col("n_rows") > 1) | null_condition(keys))


def orphans(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child rows whose reference matches no parent key (FOREIGN KEY).

    A reference with a NULL part passes, as in SQL.  The parent side is
    reduced to its distinct keys before the anti-join.
    """
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = None
    for i, c in enumerate(child_cols):
        term = child[c] == keys[f"_pk{i}"]
        cond = term if cond is None else cond & term
    return child.where(~null_condition(child_cols)).join(keys, cond, "left_anti")


def check_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false (CHECK); NULL results pass."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


def length_violations(df: DataFrame, limits: dict[str, int], key: list[str]) -> DataFrame:
    """One row per row and column whose text is longer than its declared size.

    Returns ``key`` columns, ``column_name`` and ``length`` (code points).
    NULL values never offend.
    """
    checks = F.array(*[
        F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                     F.char_length(F.col(c)).alias("length")))
        for c, n in limits.items()])
    return (df.select(*key, F.explode(F.array_compact(checks)).alias("v"))
            .select(*key, "v.column_name", F.col("v.length").cast("int").alias("length")))


@dataclass(frozen=True)
class DeclaredColumn:
    """A column as its table declares it, and the value that is to be loaded into it.

    ``max_chars`` is the size of a text.  ``max_digits`` is the number of digits
    before the point of a number that is still text; what is no whole number
    counts as NULL.  The value is only needed in rows where ``when`` holds.
    """

    table: str
    name: str
    value: Column
    required: bool = True
    max_chars: int | None = None
    max_digits: int | None = None
    when: Column | None = None

    def tests(self) -> tuple[Column, Column, Column]:
        """Whether a row is checked, lacks the value, and has one that is too large."""
        checked = F.lit(True) if self.when is None else F.coalesce(self.when, F.lit(False))
        missing, oversize = self.value.isNull(), F.lit(False)
        if self.max_chars is not None:
            oversize = F.char_length(self.value) > self.max_chars
        if self.max_digits is not None:
            missing = ~F.coalesce(self.value.rlike("^[0-9]+$"), F.lit(False))
            oversize = ~missing & (F.length(F.regexp_replace(self.value, "^0+", "")) > self.max_digits)
        return checked, checked & missing, checked & F.coalesce(oversize, F.lit(False))


def check_columns(df: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Rows, NULLs and oversize values for every declared column, counted in one scan."""
    totals = df.agg(*[F.count_if(test).alias(f"{kind}{i}") for i, c in enumerate(columns)
                      for kind, test in zip(("rows", "null", "over"), c.tests())])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(c.table).alias("table_name"), F.lit(c.name).alias("column_name"), F.lit(c.required).alias("required"),
        F.col(f"rows{i}").alias("n_rows"), F.col(f"null{i}").alias("n_null"), F.col(f"over{i}").alias("n_oversize"))
        for i, c in enumerate(columns)])))


def undeclared_rows(df: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Rows that cannot be loaded: ``faults`` names columns whose value is oversize, or missing though required."""
    faults = []
    for c in columns:
        _, missing, oversize = c.tests()
        faults.append(F.when(oversize | missing if c.required else oversize, F.lit(f"{c.table}.{c.name}")))
    return df.withColumn("faults", F.array_compact(F.array(*faults))).where(F.size("faults") > 0)


def rule_violations(df: DataFrame, rules: dict[str, Column], key: list[str]) -> DataFrame:
    """One row per row and broken rule; ``rules`` maps a rule name to its violation test."""
    broken = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules.items()])
    return df.select(*key, F.explode(F.array_compact(broken)).alias("rule"))
