"""Ordered scans that stay balanced when one key holds a large share of rows.

``Window.partitionBy(k).orderBy(t)`` sends every row of a key to one task, and
a window without ``partitionBy`` sends the whole table to one task.  Both break
down when one customer, day or order holds a third of the data.

:func:`ordered_scan` computes row numbers, ``lag``/``lead`` values, running
sums and "last non-NULL value before this row" per key in a way whose largest
task is bounded by the bucket size rather than by the largest key:

1. Range-partition the rows on ``(keys..., order...)`` into ``buckets`` parts.
   The order must be total within a key (end it with a unique column), so the
   sampled range bounds can split even a single hot key across many buckets.
   Each part is a contiguous slice of the global order; ``spark_partition_id``
   names it.
2. Evaluate the window inside every ``(bucket, key)`` slice.
3. Summarise every slice in one row: its row count, its first and last values
   and its totals.  The summary has at most ``distinct keys + buckets`` rows.
4. Scan the summaries of each key in bucket order to get what earlier (or
   later) buckets contribute: row offsets, the previous bucket's last value,
   the next bucket's first value, running totals.
5. Join the carried values back on ``(bucket, key)`` and combine.

Spark seeds its range sampling per plan branch, so the range-partitioned rows
are checkpointed once (a reliable checkpoint in the cluster's
``spark.checkpoint.dir``) and every branch reads the same bucket ids.  The
table is shuffled by range once and by ``(bucket, key)`` for the slice window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import shuffle_partitions

_B = "_scan_bucket"
_RN = "_scan_local_rn"
_CNT = "_scan_local_cnt"


@dataclass
class ScanSpec:
    """What :func:`ordered_scan` computes; each entry names its output column.

    * ``row_number``: output name for the 1-based position within the key.
    * ``lags``: ``(output, column, default)``; the value of ``column`` on the
      previous row of the key, ``default`` (a literal or Column) when there is
      no previous row.  A NULL previous value stays NULL.
    * ``leads``: the same for the next row.
    * ``running_sums``: ``(output, column)``; sum of ``column`` over the key's
      rows up to and including this one (ROWS frame).  NULLs add nothing; the
      sum is NULL while only NULLs have been seen.
    * ``max_before``: ``(output, column)``; the largest value of ``column``
      on an earlier row of the key, NULL when there is none.
    * ``last_before``: ``(output, column)``; the last non-NULL value of
      ``column`` on an earlier row of the key, NULL when there is none.
    """

    row_number: str | None = None
    lags: list[tuple[str, str, object]] = field(default_factory=list)
    leads: list[tuple[str, str, object]] = field(default_factory=list)
    running_sums: list[tuple[str, str]] = field(default_factory=list)
    last_before: list[tuple[str, str]] = field(default_factory=list)
    max_before: list[tuple[str, str]] = field(default_factory=list)


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column], spec: ScanSpec,
                 buckets: int | None = None) -> DataFrame:
    """Add the columns of ``spec`` to ``df``; see the module docstring.

    ``keys`` may be empty for a scan over the whole table.  ``order`` must be a
    total order within each key (for example ``payment_date, payment_id``).
    """
    spark = df.sparkSession
    n_buckets = buckets or shuffle_partitions(spark)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n_buckets, *key_cols, *order).withColumn(_B, F.spark_partition_id())
    # Grouping columns that are never NULL, so that the join back is a plain
    # equi-join on the same columns the slice window is partitioned by.
    groups = []
    types = dict(df.dtypes)
    for i, k in enumerate(keys):
        ranged = ranged.withColumn(f"_gv{i}", F.coalesce(F.col(k), _placeholder(types[k])))
        ranged = ranged.withColumn(f"_gn{i}", F.col(k).isNull())
        groups += [f"_gv{i}", f"_gn{i}"]
    keys = groups
    # The bucket ids must be the same wherever the plan reads them, so the
    # range-partitioned rows are written once to the checkpoint folder.
    ranged = checkpoint(ranged)

    slice_w = Window.partitionBy(_B, *keys).orderBy(*order)
    slice_all = Window.partitionBy(_B, *keys)
    upto = slice_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = slice_w.rowsBetween(Window.unboundedPreceding, -1)

    local = ranged.withColumn(_RN, F.row_number().over(slice_w)).withColumn(_CNT, F.count(F.lit(1)).over(slice_all))
    for out, col, _ in spec.lags:
        local = local.withColumn(f"_l_{out}", F.lag(col, 1).over(slice_w))
    for out, col, _ in spec.leads:
        local = local.withColumn(f"_d_{out}", F.lead(col, 1).over(slice_w))
    for out, col in spec.running_sums:
        local = local.withColumn(f"_s_{out}", F.sum(col).over(upto))
    for out, col in spec.last_before:
        local = local.withColumn(f"_p_{out}", F.last(col, ignorenulls=True).over(before))
    for out, col in spec.max_before:
        local = local.withColumn(f"_mb_{out}", F.max(col).over(before))

    # One summary row per (bucket, key) slice.
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for out, col, _ in spec.lags:
        aggs.append(F.max_by(F.col(col), F.col(_RN)).alias(f"_last_{out}"))
    for out, col, _ in spec.leads:
        aggs.append(F.min_by(F.col(col), F.col(_RN)).alias(f"_first_{out}"))
    for out, col in spec.running_sums:
        aggs.append(F.sum(col).alias(f"_tot_{out}"))
    for out, col in spec.max_before:
        aggs.append(F.max(col).alias(f"_mx_{out}"))
    for out, col in spec.last_before:
        aggs.append(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(_RN))).alias(f"_lnn_{out}"))
    summary = local.groupBy(_B, *keys).agg(*aggs)

    across = Window.partitionBy(*keys).orderBy(_B) if keys else Window.orderBy(_B)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        _B, *keys,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
        F.lag(F.lit(1), 1).over(across).isNotNull().alias("_has_prev"),
        F.lead(F.lit(1), 1).over(across).isNotNull().alias("_has_next"),
        *[F.lag(f"_last_{o}", 1).over(across).alias(f"_cl_{o}") for o, _, _ in spec.lags],
        *[F.lead(f"_first_{o}", 1).over(across).alias(f"_cd_{o}") for o, _, _ in spec.leads],
        *[F.sum(f"_tot_{o}").over(earlier).alias(f"_cs_{o}") for o, _ in spec.running_sums],
        *[F.last(f"_lnn_{o}", ignorenulls=True).over(earlier).alias(f"_cp_{o}") for o, _ in spec.last_before],
        *[F.max(f"_mx_{o}").over(earlier).alias(f"_cm_{o}") for o, _ in spec.max_before],
    )

    joined = local.join(carried, [_B, *keys], "inner")

    out_cols = [F.col(c) for c in df.columns]
    if spec.row_number:
        out_cols.append((F.col("_off") + F.col(_RN)).alias(spec.row_number))
    first_in_slice = F.col(_RN) == 1
    last_in_slice = F.col(_RN) == F.col(_CNT)
    for out, _, default in spec.lags:
        carry = F.when(F.col("_has_prev"), F.col(f"_cl_{out}")).otherwise(_lit(default))
        out_cols.append(F.when(first_in_slice, carry).otherwise(F.col(f"_l_{out}")).alias(out))
    for out, _, default in spec.leads:
        carry = F.when(F.col("_has_next"), F.col(f"_cd_{out}")).otherwise(_lit(default))
        out_cols.append(F.when(last_in_slice, carry).otherwise(F.col(f"_d_{out}")).alias(out))
    for out, col in spec.running_sums:
        local_sum, prior = F.col(f"_s_{out}"), F.col(f"_cs_{out}")
        total = F.when(local_sum.isNull(), prior).when(prior.isNull(), local_sum).otherwise(local_sum + prior)
        out_cols.append(total.cast(_sum_type(df, col)).alias(out))
    for out, _ in spec.last_before:
        out_cols.append(F.coalesce(F.col(f"_p_{out}"), F.col(f"_cp_{out}")).alias(out))
    for out, _ in spec.max_before:
        out_cols.append(F.greatest(F.col(f"_mb_{out}"), F.col(f"_cm_{out}")).alias(out))
    return joined.select(*out_cols)


def _sum_type(df: DataFrame, col: str):
    """The type of ``sum(col)``; a running total never exceeds the key's total."""
    return df.select(F.sum(col).alias("_t")).schema["_t"].dataType


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    The folder is the cluster's ``spark.checkpoint.dir`` (shared storage), so
    the rows survive the loss of the executors that computed them.  A session
    without one uses ``checkpoints`` under the library's storage root, which
    is shared storage as well (see :mod:`martforge.sources.stored`).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            from martforge.sources.stored import storage_root
            configured = storage_root(spark) + "/checkpoints"
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def _placeholder(dtype: str) -> Column:
    """A non-NULL stand-in value of the given type (paired with an is-NULL flag)."""
    if dtype == "string":
        return F.lit("")
    if dtype == "boolean":
        return F.lit(False)
    if dtype == "date":
        return F.lit("1970-01-01").cast("date")
    if dtype.startswith("timestamp"):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    return F.lit(0).cast(dtype)


def number_rows(df: DataFrame, keys: list[str], order: list[Column], name: str,
                buckets: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY keys ORDER BY order)`` without a hot task."""
    return ordered_scan(df, keys, order, ScanSpec(row_number=name), buckets)
