"""Salary history: current table plus history table from an ordered change feed.

``salary_changes`` is the change feed of the salary-orders table: ``seq`` is
the commit order, ``op`` is INSERT, UPDATE or DELETE, and each row carries the
new image of one order.  Rows can arrive out of order and exact repeats occur.

Feed rules, applied in ascending ``seq`` after folding exact repeats:

* an INSERT adds its order unless that order is already live;
* an UPDATE of a live order replaces its salary and effective date (the
  order keeps its employee);
* a DELETE removes a live order;
* any other change does nothing and is quarantined.

Whether an order is live before a change depends only on the order's own
earlier changes: it is live when the last earlier INSERT-or-DELETE was an
INSERT.  That is a "last non-NULL value before this row" scan per order, done
with :func:`martforge.operators.ordered.ordered_scan`, so an order with a
huge history still spreads over many tasks.  The final state of every order
is then an aggregate (the last applied change), and the history rows need one
more scan over the applied changes.

The history row of an INSERT compares the new salary with the employee's
order in effect before the new effective date: among the employee's order
versions live at the insert's seq (valid from the seq that wrote them until
the seq that replaced or deleted them), the one with the latest effective date
before the new date.  :func:`martforge.operators.intervals.best_covering_below`
finds it without pairing inserts with versions; its work grows as (inserts +
versions) x log(inserts of one employee), however long the feed is.

History rows are appended to a stored table and never replaced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.changes import latest_per_key
from martforge.operators.intervals import best_covering_below
from martforge.operators.ordered import ScanSpec, checkpoint, ordered_scan
from martforge.operators.quality import fail_if_any
from martforge.sources import read_table
from martforge.sources.stored import append_rows, new_root, publish, read_appended

ORDER_COLUMNS = ["order_id", "emp_id", "salary", "effective_date", "last_seq"]
AUDIT_COLUMNS = ["seq", "emp_id", "order_id", "salary_old", "salary_new", "difference", "last_update"]
CALL_COLUMNS = ["seq", "order_id", "emp_id", "salary", "effective_date", "changed_at"]
#: The appended table of all history rows.
HISTORY = "employee_salary_history"
ZERO = Decimal("0.00")


@dataclass
class FeedResult:
    """Everything derived from applying a feed.

    * ``changes``: distinct changes with ``live_before`` and ``applied``;
    * ``applied``: applied changes with the order's employee, the salary just
      before the change and the seq of the order's next applied change;
    * ``orders``: orders live after the last change (``ORDER_COLUMNS``).
    """

    changes: DataFrame
    applied: DataFrame
    orders: DataFrame


def distinct_changes(feed: DataFrame) -> DataFrame:
    """The feed with exact repeats folded (rows equal in seq are copies)."""
    return feed.dropDuplicates(["seq"])


def apply_feed(feed: DataFrame, up_to: int | None = None) -> FeedResult:
    """Apply the changes with ``seq <= up_to`` (all when None) under the feed rules."""
    changes = distinct_changes(feed)
    if up_to is not None:
        changes = changes.where(F.col("seq") <= F.lit(up_to))
    life = changes.withColumn("_life", F.when(F.col("op") != "UPDATE", F.col("op")))
    scanned = ordered_scan(life, ["order_id"], [F.col("seq").asc()],
                           ScanSpec(last_before=[("_life_before", "_life")]))
    live_before = F.coalesce(F.col("_life_before") == "INSERT", F.lit(False))
    op = F.col("op")
    applied_flag = ((op == "INSERT") & ~live_before) | (op.isin("UPDATE", "DELETE") & live_before)
    marked = scanned.select(*feed.columns, live_before.alias("live_before"), applied_flag.alias("applied"))

    applied = (marked.where("applied").drop("live_before", "applied")
               .withColumn("_ins_emp", F.when(F.col("op") == "INSERT", F.col("emp_id"))))
    applied = ordered_scan(applied, ["order_id"], [F.col("seq").asc()], ScanSpec(
        lags=[("salary_before", "salary", None)],
        leads=[("next_seq", "seq", None)],
        last_before=[("_period_emp", "_ins_emp")]))
    applied = applied.withColumn("order_emp", F.coalesce(F.col("_ins_emp"), F.col("_period_emp"))) \
        .drop("_ins_emp", "_period_emp")

    last = latest_per_key(applied, ["order_id"], [F.col("seq")],
                          ["op", "seq", "order_emp", "salary", "effective_date"])
    orders = last.where(F.col("op") != "DELETE").select(
        "order_id", F.col("order_emp").alias("emp_id"), "salary", "effective_date", F.col("seq").alias("last_seq"))
    return FeedResult(marked, applied, orders)


# ---------------------------------------------------------------------------
# History rows


def _versions(applied: DataFrame) -> DataFrame:
    """Order versions: each applied INSERT/UPDATE, valid from its seq until the next applied change."""
    return applied.where(F.col("op") != "DELETE").select(
        F.col("order_emp").alias("v_emp"), F.col("order_id").alias("v_order"), F.col("salary").alias("v_salary"),
        F.col("effective_date").alias("v_date"), F.col("seq").alias("v_from"), F.col("next_seq").alias("v_to"))


def previous_in_effect(inserts: DataFrame, versions: DataFrame) -> DataFrame:
    """For each insert, the salary of the employee's order in effect before its date.

    Among the employee's order versions live just before the insert's seq,
    the one with the latest effective date strictly before the new date, ties
    going to the largest order id.  Returns (seq, prior_salary, _has_prior);
    inserts with no such order get no row.

    An insert's position is the number of the employee's inserts from it to the
    end of the feed.  So the inserts that meet a version are a range of positions,
    which begins at 1 while the version is still live.  The work is (inserts +
    versions) x log(inserts of one employee), however long the feed is.
    """
    def event(kind: int, key: str, at: str, id_: str, *values: str) -> list[F.Column]:
        return [F.lit(kind).alias("kind"), F.col(key).alias("key"), F.col(at).alias("at"), F.col(id_).alias("id"),
                *[F.col(c).alias(name) for c, name in zip(values, ("value", "tie", "payload"))]]

    begins, ends, arrives = 0, 1, 2
    events = (versions.select(*event(begins, "v_emp", "v_from", "v_from", "v_date", "v_order", "v_salary"))
              .unionByName(versions.where(F.col("v_to").isNotNull()).select(*event(ends, "v_emp", "v_to", "v_from")), True)
              .unionByName(inserts.select(*event(arrives, "emp_id", "seq", "seq", "effective_date")), True)
              .withColumn("_insert", (F.col("kind") == arrives).cast("long")))
    # at one seq the insert comes last, so that an order does not meet the insert that made it
    counted = ordered_scan(events, ["key"], [F.col("at").desc(), F.col("kind").asc(), F.col("id").asc()],
                           ScanSpec(running_sums=[("pos", "_insert")]))
    points = counted.where(F.col("kind") == arrives).select(F.col("id").alias("point_id"), "key", "pos", "value")
    ended = counted.where(F.col("kind") == ends).select("id", (F.col("pos") + 1).alias("lo"))
    intervals = (counted.where((F.col("kind") == begins) & (F.col("pos") > 0)).join(ended, "id", "left")
                 .select("key", F.coalesce("lo", F.lit(1).cast("long")).alias("lo"), F.col("pos").alias("hi"),
                         "value", "tie", "payload").where("lo <= hi"))
    best = best_covering_below(points, intervals, "key", "value", "tie", "payload")
    return best.select(F.col("point_id").alias("seq"), F.col("payload").alias("prior_salary"), F.lit(True).alias("_has_prior"))


def audit_rows(result: FeedResult) -> DataFrame:
    """One history row per applied INSERT or UPDATE."""
    applied = result.applied
    inserts = applied.where(F.col("op") == "INSERT")
    prior = previous_in_effect(inserts, _versions(applied))
    rows = applied.where(F.col("op") != "DELETE").join(prior, "seq", "left")
    zero = F.lit(ZERO).cast("decimal(12,2)")
    insert_old = (F.when(F.col("effective_date").isNull() | F.col("_has_prior").isNull(), zero)
                  .otherwise(F.coalesce(F.col("prior_salary"), zero)))
    old = F.when(F.col("op") == "INSERT", insert_old).otherwise(F.col("salary_before")).cast("decimal(12,2)")
    return rows.select(
        "seq", F.col("order_emp").alias("emp_id"), "order_id", old.alias("salary_old"),
        F.col("salary").alias("salary_new"), (F.col("salary") - old).cast("decimal(12,2)").alias("difference"),
        F.col("changed_at").alias("last_update"))


def salary_change_audit(feed: DataFrame) -> DataFrame:
    """History rows of the whole feed."""
    return audit_rows(apply_feed(feed))


def record_history(rows: DataFrame, root: str | None = None) -> DataFrame:
    """Append history rows to the stored history table; return the given rows.

    Rows that the table holds already are not added again, so a job that is
    repeated after a failure, or over a feed that has grown, adds what is new.
    """
    rows = checkpoint(rows)
    append_rows(rows, HISTORY, root)
    return rows


def salary_change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history rows of the feed to the stored history; return them."""
    return record_history(salary_change_audit(read_table(spark, data_dir, "salary_changes")))


# ---------------------------------------------------------------------------
# Current table and net state


def current_salaries(orders: DataFrame) -> DataFrame:
    """One row per employee: the live order with the latest effective date, ties to the largest id."""
    return latest_per_key(orders, ["emp_id"], [F.col("effective_date"), F.col("order_id")],
                          ["order_id", "salary", "effective_date", "last_seq"]).select(
        "emp_id", "order_id", "salary", "effective_date", "last_seq")


def salary_current(feed: DataFrame) -> DataFrame:
    """Current salary table after the whole feed."""
    return current_salaries(apply_feed(feed).orders)


def salary_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current and the history table; return the current one."""
    return publish_history_pair(read_table(spark, data_dir, "salary_changes"))[0]


def salary_as_of(feed: DataFrame, on: dt.date) -> DataFrame:
    """The salary each employee was paid on a past day, as the records stood that day.

    Only changes committed by the end of ``on`` (``changed_at`` before the
    next midnight) are applied; of the orders then live, those already in
    effect on ``on`` count, and each employee's order with the latest
    effective date (ties to the largest order id) gives the salary.  For
    audits of past payroll: later back-dated inserts and corrections do not
    rewrite what was known on the day.  Returns one row per employee with
    ``as_of``, ``order_id``, ``salary``, ``effective_date`` and ``last_seq``.
    """
    end = F.lit(on + dt.timedelta(days=1)).cast("timestamp_ntz")
    known = feed.where(F.col("changed_at").cast("timestamp_ntz") < end)
    orders = apply_feed(known).orders.where(F.col("effective_date") <= F.lit(on))
    return current_salaries(orders).select("emp_id", F.lit(on).alias("as_of"), "order_id", "salary",
                                           "effective_date", "last_seq")


def feed_midpoint(feed: DataFrame) -> dt.date:
    """The day halfway between a feed's first and last commit, a default audit date."""
    row = feed.agg(F.min("changed_at").alias("lo"), F.max("changed_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return dt.date(1970, 1, 1)
    return (row["lo"] + (row["hi"] - row["lo"]) / 2).date()


def salary_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "salary_changes")
    return salary_as_of(feed, feed_midpoint(feed))


def publish_history_pair(feed: DataFrame, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the stored current table and append the feed's rows to the stored history; return both parts."""
    result = apply_feed(feed)
    history = record_history(audit_rows(result), root)
    current = publish(current_salaries(result.orders), "employee_salary_current", root)
    return current, history


def salary_orders_up_to(feed: DataFrame, up_to: int | None = None) -> DataFrame:
    """Live orders after applying the changes up to a cut-off seq (default: all)."""
    return apply_feed(feed, up_to).orders.select(*ORDER_COLUMNS)


def salary_orders_up_to_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_orders_up_to(read_table(spark, data_dir, "salary_changes"))


def salary_latest_other(feed: DataFrame, up_to: int | None = None) -> DataFrame:
    """For each live order, the same employee's newest other live order and its salary.

    The employee's best and second-best orders are two aggregates, so no
    employee's orders are ever paired with each other.
    """
    live = salary_orders_up_to(feed, up_to)
    order = [F.col("effective_date"), F.col("order_id")]
    first = latest_per_key(live, ["emp_id"], order, ["order_id", "salary"])
    rest = live.join(first.select("order_id"), "order_id", "left_anti")
    second = latest_per_key(rest, ["emp_id"], order, ["order_id", "salary"])
    rows = (live.select("order_id", "emp_id")
            .join(first.select("emp_id", F.col("order_id").alias("_o1"), F.col("salary").alias("_s1")), "emp_id")
            .join(second.select("emp_id", F.col("order_id").alias("_o2"), F.col("salary").alias("_s2")), "emp_id",
                  "left"))
    is_first = F.col("order_id") == F.col("_o1")
    return rows.select("order_id", "emp_id",
                       F.when(is_first, F.col("_o2")).otherwise(F.col("_o1")).alias("other_order_id"),
                       F.when(is_first, F.col("_s2")).otherwise(F.col("_s1")).alias("other_salary"))


def salary_latest_other_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_latest_other(read_table(spark, data_dir, "salary_changes"))


def salary_feed_rejects(feed: DataFrame) -> DataFrame:
    """Distinct changes that do nothing, with the reason."""
    changes = apply_feed(feed).changes.where(~F.col("applied"))
    reason = (F.when(F.col("op") == "INSERT", F.lit("insert_of_live_order"))
              .when(F.col("op") == "UPDATE", F.lit("update_of_missing_order"))
              .when(F.col("op") == "DELETE", F.lit("delete_of_missing_order"))
              .otherwise(F.lit("unknown_op")))
    return changes.select("seq", "op", "order_id", "emp_id", reason.alias("reason"))


def salary_feed_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_feed_rejects(read_table(spark, data_dir, "salary_changes"))


# ---------------------------------------------------------------------------
# Validated inserts


def validate_insert_calls(calls: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Accept or reject insert calls (seq, order_id, emp_id, salary, effective_date).

    ``null_field`` when the salary or the date is missing; otherwise
    ``duplicate_order`` when another call names the same order (all of them
    are rejected) or an earlier one in ``orders`` has inserted it.
    """
    named = calls.select("order_id", "seq")
    if orders is not None:
        named = named.unionByName(orders.select("order_id", "seq")).distinct()
    per_order = named.groupBy("order_id").agg(F.count(F.lit(1)).alias("_calls"))
    reason = (F.when(F.col("salary").isNull() | F.col("effective_date").isNull(), F.lit("null_field"))
              .when(F.col("_calls") > 1, F.lit("duplicate_order")))
    return (calls.join(per_order, "order_id").withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()).drop("_calls"))


def salary_validated_insert(calls: DataFrame, root: str | None = None, store: bool = False) -> DataFrame:
    """Insert a batch of new salary orders through validation.

    With ``store``, three tables under ``root`` grow: ``salary_orders`` by the
    accepted calls, ``salary_orders_history`` by one history row for each of them,
    which compares it with the orders stored before, and
    ``salary_insert_rejects`` by the rejected calls.  A repeated batch adds
    nothing twice.  Returns one row per call: seq, order_id, emp_id, accepted,
    reason.
    """
    if not store:
        return validate_insert_calls(calls).select("seq", "order_id", "emp_id", "accepted", "reason")
    calls = calls.select(*CALL_COLUMNS)
    stored = read_appended(calls.sparkSession, "salary_orders", calls.schema, root)
    checked = checkpoint(validate_insert_calls(calls, stored))
    accepted = checked.where("accepted").select(*CALL_COLUMNS)
    orders = append_rows(accepted, "salary_orders", root, ["order_id"])
    history = audit_rows(apply_feed(orders.withColumn("op", F.lit("INSERT"))))
    append_rows(history.join(accepted.select("seq"), "seq", "left_semi"), "salary_orders_history", root, ["seq"])
    append_rows(checked.where(~F.col("accepted")), "salary_insert_rejects", root)
    return checked.select("seq", "order_id", "emp_id", "accepted", "reason")


def insert_calls(feed: DataFrame) -> DataFrame:
    """Insert calls taken from a feed: its distinct INSERT rows."""
    return distinct_changes(feed).where(F.col("op") == "INSERT").select(*CALL_COLUMNS)


def salary_validated_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new orders into stored tables of their own, which start empty."""
    calls = insert_calls(read_table(spark, data_dir, "salary_changes"))
    return salary_validated_insert(calls, new_root(spark, "salary_orders"), store=True)


# ---------------------------------------------------------------------------
# Changes of unknown employees


def guarded_changes(feed: DataFrame, register: DataFrame) -> DataFrame:
    """The distinct changes of a feed with their ``outcome``, if unknown employees may not get salaries.

    An INSERT or UPDATE for an employee who is not in ``register`` (``emp_id``) is
    undone.  So such an INSERT does not make its order live, and changes that
    follow it are judged without it.  ``no_effect`` is a change that does nothing
    to the orders live before it, ``unknown_employee`` one that is undone, and all
    others are ``applied``.
    """
    known = register.select("emp_id").where("emp_id IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    changes = distinct_changes(feed).join(known, "emp_id", "left").select(*feed.columns, F.col("_known").isNotNull().alias("_known"))
    # of the changes before this one, the last that made the order live or ended it
    life = F.when((F.col("op") == "DELETE") | ((F.col("op") == "INSERT") & F.col("_known")), F.col("op"))
    scanned = ordered_scan(changes.withColumn("_life", life), ["order_id"], [F.col("seq").asc()],
                           ScanSpec(last_before=[("_before", "_life")]))
    live = F.coalesce(F.col("_before") == "INSERT", F.lit(False))
    works = F.when(F.col("op") == "INSERT", ~live).otherwise(F.col("op").isin("UPDATE", "DELETE") & live)
    outcome = (F.when(~works, "no_effect").when((F.col("op") != "DELETE") & ~F.col("_known"), "unknown_employee")
               .otherwise("applied"))
    return scanned.select(*feed.columns, outcome.alias("outcome"))


def salary_employee_guard(feed: DataFrame, register: DataFrame, root: str | None = None, strict: bool = False) -> DataFrame:
    """Apply a feed for registered employees only; return seq, op, order_id, emp_id and outcome of each change.

    The history rows of the applied changes are appended to the stored history,
    the undone changes to ``salary_unknown_employees``.  In strict mode a change
    of an unknown employee fails the job before anything is written.
    """
    judged = checkpoint(guarded_changes(feed, register))
    unknown = judged.where("outcome = 'unknown_employee'")
    if strict:
        fail_if_any(unknown, "salary changes of unknown employees")
    applied = judged.where("outcome = 'applied'").drop("outcome")
    record_history(audit_rows(apply_feed(applied)), root)
    append_rows(unknown.drop("outcome"), "salary_unknown_employees", root)
    return judged.select("seq", "op", "order_id", "emp_id", "outcome")


# ---------------------------------------------------------------------------
# Corrections of past months


def payroll_corrections(feed: DataFrame) -> DataFrame:
    """Months in which employees were paid too much or too little, as orders were changed afterwards.

    ``paid`` is the salary in force on the month's last day by what was recorded
    before the next month began, ``due`` the one by the whole feed. An order has at
    most one state a month, valid until the month of its next change, so it counts in
    one stretch of months. Equal stretches of an employee are reduced to the
    order in force before they are laid out by month. Commit times rise with ``seq``.
    """
    span = feed.agg(F.min(F.trunc("changed_at", "month")).alias("first"), F.max(F.trunc("changed_at", "month")).alias("last")).first()
    first, last = (F.lit(span[n]).cast("date") for n in ("first", "last"))
    applied = apply_feed(feed).applied.withColumn("month", F.trunc("changed_at", "month"))
    states = latest_per_key(applied, ["order_id", "month"], [F.col("seq")], ["op", "order_emp", "salary", "effective_date"])
    until = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))  # one row a month
    in_force = (states.withColumn("until", until).where((F.col("op") != "DELETE") & F.col("effective_date").isNotNull())
                .withColumn("starts", F.trunc("effective_date", "month")))
    recorded = F.struct(F.lit("paid").alias("part"), F.greatest("month", "starts").alias("begins"),
                        F.coalesce(F.add_months("until", -1), last).alias("ends"))
    final = F.when(F.col("until").isNull(), F.struct(F.lit("due").alias("part"), F.greatest(first, "starts").alias("begins"), last.alias("ends")))
    stretches = (in_force.select(F.col("order_emp").alias("emp_id"), F.struct("effective_date", "order_id", "salary").alias("order"),
                                 F.inline(F.array_compact(F.array(recorded, final))))
                 .where("begins <= ends").groupBy("emp_id", "part", "begins", "ends").agg(F.max("order").alias("order")))
    monthly = stretches.select("emp_id", "part", "order", F.explode(F.expr("sequence(begins, ends, INTERVAL 1 MONTH)")).alias("month"))
    pay = lambda part: F.coalesce(F.max(F.when(F.col("part") == part, F.col("order")))["salary"], F.lit(ZERO)).cast("decimal(12,2)")
    return (monthly.groupBy("emp_id", "month").agg(pay("paid").alias("paid"), pay("due").alias("due")).where("paid <> due")
            .withColumn("difference", (F.col("due") - F.col("paid")).cast("decimal(13,2)")))


def payroll_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll_corrections(read_table(spark, data_dir, "salary_changes"))
