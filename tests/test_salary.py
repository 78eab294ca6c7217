"""Salary feed jobs against a row-by-row simulation of the feed rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.operators.quality import RuleViolation
from martforge.plans import salary as S
from martforge.sources import read_table
from martforge.sources.stored import committed_versions, read_appended

FOLDERS = [data_dir(), odd_dir()]
ZERO = Decimal("0.00")


def simulate(rows, up_to=None):
    """Apply distinct changes in seq order, one at a time; return (orders, audit, rejects)."""
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    live = {}
    audit, rejects = [], []
    for seq in sorted(seen):
        if up_to is not None and seq > up_to:
            break
        r = seen[seq]
        oid = r["order_id"]
        if r["op"] == "INSERT":
            if oid in live:
                rejects.append((seq, r["op"], oid, r["emp_id"], "insert_of_live_order"))
                continue
            old = ZERO
            if r["effective_date"] is not None:
                cands = [(o["effective_date"], k, o["salary"]) for k, o in live.items()
                         if o["emp_id"] == r["emp_id"] and o["effective_date"] is not None
                         and o["effective_date"] < r["effective_date"]]
                if cands:
                    old = max(cands)[2]
                    old = ZERO if old is None else old
            live[oid] = {"emp_id": r["emp_id"], "salary": r["salary"], "effective_date": r["effective_date"],
                         "last_seq": seq}
            new = r["salary"]
            audit.append((seq, r["emp_id"], oid, old, new, None if new is None else new - old, r["changed_at"]))
        elif r["op"] == "UPDATE":
            if oid not in live:
                rejects.append((seq, r["op"], oid, r["emp_id"], "update_of_missing_order"))
                continue
            o = live[oid]
            old, new = o["salary"], r["salary"]
            o.update(salary=new, effective_date=r["effective_date"], last_seq=seq)
            diff = None if old is None or new is None else new - old
            audit.append((seq, o["emp_id"], oid, old, new, diff, r["changed_at"]))
        else:
            if oid not in live:
                rejects.append((seq, r["op"], oid, r["emp_id"], "delete_of_missing_order"))
                continue
            del live[oid]
    return live, audit, rejects


def _feed(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "salary_changes").collect()]


def _current(live):
    best = {}
    for oid, o in live.items():
        key = (o["effective_date"] is not None, o["effective_date"] or dt.date.min, oid)
        if o["emp_id"] not in best or key > best[o["emp_id"]][0]:
            best[o["emp_id"]] = (key, (o["emp_id"], oid, o["salary"], o["effective_date"], o["last_seq"]))
    return [v[1] for v in best.values()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_current(spark, folder):
    live, _, _ = simulate(_feed(spark, folder))
    assert_same_rows(S.salary_current_job(spark, folder), _current(live))


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_change_audit(spark, folder):
    _, audit, _ = simulate(_feed(spark, folder))
    assert_same_rows(S.salary_change_audit_job(spark, folder), audit)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_feed_rejects(spark, folder):
    _, _, rejects = simulate(_feed(spark, folder))
    assert_same_rows(S.salary_feed_rejects_job(spark, folder), rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_orders_up_to(spark, folder):
    feed = _feed(spark, folder)
    seqs = sorted({r["seq"] for r in feed})
    cut = seqs[len(seqs) // 2]
    for up_to in (None, cut):
        live, _, _ = simulate(feed, up_to)
        expected = [(oid, o["emp_id"], o["salary"], o["effective_date"], o["last_seq"]) for oid, o in live.items()]
        got = S.salary_orders_up_to(read_table(spark, folder, "salary_changes"), up_to)
        assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_latest_other(spark, folder):
    live, _, _ = simulate(_feed(spark, folder))
    expected = []
    for oid, o in live.items():
        others = [((p["effective_date"] is not None, p["effective_date"] or dt.date.min, k), k, p["salary"])
                  for k, p in live.items() if p["emp_id"] == o["emp_id"] and k != oid]
        best = max(others) if others else (None, None, None)
        expected.append((oid, o["emp_id"], best[1], best[2]))
    assert_same_rows(S.salary_latest_other_job(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_validated_insert(spark, folder, scratch_dir):
    feed = _feed(spark, folder)
    calls = {}
    for r in feed:
        if r["op"] == "INSERT":
            calls.setdefault(r["seq"], r)
    per_order = {}
    for r in calls.values():
        per_order[r["order_id"]] = per_order.get(r["order_id"], 0) + 1
    expected = []
    for seq, r in calls.items():
        if r["salary"] is None or r["effective_date"] is None:
            reason = "null_field"
        elif per_order[r["order_id"]] > 1:
            reason = "duplicate_order"
        else:
            reason = None
        expected.append((seq, r["order_id"], r["emp_id"], reason is None, reason))
    got = S.salary_validated_insert(S.insert_calls(read_table(spark, folder, "salary_changes")),
                                    root=scratch_dir, store=True)
    assert_same_rows(got, expected)


def test_insert_reads_order_in_effect_before_new_date(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "INSERT", 10, 2, Decimal("20000"), dt.date(2025, 1, 1), t),
            (2, "UPDATE", 10, 2, Decimal("18900"), dt.date(2025, 1, 1), t),
            (3, "INSERT", 11, 2, Decimal("25000"), dt.date(2024, 6, 1), t),   # back-dated: nothing before it
            (4, "INSERT", 12, 2, Decimal("30000"), dt.date(2025, 3, 1), t),
            (5, "DELETE", 12, 2, None, None, t), (6, "DELETE", 12, 2, None, None, t),
            (0, "UPDATE", 13, 2, Decimal("1"), dt.date(2025, 1, 1), t)]
    feed = spark.createDataFrame(rows, "seq long, op string, order_id long, emp_id long, salary decimal(12,2), "
                                       "effective_date date, changed_at timestamp_ntz")
    audit = {r.seq: (r.salary_old, r.salary_new, r.difference) for r in S.salary_change_audit(feed).collect()}
    assert audit == {1: (ZERO, Decimal("20000.00"), Decimal("20000.00")),
                     2: (Decimal("20000.00"), Decimal("18900.00"), Decimal("-1100.00")),
                     3: (ZERO, Decimal("25000.00"), Decimal("25000.00")),
                     4: (Decimal("18900.00"), Decimal("30000.00"), Decimal("11100.00"))}
    current = S.salary_current(feed).collect()
    assert [(r.order_id, r.salary) for r in current] == [(10, Decimal("18900.00"))]
    rejects = {r.seq: r.reason for r in S.salary_feed_rejects(feed).collect()}
    assert rejects == {6: "delete_of_missing_order", 0: "update_of_missing_order"}


def test_cut_off_keeps_orders_deleted_later(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "INSERT", 129, 1, Decimal("10"), dt.date(2025, 1, 1), t),
            (2, "DELETE", 129, 1, None, None, t)]
    feed = spark.createDataFrame(rows, "seq long, op string, order_id long, emp_id long, salary decimal(12,2), "
                                       "effective_date date, changed_at timestamp_ntz")
    assert [r.order_id for r in S.salary_orders_up_to(feed, 1).collect()] == [129]
    assert S.salary_orders_up_to(feed, 2).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_as_of(spark, folder):
    feed = read_table(spark, folder, "salary_changes")
    rows = [r.asDict() for r in feed.collect()]
    on = S.feed_midpoint(feed)
    end = dt.datetime.combine(on + dt.timedelta(days=1), dt.time())
    live, _, _ = simulate([r for r in rows if r["changed_at"] is not None and r["changed_at"] < end])
    effective = {k: o for k, o in live.items() if o["effective_date"] is not None and o["effective_date"] <= on}
    expected = [(emp, on, oid, sal, eff, seq) for emp, oid, sal, eff, seq in _current(effective)]
    assert_same_rows(S.salary_as_of_job(spark, folder), expected)


def test_salary_as_of_ignores_later_commits_and_future_dates(spark):
    # Made-up feed: order 2 is committed after the audit day, order 3 takes effect after it.
    rows = [(1, "INSERT", 1, 7, Decimal("100.00"), dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9)),
            (2, "INSERT", 3, 7, Decimal("300.00"), dt.date(2025, 3, 1), dt.datetime(2025, 1, 5, 9)),
            (3, "UPDATE", 1, 7, Decimal("150.00"), dt.date(2025, 1, 2), dt.datetime(2025, 1, 9, 23, 59)),
            (4, "INSERT", 2, 7, Decimal("200.00"), dt.date(2025, 1, 3), dt.datetime(2025, 1, 10, 0, 0))]
    feed = spark.createDataFrame(rows, "seq long, op string, order_id long, emp_id long, salary decimal(12,2), "
                                       "effective_date date, changed_at timestamp_ntz")
    got = S.salary_as_of(feed, dt.date(2025, 1, 9)).collect()
    assert [(r.emp_id, r.order_id, r.salary, r.last_seq) for r in got] == [(7, 1, Decimal("150.00"), 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_in_effect_equals_a_range_join(spark, folder):
    result = S.apply_feed(read_table(spark, folder, "salary_changes"))
    inserts = result.applied.where(F.col("op") == "INSERT")
    versions = S._versions(result.applied)
    live = ((F.col("emp_id") == F.col("v_emp")) & (F.col("v_from") < F.col("seq"))
            & (F.col("v_to").isNull() | (F.col("v_to") > F.col("seq"))) & (F.col("v_date") < F.col("effective_date")))
    by_join = (inserts.select("seq", "emp_id", "effective_date").join(versions, live).groupBy("seq")
               .agg(F.max(F.struct("v_date", "v_order", "v_salary")).alias("best")).select("seq", "best.v_salary"))
    got = S.previous_in_effect(inserts, versions).select("seq", "prior_salary")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, by_join.collect()))


def test_positions_do_not_grow_with_the_feed(spark, monkeypatch):
    """Made-up feed: 40 employees with three orders each, far apart in the feed."""
    rows = [(1000 * (n * 40 + emp), "INSERT", n * 40 + emp, emp, Decimal(100 + n), dt.date(2025, 1, 1 + n), dt.datetime(2025, 1, 1))
            for n in range(3) for emp in range(40)]
    highest = []

    def spy(points, intervals, *columns, run=S.best_covering_below):
        highest.extend([points.agg(F.max("pos")).first()[0], intervals.agg(F.max("hi")).first()[0]])
        return run(points, intervals, *columns)

    monkeypatch.setattr(S, "best_covering_below", spy)
    audit = S.salary_change_audit(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert {(r.salary_old, r.salary_new) for r in audit} == {(ZERO, Decimal(100)), (Decimal(100), Decimal(101)), (Decimal(101), Decimal(102))}
    assert highest == [3, 2]


FEED_SCHEMA = ("seq long, op string, order_id long, emp_id long, salary decimal(12,2), effective_date date, "
               "changed_at timestamp_ntz")


def _made_up_feed(seed: int, size: int) -> list[tuple]:
    """A made-up feed with few orders and employees, so that inserts repeat and updates name other employees."""
    draw, start = random.Random(seed), dt.datetime(2025, 1, 1)
    rows = []
    for seq in range(1, size + 1):
        op = draw.choice(["INSERT", "INSERT", "UPDATE", "DELETE"])
        day = None if op == "DELETE" or draw.random() < 0.1 else dt.date(2025, 1, draw.randint(1, 28))
        salary = None if op == "DELETE" or draw.random() < 0.1 else Decimal(draw.randint(100, 999))
        rows.append((seq, op, draw.randint(1, 6), draw.randint(1, 5), salary, day, start + dt.timedelta(hours=seq)))
    return rows + rows[::9]


def test_history_is_appended_once(spark, scratch_dir):
    rows = _made_up_feed(1, 80)
    early, whole = (spark.createDataFrame(r, FEED_SCHEMA) for r in ([x for x in rows if x[0] <= 40], rows))
    for feed in (early, early, whole, whole):
        returned = S.record_history(S.salary_change_audit(feed), scratch_dir)
        assert_same_rows(returned, S.salary_change_audit(feed).collect())
    stored = read_appended(spark, S.HISTORY, returned.schema, scratch_dir)
    assert_same_rows(stored, S.salary_change_audit(whole).collect())
    S.publish_history_pair(whole, scratch_dir)
    assert read_appended(spark, S.HISTORY, returned.schema, scratch_dir).count() == stored.count()


def test_inserted_orders_and_their_history_grow(spark, scratch_dir):
    at = dt.datetime(2025, 1, 1)
    call = lambda seq, order, salary, day: (seq, order, 1, salary and Decimal(salary), dt.date(2025, 1, day), at)
    calls = lambda *rows: spark.createDataFrame(rows, FEED_SCHEMA.replace("op string, ", ""))
    first = calls(call(1, 10, 100, 1), call(2, 11, None, 2), call(3, 12, 50, 3), call(4, 12, 60, 3))
    second = calls(call(5, 10, 300, 4), call(6, 13, 400, 5))
    for batch, wanted in ((first, [None, "null_field", "duplicate_order", "duplicate_order"]),
                          (first, [None, "null_field", "duplicate_order", "duplicate_order"]),
                          (second, ["duplicate_order", None])):
        got = S.salary_validated_insert(batch, scratch_dir, store=True)
        assert [r.reason for r in got.orderBy("seq").collect()] == wanted
    stored = lambda name: spark.read.parquet(*committed_versions(spark, name, scratch_dir)).orderBy("seq").collect()
    assert [(r.seq, r.order_id) for r in stored("salary_orders")] == [(1, 10), (6, 13)]
    assert [(r.seq, r.salary_old) for r in stored("salary_orders_history")] == [(1, ZERO), (6, Decimal("100.00"))]
    assert [r.seq for r in stored("salary_insert_rejects")] == [2, 3, 4, 5]


def _guard_by_hand(feed: list[tuple], register: set) -> dict[int, str]:
    """The outcome of each change by replaying the feed row by row."""
    live, outcome = set(), {}
    for seq, op, order, emp, *_ in sorted(set(feed)):
        if (op == "INSERT") == (order in live):
            outcome[seq] = "no_effect"
        elif op != "DELETE" and emp not in register:
            outcome[seq] = "unknown_employee"
        else:
            outcome[seq] = "applied"
            live = live | {order} if op == "INSERT" else live - {order} if op == "DELETE" else live
    return outcome


def test_changes_of_unknown_employees_are_undone(spark, scratch_dir):
    rows = _made_up_feed(3, 300)
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    register = spark.createDataFrame([(1,), (3,), (3,), (None,)], "emp_id long")
    got = {r.seq: r.outcome for r in S.salary_employee_guard(feed, register, scratch_dir).collect()}
    assert got == _guard_by_hand(rows, {1, 3})
    assert set(got.values()) == {"no_effect", "unknown_employee", "applied"}
    applied = [r for r in rows if got[r[0]] == "applied"]
    stored = read_appended(spark, S.HISTORY, S.salary_change_audit(feed).schema, scratch_dir)
    assert_same_rows(stored, S.salary_change_audit(spark.createDataFrame(applied, FEED_SCHEMA)).collect())
    assert {r.seq for r in stored.collect()} == {r[0] for r in applied if r[1] != "DELETE"}
    with pytest.raises(RuleViolation):
        S.salary_employee_guard(feed, register, f"{scratch_dir}/strict", strict=True)
    assert committed_versions(spark, S.HISTORY, f"{scratch_dir}/strict") == []


def _corrections_by_hand(rows: list) -> list[tuple]:
    """Apply the feed anew for every month and look up each employee's pay."""
    if not rows:
        return []
    following = lambda day: (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)

    def pay(changes, end):
        live, found = {}, {}
        for r in sorted(set(changes), key=lambda r: r.seq):
            if r.op == "INSERT" and r.order_id not in live:
                live[r.order_id] = (r.emp_id, r.salary, r.effective_date)
            elif r.op == "UPDATE" and r.order_id in live:
                live[r.order_id] = (live[r.order_id][0], r.salary, r.effective_date)
            elif r.op == "DELETE":
                live.pop(r.order_id, None)
        for order, (emp, salary, day) in live.items():
            if day is not None and day < end:
                found[emp] = max(found.get(emp, (dt.date.min, 0, 0)), (day, order, salary or Decimal(0)))
        return {emp: best[2] for emp, best in found.items()}

    month, last, out = min(r.changed_at for r in rows).date().replace(day=1), max(r.changed_at for r in rows).date(), []
    while month <= last:
        end = following(month)
        paid, due = pay([r for r in rows if r.changed_at.date() < end], end), pay(rows, end)
        for emp in paid.keys() | due.keys():
            a, b = paid.get(emp, Decimal(0)), due.get(emp, Decimal(0))
            if a != b:
                out.append((emp, month, a, b, b - a))
        month = end
    return out


@pytest.mark.parametrize("folder", [data_dir("0.001"), data_dir(), odd_dir()])
def test_payroll_corrections(spark, folder):
    assert_same_rows(S.payroll_corrections_job(spark, folder), _corrections_by_hand(read_table(spark, folder, "salary_changes").collect()))


def test_payroll_corrections_of_often_changed_orders(spark):
    """A made-up feed: few orders, changed in most months, with dates missing or far away."""
    draw = random.Random(12)
    rows = [(seq, draw.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), draw.randint(1, 8), draw.randint(1, 3),
             draw.choice([None, *(Decimal(n * 100) for n in range(1, 9))]),
             draw.choice([None, dt.date(2019, 5, 31), dt.date(2031, 1, 1), *(dt.date(2025, m, 28) for m in range(1, 13))]),
             dt.datetime(2024, 11, 1) + dt.timedelta(days=2 * seq)) for seq in range(200)]
    feed = spark.createDataFrame(rows + rows[:20], "seq long, op string, order_id long, emp_id long, salary decimal(12,2), "
                                                   "effective_date date, changed_at timestamp_ntz")
    expected = _corrections_by_hand(feed.collect())
    assert len(expected) > 10
    assert_same_rows(S.payroll_corrections(feed), expected)
    assert S.payroll_corrections(feed.limit(0)).collect() == []
