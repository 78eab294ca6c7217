"""Payment windows against independent SQL, plus tie, NULL and skew cases on small rows."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.operators.ordered import ScanSpec, ordered_scan
from martforge.plans import payments as P
from martforge.sources import read_table

CASES = [
    ("payment_numbering", P.payment_numbering_job, P.PAYMENT_NUMBERING_SQL),
    ("previous_payment", P.previous_payment_job, P.PREVIOUS_PAYMENT_SQL),
    ("next_payment_delta", P.next_payment_delta_job, P.NEXT_PAYMENT_DELTA_SQL),
    ("last_payment", P.last_payment_job, P.LAST_PAYMENT_SQL),
    ("staff_running_sales", P.staff_running_sales_job, P.STAFF_RUNNING_SALES_SQL),
    ("every_nth_payment", P.every_nth_payment_job, P.EVERY_NTH_PAYMENT_SQL),
    ("country_top_customers", P.country_top_customers_job, P.COUNTRY_TOP_CUSTOMERS_SQL),
    ("staff_monthly_ranking", P.staff_monthly_ranking_job, P.STAFF_MONTHLY_RANKING_SQL),
    ("rental_payment_reconciliation", P.rental_payment_reconciliation_job, P.RENTAL_PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir()), duck_odd.execute(sql).fetchall())


SCHEMA = "payment_id long, customer_id long, staff_id int, store_id int, rental_id long, amount decimal(5,2), " \
         "payment_date timestamp_ntz"


def _payments(spark, rows):
    return spark.createDataFrame([(pid, cust, 1, 1, None, None if a is None else Decimal(a), ts)
                                  for pid, cust, a, ts in rows], SCHEMA)


def test_lag_default_only_without_previous_row(spark):
    t = dt.datetime(2025, 5, 1, 12)
    df = _payments(spark, [(1, 7, "5.00", t), (2, 7, None, t + dt.timedelta(1)), (3, 7, "3.00", t + dt.timedelta(2))])
    got = {r.payment_id: r.last_amount for r in P.previous_payment(df).collect()}
    assert got == {1: Decimal("0.00"), 2: Decimal("5.00"), 3: None}


def test_next_delta_of_last_row_is_minus_amount(spark):
    t = dt.datetime(2025, 5, 1, 12)
    df = _payments(spark, [(1, 7, "5.00", t), (2, 7, "3.00", t + dt.timedelta(1))])
    got = {r.payment_id: r.difference for r in P.next_payment_delta(df).collect()}
    assert got == {1: Decimal("-2.00"), 2: Decimal("-3.00")}


def test_running_total_shares_ties_and_skips_nulls(spark):
    t = dt.datetime(2025, 5, 1, 9)
    df = _payments(spark, [(1, 7, None, t), (2, 7, "2.00", t), (3, 7, "2.00", t + dt.timedelta(hours=1)),
                           (4, 7, "1.00", t + dt.timedelta(hours=2)), (5, 7, "9.00", t + dt.timedelta(1))])
    got = {r.payment_id: (r.running, r.amount_rank) for r in P.payment_numbering(df).collect()}
    # day one sorts 1.00, 2.00, 2.00, NULL; the NULL row sees the whole day
    assert got[4] == (Decimal("1.00"), 4)
    assert got[2] == got[3] == (Decimal("5.00"), 3)
    assert got[1] == (Decimal("5.00"), 1)
    assert got[5] == (Decimal("14.00"), 2)


def test_last_payment_keeps_ties_and_drops_zero_after_ranking(spark):
    t = dt.datetime(2025, 5, 1, 9)
    df = _payments(spark, [(1, 7, "4.00", t), (2, 7, "1.00", t), (3, 8, "6.00", t), (4, 8, "0.00",
                                                                                   t + dt.timedelta(1))])
    got = sorted(r.payment_id for r in P.last_payment(df).collect())
    assert got == [1, 2]


def test_ordered_scan_splits_a_hot_key(spark):
    # one customer holds almost all rows; the scan must still number them 1..N in order
    t = dt.datetime(2025, 1, 1)
    rows = [(i, 1 if i % 10 else 2, "1.00", t + dt.timedelta(minutes=i // 3)) for i in range(3000)]
    df = _payments(spark, rows)
    got = ordered_scan(df, ["customer_id"], P.payment_order(), ScanSpec(row_number="rn", lags=[("p", "payment_id",
                                                                                                -1)]), buckets=16)
    rows = sorted(got.where("customer_id = 1").collect(), key=lambda r: r.payment_id)
    assert [r.rn for r in rows] == list(range(1, len(rows) + 1))
    assert [r.p for r in rows] == [-1] + [r.payment_id for r in rows[:-1]]


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
@pytest.mark.parametrize("keys", [["customer_id"], []])
def test_bucketed_scan_equals_window_scan(spark, folder, keys):
    df = read_table(spark, folder, "payments")
    spec = ScanSpec(row_number="rn", lags=[("prev_amount", "amount", Decimal("0.00"))],
                    leads=[("next_id", "payment_id", F.col("payment_id") * -1)],
                    running_sums=[("running", "amount")], last_before=[("last_rental", "rental_id")],
                    max_before=[("max_amount_before", "amount")])
    w = Window.partitionBy(*keys).orderBy(*P.payment_order())
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    first, last = F.row_number().over(w) == 1, F.lead(F.lit(1)).over(w).isNull()
    by_window = df.select(
        "*", F.row_number().over(w).cast("long"),
        F.when(first, F.lit(Decimal("0.00"))).otherwise(F.lag("amount").over(w)),
        F.when(last, F.col("payment_id") * -1).otherwise(F.lead("payment_id").over(w)), F.sum("amount").over(upto),
        F.last("rental_id", ignorenulls=True).over(before), F.max("amount").over(before))
    bucketed = ordered_scan(df, keys, P.payment_order(), spec, buckets=16)
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, bucketed.collect()))


def test_every_nth_payment_empty_when_too_few(spark):
    t = dt.datetime(2025, 8, 20, 10)
    df = _payments(spark, [(i, 1, "1.00", t) for i in range(5)])
    assert P.every_nth_payment(df, n=100).count() == 0
    assert [r.payment_id for r in P.every_nth_payment(df, n=2).orderBy("number").collect()] == [1, 3]


def test_days_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    t = dt.datetime(2025, 8, 1, 0, 30)
    df = _payments(spark, [(1, 1, "1.00", t), (2, 1, "1.00", dt.datetime(2025, 9, 1, 1))])
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        kept = P._on_days(df, dt.date(2025, 8, 1), dt.date(2025, 8, 31)).select("payment_id").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r.payment_id for r in kept] == [1]


def test_reconciliation_names_what_is_wrong(spark):
    """Made-up rentals: free, paid in parts, unpaid, without a price, and payments that settle nothing."""
    films = spark.createDataFrame([(1, Decimal("3.00"), [(10,), (11,)]), (2, None, [(20,)]), (3, Decimal("0.00"), [(30,)])],
                                  "film_id long, rental_rate decimal(4,2), copies array<struct<inventory_id:long>>")
    copies = {1: 10, 2: 10, 3: 11, 4: 20, 5: 99, 6: 30, 7: 30, 8: 10}
    rentals = spark.createDataFrame([(r, 100 + r, c) for r, c in copies.items()], "rental_id long, customer_id long, inventory_id long")
    paid = [(1, "1.00"), (1, "2.00"), (2, "2.00"), (3, None), (3, "0.00"), (4, "1.00"), (7, "1.00"), (50, "0.00"), (None, "9.00")]
    payments = spark.createDataFrame([(r, a and Decimal(a)) for r, a in paid], "rental_id long, amount decimal(5,2)")
    got = {r.rental_id: (r.issue, r.n_payments) for r in P.rental_payment_reconciliation(rentals, payments, films).collect()}
    assert got == {2: ("underpaid", 1), 3: ("unpaid", 2), 4: ("no_price", 1), 5: ("no_price", 0), 7: ("overpaid", 1),
                   8: ("unpaid", 0), 50: ("unknown_rental", 1)}
