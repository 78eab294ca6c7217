"""Rental payment analyses: numbering, running totals, previous and next payments.

The order of a customer's payments is ``payment_date`` with ``payment_id``
breaking ties, which makes row numbers, ``lag`` and ``lead`` deterministic.
Running totals and dense ranks deliberately have no tie-break: rows that tie
share a value.

Scale notes: a few customers hold a large share of all payments, and a
promotion day concentrates a large share of them in one day.  Row numbers,
``lag``, ``lead`` and running totals therefore go through
:func:`martforge.operators.ordered.ordered_scan`, whose largest task is one
range bucket, not one customer.  Dense ranks are computed over the distinct
(customer, amount) pairs, at most 200,000 per customer for ``decimal(5,2)``
amounts, and joined back.  Per-customer aggregates combine map-side.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.ordered import ScanSpec, ordered_scan
from martforge.sources import read_table


def payment_order() -> list:
    """Order of payments: by time, ties by payment id."""
    return [F.col("payment_date").asc(), F.col("payment_id").asc()]


def _on_days(payments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Payments whose calendar date lies in [start, end], as a pushed timestamp range."""
    # as text, since a Python datetime would be read in the local time zone
    lo, hi = (F.lit(str(day)).cast("timestamp_ntz") for day in (start, end + dt.timedelta(days=1)))
    return payments.where((F.col("payment_date") >= lo) & (F.col("payment_date") < hi))


# ---------------------------------------------------------------------------


def payment_numbering(payments: DataFrame) -> DataFrame:
    """Four numberings of every payment.

    * ``n_all``: position over all payments;
    * ``n_customer``: position within the customer;
    * ``running``: the customer's total over payments whose (day, amount)
      sorts at or before this row's, amounts ascending with NULL last; rows
      tied on both share the value;
    * ``amount_rank``: dense rank within the customer by amount descending,
      NULL amounts first.
    """
    base = payments.select("customer_id", "payment_id", "payment_date", "amount")
    numbered = ordered_scan(base, [], payment_order(), ScanSpec(row_number="n_all"))
    numbered = ordered_scan(numbered, ["customer_id"], payment_order(), ScanSpec(row_number="n_customer"))

    # Running totals over tie groups: a tie group is one (customer, day,
    # amount); each group's total joins back to all of its rows.
    groups = (base.groupBy("customer_id", F.to_date("payment_date").alias("day"), "amount")
              .agg(F.sum("amount").alias("group_total")))
    running = ordered_scan(groups, ["customer_id"], [F.col("day").asc(), F.col("amount").asc_nulls_last()],
                           ScanSpec(running_sums=[("running", "group_total")]))
    running = running.select(F.col("customer_id").alias("r_customer"), F.col("day").alias("r_day"),
                             F.col("amount").alias("r_amount"), F.col("running").cast("decimal(15,2)"))

    # The dense rank is the row number over the customer's distinct amounts.
    amounts = base.select("customer_id", "amount").distinct()
    ranked = ordered_scan(amounts, ["customer_id"], [F.col("amount").desc_nulls_first()],
                          ScanSpec(row_number="_rank"))
    ranks = ranked.select(F.col("customer_id").alias("k_customer"), F.col("amount").alias("k_amount"),
                          F.col("_rank").cast("int").alias("amount_rank"))

    out = (numbered
           .join(running, (F.col("customer_id") == F.col("r_customer"))
                 & (F.to_date("payment_date") == F.col("r_day"))
                 & F.col("amount").eqNullSafe(F.col("r_amount")), "left")
           .join(ranks, (F.col("customer_id") == F.col("k_customer"))
                 & F.col("amount").eqNullSafe(F.col("k_amount")), "left"))
    return out.select("customer_id", "payment_id", "payment_date", "n_all", "n_customer", "running", "amount_rank")


def payment_numbering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_numbering(read_table(spark, data_dir, "payments"))


PAYMENT_NUMBERING_SQL = """
SELECT customer_id, payment_id, payment_date,
       row_number() OVER (ORDER BY payment_date, payment_id) AS n_all,
       row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS n_customer,
       CAST(sum(amount) OVER (PARTITION BY customer_id
                              ORDER BY CAST(payment_date AS DATE), amount ASC NULLS LAST) AS DECIMAL(15,2))
         AS running,
       CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY amount DESC NULLS FIRST) AS INTEGER)
         AS amount_rank
FROM payments
"""

# ---------------------------------------------------------------------------


def previous_payment(payments: DataFrame, fill_nulls: bool = False) -> DataFrame:
    """Each payment with the customer's previous amount, 0.00 for the first.

    A previous NULL amount stays NULL; the default applies only when there is
    no previous payment.  ``fill_nulls`` gives the CASE form instead, where a
    previous NULL amount also reads 0.00.
    """
    base = payments.select("customer_id", "payment_id", "payment_date", "amount")
    zero = F.lit(Decimal("0.00")).cast("decimal(5,2)")
    out = ordered_scan(base, ["customer_id"], payment_order(), ScanSpec(lags=[("last_amount", "amount", zero)]))
    if fill_nulls:
        out = out.withColumn("last_amount", F.coalesce(F.col("last_amount"), zero))
    return out


def previous_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_payment(read_table(spark, data_dir, "payments"))


PREVIOUS_PAYMENT_SQL = """
SELECT customer_id, payment_id, payment_date, amount,
       lag(amount, 1, 0.00) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS last_amount
FROM payments
"""


def next_payment_delta(payments: DataFrame) -> DataFrame:
    """How much the customer's next payment exceeds this one.

    The next amount of a customer's last payment is 0, so that row gives minus
    its amount; a NULL on either side gives NULL.
    """
    base = payments.select("customer_id", "payment_id", "payment_date", "amount")
    zero = F.lit(Decimal("0.00")).cast("decimal(5,2)")
    scanned = ordered_scan(base, ["customer_id"], payment_order(), ScanSpec(leads=[("_next", "amount", zero)]))
    return scanned.select("customer_id", "payment_id", "payment_date", "amount",
                          (F.col("_next") - F.col("amount")).cast("decimal(6,2)").alias("difference"))


def next_payment_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_payment_delta(read_table(spark, data_dir, "payments"))


NEXT_PAYMENT_DELTA_SQL = """
SELECT customer_id, payment_id, payment_date, amount,
       CAST(lead(amount, 1, 0.00) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) - amount
            AS DECIMAL(6,2)) AS difference
FROM payments
"""

# ---------------------------------------------------------------------------


def last_payment(payments: DataFrame) -> DataFrame:
    """Each customer's payments at their latest payment_date, zero and NULL amounts dropped.

    The latest date is an aggregate per customer; joining it back on
    (customer, date) keeps every tie and touches only the latest rows.
    Amounts are filtered after the ranking, so a customer whose latest
    payments are all zero disappears.
    """
    base = payments.select("customer_id", "payment_id", "payment_date", "amount")
    latest = base.groupBy("customer_id").agg(F.max("payment_date").alias("payment_date"))
    return (base.join(latest, ["customer_id", "payment_date"], "left_semi")
            .where(F.col("amount") != 0)
            .select("customer_id", "payment_id", "payment_date", "amount"))


def last_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_payment(read_table(spark, data_dir, "payments"))


LAST_PAYMENT_SQL = """
SELECT customer_id, payment_id, payment_date, amount FROM (
  SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY payment_date DESC) AS r FROM payments)
WHERE r = 1 AND amount <> 0
"""

# ---------------------------------------------------------------------------


def staff_running_sales(payments: DataFrame, period_start: dt.date = dt.date(2025, 8, 1),
                        period_end: dt.date = dt.date(2025, 8, 31)) -> DataFrame:
    """Daily sales per staff member in a period, with a running total over the days.

    The period filter is a timestamp range pushed into the scan.  Days are
    aggregated first; the running total then runs over at most one row per
    staff member and day, ordered by the date (the text form is made last).
    """
    daily = (_on_days(payments, period_start, period_end)
             .groupBy("staff_id", F.to_date("payment_date").alias("day"))
             .agg(F.sum("amount").cast("decimal(15,2)").alias("total")))
    # One row per staff member and day of the period, so a window partition
    # holds at most the period's days however large the payments table is.
    w = Window.partitionBy("staff_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("staff_id", "day", F.date_format("day", "dd.MM.yyyy").alias("day_text"), "total",
                        F.sum("total").over(w).cast("decimal(25,2)").alias("running"))


def staff_running_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_running_sales(read_table(spark, data_dir, "payments"))


STAFF_RUNNING_SALES_SQL = """
WITH d AS (
  SELECT staff_id, CAST(payment_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(15,2)) AS total
  FROM payments WHERE CAST(payment_date AS DATE) BETWEEN DATE '2025-08-01' AND DATE '2025-08-31'
  GROUP BY staff_id, CAST(payment_date AS DATE))
SELECT staff_id, day, strftime(day, '%d.%m.%Y') AS day_text, total,
       CAST(sum(total) OVER (PARTITION BY staff_id ORDER BY day) AS DECIMAL(25,2)) AS running
FROM d
"""

# ---------------------------------------------------------------------------


def every_nth_payment(payments: DataFrame, day: dt.date = dt.date(2025, 8, 20), n: int = 100) -> DataFrame:
    """Every n-th payment of a promotion day, numbered by time then id."""
    on_day = _on_days(payments, day, day).select("customer_id", "payment_id", "payment_date")
    numbered = ordered_scan(on_day, [], payment_order(), ScanSpec(row_number="number"))
    return numbered.where(F.col("number") % n == 0).select("customer_id", "payment_id", "payment_date", "number")


def every_nth_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return every_nth_payment(read_table(spark, data_dir, "payments"))


EVERY_NTH_PAYMENT_SQL = """
SELECT customer_id, payment_id, payment_date, number FROM (
  SELECT customer_id, payment_id, payment_date,
         row_number() OVER (ORDER BY payment_date, payment_id) AS number
  FROM payments WHERE CAST(payment_date AS DATE) = DATE '2025-08-20')
WHERE number % 100 = 0
"""

# ---------------------------------------------------------------------------


def film_copies(films: DataFrame) -> DataFrame:
    """One row per physical copy: inventory_id, film_id and the store holding it."""
    return films.select("film_id", F.explode("copies").alias("c")).select(
        F.col("c.inventory_id").alias("inventory_id"), "film_id", F.col("c.store_id").alias("store_id"))


def renter_name(first: str = "first_name", last: str = "last_name"):
    """First and last name joined by one blank, NULL parts skipped."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def country_top_customers(payments: DataFrame, rentals: DataFrame, films: DataFrame,
                          renters: DataFrame) -> DataFrame:
    """Per renter country: the customer with most rentals, the top spender and the latest payer.

    Per customer: ``n_rented`` counts payments whose rental exists and whose
    copy is a known film copy, ``spent`` sums amounts and ``last_paid`` is the
    latest payment.  Each winner is the maximum of a struct (measure, then the
    negated id so the smallest id wins ties), which aggregates map-side: a
    country holding most customers still combines in every task.
    """
    known = (rentals.select("rental_id", "inventory_id")
             .join(film_copies(films).select("inventory_id"), "inventory_id", "left_semi")
             .select("rental_id", F.lit(True).alias("known")))
    people = renters.select("customer_id", "first_name", "last_name", F.col("address.country").alias("country"))
    paid = (payments.select("customer_id", "rental_id", "amount", "payment_date")
            .join(people.select("customer_id"), "customer_id", "left_semi")
            .join(known, "rental_id", "left"))
    per_customer = paid.groupBy("customer_id").agg(
        F.count("known").alias("n_rented"), F.sum("amount").alias("spent"), F.max("payment_date").alias("last_paid"))
    rows = per_customer.join(people, "customer_id").withColumn("name", renter_name())
    neg_id = -F.col("customer_id")

    def winner(*measure):
        return F.max(F.struct(*measure, neg_id.alias("neg_id"), F.col("customer_id").alias("id"),
                              F.col("name").alias("name")))

    best = rows.groupBy("country").agg(
        winner(F.col("n_rented")).alias("r"),
        winner(F.col("spent").isNotNull(), F.col("spent")).alias("s"),
        winner(F.col("last_paid")).alias("p"))
    return best.select("country",
                       F.col("r.id").alias("most_rentals_id"), F.col("r.name").alias("most_rentals"),
                       F.col("s.id").alias("top_spender_id"), F.col("s.name").alias("top_spender"),
                       F.col("p.id").alias("most_recent_id"), F.col("p.name").alias("most_recent"))


def country_top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_top_customers(*[read_table(spark, data_dir, t) for t in ("payments", "rentals", "films",
                                                                            "renters")])


COUNTRY_TOP_CUSTOMERS_SQL = """
WITH copies AS (SELECT DISTINCT c.inventory_id FROM (SELECT unnest(copies) AS c FROM films)),
known AS (SELECT rental_id FROM rentals WHERE inventory_id IN (SELECT inventory_id FROM copies)),
pc AS (
  SELECT p.customer_id,
         count(CASE WHEN p.rental_id IN (SELECT rental_id FROM known) THEN 1 END) AS n_rented,
         sum(p.amount) AS spent, max(p.payment_date) AS last_paid
  FROM payments p WHERE p.customer_id IN (SELECT customer_id FROM renters) GROUP BY p.customer_id),
r AS (SELECT pc.*, r.address.country AS country, concat_ws(' ', r.first_name, r.last_name) AS name
      FROM pc JOIN renters r USING (customer_id)),
a AS (SELECT country, customer_id, name,
             row_number() OVER (PARTITION BY country ORDER BY n_rented DESC, customer_id) AS r1,
             row_number() OVER (PARTITION BY country ORDER BY spent DESC NULLS LAST, customer_id) AS r2,
             row_number() OVER (PARTITION BY country ORDER BY last_paid DESC, customer_id) AS r3
      FROM r)
SELECT a1.country, a1.customer_id AS most_rentals_id, a1.name AS most_rentals,
       a2.customer_id AS top_spender_id, a2.name AS top_spender,
       a3.customer_id AS most_recent_id, a3.name AS most_recent
FROM a a1 JOIN a a2 ON a2.country IS NOT DISTINCT FROM a1.country AND a2.r2 = 1
JOIN a a3 ON a3.country IS NOT DISTINCT FROM a1.country AND a3.r3 = 1
WHERE a1.r1 = 1
"""


# ---------------------------------------------------------------------------
# Monthly staff ranking


def staff_monthly_ranking(payments: DataFrame) -> DataFrame:
    """Per store and month, each staff member's takings, rank and change from the previous month.

    Takings are the sum of the amounts the staff member took at the store in
    the calendar month (NULL amounts add nothing).  ``takings_rank`` ranks the
    store's staff in that month, largest first, ties sharing a rank and NULL
    takings last.  ``change`` is the difference from the same staff member's
    takings at the same store in the previous calendar month, NULL when there
    were none.

    Payments are aggregated per (store, month, staff) first; the rank window
    then holds one store's staff for one month, a partition bounded by the
    staff size, and the previous month is an equi-join on the unique key.
    """
    month = F.trunc(F.col("payment_date"), "month")
    monthly = (payments.where(F.col("payment_date").isNotNull())
               .groupBy("store_id", month.alias("month"), "staff_id")
               .agg(F.sum("amount").cast("decimal(15,2)").alias("takings"),
                    F.count(F.lit(1)).alias("n_payments")))
    rank_w = Window.partitionBy("store_id", "month").orderBy(F.col("takings").desc_nulls_last())
    previous = monthly.select(F.col("store_id").alias("_store"), F.col("staff_id").alias("_staff"),
                              F.add_months(F.col("month"), 1).alias("_month"), F.col("takings").alias("_prev"))
    joined = monthly.join(previous, F.col("store_id").eqNullSafe(F.col("_store"))
                          & F.col("staff_id").eqNullSafe(F.col("_staff")) & (F.col("month") == F.col("_month")),
                          "left")
    return joined.select("store_id", "month", "staff_id", "takings", "n_payments",
                         F.rank().over(rank_w).cast("int").alias("takings_rank"),
                         (F.col("takings") - F.col("_prev")).cast("decimal(16,2)").alias("change"))


def staff_monthly_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_monthly_ranking(read_table(spark, data_dir, "payments"))


STAFF_MONTHLY_RANKING_SQL = """
WITH m AS (
  SELECT store_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, staff_id,
         CAST(sum(amount) AS DECIMAL(15,2)) AS takings, count(*) AS n_payments
  FROM payments WHERE payment_date IS NOT NULL GROUP BY ALL)
SELECT m.store_id, m.month, m.staff_id, m.takings, m.n_payments,
       CAST(rank() OVER (PARTITION BY m.store_id, m.month ORDER BY m.takings DESC NULLS LAST) AS INTEGER)
         AS takings_rank,
       CAST(m.takings - p.takings AS DECIMAL(16,2)) AS change
FROM m LEFT JOIN m p ON p.store_id IS NOT DISTINCT FROM m.store_id AND p.staff_id IS NOT DISTINCT FROM m.staff_id
                    AND p.month + INTERVAL 1 MONTH = m.month
"""


# ---------------------------------------------------------------------------
# Reconciliation with rentals


def rental_payment_reconciliation(rentals: DataFrame, payments: DataFrame, films: DataFrame) -> DataFrame:
    """Every rental that is not paid exactly and every payment for an unknown rental.

    A rental is due the rate of the film whose copy was rented; ``due`` is NULL if
    the copy or its rate is unknown. ``issue`` says what is wrong. Payments are
    totalled per rental before they meet the rentals; those without a rental id
    settle nothing and are left out.
    """
    rates = (films.select("film_id", "rental_rate", F.explode("copies.inventory_id").alias("inventory_id"))
             .groupBy("inventory_id").agg(F.min(F.struct("film_id", "rental_rate"))["rental_rate"].alias("due")))
    owed = (rentals.select("rental_id", "customer_id", "inventory_id").join(rates, "inventory_id", "left")
            .select("rental_id", "customer_id", "due", F.lit(True).alias("known")))
    taken = (payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
             .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_payments")))
    paid = F.coalesce("total", F.lit(0)).cast("decimal(15,2)")
    issue = (F.when(F.col("known").isNull(), "unknown_rental").when(F.col("due").isNull(), "no_price")
             .when(F.col("paid") == 0, "unpaid").when(F.col("paid") < F.col("due"), "underpaid").otherwise("overpaid"))
    return (owed.join(taken, "rental_id", "full").withColumn("paid", paid)
            .where(F.col("due").isNull() | (F.col("paid") != F.col("due")))
            .select("rental_id", "customer_id", "due", "paid", F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
                    issue.alias("issue")))


def rental_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rental_payment_reconciliation(*[read_table(spark, data_dir, t) for t in ("rentals", "payments", "films")])


RENTAL_PAYMENT_RECONCILIATION_SQL = """
WITH copies AS (SELECT rental_rate, unnest(copies).inventory_id AS inventory_id FROM films),
ids AS (SELECT rental_id FROM rentals UNION SELECT rental_id FROM payments WHERE rental_id IS NOT NULL),
found AS (
  SELECT i.rental_id, r.rental_id IS NOT NULL AS known, r.customer_id,
         (SELECT max(rental_rate) FROM copies c WHERE c.inventory_id = r.inventory_id) AS due,
         coalesce((SELECT sum(amount) FROM payments p WHERE p.rental_id = i.rental_id), 0) AS paid,
         (SELECT count(*) FROM payments p WHERE p.rental_id = i.rental_id) AS n_payments
  FROM ids i LEFT JOIN rentals r ON r.rental_id = i.rental_id)
SELECT rental_id, customer_id, due, paid, n_payments,
       CASE WHEN NOT known THEN 'unknown_rental' WHEN due IS NULL THEN 'no_price' WHEN paid = 0 THEN 'unpaid'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM found WHERE paid IS DISTINCT FROM due
"""
