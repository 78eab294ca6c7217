"""Referential and required-column checks across the source tables.

Foreign keys are checked as anti-joins of the non-NULL child values against
the parent's distinct keys; the child side is first reduced to (value, row
count), so each relation's shuffle carries one row per distinct value per
task however skewed the references are (a hub airport, a hot client).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.quality import fail_if_any, null_counts
from martforge.plans.payments import film_copies
from martforge.sources import read_table
from martforge.sources.stored import publish

# (relation name, child table, child column, parent table, parent column).
# A parent of "films.copies" means the inventory ids listed in films' copies.
RELATIONS = [
    ("ticket_flights.flight_id->flights", "ticket_flights", "flight_id", "flights", "flight_id"),
    ("flights.departure_airport->airports", "flights", "departure_airport", "airports", "airport_code"),
    ("flights.arrival_airport->airports", "flights", "arrival_airport", "airports", "airport_code"),
    ("flights.aircraft_code->aircrafts", "flights", "aircraft_code", "aircrafts", "aircraft_code"),
    ("rentals.customer_id->renters", "rentals", "customer_id", "renters", "customer_id"),
    ("rentals.inventory_id->films.copies", "rentals", "inventory_id", "films.copies", "inventory_id"),
    ("payments.rental_id->rentals", "payments", "rental_id", "rentals", "rental_id"),
    ("payments.customer_id->renters", "payments", "customer_id", "renters", "customer_id"),
    ("activity_log.client_id->user_attributes", "activity_log", "client_id", "user_attributes", "client_id"),
]


def _parent(tables: dict[str, DataFrame], name: str, column: str) -> DataFrame:
    if name == "films.copies":
        return film_copies(tables["films"]).select(F.col("inventory_id").alias("_parent"))
    return tables[name].select(F.col(column).alias("_parent"))


def orphan_values(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Distinct non-NULL child values with no parent, and the child rows holding each."""
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    keys = parent_keys.where(F.col("_parent").isNotNull()).distinct()
    return values.join(keys, F.col("_value") == F.col("_parent"), "left_anti")


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relation and orphan value: relation, value (as text), n_rows."""
    out = None
    for relation, child, column, parent, pcol in RELATIONS:
        found = orphan_values(tables[child], column, _parent(tables, parent, pcol)).select(
            F.lit(relation).alias("relation"), F.col("_value").cast("string").alias("value"), "n_rows")
        out = found if out is None else out.unionByName(found)
    return out


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = {r[1] for r in RELATIONS} | {r[3] for r in RELATIONS if r[3] != "films.copies"} | {"films"}
    return {n: read_table(spark, data_dir, n) for n in names}


def foreign_key_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan values and store the rows that hold them apart."""
    return quarantine_orphans(_tables(spark, data_dir))


def quarantine_orphans(tables: dict[str, DataFrame], root: str | None = None, strict: bool = False) -> DataFrame:
    """Write each relation's orphan child rows apart; strict mode fails on any orphan."""
    found = foreign_key_orphans(tables)
    if strict:
        fail_if_any(found, "foreign keys have orphans")
    for relation, child, column, parent, pcol in RELATIONS:
        keys = _parent(tables, parent, pcol).where(F.col("_parent").isNotNull()).distinct()
        rows = tables[child].where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent"),
                                                                   "left_anti")
        publish(rows, "orphans_" + relation.replace(".", "_").replace("->", "__"), root)
    return found


FOREIGN_KEY_ORPHANS_SQL = """
WITH copies AS (SELECT DISTINCT x.inventory_id AS k FROM (SELECT unnest(copies) AS x FROM films))
SELECT 'ticket_flights.flight_id->flights' AS relation, CAST(flight_id AS VARCHAR) AS value, count(*) AS n_rows
FROM ticket_flights WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights
  WHERE flight_id IS NOT NULL) GROUP BY flight_id
UNION ALL
SELECT 'flights.departure_airport->airports', departure_airport, count(*) FROM flights
WHERE departure_airport IS NOT NULL AND departure_airport NOT IN (SELECT airport_code FROM airports
  WHERE airport_code IS NOT NULL) GROUP BY departure_airport
UNION ALL
SELECT 'flights.arrival_airport->airports', arrival_airport, count(*) FROM flights
WHERE arrival_airport IS NOT NULL AND arrival_airport NOT IN (SELECT airport_code FROM airports
  WHERE airport_code IS NOT NULL) GROUP BY arrival_airport
UNION ALL
SELECT 'flights.aircraft_code->aircrafts', aircraft_code, count(*) FROM flights
WHERE aircraft_code IS NOT NULL AND aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts
  WHERE aircraft_code IS NOT NULL) GROUP BY aircraft_code
UNION ALL
SELECT 'rentals.customer_id->renters', CAST(customer_id AS VARCHAR), count(*) FROM rentals
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renters
  WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'rentals.inventory_id->films.copies', CAST(inventory_id AS VARCHAR), count(*) FROM rentals
WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT k FROM copies WHERE k IS NOT NULL)
GROUP BY inventory_id
UNION ALL
SELECT 'payments.rental_id->rentals', CAST(rental_id AS VARCHAR), count(*) FROM payments
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals
  WHERE rental_id IS NOT NULL) GROUP BY rental_id
UNION ALL
SELECT 'payments.customer_id->renters', CAST(customer_id AS VARCHAR), count(*) FROM payments
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renters
  WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'activity_log.client_id->user_attributes', CAST(client_id AS VARCHAR), count(*) FROM activity_log
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM user_attributes
  WHERE client_id IS NOT NULL) GROUP BY client_id
"""

# ---------------------------------------------------------------------------
# Required columns

# (table, column, condition): columns declared NOT NULL by the source schemas.
# 'insert_update' columns are required on INSERT and UPDATE rows only, since a
# DELETE row of the salary feed carries no row image.
REQUIRED_COLUMNS = [
    ("salary_changes", "order_id", "all"),
    ("salary_changes", "emp_id", "all"),
    ("salary_changes", "salary", "insert_update"),
    ("salary_changes", "effective_date", "insert_update"),
    ("films", "title", "all"),
    ("films", "length", "all"),
]


def _condition_filter(condition: str):
    return F.col("op").isin("INSERT", "UPDATE") if condition == "insert_update" else None


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and NULLs found per required column; one scan per (table, condition)."""
    out = None
    groups: dict[tuple[str, str], list[str]] = {}
    for table, column, condition in REQUIRED_COLUMNS:
        groups.setdefault((table, condition), []).append(column)
    for (table, condition), columns in groups.items():
        counted = null_counts(tables[table], columns, _condition_filter(condition)).select(
            F.lit(table).alias("table_name"), "column_name", F.lit(condition).alias("condition"), "n_rows",
            F.col("n_null").cast("long").alias("n_null"))
        out = counted if out is None else out.unionByName(counted)
    return out


def required_column_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NULLs in required columns and store the rows that hold them apart."""
    return quarantine_null_rows({t: read_table(spark, data_dir, t) for t in ("salary_changes", "films")})


def quarantine_null_rows(tables: dict[str, DataFrame], root: str | None = None, strict: bool = False) -> DataFrame:
    """Write rows with a NULL required value apart; strict mode fails on any NULL."""
    counts = required_column_nulls(tables)
    if strict:
        fail_if_any(counts.where(F.col("n_null") > 0), "required columns hold NULLs")
    for table in {t for t, _, _ in REQUIRED_COLUMNS}:
        bad = None
        for t, column, condition in REQUIRED_COLUMNS:
            if t != table:
                continue
            test = F.col(column).isNull()
            scope = _condition_filter(condition)
            test = test if scope is None else test & scope
            bad = test if bad is None else bad | test
        publish(tables[table].where(bad), f"null_required_{table}", root)
    return counts


REQUIRED_COLUMN_NULLS_SQL = """
SELECT 'salary_changes' AS table_name, 'order_id' AS column_name, 'all' AS condition, count(*) AS n_rows,
       count(*) - count(order_id) AS n_null FROM salary_changes
UNION ALL SELECT 'salary_changes', 'emp_id', 'all', count(*), count(*) - count(emp_id) FROM salary_changes
UNION ALL SELECT 'salary_changes', 'salary', 'insert_update', count(*), count(*) - count(salary)
  FROM salary_changes WHERE op IN ('INSERT', 'UPDATE')
UNION ALL SELECT 'salary_changes', 'effective_date', 'insert_update', count(*), count(*) - count(effective_date)
  FROM salary_changes WHERE op IN ('INSERT', 'UPDATE')
UNION ALL SELECT 'films', 'title', 'all', count(*), count(*) - count(title) FROM films
UNION ALL SELECT 'films', 'length', 'all', count(*), count(*) - count(length) FROM films
"""
