"""HR modelling: the wide staff sheet decomposed into normalized tables.

The staff sheet has one line per employee and work period, repeating the
person, their home address, the position, the department and its address.
:func:`parse` turns the lines into typed rows; the other functions derive one
table each:

* ``addresses``: distinct home and office addresses, keyed per kind;
* ``people``: employees, plus managers who are not employees;
* ``positions``: distinct (position, department) pairs with their office;
* ``employees``: one row per person with the latest position and salary;
* ``durations``: one employment period per employee and position.

"Latest" always means the largest ``start_date`` (NULL lowest), ties going to
the largest (source, line_no).  It is computed as a max over a struct, an
aggregate that Spark combines map-side, so a person with many lines costs no
more than one with few.  Generated keys come from a distributed numbering
(:func:`martforge.operators.changes.assign_surrogate_keys`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import like_column
from martforge.operators.changes import assign_surrogate_keys, latest_per_key
from martforge.operators.ordered import checkpoint
from martforge.operators.quality import DeclaredColumn, check_columns, fail_if_any, fail_on_checks, orphans, \
    primary_key_violations, undeclared_rows
from martforge.sources import read_table
from martforge.sources.landed import parse_staff_sheet, staff_sheet_lines, without_blanks
from martforge.sources.stored import publish, publish_checked

PERSON_KEY = ["first_name", "last_name", "dob", "email"]
POSITION_KEY = ["position", "department"]


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of the key columns."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def latest_order() -> list:
    """Order that picks the latest line: start date (NULL lowest), then source and line."""
    return [F.col("start_date"), F.col("source"), F.col("line_no")]


def staff_sheet_load(landed: DataFrame) -> DataFrame:
    """The staff sheet files as ten text columns per data line."""
    return staff_sheet_lines(landed)


def staff_sheet_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_sheet_load(read_table(spark, data_dir, "landed_lines"))


def parse(landed: DataFrame) -> DataFrame:
    """Typed staff sheet rows (see :func:`martforge.sources.landed.parse_staff_sheet`)."""
    return parse_staff_sheet(staff_sheet_lines(landed))


def staff_sheet_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(read_table(spark, data_dir, "landed_lines"))


# ---------------------------------------------------------------------------
# Periods


def period_validation(landed: DataFrame) -> DataFrame:
    """Lines whose work period lacks a valid start or end, or starts after it ends."""
    lines = staff_sheet_lines(landed)
    parsed = parse_staff_sheet(lines).join(lines.select("source", "line_no", "period"), ["source", "line_no"])
    reason = (F.when(F.col("start_date").isNull(), F.lit("missing_start"))
              .when(~F.col("period_open") & F.col("end_date").isNull(), F.lit("missing_end"))
              .when(F.col("start_date") > F.col("end_date"), F.lit("start_after_end")))
    return (parsed.select("source", "line_no", "period", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def period_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_validation(read_table(spark, data_dir, "landed_lines"))


class PeriodError(ValueError):
    """An invalid date range was given."""


class MissingBoundError(PeriodError):
    """A bound of the date range is missing."""


class ReversedPeriodError(PeriodError):
    """The date range starts after it ends."""


def validate_period(period_start: dt.date | None, period_end: dt.date | None) -> None:
    """Reject a missing bound or a start after the end, with distinct errors."""
    if period_start is None or period_end is None:
        raise MissingBoundError("a bound of the period is missing")
    if period_start > period_end:
        raise ReversedPeriodError(f"the period starts ({period_start}) after it ends ({period_end})")


def hires_in_period(landed: DataFrame, title: str = "Data Engineer",
                    period_start: dt.date | None = dt.date(2018, 1, 1),
                    period_end: dt.date | None = dt.date(2019, 12, 31)) -> DataFrame:
    """Count staff sheet periods starting in the range for a job title.

    The stored position is used as the LIKE pattern and the title as the
    value, so ``'Data%'`` stored in the sheet matches ``'Data Engineer'``.
    Repeated lines count separately.
    """
    validate_period(period_start, period_end)
    rows = parse(landed).where(F.col("start_date").between(F.lit(period_start), F.lit(period_end))
                               & like_column(F.lit(title), F.col("position")))
    return rows.agg(F.count(F.lit(1)).alias("n"))


def hires_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hires_in_period(read_table(spark, data_dir, "landed_lines"))


# ---------------------------------------------------------------------------
# Normalized tables


def addresses(parsed: DataFrame) -> DataFrame:
    """Distinct home and office addresses with an id unique within each kind."""
    out = None
    for kind, prefix in (("home", "home"), ("office", "dep")):
        triples = (parsed.select(F.col(f"{prefix}_city").alias("city"), F.col(f"{prefix}_building").alias("building"),
                                 F.col(f"{prefix}_street").alias("street"))
                   .where(F.col("city").isNotNull()).distinct())
        keyed = assign_surrogate_keys(triples, ["city", "building", "street"], "address_id")
        keyed = keyed.select(F.lit(kind).alias("kind"), "address_id", "city", "building", "street")
        out = keyed if out is None else out.unionByName(keyed)
    return out


def hr_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return addresses(parse(read_table(spark, data_dir, "landed_lines")))


def _full_name(first: str = "first_name", last: str = "last_name"):
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def _split_name(col: str):
    name = F.col(col)
    blank = F.instr(name, " ")
    return (F.when(blank > 0, F.substring(name, 1, blank - 1)).otherwise(name).alias("first_name"),
            F.when(blank > 0, F.substring(name, blank + 1, 1 << 30)).alias("last_name"))


def people(parsed: DataFrame) -> DataFrame:
    """Employees with their latest home address, plus managers who are not employees."""
    employees = latest_per_key(parsed, PERSON_KEY, latest_order(), ["home_city", "home_building", "home_street"])
    names = employees.select(_full_name().alias("manager_name")).where(F.col("manager_name").isNotNull())
    managers = (parsed.select("manager_name").where(F.col("manager_name").isNotNull()).distinct()
                .join(names, "manager_name", "left_anti")
                .select(*_split_name("manager_name"), F.lit(None).cast("date").alias("dob"),
                        F.lit(None).cast("string").alias("email"),
                        *[F.lit(None).cast("string").alias(c) for c in ("home_city", "home_building",
                                                                         "home_street")]))
    # A manager splitting to an employee's key is that employee, so keys stay unique.
    managers = join_on_key(managers, employees.select(*PERSON_KEY), PERSON_KEY, "left_anti")
    everyone = employees.unionByName(managers)
    ids = assign_surrogate_keys(everyone, PERSON_KEY, "person_id")
    return (join_on_key(everyone, ids, PERSON_KEY)
            .select("person_id", *PERSON_KEY, "home_city", "home_building", "home_street"))


def hr_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people(parse(read_table(spark, data_dir, "landed_lines")))


def positions(parsed: DataFrame) -> DataFrame:
    """Distinct (position, department) pairs with the department's latest office address."""
    latest = latest_per_key(parsed, POSITION_KEY, latest_order(), ["dep_city", "dep_building", "dep_street"])
    ids = assign_surrogate_keys(latest, POSITION_KEY, "position_id")
    return (join_on_key(latest, ids, POSITION_KEY)
            .select("position_id", F.col("position").alias("title"), "department",
                    "dep_city", "dep_building", "dep_street"))


def hr_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions(parse(read_table(spark, data_dir, "landed_lines")))


def durations(parsed: DataFrame) -> DataFrame:
    """One period per employee and position, the latest winning, with its salary."""
    started = parsed.where(F.col("start_date").isNotNull())
    latest = latest_per_key(started, PERSON_KEY + POSITION_KEY, latest_order(), ["start_date", "end_date", "salary"])
    return latest.select(*PERSON_KEY, *POSITION_KEY, F.col("start_date").alias("hire_date"),
                         F.col("end_date").alias("leave_date"), "salary")


def hr_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations(parse(read_table(spark, data_dir, "landed_lines")))


def employees(parsed: DataFrame) -> DataFrame:
    """One row per employee with the latest position, department, manager and salary."""
    latest = latest_per_key(parsed, PERSON_KEY, latest_order(), ["position", "department", "manager_name", "salary"])
    managers = parsed.select(F.col("manager_name").alias("_mgr")).where(F.col("_mgr").isNotNull()).distinct()
    flagged = latest.join(managers.withColumn("_is", F.lit(True)), _full_name() == F.col("_mgr"), "left")
    return flagged.select(*PERSON_KEY, "position", "department", "manager_name", "salary",
                          F.coalesce(F.col("_is"), F.lit(False)).alias("is_manager"))


def hr_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees(parse(read_table(spark, data_dir, "landed_lines")))


# ---------------------------------------------------------------------------
# The whole normalized model


def normalize(parsed: DataFrame) -> dict[str, DataFrame]:
    """The eight related tables of the normalized model, with generated keys.

    ``address_home``, ``address_dep``, ``person`` (-> address_home),
    ``department``, ``position`` (-> department, address_dep), ``employee``
    (-> person twice, position), ``duration`` (-> employee, position) and
    ``employee_salary`` (-> employee; one order per duration with a salary).
    """
    addr = addresses(parsed)
    home = addr.where(F.col("kind") == "home").drop("kind")
    dep_addr = addr.where(F.col("kind") == "office").drop("kind")
    person = people(parsed)
    departments = assign_surrogate_keys(parsed.where(F.col("department").isNotNull()), ["department"], "dep_id")
    office = dep_addr.select("address_id", F.col("city").alias("dep_city"), F.col("building").alias("dep_building"),
                             F.col("street").alias("dep_street"))
    pos = positions(parsed)
    pos = (join_on_key(join_on_key(pos, departments, ["department"], "left"), office,
                       ["dep_city", "dep_building", "dep_street"], "left")
           .select("position_id", "title", "department", "dep_id", "address_id"))
    homes = home.select("address_id", F.col("city").alias("home_city"), F.col("building").alias("home_building"),
                        F.col("street").alias("home_street"))
    person_tbl = (join_on_key(person, homes, ["home_city", "home_building", "home_street"], "left")
                  .select("person_id", "first_name", "last_name", "dob", "address_id"))
    emp = employees(parsed)
    emp_ids = assign_surrogate_keys(emp, PERSON_KEY, "emp_id")
    by_person = person.select("person_id", *PERSON_KEY)
    # the sheet names managers only; of namesakes the person with the smallest id is taken
    managers = person.groupBy(_full_name().alias("_mgr")).agg(F.min("person_id").alias("manager_person_id"))
    pos_keys = pos.select("position_id", F.col("title").alias("position"), "department")
    employee = (join_on_key(join_on_key(join_on_key(emp, emp_ids, PERSON_KEY), by_person, PERSON_KEY),
                            pos_keys, POSITION_KEY, "left")
                .join(managers, F.col("manager_name") == F.col("_mgr"), "left")
                .select("emp_id", "person_id", "position_id", "email", "manager_person_id"))
    dur = durations(parsed)
    duration = (join_on_key(join_on_key(dur, emp_ids, PERSON_KEY), pos_keys, POSITION_KEY)
                .select("emp_id", "position_id", "hire_date", "leave_date", "salary"))
    salary_orders = assign_surrogate_keys(duration.where(F.col("salary").isNotNull() & F.col("hire_date")
                                                         .isNotNull()), ["emp_id", "position_id"], "order_id")
    employee_salary = (salary_orders.join(duration, ["emp_id", "position_id"])
                       .select("order_id", "emp_id", F.col("salary").cast("decimal(12,2)").alias("salary"),
                               F.col("hire_date").alias("effective_date")))
    return {
        "address_home": home, "address_dep": dep_addr, "person": person_tbl, "department": departments,
        "position": pos, "employee": employee, "duration": duration.drop("salary"),
        "employee_salary": employee_salary,
    }


# Primary keys and references of the normalized model, checked before publishing.
PRIMARY_KEYS = {
    "address_home": ["address_id"], "address_dep": ["address_id"], "person": ["person_id"],
    "department": ["dep_id"], "position": ["position_id"], "employee": ["emp_id"],
    "duration": ["emp_id", "position_id"], "employee_salary": ["order_id"],
}
REFERENCES = [
    ("person", "address_id", "address_home", "address_id"),
    ("position", "dep_id", "department", "dep_id"),
    ("position", "address_id", "address_dep", "address_id"),
    ("employee", "person_id", "person", "person_id"),
    ("employee", "manager_person_id", "person", "person_id"),
    ("employee", "position_id", "position", "position_id"),
    ("duration", "emp_id", "employee", "emp_id"),
    ("duration", "position_id", "position", "position_id"),
    ("employee_salary", "emp_id", "employee", "emp_id"),
]


def check_model(tables: dict[str, DataFrame]) -> None:
    """Fail if a primary key repeats or is NULL, or a reference has no parent."""
    checks = [(f"{name} primary key {key}", primary_key_violations(tables[f"hr_{name}"], key))
              for name, key in PRIMARY_KEYS.items()]
    checks += [(f"{child}.{col} -> {parent}.{pcol}", orphans(tables[f"hr_{child}"], [col], tables[f"hr_{parent}"], [pcol]))
               for child, col, parent, pcol in REFERENCES]
    fail_on_checks(checks)


def staff_sheet_normalize(landed: DataFrame, root: str | None = None, store: bool = True) -> DataFrame:
    """Build, check and (optionally) publish the normalized model; return a table summary.

    Every table is written first, then its primary key and every reference are
    checked on the written rows; any violation fails the job and leaves the
    tables published earlier as they are.  Returns one row per table:
    ``table_name``, ``n_rows``.
    """
    spark = landed.sparkSession
    # All eight tables derive from the parsed sheet; parse it once and keep
    # the rows in the checkpoint folder instead of re-parsing per table.
    tables = {f"hr_{name}": df for name, df in normalize(checkpoint(parse(landed))).items()}
    if store:
        tables = publish_checked(tables, check_model, root)
    else:
        check_model(tables)
    tables = {name.removeprefix("hr_"): df for name, df in tables.items()}
    counts = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts if counts is not None else spark.createDataFrame([], "table_name string, n_rows bigint")


def staff_sheet_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_sheet_normalize(read_table(spark, data_dir, "landed_lines"))


# ---------------------------------------------------------------------------
# Declared columns


def declared_columns() -> list[DeclaredColumn]:
    """The columns of the normalized tables with their sizes, and the sheet's values for them."""
    found = []
    for table, side in (("address_home", "home"), ("address_dep", "dep")):
        there = F.col(f"{side}_city").isNotNull()
        found += [DeclaredColumn(table, name, F.col(f"{side}_{source}"), max_chars=size, when=there)
                  for name, source, size in (("city", "city", 50), ("street", "street", 100), ("building_no", "building", 10))]
    return found + [
        DeclaredColumn("person", "first_name", F.col("first_name"), max_chars=250),
        DeclaredColumn("person", "last_name", F.col("last_name"), max_chars=250),
        DeclaredColumn("department", "title", F.col("department"), max_chars=100),
        DeclaredColumn("position", "title", F.col("position"), required=False, max_chars=100),
        DeclaredColumn("employee", "email", F.col("email"), required=False, max_chars=100),
        DeclaredColumn("employee_salary", "salary", F.col("salary_text"), max_digits=10),
        DeclaredColumn("employee_salary", "effective_date", F.col("start_date")),
    ]


def hr_column_check(landed: DataFrame, root: str | None = None, strict: bool = False) -> DataFrame:
    """Check the staff sheet against the columns of the normalized tables before anything is loaded.

    Returns one row per declared column: rows checked, NULLs and oversize values.
    Lines that cannot be loaded are stored in ``staff_lines_quarantine`` with their
    ``faults``; in strict mode they fail the job.
    """
    rows = parse_staff_sheet(staff_sheet_lines(landed), without_blanks("salary").alias("salary_text"))
    bad = undeclared_rows(rows, declared_columns())
    if strict:
        fail_if_any(bad, "staff sheet lines do not fit the declared columns")
    publish(bad, "staff_lines_quarantine", root)
    return check_columns(rows, declared_columns())


def hr_column_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hr_column_check(read_table(spark, data_dir, "landed_lines"))


# ---------------------------------------------------------------------------
# Headcount


def department_headcount(landed: DataFrame) -> DataFrame:
    """Staff and salaries of each department after every month in which somebody started or left.

    An employee's periods in a department are reduced to the latest for each
    pair of first and last month, so there are never more than the calendar
    allows.  At each month in which one of them begins or ends, the latest period
    then open tells whether the employee counts and with which salary.  The
    changes from month to month are summed over all employees and then along the
    months.  Periods without a valid start or end are left out.
    """
    parsed = parse(landed)
    valid = parsed.where(F.col("start_date").isNotNull() & (F.col("period_open") | F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))))
    periods = (valid.groupBy("department", *PERSON_KEY, F.trunc("start_date", "month").alias("begins"),
                             F.when(~F.col("period_open"), F.trunc("end_date", "month")).alias("ends"))
               .agg(F.max(F.struct("start_date", "source", "line_no", "salary")).alias("latest")))
    people = periods.groupBy("department", *PERSON_KEY).agg(F.collect_list(F.struct("begins", "ends", "latest")).alias("periods"))
    months = F.array_sort(F.array_distinct(F.concat("periods.begins", F.array_compact("periods.ends"))))
    open_in = lambda month: F.array_max(F.transform(
        F.filter("periods", lambda p: (p["begins"] <= month) & (p["ends"].isNull() | (p["ends"] > month))), lambda p: p["latest"]))
    # one entry a month: the period in force at its end, NULL if there is none
    states = people.select("department", "periods", F.transform(months, lambda m: F.struct(m.alias("month"), open_in(m).alias("now"))).alias("states"))
    events = (states.select("department", "periods", "states", F.posexplode("states").alias("at", "state"))
              .withColumn("before", F.when(F.col("at") > 0, F.get("states", F.col("at") - 1)["now"])))
    present = lambda c: F.col(c).isNotNull().cast("long")
    salary = lambda c: F.coalesce(F.col(f"{c}.salary"), F.lit(0)).cast("decimal(20,0)")
    monthly = events.groupBy("department", F.col("state.month").alias("month")).agg(
        F.count_if(F.array_contains("periods.begins", F.col("state.month"))).alias("n_started"),
        F.count_if(F.coalesce(F.array_contains("periods.ends", F.col("state.month")), F.lit(False))).alias("n_ended"),
        F.sum(present("state.now") - present("before")).alias("more"),
        F.sum(salary("state.now") - salary("before")).alias("more_salary"))
    so_far = Window.partitionBy("department").orderBy("month")  # a department has one row a month
    return monthly.select("department", "month", "n_started", "n_ended", F.sum("more").over(so_far).alias("headcount"),
                          F.sum("more_salary").over(so_far).cast("decimal(38,0)").alias("salary_total"))


def department_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_headcount(read_table(spark, data_dir, "landed_lines"))
