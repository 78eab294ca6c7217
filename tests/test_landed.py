"""Landed-file jobs (clients, ages, staff sheet, mart) against brute-force Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.functions import AGE_BANDS
from martforge.operators.quality import RuleViolation
from martforge.plans import hr as H
from martforge.plans import marketing as K
from martforge.sources import read_table
from martforge.sources.stored import StoredView, committed_versions, read_stored

FOLDERS = [data_dir(), odd_dir()]


def _landed(spark, folder):
    return read_table(spark, folder, "landed_lines")


def _lines(spark, folder, prefix):
    rows = _landed(spark, folder).collect()
    return sorted((r.source, r.line_no, r.line) for r in rows if r.source.startswith(prefix) and r.line_no > 1)


def _csv_fields(line):
    return [None if f == "" else f for f in next(csv.reader([line]))]


def _whole(text):
    return int(text) if text is not None and re.fullmatch(r"[0-9]+", text) else None


# ---------------------------------------------------------------------------
# Brute-force client parsing


def _clients(spark, folder):
    best = {}
    for source, line_no, line in _lines(spark, folder, "clients-"):
        fields = _csv_fields(line)
        cid = _whole(fields[0])
        if len(fields) != 6 or cid is None:
            continue
        if cid not in best:
            best[cid] = (cid, *fields[1:])
    return best


def _staging(spark, folder):
    by_id = defaultdict(list)
    for _, _, line in _lines(spark, folder, "client_ages-"):
        id_text, _, age_text = line.partition(",")
        cid = _whole(id_text)
        if cid is None:
            continue
        age = int(age_text) if "," in line and re.fullmatch(r"-?[0-9]+", age_text) else None
        by_id[cid].append(age)
    return by_id


def _backfilled(spark, folder):
    staged = _staging(spark, folder)
    return {cid: (*row, staged[cid][0] if len(staged.get(cid, [])) == 1 else None)
            for cid, row in _clients(spark, folder).items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_csv_load(spark, folder):
    assert_same_rows(K.client_csv_load_job(spark, folder), list(_clients(spark, folder).values()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_key_check(spark, folder):
    groups = defaultdict(list)
    for source, line_no, line in _lines(spark, folder, "clients-"):
        fields = _csv_fields(line)
        if len(fields) == 6:
            groups[_whole(fields[0])].append((source, line_no))
    expected = [(cid, len(v), *min(v)) for cid, v in groups.items() if len(v) > 1 or cid is None]
    assert_same_rows(K.client_key_check_job(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_field_bounds(spark, folder):
    names = ["client_firstname", "client_lastname", "client_email", "client_phone", "client_city"]
    expected = [(cid, name, len(v)) for cid, row in _clients(spark, folder).items()
                for name, v in zip(names, row[1:]) if name != "client_phone" and v is not None and len(v) > 100]
    assert_same_rows(K.client_field_bounds_job(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_age_backfill(spark, folder):
    assert_same_rows(K.client_age_backfill_job(spark, folder), list(_backfilled(spark, folder).values()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_age_mismatches(spark, folder):
    clients = _backfilled(spark, folder)
    staged = _staging(spark, folder)
    expected = []
    for cid in set(clients) | set(staged):
        c_age = clients[cid][-1] if cid in clients else None
        lines = staged.get(cid, [])
        s_age = lines[0] if len(lines) == 1 else None
        if len(lines) > 1:
            reason = "repeated_in_staging"
        elif not lines:
            reason = "missing_in_staging"
        elif cid not in clients:
            reason = "missing_in_clients"
        elif c_age != s_age:
            reason = "different"
        else:
            continue
        expected.append((cid, c_age, s_age, reason))
    got = K.client_age_mismatches_job(spark, folder)
    assert_same_rows(got, expected)
    assert got.where("reason = 'different'").count() == 0


# ---------------------------------------------------------------------------
# Activity and the mart


def test_activity_summary_sql(spark, duck, duck_odd):
    assert_same_rows(K.client_activity_summary_job(spark, data_dir()), duck.execute(
        K.CLIENT_ACTIVITY_SUMMARY_SQL).fetchall())
    assert_same_rows(K.client_activity_summary_job(spark, odd_dir()), duck_odd.execute(
        K.CLIENT_ACTIVITY_SUMMARY_SQL).fetchall())


def test_payment_totals_sql(spark, duck, duck_odd):
    assert_same_rows(K.client_payment_totals_job(spark, data_dir()), duck.execute(
        K.CLIENT_PAYMENT_TOTALS_SQL).fetchall())
    assert_same_rows(K.client_payment_totals_job(spark, odd_dir()), duck_odd.execute(
        K.CLIENT_PAYMENT_TOTALS_SQL).fetchall())


def test_campaign_funnel_sql(spark, duck, duck_odd):
    assert_same_rows(K.campaign_funnel_job(spark, data_dir()), duck.execute(K.CAMPAIGN_FUNNEL_SQL).fetchall())
    assert_same_rows(K.campaign_funnel_job(spark, odd_dir()), duck_odd.execute(K.CAMPAIGN_FUNNEL_SQL).fetchall())


def test_client_sessions_sql(spark, duck, duck_odd):
    assert_same_rows(K.client_sessions_job(spark, data_dir()), duck.execute(K.CLIENT_SESSIONS_SQL).fetchall())
    assert_same_rows(K.client_sessions_job(spark, odd_dir()), duck_odd.execute(K.CLIENT_SESSIONS_SQL).fetchall())


def test_client_sessions_split_on_gaps_longer_than_the_limit(spark):
    # Made-up hits: exactly 30 minutes apart stays in one session, 30 minutes and a second starts a new one.
    t = dt.datetime(2025, 3, 1, 10)
    hits = [(5, "visit", t, None), (5, "visit", t, None),
            (5, "Payment ", t + dt.timedelta(minutes=30), Decimal("2.50")),
            (5, "search", t + dt.timedelta(minutes=60, seconds=1), None), (None, "visit", t, None),
            (5, "visit", None, None)]
    activity = spark.createDataFrame(hits, "client_id long, action string, hitdatetime timestamp_ntz, "
                                           "payment_amount decimal(12,2)")
    got = [tuple(r) for r in K.client_sessions(activity).orderBy("session_no").collect()]
    assert got == [(5, 1, t, t + dt.timedelta(minutes=30), 1800, 3, 1, Decimal("2.50")),
                   (5, 2, t + dt.timedelta(minutes=60, seconds=1), t + dt.timedelta(minutes=60, seconds=1), 0, 1, 0,
                    None)]


def test_campaign_funnel_needs_every_earlier_step(spark):
    # Made-up clients: 1 walks the whole funnel, 2 skips search, 3 has no hits, 4 has no campaign row.
    attributes = spark.createDataFrame([(1, " Spring "), (2, "spring"), (3, "SPRING"), (1, None), (None, "x")],
                                       "client_id long, utm_campaign string")
    hits = [(1, a) for a in ["Visit ", "search", "add_to_cart", "registration", "payment"]] + \
        [(2, "visit"), (2, "add_to_cart"), (2, "payment"), (4, "visit"), (None, "visit")]
    activity = spark.createDataFrame(hits, "client_id long, action string")
    got = {r.utm_campaign: r for r in K.campaign_funnel(attributes, activity).collect()}
    assert sorted(got, key=str) == [None, "spring"]
    spring = got["spring"]
    assert (spring.clients, spring.reached_visit, spring.reached_search, spring.reached_add_to_cart,
            spring.reached_registration, spring.reached_payment) == (3, 2, 1, 1, 1, 1)
    assert spring.conv_search == Decimal("0.5000") and spring.conv_payment == Decimal("1.0000")
    assert got[None].clients == 1 and got[None].reached_payment == 1


def _band(age):
    if age is None:
        return None
    for lo, hi, label in AGE_BANDS:
        if lo <= age <= hi:
            return label
    return "55+" if age > 55 else None


def _mart(spark, folder):
    clients = _backfilled(spark, folder)
    act = defaultdict(lambda: {"visit": None, "registration": None, "reg": 0, "paid": None, "seen": False})
    paid = {}
    for r in read_table(spark, folder, "activity_log").collect():
        if r.client_id is None:
            continue
        a = act[r.client_id]
        a["seen"] = True
        if r.action in ("visit", "registration") and r.hitdatetime is not None:
            d = r.hitdatetime.date()
            a[r.action] = d if a[r.action] is None else min(a[r.action], d)
        if r.action == "registration":
            a["reg"] = 1
        if r.action == "payment":
            paid.setdefault(r.client_id, None)
            if r.payment_amount is not None:
                paid[r.client_id] = (paid[r.client_id] or Decimal(0)) + r.payment_amount
    rows = []
    for r in read_table(spark, folder, "user_attributes").collect():
        if r.client_id not in clients:
            continue
        a = act.get(r.client_id)
        rows.append((r.client_id, r.utm_campaign, a["visit"] if a else None, a["registration"] if a else None,
                     a["reg"] if a else None, paid.get(r.client_id), _band(clients[r.client_id][-1])))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_mart_refresh(spark, folder, scratch_dir):
    tables = [read_table(spark, folder, t) for t in ("user_attributes", "activity_log", "landed_lines")]
    got = K.customer_mart_refresh(*tables, root=scratch_dir)
    assert_same_rows(got, _mart(spark, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_by_age_band(spark, folder):
    totals = defaultdict(lambda: None)
    for row in _mart(spark, folder):
        band, paid = row[-1], row[-2]
        totals[band] = totals[band] if paid is None else (totals[band] or Decimal(0)) + paid
        totals.setdefault(band, None)
    order = sorted(totals.items(), key=lambda kv: (kv[1] is not None, -(kv[1] or 0), kv[0] is None, kv[0] or ""))
    expected = [(band, total, i + 1) for i, (band, total) in enumerate(order)]
    assert_same_rows(K.spend_by_age_band_job(spark, folder), expected)


def test_age_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 25, 26, 55, 56, None)], "age int")
    from martforge.functions import age_band
    from pyspark.sql import functions as F
    got = [r.b for r in df.select(age_band(F.col("age")).alias("b")).collect()]
    assert got == [None, "18–25", "18–25", "26–30", "41–55", "55+", None]


# ---------------------------------------------------------------------------
# Staff sheet


def _strict_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        return None


def _address(text):
    if text is None:
        return None, None, None
    if "," not in text:
        return (text.strip() or None), None, None
    city, rest = text.split(",", 1)
    rest = rest.strip()
    words = rest.split()
    building, street = None, rest
    if words and words[0][:1].isdigit():
        m = re.match(r"(\S+)(?:\s+(.*))?$", rest)
        building, street = m.group(1), m.group(2)
    elif len(words) > 1 and words[1][:1].isdigit():
        m = re.match(r"(\S+\s+\S+)(?:\s+(.*))?$", rest)
        building, street = m.group(1), m.group(2)
    return city.strip() or None, building or None, street or None


def _sheet(spark, folder):
    out = []
    for source, line_no, line in _lines(spark, folder, "staff_sheet-"):
        parts = line.split(";")
        fields = [(parts[i] if i < len(parts) else "") or None for i in range(10)]
        out.append((source, line_no, *fields))
    return out


def _parsed(spark, folder):
    rows = []
    for source, line_no, name, dob, email, home, position, dept, dept_addr, manager, period, salary in \
            _sheet(spark, folder):
        first, last = (name.split(" ", 1) + [None])[:2] if name is not None else (None, None)
        start_text, end_text = (period.split(" - ", 1) + [None])[:2] if period is not None else (None, None)
        sal = re.sub(r"\s", "", salary) if salary is not None else None
        rows.append((source, line_no, first, last, _strict_date(dob), email, *_address(home), position, dept,
                     *_address(dept_addr), manager, _strict_date(start_text), _strict_date(end_text),
                     end_text == "now", int(sal) if sal and sal.isdigit() else None))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_staff_sheet_load(spark, folder):
    assert_same_rows(H.staff_sheet_load_job(spark, folder), _sheet(spark, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_staff_sheet_parse(spark, folder):
    assert_same_rows(H.staff_sheet_parse_job(spark, folder), _parsed(spark, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_validation(spark, folder):
    raw = {(r[0], r[1]): r[10] for r in _sheet(spark, folder)}
    expected = []
    for r in _parsed(spark, folder):
        start, end, is_open = r[15], r[16], r[17]
        if start is None:
            reason = "missing_start"
        elif not is_open and end is None:
            reason = "missing_end"
        elif end is not None and start > end:
            reason = "start_after_end"
        else:
            continue
        expected.append((r[0], r[1], raw[(r[0], r[1])], reason))
    assert_same_rows(H.period_validation_job(spark, folder), expected)


def _like(value, pattern):
    regex = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(regex, value, re.S) is not None


@pytest.mark.parametrize("title", ["Data Engineer", "Engineer, QA", "Sales Manager"])
def test_hires_in_period(spark, title):
    lo, hi = dt.date(2017, 1, 1), dt.date(2019, 12, 31)
    expected = sum(1 for r in _parsed(spark, data_dir())
                   if r[15] is not None and lo <= r[15] <= hi and r[9] is not None and _like(title, r[9]))
    got = H.hires_in_period(_landed(spark, data_dir()), title, lo, hi).collect()
    assert [tuple(x) for x in got] == [(expected,)]


def test_hires_in_period_rejects_bad_ranges(spark):
    landed = _landed(spark, data_dir())
    with pytest.raises(H.MissingBoundError):
        H.hires_in_period(landed, "x", None, dt.date(2019, 1, 1))
    with pytest.raises(H.ReversedPeriodError):
        H.hires_in_period(landed, "x", dt.date(2020, 1, 1), dt.date(2019, 1, 1))


def test_hires_use_stored_position_as_pattern(spark):
    # made-up staff sheet lines for the test
    header = "﻿header" + ";" * 25
    lines = [("staff_sheet-9.csv", 1, header),
             ("staff_sheet-9.csv", 2, "Ann Lee;01.01.1990;a@x;C, 1 S;Data%;D;C, 1 S;Bo Li;05.05.2018 - now;100"),
             ("staff_sheet-9.csv", 3, "Ann Lee;01.01.1990;a@x;C, 1 S;Data Engineer;D;C, 1 S;Bo Li;05.05.2018 - now;1"),
             ("staff_sheet-9.csv", 4, "Bob Ray;01.01.1990;b@x;C, 1 S;D_ta%;D;C, 1 S;Bo Li;05.05.2017 - now;1")]
    landed = spark.createDataFrame(lines, "source string, line_no long, line string")
    got = H.hires_in_period(landed, "Data Engineer", dt.date(2018, 1, 1), dt.date(2019, 1, 1)).collect()[0].n
    assert got == 2


def _latest(rows, key, pick):
    best = {}
    for r in rows:
        k = key(r)
        order = (r[15] is not None, r[15] or dt.date.min, r[0], r[1])
        if k not in best or order > best[k][0]:
            best[k] = (order, pick(r))
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_durations(spark, folder):
    rows = [r for r in _parsed(spark, folder) if r[15] is not None]
    latest = _latest(rows, lambda r: (r[2], r[3], r[4], r[5], r[9], r[10]), lambda r: (r[15], r[16], r[18]))
    expected = [(*k, *v) for k, v in latest.items()]
    assert_same_rows(H.hr_durations_job(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_employees(spark, folder):
    rows = _parsed(spark, folder)
    managers = {r[14] for r in rows if r[14] is not None}
    latest = _latest(rows, lambda r: (r[2], r[3], r[4], r[5]), lambda r: (r[9], r[10], r[14], r[18]))
    expected = [(*k, *v, (k[0] is not None and k[1] is not None and f"{k[0]} {k[1]}" in managers))
                for k, v in latest.items()]
    assert_same_rows(H.hr_employees_job(spark, folder), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_people(spark, folder):
    rows = _parsed(spark, folder)
    latest = _latest(rows, lambda r: (r[2], r[3], r[4], r[5]), lambda r: (r[6], r[7], r[8]))
    names = {f"{k[0]} {k[1]}" for k in latest if k[0] is not None and k[1] is not None}
    expected = [(*k, *v) for k, v in latest.items()]
    for m in {r[14] for r in rows if r[14] is not None} - names:
        first, last = (m.split(" ", 1) + [None])[:2]
        expected.append((first, last, None, None, None, None, None))
    got = H.hr_people_job(spark, folder)
    ids = [r.person_id for r in got.collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    assert_same_rows(got.drop("person_id"), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_positions(spark, folder):
    latest = _latest(_parsed(spark, folder), lambda r: (r[9], r[10]), lambda r: (r[11], r[12], r[13]))
    got = H.hr_positions_job(spark, folder)
    ids = [r.position_id for r in got.collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    assert_same_rows(got.drop("position_id"), [(*k, *v) for k, v in latest.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_addresses(spark, folder):
    rows = _parsed(spark, folder)
    expected = {("home", r[6], r[7], r[8]) for r in rows if r[6] is not None}
    expected |= {("office", r[11], r[12], r[13]) for r in rows if r[11] is not None}
    got = H.hr_addresses_job(spark, folder)
    keyed = [(r.kind, r.address_id) for r in got.collect()]
    assert len(set(keyed)) == len(keyed)
    assert_same_rows(got.select("kind", "city", "building", "street"), list(expected))


def test_staff_sheet_normalize_has_no_orphans(spark, scratch_dir):
    summary = {r.table_name: r.n_rows for r in
               H.staff_sheet_normalize(_landed(spark, data_dir()), root=scratch_dir).collect()}
    assert set(summary) == set(H.PRIMARY_KEYS) and all(v > 0 for v in summary.values())


# ---------------------------------------------------------------------------
# Rebuilt mart, cohorts, column declarations, headcount


def test_registration_cohorts_sql(spark, duck, duck_odd):
    for folder, con in ((data_dir(), duck), (odd_dir(), duck_odd)):
        assert_same_rows(K.registration_cohorts_job(spark, folder), con.execute(K.REGISTRATION_COHORTS_SQL).fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_mart_rebuild_changes(spark, folder, scratch_dir):
    until = dt.datetime(2025, 12, 1)
    attributes, activity, landed = (read_table(spark, folder, t) for t in ("user_attributes", "activity_log", "landed_lines"))
    figures = ["first_visit", "registration_date", "is_registration", "total_paid"]
    old, new = ({r.client_id: r for r in K.build_customer_mart(attributes, hits, landed).collect()}
                for hits in (activity.where(F.col("hitdatetime") < F.lit(until)), activity))
    expected = []
    for client, row in new.items():
        changed = [c for c in figures if row[c] != old[client][c]]
        if changed:
            expected.append((client, changed, old[client].total_paid, row.total_paid))
    assert_same_rows(K.mart_rebuild_changes(attributes, activity, landed, until, scratch_dir), expected)
    versions = [spark.read.parquet(v).columns for v in committed_versions(spark, "customer_mart", scratch_dir)]
    assert versions == [K.MART_COLUMNS[:-1], K.MART_COLUMNS]


def test_view_keeps_its_version_until_the_new_one_is_complete(spark, scratch_dir):
    view = StoredView(spark, "numbers", lambda: spark.range(3), scratch_dir)
    view.refresh()
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        view.rebuild(lambda: spark.range(3).selectExpr("id", "1 div (id - 2) AS more"))
    assert (view.read().columns, view.refresh().count()) == (["id"], 3)
    before, after = view.rebuild(lambda: spark.range(4).selectExpr("id", "id + 1 AS more"))
    assert (before.columns, after.columns, view.read().count()) == (["id"], ["id", "more"], 4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hr_column_check(spark, folder, scratch_dir):
    landed = _landed(spark, folder)
    lines = {(r.source, r.line_no): r.salary for r in H.staff_sheet_load(landed).collect()}
    rows = [r.asDict() | {"pay": lines[r.source, r.line_no]} for r in H.parse(landed).collect()]
    digits = lambda text: re.sub(r"\s", "", text or "")
    declared = [(f"address_{t}", name, True, f"{t}_{source}", size) for t in ("home", "dep")
                for name, source, size in (("city", "city", 50), ("street", "street", 100), ("building_no", "building", 10))]
    declared += [("person", "first_name", True, "first_name", 250), ("person", "last_name", True, "last_name", 250),
                 ("department", "title", True, "department", 100), ("position", "title", False, "position", 100),
                 ("employee", "email", False, "email", 100), ("employee_salary", "effective_date", True, "start_date", None)]
    expected = []
    for table, name, required, source, size in declared:
        values = [r[source] for r in rows if not table.startswith("address") or r[source.split("_")[0] + "_city"] is not None]
        expected.append((table, name, required, len(values), values.count(None), sum(size is not None and v is not None and len(v) > size for v in values)))
    pay = [digits(r["pay"]) for r in rows]
    whole = [p for p in pay if re.fullmatch("[0-9]+", p)]
    expected.append(("employee_salary", "salary", True, len(pay), len(pay) - len(whole), sum(int(p) > 9999999999 for p in whole)))
    assert_same_rows(H.hr_column_check(landed, scratch_dir), expected)


def test_lines_that_do_not_fit_are_set_aside(spark, scratch_dir):
    """Made-up lines: the second has a long building number and a salary of eleven digits, the third no last name."""
    values = ["Ann Lee;01.02.1990;a@b.c;Oslo, 1 High;Clerk;Sales;Oslo, 2 Low;Bo Li;01.01.2020 - now;00000012 000",
              "Ann Lee;01.02.1990;a@b.c;Oslo, 12345678901 High;Clerk;Sales;Oslo, 2 Low;Bo Li;01.01.2020 - now;12345678901",
              "Ann;01.02.1990;;Oslo, 1 High;;Sales;Oslo, 2 Low;Bo Li;01.01.2020 - now;10"]
    landed = spark.createDataFrame([("staff_sheet-1.csv", n + 1, line) for n, line in enumerate(["header", *values])],
                                   "source string, line_no long, line string")
    H.hr_column_check(landed, scratch_dir)
    faults = {r.line_no: r.faults for r in read_stored(spark, "staff_lines_quarantine", scratch_dir).collect()}
    assert faults == {3: ["address_home.building_no", "employee_salary.salary"], 4: ["person.last_name"]}
    with pytest.raises(RuleViolation):
        H.hr_column_check(landed, scratch_dir, strict=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_department_headcount(spark, folder):
    """Each month counted by itself from all periods."""
    landed = _landed(spark, folder)
    bad = {(r.source, r.line_no) for r in H.period_validation(landed).collect()}
    rows = [r for r in H.parse(landed).collect() if (r.source, r.line_no) not in bad]
    person = lambda r: (r.first_name, r.last_name, r.dob, r.email)
    month = lambda day: day.replace(day=1)
    expected = []
    for department in {r.department for r in rows}:
        own = [r for r in rows if r.department == department]
        for m in {month(r.start_date) for r in own} | {month(r.end_date) for r in own if not r.period_open}:
            following = (m + dt.timedelta(days=32)).replace(day=1)
            there = {}
            for r in sorted(own, key=lambda r: (r.start_date, r.source, r.line_no)):
                if r.start_date < following and (r.period_open or r.end_date >= following):
                    there[person(r)] = r.salary or 0
            expected.append((department, m, len({person(r) for r in own if month(r.start_date) == m}),
                             len({person(r) for r in own if not r.period_open and month(r.end_date) == m}), len(there), sum(there.values())))
    assert_same_rows(H.department_headcount(landed), expected)
