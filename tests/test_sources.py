"""File loaders, catalog tables and generic change operators on small hand-made inputs."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, duck_for, odd_dir
from martforge.operators.changes import apply_change_batch, rows_from_arrays
from martforge.operators.quality import RuleViolation
from martforge.plans import airline as A
from martforge.plans import payments as P
from martforge.plans import restore
from martforge.sources import read_table
from martforge.sources.catalog import append_rows, create_namespace, create_table, drop_table, list_tables
from martforge.sources.files import load_csv, load_padded_sheet
from martforge.sources.stored import staging_table

SCHEMA = "id INT, name STRING, price DECIMAL(6,2), day DATE"

# Made-up rows: a quoted comma, a doubled quote, empty fields, a short line, a
# long line, a bad number and a bad date.
LINES = [
    "id,name,price,day",
    '1,"Smith, Ann",12.50,2020-01-02',
    '2,"say ""hi""",,2020-02-03',
    "3,,7,",
    "4,short",
    "5,long,1.00,2020-01-01,extra",
    "x6,bad id,1.00,2020-01-01",
    "7,bad day,1.00,2020-13-45",
]


def _write(folder, name, lines, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + "\n".join(lines) + "\n")
    return path


def _expected_good():
    out = []
    for line in LINES[1:]:
        fields = [None if f == "" else f for f in next(csv.reader([line]))]
        if len(fields) != 4:
            continue
        try:
            cid = int(fields[0])
        except ValueError:
            continue
        if fields[3] is not None:
            y, m, d = fields[3].split("-")
            if not (1 <= int(m) <= 12 and 1 <= int(d) <= 31):
                continue
        out.append((cid, fields[1], None if fields[2] is None else Decimal(fields[2]), fields[3]))
    return out


def test_load_csv_quarantines_malformed_lines(spark, scratch_dir):
    path = _write(scratch_dir, "items.csv", LINES)
    good, bad = load_csv(spark, path, SCHEMA, strict=False)
    got = good.select("id", "name", "price", F.col("day").cast("string")).collect()
    assert_same_rows_list(got, _expected_good())
    assert sorted(r.line for r in bad.collect()) == sorted(LINES[4:])


def test_load_csv_header_with_byte_order_mark(spark, scratch_dir):
    path = _write(scratch_dir, "items.csv", LINES[:3], bom=True)
    good, bad = load_csv(spark, path, SCHEMA, strict=False)
    assert sorted(r.id for r in good.collect()) == [1, 2]
    assert bad.count() == 0


def test_load_csv_strict_fails_on_malformed(spark, scratch_dir):
    path = _write(scratch_dir, "items.csv", LINES[:4] + ["x9,bad,1.00,2020-01-01"])
    good, bad = load_csv(spark, path, SCHEMA, strict=True)
    assert bad is None
    with pytest.raises(Exception):
        good.collect()


def test_load_csv_strict_reads_clean_file(spark, scratch_dir):
    path = _write(scratch_dir, "items.csv", LINES[:4])
    good, _ = load_csv(spark, path, SCHEMA, strict=True)
    rows = sorted(good.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].name == "Smith, Ann"
    assert rows[1].name == 'say "hi"'
    assert rows[2].price == Decimal("7.00") and rows[2].day is None


def test_load_padded_sheet_keeps_named_columns(spark, scratch_dir):
    # Made-up sheet lines with trailing empty fields and quote characters kept as text.
    lines = ["a;b;c;;;", 'x;"y;z,w;;;', "1;2;3;;;"]
    path = _write(scratch_dir, "sheet.csv", lines, bom=True)
    df = load_padded_sheet(spark, path, ["a", "b", "c"], total_fields=6)
    assert df.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "2", "3"), ("x", '"y', "z,w")]


def assert_same_rows_list(got, expected):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


# ---------------------------------------------------------------------------
# Catalog


def test_catalog_create_append_drop(spark):
    create_namespace(spark, "shop_test", use=False)
    name = "shop_test.items"
    drop_table(spark, name)
    create_table(spark, name, "id INT, name STRING, price DECIMAL(6,2)")
    append_rows(spark, name, spark.createDataFrame([(1, "a", "1.5")], "id INT, name STRING, price STRING"))
    append_rows(spark, name, spark.createDataFrame([("b", 2)], "name STRING, id INT"))
    rows = sorted(spark.table(name).collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.price) for r in rows] == [(1, "a", Decimal("1.50")), (2, "b", None)]
    assert "items" in list_tables(spark, "shop_test")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    # Dropping removes the name only; the rows stay readable at their location.
    assert spark.read.parquet(location).count() == 2


# ---------------------------------------------------------------------------
# Change operators


def test_apply_change_batch_brute_force(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k INT, v STRING")
    # Made-up change log with a re-insert after delete and changes past the cut-off.
    changes = [
        (1, "UPDATE", 1, "a1"), (2, "DELETE", 2, "b"), (3, "INSERT", 4, "d"),
        (4, "DELETE", 4, "d"), (5, "INSERT", 4, "d2"), (6, "UPDATE", 3, "late"), (7, "INSERT", 9, "late"),
    ]
    log = spark.createDataFrame(changes, "seq INT, op STRING, k INT, v STRING")
    for cut in (None, 0, 3, 5):
        state = {1: "a", 2: "b", 3: "c"}
        for seq, op, k, v in sorted(changes):
            if cut is not None and seq > cut:
                continue
            if op == "DELETE":
                state.pop(k, None)
            else:
                state[k] = v
        got = apply_change_batch(table, log, ["k"], "seq", "op", up_to=cut)
        assert sorted(tuple(r) for r in got.collect()) == sorted(state.items())


def test_rows_from_arrays_pads_shorter(spark):
    df = spark.createDataFrame([([1, 2, 3], ["a", "b"]), ([], None)], "xs ARRAY<INT>, ys ARRAY<STRING>")
    got = rows_from_arrays(df, {"x": "xs", "y": "ys"})
    assert sorted(tuple(r) for r in got.collect()) == sorted([(1, "a"), (2, "b"), (3, None)], key=repr)


# ---------------------------------------------------------------------------
# Equivalent query forms


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_unconnected_cities_forms_agree(spark, folder):
    airports = read_table(spark, folder, "airports")
    flights = read_table(spark, folder, "flights")
    a = A.unconnected_cities(airports, flights, method="anti_join")
    b = A.unconnected_cities(airports, flights, method="except")
    assert_same_rows(a, b.collect())


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_previous_payment_case_form(spark, folder):
    payments = read_table(spark, folder, "payments")
    got = P.previous_payment(payments, fill_nulls=True)
    rows = duck_for(folder).execute("""
        SELECT customer_id, payment_id, payment_date, amount,
               COALESCE(LAG(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id), 0.00)
        FROM payments""").fetchall()
    assert_same_rows(got.select("customer_id", "payment_id", "payment_date", "amount", "last_amount"), rows)


def test_restore_replaces_the_one_before_only_when_it_passes(spark, monkeypatch):
    """Made-up tables with nested values, repeated rows and no rows."""
    kept = spark.createDataFrame([(1, [("x", 1)]), (1, [("x", 1)]), (None, None)], "a int, b array<struct<c: string, d: int>>")
    backup = {"kept": kept, "none": kept.limit(0)}
    namespaces = lambda: {d.name: list_tables(spark, d.name) for d in spark.catalog.listDatabases() if d.name.startswith("trial_")}
    for _ in range(2):
        rows = restore.restore_tables(spark, backup, "trial").collect()
        assert sorted(map(tuple, rows)) == [("kept", ["a", "b"], 3), ("none", ["a", "b"], 0)]
    before = namespaces()
    assert sorted(before.values()) == [[], ["kept", "none"]]
    monkeypatch.setattr(restore, "fingerprint", lambda table: object())
    with pytest.raises(RuleViolation):
        restore.restore_tables(spark, backup, "trial")
    assert namespaces() == before


def test_restore_lists_no_temporary_views(spark):
    """A made-up table, restored in a session that has a view of its own."""
    spark.range(1).createOrReplaceTempView("passing_view")
    try:
        rows = restore.restore_tables(spark, {"kept": spark.range(2)}, "beside_view").collect()
    finally:
        spark.catalog.dropTempView("passing_view")
    assert list(map(tuple, rows)) == [("kept", ["id"], 2)]


def test_fingerprints_tell_tables_apart(spark):
    table = lambda rows: restore.fingerprint(spark.createDataFrame(rows, "a string, b string"))
    same = table([("x", None), ("y", "z")])
    assert same == table([("y", "z"), ("x", None)])
    assert same not in [table(r) for r in ([(None, "x"), ("y", "z")], [("x", None)], [("x", None), ("y", "z"), ("y", "z")], [("x", "z"), ("y", None)])]


def test_staging_table_is_dropped_after_success_only(spark, scratch_dir):
    folders = lambda: len(os.listdir(os.path.join(scratch_dir, "staged"))) if os.path.exists(os.path.join(scratch_dir, "staged")) else 0
    with staging_table(spark.range(3), "staged", scratch_dir) as rows:
        assert (rows.count(), folders()) == (3, 1)
    assert folders() == 0
    with pytest.raises(ValueError), staging_table(spark.range(3), "staged", scratch_dir):
        raise ValueError
    assert folders() == 1
