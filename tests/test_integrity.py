"""Referential and required-column checks against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.operators.quality import RuleViolation, check_violations, duplicate_keys, orphans, \
    primary_key_violations
from martforge.plans import integrity as I
from martforge.sources import read_table
from martforge.sources.stored import read_stored

CASES = [
    ("foreign_key_orphans", I.foreign_key_orphans_job, I.FOREIGN_KEY_ORPHANS_SQL),
    ("required_column_nulls", I.required_column_nulls_job, I.REQUIRED_COLUMN_NULLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir()), duck_odd.execute(sql).fetchall())


def test_constraint_semantics(spark):
    parent = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    child = spark.createDataFrame([(1, 1), (2, 3), (3, None), (4, 3)], "id long, k long")
    assert sorted(r.id for r in orphans(child, ["k"], parent, ["k"]).collect()) == [2, 4]
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "a long, b string")
    assert [tuple(r) for r in duplicate_keys(keys, ["a"]).collect()] == [(1, 2)]
    assert sorted((r.a, r.n_rows) for r in primary_key_violations(keys, ["a"]).collect()
                  if r.a is not None) == [(1, 2)]
    assert primary_key_violations(keys, ["a"]).where("a IS NULL").count() == 1
    checked = check_violations(keys, F.col("a") > 1)
    assert checked.count() == 2  # NULL passes a CHECK; only a = 1 fails


def test_rows_with_nulls_are_stored_apart(spark, scratch_dir):
    feed = "op string, order_id int, emp_id int, salary int, effective_date string"
    tables = {"salary_changes": spark.createDataFrame([("INSERT", 1, 1, None, "2025-01-01"), ("DELETE", 2, 1, None, None),
                                                       ("UPDATE", None, 1, 5, "2025-01-01")], feed),
              "films": spark.createDataFrame([("A", 90), (None, 80)], "title string, length int")}
    counts = I.quarantine_null_rows(tables, root=scratch_dir)
    assert {(r.table_name, r.column_name) for r in counts.where("n_null > 0").collect()} == {
        ("salary_changes", "order_id"), ("salary_changes", "salary"), ("films", "title")}
    stored = read_stored(spark, "null_required_salary_changes", scratch_dir)
    assert {(r.op, r.order_id) for r in stored.collect()} == {("INSERT", 1), ("UPDATE", None)}
    assert [r.length for r in read_stored(spark, "null_required_films", scratch_dir).collect()] == [80]
    with pytest.raises(RuleViolation):
        I.quarantine_null_rows(tables, root=scratch_dir, strict=True)


def test_orphan_rows_are_stored_apart(spark, scratch_dir):
    names = {r[1] for r in I.RELATIONS} | {r[3] for r in I.RELATIONS if r[3] != "films.copies"} | {"films"}
    tables = {n: read_table(spark, odd_dir(), n) for n in names}
    found = {r.relation: r.n for r in I.quarantine_orphans(tables, scratch_dir).groupBy("relation")
             .agg(F.sum("n_rows").alias("n")).collect()}
    for relation, *_ in I.RELATIONS:
        name = "orphans_" + relation.replace(".", "_").replace("->", "__")
        assert read_stored(spark, name, scratch_dir).count() == found.get(relation, 0)
