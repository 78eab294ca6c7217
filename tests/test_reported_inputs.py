"""Inputs that are rare but legal: long quoted fields, backslashes in patterns."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.functions import like_column
from martforge.sources.landed import client_lines


def test_long_field_with_doubled_quotes(spark):
    # a made-up client line whose name holds 100,000 doubled quotes
    line = '7,"' + '""' * 100_000 + ',x",Lee,a@b.c,1,Rome'
    rows = client_lines(spark.createDataFrame([("clients-0001.csv", 2, line), ("clients-0001.csv", 3, "8,too,short")],
                                              "source string, line_no bigint, line string")).collect()
    assert [(r.client_id, r.n_fields) for r in rows if r.line_no == 2] == [(7, 6)]
    assert [r.fields[1] for r in rows if r.line_no == 2] == ['"' * 100_000 + ",x"]
    assert [r.n_fields for r in rows if r.line_no == 3] == [0]


def test_backslash_in_a_stored_pattern(spark):
    rows = spark.createDataFrame([("Dev\\Ops", "Dev\\Ops"), ("Dev\\Ops", "Dev%"), ("DevOps", "Dev\\Ops")], "value string, pattern string")
    assert [r[0] for r in rows.select(like_column(F.col("value"), F.col("pattern"))).collect()] == [True, True, False]
