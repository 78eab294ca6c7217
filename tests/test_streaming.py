"""Streaming jobs equal their batch jobs for any split of the input, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.plans import marketing as K
from martforge.plans import salary as S
from martforge.sources import read_table
from martforge.streaming import hits as H
from martforge.streaming import mart as M
from martforge.streaming import salary as T


def _split_into_files(spark, df, folder, name, n_files, seed):
    """Write the rows of ``df`` as ``n_files`` arrival files, rows shuffled across files."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    os.makedirs(folder, exist_ok=True)
    step = max(1, (len(rows) + n_files - 1) // n_files)
    paths = []
    for i in range(n_files):
        chunk = rows[i * step:(i + 1) * step]
        part = spark.createDataFrame(chunk, df.schema).coalesce(1)
        out = os.path.join(folder, f"_stage_{name}_{i:03d}")
        part.write.parquet(out)
        produced = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.link(os.path.join(out, produced), target)
        paths.append(target)
    return paths


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_salary_stream_equals_batch(spark, folder, scratch_dir):
    feed = read_table(spark, folder, "salary_changes")
    # half of the rows again, so exact repeats arrive in other batches
    source = os.path.join(scratch_dir, "in")
    _split_into_files(spark, feed.unionByName(feed.sample(0.5, seed=3)), source, "salary_changes", 4, seed=11)
    state = os.path.join(scratch_dir, "state")
    query, job = T.start_salary_stream(spark, source, state, file_glob="salary_changes-*.parquet")
    query.awaitTermination()
    assert_same_rows(job.current(), S.salary_current(feed).collect())
    assert_same_rows(job.history(), S.salary_change_audit(feed).collect())


def test_salary_stream_resumes_and_replays(spark, scratch_dir):
    feed = read_table(spark, odd_dir(), "salary_changes")
    staged = os.path.join(scratch_dir, "staged")
    files = _split_into_files(spark, feed, staged, "salary_changes", 3, seed=5)
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    state = os.path.join(scratch_dir, "state")
    os.link(files[0], os.path.join(source, os.path.basename(files[0])))
    query, job = T.start_salary_stream(spark, source, state, file_glob="salary_changes-*.parquet")
    query.awaitTermination()
    for f in files[1:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    query, job = T.start_salary_stream(spark, source, state, file_glob="salary_changes-*.parquet")
    query.awaitTermination()
    # a replay of the last batch after a crash writes identical state
    last = max(job.store.committed("current"))
    job.process(spark.read.parquet(files[-1]), last)
    assert_same_rows(job.current(), S.salary_current(feed).collect())
    assert_same_rows(job.history(), S.salary_change_audit(feed).collect())


def test_orders_that_name_other_employees(spark, scratch_dir):
    """Made-up batches: later changes name another employee, and orders pass to one after a delete."""
    at, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)
    draw = random.Random(2)
    batches = [[(1, "INSERT", 10, 1, Decimal(100), day, at)], [(2, "UPDATE", 10, 2, Decimal(200), day, at)]]
    batches += [[(seq, draw.choice(["INSERT", "UPDATE", "DELETE"]), draw.randint(10, 14), draw.randint(1, 4),
                  Decimal(draw.randint(100, 999)), dt.date(2025, 1, draw.randint(1, 28)), at)
                 for seq in draw.sample(range(100 * n, 100 * n + 150), 15)] for n in range(1, 3)]
    schema = T.LOG_SCHEMA.removesuffix(", bucket int")
    job, rows = T.SalaryHistoryStream(spark, os.path.join(scratch_dir, "state")), {}
    for n, batch in enumerate(batches):
        batch = [r for r in batch if r[0] not in rows]
        rows |= {r[0]: r for r in batch}
        job.process(spark.createDataFrame(batch, schema), n)
        feed = spark.createDataFrame(list(rows.values()), schema)
        assert_same_rows(job.current(), S.salary_current(feed).collect())
        assert_same_rows(job.history(), S.salary_change_audit(feed).collect())
        if n == 1:
            assert [(r.emp_id, r.salary) for r in job.current().collect()] == [(1, Decimal("200.00"))]


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_mart_stream_equals_batch(spark, folder, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    activity = read_table(spark, folder, "activity_log")
    attributes = read_table(spark, folder, "user_attributes")
    _split_into_files(spark, activity, source, "activity_log", 4, seed=7)
    _split_into_files(spark, attributes, source, "user_attributes", 2, seed=8)
    landed = read_table(spark, folder, "landed_lines")
    clients = K.client_age_backfill(landed)
    queries, job = M.start_mart_streams(spark, source, clients, os.path.join(scratch_dir, "state"),
                                        "activity_log-*.parquet", "user_attributes-*.parquet")
    for q in queries:
        q.awaitTermination()
    expected = K.build_customer_mart(attributes, activity, landed).collect()
    assert_same_rows(job.publish(), expected)


def test_mart_stream_restart_does_not_double_count(spark, scratch_dir):
    folder = odd_dir()
    activity = read_table(spark, folder, "activity_log")
    attributes = read_table(spark, folder, "user_attributes")
    staged = os.path.join(scratch_dir, "staged")
    act_files = _split_into_files(spark, activity, staged, "activity_log", 2, seed=1)
    attr_files = _split_into_files(spark, attributes, staged, "user_attributes", 1, seed=2)
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for f in [act_files[0], *attr_files]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    clients = K.client_age_backfill(read_table(spark, folder, "landed_lines"))
    state = os.path.join(scratch_dir, "state")
    for _ in range(2):
        queries, job = M.start_mart_streams(spark, source, clients, state, "activity_log-*.parquet",
                                            "user_attributes-*.parquet")
        for q in queries:
            q.awaitTermination()
        if not os.path.exists(os.path.join(source, os.path.basename(act_files[1]))):
            os.link(act_files[1], os.path.join(source, os.path.basename(act_files[1])))
    expected = K.build_customer_mart(attributes, activity, read_table(spark, folder, "landed_lines")).collect()
    assert_same_rows(job.publish(), expected)


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_hits_count_once_however_they_arrive(spark, duck, duck_odd, folder, scratch_dir):
    """Half of the log arrives again in other files, and the streams stop and start in between."""
    log = read_table(spark, folder, "activity_log")
    files = _split_into_files(spark, log.unionByName(log.sample(0.5, seed=4)), os.path.join(scratch_dir, "staged"), "log", 3, seed=3)
    source, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(source)
    for arriving in (files[:1], files[1:], []):
        for f in arriving:
            os.link(f, os.path.join(source, os.path.basename(f)))
        for query in H.start_hit_streams(spark, source, root, max_files_per_trigger=1, parts_per_day=2):
            query.awaitTermination()
    assert_same_rows(H.read_hits(spark, root), (duck if folder == data_dir() else duck_odd).execute(H.SITE_HITS_SQL).fetchall())
    assert set(os.listdir(os.path.join(root, "hits"))) >= {f"hit_date={r.hit_date}" for r in H.read_hits(spark, root).collect()}
    aside = H.read_quarantine(spark, root)
    assert_same_rows(aside.distinct(), H.rejected_hits(log).distinct().collect())


@pytest.mark.parametrize("job, batch, tables", [
    (M.customer_mart_stream_job, K.customer_mart_refresh_job, ["activity_log", "user_attributes", "landed_lines"]),
    (T.salary_scd4_stream_job, lambda spark, folder: S.salary_current(read_table(spark, folder, "salary_changes")), ["salary_changes"]),
    (H.site_hits_stream_job, lambda spark, folder: H.clean_hits(read_table(spark, folder, "activity_log")), ["activity_log"])])
def test_streams_of_tables_in_several_files(spark, scratch_dir, job, batch, tables):
    for table in tables:
        read_table(spark, odd_dir(), table).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    assert_same_rows(job(spark, scratch_dir), batch(spark, odd_dir()).collect())


def test_names_of_actions(spark):
    """Made-up spellings: only blanks at the ends and the case of A-Z are ignored."""
    texts = {"visit": "visit", "  Add_To_Cart ": "add_to_cart", "LOGOUT": "logout", "visit\t": None, "view item": None,
             "v\u0130sit": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", H.action_name(rows.t).alias("n")).collect()} == texts
