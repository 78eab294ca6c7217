"""Marketing mart: load landed client files, backfill ages, summarise site activity.

Flow of the mart job:

1. parse the landed ``clients-*`` files into typed client rows, setting
   malformed lines and losing lines of repeated ids aside;
2. add an ``age`` column and fill it from the ``client_ages-*`` staging file,
   rejecting staging ids that repeat, and compare the result with the
   staging data;
3. summarise ``activity_log`` per client (first visit, first registration,
   registration flag, total paid);
4. publish one mart row per ``user_attributes`` row of a known client, with
   the client's age band.

Scale notes: ``activity_log`` is the largest table and client 17 alone holds
about a tenth of it.  Every per-client figure is a plain aggregate (min of a
conditional timestamp, max of a flag, sum), so Spark combines partial results
in every task before the shuffle and the hot client costs one row per task.
The mart joins aggregated tables, never raw activity rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import age_band, ratio_round_half_up, seconds_between
from martforge.operators.changes import add_column, changed_values, earliest_per_key, update_from
from martforge.operators.ordered import ScanSpec, ordered_scan
from martforge.operators.quality import fail_if_any, length_violations
from martforge.sources import read_table
from martforge.sources.landed import CLIENT_COLUMNS, client_lines, client_rows, staging_ages
from martforge.sources.stored import StoredView, new_root, publish, publish_checked, staging_table

# Declared sizes of the client columns (characters); client_phone is unbounded.
CLIENT_FIELD_LIMITS = {"client_firstname": 100, "client_lastname": 100, "client_email": 100, "client_city": 100}

# ---------------------------------------------------------------------------
# Client files


def load_clients(landed: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed client rows and the quarantined lines.

    A line is valid with exactly six fields and a whole-number first field.
    Among valid lines of one id, the smallest (source, line_no) wins; the
    others are quarantined as ``repeated_client_id``.  Malformed lines are
    quarantined as ``wrong_field_count`` or ``bad_client_id``.  In strict mode
    any bad line fails the load.
    """
    lines = client_lines(landed)
    reason = (F.when(F.col("n_fields") != len(CLIENT_COLUMNS), F.lit("wrong_field_count"))
              .when(F.col("client_id").isNull(), F.lit("bad_client_id")))
    tagged = lines.withColumn("reason", reason)
    valid = client_rows(tagged.where(F.col("reason").isNull()))
    winners = earliest_per_key(valid, ["client_id"], [F.col("source"), F.col("line_no")],
                               ["source", "line_no", *CLIENT_COLUMNS[1:]])
    losers = (valid.join(winners.select("client_id", F.col("source").alias("_ws"), F.col("line_no").alias("_wl")),
                         "client_id")
              .where((F.col("source") != F.col("_ws")) | (F.col("line_no") != F.col("_wl")))
              .select("source", "line_no", F.lit("repeated_client_id").alias("reason")))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("source", "line_no", "reason").unionByName(losers)
    if strict:
        fail_if_any(quarantine, "client files hold malformed or repeated lines")
    return winners.select(*CLIENT_COLUMNS), quarantine


def client_csv_load(landed: DataFrame) -> DataFrame:
    """Typed client rows of the landed clients files (see :func:`load_clients`)."""
    return load_clients(landed)[0]


def client_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clients table and the quarantined lines; return the clients."""
    return store_clients(read_table(spark, data_dir, "landed_lines"))


def store_clients(landed: DataFrame, root: str | None = None, strict: bool = False) -> DataFrame:
    """Write the typed clients table and the quarantined lines as stored tables."""
    clients, quarantine = load_clients(landed, strict)
    publish(quarantine, "client_lines_quarantine", root)
    return publish(clients, "clients", root)


def client_key_check(landed: DataFrame) -> DataFrame:
    """Client ids that break the primary key: repeated, or empty / not a number.

    Lines with exactly six fields are considered.  One row per whole-number id
    on two or more lines, and one row with a NULL id for all lines whose first
    field is empty or not a whole number.
    """
    lines = client_lines(landed).where(F.col("n_fields") == len(CLIENT_COLUMNS))
    first = F.min(F.struct("source", "line_no"))
    counted = lines.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_lines"), first.alias("_first"))
    return (counted.where((F.col("n_lines") > 1) | F.col("client_id").isNull())
            .select("client_id", "n_lines", F.col("_first.source").alias("first_source"),
                    F.col("_first.line_no").alias("first_line_no")))


def client_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_key_check(read_table(spark, data_dir, "landed_lines"))


def client_field_bounds(clients: DataFrame) -> DataFrame:
    """Loaded client values longer than their declared sizes (code points)."""
    return length_violations(clients, CLIENT_FIELD_LIMITS, ["client_id"])


def client_field_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_field_bounds(client_csv_load(read_table(spark, data_dir, "landed_lines")))


# ---------------------------------------------------------------------------
# Age backfill from the staging file


def staging_by_client(landed: DataFrame) -> DataFrame:
    """One row per staging id: its number of lines and the age of a single line."""
    return staging_ages(landed).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.first("age").alias("_age")).select(
        "client_id", "n_lines", F.when(F.col("n_lines") == 1, F.col("_age")).alias("staging_age"))


def backfill_ages(clients: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clients with ``age`` filled from staging, and the staging ids rejected for repeating.

    ``ALTER TABLE ADD COLUMN age`` then ``UPDATE .. FROM`` the staging rows
    whose id is on exactly one line; other clients keep a NULL age.
    """
    repeated = staged.where(F.col("n_lines") > 1).select("client_id", "n_lines")
    single = staged.where(F.col("n_lines") == 1).select("client_id", F.col("staging_age").alias("age"))
    with_age = update_from(add_column(clients, "age", "int"), single, ["client_id"], ["age"])
    return with_age, repeated


def client_age_backfill(landed: DataFrame) -> DataFrame:
    """Loaded clients with their backfilled ages."""
    return backfill_ages(client_csv_load(landed), staging_by_client(landed))[0]


def client_age_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clients with their ages and the rejected staging ids; return the clients."""
    return store_backfilled_clients(read_table(spark, data_dir, "landed_lines"))


def client_age_mismatches(clients_with_age: DataFrame, staged: DataFrame) -> DataFrame:
    """Every client or staging id whose ages disagree or lack a partner.

    Reasons: ``repeated_in_staging``, ``missing_in_staging``,
    ``missing_in_clients`` and ``different`` (NULL equals NULL).
    """
    c = clients_with_age.select("client_id", F.col("age").alias("client_age"), F.lit(True).alias("_client"))
    joined = c.join(staged, "client_id", "full")
    reason = (F.when(F.col("n_lines") > 1, F.lit("repeated_in_staging"))
              .when(F.col("n_lines").isNull(), F.lit("missing_in_staging"))
              .when(F.col("_client").isNull(), F.lit("missing_in_clients"))
              .when(~F.col("client_age").eqNullSafe(F.col("staging_age")), F.lit("different")))
    return (joined.select("client_id", "client_age", "staging_age", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def client_age_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_table(spark, data_dir, "landed_lines")
    return client_age_mismatches(client_age_backfill(landed), staging_by_client(landed))


def store_backfilled_clients(landed: DataFrame, root: str | None = None) -> DataFrame:
    """Backfill ages from a staging table and replace the clients table once both agree.

    The landed ages are stored as ``client_ages_staging``; rejected ids are written
    as ``client_ages_rejected``.  If a backfilled age differs from its single
    staging line, the job fails and the clients stay as they were.  The staging
    table is dropped after the comparison has passed.
    """
    def check(written: dict[str, DataFrame]) -> None:
        mismatches = client_age_mismatches(written["clients_with_age"], staged)
        fail_if_any(mismatches.where(F.col("reason") == "different"), "backfilled ages differ from staging")

    with staging_table(staging_by_client(landed), "client_ages_staging", root) as staged:
        clients, repeated = backfill_ages(client_csv_load(landed), staged)
        publish(repeated, "client_ages_rejected", root)
        return publish_checked({"clients_with_age": clients}, check, root)["clients_with_age"]


# ---------------------------------------------------------------------------
# Activity summaries


def client_activity_summary(activity: DataFrame) -> DataFrame:
    """Per client: first visit date, first registration date and a registration flag."""
    action = F.col("action")
    return (activity.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.to_date(F.min(F.when(action == "visit", F.col("hitdatetime")))).alias("first_visit"),
        F.to_date(F.min(F.when(action == "registration", F.col("hitdatetime")))).alias("registration_date"),
        F.max(F.when(action == "registration", F.lit(1)).otherwise(F.lit(0))).alias("is_registration")))


def client_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_activity_summary(read_table(spark, data_dir, "activity_log"))


CLIENT_ACTIVITY_SUMMARY_SQL = """
SELECT client_id,
       CAST(min(CASE WHEN action = 'visit' THEN hitdatetime END) AS DATE) AS first_visit,
       CAST(min(CASE WHEN action = 'registration' THEN hitdatetime END) AS DATE) AS registration_date,
       max(CASE WHEN action = 'registration' THEN 1 ELSE 0 END) AS is_registration
FROM activity_log WHERE client_id IS NOT NULL GROUP BY client_id
"""


def client_payment_totals(activity: DataFrame) -> DataFrame:
    """Total paid and number of payment hits per client (NULL client included)."""
    return (activity.where(F.col("action") == "payment").groupBy("client_id").agg(
        F.sum("payment_amount").cast("decimal(22,2)").alias("total_paid"),
        F.count(F.lit(1)).alias("n_payments")))


def client_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_payment_totals(read_table(spark, data_dir, "activity_log"))


CLIENT_PAYMENT_TOTALS_SQL = """
SELECT client_id, CAST(sum(payment_amount) AS DECIMAL(22,2)) AS total_paid, count(*) AS n_payments
FROM activity_log WHERE action = 'payment' GROUP BY client_id
"""

# ---------------------------------------------------------------------------
# The mart

MART_COLUMNS = ["client_id", "utm_campaign", "first_visit", "registration_date", "is_registration", "total_paid",
                "band"]


def customer_mart(attributes: DataFrame, summary: DataFrame, totals: DataFrame,
                  clients_with_age: DataFrame) -> DataFrame:
    """One row per attribute row of a known client, with activity, spend and age band.

    ``summary`` and ``totals`` are the per-client aggregates, so every join
    here is between tables with one row per client (attributes aside).
    """
    known = clients_with_age.select("client_id", "age")
    paid = totals.where(F.col("client_id").isNotNull()).select("client_id", "total_paid")
    rows = (attributes.select("client_id", "utm_campaign").join(known, "client_id")
            .join(summary, "client_id", "left").join(paid, "client_id", "left"))
    return rows.select("client_id", "utm_campaign", "first_visit", "registration_date", "is_registration",
                       "total_paid", age_band(F.col("age")).alias("band"))


def build_customer_mart(attributes: DataFrame, activity: DataFrame, landed: DataFrame) -> DataFrame:
    """The customer mart computed from the current inputs."""
    return customer_mart(attributes, client_activity_summary(activity), client_payment_totals(activity),
                         client_age_backfill(landed))


def customer_mart_refresh(attributes: DataFrame, activity: DataFrame, landed: DataFrame,
                          root: str | None = None) -> DataFrame:
    """Recompute the mart from current inputs and publish it as a new stored version.

    The clients are loaded and backfilled first.  Readers keep seeing the
    previous mart until the new version has committed in full.
    """
    clients = store_backfilled_clients(landed, root)
    activity_summary = client_activity_summary(activity)
    totals = client_payment_totals(activity)
    return publish(customer_mart(attributes, activity_summary, totals, clients), "customer_mart", root)


def customer_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_mart_refresh(*[read_table(spark, data_dir, t) for t in ("user_attributes", "activity_log",
                                                                            "landed_lines")])


def mart_rebuild_changes(attributes: DataFrame, activity: DataFrame, landed: DataFrame,
                         old_until: dt.datetime = dt.datetime(2025, 12, 1), root: str | None = None) -> DataFrame:
    """Rebuild the stored mart under a definition with an age band; return what changed for each client.

    The replaced version has no band and knows only the hits before
    ``old_until``.  One row per client whose first visit, registration or total
    differs between the versions: ``changed`` names the differing columns, and
    both totals are given.  The new version stays stored.
    """
    clients = store_backfilled_clients(landed, root)

    def define(hits: DataFrame, columns: list[str]) -> DataFrame:
        return customer_mart(attributes, client_activity_summary(hits), client_payment_totals(hits), clients).select(*columns)

    early = activity.where(F.col("hitdatetime") < F.lit(old_until).cast("timestamp_ntz"))
    view = StoredView(attributes.sparkSession, "customer_mart", lambda: define(early, MART_COLUMNS[:-1]), root)
    view.refresh()
    figures = ["first_visit", "registration_date", "is_registration", "total_paid"]
    # all mart rows of a client have the same figures
    per_client = [version.groupBy("client_id").agg(*[F.max(c).alias(c) for c in figures])
                  for version in view.rebuild(lambda: define(activity, MART_COLUMNS))]
    return (changed_values(*per_client, ["client_id"], figures)
            .select("client_id", "changed", "old_total_paid", "total_paid"))


def mart_rebuild_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, t) for t in ("user_attributes", "activity_log", "landed_lines")]
    return mart_rebuild_changes(*tables, root=new_root(spark, "mart"))


def spend_by_age_band(mart: DataFrame) -> DataFrame:
    """Total paid per age band over the mart, largest first, with its position.

    At most six bands exist (five ranges and NULL), so the ordering window
    runs over six rows.
    """
    totals = mart.groupBy("band").agg(F.sum("total_paid").cast("decimal(32,2)").alias("total"))
    w = Window.orderBy(F.col("total").desc_nulls_first(), F.col("band").asc_nulls_last())
    return totals.select("band", "total", F.row_number().over(w).cast("int").alias("position"))


def spend_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, t) for t in ("user_attributes", "activity_log", "landed_lines")]
    return spend_by_age_band(build_customer_mart(*tables))



# ---------------------------------------------------------------------------
# Campaign funnel

# Funnel steps in order; each is an action of the activity log.
FUNNEL_STEPS = ["visit", "search", "add_to_cart", "registration", "payment"]


def campaign_funnel(attributes: DataFrame, activity: DataFrame) -> DataFrame:
    """Per campaign, how many clients reach each funnel step, with the conversion between steps.

    Campaign names are compared trimmed and in lower case; a NULL campaign is
    a group of its own.  A client listed under several campaigns counts in
    each.  Actions are compared trimmed and in lower case.  A client reaches
    step k when it has hit step k and every earlier step (at any time).
    ``conv_<step>`` is reached(step) / reached(previous step), four decimals,
    halves away from zero, NULL when no client reached the previous step.

    Hits are reduced to one row of step flags per client before any join
    (a partial aggregate in every task, so a hot client is one row per task),
    and the campaign totals are a second aggregate over those rows.
    """
    action = F.lower(F.trim(F.col("action")))
    hits = activity.where(F.col("client_id").isNotNull() & action.isin(*FUNNEL_STEPS))
    flags = hits.groupBy("client_id").agg(
        *[F.max(F.when(action == step, F.lit(1)).otherwise(F.lit(0))).alias(f"_hit_{step}") for step in FUNNEL_STEPS])
    campaigns = (attributes.where(F.col("client_id").isNotNull())
                 .select("client_id", F.lower(F.trim(F.col("utm_campaign"))).alias("utm_campaign")).distinct())
    rows = campaigns.join(flags, "client_id", "left")
    reached, so_far = [], F.lit(True)
    for step in FUNNEL_STEPS:
        so_far = so_far & F.coalesce(F.col(f"_hit_{step}") == 1, F.lit(False))
        reached.append(F.count(F.when(so_far, F.lit(1))).alias(f"reached_{step}"))
    totals = rows.groupBy("utm_campaign").agg(F.count(F.lit(1)).alias("clients"), *reached)
    conversions = [ratio_round_half_up(F.col(f"reached_{b}"), F.col(f"reached_{a}"), 4, 5).alias(f"conv_{b}")
                   for a, b in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])]
    return totals.select("utm_campaign", "clients", *[f"reached_{s}" for s in FUNNEL_STEPS], *conversions)


def campaign_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_funnel(read_table(spark, data_dir, "user_attributes"), read_table(spark, data_dir, "activity_log"))


CAMPAIGN_FUNNEL_SQL = """
WITH c AS (SELECT DISTINCT client_id, lower(trim(utm_campaign)) AS utm_campaign FROM user_attributes
           WHERE client_id IS NOT NULL),
h AS (SELECT client_id,
             bool_or(lower(trim(action)) = 'visit') AS v, bool_or(lower(trim(action)) = 'search') AS s,
             bool_or(lower(trim(action)) = 'add_to_cart') AS a, bool_or(lower(trim(action)) = 'registration') AS r,
             bool_or(lower(trim(action)) = 'payment') AS p
      FROM activity_log WHERE client_id IS NOT NULL GROUP BY client_id),
j AS (SELECT c.utm_campaign, coalesce(v, false) AS v1, coalesce(v AND s, false) AS v2,
             coalesce(v AND s AND a, false) AS v3, coalesce(v AND s AND a AND r, false) AS v4,
             coalesce(v AND s AND a AND r AND p, false) AS v5
      FROM c LEFT JOIN h USING (client_id)),
t AS (SELECT utm_campaign, count(*) AS clients, count(*) FILTER (WHERE v1) AS reached_visit,
             count(*) FILTER (WHERE v2) AS reached_search, count(*) FILTER (WHERE v3) AS reached_add_to_cart,
             count(*) FILTER (WHERE v4) AS reached_registration, count(*) FILTER (WHERE v5) AS reached_payment
      FROM j GROUP BY utm_campaign)
SELECT *,
  CASE WHEN reached_visit > 0 THEN CAST(((2 * reached_search * 10000 + reached_visit) // (2 * reached_visit))
       / 10000.0 AS DECIMAL(5,4)) END AS conv_search,
  CASE WHEN reached_search > 0 THEN CAST(((2 * reached_add_to_cart * 10000 + reached_search) // (2 * reached_search))
       / 10000.0 AS DECIMAL(5,4)) END AS conv_add_to_cart,
  CASE WHEN reached_add_to_cart > 0 THEN CAST(((2 * reached_registration * 10000 + reached_add_to_cart)
       // (2 * reached_add_to_cart)) / 10000.0 AS DECIMAL(5,4)) END AS conv_registration,
  CASE WHEN reached_registration > 0 THEN CAST(((2 * reached_payment * 10000 + reached_registration)
       // (2 * reached_registration)) / 10000.0 AS DECIMAL(5,4)) END AS conv_payment
FROM t
"""


# ---------------------------------------------------------------------------
# Sessions

# A gap of more than this many seconds between two hits of a client starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def client_sessions(activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each client's hits into sessions and summarise every session.

    Hits without a client or a time are left out.  Hits are ordered by time;
    a hit more than ``gap_seconds`` after the client's previous hit starts a
    new session.  One row per (client, session number from 1): first and last
    hit time, duration in seconds, hits, payment hits (actions compared
    trimmed and in lower case) and the amount paid in the session.

    Hits are first folded to one row per (client, time), which makes the
    order total and shrinks repeats.  The previous time and the running count
    of session starts come from the skew-safe ordered scan, so client 17-like
    accounts spread over many tasks; sessions are then a plain aggregate.
    """
    is_payment = F.lower(F.trim(F.col("action"))) == "payment"
    times = (activity.where(F.col("client_id").isNotNull() & F.col("hitdatetime").isNotNull())
             .groupBy("client_id", "hitdatetime")
             .agg(F.count(F.lit(1)).alias("_hits"), F.count(F.when(is_payment, F.lit(1))).alias("_payments"),
                  F.sum(F.when(is_payment, F.col("payment_amount"))).alias("_paid")))
    order = [F.col("hitdatetime").asc()]
    with_prev = ordered_scan(times, ["client_id"], order, ScanSpec(lags=[("_prev", "hitdatetime", None)]))
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull()
                         | (F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("hitdatetime"))
                            > gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = ordered_scan(starts, ["client_id"], order, ScanSpec(running_sums=[("session_no", "_start")]))
    sessions = numbered.groupBy("client_id", "session_no").agg(
        F.min("hitdatetime").alias("session_start"), F.max("hitdatetime").alias("session_end"),
        F.sum("_hits").alias("hits"), F.sum("_payments").alias("payments"),
        F.sum("_paid").cast("decimal(22,2)").alias("paid"))
    return sessions.select(
        "client_id", "session_no", "session_start", "session_end",
        seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
        "hits", "payments", "paid")


def client_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(read_table(spark, data_dir, "activity_log"))


CLIENT_SESSIONS_SQL = """
WITH h AS (
  SELECT client_id, hitdatetime, count(*) AS hits,
         count(*) FILTER (WHERE lower(trim(action)) = 'payment') AS payments,
         sum(CASE WHEN lower(trim(action)) = 'payment' THEN payment_amount END) AS paid
  FROM activity_log WHERE client_id IS NOT NULL AND hitdatetime IS NOT NULL GROUP BY client_id, hitdatetime),
g AS (
  SELECT *, CASE WHEN lag(hitdatetime) OVER w IS NULL
                   OR epoch_us(hitdatetime) - epoch_us(lag(hitdatetime) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM h WINDOW w AS (PARTITION BY client_id ORDER BY hitdatetime)),
n AS (SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY hitdatetime ROWS UNBOUNDED PRECEDING) AS session_no
      FROM g)
SELECT client_id, session_no, min(hitdatetime) AS session_start, max(hitdatetime) AS session_end,
       (epoch_us(max(hitdatetime)) - epoch_us(min(hitdatetime))) // 1000000 AS duration_seconds,
       sum(hits) AS hits, sum(payments) AS payments, CAST(sum(paid) AS DECIMAL(22,2)) AS paid
FROM n GROUP BY client_id, session_no
"""


# ---------------------------------------------------------------------------
# Registration cohorts


def registration_cohorts(activity: DataFrame) -> DataFrame:
    """Per month of registration, who comes back and pays in each month from then on.

    Hits are first summed per client and month, so a busy client is one row a
    month.  Every cohort has a row for each month up to that of the latest hit,
    also for months without hits.  Columns: ``cohort``, ``months_since``,
    ``cohort_size``, ``n_active``, ``n_paying`` and ``paid``.
    """
    clients = (client_activity_summary(activity).where(F.col("registration_date").isNotNull())
               .select("client_id", F.trunc("registration_date", "month").alias("cohort")))
    sizes = clients.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    between = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    latest = activity.agg(F.trunc(F.to_date(F.max("hitdatetime")), "month")).scalar()
    grid = sizes.withColumn("month", F.explode(F.sequence(F.col("cohort"), latest, F.expr("interval 1 month"))))
    payment = F.col("action") == "payment"
    monthly = (activity.where(F.col("hitdatetime").isNotNull())
               .groupBy("client_id", F.trunc(F.to_date("hitdatetime"), "month").alias("month"))
               .agg(F.max(F.coalesce(payment, F.lit(False)).cast("int")).alias("paying"),
                    F.sum(F.when(payment, F.col("payment_amount"))).alias("paid")))
    active = monthly.join(clients, "client_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("paying").alias("n_paying"), F.sum("paid").alias("paid"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", between.alias("months_since"), "cohort_size", zero("n_active").alias("n_active"),
        zero("n_paying").alias("n_paying"), zero("paid").cast("decimal(22,2)").alias("paid"))


def registration_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_cohorts(read_table(spark, data_dir, "activity_log"))


REGISTRATION_COHORTS_SQL = """
WITH c AS (SELECT client_id, date_trunc('month', min(hitdatetime)) AS cohort FROM activity_log
           WHERE action = 'registration' AND client_id IS NOT NULL AND hitdatetime IS NOT NULL GROUP BY 1),
g AS (SELECT cohort, count(*) AS cohort_size,
             unnest(generate_series(cohort, (SELECT date_trunc('month', max(hitdatetime)) FROM activity_log),
                                    INTERVAL 1 MONTH)) AS month
      FROM c GROUP BY cohort),
a AS (SELECT c.cohort, date_trunc('month', l.hitdatetime) AS month, count(DISTINCT l.client_id) AS n_active,
             count(DISTINCT CASE WHEN l.action = 'payment' THEN l.client_id END) AS n_paying,
             sum(CASE WHEN l.action = 'payment' THEN l.payment_amount END) AS paid
      FROM activity_log l JOIN c USING (client_id) WHERE l.hitdatetime IS NOT NULL GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       cohort_size, coalesce(n_active, 0) AS n_active, coalesce(n_paying, 0) AS n_paying,
       CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.month = g.month
"""
