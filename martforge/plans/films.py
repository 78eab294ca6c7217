"""Film rental analyses and catalog upkeep.

``films`` is a fixed-size catalog whose ``copies`` array lists the physical
copies (inventory ids) and the stores holding them; ``rentals`` and
``payments`` grow.  Array tests run before anything is exploded, so only the
matching films' copies are ever expanded, and those copy lists are small
enough for Spark to broadcast by its own size check.

Scale notes: every per-key "first" or "extreme" row is a max/min over a
struct, which Spark combines map-side, so a staff member or store with most of
the rows is no slower than the others.  Generated ids come from a distributed
ordered numbering.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martforge.functions import array_position_or_null, initcap_words, ratio_round_half_up, seconds_between
from martforge.operators.changes import assign_surrogate_keys, delete_rows, earliest_per_key, insert_rows, \
    latest_per_key, rows_from_arrays, update_rows
from martforge.operators.ordered import ScanSpec, ordered_scan
from martforge.operators.quality import duplicate_keys, fail_if_any, fail_on_checks, orphans, rule_violations
from martforge.plans.payments import film_copies
from martforge.sources import read_table
from martforge.sources.stored import StoredView, append_rows, new_root, publish, publish_checked, read_appended

FEATURE = "Behind the Scenes"

# ---------------------------------------------------------------------------
# Array search


def feature_test(method: str, feature: str = FEATURE):
    """Column test for "special_features holds ``feature``" in one of three forms.

    ``contains`` is ``special_features @> [feature]``, ``overlap`` is
    ``special_features && [feature]`` and ``position`` is
    ``array_position(special_features, feature) IS NOT NULL``.  All three select
    the same films; NULL arrays and NULL elements never match.
    """
    arr = F.col("special_features")
    if method == "contains":
        return F.coalesce(F.array_contains(arr, feature), F.lit(False))
    if method == "overlap":
        return F.coalesce(F.arrays_overlap(arr, F.array(F.lit(feature))), F.lit(False))
    if method == "position":
        return array_position_or_null(arr, feature).isNotNull()
    raise ValueError(f"unknown method {method!r}")


def films_with_feature(films: DataFrame, feature: str = FEATURE, method: str = "contains") -> DataFrame:
    """Films whose special features include ``feature``, titles in title case."""
    return films.where(feature_test(method, feature)).select(
        "film_id", initcap_words(F.col("title")).alias("title"), "special_features")


def films_with_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return films_with_feature(read_table(spark, data_dir, "films"))


# ---------------------------------------------------------------------------
# Rentals of films with a feature


def feature_rentals_per_customer(films: DataFrame, rentals: DataFrame, feature: str = FEATURE) -> DataFrame:
    """Per customer, the rentals of copies of films whose features include ``feature``."""
    copies = film_copies(films.where(feature_test("contains", feature))).select("inventory_id").distinct()
    return (rentals.select("customer_id", "inventory_id").join(copies, "inventory_id", "left_semi")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))


def feature_rentals_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rentals_per_customer(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "rentals"))


FEATURE_RENTALS_PER_CUSTOMER_SQL = """
WITH c AS (SELECT DISTINCT x.inventory_id FROM
           (SELECT unnest(copies) AS x FROM films WHERE list_contains(special_features, 'Behind the Scenes')))
SELECT customer_id, count(*) AS n FROM rentals WHERE inventory_id IN (SELECT inventory_id FROM c)
GROUP BY customer_id
"""


def feature_rentals_view(spark: SparkSession, films: DataFrame, rentals: DataFrame,
                         root: str | None = None) -> StoredView:
    """The per-customer feature rentals as a stored result, refreshed on demand."""
    return StoredView(spark, "feature_rentals_per_customer",
                      lambda: feature_rentals_per_customer(films, rentals), root)


def feature_rentals_view_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored per-customer feature rentals and read them back."""
    view = feature_rentals_view(spark, read_table(spark, data_dir, "films"), read_table(spark, data_dir, "rentals"))
    view.refresh()
    return view.read()


def feature_rentals_by_name(films: DataFrame, rentals: DataFrame, renters: DataFrame,
                            feature: str = FEATURE) -> DataFrame:
    """Name-level count of rentals built from unnested features and outer joins.

    Rows are (feature element, copy, rental, renter) with outer joins, kept when
    the element contains ``feature`` as a substring.  Groups are renters, plus
    one group of rows without a renter; ``n`` counts rows with a rental.  The
    result is the distinct (name, n) pairs, so namesakes with equal counts
    merge, and a matching copy that was never rented still yields a row.
    Films are tested before their arrays are expanded.
    """
    pattern = f"%{feature}%"
    matching = films.where(F.exists("special_features", lambda e: e.like(pattern)))
    elements = (matching.select("film_id", F.explode("special_features").alias("feature"), "copies")
                .where(F.col("feature").like(pattern)))
    per_copy = elements.select("film_id", F.explode_outer("copies").alias("c")).select(
        "film_id", F.col("c.inventory_id").alias("inventory_id"))
    with_rentals = per_copy.join(rentals.select("rental_id", "inventory_id", "customer_id"), "inventory_id", "left")
    people = renters.select(F.col("customer_id").alias("renter_id"), "first_name", "last_name")
    rows = with_rentals.join(people, F.col("customer_id") == F.col("renter_id"), "left")
    counted = rows.groupBy("renter_id").agg(
        F.count("rental_id").alias("n"),
        F.first(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")), ignorenulls=True).alias("name"))
    return counted.select("name", "n").distinct()


def feature_rentals_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rentals_by_name(*[read_table(spark, data_dir, t) for t in ("films", "rentals", "renters")])


FEATURE_RENTALS_BY_NAME_SQL = """
WITH e AS (SELECT unnest(special_features) AS feature, copies FROM films),
m AS (SELECT unnest(CASE WHEN len(copies) = 0 THEN [NULL::STRUCT(inventory_id BIGINT, store_id INTEGER)]
                         ELSE copies END) AS x
      FROM e WHERE feature LIKE '%Behind the Scenes%'),
r AS (SELECT re.rental_id, re.customer_id FROM m LEFT JOIN rentals re ON re.inventory_id = m.x.inventory_id),
p AS (SELECT r.rental_id, rn.customer_id AS renter_id, rn.first_name || ' ' || rn.last_name AS name
      FROM r LEFT JOIN renters rn ON rn.customer_id = r.customer_id)
SELECT DISTINCT max(name) AS name, count(rental_id) AS n FROM p GROUP BY renter_id
"""

# ---------------------------------------------------------------------------
# First sale of each staff member


def first_sale_per_staff(payments: DataFrame, rentals: DataFrame, films: DataFrame,
                         renters: DataFrame) -> DataFrame:
    """Each staff member's earliest payment with its film and customer.

    Only payments whose rental exists, whose copy belongs to a film and whose
    customer is a renter count.  The winner per staff member is found before
    the title and names are looked up, so the lookups touch one row each.
    """
    paid = (payments.select("staff_id", "payment_id", "payment_date", "amount", "rental_id", "customer_id")
            .join(rentals.select("rental_id", "inventory_id"), "rental_id")
            .join(film_copies(films).select("inventory_id", "film_id"), "inventory_id")
            .join(renters.select("customer_id"), "customer_id", "left_semi"))
    first = earliest_per_key(paid, ["staff_id"], [F.col("payment_date"), F.col("payment_id")],
                             ["film_id", "amount", "payment_date", "customer_id"])
    names = renters.select("customer_id", F.col("last_name").alias("customer_last_name"),
                           F.col("first_name").alias("customer_first_name"))
    return (first.join(films.select("film_id", "title"), "film_id").join(names, "customer_id")
            .select("staff_id", "film_id", "title", "amount", "payment_date", "customer_last_name",
                    "customer_first_name"))


def first_sale_per_staff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_sale_per_staff(*[read_table(spark, data_dir, t) for t in ("payments", "rentals", "films",
                                                                           "renters")])


FIRST_SALE_PER_STAFF_SQL = """
WITH copies AS (SELECT film_id, x.inventory_id AS inventory_id FROM (SELECT film_id, unnest(copies) AS x FROM films)),
p AS (
  SELECT p.staff_id, c.film_id, p.amount, p.payment_date, p.payment_id, p.customer_id
  FROM payments p JOIN rentals r ON r.rental_id = p.rental_id JOIN copies c ON c.inventory_id = r.inventory_id
  WHERE p.customer_id IN (SELECT customer_id FROM renters)),
f AS (SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY payment_date, payment_id) AS k FROM p)
SELECT f.staff_id, f.film_id, fi.title, f.amount, f.payment_date, rn.last_name AS customer_last_name,
       rn.first_name AS customer_first_name
FROM f JOIN films fi ON fi.film_id = f.film_id JOIN renters rn ON rn.customer_id = f.customer_id WHERE k = 1
"""

# ---------------------------------------------------------------------------
# Busiest and weakest day of each store


def store_extreme_days(payments: DataFrame, rentals: DataFrame, films: DataFrame) -> DataFrame:
    """Per store: the day with most films rented and the day with the lowest takings.

    The busiest day counts payments of existing rentals of known copies per
    (copy's store, payment day); the weakest day sums all payments per (the
    taking staff member's store, day).  Ties go to the earliest day, and NULL
    takings sort last.
    """
    day = F.to_date("payment_date").alias("day")
    rented = (payments.select("rental_id", day)
              .join(rentals.select("rental_id", "inventory_id"), "rental_id")
              .join(film_copies(films).select("inventory_id", "store_id"), "inventory_id")
              .groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("n_films")))
    busiest = latest_per_key(rented, ["store_id"], [F.col("n_films"), -F.unix_date("day")],
                             ["day", "n_films"]).withColumnRenamed("day", "busiest_day")
    takings = (payments.select("store_id", day, "amount").groupBy("store_id", "day")
               .agg(F.sum("amount").cast("decimal(15,2)").alias("day_total")))
    weakest = earliest_per_key(takings, ["store_id"], [F.col("day_total").isNull(), F.col("day_total"),
                                                       F.col("day")], ["day", "day_total"])
    weakest = weakest.withColumnRenamed("day", "weakest_day")
    return busiest.join(weakest, "store_id").select("store_id", "busiest_day", "n_films", "weakest_day",
                                                    "day_total")


def store_extreme_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_extreme_days(*[read_table(spark, data_dir, t) for t in ("payments", "rentals", "films")])


STORE_EXTREME_DAYS_SQL = """
WITH copies AS (SELECT x.inventory_id AS inventory_id, x.store_id AS store_id
                FROM (SELECT unnest(copies) AS x FROM films)),
b AS (SELECT c.store_id, CAST(p.payment_date AS DATE) AS day, count(*) AS n_films
      FROM payments p JOIN rentals r ON r.rental_id = p.rental_id JOIN copies c ON c.inventory_id = r.inventory_id
      GROUP BY 1, 2),
b1 AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n_films DESC, day) AS k FROM b),
w AS (SELECT store_id, CAST(payment_date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(15,2)) AS day_total
      FROM payments GROUP BY 1, 2),
w1 AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY day_total NULLS LAST, day) AS k FROM w)
SELECT b1.store_id, b1.day AS busiest_day, b1.n_films, w1.day AS weakest_day, w1.day_total
FROM b1 JOIN w1 ON w1.store_id = b1.store_id AND w1.k = 1 WHERE b1.k = 1
"""

# ---------------------------------------------------------------------------
# Country and city lookups with a bridge


def geography_lookups(renters: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Country lookup, city lookup and the (city_id, country_id) bridge from renters' addresses.

    Names are compared exactly.  Ids are dense and generated in name order by
    a distributed numbering.
    """
    places = (renters.select(F.col("address.city").alias("city"), F.col("address.country").alias("country"))
              .where(F.col("city").isNotNull() & F.col("country").isNotNull()).distinct())
    countries = assign_surrogate_keys(places, ["country"], "country_id")
    cities = assign_surrogate_keys(places, ["city"], "city_id")
    bridge = (places.join(cities, "city").join(countries, "country").select("city_id", "country_id"))
    return countries, cities, bridge


def check_lookups(tables: dict[str, DataFrame]) -> None:
    """Fail unless names and ids are unique and every bridge id is in its lookup."""
    countries, cities = tables["country_lookup"], tables["city_lookup"]
    checks = [(f"repeated {c}", duplicate_keys(table, [c])) for table, columns in
              ((countries, ["country", "country_id"]), (cities, ["city", "city_id"])) for c in columns]
    if "city_country_bridge" in tables:
        bridge = tables["city_country_bridge"]
        checks += [
            ("repeated bridge keys", duplicate_keys(bridge, ["city_id", "country_id"])),
            ("bridge city ids missing from the city lookup", orphans(bridge, ["city_id"], cities, ["city_id"])),
            ("bridge country ids missing from the country lookup",
             orphans(bridge, ["country_id"], countries, ["country_id"])),
        ]
    fail_on_checks(checks)


def geography_lookup_bridge(renters: DataFrame, root: str | None = None, store: bool = False) -> DataFrame:
    """Build the geography lookups; return (city_id, city, country_id, country).

    With ``store`` the tables ``country_lookup``, ``city_lookup`` and
    ``city_country_bridge`` are written, checked and then published.  A failed
    check leaves the versions published earlier as they are.
    """
    tables = dict(zip(["country_lookup", "city_lookup", "city_country_bridge"], geography_lookups(renters)))
    if store:
        tables = publish_checked(tables, check_lookups, root)
    return (tables["city_country_bridge"].join(tables["city_lookup"], "city_id").join(tables["country_lookup"], "country_id")
            .select("city_id", "city", "country_id", "country"))


def geography_lookup_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography_lookup_bridge(read_table(spark, data_dir, "renters"), store=True)


def grow_lookup(names: DataFrame, column: str, id_col: str, table: str, root: str | None = None) -> DataFrame:
    """Add the names that a stored lookup lacks; return the lookup.

    Names stored earlier keep their ids, and new ids follow the largest one.
    Names and ids are checked to be unique before the new rows are published.
    """
    stored = read_appended(names.sparkSession, table, StructType([names.schema[column], StructField(id_col, LongType())]), root)
    fresh = assign_surrogate_keys(names, [column], id_col, stored).select(column, F.col(id_col).cast("long").alias(id_col))
    return append_rows(fresh, table, root, [column], lambda rows: fail_on_checks(
        [(f"repeated {c} in {table}", duplicate_keys(rows, [c])) for c in (column, id_col)]))


def geography_lookup_growth(renters: DataFrame, first_until: dt.datetime = dt.datetime(2020, 7, 1),
                            root: str | None = None) -> DataFrame:
    """Fill the stored country and city lookups in two loads and compare their ids.

    The first load takes the renters created before ``first_until``, the second
    all of them; only renters with an address, city and country count.  Returns
    one row per ``kind`` and ``name`` with the ``load`` that added the name, its
    ``first_id`` after the first load and its ``id`` after the second.
    """
    places = (renters.select("create_date", "address.city", "address.country")
              .where(F.col("city").isNotNull() & F.col("country").isNotNull()))
    early = places.where(F.col("create_date") < F.lit(first_until).cast("timestamp_ntz"))
    found = []
    for kind in ("country", "city"):
        first, second = (grow_lookup(load, kind, f"{kind}_id", f"{kind}_ids", root) for load in (early, places))
        ids = second.join(first.select(F.col(kind), F.col(f"{kind}_id").alias("first_id")), kind, "left")
        found.append(ids.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"),
                                F.when(F.col("first_id").isNull(), 2).otherwise(1).alias("load"), "first_id",
                                F.col(f"{kind}_id").alias("id")))
    return found[0].unionByName(found[1])


def geography_lookup_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loads into lookups of their own, which start empty."""
    return geography_lookup_growth(read_table(spark, data_dir, "renters"), root=new_root(spark, "geography"))


# ---------------------------------------------------------------------------
# Film catalog maintenance and its rules

TITLE_MAX_CHARS = 255


def catalog_rules() -> dict:
    """The film catalog's declared checks, each as a violation test."""
    return {
        "release_year_not_positive": F.col("release_year").isNotNull() & (F.col("release_year") <= 0),
        "length_not_positive": F.col("length").isNull() | (F.col("length") <= 0),
        "title_missing": F.col("title").isNull(),
        "title_too_long": F.char_length("title") > TITLE_MAX_CHARS,
    }


def film_rule_violations(films: DataFrame) -> DataFrame:
    """One row per film and broken catalog rule."""
    return rule_violations(films, catalog_rules(), ["film_id"])


def film_rule_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_rule_violations(read_table(spark, data_dir, "films"))


FILM_RULE_VIOLATIONS_SQL = """
SELECT film_id, 'release_year_not_positive' AS rule FROM films WHERE release_year IS NOT NULL AND release_year <= 0
UNION ALL SELECT film_id, 'length_not_positive' FROM films WHERE length IS NULL OR length <= 0
UNION ALL SELECT film_id, 'title_missing' FROM films WHERE title IS NULL
UNION ALL SELECT film_id, 'title_too_long' FROM films WHERE length(title) > 255
"""

CATALOG_COLUMNS = {"film_name": "title", "film_year": "release_year", "film_rental_rate": "rental_rate", "film_duration": "length"}


def film_array_load(records: DataFrame, key: str, root: str | None = None) -> DataFrame:
    """Load films from records that hold one array per column.

    The elements at the same ``position`` of a record's arrays make one film;
    where an array is shorter, the film has a NULL, also for its rate, since the
    default rate is only for loads without rates.  Films that keep the catalog's
    rules (``accepted``) are stored in ``film_catalog``, the others in
    ``film_catalog_rejects``.
    """
    rows = rows_from_arrays(records, {c: c for c in CATALOG_COLUMNS}, [key], "position")
    plain = rows.withColumnsRenamed(CATALOG_COLUMNS)
    broken = F.exists(F.array(*catalog_rules().values()), lambda test: F.coalesce(test, F.lit(False)))
    films = plain.withColumn("accepted", ~broken).withColumnsRenamed({new: old for old, new in CATALOG_COLUMNS.items()})
    publish(films.where("accepted").drop("accepted"), "film_catalog", root)
    publish(films.where("NOT accepted").drop("accepted"), "film_catalog_rejects", root)
    return films


RATE_RISE = Decimal("1.41")
DEFAULT_RATE = Decimal("0.99")


def film_catalog_maintenance(films: DataFrame, withdraw_title: str | None = None, new_title: str = "NEW RELEASE",
                             new_year: int | None = 2025, new_length: int | None = 133,
                             new_rate: Decimal | None = None, strict: bool = False) -> DataFrame:
    """Load the catalog under its rules, raise rates, withdraw a title, add a film.

    Rows breaking a catalog rule are rejected before loading (in strict mode
    any such row fails the job).  Then, in order: every rental rate rises by
    1.41, rows titled ``withdraw_title`` are deleted, and one film is inserted
    with a NULL id, its rate defaulting to 0.99 when omitted.  ``hours`` is the
    length in hours rounded half away from zero to one decimal.
    """
    working = films.select("film_id", "title", "release_year", "rental_rate", "length")
    broken = None
    for test in catalog_rules().values():
        broken = test if broken is None else broken | test
    if strict:
        fail_if_any(working.where(broken), "films break the catalog rules")
    loaded = working.where(~F.coalesce(broken, F.lit(False)))
    raised = update_rows(loaded, {"rental_rate": F.col("rental_rate") + F.lit(RATE_RISE)})
    kept = raised if withdraw_title is None else delete_rows(raised, F.col("title") == F.lit(withdraw_title))
    spark = films.sparkSession
    new_row = {"title": new_title, "release_year": new_year, "length": new_length}
    if new_rate is not None:
        new_row["rental_rate"] = new_rate
    row_df = spark.createDataFrame([tuple(new_row.values())],
                                   ", ".join(f"{k} {_CATALOG_TYPES[k]}" for k in new_row))
    added = insert_rows(kept, row_df, defaults={"rental_rate": F.lit(DEFAULT_RATE)})
    return added.withColumn("hours", ratio_round_half_up(F.col("length"), F.lit(60), 1, 4))


_CATALOG_TYPES = {"title": "string", "release_year": "int", "length": "int", "rental_rate": "decimal(4,2)"}


def film_catalog_maintenance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_catalog_maintenance(read_table(spark, data_dir, "films"))


FILM_CATALOG_MAINTENANCE_SQL = """
SELECT film_id, title, release_year, CAST(rental_rate + 1.41 AS DECIMAL(4,2)) AS rental_rate, length,
       CAST(((2 * length * 10 + 60) // 120) / 10.0 AS DECIMAL(4,1)) AS hours
FROM films
WHERE title IS NOT NULL AND length(title) <= 255 AND (release_year IS NULL OR release_year > 0)
  AND length IS NOT NULL AND length > 0
UNION ALL
SELECT NULL, 'NEW RELEASE', 2025, 0.99, 133, 2.2
"""

# ---------------------------------------------------------------------------
# Renters whose home store holds no copies


def judged_renters(renters: DataFrame, films: DataFrame) -> DataFrame:
    """Renters with ``accepted``: false by ``store_id NOT IN (stores holding copies)``.

    Three-valued logic: a renter is rejected when its store id is known,
    matches no store of the lookup and the lookup holds no NULL, or when the
    lookup is empty.  The lookup's distinct stores and two scalar subqueries
    (its size, whether it holds a NULL) are derived from the fixed-size catalog.
    """
    stores = film_copies(films).select("store_id")
    n_stores = stores.agg(F.count(F.lit(1))).scalar()
    has_null = stores.agg(F.max(F.col("store_id").isNull())).scalar()
    known = stores.where(F.col("store_id").isNotNull()).distinct().select(
        F.col("store_id").alias("_store"), F.lit(True).alias("_hit"))
    rows = renters.join(known, F.col("store_id") == F.col("_store"), "left")
    rejected = (n_stores == 0) | (F.col("store_id").isNotNull() & F.col("_hit").isNull()
                                  & ~F.coalesce(has_null, F.lit(False)))
    return rows.select(*renters.columns, (~rejected).alias("accepted"))


def renter_store_guard(renters: DataFrame, films: DataFrame) -> DataFrame:
    """The verdict on every renter: ``customer_id``, ``store_id`` and ``accepted``."""
    return judged_renters(renters.select("customer_id", "store_id"), films)


def guard_renters(renters: DataFrame, films: DataFrame, root: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Write accepted renters and, apart, rejected ones; strict mode fails on any reject."""
    judged = judged_renters(renters, films)
    if strict:
        fail_if_any(judged.where(~F.col("accepted")), "renters with a store that holds no copies")
    publish(judged.where("accepted").drop("accepted"), "renters_accepted", root)
    publish(judged.where("NOT accepted").drop("accepted"), "renters_rejected", root)
    return judged.select("customer_id", "store_id", "accepted")


def renter_store_guard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and rejected renters apart; return the verdicts."""
    return guard_renters(read_table(spark, data_dir, "renters"), read_table(spark, data_dir, "films"))


RENTER_STORE_GUARD_SQL = """
SELECT customer_id, store_id,
       NOT coalesce(store_id NOT IN (SELECT x.store_id FROM (SELECT unnest(copies) AS x FROM films)), false)
         AS accepted
FROM renters
"""

# ---------------------------------------------------------------------------
# One row per feature element


def film_feature_rows(films: DataFrame) -> DataFrame:
    """One row per element of special_features, with its 1-based position."""
    return films.select("film_id", F.posexplode("special_features").alias("pos", "feature")).select(
        "film_id", (F.col("pos") + 1).cast("int").alias("position"), "feature")


def film_feature_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_feature_rows(read_table(spark, data_dir, "films"))


FILM_FEATURE_ROWS_SQL = """
SELECT film_id, CAST(generate_subscripts(special_features, 1) AS INTEGER) AS position,
       unnest(special_features) AS feature
FROM films WHERE len(special_features) > 0
"""

# ---------------------------------------------------------------------------
# Time between rentals

SECONDS_PER_DAY = 86400


def _days(seconds):
    """Whole seconds as days, two decimals, halves away from zero."""
    return ratio_round_half_up(seconds, F.lit(SECONDS_PER_DAY), 2, 12)


def renter_churn_days(rentals: DataFrame) -> DataFrame:
    """Per renter, the days between consecutive rentals and whether the renter has lapsed.

    Rentals are ordered by (rental_date, rental_id); rows without a renter or
    a date are left out.  Columns: number of rentals, first and last rental,
    the longest gap and the mean gap in days (two decimals, halves away from
    zero), the days from the last rental to the latest rental of the whole
    table, and ``lapsed``: that idle time is longer than the renter's mean
    gap (NULL for renters with a single rental).

    The mean gap telescopes to (last - first) / (rentals - 1), so only the
    longest gap needs neighbouring rows; it comes from the skew-safe ordered
    scan, so a renter holding a large share of the rentals spreads over many
    tasks.  The table's latest rental is a scalar subquery.
    """
    rows = rentals.where(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()).select(
        "customer_id", "rental_id", "rental_date")
    scanned = ordered_scan(rows, ["customer_id"], [F.col("rental_date").asc(), F.col("rental_id").asc()],
                           ScanSpec(lags=[("_prev", "rental_date", None)]))
    gap = seconds_between(F.col("_prev"), F.col("rental_date"))
    per = scanned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"), F.max(gap).alias("_max_gap"))
    as_of = rows.agg(F.max("rental_date")).scalar()
    span = seconds_between(F.col("first_rental"), F.col("last_rental"))
    idle = seconds_between(F.col("last_rental"), as_of)
    n_gaps = F.col("rentals") - 1
    return per.select(
        "customer_id", "rentals", "first_rental", "last_rental",
        _days(F.col("_max_gap")).alias("longest_gap_days"),
        ratio_round_half_up(span, n_gaps * SECONDS_PER_DAY, 2, 12).alias("mean_gap_days"),
        _days(idle).alias("days_since_last"),
        F.when(n_gaps > 0, idle * n_gaps > span).alias("lapsed"))


def renter_churn_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return renter_churn_days(read_table(spark, data_dir, "rentals"))


RENTER_CHURN_DAYS_SQL = """
WITH r AS (SELECT customer_id, rental_id, rental_date FROM rentals
           WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
g AS (SELECT *, date_diff('second', lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id),
                          rental_date) AS gap FROM r),
p AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental,
             max(gap) AS max_gap FROM g GROUP BY customer_id),
q AS (SELECT p.*, date_diff('second', first_rental, last_rental) AS span,
             date_diff('second', last_rental, (SELECT max(rental_date) FROM r)) AS idle FROM p)
SELECT customer_id, rentals, first_rental, last_rental,
       CAST(((2 * max_gap * 100 + 86400) // (2 * 86400)) / 100.0 AS DECIMAL(12,2)) AS longest_gap_days,
       CASE WHEN rentals > 1 THEN CAST(((2 * span * 100 + (rentals - 1) * 86400) // (2 * (rentals - 1) * 86400))
                                       / 100.0 AS DECIMAL(12,2)) END AS mean_gap_days,
       CAST(((2 * idle * 100 + 86400) // (2 * 86400)) / 100.0 AS DECIMAL(12,2)) AS days_since_last,
       CASE WHEN rentals > 1 THEN idle * (rentals - 1) > span END AS lapsed
FROM q
"""


# ---------------------------------------------------------------------------
# Copy utilization


def film_copy_utilization(films: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per film, how much of the rental period its copies spent out on rent.

    The period runs from the first to the last rental date of the table.  A
    rental of a catalog copy is out from its rental date to its return date,
    or to the period end while it is still out, clipped to the period.
    Overlapping rentals of one copy (repeats, returns recorded late) count
    once: each copy's rentals, ordered by start, are merged into busy spans,
    a new span starting when a rental begins after every earlier one ended.
    Columns: copies in the catalog, rentals, busy days over all copies (two
    decimals) and ``utilization``, busy time over copies x period (four
    decimals, halves away from zero; NULL for an empty period).

    The running "latest end so far" per copy comes from the skew-safe ordered
    scan, so a copy rented very often still spreads over tasks; spans and
    films are plain aggregates, and the period bounds are scalar subqueries.
    """
    copies = film_copies(films).select("inventory_id", "film_id").distinct()
    dated = rentals.where(F.col("rental_date").isNotNull())
    start_of, end_of = dated.agg(F.min("rental_date")).scalar(), dated.agg(F.max("rental_date")).scalar()
    out = (dated.join(copies, "inventory_id")
           .select("film_id", "inventory_id", "rental_id", F.col("rental_date").alias("_start"),
                   F.least(F.coalesce(F.col("return_date"), end_of), end_of).alias("_end")))
    out = out.withColumn("_end", F.greatest(F.col("_end"), F.col("_start")))
    order = [F.col("_start").asc(), F.col("rental_id").asc()]
    scanned = ordered_scan(out, ["inventory_id"], order, ScanSpec(max_before=[("_ended", "_end")]))
    flagged = scanned.withColumn(
        "_new", F.when(F.col("_ended").isNull() | (F.col("_start") > F.col("_ended")), 1).otherwise(0))
    numbered = ordered_scan(flagged, ["inventory_id"], order, ScanSpec(running_sums=[("_span", "_new")]))
    spans = numbered.groupBy("film_id", "inventory_id", "_span").agg(
        F.min("_start").alias("_s"), F.max("_end").alias("_e"), F.count(F.lit(1)).alias("_n"))
    busy = spans.groupBy("film_id").agg(F.sum(seconds_between(F.col("_s"), F.col("_e"))).alias("_busy"),
                                        F.sum("_n").alias("rentals"))
    n_copies = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    period = seconds_between(start_of, end_of)
    rows = n_copies.join(busy, "film_id", "left").select(
        "film_id", "copies", F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
        F.coalesce(F.col("_busy"), F.lit(0)).alias("_busy"))
    return rows.select(
        "film_id", "copies", "rentals", _days(F.col("_busy")).alias("busy_days"),
        ratio_round_half_up(F.col("_busy"), F.col("copies") * period, 4, 12).alias("utilization"))


def film_copy_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_copy_utilization(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "rentals"))


FILM_COPY_UTILIZATION_SQL = """
WITH c AS (SELECT DISTINCT x.inventory_id, film_id FROM (SELECT film_id, unnest(copies) AS x FROM films)),
p AS (SELECT min(rental_date) AS ps, max(rental_date) AS pe FROM rentals WHERE rental_date IS NOT NULL),
r AS (
  SELECT c.film_id, r.inventory_id, r.rental_id, r.rental_date AS s,
         greatest(least(coalesce(r.return_date, p.pe), p.pe), r.rental_date) AS e
  FROM rentals r JOIN c ON c.inventory_id = r.inventory_id, p WHERE r.rental_date IS NOT NULL),
f AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY inventory_id ORDER BY s, rental_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR s > max(e) OVER (PARTITION BY inventory_id ORDER BY s, rental_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 1 ELSE 0 END AS n
  FROM r),
g AS (SELECT *, sum(n) OVER (PARTITION BY inventory_id ORDER BY s, rental_id ROWS UNBOUNDED PRECEDING) AS span FROM f),
sp AS (SELECT film_id, inventory_id, span, date_diff('second', min(s), max(e)) AS secs, count(*) AS k
       FROM g GROUP BY ALL),
b AS (SELECT film_id, sum(secs) AS busy, sum(k) AS rentals FROM sp GROUP BY film_id),
nc AS (SELECT film_id, count(*) AS copies FROM c GROUP BY film_id),
t AS (SELECT nc.film_id, nc.copies, coalesce(b.rentals, 0) AS rentals, coalesce(b.busy, 0) AS busy,
             date_diff('second', p.ps, p.pe) AS period
      FROM nc LEFT JOIN b USING (film_id), p)
SELECT film_id, copies, rentals,
       CAST(((2 * busy * 100 + 86400) // (2 * 86400)) / 100.0 AS DECIMAL(12,2)) AS busy_days,
       CASE WHEN copies * period > 0 THEN CAST(((2 * busy * 10000 + copies * period) // (2 * copies * period))
            / 10000.0 AS DECIMAL(12,4)) END AS utilization
FROM t
"""


# ---------------------------------------------------------------------------
# Films that sell together

TOP_PARTNERS = 10
#: A customer's films are paired in blocks of about so many films.
PAIR_BLOCK = 64


def films_rented_together(films: DataFrame, rentals: DataFrame) -> DataFrame:
    """For each film, the ten other films that share the most customers with it.

    Every customer counts once per film.  Pairs are made per customer and block of
    their films, so the pairs of a customer who rented the whole catalog spread
    over many tasks, and are counted before they are shuffled.  Ties go to the
    smaller film id.  Columns: ``film_id``, ``other_film_id``, ``n_customers``,
    ``position``.
    """
    copies = film_copies(films).select("inventory_id", "film_id").distinct()
    rented = rentals.select("customer_id", "inventory_id").distinct().join(copies, "inventory_id").select("customer_id", "film_id").distinct()
    blocks = rented.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / PAIR_BLOCK).cast("int").alias("blocks")).where("customer_id IS NOT NULL")
    rented = rented.join(blocks, "customer_id")
    first = rented.select("customer_id", "film_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = rented.select("customer_id", F.col("film_id").alias("other_film_id"),
                          F.pmod(F.xxhash64("film_id"), F.col("blocks")).cast("int").alias("block"))
    shared = (first.join(other, ["customer_id", "block"]).where("film_id < other_film_id")
              .groupBy("film_id", "other_film_id").agg(F.count(F.lit(1)).alias("n_customers")))
    both = shared.unionByName(shared.select(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"), "n_customers"))
    best = Window.partitionBy("film_id").orderBy(F.desc("n_customers"), "other_film_id")
    return both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= TOP_PARTNERS)


def films_rented_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return films_rented_together(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "rentals"))


FILMS_RENTED_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT film_id, unnest(copies).inventory_id AS inventory_id FROM films),
r AS (SELECT DISTINCT customer_id, film_id FROM rentals JOIN c USING (inventory_id)),
p AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS n_customers
      FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2)
SELECT film_id, other_film_id, n_customers,
       CAST(row_number() OVER (PARTITION BY film_id ORDER BY n_customers DESC, other_film_id) AS INTEGER) AS position
FROM p QUALIFY position <= 10
"""


def feature_pair_demand(films: DataFrame, rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """For every two features that a film offers together, the films, rentals and takings they have.

    Rentals and payments are summed per copy first.  A copy counts once within a
    pair, and repeated or NULL features change nothing.  Columns: ``feature_1``,
    ``feature_2``, ``n_films``, ``n_rentals``, ``takings``.
    """
    features = F.array_sort(F.array_distinct(F.array_compact("special_features")))
    one = films.select("film_id", "copies", features.alias("features")).select("*", F.explode("features").alias("feature_1"))
    pairs = one.select("film_id", "copies", "feature_1", F.explode("features").alias("feature_2")).where("feature_1 < feature_2")
    key = ["feature_1", "feature_2"]
    counted = pairs.groupBy(*key).agg(F.count_distinct("film_id").alias("n_films"))
    copies = pairs.select(*key, F.explode("copies.inventory_id").alias("inventory_id")).distinct()
    paid = payments.where("rental_id IS NOT NULL").groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    per_copy = (rentals.select("rental_id", "inventory_id").join(paid, "rental_id", "left")
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid")))
    demand = copies.join(per_copy, "inventory_id").groupBy(*key).agg(F.sum("n").alias("n_rentals"), F.sum("paid").alias("takings"))
    return counted.join(demand, key, "left").select(
        *key, "n_films", F.coalesce("n_rentals", F.lit(0)).alias("n_rentals"),
        F.coalesce("takings", F.lit(0)).cast("decimal(15,2)").alias("takings"))


def feature_pair_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_pair_demand(*[read_table(spark, data_dir, t) for t in ("films", "rentals", "payments")])


FEATURE_PAIR_DEMAND_SQL = """
WITH f AS (SELECT DISTINCT film_id, unnest(special_features) AS feature FROM films),
p AS (SELECT a.film_id, a.feature AS feature_1, b.feature AS feature_2
      FROM f a JOIN f b ON a.film_id = b.film_id AND a.feature < b.feature),
c AS (SELECT DISTINCT film_id, unnest(copies).inventory_id AS inventory_id FROM films),
r AS (SELECT DISTINCT feature_1, feature_2, rental_id FROM p JOIN c USING (film_id) JOIN rentals USING (inventory_id)),
s AS (SELECT feature_1, feature_2, count(*) AS n_rentals FROM r GROUP BY 1, 2),
t AS (SELECT feature_1, feature_2, sum(amount) AS takings FROM r JOIN payments USING (rental_id) GROUP BY 1, 2)
SELECT feature_1, feature_2, n_films, coalesce(n_rentals, 0) AS n_rentals,
       CAST(coalesce(takings, 0) AS DECIMAL(15,2)) AS takings
FROM (SELECT feature_1, feature_2, count(DISTINCT film_id) AS n_films FROM p GROUP BY 1, 2)
LEFT JOIN s USING (feature_1, feature_2) LEFT JOIN t USING (feature_1, feature_2)
"""
