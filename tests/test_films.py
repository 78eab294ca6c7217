"""Film and rental analyses against independent SQL, brute force and small edge cases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.functions import initcap_words
from martforge.operators.quality import RuleViolation
from martforge.plans import films as M
from martforge.sources import read_table
from martforge.sources.stored import publish_checked, read_stored

CASES = [
    ("feature_rentals_per_customer", M.feature_rentals_per_customer_job, M.FEATURE_RENTALS_PER_CUSTOMER_SQL),
    ("feature_rentals_view_refresh", M.feature_rentals_view_refresh_job, M.FEATURE_RENTALS_PER_CUSTOMER_SQL),
    ("feature_rentals_by_name", M.feature_rentals_by_name_job, M.FEATURE_RENTALS_BY_NAME_SQL),
    ("first_sale_per_staff", M.first_sale_per_staff_job, M.FIRST_SALE_PER_STAFF_SQL),
    ("store_extreme_days", M.store_extreme_days_job, M.STORE_EXTREME_DAYS_SQL),
    ("film_rule_violations", M.film_rule_violations_job, M.FILM_RULE_VIOLATIONS_SQL),
    ("film_catalog_maintenance", M.film_catalog_maintenance_job, M.FILM_CATALOG_MAINTENANCE_SQL),
    ("renter_store_guard", M.renter_store_guard_job, M.RENTER_STORE_GUARD_SQL),
    ("film_feature_rows", M.film_feature_rows_job, M.FILM_FEATURE_ROWS_SQL),
    ("renter_churn_days", M.renter_churn_days_job, M.RENTER_CHURN_DAYS_SQL),
    ("film_copy_utilization", M.film_copy_utilization_job, M.FILM_COPY_UTILIZATION_SQL),
    ("films_rented_together", M.films_rented_together_job, M.FILMS_RENTED_TOGETHER_SQL),
    ("feature_pair_demand", M.feature_pair_demand_job, M.FEATURE_PAIR_DEMAND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir()), duck_odd.execute(sql).fetchall())


def _title_case(text):
    if text is None:
        return None
    return "".join(run[:1].upper() + run[1:].lower() for run in re.findall(r"[^\W_]+|[\W_]+", text))


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_films_with_feature_brute_force(spark, folder):
    films = read_table(spark, folder, "films")
    expected = {}
    for r in films.select("film_id", "title", "special_features").collect():
        if r.special_features is not None and "Behind the Scenes" in r.special_features:
            expected[r.film_id] = (_title_case(r.title), r.special_features)
    for method in ("contains", "overlap", "position"):
        got = {r.film_id: (r.title, r.special_features) for r in M.films_with_feature(films, method=method).collect()}
        assert got == expected, method


def test_title_case_treats_every_non_alphanumeric_as_a_break(spark):
    df = spark.createDataFrame([("RED-DAWN 2",), ("o'NEIL",), ("ÉCOLE  de  PARIS",), (None,), ("",)], "t string")
    got = [r.c for r in df.select(initcap_words(F.col("t")).alias("c")).collect()]
    assert got == ["Red-Dawn 2", "O'Neil", "École  De  Paris", None, ""]


def test_view_stays_stale_until_refreshed(spark, scratch_dir):
    films = read_table(spark, data_dir(), "films")
    rentals = read_table(spark, data_dir(), "rentals")
    view = M.feature_rentals_view(spark, films, rentals, root=scratch_dir)
    view.refresh()
    before = sorted(view.read().collect())
    view.define = lambda: M.feature_rentals_per_customer(films, rentals.limit(10))
    assert sorted(view.read().collect()) == before
    view.refresh()
    assert sorted(view.read().collect()) == sorted(M.feature_rentals_per_customer(films, rentals.limit(10))
                                                   .collect())


def test_catalog_maintenance_example(spark):
    rows = [(1, "A", 2006, Decimal("2.99"), 142), (2, "B", 2006, Decimal("0.99"), 189),
            (3, "C", 2006, Decimal("1.99"), 116), (4, "D", 2006, Decimal("2.99"), 142),
            (5, "E", 2006, Decimal("3.99"), 195), (6, None, 2006, Decimal("1.00"), 100),
            (7, "G", 0, Decimal("1.00"), 100), (8, "H", None, None, 0)]
    films = spark.createDataFrame(rows, "film_id long, title string, release_year int, rental_rate decimal(4,2), "
                                        "length int")
    got = M.film_catalog_maintenance(films, withdraw_title="C", new_rate=Decimal("4.50")).collect()
    by_title = {r.title: (r.rental_rate, r.hours) for r in got}
    assert by_title == {"A": (Decimal("4.40"), Decimal("2.4")), "B": (Decimal("2.40"), Decimal("3.2")),
                        "D": (Decimal("4.40"), Decimal("2.4")), "E": (Decimal("5.40"), Decimal("3.3")),
                        "NEW RELEASE": (Decimal("4.50"), Decimal("2.2"))}
    default_rate = M.film_catalog_maintenance(films).where("film_id IS NULL").collect()[0]
    assert default_rate.rental_rate == Decimal("0.99")
    with pytest.raises(RuleViolation):
        M.film_catalog_maintenance(films, strict=True)


def test_store_guard_null_logic(spark):
    renters = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "customer_id long, store_id int")
    schema = "film_id long, copies array<struct<inventory_id:long,store_id:int>>"
    plain = spark.createDataFrame([(1, [(10, 1), (11, 2)])], schema)
    with_null = spark.createDataFrame([(1, [(10, 1), (11, None)])], schema)
    empty = spark.createDataFrame([(1, [])], schema)

    def verdict(films):
        return {r.customer_id: r.accepted for r in M.renter_store_guard(renters, films).collect()}

    assert verdict(plain) == {1: True, 2: False, 3: True}
    assert verdict(with_null) == {1: True, 2: True, 3: True}
    assert verdict(empty) == {1: False, 2: False, 3: False}


def test_geography_ids_are_consistent(spark, scratch_dir):
    renters = read_table(spark, odd_dir(), "renters")
    got = M.geography_lookup_bridge(renters, root=scratch_dir, store=True).collect()
    expected = {(r.city, r.country) for r in renters.select("address.city", "address.country").collect()
                if r.city is not None and r.country is not None}
    assert {(r.city, r.country) for r in got} == expected and len(got) == len(expected)
    city_ids, country_ids = {}, {}
    for r in got:
        assert r.city_id is not None and r.country_id is not None
        assert city_ids.setdefault(r.city, r.city_id) == r.city_id
        assert country_ids.setdefault(r.country, r.country_id) == r.country_id
    assert len(set(city_ids.values())) == len(city_ids) and len(set(country_ids.values())) == len(country_ids)


def test_film_copy_utilization_merges_overlapping_rentals(spark):
    # Made-up catalog: film 1 has copies 10 and 11, film 2 has copy 20 that is never rented.
    films = spark.createDataFrame(
        [(1, [(10, 1), (11, 1)]), (2, [(20, 1)])],
        "film_id long, copies array<struct<inventory_id:long, store_id:int>>")

    def d(n):
        return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)

    rentals = spark.createDataFrame(
        [(1, d(0), 10, d(4)), (2, d(2), 10, d(6)), (3, d(3), 10, d(5)),  # one span: days 0-6
         (4, d(8), 10, None),  # open until the period end, day 10
         (5, d(1), 11, d(2)), (6, d(10), 99, d(11))],  # copy 99 is not in the catalog
        "rental_id long, rental_date timestamp_ntz, inventory_id long, return_date timestamp_ntz")
    got = {r.film_id: r for r in M.film_copy_utilization(films, rentals).collect()}
    # Film 1: copy 10 busy 6 + 2 days, copy 11 busy 1 day, over 2 copies x 10 days.
    assert (got[1].copies, got[1].rentals, got[1].busy_days, got[1].utilization) == (2, 5, Decimal("9.00"),
                                                                                      Decimal("0.4500"))
    assert (got[2].copies, got[2].rentals, got[2].busy_days, got[2].utilization) == (1, 0, Decimal("0.00"),
                                                                                      Decimal("0.0000"))


def test_renters_are_stored_by_verdict(spark, scratch_dir):
    renters = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 9, "c"), (3, None, "d"), (None, 9, "e")],
                                    "customer_id int, store_id int, name string")
    films = read_table(spark, data_dir(), "films")
    verdicts = M.guard_renters(renters, films, root=scratch_dir)
    assert verdicts.count() == 5
    names = lambda table: {r.name for r in read_stored(spark, table, scratch_dir).collect()}
    rejected = {r.store_id for r in verdicts.where("not accepted").collect()}
    assert names("renters_rejected") == {r.name for r in renters.collect() if r.store_id in rejected}
    assert names("renters_accepted") | names("renters_rejected") == set("abcde")
    assert read_stored(spark, "renters_accepted", scratch_dir).count() + len(names("renters_rejected")) == 5


def test_customer_of_the_whole_catalog_is_paired_in_blocks(spark):
    """Made-up rentals: one customer rented 200 films, another two of them twice."""
    films = spark.createDataFrame([(n, [(n * 10, 1)]) for n in range(200)], "film_id long, copies array<struct<inventory_id: long, store_id: int>>")
    rentals = spark.createDataFrame([(1, n * 10) for n in range(200)] + [(2, 50), (2, 70)] * 2 + [(3, 999), (None, 50)],
                                    "customer_id long, inventory_id long")
    rows = M.films_rented_together(films, rentals).collect()
    assert len(rows) == 2000
    partners = {f: [(r.other_film_id, r.n_customers) for r in sorted(rows, key=lambda r: r.position) if r.film_id == f] for f in (5, 9)}
    assert partners == {5: [(7, 2), *((n, 1) for n in (0, 1, 2, 3, 4, 6, 8, 9, 10))], 9: [(n, 1) for n in (0, 1, 2, 3, 4, 5, 6, 7, 8, 10)]}


def test_films_from_ragged_arrays(spark, scratch_dir):
    """Made-up records: the arrays differ in length, one is NULL and one record has none."""
    records = spark.createDataFrame(
        [("G", ["A", "B", None], [2000, None], [Decimal("1.50")], [90, 80, 70, 60]), ("PG", ["C"], None, None, [0]), ("R", None, [], [], None)],
        "rating string, film_name array<string>, film_year array<int>, film_rental_rate array<decimal(4,2)>, film_duration array<int>")
    rows = [("G", 1, "A", 2000, Decimal("1.50"), 90, True), ("G", 2, "B", None, None, 80, True), ("G", 3, None, None, None, 70, False),
            ("G", 4, None, None, None, 60, False), ("PG", 1, "C", None, None, 0, False)]
    assert_same_rows(M.film_array_load(records, "rating", scratch_dir), rows)
    stored = {name: read_stored(spark, name, scratch_dir).count() for name in ("film_catalog", "film_catalog_rejects")}
    assert stored == {"film_catalog": 2, "film_catalog_rejects": 3}


def test_lookup_ids_stay_when_places_are_added(spark, scratch_dir):
    renters = read_table(spark, data_dir(), "renters")
    first = M.geography_lookup_growth(renters, dt.datetime(2022, 1, 1), scratch_dir).collect()
    names = {(kind, r[kind]) for r in renters.select("address.*").collect() if r.city is not None and r.country is not None
             for kind in ("city", "country")}
    assert {(r.kind, r.name) for r in first} == names and len(first) == len(names)
    for kind in ("city", "country"):
        ids = [r for r in first if r.kind == kind]
        assert len({r.id for r in ids}) == len(ids)
        early = [r.first_id for r in ids if r.load == 1]
        assert all(r.id == r.first_id for r in ids if r.load == 1) and early
        assert all(r.first_id is None and r.id > max(early) for r in ids if r.load == 2)
    again = M.geography_lookup_growth(renters, dt.datetime(2022, 1, 1), scratch_dir).collect()
    assert {(r.kind, r.name, r.id) for r in again} == {(r.kind, r.name, r.id) for r in first}


def test_failed_check_publishes_nothing(spark, scratch_dir):
    renters = spark.createDataFrame([(("Rome", "Italy"),)], "address struct<city: string, country: string>")
    M.geography_lookup_bridge(renters, scratch_dir, store=True)
    twice = spark.createDataFrame([("Oslo", 1), ("Oslo", 2)], "city string, city_id long")
    with pytest.raises(RuleViolation):
        publish_checked({"country_lookup": spark.createDataFrame([("Norway", 1)], "country string, country_id long"), "city_lookup": twice},
                        M.check_lookups, scratch_dir)
    assert [r.city for r in read_stored(spark, "city_lookup", scratch_dir).collect()] == ["Rome"]
    assert [r.country for r in read_stored(spark, "country_lookup", scratch_dir).collect()] == ["Italy"]
