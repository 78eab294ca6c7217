"""Airline analyses against independent SQL in DuckDB, and edge cases on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.plans import airline as A

CASES = [
    ("multi_airport_cities", A.multi_airport_cities_job, A.MULTI_AIRPORT_CITIES_SQL),
    ("longest_range_airports", A.longest_range_airports_job, A.LONGEST_RANGE_AIRPORTS_SQL),
    ("top_delays", A.top_delays_job, A.TOP_DELAYS_SQL),
    ("top_delays_with_ties", A.top_delays_with_ties_job, A.TOP_DELAYS_WITH_TIES_SQL),
    ("tickets_without_boarding", A.tickets_without_boarding_job, A.TICKETS_WITHOUT_BOARDING_SQL),
    ("seat_load", A.seat_load_job, A.SEAT_LOAD_SQL),
    ("seat_load_boarded", A.seat_load_boarded_job, A.SEAT_LOAD_BOARDED_SQL),
    ("flight_share", A.flight_share_job, A.FLIGHT_SHARE_SQL),
    ("fare_inversion", A.fare_inversion_job, A.FARE_INVERSION_SQL),
    ("city_routes", A.city_routes_job, A.CITY_ROUTES_SQL),
    ("unconnected_cities", A.unconnected_cities_job, A.UNCONNECTED_CITIES_SQL),
    ("unconnected_cities_undirected", A.unconnected_cities_undirected_job, A.UNCONNECTED_CITIES_UNDIRECTED_SQL),
    ("route_distance_check", A.route_distance_check_job, A.ROUTE_DISTANCE_CHECK_SQL),
    ("ticket_flight_key_check", A.ticket_flight_key_check_job, A.TICKET_FLIGHT_KEY_CHECK_SQL),
    ("route_delay_profile", A.route_delay_profile_job, A.ROUTE_DELAY_PROFILE_SQL),
    ("route_fare_classes", A.route_fare_classes_job, A.ROUTE_FARE_CLASSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir()), duck.execute(sql).fetchall())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir()), duck_odd.execute(sql).fetchall())


def test_seat_load_boarded_is_seat_load_with_passengers(spark):
    full = A.seat_load_job(spark, data_dir()).where("taken > 0")
    boarded = A.seat_load_boarded_job(spark, data_dir())
    assert full.exceptAll(boarded).count() == 0 and boarded.exceptAll(full).count() == 0


def test_undirected_is_subset(spark):
    directed = A.unconnected_cities_job(spark, data_dir())
    undirected = A.unconnected_cities_undirected_job(spark, data_dir())
    assert undirected.exceptAll(directed).count() == 0


def test_free_percent_truncates_and_handles_zero_seats(spark):
    seats = [("A1", [("1A", "Economy"), ("1B", "Economy"), ("1C", "Economy")]), ("Z0", [])]
    aircrafts = spark.createDataFrame(seats, "aircraft_code string, seats array<struct<seat_no:string,"
                                             "fare_conditions:string>>")
    t0 = dt.datetime(2025, 3, 1, 10, 0)
    flights = spark.createDataFrame(
        [(1, "A1", "AAA", t0), (2, "A1", "AAA", t0), (3, "Z0", "AAA", t0 + dt.timedelta(hours=1)),
         (4, "XX", "BBB", t0)],
        "flight_id long, aircraft_code string, departure_airport string, actual_departure timestamp_ntz")
    boarding = (1, "1A")
    tickets = spark.createDataFrame(
        [("T1", 1, boarding), ("T1", 1, boarding), ("T2", 2, boarding), ("T3", 2, None)],
        "ticket_no string, flight_id long, boarding struct<boarding_no:int,seat_no:string>")
    rows = {r.flight_id: r for r in A.seat_load(flights, tickets, aircrafts).collect()}
    assert (rows[1].taken, rows[1].free, rows[1].free_pct) == (1, 2, 66)
    assert rows[1].running == rows[2].running == 2  # simultaneous departures share the value
    assert rows[3].total_seats == 0 and rows[3].free_pct is None and rows[3].running == 2
    assert rows[4].total_seats is None and rows[4].free_pct is None and rows[4].taken == 0


def test_flight_share_rounds_half_up_exactly(spark):
    aircrafts = spark.createDataFrame([("A", "m1"), ("B", "m2"), ("C", "unused")], "aircraft_code string, model string")
    # 1 of 8 flights is 12.5 percent; 1 of 16 is 6.25 percent; 3 of 16 is 18.75 percent
    flights = spark.createDataFrame([("A",)] * 1 + [("B",)] * 3 + [("X",)] * 12, "aircraft_code string")
    got = {r.aircraft_code: r.pct for r in A.flight_share(aircrafts, flights).collect()}
    assert got == {"A": Decimal("6.25"), "B": Decimal("18.75")}
    flights = spark.createDataFrame([("A",)] * 1 + [("X",)] * 199, "aircraft_code string")
    assert A.flight_share(aircrafts, flights).collect()[0].pct == Decimal("0.50")


def test_top_delays_with_ties_keeps_every_tie(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(i, f"F{i}", t, t + dt.timedelta(seconds=100 if i < 15 else i)) for i in range(20)]
    flights = spark.createDataFrame(rows, "flight_id long, flight_no string, scheduled_departure timestamp_ntz, "
                                          "actual_departure timestamp_ntz")
    got = A.top_delays_with_ties(flights).collect()
    # fifteen flights share the largest delay, so all of them tie with the tenth
    assert len(got) == 15 and {r.position for r in got} == {1}
    plain = A.top_delays(flights).collect()
    assert [r.flight_id for r in plain] == list(range(10))


def test_route_distance_keeps_null_distance_and_clamps(spark):
    airports = spark.createDataFrame(
        [("AAA", "Alpha", 10.0, 20.0), ("BBB", "Beta", None, 20.0), ("CCC", "Gamma", 10.0, 20.0)],
        "airport_code string, airport_name string, latitude double, longitude double")
    aircrafts = spark.createDataFrame([("A1", 1000)], "aircraft_code string, range_km int")
    flights = spark.createDataFrame([("A1", "AAA", "BBB"), ("A1", "AAA", "CCC"), ("A1", "AAA", "CCC")],
                                    "aircraft_code string, departure_airport string, arrival_airport string")
    got = sorted(A.route_distance_check(flights, airports, aircrafts).collect(), key=lambda r: r.airport_arr)
    assert len(got) == 2
    assert got[0].distance_km is None and got[0].verdict == A.VERDICT_ODD
    assert 0.0 <= got[1].distance_km < 1e-3 and got[1].verdict == A.VERDICT_OK


def fewest_links(links: set[tuple]) -> list[tuple]:
    """Breadth-first search from every city."""
    found = []
    for start in {a for a, _ in links}:
        seen, front, n = {start}, {start}, 0
        while front:
            front, n = {b for a, b in links if a in front} - seen, n + 1
            seen |= front
            found += [(start, city, n) for city in front]
    return found


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_city_connections(spark, folder):
    links = {tuple(r) for r in A.city_routes_job(spark, folder).collect() if r.dep_city != r.arr_city}
    assert_same_rows(A.city_connections_job(spark, folder), fewest_links(links))


def test_city_connections_in_a_long_ring_and_without_flights(spark):
    """Made-up cities: twelve in a one-way ring, one that is only left, one with a flight to itself."""
    flights = [(f"A{n}", f"A{(n + 1) % 12}") for n in range(12)] + [("B", "A0"), ("C", "C"), ("A0", "A1")]
    airports = spark.createDataFrame([(c, f"city {c}") for c in {a for f in flights for a in f}], "airport_code string, city string")
    rows = spark.createDataFrame(flights, "departure_airport string, arrival_airport string")
    links = {(f"city {a}", f"city {b}") for a, b in flights if a != b}
    assert_same_rows(A.city_connections(rows, airports), fewest_links(links))
    assert A.city_connections(rows.limit(0), airports).count() == 0
