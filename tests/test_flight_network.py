"""Flight network jobs against searches that follow every traveller and passenger one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from table_checks import assert_same_rows, data_dir, odd_dir
from martforge.plans import flight_network as N
from martforge.sources import read_table

FOLDERS = [data_dir("0.001"), data_dir(), odd_dir()]
DAY = dt.datetime(2025, 6, 1)
FLIGHTS = ("flight_id long, departure_airport string, arrival_airport string, scheduled_departure timestamp_ntz, "
           "scheduled_arrival timestamp_ntz, status string, aircraft_code string")


def arrivals_one_by_one(flights, city, start_at=N.START_AT, change=N.MIN_CHANGE) -> list[tuple]:
    """Go through the timetable once for every city of departure."""
    legs = sorted((f.scheduled_departure, f.scheduled_arrival, city[f.departure_airport], city[f.arrival_airport])
                  for f in flights if f.status != "Cancelled" and f.scheduled_arrival > f.scheduled_departure
                  and f.departure_airport in city and f.arrival_airport in city)
    found = []
    for start in set(city.values()):
        arrival = {}
        for leaves, lands, a, b in legs:
            ready = start_at if a == start else arrival[a] + change if a in arrival else None
            if ready and leaves >= max(ready, start_at) and b != start and lands < arrival.get(b, dt.datetime.max):
                arrival[b] = lands
        found += [(start, b, t) for b, t in arrival.items()]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_earliest_arrivals(spark, folder):
    city = {a.airport_code: a.city for a in read_table(spark, folder, "airports").collect()}
    flights = read_table(spark, folder, "flights").collect()
    assert_same_rows(N.earliest_arrivals_job(spark, folder), arrivals_one_by_one(flights, city))


def test_earliest_arrivals_on_made_up_timetables(spark):
    """Sparse and dense days, overnight flights, short changes, two airports in one city, and no flights at all."""
    draw = random.Random(4)
    city = {f"A{n}": f"city {n // 2 if n < 2 else n}" for n in range(7)}
    rows = []
    for n in range(150):
        leaves = DAY + dt.timedelta(minutes=30 * draw.randint(-20, 48 * 12))
        rows.append((n, f"A{draw.randint(0, 7)}", f"A{draw.randint(0, 6)}", leaves,
                     leaves + dt.timedelta(minutes=draw.choice([-5, 0, 30, 90, 700])), draw.choice(["On Time"] * 4 + ["Cancelled"]), "X"))
    flights = spark.createDataFrame(rows, FLIGHTS)
    airports = spark.createDataFrame(list(city.items()), "airport_code string, city string")
    for change in (dt.timedelta(0), dt.timedelta(hours=2)):
        assert_same_rows(N.earliest_arrivals(flights, airports, DAY, change),
                         arrivals_one_by_one(flights.collect(), city, DAY, change))
    assert N.earliest_arrivals(flights.limit(0), airports).collect() == []


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()])
def test_route_aircraft_choice(spark, duck, duck_odd, folder):
    expected = (duck if folder == data_dir() else duck_odd).execute(N.ROUTE_AIRCRAFT_CHOICE_SQL).fetchall()
    assert_same_rows(N.route_aircraft_choice_job(spark, folder), expected)


def moves_one_by_one(flights, segments: set[tuple], seats: dict[str, int]) -> list[tuple]:
    """Serve every passenger in turn and look through all flights of the route."""
    on_board = defaultdict(set)
    for ticket, flight in segments:
        on_board[flight].add(ticket)
    routes = defaultdict(list)
    for f in flights:
        if f.status != "Cancelled":
            routes[f.departure_airport, f.arrival_airport].append(f)
    for options in routes.values():
        options.sort(key=lambda f: (f.scheduled_departure, f.flight_id))
    free = {f.flight_id: seats.get(f.aircraft_code, 0) - len(on_board[f.flight_id]) for f in flights}
    found = []
    for c in sorted((f for f in flights if f.status == "Cancelled"), key=lambda f: (f.scheduled_departure, f.flight_id)):
        for ticket in sorted(on_board[c.flight_id]):
            new = next((f for f in routes[c.departure_airport, c.arrival_airport]
                        if f.scheduled_departure > c.scheduled_departure and free[f.flight_id] > 0), None)
            if new:
                free[new.flight_id] -= 1
            found.append((ticket, c.flight_id, new and new.flight_id,
                          new and int((new.scheduled_departure - c.scheduled_departure).total_seconds() // 60)))
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_rebooking(spark, folder):
    flights = read_table(spark, folder, "flights").collect()
    segments = {(r.ticket_no, r.flight_id) for r in read_table(spark, folder, "ticket_flights").collect()}
    seats = {a.aircraft_code: len(a.seats) for a in read_table(spark, folder, "aircrafts").collect()}
    assert_same_rows(N.cancelled_flight_rebooking_job(spark, folder), moves_one_by_one(flights, segments, seats))


def test_rebooking_when_seats_are_short(spark):
    """Made-up routes on which many flights are cancelled, some are overbooked and some leave at the same time."""
    draw = random.Random(9)
    flights = [(n, "A", draw.choice("BC"), DAY + dt.timedelta(minutes=45 * draw.randint(0, 40)), DAY,
                draw.choice(["On Time", "Cancelled"]), draw.choice(["big", "small", "unknown"])) for n in range(60)]
    segments = [(f"T{draw.randint(0, 400)}", draw.randint(0, 59)) for _ in range(500)]
    seats = {"big": 20, "small": 6}
    rows = spark.createDataFrame(flights, FLIGHTS)
    aircrafts = spark.createDataFrame([(c, [str(s) for s in range(n)]) for c, n in seats.items()],
                                      "aircraft_code string, seats array<string>")
    tickets = spark.createDataFrame(segments + segments[:50], "ticket_no string, flight_id long")
    expected = moves_one_by_one(rows.collect(), set(segments), seats)
    assert {r[2] is None for r in expected} == {True, False}
    assert_same_rows(N.cancelled_flight_rebooking(rows, tickets, aircrafts), expected)
    assert N.cancelled_flight_rebooking(rows, tickets.limit(0), aircrafts).collect() == []
