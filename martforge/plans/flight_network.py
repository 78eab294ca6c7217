"""Journeys and capacity over the flight network: earliest arrivals, aircraft per route, rebooking.

Inputs are the airline tables. ``airports`` and ``aircrafts`` describe places and
aircraft types, ``flights`` and ``ticket_flights`` grow with the business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import div_trunc, great_circle_km, seconds_between
from martforge.operators.ordered import ScanSpec, checkpoint, number_rows, ordered_scan
from martforge.sources import read_table
from martforge.sources.tables import read_tables

ROUTE = ["departure_airport", "arrival_airport"]
START_AT = dt.datetime(2025, 6, 1)
MIN_CHANGE = dt.timedelta(minutes=60)

# ---------------------------------------------------------------------------
# Earliest arrivals


def flight_options(flights: DataFrame, airports: DataFrame, start_at: dt.datetime) -> DataFrame:
    """What a traveller who is in a city on some day can take from there.

    That is each flight of the day, and for every next city the earliest arrival
    by a flight of any later day, whose ``departs`` is NULL as it can always be
    caught. A traveller thus meets one day's flights and never the whole timetable.
    """
    cities = airports.select("airport_code", "city")
    legs = (flights.where((F.col("status") != "Cancelled") & (F.col("scheduled_arrival") > F.col("scheduled_departure"))
                          & (F.col("scheduled_departure") >= F.lit(start_at).cast("timestamp_ntz")))
            .join(cities.toDF("departure_airport", "at_city"), "departure_airport")
            .join(cities.toDF("arrival_airport", "to_city"), "arrival_airport").where("at_city <> to_city")
            .groupBy("at_city", "to_city", F.col("scheduled_departure").alias("departs"))
            .agg(F.min("scheduled_arrival").alias("arrival")).withColumn("day", F.to_date("departs")))
    legs = checkpoint(legs)
    latest_first = Window.partitionBy("at_city", "to_city").orderBy(F.desc("day"))  # one row a day
    later = (legs.groupBy("at_city", "to_city", "day").agg(F.min("arrival").alias("arrival"))
             .select("at_city", "to_city", "day", F.min("arrival").over(latest_first).alias("arrival"),
                     F.coalesce(F.lead("day").over(latest_first), F.lit(start_at.date())).alias("since"))
             .where("since < day")
             .select("at_city", "to_city", F.lit(None).cast("timestamp_ntz").alias("departs"), "arrival",
                     F.explode(F.sequence("since", F.date_sub("day", 1))).alias("day")))
    return legs.unionByName(later)


def earliest_arrivals(flights: DataFrame, airports: DataFrame, start_at: dt.datetime = START_AT,
                      min_change: dt.timedelta = MIN_CHANGE) -> DataFrame:
    """When a traveller who sets off from each city at ``start_at`` can be in every other city.

    Scheduled times count; cancelled flights and those that arrive no later than
    they leave are left out. Changing planes takes at least ``min_change``, from any
    airport of the city. Each pass continues only the journeys that the pass before
    made earlier; the search ends when there are none. There is at most one row per
    pair of cities. Columns: ``from_city``, ``to_city``, ``arrival``.
    """
    options = checkpoint(flight_options(flights, airports, start_at))
    newest = options.select(F.col("at_city").alias("from_city"), "at_city",
                            F.lit(start_at).cast("timestamp_ntz").alias("ready")).distinct()
    found = flights.sparkSession.createDataFrame([], "from_city string, to_city string, arrival timestamp_ntz, pass int")
    number = 0
    while not newest.isEmpty():
        number += 1
        reached = (newest.withColumn("day", F.to_date("ready")).join(options, ["at_city", "day"])
                   .where("(departs IS NULL OR departs >= ready) AND from_city <> to_city")
                   .select("from_city", "to_city", "arrival", F.lit(number).alias("pass")))
        found = checkpoint(found.unionByName(reached).groupBy("from_city", "to_city")
                           .agg(F.min(F.struct("arrival", "pass")).alias("first")).select("from_city", "to_city", "first.*"))
        newest = found.where(F.col("pass") == number).select(
            "from_city", F.col("to_city").alias("at_city"), (F.col("arrival") + F.lit(min_change)).alias("ready"))
    return found.drop("pass")


def earliest_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_arrivals(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


# ---------------------------------------------------------------------------
# Aircraft type per route


def route_aircraft_choice(flights: DataFrame, ticket_flights: DataFrame, aircrafts: DataFrame,
                          airports: DataFrame) -> DataFrame:
    """For each flown route, the smallest aircraft type that covers its distance and its fullest flight.

    ``n_oversized`` counts the departed flights by a type with more seats than
    that, ``n_out_of_range`` those by a type that cannot fly the distance. Flights
    are first reduced to one row per route and type, so routes meet aircraft
    types, never flights.
    """
    boarded = (ticket_flights.where(F.col("boarding").isNotNull()).select("flight_id", "ticket_no").distinct()
               .groupBy("flight_id").agg(F.count(F.lit(1)).alias("taken")))
    flown = checkpoint(flights.where(F.col("actual_departure").isNotNull()).join(boarded, "flight_id", "left")
                       .groupBy(*ROUTE, "aircraft_code")
                       .agg(F.count(F.lit(1)).alias("n"), F.max(F.coalesce("taken", F.lit(0))).alias("most")))
    places = airports.select("airport_code", "latitude", "longitude")
    routes = (flown.groupBy(*ROUTE).agg(F.sum("n").alias("n_flights"), F.max("most").alias("most_taken"))
              .join(places.toDF("departure_airport", "lat1", "lon1"), "departure_airport")
              .join(places.toDF("arrival_airport", "lat2", "lon2"), "arrival_airport")
              .select(*ROUTE, great_circle_km(*map(F.col, ("lat1", "lon1", "lat2", "lon2"))).alias("distance_km"),
                      "n_flights", "most_taken"))
    types = aircrafts.select("aircraft_code", "range_km", F.size("seats").alias("seats"))
    suits = (F.col("range_km") > F.col("distance_km")) & (F.col("seats") >= F.col("most_taken"))
    chosen = (routes.join(types, suits, "left").groupBy(*routes.columns)
              .agg(F.min(F.when(F.col("aircraft_code").isNotNull(), F.struct("seats", "range_km", "aircraft_code"))).alias("best")))
    used = flown.select(*ROUTE, "aircraft_code", "n").join(types, "aircraft_code", "left")
    flights_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (chosen.join(used, ROUTE).groupBy(*routes.columns, F.col("best.aircraft_code").alias("best_aircraft"))
            .agg(flights_if(F.col("seats") > F.col("best.seats")).alias("n_oversized"),
                 flights_if(F.col("range_km") <= F.col("distance_km")).alias("n_out_of_range"))
            .select(*ROUTE, "distance_km", "n_flights", "most_taken", "best_aircraft", "n_oversized", "n_out_of_range"))


def route_aircraft_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_aircraft_choice(*read_tables(spark, data_dir, "flights", "ticket_flights", "aircrafts", "airports"))


ROUTE_AIRCRAFT_CHOICE_SQL = """
WITH taken AS (
  SELECT flight_id, count(DISTINCT ticket_no) AS taken FROM ticket_flights WHERE boarding IS NOT NULL GROUP BY flight_id),
flown AS (
  SELECT f.*, coalesce(t.taken, 0) AS taken, d.latitude AS lat1, d.longitude AS lon1, a.latitude AS lat2, a.longitude AS lon2
  FROM flights f LEFT JOIN taken t ON t.flight_id = f.flight_id
  JOIN airports d ON d.airport_code = f.departure_airport JOIN airports a ON a.airport_code = f.arrival_airport
  WHERE f.actual_departure IS NOT NULL),
routes AS (
  SELECT departure_airport, arrival_airport, count(*) AS n_flights, max(taken) AS most_taken,
         any_value(sin(radians(lat1)) * sin(radians(lat2))
                   + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1) - radians(lon2))) AS c
  FROM flown GROUP BY ALL),
measured AS (
  SELECT * EXCLUDE c, 6371 * acos(CASE WHEN c > 1 THEN 1 WHEN c < -1 THEN -1 ELSE c END) AS distance_km FROM routes),
best AS (
  SELECT m.*, (SELECT a.aircraft_code FROM aircrafts a WHERE a.range_km > m.distance_km AND len(a.seats) >= m.most_taken
               ORDER BY len(a.seats), a.range_km, a.aircraft_code LIMIT 1) AS best_aircraft
  FROM measured m)
SELECT b.departure_airport, b.arrival_airport, b.distance_km, b.n_flights, b.most_taken, b.best_aircraft,
       count(*) FILTER (WHERE len(own.seats) > len(chosen.seats)) AS n_oversized,
       count(*) FILTER (WHERE own.range_km <= b.distance_km) AS n_out_of_range
FROM best b JOIN flown f ON f.departure_airport = b.departure_airport AND f.arrival_airport = b.arrival_airport
LEFT JOIN aircrafts own ON own.aircraft_code = f.aircraft_code
LEFT JOIN aircrafts chosen ON chosen.aircraft_code = b.best_aircraft
GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# Rebooking


def cancelled_flight_rebooking(flights: DataFrame, ticket_flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Move the passengers of cancelled flights to the next flights of their route with free seats.

    Passengers are served by departure of the cancelled flight, flight and ticket.
    Count the free seats of a route in order of departure. A passenger takes the
    seat after the previous passenger's, or the first seat that leaves later than
    the cancelled flight, whichever comes later. The u-th passenger's seat is then
    ``u + max(first(v) - v)`` over all passengers ``v`` up to ``u``: a running maximum
    instead of serving one passenger after the other. It is the same for all
    passengers of one flight, so it runs over flights. Columns: ``ticket_no``,
    ``flight_id``, ``new_flight_id`` and ``wait_minutes``, both NULL if no seat is left.
    """
    segments = ticket_flights.select("ticket_no", "flight_id").distinct()
    held = segments.groupBy("flight_id").agg(F.count(F.lit(1)).alias("tickets"))
    seats = aircrafts.select("aircraft_code", F.size("seats").cast("long").alias("seats"))
    tickets, none = F.coalesce("tickets", F.lit(0)), F.lit(0).cast("long")
    counted = (flights.join(held, "flight_id", "left").join(seats, "aircraft_code", "left")
               .withColumn("cancelled", F.col("status") == "Cancelled")
               .select("flight_id", *ROUTE, "scheduled_departure", "cancelled",
                       F.when(F.col("cancelled"), tickets).otherwise(none).alias("waiting"),
                       F.when(F.col("cancelled"), none).otherwise(F.greatest(F.coalesce("seats", none) - tickets, none)).alias("free"))
               .where("waiting > 0 OR free > 0"))
    in_time = [F.col("scheduled_departure").asc(), F.col("cancelled").asc(), F.col("flight_id").asc()]
    summed = ordered_scan(counted, ROUTE, in_time, ScanSpec(running_sums=[("free_so_far", "free"), ("waiting_so_far", "waiting")]))
    summed = (summed.withColumn("waiting_before", F.col("waiting_so_far") - F.col("waiting"))
              .withColumn("lead", F.when(F.col("cancelled"), F.col("free_so_far") - F.col("waiting_before"))))
    queue = checkpoint(ordered_scan(summed, ROUTE, in_time, ScanSpec(max_before=[("lead_before", "lead")])))

    stranded = queue.where("cancelled").select(
        *ROUTE, "flight_id", F.col("scheduled_departure").alias("was_due"),
        (F.col("waiting_before") + F.greatest("lead", "lead_before")).alias("first_seat"))
    numbered = number_rows(segments.join(stranded.select("flight_id"), "flight_id", "left_semi"),
                           ["flight_id"], [F.col("ticket_no").asc()], "n")
    passengers = numbered.join(stranded, "flight_id").select(
        *ROUTE, "ticket_no", "flight_id", "was_due", (F.col("first_seat") + F.col("n") - 1).alias("seat"))
    blocks = queue.where("NOT cancelled").select(
        *ROUTE, (F.col("free_so_far") - F.col("free")).alias("seat"),
        F.struct("flight_id", "scheduled_departure", F.col("free_so_far").alias("end")).alias("block"))
    seated = ordered_scan(blocks.unionByName(passengers, allowMissingColumns=True), ROUTE,
                          [F.col("seat").asc(), F.col("ticket_no").asc_nulls_first()], ScanSpec(last_before=[("taken", "block")]))
    found = F.col("seat") < F.col("taken.end")
    wait = div_trunc(seconds_between(F.col("was_due"), F.col("taken.scheduled_departure")), F.lit(60))
    return seated.where(F.col("ticket_no").isNotNull()).select(
        "ticket_no", "flight_id", F.when(found, F.col("taken.flight_id")).alias("new_flight_id"),
        F.when(found, wait).alias("wait_minutes"))


def cancelled_flight_rebooking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancelled_flight_rebooking(*read_tables(spark, data_dir, "flights", "ticket_flights", "aircrafts"))
