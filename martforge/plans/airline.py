"""Airline analyses: hubs, delays, seat load, fares, missing routes, distances.

Inputs are the airline tables: ``airports`` and ``aircrafts`` are dimensions
of fixed size, ``flights`` and ``ticket_flights`` grow with the business.  Each
analysis is a function of DataFrames; ``*_job(spark, data_dir)`` reads the
tables of a data set folder and runs it.

Scale notes:

* Dimension lookups are plain joins; Spark broadcasts them when their measured
  size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles them
  otherwise.  Explicit broadcasts are used only for results proven to be a
  handful of rows (a top-1 or top-10).
* Fact tables are reduced before they are joined: fares and passes are
  aggregated per flight, routes are de-duplicated before the airport lookups.
* ``*_SQL`` constants state the same results in plain SQL over tables named
  as the inputs; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import div_trunc, great_circle_km, ratio_round_half_up, seconds_between
from martforge.operators.ordered import ScanSpec, checkpoint, ordered_scan
from martforge.sources import read_table

# ---------------------------------------------------------------------------
# Cities with several airports


def multi_airport_cities(airports: DataFrame) -> DataFrame:
    """Cities (exactly as written) with more than one airport, and the count."""
    return (airports.groupBy("city").agg(F.count("airport_code").alias("n"))
            .where(F.col("n") > 1))


def multi_airport_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_airport_cities(read_table(spark, data_dir, "airports"))


MULTI_AIRPORT_CITIES_SQL = """
SELECT city, count(airport_code) AS n FROM airports GROUP BY city HAVING count(airport_code) > 1
"""

# ---------------------------------------------------------------------------
# Departure airports of the longest-range aircraft


def longest_range_airports(aircrafts: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct departure airports of flights by the single longest-range type.

    Ties on range go to the smallest aircraft code, so exactly one type is
    chosen.  The chosen type is one row and is broadcast to the flights scan.
    """
    top = (aircrafts.select("aircraft_code", "range_km")
           .orderBy(F.desc_nulls_last("range_km"), F.asc("aircraft_code")).limit(1)
           .select("aircraft_code"))
    return (flights.join(F.broadcast(top), "aircraft_code", "left_semi")
            .select("departure_airport").distinct())


def longest_range_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_range_airports(read_table(spark, data_dir, "aircrafts"), read_table(spark, data_dir, "flights"))


LONGEST_RANGE_AIRPORTS_SQL = """
WITH top AS (
  SELECT aircraft_code FROM aircrafts ORDER BY range_km DESC NULLS LAST, aircraft_code LIMIT 1)
SELECT DISTINCT departure_airport FROM flights WHERE aircraft_code IN (SELECT aircraft_code FROM top)
"""

# ---------------------------------------------------------------------------
# Largest departure delays


def _departed_delays(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("actual_departure").isNotNull())
            .select("flight_id", "flight_no",
                    seconds_between(F.col("scheduled_departure"), F.col("actual_departure")).alias("delay_seconds")))


def top_delays(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k departed flights with the largest delay, ties to the smaller id.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps its
    own k best rows); numbering the k survivors needs no shuffle of the table.
    """
    best = _departed_delays(flights).orderBy(F.desc("delay_seconds"), F.asc("flight_id")).limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("delay_seconds"), F.asc("flight_id")))
    return best.select("flight_id", "flight_no", "delay_seconds", pos.cast("int").alias("position"))


def top_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_delays(read_table(spark, data_dir, "flights"))


_DELAYS_CTE = """
WITH d AS (
  SELECT flight_id, flight_no,
         CAST(trunc((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 1000000.0) AS BIGINT)
           AS delay_seconds
  FROM flights WHERE actual_departure IS NOT NULL)
"""

TOP_DELAYS_SQL = _DELAYS_CTE + """
SELECT flight_id, flight_no, delay_seconds,
       CAST(row_number() OVER (ORDER BY delay_seconds DESC, flight_id) AS INTEGER) AS position
FROM d ORDER BY delay_seconds DESC, flight_id LIMIT 10
"""


def top_delays_with_ties(flights: DataFrame, k: int = 10) -> DataFrame:
    """Departed flights whose delay is among the k largest, ties with the k-th kept.

    The cut-off is the smallest delay of the plain top-k.  At most k distinct
    delays reach it, so positions are ranked over that tiny set of values
    (broadcast) instead of over the qualifying flights, however many tie.
    """
    delays = _departed_delays(flights)
    cutoff = delays.orderBy(F.desc("delay_seconds"), F.asc("flight_id")).limit(k).agg(
        F.min("delay_seconds")).scalar()
    kept = delays.where(F.col("delay_seconds") >= cutoff)
    per_value = kept.groupBy("delay_seconds").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_value.select(
        "delay_seconds",
        (F.coalesce(F.sum("n").over(Window.orderBy(F.desc("delay_seconds"))
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias("position"))
    return kept.join(F.broadcast(ranked), "delay_seconds").select("flight_id", "flight_no", "delay_seconds",
                                                                  "position")


def top_delays_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_delays_with_ties(read_table(spark, data_dir, "flights"))


TOP_DELAYS_WITH_TIES_SQL = _DELAYS_CTE + """
, cut AS (SELECT min(delay_seconds) AS c FROM
          (SELECT delay_seconds FROM d ORDER BY delay_seconds DESC, flight_id LIMIT 10))
SELECT flight_id, flight_no, delay_seconds,
       CAST(1 + (SELECT count(*) FROM d d2 WHERE d2.delay_seconds > d.delay_seconds) AS INTEGER) AS position
FROM d WHERE delay_seconds >= (SELECT c FROM cut)
"""

# ---------------------------------------------------------------------------
# Tickets that never boarded


def tickets_without_boarding(ticket_flights: DataFrame) -> DataFrame:
    """Count tickets with no boarding pass on any segment, and their bookings.

    One aggregate per ticket decides whether it ever boarded; the bookings of
    the unboarded tickets are then counted with a semi-join.  Both counts are
    exact and repeats change nothing.
    """
    per_ticket = (ticket_flights.groupBy("ticket_no")
                  .agg(F.max(F.col("boarding").isNotNull()).alias("boarded"))
                  .where(~F.col("boarded")).select("ticket_no"))
    n_tickets = per_ticket.agg(F.count(F.lit(1)).alias("n_tickets"))
    n_bookings = (ticket_flights.select("ticket_no", "book_ref").join(per_ticket, "ticket_no", "left_semi")
                  .agg(F.count_distinct("book_ref").alias("n_bookings")))
    return n_tickets.select("n_tickets", n_bookings.scalar().alias("n_bookings"))


def tickets_without_boarding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets_without_boarding(read_table(spark, data_dir, "ticket_flights"))


TICKETS_WITHOUT_BOARDING_SQL = """
WITH t AS (SELECT ticket_no FROM ticket_flights GROUP BY ticket_no HAVING count(boarding) = 0)
SELECT (SELECT count(*) FROM t) AS n_tickets,
       (SELECT count(DISTINCT book_ref) FROM ticket_flights WHERE ticket_no IN (SELECT ticket_no FROM t))
         AS n_bookings
"""

# ---------------------------------------------------------------------------
# Seat load


def _seat_load(flights: DataFrame, ticket_flights: DataFrame, aircrafts: DataFrame, keep_empty: bool) -> DataFrame:
    departed = flights.where(F.col("actual_departure").isNotNull()).select(
        "flight_id", "aircraft_code", "departure_airport", "actual_departure")
    taken = (ticket_flights.where(F.col("boarding").isNotNull()).select("flight_id", "ticket_no").distinct()
             .groupBy("flight_id").agg(F.count(F.lit(1)).alias("taken")))
    seats = aircrafts.select("aircraft_code", F.size("seats").cast("long").alias("total_seats"))
    if keep_empty:
        rows = departed.join(taken, "flight_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    else:
        rows = departed.join(taken, "flight_id", "inner")
    rows = rows.join(seats, "aircraft_code", "left")
    free = F.col("total_seats") - F.col("taken")
    # Running passengers per airport and day.  Simultaneous departures share
    # one value, so the sum runs over departure times: passengers are totalled
    # per (airport, day, time) and the skew-safe ordered scan sums the times in
    # order, so a hub's busiest day is not one task.  Each time joins back to
    # its flights.
    rows = rows.withColumn("_day", F.to_date("actual_departure"))
    times = rows.groupBy("departure_airport", "_day", "actual_departure").agg(F.sum("taken").alias("_at_time"))
    running = ordered_scan(times, ["departure_airport", "_day"], [F.col("actual_departure").asc()],
                           ScanSpec(running_sums=[("running", "_at_time")]))
    running = running.select(F.col("departure_airport").alias("_airport"), F.col("_day").alias("_r_day"),
                             F.col("actual_departure").alias("_time"), "running")
    joined = rows.join(running, F.col("departure_airport").eqNullSafe(F.col("_airport"))
                       & (F.col("_day") == F.col("_r_day")) & (F.col("actual_departure") == F.col("_time")))
    return joined.select(
        "flight_id", "aircraft_code", "total_seats", "taken",
        free.alias("free"),
        div_trunc(free * 100, F.col("total_seats")).alias("free_pct"),
        "departure_airport", "actual_departure", "running",
    )


def seat_load(flights: DataFrame, ticket_flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Seats, boarded passengers and free seats per departed flight.

    Flights without passengers are kept with ``taken = 0``.  ``running`` is the
    departure airport's passengers so far that day.  Passes are counted per
    flight before the join, so the join cannot fan out.
    """
    return _seat_load(flights, ticket_flights, aircrafts, keep_empty=True)


def seat_load_boarded(flights: DataFrame, ticket_flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """As :func:`seat_load`, for departed flights with at least one passenger."""
    return _seat_load(flights, ticket_flights, aircrafts, keep_empty=False)


def seat_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seat_load(*[read_table(spark, data_dir, t) for t in ("flights", "ticket_flights", "aircrafts")])


def seat_load_boarded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seat_load_boarded(*[read_table(spark, data_dir, t) for t in ("flights", "ticket_flights", "aircrafts")])


_SEAT_LOAD_TEMPLATE = """
WITH taken AS (
  SELECT flight_id, count(*) AS taken FROM
    (SELECT DISTINCT flight_id, ticket_no FROM ticket_flights WHERE boarding IS NOT NULL) GROUP BY flight_id),
rows AS (
  SELECT f.flight_id, f.aircraft_code, CAST(len(a.seats) AS BIGINT) AS total_seats,
         CAST(coalesce(t.taken, 0) AS BIGINT) AS taken, f.departure_airport, f.actual_departure
  FROM flights f {join} taken t ON t.flight_id = f.flight_id
  LEFT JOIN aircrafts a ON a.aircraft_code = f.aircraft_code
  WHERE f.actual_departure IS NOT NULL)
SELECT flight_id, aircraft_code, total_seats, taken, total_seats - taken AS free,
       CASE WHEN total_seats <> 0 THEN CAST(trunc((total_seats - taken) * 100 / total_seats) AS BIGINT) END
         AS free_pct,
       departure_airport, actual_departure,
       CAST(sum(taken) OVER (PARTITION BY departure_airport, CAST(actual_departure AS DATE)
                             ORDER BY actual_departure) AS BIGINT) AS running
FROM rows
"""
SEAT_LOAD_SQL = _SEAT_LOAD_TEMPLATE.format(join="LEFT JOIN")
SEAT_LOAD_BOARDED_SQL = _SEAT_LOAD_TEMPLATE.format(join="JOIN")

# ---------------------------------------------------------------------------
# Share of flights per aircraft type


def flight_share(aircrafts: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights per aircraft type and their share of all flights, exactly rounded.

    The total counts every flight, including those of unknown types; it is a
    scalar subquery, computed once.  The share is formed in integer arithmetic and
    rounded half away from zero to two decimals.
    """
    total = flights.agg(F.count(F.lit(1))).scalar()
    per_type = flights.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("n"))
    return (per_type.join(aircrafts.select("aircraft_code", "model"), "aircraft_code")
            .select("aircraft_code", "model", "n", ratio_round_half_up(F.col("n") * 100, total, 2, 5).alias("pct")))


def flight_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_share(read_table(spark, data_dir, "aircrafts"), read_table(spark, data_dir, "flights"))


FLIGHT_SHARE_SQL = """
WITH t AS (SELECT count(*) AS total FROM flights),
n AS (SELECT aircraft_code, count(*) AS n FROM flights GROUP BY aircraft_code)
SELECT a.aircraft_code, a.model, n.n,
       CAST(((2 * n.n * 10000 + t.total) // (2 * t.total)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM n JOIN aircrafts a ON a.aircraft_code = n.aircraft_code, t
"""

# ---------------------------------------------------------------------------
# Business fares below economy fares


def fare_inversion(ticket_flights: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose cheapest business fare is below their dearest economy fare.

    One pass over the fares computes both extremes per flight with
    conditional aggregates, partially aggregated before the shuffle.
    """
    fares = (ticket_flights.groupBy("flight_id").agg(
        F.min(F.when(F.col("fare_conditions") == "Business", F.col("amount"))).alias("min_business"),
        F.max(F.when(F.col("fare_conditions") == "Economy", F.col("amount"))).alias("max_economy"))
        .where(F.col("max_economy") > F.col("min_business")))
    arrivals = flights.select("flight_id", "arrival_airport")
    cities = airports.select(F.col("airport_code").alias("arrival_airport"), "city")
    return (fares.join(arrivals, "flight_id").join(cities, "arrival_airport")
            .select("flight_id", "city", "min_business", "max_economy"))


def fare_inversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_inversion(*[read_table(spark, data_dir, t) for t in ("ticket_flights", "flights", "airports")])


FARE_INVERSION_SQL = """
WITH f AS (
  SELECT flight_id,
         min(CASE WHEN fare_conditions = 'Business' THEN amount END) AS min_business,
         max(CASE WHEN fare_conditions = 'Economy' THEN amount END) AS max_economy
  FROM ticket_flights GROUP BY flight_id)
SELECT f.flight_id, a.city, f.min_business, f.max_economy
FROM f JOIN flights fl ON fl.flight_id = f.flight_id JOIN airports a ON a.airport_code = fl.arrival_airport
WHERE f.max_economy > f.min_business
"""

# ---------------------------------------------------------------------------
# City routes and unconnected cities


def city_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct directed (departure city, arrival city) pairs over all flights.

    Airport pairs are de-duplicated first, so the airport lookups run over
    routes rather than over flights.
    """
    pairs = flights.select("departure_airport", "arrival_airport").distinct()
    dep = airports.select(F.col("airport_code").alias("departure_airport"), F.col("city").alias("dep_city"))
    arr = airports.select(F.col("airport_code").alias("arrival_airport"), F.col("city").alias("arr_city"))
    return pairs.join(dep, "departure_airport").join(arr, "arrival_airport").select("dep_city", "arr_city").distinct()


def city_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_routes(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))


CITY_ROUTES_SQL = """
SELECT DISTINCT d.city AS dep_city, a.city AS arr_city
FROM flights f JOIN airports d ON d.airport_code = f.departure_airport
JOIN airports a ON a.airport_code = f.arrival_airport
"""


def _city_pairs(airports: DataFrame) -> DataFrame:
    # Cities come from the airport dimension, whose size is fixed; the result
    # is by definition a set of city pairs, so the pairing is of distinct
    # cities only and never touches the flights.
    cities = airports.select("city").distinct()
    c1 = cities.select(F.col("city").alias("city_1"))
    c2 = cities.select(F.col("city").alias("city_2"))
    return c1.join(c2, F.col("city_1") > F.col("city_2"))


def unconnected_cities(airports: DataFrame, flights: DataFrame, method: str = "anti_join") -> DataFrame:
    """City pairs (city_1 > city_2) with no flight from city_1 to city_2.

    ``method`` picks one of two equivalent forms: ``anti_join`` removes the
    routes with a left anti-join, ``except`` with ``EXCEPT DISTINCT``
    (``subtract``).  Both compare the cities as text in binary order.
    """
    routes = city_routes(flights, airports).select(F.col("dep_city").alias("city_1"),
                                                   F.col("arr_city").alias("city_2"))
    if method == "except":
        return _city_pairs(airports).subtract(routes)
    if method != "anti_join":
        raise ValueError(f"unknown method {method!r}")
    return _city_pairs(airports).join(routes, ["city_1", "city_2"], "left_anti")


def unconnected_cities_undirected(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """City pairs (city_1 > city_2) with no flight between them in either direction."""
    r = city_routes(flights, airports)
    routes = r.select(F.greatest("dep_city", "arr_city").alias("city_1"),
                      F.least("dep_city", "arr_city").alias("city_2")).distinct()
    return _city_pairs(airports).join(routes, ["city_1", "city_2"], "left_anti")


def unconnected_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unconnected_cities(read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "flights"))


def unconnected_cities_undirected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unconnected_cities_undirected(read_table(spark, data_dir, "airports"),
                                         read_table(spark, data_dir, "flights"))


UNCONNECTED_CITIES_SQL = """
SELECT c1.city AS city_1, c2.city AS city_2
FROM (SELECT DISTINCT city FROM airports) c1, (SELECT DISTINCT city FROM airports) c2
WHERE c1.city > c2.city
EXCEPT
SELECT d.city, a.city FROM flights f
JOIN airports d ON d.airport_code = f.departure_airport JOIN airports a ON a.airport_code = f.arrival_airport
"""

UNCONNECTED_CITIES_UNDIRECTED_SQL = """
SELECT c1.city AS city_1, c2.city AS city_2
FROM (SELECT DISTINCT city FROM airports) c1, (SELECT DISTINCT city FROM airports) c2
WHERE c1.city > c2.city
EXCEPT
SELECT d.city, a.city FROM flights f
JOIN airports d ON d.airport_code = f.departure_airport JOIN airports a ON a.airport_code = f.arrival_airport
EXCEPT
SELECT a.city, d.city FROM flights f
JOIN airports d ON d.airport_code = f.departure_airport JOIN airports a ON a.airport_code = f.arrival_airport
"""

# ---------------------------------------------------------------------------
# Route length against aircraft range

# Verdict labels of the route check, as the analysts read them: "all is fine"
# when the range exceeds the distance, "now this is odd!" otherwise.
VERDICT_OK = "Все в порядке"
VERDICT_ODD = "А это уже странно!"


def route_distance_check(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Great-circle length of every flown route per aircraft type against its range."""
    routes = flights.select("aircraft_code", "departure_airport", "arrival_airport").distinct()
    dep = airports.select(F.col("airport_code").alias("departure_airport"),
                          F.col("airport_name").alias("airport_dep"),
                          F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    arr = airports.select(F.col("airport_code").alias("arrival_airport"),
                          F.col("airport_name").alias("airport_arr"),
                          F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    rows = (routes.join(dep, "departure_airport").join(arr, "arrival_airport")
            .join(aircrafts.select("aircraft_code", "range_km"), "aircraft_code"))
    distance = great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (rows.select("aircraft_code", "airport_dep", "airport_arr", distance.alias("distance_km"), "range_km")
            .withColumn("verdict", F.when(F.col("range_km") > F.col("distance_km"), F.lit(VERDICT_OK))
                        .otherwise(F.lit(VERDICT_ODD)))
            .distinct())


def route_distance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_distance_check(*[read_table(spark, data_dir, t) for t in ("flights", "airports", "aircrafts")])


ROUTE_DISTANCE_CHECK_SQL = """
WITH r AS (
  SELECT f.aircraft_code, d.airport_name AS airport_dep, a.airport_name AS airport_arr, ac.range_km,
         sin(radians(d.latitude)) * sin(radians(a.latitude))
         + cos(radians(d.latitude)) * cos(radians(a.latitude)) * cos(radians(d.longitude) - radians(a.longitude))
           AS c
  FROM flights f JOIN airports d ON d.airport_code = f.departure_airport
  JOIN airports a ON a.airport_code = f.arrival_airport JOIN aircrafts ac ON ac.aircraft_code = f.aircraft_code),
k AS (SELECT *, 6371 * acos(CASE WHEN c > 1 THEN 1 WHEN c < -1 THEN -1 ELSE c END) AS distance_km FROM r)
SELECT DISTINCT aircraft_code, airport_dep, airport_arr, distance_km, range_km,
       CASE WHEN range_km > distance_km THEN 'Все в порядке' ELSE 'А это уже странно!' END AS verdict
FROM k
"""

# ---------------------------------------------------------------------------
# Composite key check of ticket segments


def ticket_flight_key_check(ticket_flights: DataFrame) -> DataFrame:
    """Key values (ticket_no, flight_id) on several rows or with a NULL part.

    Exact repeats are folded by a first aggregate over whole rows, which also
    counts them; the second aggregate per key then yields both the row count
    and the number of distinct rows.  Both aggregates combine map-side.
    """
    whole = ticket_flights.groupBy(*ticket_flights.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = whole.groupBy("ticket_no", "flight_id").agg(F.sum("_c").alias("n_rows"),
                                                          F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where((F.col("n_rows") > 1) | F.col("ticket_no").isNull() | F.col("flight_id").isNull())


def ticket_flight_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_flight_key_check(read_table(spark, data_dir, "ticket_flights"))


TICKET_FLIGHT_KEY_CHECK_SQL = """
WITH w AS (
  SELECT ticket_no, flight_id, count(*) AS c FROM ticket_flights
  GROUP BY ticket_no, book_ref, book_date, passenger_name, flight_id, fare_conditions, amount, boarding)
SELECT ticket_no, flight_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM w GROUP BY ticket_no, flight_id
HAVING sum(c) > 1 OR ticket_no IS NULL OR flight_id IS NULL
"""

# ---------------------------------------------------------------------------
# Delay profile per route and departure hour

# Delay thresholds of the profile, in minutes.
DELAY_THRESHOLDS_MIN = (15, 60, 180)


def route_delay_profile(flights: DataFrame) -> DataFrame:
    """Per route and scheduled departure hour, how often departed flights leave late.

    A route is the (departure airport, arrival airport) pair; the hour is the
    hour of the scheduled departure (0-23).  For each group: the number of
    departed flights and, for each threshold t in 15, 60 and 180 minutes, the
    number and share (four decimals, halves away from zero) of flights whose
    departure delay exceeds t minutes.  Shows where heavy-tailed delays
    concentrate.  One aggregate, combined in every task before the shuffle,
    so hub routes cost one partial row per task.
    """
    delay = seconds_between(F.col("scheduled_departure"), F.col("actual_departure"))
    departed = flights.where(F.col("actual_departure").isNotNull()).select(
        "departure_airport", "arrival_airport", F.hour("scheduled_departure").alias("dep_hour"),
        delay.alias("_delay"))
    counts = [F.count(F.lit(1)).alias("flights")]
    for t in DELAY_THRESHOLDS_MIN:
        counts.append(F.count(F.when(F.col("_delay") > t * 60, F.lit(1))).alias(f"over_{t}"))
    grouped = departed.groupBy("departure_airport", "arrival_airport", "dep_hour").agg(*counts)
    shares = [ratio_round_half_up(F.col(f"over_{t}"), F.col("flights"), 4, 5).alias(f"share_over_{t}")
              for t in DELAY_THRESHOLDS_MIN]
    return grouped.select("departure_airport", "arrival_airport", "dep_hour", "flights",
                          *[f"over_{t}" for t in DELAY_THRESHOLDS_MIN], *shares)


def route_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_profile(read_table(spark, data_dir, "flights"))


ROUTE_DELAY_PROFILE_SQL = """
WITH d AS (
  SELECT departure_airport, arrival_airport, CAST(hour(scheduled_departure) AS INTEGER) AS dep_hour,
         date_diff('second', scheduled_departure, actual_departure) AS delay
  FROM flights WHERE actual_departure IS NOT NULL),
g AS (
  SELECT departure_airport, arrival_airport, dep_hour, count(*) AS flights,
         count(*) FILTER (WHERE delay > 900) AS over_15,
         count(*) FILTER (WHERE delay > 3600) AS over_60,
         count(*) FILTER (WHERE delay > 10800) AS over_180
  FROM d GROUP BY ALL)
SELECT *, CAST(((2 * over_15 * 10000 + flights) // (2 * flights)) / 10000.0 AS DECIMAL(5,4)) AS share_over_15,
       CAST(((2 * over_60 * 10000 + flights) // (2 * flights)) / 10000.0 AS DECIMAL(5,4)) AS share_over_60,
       CAST(((2 * over_180 * 10000 + flights) // (2 * flights)) / 10000.0 AS DECIMAL(5,4)) AS share_over_180
FROM g
"""


# ---------------------------------------------------------------------------
# Fare classes per route


def route_fare_classes(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per route and fare class: segments sold, revenue and the class's share of the route's revenue.

    Exact repeats of ticket segments are folded first.  A route is the
    (departure airport, arrival airport) pair of the segment's flight;
    segments of unknown flights are left out.  ``revenue_share`` is the class
    revenue over the route revenue, four decimals, halves away from zero, NULL
    when the route took no money.  Segments are aggregated per flight and
    class before the join to flights, so the join has one row per flight and
    class; route totals are a second aggregate of the route-class rows.
    """
    segments = ticket_flights.dropDuplicates().groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev"))
    routed = segments.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
    per_class = routed.groupBy("departure_airport", "arrival_airport", "fare_conditions").agg(
        F.sum("_n").alias("segments"), F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
    per_route = (per_class.groupBy(F.col("departure_airport").alias("_dep"), F.col("arrival_airport").alias("_arr"))
                 .agg(F.sum("revenue").alias("_route_rev")))
    rows = per_class.join(per_route, F.col("departure_airport").eqNullSafe(F.col("_dep"))
                          & F.col("arrival_airport").eqNullSafe(F.col("_arr")))
    # Amounts are exact cents, so the share is a ratio of whole numbers of cents.
    share = ratio_round_half_up((F.col("revenue") * 100).cast("decimal(38,0)"),
                                (F.col("_route_rev") * 100).cast("decimal(38,0)"), 4, 5)
    return rows.select("departure_airport", "arrival_airport", "fare_conditions", "segments", "revenue",
                       share.alias("revenue_share"))


def route_fare_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_fare_classes(read_table(spark, data_dir, "ticket_flights"), read_table(spark, data_dir, "flights"))


ROUTE_FARE_CLASSES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ticket_flights),
c AS (
  SELECT f.departure_airport, f.arrival_airport, s.fare_conditions, count(*) AS segments,
         CAST(sum(s.amount) AS DECIMAL(20,2)) AS revenue
  FROM s JOIN flights f ON f.flight_id = s.flight_id GROUP BY ALL),
r AS (SELECT departure_airport, arrival_airport, sum(revenue) AS route_rev FROM c GROUP BY ALL)
SELECT c.*,
  CASE WHEN r.route_rev <> 0 THEN
    CAST((CASE WHEN (c.revenue < 0) <> (r.route_rev < 0) THEN -1 ELSE 1 END)
         * ((2 * abs(CAST(c.revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(r.route_rev * 100 AS HUGEINT)))
            // (2 * abs(CAST(r.route_rev * 100 AS HUGEINT)))) / 10000.0 AS DECIMAL(5,4)) END AS revenue_share
FROM c JOIN r ON r.departure_airport IS NOT DISTINCT FROM c.departure_airport
             AND r.arrival_airport IS NOT DISTINCT FROM c.arrival_airport
"""


# ---------------------------------------------------------------------------
# Journeys with changes


def city_connections(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The fewest flights from each city to every other that can be reached from it.

    Each round extends only the journeys found in the round before by one direct
    link and keeps those to new destinations; the search ends when there are
    none.  There is at most one row per pair of cities.  Columns: ``from_city``,
    ``to_city``, ``n_flights``.
    """
    links = checkpoint(city_routes(flights, airports).where("dep_city <> arr_city"))
    newest = links.select(F.col("dep_city").alias("from_city"), F.col("arr_city").alias("to_city"), F.lit(1).alias("n_flights"))
    found = newest
    while not newest.isEmpty():
        further = (newest.join(links, F.col("to_city") == F.col("dep_city")).where("from_city <> arr_city")
                   .select("from_city", F.col("arr_city").alias("to_city"), (F.col("n_flights") + 1).alias("n_flights")).distinct())
        newest = checkpoint(further.join(found, ["from_city", "to_city"], "left_anti"))
        found = found.unionByName(newest)
    return found


def city_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_connections(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"))
