"""The trip log: seats sold without overlap, free seats per trip, what corridors earn against the trips
run on them, and crew on two trips at once.

A redelivered trip repeats its ``trip_id`` and counts once. Counts are taken per bus, route or day before
any join, so a bus, route or person with a large share of all trips is a few rows by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.config import BookingRules, OperatingCost
from farebox.functions.columns import both_ends, null_nan, round_half_even
from farebox.functions.joins import DEFAULT_HOT_ROWS, skew_safe_join
from farebox.operators.bookings import once_per_seq, route_requests

SEATS = BookingRules().bus_capacity
TRIP_KEY = ("bus_number", "travel_date", "from_stop", "to_stop")
#: Pieces in which the first requests of a trip are looked for.
_PIECES = 64


def once_per_trip(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``; redelivered copies of a trip are identical."""
    return trips.dropDuplicates(["trip_id"])


def running_trips(trips: DataFrame) -> DataFrame:
    """Trips that are not cancelled."""
    return once_per_trip(trips.where(F.col("status") != "cancelled"))


def timed_trips(trips: DataFrame, routes: DataFrame, default_minutes: int = 45) -> DataFrame:
    """Trips that are not cancelled, with the stops of their route and ``ends_at``. Without a usable duration
    a trip takes ``default_minutes``."""
    minutes = F.when(F.col("duration_min") >= 1, F.col("duration_min")).otherwise(F.lit(default_minutes))
    return (running_trips(trips)
            .join(routes.select("route_code", "from_stop", "to_stop", "duration_min"), "route_code", "left")
            .withColumn("ends_at", F.col("departure") + F.make_dt_interval(mins=minutes.cast("int"))))


def with_capacity(rows: DataFrame, buses: DataFrame, default: int) -> DataFrame:
    """``rows`` with the ``capacity`` of their bus, ``default`` where it is not known."""
    return (rows.join(buses.select("bus_number", "capacity"), "bus_number", "left")
            .withColumn("capacity", F.coalesce("capacity", F.lit(default).cast("long"))))


# ---------------------------------------------------------------- seats

def _first_that_may_fit(served: DataFrame) -> DataFrame:
    """The requests that can get seats at all. Free seats only ever shrink, so once a request for some
    number of seats is turned down, so is every later one for as many: of the requests for ``n`` seats
    only the first ``capacity / n`` count. That leaves a few hundred rows per trip however many ask."""
    enough = F.floor(F.col("capacity") / F.col("seats"))
    piece = F.pmod(F.xxhash64("seq"), F.lit(_PIECES))
    for keys in (["trip_id", "seats", piece], ["trip_id", "seats"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
        served = served.withColumn("_place", place).where(F.col("_place") <= enough)
    return served.drop("_place")


def _serve(requests: Column, capacity: Column) -> Column:
    """Serve a trip's requests in order; those confirmed, each with the seats free after it."""
    nobody = F.array().cast("array<struct<seq:bigint,free:bigint>>")

    def step(state: Column, request: Column) -> Column:
        free = state["free"] - request["seats"]
        served = F.struct(free.alias("free"), F.concat(
            state["confirmed"], F.array(F.struct(request["seq"].alias("seq"), free.alias("free")))).alias("confirmed"))
        return F.when(free >= 0, served).otherwise(state)

    start = F.struct(capacity.alias("free"), nobody.alias("confirmed"))
    return F.aggregate(F.array_sort(requests), start, step)["confirmed"]


def assign_seats(requests: DataFrame, trips: DataFrame, buses: DataFrame, default_capacity: int = SEATS,
                 hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every seat request once, served per trip in order of arrival: ``confirmed`` with the next seat
    labels if the trip still has as many seats, else ``waitlisted``; ``invalid`` without a positive
    number of seats, ``no_trip`` if the trip is unknown or cancelled."""
    running = with_capacity(running_trips(trips).select("trip_id", "bus_number"), buses, default_capacity)
    asked = skew_safe_join(once_per_seq(requests).select("seq", "trip_id", "seats"),
                           running.select("trip_id", "capacity"), ["trip_id"], hot_rows=hot_rows)
    served = _first_that_may_fit(asked.where((F.col("seats") >= 1) & F.col("capacity").isNotNull()))
    # At most one entry per seat of the bus.
    confirmed = served.groupBy("trip_id").agg(
        _serve(F.collect_list(F.struct("seq", "seats")), F.first("capacity")).alias("_confirmed"))
    rows = skew_safe_join(asked, confirmed, ["trip_id"], hot_rows=hot_rows)
    so_far = F.filter(F.coalesce("_confirmed", F.array().cast("array<struct<seq:bigint,free:bigint>>")),
                      lambda c: c["seq"] <= F.col("seq"))
    rows = rows.withColumn("_last", F.try_element_at(so_far, F.lit(-1)))
    decision = (F.when(~F.coalesce(F.col("seats") >= 1, F.lit(False)), "invalid")
                .when(F.col("capacity").isNull(), "no_trip")
                .when(F.col("_last.seq") == F.col("seq"), "confirmed").otherwise("waitlisted"))
    rows = rows.withColumn("decision", decision)
    taken = F.col("capacity") - F.col("_last.free")
    labels = F.transform(F.sequence(taken - F.col("seats") + F.lit(1), taken),
                         lambda i: F.concat(i.cast("string"), F.lit("A")))
    return rows.select(
        "seq", "trip_id", "seats", "decision",
        F.when(F.col("decision") == "confirmed", labels).otherwise(F.array().cast("array<string>")).alias("seat_numbers"),
        F.when(F.col("decision").isin("confirmed", "waitlisted"), F.coalesce("_last.free", "capacity")).alias("free_after"))


def trip_seat_plan(trips: DataFrame, routes: DataFrame, buses: DataFrame, requests: DataFrame,
                   default_capacity: int = SEATS) -> DataFrame:
    """Free seats per bus, date and corridor for every timetabled trip, booked or not, and for bookings
    without a trip (``departures`` 0)."""
    timetable = (running_trips(trips)
                 .groupBy("bus_number", F.to_date("departure").alias("travel_date"), "route_code")
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .join(routes.select("route_code", "from_stop", "to_stop"), "route_code")
                 .dropna(subset=list(TRIP_KEY)).groupBy(*TRIP_KEY).agg(F.sum("_n").alias("departures")))
    booked = (route_requests(requests).dropna(subset=list(TRIP_KEY)).groupBy(*TRIP_KEY)
              .agg(F.coalesce(F.sum("seats"), F.lit(0)).alias("booked")))
    plan = with_capacity(timetable.join(booked, list(TRIP_KEY), "full"), buses, default_capacity)
    plan = plan.fillna(0, ["departures", "booked"])
    share = F.try_divide(F.col("booked").cast("double"), F.col("capacity").cast("double")) * F.lit(100.0)
    return plan.select(*TRIP_KEY, "departures", "capacity", "booked",
                       (F.col("capacity") - F.col("booked")).alias("available"),
                       round_half_even(share, 1).alias("occupancy_pct"))


# ---------------------------------------------------------------- operating result

def completed_trips(trips: DataFrame) -> DataFrame:
    """Trips that were run."""
    return once_per_trip(trips.where(F.col("status") == "completed"))


def trips_without_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Completed trips that belong to no corridor: without a route or with one that is not listed."""
    return completed_trips(trips).join(routes.select("route_code"), "route_code", "left_anti").select(*trips.columns)


def route_operating_result(tickets: DataFrame, trips: DataFrame, routes: DataFrame, buses: DataFrame,
                           cost: OperatingCost = OperatingCost(), default_capacity: int = SEATS) -> DataFrame:
    """Revenue, operating cost, profit and load of every corridor with tickets or completed trips. Costs
    follow the distances of the routes that were run, load the seats of the buses that ran them."""
    per_bus = completed_trips(trips).groupBy("bus_number", "route_code").agg(F.count(F.lit(1)).alias("_n"))
    per_route = (with_capacity(per_bus, buses, default_capacity).groupBy("route_code")
                 .agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") * F.col("capacity")).alias("_seats")))
    run = (per_route.join(routes.where(both_ends()), "route_code").groupBy("from_stop", "to_stop")
           .agg(F.sum("_n").alias("trips_run"), F.sum(F.col("_n") * F.col("distance_km")).alias("distance_km"),
                F.sum(F.when(F.col("distance_km").isNull(), F.col("_n"))).alias("trips_without_distance"),
                F.sum("_seats").alias("seats_offered")))
    sold = (tickets.where(both_ends()).groupBy("from_stop", "to_stop")
            .agg(F.sum("passenger_count").alias("passenger_count"), F.sum(null_nan("fare")).alias("revenue")))
    numbers = ["trips_run", "distance_km", "trips_without_distance", "seats_offered", "passenger_count", "revenue"]
    both = sold.join(run, ["from_stop", "to_stop"], "full").fillna(0, numbers)
    both = both.withColumn("operating_cost", F.col("distance_km") * F.lit(cost.per_km)
                           + F.col("trips_run") * F.lit(cost.per_trip))
    load = F.try_divide(F.col("passenger_count").cast("double"), F.col("seats_offered").cast("double"))
    return both.select("from_stop", "to_stop", "trips_run", "distance_km", "trips_without_distance",
                       "operating_cost", "passenger_count", "revenue",
                       (F.col("revenue") - F.col("operating_cost")).alias("profit"), "seats_offered",
                       (load * F.lit(100.0)).alias("load_factor_pct"))


# ---------------------------------------------------------------- crew

def _people(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip and person on it, in whichever role."""
    on_board = F.array_distinct(F.array_compact(F.array("driver_id", "conductor_id")))
    return trips.select(F.explode(on_board).alias("person_id"), *columns)


def crew_complaint_rate(complaints: DataFrame, trips: DataFrame, crew: DataFrame, start_date: str | None = None,
                        end_date: str | None = None) -> DataFrame:
    """Accepted complaints per crew member against the trips they ran, both dates inclusive.
    ``complaints`` are the rows of ``enrich_complaints``."""
    def in_period(rows: DataFrame, time: str) -> DataFrame:
        if start_date is not None:
            rows = rows.where(F.to_date(time) >= F.lit(start_date).cast("date"))
        return rows if end_date is None else rows.where(F.to_date(time) <= F.lit(end_date).cast("date"))

    ran = (_people(in_period(completed_trips(trips), "departure"), "trip_id").groupBy("person_id")
           .agg(F.count(F.lit(1)).alias("trips_run")))
    named = (in_period(complaints.where("accepted"), "timestamp").where(F.col("person_id").isNotNull())
             .groupBy("person_id").agg(F.count(F.lit(1)).alias("complaints")))
    names = crew.groupBy("person_id").agg(F.min_by("name", F.struct("bus_number", "person_type")).alias("name"))
    people = ran.join(named, "person_id", "full").fillna(0, ["trips_run", "complaints"]).join(names, "person_id", "left")
    rate = F.try_divide(F.col("complaints").cast("double"), F.col("trips_run").cast("double")) * F.lit(100.0)
    return people.select("person_id", "name", "trips_run", "complaints", rate.alias("complaints_per_100_trips"))


def crew_double_bookings(trips: DataFrame, routes: DataFrame, default_minutes: int = 45) -> DataFrame:
    """Trips of a person that overlap others of the same person, with how many they overlap.

    A trip overlaps all that start before it ends, except those that end before it starts. Both are
    running counts over a person's starts and ends in order of time, so no pairs of trips are made. The
    counts run within a day and continue from the totals of the days before."""
    timed = timed_trips(trips, routes, default_minutes)
    # At the same instant ends come first: a trip may start when another ends.
    events = (_people(timed, "trip_id", "bus_number", "departure", "ends_at")
              .withColumn("is_start", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("at", F.when(F.col("is_start"), F.col("departure")).otherwise(F.col("ends_at")))
              .withColumn("day", F.to_date("at")))
    started, ended = F.col("is_start").cast("long"), (~F.col("is_start")).cast("long")
    before = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("person_id", "day").agg(F.sum(started).alias("_s"), F.sum(ended).alias("_e"))
            .select("person_id", "day", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_started"),
                    F.coalesce(F.sum("_e").over(before), F.lit(0)).alias("_ended")))
    so_far = (Window.partitionBy("person_id", "day").orderBy("at", "is_start", "trip_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (events.withColumn("_s", F.sum(started).over(so_far)).withColumn("_e", F.sum(ended).over(so_far))
               .join(days, ["person_id", "day"]))
    others = (F.max(F.when(~F.col("is_start"), F.col("_started") + F.col("_s")))
              - F.max(F.when(F.col("is_start"), F.col("_ended") + F.col("_e"))) - F.lit(1))
    return (counted.groupBy("person_id", "trip_id", "bus_number", "departure", "ends_at")
            .agg(others.alias("clashes")).where(F.col("clashes") > 0))
