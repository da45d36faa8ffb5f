"""Bookings: route tickets priced from ticket history, fare-based day tickets, door scans,
availability and passenger history.

Requests arrive in one feed with a ``kind`` column (``route`` or ``fare``); a redelivered request
repeats its ``seq`` and is counted once. Route bookings are priced in bulk against one snapshot of
the ticket table: a left join of the requests to the per-corridor mean fare. A corridor holding a large
share of the requests is salted over several tasks (``farebox.functions.joins``); the price side
has one row per corridor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import BookingRules
from farebox.functions.columns import date_and_time, has_text, request_id, round_half_even
from farebox.functions.joins import DEFAULT_HOT_ROWS, skew_safe_join
from farebox.functions.numbering import number_rows
from farebox.operators.demand import corridors

RULES = BookingRules()

def once_per_seq(requests: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies of a request are identical."""
    return requests.dropDuplicates(["seq"])


def route_requests(requests: DataFrame) -> DataFrame:
    """Route booking requests, one row per ``seq``."""
    return once_per_seq(requests.where(F.col("kind") == "route"))


def fare_requests(requests: DataFrame) -> DataFrame:
    """Fare-based booking requests, one row per ``seq``."""
    return once_per_seq(requests.where(F.col("kind") == "fare"))


def corridor_fares(tickets: DataFrame) -> DataFrame:
    """Per corridor the mean of its non-null fares: the price snapshot for route bookings."""
    return corridors(tickets).select("from_stop", "to_stop", F.col("fare_mean").alias("_mean_fare"))


def book_route_tickets(requests: DataFrame, tickets: DataFrame, rules: BookingRules = RULES,
                       hot_rows: int = DEFAULT_HOT_ROWS, requested_corridors_only: bool = False) -> DataFrame:
    """A confirmed booking record per route request, priced at the corridor's mean fare (or the
    default fare for a corridor without history). A corridor with ``hot_rows`` or more requests
    is spread over several tasks. ``requested_corridors_only`` first keeps only the ticket rows
    of corridors that the requests name - worth it when ``requests`` is a small selection, such
    as one passenger's bookings."""
    routes = route_requests(requests)
    if requested_corridors_only:
        wanted = routes.select("from_stop", "to_stop").distinct()
        tickets = tickets.join(wanted, ["from_stop", "to_stop"], "left_semi")
    priced = skew_safe_join(routes, corridor_fares(tickets), ["from_stop", "to_stop"], "left",
                            hot_rows=hot_rows)
    fare = F.coalesce(F.col("_mean_fare"), F.lit(rules.default_fare_per_seat))
    seats = F.col("seats")
    seat_numbers = F.when(seats >= 1, F.transform(F.sequence(F.lit(1).cast("long"), seats),
                                                 lambda i: F.concat(i.cast("string"), F.lit("A")))) \
        .otherwise(F.array().cast("array<string>"))
    ticket_id = request_id("TKT")
    return priced.select(
        "seq", ticket_id.alias("ticket_id"), "from_stop", "to_stop", "passenger_name",
        "passenger_phone", "passenger_email", "travel_date", "travel_time", "bus_number", "seats",
        fare.alias("fare_per_seat"),
        (fare * seats).alias("total_fare"),
        F.when(fare == 0, F.lit(rules.zero_fare_distance_km))
        .otherwise(round_half_even(fare / F.lit(rules.fare_per_km), 2)).alias("distance_km"),
        seat_numbers.alias("seat_numbers"),
        F.concat_ws("|", F.lit(rules.qr_prefix), ticket_id, F.col("from_stop"), F.col("to_stop"),
                    F.date_format("travel_date", "yyyy-MM-dd"), seats.cast("string")).alias("qr_data"),
        F.lit("confirmed").alias("status"),
        F.col("requested_at").alias("booking_time"),
    )


def route_ticket_records(requests: DataFrame) -> DataFrame:
    """Route tickets as issued - id, passenger, travel date, booking time and status - without
    their price. Checks that need no fare (door scans, id lookups) use this and so never read the
    ticket history."""
    return route_requests(requests).select(
        "seq", request_id("TKT").alias("ticket_id"), "passenger_name", "passenger_phone",
        "passenger_email", "travel_date", F.col("requested_at").alias("booking_time"),
        F.lit("confirmed").alias("status"), F.lit(None).cast("double").alias("total_fare"))


def booking_ticket_rows(bookings: DataFrame) -> DataFrame:
    """Ticket-table rows for route bookings: one row per booking, the seats as passengers and the
    per-seat fare as fare."""
    return bookings.select(
        "seq", "from_stop", "to_stop",
        date_and_time(F.date_format("travel_date", "yyyy-MM-dd"), F.col("travel_time")).alias("time"),
        F.col("seats").alias("passenger_count"),
        F.col("fare_per_seat").alias("fare"))


def append_bookings(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """The ticket table with every route booking appended as a row."""
    rows = booking_ticket_rows(bookings).drop("seq")
    return tickets.unionByName(rows, allowMissingColumns=True).select(*tickets.columns)


def issue_fare_tickets(requests: DataFrame, rules: BookingRules = RULES) -> DataFrame:
    """Validate fare-based requests; accepted ones become active day tickets with a JSON QR
    payload, rejected ones keep the first failing check as their reason."""
    fr = fare_requests(requests)
    amount = F.col("fare_amount")
    reason = (F.when(~F.coalesce(amount.between(rules.min_fare_amount, rules.max_fare_amount), F.lit(False)),
                     F.lit("fare_out_of_range"))
              .when(~has_text("passenger_name"), F.lit("missing_name"))
              .when(~F.coalesce(F.length("passenger_phone") == rules.phone_length, F.lit(False)), F.lit("bad_phone"))
              .when(F.col("travel_date").isNull(), F.lit("missing_date"))
              .when(F.col("payment_method").isNull(), F.lit("missing_payment")))
    judged = fr.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    ok = F.col("accepted")
    valid_until = F.try_make_timestamp_ntz(F.year("travel_date"), F.month("travel_date"),
                                           F.dayofmonth("travel_date"), F.lit(23), F.lit(59), F.lit(59))
    distance = round_half_even(amount / F.lit(rules.fare_amount_per_km), 2)
    issued = judged.select(
        "seq", "accepted", "reject_reason",
        F.when(ok, request_id("TKT")).alias("ticket_id"),
        "passenger_name", "passenger_phone", "passenger_email", "fare_amount",
        F.when(ok, distance).alias("distance_km"),
        "travel_date", "payment_method",
        F.when(ok, F.col("requested_at")).alias("booking_time"),
        F.when(ok, valid_until).alias("valid_until"),
        F.when(ok, F.lit("active")).alias("status"))
    qr = F.to_json(F.struct(
        F.col("ticket_id"), F.col("passenger_name").alias("passenger"), F.col("fare_amount").alias("fare"),
        F.col("distance_km"), F.date_format("valid_until", "yyyy-MM-dd'T'HH:mm:ss").alias("valid_until"),
        F.col("payment_method").alias("payment")))
    return issued.withColumn("qr_data", F.when(ok, qr))


def issued_tickets(route_bookings: DataFrame, fare_tickets: DataFrame) -> DataFrame:
    """Every issued ticket of both kinds in one table."""
    routes = route_bookings.select(
        "seq", "ticket_id", F.lit("route").alias("kind"), "passenger_name", "passenger_phone",
        "passenger_email", "travel_date", "booking_time", "status",
        F.lit(None).cast("timestamp_ntz").alias("valid_until"),
        F.lit(None).cast("double").alias("fare_amount"), "total_fare")
    fares = fare_tickets.where(F.col("accepted")).select(
        "seq", "ticket_id", F.lit("fare").alias("kind"), "passenger_name", "passenger_phone",
        "passenger_email", "travel_date", "booking_time", "status", "valid_until", "fare_amount",
        F.lit(None).cast("double").alias("total_fare"))
    return routes.unionByName(fares)


RECORD_COLUMNS = ("ticket_id", "kind", "seq", "from_stop", "to_stop", "bus_number", "seats", "seat_numbers",
                  "passenger_name", "passenger_phone", "passenger_email", "travel_date", "travel_time",
                  "amount", "distance_km", "payment_method", "booking_time", "valid_until", "status", "qr_data")


def full_ticket_records(route_bookings: DataFrame, fare_tickets: DataFrame) -> DataFrame:
    """Everything known about each issued ticket of both kinds; what a kind does not have is null."""
    routes = route_bookings.withColumns({"kind": F.lit("route"), "amount": F.col("total_fare")})
    fares = fare_tickets.where("accepted").withColumns({"kind": F.lit("fare"), "amount": F.col("fare_amount")})
    return routes.unionByName(fares, allowMissingColumns=True).select(*RECORD_COLUMNS)


def scan_ticket_id(payload="payload"):
    """The ticket id a scan carries: the text field ``ticket_id`` of a JSON object, else the
    whole payload when it starts with ``TKT``, else null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # Parsed as the first of two list items: text after the object then breaks the list or adds items.
    items = F.try_parse_json(F.concat(F.lit("["), p, F.lit(', "end of payload"]')))
    whole = (F.try_variant_get(items, "$[1]", "string") == "end of payload") & F.try_variant_get(items, "$[2]", "variant").isNull()
    v = F.when(whole, F.try_variant_get(items, "$[0]", "variant"))
    field = F.try_variant_get(v, "$.ticket_id", "variant")
    is_text_field = F.schema_of_variant(v).startswith("OBJECT") & (F.schema_of_variant(field) == "STRING")
    return (F.when(is_text_field, F.try_variant_get(v, "$.ticket_id", "string"))
            .when(p.startswith("TKT"), p))


def _join_on_id(left: DataFrame, tickets: DataFrame) -> DataFrame:
    """Left join on ``ticket_id``; rows without an id skip the shuffle, so many unreadable scans
    never pile up on the null-key partition."""
    with_id = left.where(F.col("ticket_id").isNotNull()).join(tickets, "ticket_id", "left")
    without = left.where(F.col("ticket_id").isNull())
    return with_id.unionByName(without, allowMissingColumns=True)


def verify_ticket_scans(scans: DataFrame, issued: DataFrame, as_of: str | None = None) -> DataFrame:
    """Every scan once, with the ticket id it carries and its result: invalid_format, not_found,
    valid (active and scanned before ``valid_until``) or expired_or_inactive."""
    s = once_per_seq(scans).select("seq", "scanned_at", "bus_number",
                                   scan_ticket_id().alias("ticket_id"))
    t = issued.select("ticket_id", F.lit(True).alias("_found"), F.col("status").alias("_status"),
                      F.col("passenger_name"), F.col("fare_amount"), F.col("valid_until"))
    joined = _join_on_id(s, t)
    # Each scan is judged at its own time unless a fixed moment is given.
    moment = F.col("scanned_at") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    result = (F.when(F.col("ticket_id").isNull(), F.lit("invalid_format"))
              .when(F.col("_found").isNull(), F.lit("not_found"))
              .when((F.col("_status") == "active") & (moment < F.col("valid_until")), F.lit("valid"))
              .otherwise(F.lit("expired_or_inactive")))
    return joined.select("seq", "scanned_at", F.col("bus_number"), "ticket_id", result.alias("result"),
                         (result == "valid").alias("valid"), "passenger_name", "fare_amount",
                         "valid_until")


def lookup_tickets(scans: DataFrame, issued: DataFrame) -> DataFrame:
    """Issued records for every distinct bare ticket id seen in scans."""
    return ticket_records(scans.where(F.col("payload").startswith("TKT"))
                          .select(F.col("payload").alias("ticket_id")), issued)


def ticket_records(ids: DataFrame, issued: DataFrame) -> DataFrame:
    """Issued records for every distinct ``ticket_id``; unknown ids are reported with ``found`` false."""
    t = issued.select("ticket_id", F.lit(True).alias("_found"), "kind", "passenger_name",
                      "passenger_phone", "travel_date", "status")
    return (ids.select("ticket_id").distinct().join(t, "ticket_id", "left")
            .select("ticket_id", F.coalesce("_found", F.lit(False)).alias("found"), "kind",
                    "passenger_name", "passenger_phone", "travel_date", "status"))


def seat_availability(requests: DataFrame, capacity: int = RULES.bus_capacity,
                      trips: DataFrame | None = None) -> DataFrame:
    """Booked and free seats per bus, travel date and corridor; free seats go negative when a
    trip is overbooked. With ``trips`` (bus_number, travel_date, from_stop, to_stop) every listed
    trip is reported, those without bookings with all seats free."""
    keys = ["bus_number", "travel_date", "from_stop", "to_stop"]
    r = route_requests(requests)
    for k in keys:
        r = r.where(F.col(k).isNotNull())
    booked = r.groupBy(*keys).agg(F.coalesce(F.sum(F.coalesce("seats", F.lit(0))), F.lit(0)).cast("long").alias("booked"))
    if trips is not None:
        booked = (trips.select(*keys).distinct().join(booked, keys, "left")
                  .withColumn("booked", F.coalesce("booked", F.lit(0)).cast("long")))
    return booked.select(*keys, "booked",
                         (F.lit(capacity) - F.col("booked")).cast("long").alias("available"),
                         round_half_even(F.col("booked").cast("double") / F.lit(float(capacity)) * F.lit(100.0), 1)
                         .alias("occupancy_pct"))


def overbooked_trips(availability: DataFrame) -> DataFrame:
    """Trips with negative free seats, worst first, numbered."""
    over = (availability.where(F.col("available") < 0)
            .withColumn("overbooked_by", (-F.col("available")).cast("long")))
    ranked = number_rows(over, [F.col("overbooked_by").desc(), "bus_number", "travel_date",
                                "from_stop", "to_stop"], "rank")
    return ranked.select("rank", "bus_number", "travel_date", "from_stop", "to_stop", "booked",
                         "overbooked_by")


def booking_history(issued: DataFrame, phone: str | None = None, email: str | None = None) -> DataFrame:
    """A passenger's tickets of both kinds, newest first, numbered."""
    h = issued
    if phone is not None:
        h = h.where(F.col("passenger_phone") == F.lit(phone))
    if email is not None:
        h = h.where(F.col("passenger_email") == F.lit(email))
    h = h.withColumn("amount", F.when(F.col("kind") == "route", F.col("total_fare")).otherwise(F.col("fare_amount")))
    h = h.select("seq", "ticket_id", "kind", "passenger_phone", "passenger_email", "booking_time",
                 "travel_date", "amount", "status")
    numbered = number_rows(h, [F.col("booking_time").desc(), F.col("seq").desc()], "position")
    return numbered.select("position", *h.columns)


def route_booking_revenue(route_bookings: DataFrame) -> DataFrame:
    """Bookings, seats and booked revenue per corridor and travel date from the route booking
    records (both ends and the date present)."""
    keyed = route_bookings.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull()
                                 & F.col("travel_date").isNotNull())
    return keyed.groupBy("from_stop", "to_stop", "travel_date").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats"),
        F.coalesce(F.sum("total_fare"), F.lit(0.0)).alias("revenue"))
